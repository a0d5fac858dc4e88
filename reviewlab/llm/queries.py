"""The operators applied to whole tables; each function takes (spark, tables_dir)."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reviewlab.llm.decontamination import find_leaks
from reviewlab.llm.fill_in_middle import fill_in_middle, restore_text
from reviewlab.llm.packing import pack_documents
from reviewlab.llm.pieces import encode_pieces
from reviewlab.llm.pseudonyms import pseudonymise, secret_key
from reviewlab.llm.quality import judge_quality
from reviewlab.llm.repeats import remove_repeats
from reviewlab.llm.sharding import assign_shards
from reviewlab.llm.simhash import near_duplicates
from reviewlab.llm.spelling import spelling_variants, words_of
from reviewlab.llm.token_shards import write_training_order
from reviewlab.llm.toxicity import fit_toxicity
from reviewlab.session import new_run_dir
from reviewlab.sources.tables import read_table

ROW_OVERHEAD_BYTES = 16
HOLDOUT_FOLDS = 5
PERMUTATION_KEY = "epoch 0"
CUT_SALT = "1"
MISSPELT_EVERY = 97


def documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "documents")


def quality_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which documents pass the quality rules of their language and source."""
    return judge_quality(documents(spark, tables_dir))


def packed_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where each document's tokens lie in sequences of 1024."""
    return pack_documents(documents(spark, tables_dir), capacity=1024)


def held_out() -> Column:
    """A fifth of the documents, by their id, whose labels no model learns from."""
    return F.crc32(F.encode(F.col("doc_id").cast("string"), "UTF-8")) % HOLDOUT_FOLDS == 0


def toxicity_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A toxicity score for each document, learned from the labels of those not held out."""
    docs, labels = documents(spark, tables_dir), read_table(spark, tables_dir, "labels")
    scores = fit_toxicity(docs, labels.where(~held_out())).score(docs)
    return scores.select("doc_id", held_out().alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def training_order(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the documents' tokens in training order and tell where each sequence lies."""
    return write_training_order(documents(spark, tables_dir), f"{new_run_dir(spark, 'token_shards')}/shards", PERMUTATION_KEY)


def benchmark_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents that hold passages of benchmark items."""
    return find_leaks(documents(spark, tables_dir), read_table(spark, tables_dir, "benchmark"))


def pseudonymised_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents with pseudonyms for personal values."""
    return pseudonymise(documents(spark, tables_dir), secret_key())


def near_duplicate_components(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents whose SimHash fingerprints differ in three bits or fewer."""
    return near_duplicates(documents(spark, tables_dir), shingle_words=3, max_bits=3)


def balanced_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents in 40 shards of nearly equal size in bytes."""
    text = F.coalesce("text", F.lit(""))
    rows = documents(spark, tables_dir).select(
        "doc_id", (F.octet_length(text) + ROW_OVERHEAD_BYTES).cast("long").alias("size"),
        F.crc32(F.encode(text, "UTF-8")).alias("text_crc32"))
    return assign_shards(rows, "doc_id", "size", n_shards=40).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"))


def repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What is left of each document without passages of 200 bytes or more that occur elsewhere too."""
    return remove_repeats(documents(spark, tables_dir), length=200)


def misspelt(doc_id: str, word: str) -> Column:
    """``word`` without one of its letters in one of 97 cases, drawn from a hash of document and word."""
    draw = F.crc32(F.encode(F.concat_ws(":", F.col(doc_id).cast("string"), word), "UTF-8"))
    place = (draw % F.length(word)).cast("int")
    cut = F.concat(F.substring(word, F.lit(1), place), F.substring(word, place + 2, F.length(word)))
    return F.when(draw % MISSPELT_EVERY == 0, cut).otherwise(F.col(word))


def variant_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Spelling variants among the words of all documents, some of which lose a letter first to have known variants."""
    return spelling_variants(words_of(documents(spark, tables_dir)).select(misspelt("doc_id", "word").alias("word")))


def digest(text: str) -> Column:
    return F.sha2(F.encode(text, "UTF-8"), 256)


def middles_moved(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fill-in-the-middle form of each document, and a digest of the text read back from it."""
    moved = fill_in_middle(documents(spark, tables_dir), CUT_SALT).withColumn("restored", restore_text(F.col("form"), F.col("output")))
    return moved.select("doc_id", "n", "form", "prefix_chars", "middle_chars",
                        digest("output").alias("output_sha256"), digest("restored").alias("restored_sha256"))


def encoded_pieces(spark: SparkSession, tables_dir: str) -> DataFrame:
    """SentencePiece ids of each document, and a digest of the text decoded from them."""
    return encode_pieces(documents(spark, tables_dir)).select(
        "doc_id", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"), F.sha2("ids", 256).alias("ids_sha256"),
        digest("decoded").alias("decoded_sha256"))
