"""From raw documents to packed training sequences, one stored table per stage."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reviewlab.llm.decontamination import find_leaks
from reviewlab.llm.packing import pack_documents
from reviewlab.llm.pseudonyms import pseudonymise, secret_key
from reviewlab.llm.simhash import near_duplicates
from reviewlab.llm.storage import stored
from reviewlab.llm.toxicity import fit_toxicity
from reviewlab.sources.tables import read_table


def with_row_key(docs: DataFrame) -> DataFrame:
    """Add ``_row``, equal for equal rows only, so that missing or repeated ids mislead no stage."""
    return docs.withColumn("_row", F.xxhash64("doc_id", "text", F.col("doc_id").isNull(), F.col("text").isNull()))


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents that the toxicity lexicon does not reject."""
    return fit_toxicity(docs, read_table(spark, sf_dir, "labels")).drop_toxic(docs)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each near-duplicate group."""
    keyed = with_row_key(docs)
    groups = near_duplicates(keyed.select(F.col("_row").alias("doc_id"), "text"), shingle_words=3, max_bits=3)
    first = groups.where("doc_id = component_id").select(F.col("doc_id").alias("_row")).distinct()
    return keyed.join(first, "_row").dropDuplicates(["_row"]).select(*docs.columns)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents without passages of the benchmark."""
    keyed = with_row_key(docs)
    leaks = find_leaks(keyed.select(F.col("_row").alias("doc_id"), "text"), read_table(spark, sf_dir, "benchmark"))
    return keyed.join(leaks.select(F.col("doc_id").alias("_row")).distinct(), "_row", "left_anti").select(*docs.columns)


def replace_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Put pseudonyms for personal values; n_chars follows the new text."""
    replaced = pseudonymise(docs, secret_key())
    if "n_chars" in docs.columns:
        kind = docs.schema["n_chars"].dataType
        replaced = replaced.withColumn("n_chars", F.when(F.col("n_replaced") > 0, F.length("text").cast(kind)).otherwise(F.col("n_chars")))
    return replaced.select(*docs.columns)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack what is left into sequences of 1024 tokens."""
    return pack_documents(docs, capacity=1024)


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("benchmark_decontamination", drop_benchmark_leaks),
    ("personal_data", replace_personal_data),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents; each stage's table is written and read again."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), f"pipeline_{name}")
    return docs
