"""Text preparation, vocabulary and feature tables over the review feeds.

Every function takes a session and the folder holding the tables and
returns a DataFrame; nothing is collected except bounded vocabularies and
scalar counts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reviewlab.functions import text as tx
from reviewlab.functions.ratings import binarize_rating
from reviewlab.functions.splits import hash_bucket, text_bucket
from reviewlab.functions.stopwords import merge_stop_lists, remove_stop_words, supplementary_words
from reviewlab.operators import features as feat
from reviewlab.operators.frequent_terms import frequent_term_stats
from reviewlab.operators.models import LR, RF
from reviewlab.sources import reviews as rv
from reviewlab.sources import tables as tb
from reviewlab.session import spread

KEY = ["review_id", "crawled_at"]
HASH_WIDTH = 1000
IDF_MIN_DOC_FREQ = 5
CORPUS_HASH_WIDTH = 262144


def _rated(spark: SparkSession, base: str, *cols: str) -> DataFrame:
    return spread(tb.rated_reviews(spark, base).select(*KEY, *cols))


def cleaned_text(spark: SparkSession, base: str) -> DataFrame:
    return _rated(spark, base, "text").select(*KEY, tx.clean_text("text").alias("cleaned"))


def collapsed_text(spark: SparkSession, base: str) -> DataFrame:
    return _rated(spark, base, "text").select(*KEY, tx.collapse_whitespace("text").alias("collapsed"))


def space_split_tokens(spark: SparkSession, base: str) -> DataFrame:
    return _rated(spark, base, "text").select(*KEY, tx.split_on_space(tx.clean_text("text")).alias("tokens"))


def _whitespace_tokens(spark: SparkSession, base: str) -> DataFrame:
    cleaned = _rated(spark, base, "text").select(*KEY, tx.clean_text("text").alias("cleaned"))
    return tx.tokenize_whitespace(cleaned, "cleaned", "tokens")


def whitespace_tokens(spark: SparkSession, base: str) -> DataFrame:
    return _whitespace_tokens(spark, base).select(*KEY, "tokens")


def whitespace_token_counts(spark: SparkSession, base: str) -> DataFrame:
    return _whitespace_tokens(spark, base).select(*KEY, tx.token_count("tokens").alias("n_tokens"))


def binarized_ratings(spark: SparkSession, base: str) -> DataFrame:
    return tb.rated_reviews(spark, base).select(*KEY, "rating", binarize_rating("rating").alias("sentiment"))


def unrated_without_stop_words(spark: SparkSession, base: str) -> DataFrame:
    unrated = spread(tb.unrated_reviews(spark, base).select("review_id", "text"))
    staged = unrated.withColumn("__t", tx.prepared_tokens("text"))
    return remove_stop_words(staged, "__t", "filtered").select("review_id", "filtered")


def unrated_without_merged_stop_words(spark: SparkSession, base: str, list_name: str = "extra_en") -> DataFrame:
    unrated = spread(tb.unrated_reviews(spark, base).select("review_id", "text"))
    extra = supplementary_words(tb.stop_words(spark, base), list_name)
    staged = unrated.withColumn("__t", tx.prepared_tokens("text"))
    return remove_stop_words(staged, "__t", "filtered", extra).select("review_id", "filtered")


def merged_stop_list(spark: SparkSession, base: str, list_name: str = "extra_en") -> DataFrame:
    return merge_stop_lists(spark, tb.stop_words(spark, base), list_name)


def prepared_labeled(spark: SparkSession, base: str) -> DataFrame:
    return rv.prepare_labeled(tb.rated_reviews(spark, base))


def prepared_unlabeled(spark: SparkSession, base: str) -> DataFrame:
    return rv.prepare_unlabeled(tb.unrated_reviews(spark, base))


# ---------------------------------------------------------------- labels, vocabularies, features

def _training_rows(spark: SparkSession, base: str) -> DataFrame:
    """Current valid rated reviews with their tokens, star rating and split bucket."""
    rows = rv.training_reviews(tb.rated_reviews(spark, base), ["review_id", "rating", "text"])
    return rv.with_tokens(rows).select("review_id", "rating", "tokens", hash_bucket("review_id").alias("bucket"))


def label_indexes(spark: SparkSession, base: str) -> DataFrame:
    rows = rv.training_reviews(tb.rated_reviews(spark, base), ["review_id", "rating"])
    sentiment = feat.label_index(rows.select(binarize_rating("rating").alias("label")), "label")
    stars = feat.label_index(rows.select(F.col("rating").alias("label")), "label")
    return (sentiment.select(F.lit("sentiment").alias("label_set"), "*")
            .unionByName(stars.select(F.lit("stars").alias("label_set"), "*")))


def recipe_vocabularies(spark: SparkSession, base: str) -> DataFrame:
    """Both vocabulary settings from one set of statistics of frequent terms."""
    docs = _training_rows(spark, base).persist()
    stats = frequent_term_stats(docs, [(LR.vocab_size, LR.min_df), (RF.vocab_size, RF.min_df)])
    try:
        lr_nb = feat.top_terms(stats, LR.vocab_size, LR.min_df).select(F.lit("lr_nb").alias("setting"), "*")
        rf = feat.top_terms(stats, RF.vocab_size, RF.min_df).select(F.lit("rf").alias("setting"), "*")
        return lr_nb.unionByName(rf).checkpoint(eager=True)
    finally:
        stats.unpersist()
        docs.unpersist()


def vocabulary_counts(spark: SparkSession, base: str) -> DataFrame:
    docs = _training_rows(spark, base).persist()
    try:
        vocab = feat.build_vocabulary(docs, LR.vocab_size, LR.min_df).checkpoint(eager=True)
        return feat.count_vectors_long(docs, vocab).checkpoint(eager=True)
    finally:
        docs.unpersist()


def hashed_counts(spark: SparkSession, base: str) -> DataFrame:
    return feat.hashed_counts_long(_training_rows(spark, base), HASH_WIDTH)


def _hashed_with_n(spark: SparkSession, base: str):
    docs = _training_rows(spark, base)
    hashed = feat.hashed_counts_long(docs, HASH_WIDTH).checkpoint(eager=True)
    return hashed, docs.count()


def idf_weights(spark: SparkSession, base: str) -> DataFrame:
    hashed, n_docs = _hashed_with_n(spark, base)
    return feat.idf_table(hashed, n_docs, HASH_WIDTH, IDF_MIN_DOC_FREQ)


def tfidf_weights(spark: SparkSession, base: str) -> DataFrame:
    hashed, n_docs = _hashed_with_n(spark, base)
    idf = feat.idf_table(hashed, n_docs, HASH_WIDTH, IDF_MIN_DOC_FREQ)
    return feat.tfidf_long(hashed, idf).select("review_id", "bucket", "weight")


def categorical_count_slots(spark: SparkSession, base: str, max_categories: int = 4) -> DataFrame:
    docs = _training_rows(spark, base).persist()
    try:
        vocab = feat.build_vocabulary(docs, RF.vocab_size, RF.min_df).checkpoint(eager=True)
        counts = feat.count_vectors_long(docs, vocab)
        return feat.categorical_slots(counts, vocab, docs.count(), max_categories).checkpoint(eager=True)
    finally:
        docs.unpersist()


def split_buckets(spark: SparkSession, base: str) -> DataFrame:
    rows = rv.training_reviews(tb.rated_reviews(spark, base), ["review_id", "rating"])
    b = hash_bucket("review_id")
    return rows.select("review_id", b.alias("bucket"), (b == 9).alias("test_10"), (b >= 7).alias("test_30"))


def text_split_buckets(spark: SparkSession, base: str) -> DataFrame:
    rows = rv.training_reviews(tb.rated_reviews(spark, base), ["review_id", "rating", "text"])
    return rows.select("review_id", text_bucket("text").alias("bucket"))


def leaking_texts(spark: SparkSession, base: str) -> DataFrame:
    """Texts present on both sides of the 90/10 id split, with row counts per side.

    Grouping on the text combines map-side, so a text copied many times
    sends one partial row per task.
    """
    rows = rv.training_reviews(tb.rated_reviews(spark, base), ["review_id", "rating", "text"])
    test = hash_bucket("review_id") == 9
    grouped = rows.where(F.col("text").isNotNull()).groupBy("text").agg(
        F.sum((~test).cast("long")).alias("n_train"), F.sum(test.cast("long")).alias("n_test"))
    return grouped.where((F.col("n_train") > 0) & (F.col("n_test") > 0))


def corpus_tfidf(spark: SparkSession, base: str, num_features: int = CORPUS_HASH_WIDTH) -> DataFrame:
    """Hashed TF-IDF over whitespace tokens of every current review, stop words kept.

    ``(review_id, bucket, tf, weight)``; the document-frequency table has at
    most ``num_features`` rows and is broadcast to weight the counts.
    """
    current = rv.current_reviews(tb.rated_reviews(spark, base), ["review_id", "text"])
    cleaned = current.select("review_id", tx.clean_text("text").alias("cleaned"))
    docs = tx.tokenize_whitespace(cleaned, "cleaned", "tokens").select("review_id", "tokens")
    hashed = feat.hashed_counts_long(docs, num_features).checkpoint(eager=True)
    n_docs = current.count()
    idf = feat.idf_table(hashed, n_docs, num_features, 0)
    return feat.tfidf_long(hashed, idf)
