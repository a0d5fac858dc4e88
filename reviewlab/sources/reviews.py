"""Validation and preparation of the rated and unrated review feeds.

The rated feed re-delivers reviews (exact copies) and edits them (later
``crawled_at``). A review's current version is the one with the greatest
``crawled_at``; copies of one version are identical, so any copy will do.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reviewlab.functions.ratings import binarize_rating, is_valid_rating
from reviewlab.functions.splits import hash_bucket
from reviewlab.functions.stopwords import remove_stop_words
from reviewlab.functions.text import prepared_tokens
from reviewlab.session import spread

KEY = "review_id"
VERSION = "crawled_at"

# Columns of a curated rated review, in table order.
CURATED_COLUMNS = ["review_id", "restaurant_id", "user_id", "rating", "text", "posted_at", "crawled_at"]

ACCEPTED = "accepted"
SUPERSEDED = "superseded"
BAD_RATING = "bad_rating"


def latest_per_key(df: DataFrame, key: str = KEY, order: str = VERSION) -> DataFrame:
    """One row per ``key``: the row with the greatest ``order``.

    A single shuffle on the key with map-side partial aggregation, so
    repeated versions collapse before they cross the network. Keys are
    review ids, which are never hot.
    """
    cols = df.columns
    packed = F.struct(*[F.col(c) for c in cols])
    return (df.groupBy(key).agg(F.max_by(packed, F.col(order)).alias("__latest"))
            .select(*[F.col("__latest")[c].alias(c) for c in cols]))


def current_reviews(rated: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """The current version of every rated review, whatever its rating.

    The scan is spread when it arrives in too few partitions.
    """
    cols = columns or rated.columns
    if VERSION not in cols:
        cols = [*cols, VERSION]
    return latest_per_key(spread(rated.select(*cols)))


def training_reviews(rated: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Current versions whose rating is exactly "1" to "5".

    A review whose current version has a bad rating is skipped; older
    versions are never used as a fallback.
    """
    return current_reviews(rated, columns).where(is_valid_rating("rating"))


def with_tokens(df: DataFrame, text_col: str = "text", out_col: str = "tokens",
                extra_stop_words=None) -> DataFrame:
    """Add stop-word-free tokens of cleaned, space-split text (null text gives [])."""
    staged = df.withColumn("__raw_tokens", prepared_tokens(text_col))
    return remove_stop_words(staged, "__raw_tokens", out_col, extra_stop_words).drop("__raw_tokens")


def prepare_labeled(rated: DataFrame, extra_stop_words=None) -> DataFrame:
    """``(review_id, tokens, sentiment)``: one row per review from its current version.

    Invalid ratings pass through ``binarize_rating`` unchanged, null stays null.
    """
    current = current_reviews(rated, [KEY, "rating", "text"])
    out = with_tokens(current, extra_stop_words=extra_stop_words)
    return out.select(KEY, "tokens", binarize_rating("rating").alias("sentiment"))


def prepare_unlabeled(unrated: DataFrame, extra_stop_words=None) -> DataFrame:
    """``(review_id, text, tokens)``: one row per input row, copies kept, text as stored."""
    out = with_tokens(spread(unrated.select(KEY, "text")), extra_stop_words=extra_stop_words)
    return out.select(KEY, "text", "tokens")


def training_documents(rated: DataFrame, label: str = "sentiment", extra_stop_words=None,
                       keep_text: bool = False) -> DataFrame:
    """Model-ready rows ``(review_id, tokens, label, bucket)``, plus ``text`` with ``keep_text``.

    Rows are current versions with a valid star rating. ``label`` is
    ``"sentiment"`` (binary) or ``"stars"`` (the rating itself); ``bucket``
    is the reproducible split bucket of the review id. The raw text is left
    out by default so that persisted training rows hold tokens only.
    """
    rows = training_reviews(rated, [KEY, "rating", "text"])
    lab = binarize_rating("rating") if label == "sentiment" else F.col("rating")
    out = with_tokens(rows, extra_stop_words=extra_stop_words)
    text = ["text"] if keep_text else []
    return out.select(KEY, *text, "tokens", lab.alias("label"), hash_bucket(KEY).alias("bucket"))


def version_statuses(rated: DataFrame) -> DataFrame:
    """Every distinct ``(review_id, crawled_at)`` version with its status.

    ``superseded`` when a later version of the review exists, else
    ``bad_rating`` when the rating is not exactly "1".."5", else
    ``accepted``. All columns of the version are kept. Copies are removed
    first, combining map-side, so a review delivered very many times costs
    one row per task; the per-review window then sees only its few versions.
    """
    versions = rated.dropDuplicates([KEY, VERSION])
    latest = F.max(VERSION).over(Window.partitionBy(KEY))
    status = (F.when(F.col(VERSION) < latest, F.lit(SUPERSEDED))
              .when(~is_valid_rating("rating"), F.lit(BAD_RATING))
              .otherwise(F.lit(ACCEPTED)))
    return versions.withColumn("status", status)


def write_validated(rated: DataFrame, curated_path: str, quarantine_path: str, status_path: str) -> DataFrame:
    """Validate the rated feed and write accepted and bad-rating versions to their tables.

    The statuses are materialized once to ``status_path``; the curated and
    quarantine tables are then written from that table, so validation runs
    once. Returns ``(review_id, crawled_at, status)`` read back from storage.
    """
    spark = rated.sparkSession
    version_statuses(rated).write.mode("overwrite").parquet(status_path)
    stored = spark.read.parquet(status_path)
    stored.where(F.col("status") == ACCEPTED).drop("status").write.mode("overwrite").parquet(curated_path)
    stored.where(F.col("status") == BAD_RATING).drop("status").write.mode("overwrite").parquet(quarantine_path)
    return stored.select(KEY, VERSION, "status")
