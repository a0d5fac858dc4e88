"""Readers for the review tables stored as Parquet, one file or folder per table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

RATED_REVIEWS = "rated_reviews"
UNRATED_REVIEWS = "unrated_reviews"
RAW_LINES = "raw_lines"
STOP_WORDS = "stop_words"


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read table ``name`` stored as ``<base_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{base_dir.rstrip('/')}/{name}.parquet")


def rated_reviews(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, RATED_REVIEWS)


def unrated_reviews(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, UNRATED_REVIEWS)


def raw_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, RAW_LINES)


def stop_words(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, STOP_WORDS)
