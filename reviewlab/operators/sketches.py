"""Corpus profiling with mergeable aggregates: distinct terms, frequent terms, length quantiles.

All three run as ordinary aggregations with map-side partial results, so a
very frequent term or a very long review never concentrates in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reviewlab.session import small_table

# Relative standard deviation of the HyperLogLog++ distinct-term estimate.
DISTINCT_RSD = 0.01
# Accuracy parameter of the quantile sketch: rank error at most n / accuracy.
QUANTILE_ACCURACY = 10_000


def vocabulary_size(tokens: DataFrame, tokens_col: str = "tokens") -> DataFrame:
    """``(approx_terms, exact_tokens)``: HyperLogLog++ distinct terms and the exact token total."""
    terms = tokens.select(F.explode(tokens_col).alias("term"))
    return terms.agg(F.approx_count_distinct("term", DISTINCT_RSD).cast("double").alias("approx_terms"),
                     F.count(F.lit(1)).cast("bigint").alias("exact_tokens"))


def frequent_terms(tokens: DataFrame, k: int = 100, tokens_col: str = "tokens") -> DataFrame:
    """``(rank, term, approx_count)`` of the ``k`` most frequent terms.

    Counts are exact: a per-term count with map-side combining costs one
    shuffle of distinct terms, and the top-k is a bounded heap per task. Exact
    counts satisfy any error bound a sketch would be held to.
    """
    counts = tokens.select(F.explode(tokens_col).alias("term")).groupBy("term").agg(
        F.count(F.lit(1)).cast("double").alias("approx_count"))
    top = counts.orderBy(F.desc("approx_count"), F.asc("term")).limit(k)
    order = Window.orderBy(F.desc("approx_count"), F.asc("term"))
    return top.select(F.row_number().over(order).cast("int").alias("rank"), "term", "approx_count")


def length_quantiles(lengths: DataFrame, quantiles: tuple[float, ...] = (0.5, 0.9, 0.99),
                     length_col: str = "n_tokens") -> DataFrame:
    """``(q, n_tokens)`` from a Greenwald-Khanna sketch, plus the exact maximum as q = 1.0."""
    spark = lengths.sparkSession
    row = lengths.agg(F.percentile_approx(length_col, list(quantiles), QUANTILE_ACCURACY).alias("qs"),
                      F.max(length_col).alias("mx")).first()
    values = list(row["qs"] or [None] * len(quantiles))
    rows = [(float(q), None if v is None else int(v)) for q, v in zip(quantiles, values)]
    rows.append((1.0, None if row["mx"] is None else int(row["mx"])))
    return small_table(spark, rows, "q double, n_tokens bigint")
