"""Statistics of a corpus's frequent terms that leave most rare words where they are.

Most distinct words of a large corpus are rare, and counting each of them
would shuffle them all. A sketch with a fixed number of counters comes first:
terms share a counter by their hash, so a counter is never below the count of
any of its terms. Only terms with a high counter are then counted exactly.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reviewlab.operators.features import term_rows, top_terms

N_COUNTERS = 1 << 20


def counter(term: str, n_counters: int) -> Column:
    return F.pmod(F.xxhash64(term), F.lit(n_counters))


def frequent_term_stats(docs: DataFrame, settings: list[tuple[int, int]], n_counters: int = N_COUNTERS,
                        first_try: int | None = None) -> DataFrame:
    """``(term, doc_freq, total_count)`` of terms that surely hold every vocabulary of ``settings``.

    A setting is a vocabulary size and the least number of documents with a
    term. All terms left out are rarer than some known count. If a vocabulary
    could still miss one of them, the next try counts four times as many
    counters exactly. ``docs`` holds ``tokens``; the result is persisted.
    """
    least = min(min_df for _, min_df in settings)
    tokens = docs.select(F.explode("tokens").alias("term"))
    sketch = (tokens.groupBy(counter("term", n_counters).alias("counter")).agg(F.count("*").alias("n"))
              .where(F.col("n") >= least).persist())
    wanted = first_try or 2 * max(size for size, _ in settings)
    try:
        while True:
            highest = sketch.orderBy(F.desc("n")).limit(wanted).agg(F.count("*").alias("found"), F.min("n").alias("n")).first()
            floor = highest["n"] if highest["found"] == wanted else least
            stats = exact_stats(docs, sketch.where(F.col("n") >= floor).select("counter"), n_counters).persist()
            if floor == least or all(holds_vocabulary(stats, *setting, floor) for setting in settings):
                return stats
            stats.unpersist()
            wanted *= 4
    finally:
        sketch.unpersist()


def exact_stats(docs: DataFrame, counters: DataFrame, n_counters: int) -> DataFrame:
    """Exact statistics of the terms of some counters, which are at most ``n_counters`` numbers."""
    rows = term_rows(docs, "tokens", []).withColumn("counter", counter("term", n_counters))
    return rows.join(F.broadcast(counters), "counter", "left_semi").groupBy("term").agg(
        F.sum("doc").cast("bigint").alias("doc_freq"), F.sum("occ").cast("bigint").alias("total_count"))


def holds_vocabulary(stats: DataFrame, vocab_size: int, min_df: int, floor: int) -> bool:
    """Whether the vocabulary is full of terms that occur ``floor`` times or more; others occur less often."""
    last = top_terms(stats, vocab_size, min_df).agg(F.count("*").alias("n"), F.min("total_count").alias("least")).first()
    return last["n"] == vocab_size and last["least"] >= floor
