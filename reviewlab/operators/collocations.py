"""Pairs of neighbouring words that occur together far more often than chance.

The strength of a pair is the log-likelihood ratio of its two-by-two table:
how often both words meet, against how often each stands in such a place at all.
"""

from __future__ import annotations

import sys

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reviewlab.operators.token_counts import flat_tokens, sequence_counts

# These functions travel with the tasks, so executors need not have this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

#: A larger ratio arises by chance in less than one of a thousand pairs.
LEAST_SCORE = 10.83


def collocations(docs: DataFrame, min_docs: int = 5, least_score: float = LEAST_SCORE) -> DataFrame:
    """``(first_term, second_term, doc_freq, pair_count, score)`` over ``docs`` (words), which keep their stop words.

    One pass gathers pairs, combined before the shuffle. The totals of first
    and second words come from the pair table, not from the texts.
    """
    table = sequence_counts(docs, "words", [], ["first_term", "second_term"]).withColumnRenamed("total_count", "pair_count").persist()
    try:
        total = table.agg(F.sum("pair_count")).first()[0] or 0
        firsts = table.groupBy("first_term").agg(F.sum("pair_count").alias("n_first"))
        seconds = table.groupBy("second_term").agg(F.sum("pair_count").alias("n_second"))
        found = table.where(F.col("doc_freq") >= min_docs).join(firsts, "first_term").join(seconds, "second_term")
        scored = found.withColumn("score", likelihood_ratio("pair_count", "n_first", "n_second", total))
        attracted = F.col("pair_count") * F.lit(float(total)) > F.col("n_first") * F.col("n_second").cast("double")
        return scored.where(attracted & (F.col("score") >= least_score)).select(
            "first_term", "second_term", "doc_freq", "pair_count", "score").checkpoint(eager=True)
    finally:
        table.unpersist()


def likelihood_ratio(both: str, first: str, second: str, total: int) -> Column:
    """Twice the sum of O ln(O / E) over the four cells of the pair's table."""
    n11, row, column, n = F.col(both).cast("double"), F.col(first).cast("double"), F.col(second).cast("double"), F.lit(float(total))
    cells = [(n11, row, column), (row - n11, row, n - column), (column - n11, n - row, column), (n - row - column + n11, n - row, n - column)]
    parts = [F.when(seen > 0, seen * F.log(seen * n / (a * b))).otherwise(0.0) for seen, a, b in cells]
    return 2 * (parts[0] + parts[1] + parts[2] + parts[3])


def with_phrases(docs: DataFrame, phrases: DataFrame, key: str) -> DataFrame:
    """``docs`` (key, words, tokens) with a token more for each place where one of ``phrases`` stands in its words.

    Such a token is the two words with a space between them. All of
    ``phrases`` go to every task, so pass only those that can matter, such as
    the most frequent ones. Rows stay where they are, and ``key`` may repeat.
    """
    known = phrases.select(F.concat_ws(" ", "first_term", "second_term").alias("phrase")).toArrow()["phrase"].combine_chunks()

    def find(words: pa.Array) -> pa.Array:
        return phrase_places(*flat_tokens(words), len(words), known)

    added = F.arrow_udf(find, "array<string>")("words")
    return docs.withColumn("tokens", F.concat("tokens", added))


def phrase_places(rows: np.ndarray, words: pa.Array, n_rows: int, known: pa.Array) -> pa.Array:
    """For each row, the ``known`` phrases among its words, in order and with repeats."""
    places = pc.binary_join_element_wise(words[:-1], words[1:], pa.scalar(" ", words.type))
    found = pc.is_in(places, value_set=known.cast(words.type)).to_numpy(zero_copy_only=False) & (rows[:-1] == rows[1:])
    ends = np.cumsum(np.bincount(rows[:-1][found], minlength=n_rows))
    return pa.ListArray.from_arrays(pa.array(np.concatenate([[0], ends]), pa.int32()), places.filter(pa.array(found)))
