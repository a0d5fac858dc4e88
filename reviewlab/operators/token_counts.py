"""Counts of terms and of neighbouring terms, combined batch by batch before Spark shuffles them.

A row for each token would cost far more than counting it, so a task counts
the tokens of a batch as numbers and passes on a row for each distinct one.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

# These functions travel with the tasks, so executors need not have this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def flat_tokens(tokens: pa.Array) -> tuple[np.ndarray, pa.Array]:
    """The row of each token, and the tokens of all rows one after another."""
    return pc.list_parent_indices(tokens).to_numpy(zero_copy_only=False), pc.list_flatten(tokens)


def row_groups(columns: list[pa.Array], n_rows: int) -> tuple[np.ndarray, np.ndarray]:
    """One row of each group of rows that are equal in ``columns``, and the group of each row."""
    groups = np.zeros(n_rows, np.int64)
    for column in columns:
        codes = column.dictionary_encode(null_encoding="encode")
        groups = groups * len(codes.dictionary) + codes.indices.to_numpy(zero_copy_only=False)
        groups = np.unique(groups, return_inverse=True)[1]
    return np.unique(groups, return_index=True, return_inverse=True)[1:]


def count_batch(columns: list[pa.Array], tokens: pa.Array, length: int) -> list[pa.Array]:
    """The columns of ``sequence_counts`` for the rows of one batch."""
    first_rows, groups = row_groups(columns, len(tokens))
    rows, words = flat_tokens(tokens)
    encoded = words.dictionary_encode(null_encoding="encode")
    words, codes = encoded.dictionary, encoded.indices.to_numpy(zero_copy_only=False).astype(np.int64)
    n_words, n_starts = max(len(words), 1), max(len(codes) - length + 1, 0)
    sequences = np.zeros(n_starts, np.int64)
    for place in range(length):
        sequences = sequences * n_words + codes[place:place + n_starts]
    whole = rows[:n_starts] == rows[length - 1:]
    n_kinds = n_words ** length
    in_row, n = np.unique(rows[:n_starts][whole] * n_kinds + sequences[whole], return_counts=True)
    row, sequence = np.divmod(in_row, n_kinds)
    found, kind = np.unique(groups[row] * n_kinds + sequence, return_inverse=True)
    group, sequence = np.divmod(found, n_kinds)
    terms = [words.take(pa.array(sequence // n_words ** (length - 1 - place) % n_words)) for place in range(length)]
    return [*[column.take(pa.array(first_rows[group])) for column in columns], *terms,
            pa.array(np.bincount(kind, minlength=len(found))), pa.array(np.bincount(kind, n, len(found)).astype(np.int64))]


def sequence_counts(docs: DataFrame, tokens_col: str, group_cols: list[str], names: list[str]) -> DataFrame:
    """``(group..., names..., doc_freq, total_count)`` of each run of as many tokens as there are ``names``.

    ``doc_freq`` counts the documents of the group that hold the run and
    ``total_count`` its occurrences, overlapping ones included.
    """
    rows = docs.select(*group_cols, F.col(tokens_col).alias("__tokens"))
    schema = StructType([*rows.schema.fields[:-1], *[StructField(name, StringType()) for name in names],
                         StructField("doc_freq", LongType()), StructField("total_count", LongType())])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            *columns, tokens = batch.columns
            yield pa.RecordBatch.from_arrays(count_batch(columns, tokens, len(names)), names=schema.names)

    return rows.mapInArrow(count, schema).groupBy(*group_cols, *names).agg(
        F.sum("doc_freq").alias("doc_freq"), F.sum("total_count").alias("total_count"))
