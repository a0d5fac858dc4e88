"""Rows of a wide feed whose keys a table lacks, found without moving the rows that it has.

Only keys are compared in full. A Bloom filter of the new keys then thins out
the feed where it is read, so that the long columns of known rows never cross
the network, however much history there is.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reviewlab.session import checkpoint_root

KEYS_PER_WORD = 4
BITS_PER_KEY = 4

#: Words of 64 bits in the largest filter, which is sent to every executor. More than four times as
#: many new keys only let more known rows through to the exact join.
MAX_WORDS = 1 << 21


def word_and_bits(key: str, n_words: int) -> tuple[Column, Column]:
    """The word of a key, and the bits that it sets there."""
    places = F.xxhash64(F.lit(1), key)
    bits = F.lit(0).cast("long")
    for i in range(BITS_PER_KEY):
        place = F.shiftrightunsigned(places, 6 * i).bitwiseAND(F.lit(63)).cast("int")
        bits = bits.bitwiseOR(F.call_function("shiftleft", F.lit(1).cast("long"), place))
    return F.pmod(F.xxhash64(key), F.lit(n_words)), bits


def key_filter(keys: DataFrame, key: str, n_words: int) -> DataFrame:
    """(word, set_bits) of a Bloom filter of ``keys``."""
    word, bits = word_and_bits(key, n_words)
    return keys.select(word.alias("word"), bits.alias("bits")).groupBy("word").agg(F.bit_or("bits").alias("set_bits"))


def probably_in(rows: DataFrame, filter_words: DataFrame, key: str, n_words: int) -> DataFrame:
    """``rows`` without most of those whose key is not in the filter; none that is in it goes missing."""
    word, bits = word_and_bits(key, n_words)
    held = F.col("set_bits").bitwiseAND(bits) == bits
    return rows.join(F.broadcast(filter_words), (word == F.col("word")) & held, "left_semi")


def rows_with_new_keys(rows: DataFrame, known: DataFrame, key: str, max_words: int = MAX_WORDS) -> DataFrame:
    """The rows of ``rows`` whose ``key`` is not in ``known``; repeated rows are kept, null keys are not."""
    checkpoint_root(rows.sparkSession)
    new = rows.select(key).distinct().join(known.select(key), key, "left_anti").checkpoint(eager=True)
    n_words = max(1, min(max_words, new.count() // KEYS_PER_WORD))
    return probably_in(rows, key_filter(new, key, n_words), key, n_words).join(new, key, "left_semi")
