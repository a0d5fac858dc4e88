"""Spelling variants: each word of a corpus is led to the frequent word that it differs from by one letter.

Words that differ in one place agree in their first or in their second half.
The vocabulary is therefore dealt into blocks by both halves, so that two such
words meet in the block of the half they share, however large the vocabulary.
Each block is an FM-index of its words and one of its reversed words: a search
reads the agreeing half in full and lets the other differ in one letter.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reviewlab.llm.fm_index import WordIndex
from reviewlab.llm.storage import stored

WORD = "([A-Za-zÀ-ÿ]+)"
CAPITALS, SMALL = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"

#: Letters that one task indexes at a time; about 100 bytes of memory each.
BLOCK_LETTERS = 500_000


def count_words(words: DataFrame, min_length: int, min_count: int) -> DataFrame:
    """(word, n) of the words that are long and frequent enough."""
    return (words.where((F.length("word") >= min_length)).groupBy("word").agg(F.count("*").alias("n"))
            .where(F.col("n") >= min_count))


def words_of(docs: DataFrame) -> DataFrame:
    """(doc_id, word), a row for each run of letters of ``docs`` (doc_id, text); a null text has none."""
    text = F.translate("text", CAPITALS, SMALL)
    return docs.select("doc_id", F.explode(F.regexp_extract_all(text, F.lit(WORD), F.lit(1))).alias("word"))


def half_keys(shortest: int) -> Column:
    """For both ends of a word, the halves by which words of its length and one less are searched.

    The first half is rounded down, and no search starts from words under ``shortest``.
    """
    size = F.length("word")
    lengths = F.when(size > shortest, F.array(size, size - 1)).otherwise(F.array(size))

    def key(first: bool, length: Column) -> Column:
        half = F.floor(length / 2).cast("int")
        part = F.substring("word", F.lit(1), half) if first else F.substring("word", size - length + half + 1, length - half)
        return F.struct(F.lit(first).alias("first"), F.xxhash64(part).alias("half"), (length == size).alias("asks"))

    return F.concat(F.transform(lengths, lambda n: key(True, n)), F.transform(lengths, lambda n: key(False, n)))


def search_block(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pairs of words that differ in one letter, each in both orders, from the rows of one block."""
    block = list(batches)
    for first in (True, False) if block else ():
        rows = pa.Table.from_batches(block).filter(pc.field("first") == first)
        part = rows.group_by("word").aggregate([("n", "min"), ("asks", "max")])
        words, counts = part["word"].to_pylist(), part["n_min"].to_numpy()
        if not words:
            continue
        queries = np.flatnonzero(part["asks_max"].to_numpy())
        halves = np.fromiter((len(w) // 2 for w in words), np.int64, len(words))
        exact = halves if first else np.fromiter(map(len, words), np.int64, len(words)) - halves
        index = WordIndex([word[::-1] for word in words] if first else words)
        asked, near = index.one_change_away(queries, exact[queries])
        if not first:
            other = np.fromiter((not words[b].startswith(words[a][:halves[a]]) for a, b in zip(asked, near)), bool, len(asked))
            asked, near = asked[other], near[other]
        longer = index.lengths[near] > index.lengths[asked]
        word, other = np.concatenate([asked, near[longer]]), np.concatenate([near, asked[longer]])
        names = part["word"].combine_chunks()
        yield pa.RecordBatch.from_arrays([names.take(pa.array(word)), names.take(pa.array(other)), pa.array(counts[other])],
                                         ["word", "near", "near_n"])


def near_words(vocabulary: DataFrame, shortest: int) -> DataFrame:
    """(word, near, near_n) for all pairs of words of ``vocabulary`` (word, n) that differ in one letter."""
    keyed = vocabulary.select("word", "n", F.explode(half_keys(shortest)).alias("key")).select("word", "n", "key.*")
    letters = vocabulary.agg(F.sum(F.length("word"))).first()[0] or 0
    blocks = 1 + 3 * letters // BLOCK_LETTERS
    return keyed.repartition(blocks, "first", "half").drop("half").mapInArrow(search_block, "word string, near string, near_n long")


def follow_forms(forms: DataFrame) -> DataFrame:
    """(word, root) from (word, form): the last word that the forms lead to.

    Each round doubles the steps taken. Forms lead to ever more frequent words, so there is no circle.
    """
    roots = stored(forms.select("word", F.col("form").alias("root")), "roots")
    while True:
        further = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        joined = stored(roots.join(further, "root", "left"), "roots")
        roots = joined.select("word", F.coalesce("next", "root").alias("root"))
        if joined.where(F.col("next").isNotNull()).isEmpty():
            return roots


def spelling_variants(words: DataFrame, min_length: int = 5, min_count: int = 3, ratio: float = 2) -> DataFrame:
    """(word, form, root, n, n_near, form_n) for each distinct word of ``words`` (word).

    Words have at least ``min_length`` letters, up to U+00FF, and ``min_count``
    occurrences. ``form`` is the most frequent word one letter away, the first
    in code-point order if several are, and null unless it is ``ratio`` times
    as frequent. ``root`` is where the forms end. Null words and other columns
    are ignored; repeated rows count as occurrences.
    """
    vocabulary = stored(count_words(words, min_length, min_count), "vocabulary")
    best = F.min(F.struct(-F.col("near_n"), F.col("near")))
    near = near_words(vocabulary, min_length).groupBy("word").agg(F.count("*").alias("n_near"), best.alias("best"))
    led = F.coalesce(-F.col("best.col1") >= ratio * F.col("n"), F.lit(False))
    found = stored(vocabulary.join(near, "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
        F.when(led, F.col("best.near")).alias("form"), F.when(led, -F.col("best.col1")).alias("form_n")), "near_words")
    roots = follow_forms(found.where("form is not null"))
    return found.join(roots, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
