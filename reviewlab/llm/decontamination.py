"""Find benchmark items in training documents, even with some words replaced.

Words are compared through spaced seeds: masks over a short window that
ignore some of its positions, so a replaced word spoils only the seeds that
look at it. The masks are chosen so that no allowed placement of replaced
words spoils all seeds of a passage. Seeds that a document shares with an item
are joined, and the text around each hit is compared word by word with the item.
"""

from __future__ import annotations

import math
import zlib
from collections.abc import Callable, Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reviewlab.llm.hashing import mix, word_hashes
from reviewlab.llm.storage import map_rows, stored

MIN_ITEM_WORDS = 5

#: Masks look at this many words if they can: fewer words bring more chance hits.
SEED_WORDS = 6
#: The most masks for passages of one length.
MOST_MASKS = 16

#: A stretch of text with many hits is cut into pieces whose hits begin within this many times ``reach`` words.
PIECE_REACHES = 8

#: Size of the filter of benchmark seeds that every task holds: 2 MB.
FILTER_BITS = 24

WORDS = pa.list_(pa.int64())
ITEMS = pa.schema([("item_id", pa.int64()), ("item_words", WORDS)])
PASSAGES = pa.schema([("doc_id", pa.int64()), ("first_word", pa.int64()), ("words", WORDS)])
SEEDS = pa.schema([("seed", pa.int64()), ("owner", pa.int64()), ("place", pa.int64())])
FOUND = pa.schema([("doc_id", pa.int64()), ("item_id", pa.int64()), ("similarity", pa.float64()), ("word", pa.int64())])


def seed_masks(length: int, min_similarity: float) -> list[str]:
    """Masks of which at least one fits every allowed change of a passage of ``length`` words.

    1: the word must agree; 0: any word will do. If ``replaced`` words may
    differ, then of ``replaced + whole`` blocks of the passage at least
    ``whole`` agree. There is a mask for every choice of that many blocks;
    choices that differ only in where they begin share one.
    """
    replaced = sum((length - n) / length >= min_similarity for n in range(1, length))

    def n_masks(whole: int) -> int:
        return math.comb(replaced + whole - 1, replaced)

    def words(whole: int) -> int:
        return min(SEED_WORDS, length // (replaced + whole) * whole)

    whole = max((n for n in range(1, length - replaced + 1) if n == 1 or n_masks(n) <= MOST_MASKS),
                key=lambda n: (words(n), -n_masks(n)))
    block = length // (replaced + whole)
    return ["".join("01"[i in (0, *others)] * block for i in range(max(others, default=0) + 1))
            for others in combinations(range(1, replaced + whole), whole - 1)]


def spaced_seeds(words: np.ndarray, mask: str) -> np.ndarray:
    """One hash for each window of the mask's length, over the words that the mask looks at."""
    n = len(words) - len(mask) + 1
    if n <= 0:
        return np.zeros(0, np.uint64)
    total = np.full(n, zlib.crc32(mask.encode()), np.uint64)
    for i, looked_at in enumerate(mask):
        if looked_at == "1":
            total = total * np.uint64(0x9E3779B97F4A7C15) + words[i:i + n]
    return mix(total)


def seed_rows(masks_of: Callable[[int], list[str]], table: np.ndarray | None = None) -> Callable[[int, list[int]], Iterator[tuple]]:
    """(seed, owner, place) of every window of the owner's words and every mask for their number.

    With ``table``, a filter of seeds, only of those that pass it.
    """

    def rows(owner: int, words: list[int]) -> Iterator[tuple]:
        hashes = np.array(words, np.int64).view(np.uint64)
        for mask in masks_of(len(words)):
            seeds = spaced_seeds(hashes, mask)
            places = np.arange(len(seeds)) if table is None else np.flatnonzero(passes(table, seeds))
            for place, seed in zip(places.tolist(), seeds[places].view(np.int64).tolist()):
                yield seed, owner, place

    return rows


def seed_filter(seeds: DataFrame) -> np.ndarray:
    """A Bloom filter of the seeds with two bits for each, as 64-bit words.

    Its size is fixed. With very many benchmark items it lets more through,
    which costs time but no matches.
    """
    low = F.col("seed").bitwiseAND(F.lit((1 << FILTER_BITS) - 1))
    high = F.shiftrightunsigned("seed", 64 - FILTER_BITS)
    bits = seeds.select(F.explode(F.array(low, high)).alias("bit"))
    words = bits.groupBy(F.shiftright("bit", 6).alias("word")).agg(
        F.bit_or(F.expr("shiftleft(1L, int(bit & 63))")).alias("bits")).toPandas()
    table = np.zeros(1 << (FILTER_BITS - 6), np.int64)
    table[words["word"].to_numpy(np.int64)] = words["bits"].to_numpy(np.int64)
    return table.view(np.uint64)


def passes(table: np.ndarray, seeds: np.ndarray) -> np.ndarray:
    low, high = seeds & np.uint64((1 << FILTER_BITS) - 1), seeds >> np.uint64(64 - FILTER_BITS)
    found = np.ones(len(seeds), np.uint64)
    for bit in (low, high):
        found &= table[bit >> np.uint64(6)] >> (bit & np.uint64(63))
    return found.astype(bool)


def candidate_passages(docs: DataFrame, masks: list[str], table: np.ndarray, reach: int) -> DataFrame:
    """The stretches of each document, ``reach`` words to either side, whose seeds pass the filter.

    Their length is bounded, so a text that repeats an item costs no more than its length.
    """

    def start() -> Callable[[int | None, str | None], Iterator[tuple]]:
        def passages(doc_id: int | None, text: str | None) -> Iterator[tuple]:
            words = word_hashes(text or "")
            hit = np.zeros(len(words), bool)
            for mask in masks:
                seeds = spaced_seeds(words, mask)
                hit[:len(seeds)] |= passes(table, seeds)
            places = np.flatnonzero(hit)
            apart = (np.diff(places) > 2 * reach) | (np.diff(places // (PIECE_REACHES * reach)) > 0)
            for group in np.split(places, np.flatnonzero(apart) + 1) if len(places) else ():
                first, end = max(0, group[0] - reach), group[-1] + reach
                yield doc_id, int(first), words[first:end].view(np.int64).tolist()

        return passages

    return map_rows(docs.select("doc_id", "text"), start, PASSAGES)


def compare(passage_words: int, min_similarity: float) -> Callable[..., Iterator[tuple]]:
    """Compares an item with a passage, the item's first word at ``shift``, and yields the best match."""

    def best(doc_id: int | None, first_word: int, words: list[int], item_id: int | None, item_words: list[int],
             shift: int) -> Iterator[tuple]:
        item, text = np.array(item_words), np.array(words)
        begin, end = max(0, -shift), min(len(item), len(text) - shift)
        same = np.zeros(len(item) + 1, np.int64)
        same[begin + 1:end + 1] = item[begin:end] == text[begin + shift:end + shift]
        total, length = np.cumsum(same), min(len(item), passage_words)
        alike = (total[length:] - total[:-length]) / length
        place = int(alike.argmax())
        if alike[place] >= min_similarity:
            yield doc_id, item_id, float(alike[place]), first_word + place + shift

    return best


def find_leaks(docs: DataFrame, benchmark: DataFrame, passage_words: int = 20, min_similarity: float = 0.8) -> DataFrame:
    """(doc_id, item_id, similarity, word) for each document and benchmark item that share a passage.

    They share one if at least ``min_similarity`` of its words agree in place;
    the passage has ``passage_words`` words, or is the whole item if that is
    shorter. ``word`` is where it begins in the document. Items under five
    words, null texts and empty tables match nothing; rows that share an id
    are reported once.
    """
    items = map_rows(benchmark.select("item_id", "text"), lambda: lambda item_id, text: [
        (item_id, word_hashes(text or "").view(np.int64).tolist())], ITEMS)
    items = stored(items.where(F.size("item_words") >= MIN_ITEM_WORDS).withColumn(
        "item", F.monotonically_increasing_id()), "benchmark_items")
    lengths = items.select(F.least(F.size("item_words"), F.lit(passage_words)).alias("n")).distinct().collect()
    masks_by_length = {r["n"]: seed_masks(r["n"], min_similarity) for r in lengths}
    masks = sorted({mask for of_length in masks_by_length.values() for mask in of_length})
    item_seeds = stored(map_rows(items.select("item", "item_words"), lambda: seed_rows(
        lambda n_words: masks_by_length[min(n_words, passage_words)]), SEEDS), "benchmark_seeds")

    table = seed_filter(item_seeds)
    passages = stored(candidate_passages(docs, masks, table, passage_words).withColumn(
        "passage", F.monotonically_increasing_id()), "candidate_passages")
    seeds = map_rows(passages.select("passage", "words"), lambda: seed_rows(lambda n_words: masks, table), SEEDS)
    hits = (seeds.select("seed", F.col("owner").alias("passage"), F.col("place").alias("at"))
            .join(item_seeds.select("seed", F.col("owner").alias("item"), "place"), "seed")
            .select("passage", "item", (F.col("at") - F.col("place")).alias("shift")).distinct())
    pairs = hits.join(passages, "passage").join(items, "item").select(
        "doc_id", "first_word", "words", "item_id", "item_words", "shift")
    found = map_rows(pairs, lambda: compare(passage_words, min_similarity), FOUND)
    return found.groupBy("doc_id", "item_id").agg(
        F.max("similarity").alias("similarity"), F.max_by("word", F.struct("similarity", -F.col("word"))).alias("word"))
