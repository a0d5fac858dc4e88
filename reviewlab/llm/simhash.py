"""Near-duplicate texts by SimHash: fingerprints that differ in a few bits at most are linked.

A fingerprint is cut into blocks. Two fingerprints that differ in at most d
bits differ in at most d blocks, so they agree on all others: each choice of
blocks to agree on is one join key, and links are verified within a key.
"""

from __future__ import annotations

import itertools
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reviewlab.llm.graph import connected_components
from reviewlab.llm.storage import map_rows, stored

BITS = 64
HASH_SEED = 42
FINGERPRINTS = pa.schema([("doc_id", pa.int64()), ("bits", pa.int64())])
LINKS = pa.schema([("a", pa.int64()), ("b", pa.int64())])


def fingerprint(text: str | None, shingle_words: int) -> int:
    """A bit is 1 if it is set in over half of the shingles' hashes; without words all are 0."""
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    starts = np.concatenate([[0], ends[:-1] + 1])
    n = max(1, len(words) - shingle_words + 1)
    hash_of = xxhash.xxh64_intdigest
    spans = zip(starts[:n].tolist(), ends[min(shingle_words, len(words)) - 1:].tolist())
    hashes = np.fromiter((hash_of(joined[s:e], HASH_SEED) for s, e in spans), np.uint64, n)
    ones = np.zeros(BITS, np.int64)
    for part in np.split(hashes, range(65536, n, 65536)):
        ones += np.unpackbits(part.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, dtype=np.int64)
    return int(np.packbits(2 * ones > n, bitorder="little").view(np.int64)[0])


def add_fingerprints(docs: DataFrame, shingle_words: int) -> DataFrame:
    """(doc_id, bits) for every row of ``docs``; ``bits`` holds the 64 bits as a signed long."""

    def start() -> Callable[[int | None, str | None], Iterator[tuple]]:
        return lambda doc_id, text: [(doc_id, fingerprint(text, shingle_words))]

    return map_rows(docs.select("doc_id", "text"), start, FINGERPRINTS)


def block_masks(n_blocks: int, max_bits: int) -> list[int]:
    """Signed masks of every choice of ``n_blocks - max_bits`` blocks."""
    edges = [BITS * i // n_blocks for i in range(n_blocks + 1)]
    blocks = [(1 << b) - (1 << a) for a, b in itertools.pairwise(edges)]
    masks = [sum(chosen) for chosen in itertools.combinations(blocks, n_blocks - max_bits)]
    return [m - (1 << BITS) if m >> (BITS - 1) else m for m in masks]


def link_close(members: list[int], max_bits: int) -> Iterator[tuple[int, int]]:
    """Link each fingerprint to the smallest one that it reaches within ``members``."""
    left = np.unique(np.array(members, np.int64))
    while len(left):
        root, left = int(left[0]), left[1:]
        reached = [root]
        while reached and len(left):
            near = np.bitwise_count((left ^ reached.pop()).view(np.uint64)) <= max_bits
            found, left = left[near].tolist(), left[~near]
            yield from ((root, other) for other in found)
            reached.extend(found)


def link_fingerprints(bits: DataFrame, max_bits: int, n_blocks: int, group_size: int) -> DataFrame:
    """Links (a, b) that connect exactly the distinct ``bits`` that close pairs connect.

    A key shared by more than about ``group_size`` fingerprints is dealt out
    in parts, and each two parts are compared in a group of their own.
    """
    keys = F.array(*[F.struct(F.lit(i).alias("mask"), F.col("bits").bitwiseAND(F.lit(m)).alias("key"))
                     for i, m in enumerate(block_masks(n_blocks, max_bits))])
    keyed = bits.select("bits", F.inline(keys))
    shared = keyed.groupBy("mask", "key").count().where("count > 1").select(
        "mask", "key", F.ceil(F.col("count") / group_size).cast("int").alias("parts"))
    part = F.pmod(F.xxhash64("bits"), F.col("parts")).cast("int")
    with_part = F.transform(F.sequence(F.lit(0), F.col("parts") - 1),
                            lambda other: F.struct(F.least(part, other).alias("p"), F.greatest(part, other).alias("q")))
    groups = (keyed.join(shared, ["mask", "key"]).select("mask", "key", "bits", F.inline(with_part))
              .groupBy("mask", "key", "p", "q").agg(F.collect_list("bits").alias("members")).select("members"))
    return map_rows(groups, lambda: lambda members: link_close(members, max_bits), LINKS)


def near_duplicates(docs: DataFrame, shingle_words: int = 3, max_bits: int = 3, n_blocks: int = 6,
                    group_size: int = 1000) -> DataFrame:
    """doc_id, fingerprint (16 hex digits) and component_id (the smallest doc_id reachable) for every row.

    Null and empty texts have the fingerprint zero and are linked like any
    others. Rows without a doc_id take part but lend no component their id.
    """
    rows = stored(add_fingerprints(docs, shingle_words), "fingerprints")
    distinct = stored(rows.groupBy("bits").agg(F.min("doc_id").alias("first_id")), "distinct_fingerprints")
    roots = connected_components(link_fingerprints(distinct, max_bits, n_blocks, group_size))
    rooted = distinct.join(roots.withColumnRenamed("node", "bits"), "bits", "left").withColumn(
        "root", F.coalesce("root", "bits"))
    components = rooted.groupBy("root").agg(F.min("first_id").alias("component_id"))
    by_bits = rooted.join(components, "root").select("bits", "component_id")
    return rows.join(by_bits, "bits").select(
        "doc_id", F.lower(F.lpad(F.hex("bits"), 16, "0")).alias("fingerprint"), "component_id")
