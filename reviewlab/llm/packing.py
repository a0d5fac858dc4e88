"""Pack tokenized documents into sequences of a fixed length, as few as possible.

How many pieces have each length is all that a packing depends on, so the
plan is made from at most ``capacity`` counts. First come the sets that some
best packing is proven to contain (Martello and Toth's dominance rules, taken
for all equal pieces at once); best fit then packs what is left. Spark counts
the lengths and looks up the place of each piece in the plan.
"""

from __future__ import annotations

import zlib
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reviewlab.llm.storage import map_rows, stored
from reviewlab.llm.tokens import DEFAULT_VOCABULARY, load_encoder, token_ids

PIECES = pa.schema([("doc_id", pa.int64()), ("piece", pa.int32()), ("start", pa.int64()), ("length", pa.int64()),
                    ("ids_crc32", pa.int64())])
PLAN = "length long, first_rank long, end_rank long, per_bin long, first_bin long, bin_offset long"


@dataclass(frozen=True)
class Placement:
    """``n`` pieces of one length, ``per_bin`` in each bin from ``first_bin`` on, starting at ``offset``."""

    length: int
    first_rank: int
    n: int
    per_bin: int
    first_bin: int
    offset: int


class Packing:
    """Packs counted lengths into bins, many equal pieces at a time."""

    def __init__(self, counts: dict[int, int], capacity: int):
        self.capacity = capacity
        self.left = {length: n for length, n in counts.items() if n}
        self.packed = dict.fromkeys(counts, 0)
        self.n_bins = 0
        self.placements: list[Placement] = []

    def _put(self, length: int, n: int, per_bin: int, first_bin: int, offset: int) -> None:
        self.placements.append(Placement(length, self.packed[length], n, per_bin, first_bin, offset))
        self.packed[length] += n
        self.left[length] -= n
        if not self.left[length]:
            del self.left[length]

    def _fix(self, length: int, partner: int | None) -> None:
        """Close as many bins as there are pieces for, each with ``length`` and ``partner``."""
        if partner is None:
            n = self.left[length]
            self._put(length, n, 1, self.n_bins, 0)
        elif partner == length:
            n = self.left[length] // 2
            self._put(length, 2 * n, 2, self.n_bins, 0)
        else:
            n = min(self.left[length], self.left[partner])
            self._put(length, n, 1, self.n_bins, 0)
            self._put(partner, n, 1, self.n_bins, length)
        self.n_bins += n

    def _smallest_others(self, length: int, n: int) -> list[int]:
        """The ``n`` smallest pieces left besides one of ``length``."""
        found: list[int] = []
        for other in sorted(self.left):
            found += [other] * min(self.left[other] - (other == length), n)
            if len(found) >= n:
                break
        return found[:n]

    def _largest_pair(self, length: int, room: int) -> int:
        """The largest total of two other pieces that fit into ``room``."""
        sizes, best = sorted(s for s in self.left if self.left[s] > (s == length)), 0
        low, high = 0, len(sizes) - 1
        while low <= high:
            total = sizes[low] + sizes[high]
            if total > room:
                high -= 1
                continue
            if low < high or self.left[sizes[low]] - (sizes[low] == length) > 1:
                best = max(best, total)
            low += 1
        return best

    def reduce(self) -> None:
        """Close bins whose contents dominate every other choice for their largest piece.

        A piece with its best partner dominates if no other set that fits
        beside the piece is larger than that partner: swapping the partner for
        such a set never costs a bin.
        """
        changed = True
        while changed:
            changed = False
            for length in sorted(self.left, reverse=True):
                if length not in self.left:
                    continue
                room = self.capacity - length
                others = self._smallest_others(length, 3)
                partner = max((s for s in self.left if s <= room and self.left[s] > (s == length)), default=None)
                alone = partner is None
                exact = partner == room
                no_pair = sum(others[:2]) > room or len(others) < 2
                no_triple = sum(others) > room or len(others) < 3
                if alone or exact or no_pair or no_triple and self._largest_pair(length, room) <= partner:
                    self._fix(length, partner)
                    changed = True

    def best_fit(self) -> None:
        """Put each remaining piece, longest first, into the fullest bin that has room for it."""
        open_bins: dict[int, list[tuple[int, int]]] = {}  # room left: (first bin, number of bins)
        for length in sorted(self.left, reverse=True):
            while length in self.left:
                n = self.left[length]
                room = min((r for r in open_bins if r >= length), default=None)
                if room is None:
                    room, per_bin = self.capacity, self.capacity // length
                    first, n_bins = self.n_bins, -(-n // per_bin)
                    self.n_bins += n_bins
                else:
                    per_bin = room // length
                    first, n_bins = open_bins[room].pop()
                    if not open_bins[room]:
                        del open_bins[room]
                full = min(n_bins, n // per_bin)
                if full:
                    self._put(length, full * per_bin, per_bin, first, self.capacity - room)
                    open_bins.setdefault(room - per_bin * length, []).append((first, full))
                rest = min(n - full * per_bin, per_bin) if full < n_bins else 0
                if rest:
                    self._put(length, rest, rest, first + full, self.capacity - room)
                    open_bins.setdefault(room - rest * length, []).append((first + full, 1))
                unused = n_bins - full - bool(rest)
                if unused:
                    open_bins.setdefault(room, []).append((first + full + bool(rest), unused))


def plan_packing(counts: dict[int, int], capacity: int) -> list[Placement]:
    """Where every piece goes, given how many pieces there are of each length up to ``capacity``."""
    packing = Packing(counts, capacity)
    packing.reduce()
    packing.best_fit()
    return packing.placements


def cut_into_pieces(docs: DataFrame, capacity: int, end_id: int, vocabulary: str) -> DataFrame:
    """Tokenize whole texts, append ``end_id``, and cut the documents that exceed ``capacity``."""

    def start() -> Callable[[int | None, str | None], Iterator[tuple]]:
        encoder = load_encoder(vocabulary)

        def pieces(doc_id: int | None, text: str | None) -> Iterator[tuple]:
            ids = np.append(token_ids(encoder, text), end_id).astype("<u4")
            for piece, end in enumerate(range(len(ids), 0, -capacity)[::-1]):
                begin = max(0, end - capacity)
                yield doc_id, piece, begin, end - begin, zlib.crc32(ids[begin:end].tobytes())

        return pieces

    return map_rows(docs.select("doc_id", "text"), start, PIECES)


def pack_documents(docs: DataFrame, capacity: int = 1024, end_id: int = 2, lanes: int = 256,
                   vocabulary: str = DEFAULT_VOCABULARY) -> DataFrame:
    """One row per piece: doc_id, piece, start, length, ids_crc32, sequence_id and offset.

    Only documents longer than ``capacity`` are cut; their first piece may be
    shorter. A null or empty text is a document of one token, its end. Rows
    that share a doc_id, or have none, are documents of their own. Columns
    besides doc_id and text are ignored. Pieces of one length are numbered in
    ``lanes`` lanes, so that a length common to many rows is no single task's
    work.
    """
    spark = docs.sparkSession
    pieces = stored(cut_into_pieces(docs, capacity, end_id, vocabulary), "pieces").withColumn(
        "lane", F.pmod(F.xxhash64("doc_id", "piece"), F.lit(lanes)))
    in_lane = Window.partitionBy("length", "lane").orderBy("doc_id", "piece", "ids_crc32")
    before = Window.partitionBy("length").orderBy("lane").rowsBetween(Window.unboundedPreceding, -1)
    lane_sizes = pieces.groupBy("length", "lane").count()
    lane_starts = lane_sizes.select("length", "lane", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("ahead"))
    counts = {r["length"]: r["n"] for r in pieces.groupBy("length").agg(F.count("*").alias("n")).collect()}
    placements = plan_packing(counts, capacity)
    plan = spark.createDataFrame(
        [(p.length, p.first_rank, p.first_rank + p.n, p.per_bin, p.first_bin, p.offset) for p in placements], PLAN)

    ranked = (pieces.withColumn("place", F.row_number().over(in_lane) - 1).join(lane_starts, ["length", "lane"])
              .withColumn("rank", F.col("place") + F.col("ahead")))
    nth = F.col("rank") - F.col("first_rank")
    return (ranked.join(F.broadcast(plan), "length")
            .where((F.col("rank") >= F.col("first_rank")) & (F.col("rank") < F.col("end_rank")))
            .select("doc_id", "piece", "start", "length", "ids_crc32",
                    (F.col("first_bin") + F.floor(nth / F.col("per_bin"))).alias("sequence_id"),
                    (F.col("bin_offset") + nth % F.col("per_bin") * F.col("length")).alias("offset")))
