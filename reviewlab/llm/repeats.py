"""Find and remove long passages that occur more than once, byte for byte.

Suffixes are indexed sparsely: of each window of ``length`` bytes only the
suffix that begins with its smallest hash is kept, and equal windows keep
equal suffixes. A batch of texts becomes one sorted suffix array. The index is
a family of such arrays, scanned together with each new batch; two of equal
size merge into the next level. Repeated suffixes then lead to the exact
windows around them, narrowed down from whole stretches to single windows.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from reviewlab.llm.hashing import SubstringHashes
from reviewlab.llm.storage import discard, map_rows, stored

PREFIX = 32
BLOCK = 16
SEGMENT = 1 << 16
PLACE_BITS = np.uint64((1 << 17) - 1)

#: A stretch of windows that keep the same suffix: ``windows`` of them from byte ``start`` on, and where the suffix begins.
STRETCHES = pa.schema([("text_key", pa.int64()), ("start", pa.int64()), ("windows", pa.int32()), ("lead", pa.int32()),
                       ("suffix", pa.int64()), ("stretch", pa.int64())])
BYTES = pa.schema([("suffix", pa.int64()), ("stretch", pa.int64()), ("windows", pa.int32()), ("lead", pa.int32()),
                   ("content", pa.binary())])
PARTS = pa.schema([("stretch", pa.int64()), ("suffix", pa.int64()), ("first", pa.int32()), ("n", pa.int32()),
                   ("core", pa.int64()), ("whole", pa.int64())])
CLEANED = pa.schema([("doc_id", pa.int64()), ("n_bytes", pa.int64()), ("n_removed", pa.int64()), ("n_spans", pa.int64()),
                     ("kept_sha256", pa.string()), ("removed_spans", pa.list_(pa.list_(pa.int64())))])


def window_minima(values: np.ndarray, width: int) -> np.ndarray:
    """The minimum of each window of ``width`` values, from running minima of blocks of that width."""
    n = len(values)
    padded = np.concatenate([values, np.full(-n % width, np.iinfo(values.dtype).max, values.dtype)]).reshape(-1, width)
    ahead = np.minimum.accumulate(padded, axis=1).ravel()
    behind = np.minimum.accumulate(padded[:, ::-1], axis=1)[:, ::-1].ravel()
    return np.minimum(behind[:n - width + 1], ahead[width - 1:n])


def sparse_suffixes(data: bytes, length: int) -> Iterator[tuple[np.ndarray, ...]]:
    """(start, windows, lead, suffix, stretch) arrays that cover every window of ``length`` bytes once."""
    for begin in range(0, len(data) - length + 1, SEGMENT):
        hashes = SubstringHashes(data[begin:begin + SEGMENT + length - 1])
        prefixes = hashes.windows(PREFIX)
        # The place in the low bits makes the leftmost of equal hashes the smallest, and tells where it is.
        ranked = (prefixes & ~PLACE_BITS) | np.arange(len(prefixes), dtype=np.uint64)
        kept = (window_minima(ranked, length - PREFIX + 1) & PLACE_BITS).astype(np.int64)
        starts = np.flatnonzero(np.diff(kept, prepend=-1))
        ends = np.append(starts[1:], len(kept))
        places = kept[starts]
        yield (begin + starts, ends - starts, places - starts, prefixes[places].view(np.int64),
               hashes.of(starts, ends - 1 + length).view(np.int64))


def index_texts(texts: DataFrame, length: int) -> DataFrame:
    """The stretches of every text (text_key, text)."""

    def index(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            columns: list[list[np.ndarray]] = [[np.zeros(0, np.int64)] for _ in STRETCHES]
            for key, text in zip(batch["text_key"].to_pylist(), batch["text"]):
                for found in sparse_suffixes((text.as_py() or "").encode(), length):
                    for column, values in zip(columns, (np.full(len(found[0]), key), *found)):
                        column.append(values)
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.concatenate(c), f.type, safe=False) for c, f in zip(columns, STRETCHES)], schema=STRETCHES)

    return texts.select("text_key", "text").mapInArrow(index, from_arrow_schema(STRETCHES))


@dataclass
class SuffixIndex:
    """Sorted suffix arrays of the batches so far, in levels of doubling size."""

    levels: list[tuple[int, DataFrame]] = field(default_factory=list)
    repeated: list[DataFrame] = field(default_factory=list)
    arrays: list[DataFrame] = field(default_factory=list)

    def add(self, suffixes: DataFrame) -> None:
        """Store a batch as a suffix array, and merge-scan it with all levels for suffixes that they share."""
        batch = stored(suffixes.groupBy("suffix").agg(F.count("*").alias("n")).sortWithinPartitions("suffix"), "suffix_array")
        self.repeated.append(batch.where("n > 1").select("suffix"))
        self.repeated += [batch.select("suffix").join(level.select("suffix"), "suffix") for _, level in self.levels]
        self.levels.append((1, batch))
        self.arrays.append(batch)
        while len(self.levels) > 1 and self.levels[-1][0] == self.levels[-2][0]:
            (size, newer), (_, older) = self.levels.pop(), self.levels.pop()
            merged = older.unionByName(newer).groupBy("suffix").agg(F.sum("n").alias("n")).sortWithinPartitions("suffix")
            self.levels.append((2 * size, stored(merged, "suffix_array")))
            self.arrays.append(self.levels[-1][1])

    def repeated_suffixes(self) -> DataFrame:
        """Every suffix found at two places or more, within a batch or across batches."""
        found = self.repeated[0]
        for more in self.repeated[1:]:
            found = found.union(more)
        return stored(found.distinct(), "repeated_suffixes")


def cut_out(stretches: DataFrame, texts: DataFrame, length: int) -> DataFrame:
    """The bytes under each stretch, read from its text."""
    wanted = stretches.groupBy("text_key").agg(F.collect_list(F.struct("start", "windows", "lead", "suffix", "stretch")).alias("wanted"))

    def slices(text: str, wanted: list[dict]) -> Iterator[tuple]:
        data = text.encode()
        for w in wanted:
            yield w["suffix"], w["stretch"], w["windows"], w["lead"], data[w["start"]:w["start"] + w["windows"] - 1 + length]

    once = texts.join(wanted, "text_key").dropDuplicates(["text_key"])
    return map_rows(once.select("text", "wanted"), lambda: slices, BYTES)


def counted(sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For groups of these sizes, the group of each member and its number within the group."""
    owner = np.repeat(np.arange(len(sizes)), sizes)
    return owner, np.arange(len(owner)) - np.repeat(np.cumsum(sizes) - sizes, sizes)


def hashed_parts(content: DataFrame, length: int, part_of: Callable[[pa.RecordBatch], tuple[np.ndarray, ...]]) -> DataFrame:
    """The PARTS that ``part_of`` names for each batch of stretches, with the hashes of their bytes.

    It gives the part's stretch in the batch, its first window, their number,
    and the first and last byte that all windows of the part have in common.
    """

    def parts(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data = batch["content"].to_pylist()
            hashes = SubstringHashes(b"".join(data))
            begin = np.cumsum([0, *map(len, data)])
            owner, first, n, core_start, core_end = part_of(batch)
            at = begin[owner]
            columns = (batch["stretch"].to_numpy()[owner], batch["suffix"].to_numpy()[owner], first, n,
                       hashes.of(at + core_start, at + core_end).view(np.int64),
                       hashes.of(at + first, at + first + n - 1 + length).view(np.int64))
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type, safe=False) for c, f in zip(columns, PARTS)], schema=PARTS)

    return content.mapInArrow(parts, from_arrow_schema(PARTS))


def cut_blocks(content: DataFrame, length: int) -> DataFrame:
    """Divide stretches into blocks of windows, at the same places before their common suffix."""

    def blocks(batch: pa.RecordBatch) -> tuple[np.ndarray, ...]:
        windows, lead = (batch[c].to_numpy().astype(np.int64) for c in ("windows", "lead"))
        owner, nth = counted(lead // BLOCK - (lead - windows + 1) // BLOCK + 1)
        last = lead[owner] - (lead[owner] // BLOCK - nth) * BLOCK
        first = np.maximum(last - BLOCK + 1, 0)
        return owner, first, np.minimum(last, windows[owner] - 1) - first + 1, last, last - BLOCK + 1 + length

    return hashed_parts(content, length, blocks)


def cut_windows(content: DataFrame, length: int) -> DataFrame:
    """Each window of the blocks listed with the stretches."""

    def windows(batch: pa.RecordBatch) -> tuple[np.ndarray, ...]:
        listed = batch["blocks"]
        of_stretch, _ = counted(np.diff(listed.offsets.to_numpy()))
        blocks = listed.flatten()
        of_block, nth = counted(blocks.field("n").to_numpy().astype(np.int64))
        first = blocks.field("first").to_numpy().astype(np.int64)[of_block] + nth
        return of_stretch[of_block], first, np.ones(len(first), np.int64), first, first + length

    return hashed_parts(content, length, windows)


def repeated_windows(stretches: DataFrame, texts: DataFrame, length: int) -> DataFrame:
    """(text_key, start, end) of bytes under windows that occur at least twice, from stretches whose suffix does.

    Equal stretches are repeated as a whole. The others that share a suffix
    are compared in blocks of windows, and where only the core of a block is
    shared, window by window. Counts are stored before they are joined, so
    that Spark can split the keys that many rows share.
    """
    place, content_of = ["suffix", "stretch"], ["suffix", "core", "whole"]
    kinds = stored(stretches.groupBy(place).agg(
        F.count("*").alias("copies"), F.min(F.struct("text_key", "start", "windows", "lead")).alias("one")), "distinct_stretches")
    mixed = stored(kinds.groupBy("suffix").count().where("count > 1").select("suffix"), "mixed_suffixes")
    content = stored(cut_out(kinds.join(mixed, "suffix").select(*place, "one.*"), texts, length), "stretch_bytes")

    blocks = stored(cut_blocks(content, length), "blocks")
    same = stored(blocks.groupBy(content_of).agg(F.count("*").alias("n")), "equal_blocks")
    whole = blocks.join(same.where("n > 1").select(content_of), content_of, "left_semi")
    unclear = stored(same.groupBy("suffix", "core").agg(F.min("n").alias("least"), F.count("*").alias("kinds"))
                     .where("least = 1 and kinds > 1").select("suffix", "core"), "unclear_blocks")
    chosen = blocks.join(unclear, ["suffix", "core"], "left_semi").groupBy(place).agg(
        F.collect_list(F.struct("first", "n")).alias("blocks"))
    single = stored(cut_windows(content.join(chosen, place), length), "single_windows")
    equal = stored(single.groupBy("suffix", "whole").count().where("count > 1").select("suffix", "whole"), "equal_windows")
    exact = single.join(equal, ["suffix", "whole"], "left_semi")
    found = whole.unionByName(exact).groupBy(place).agg(F.collect_list(F.struct("first", "n")).alias("parts"))

    all_windows = F.array(F.struct(F.lit(0).alias("first"), F.col("windows").alias("n")))
    verdicts = stored(kinds.select(*place, "copies").join(found, place, "left").where("copies > 1 or parts is not null"), "verdicts")
    discard(kinds, mixed, content, blocks, same, unclear, single, equal)
    spans = stretches.join(verdicts, place).select(
        "text_key", "start", F.inline(F.when(F.col("copies") > 1, all_windows).otherwise(F.col("parts"))))
    begin = F.col("start") + F.col("first")
    return spans.select("text_key", begin.alias("start"), (begin + F.col("n") - 1 + length).alias("end"))


def merge_spans(spans: Iterable[dict]) -> list[list[int]]:
    merged: list[list[int]] = []
    for start, end in sorted((s["start"], s["end"]) for s in spans):
        if merged and start <= merged[-1][1]:
            merged[-1][1] = max(end, merged[-1][1])
        else:
            merged.append([start, end])
    return merged


def clean(doc_id: int | None, text: str | None, spans: list[dict] | None) -> Iterator[tuple]:
    """What is left of a text without its repeated spans."""
    data, removed, digest, at = (text or "").encode(), merge_spans(spans or ()), hashlib.sha256(), 0
    for start, end in removed:
        digest.update(data[at:start])
        at = end
    digest.update(data[at:])
    yield doc_id, len(data), sum(e - s for s, e in removed), len(removed), digest.hexdigest(), removed


def text_key() -> Column:
    return F.xxhash64("doc_id", "text", F.col("doc_id").isNull())


def remove_repeats(docs: DataFrame, length: int = 200, n_batches: int = 2) -> DataFrame:
    """One row per document: n_bytes, n_removed, n_spans, kept_sha256 and removed_spans (byte ranges).

    A byte is removed if a string of ``length`` bytes over it also starts
    anywhere else in the texts, overlapping or not. Texts are UTF-8 bytes; a
    null text is empty. Documents enter the index in ``n_batches`` batches.
    """
    texts = docs.select("doc_id", "text").withColumn("text_key", text_key())
    stretches = stored(index_texts(texts, length), "suffix_stretches")
    index = SuffixIndex()
    for number in range(n_batches):
        index.add(stretches.where(F.pmod("text_key", F.lit(n_batches)) == number).select("suffix"))
    repeated = index.repeated_suffixes()
    again = stored(stretches.join(repeated, "suffix"), "repeated_stretches")
    discard(stretches, repeated, *index.arrays)
    spans = repeated_windows(again, texts, length)
    per_text = spans.groupBy("text_key").agg(F.collect_list(F.struct("start", "end")).alias("spans"))
    return map_rows(texts.join(per_text, "text_key", "left").select("doc_id", "text", "spans"), lambda: clean, CLEANED)
