"""Write token sequences to shards in the random order that training reads them.

A keyed permutation gives each sequence its slot in the whole corpus, so no
list of positions is ever shuffled or stored. A shard holds a range of slots
as records of one size: sequence s of a shard begins at s times that size,
and a reader can resume anywhere by seeking.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from reviewlab.llm.feistel import permute_indexes
from reviewlab.llm.storage import stored, to_batch
from reviewlab.llm.tokens import DEFAULT_VOCABULARY, load_encoder, token_ids

#: Closes each record; read as an unsigned 16-bit integer it is one more column, 2573.
RECORD_END = "\r\n"

SEQUENCES = pa.schema([("part", pa.int32()), ("nth", pa.int64()), ("doc_ids", pa.list_(pa.int64())),
                       ("n_tokens", pa.int32()), ("ids_crc32", pa.int64()), ("packed_ids", pa.binary())])


def record_bytes(sequence_tokens: int) -> int:
    return 2 * sequence_tokens + len(RECORD_END)


def cut_sequences(docs: DataFrame, sequence_tokens: int, end_id: int, vocabulary: str) -> DataFrame:
    """Join the documents of each input partition and cut them into full sequences.

    The last sequence of a partition is filled up with ``end_id``. Ids are
    kept compressed, as unsigned 16-bit integers.
    """

    def cut(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, packer, part = load_encoder(vocabulary), zstandard.ZstdCompressor(level=3), TaskContext.get().partitionId()
        if encoder.max_token_value >= 1 << 16:
            raise ValueError("ids of this vocabulary do not fit into 16 bits")
        waiting, owners, nth = np.zeros(0, "<u2"), [], 0

        def sequence(ids: np.ndarray, doc_ids: list[int | None], n_tokens: int) -> tuple:
            raw = ids.tobytes()
            return part, nth, doc_ids, n_tokens, zlib.crc32(raw), packer.compress(raw)

        for batch in batches:
            rows = []
            for doc_id, text in zip(batch["doc_id"].to_pylist(), batch["text"]):
                ids = np.append(token_ids(encoder, text.as_py()), end_id).astype("<u2")
                waiting, owners = np.concatenate([waiting, ids]), [*owners, doc_id]
                full = len(waiting) // sequence_tokens
                for chunk in waiting[:full * sequence_tokens].reshape(full, sequence_tokens):
                    rows.append(sequence(chunk, owners, sequence_tokens))
                    nth, owners = nth + 1, [doc_id]
                waiting = waiting[full * sequence_tokens:]
                owners = owners if len(waiting) else []
            yield to_batch(rows, SEQUENCES)
        if len(waiting):
            filled = np.concatenate([waiting, np.full(sequence_tokens - len(waiting), end_id, "<u2")])
            yield to_batch([sequence(filled, owners, len(waiting))], SEQUENCES)

    return docs.select("doc_id", "text").mapInArrow(cut, from_arrow_schema(SEQUENCES))


def write_training_order(docs: DataFrame, path: str, key: str, sequence_tokens: int = 1024, shard_sequences: int = 8192,
                         end_id: int = 2, vocabulary: str = DEFAULT_VOCABULARY) -> DataFrame:
    """Write the shards to ``path`` and return where each sequence lies.

    One row per sequence: slot, shard, byte_offset, n_tokens (without filling),
    ids_crc32 and doc_ids, the documents it holds tokens of. File part-N holds
    shard N; ``np.fromfile(f, "<u2").reshape(-1, sequence_tokens + 1)[:, :-1]``
    reads it. Null texts are documents of one end token; an empty table gives
    no shards and no rows.
    """
    spark = docs.sparkSession
    sequences = stored(cut_sequences(docs, sequence_tokens, end_id, vocabulary), "token_sequences")
    parts = sequences.groupBy("part").agg(F.count("*").alias("n")).orderBy("part").collect()  # one row per input split
    sizes = [r["n"] for r in parts]
    total = sum(sizes)
    ahead = spark.createDataFrame([(r["part"], sum_before) for r, sum_before in zip(parts, np.cumsum([0, *sizes]).tolist())],
                                  "part int, ahead long")

    @F.pandas_udf("long")
    def slot_of(index: pd.Series) -> pd.Series:
        return pd.Series(permute_indexes(index.to_numpy(), total, key))

    @F.pandas_udf("binary")
    def unpack(packed: pd.Series) -> pd.Series:
        return packed.map(zstandard.ZstdDecompressor().decompress)

    placed = sequences.join(F.broadcast(ahead), "part").withColumn("slot", slot_of(F.col("nth") + F.col("ahead"))).withColumn(
        "shard", F.floor(F.col("slot") / shard_sequences).cast("int"))
    if total:
        n_shards = -(-total // shard_sequences)
        (placed.select("shard", "slot", "packed_ids").repartitionById(n_shards, "shard").sortWithinPartitions("slot")
         .select(unpack("packed_ids").cast("string")).write.text(path, lineSep=RECORD_END))
    return placed.select("slot", "shard", (F.col("slot") % shard_sequences * record_bytes(sequence_tokens)).alias("byte_offset"),
                         "n_tokens", "ids_crc32", "doc_ids")
