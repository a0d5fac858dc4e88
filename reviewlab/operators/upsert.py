"""A Parquet table keyed by one column, extended batch by batch: the latest version wins.

A merge only appends its batch, so it costs what the batch holds and leaves
all earlier files as they are. Readers pick the latest row of each key. A
batch appears whole or not at all, and one that is merged again after a
failure changes nothing that readers see.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reviewlab.session import publish, published


class KeyedTable:
    """Latest row per ``key`` by ``order``; rows with an equal ``order`` are identical copies."""

    def __init__(self, spark: SparkSession, path: str, key: str, order: str):
        self.spark = spark
        self.path = path.rstrip("/")
        self.key = key
        self.order = order

    def exists(self) -> bool:
        return bool(published(self.spark, self.path))

    def versions(self) -> DataFrame:
        """Every row merged so far."""
        return self.spark.read.parquet(*published(self.spark, self.path))

    def read(self) -> DataFrame:
        """The latest row of each key."""
        return self._latest(self.versions())

    def _latest(self, df: DataFrame) -> DataFrame:
        packed = F.struct(*[F.col(c) for c in df.columns])
        return df.groupBy(self.key).agg(F.max_by(packed, F.col(self.order)).alias("__v")).select("__v.*")

    def merge(self, batch: DataFrame) -> None:
        """Add ``batch``; an empty one is a valid batch, too."""
        publish(self.spark, self._latest(batch), f"{self.path}/batch={uuid.uuid4().hex}")

    def compact(self, path: str) -> KeyedTable:
        """Write the latest rows as a new table at ``path``, for readers to move to when batches have piled up."""
        compacted = KeyedTable(self.spark, path, self.key, self.order)
        compacted.merge(self.versions())
        return compacted
