"""Structured Streaming jobs over the review feeds.

Both jobs read the feed as a file stream, keep their progress in a
checkpoint folder and write through ``foreachBatch`` into a table keyed by
``review_id`` whose merge is idempotent, so a batch replayed after a restart
changes nothing. No watermark is used: a late row is never dropped.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from reviewlab.functions.ratings import is_valid_rating
from reviewlab.operators.models import FittedModel
from reviewlab.operators.upsert import KeyedTable
from reviewlab.plans.recipes import score_with_nb
from reviewlab.sources import reviews as rv

STATE_STORE = "spark.sql.streaming.stateStore.providerClass"


def read_feed_stream(spark: SparkSession, folder: str, schema, files_per_batch: int | None = None) -> DataFrame:
    """A Parquet folder read as a stream, files taken in arrival (modification time) order."""
    reader = spark.readStream.schema(schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(folder)


def ingest_rated_stream(stream: DataFrame, curated_path: str, quarantine_path: str, checkpoint_path: str) -> StreamingQuery:
    """Upsert each rated batch into the curated table; copy bad-rating versions to quarantine.

    The curated table keeps, per review, the version with the greatest
    ``crawled_at`` however late it arrives. Quarantine rows of a batch go to
    their own ``batch_id`` folder, overwritten on replay.
    """
    spark = stream.sparkSession
    curated = KeyedTable(spark, curated_path, "review_id", "crawled_at")

    def merge_batch(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        try:
            bad = batch.where(~is_valid_rating("rating")).dropDuplicates(["review_id", "crawled_at"])
            bad.write.mode("overwrite").parquet(f"{quarantine_path}/batch_id={batch_id}")
            curated.merge(batch)
        finally:
            batch.unpersist()

    return (stream.writeStream.foreachBatch(merge_batch).option("checkpointLocation", checkpoint_path)
            .trigger(availableNow=True).start())


def score_unrated_stream(stream: DataFrame, model: FittedModel, sink_path: str,
                         checkpoint_path: str) -> StreamingQuery:
    """Score each newly seen unrated review once and add it to a sink keyed by ``review_id``.

    Re-delivered copies, however late, are recognised by the ids in the
    stream's state, so a batch costs what it holds and reads no history. The
    state lies in RocksDB and outgrows no executor's memory. The model is
    fitted before the stream starts.
    """
    spark = stream.sparkSession
    sink = KeyedTable(spark, sink_path, "review_id", "posted_at")

    def score_batch(batch: DataFrame, batch_id: int) -> None:
        sink.merge(score_with_nb(model, rv.with_tokens(batch), ["review_id", "posted_at"]).select(
            "review_id", "posted_at", "predicted_label", "margin"))

    unique = stream.select("review_id", "posted_at", "text").dropDuplicates(["review_id"])
    with rocksdb_state(spark):
        return (unique.writeStream.foreachBatch(score_batch).option("checkpointLocation", checkpoint_path)
                .trigger(availableNow=True).start())


@contextmanager
def rocksdb_state(spark: SparkSession) -> Iterator[None]:
    """Streams started inside keep their state in RocksDB."""
    before = spark.conf.get(STATE_STORE, None)
    spark.conf.set(STATE_STORE, "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider")
    try:
        yield
    finally:
        if before is None:
            spark.conf.unset(STATE_STORE)
        else:
            spark.conf.set(STATE_STORE, before)


def quarantined_versions(spark: SparkSession, quarantine_path: str) -> DataFrame:
    """All quarantined versions, one row per ``(review_id, crawled_at)``."""
    return spark.read.parquet(quarantine_path).drop("batch_id").dropDuplicates(["review_id", "crawled_at"])


def select_curated(df: DataFrame) -> DataFrame:
    return df.select(*rv.CURATED_COLUMNS)
