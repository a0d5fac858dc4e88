"""Alerts on restaurants whose reviews turn negative, kept right by late reviews and restarts.

The stream keeps the first version of each review, without its text. Alerts
follow from these alone, so neither the order of arrival nor a repeated batch
changes them, and a late review corrects the alerts that it affects.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from reviewlab.functions.ratings import is_valid_rating
from reviewlab.operators.upsert import KeyedTable
from reviewlab.plans.recipes import materialize

BLOCK_REVIEWS = 100_000


def first_versions(spark: SparkSession, path: str) -> KeyedTable:
    """The earliest version of each review: the one of greatest ``earliness``."""
    return KeyedTable(spark, path, "review_id", "earliness")


def watch_ratings(stream: DataFrame, path: str, checkpoint_path: str) -> StreamingQuery:
    """Keep the table at ``path`` current from a stream of rated reviews."""
    table = first_versions(stream.sparkSession, path)
    rows = stream.select("review_id", "restaurant_id", "rating", "crawled_at", (-F.unix_micros("crawled_at")).alias("earliness"))
    return (rows.writeStream.foreachBatch(lambda batch, _: table.merge(batch))
            .option("checkpointLocation", checkpoint_path).trigger(availableNow=True).start())


def in_order(reviews: DataFrame, block_reviews: int) -> DataFrame:
    """``reviews`` with ``place``, their number within the restaurant from 0, and ``block``.

    Rows are sorted in ranges and counted by range, so that no task holds all
    reviews of a busy restaurant.
    """
    order = ["crawled_at", "review_id"]
    ranges = materialize(reviews.repartitionByRange("restaurant_id", *order).withColumn("part", F.spark_partition_id()))
    earlier = Window.partitionBy("restaurant_id").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    before = ranges.groupBy("restaurant_id", "part").agg(F.count("*").alias("n")).select(
        "restaurant_id", "part", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before"))
    within = F.row_number().over(Window.partitionBy("restaurant_id", "part").orderBy(*order)) - 1
    placed = ranges.withColumn("within", within).join(before, ["restaurant_id", "part"]).withColumn("place", F.col("before") + F.col("within"))
    return placed.withColumn("block", F.floor(F.col("place") / block_reviews)).drop("part", "within", "before")


def turn_alerts(reviews: DataFrame, latest: int = 10, opens_at: int = 7, closes_at: int = 5, block_reviews: int = BLOCK_REVIEWS) -> DataFrame:
    """(restaurant_id, opened_by, opened_at, closed_at) for each time that a restaurant's reviews turned negative.

    ``reviews`` is (review_id, restaurant_id, rating, crawled_at). An alert
    opens when at least ``opens_at`` of the ``latest`` reviews are negative and
    closes when at most ``closes_at`` are. Reviews without a valid rating or
    a restaurant do not count.
    """
    counted = reviews.where(is_valid_rating("rating") & F.col("restaurant_id").isNotNull()).select(
        "restaurant_id", "review_id", "crawled_at", (F.col("rating") <= "3").cast("int").alias("negative"))
    placed = in_order(counted, block_reviews)
    # The last reviews of a block also go before the next one, which looks back on them.
    next_too = F.col("place") % block_reviews > block_reviews - latest
    seen_by = F.explode(F.when(next_too, F.array("block", F.col("block") + 1)).otherwise(F.array("block")))
    shown = placed.withColumn("own", F.col("block")).withColumn("block", seen_by)

    block = Window.partitionBy("restaurant_id", "block")
    n_negative = F.sum("negative").over(block.orderBy("place").rowsBetween(1 - latest, 0))
    turns = materialize(shown.withColumn("n_negative", n_negative).where((F.col("own") == F.col("block")) & (F.col("place") >= latest - 1)).select(
        "restaurant_id", "block", "place", "review_id", "crawled_at",
        F.when(F.col("n_negative") >= opens_at, True).when(F.col("n_negative") <= closes_at, False).alias("alarm")).where("alarm is not null"))

    blocks = Window.partitionBy("restaurant_id").orderBy("block")
    around = turns.groupBy("restaurant_id", "block").agg(
        F.max_by("alarm", "place").alias("last"), F.min(F.when(~F.col("alarm"), F.col("crawled_at"))).alias("calm")).select(
        "restaurant_id", "block", F.lag("last").over(blocks).alias("alarm_before"),
        F.min("calm").over(Window.partitionBy("restaurant_id").orderBy(F.desc("block")).rowsBetween(Window.unboundedPreceding, -1)).alias("calm_after"))
    calm_next = F.min(F.when(~F.col("alarm"), F.col("crawled_at"))).over(
        block.orderBy(F.desc("place")).rowsBetween(Window.unboundedPreceding, -1))
    return (turns.withColumn("before", F.lag("alarm").over(block.orderBy("place"))).withColumn("calm_next", calm_next)
            .join(around, ["restaurant_id", "block"])
            .where(F.col("alarm") & ~F.coalesce("before", "alarm_before", F.lit(False)))
            .select("restaurant_id", F.col("review_id").alias("opened_by"), F.col("crawled_at").alias("opened_at"),
                    F.coalesce("calm_next", "calm_after").alias("closed_at")))
