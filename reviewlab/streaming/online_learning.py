"""A logistic regression that learns from a stream and can be used after every batch.

Each weight is kept with its precision, which says how much the reviews so
far have settled it. A new batch moves the weights to where they explain its
reviews best while keeping close to what is settled, so earlier reviews are
never read again. Words are hashed into a fixed number of slots, which bounds
the model whatever words arrive.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from reviewlab.operators.models import persist
from reviewlab.plans.recipes import HOLDOUT_10, NEGATIVE, POSITIVE
from reviewlab.session import path_exists, publish, published
from reviewlab.sources import reviews as rv

N_SLOTS = 1 << 16
PRIOR_PRECISION = 0.1
STEPS_PER_BATCH = 12


def slots_of(tokens: str) -> Column:
    """The slots of the different words, and one more slot that every review has."""
    return F.array_append(F.array_distinct(F.transform(tokens, lambda t: F.pmod(F.xxhash64(t), F.lit(N_SLOTS)).cast("int"))), N_SLOTS)


@dataclass
class Slots:
    """The slots of several reviews in one array; each review's features have length 1 together."""

    flat: np.ndarray
    lengths: np.ndarray

    @classmethod
    def read(cls, column: pa.ListArray) -> Slots:
        return cls(column.flatten().to_numpy(zero_copy_only=False), column.value_lengths().to_numpy(zero_copy_only=False))

    def probabilities(self, weights: np.ndarray) -> np.ndarray:
        if not len(self.lengths):
            return np.zeros(0)
        sums = np.add.reduceat(weights[self.flat], np.cumsum(self.lengths) - self.lengths)
        return 1 / (1 + np.exp(-np.clip(sums / np.sqrt(self.lengths), -30, 30)))

    def add_up(self, values: np.ndarray) -> np.ndarray:
        """The sum of each slot's reviews' ``values``."""
        return np.bincount(self.flat, np.repeat(values, self.lengths), N_SLOTS + 1)


def slot_sums(rows: DataFrame, weights: np.ndarray) -> np.ndarray:
    """For each slot of ``rows`` (slots, positive): gradient and curvature of the loss, and number of reviews.

    Tasks add up their rows first; what reaches the driver is bounded by the
    number of slots.
    """
    names = ["gradient", "curvature", "n"]

    def add(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((3, N_SLOTS + 1))
        for batch in batches:
            slots, positive = Slots.read(batch["slots"]), batch["positive"].to_numpy(zero_copy_only=False)
            p = slots.probabilities(weights)
            total += [slots.add_up(v) for v in ((p - positive) / np.sqrt(slots.lengths), p * (1 - p) / slots.lengths, np.ones(len(p)))]
        used = np.flatnonzero(total[2])
        yield pa.RecordBatch.from_arrays([pa.array(used), *map(pa.array, total[:, used])], ["slot", *names])

    sums = rows.mapInArrow(add, "slot long, gradient double, curvature double, n double").groupBy("slot").agg(
        *[F.sum(name).alias(name) for name in names]).toPandas()
    total = np.zeros((3, N_SLOTS + 1))
    total[:, sums["slot"]] = sums[names].to_numpy().T
    return total


class OnlineRegression:
    """The model stored at ``path``, one folder for each batch that it learned from."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")

    def state(self) -> tuple[np.ndarray, np.ndarray]:
        """Weights and their precisions after the latest batch."""
        weights, precision = np.zeros(N_SLOTS + 1), np.full(N_SLOTS + 1, PRIOR_PRECISION)
        batches = published(self.spark, self.path)
        if batches:
            stored = self.spark.read.parquet(max(batches)).toPandas()
            weights[stored["slot"]], precision[stored["slot"]] = stored["weight"], stored["precision"]
        return weights, precision

    def learn(self, reviews: DataFrame, batch_id: int) -> None:
        """Take in rated reviews outside the holdout; a batch that is already part of the model changes nothing."""
        folder = f"{self.path}/batch={batch_id:012d}"
        if path_exists(self.spark, folder):
            return
        documents = rv.training_documents(reviews).where(~F.col("bucket").isin(HOLDOUT_10))
        rows = persist(documents.select(slots_of("tokens").alias("slots"), (F.col("label") == POSITIVE).cast("double").alias("positive")))
        settled, precision = self.state()
        weights, ahead, pace = settled, settled, 1.0
        try:
            for _ in range(STEPS_PER_BATCH):
                gradient, curvature, n = slot_sums(rows, ahead)
                # A review's curvature is at most 1/4 in each slot, so this step never overshoots.
                stepped = ahead - (gradient + precision * (ahead - settled)) / (n / 4 + precision)
                next_pace = (1 + np.sqrt(1 + 4 * pace ** 2)) / 2
                ahead = stepped + (pace - 1) / next_pace * (stepped - weights)
                weights, pace = stepped, next_pace
        finally:
            rows.unpersist()
        precision = precision + curvature
        known = np.flatnonzero(precision > PRIOR_PRECISION)
        table = pa.table({"slot": known, "weight": weights[known], "precision": precision[known]})
        publish(self.spark, self.spark.createDataFrame(table, "slot long, weight double, precision double").coalesce(1), folder)

    def predict(self, documents: DataFrame) -> DataFrame:
        """(review_id, predicted_label, prob_positive) for ``documents`` (review_id, tokens)."""
        weights, _ = self.state()

        def score(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                yield pa.RecordBatch.from_arrays([batch["review_id"], pa.array(Slots.read(batch["slots"]).probabilities(weights))],
                                                 ["review_id", "prob_positive"])

        scored = documents.select("review_id", slots_of("tokens").alias("slots")).mapInArrow(score, "review_id long, prob_positive double")
        label = F.when(F.col("prob_positive") > 0.5, POSITIVE).otherwise(NEGATIVE)
        return scored.select("review_id", label.alias("predicted_label"), "prob_positive")


def learn_from_stream(stream: DataFrame, path: str, checkpoint_path: str) -> StreamingQuery:
    """Keep the model at ``path`` learning from a stream of rated reviews; both paths belong together."""
    model = OnlineRegression(stream.sparkSession, path)
    return (stream.writeStream.foreachBatch(model.learn)
            .option("checkpointLocation", checkpoint_path).trigger(availableNow=True).start())


def holdout_predictions(model: OnlineRegression, rated: DataFrame) -> DataFrame:
    """How the model judges the rated reviews that it never learns from."""
    return model.predict(rv.training_documents(rated).where(F.col("bucket").isin(HOLDOUT_10)))
