"""Naive Bayes from signed counts, which a review's old version is taken back from when it is edited.

The model is a function of sums: how often each term occurs in the reviews of
each label, in how many reviews, and how many reviews there are. A new version
adds its counts with sign +1 and the version it replaces is added once more
with sign -1, so the sums always equal those of the current reviews, and no
text is read twice.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reviewlab.functions.ratings import binarize_rating, is_valid_rating
from reviewlab.operators.new_rows import KEYS_PER_WORD, MAX_WORDS, key_filter, probably_in
from reviewlab.session import move, published
from reviewlab.sources import reviews as rv

NEGATIVE, POSITIVE = "0", "1"
VOCABULARY_SIZE, MIN_REVIEWS = 10_000, 5


def label_of(rating: str) -> Column:
    """The sentiment of a valid rating, null for others."""
    return F.when(is_valid_rating(rating), binarize_rating(rating))


def signed_counts(rows: DataFrame, groups: list[str] | None = None) -> DataFrame:
    """(groups..., label, term, n, n_reviews) of ``rows`` (groups..., sign, label, tokens).

    The row with term null counts reviews. Rows without a label count nothing.
    Counts combine before the shuffle, so frequent terms cost one row per task.
    """
    groups = groups or []

    def entry(term: Column, n: int, reviews: int) -> Column:
        return F.struct(term.alias("term"), F.lit(n).alias("n"), F.lit(reviews).alias("n_reviews"))

    entries = F.concat(F.transform("tokens", lambda t: entry(t, 1, 0)), F.transform(F.array_distinct("tokens"), lambda t: entry(t, 0, 1)),
                       F.array(entry(F.lit(None).cast("string"), 0, 1)))
    exploded = rows.where(F.col("label").isNotNull()).select(*groups, "sign", "label", F.explode(entries).alias("e"))
    return exploded.groupBy(*groups, "label", "e.term").agg(
        F.sum(F.col("sign") * F.col("e.n")).alias("n"), F.sum(F.col("sign") * F.col("e.n_reviews")).alias("n_reviews"))


def reviews_by_label(counts: DataFrame) -> dict[str, int]:
    rows = counts.where(F.col("term").isNull()).groupBy("label").agg(F.sum("n_reviews").alias("n")).collect()
    return {row["label"]: int(row["n"]) for row in rows if row["n"]}


def model_table(counts: DataFrame, reviews: dict[str, int], vocab_size: int = VOCABULARY_SIZE, min_reviews: int = MIN_REVIEWS) -> DataFrame:
    """(label, term, term_count, log_prior, log_likelihood) of the model that ``counts`` add up to.

    ``reviews`` is ``reviews_by_label(counts)``. The vocabulary holds the most
    frequent terms found in enough reviews, ties by term; smoothing is 1.
    """
    totals = [F.sum(F.when(F.col("label") == label, F.col("n")).otherwise(0)).alias(f"n_{label}") for label in (NEGATIVE, POSITIVE)]
    vocabulary = (counts.where(F.col("term").isNotNull()).groupBy("term")
                  .agg(F.sum("n_reviews").alias("n_reviews"), F.sum("n").alias("n"), *totals)
                  .where(F.col("n_reviews") >= min_reviews).orderBy(F.desc("n"), "term").limit(vocab_size))
    everything = Window.partitionBy()  # the vocabulary is bounded
    known = sum(reviews.values())
    labels = [F.struct(F.lit(label).alias("label"), F.col(f"n_{label}").alias("term_count"),
                       F.log(F.lit((reviews.get(label, 0) + 1) / (known + 2))).alias("log_prior"),
                       F.log((F.col(f"n_{label}") + 1) / (F.sum(f"n_{label}").over(everything) + F.count("*").over(everything)))
                       .alias("log_likelihood")) for label in sorted(reviews) or [NEGATIVE]]
    return vocabulary.select("term", *[label.alias(f"l{i}") for i, label in enumerate(labels)]).select(
        "term", F.inline(F.array(*[F.col(f"l{i}") for i in range(len(labels))]))).select(
        "label", "term", "term_count", "log_prior", "log_likelihood")


def margin_weights(model: DataFrame) -> DataFrame:
    """(term, weight): what each occurrence of a term adds to the margin of positive over negative."""
    signed = F.when(F.col("label") == POSITIVE, F.col("log_likelihood")).otherwise(-F.col("log_likelihood"))
    return model.groupBy("term").agg(F.sum(signed).alias("weight"))


class SentimentCounts:
    """A stored model of sentiment that batches of rated reviews update, in any order and however often.

    Each merge adds one folder with the versions that it took in and the
    counts that they changed. The folder appears whole or not at all, and
    versions that are not newer than the stored ones change nothing, so a
    batch may be merged again after a failure.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")

    def _parts(self, name: str) -> DataFrame:
        return self.spark.read.parquet(*[f"{batch}/{name}" for batch in published(self.spark, self.path)])

    def merge(self, batch: DataFrame) -> None:
        """Take in rated reviews (review_id, rating, text, crawled_at), copies and old versions included."""
        latest = rv.latest_per_key(batch.select("review_id", "rating", "text", "crawled_at"))
        arrived = rv.with_tokens(latest).select("review_id", "crawled_at", label_of("rating").alias("label"), "tokens").persist()
        aside = f"{self.path}/_unfinished_{uuid.uuid4().hex}"
        try:
            self._changes(arrived).write.parquet(f"{aside}/changes")
        finally:
            arrived.unpersist()
        changes = self.spark.read.parquet(f"{aside}/changes")
        signed_counts(changes).where("n <> 0 or n_reviews <> 0").write.parquet(f"{aside}/counts")
        move(self.spark, aside, f"{self.path}/batch={uuid.uuid4().hex}")

    def _changes(self, arrived: DataFrame) -> DataFrame:
        """The versions that are new, and with sign -1 those that they replace."""
        new = arrived.withColumn("sign", F.lit(1))
        if not published(self.spark, self.path):
            return new
        stored = self._stored_versions(arrived)
        times = stored.select("review_id", F.col("crawled_at").alias("stored_at"))
        new = new.join(times, "review_id", "left").where("stored_at is null or crawled_at > stored_at").drop("stored_at")
        times = arrived.select("review_id", F.col("crawled_at").alias("arrived_at"))
        replaced = stored.join(times, "review_id").where("crawled_at < arrived_at").drop("arrived_at")
        return new.unionByName(replaced.withColumn("sign", F.lit(-1)))

    def _stored_versions(self, arrived: DataFrame) -> DataFrame:
        """The current versions of reviews that arrive again; other history is dropped where it is read."""
        n_words = max(1, min(MAX_WORDS, arrived.count() // KEYS_PER_WORD))
        history = self._parts("changes").where("sign = 1").drop("sign")
        return rv.latest_per_key(probably_in(history, key_filter(arrived, "review_id", n_words), "review_id", n_words))

    def model(self) -> DataFrame:
        """The model of all reviews merged so far, as ``model_table`` gives it."""
        counts = self._parts("counts")
        return model_table(counts, reviews_by_label(counts))
