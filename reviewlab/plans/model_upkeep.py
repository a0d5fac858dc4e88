"""Keeping the sentiment model up to date: replayed quarter by quarter, and from the stream of rated reviews.

Quarters are UTC calendar quarters of the crawl. History is cleaned and
counted once; the model known before a quarter is the sum of the signed
counts of all earlier ones.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from reviewlab.operators import metrics as met
from reviewlab.operators import models as mdl
from reviewlab.operators import signed_counts as sc
from reviewlab.plans.insights import utc_period
from reviewlab.session import new_run_dir, publish, published, small_table
from reviewlab.sources import reviews as rv
from reviewlab.sources import tables as tb

DECISIONS = "quarter date, champion_quarter date, champion_score double, challenger_score double, promoted boolean"
LEAST_GAIN = 1e-9


class QuarterHistory:
    """Rated reviews as signed term counts by quarter, and each quarter's newly arrived reviews."""

    def __init__(self, rated: DataFrame):
        self.spark = rated.sparkSession
        self.folder = new_run_dir(self.spark, "quarters")
        by_quarter = rated.select("review_id", "rating", "text", "crawled_at", utc_period("quarter").alias("quarter"))
        # The last version within a quarter stands for all of that quarter.
        last = by_quarter.groupBy("review_id", "quarter").agg(F.max_by(F.struct("rating", "text"), "crawled_at").alias("last"))
        versions = rv.with_tokens(last.select("review_id", "quarter", "last.*"))
        life = Window.partitionBy("review_id").orderBy("quarter")
        versions.select("review_id", "quarter", sc.label_of("rating").alias("label"), "tokens",
                        F.lead("quarter").over(life).alias("replaced"), (F.row_number().over(life) == 1).alias("first")
                        ).where(F.col("label").isNotNull()).write.parquet(f"{self.folder}/versions")
        self.versions = self.spark.read.parquet(f"{self.folder}/versions")
        added = self.versions.select("quarter", F.lit(1).alias("sign"), "label", "tokens")
        replaced = self.versions.where("replaced is not null").select(F.col("replaced").alias("quarter"), F.lit(-1).alias("sign"), "label", "tokens")
        sc.signed_counts(added.unionByName(replaced), ["quarter"]).write.parquet(f"{self.folder}/counts")
        self.counts = self.spark.read.parquet(f"{self.folder}/counts")
        reviews = self.counts.where(F.col("term").isNull()).groupBy("quarter", "label").agg(F.sum("n_reviews").alias("n")).collect()
        self.changes = [(row["quarter"], row["label"], int(row["n"])) for row in reviews]  # two rows a quarter
        arrivals = self.versions.where("first").groupBy("quarter").agg(F.count("*").alias("n")).collect()
        self.n_test = {row["quarter"]: row["n"] for row in arrivals}

    def known_before(self, quarter: dt.date) -> dict[str, int]:
        """Reviews by label that a model of that quarter learns from."""
        known: dict[str, int] = {}
        for changed, label, n in self.changes:
            if changed < quarter:
                known[label] = known.get(label, 0) + n
        return {label: n for label, n in known.items() if n}

    def model(self, quarter: dt.date) -> DataFrame | None:
        """(term, weight, prior_margin, tie) of the model known before ``quarter``, None if a label is missing.

        ``tie`` is the label of reviews that the model has no leaning on, the more frequent one.
        """
        known = self.known_before(quarter)
        if len(known) < 2:
            return None
        table = sc.model_table(self.counts.where(F.col("quarter") < F.lit(quarter)), known)
        prior = F.log(F.lit((known[sc.POSITIVE] + 1) / (known[sc.NEGATIVE] + 1)))
        tie = sc.POSITIVE if known[sc.POSITIVE] > known[sc.NEGATIVE] else sc.NEGATIVE
        weights = sc.margin_weights(table)
        none = small_table(self.spark, [(None, 0.0)], "term string, weight double")
        return none.unionByName(weights).select("term", "weight", prior.alias("prior_margin"), F.lit(tie).alias("tie"))

    def scores(self, models: DataFrame) -> dict[tuple[dt.date, dt.date], float | None]:
        """Balanced accuracy by (model, quarter) of ``models`` (model, quarter, and the columns of ``model``).

        Each quarter's new reviews are judged by the models listed for it. A
        model has at most one row for each term of its vocabulary.
        """
        new = self.versions.where("first").select("review_id", "quarter", "label", F.explode(
            F.concat(F.array(F.lit(None).cast("string")), "tokens")).alias("word"))
        match = (new["quarter"] == models["quarter"]) & new["word"].eqNullSafe(models["term"])
        margins = new.join(F.broadcast(models), match).groupBy("review_id", new["quarter"], "model", "label").agg(
            (F.sum("weight") + F.first("prior_margin")).alias("margin"), F.first("tie").alias("tie"))
        margin = F.round("margin", 10)
        predicted = F.when(margin > 0, sc.POSITIVE).when(margin < 0, sc.NEGATIVE).otherwise(F.col("tie"))
        judged = margins.select(F.struct("model", "quarter").alias("key"), "label", predicted.alias("prediction"))
        counts = met.grouped_counts(judged, "key", "label", "prediction")
        return {(key["model"], key["quarter"]): met.balanced_accuracy(c, (sc.NEGATIVE, sc.POSITIVE)) for key, c in counts.items()}

    def challenger_scores(self, quarters: list[dt.date]) -> dict[dt.date, float | None]:
        """How well each quarter's own model judges its new reviews."""
        found = mdl.run_parallel([lambda q=q: self._stored_model(q) for q in quarters])
        models = [model for model in found if model is not None]
        if not models:
            return {}
        every = self.spark.read.parquet(*models)
        return {quarter: score for (_, quarter), score in self.scores(every).items()}

    def _stored_model(self, quarter: dt.date) -> str | None:
        model, path = self.model(quarter), f"{self.folder}/models/{quarter}"
        if model is None:
            return None
        model.select(F.lit(quarter).alias("model"), F.lit(quarter).alias("quarter"), "*").coalesce(1).write.parquet(path)
        return path


def quarter_backtest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Balanced accuracy of Naive Bayes on each quarter's new reviews, trained on what was known before it."""
    history = QuarterHistory(tb.rated_reviews(spark, tables_dir))
    quarters = sorted(history.n_test)
    scores = history.challenger_scores(quarters)
    rows = [(q, sum(history.known_before(q).values()), history.n_test[q], scores.get(q)) for q in quarters]
    return small_table(spark, rows, "quarter date, n_train bigint, n_test bigint, balanced_accuracy double")


class ModelRegister:
    """The promoted models with their quarters, and the decision taken in each quarter.

    A quarter's decision and the model that it promotes are stored in one
    step. Quarters already decided are not judged again, so a later run goes
    on from the stored champion.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")

    def decisions(self) -> list[tuple]:
        """In order of quarters; four a year."""
        folders = published(self.spark, f"{self.path}/decisions")
        return sorted(map(tuple, self.spark.read.schema(DECISIONS).parquet(*folders).collect())) if folders else []

    def run(self, rated: DataFrame) -> None:
        """Decide every quarter that has new reviews and no decision yet."""
        history, decided = QuarterHistory(rated), self.decisions()
        champion = max((row[0] for row in decided if row[4]), default=None)
        last = decided[-1][0] if decided else dt.date.min
        quarters = [q for q in sorted(history.n_test) if q > last]
        challengers = history.challenger_scores(quarters)
        champions = self._champion_scores(history, champion, quarters) if champion else {}
        for i, quarter in enumerate(quarters):
            own, best = challengers.get(quarter), champions.get(quarter)
            promoted = own is not None and (best is None or best < own - LEAST_GAIN)
            if promoted:
                publish(self.spark, history.model(quarter), f"{self.path}/models/{quarter}/batch={uuid.uuid4().hex}")
            row = small_table(self.spark, [(quarter, champion, best, own, promoted)], DECISIONS)
            publish(self.spark, row, f"{self.path}/decisions/batch={quarter}")
            if promoted:
                champion = quarter
                champions = self._champion_scores(history, champion, quarters[i + 1:])

    def _champion_scores(self, history: QuarterHistory, champion: dt.date, quarters: list[dt.date]) -> dict[dt.date, float | None]:
        """How the stored model of ``champion`` judges the new reviews of ``quarters``."""
        if not quarters:
            return {}
        model = self.spark.read.parquet(published(self.spark, f"{self.path}/models/{champion}")[0])
        listed = F.explode(F.array(*[F.lit(q) for q in quarters])).alias("quarter")
        return {q: score for (_, q), score in history.scores(model.select(F.lit(champion).alias("model"), listed, "*")).items()}


def promoted_models(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """Retrain each quarter and promote the new model only if it beats the one in use on the new reviews."""
    register = ModelRegister(spark, root or new_run_dir(spark, "model_register"))
    register.run(tb.rated_reviews(spark, tables_dir))
    return small_table(spark, register.decisions(), DECISIONS)


def learn_counts_from_stream(stream: DataFrame, path: str, checkpoint_path: str) -> StreamingQuery:
    """Keep the model at ``path`` current from a stream of rated reviews; it can be read after every batch."""
    model = sc.SentimentCounts(stream.sparkSession, path)
    return (stream.writeStream.foreachBatch(lambda batch, _: model.merge(batch))
            .option("checkpointLocation", checkpoint_path).trigger(availableNow=True).start())
