"""End-to-end jobs: classify unrated reviews, ingest and upsert the rated feed, incremental scoring.

Every job writes its outputs under folders it is given (or a fresh run
folder under ``spark.checkpoint.dir``) and returns what it wrote, read back
from storage, so reading the result never re-runs training.
"""

from __future__ import annotations

import json
import uuid

from pyspark.ml.classification import NaiveBayesModel
from pyspark.ml.feature import CountVectorizerModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reviewlab.functions.ratings import binarize_rating, is_valid_rating
from reviewlab.functions.splits import text_bucket
from reviewlab.operators import features as feat
from reviewlab.operators import models as mdl
from reviewlab.operators.new_rows import rows_with_new_keys
from reviewlab.operators.upsert import KeyedTable
from reviewlab.plans import recipes as rc
from reviewlab.session import move, new_run_dir, path_exists, publish, published, spread
from reviewlab.sources import reviews as rv
from reviewlab.sources import tables as tb
from reviewlab.sources import tsv


def _predict_labels(fitted: mdl.FittedModel, prepared: DataFrame, keep: list[str]) -> DataFrame:
    """Decoded predictions of any fitted recipe; NB ties go to label index 0 like argmax."""
    return fitted.transform(prepared).select(*keep, feat.decode_labels(fitted.labels, "prediction")
                                             .alias("predicted_label"))


def classify_tables(rated: DataFrame, unrated: DataFrame, output_path: str, n_folds: int = 10,
                    select_by: str = "training") -> DataFrame:
    """Train on current valid rated reviews, pick a model, label each distinct unrated review.

    Writes ``(review_id, predicted_label, model)`` to ``output_path`` as a
    whole-run overwrite and returns it read back.
    """
    spark = rated.sparkSession
    with rc.training_set(rated) as (docs, labels):
        results, winner = rc.compare_recipes(docs, labels, n_folds, select_by)
        fitted = next(r.model for r in results if r.recipe == winner)
        distinct = rv.with_tokens(rv.latest_per_key(spread(unrated.select("review_id", "text", "crawled_at"))))
        out = _predict_labels(fitted, distinct, ["review_id"]).withColumn("model", F.lit(winner))
        out.write.mode("overwrite").parquet(output_path)
    return spark.read.parquet(output_path)


def classify_files(spark: SparkSession, rated_path: str, unrated_path: str, output_path: str,
                   n_folds: int = 10) -> DataFrame:
    """The original job over tab-separated files.

    Rated rows whose rating is exactly "1".."5" train LR, RF and NB with
    10-fold cross-validation (folds from a hash of the text, so copies of a
    text share a fold); the model with the best training-row balanced
    accuracy labels every unrated row, repeats kept. Writes one headerless
    ``text<TAB>label`` file to ``output_path`` (failing if it exists) and
    returns ``(text, predicted_label)`` with the text as read.
    """
    if path_exists(spark, output_path):
        raise FileExistsError(f"{output_path} already exists")
    rated = assign_row_ids(tsv.read_labeled_tsv(spark, rated_path).where(is_valid_rating("rating")),
                           f"{new_run_dir(spark, 'training_rows')}/rows")
    keyed = rated.select(F.col("row_id").alias("review_id"), "text",
                         binarize_rating("rating").alias("label"), text_bucket("text").alias("bucket"))
    docs = mdl.persist(rv.with_tokens(spread(keyed)))
    try:
        labels = feat.label_list(docs, "label")
        results, winner = rc.compare_recipes(mdl.with_label_index(docs, labels), labels, n_folds, "training")
        fitted = next(r.model for r in results if r.recipe == winner)
        unrated = rv.with_tokens(spread(tsv.read_unlabeled_tsv(spark, unrated_path)))
        predictions = _predict_labels(fitted, unrated, ["text"]).checkpoint(eager=True)
    finally:
        docs.unpersist()
    tsv.write_predictions_tsv(predictions, output_path, single_file=True, collapse=False)
    return predictions


def assign_row_ids(rows: DataFrame, path: str) -> DataFrame:
    """Give each row a unique 64-bit ``row_id`` and store it with the row before any join.

    Ids come from ``monotonically_increasing_id`` (partition index and row
    position), are not consecutive, and are fixed by writing them out:
    later reads and repartitions see the same ``(row_id, text)`` pairs.
    """
    rows.select(F.monotonically_increasing_id().alias("row_id"), *rows.columns).write.mode(
        "errorifexists").parquet(path)
    return rows.sparkSession.read.parquet(path)


def merge_feed_by_period(table: KeyedTable, feed: DataFrame, period_col: str = "crawled_at",
                         period: str = "year") -> None:
    """Load a backlog into a keyed table one crawl period at a time, oldest first.

    Periods are discovered with one small aggregation; each merge reads its
    own range of the feed and appends it.
    """
    start = F.date_trunc(period, F.col(period_col))
    periods = [r[0] for r in feed.select(start.alias("p")).distinct().orderBy("p").collect()]
    if not periods:
        table.merge(feed)
    for begin, end in zip(periods, [*periods[1:], None]):
        rows = feed.where(F.col(period_col) >= F.lit(begin))
        table.merge(rows if end is None else rows.where(F.col(period_col) < F.lit(end)))


def upsert_rated(spark: SparkSession, base: str, path: str | None = None) -> DataFrame:
    """Merge the whole rated feed into a curated table by crawl year."""
    path = path or f"{new_run_dir(spark, 'curated_rated_reviews')}/table"
    table = KeyedTable(spark, path, "review_id", "crawled_at")
    merge_feed_by_period(table, tb.rated_reviews(spark, base))
    return table.read().select(*rv.CURATED_COLUMNS)


def ingest_rated(spark: SparkSession, base: str, root: str | None = None) -> DataFrame:
    """Validate the rated feed into curated and quarantine tables; return version statuses."""
    root = root or new_run_dir(spark, "ingest_rated_reviews")
    return rv.write_validated(tb.rated_reviews(spark, base), f"{root}/curated", f"{root}/quarantine",
                              f"{root}/statuses")


def ingest_rated_tsv_lines(spark: SparkSession, base: str, root: str | None = None) -> DataFrame:
    """Parse rated export lines into curated rows and quarantined lines; return line statuses."""
    root = root or new_run_dir(spark, "ingest_rated_tsv")
    return tsv.ingest_rated_lines(tb.raw_lines(spark, base), f"{root}/curated", f"{root}/quarantine",
                                  f"{root}/statuses")


def unrated_predictions_file(spark: SparkSession, base: str, path: str | None = None) -> DataFrame:
    """Write NB predictions of every unrated row as one TSV file and read it back."""
    path = path or f"{new_run_dir(spark, 'predictions_tsv')}/predictions"
    rated, unrated = tb.rated_reviews(spark, base), tb.unrated_reviews(spark, base)
    with rc.training_set(rated) as (docs, labels):
        fitted = rc.fit_sentiment_nb(docs, labels)
        scored = rc.score_with_nb(fitted, rv.prepare_unlabeled(unrated), ["text"])
        tsv.write_predictions_tsv(scored, path, single_file=True, collapse=True)
    return tsv.read_predictions_tsv(spark, path)


def classify_review_tables(spark: SparkSession, base: str, path: str | None = None) -> DataFrame:
    path = path or f"{new_run_dir(spark, 'classify_review_tables')}/predictions"
    return classify_tables(tb.rated_reviews(spark, base), tb.unrated_reviews(spark, base), path)


# ---------------------------------------------------------------- incremental scoring

class IncrementalScorer:
    """Restartable NB scoring of unrated reviews into an append-only predictions table.

    The fitted vocabulary, model and labels are saved under ``root/model``
    on the first run and loaded afterwards. Each run scores only review ids
    missing from ``root/predictions``. Both the model and each batch are
    written aside and moved into place, so a run stopped at any point leaves
    them whole or absent; the next run picks up whatever is missing.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self.model_path = f"{self.root}/model"
        self.table_path = f"{self.root}/predictions"

    def _save(self, fitted: mdl.FittedModel) -> None:
        aside = f"{self.root}/_unfinished_model_{uuid.uuid4().hex}"
        feat.count_vectorizer(fitted.terms, "tokens", "features").save(f"{aside}/vectorizer")
        fitted.model.save(f"{aside}/nb")
        self.spark.createDataFrame([(json.dumps(fitted.labels),)], "labels string").write.parquet(f"{aside}/labels")
        move(self.spark, aside, self.model_path)

    def _load(self) -> mdl.FittedModel:
        vectorizer = CountVectorizerModel.load(f"{self.model_path}/vectorizer")
        nb = NaiveBayesModel.load(f"{self.model_path}/nb")
        labels = json.loads(self.spark.read.parquet(f"{self.model_path}/labels").first()[0])
        return mdl.FittedModel(mdl.NB, list(vectorizer.vocabulary), labels, nb)

    def model(self, rated: DataFrame) -> mdl.FittedModel:
        if path_exists(self.spark, self.model_path):
            return self._load()
        with rc.training_set(rated) as (docs, labels):
            fitted = rc.fit_sentiment_nb(docs, labels)
        self._save(fitted)
        return self._load()

    def run(self, rated: DataFrame, unrated: DataFrame) -> int:
        """Score unrated review ids not yet in the table; returns how many were added."""
        fitted = self.model(rated)
        todo = unrated.select("review_id", "text", "crawled_at")
        if published(self.spark, self.table_path):
            todo = rows_with_new_keys(todo, self.read(), "review_id")
        scored = rc.score_with_nb(fitted, rv.with_tokens(rv.latest_per_key(todo)), ["review_id"]).select(
            "review_id", "predicted_label", "margin")
        batch = f"{self.table_path}/batch={uuid.uuid4().hex}"
        publish(self.spark, scored, batch)
        return self.spark.read.parquet(batch).count()

    def read(self) -> DataFrame:
        return self.spark.read.parquet(*published(self.spark, self.table_path))


def score_new_reviews(spark: SparkSession, base: str, root: str | None = None) -> DataFrame:
    """Score the unrated reviews that the predictions table lacks."""
    scorer = IncrementalScorer(spark, root or new_run_dir(spark, "incremental_scoring"))
    scorer.run(tb.rated_reviews(spark, base), tb.unrated_reviews(spark, base))
    return scorer.read()
