"""The online regression: held-out accuracy, restarts, and independence from holdout ratings."""

from pyspark.sql import functions as F

from reviewlab.operators import metrics as met
from reviewlab.plans import model_tables as mt
from reviewlab.sources import reviews as rv
from reviewlab.sources import tables as tb
from reviewlab.streaming import online_learning as ol


def test_learning_batch_by_batch_is_as_good_as_the_batch_model(spark, medium, tmp_path):
    rated = tb.rated_reviews(spark, medium)
    model = ol.OnlineRegression(spark, str(tmp_path / "model"))
    for i in range(3):
        model.learn(rated.where(F.month("crawled_at") % 3 == i), i)
    truth = rv.training_documents(rated).select("review_id", "label")
    counts = met.collect_counts(ol.holdout_predictions(model, rated).join(truth, "review_id"), "label", "predicted_label")
    batch_score = mt.lr_holdout_score(spark, medium).first()["holdout_score"]
    assert met.balanced_accuracy(counts, ("0", "1")) >= batch_score - 0.05


def test_restart_and_repeated_batch_change_nothing(spark, small, tmp_path):
    rated, source = tb.rated_reviews(spark, small), str(tmp_path / "source")
    for i in range(2):
        rated.where(F.col("review_id") % 2 == i).coalesce(1).write.mode("append").parquet(source)
        stream = spark.readStream.schema(rated.schema).parquet(source)
        ol.learn_from_stream(stream, str(tmp_path / "model"), str(tmp_path / "checkpoint")).awaitTermination()
    model = ol.OnlineRegression(spark, str(tmp_path / "model"))
    before = {tuple(r) for r in ol.holdout_predictions(model, rated).collect()}
    model.learn(rated, 1)
    assert before and {tuple(r) for r in ol.holdout_predictions(model, rated).collect()} == before
    again = ol.OnlineRegression(spark, str(tmp_path / "again"))
    in_holdout = rv.hash_bucket("review_id").isin(9)
    flipped = rated.withColumn("rating", F.when(in_holdout, "1").otherwise(F.col("rating")))
    for i in range(2):
        again.learn(flipped.where(F.col("review_id") % 2 == i), i)
    other = {r["review_id"]: r["prob_positive"] for r in ol.holdout_predictions(again, rated).collect()}
    assert all(abs(other[review] - p) < 1e-9 for review, _, p in before)
