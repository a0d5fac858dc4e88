"""Incremental scoring resumes after a stop without duplicates or gaps."""

import uuid

from pyspark.sql import functions as F

from reviewlab.plans.jobs import IncrementalScorer
from reviewlab.plans import recipes as rc
from reviewlab.sources import tables as tb


def test_runs_resume_without_duplicates_or_gaps(spark, small, tmp_path):
    rated, unrated = tb.rated_reviews(spark, small), tb.unrated_reviews(spark, small)
    scorer = IncrementalScorer(spark, str(tmp_path / "scoring"))
    # What runs leave that stop while saving the model and before publishing their first batch.
    spark.range(3).write.parquet(f"{scorer.root}/_unfinished_model_{uuid.uuid4().hex}/labels")
    spark.range(3).write.parquet(f"{scorer.table_path}/_unfinished_batch=1_{uuid.uuid4().hex}")
    cutoff = unrated.select(F.percentile_approx(F.col("crawled_at").cast("double"), 0.5)).first()[0]
    early = unrated.where(F.col("crawled_at").cast("double") <= cutoff)
    first = scorer.run(rated, early)
    assert first == early.select("review_id").distinct().count()
    second = scorer.run(rated, unrated)
    third = scorer.run(rated, unrated)
    ids = [r["review_id"] for r in scorer.read().collect()]
    expected = {r[0] for r in unrated.select("review_id").distinct().collect()}
    assert len(ids) == len(set(ids)) and set(ids) == expected
    assert first + second == len(expected) and third == 0
    want = {r["review_id"]: (r["predicted_label"], round(r["margin"], 9))
            for r in rc.score_unrated(rated, unrated).collect()}
    got = {r["review_id"]: (r["predicted_label"], round(r["margin"], 9)) for r in scorer.read().collect()}
    assert got == want
