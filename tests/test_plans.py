"""Physical plans: built-in expressions only, pruned scans, combining before shuffles, bounded broadcasts."""

import datetime as dt

from reviewlab.operators import features as feat
from reviewlab.plans import recipes as rc
from reviewlab.plans import text_tables as tt
from reviewlab.sources import reviews as rv
from reviewlab.sources import tables as tb


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_preparation_has_no_python_and_no_join(spark, small):
    text = plan(rv.prepare_labeled(tb.rated_reviews(spark, small)))
    assert "EvalPython" not in text and "Join" not in text
    text = plan(rv.prepare_unlabeled(tb.unrated_reviews(spark, small)))
    assert "EvalPython" not in text and "Join" not in text and "Exchange hashpartitioning" not in text


def test_scan_reads_only_needed_columns(spark, small):
    text = plan(tt.cleaned_text(spark, small))
    schema = text[text.index("ReadSchema"):].split("\n")[0]
    assert "review_id" in schema and "text" in schema and "restaurant_id" not in schema and "rating" not in schema


def test_current_versions_combine_before_the_shuffle(spark, small):
    text = plan(rv.current_reviews(tb.rated_reviews(spark, small), ["review_id", "rating", "text"]))
    exchange = text.index("Exchange hashpartitioning(review_id")
    assert "SortAggregate" in text[exchange:] or "HashAggregate" in text[exchange:]


def test_vocabulary_lookup_is_broadcast(spark, small):
    docs = tt._training_rows(spark, small)
    vocab = feat.build_vocabulary(docs, 100, 2).checkpoint()
    assert "BroadcastHashJoin" in plan(feat.count_vectors_long(docs, vocab))


def test_a_review_delivered_many_times(spark):
    # Made-up feed: one review re-delivered 3000 times beside a few ordinary ones.
    t0 = dt.datetime(2024, 1, 1)
    rows = [(1, 7, 1, "5", "same", t0, t0)] * 3000 + [(1, 7, 1, "2", "edited", t0, dt.datetime(2024, 2, 1))]
    rows += [(i, 8, 2, "4", f"r{i}", t0, t0) for i in range(2, 50)]
    feed = spark.createDataFrame(rows, "review_id long, restaurant_id long, user_id long, rating string, "
                                       "text string, posted_at timestamp, crawled_at timestamp").repartition(16)
    statuses = rv.version_statuses(feed).collect()
    assert len(statuses) == 50
    assert {(r["review_id"], r["crawled_at"].month): r["status"] for r in statuses if r["review_id"] == 1} == {
        (1, 1): "superseded", (1, 2): "accepted"}
    current = {r["review_id"]: r["text"] for r in rv.current_reviews(feed).collect()}
    assert len(current) == 49 and current[1] == "edited"


def test_filtered_predictions_are_scored_once(spark, small):
    rated, unrated = tb.rated_reviews(spark, small), tb.unrated_reviews(spark, small)
    for df in (rc.negative_reviews(rated, unrated), rc.top_confident(rated, unrated)):
        steps = df._jdf.queryExecution().optimizedPlan().toString().splitlines()
        assert any("Generate inline" in step for step in steps)
        assert not any("Filter" in step and "UDF(" in step for step in steps)
