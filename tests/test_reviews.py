import datetime as dt

from pyspark.sql import functions as F

from reviewlab.operators.upsert import KeyedTable
from reviewlab.sources import reviews as rv

SCHEMA = ("review_id long, restaurant_id long, user_id long, rating string, text string, "
          "posted_at timestamp, crawled_at timestamp")


def t(day):
    return dt.datetime(2024, 1, day)


# Made-up feed rows: a copy, an edit with a later crawl, bad ratings and null text.
FEED = [
    (1, 10, 100, "5", "Great", t(1), t(2)),
    (1, 10, 100, "5", "Great", t(1), t(2)),
    (1, 10, 100, "2", "Great (edited)", t(1), t(9)),
    (2, 10, None, "4.5", "ok", t(3), t(4)),
    (3, None, 101, "3", None, t(3), t(5)),
    (4, 11, 102, " 5", "x", t(3), t(6)),
    (4, 11, 102, "5", "x", t(3), t(3)),
]


def test_versions_and_latest_rows(spark):
    feed = spark.createDataFrame(FEED, SCHEMA)
    statuses = {(r["review_id"], r["crawled_at"].day): r["status"] for r in rv.version_statuses(feed).collect()}
    assert statuses == {(1, 2): "superseded", (1, 9): "accepted", (2, 4): "bad_rating", (3, 5): "accepted",
                        (4, 6): "bad_rating", (4, 3): "superseded"}
    train = {r["review_id"]: r["rating"] for r in rv.training_reviews(feed).collect()}
    assert train == {1: "2", 3: "3"}
    prepared = {r["review_id"]: (r["tokens"], r["sentiment"]) for r in rv.prepare_labeled(feed).collect()}
    assert prepared == {1: (["great", "edited"], "0"), 2: (["ok"], "4.5"), 3: ([], "0"), 4: (["x"], " 5")}


def test_keyed_table_merges_out_of_order_and_is_idempotent(spark, tmp_path):
    feed = spark.createDataFrame(FEED, SCHEMA)
    table = KeyedTable(spark, str(tmp_path / "curated"), "review_id", "crawled_at")
    table.merge(feed.where(F.col("crawled_at") > t(5)))
    table.merge(feed.where(F.col("crawled_at") <= t(5)))
    first = sorted(tuple(r) for r in table.read().select(*rv.CURATED_COLUMNS).collect())
    table.merge(feed)
    again = sorted(tuple(r) for r in table.read().select(*rv.CURATED_COLUMNS).collect())
    want = sorted(tuple(r) for r in rv.latest_per_key(feed).select(*rv.CURATED_COLUMNS).collect())
    assert first == again == want
    assert [r[0] for r in want] == [1, 2, 3, 4]
