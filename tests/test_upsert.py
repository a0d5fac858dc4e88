"""The keyed table: empty batches, stopped merges and untouched files."""

import os

from reviewlab.operators.upsert import KeyedTable
from reviewlab.plans.jobs import merge_feed_by_period

ROWS = "id long, seen long, text string"


def files(path):
    return {os.path.join(d, f): os.path.getmtime(os.path.join(d, f)) for d, _, names in os.walk(path) for f in names}


def test_merges_append_and_the_latest_version_wins(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path / "table"), "id", "seen")
    assert not table.exists()
    table.merge(spark.createDataFrame([], ROWS))
    assert table.exists() and table.read().count() == 0
    table.merge(spark.createDataFrame([(1, 1, "a"), (1, 2, "b"), (2, 5, "c")], ROWS))
    before = files(tmp_path)
    late = spark.createDataFrame([(2, 4, "old"), (3, 1, "d")], ROWS)
    table.merge(late)
    table.merge(late)
    # What a merge leaves that stops before it publishes.
    spark.createDataFrame([(9, 9, "x")], ROWS).write.parquet(f"{table.path}/_unfinished_batch=1_2")
    want = [(1, 2, "b"), (2, 5, "c"), (3, 1, "d")]
    assert sorted(map(tuple, table.read().collect())) == want
    assert before.items() <= files(tmp_path).items()
    assert sorted(map(tuple, table.compact(str(tmp_path / "new")).versions().collect())) == want


def test_empty_feed_gives_an_empty_table(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path / "table"), "id", "seen")
    merge_feed_by_period(table, spark.createDataFrame([], "id long, seen timestamp, text string"), "seen")
    assert table.read().columns == ["id", "seen", "text"] and table.read().count() == 0
