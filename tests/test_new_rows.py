"""Rows with new keys are found whatever the filter lets through."""

import pytest

from reviewlab.operators.new_rows import key_filter, probably_in, rows_with_new_keys


@pytest.mark.parametrize("max_words", [1, 3, 1 << 20])
def test_false_positives_lose_and_add_nothing(spark, max_words):
    rows = spark.createDataFrame([(i % 700, f"text {i}") for i in range(1000)] + [(None, "no key")], "id long, text string")
    known = spark.range(0, 700, 3).withColumnRenamed("id", "id")
    found = rows_with_new_keys(rows, known, "id", max_words).collect()
    assert sorted(r["text"] for r in found) == sorted(f"text {i}" for i in range(1000) if i % 700 % 3)


def test_filter_keeps_members_and_drops_most_others(spark):
    members, others = spark.range(4000), spark.range(10_000, 50_000)
    words = key_filter(members, "id", 1000)
    assert probably_in(members, words, "id", 1000).count() == 4000
    assert probably_in(others, words, "id", 1000).count() < 0.06 * 40_000


def test_known_texts_are_dropped_before_the_shuffle(spark):
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        rows = spark.range(1000).selectExpr("id", "repeat(string(id), 9) as text")
        plan = rows_with_new_keys(rows, spark.range(900), "id")._jdf.queryExecution().sparkPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    steps = [line for line in plan.splitlines() if "Join" in line or "repeat" in line]
    assert ["SortMergeJoin" in steps[0], "BroadcastHashJoin" in steps[1], "repeat" in steps[2]] == [True] * 3
