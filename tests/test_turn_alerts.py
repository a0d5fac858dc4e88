"""Alerts on turning restaurants against a plain loop over reviews in order."""

import datetime as dt
import random

import pytest

from reviewlab.streaming import turn_alerts as ta


def alerts_by_loop(reviews):
    alerts, places = set(), {}
    for review, place, rating, at in sorted(reviews, key=lambda r: (r[3], r[0])):
        if place is not None and rating in set("12345"):
            places.setdefault(place, []).append((review, rating <= "3", at))
    for place, rows in places.items():
        opened = None
        for i in range(9, len(rows)):
            n = sum(negative for _, negative, _ in rows[i - 9:i + 1])
            if opened is None and n >= 7:
                opened = rows[i]
            elif opened is not None and n <= 5:
                alerts.add((place, opened[0], opened[2], rows[i][2]))
                opened = None
        if opened is not None:
            alerts.add((place, opened[0], opened[2], None))
    return alerts


def made_up_reviews(n):
    """Ratings that drift between good and bad; one restaurant has half of them."""
    rng, start = random.Random(5), dt.datetime(2025, 1, 1)
    mood = {place: rng.random() for place in range(6)}
    rows = []
    for i in range(n):
        place = 0 if rng.random() < 0.5 else rng.choice([None, *range(6)])
        if place is not None and rng.random() < 0.06:
            mood[place] = rng.random()
        bad = rng.random() < mood.get(place, 0.5)
        rows.append((i, place, rng.choice(["1", "2", "3"] if bad else ["4", "5", "5", "six"]), start + dt.timedelta(hours=i // 3)))
    return rows


@pytest.mark.parametrize("block", [10, 37, 100_000])
def test_alerts_equal_a_loop(spark, block):
    rows = made_up_reviews(1500)
    want = alerts_by_loop(rows)
    reviews = spark.createDataFrame(rows[::-1], "review_id long, restaurant_id long, rating string, crawled_at timestamp").repartition(5)
    assert len(want) > 10 and {tuple(r) for r in ta.turn_alerts(reviews, block_reviews=block).collect()} == want


def test_late_rows_edits_and_restarts_leave_the_same_alerts(spark, tmp_path):
    rows = made_up_reviews(400)
    edits = [(i, place, "1", at + dt.timedelta(days=90)) for i, place, _, at in rows[::7]]
    shuffled = random.Random(2).sample(rows + edits + rows[:50], len(rows) + len(edits) + 50)
    schema, source = "review_id long, restaurant_id long, rating string, crawled_at timestamp", str(tmp_path / "source")
    for part in (shuffled[:200], shuffled[200:]):
        spark.createDataFrame(part, schema).coalesce(1).write.mode("append").parquet(source)
        stream = spark.readStream.schema(schema).parquet(source)
        ta.watch_ratings(stream, str(tmp_path / "ratings"), str(tmp_path / "checkpoint")).awaitTermination()
    got = ta.turn_alerts(ta.first_versions(spark, str(tmp_path / "ratings")).read())
    assert {tuple(r) for r in got.collect()} == alerts_by_loop(rows)
