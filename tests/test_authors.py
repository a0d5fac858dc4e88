"""Rings of authors and fair stars against plain-Python and dense versions."""

import random
from collections import defaultdict

import numpy as np
from pyspark.sql import functions as F

from reviewlab.operators.components import connected_components
from reviewlab.plans import authors
from reviewlab.sources import tables as tb


def smallest_reachable(edges):
    near = defaultdict(set)
    for a, b in edges:
        near[a].add(b)
        near[b].add(a)
    roots = {}
    for node in sorted(near):
        waiting = [node] if node not in roots else []
        while waiting:
            one = waiting.pop()
            if one not in roots:
                roots[one] = node
                waiting.extend(near[one])
    return roots


def test_components_of_chains_stars_and_pairs(spark):
    rng = random.Random(4)
    names = rng.sample(range(10_000), 400)
    edges = list(zip(names[:150], names[1:150])) + [(names[200], n) for n in names[201:260]] + [
        (rng.choice(names[260:]), rng.choice(names[260:])) for _ in range(90)]
    want = smallest_reachable([(a, b) for a, b in edges if a != b])
    got = connected_components(spark.createDataFrame(edges, "a long, b long")).collect()
    assert len(got) == len(want) and {r["node"]: r["root"] for r in got} == want


def test_rings_by_comparing_texts(spark, small):
    rows = [r for t in (tb.rated_reviews, tb.unrated_reviews) for r in t(spark, small).where("user_id is not null").select(
        "user_id", authors.text_fingerprint("text").alias("print")).where("print is not null").collect()]
    by_text = defaultdict(set)
    for r in rows:
        by_text[r["print"]].add(r["user_id"])
    shared = [users for users in by_text.values() if len(users) > 1]
    roots = smallest_reachable([(min(users), u) for users in shared for u in users if u != min(users)])
    members = list(roots.values())
    want = {(u, root, members.count(root), sum(u in users for users in shared)) for u, root in roots.items()}
    assert {tuple(r) for r in authors.review_rings(spark, small).collect()} == want and want


def test_fingerprints_ignore_case_punctuation_and_numbers(spark):
    # Made-up reviews.
    words = "the soup was hot and the bread was fresh again today"
    rows = [(words,), (words.upper().replace(" ", ",  ") + " 2024!",), ("too short to count",), (None,), ("",)]
    prints = [r[0] for r in spark.createDataFrame(rows, "text string").coalesce(1).select(authors.text_fingerprint("text")).collect()]
    assert prints[0] == prints[1] is not None and prints[2:] == [None] * 3


def test_fair_stars_equal_a_dense_solution(spark):
    rng = random.Random(9)
    rows = [(min(rng.randrange(40), rng.randrange(40)), rng.choice([None, *range(60)]), rng.randint(1, 5)) for _ in range(900)]
    rows += [(3, 7, 1)] * 300  # a busy author at a busy restaurant
    mean = sum(r[2] for r in rows) / len(rows)
    design = np.zeros((len(rows), 100))
    for i, (place, user, _) in enumerate(rows):
        design[i, place] = 1
        if user is not None:
            design[i, 40 + user] = 1
    want = np.linalg.solve(design.T @ design + 5 * np.eye(100), design.T @ (np.array([r[2] for r in rows]) - mean))
    cells = spark.createDataFrame(rows, "restaurant_id long, user_id long, star int")
    cells = cells.groupBy("restaurant_id", "user_id").agg(F.count("*").alias("n"), F.sum(F.col("star").cast("double")).alias("stars"))
    got = authors.restaurant_effects(cells, mean).collect()
    assert len(got) == len({r[0] for r in rows})
    assert all(abs(r["effect"] - want[r["restaurant_id"]]) < 1e-8 for r in got)
