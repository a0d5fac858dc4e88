"""Phrases against a plain-Python count of all pairs, and their use as terms."""

import math
import random
from collections import Counter

import pytest

from reviewlab.operators.collocations import collocations, with_phrases
from reviewlab.plans import model_tables as mt
from reviewlab.plans import phrases


def expected_pairs(docs, min_docs):
    pairs = Counter(p for words in docs for p in zip(words, words[1:]))
    found_in = Counter(p for words in docs for p in set(zip(words, words[1:])))
    n, rows = sum(pairs.values()), {}
    for (a, b), both in pairs.items():
        cells = Counter()
        for (c, d), times in pairs.items():
            cells[c == a, d == b] += times
        score = 0.0
        for (is_a, is_b), seen in cells.items():
            row = sum(t for (x, _), t in cells.items() if x == is_a)
            column = sum(t for (_, y), t in cells.items() if y == is_b)
            score += 2 * seen * math.log(seen * n / (row * column))
        chance = (cells[True, True] + cells[True, False]) * (cells[True, True] + cells[False, True]) / n
        if found_in[a, b] >= min_docs and both > chance and score >= 10.83:
            rows[a, b] = (found_in[a, b], both, pytest.approx(score))
    return rows


def test_pairs_equal_brute_force(spark):
    rng = random.Random(6)
    docs = [rng.choices(["not", "good", "the", "food", "was", "a"], [3, 3, 9, 5, 5, 4], k=rng.randrange(15)) for _ in range(300)]
    for words in docs[::3]:
        words[len(words) // 2:0] = ["not", "good"] * rng.choice([1, 1, 2])
    table = spark.createDataFrame([(words,) for words in docs], "words array<string>")
    found = {(r[0], r[1]): tuple(r[2:]) for r in collocations(table).collect()}
    assert found == expected_pairs(docs, 5) and ("not", "good") in found
    assert collocations(table.limit(0)).count() == 0


def test_each_place_of_a_phrase_adds_a_token(spark):
    docs = spark.createDataFrame([(1, ["not", "good", "not", "good"], ["good", "good"]), (2, ["good"], ["good"]), (3, [], [])],
                                 "review_id long, words array<string>, tokens array<string>")
    known = spark.createDataFrame([("not", "good"), ("so", "so")], "first_term string, second_term string")
    assert {r["review_id"]: r["tokens"] for r in with_phrases(docs, known, "review_id").collect()} == {
        1: ["good", "good", "not good", "not good"], 2: ["good"], 3: []}


def test_phrases_are_added_where_a_row_stands(spark):
    """Equal keys keep their own phrases, and no row is shuffled for them."""
    docs = spark.createDataFrame([(1, ["not", "good"], ["good"]), (1, ["so"], []), (2, None, ["x"])],
                                 "review_id long, words array<string>, tokens array<string>")
    known = spark.createDataFrame([("not", "good")], "first_term string, second_term string")
    found = with_phrases(docs, known, "review_id")
    assert sorted(r["tokens"] for r in found.collect()) == [[], ["good", "not good"], ["x"]]
    assert "Exchange" not in found._jdf.queryExecution().executedPlan().toString()


def test_phrase_gain(spark, small):
    plain, more = phrases.phrase_gain(spark, small).collect()
    assert plain["features"] == "terms" and plain["n_phrases"] == 0
    assert plain["holdout_score"] == mt.nb_holdout_score(spark, small).first()["holdout_score"]
    assert more["n_phrases"] > 0 and 0.5 < more["holdout_score"] <= 1
    assert phrases.mined_phrases(spark, small).count() > 0
