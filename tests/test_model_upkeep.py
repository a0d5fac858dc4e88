"""The model kept by signed counts equals a fresh fit, and the quarterly replay one in plain Python."""

import datetime as dt
import math
import random
from collections import Counter

import pytest

from reviewlab.operators.signed_counts import SentimentCounts
from reviewlab.plans import model_upkeep as upkeep

COLUMNS = "review_id long, rating string, text string, crawled_at timestamp"
GOOD, BAD, NEUTRAL = ["tasty", "lovely", "fresh"], ["stale", "rude", "cold"], ["soup", "table", "waiter", "bread", "menu"]


def made_up_versions(seed, n=260):
    """Rated reviews over six quarters, with copies, edits, late edits and ratings that are none."""
    rng, rows = random.Random(seed), []
    for i in range(n):
        seen = dt.datetime(2024, 1, 1) + dt.timedelta(days=rng.randrange(540))
        for _ in range(rng.choice([1, 1, 1, 2, 3])):
            good = rng.random() < 0.6
            text = " ".join(rng.choices(GOOD + NEUTRAL if good != (rng.random() < 0.1) else BAD + NEUTRAL, k=rng.randrange(7)))
            rating = rng.choice(["4", "5"] if good else ["1", "2", "3"]) if rng.random() > 0.1 else rng.choice([None, "six", ""])
            rows += [(i, rating, text or None, seen)] * rng.choice([1, 1, 2])
            seen += dt.timedelta(days=rng.randrange(1, 200))
    rng.shuffle(rows)
    return rows


def latest(rows):
    current = {}
    for row in sorted(rows, key=lambda r: r[3]):
        current[row[0]] = row
    return [("1" if r[1] >= "4" else "0", (r[2] or "").split()) for r in current.values() if r[1] in {"1", "2", "3", "4", "5"}]


def fit(docs, min_reviews=5):
    """(log priors, {term: {label: log likelihood}}), in plain Python."""
    reviews = Counter(label for label, _ in docs)
    found = Counter(t for _, tokens in docs for t in set(tokens))
    counts = {label: Counter(t for seen, tokens in docs if seen == label for t in tokens) for label in "01"}
    terms = [t for t, n in found.items() if n >= min_reviews]
    total = {label: sum(counts[label][t] for t in terms) for label in "01"}
    priors = {label: math.log((reviews[label] + 1) / (len(docs) + 2)) for label in "01"}
    return priors, {t: {label: math.log((counts[label][t] + 1) / (total[label] + len(terms))) for label in "01"} for t in terms}, reviews


def as_fitted(model):
    rows = model.collect()
    priors = {r["label"]: r["log_prior"] for r in rows}
    terms = {}
    for r in rows:
        terms.setdefault(r["term"], {})[r["label"]] = r["log_likelihood"]
    return priors, terms


def same(found, expected):
    priors, terms = found
    assert priors == pytest.approx(expected[0]) and terms.keys() == expected[1].keys()
    assert all(terms[t] == pytest.approx(expected[1][t]) for t in terms)


def test_merges_in_any_order_equal_a_fresh_fit(spark, tmp_path):
    rows = made_up_versions(1)
    model = SentimentCounts(spark, f"{tmp_path}/model")
    parts = [rows[:5], rows[5:200], [], rows[200:], rows[50:300]]
    for i, part in enumerate(parts):
        model.merge(spark.createDataFrame(part, COLUMNS))
        if i in (1, 3, 4):  # the first part is too small for a vocabulary
            same(as_fitted(model.model()), fit(latest([r for p in parts[:i + 1] for r in p])))
    stored = model._parts("changes").count()
    model.merge(spark.createDataFrame(rows, COLUMNS))
    assert model._parts("changes").count() == stored


def balanced_accuracy(model, tests):
    priors, terms, reviews = model
    hits = {"0": [], "1": []}
    for label, tokens in tests:
        margin = round(priors["1"] - priors["0"] + sum(terms[t]["1"] - terms[t]["0"] for t in tokens if t in terms), 10)
        guess = "1" if margin > 0 else "0" if margin < 0 else "1" if reviews["1"] > reviews["0"] else "0"
        hits[label].append(guess == label)
    return sum(sum(h) / len(h) for h in hits.values()) / 2 if all(hits.values()) else None


def quarter_start(time):
    return dt.date(time.year, time.month - (time.month - 1) % 3, 1)


def expected_replay(rows):
    """(quarter, n_train, n_test, scores by fitting quarter) from all versions, quarter by quarter."""
    first = {}
    for row in rows:
        first[row[0]] = min(first.get(row[0], row[3]), row[3])
    replay, models = [], {}
    for quarter in sorted({quarter_start(r[3]) for r in rows}):
        train = latest([r for r in rows if quarter_start(r[3]) < quarter])
        tests = latest([r for r in rows if quarter_start(r[3]) == quarter == quarter_start(first[r[0]])])
        if len({label for label, _ in train}) == 2:
            models[quarter] = fit(train)
        if tests:
            replay.append((quarter, len(train), len(tests), {q: balanced_accuracy(m, tests) for q, m in models.items()}))
    return replay


@pytest.fixture(scope="module")
def feed(spark, tmp_path_factory):
    folder = f"file://{tmp_path_factory.mktemp('upkeep')}"
    spark.createDataFrame(made_up_versions(2), COLUMNS).write.parquet(f"{folder}/rated_reviews.parquet")
    return folder


def test_backtest_equals_a_fit_for_each_quarter(spark, feed):
    found = {r["quarter"]: (r["n_train"], r["n_test"], r["balanced_accuracy"]) for r in upkeep.quarter_backtest(spark, feed).collect()}
    assert found == {q: (n, m, pytest.approx(scores[q]) if scores.get(q) is not None else None) for q, n, m, scores in expected_replay(made_up_versions(2))}


def test_promotion_goes_on_from_the_stored_champion(spark, feed, tmp_path):
    rows = made_up_versions(2)
    expected, champion = [], None
    for quarter, _, _, scores in expected_replay(rows):
        own, best = scores.get(quarter), scores.get(champion)
        promoted = own is not None and (best is None or best < own - 1e-9)
        expected.append((quarter, champion, *[None if s is None else pytest.approx(s) for s in (best, own)], promoted))
        champion = quarter if promoted else champion
    register = upkeep.ModelRegister(spark, f"{tmp_path}/register")
    register.run(spark.createDataFrame([r for r in rows if r[3] < dt.datetime(2024, 10, 1)], COLUMNS))
    assert register.decisions() == expected[:3]
    register.run(spark.createDataFrame(rows, COLUMNS))
    assert register.decisions() == expected
    assert any(row[4] for row in expected[3:]) or expected[2][1]
    assert not all(row[4] for row in expected[1:])


def test_replay_of_an_empty_feed(spark, tmp_path):
    spark.createDataFrame([], COLUMNS).write.parquet(f"file://{tmp_path}/rated_reviews.parquet")
    assert upkeep.quarter_backtest(spark, f"file://{tmp_path}").count() == 0
    assert upkeep.promoted_models(spark, f"file://{tmp_path}").count() == 0
