"""Vocabularies from the sketch equal those from all terms, however few counters it has."""

import random

import pytest

from reviewlab.operators.features import term_stats, top_terms
from reviewlab.operators.frequent_terms import N_COUNTERS, exact_stats, frequent_term_stats


@pytest.fixture(scope="module")
def docs(spark):
    """A few common words, ties among rarer ones, and many words that occur once."""
    rng, rows = random.Random(8), []
    for i in range(600):
        tokens = [f"w{int(rng.paretovariate(0.7))}" for _ in range(rng.randrange(12))] + [f"once{i}", f"twice{i // 2}"]
        rows.append((tokens,))
    table = spark.createDataFrame([*rows, ([],), (["burst"] * 500,)], "tokens array<string>").persist()
    yield table
    table.unpersist()


@pytest.mark.parametrize("n_counters", [1, 40, N_COUNTERS])
@pytest.mark.parametrize("settings", [[(20, 3)], [(10, 2), (5, 60)], [(5000, 2), (3, 5)], [(30, 1)]])
def test_vocabularies_equal_those_of_all_terms(docs, settings, n_counters):
    everything, frequent = term_stats(docs), frequent_term_stats(docs, settings, n_counters, first_try=8)
    for setting in settings:
        assert top_terms(frequent, *setting).collect() == top_terms(everything, *setting).collect()


def test_rare_words_are_not_counted(docs):
    assert term_stats(docs).count() > 900
    assert frequent_term_stats(docs, [(5, 3)], first_try=10).count() < 60


def test_no_documents(docs):
    assert frequent_term_stats(docs.limit(0), [(5, 1)]).count() == 0
    assert exact_stats(docs, frequent_term_stats(docs.limit(0), [(5, 1)]).selectExpr("total_count as counter"), 10).count() == 0
