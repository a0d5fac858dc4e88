"""Holdout recipes and corpus tables on a made-up feed whose right answers follow from how it is built.

Every review says "great" or "awful"; in the held-out buckets every fifth
rating contradicts its text, so each model must miss exactly those.
"""

import datetime as dt
import hashlib
import math
from collections import Counter

import pytest

from murmur import bucket as hashed
from reviewlab.plans import model_tables as mt
from reviewlab.plans import text_tables as tt

DAY = dt.datetime(2025, 1, 1)
COLUMNS = "review_id long, restaurant_id long, user_id long, {}text string, posted_at timestamp, crawled_at timestamp"


def split_bucket(review_id):
    return int(hashlib.md5(f"100:{review_id}".encode()).hexdigest()[:8], 16) % 10


def make_reviews():
    """(review_id, rating, text, bucket), with contradicting ratings in buckets 7 to 9."""
    rows, seen = [], Counter()
    for i in range(600):
        b, good = split_bucket(i), i % 3 > 0
        seen[b] += 1
        wrong = b >= 7 and seen[b] % 5 == 0
        rows.append((i, "5" if good != wrong else "1", f"The food was {'great' if good else 'awful'}.", b))
    return rows


REVIEWS = make_reviews()


@pytest.fixture(scope="module")
def feed(spark, tmp_path_factory):
    folder = f"file://{tmp_path_factory.mktemp('feed')}"
    spark.createDataFrame([(i, 1, 1, r, t, DAY, DAY) for i, r, t, _ in REVIEWS], COLUMNS.format("rating string, ")).write.parquet(
        f"{folder}/rated_reviews.parquet")
    spark.createDataFrame([(1000 + i, 1, 1, "one two three " * i, DAY, DAY) for i in range(5)], COLUMNS.format("")).write.parquet(
        f"{folder}/unrated_reviews.parquet")
    return folder


def outcomes(first_bucket):
    """(true, predicted) of every held-out review."""
    return [(r == "5", "great" in t) for _, r, t, b in REVIEWS if b >= first_bucket]


def weighted_f1(pairs):
    total = 0.0
    for label in (True, False):
        hit = pairs.count((label, label))
        total += 2 * hit / (sum(t == label for t, _ in pairs) + sum(p == label for _, p in pairs)) * sum(t == label for t, _ in pairs)
    return total / len(pairs)


def balanced(pairs):
    return sum(pairs.count((label, label)) / sum(t == label for t, _ in pairs) for label in (True, False)) / 2


@pytest.mark.parametrize("query, first_bucket", [
    (mt.lr_holdout_f1, 7), (mt.rf_holdout_f1, 9), (mt.rf_tfidf_holdout_f1, 9), (mt.star_rating_f1, 9)])
def test_holdout_f1(spark, feed, query, first_bucket):
    assert hashed("great", 10) != hashed("awful", 10)
    row, pairs = query(spark, feed).first(), outcomes(first_bucket)
    assert (row["n_train"], row["n_test"]) == (len(REVIEWS) - len(pairs), len(pairs))
    assert row["weighted_f1"] == pytest.approx(weighted_f1(pairs)) and row["weighted_f1"] < 1


def test_forest_with_categories(spark, feed):
    row, pairs = mt.rf_categorical_holdout(spark, feed).first(), outcomes(7)
    assert row["n_test"] == len(pairs) and row["test_error"] == pytest.approx(sum(t != p for t, p in pairs) / len(pairs))


def test_categories_cover_counts_that_only_the_holdout_has(spark, tmp_path):
    """Five different counts, one of them held out only, make a number of "great"; four would make categories."""
    rows = []
    for i in range(400):
        held, good = split_bucket(i) >= 7, i % 2
        times = (9 if held else 2 + i // 2 % 2) if good else i // 2 % 2
        rows.append((i, 1, 1, "5" if good else "1", "great " * times + "food", DAY, DAY))
    spark.createDataFrame(rows, COLUMNS.format("rating string, ")).write.parquet(f"file://{tmp_path}/rated_reviews.parquet")
    assert mt.rf_categorical_holdout(spark, f"file://{tmp_path}").first()["test_error"] == 0


def test_iteration_search_prefers_the_smallest_of_equals(spark, feed):
    rows = {r["max_iter"]: r for r in mt.lr_iteration_search(spark, feed).collect()}
    assert [i for i, r in rows.items() if r["selected"]] == [10] and set(rows) == {10, 15, 20}
    assert all(r["validation_score"] == pytest.approx(balanced(outcomes(9))) for r in rows.values())
    assert rows[10]["training_score"] == pytest.approx(balanced(outcomes(0)))


def test_tfidf_tables(spark, feed):
    n, n_great = len(REVIEWS), sum("great" in t for _, _, t, _ in REVIEWS)
    idf = {hashed(w, tt.HASH_WIDTH): math.log((n + 1) / (df + 1)) for w, df in (("great", n_great), ("awful", n - n_great), ("food", n))}
    assert {r["bucket"]: r["idf"] for r in tt.idf_weights(spark, feed).where("doc_freq > 0").collect()} == pytest.approx(idf)
    weights = {(r["review_id"], r["bucket"]): r["weight"] for r in tt.tfidf_weights(spark, feed).collect()}
    word = "great" if "great" in REVIEWS[7][2] else "awful"
    assert weights[7, hashed(word, tt.HASH_WIDTH)] == pytest.approx(idf[hashed(word, tt.HASH_WIDTH)])
    corpus = [r for r in tt.corpus_tfidf(spark, feed).collect() if r["review_id"] == 7]
    assert {r["bucket"]: r["tf"] for r in corpus} == {hashed(w, tt.CORPUS_HASH_WIDTH): 1 for w in ("the", "food", "was", word)}


def test_corpus_profiles(spark, feed):
    sizes = mt.vocabulary_size_estimate(spark, feed).first()
    # The cleaned rated texts lose their stop words; the unrated ones hold 0, 3, 6, 9 and 12 words.
    counts = Counter(r["n"] for r in mt._all_prepared_tokens(spark, feed).selectExpr("size(tokens) as n").collect())
    assert sizes["exact_tokens"] == sum(n * times for n, times in counts.items()) and 4 <= sizes["approx_terms"] <= 7
    quantiles = {r["q"]: r["n_tokens"] for r in mt.review_length_quantiles(spark, feed).collect()}
    lengths = sorted(counts.elements())
    assert quantiles == {1.0: 12} | {q: lengths[math.ceil(q * len(lengths)) - 1] for q in (0.5, 0.9, 0.99)}
