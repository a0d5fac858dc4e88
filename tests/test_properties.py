"""Laws of the text functions, splits, vocabularies and scoring."""

from hypothesis import given, settings, HealthCheck
from hypothesis import strategies as st
from pyspark.sql import functions as F

from reviewlab.functions import text as tx
from reviewlab.operators import features as feat
from reviewlab.plans import recipes as rc
from reviewlab.plans import text_tables as tt
from reviewlab.sources import tables as tb

TEXT = st.text(alphabet=st.characters(codec="utf-8", exclude_categories=("Cs",)), max_size=40)
SPACEY = st.text(alphabet=st.sampled_from(list(" \t\n\r\x0b\x0c  　aB,.!'-é😋")), max_size=30)


@settings(max_examples=4, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(TEXT, min_size=1, max_size=40), st.lists(SPACEY, min_size=1, max_size=40))
def test_text_laws(spark, texts, spacey):
    df = spark.createDataFrame([(t,) for t in texts + spacey], "text string")
    out = df.select(
        tx.clean_text("text").alias("c"),
        tx.clean_text(tx.clean_text("text")).alias("cc"),
        tx.split_on_space(tx.clean_text("text")).alias("t"),
        tx.collapse_whitespace("text").alias("w"),
        tx.collapse_whitespace(tx.collapse_whitespace("text")).alias("ww"),
    ).collect()
    for r in out:
        assert r["c"] == r["cc"]
        assert not any("A" <= ch <= "Z" or ch in tx.ASCII_PUNCTUATION for ch in r["c"])
        assert " ".join(r["t"]) == r["c"]
        assert r["w"] == r["ww"]
        assert "  " not in r["w"] and not any(ch in r["w"] for ch in "\t\n\r\x0b\x0c 　")
        assert r["w"] == r["w"].strip(" ")


def test_splits_are_complete_and_nested(spark, medium):
    rows = tt.split_buckets(spark, medium).collect()
    valid = tt._training_rows(spark, medium).count()
    assert len(rows) == valid == len({r["review_id"] for r in rows})
    for r in rows:
        assert 0 <= r["bucket"] <= 9
        assert r["test_10"] == (r["bucket"] == 9) and r["test_30"] == (r["bucket"] >= 7)
        assert not r["test_10"] or r["test_30"]


def test_holdout_only_terms_never_enter_the_training_vocabulary(spark, medium):
    docs = tt._training_rows(spark, medium).persist()
    train, test = docs.where(F.col("bucket") != 9), docs.where(F.col("bucket") == 9)
    vocab = set(feat.vocabulary_terms(feat.build_vocabulary(train, 10000, 1)))
    train_terms = {t for r in train.select(F.explode("tokens")).distinct().collect() for t in r}
    test_terms = {t for r in test.select(F.explode("tokens")).distinct().collect() for t in r}
    assert vocab <= train_terms and not (vocab & (test_terms - train_terms))
    docs.unpersist()


def test_scoring_returns_one_row_per_input_row_copies_included(spark, medium):
    unrated = tb.unrated_reviews(spark, medium)
    n_rows, n_ids = unrated.count(), unrated.select("review_id").distinct().count()
    assert n_rows > n_ids
    scored = rc.score_unrated(tb.rated_reviews(spark, medium), unrated)
    assert scored.count() == n_rows
    assert scored.select("review_id").distinct().count() == n_ids
