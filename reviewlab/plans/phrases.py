"""Phrases of the rated reviews, such as "not good", and what they add to the sentiment model.

Each function takes (spark, tables_dir).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reviewlab.functions.text import clean_text, split_on_space
from reviewlab.operators import features as feat
from reviewlab.operators import metrics as met
from reviewlab.operators import models as mdl
from reviewlab.operators.collocations import collocations, with_phrases
from reviewlab.plans import recipes as rc
from reviewlab.session import checkpoint_root, small_table
from reviewlab.sources import tables as tb

GAIN = "features string, n_terms bigint, n_phrases bigint, holdout_score double"


def with_words(docs: DataFrame) -> DataFrame:
    """Add ``words``: all words of the cleaned text in order, stop words included."""
    words = F.filter(split_on_space(clean_text("text")), lambda word: word != "")
    return docs.withColumn("words", F.coalesce(words, F.array().cast("array<string>"))).drop("text")


def mined_phrases(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Word pairs that rated reviews hold far more often than chance."""
    checkpoint_root(spark)
    with rc.training_set(tb.rated_reviews(spark, tables_dir), keep_text=True) as (docs, _):
        return collocations(with_words(docs))


def phrase_gain(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Naive Bayes on held-out reviews without and with phrases, which are mined from the training reviews alone."""
    checkpoint_root(spark)
    with rc.training_set(tb.rated_reviews(spark, tables_dir), keep_text=True) as (docs, labels):
        docs = with_words(docs)
        phrases = possible_terms(collocations(docs.where(~F.col("bucket").isin(rc.HOLDOUT_10))), mdl.NB)
        rows = [("terms", *holdout_score(docs, labels)),
                ("terms_and_phrases", *holdout_score(with_phrases(docs, phrases, "review_id"), labels))]
    return small_table(spark, rows, GAIN)


def possible_terms(phrases: DataFrame, recipe: mdl.Recipe) -> DataFrame:
    """The phrases that can enter the recipe's vocabulary: others are rarer than as many phrases as it holds terms."""
    return phrases.where(F.col("doc_freq") >= recipe.min_df).orderBy(
        F.desc("pair_count"), F.concat_ws(" ", "first_term", "second_term")).limit(recipe.vocab_size)


def holdout_score(docs: DataFrame, labels: list[str]) -> tuple[int, int, float | None]:
    """Terms and phrases in the vocabulary, and the balanced accuracy on the held-out tenth."""
    docs = mdl.persist(docs.select("review_id", "tokens", "label", "label_idx", "bucket"))
    held_out = F.col("bucket").isin(rc.HOLDOUT_10)
    try:
        train = docs.where(~held_out)
        terms = feat.vocabulary_terms(feat.build_vocabulary(train, mdl.NB.vocab_size, mdl.NB.min_df))
        scored = mdl.fit_recipe(mdl.NB, train, terms, labels).transform(docs.where(held_out))
        score = met.balanced_accuracy(met.collect_counts(scored, "label_idx"), [float(i) for i in range(len(labels))])
    finally:
        docs.unpersist()
    n_phrases = sum(" " in term for term in terms)
    return len(terms) - n_phrases, n_phrases, score if len(labels) == 2 else None
