"""Model recipes, fitted parameters, scoring and corpus profiles over the review tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reviewlab.operators import models as mdl
from reviewlab.operators import sketches as sk
from reviewlab.plans import recipes as rc
from reviewlab.sources import reviews as rv
from reviewlab.sources import tables as tb


def _rated(spark: SparkSession, base: str) -> DataFrame:
    return tb.rated_reviews(spark, base)


def _unrated(spark: SparkSession, base: str) -> DataFrame:
    return tb.unrated_reviews(spark, base)


def lr_cross_validation(spark: SparkSession, base: str) -> DataFrame:
    return rc.cv_summary(_rated(spark, base), mdl.LR)


def rf_cross_validation(spark: SparkSession, base: str) -> DataFrame:
    return rc.cv_summary(_rated(spark, base), mdl.RF)


def nb_cross_validation(spark: SparkSession, base: str) -> DataFrame:
    return rc.cv_summary(_rated(spark, base), mdl.NB)


def nb_fold_scores(spark: SparkSession, base: str) -> DataFrame:
    return rc.nb_fold_scores(_rated(spark, base))


def model_leaderboard(spark: SparkSession, base: str) -> DataFrame:
    return rc.leaderboard(_rated(spark, base))


def lr_holdout_score(spark: SparkSession, base: str) -> DataFrame:
    return rc.holdout_balanced_accuracy(_rated(spark, base), mdl.LR)


def nb_holdout_score(spark: SparkSession, base: str) -> DataFrame:
    return rc.holdout_balanced_accuracy(_rated(spark, base), mdl.NB)


def lr_holdout_f1(spark: SparkSession, base: str) -> DataFrame:
    return rc.holdout_weighted_f1(_rated(spark, base), mdl.LR, rc.HOLDOUT_30)


def rf_holdout_f1(spark: SparkSession, base: str) -> DataFrame:
    return rc.holdout_weighted_f1(_rated(spark, base), mdl.RF, rc.HOLDOUT_10)


def rf_tfidf_holdout_f1(spark: SparkSession, base: str) -> DataFrame:
    return rc.rf_hashed_tfidf_f1(_rated(spark, base))


def rf_categorical_holdout(spark: SparkSession, base: str) -> DataFrame:
    return rc.rf_categorical_test_error(_rated(spark, base))


def lr_iteration_search(spark: SparkSession, base: str) -> DataFrame:
    return rc.lr_iteration_search(_rated(spark, base))


def star_rating_f1(spark: SparkSession, base: str) -> DataFrame:
    return rc.star_rating_f1(_rated(spark, base))


def lr_coefficients(spark: SparkSession, base: str) -> DataFrame:
    return rc.lr_coefficients(_rated(spark, base))


def nb_parameters(spark: SparkSession, base: str) -> DataFrame:
    return rc.nb_parameters(_rated(spark, base))


def rf_training_predictions(spark: SparkSession, base: str) -> DataFrame:
    return rc.rf_training_predictions(_rated(spark, base))


def unrated_nb_scores(spark: SparkSession, base: str) -> DataFrame:
    return rc.score_unrated(_rated(spark, base), _unrated(spark, base))


def negative_unrated_reviews(spark: SparkSession, base: str) -> DataFrame:
    return rc.negative_reviews(_rated(spark, base), _unrated(spark, base))


def most_confident_predictions(spark: SparkSession, base: str) -> DataFrame:
    return rc.top_confident(_rated(spark, base), _unrated(spark, base))


def restaurant_sentiment(spark: SparkSession, base: str) -> DataFrame:
    return rc.restaurant_summary(_rated(spark, base), _unrated(spark, base))


def nb_holdout_confusion(spark: SparkSession, base: str) -> DataFrame:
    return rc.holdout_confusion(_rated(spark, base))


def nb_holdout_metrics(spark: SparkSession, base: str) -> DataFrame:
    return rc.holdout_metric_table(_rated(spark, base))


def nb_term_polarity(spark: SparkSession, base: str) -> DataFrame:
    return rc.term_polarity(_rated(spark, base))


def misclassified_holdout_reviews(spark: SparkSession, base: str) -> DataFrame:
    return rc.misclassified_holdout(_rated(spark, base))


def _all_prepared_tokens(spark: SparkSession, base: str) -> DataFrame:
    labeled = rv.prepare_labeled(_rated(spark, base)).select("tokens")
    unlabeled = rv.prepare_unlabeled(_unrated(spark, base)).select("tokens")
    return labeled.unionByName(unlabeled)


def vocabulary_size_estimate(spark: SparkSession, base: str) -> DataFrame:
    return sk.vocabulary_size(_all_prepared_tokens(spark, base))


def top_terms_estimate(spark: SparkSession, base: str) -> DataFrame:
    return sk.frequent_terms(_all_prepared_tokens(spark, base), 100)


def review_length_quantiles(spark: SparkSession, base: str) -> DataFrame:
    lengths = _all_prepared_tokens(spark, base).select(F.size("tokens").cast("bigint").alias("n_tokens"))
    return sk.length_quantiles(lengths)
