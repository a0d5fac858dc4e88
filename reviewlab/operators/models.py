"""Classifiers over count features, and the training recipes built from them.

Models are Spark ML estimators fitted on sparse count vectors produced by a
vectorizer over a deterministic vocabulary (``features.fold_vocabularies``).
Every fit is seeded and, for the random forest, the training rows are laid
out by key first, so reruns give the same model on any input partitioning.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from dataclasses import dataclass, field, replace
from functools import partial
from collections.abc import Callable

from pyspark import StorageLevel
from pyspark.ml.classification import LogisticRegression, NaiveBayes, RandomForestClassifier
from pyspark.ml.feature import ElementwiseProduct, VectorSlicer
from pyspark.ml.linalg import Vectors
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reviewlab.operators import features as feat
from reviewlab.operators import metrics as met
from reviewlab.operators import naive_bayes as nbf
from reviewlab.session import checkpoint_root

# Seed of every randomized fit.
MODEL_SEED = 100
# Fits of one search that run concurrently as separate Spark jobs. More
# concurrent fits keep more copies of training rows cached at once; four
# measured fastest on eight cores.
DEFAULT_PARALLELISM = 4
# Rows that concurrent fits of all searches may hold together. A fit of many rows keeps all cores
# busy by itself, and several would push each other's copies out of memory.
ROWS_IN_FITS = 10_000_000
ROWS_PER_FIT_PARTITION = 50_000


def lr_estimator(max_iter: int = 20, reg_param: float = 0.3) -> LogisticRegression:
    """L2-regularized logistic regression: binomial for two classes, multinomial for more."""
    return LogisticRegression(maxIter=max_iter, regParam=reg_param, elasticNetParam=0.0)


def rf_estimator(num_trees: int = 10, max_depth: int = 5, max_bins: int = 32) -> RandomForestClassifier:
    """Bootstrapped trees with Gini impurity, seeded."""
    return RandomForestClassifier(numTrees=num_trees, maxDepth=max_depth, maxBins=max_bins, impurity="gini", seed=MODEL_SEED)


def nb_estimator(smoothing: float = 1.0) -> NaiveBayes:
    """Multinomial Naive Bayes with additive smoothing of priors and term counts."""
    return NaiveBayes(smoothing=smoothing, modelType="multinomial")


@dataclass(frozen=True)
class Recipe:
    """A feature setting (vocabulary size and minimum document frequency) and a classifier."""

    name: str
    vocab_size: int
    min_df: int
    make: Callable[[], object]
    ordered_input: bool = False

    def estimator(self, features_col: str = "features", label_col: str = "label_idx"):
        est = self.make()
        return est.setFeaturesCol(features_col).setLabelCol(label_col)


LR = Recipe("lr", 10000, 5, lr_estimator)
RF = Recipe("rf", 200, 7, rf_estimator, ordered_input=True)
NB = Recipe("nb", 10000, 5, nb_estimator)
RECIPES = {"lr": LR, "rf": RF, "nb": NB}


def variant(recipe: Recipe, **settings) -> Recipe:
    """The recipe with other settings of its estimator, such as ``reg_param`` or ``max_depth``."""
    return replace(recipe, make=partial(recipe.make, **settings))


def fit_partitions(df: DataFrame) -> int:
    """Partition count of order-sensitive fits; it follows from the training rows, not from the session."""
    return max(8, -(-df.count() // ROWS_PER_FIT_PARTITION))


def layout_by_key(df: DataFrame, key: str) -> DataFrame:
    """Hash-partition by key into a fixed count and sort within partitions.

    Bootstrap sampling and split finding draw per partition, so a fixed
    layout makes the forest reproducible whatever the input partitioning.
    An explicit partition count is never coalesced by adaptive execution.
    """
    return df.repartition(fit_partitions(df), key).sortWithinPartitions(key)


@dataclass
class FittedModel:
    """A vocabulary, its vectorizer, a fitted classifier and the labels it predicts."""

    recipe: Recipe
    terms: list[str]
    labels: list[str]
    model: object
    tokens_col: str = "tokens"
    extra: list = field(default_factory=list)

    def transform(self, df: DataFrame) -> DataFrame:
        vec = feat.count_vectorizer(self.terms, self.tokens_col, "features").transform(df)
        for stage in self.extra:
            vec = stage.transform(vec)
        return self.model.transform(vec)


def fit_recipe(recipe: Recipe, train: DataFrame, terms: list[str], labels: list[str],
               key: str = "review_id", tokens_col: str = "tokens", estimator=None) -> FittedModel:
    """Vectorize ``train`` over ``terms`` and fit the recipe's classifier on ``label_idx``."""
    vec = feat.count_vectorizer(terms, tokens_col, "features").transform(train)
    est = estimator if estimator is not None else recipe.estimator()
    # Iterative estimators keep their own copy of the vectors while they fit.
    rows = layout_by_key(vec, key) if recipe.ordered_input else vec
    return FittedModel(recipe, terms, labels, est.fit(rows.select(key, "features", "label_idx")), tokens_col)


def with_label_index(docs: DataFrame, labels: list[str], label_col: str = "label") -> DataFrame:
    return docs.withColumn("label_idx", feat.encode_labels(labels, label_col))


@dataclass
class CVResult:
    recipe: str
    folds: list[tuple[int, int, int, float | None]]
    cv_score: float | None
    training_score: float | None
    model: FittedModel
    n_rows: int
    #: (key, label_idx, prediction), if asked for: each row judged by the model of its own fold, which never saw it.
    predictions: DataFrame | None = None


def _mean(values) -> float | None:
    vals = [v for v in values if v is not None]
    return sum(vals) / len(vals) if vals else None


def run_parallel(tasks: list[Callable[[], object]], parallelism: int = DEFAULT_PARALLELISM) -> list:
    """Run independent fits as concurrent Spark jobs from driver threads."""
    if len(tasks) <= 1 or parallelism <= 1:
        return [t() for t in tasks]
    with ThreadPoolExecutor(max_workers=parallelism) as pool:
        futures = [pool.submit(t) for t in tasks]
        return [f.result() for f in futures]


def searches_at_once(n_rows: int, n_searches: int) -> int:
    """How many of ``n_searches`` searches over ``n_rows`` rows run concurrently."""
    return max(1, min(n_searches, ROWS_IN_FITS // max(n_rows, 1)))


def fits_at_once(n_rows: int, n_searches: int = 1) -> int:
    """How many fits of ``n_rows`` rows each of ``n_searches`` concurrent searches runs at a time."""
    return max(1, min(DEFAULT_PARALLELISM, ROWS_IN_FITS // (max(n_rows, 1) * n_searches)))


@dataclass
class SharedCounts:
    """``(key, label_idx, fold_col, counts)`` rows over the terms of all folds' vocabularies together.

    Counting terms costs more than a pass of most fits, so it happens once and
    every fold takes its own terms from the counts.
    """

    rows: DataFrame
    terms: list[str]

    def features(self, recipe: Recipe, vocabulary: list[str]):
        """The transformer that gives ``features`` over ``vocabulary``.

        Trees draw among the features, so they get those of the vocabulary
        alone, in its order. For a linear model it is enough, and faster, to
        set the others to zero: they get no weight.
        """
        vocabulary = vocabulary or [feat.EMPTY_VOCABULARY_TERM]
        if recipe.ordered_input:
            place = {term: i for i, term in enumerate(self.terms)}
            return VectorSlicer(inputCol="counts", outputCol="features", indices=[place[term] for term in vocabulary])
        known = set(vocabulary)
        return ElementwiseProduct(inputCol="counts", outputCol="features",
                                  scalingVec=Vectors.dense([float(term in known) for term in self.terms]))


@contextmanager
def shared_counts(docs: DataFrame, recipe: Recipe, vocabs: dict[int, list[str]], key: str = "review_id",
                  fold_col: str = "bucket"):
    """Persisted ``SharedCounts`` of ``docs`` for the recipe's fits with ``vocabs``.

    For order-sensitive fits the rows are laid out by key: a fold's rows are a
    filter of that layout, which is the one they would get on their own.
    """
    # The vocabulary of all rows comes first.
    terms = list(dict.fromkeys(term for fold in sorted(vocabs) for term in vocabs[fold])) + [feat.EMPTY_VOCABULARY_TERM]
    rows = feat.count_vectorizer(terms, "tokens", "counts").transform(docs).select(key, "label_idx", fold_col, "counts")
    rows = persist(layout_by_key(rows, key) if recipe.ordered_input else rows)
    try:
        yield SharedCounts(rows, terms)
    finally:
        rows.unpersist()


def cross_validate(docs: DataFrame, recipe: Recipe, labels: list[str], n_folds: int = 10,
                   key: str = "review_id", fold_col: str = "bucket", vocabs: dict[int, list[str]] | None = None,
                   parallelism: int | None = None, counts: SharedCounts | None = None,
                   keep_predictions: bool = False) -> CVResult:
    """K-fold cross-validation with per-fold vocabularies, then a refit on all rows.

    ``docs`` holds ``(key, tokens, label_idx, fold_col)`` and should be
    persisted by the caller. Vocabularies of all folds come from one
    aggregation; the fold fits and the refit run concurrently. A fold's score
    is its balanced accuracy, undefined (None) when its held-out part lacks a
    label; ``cv_score`` averages the defined ones. ``training_score`` scores
    the refit model on the rows it was fitted on. With fewer folds than
    buckets, buckets are joined. ``counts`` may hold the ``shared_counts`` of
    these folds, which serve several settings of a recipe.
    """
    docs = docs.withColumn(fold_col, F.col(fold_col) % n_folds)
    if vocabs is None:
        vocabs = feat.fold_vocabulary_lists(docs, recipe.vocab_size, recipe.min_df, n_folds, fold_col)
    sizes = {r[fold_col]: int(r["n"]) for r in docs.groupBy(fold_col).agg(F.count(F.lit(1)).alias("n")).collect()}
    n_rows = sum(sizes.values())
    parallelism = parallelism or fits_at_once(n_rows)
    if recipe.name == NB.name:
        return _nb_cross_validate(docs, recipe, labels, n_folds, sizes, vocabs, key, fold_col, parallelism, keep_predictions)
    if counts is not None:
        return _cross_validate_fits(counts, recipe, labels, n_folds, sizes, vocabs, key, fold_col, parallelism, keep_predictions)
    with shared_counts(docs, recipe, vocabs, key, fold_col) as own:
        return _cross_validate_fits(own, recipe, labels, n_folds, sizes, vocabs, key, fold_col, parallelism, keep_predictions)


def _cross_validate_fits(counts: SharedCounts, recipe: Recipe, labels: list[str], n_folds: int, sizes: dict[int, int],
                         vocabs: dict[int, list[str]], key: str, fold_col: str, parallelism: int, keep_predictions: bool) -> CVResult:
    """One fit for each fold that has training rows, and the refit."""
    n_rows = sum(sizes.values())
    folds = [f for f in range(n_folds) if n_rows > sizes.get(f, 0)]

    def fit(fold: int) -> tuple:
        features = counts.features(recipe, vocabs.get(fold, []))
        rows = features.transform(counts.rows.where(F.col(fold_col) != fold)).select(key, "features", "label_idx")
        if not recipe.ordered_input:
            return features, recipe.estimator().fit(rows)
        # A forest reads its rows three times before it keeps its own copy, and taking their terms costs more than reading them.
        rows = persist(rows)
        try:
            return features, recipe.estimator().fit(rows)
        finally:
            rows.unpersist()

    def judged(fold: int, rows: DataFrame, features, model) -> DataFrame:
        return model.transform(features.transform(rows)).select(key, F.lit(fold).alias("fold"), "label_idx", "prediction")

    # No row is in fold ALL_ROWS, so the refit leaves none out.
    fitted = dict(zip([feat.ALL_ROWS, *folds], run_parallel([lambda f=f: fit(f) for f in [feat.ALL_ROWS, *folds]], parallelism)))
    predictions = judged(feat.ALL_ROWS, counts.rows, *fitted[feat.ALL_ROWS])
    for f in folds:
        predictions = predictions.unionByName(judged(f, counts.rows.where(F.col(fold_col) == f), *fitted[f]))
    # Trees know the vocabulary of all rows alone; a linear model knows all terms, most of the others without weight.
    terms = (vocabs.get(feat.ALL_ROWS) or [feat.EMPTY_VOCABULARY_TERM]) if recipe.ordered_input else counts.terms
    refit = FittedModel(recipe, terms, labels, fitted[feat.ALL_ROWS][1])
    return _cv_result(recipe, labels, n_folds, sizes, predictions, refit, key, keep_predictions)


def _cv_result(recipe: Recipe, labels: list[str], n_folds: int, sizes: dict[int, int], predictions: DataFrame,
               refit: FittedModel, key: str, keep_predictions: bool) -> CVResult:
    """Scores from ``predictions`` (key, fold, label_idx, prediction); fold ``ALL_ROWS`` is the refit model's."""
    if keep_predictions:
        checkpoint_root(predictions.sparkSession)
        predictions = predictions.checkpoint(eager=True)
    n_rows = sum(sizes.values())
    label_values = [float(i) for i in range(len(labels))]
    counts = met.grouped_counts(predictions, "fold", "label_idx", "prediction")
    folds = []
    for f in range(n_folds):
        score = met.balanced_accuracy(counts.get(f, {}), label_values) if sizes.get(f, 0) else None
        folds.append((f, n_rows - sizes.get(f, 0), sizes.get(f, 0), score))
    training = met.balanced_accuracy(counts.get(feat.ALL_ROWS, {}), label_values)
    own = predictions.where(F.col("fold") != feat.ALL_ROWS).select(key, "label_idx", "prediction") if keep_predictions else None
    return CVResult(recipe.name, folds, _mean(s for *_, s in folds), training, refit, n_rows, own)


def _nb_cross_validate(docs: DataFrame, recipe: Recipe, labels: list[str], n_folds: int, sizes: dict[int, int],
                       vocabs: dict[int, list[str]], key: str, fold_col: str, parallelism: int, keep_predictions: bool) -> CVResult:
    """Naive Bayes cross-validation from one aggregation, with the refit model fitted on all rows."""
    n_labels = max(len(labels), 2)
    table, priors = nbf.fold_parameters(docs, vocabs, n_labels, recipe.estimator().getSmoothing(), fold_col=fold_col)
    predictions = nbf.fold_predictions(docs, table, priors, n_labels, key, fold_col).withColumnRenamed("true_label", "label_idx")
    refit = fit_recipe(recipe, docs, vocabs.get(feat.ALL_ROWS, []), labels, key)
    return _cv_result(recipe, labels, n_folds, sizes, predictions, refit, key, keep_predictions)


def persist(df: DataFrame) -> DataFrame:
    """Keep prepared rows for iterative fits; recomputed from the scan if an executor is lost."""
    return df.persist(StorageLevel.MEMORY_AND_DISK)
