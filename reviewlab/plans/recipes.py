"""Training recipes, model selection and scoring over the review tables.

Each function takes the feed DataFrames and returns a small result
DataFrame. Prepared training rows are persisted once per call and released
at the end; everything collected to the driver is bounded by the vocabulary
size, the number of labels or the number of folds.
"""

from __future__ import annotations

from contextlib import ExitStack, contextmanager

from pyspark.ml.feature import HashingTF, IDF, VectorIndexer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reviewlab.operators import features as feat
from reviewlab.operators import metrics as met
from reviewlab.operators import models as mdl
from reviewlab.session import checkpoint_root, small_table, spread
from reviewlab.sources import reviews as rv

HOLDOUT_10 = [9]
HOLDOUT_30 = [7, 8, 9]
POSITIVE = "1"
NEGATIVE = "0"


@contextmanager
def training_set(rated: DataFrame, label: str = "sentiment", keep_text: bool = False):
    """Persisted ``(review_id, tokens, label, bucket, label_idx)`` rows and their label list.

    ``keep_text`` adds the review text, for reports that show it.
    """
    docs = mdl.persist(rv.training_documents(rated, label, keep_text=keep_text))
    try:
        labels = feat.label_list(docs, "label")
        yield mdl.with_label_index(docs, labels), labels
    finally:
        docs.unpersist()


def _one_row(spark, values: dict, schema: str) -> DataFrame:
    return small_table(spark, [tuple(values.values())], schema)


def _split(docs: DataFrame, holdout: list[int]):
    test = F.col("bucket").isin(holdout)
    return docs.where(~test), docs.where(test)


def _train_vocab(train: DataFrame, recipe: mdl.Recipe) -> list[str]:
    return feat.vocabulary_terms(feat.build_vocabulary(train, recipe.vocab_size, recipe.min_df))


def _label_values(labels: list[str]) -> list[float]:
    return [float(i) for i in range(len(labels))]


# ---------------------------------------------------------------- cross-validation

def cv_summary(rated: DataFrame, recipe: mdl.Recipe, n_folds: int = 10) -> DataFrame:
    """``(n_rows, cv_score, training_score)`` of one recipe under k-fold cross-validation."""
    spark = rated.sparkSession
    with training_set(rated) as (docs, labels):
        res = mdl.cross_validate(docs, recipe, labels, n_folds)
    return _one_row(spark, {"n_rows": res.n_rows, "cv_score": res.cv_score, "training_score": res.training_score},
                    "n_rows bigint, cv_score double, training_score double")


def nb_fold_scores(rated: DataFrame, n_folds: int = 10) -> DataFrame:
    """``(fold, n_train, n_test, balanced_accuracy)`` of Naive Bayes per fold."""
    spark = rated.sparkSession
    with training_set(rated) as (docs, labels):
        res = mdl.cross_validate(docs, mdl.NB, labels, n_folds)
    return small_table(spark, res.folds, "fold int, n_train bigint, n_test bigint, balanced_accuracy double")


# Candidates in the order that breaks score ties: a stable ascending sort
# followed by taking the last item prefers Naive Bayes, then the forest, then
# logistic regression.
TIE_ORDER = ["lr", "rf", "nb"]


def compare_recipes(docs: DataFrame, labels: list[str], n_folds: int = 10,
                    select_by: str = "training", keep_predictions: bool = False) -> tuple[list[mdl.CVResult], str]:
    """Cross-validate LR, RF and NB and pick the winner.

    ``select_by="training"`` ranks by balanced accuracy on the rows the
    refit model was trained on, as the original job did; ``"cv"`` ranks by
    the cross-validated score. LR and NB share one set of fold
    vocabularies; unless there are very many rows, the three searches run
    concurrently, each with its own fits in parallel, so the forest's jobs
    fill the cores that logistic regression leaves idle between optimizer
    steps.
    """
    docs = docs.withColumn("bucket", F.col("bucket") % n_folds)
    wide = feat.bucket_term_stats(docs, n_folds=n_folds).persist()
    try:
        vocab_lr_nb = feat.fold_vocabulary_lists(docs, mdl.LR.vocab_size, mdl.LR.min_df, n_folds, wide=wide)
        vocab_rf = feat.fold_vocabulary_lists(docs, mdl.RF.vocab_size, mdl.RF.min_df, n_folds, wide=wide)
    finally:
        wide.unpersist()
    searches = [(mdl.LR, vocab_lr_nb), (mdl.RF, vocab_rf), (mdl.NB, vocab_lr_nb)]
    n_rows = docs.count()
    at_once = mdl.searches_at_once(n_rows, len(searches))
    results = mdl.run_parallel([
        lambda r=recipe, v=vocabs: mdl.cross_validate(docs, r, labels, n_folds, vocabs=v, parallelism=mdl.fits_at_once(n_rows, at_once),
                                                      keep_predictions=keep_predictions)
        for recipe, vocabs in searches], at_once)
    return results, best_recipe(results, select_by)


def best_recipe(results: list[mdl.CVResult], select_by: str) -> str:
    """The recipe with the highest score; an undefined score ranks last."""
    def rank(r: mdl.CVResult) -> tuple[float, int]:
        score = r.training_score if select_by == "training" else r.cv_score
        return -1.0 if score is None else score, TIE_ORDER.index(r.recipe)

    return max(results, key=rank).recipe


def tune(docs: DataFrame, labels: list[str], grids: dict[str, dict[str, mdl.Recipe]],
         n_folds: int = 10) -> tuple[dict[tuple[str, str], mdl.CVResult], dict[str, mdl.CVResult]]:
    """Cross-validate every setting of each model's grid.

    Returns the results by (model, setting) and each model's best one, whose
    ``model`` is refitted on all rows. Ties go to the setting listed first; an
    undefined score ranks last. Settings with equal vocabularies share them,
    and a model's settings share the term counts of the rows.
    """
    docs = docs.withColumn("bucket", F.col("bucket") % n_folds)
    sizes = {(recipe.vocab_size, recipe.min_df) for grid in grids.values() for recipe in grid.values()}
    wide = feat.bucket_term_stats(docs, n_folds=n_folds).persist()
    try:
        vocabs = {size: feat.fold_vocabulary_lists(docs, *size, n_folds, wide=wide) for size in sorted(sizes)}
    finally:
        wide.unpersist()
    results = {}
    for model, grid in grids.items():
        with ExitStack() as held:
            counts: dict[tuple, mdl.SharedCounts] = {}
            for setting, recipe in grid.items():
                size = recipe.vocab_size, recipe.min_df
                if recipe.name != mdl.NB.name and size not in counts:
                    counts[size] = held.enter_context(mdl.shared_counts(docs, recipe, vocabs[size]))
                results[model, setting] = mdl.cross_validate(docs, recipe, labels, n_folds, vocabs=vocabs[size], counts=counts.get(size))
    best = {model: max((results[model, setting] for setting in grid), key=lambda r: -1.0 if r.cv_score is None else r.cv_score)
            for model, grid in grids.items()}
    return results, best


def leaderboard(rated: DataFrame, n_folds: int = 10, select_by: str = "training") -> DataFrame:
    """``(model, cv_score, training_score, selected)`` for the three candidates."""
    spark = rated.sparkSession
    with training_set(rated) as (docs, labels):
        results, winner = compare_recipes(docs, labels, n_folds, select_by)
    rows = [(r.recipe, r.cv_score, r.training_score, r.recipe == winner) for r in results]
    return small_table(spark, rows, "model string, cv_score double, training_score double, selected boolean")


# ---------------------------------------------------------------- holdout recipes

def _holdout_predictions(docs: DataFrame, labels: list[str], recipe: mdl.Recipe, holdout: list[int],
                         estimator=None) -> tuple[int, int, DataFrame]:
    train, test = _split(docs, holdout)
    terms = _train_vocab(train, recipe)
    fitted = mdl.fit_recipe(recipe, train, terms, labels, estimator=estimator)
    n_train, n_test = train.count(), test.count()
    return n_train, n_test, fitted.transform(test)


def holdout_balanced_accuracy(rated: DataFrame, recipe: mdl.Recipe, holdout: list[int] = HOLDOUT_10) -> DataFrame:
    """``(n_train, n_test, holdout_score)``: fit on the training buckets, balanced accuracy on the holdout."""
    spark = rated.sparkSession
    with training_set(rated) as (docs, labels):
        n_train, n_test, pred = _holdout_predictions(docs, labels, recipe, holdout)
        score = met.balanced_accuracy(met.collect_counts(pred, "label_idx"), _label_values(labels))
    return _one_row(spark, {"n_train": n_train, "n_test": n_test, "holdout_score": score},
                    "n_train bigint, n_test bigint, holdout_score double")


def holdout_weighted_f1(rated: DataFrame, recipe: mdl.Recipe, holdout: list[int], label: str = "sentiment",
                        estimator=None) -> DataFrame:
    """``(n_train, n_test, weighted_f1)`` of a recipe on a holdout."""
    spark = rated.sparkSession
    with training_set(rated, label) as (docs, labels):
        n_train, n_test, pred = _holdout_predictions(docs, labels, recipe, holdout, estimator)
        f1 = met.weighted_f1(met.collect_counts(pred, "label_idx"))
    return _one_row(spark, {"n_train": n_train, "n_test": n_test, "weighted_f1": f1},
                    "n_train bigint, n_test bigint, weighted_f1 double")


def star_rating_f1(rated: DataFrame) -> DataFrame:
    """Five-class star rating with multinomial LR: ``(n_train, n_test, n_classes, weighted_f1)``."""
    spark = rated.sparkSession
    with training_set(rated, "stars") as (docs, labels):
        train, test = _split(docs, HOLDOUT_10)
        n_classes = train.select("label").distinct().count()
        terms = _train_vocab(train, mdl.LR)
        fitted = mdl.fit_recipe(mdl.LR, train, terms, labels)
        f1 = met.weighted_f1(met.collect_counts(fitted.transform(test), "label_idx"))
        n_train, n_test = train.count(), test.count()
    return _one_row(spark, {"n_train": n_train, "n_test": n_test, "n_classes": n_classes, "weighted_f1": f1},
                    "n_train bigint, n_test bigint, n_classes int, weighted_f1 double")


def lr_iteration_search(rated: DataFrame, iterations: tuple[int, ...] = (10, 15, 20)) -> DataFrame:
    """Choose LR's iteration limit on one 90/10 validation split, then refit on all rows.

    ``(max_iter, validation_score, selected, training_score)``; ties go to
    the smaller limit. The three validation fits run concurrently.
    """
    spark = rated.sparkSession
    with training_set(rated) as (docs, labels):
        train, valid = _split(docs, HOLDOUT_10)
        terms = _train_vocab(train, mdl.LR)
        vals = _label_values(labels)
        fits = mdl.run_parallel([
            lambda it=it: mdl.fit_recipe(mdl.LR, train, terms, labels, estimator=mdl.LR.estimator().setMaxIter(it))
            for it in iterations])
        scores = [met.balanced_accuracy(met.collect_counts(m.transform(valid), "label_idx"), vals) for m in fits]
        best = max(range(len(iterations)), key=lambda i: (-1.0 if scores[i] is None else scores[i], -iterations[i]))
        all_terms = _train_vocab(docs, mdl.LR)
        refit = mdl.fit_recipe(mdl.LR, docs, all_terms, labels,
                               estimator=mdl.LR.estimator().setMaxIter(iterations[best]))
        training = met.balanced_accuracy(met.collect_counts(refit.transform(docs), "label_idx"), vals)
    rows = [(it, scores[i], i == best, training) for i, it in enumerate(iterations)]
    return small_table(spark, rows, "max_iter int, validation_score double, selected boolean, training_score double")


def rf_hashed_tfidf_f1(rated: DataFrame, num_features: int = 10, min_doc_freq: int = 7) -> DataFrame:
    """Forest over hashed TF-IDF features with labels indexed on the training part only.

    Holdout labels unseen in training get index -1 and so always count as errors.
    """
    spark = rated.sparkSession
    docs = mdl.persist(rv.training_documents(rated))
    try:
        train, test = _split(docs, HOLDOUT_10)
        labels = feat.label_list(train, "label")
        train = mdl.with_label_index(train, labels)
        test = mdl.with_label_index(test, labels)
        hashing = HashingTF(inputCol="tokens", outputCol="tf", numFeatures=num_features)
        idf = IDF(inputCol="tf", outputCol="features", minDocFreq=min_doc_freq).fit(hashing.transform(train))
        train_vec = mdl.layout_by_key(idf.transform(hashing.transform(train)), "review_id")
        forest = mdl.RF.estimator().fit(train_vec.select("review_id", "features", "label_idx"))
        pred = forest.transform(idf.transform(hashing.transform(test)))
        f1 = met.weighted_f1(met.collect_counts(pred, "label_idx"))
        n_train, n_test = train.count(), test.count()
    finally:
        docs.unpersist()
    return _one_row(spark, {"n_train": n_train, "n_test": n_test, "weighted_f1": f1},
                    "n_train bigint, n_test bigint, weighted_f1 double")


def rf_categorical_test_error(rated: DataFrame, max_categories: int = 4) -> DataFrame:
    """Forest over count features whose low-cardinality slots are categories; test error on 30%."""
    spark = rated.sparkSession
    with training_set(rated) as (docs, labels):
        train, test = _split(docs, HOLDOUT_30)
        terms = _train_vocab(train, mdl.RF)
        vectorizer = feat.count_vectorizer(terms, "tokens", "counts")
        # Categories come from all rows, so that every holdout count has one.
        indexer = VectorIndexer(inputCol="counts", outputCol="features", maxCategories=max_categories).fit(
            vectorizer.transform(docs))
        train_vec = mdl.layout_by_key(indexer.transform(vectorizer.transform(train)), "review_id")
        forest = mdl.RF.estimator().fit(train_vec.select("review_id", "features", "label_idx"))
        pred = forest.transform(indexer.transform(vectorizer.transform(test)))
        decoded = pred.select((feat.decode_labels(labels, "prediction") != F.col("label")).alias("wrong"))
        agg = decoded.agg(F.count(F.lit(1)).alias("n"), F.sum(F.col("wrong").cast("int")).alias("bad")).first()
        n_train = train.count()
        error = (agg["bad"] / agg["n"]) if agg["n"] else None
    return _one_row(spark, {"n_train": n_train, "n_test": int(agg["n"]), "test_error": error},
                    "n_train bigint, n_test bigint, test_error double")


# ---------------------------------------------------------------- fitted parameters

def lr_coefficients(rated: DataFrame) -> DataFrame:
    """``(term, coefficient)`` of binomial LR on all valid rows; term null holds the intercept."""
    spark = rated.sparkSession
    with training_set(rated) as (docs, labels):
        terms = _train_vocab(docs, mdl.LR)
        fitted = mdl.fit_recipe(mdl.LR, docs, terms, labels)
    coef = fitted.model.coefficients.toArray().tolist()
    rows = list(zip(terms, coef)) + [(None, float(fitted.model.intercept))]
    return spark.createDataFrame(rows, "term string, coefficient double")


def nb_parameters(rated: DataFrame) -> DataFrame:
    """``(label, label_index, term, log_prior, log_likelihood)`` of NB on all valid rows."""
    spark = rated.sparkSession
    with training_set(rated) as (docs, labels):
        terms = _train_vocab(docs, mdl.NB)
        fitted = mdl.fit_recipe(mdl.NB, docs, terms, labels)
    pi = fitted.model.pi.toArray().tolist()
    theta = fitted.model.theta.toArray()
    rows = [(lab, i, t, pi[i], float(theta[i, j])) for i, lab in enumerate(labels) for j, t in enumerate(terms)
            if i < len(pi)]
    return spark.createDataFrame(rows, "label string, label_index int, term string, log_prior double, "
                                       "log_likelihood double")


def rf_training_predictions(rated: DataFrame) -> DataFrame:
    """``(review_id, predicted_label, prob_positive)`` of the forest on the rows it was fitted on."""
    with training_set(rated) as (docs, labels):
        terms = _train_vocab(docs, mdl.RF)
        fitted = mdl.fit_recipe(mdl.RF, docs, terms, labels)
        pos = labels.index(POSITIVE) if POSITIVE in labels else None
        prob = vector_to_array(F.col("probability"))[pos] if pos is not None else F.lit(0.0)
        out = fitted.transform(docs).select(
            "review_id", feat.decode_labels(labels, "prediction").alias("predicted_label"),
            prob.cast("double").alias("prob_positive"))
        return materialize(out)


def materialize(df: DataFrame) -> DataFrame:
    """Run ``df`` once and return its rows from a checkpoint, so later reads do not refit."""
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)


# ---------------------------------------------------------------- scoring with Naive Bayes

def fit_sentiment_nb(docs: DataFrame, labels: list[str]) -> mdl.FittedModel:
    """NB with smoothing 1 on the 10000-term vocabulary of all ``docs``, which must hold both sentiments."""
    if not {NEGATIVE, POSITIVE} <= set(labels):
        raise ValueError("sentiment can only be learned from reviews of both kinds, rated 1 to 3 and 4 to 5")
    return mdl.fit_recipe(mdl.NB, docs, _train_vocab(docs, mdl.NB), labels)


def nb_margin_columns(fitted: mdl.FittedModel) -> list:
    """``predicted_label`` and ``margin = score("1") - score("0")`` from NB's per-class log joint scores.

    A zero margin, as for a review without vocabulary terms and balanced
    priors, goes to the label with index 0.
    """
    labels = fitted.labels
    raw = vector_to_array(F.col("rawPrediction"))
    margin = raw[labels.index(POSITIVE)] - raw[labels.index(NEGATIVE)]
    predicted = (F.when(F.col("margin") > 0, F.lit(POSITIVE)).when(F.col("margin") < 0, F.lit(NEGATIVE))
                 .otherwise(F.lit(labels[0])))
    return [margin.alias("margin"), predicted]


def score_with_nb(fitted: mdl.FittedModel, prepared: DataFrame, keep: list[str]) -> DataFrame:
    """Score prepared rows (with ``tokens``), keeping ``keep`` columns, one output row per input row.

    The row is packed and unpacked once it is scored: a later filter on the
    result would otherwise be moved below and score each row a second time.
    """
    margin, predicted = nb_margin_columns(fitted)
    scored = fitted.transform(prepared).select(F.inline(F.array(F.struct(*keep, margin))))
    return scored.withColumn("predicted_label", predicted)


def score_unrated(rated: DataFrame, unrated: DataFrame) -> DataFrame:
    """``(review_id, predicted_label, margin)`` for every unrated row, copies kept."""
    with training_set(rated) as (docs, labels):
        fitted = fit_sentiment_nb(docs, labels)
    return score_with_nb(fitted, rv.prepare_unlabeled(unrated), ["review_id"]).select("review_id", "predicted_label", "margin")


def score_unrated_distinct(rated: DataFrame, unrated: DataFrame,
                           extra: list[str] | None = None) -> tuple[DataFrame, list[str]]:
    """Scores of one row per distinct unrated review (copies are identical), with ``extra`` columns.

    Returns the scores and the sentiment labels in index order.
    """
    extra = extra or []
    with training_set(rated) as (docs, labels):
        fitted = fit_sentiment_nb(docs, labels)
    distinct = rv.latest_per_key(spread(unrated.select("review_id", "text", *extra, "crawled_at")))
    return score_with_nb(fitted, rv.with_tokens(distinct), ["review_id", *extra]), labels


def negative_reviews(rated: DataFrame, unrated: DataFrame) -> DataFrame:
    """Unrated rows predicted negative, with their text as stored (copies kept)."""
    with training_set(rated) as (docs, labels):
        fitted = fit_sentiment_nb(docs, labels)
    scored = score_with_nb(fitted, rv.prepare_unlabeled(unrated), ["review_id", "text"])
    return scored.where(F.col("predicted_label") == NEGATIVE).select("review_id", "text")


def top_confident(rated: DataFrame, unrated: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` distinct reviews predicted as label index 0 with the largest score gap.

    The top-k is a bounded heap per partition, so only ``k`` rows per task
    reach the final merge.
    """
    scored, labels = score_unrated_distinct(rated, unrated)
    lab0 = labels[0]
    conf = F.col("margin") if lab0 == POSITIVE else -F.col("margin")
    top = (scored.where(F.col("predicted_label") == lab0).select("review_id", "predicted_label", conf.alias("confidence"))
           .orderBy(F.desc("confidence"), F.asc("review_id")).limit(k))
    order = Window.orderBy(F.desc("confidence"), F.asc("review_id"))
    return top.select(F.row_number().over(order).cast("int").alias("rank"), "review_id", "predicted_label", "confidence")


def restaurant_summary(rated: DataFrame, unrated: DataFrame) -> DataFrame:
    """Per restaurant (null is its own group): reviews, positive predictions and their share.

    The group-by combines map-side, so the restaurant holding a tenth of all
    reviews sends one partial row per task rather than its reviews.
    """
    scored, _ = score_unrated_distinct(rated, unrated, ["restaurant_id"])
    return scored.groupBy("restaurant_id").agg(
        F.count(F.lit(1)).alias("n_reviews"),
        F.sum((F.col("predicted_label") == POSITIVE).cast("long")).alias("n_positive"),
    ).select("restaurant_id", "n_reviews", "n_positive",
             (F.col("n_positive") / F.col("n_reviews")).alias("positive_share"))


def nb_holdout_labels(rated: DataFrame) -> DataFrame:
    """``(review_id, true_label, predicted_label)`` of NB on the 10% holdout, materialized."""
    with training_set(rated) as (docs, labels):
        train, test = _split(docs, HOLDOUT_10)
        fitted = mdl.fit_recipe(mdl.NB, train, _train_vocab(train, mdl.NB), labels)
        out = score_with_nb(fitted, test, ["review_id", "label"]).select(
            "review_id", F.col("label").alias("true_label"), "predicted_label")
        return materialize(out)


def holdout_confusion(rated: DataFrame) -> DataFrame:
    """``(true_label, predicted_label, n)`` for the four sentiment pairs, zeros included."""
    spark = rated.sparkSession
    pred = nb_holdout_labels(rated)
    counts = pred.groupBy("true_label", "predicted_label").agg(F.count(F.lit(1)).alias("n"))
    pairs = small_table(spark, [(t, p) for t in (NEGATIVE, POSITIVE) for p in (NEGATIVE, POSITIVE)],
                        "true_label string, predicted_label string")
    return (pairs.join(counts, ["true_label", "predicted_label"], "left")
            .select("true_label", "predicted_label", F.coalesce("n", F.lit(0)).cast("bigint").alias("n")))


def holdout_metric_table(rated: DataFrame) -> DataFrame:
    """``(metric, value)``: hard-prediction AUC, weighted F1, accuracy and error of NB on the holdout."""
    spark = rated.sparkSession
    pred = nb_holdout_labels(rated)
    counts = met.collect_counts(pred, "true_label", "predicted_label")
    acc = met.accuracy(counts)
    rows = [("auc", met.balanced_accuracy(counts, (NEGATIVE, POSITIVE))),
            ("weighted_f1", met.weighted_f1(counts)),
            ("accuracy", acc),
            ("error", None if acc is None else 1.0 - acc)]
    return small_table(spark, rows, "metric string, value double")


# ---------------------------------------------------------------- model inspection

def term_polarity(rated: DataFrame) -> DataFrame:
    """``(term, log_ratio, n_positive, n_negative)`` for every term of the NB vocabulary.

    ``log_ratio`` is the positive minus the negative term log-likelihood of
    NB fitted on all valid rows: above zero a term pushes a review towards
    positive. ``n_positive`` and ``n_negative`` count the term's
    occurrences in positive and negative reviews (one partially aggregated
    pass over exploded tokens joined to the broadcast, vocabulary-bounded
    term list).
    """
    spark = rated.sparkSession
    with training_set(rated) as (docs, labels):
        terms = _train_vocab(docs, mdl.NB)
        fitted = mdl.fit_recipe(mdl.NB, docs, terms, labels)
        theta = fitted.model.theta.toArray()
        pos, neg = labels.index(POSITIVE), labels.index(NEGATIVE)
        ratios = spark.createDataFrame([(t, float(theta[pos, j] - theta[neg, j])) for j, t in enumerate(terms)],
                                       "term string, log_ratio double")
        occ = docs.select(F.col("label"), F.explode("tokens").alias("term")).join(
            F.broadcast(ratios.select("term")), "term").groupBy("term").agg(
            F.sum((F.col("label") == POSITIVE).cast("long")).alias("n_positive"),
            F.sum((F.col("label") == NEGATIVE).cast("long")).alias("n_negative"))
        out = ratios.join(occ, "term", "left").select(
            "term", "log_ratio", F.coalesce("n_positive", F.lit(0)).alias("n_positive"),
            F.coalesce("n_negative", F.lit(0)).alias("n_negative"))
        return materialize(out)


def misclassified_holdout(rated: DataFrame) -> DataFrame:
    """Holdout reviews whose NB prediction disagrees with their stars, with the text for reading."""
    with training_set(rated, keep_text=True) as (docs, labels):
        train, test = _split(docs, HOLDOUT_10)
        fitted = mdl.fit_recipe(mdl.NB, train, _train_vocab(train, mdl.NB), labels)
        out = score_with_nb(fitted, test, ["review_id", "label", "text"]).where(
            F.col("predicted_label") != F.col("label")).select(
            "review_id", F.col("label").alias("true_label"), "predicted_label", "margin", "text")
        return materialize(out)
