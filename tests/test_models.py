import numpy as np
from pyspark.ml.functions import vector_to_array

from reviewlab.operators import features as feat
from reviewlab.operators import metrics as met
from reviewlab.operators import models as mdl
from test_features import tiny

TERMS = ["good", "food", "bad"]


def test_naive_bayes_matches_hand_computed_tiny_corpus(spark):
    docs = tiny(spark)
    fitted = mdl.fit_recipe(mdl.NB, docs, TERMS, ["0", "1"])
    assert np.allclose(np.exp(fitted.model.pi.toArray()), [4 / 7, 3 / 7])
    assert np.allclose(np.exp(fitted.model.theta.toArray()), [[5 / 9, 3 / 9, 1 / 9], [1 / 6, 2 / 6, 3 / 6]])
    out = fitted.transform(docs).orderBy("review_id").select(
        "prediction", vector_to_array("probability")[0].alias("p0")).collect()
    assert [r["prediction"] for r in out] == [0, 0, 0, 1, 1]
    assert [round(r["p0"], 6) for r in out] == [0.936768, 0.816327, 0.816327, 0.228571, 0.228571]


def test_logistic_regression_objective(spark):
    docs = tiny(spark)
    fitted = mdl.fit_recipe(mdl.LR, docs, TERMS, ["0", "1"])
    w = fitted.model.coefficients.toArray()
    b = fitted.model.intercept
    x = np.array([[2, 1, 0], [1, 0, 0], [1, 1, 0], [0, 1, 1], [0, 0, 1]], dtype=float)
    y = np.array([0, 0, 0, 1, 1], dtype=float)
    sd = x.std(axis=0, ddof=1)
    z = x @ w + b
    loss = np.mean(np.log1p(np.exp(-np.abs(z))) + np.maximum(z, 0) - y * z)
    objective = loss + 0.3 / 2 * np.sum((w * sd) ** 2)
    assert abs(objective - 0.408320) < 1e-3
    assert np.allclose(w, [-0.6929, -0.0992, 1.3324], atol=0.02)


def test_metrics_of_ten_rows():
    counts = {(1.0, 1.0): 3, (1.0, 0.0): 1, (0.0, 0.0): 4, (0.0, 1.0): 2}
    assert round(met.balanced_accuracy(counts), 6) == 0.708333
    assert round(met.weighted_f1(counts), 6) == 0.703030
    assert met.accuracy(counts) == 0.7
    assert met.balanced_accuracy({(1.0, 1.0): 3}) is None


def test_forest_depends_on_neither_partitioning_nor_session(spark, medium):
    from reviewlab.plans import recipes as rc
    from reviewlab.sources import tables as tb
    with rc.training_set(tb.rated_reviews(spark, medium)) as (docs, labels):
        terms = feat.vocabulary_terms(feat.build_vocabulary(docs, 200, 7))
        a = mdl.fit_recipe(mdl.RF, docs.repartition(3), terms, labels)
        before = spark.conf.get("spark.sql.shuffle.partitions")
        spark.conf.set("spark.sql.shuffle.partitions", "9")
        b = mdl.fit_recipe(mdl.RF, docs.repartition(11, "bucket"), terms, labels)
        spark.conf.set("spark.sql.shuffle.partitions", before)
        pa = {r["review_id"]: r["prediction"] for r in a.transform(docs).select("review_id", "prediction").collect()}
        pb = {r["review_id"]: r["prediction"] for r in b.transform(docs).select("review_id", "prediction").collect()}
        assert pa == pb


def test_logistic_regression_objective_near_optimum(spark, medium):
    from reviewlab.plans import recipes as rc
    from reviewlab.sources import tables as tb
    with rc.training_set(tb.rated_reviews(spark, medium)) as (docs, labels):
        terms = feat.vocabulary_terms(feat.build_vocabulary(docs, 10000, 5))
        short = mdl.fit_recipe(mdl.LR, docs, terms, labels)
        long = mdl.fit_recipe(mdl.LR, docs, terms, labels, estimator=mdl.lr_estimator(300).setFeaturesCol(
            "features").setLabelCol("label_idx"))
        rows = feat.count_vectorizer(terms).transform(docs).select("features", "label_idx").collect()
    x = np.array([r["features"].toArray() for r in rows])
    y = np.array([r["label_idx"] for r in rows])
    sd = x.std(axis=0, ddof=1)

    def objective(m):
        w, b = m.model.coefficients.toArray(), m.model.intercept
        z = x @ w + b
        loss = np.mean(np.log1p(np.exp(-np.abs(z))) + np.maximum(z, 0) - y * z)
        return loss + 0.3 / 2 * np.sum((w * sd) ** 2)

    assert objective(short) <= objective(long) * 1.01
