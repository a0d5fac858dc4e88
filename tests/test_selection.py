import math

import pytest
from reviewlab.functions.ratings import binarize_rating
from reviewlab.operators import features as feat
from reviewlab.operators import models as mdl
from reviewlab.plans import jobs
from reviewlab.plans import recipes as rc
from reviewlab.sources import reviews as rv

# Made-up reviews; each is repeated once in each of the ten folds.
REVIEWS = [("5", "Great food, GREAT staff!"), ("5", "Great service."), ("4", "The pizza was great."),
           ("4", "Pretty great food"), ("3", "The pizza was awful..."), ("2", "Awful service."),
           ("1", "Awful food; awful staff.")]


def _docs(spark):
    rows = [(fold * 100 + i, fold, r, t) for fold in range(10) for i, (r, t) in enumerate(REVIEWS)]
    df = spark.createDataFrame(rows, "review_id long, bucket int, rating string, text string")
    return rv.with_tokens(df).withColumn("label", binarize_rating("rating"))


def test_all_models_tie_and_the_tie_rule_selects_naive_bayes(spark):
    docs = _docs(spark).persist()
    labels = feat.label_list(docs, "label")
    assert labels == ["1", "0"]
    docs = mdl.with_label_index(docs, labels)
    vocab = feat.collect_fold_vocabularies(feat.fold_vocabularies(docs, 10000, 5, 10))
    assert vocab[feat.ALL_ROWS] == ["great", "awful", "food", "pizza", "service", "staff", "pretty"]
    results, winner = rc.compare_recipes(docs, labels, 10)
    assert {r.recipe: (r.cv_score, r.training_score) for r in results} == {
        "lr": (1.0, 1.0), "rf": (1.0, 1.0), "nb": (1.0, 1.0)}
    assert winner == "nb"
    nb = next(r.model for r in results if r.recipe == "nb")
    unrated = spark.createDataFrame([(1, "great pizza!"), (2, "AWFUL service"), (3, "zzz"), (4, "!!!")],
                                    "review_id long, text string")
    scored = rc.score_with_nb(nb, rv.with_tokens(unrated), ["review_id"]).orderBy("review_id").collect()
    assert [r["predicted_label"] for r in scored] == ["1", "0", "1", "1"]
    probs = [1 / (1 + math.exp(-r["margin"])) for r in scored]
    assert [round(p, 6) for p in probs] == [0.973887, 0.017524, 0.569444, 0.569444]
    docs.unpersist()


def test_selection_by_training_or_cv_score(spark):
    results = [mdl.CVResult("lr", [], 0.5, 0.9, None, 1), mdl.CVResult("rf", [], 0.6, 0.7, None, 1),
               mdl.CVResult("nb", [], 0.7, 0.8, None, 1)]

    assert rc.best_recipe(results, "training") == "lr"
    assert rc.best_recipe(results, "cv") == "nb"
    tied = [mdl.CVResult(name, [], None, 0.5, None, 1) for name in ("nb", "lr", "rf")]
    assert rc.best_recipe(tied, "training") == "nb"


def test_files_with_repeated_rows_score_every_row(spark, tmp_path, monkeypatch):
    # Made-up reviews; each line occurs three times.
    lines = [f"{5 if i % 2 else 1}\t{'good tasty' if i % 2 else 'bad cold'} food{i // 4}" for i in range(24)] * 3
    (tmp_path / "rated.tsv").write_text("\n".join(lines) + "\n")
    (tmp_path / "unrated.tsv").write_text("tasty food1\ncold food2\n")
    compared = []
    compare = rc.compare_recipes
    monkeypatch.setattr(rc, "compare_recipes", lambda docs, *a: compared.append(docs.select("review_id").distinct().count()) or compare(docs, *a))
    out = jobs.classify_files(spark, str(tmp_path / "rated.tsv"), str(tmp_path / "unrated.tsv"), str(tmp_path / "out"), n_folds=5)
    assert compared == [72] and out.count() == 2
    with pytest.raises(FileExistsError):
        jobs.classify_files(spark, str(tmp_path / "rated.tsv"), str(tmp_path / "unrated.tsv"), str(tmp_path / "out"))
    assert len(compared) == 1


@pytest.mark.parametrize("recipe", [mdl.LR, mdl.RF])
def test_a_search_counts_terms_once_for_all_fits(spark, monkeypatch, recipe):
    docs = mdl.with_label_index(_docs(spark), ["1", "0"]).persist()
    vocabs = feat.fold_vocabulary_lists(docs, 4, 5, 3)
    vocabs[1] = ["awful", "staff"]  # a fold with terms and an order of its own
    alone = mdl.fit_recipe(recipe, docs.where("bucket % 3 <> 1"), vocabs[1], ["1", "0"]).transform(docs.where("bucket % 3 = 1"))
    expected = {r["review_id"]: r["prediction"] for r in alone.collect()}
    made, vectorizer = [], feat.count_vectorizer
    monkeypatch.setattr(feat, "count_vectorizer", lambda *a: made.append(a) or vectorizer(*a))
    found = mdl.cross_validate(docs, recipe, ["1", "0"], 3, vocabs=vocabs, keep_predictions=True)
    assert len(made) == 1
    predictions = {r["review_id"]: r["prediction"] for r in found.predictions.collect()}
    assert len(predictions) == 70 and {key: predictions[key] for key in expected} == expected
    docs.unpersist()


def test_naive_bayes_settings_need_one_fit_each(spark, monkeypatch):
    docs = mdl.with_label_index(_docs(spark), ["1", "0"]).persist()
    fits, fit = [], mdl.fit_recipe
    monkeypatch.setattr(mdl, "fit_recipe", lambda *a, **k: fits.append(a) or fit(*a, **k))
    found = mdl.cross_validate(docs, mdl.variant(mdl.NB, smoothing=0.1), ["1", "0"], 3)
    assert len(fits) == 1 and found.model.model.getSmoothing() == 0.1 and found.cv_score == 1.0
    docs.unpersist()


def test_searches_that_run_together_share_the_room_for_rows(spark, monkeypatch):
    docs = mdl.with_label_index(_docs(spark), ["1", "0"])
    monkeypatch.setattr(mdl, "ROWS_IN_FITS", 4 * 70)  # room for four fits of these 70 rows
    fits = []

    def search(docs, recipe, *_, parallelism=None, **__):
        fits.append(parallelism or mdl.fits_at_once(70))
        return mdl.CVResult(recipe.name, [], 0.5, 0.5, None, 70)

    monkeypatch.setattr(mdl, "cross_validate", search)
    rc.compare_recipes(docs, ["1", "0"], 3)
    assert len(fits) == 3 and sum(fits) <= 4
