"""Restaurant reports, triage, backtests and tuning against plain-Python versions."""

import random
from collections import Counter, defaultdict

import pytest
from reviewlab.operators import features as feat
from reviewlab.operators import models as mdl
from reviewlab.plans import recipes as rc


def test_tuning_picks_the_better_forest(spark):
    # Made-up reviews whose label is whether exactly one of two words occurs: a single split cannot tell.
    texts = [(["tasty"], "0"), (["cold"], "0"), (["tasty", "cold"], "1"), (["plain"], "1"), (["tasty"], "0")]
    rows = [(fold * 100 + i, fold, *texts[i % 5]) for fold in range(3) for i in range(60)]
    docs = spark.createDataFrame(rows, "review_id long, bucket int, tokens array<string>, label string").persist()
    labels = feat.label_list(docs, "label")
    grid = {"flat": mdl.variant(mdl.RF, max_depth=0), "deep": mdl.variant(mdl.RF, max_depth=4, num_trees=5)}
    results, best = rc.tune(mdl.with_label_index(docs, labels), labels, {"rf": grid}, n_folds=3)
    assert results["rf", "flat"].cv_score == 0.5 < results["rf", "deep"].cv_score
    assert best["rf"] is results["rf", "deep"] and best["rf"].model.model.getNumTrees == 5
