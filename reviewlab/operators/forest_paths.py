"""What each split on a row's way through a forest adds to its probability."""

from __future__ import annotations

import json
from collections import defaultdict

from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reviewlab.operators.models import FittedModel
from reviewlab.session import new_run_dir

LEAF_CHANGES = "array<array<struct<root:double,terms:array<struct<term:string,change:double>>>>>"


def leaf_changes(nodes: dict[int, dict], terms: list[str], class_index: int) -> list[dict]:
    """For each leaf of one tree, from left to right: the share of the class at the root, and how splits change it.

    ``nodes`` maps a node's id to its saved data. A split's change is credited
    to the term that it tests; a term tested twice gets both changes.
    """
    def share(node: dict) -> float:
        return node["impurityStats"][class_index] / sum(node["impurityStats"])

    leaves, waiting = [], [(0, {})]
    while waiting:
        place, changes = waiting.pop()
        node = nodes[place]
        if node["leftChild"] < 0:
            leaves.append({"root": share(nodes[0]), "terms": [{"term": t, "change": c} for t, c in changes.items()]})
            continue
        term = terms[node["split"]["featureIndex"]]
        for child in (node["rightChild"], node["leftChild"]):
            change = share(nodes[child]) - share(node)
            waiting.append((child, changes | {term: changes.get(term, 0.0) + change}))
    return leaves


def forest_changes(fitted: FittedModel, spark, class_index: int) -> Column:
    """``leaf_changes`` of every tree as a constant; the number and depth of the trees bound its size."""
    path = f"{new_run_dir(spark, 'forest')}/model"
    fitted.model.save(path)
    trees: dict[int, dict[int, dict]] = defaultdict(dict)
    for row in spark.read.parquet(f"{path}/data").collect():
        node = row["nodeData"].asDict(recursive=True)
        trees[row["treeID"]][node["id"]] = node
    changes = [leaf_changes(trees[tree], fitted.terms, class_index) for tree in sorted(trees)]
    return F.from_json(F.lit(json.dumps(changes)), LEAF_CHANGES)


def path_contributions(fitted: FittedModel, docs: DataFrame, class_index: int, key: str = "review_id") -> DataFrame:
    """(key, term, contribution, probability) for each row of ``docs`` and term tested on its way in any tree.

    The row with term null holds the mean share at the roots. The
    contributions of a row add up to its probability of the class. Rows are
    worked out on their own, without a shuffle.
    """
    changes = forest_changes(fitted, docs.sparkSession, class_index)
    fitted.model.setLeafCol("leaves")
    n_trees = fitted.model.getNumTrees
    reached = fitted.transform(docs).select(
        key, vector_to_array("probability")[class_index].alias("probability"),
        F.transform(vector_to_array("leaves"), lambda leaf, tree: changes[tree][leaf.cast("int")]).alias("reached"))
    steps = reached.select(key, "probability", "reached", F.flatten("reached.terms").alias("steps"))

    def total(numbers: Column) -> Column:
        return F.aggregate(numbers, F.lit(0.0), lambda a, b: a + b) / n_trees

    def entry(term: Column, contribution: Column) -> Column:
        return F.struct(term.alias("term"), contribution.alias("contribution"))

    by_term = F.transform(F.array_distinct("steps.term"), lambda term: entry(
        term, total(F.transform(F.filter("steps", lambda step: step["term"] == term), lambda step: step["change"]))))
    base = F.array(entry(F.lit(None).cast("string"), total(F.col("reached.root"))))
    return steps.select(key, "probability", F.inline(F.concat(base, by_term)))
