"""Classification metrics computed from confusion counts.

Counting is a distributed ``groupBy(label, prediction)``; the result has at
most (labels x labels) rows, so the formulas run on the driver over that
small table.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def confusion(df: DataFrame, label_col: str = "label", prediction_col: str = "prediction",
              group_cols: list[str] | None = None) -> DataFrame:
    """``(group..., label, prediction, n)`` counts."""
    group_cols = group_cols or []
    return df.groupBy(*group_cols, F.col(label_col).alias("label"), F.col(prediction_col).alias("prediction")).agg(
        F.count(F.lit(1)).alias("n"))


def _as_counts(rows: Iterable) -> dict[tuple, int]:
    return {(r["label"], r["prediction"]): int(r["n"]) for r in rows}


def balanced_accuracy(counts: dict[tuple, int], labels: Iterable = (0.0, 1.0)) -> float | None:
    """Mean per-label recall; equals the area under ROC of hard 0/1 predictions.

    None when a label is absent, where the area is undefined.
    """
    recalls = []
    for lab in labels:
        total = sum(n for (t, _), n in counts.items() if t == lab)
        if total == 0:
            return None
        recalls.append(counts.get((lab, lab), 0) / total)
    return sum(recalls) / len(recalls)


def weighted_f1(counts: dict[tuple, int]) -> float | None:
    """Support-weighted F1; a label with no true or predicted rows adds 0."""
    total = sum(counts.values())
    if total == 0:
        return None
    labels = {t for t, _ in counts} | {p for _, p in counts}
    score = 0.0
    for lab in labels:
        tp = counts.get((lab, lab), 0)
        fp = sum(n for (t, p), n in counts.items() if p == lab and t != lab)
        fn = sum(n for (t, p), n in counts.items() if t == lab and p != lab)
        support = tp + fn
        denom = 2 * tp + fp + fn
        if support and denom:
            score += support / total * (2 * tp / denom)
    return score


def accuracy(counts: dict[tuple, int]) -> float | None:
    total = sum(counts.values())
    if total == 0:
        return None
    return sum(n for (t, p), n in counts.items() if t == p) / total


def collect_counts(df: DataFrame, label_col: str = "label", prediction_col: str = "prediction") -> dict[tuple, int]:
    return _as_counts(confusion(df, label_col, prediction_col).collect())


def grouped_counts(df: DataFrame, group_col: str, label_col: str = "label",
                   prediction_col: str = "prediction") -> dict:
    """Confusion counts per value of ``group_col`` in one job."""
    out: dict = {}
    for r in confusion(df, label_col, prediction_col, [group_col]).collect():
        out.setdefault(r[group_col], {})[(r["label"], r["prediction"])] = int(r["n"])
    return out
