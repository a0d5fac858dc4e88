"""Star-rating expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Star ratings accepted as valid, exactly as typed (no trimming or case folding).
VALID_STARS = ["1", "2", "3", "4", "5"]
NEGATIVE_STARS = ["1", "2", "3"]
POSITIVE_STARS = ["4", "5"]


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def binarize_rating(c: Column | str) -> Column:
    """Map one to three stars to ``"0"`` and four or five to ``"1"``.

    Anything else (``"4.5"``, ``" 5"``, ``""``, words) passes through
    unchanged and null stays null, as the original job did.
    """
    r = _col(c)
    return (
        F.when(r.isin(*NEGATIVE_STARS), F.lit("0"))
        .when(r.isin(*POSITIVE_STARS), F.lit("1"))
        .otherwise(r)
    )


def is_valid_rating(c: Column | str) -> Column:
    """True when the rating is exactly one of ``"1"`` to ``"5"``; false for null."""
    return F.coalesce(_col(c).isin(*VALID_STARS), F.lit(False))
