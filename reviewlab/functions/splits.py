"""Reproducible split buckets.

A row's bucket is a pure function of its key, so membership never depends on
partitioning, ordering or retries, unlike ``randomSplit``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Seed of the split buckets; bucket 9 is the 10% holdout, buckets 7-9 the 30% one.
SPLIT_SEED = 100
N_BUCKETS = 10


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def hash_bucket(key: Column | str, seed: int = SPLIT_SEED, n_buckets: int = N_BUCKETS) -> Column:
    """Bucket 0..n-1 from the first 8 hex digits of ``md5("<seed>:<key>")``.

    The key is rendered as a string (a bigint in decimal with its sign); the
    digits are read as an unsigned 32-bit integer.
    """
    digest = F.md5(F.concat(F.lit(f"{seed}:"), _col(key).cast("string")))
    return (F.conv(F.substring(digest, 1, 8), 16, 10).cast("bigint") % n_buckets).cast("int")


def text_bucket(text: Column | str, seed: int = SPLIT_SEED, n_buckets: int = N_BUCKETS) -> Column:
    """Bucket by review text as stored (null taken as ""), so equal texts share a bucket."""
    return hash_bucket(F.coalesce(_col(text), F.lit("")), seed, n_buckets)
