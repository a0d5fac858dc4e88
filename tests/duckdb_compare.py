"""Compare a Spark result with a DuckDB statement over the same Parquet tables."""

import datetime as dt
import math
from pathlib import Path

import duckdb

TABLES = ["rated_reviews", "unrated_reviews", "raw_lines", "stop_words"]


def duck(base: str, sql: str):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = Path(base) / f"{t}.parquet"
        if path.exists():
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    rel = con.sql(sql)
    return rel.columns, rel.fetchall()


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, 6) if abs(v) < 1e6 else float(f"{v:.9g}")
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def normalized(rows):
    return sorted((tuple(_norm(v) for v in r) for r in rows), key=repr)


def mismatches(spark_rows, duck_rows, limit=5):
    a, b = normalized(spark_rows), normalized(duck_rows)
    if a == b:
        return []
    sa, sb = set(a), set(b)
    return [("spark only", r) for r in list(sa - sb)[:limit]] + [("duckdb only", r) for r in list(sb - sa)[:limit]] + (
        [("counts", len(a), len(b))] if len(a) != len(b) else [])
