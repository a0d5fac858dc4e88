"""Row-wise Python work in Arrow batches, and intermediate tables in the cluster's shared folder."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from weakref import WeakKeyDictionary

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import from_arrow_schema

from reviewlab.session import new_run_dir

ROWS_PER_BATCH = 20_000

#: Lets Spark delete the shuffle files of a query as soon as the query ends.
SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

#: The folder of each table that ``stored`` wrote in this process.
_FOLDERS: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once to the shared folder and return it as read from there.

    Later steps then start from files that outlive any executor instead of
    repeating the work, and they all see the same rows. The shuffles behind
    them are of no more use and leave the executors' disks at once.
    """
    spark = df.sparkSession
    folder = new_run_dir(spark, name)
    before = spark.conf.get(SHUFFLE_CLEANUP, None)
    spark.conf.set(SHUFFLE_CLEANUP, "true")
    try:
        df.write.parquet(f"{folder}/rows")
    finally:
        if before is None:
            spark.conf.unset(SHUFFLE_CLEANUP)
        else:
            spark.conf.set(SHUFFLE_CLEANUP, before)
    table = spark.read.schema(df.schema).parquet(f"{folder}/rows")
    _FOLDERS[table] = folder
    return table


def discard(*tables: DataFrame) -> None:
    """Delete tables that ``stored`` returned, once nothing reads them any more."""
    for table in tables:
        path = table.sparkSession._jvm.org.apache.hadoop.fs.Path(_FOLDERS.pop(table))
        path.getFileSystem(table.sparkSession._jsc.hadoopConfiguration()).delete(path, True)


def map_rows(df: DataFrame, start: Callable[[], Callable[..., Iterable[tuple]]], schema: pa.Schema,
             max_bytes: int | None = None) -> DataFrame:
    """Call ``start`` once per task and what it returns on the values of each row; it gives the new rows.

    With ``max_bytes``, rows with long binary values leave in smaller batches.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows_of, rows, size = start(), [], 0
        for batch in batches:
            for values in zip(*(column.to_pylist() for column in batch.columns)):
                new = rows_of(*values)
                if max_bytes:
                    new = list(new)
                    size += sum(len(value) for row in new for value in row if isinstance(value, bytes))
                rows.extend(new)
                if len(rows) >= ROWS_PER_BATCH or max_bytes and size >= max_bytes:
                    yield to_batch(rows, schema)
                    rows, size = [], 0
        yield to_batch(rows, schema)

    return df.mapInArrow(run, from_arrow_schema(schema))


def to_batch(rows: list[tuple], schema: pa.Schema) -> pa.RecordBatch:
    columns = list(zip(*rows)) or [()] * len(schema)
    return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, schema)], schema=schema)
