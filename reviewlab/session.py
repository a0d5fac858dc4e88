"""Session-level helpers: shared work folders and partition spreading."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def checkpoint_root(spark: SparkSession) -> str:
    """The cluster-wide folder named by ``spark.checkpoint.dir``.

    Intermediate tables and checkpoints go here, never to a machine-local
    temporary folder, so they survive the loss of any executor. In local mode,
    where all work runs on one machine, it may be unset: a folder beside the
    warehouse then serves.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root and spark.sparkContext.master.startswith("local") and not spark.sparkContext.master.startswith("local-cluster"):
        spark.sparkContext.setCheckpointDir(f"{spark.conf.get('spark.sql.warehouse.dir').rstrip('/')}/_checkpoints")
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError("set spark.checkpoint.dir to a shared folder before running this job")
    return root.rstrip("/")


def new_run_dir(spark: SparkSession, name: str) -> str:
    """A fresh, unique folder under the checkpoint root for one run of ``name``."""
    return f"{checkpoint_root(spark)}/reviewlab/{name}/{uuid.uuid4().hex}"


def spread(df: DataFrame) -> DataFrame:
    """Round-robin a scan that yields fewer partitions than the cluster has cores.

    A table stored as one large row group is read by one task; text work on
    it would then run serially. Large inputs already arrive in many
    partitions and are left alone, so this adds no shuffle at scale. Use it
    on scans only (counting the partitions of a plan with a shuffle would
    run that shuffle). Round-robin rather than by key: a key holding a large
    share of the rows must not land in one task before later aggregations
    have combined its rows map-side.
    """
    target = spark_parallelism(df.sparkSession)
    if df.rdd.getNumPartitions() >= target:
        return df
    return df.repartition(target)


def spark_parallelism(spark: SparkSession) -> int:
    return max(int(spark.sparkContext.defaultParallelism), 1)


def path_exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hpath))


def publish(spark: SparkSession, df: DataFrame, path: str) -> None:
    """Write ``df`` aside and move it to ``path`` in one step, so that ``path`` is whole or absent.

    A run that stops before the move leaves only a folder that readers skip.
    """
    parent, name = path.rsplit("/", 1)
    aside = f"{parent}/_unfinished_{name}_{uuid.uuid4().hex}"
    df.write.parquet(aside)
    move(spark, aside, path)


def move(spark: SparkSession, source: str, target: str) -> None:
    jvm = spark.sparkContext._jvm
    old, new = jvm.org.apache.hadoop.fs.Path(source), jvm.org.apache.hadoop.fs.Path(target)
    if not old.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).rename(old, new):
        raise RuntimeError(f"could not publish {source} as {target}")


def published(spark: SparkSession, folder: str) -> list[str]:
    """The whole batches under ``folder``."""
    jvm = spark.sparkContext._jvm
    pattern = jvm.org.apache.hadoop.fs.Path(f"{folder}/batch=*")
    found = pattern.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).globStatus(pattern)
    return [f.getPath().toString() for f in found or []]


def small_table(spark: SparkSession, rows: list[tuple], schema: str) -> DataFrame:
    """A result table of a few rows (metrics, quantiles) built on the JVM from literals."""
    names_types = [f.strip().split(" ", 1) for f in schema.split(",")]
    if not rows:
        return spark.createDataFrame([], schema)
    structs = [F.struct(*[F.lit(v).cast(t).alias(n) for (n, t), v in zip(names_types, row)]) for row in rows]
    return spark.range(1).select(F.inline(F.array(*structs)))
