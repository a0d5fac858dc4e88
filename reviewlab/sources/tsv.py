"""Tab-separated review files: readers, a line parser and the predictions writer.

Files are headerless. Rated files hold ``rating<TAB>text`` and unrated files
``text``. Lines are parsed by Spark's CSV parser with a declared all-string schema,
the defaults of the original job: blank lines are skipped, surplus fields
dropped, a quoted field may hold tabs and backslash-escaped quotes, and an
empty field is null.
"""

from __future__ import annotations

import os
import shutil
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reviewlab.functions.ratings import is_valid_rating
from reviewlab.functions.text import collapse_whitespace
from reviewlab.session import move, path_exists

LABELED_SCHEMA = "rating string, text string"
UNLABELED_SCHEMA = "text string"
PREDICTIONS_SCHEMA = "text string, predicted_label string"
TSV_OPTIONS = {"sep": "\t", "header": "false"}

OK = "ok"
QUARANTINED = "quarantined"


def read_labeled_tsv(spark: SparkSession, path: str) -> DataFrame:
    """``(rating, text)`` rows of every file under ``path``, one per non-blank line."""
    return _read_lines(spark, path, LABELED_SCHEMA)


def read_unlabeled_tsv(spark: SparkSession, path: str) -> DataFrame:
    """``(text)`` rows of every file under ``path``; the text is kept as read for the output."""
    return _read_lines(spark, path, UNLABELED_SCHEMA)


def _read_lines(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Parse files whose lines end at a newline only, so that a carriage return inside a line stays in its text."""
    lines = spark.read.option("recursiveFileLookup", "true").text(path, lineSep="\n")
    return _parse_fields(lines, F.col("value"), schema).select("__fields.*")


def parse_tsv_lines(lines: DataFrame, schema: str = LABELED_SCHEMA, line_col: str = "line",
                    line_no_col: str = "line_no") -> DataFrame:
    """Parse lines already split out of their files, keeping the lines' own columns.

    A byte-order mark on a file's first line and a carriage return before
    the line break are not data; lines holding only characters up to U+0020
    give no row. Fields are parsed by the same CSV parser as the file reader.
    """
    line = F.col(line_col)
    line = F.when(F.col(line_no_col) == 1, F.regexp_replace(line, "^\ufeff", "")).otherwise(line)
    keep = [c for c in lines.columns if c != line_col]
    return _parse_fields(lines, line, schema).select(*keep, "__fields.*")


def _parse_fields(lines: DataFrame, line: Column, schema: str) -> DataFrame:
    staged = lines.withColumn("__line", F.regexp_replace(line, "\r\\z", "")).where(~F.col("__line").rlike("^[\\x00-\\x20]*\\z"))
    return staged.withColumn("__fields", F.from_csv(F.col("__line"), schema, {"sep": "\t"}))


def rated_line_statuses(lines: DataFrame) -> DataFrame:
    """``(file_name, line_no, rating, text, status)`` for rated export lines.

    ``status`` is ``"ok"`` for an exact star rating "1".."5" and
    ``"quarantined"`` otherwise: header lines, continuation lines of broken
    multi-line reviews and padded ratings.
    """
    rated = lines.where(F.col("file_name").startswith("rated/"))
    parsed = parse_tsv_lines(rated)
    status = F.when(is_valid_rating("rating"), F.lit(OK)).otherwise(F.lit(QUARANTINED))
    return parsed.select("file_name", "line_no", "rating", "text", status.alias("status"))


def ingest_rated_lines(lines: DataFrame, curated_path: str, quarantine_path: str, status_path: str) -> DataFrame:
    """Write ok lines to the curated table and the rest, with file and line, to quarantine.

    Statuses are computed once into ``status_path``; both tables are written
    from it. Returns the statuses read back from storage.
    """
    spark = lines.sparkSession
    rated_line_statuses(lines).write.mode("overwrite").parquet(status_path)
    stored = spark.read.parquet(status_path)
    stored.where(F.col("status") == OK).select("file_name", "line_no", "rating", "text").write.mode(
        "overwrite").parquet(curated_path)
    stored.where(F.col("status") == QUARANTINED).select("file_name", "line_no", "rating", "text").write.mode(
        "overwrite").parquet(quarantine_path)
    return stored


def write_predictions_tsv(predictions: DataFrame, path: str, single_file: bool = True, collapse: bool = True,
                          text_col: str = "text", label_col: str = "predicted_label") -> None:
    """Write ``text<TAB>label`` lines, headerless; fails if ``path`` already exists.

    With ``collapse`` the text is whitespace-collapsed so every review stays
    on one line; otherwise fields holding tabs or quotes are quoted. An empty
    or null text is written as an empty field. With ``single_file`` (the
    original output format) the folder holds one part file, otherwise one
    for each partition.
    """
    text = collapse_whitespace(text_col) if collapse else F.col(text_col)
    out = predictions.select(text.alias("text"), F.col(label_col).alias("predicted_label"))
    hadoop_path = out.sparkSession._jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(out.sparkSession._jsc.hadoopConfiguration())
    if single_file and fs.getScheme() == "file" and not path_exists(out.sparkSession, path):
        _write_joined(out, fs, fs.makeQualified(hadoop_path))
    else:
        # Other file systems cannot be written at several places of a file, so one task writes it.
        _write_lines(out.repartition(1) if single_file else out, path)


def _write_lines(out: DataFrame, path: str) -> None:
    (out.write.mode("errorifexists").option("sep", "\t").option("header", "false")
     .option("emptyValue", "").option("nullValue", "")
     .option("ignoreLeadingWhiteSpace", "false").option("ignoreTrailingWhiteSpace", "false")
     .csv(path))


def _write_joined(out: DataFrame, fs, path) -> None:
    """Write one part file in a shared folder with many tasks.

    Each partition is written by itself first. Then each part is copied to its
    place in the one file, so no task reads or writes all lines. The folder
    appears under its name once the file is whole.
    """
    spark, jvm = out.sparkSession, out.sparkSession._jvm
    aside = f"{path.getParent().toString().rstrip('/')}/_unfinished_{path.getName()}_{uuid.uuid4().hex}"
    _write_lines(out, f"{aside}/parts")
    joined = jvm.org.apache.hadoop.fs.Path(f"{aside}/joined")
    fs.mkdirs(joined)
    target = f"{joined.toUri().getPath()}/part-00000-{uuid.uuid4().hex}.csv"
    places, begin = [], 0
    for part in sorted(fs.globStatus(jvm.org.apache.hadoop.fs.Path(f"{aside}/parts/part-*")), key=lambda p: p.getPath().getName()):
        places.append((part.getPath().toUri().getPath(), begin))
        begin += part.getLen()

    def copy(place: tuple[str, int]) -> None:
        source, start = place
        with open(source, "rb") as lines, os.fdopen(os.open(target, os.O_WRONLY | os.O_CREAT, 0o644), "wb") as whole:
            whole.seek(start)
            shutil.copyfileobj(lines, whole, 1 << 20)

    spark.sparkContext.parallelize(places, len(places)).foreach(copy)
    move(spark, joined.toString(), path.toString())
    fs.delete(jvm.org.apache.hadoop.fs.Path(aside), True)


def read_predictions_tsv(spark: SparkSession, path: str) -> DataFrame:
    """Read a predictions folder back with the rules of ``read_labeled_tsv``."""
    return spark.read.options(**TSV_OPTIONS).schema(PREDICTIONS_SCHEMA).csv(path)
