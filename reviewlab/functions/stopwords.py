"""Stop-word lists and stop-word removal.

Removal uses Spark ML's ``StopWordsRemover``: a JVM hash-set lookup per token
that keeps order and repeats (``array_except`` would deduplicate). Lists are
kept by hand, so they travel with the plan.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.ml.feature import StopWordsRemover
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def default_stop_words(language: str = "english") -> list[str]:
    """Spark's built-in stop list for ``language`` (181 words for English)."""
    return list(StopWordsRemover.loadDefaultStopWords(language))


def supplementary_words(stop_words: DataFrame, list_name: str) -> DataFrame:
    """Non-null words of one list of a ``(list_name, word)`` table, as stored."""
    return stop_words.where((F.col("list_name") == list_name) & F.col("word").isNotNull()).select("word")


def merge_stop_lists(spark: SparkSession, stop_words: DataFrame, list_name: str = "extra_en",
                     language: str = "english") -> DataFrame:
    """The default list, one supplementary list and the empty word, lowercased, without repeats.

    Returns ``(word, source)``; ``source`` is ``"default"`` for words of the
    built-in list and ``"extra"`` otherwise (the empty word included).
    """
    defaults = spark.range(1).select(
        F.explode(F.array(*[F.lit(w) for w in default_stop_words(language)])).alias("word"),
        F.lit(True).alias("is_default"))
    extra = supplementary_words(stop_words, list_name).select("word", F.lit(False).alias("is_default"))
    empty = spark.range(1).select(F.lit("").alias("word"), F.lit(False).alias("is_default"))
    words = defaults.unionByName(extra).unionByName(empty)
    return (words.groupBy(F.lower("word").alias("word"))
            .agg(F.max("is_default").alias("is_default"))
            .select("word", F.when(F.col("is_default"), "default").otherwise("extra").alias("source")))


def remove_stop_words(df: DataFrame, input_col: str, output_col: str,
                      extra_words: Iterable[str] | DataFrame | None = None,
                      language: str = "english") -> DataFrame:
    """Drop empty tokens and stop words, ignoring case, keeping order and repeats.

    The list is Spark's default for ``language`` plus ``extra_words`` (a
    Python iterable or a one-column DataFrame of words) plus ``""``. Null
    token arrays give null. Words are used as given: a padded entry never
    matches a space-split token.
    """
    words = default_stop_words(language) + [""]
    if isinstance(extra_words, DataFrame):
        words += [r[0] for r in extra_words.where(F.col(extra_words.columns[0]).isNotNull()).collect()]
    elif extra_words is not None:
        words += [w for w in extra_words if w is not None]
    remover = StopWordsRemover(inputCol="__tokens", outputCol="__kept", stopWords=sorted(set(words)),
                               caseSensitive=False)
    kept = remover.transform(df.withColumn("__tokens", F.coalesce(input_col, F.array().cast("array<string>"))))
    return kept.withColumn(output_col, F.when(F.col(input_col).isNotNull(), F.col("__kept"))).drop("__tokens", "__kept")
