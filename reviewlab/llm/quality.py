"""Quality rules whose cutoffs adapt to each language and source.

Fixed rules first drop texts that are too short or repeat themselves. The
others are judged by rates (symbols, capitals, repeated lines) against
cutoffs read from quantile sketches of their language and source. A sketch
counts texts by logarithmic bins of a rate: sketches merge by adding their
counts, give each quantile to within 2%, and are the same on every run.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reviewlab.llm.storage import map_rows, stored

MIN_WORDS = 10
MAX_REPEAT_PERCENT = 20
WINDOW = 5
SPACES = b" \t\n\v\f\r"
SYMBOLS = b"#*$%&|<>"
CAPITALS = bytes(range(ord("A"), ord("Z") + 1))

#: Rates that grow with junk, and how far above its group's median a text may lie, as a power of
#: the ratio between the median and the 10% quantile. Junk raises upper quantiles only.
RATES = {"symbol_rate": 3.0, "capital_rate": 6.0, "dup_line_rate": 2.0}
COUNTS = {"symbol_rate": ("n_symbols", "n_words"), "capital_rate": ("n_capitals", "word_chars"),
          "dup_line_rate": ("n_dup_lines", "n_lines")}
MEDIAN, LOW = 0.5, 0.1
BIN_RATIO = 1.02

MEASURES = pa.schema([("doc_id", pa.int64()), ("lang", pa.string()), ("source", pa.string())] + [
    (name, pa.int64()) for name in ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                                    "n_capitals", "n_lines")])


def count_bytes(raw: bytes, which: bytes) -> int:
    return len(raw) - len(raw.translate(None, which))


def count_repeat_words(words: list[bytes]) -> int:
    """Words that lie in a window of five words found at least twice in the text."""
    windows = list(zip(*(words[i:] for i in range(WINDOW))))
    if len(set(windows)) == len(windows):
        return 0
    found = Counter(windows)
    repeated = np.fromiter((found[w] > 1 for w in windows), bool, len(windows))
    covered = np.zeros(len(words), bool)
    for i in range(WINDOW):
        covered[i:i + len(windows)] |= repeated
    return int(covered.sum())


def measure(doc_id: int | None, text: str | None, lang: str | None, source: str | None) -> Iterator[tuple]:
    raw = (text or "").encode()
    words = raw.split()
    lines = [line for line in raw.split(b"\n") if line.strip()]
    yield (doc_id, lang, source, len(words), len(text or "") - count_bytes(raw, SPACES), count_bytes(raw, SYMBOLS),
           len(lines) - len(set(lines)), count_repeat_words(words), count_bytes(raw, CAPITALS), len(lines))


def smoothed(found: str, among: str) -> Column:
    """A rate that is never zero: one in a short text says less than none in a long one."""
    return (F.col(found) + 0.5) / (F.col(among) + 1)


def at_least(found: str, among: str) -> Column:
    """The rate that a text shows beyond chance: what it holds, less two standard deviations of a count."""
    return (F.col(found) - 2 * F.sqrt(found)) / (F.col(among) + 1)


def rate_sketches(measured: DataFrame) -> DataFrame:
    """(lang, source, rate, bin, n): how many texts of each group have a rate in each bin."""
    bins = [F.struct(F.lit(rate).alias("rate"), F.floor(F.log(rate) / math.log(BIN_RATIO)).cast("int").alias("bin")) for rate in RATES]
    return (measured.select("lang", "source", F.explode(F.array(*bins)).alias("b")).select("lang", "source", "b.*")
            .groupBy("lang", "source", "rate", "bin").agg(F.count("*").alias("n")))


def with_language(sketches: DataFrame, language_weight: float) -> DataFrame:
    """Each group's sketch merged with that of its language, which counts as ``language_weight`` texts.

    A source with few texts so follows its language, and one with many itself.
    """
    whole = Window.partitionBy("lang", "rate")
    language = (sketches.groupBy("lang", "rate", "bin").agg(F.sum("n").alias("n"))
                .select(F.col("lang").alias("l"), "rate", "bin", (F.col("n") * language_weight / F.sum("n").over(whole)).alias("n")))
    groups = sketches.select("lang", "source", "rate").distinct().alias("g")
    added = groups.join(language.alias("b"), F.col("lang").eqNullSafe(F.col("l")) & (F.col("g.rate") == F.col("b.rate")))
    both = sketches.unionByName(added.select("lang", "source", "g.rate", "bin", "n"))
    return both.groupBy("lang", "source", "rate", "bin").agg(F.round(F.sum("n"), 6).alias("n"))


def adaptive_cutoffs(measured: DataFrame, language_weight: float) -> DataFrame:
    """(group_lang, group_source, max_*): cutoffs of every language and source, from quantiles alone."""
    group = Window.partitionBy("lang", "source", "rate")
    below = F.sum("n").over(group.orderBy("bin"))
    ranked = with_language(rate_sketches(measured), language_weight).select("*", (below / F.sum("n").over(group)).alias("share"))

    def quantile(rate: str, q: float) -> Column:
        return F.pow(F.lit(BIN_RATIO), F.min(F.when((F.col("rate") == rate) & (F.col("share") >= q - 1e-9), F.col("bin"))) + 0.5)

    return ranked.groupBy(F.col("lang").alias("group_lang"), F.col("source").alias("group_source")).agg(*[
        (quantile(rate, MEDIAN) * F.pow(quantile(rate, MEDIAN) / quantile(rate, LOW), F.lit(reach))).alias(f"max_{rate}")
        for rate, reach in RATES.items()])


def judge_quality(docs: DataFrame, language_weight: float = 100) -> DataFrame:
    """Measures, ``base_failed`` and ``kept`` for every row of ``docs`` (doc_id, text, lang, source).

    A null text has no words and fails. Null languages and sources form
    groups of their own. Repeated rows are judged one by one; other columns
    are ignored.
    """
    rates = {rate: smoothed(*counts) for rate, counts in COUNTS.items()}
    failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * F.col("n_words"))
    measured = stored(map_rows(docs.select("doc_id", "text", "lang", "source"), lambda: measure, MEASURES),
                      "text_measures").withColumns(rates).withColumn("base_failed", failed)
    cutoffs = adaptive_cutoffs(measured.where(~F.col("base_failed")), language_weight)
    within = F.lit(True)
    for rate in RATES:
        within &= at_least(*COUNTS[rate]) <= F.col(f"max_{rate}")
    same_group = F.col("lang").eqNullSafe(F.col("group_lang")) & F.col("source").eqNullSafe(F.col("group_source"))
    return measured.join(cutoffs, same_group, "left").select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed",
        (~F.col("base_failed") & within).alias("kept"), *RATES, *[f"max_{r}" for r in RATES])
