"""Toxicity scores from a weighted lexicon that obfuscated spellings do not escape.

Text is folded first: look-alike letters and digits used as letters become
the plain letter. An Aho-Corasick automaton then finds all lexicon entries in
one pass. Entries are words or beginnings of words, weighted by how much more
often labelled toxic texts hold them; a few harmless phrases are exempt.
"""

from __future__ import annotations

import math
from bisect import bisect_right
from collections import Counter
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from itertools import accumulate

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from reviewlab.llm.storage import map_rows, to_batch

#: Cyrillic and Greek letters that look like Latin ones.
LOOKALIKES = {"а": "a", "е": "e", "о": "o", "р": "p", "с": "c", "у": "y", "х": "x", "і": "i", "ѕ": "s", "ј": "j",
              "к": "k", "м": "m", "т": "t", "в": "b", "н": "h", "А": "a", "В": "b", "Е": "e", "К": "k", "М": "m",
              "Н": "h", "О": "o", "Р": "p", "С": "c", "Т": "t", "Х": "x", "І": "i", "α": "a", "ο": "o", "ρ": "p",
              "ε": "e", "ι": "i", "κ": "k", "ν": "v", "τ": "t", "Α": "a", "Ε": "e", "Ι": "i", "Ο": "o", "Ρ": "p"}

#: Digits written for letters. The letters i and l are one, since 1 stands for both.
DIGITS = {"0": "o", "1": "i", "3": "e", "4": "a", "5": "s", "7": "t", "8": "b", "9": "g", "l": "i", "L": "i"}

#: Plain English insults, scored even where labels are too few to learn from.
INSULTS = ("idiot", "moron", "stupid", "scum", "loser", "worthless", "pathetic", "disgusting", "imbecile")
INSULT_WEIGHT = 4.0

#: Phrases in which a word of the lexicon is harmless.
EXCEPTIONS = ("trash can", "trash bin", "clown fish", "stupid question", "sore loser")

LOOKALIKE_BYTES = [(look.encode(), plain.encode()) for look, plain in LOOKALIKES.items()]
FOLDED = bytes(ord(DIGITS.get(chr(i), chr(i).lower())) if i >= 128 or chr(i).isalnum() else 32 for i in range(128)) + bytes(
    range(128, 256))

TERMS = pa.schema([("term", pa.string()), ("toxic", pa.int64()), ("clean", pa.int64())])
MATCHES = pa.schema([("doc_id", pa.int64()), ("toxic", pa.int32()), ("weight", pa.float64()), ("n_words", pa.int64())])
SCORES = pa.schema([("doc_id", pa.int64()), ("score", pa.float64())])


def fold(text: str) -> str:
    """Lower-case words between single spaces, one character per byte; all else is space."""
    raw = text.encode()
    if not raw.isascii():
        for look, plain in LOOKALIKE_BYTES:
            raw = raw.replace(look, plain)
    return " " + raw.translate(FOLDED).decode("latin-1") + " "


@dataclass(frozen=True)
class Lexicon:
    """Folded entries and their weights; an entry begins with the space before its word."""

    weights: dict[str, float]
    exceptions: tuple[str, ...] = EXCEPTIONS

    def automaton(self) -> ahocorasick.Automaton:
        found = ahocorasick.Automaton()
        for term, weight in self.weights.items():
            found.add_word(term, (len(term), weight))
        for phrase in self.exceptions:
            folded = fold(phrase)
            found.add_word(folded, (len(folded), None))
        found.make_automaton()
        return found


def matched_weight(automaton: ahocorasick.Automaton, folded: str) -> float:
    """The summed weight of all different words with an entry; a word counts by its heaviest, unless a harmless phrase covers it."""
    words: dict[int, tuple[float, str]] = {}
    exempt: list[tuple[int, int]] = []
    for end, (length, weight) in automaton.iter(folded):
        start = end - length + 1
        if weight is None:
            exempt.append((start, end))
        else:
            word = folded[start:folded.index(" ", start + 1)]
            words[start] = max((weight, word), words.get(start, (0.0, "")))
    exempt.sort()
    begins, ends = [a for a, _ in exempt], [0, *accumulate((b for _, b in exempt), max)]
    return sum(w for w, _ in {found for start, found in words.items() if ends[bisect_right(begins, start)] <= start})


def word_beginnings(folded: str, shortest: int, longest: int) -> set[str]:
    """Every word of the text and the beginnings of its words, each with the space before it."""
    terms = set()
    for word in set(folded.split(" ")):
        if len(word) >= shortest:
            terms.add(f" {word} ")
            terms.update(f" {word[:n]}" for n in range(shortest, min(longest, len(word)) + 1))
    return terms


def labelled_sample(docs: DataFrame, labels: DataFrame, max_rows: int) -> DataFrame:
    """(doc_id, text, toxic) of at most ``max_rows`` labelled documents, chosen by the hash of their id."""
    chosen = (labels.where("toxic is not null and doc_id is not null").groupBy("doc_id").agg(F.max("toxic").cast("int").alias("toxic"))
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_rows))
    return docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")


def count_terms(sample: DataFrame, shortest: int, longest: int) -> DataFrame:
    """How many toxic and clean texts of the sample hold each word or beginning of a word."""

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = Counter(), Counter()
        for batch in batches:
            for text, toxic in zip(batch["text"].to_pylist(), batch["toxic"].to_pylist()):
                found[toxic > 0].update(word_beginnings(fold(text or ""), shortest, longest))
        clean, toxic = found
        yield to_batch([(t, toxic[t], clean[t]) for t in clean.keys() | toxic.keys()], TERMS)

    return (sample.select("text", "toxic").mapInArrow(count, from_arrow_schema(TERMS)).groupBy("term")
            .agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean")))


def learn_lexicon(sample: DataFrame, max_terms: int = 3000, min_evidence: float = 12.0,
                  min_weight: float = 4.0, shortest: int = 3, longest: int = 8) -> Lexicon:
    """The ``max_terms`` entries that toxic texts hold far more often than chance explains.

    Evidence is the likelihood-ratio statistic of the entry against the share
    of toxic texts; the weight is the smoothed log-odds. A weight of 4 means
    that toxic texts hold the entry 55 times as often.
    """
    totals = {bool(r["toxic"]): r["count"] for r in sample.groupBy("toxic").count().collect()}
    n_toxic, n_clean = totals.get(True, 0), totals.get(False, 0)
    weights = {fold(word): INSULT_WEIGHT for word in INSULTS}
    if n_toxic and n_clean:
        share = n_toxic / (n_toxic + n_clean)
        t, c = F.col("toxic"), F.col("clean")
        in_toxic = t / (t + c)
        evidence = 2 * (t * F.log(in_toxic / share) + F.when(c > 0, c * F.log((1 - in_toxic) / (1 - share))).otherwise(0))
        weight = F.log((t + 0.5) / (n_toxic + 1)) - F.log((c + 0.5) / (n_clean + 1))
        learned = (count_terms(sample, shortest, longest).where((t > 0) & (in_toxic > share))
                   .select("term", evidence.alias("evidence"), weight.alias("weight"))
                   .where((F.col("evidence") >= min_evidence) & (F.col("weight") >= min_weight))
                   .orderBy(F.desc("evidence"), "term").limit(max_terms))
        weights |= {r["term"]: r["weight"] for r in learned.collect()}
    return Lexicon(weights)


def features(weight: np.ndarray, n_words: np.ndarray) -> np.ndarray:
    """What the score depends on: the matched weight, and the same for each 100 words."""
    return np.column_stack([np.ones(len(weight)), np.log1p(weight), np.log1p(100 * weight / np.maximum(n_words, 1))])


def fit_logistic(x: np.ndarray, y: np.ndarray, penalty: float = 1.0, steps: int = 30) -> np.ndarray:
    """Newton's method for a penalised logistic regression on a few columns."""
    beta, ridge = np.zeros(x.shape[1]), penalty * np.diag([0.01] + [1.0] * (x.shape[1] - 1))
    for _ in range(steps):
        p = 1 / (1 + np.exp(-np.clip(x @ beta, -30, 30)))
        hessian = (x * (p * (1 - p))[:, None]).T @ x + ridge
        beta = beta + np.linalg.solve(hessian, x.T @ (y - p) - ridge @ beta)
    return beta


@dataclass(frozen=True)
class ToxicityModel:
    """A lexicon and the coefficients that turn its matches into a probability."""

    lexicon: Lexicon
    beta: tuple[float, ...]

    def scorer(self) -> Callable[[str | None], float]:
        """A function that scores one text; a null text scores as an empty one."""
        automaton, beta = self.lexicon.automaton(), np.array(self.beta)

        def score(text: str | None) -> float:
            folded = fold(text or "")
            x = features(np.array([matched_weight(automaton, folded)]), np.array([len(folded.split())]))
            return 1 / (1 + math.exp(-float(np.clip(x @ beta, -30, 30)[0])))

        return score

    def score(self, docs: DataFrame) -> DataFrame:
        """(doc_id, score) for every row of ``docs``."""

        def start() -> Callable[[int | None, str | None], list[tuple]]:
            score = self.scorer()
            return lambda doc_id, text: [(doc_id, score(text))]

        return map_rows(docs.select("doc_id", "text"), start, SCORES)

    def drop_toxic(self, docs: DataFrame, threshold: float = 0.5) -> DataFrame:
        """The rows of ``docs`` whose text scores below ``threshold``, with all their columns."""

        def keep(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            score = self.scorer()
            for batch in batches:
                yield batch.filter(pa.array([score(text) < threshold for text in batch["text"].to_pylist()], pa.bool_()))

        return docs.mapInArrow(keep, docs.schema)


def fit_toxicity(docs: DataFrame, labels: DataFrame, max_rows: int = 10_000) -> ToxicityModel:
    """Learn from at most ``max_rows`` labelled rows; without both kinds of label, keep the plain insults."""
    sample = labelled_sample(docs, labels, max_rows)
    lexicon = learn_lexicon(sample)

    def start() -> Callable[[int | None, str | None, int], Iterator[tuple]]:
        automaton = lexicon.automaton()

        def match(doc_id: int | None, text: str | None, toxic: int) -> Iterator[tuple]:
            folded = fold(text or "")
            yield doc_id, toxic, matched_weight(automaton, folded), len(folded.split())

        return match

    rows = map_rows(sample.select("doc_id", "text", "toxic"), start, MATCHES).orderBy("doc_id", "weight").toPandas()
    y = (rows["toxic"] > 0).to_numpy(float)
    if not len(y) or y.min() == y.max():
        return ToxicityModel(lexicon, (-4.0, 2.0, 0.5))
    beta = fit_logistic(features(rows["weight"].to_numpy(), rows["n_words"].to_numpy()), y)
    return ToxicityModel(lexicon, tuple(beta.tolist()))
