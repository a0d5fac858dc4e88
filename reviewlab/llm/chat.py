"""Render conversations for training, proven by reading them back.

Each turn is rendered, parsed again by the template's grammar and compared
with its source. A text that the parser would misread, because it contains
the template's own marks, is escaped until the round trip is exact.

Grammar: conversation = turn*, turn = "<|im_start|>" role "\\n" text "<|im_end|>" "\\n".
Inside roles and texts, "<" and "|" are never neighbours: backslashes stand
between them, one more than in the source.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Callable, Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from reviewlab.llm.storage import map_rows, to_batch

START, END = "<|im_start|>", "<|im_end|>"
MARK = re.compile(r"<(\\*)\|")
ESCAPED = re.compile(r"<\\(\\*)\|")
TURN = re.compile(re.escape(START) + r"([^\n]*)\n(.*?)" + re.escape(END) + "\n", re.DOTALL)
LEARNED_ROLE = "assistant"

RENDERED = pa.schema([("conv_id", pa.int64()), ("turn", pa.int64()), ("formatted", pa.string()),
                      ("loss_start", pa.int64()), ("loss_end", pa.int64())])
DIGESTS = pa.schema([("conv_id", pa.int64()), ("n_turns", pa.int64()), ("turns_sha256", pa.string()),
                     ("loss_chars", pa.int64()), ("loss_sha256", pa.string()), ("formatted_chars", pa.int64())])


def escape(text: str) -> str:
    return MARK.sub(r"<\\\1|", text)


def unescape(text: str) -> str:
    return ESCAPED.sub(r"<\1|", text)


def parse(formatted: str) -> list[tuple[str, str]] | None:
    """The turns (role, text) of rendered text, or None if it is not made of whole turns."""
    turns, at = [], 0
    while at < len(formatted):
        found = TURN.match(formatted, at)
        if not found or "<|" in found[1] or "<|" in found[2]:
            return None
        turns.append((unescape(found[1]), unescape(found[2])))
        at = found.end()
    return turns


def render_turn(role: str, text: str) -> tuple[str, int, int]:
    """One rendered turn and the span of its text. Line breaks in a role become spaces."""
    role = re.sub(r"\n", " ", role)
    as_written = role, text
    while True:
        head = f"{START}{role}\n"
        formatted = f"{head}{text}{END}\n"
        if parse(formatted) == [as_written]:
            return formatted, len(head), len(head) + len(text)
        role, text = escape(role), escape(text)


def format_turns(conversations: DataFrame) -> DataFrame:
    """One row per turn: conv_id, turn, formatted, and the span of ``formatted`` that training learns from.

    A conversation's text is its turns' ``formatted``, joined in order. The
    span is empty for all roles but the assistant's. Null roles and texts are
    empty ones; columns besides conv_id, turn, role and text are ignored.
    """

    def render(conv_id: int | None, turn: int | None, role: str | None, text: str | None) -> Iterator[tuple]:
        formatted, start, end = render_turn(role or "", text or "")
        yield conv_id, turn, formatted, start, end if role == LEARNED_ROLE else start

    columns = [F.col(c).cast("long") for c in ("conv_id", "turn")]
    return map_rows(conversations.select(*columns, "role", "text"), lambda: render, RENDERED)


def read_back(formatted: DataFrame) -> DataFrame:
    """One row per conversation with digests of what its formatted turns say and teach.

    Turns are read in order (null first, ties by content) from sorted
    partitions, so a conversation of any length takes the memory of a batch.
    """

    def digest(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, rows = None, []
        for batch in batches:
            for conv_id, _, text, start, end in zip(*(c.to_pylist() for c in batch.columns)):
                if current is None or current.conv_id != conv_id:
                    rows += [current.row()] if current else []
                    current = Digest(conv_id)
                current.add(text, start, end)
            yield to_batch(rows, DIGESTS)
            rows = []
        yield to_batch([current.row()] if current else [], DIGESTS)

    ordered = formatted.repartition("conv_id").sortWithinPartitions("conv_id", "turn", "formatted")
    return ordered.select(*RENDERED.names).mapInArrow(digest, from_arrow_schema(DIGESTS))


class Digest:
    """Running digests of one conversation's formatted turns."""

    def __init__(self, conv_id: int | None):
        self.conv_id = conv_id
        self.n_turns = self.loss_chars = self.formatted_chars = 0
        self.turns, self.loss = hashlib.sha256(), hashlib.sha256()

    def add(self, formatted: str, start: int, end: int) -> None:
        for role, text in parse(formatted):
            self.turns.update(f"{role}\n{text}\n".encode())
            self.n_turns += 1
        learned = unescape(formatted[start:end])
        self.loss.update(learned.encode())
        self.loss_chars += len(learned)
        self.formatted_chars += len(formatted)

    def row(self) -> tuple:
        return (self.conv_id, self.n_turns, self.turns.hexdigest(), self.loss_chars, self.loss.hexdigest(),
                self.formatted_chars)
