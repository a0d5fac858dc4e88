"""SentencePiece ids of whole texts, each with the bytes of the original text that it stands for.

The model's compiled character map rewrites the text, the longest entry first,
and records where each character came from. Pieces tile the rewritten text, so
that record leads every piece back to its source.
"""

from __future__ import annotations

import os
from collections.abc import Callable
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from reviewlab.llm.storage import map_rows

DEFAULT_MODEL = "piece_bpe_32k.model"
MAX_BATCH_BYTES = 16 << 20

ENCODED = pa.schema([("doc_id", pa.int64()), ("ids", pa.binary()), ("ends", pa.binary()), ("decoded", pa.string())])


class PieceEncoder:
    """A model with byte fallback, so that each piece has a known length."""

    def __init__(self, path: str):
        self.model = SentencePieceProcessor(model_file=path)
        ids = range(self.model.vocab_size())
        if not any(map(self.model.is_byte, ids)):
            raise ValueError(f"{path} has no byte pieces: the length of unknown pieces would be open")
        self.lengths = np.array([0 if self.model.is_control(i) else 1 if self.model.is_byte(i)
                                 else len(self.model.id_to_piece(i).encode()) for i in ids], np.int64)

    def encode(self, text: str) -> tuple[np.ndarray, np.ndarray]:
        """The ids with begin and end ids, and the byte where each piece ends in ``text``; it starts where the last ended.

        Of pieces that share a source character, such as its single bytes, the last one covers it.
        """
        ids = self.model.encode(text, add_bos=True, add_eos=True, return_type="numpy")
        rewritten, sources = self.model.normalize(text, with_offsets=True)
        sources = np.asarray(sources, np.int64)
        ends = np.cumsum(self.lengths[ids])
        if len(rewritten) != len(rewritten.encode()):
            ends = np.searchsorted(character_starts(rewritten), ends, "right") - 1
        return ids, character_starts(text)[sources[ends]]

    def decode(self, ids: np.ndarray) -> str:
        return self.model.decode(ids)


def character_starts(text: str) -> np.ndarray:
    """The byte at which each character starts in UTF-8, and the length in bytes."""
    data = np.frombuffer(text.encode(), np.uint8)
    return np.append(np.flatnonzero(data & 0xC0 != 0x80), len(data))


@lru_cache(maxsize=4)
def load_pieces(model: str = DEFAULT_MODEL) -> PieceEncoder:
    """The encoder of a model file: an absolute path, or a name under this process's TOKENIZER_DIR."""
    return PieceEncoder(os.path.join(os.environ.get("TOKENIZER_DIR", ""), model))


def encode_pieces(docs: DataFrame, model: str = DEFAULT_MODEL) -> DataFrame:
    """(doc_id, ids, ends, decoded) for every row of ``docs`` (doc_id, text).

    ``ids``, begin and end ids included, and ``ends``, the byte of the text at
    which each piece ends, are packed as little-endian unsigned 32-bit numbers.
    ``decoded`` is the text that the ids stand for. A null text counts as
    empty, repeated rows are kept, and other columns are ignored.
    """

    def start() -> Callable[[int | None, str | None], list[tuple]]:
        encoder = load_pieces(model)

        def encode(doc_id: int | None, text: str | None) -> list[tuple]:
            ids, ends = encoder.encode(text or "")
            return [(doc_id, ids.astype("<u4").tobytes(), ends.astype("<u4").tobytes(), encoder.decode(ids))]

        return encode

    return map_rows(docs.select("doc_id", "text"), start, ENCODED, MAX_BATCH_BYTES)


def decode_pieces(ids: Column, model: str = DEFAULT_MODEL) -> Column:
    """The text that stored ids stand for."""

    @F.arrow_udf("string")
    def decode(packed: pa.Array) -> pa.Array:
        encoder = load_pieces(model)
        return pa.array([encoder.decode(np.frombuffer(ids.as_py(), "<u4").astype(np.int32)) for ids in packed], pa.string())

    return decode(ids)
