"""Vectorised hashes of the words and substrings of a text's UTF-8 bytes."""

from __future__ import annotations

import numpy as np

#: One random odd number for each byte value, and the base of the polynomial they are combined in.
BYTE_VALUES = np.random.default_rng(20240229).integers(0, 1 << 62, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
BASE = 0x9E3779B97F4A7C15

_FOLD = bytes(ord(chr(i).lower()) if i >= 128 or chr(i).isalnum() else 32 for i in range(128)) + bytes(range(128, 256))


def _powers(base: int, n: int) -> np.ndarray:
    steps = np.full(n, base, np.uint64)
    steps[0] = 1
    return np.multiply.accumulate(steps)


class _PowerTable:
    """Powers of the base and of its inverse modulo 2**64, as many as were asked for so far."""

    def __init__(self) -> None:
        self.up = self.down = np.ones(1, np.uint64)

    def upto(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        if n > len(self.up):
            self.up, self.down = _powers(BASE, 2 * n), _powers(pow(BASE, -1, 1 << 64), 2 * n)
        return self.up, self.down


_TABLE = _PowerTable()


def mix(values: np.ndarray) -> np.ndarray:
    """Spread what sets the hashes apart over all 64 bits."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


class SubstringHashes:
    """Hashes of any substrings of ``data``, each from two running sums."""

    def __init__(self, data: bytes):
        self.up, self.down = _TABLE.upto(len(data) + 1)
        self.sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(BYTE_VALUES[np.frombuffer(data, np.uint8)] * self.up[:len(data)], out=self.sums[1:])

    def of(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return mix((self.sums[ends] - self.sums[starts]) * self.down[starts])

    def windows(self, length: int) -> np.ndarray:
        """The hash of every substring of that length, by start."""
        n = len(self.sums) - length
        return mix((self.sums[length:] - self.sums[:n]) * self.down[:n]) if n > 0 else np.zeros(0, np.uint64)


def word_hashes(text: str, segment: int = 1 << 20) -> np.ndarray:
    """A hash for each run of letters, digits and non-ASCII characters, ASCII capitals folded.

    Long texts are hashed in segments that end between words; only a word
    longer than a segment is divided.
    """
    data = text.encode().translate(_FOLD)
    parts, begin = [], 0
    while begin < len(data):
        end = begin + segment
        if end < len(data):
            end = data.rfind(b" ", begin, end) + 1 or end
        part = data[begin:end]
        inside = np.zeros(len(part) + 2, np.int8)
        inside[1:-1] = np.frombuffer(part, np.uint8) != 32
        edges = np.diff(inside)
        parts.append(SubstringHashes(part).of(np.flatnonzero(edges == 1), np.flatnonzero(edges == -1)))
        begin = end
    return np.concatenate(parts) if parts else np.zeros(0, np.uint64)
