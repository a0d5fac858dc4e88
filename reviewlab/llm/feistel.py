"""Keyed permutations of any range of integers: Feistel networks with cycle-walking."""

from __future__ import annotations

import hashlib
import math

import numpy as np

ROUNDS = 6


def _round_keys(key: str, n: int = ROUNDS) -> list[int]:
    return [int.from_bytes(hashlib.blake2b(f"{key}/{i}".encode(), digest_size=8).digest()) | 1 for i in range(n)]


def permute_indexes(index: np.ndarray, size: int, key: str) -> np.ndarray:
    """Each index in [0, ``size``) goes to its own place in [0, ``size``); ``size`` is at most 2**62."""
    half = np.uint64(max(1, math.ceil(max(size - 1, 1).bit_length() / 2)))
    mask = np.uint64((1 << int(half)) - 1)
    keys = [np.uint64(k) for k in _round_keys(key)]
    out = index.astype(np.uint64)
    walking = np.ones(len(out), bool)
    while walking.any():
        value = out[walking]
        left, right = value >> half, value & mask
        for k in keys:
            mixed = (right + k) * np.uint64(0xBF58476D1CE4E5B9)
            mixed = (mixed ^ (mixed >> np.uint64(31))) * k
            left, right = right, left ^ ((mixed ^ (mixed >> np.uint64(29))) & mask)
        out[walking] = (left << half) | right
        walking = out >= np.uint64(size)
    return out.astype(np.int64)


class NumberCipher:
    """A keyed permutation of [0, ``size``) for numbers of any length that leaves none in its place."""

    def __init__(self, size: int, key: str):
        self.size = size
        self.half = max(1, math.ceil((size - 1).bit_length() / 2))
        self.mask = (1 << self.half) - 1
        self.keys = [f"{key}/{size}/{i}".encode()[-64:] for i in range(ROUNDS)]

    def _mix(self, i: int, value: int) -> int:
        data = value.to_bytes(self.half // 8 + 1, "little")
        digest = hashlib.blake2b(data, key=self.keys[i], digest_size=min(64, self.half // 8 + 1)).digest()
        return int.from_bytes(digest, "little") & self.mask

    def _forward(self, value: int) -> int:
        while True:
            left, right = value >> self.half, value & self.mask
            for i in range(ROUNDS):
                left, right = right, left ^ self._mix(i, right)
            value = (left << self.half) | right
            if value < self.size:
                return value

    def _back(self, value: int) -> int:
        while True:
            left, right = value >> self.half, value & self.mask
            for i in reversed(range(ROUNDS)):
                left, right = right ^ self._mix(i, left), left
            value = (left << self.half) | right
            if value < self.size:
                return value

    def encrypt(self, value: int) -> int:
        """Steps along one keyed cycle through the whole range, so no value stays as it is (if size > 1)."""
        return self._back((self._forward(value) + 1) % self.size)

    def decrypt(self, value: int) -> int:
        return self._back((self._forward(value) - 1) % self.size)
