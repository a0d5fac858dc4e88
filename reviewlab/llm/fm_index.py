"""An FM-index of a set of words, searched for all words that are one change away."""

from __future__ import annotations

import numpy as np

#: Words searched together; bounds the memory of a search.
QUERIES_AT_ONCE = 50_000

States = tuple[np.ndarray, ...]


def suffix_order(codes: np.ndarray) -> np.ndarray:
    """The starts of all suffixes of ``codes`` in sorted order, by doubling the sorted length."""
    n = len(codes)
    rank, span = codes.astype(np.int64), 1
    while True:
        following = np.zeros(n, np.int64)
        following[:max(n - span, 0)] = rank[span:] + 1
        key = rank * (max(n, 256) + 2) + following
        order = np.argsort(key, kind="stable")
        rank = np.empty(n, np.int64)
        rank[order] = np.cumsum(np.diff(key[order], prepend=key[order[:1]]) != 0)
        if span >= n or rank[order[-1]] == n - 1:
            return order
        span *= 2


class WordIndex:
    """Distinct words between delimiters, as rank intervals over the sorted suffixes.

    Character codes are 1 to 255. An interval holds the suffixes that start
    with what was read so far; reading goes from the last character to the first.
    """

    def __init__(self, words: list[str]):
        lengths = np.fromiter(map(len, words), np.int64, len(words))
        self.starts = np.cumsum(lengths + 1) - lengths
        self.lengths = lengths
        text = "\0" + "".join(f"{word}\0" for word in words)
        self.codes = np.frombuffer(text.encode("latin-1"), np.uint8).astype(np.int64)
        self.n = len(self.codes)
        self.order = suffix_order(self.codes)
        self.before = self.codes[self.order - 1]
        self.ranked = np.sort(self.before * self.n + np.arange(self.n))
        self.letters = np.unique(self.codes[self.codes > 0])

    def read(self, code: np.ndarray, low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The intervals after one more character to the left."""
        return np.searchsorted(self.ranked, code * self.n + low), np.searchsorted(self.ranked, code * self.n + high)

    def letters_before(self, low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(interval number, letter) for the letters that may stand before each interval.

        Small intervals are looked through; for others each letter of the alphabet is a candidate.
        """
        wide = np.flatnonzero(high - low > len(self.letters))
        small = np.flatnonzero(high - low <= len(self.letters))
        sizes = (high - low)[small]
        rows = np.arange(sizes.sum()) + np.repeat(low[small] - np.cumsum(sizes) + sizes, sizes)
        found = np.unique(np.repeat(small, sizes) * 256 + self.before[rows])
        found = found[found % 256 > 0]
        return (np.concatenate([found // 256, np.repeat(wide, len(self.letters))]),
                np.concatenate([found % 256, np.tile(self.letters, len(wide))]))

    def one_change_away(self, queries: np.ndarray, exact: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Pairs (query, word) of word numbers: one letter replaced in the query, or one inserted.

        The last ``exact`` letters of each query agree; the change lies before them.
        Each pair is found once: an inserted letter never stands right behind the same letter.
        """
        pairs = [self._search(queries[i:i + QUERIES_AT_ONCE], exact[i:i + QUERIES_AT_ONCE])
                 for i in range(0, len(queries), QUERIES_AT_ONCE)]
        return tuple(np.concatenate([p[k] for p in pairs]) if pairs else np.zeros(0, np.int64) for k in (0, 1))

    def _search(self, queries: np.ndarray, exact: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        starts, left = self.starts[queries], self.lengths[queries].copy()
        low, high = np.zeros(len(queries), np.int64), np.full(len(queries), len(self.starts) + 1)
        goal = left - exact
        active = np.flatnonzero(left > goal)
        while len(active):
            left[active] -= 1
            low[active], high[active] = self.read(self.codes[starts[active] + left[active]], low[active], high[active])
            active = active[left[active] > goal[active]]

        query = np.arange(len(queries))
        changed = (np.zeros(0, np.int64),) * 4
        unchanged = (query, left, low, high)
        found = []
        while len(unchanged[0]) or len(changed[0]):
            whole = changed[1] == 0
            low, _ = ends = self.read(np.zeros(whole.sum(), np.int64), changed[2][whole], changed[3][whole])
            match = ends[1] > low
            found.append((changed[0][whole][match], low[match]))
            fresh = self._change(starts, unchanged)
            kept = self._follow(starts, tuple(column[~whole] for column in changed))
            changed = tuple(map(np.concatenate, zip(kept, fresh)))
            unchanged = self._follow(starts, tuple(column[unchanged[1] > 0] for column in unchanged))
        asked, rows = map(np.concatenate, zip(*found))
        return queries[asked], np.searchsorted(self.starts, self.order[rows] + 1)

    def _follow(self, starts: np.ndarray, states: States) -> States:
        """Read the next letter of each query."""
        query, left, low, high = states
        low, high = self.read(self.codes[starts[query] + left - 1], low, high)
        alive = high > low
        return query[alive], left[alive] - 1, low[alive], high[alive]

    def _change(self, starts: np.ndarray, states: States) -> States:
        """Read any other letter instead of the query's next one, or in addition to it."""
        query, left, low, high = states
        at, letter = self.letters_before(low, high)
        other = letter != self.codes[starts[query[at]] + left[at] - 1]
        at, letter = at[other], letter[other]
        low, high = self.read(letter, low[at], high[at])
        alive = high > low
        at, low, high = at[alive], low[alive], high[alive]
        replaced = left[at] > 0
        return tuple(np.concatenate([inserted, column[replaced]]) for inserted, column in
                     ((query[at], query[at]), (left[at], left[at] - 1), (low, low), (high, high)))
