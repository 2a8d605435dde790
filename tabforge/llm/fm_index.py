"""An FM-index over integer sequences.

The index keeps the Burrows-Wheeler transform in a wavelet tree and every few
suffix positions.  Patterns are matched from their last symbol to their first,
all patterns at once, by rank queries on the tree.
"""

from __future__ import annotations

import numpy as np


def suffix_order(symbols: np.ndarray) -> np.ndarray:
    """Start positions of all suffixes in sorted order, by prefix doubling."""
    n = len(symbols)
    rank = np.unique(symbols, return_inverse=True)[1].astype(np.int64) + 1
    width = 1
    while True:
        following = np.zeros(n, np.int64)
        following[:max(0, n - width)] = rank[width:]
        pair = rank * (n + 2) + following
        order = np.argsort(pair, kind="stable")
        ordered = pair[order]
        rank = np.empty(n, np.int64)
        rank[order] = np.cumsum(np.concatenate([[1], ordered[1:] != ordered[:-1]]))
        width *= 2
        if width >= n or rank[order[-1]] == n:
            return order


class WaveletTree:
    """Rank queries over symbols below ``2 ** bits``: one bit vector per level, with its zeros
    moved before its ones for the next level."""

    def __init__(self, symbols: np.ndarray, bits: int):
        self.bits = bits
        self.ones, self.zeros = [], []
        for level in reversed(range(bits)):
            bit = (symbols >> level) & 1
            self.ones.append(np.concatenate([[0], np.cumsum(bit)]))
            self.zeros.append(len(bit) - int(self.ones[-1][-1]))
            symbols = np.concatenate([symbols[bit == 0], symbols[bit == 1]])

    def rank(self, symbols: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """How often each symbol occurs before each end position."""
        starts = np.zeros_like(ends)
        for depth, level in enumerate(reversed(range(self.bits))):
            ones, zeros = self.ones[depth], self.zeros[depth]
            right = ((symbols >> level) & 1).astype(bool)
            starts = np.where(right, zeros + ones[starts], starts - ones[starts])
            ends = np.where(right, zeros + ones[ends], ends - ones[ends])
        return ends - starts


class FmIndex:
    """Index of a sequence of positive symbols; 0 ends the sequence."""

    def __init__(self, symbols: np.ndarray, sample: int = 16):
        text = np.concatenate([symbols, [0]]).astype(np.int64)
        order = suffix_order(text)
        self.last = text[order - 1]
        top = int(text.max()) + 1
        self.first = np.concatenate([[0], np.cumsum(np.bincount(text, minlength=top))])
        self.tree = WaveletTree(self.last, max(1, top.bit_length()))
        self.sampled = order % sample == 0
        self.positions = order[self.sampled]
        self.sample_rank = np.concatenate([[0], np.cumsum(self.sampled)])

    def ranges(self, patterns: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Rows of the sorted suffixes that start with each pattern.

        ``patterns`` has one row per pattern, filled up on the right; symbols above the
        largest indexed one match nothing.
        """
        low = np.zeros(len(patterns), np.int64)
        high = np.full(len(patterns), len(self.last), np.int64)
        for at in reversed(range(patterns.shape[1] if len(patterns) else 0)):
            live = np.flatnonzero((at < lengths) & (low < high))
            symbol = patterns[live, at]
            known = symbol < len(self.first) - 1
            high[live[~known]] = low[live[~known]]
            live, symbol = live[known], symbol[known]
            base = self.first[symbol]
            low[live] = base + self.tree.rank(symbol, low[live])
            high[live] = base + self.tree.rank(symbol, high[live])
        return low, np.maximum(low, high)

    def locate(self, rows: np.ndarray) -> np.ndarray:
        """Text position of each sorted suffix: step back to the nearest sampled one."""
        rows, steps = rows.copy(), np.zeros(len(rows), np.int64)
        while (left := np.flatnonzero(~self.sampled[rows])).size:
            symbol = self.last[rows[left]]
            rows[left] = self.first[symbol] + self.tree.rank(symbol, rows[left])
            steps[left] += 1
        return self.positions[self.sample_rank[rows]] + steps
