"""A compressed full-text index over word numbers: Burrows-Wheeler transform in a wavelet tree."""

from __future__ import annotations

import numpy as np


class FMIndex:
    """Counts how often word sequences of up to ``depth`` words occur in a sequence of numbers.

    Numbers are 1 or more; 0 separates texts and matches nothing.
    """

    def __init__(self, symbols: np.ndarray, depth: int) -> None:
        self.size = len(symbols)
        order, length = symbols.astype(np.int64), 1
        while length < depth:
            after = np.zeros_like(order)
            after[:-length] = order[length:]
            order = np.unique(order * (order.max() + 1) + after, return_inverse=True)[1].astype(np.int64)
            length *= 2
        text = symbols[np.argsort(order, kind="stable") - 1].astype(np.int64)
        self.before = np.concatenate([[0], np.cumsum(np.bincount(text))])
        self.levels = []
        for level in reversed(range(int(text.max()).bit_length())):
            ones = (text >> level & 1).astype(bool)
            packed = np.packbits(np.append(ones, np.zeros(64 + -len(ones) % 64, bool)), bitorder="little").view(np.uint64)
            sums = np.concatenate([[0], np.cumsum(np.bitwise_count(packed), dtype=np.int64)])
            self.levels.append((level, packed, sums, len(ones) - int(ones.sum())))
            text = np.concatenate([text[~ones], text[ones]])
        every = np.arange(len(self.before) - 1)
        self.first = self._descend(every, np.zeros(len(every), np.int64))

    def _descend(self, symbols: np.ndarray, at: np.ndarray) -> np.ndarray:
        for level, packed, sums, zeros in self.levels:
            word, bit = at >> 6, (at & 63).astype(np.uint64)
            ones = sums[word] + np.bitwise_count(packed[word] & ((np.uint64(1) << bit) - np.uint64(1)))
            at = np.where(symbols >> level & 1, zeros + ones, at - ones)
        return at

    def _back(self, symbols: np.ndarray, at: np.ndarray) -> np.ndarray:
        return self.before[symbols] + self._descend(symbols, at) - self.first[symbols]

    def repeated(self, text: np.ndarray, starts: np.ndarray, length: int) -> np.ndarray:
        """Those of ``starts`` whose ``length`` words of ``text`` occur at least twice, by backward search."""
        low, high = np.zeros(len(starts), np.int64), np.full(len(starts), self.size)
        for j in reversed(range(length)):
            symbols = text[starts + j]
            low, high = self._back(symbols, low), self._back(symbols, high)
            alive = high - low >= 2
            starts, low, high = starts[alive], low[alive], high[alive]
        return starts
