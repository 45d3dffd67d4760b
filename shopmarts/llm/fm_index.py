"""A compressed FM-index over word sequences, searched for many patterns at once with numpy.

The sequences are read in blocks of words: the symbol at each position stands for the
block that starts there, and the next symbol of the same string starts one block later.
So every position begins a string of its own phase, and a pattern of 35 words takes five
steps. Rows are ordered by as many symbols as a pattern has, which is all that a backward
search of that length needs.
"""

from __future__ import annotations

import numpy as np

from shopmarts.llm.words import window_hashes


class WaveletMatrix:
    """Counts how often a symbol occurs before a place, from one packed bit per symbol and level."""

    def __init__(self, symbols: np.ndarray):
        self.levels = []
        for bit in range(max(1, int(symbols.max(initial=0)).bit_length()) - 1, -1, -1):
            ones = (symbols >> bit) & 1 == 1
            packed = np.zeros(len(symbols) // 64 + 1, np.uint64)
            packed.view(np.uint8)[: -(-len(symbols) // 8)] = np.packbits(ones, bitorder="little")
            before = np.zeros(len(packed), np.int64)
            np.cumsum(np.bitwise_count(packed[:-1]), out=before[1:])
            self.levels.append((bit, packed, before, len(symbols) - int(ones.sum())))
            symbols = np.concatenate([symbols[~ones], symbols[ones]])
        present, first = np.unique(symbols, return_index=True)
        self.first = np.zeros(int(symbols.max(initial=0)) + 2, np.int64)
        self.first[present] = first
        self.present = np.zeros(len(self.first), bool)
        self.present[present] = True

    def rank(self, symbols: np.ndarray, places: np.ndarray) -> np.ndarray:
        wanted = np.minimum(symbols, len(self.first) - 1)
        for bit, packed, before, zeros in self.levels:
            word, within = places >> 6, (places & 63).astype(np.uint64)
            ones = before[word] + np.bitwise_count(packed[word] & ((np.uint64(1) << within) - np.uint64(1)))
            places = np.where((wanted >> bit) & 1 == 1, zeros + ones, places - ones)
        return np.where(self.present[wanted], places - self.first[wanted], 0)


class FmIndex:
    """Index of several word sequences, each with a weight: how often it occurs."""

    def __init__(self, words: np.ndarray, bounds: np.ndarray, weights: np.ndarray, length: int, block: int):
        """`words` holds the sequences one after the other; `length`, a multiple of `block`, is that of all patterns."""
        self.length, self.block, self.steps = length, block, length // block
        n, counts = len(words), np.diff(bounds)
        left = np.repeat(bounds[1:], counts) - np.arange(n)  # words up to the end of the sequence
        hashes = np.zeros(n, np.uint64)
        found = window_hashes(words, block)
        hashes[: len(found)] = found
        full = left >= block
        self.symbols = np.zeros(n, np.int64)  # 0: no whole block starts here
        self.symbols[full] = np.unique(hashes[full], return_inverse=True)[1] + 1
        self.starts = np.flatnonzero(left >= length)

        order = self._sorted(self.symbols, left)
        before = np.arange(n) - block
        has_before = before >= np.repeat(bounds[:-1], counts)
        preceding = np.where(has_before, self.symbols[np.maximum(before, 0)], 0)
        self.before = WaveletMatrix(preceding[order])
        self.first = np.searchsorted(self.symbols[order], np.arange(int(self.symbols.max(initial=0)) + 2))
        # Blocks that end their sequence precede no row. They are the first rows of their symbol, so counts start after them.
        self.after_ends = self.first[1:] - np.bincount(preceding, minlength=len(self.first) - 1)
        self.weight = np.append(0, np.cumsum(np.repeat(weights, counts)[order]))

    def _sorted(self, symbols: np.ndarray, left: np.ndarray) -> np.ndarray:
        """Positions in the order of their next `steps` symbols."""

        def then(ranks: np.ndarray, more: np.ndarray, ahead: int) -> np.ndarray:
            at = np.minimum(np.arange(len(ranks)) + ahead * self.block, len(ranks) - 1)
            key = ranks * (int(more.max(initial=0)) + 1) + np.where(left > ahead * self.block, more[at], 0)
            return np.unique(key, return_inverse=True)[1]

        ranks, known = symbols, 1
        while known * 2 <= self.steps:
            ranks, known = then(ranks, ranks, known), known * 2
        while known < self.steps:
            ranks, known = then(ranks, symbols, known), known + 1
        return np.argsort(ranks, kind="stable")

    def repeated(self, least: int = 2) -> np.ndarray:
        """Which of `starts` begin a pattern that occurs `least` times, by backward search from each pattern's last block."""
        active = np.arange(len(self.starts))
        last = self.symbols[self.starts + self.length - self.block]
        low, high = self.first[last], self.first[last + 1]
        for step in range(self.steps - 2, -1, -1):
            often = self.weight[high] - self.weight[low] >= least
            active, low, high = active[often], low[often], high[often]
            symbol = self.symbols[self.starts[active] + step * self.block]
            low, high = (self.after_ends[symbol] + self.before.rank(symbol, x) for x in (low, high))
        found = np.zeros(len(self.starts), bool)
        found[active[self.weight[high] - self.weight[low] >= least]] = True
        return found
