"""An FM-index over a shard of integer symbols, searched for many phrases at once."""

from __future__ import annotations

import numpy as np


def suffix_array(symbols: np.ndarray) -> np.ndarray:
    """Order of all suffixes, by doubling the compared length until no two are equal."""
    n = len(symbols)
    rank = np.unique(symbols, return_inverse=True)[1].astype(np.int64)
    width = 1
    while True:
        later = np.zeros(n, np.int64)
        later[: n - width] = rank[width:] + 1
        key = rank * (n + 1) + later
        order = np.argsort(key, kind="stable")
        sorted_key = key[order]
        rank = np.empty(n, np.int64)
        rank[order] = np.cumsum(np.concatenate(([0], sorted_key[1:] != sorted_key[:-1])))
        width *= 2
        if width >= n or rank[order[-1]] == n - 1:
            return order


class WaveletMatrix:
    """Counts of a symbol before a position, over one bit vector for each bit of the symbols."""

    def __init__(self, symbols: np.ndarray, bits: int):
        self.levels = []
        for b in range(bits - 1, -1, -1):
            ones = (symbols >> b) & 1
            before = np.zeros(len(symbols) + 1, np.int32)
            np.cumsum(ones, out=before[1:])
            zeros = len(symbols) - int(before[-1])
            self.levels.append((b, before, zeros))
            symbols = np.concatenate((symbols[ones == 0], symbols[ones == 1]))

    def rank(self, symbol: np.ndarray, position: np.ndarray) -> np.ndarray:
        """How often each ``symbol`` stands before its ``position``."""
        start, end = np.zeros_like(position), position
        for b, before, zeros in self.levels:
            one = ((symbol >> b) & 1).astype(bool)
            s, e = before[start], before[end]
            start = np.where(one, zeros + s, start - s)
            end = np.where(one, zeros + e, end - e)
        return end - start

    def access(self, position: np.ndarray) -> np.ndarray:
        """The symbol at each ``position``."""
        found = np.zeros(len(position), np.int64)
        for b, before, zeros in self.levels:
            one = before[position + 1] > before[position]
            found |= one.astype(np.int64) << b
            position = np.where(one, zeros + before[position], position - before[position])
        return found


class FMIndex:
    """Backward search by wavelet-tree ranks; suffix positions are kept at every ``step`` symbols."""

    def __init__(self, symbols: np.ndarray, alphabet: int, step: int = 8):
        text = np.concatenate((symbols + 1, [0]))  # 0 ends the text and is smaller than all symbols
        order = suffix_array(text)
        last = text[order - 1]
        self.size = len(text)
        self.tree = WaveletMatrix(last, max(1, int(alphabet + 1).bit_length()))
        self.before = np.concatenate(([0], np.cumsum(np.bincount(text, minlength=alphabet + 2))))
        self.kept = np.where(order % step == 0, order, -1)

    def search(self, phrases: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Range of suffixes that begin with each phrase (a row, filled up on the left)."""
        low, high = np.zeros(len(phrases), np.int64), np.full(len(phrases), self.size)
        for k in range(phrases.shape[1] - 1, -1, -1):
            at = np.flatnonzero((phrases.shape[1] - k <= lengths) & (low < high))
            symbol = phrases[at, k] + 1
            low[at] = self.before[symbol] + self.tree.rank(symbol, low[at])
            high[at] = self.before[symbol] + self.tree.rank(symbol, high[at])
        return low, high

    def locate(self, rows: np.ndarray) -> np.ndarray:
        """Text position of each suffix: steps back through the text to the next kept one."""
        found, steps = self.kept[rows], 0
        rows = rows.copy()
        todo = np.flatnonzero(found < 0)
        while len(todo):
            steps += 1
            symbol = self.tree.access(rows[todo])
            rows[todo] = self.before[symbol] + self.tree.rank(symbol, rows[todo])
            there = self.kept[rows[todo]]
            found[todo[there >= 0]] = there[there >= 0] + steps
            todo = todo[there < 0]
        return found
