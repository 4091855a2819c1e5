"""A word-level FM-index over the texts of one shard: build, count and locate phrases.

Suffixes are sorted in full (rows end in their own separator), the last column is held as a wavelet
matrix with rank blocks, and text positions are sampled.  Plain numpy, used inside Spark tasks.
"""

from __future__ import annotations

import numpy as np

SAMPLE = 32


def suffix_order(symbols: np.ndarray) -> np.ndarray:
    """Start positions of all suffixes in sorted order; the last symbol must be unique."""
    n, bits = len(symbols), max(1, int(symbols.max()).bit_length())
    step = max(1, min(n, 62 // bits))
    key = np.zeros(n, np.int64)
    for i in range(step):
        key = key << bits
        key[: n - i] |= symbols[i:]
    order = np.argsort(key)
    rank = np.empty(n, np.int64)
    rank[order] = _group_starts(key[order])
    open_ = order
    while True:
        held = rank[open_]
        alone = np.ones(len(open_), bool)
        alone[1:] &= held[1:] != held[:-1]
        alone[:-1] &= held[1:] != held[:-1]
        open_, held = open_[~alone], held[~alone]
        if not len(open_):
            break
        key = held * n + rank[np.minimum(open_ + step, n - 1)]
        by = np.argsort(key)
        open_, held, key = open_[by], held[by], key[by]
        rank[open_] = held + _group_starts(key) - _group_starts(held)
        step *= 2
    order[rank] = np.arange(n)
    return order


def _group_starts(ordered: np.ndarray) -> np.ndarray:
    """For each element the index of the first equal one."""
    change = np.zeros(len(ordered), np.int64)
    change[1:] = np.where(ordered[1:] != ordered[:-1], np.arange(1, len(ordered)), 0)
    return np.maximum.accumulate(change)


class Wavelet:
    """Ranks and values of a column of small integers, one bit vector per binary digit."""

    def __init__(self, values: np.ndarray):
        self.bits = max(1, int(values.max()).bit_length())
        self.words, self.before, self.zeros = [], [], []
        values = values.astype(np.uint32)
        for level in reversed(range(self.bits)):
            one = ((values >> np.uint32(level)) & np.uint32(1)).astype(bool)
            packed = np.packbits(one, bitorder="little")
            words = np.zeros(len(one) // 64 + 1, np.uint64)
            words.view(np.uint8)[: len(packed)] = packed
            ones = np.bitwise_count(words)
            self.words.append(words)
            self.before.append(np.cumsum(ones, dtype=np.int64) - ones)
            self.zeros.append(len(one) - int(ones.sum()))
            values = np.concatenate([values[~one], values[one]])

    def _ones(self, i: int, at: np.ndarray) -> np.ndarray:
        word, bit = at >> 6, (at & 63).astype(np.uint64)
        low = self.words[i][word] & ((np.uint64(1) << bit) - np.uint64(1))
        return self.before[i][word] + np.bitwise_count(low)

    def rank(self, value: np.ndarray, *ends: np.ndarray) -> list[np.ndarray]:
        """How often each value occurs before each of the given ends."""
        at = [np.zeros(len(value), np.int64), *ends]
        for i in range(self.bits):
            one = (value >> (self.bits - 1 - i)) & 1 == 1
            for k, x in enumerate(at):
                ones = self._ones(i, x)
                at[k] = np.where(one, self.zeros[i] + ones, x - ones)
        return [x - at[0] for x in at[1:]]

    def value(self, at: np.ndarray) -> np.ndarray:
        found = np.zeros(len(at), np.int64)
        for i in range(self.bits):
            one = (self.words[i][at >> 6] >> (at & 63).astype(np.uint64)) & np.uint64(1) == 1
            ones = self._ones(i, at)
            at = np.where(one, self.zeros[i] + ones, at - ones)
            found = found * 2 + one
        return found


class FmIndex:
    """``words`` are the hashed words of all rows, ``first`` the index of each row's first word."""

    def __init__(self, words: np.ndarray, first: np.ndarray):
        rows = len(first) - 1
        self.known, symbol = np.unique(words, return_inverse=True)
        # Row r's words are followed by separator r; words come after all separators.
        text = np.empty(len(words) + rows, np.int64)
        ends = first[1:] + np.arange(rows)
        is_word = np.ones(len(text), bool)
        is_word[ends] = False
        text[ends], text[is_word] = np.arange(rows), symbol + rows
        order = suffix_order(text)
        last = text[order - 1] - rows + 1
        self.column = Wavelet(np.maximum(last, 0))
        self.start = rows + np.concatenate([[0], np.cumsum(np.bincount(symbol, minlength=len(self.known)))])
        begins = np.zeros(len(text), bool)
        begins[::SAMPLE] = True
        begins[ends[:-1] + 1] = True
        self.sampled = np.flatnonzero(begins[order])
        self.position = order[self.sampled]
        self.rows = rows

    def _step(self, symbol: np.ndarray, *at: np.ndarray) -> list[np.ndarray]:
        return [self.start[symbol] + x for x in self.column.rank(symbol + 1, *at)]

    def search(self, phrases: np.ndarray, length: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Backward search; phrases are right-aligned word hashes.  Returns the phrases found and their ranges."""
        if not len(self.known) or not len(phrases):
            return (np.zeros(0, np.int64),) * 3
        which = np.arange(len(phrases))
        low = high = None
        for step in range(phrases.shape[1]):
            going = np.flatnonzero(length[which] > step)
            word = phrases[which[going], -1 - step]
            symbol = np.minimum(np.searchsorted(self.known, word), len(self.known) - 1)
            there = self.known[symbol] == word
            if low is None:
                low, high = np.zeros(len(which), np.int64), np.zeros(len(which), np.int64)
                low[going], high[going] = self.start[symbol], np.where(there, self.start[symbol + 1], self.start[symbol])
            else:
                a, b = self._step(symbol, low[going], high[going])
                low[going], high[going] = a, np.where(there, b, a)
            alive = high > low
            which, low, high = which[alive], low[alive], high[alive]
        return which, low, high

    def locate(self, at: np.ndarray) -> np.ndarray:
        """Word positions (as in ``words``) of suffixes, by walking back to a sampled one."""
        found, back, todo = np.empty(len(at), np.int64), 0, np.arange(len(at))
        while len(todo):
            near = np.minimum(np.searchsorted(self.sampled, at), len(self.sampled) - 1)
            hit = self.sampled[near] == at
            found[todo[hit]] = self.position[near[hit]] + back
            todo, at = todo[~hit], at[~hit]
            if len(todo):
                (at,) = self._step(self.column.value(at) - 1, at)
            back += 1
        return found
