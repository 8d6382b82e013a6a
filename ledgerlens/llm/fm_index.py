"""A full-text index over a sequence of numbers: suffix array, Burrows-Wheeler transform and wavelet matrix in numpy."""

from __future__ import annotations

import numpy as np

SAMPLE_STEP = 8


class Bits:
    """Bits with constant-time counts of the ones before a place."""

    def __init__(self, bits: np.ndarray):
        padded = np.zeros(-(-(len(bits) + 1) // 64) * 64, bool)
        padded[: len(bits)] = bits
        self.words = np.packbits(padded, bitorder="little").view(np.uint64)
        self.before = np.concatenate([[0], np.cumsum(np.bitwise_count(self.words), dtype=np.int64)])

    def ones(self, at: np.ndarray) -> np.ndarray:
        word, bit = at >> 6, (at & 63).astype(np.uint64)
        return self.before[word] + np.bitwise_count(self.words[word] & ((np.uint64(1) << bit) - np.uint64(1)))

    def __getitem__(self, at: np.ndarray) -> np.ndarray:
        return (self.words[at >> 6] >> (at & 63).astype(np.uint64)) & np.uint64(1) == 1


def suffix_array(symbols: np.ndarray) -> np.ndarray:
    """Suffixes in order, by prefix doubling; a separator (0) ends a suffix, and separators rank by place."""
    n, gaps = len(symbols), symbols == 0
    rank = np.where(gaps, np.cumsum(gaps) - 1, symbols.astype(np.int64) + gaps.sum())
    step = 0
    while True:
        after = np.zeros(n, np.int64)
        if step:
            after[: n - step] = rank[step:] + 1
        key = rank * (max(n, int(rank.max())) + 2) + after
        order = np.argsort(key, kind="stable")
        rank = np.empty(n, np.int64)
        rank[order] = np.concatenate([[0], np.cumsum(np.diff(key[order]) != 0)])
        if rank[order[-1]] == n - 1:
            return order
        step = 2 * step or 1


class FMIndex:
    def __init__(self, symbols: np.ndarray):
        """``symbols``: numbers from 1, in runs that each end with a 0."""
        order = suffix_array(symbols)
        last = np.where(order > 0, symbols[order - 1], 0)
        self.less = np.concatenate([[0], np.cumsum(np.bincount(symbols))])
        self.levels, now = [], last
        for shift in range(int(symbols.max(initial=1)).bit_length() - 1, -1, -1):
            bits = (now >> shift) & 1 == 1
            self.levels.append((shift, Bits(bits), int(len(bits) - bits.sum())))
            now = np.concatenate([now[~bits], now[bits]])
        every = np.arange(len(self.less) - 1)
        self.first = self._down(every, np.zeros_like(every))
        sampled = (order % SAMPLE_STEP == 0) | (last == 0)
        self.sampled, self.samples = Bits(sampled), order[sampled]
        self.size = len(symbols)

    def _down(self, symbol: np.ndarray, at: np.ndarray) -> np.ndarray:
        for shift, bits, zeros in self.levels:
            ones = bits.ones(at)
            at = np.where((symbol >> shift) & 1, zeros + ones, at - ones)
        return at

    def search(self, phrases: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The range of suffixes that begin with each phrase, by backward search; phrases end at the last column and are filled with 0 before."""
        low, high = np.zeros(len(phrases), np.int64), np.full(len(phrases), self.size, np.int64)
        known = phrases.max(1) < len(self.first)
        for symbol in phrases.T[::-1]:
            use = np.flatnonzero((symbol > 0) & known & (low < high))
            own = symbol[use]
            low[use], high[use] = (self.less[own] + self._down(own, x[use]) - self.first[own] for x in (low, high))
        return low, np.where(known, high, low)

    def locate(self, rows: np.ndarray) -> np.ndarray:
        """Places of suffixes, by stepping back to a sampled one."""
        place, going, at, steps = np.empty(len(rows), np.int64), np.arange(len(rows)), rows, 0
        while len(going):
            done = self.sampled[at]
            place[going[done]] = self.samples[self.sampled.ones(at[done])] + steps
            going, at, steps = going[~done], at[~done], steps + 1
            symbol = np.zeros(len(at), np.int64)
            for shift, bits, zeros in self.levels:
                one, ones = bits[at], bits.ones(at)
                symbol |= one.astype(np.int64) << shift
                at = np.where(one, zeros + ones, at - ones)
            at = self.less[symbol] + at - self.first[symbol]
        return place
