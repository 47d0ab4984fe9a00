"""A compressed full-text index over words, searched for many patterns at once.

The index is the Burrows-Wheeler transform of the words in a wavelet matrix:
one bit vector for each bit of a word's number, with counts kept for every
64 bits.  Each search step narrows a pattern's range in all bit vectors, and
numpy takes the step for all patterns together.
"""

from __future__ import annotations

import numpy as np


class BitVector:
    def __init__(self, bits: np.ndarray):
        padded = np.zeros((len(bits) // 64 + 1) * 64, np.uint8)
        padded[:len(bits)] = bits
        self.words = np.packbits(padded, bitorder="little").view("<u8")
        self.before = np.concatenate([[0], np.cumsum(np.bitwise_count(self.words), dtype=np.int64)])
        self.zeros = len(bits) - int(self.before[-1])

    def ones(self, end: np.ndarray) -> np.ndarray:
        """How many of the first ``end`` bits are set."""
        word, bit = end >> 6, (end & 63).astype(np.uint64)
        return self.before[word] + np.bitwise_count(self.words[word] & ((np.uint64(1) << bit) - np.uint64(1)))


class FMIndex:
    """Index of passages, each with a weight: how often it occurs.

    Patterns of up to ``depth`` words are found.  ``tokens`` holds the
    passages' word numbers from 1, with a 0 after each passage.
    """

    depth = 64

    def __init__(self, tokens: np.ndarray, weights: np.ndarray):
        n = len(tokens)
        order, step = np.unique(tokens, return_inverse=True)[1].astype(np.int64), 1
        while step < self.depth:
            ahead = np.zeros(n, np.int64)
            ahead[:n - step] = order[step:] + 1
            order = np.unique(order * (n + 2) + ahead, return_inverse=True)[1].astype(np.int64)
            step *= 2
        suffixes = np.argsort(order, kind="stable")
        self.weight = np.concatenate([[0], np.cumsum(weights[suffixes])])
        self.first = np.concatenate([[0], np.cumsum(np.bincount(tokens))])
        column = tokens[suffixes - 1]
        self.levels: list[BitVector] = []
        self.shifts = range(max(1, int(tokens.max()).bit_length()) - 1, -1, -1)
        for shift in self.shifts:
            bits = column >> shift & 1
            self.levels.append(BitVector(bits))
            column = np.concatenate([column[bits == 0], column[bits == 1]])
        words = np.arange(len(self.first) - 1)
        self.offset = self.first[:-1] - self._place(np.zeros(len(words), np.int64), words)

    def extend(self, low: np.ndarray, high: np.ndarray, word: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Ranges of the patterns with one more word in front."""
        ends = self._place(np.concatenate([low, high]), np.concatenate([word, word])) + np.concatenate([self.offset[word]] * 2)
        return ends[:len(word)], ends[len(word):]

    def _place(self, ends: np.ndarray, word: np.ndarray) -> np.ndarray:
        """Where the lowest level has the words that equal ``word`` among the first ``ends``."""
        for level, shift in zip(self.levels, self.shifts, strict=True):
            ones = level.ones(ends)
            ends = np.where(word >> shift & 1, level.zeros + ones, ends - ones)
        return ends

    def repeats(self, tokens: np.ndarray, starts: np.ndarray, ends: np.ndarray, least: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Longest stretches of ``least`` words or more that occur twice or more, in each passage [start, end).

        These are matching statistics by backward search: from an end, go back
        as long as the pattern still occurs twice, report it if it is long
        enough, and go on with the next end to the left.  Gives the passage's
        number, and where the stretch starts and ends in ``tokens``.
        """
        last, at = ends.copy(), ends.copy()
        low, high = np.zeros(len(starts), np.int64), np.full(len(starts), len(self.weight) - 1)
        active = np.flatnonzero(ends - starts >= least)
        found: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []
        while len(active):
            a, b = self.extend(low[active], high[active], tokens[at[active] - 1])
            twice = self.weight[b] - self.weight[a] >= 2
            on = active[twice]
            low[on], high[on] = a[twice], b[twice]
            at[on] -= 1
            whole = on[at[on] == starts[on]]
            stuck = active[~twice]
            done = np.concatenate([whole, stuck[last[stuck] - at[stuck] >= least]])
            found.append((done, at[done], last[done]))
            last[stuck] -= 1
            at[stuck] = last[stuck]
            low[stuck], high[stuck] = 0, len(self.weight) - 1
            last[whole] = 0
            active = active[last[active] - starts[active] >= least]
        passage, start, end = (np.concatenate(x) for x in zip(*found, strict=True)) if found else (np.empty(0, np.int64),) * 3
        return passage, start, end
