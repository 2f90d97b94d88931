"""A compressed full-text index over word numbers, searched for many patterns at once."""

from __future__ import annotations

import numpy as np


class Bits:
    """A bit vector with constant-time counts: 64-bit words and a running total for each."""

    def __init__(self, bits: np.ndarray):
        padded = np.zeros(-(-(len(bits) + 1) // 64) * 64, np.uint8)
        padded[:len(bits)] = bits
        self.words = np.packbits(padded, bitorder="little").view("<u8")
        counts = np.bitwise_count(self.words).astype(np.int64)
        self.before = np.cumsum(counts) - counts

    def ones(self, end: np.ndarray) -> np.ndarray:
        """Number of ones before each position."""
        low = (np.uint64(1) << (end & 63).astype(np.uint64)) - np.uint64(1)
        at = end >> 6
        return self.before[at] + np.bitwise_count(self.words[at] & low)


class WaveletMatrix:
    """Ranks of any symbol of a sequence, from one bit vector per binary digit."""

    def __init__(self, symbols: np.ndarray, size: int):
        self.levels = []
        for digit in range(max(1, int(size - 1).bit_length()) - 1, -1, -1):
            bits = (symbols >> digit & 1).astype(bool)
            self.levels.append((digit, Bits(bits), int((~bits).sum())))
            symbols = np.concatenate([symbols[~bits], symbols[bits]])
        self.base = self._descend(np.arange(size), np.zeros(size, np.int64))

    def _descend(self, symbol: np.ndarray, end: np.ndarray) -> np.ndarray:
        for digit, bits, zeros in self.levels:
            ones = bits.ones(end)
            end = np.where(symbol >> digit & 1, zeros + ones, end - ones)
        return end

    def rank(self, symbol: np.ndarray, end: np.ndarray) -> np.ndarray:
        """How often each symbol occurs before the position beside it."""
        return self._descend(symbol, end) - self.base[symbol]


def _pair_ranks(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    _, ranks = np.unique(left * (int(right.max(initial=0)) + 1) + right, return_inverse=True)
    return ranks


def _shifted(ranks: np.ndarray, by: int) -> np.ndarray:
    out = np.zeros_like(ranks)
    out[:-by] = ranks[by:]
    return out


class PassageIndex:
    """FM-index of passages, each at most twice ``length`` words long.

    ``text`` holds word numbers from 1 on, with a 0 after each passage.  The
    suffixes are sorted by more than their first ``length`` words, which is all
    that searches for up to ``length`` + 1 words need.
    """

    def __init__(self, text: np.ndarray, length: int):
        self.length, self.text = length, text
        size = int(text.max(initial=0)) + 1
        ranks, covered, prefix, sized = text, 1, None, 0
        while covered <= length:
            if length & covered:
                prefix = ranks if prefix is None else _pair_ranks(prefix, _shifted(ranks, sized))
                sized += covered
            ranks, covered = _pair_ranks(ranks, _shifted(ranks, covered)), covered * 2
        self.suffixes = np.argsort(ranks, kind="stable")
        before = text[self.suffixes - 1]
        self.last = WaveletMatrix(before, size)
        self.starts = np.concatenate([[0], np.cumsum(np.bincount(text, minlength=size))[:-1]])
        # Suffixes that share their first ``length`` words lie side by side.
        prefix = prefix[self.suffixes]
        self.group_starts = np.concatenate([[0], np.flatnonzero(prefix[1:] != prefix[:-1]) + 1])
        self.group = np.searchsorted(self.group_starts, np.arange(len(text)), "right") - 1

    def extend(self, word: np.ndarray, low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Suffix intervals of the patterns with one more word in front."""
        at = self.starts[word]
        return at + self.last.rank(word, low), at + self.last.rank(word, high)

    def shorten(self, low: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Intervals of the first ``length`` words of longer patterns that begin at ``low``."""
        group = self.group[low]
        ends = np.append(self.group_starts[1:], len(self.text))
        return self.group_starts[group], ends[group]
