"""A two-level n-gram trie in Elias-Fano form, kept in memory-mapped files."""

from __future__ import annotations

import tempfile

import numpy as np

#: Log10 probabilities are stored in 16 bits over this range.
LOWEST = -16.0


def _mapped(values: np.ndarray) -> np.ndarray:
    """The values in an unlinked temporary file, read through the page cache."""
    if not len(values):
        return values
    with tempfile.TemporaryFile() as f:
        values.tofile(f)
        return np.memmap(f, dtype=values.dtype, mode="r", shape=values.shape)


class EliasFano:
    """A non-decreasing sequence: low bits in full, high bits as unary gaps in a bit vector."""

    def __init__(self, values: np.ndarray):
        self.n = len(values)
        top = int(values[-1]) + 1 if self.n else 1
        self.low_bits = max(0, (top // max(self.n, 1)).bit_length() - 1)
        low = values & ((1 << self.low_bits) - 1)
        self.low = _mapped(low.astype(np.uint16 if self.low_bits <= 16 else np.uint32 if self.low_bits <= 32 else np.uint64))
        high = values >> self.low_bits
        bits = np.zeros(self.n + (int(high[-1]) if self.n else 0) + 2, np.uint8)
        bits[high + np.arange(self.n)] = 1
        self.high = _mapped(np.packbits(bits))
        self.size = len(bits)

    def _starts(self) -> np.ndarray:
        """How many values precede each high part: positions of the zero bits less their rank."""
        zeros = np.flatnonzero(np.unpackbits(self.high, count=self.size) == 0)
        return np.concatenate([[0], zeros - np.arange(len(zeros))])

    def decode(self) -> np.ndarray:
        high = np.flatnonzero(np.unpackbits(self.high, count=self.size)) - np.arange(self.n)
        return (high.astype(np.int64) << self.low_bits) | self.low.astype(np.int64)

    def successors(self, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """For each wanted value the position of the first stored value not below it, and whether they are equal."""
        starts = self._starts()
        high = np.minimum(wanted >> self.low_bits, len(starts) - 2)
        beyond = (wanted >> self.low_bits) > high
        low = wanted & ((1 << self.low_bits) - 1)
        first, end = starts[high], starts[high + 1]
        stop = end.copy()
        while (open_ := first < end).any():
            middle = (first + end) >> 1
            below = open_ & (self.low[np.minimum(middle, self.n - 1)] < low)
            first = np.where(below, middle + 1, first)
            end = np.where(open_ & ~below, middle, end)
        found = (first < stop) & ~beyond
        if self.n:
            found &= self.low[np.minimum(first, self.n - 1)] == low
        return np.where(beyond, self.n, first), found


class BigramTrie:
    """Contexts, pointers to their successors, successors and their quantised log10 probabilities.

    Successors are stored relative to their context: context rank times the vocabulary
    size plus the word, which is one rising sequence over the whole level.
    """

    def __init__(self, contexts: np.ndarray, words: np.ndarray, log10: np.ndarray, vocabulary: int):
        """Arrays of distinct n-grams, sorted by context and word."""
        first = np.flatnonzero(np.diff(contexts, prepend=-1))
        self.vocabulary = vocabulary
        self.contexts = EliasFano(contexts[first])
        self.pointers = EliasFano(np.append(first, len(contexts)).astype(np.int64))
        rank = np.repeat(np.arange(len(first)), np.diff(np.append(first, len(contexts))))
        self.words = EliasFano(rank * vocabulary + words)
        self.codes = _mapped(np.clip(np.round(log10 / LOWEST * 65535), 0, 65535).astype(np.uint16))

    def log10(self, contexts: np.ndarray, words: np.ndarray) -> np.ndarray:
        """Stored log10 probabilities; NaN where the trie has no such n-gram."""
        out = np.full(len(contexts), np.nan)
        if not self.words.n:
            return out
        rank, known = self.contexts.successors(contexts)
        pointers = self.pointers.decode()
        rank = np.minimum(rank, len(pointers) - 2)
        at, found = self.words.successors(rank * self.vocabulary + words)
        found &= known & (at >= pointers[rank]) & (at < pointers[rank + 1])
        out[found] = self.codes[at[found]] * (LOWEST / 65535)
        return out
