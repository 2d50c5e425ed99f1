"""Suffix ranks by the difference-cover algorithm, on whole arrays."""

from __future__ import annotations

import numpy as np


def _order(key: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Positions in rising order of non-negative keys, and the keys in that order."""
    bits = len(key).bit_length()
    if int(key.max(initial=0)).bit_length() + bits <= 63:  # sorting values is faster than sorting positions
        both = np.sort(key << bits | np.arange(len(key)))
        return both & ((1 << bits) - 1), both >> bits
    order = np.argsort(key)
    return order, key[order]


def _names(*columns: np.ndarray) -> tuple[np.ndarray, int]:
    """Names 1, 2, ... of rows in sorted order; equal rows share a name. Also the number of names."""
    key = columns[0]
    for column in columns[1:]:
        width = int(column.max(initial=0)) + 1
        if int(key.max(initial=0)) >= 2**63 // width - 1:
            key = _names(key)[0]
        key = key * width + column
    order, ordered = _order(key)
    steps = np.cumsum(np.diff(ordered, prepend=-1) != 0)
    names = np.empty(len(key), np.int64)
    names[order] = steps
    return names, int(steps[-1]) if len(key) else 0


def suffix_ranks(text: np.ndarray) -> np.ndarray:
    """The rank (from 0) of each suffix of an array of positive integers.

    Suffixes starting at positions 1 and 2 modulo 3 are the sample: their triples are
    sorted and named, and equal names are resolved by ranking the string of names. The
    remaining suffixes follow from one symbol and the rank after it; merging compares
    them with the sample by one or two symbols and a rank.
    """
    n = len(text)
    if n < 3:
        return np.argsort(sorted(range(n), key=lambda i: text[i:].tolist())).astype(np.int64)
    s = np.concatenate([text, np.zeros(4, np.int64)])
    ones, twos, rest = np.arange(1, n + (n % 3 == 1), 3), np.arange(2, n, 3), np.arange(0, n, 3)
    sample = np.concatenate([ones, twos])
    names, distinct = _names(s[sample], s[sample + 1], s[sample + 2])
    if distinct < len(sample):
        names = suffix_ranks(names) + 1
    rank = np.zeros(n + 4, np.int64)
    rank[sample] = names
    wide = int(names.max()) + 1

    rest_order, rest_keys = _order(s[rest] * wide + rank[rest + 1])
    ordered = rest[rest_order]
    after_one = s[ones] * wide + rank[ones + 1]
    after_one.sort()
    smaller = np.searchsorted(after_one, rest_keys)
    both = np.concatenate([twos, ordered])
    pair, _ = _names(s[both], s[both + 1], rank[both + 2])
    smaller += np.searchsorted(np.sort(pair[: len(twos)]), pair[len(twos) :])

    out = np.empty(n + 1, np.int64)
    out[ordered] = np.arange(len(ordered)) + smaller
    out[sample] = names - 1 + np.searchsorted(smaller, names - 1, side="right")
    return out[:n] - (n % 3 == 1)
