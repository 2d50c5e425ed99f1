"""Fingerprints of byte strings at every position of a buffer, as numpy arrays."""

from __future__ import annotations

from functools import lru_cache

import numpy as np

_BASE = 0x9E3779B97F4A7C15
_BYTE_CODES = (np.random.default_rng(20).integers(0, 2**63, 256, dtype=np.uint64) << np.uint64(1)) | np.uint64(1)


@lru_cache(maxsize=2)
def _powers(n: int, base: int) -> np.ndarray:
    out = np.full(n, base, np.uint64)
    out[0] = 1
    return np.cumprod(out, dtype=np.uint64)


def mix(h: np.ndarray) -> np.ndarray:
    """Spread the entropy of 64-bit values over all their bits."""
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)


class Fingerprints:
    """Polynomial fingerprints of any substring of a buffer, from running sums."""

    def __init__(self, data: np.ndarray):
        size = max(1 << 20, 1 << len(data).bit_length())
        self._up, down = _powers(size, _BASE), _powers(size, pow(_BASE, -1, 2**64))
        self._sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(_BYTE_CODES[data] * down[: len(data)], out=self._sums[1:])

    def every(self, length: int) -> np.ndarray:
        """Of the substrings of one length, at each start."""
        n = max(len(self._sums) - length, 0)
        return mix((self._sums[length:] - self._sums[:n]) * self._up[:n]) if n else np.zeros(0, np.uint64)

    def of(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return mix((self._sums[ends] - self._sums[starts]) * self._up[starts] + (ends - starts).astype(np.uint64))


def first_minimum(values: np.ndarray, width: int) -> np.ndarray:
    """For each window of ``width`` values the position of its least value, the first of equals.

    Compares the upper 40 bits; the buffer must hold fewer than 2**24 values.
    """
    n = len(values)
    if n < width:
        return np.zeros(0, np.int64)
    keys = np.full(-(-n // width) * width, np.iinfo(np.uint64).max, np.uint64)
    keys[:n] = (values & ~np.uint64(0xFFFFFF)) | np.arange(n, dtype=np.uint64)
    blocks = keys.reshape(-1, width)
    to_here = np.minimum.accumulate(blocks, axis=1).ravel()
    from_here = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    return (np.minimum(from_here[: n - width + 1], to_here[width - 1 : n]) & np.uint64(0xFFFFFF)).astype(np.int64)
