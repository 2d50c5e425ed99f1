"""Strings of edit letters that share their beginnings, compared by rolling hashes of their ancestors."""

from __future__ import annotations

_PRIME, _BASE = (1 << 61) - 1, 911_382_323


class Path:
    """A string held as its last letter and the path before it.

    ``jumps[k]`` is the path 2**k letters shorter, and ``digest`` a rolling hash of the whole string, so that two paths
    find where they part in a logarithmic number of steps.
    """

    __slots__ = ("letter", "length", "digest", "jumps")

    def __init__(self, before: Path | None = None, letter: str = ""):
        self.letter = letter
        if before is None:
            self.length, self.digest, self.jumps = 0, 0, ()
            return
        self.length = before.length + 1
        self.digest = (before.digest * _BASE + ord(letter)) % _PRIME
        jumps, k = [before], 0
        while len(jumps[k].jumps) > k:
            jumps.append(jumps[k].jumps[k])
            k += 1
        self.jumps = tuple(jumps)

    def shortened(self, length: int) -> Path:
        """The first ``length`` letters."""
        path = self
        while path.length > length:
            path = path.jumps[(path.length - length).bit_length() - 1]
        return path

    def letters(self, start: int = 0) -> str:
        """The letters from ``start`` on."""
        out, path = [], self
        while path.length > start:
            out.append(path.letter)
            path = path.jumps[0]
        return "".join(reversed(out))


def _same(a: Path, b: Path) -> bool:
    """Whether two paths of one length are equal; equal digests are verified letter by letter."""
    if a.digest != b.digest:
        return False
    while a is not b:
        if a.letter != b.letter:
            return False
        a, b = a.jumps[0], b.jumps[0]
    return True


def parting(a: Path, b: Path) -> int:
    """Length of the longest common beginning."""
    shorter = min(a.length, b.length)
    a, b = a.shortened(shorter), b.shortened(shorter)
    if _same(a, b):
        return shorter
    for k in reversed(range(len(a.jumps))):
        if k < len(a.jumps) and not _same(a.jumps[k], b.jumps[k]):
            a, b = a.jumps[k], b.jumps[k]
    return a.length - 1


def comes_first(a: Path, b: Path) -> bool:
    """Whether ``a`` sorts before ``b``, letter by letter; a beginning sorts before what continues it."""
    common = parting(a, b)
    if common == a.length or common == b.length:
        return a.length < b.length
    return a.shortened(common + 1).letter < b.shortened(common + 1).letter
