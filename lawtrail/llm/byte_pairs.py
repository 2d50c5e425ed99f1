"""Byte-pair vocabularies: pieces of a text, token counts without ids, and ids."""

from __future__ import annotations

import heapq
import json
import re
from array import array
from functools import cached_property, lru_cache

import regex
import tiktoken

#: How byte-level vocabularies split a text before merging.
PIECES = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
#: Spaces that are not followed by a visible character.
_UNEVEN = re.compile(r" (?=\s|\Z)").search
#: Words whose result a worker remembers; the memory starts afresh when full.
REMEMBERED = 600_000


def _printable_bytes() -> dict[str, int]:
    """Characters that stand for bytes in the vocabulary file: printable ones for themselves, the rest from 256 up."""
    own = [b for b in range(256) if 33 <= b <= 126 or 161 <= b <= 172 or b >= 174]
    rest = [b for b in range(256) if b not in own]
    return {chr(b): b for b in own} | {chr(256 + i): b for i, b in enumerate(rest)}


def merged_length(piece: bytes, ranks: dict[tuple[bytes, bytes], int]) -> int:
    """Tokens of a piece: its bytes minus the merges that apply, lowest rank first, leftmost first.

    Symbols form a linked list; a heap holds adjacent pairs. A popped pair whose symbols
    have changed since it was pushed is skipped.
    """
    symbols: list[bytes | None] = [piece[i : i + 1] for i in range(len(piece))]
    n = count = len(symbols)
    after, before = list(range(1, n + 1)), list(range(-1, n - 1))
    heap = [(r, i, p[0], p[1]) for i, p in enumerate(zip(symbols, symbols[1:])) if (r := ranks.get(p)) is not None]
    heapq.heapify(heap)
    while heap:
        _, left, a, b = heapq.heappop(heap)
        right = after[left]
        if symbols[left] != a or right >= n or symbols[right] != b:
            continue
        symbols[left], symbols[right] = a + b, None
        count -= 1
        after[left] = after[right]
        if after[left] < n:
            before[after[left]] = left
        for i, j in ((before[left], left), (left, after[left])):
            if i >= 0 and j < n and (r := ranks.get((symbols[i], symbols[j]))) is not None:
                heapq.heappush(heap, (r, i, symbols[i], symbols[j]))
    return count


class Vocabulary:
    """A byte-level vocabulary file (``.json``) of the tokenizers library."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as f:
            data = json.load(f)
        self.special = {t["content"]: t["id"] for t in data["added_tokens"]}
        by_length = sorted(self.special, key=len, reverse=True)
        self._special = regex.compile("|".join(map(regex.escape, by_length))) if by_length else None
        self._pieces = regex.compile(PIECES).findall
        self._merges, self._tokens = data["model"]["merges"], data["model"]["vocab"]
        self._merged = lru_cache(REMEMBERED // 2)(lambda piece: merged_length(piece.encode(), self.ranks))
        self._counts: dict[str, int] = {}
        self._ids: dict[str, bytes] = {}

    @cached_property
    def ranks(self) -> dict[tuple[bytes, bytes], int]:
        code = _printable_bytes()
        pairs = (m.split(" ") if isinstance(m, str) else m for m in self._merges)
        return {tuple(bytes(code[c] for c in part) for part in pair): k for k, pair in enumerate(pairs)}

    @cached_property
    def _encoding(self) -> tiktoken.Encoding:
        code = _printable_bytes()
        ids = {bytes(code[c] for c in token): k for token, k in self._tokens.items() if token not in self.special}
        return tiktoken.Encoding("pieces", pat_str=PIECES, mergeable_ranks=ids, special_tokens={})

    def _parts(self, text: str):
        """Ordinary stretches of a text and the special strings between them, in order."""
        at = 0
        for m in self._special.finditer(text) if self._special else ():
            yield text[at : m.start()], m[0]
            at = m.end()
        yield text[at:], None

    def _remembered(self, plain: str, known: dict, work) -> list:
        """``work`` of each stretch between spaces, remembered for stretches that follow a space.

        A space before a visible character always starts a piece, so such stretches do not
        affect each other. Texts with other spaces are worked on whole.
        """
        if _UNEVEN(plain):
            return [work(plain)]
        head, *rest = plain.split(" ")
        try:
            return [work(head), *[known[w] for w in rest]]
        except KeyError:
            if len(known) > REMEMBERED:
                known.clear()
            for w in set(rest).difference(known):
                known[w] = work(" " + w)
            return [work(head), *[known[w] for w in rest]]

    def _count(self, plain: str) -> int:
        return sum(map(self._merged, self._pieces(plain)))

    def _encode(self, plain: str) -> bytes:
        return array("I", self._encoding.encode_ordinary(plain)).tobytes()

    def count(self, text: str) -> int:
        return sum(sum(self._remembered(plain, self._counts, self._count)) + (special is not None) for plain, special in self._parts(text))

    def encode(self, text: str) -> bytes:
        """Token ids as little-endian unsigned 32-bit integers."""
        out: list[bytes] = []
        for plain, special in self._parts(text):
            out += self._remembered(plain, self._ids, self._encode)
            if special is not None:
                out.append(self.special[special].to_bytes(4, "little"))
        return b"".join(out)


@lru_cache(maxsize=2)
def vocabulary(path: str) -> Vocabulary:
    """The vocabulary at ``path``, read once per Python worker."""
    return Vocabulary(path)
