"""Ids of merge-type SentencePiece vocabularies, from an agenda of adjacent symbol pairs, and texts from ids."""

from __future__ import annotations

import os
import re
from functools import lru_cache
from heapq import heapify, heappop, heappush
from operator import add

import sentencepiece
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lawtrail.llm.batches import map_lists

SPACE = "▁"
#: Stretches whose ids a worker remembers; the memory starts afresh when full.
REMEMBERED = 400_000
_PLACES = (1 << 32) - 1
#: Closes a text's symbols; part of no piece.
_NO_PIECE = "\0\0"


class MergeVocabulary:
    """A SentencePiece model of the merge (BPE) type.

    A text is merged from single characters: of all adjacent symbols that together are a piece, those of the
    best score are joined first, the leftmost of equal ones. Characters that are no piece become their bytes.
    """

    def __init__(self, path: str):
        self.library = sentencepiece.SentencePieceProcessor(model_file=path)
        ids = range(self.library.get_piece_size())
        pieces = [self.library.id_to_piece(i) for i in ids]
        special = [self.library.is_control(i) or self.library.is_unknown(i) or self.library.is_byte(i) for i in ids]
        self.ids = {p: i for i, p in enumerate(pieces) if not special[i]}
        scores = sorted({self.library.get_score(i) for i in self.ids.values()}, reverse=True)
        rank = {score: k * (_PLACES + 1) for k, score in enumerate(scores)}
        #: The rank of every piece, in the upper bits of an agenda entry; the lower ones hold a place in the text.
        self.costs = {p: rank[self.library.get_score(i)] for p, i in self.ids.items()}
        self.bytes = {int(p[1:-1], 16): i for i, p in enumerate(pieces) if self.library.is_byte(i)}
        self.unknown, self.end = self.library.unk_id(), self.library.eos_id()
        self._written = [b"" if s else p.replace(SPACE, " ").encode() for p, s in zip(pieces, special)]
        for value, i in self.bytes.items():
            self._written[i] = bytes([value])
        self._written[self.unknown] = " ⁇ ".encode()
        # No merge joins two characters that meet in no piece: in most vocabularies a space after another character, a
        # line end beside any, and a stop after a letter. What stands between such places is merged once.
        meet = {a + b for p in self.ids for a, b in zip(p, p[1:])}
        stops = "".join(c for c in ",.;:!?" if not any(m[1] == c and m[0].isalpha() for m in meet)) or "\n"
        crossed = any("\n" in m or m[1] == SPACE != m[0] for m in meet)
        parts = f"{SPACE}*[^\\W\\d_]+(?=[{stops}])|{SPACE}*[^{SPACE}\n]+|{SPACE}+|\n"
        self._stretches = re.compile(".+" if crossed else parts, re.DOTALL).findall
        self._known: dict[str, tuple[tuple[int, ...], str]] = {}

    def merge(self, text: str) -> list[int]:
        """Ids of a text. Symbols form a linked list; a pair whose symbols have changed since is skipped."""
        cost = self.costs.get
        symbols: list[str | None] = [*text, _NO_PIECE]
        after, before = list(range(1, len(symbols) + 1)), list(range(-1, len(symbols) - 1))
        agenda = [c + i for i, pair in enumerate(map(add, symbols, symbols[1:])) if (c := cost(pair)) is not None]
        heapify(agenda)
        while agenda:
            entry = heappop(agenda)
            left = entry & _PLACES
            first = symbols[left]
            if first is None:
                continue
            right = after[left]
            pair = first + symbols[right]
            if cost(pair) != entry - left:
                continue
            symbols[left], symbols[right] = pair, None
            following = after[left] = after[right]
            before[following] = left
            if (c := cost(pair + symbols[following])) is not None:
                heappush(agenda, c + left)
            previous = before[left]
            if previous >= 0 and (c := cost(symbols[previous] + pair)) is not None:
                heappush(agenda, c + previous)
        symbols.pop()
        out: list[int] = []
        for symbol in filter(None, symbols):
            if symbol in self.ids:
                out.append(self.ids[symbol])
            else:
                out += [self.bytes[b] for b in symbol.encode()] if self.bytes else [self.unknown]
        return out

    def encode_and_decode(self, texts: list[str]) -> tuple[list[list[int]], list[str]]:
        """Ids of every text, without begin and end, and the text they stand for."""
        parts = [self._stretches(t) for t in self.library.normalize(texts)]
        if len(self._known) > REMEMBERED:
            self._known.clear()
        self._learn(list(set().union(*parts).difference(self._known)))
        found = [[self._known[s] for s in part] for part in parts]
        return [[i for ids, _ in part for i in ids] for part in found], ["".join([t for _, t in part]).removeprefix(" ") for part in found]

    def _learn(self, stretches: list[str]) -> None:
        """Remember ids and texts of stretches, after comparing them with the library's."""
        merged = [self.merge(s) for s in stretches]
        written = [self._text(ids) for ids in merged]
        # The library puts a space before each text: a line end after it keeps it apart from the stretch.
        lead = self.library.encode("\n", num_threads=1)
        theirs = self.library.encode(["\n" + s for s in stretches], num_threads=1)
        texts = self.library.decode(theirs, num_threads=1)
        start = self._text(lead)
        for s, ids, text, their_ids, their_text in zip(stretches, merged, written, theirs, texts):
            if lead + ids != their_ids or (start + text).removeprefix(" ") != their_text:
                # Vocabularies whose pieces cross such places have whole texts for stretches.
                if ids != self.library.encode(s.removeprefix(SPACE)) or text.removeprefix(" ") != self.library.decode(ids):
                    raise ValueError(f"ids or text of {s[:80]!r} differ from the library's")
        self._known.update(zip(stretches, zip(map(tuple, merged), written)))

    def _text(self, ids: list[int]) -> str:
        return b"".join([self._written[i] for i in ids]).decode(errors="replace")


@lru_cache(maxsize=1)
def vocabulary(path: str) -> MergeVocabulary:
    """The vocabulary at ``path``, read once per Python worker."""
    return MergeVocabulary(path)


def encode_and_decode(docs: DataFrame, model_path: str) -> DataFrame:
    """doc_id, ids (closed by the end id) and decoded, the text those ids stand for, of every whole text.

    Null and empty texts have the end id alone and decode to an empty text; repeated rows are each answered;
    other columns are ignored. The file must be readable under the same path on every worker.
    """

    def setup():
        model = vocabulary(model_path)

        def both(ids, texts):
            encoded, decoded = model.encode_and_decode([t or "" for t in texts])
            return ids, [found + [model.end] for found in encoded], decoded

        return both

    id_type = docs.schema["doc_id"].dataType.simpleString()
    return map_lists(docs.select("doc_id", "text"), setup, f"doc_id {id_type}, ids array<int>, decoded string")


def document_pieces(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Number and digest of every document's ids, and the digest of the text they decode to."""
    found = encode_and_decode(spark.read.parquet(f"{sf_dir}/documents.parquet"), os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    return found.select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"),
    )
