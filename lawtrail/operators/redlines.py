"""Which words of a reworded article were kept, removed and added."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType

PARTS = ArrayType(StructType().add("op", "string").add("text", "string").add("words", "long"))


def _common_with_prefixes(a: list[str], b: list[str]) -> np.ndarray:
    """For each prefix of ``b``, the most words it has in common with ``a`` in the same order.

    One bit for each word of ``b`` says whether the count stays the same there; a word of ``a`` updates all bits at once.
    """
    places: dict[str, int] = {}
    for j, word in enumerate(b):
        places[word] = places.get(word, 0) | 1 << j
    every = same = (1 << len(b)) - 1
    for word in a:
        if met := same & places.get(word, 0):
            same = ((same + met) | (same - met)) & every
    steps = np.frombuffer((same ^ every).to_bytes(len(b) // 8 + 1, "little"), np.uint8)
    return np.concatenate([[0], np.cumsum(np.unpackbits(steps, bitorder="little")[: len(b)], dtype=np.int64)])


def common_words(a: list[str], b: list[str]) -> list[tuple[int, int]]:
    """Places (in ``a``, in ``b``) of a longest common subsequence, found by halving ``a``: memory grows with the length only."""
    kept, open_ = [], [(0, len(a), 0, len(b))]
    while open_:
        a0, a1, b0, b1 = open_.pop()
        while a0 < a1 and b0 < b1 and a[a0] == b[b0]:
            kept.append((a0, b0))
            a0, b0 = a0 + 1, b0 + 1
        while a0 < a1 and b0 < b1 and a[a1 - 1] == b[b1 - 1]:
            a1, b1 = a1 - 1, b1 - 1
            kept.append((a1, b1))
        if a0 == a1 or b0 == b1:
            continue
        if a1 - a0 == 1:
            if a[a0] in b[b0:b1]:
                kept.append((a0, b.index(a[a0], b0, b1)))
            continue
        middle = (a0 + a1) // 2
        before = _common_with_prefixes(a[a0:middle], b[b0:b1])
        after = _common_with_prefixes(a[middle:a1][::-1], b[b0:b1][::-1])[::-1]
        cut = b0 + int(np.argmax(before + after))
        open_ += [(a0, middle, b0, cut), (middle, a1, cut, b1)]
    return sorted(kept)


def redline(old: str | None, new: str | None) -> list[dict]:
    """Parts in reading order: words kept, deleted and inserted. Words lie between white space of any kind."""
    a, b = (old or "").split(), (new or "").split()
    parts: list[tuple[str, list[str]]] = []
    i = j = 0
    for x, y in [*common_words(a, b), (len(a), len(b))]:
        for op, words in (("delete", a[i:x]), ("insert", b[j:y]), ("keep", a[x : x + 1])):
            if words and parts and parts[-1][0] == op:
                parts[-1][1].extend(words)
            elif words:
                parts.append((op, words))
        i, j = x + 1, y + 1
    return [{"op": op, "text": " ".join(words), "words": len(words)} for op, words in parts]


@F.pandas_udf(PARTS)
def _redlines(old: pd.Series, new: pd.Series) -> pd.Series:
    return pd.Series([redline(a, b) for a, b in zip(old, new)], dtype=object)


def article_redlines(changes: DataFrame) -> DataFrame:
    """Every reworded article with its redline and the numbers of words kept, removed and added.

    ``changes`` is the daily feed of changed articles. Long articles are compared in full. An article that differs only in
    white space keeps its row, with nothing removed or added.
    """
    def words(op):
        return F.aggregate(F.filter("parts", lambda p: p["op"] == op), F.lit(0).cast("long"), lambda n, p: n + p["words"])

    parts = changes.where("change_type = 'Updated'").withColumn("parts", _redlines("old_content_ar", "new_content_ar"))
    return parts.select(
        "collected_at", "title_ar", "issue_date", "chapter_title_ar", "article_title_ar", words("keep").alias("words_kept"),
        words("delete").alias("words_removed"), words("insert").alias("words_added"),
        F.transform("parts", lambda p: F.struct(p["op"].alias("op"), p["text"].alias("text"))).alias("redline"))
