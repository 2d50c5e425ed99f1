"""Find benchmark passages in documents with a Wu-Manber search over words."""

from __future__ import annotations

from collections.abc import Iterator

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lawtrail.llm.batches import map_lists

#: ASCII letters to lower case; every other ASCII character but digits separates words.
_FOLD = bytes(c + 32 if 65 <= c <= 90 else c if c >= 128 or 48 <= c <= 57 or 97 <= c <= 122 else 32 for c in range(256))


def words_of(text: str | None) -> list[bytes]:
    """Lower-cased runs of ASCII letters, digits and non-ASCII characters; none for null."""
    return (text or "").encode().translate(_FOLD).split()


class PhraseTable:
    """Wu-Manber tables for phrases of one length, with words as the alphabet.

    A block is the last two words under the window. ``shift`` says how far the window
    can move for a block; at shift 0 the phrases ending in that block are looked up by
    their first word and compared in full.
    """

    def __init__(self, length: int):
        self.length, self.block = length, min(2, length)
        self.shift: dict[tuple, int] = {}
        self.buckets: dict[tuple, dict[bytes, dict[tuple, set[str]]]] = {}

    def add(self, phrase: tuple[bytes, ...], owner: str) -> None:
        for end in range(self.block, self.length + 1):
            block = phrase[end - self.block : end]
            self.shift[block] = min(self.length - end, self.shift.get(block, self.length))
        bucket = self.buckets.setdefault(phrase[-self.block :], {})
        bucket.setdefault(phrase[0], {}).setdefault(phrase, set()).add(owner)

    def search(self, words: list[bytes]) -> Iterator[tuple[int, set[str]]]:
        """Start positions of phrases in ``words`` with the owners of each phrase."""
        last, block, shift = self.length - 1, self.block, self.shift.get
        far, at, n = self.length - block + 1, self.length - 1, len(words)
        while at < n:
            key = (words[at - 1], words[at]) if block == 2 else (words[at],)
            step = shift(key, far)
            if step:
                at += step
                continue
            start = at - last
            same_start = self.buckets[key].get(words[start])
            if same_start and (owners := same_start.get(tuple(words[start : at + 1]))):
                yield start, owners
            at += 1


def _tables(phrases: list[tuple[tuple[bytes, ...], str]]) -> list[PhraseTable]:
    tables: dict[int, PhraseTable] = {}
    for phrase, owner in phrases:
        tables.setdefault(len(phrase), PhraseTable(len(phrase))).add(phrase, owner)
    return list(tables.values())


def _phrase_blocks(benchmark: DataFrame, window: int, size: int) -> Iterator[list]:
    """The benchmark's phrases in blocks of about ``size``, so that no table outgrows a task."""
    block: list = []
    for owner, text in benchmark.select(F.col("item_id").cast("string"), "text").toLocalIterator():
        words = words_of(text)
        spans = range(max(1, len(words) - window + 1)) if words else ()
        block += [(tuple(words[i : i + window]), owner or "null") for i in spans]
        if len(block) >= size:
            yield block
            block = []
    yield block


def _merged(spans: list[tuple[int, int]]) -> list[tuple[int, int]]:
    out: list[tuple[int, int]] = []
    for start, end in sorted(spans):
        if out and start <= out[-1][1]:
            out[-1] = (out[-1][0], max(end, out[-1][1]))
        else:
            out.append((start, end))
    return out


def find_passages(
    spark: SparkSession, docs: DataFrame, benchmark: DataFrame, window: int = 10, block_phrases: int = 300_000
) -> DataFrame:
    """Where ``window`` consecutive words of a benchmark item occur in each document.

    ``docs`` needs doc_id and text, ``benchmark`` item_id and text; other columns are
    ignored. An item of fewer words counts as one phrase. Returns one row per document:
    doc_id, n_words, spans (merged half-open word ranges) and item_ids (sorted strings).
    Null or wordless documents have no words and no spans; null or wordless items match
    nothing; an item without an id is reported as ``null``; repeated rows are each answered.
    A benchmark of more than ``block_phrases`` phrases is searched block by block.
    """
    span = "array<struct<first:int,last:int>>"
    found = docs.select("doc_id", "text", F.lit(0).alias("n_words"), F.array().cast(span).alias("spans"),
                        F.array().cast("array<string>").alias("item_ids"))
    for block in _phrase_blocks(benchmark, window, block_phrases):
        shared = spark.sparkContext.broadcast(_tables(block))

        def setup(shared=shared):
            def search(ids, texts, _, spans, items):
                tables, counts = shared.value, []
                for k, text in enumerate(texts):
                    words = words_of(text)
                    counts.append(len(words))
                    hits, owners = [(s["first"], s["last"]) for s in spans[k]], set(items[k])
                    for table in tables:
                        for start, found_owners in table.search(words):
                            hits.append((start, start + table.length))
                            owners |= found_owners
                    spans[k] = [{"first": a, "last": b} for a, b in _merged(hits)]
                    items[k] = sorted(owners)
                return ids, texts, counts, spans, items

            return search

        schema = f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, text string, n_words int, spans {span}, item_ids array<string>"
        found = map_lists(found, setup, schema)
    return found.drop("text")


def benchmark_overlap(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Benchmark passages of ten words in every document: words hit, items found, verdict."""
    docs, benchmark = (spark.read.parquet(f"{sf_dir}/{t}.parquet") for t in ("documents", "benchmark"))
    found = find_passages(spark, docs, benchmark)
    n_hit = F.aggregate("spans", F.lit(0).cast("long"), lambda n, s: n + s["last"] - s["first"])
    return found.select(
        "doc_id", F.col("n_words").cast("long").alias("n_words"), n_hit.alias("n_hit"),
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"), (n_hit > 0).alias("contaminated"),
    )
