"""Pack tokenised documents into fixed-length training sequences by harmonic classes."""

from __future__ import annotations

import os
from collections.abc import Iterator

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lawtrail.llm.batches import arrow_schema, in_small_batches, slices, to_batch
from lawtrail.llm.byte_pairs import vocabulary

#: The id closing each document.
END_ID = 0


def cut_lengths(n: int, capacity: int, smallest: int) -> Iterator[int]:
    """Cut ``n`` tokens into lengths that fill sequences: capacity, its half, its quarter ..., and a short rest."""
    size = capacity
    while n and size >= smallest:
        while n >= size:
            yield size
            n -= size
        size //= 2
    if n:
        yield n


class HarmonicBins:
    """Open sequences by class: class k takes pieces of at most capacity/k tokens, k to a sequence."""

    def __init__(self, capacity: int, first_id: int):
        self.capacity, self.next_id = capacity, first_id
        self.open: dict[int, list[tuple]] = {}

    def _close(self, pieces: list[tuple]) -> list[tuple]:
        rows, offset = [], 0
        for p in pieces:
            rows.append((*p, self.next_id, offset))
            offset += p[2]
        self.next_id += 1
        return rows

    def add(self, piece: tuple) -> list[tuple]:
        """Place (doc_id, start, length, ...); returns the rows of a sequence once it has its fixed number of pieces."""
        k = self.capacity // piece[2]
        held = self.open.setdefault(k, [])
        held.append(piece)
        return self._close(self.open.pop(k)) if len(held) == k else []

    def finish(self) -> Iterator[list[tuple]]:
        """Close what is left: under one sequence's worth per class, packed first-fit by falling length."""
        bins: list[list[tuple]] = []
        room: list[int] = []
        for piece in sorted((p for held in self.open.values() for p in held), key=lambda p: -p[2]):
            at = next((i for i, r in enumerate(room) if r >= piece[2]), len(bins))
            if at == len(bins):
                bins.append([])
                room.append(self.capacity)
            bins[at].append(piece)
            room[at] -= piece[2]
        yield from map(self._close, bins)


def pack(docs: DataFrame, vocabulary_path: str, capacity: int = 1024, smallest: int = 64) -> DataFrame:
    """Every document's token ids in pieces, each with its sequence and offset there.

    A document is its ids and a closing id. Each partition fills its own sequences, so
    nothing is shuffled; at most one sequence of a partition stays clearly underfull.
    Returns doc_id, start, length, ids (little-endian unsigned 32-bit), doc_tokens,
    sequence_id and offset. Null and empty texts are a single closing id; repeated rows
    are packed each; other columns are ignored.
    """
    schema = (f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, start long, length long, ids binary, "
              "doc_tokens long, sequence_id long, offset long")
    out = arrow_schema(schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = vocabulary(vocabulary_path).encode
        bins = HarmonicBins(capacity, TaskContext.get().partitionId() << 33)
        for part in slices(batches):
            rows: list[tuple] = []
            for doc_id, text in zip(*(c.to_pylist() for c in part.columns)):
                ids = encode(text or "") + END_ID.to_bytes(4, "little")
                start, total = 0, len(ids) // 4
                for n in cut_lengths(total, capacity, smallest):
                    rows += bins.add((doc_id, start, n, ids[4 * start : 4 * (start + n)], total))
                    start += n
            if rows:
                yield to_batch(zip(*rows), out)
        rows = [r for closed in bins.finish() for r in closed]
        if rows:
            yield to_batch(zip(*rows), out)

    return in_small_batches(docs).select("doc_id", "text").mapInArrow(run, schema)


def packed_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All documents in sequences of 1,024 tokens: one row per piece, with a checksum of its ids."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    pieces = pack(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")
