"""Exact nearest neighbours among binary codes of embeddings, by incremental multi-index hashing."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lawtrail.llm.batches import arrow_schema, to_batch
from lawtrail.session import scratch_root

#: Codes indexed together, and codes looked up together, in one task.
INDEXED, ASKED = 4_000_000, 65_536
#: Buckets opened, and candidates compared, in one step.
PROBES, CANDIDATES = 1 << 18, 1 << 20
_NO_ID = np.iinfo(np.int64).min
_FAR = np.iinfo(np.int64).max
_BITS = np.bitwise_count(np.arange(1 << 16, dtype=np.uint16))


class SegmentIndex:
    """Codes of 16-bit segments, found by the value of any one segment."""

    def __init__(self, codes: np.ndarray):
        """``codes``: one row of uint16 segments a code."""
        self.codes = codes
        self.order = [np.argsort(c, kind="stable").astype(np.int32) for c in codes.T]
        self.starts = [np.concatenate([[0], np.cumsum(np.bincount(c, minlength=1 << 16))]) for c in codes.T]

    def nearest(self, asked: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Positions of the ``k`` nearest codes of each asked one (all, if there are fewer) and their distances.

        Equally distant codes come in order of position. Once the first s+1 segments were searched within
        radius r and the others within r-1, every code within m*r+s bits has been seen, because one that
        differs in more bits everywhere is farther away; a search ends when its kth distance is covered.
        """
        n, m = self.codes.shape
        best = np.full((len(asked), min(k, n)), _FAR)  # distance * n + position, rising
        unsettled = np.arange(len(asked) if n else 0)
        for radius in range(17):
            flips = np.flatnonzero(_BITS == radius)
            for s in range(m):
                step = max(1, PROBES // len(flips))
                for at in range(0, len(unsettled), step):
                    self._search(asked, unsettled[at : at + step], s, radius, flips, best)
                unsettled = unsettled[best[unsettled, -1] // n > m * radius + s]
        return best % max(n, 1), best // max(n, 1)

    def _search(self, asked: np.ndarray, rows: np.ndarray, s: int, radius: int, flips: np.ndarray, best: np.ndarray) -> None:
        """Take into ``best`` the codes whose segment ``s`` differs in ``radius`` bits and that no earlier step met."""
        n = len(self.codes)
        buckets = (asked[rows, s, None] ^ flips).ravel()
        first, size = self.starts[s][buckets], self.starts[s][buckets + 1] - self.starts[s][buckets]
        owner, filled = np.repeat(rows, len(flips)), size > 0
        first, size, owner = first[filled], size[filled], owner[filled]
        ends = np.cumsum(size)
        cuts = np.searchsorted(ends, np.arange(CANDIDATES, ends[-1] if len(ends) else 0, CANDIDATES))
        for a, b in zip([0, *cuts], [*cuts, len(size)]):
            if a == b:
                continue
            each = size[a:b]
            of = np.repeat(owner[a:b], each)
            found = self.order[s][np.arange(each.sum()) + np.repeat(first[a:b] - (np.cumsum(each) - each), each)]
            apart = np.bitwise_count(self.codes[found] ^ asked[of])
            keys = apart.sum(axis=1, dtype=np.int64) * n + found
            new = (keys < best[of, -1]) & (apart[:, :s] > radius).all(axis=1) & (apart[:, s:] >= radius).all(axis=1)
            of, keys = of[new], keys[new]
            order = np.lexsort((keys, of))
            of, keys = of[order], keys[order]
            start = np.flatnonzero(np.diff(of, prepend=-1))
            group = np.repeat(np.arange(len(start)), np.diff(np.append(start, len(of))))
            place = np.arange(len(of)) - start[group]
            kept = place < best.shape[1]
            more = np.full((len(start), best.shape[1]), _FAR)
            more[group[kept], place[kept]] = keys[kept]
            best[of[start]] = np.sort(np.hstack([best[of[start]], more]), axis=1)[:, : best.shape[1]]


def _signs(vectors: pa.Array) -> list[bytes | None]:
    """One bit an element, set where it is above zero, in whole 16-bit segments; None for null and empty vectors."""
    sizes = vectors.value_lengths().fill_null(0).to_numpy(zero_copy_only=False).astype(np.int64)
    values = vectors.flatten().fill_null(0).to_numpy(zero_copy_only=False)
    bits = np.zeros((len(sizes), -(-int(sizes.max(initial=0)) // 16) * 16), bool)
    bits[np.repeat(np.arange(len(sizes)), sizes), np.arange(len(values)) - np.repeat(np.cumsum(sizes) - sizes, sizes)] = values > 0
    return [row.tobytes() if size else None for row, size in zip(np.packbits(bits, axis=1), sizes)]


def _equal_codes_cut(codes: np.ndarray, k: int) -> np.ndarray:
    """Positions without those that follow ``k`` equal codes: no search for ``k`` can return them."""
    order = np.lexsort(codes.T)
    edge = np.append(True, (codes[order[1:]] != codes[order[:-1]]).any(axis=1))
    start = np.flatnonzero(edge)
    return np.sort(order[np.arange(len(order)) - start[np.cumsum(edge) - 1] < k])


def nearest_rows(vectors: DataFrame, asked: Column, k: int = 10) -> DataFrame:
    """The ``k`` rows nearest to each ``asked`` row, among all rows, itself included.

    Nearness is the number of elements whose signs differ; equally near rows come by vec_id. Rows are dealt
    evenly, whatever their values: every block of asked codes meets every part of the table once, as packed
    codes, and the nearest of each part are merged.

    Returns vec_id, rank (from 1), near_id and distance. Null and empty embeddings neither find nor are found; shorter
    ones count as ending in zeros. Repeated rows are each answered and each found.
    """
    spark = vectors.sparkSession
    scratch_root(spark)
    code_type = "row long, id long, asked boolean, code binary"
    code_schema = arrow_schema(code_type)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        row = TaskContext.get().partitionId() << 36
        for part in batches:
            yield to_batch((np.arange(row, row + len(part)), part["id"], part["asked"], _signs(part["embedding"])), code_schema)
            row += len(part)

    rows = vectors.select(F.coalesce("vec_id", F.lit(_NO_ID)).alias("id"), F.coalesce(asked, F.lit(False)).alias("asked"), "embedding")
    codes = rows.mapInArrow(encode, code_type).where("code is not null").checkpoint()
    told = codes.agg(F.count("*").alias("all"), F.count_if("asked").alias("asked"), F.max(F.length("code")).alias("width")).first()
    width, parts = told["width"] or 2, -(-told["all"] // INDEXED) or 1
    blocks = max(spark.sparkContext.defaultParallelism, -(-told["asked"] // ASKED))
    piece_type, near_type = "block int, part int, rows binary, ids binary, codes binary", "row long, id long, near long, distance int"
    piece_schema, near_schema = arrow_schema(piece_type), arrow_schema(near_type)

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Packed codes: those of each part for every block, and the asked ones of each block for every part."""
        for batch in batches:
            row, ids, wanted = (batch[c].to_numpy(zero_copy_only=False) for c in ("row", "id", "asked"))
            packed = np.frombuffer(b"".join(c.ljust(width, b"\0") for c in batch["code"].to_pylist()), np.uint8).reshape(-1, width)
            for p in range(parts):
                here = row % parts == p
                piece = ids[here].tobytes(), packed[here].tobytes()
                if here.any():
                    yield to_batch(zip(*[(b, p, None, *piece) for b in range(blocks)]), piece_schema)
            turn = np.cumsum(wanted) + row[0]
            for b in range(blocks):
                here = wanted & (turn % blocks == b)
                if here.any():
                    piece = row[here].tobytes(), ids[here].tobytes(), packed[here].tobytes()
                    yield to_batch(zip(*[(b, p, *piece) for p in range(parts)]), piece_schema)

    def search(table: pa.Table) -> pa.Table:
        def joined(pieces: pa.Table, column: str, kind: type) -> np.ndarray:
            return np.frombuffer(b"".join(pieces[column].to_pylist()), kind)

        is_asked = pa.compute.is_valid(table["rows"])
        wanted, stored = table.filter(is_asked), table.filter(pa.compute.invert(is_asked))
        if not len(wanted):
            return near_schema.empty_table()
        ids, codes = joined(stored, "ids", np.int64), joined(stored, "codes", np.uint16).reshape(-1, width // 2)
        order = np.argsort(ids, kind="stable")
        order = order[_equal_codes_cut(codes[order], k)]
        found, distance = SegmentIndex(codes[order]).nearest(joined(wanted, "codes", np.uint16).reshape(-1, width // 2), k)
        each = found.shape[1]
        columns = (np.repeat(joined(wanted, "rows", np.int64), each), np.repeat(joined(wanted, "ids", np.int64), each),
                   ids[order][found.ravel()], distance.ravel().astype(np.int32))
        return pa.Table.from_batches([to_batch(columns, near_schema)])

    near = codes.mapInArrow(deal, piece_type).groupBy("block", "part").applyInArrow(search, near_type)
    rank = F.row_number().over(Window.partitionBy("row").orderBy("distance", "near"))
    named = [F.nullif(F.col(c), F.lit(_NO_ID)).alias(name) for c, name in (("id", "vec_id"), ("near", "near_id"))]
    return near.withColumn("rank", rank).where(F.col("rank") <= k).select(named[0], "rank", named[1], "distance")


def nearest_embeddings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The ten rows nearest to every twentieth id, among all embeddings."""
    return nearest_rows(spark.read.parquet(f"{sf_dir}/embeddings.parquet"), F.col("vec_id") % 20 == 0)
