"""Near-duplicate texts: exact Jaccard links on word n-grams, and the groups they form."""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lawtrail.llm.batches import arrow_schema, content_key, in_small_batches, slices, to_batch
from lawtrail.llm.components import connected_components
from lawtrail.llm.fingerprints import Fingerprints, mix
from lawtrail.session import scratch_root

_ODD = [np.uint64(c) for c in (0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9, 0x27D4EB2F165667C5, 0x85EBCA77C2B2AE63)]
#: Members of a group compared with each other in one piece; larger groups are split into pairs of parts.
PART = 3_000
#: Shingles are counted in 2**_BUCKET_BITS buckets, summed in pieces.
_BUCKET_BITS, _PIECES = 22, 64


def shingle_sets(texts: list[str | None], words: int) -> list[np.ndarray]:
    """The distinct ``words``-grams of each text as sorted fingerprints.

    Words lie between ASCII white space, with A-Z in lower case. A text of fewer words is
    one n-gram; without words the set is empty.
    """
    raw = [(t or "").encode().lower() for t in texts]
    data = np.frombuffer(b" ".join(raw) + b" ", np.uint8)
    space = (data == 32) | ((data >= 9) & (data <= 13))
    edge = np.flatnonzero(np.diff(space, prepend=True))
    first, last = edge[::2], edge[1::2]
    word = Fingerprints(data).of(first, last)
    text_start = np.cumsum([0, *(len(r) + 1 for r in raw)])
    bounds = np.searchsorted(first, text_start)
    size = max(len(word) - words + 1, 0)
    gram = np.zeros(size, np.uint64)
    for k in range(words):
        gram = mix(gram + word[k : k + size] * _ODD[k % 5])
    out = []
    for a, b in zip(bounds[:-1], bounds[1:]):
        if b - a >= words:
            out.append(np.unique(gram[a : b - words + 1]))
        else:
            out.append(mix(np.bitwise_xor.reduce(mix(word[a:b] * _ODD[0] + np.arange(b - a, dtype=np.uint64)), keepdims=True)) if b > a else gram[:0])
    return out


def _shortened(shingles: np.ndarray) -> bytes:
    """The upper 48 bits of each fingerprint: enough to compare two sets, in less space."""
    return np.ascontiguousarray(shingles.view(np.uint8).reshape(-1, 8)[:, 2:]).tobytes()


def _restored(packed: bytes) -> np.ndarray:
    out = np.zeros((len(packed) // 6, 8), np.uint8)
    out[:, 2:] = np.frombuffer(packed, np.uint8).reshape(-1, 6)
    return out.view(np.uint64).ravel()


def _commonness(docs: DataFrame, words: int) -> np.ndarray:
    """How often the shingles of each of 2**22 buckets occur in all texts, as rounded logarithms.

    A shingle's bucket is given by its upper bits. The table has one size whatever the corpus; shingles that many texts
    share stand out from the even load that the others put on every bucket. A task sends its counts once, and they are
    added up piece by piece as they arrive.
    """
    piece_type = "piece int, counts binary"
    piece_schema = arrow_schema(piece_type)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(1 << _BUCKET_BITS, np.uint32)
        for part in slices(batches, 128):
            found = np.concatenate(shingle_sets(part["text"].to_pylist(), words))
            counts += np.bincount((found >> np.uint64(64 - _BUCKET_BITS)).astype(np.int64), minlength=len(counts)).astype(np.uint32)
        for i, piece in enumerate(counts.reshape(_PIECES, -1)):
            if piece.any():
                # Most counts of a task are small: one byte each, and the others beside them.
                large = np.flatnonzero(piece > 254)
                piece_bytes = np.minimum(piece, 255).astype(np.uint8).tobytes()
                yield to_batch(([i], [piece_bytes + large.astype(np.uint32).tobytes() + piece[large].tobytes()]), piece_schema)

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        width, totals = (1 << _BUCKET_BITS) // _PIECES, {}
        for batch in batches:
            for i, data in zip(batch["piece"].to_pylist(), batch["counts"].to_pylist()):
                counts = np.frombuffer(data, np.uint8, width).astype(np.int64)
                large, sizes = np.frombuffer(data, np.uint32, offset=width).reshape(2, -1)
                counts[large] = sizes
                totals[i] = totals.get(i, 0) + counts
        if totals:
            yield to_batch((list(totals), [np.round(1000 * np.log2(t + 1)).astype(np.uint16).tobytes() for t in totals.values()]), piece_schema)

    sums = docs.select("text").mapInArrow(run, piece_type).repartition("piece").mapInArrow(add_up, piece_type)
    out = np.zeros((_PIECES, (1 << _BUCKET_BITS) // _PIECES), np.uint16)
    for i, data in sums.collect():
        out[i] = np.frombuffer(data, np.uint16)
    return out.ravel()


def _band(n: np.ndarray, percent: int) -> np.ndarray:
    """Sizes that can link lie in the same band or in neighbouring ones."""
    return np.floor(np.log(n) / -math.log(percent / 100) + 1e-9).astype(np.int64)


def _prefix_length(n: int, percent: int) -> int:
    """Long enough for two linked sets to share n // 20 + 1 prefix n-grams, n being the smaller size."""
    return min(n, n + (-percent * n) // 100 + n // 20 + 1)


def _cells(token: np.ndarray, group: np.ndarray, n: np.ndarray, percent: int) -> tuple[np.ndarray, ...]:
    """Groups that share a token with a group of compatible size: leader, band, group, size, tokens, shared.

    A group enters the cells of its own band and the next; the leader is a cell's least
    group. ``tokens`` counts all its shared tokens under that leader and band; in ``shared`` a
    token shared in both bands counts once, in the first.
    """
    band, count = _band(n, percent), len(token)
    entry = np.concatenate([np.arange(count)] * 2)
    cell = np.concatenate([band, band + 1])
    order = np.lexsort((n[entry], cell, token[entry]))
    entry, cell = entry[order], cell[order]
    near = (token[entry[1:]] == token[entry[:-1]]) & (cell[1:] == cell[:-1]) & (100 * n[entry[:-1]] >= percent * n[entry[1:]])
    kept = np.append(near, False) | np.append(False, near)
    entry, cell = entry[kept], cell[kept]
    order = np.lexsort((mix(group[entry]), cell, token[entry]))
    entry, cell = entry[order], cell[order]
    new = np.append(True, (token[entry[1:]] != token[entry[:-1]]) | (cell[1:] != cell[:-1]))[: len(entry)]
    leader = np.repeat(group[entry][new], np.diff(np.append(np.flatnonzero(new), len(entry))))
    own = np.zeros(count, bool)
    own[entry[cell == band[entry]]] = True
    counts = (cell == band[entry]) | ~own[entry]
    order = np.lexsort((group[entry], cell, leader))
    leader, cell, entry, counts = leader[order], cell[order], entry[order], counts[order]
    member = group[entry]
    first = np.flatnonzero(np.append(True, (leader[1:] != leader[:-1]) | (cell[1:] != cell[:-1]) | (member[1:] != member[:-1]))[: len(entry)])
    shared = np.add.reduceat(counts.astype(np.int64), first) if len(first) else first
    return leader[first], cell[first], member[first], n[entry][first], np.diff(np.append(first, len(entry))), shared


def _links(sets: list[np.ndarray], ids: np.ndarray, side: np.ndarray, percent: int) -> list[tuple[int, int]]:
    """Links that join the members of a cell into the groups their similarities make.

    One member after another is compared with all that are not yet known to be joined to
    it. ``side`` tells the two parts of a split cell; members of one part are compared
    elsewhere unless all have the same side.
    """
    n = np.array([len(s) for s in sets])
    _, token = np.unique(np.concatenate(sets), return_inverse=True)
    start = np.cumsum(n) - n
    group, out, has = np.arange(len(sets)), [], np.zeros(token.max() + 1, bool)
    split = side.min() != side.max()
    for k in range(len(sets)):
        other = (group != group[k]) & (100 * np.minimum(n, n[k]) >= percent * np.maximum(n, n[k]))
        other[: k + 1] = False
        if split:
            other &= side != side[k]
        if not other.any():
            continue
        mine = token[start[k] : start[k] + n[k]]
        has[mine] = True
        common = np.add.reduceat(has[token], start, dtype=np.int64) if other.sum() * 8 > len(sets) else np.array(
            [has[token[start[j] : start[j] + n[j]]].sum() if other[j] else 0 for j in range(len(sets))])
        has[mine] = False
        for j in np.flatnonzero(other & (100 * common >= percent * (n + n[k] - common))):
            if group[j] != group[k]:
                out.append((int(ids[k]), int(ids[j])))
                group[group == group[j]] = group[k]
    return out


def near_duplicates(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """Every document with the size of its n-gram set and the label of its near-duplicate group.

    Two documents link when their sets of distinct ``words``-grams have a Jaccard
    similarity of at least ``percent`` / 100; a group is what links connect. Documents
    with equal prefixes and sizes are one group in the candidate search. Groups that
    share a prefix n-gram and a size band meet in a cell, where members are expanded and
    compared exactly; a cell returns only the links that join it, never all its pairs.
    A prefix holds a document's least common n-grams, and is long enough for linked documents to share many n-grams there, so
    those that share only a passage with others are not compared.

    Returns doc_id, key (see ``content_key``), n_shingles and cluster (null for documents
    without words, which link with nothing).
    Null texts have no words. Repeated rows are each answered; other columns are ignored.
    """
    spark = docs.sparkSession
    scratch_root(spark)
    rows = in_small_batches(docs).select(content_key().alias("key"), "doc_id", "text")
    common = spark.sparkContext.broadcast(_commonness(docs, words))
    id_type = docs.schema["doc_id"].dataType.simpleString()
    signed_type = f"key binary, doc_id {id_type}, n long, same long, prefix_group long, prefix binary"
    signed_schema = arrow_schema(signed_type)

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        commonness = common.value
        for part in slices(batches, 128):
            out = []
            for s in shingle_sets(part["text"].to_pylist(), words):
                n = len(s)
                # Sorted sets and a stable sort: equally common n-grams come in the same order everywhere.
                order = np.argsort(commonness[(s >> np.uint64(64 - _BUCKET_BITS)).astype(np.int64)], kind="stable")
                prefix = s[order[: _prefix_length(n, percent)]]
                same, group = (mix(mix(x + np.uint64(n)).sum(keepdims=True)).view(np.int64)[0] if n else 0 for x in (s, prefix))
                out.append((n, same, group, prefix.tobytes()))
            yield to_batch((part["key"], part["doc_id"], *zip(*out)), signed_schema)

    signed = rows.mapInArrow(sign, signed_type).checkpoint()
    filled = signed.where("n > 0")
    sets = filled.groupBy("prefix_group", "same").agg(F.min("key").alias("key"))
    tokens = filled.agg(F.sum(F.length("prefix"))).first()[0] or 0
    shards = max(1, tokens // 8 // 800_000)

    dealt_type, cell_type = "shard int, groups binary, sizes binary, owners binary, tokens binary", "leader long, band long, prefix_group long, n long, tokens long, shared long"
    dealt_schema, cell_schema = arrow_schema(dealt_type), arrow_schema(cell_type)

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, 2048):
            group, at = np.unique(part["prefix_group"].to_numpy(), return_index=True)
            part = part.take(pa.array(at))
            prefixes = [np.frombuffer(p, np.uint64) for p in part["prefix"].to_pylist()]
            token, owner = np.concatenate(prefixes), np.repeat(np.arange(len(group), dtype=np.uint16), [len(p) for p in prefixes])
            shard, sizes = mix(token) % np.uint64(shards), part["n"].to_numpy().tobytes()
            picked = [np.flatnonzero(shard == s) for s in range(shards)]
            yield to_batch(zip(*((s, group.tobytes(), sizes, owner[i].tobytes(), token[i].tobytes()) for s, i in enumerate(picked))), dealt_schema)

    def meet(table: pa.Table) -> pa.Table:
        packed = [table[c].to_pylist() for c in ("groups", "sizes", "owners", "tokens")]
        groups, sizes, token = (np.frombuffer(b"".join(packed[k]), kind) for k, kind in ((0, np.uint64), (1, np.int64), (3, np.uint64)))
        first = np.cumsum([0, *(len(g) // 8 for g in packed[0])])
        owner = np.concatenate([np.frombuffer(o, np.uint16).astype(np.int32) + f for o, f in zip(packed[2], first)])
        order = np.argsort(token)
        again = token[order[1:]] == token[order[:-1]]
        order = order[np.append(again, False) | np.append(False, again)]
        token, owner = token[order], owner[order]
        group, n = groups[owner], sizes[owner]
        order = np.lexsort((group, token))
        token, group, n = token[order], group[order], n[order]
        new = np.append(True, (token[1:] != token[:-1]) | (group[1:] != group[:-1]))[: len(token)]
        token, group, n = token[new], group[new], n[new]
        leader, band, group, *counts = _cells(token, group, n, percent)
        return pa.Table.from_batches([to_batch((leader.view(np.int64), band, group.view(np.int64), *counts), cell_schema)])

    met = filled.select("prefix_group", "n", "prefix").mapInArrow(deal, dealt_type).groupBy("shard").applyInArrow(meet, cell_type)
    sums = [F.min("n").alias("n"), F.sum("tokens").alias("tokens"), F.sum("shared").alias("shared")]
    met = met.groupBy("leader", "band", "prefix_group").agg(*sums)
    # Linked groups share at least ``due`` tokens. So each may leave the cells where it shares
    # fewest, up to half of that: at least one cell still holds both.
    group = Window.partitionBy("prefix_group")
    due = F.floor(F.floor(F.col("n") * percent / 100) / 20) + 1
    fewest = F.sum("tokens").over(group.orderBy("tokens", "leader", "band"))
    cells = met.withColumns({"all": F.sum("shared").over(group), "fewest": fewest}).where(
        (F.col("all") >= due) & (2 * F.col("fewest") >= due)).select("leader", "band", "prefix_group")
    alone = sets.groupBy("prefix_group").count().where("count > 1")
    alone = alone.select(F.col("prefix_group").alias("leader"), F.lit(-1).cast("long").alias("band"), "prefix_group")
    members = cells.unionByName(alone).join(sets, "prefix_group").select("leader", "band", "same", "key").checkpoint()
    parts = members.groupBy("leader", "band").agg(F.count("*").alias("size")).where("size > 1").select(
        "leader", "band", F.ceil(F.col("size") / PART).cast("int").alias("parts"))
    part = F.pmod(F.xxhash64("same"), F.col("parts")).cast("int")
    piece = F.explode(F.transform(F.sequence(F.lit(0), F.col("parts") - 1), lambda i: F.struct(
        F.least(i, part).alias("low"), F.greatest(i, part).alias("high"), part.alias("side"))))
    placed = members.join(parts, ["leader", "band"]).select(
        "key", "same", piece.alias("piece"), F.xxhash64("leader", "band").alias("cell"))
    pieces = max(1, (members.count() * 500) // 2_500_000)
    wanted = placed.groupBy("key", "same").agg(F.collect_list(F.struct("cell", "piece")).alias("places"))

    placed_type, link_type = "shard int, cell long, low int, high int, side int, same long, shingles binary", "a long, b long"
    placed_schema, link_schema = arrow_schema(placed_type), arrow_schema(link_type)

    def expand(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, 128):
            out = []
            for s, same, places in zip(shingle_sets(part["text"].to_pylist(), words), part["same"].to_pylist(), part["places"].to_pylist()):
                for p in places:
                    low, high, side = (p["piece"][c] for c in ("low", "high", "side"))
                    out.append(((p["cell"] + 7919 * low + 104729 * high) % pieces, p["cell"], low, high, side, same, _shortened(s)))
            yield to_batch(zip(*out), placed_schema)

    def verify(table: pa.Table) -> pa.Table:
        table, out = table.sort_by([(c, "ascending") for c in ("cell", "low", "high", "same")]), []
        keys = np.stack([table[c].to_numpy() for c in ("cell", "low", "high")])
        edges = np.flatnonzero(np.append(True, (keys[:, 1:] != keys[:, :-1]).any(axis=0)))
        for a, b in zip(edges, np.append(edges[1:], keys.shape[1])):
            cell = table.slice(a, b - a)
            ids, at = np.unique(cell["same"].to_numpy(), return_index=True)
            if len(ids) > 1:
                sets = [_restored(s) for s in cell["shingles"].take(pa.array(at)).to_pylist()]
                out += _links(sets, ids, cell["side"].to_numpy()[at], percent)
        return pa.Table.from_batches([to_batch(zip(*out), link_schema)] if out else [], link_schema)

    links = rows.join(wanted.hint("shuffle_hash"), "key").mapInArrow(expand, placed_type).groupBy("shard").applyInArrow(verify, link_type)
    found = connected_components(links)
    cluster = F.when(F.col("n") > 0, F.coalesce("component", "same"))
    return signed.select("doc_id", "key", "n", "same").join(found.withColumnRenamed("node", "same"), "same", "left").select(
        "doc_id", "key", F.col("n").alias("n_shingles"), cluster.alias("cluster"))


def near_duplicate_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Near-duplicate group of every document: four-word shingles, similarity of 0.85 or more, least id as the group's name."""
    found = near_duplicates(spark.read.parquet(f"{sf_dir}/documents.parquet"), words=4, percent=85)
    names = found.where("cluster is not null").groupBy("cluster").agg(F.min("doc_id").alias("least"))
    return found.join(names, "cluster", "left").select("doc_id", "n_shingles", F.coalesce("least", "doc_id").alias("component_id"))
