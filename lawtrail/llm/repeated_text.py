"""Remove long byte strings that occur more than once in a collection of texts."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lawtrail.llm.batches import arrow_schema, content_key, in_small_batches, map_lists, slices, to_batch
from lawtrail.llm.fingerprints import Fingerprints, first_minimum
from lawtrail.llm.suffix_array import suffix_ranks
from lawtrail.session import scratch_root

#: Length of the short strings among which each window picks its anchor.
GRAM = 32
#: Bytes of a text looked at together; stretches overlap by one window.
STRETCH = 1_000_000
#: Bytes whose suffixes are sorted together, as far as whole groups allow.
SORTED = 600_000
#: Bytes of different contexts that one group may hold before it is divided.
GROUP = 4 * SORTED


def _stretches(texts: list[bytes]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Short texts joined, or one stretch of a long text: the bytes, and (text, start in text, start here) rows."""
    held, rows, size = [], [], 0
    for k, text in enumerate(texts):
        for at in range(0, max(len(text), 1), STRETCH):
            part = text[at : at + STRETCH + 4096]
            held.append(part)
            rows.append((k, at, size, len(part)))
            size += len(part)
            if size > STRETCH:
                yield np.frombuffer(b"".join(held), np.uint8), np.array(rows)
                held, rows, size = [], [], 0
    if held:
        yield np.frombuffer(b"".join(held), np.uint8), np.array(rows)


def _contexts(texts: list[bytes], length: int) -> tuple[np.ndarray, ...]:
    """Runs of window starts with one anchor: text, first start, windows, anchor offset, anchor and context fingerprints.

    A window of ``length`` bytes is anchored at its substring of least fingerprint, so equal
    windows have equal anchors wherever they occur. A run's context is all bytes of its windows.
    """
    out: list[tuple] = [(np.zeros(0, np.int64),) * 4 + (np.zeros(0, np.uint64),) * 2]
    for data, rows in _stretches(texts):
        if len(data) < length:
            continue
        prints = Fingerprints(data)
        grams = prints.every(GRAM)
        anchor = first_minimum(grams, length - GRAM + 1)
        inside = np.zeros(len(anchor) + 1, np.int64)  # +1 where starts of whole windows begin, -1 where they end
        own = np.minimum(rows[:, 3] - length + 1, STRETCH)
        whole = own > 0
        np.add.at(inside, rows[whole, 2], 1)
        np.add.at(inside, np.minimum(rows[whole, 2] + own[whole], len(anchor)), -1)
        anchor[np.cumsum(inside[:-1]) == 0] = -1
        edge = np.flatnonzero(np.diff(anchor, prepend=-2))
        edge = np.union1d(edge, rows[rows[:, 2] < len(anchor), 2])
        first, end = edge, np.append(edge[1:], len(anchor))
        used = anchor[first] >= 0
        first, end = first[used], end[used]
        row = np.searchsorted(rows[:, 2], first, side="right") - 1
        out.append((rows[row, 0], first - rows[row, 2] + rows[row, 1], end - first, anchor[first] - first,
                    grams[anchor[first]], prints.of(first, end - 1 + length)))
    return tuple(np.concatenate(c) for c in zip(*out))


def _signed(code: int) -> int:
    return code - (code >> 63 << 64)


def _divided(text: bytes, context: tuple, width: int, length: int) -> Iterator[tuple]:
    """A context (start, windows, offset, group, fingerprint) cut into contexts of smaller groups.

    Equal windows have their anchor at the same place, so windows are parted into bands of ``width`` such places. All
    windows of a band hold the same ``length - width + 1`` bytes around the anchor, which name its group. At width 1
    these are the whole window, and a group holds nothing but equal windows.
    """
    start, windows, offset, group, _ = context
    for band in range((offset - windows + 1) // width, offset // width + 1):
        first, last = max(0, offset - (band + 1) * width + 1), min(windows - 1, offset - band * width)
        core = start + offset - band * width
        name = xxhash.xxh64_intdigest(text[core : core + length - width + 1], (group + band) % 2**64)
        whole = xxhash.xxh64_intdigest(text[start + first : start + last + length])
        yield start + first, last - first + 1, offset - first, _signed(name), _signed(whole)


def _repeated_windows(contexts: list[bytes], length: int) -> list[np.ndarray]:
    """For each context, which of its windows also start elsewhere among the contexts.

    Suffixes are ranked by the difference-cover algorithm; windows next to each other in
    that order are equal when their first ``length`` bytes are.
    """
    sizes = np.array([len(c) for c in contexts])
    text = np.frombuffer(b"".join(contexts), np.uint8)
    rank = suffix_ranks(text.astype(np.int64) + 1)
    windows = sizes - length + 1
    starts = np.cumsum(sizes) - sizes
    at = np.arange(windows.sum()) + np.repeat(starts - (np.cumsum(windows) - windows), windows)
    in_order = np.empty(len(text), np.int64)
    in_order[rank] = np.arange(len(text))
    is_window = np.zeros(len(text), bool)
    is_window[at] = True
    in_order = in_order[is_window[in_order]]
    prefix = Fingerprints(text).every(length)[in_order]
    equal = prefix[1:] == prefix[:-1]
    repeated = np.zeros(len(text), bool)
    repeated[in_order[1:][equal]] = True
    repeated[in_order[:-1][equal]] = True
    return np.split(repeated[at], np.cumsum(windows)[:-1])


def _runs(flags: np.ndarray) -> list[tuple[int, int]]:
    steps = np.flatnonzero(np.diff(flags.astype(np.int8), prepend=0, append=0))
    return list(zip(steps[::2].tolist(), steps[1::2].tolist()))


def find_repeats(docs: DataFrame, length: int = 400) -> DataFrame:
    """Every text with the spans of bytes lying in some string of ``length`` bytes that starts more than once.

    Matches are counted over all texts, within a text too, and never cross texts.

    Equal strings share their anchor, so texts are first reduced to anchored contexts.
    Anchors are counted before anything else is kept of them; those that occur once are done. Equal contexts are compared once. An anchor with many different
    contexts, such as a common phrase, is divided by the bytes around it until each group fits into a task. The remaining
    ones are dealt by group, and their suffixes sorted, to find the windows they share.

    Returns doc_id, data (the text's UTF-8 bytes) and spans, merged half-open byte ranges.
    Null texts are empty. Repeated rows repeat each other; other columns are ignored.
    """
    spark = docs.sparkSession
    scratch_root(spark)
    # Keys are never null; saying so lets both joins below share one shuffle of the texts.
    rows = in_small_batches(docs).select(content_key().alias("key"), "doc_id", "text").where("key is not null")

    context_type = "key binary, start long, windows int, offset int, anchor long, context long"
    context_schema = arrow_schema(context_type)

    def anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, 128):
            text, start, windows, offset, anchor, context = _contexts([(t or "").encode() for t in part["text"].to_pylist()], length)
            yield to_batch((part["key"].take(pa.array(text)), start, windows.astype(np.int32), offset.astype(np.int32),
                            anchor.view(np.int64), context.view(np.int64)), context_schema)

    every = rows.select("key", "text").mapInArrow(anchors, context_type)
    met_again = every.groupBy("anchor").count().where("count > 1").select("anchor")
    found = every.join(met_again, "anchor", "left_semi").select(every.columns).checkpoint()
    same = ["anchor", "context", "offset", "windows"]

    def shared_of(found: DataFrame) -> DataFrame:
        distinct = found.groupBy(same).agg(F.count("*").alias("n"), F.min(F.struct("key", "start")).alias("place"))
        size = F.sum(F.col("windows").cast("long") + length).alias("size")
        shared = distinct.groupBy("anchor").agg(F.sum("n").alias("all"), F.count("*").alias("different"), size).where("all > 1")
        return distinct.join(shared, "anchor").checkpoint()

    shared, width, levels = shared_of(found), length - GRAM + 1, []
    too_large = (F.col("different") > 1) & (F.col("size") > GROUP)
    while large := [r.anchor for r in shared.where(too_large).select("anchor").distinct().collect()]:
        width = max(1, width // 5)
        levels.append((spark.sparkContext.broadcast(frozenset(large)), width))

        def divide(batches: Iterator[pa.RecordBatch], levels=tuple(levels)) -> Iterator[pa.RecordBatch]:
            for part in slices(batches, 128):
                texts, out = [(t or "").encode() for t in part["text"].to_pylist()], []
                text, start, windows, offset, anchor, context = _contexts(texts, length)
                anchor, context = anchor.view(np.int64), context.view(np.int64)
                for k in np.flatnonzero(np.isin(anchor, list(levels[0][0].value))).tolist():
                    own = [tuple(int(c[k]) for c in (start, windows, offset, anchor, context))]
                    for large, width in levels:
                        own = [d for c in own if c[3] in large.value for d in _divided(texts[text[k]], c, width, length)]
                    out += [(part["key"][int(text[k])].as_py(), *c) for c in own]
                if out:
                    yield to_batch(zip(*out), context_schema)

        divided = rows.select("key", "text").mapInArrow(divide, context_type).checkpoint()
        found, shared = found.unionByName(divided), shared.where(~too_large).unionByName(shared_of(divided))

    settled = shared.where("n > 1").select(*same, F.array(F.struct(F.lit(0).alias("first"), F.col("windows").alias("last"))).alias("runs"))
    open_ = shared.where("different > 1")
    total = open_.agg(F.sum(F.col("windows") + length)).first()[0] or 0
    shards = max(1, total // (8 * SORTED))
    wanted = open_.groupBy(F.col("place.key").alias("key")).agg(F.collect_list(F.struct("place.start", *same, "n")).alias("wanted"))

    cut_type = "shard int, anchor long, context long, offset int, windows int, n long, data binary"
    cut_schema = arrow_schema(cut_type)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, 128):
            out = []
            for text, contexts in zip(part["text"].to_pylist(), part["wanted"].to_pylist()):
                raw = (text or "").encode()
                out += [(c["anchor"] % shards, c["anchor"], c["context"], c["offset"], c["windows"], c["n"],
                         raw[c["start"] : c["start"] + c["windows"] + length - 1]) for c in contexts]
            yield to_batch(zip(*out), cut_schema)

    run_type = "anchor long, context long, offset int, windows int, runs array<struct<first:int,last:int>>"
    run_schema = arrow_schema(run_type)

    def compare(table: pa.Table) -> pa.Table:
        table = table.sort_by("anchor")
        size = np.cumsum(pa.compute.binary_length(table["data"]).to_numpy())
        anchor = table["anchor"].to_numpy()
        edges, at, out = np.append(np.flatnonzero(np.diff(anchor)) + 1, len(anchor)), 0, []
        while at < len(anchor):
            before = size[at - 1] if at else 0
            fits = edges[(edges > at) & (size[edges - 1] <= before + SORTED)]
            end = int(fits[-1] if len(fits) else edges[edges > at][0])
            part = table.slice(at, end - at)
            for row, flags in zip(part.drop(["data", "shard"]).to_pylist(), _repeated_windows(part["data"].to_pylist(), length)):
                if row["n"] == 1 and flags.any():
                    runs = [{"first": a, "last": b} for a, b in _runs(flags)]
                    out.append((row["anchor"], row["context"], row["offset"], row["windows"], runs))
            at = end
        return pa.Table.from_batches([to_batch(zip(*out), run_schema)] if out else [], run_schema)

    compared = rows.join(wanted.hint("shuffle_hash"), "key").mapInArrow(cut, cut_type).groupBy("shard").applyInArrow(compare, run_type)
    repeated = settled.unionByName(compared)
    covered = found.join(repeated, same).groupBy("key").agg(F.collect_set(F.struct("start", "runs")).alias("runs"))

    span = "array<struct<first:long,last:long>>"
    id_type = docs.schema["doc_id"].dataType.simpleString()

    def setup():
        def spans(ids, texts, runs):
            data, out = [(t or "").encode() for t in texts], []
            for found in runs:
                ranges = sorted((r["start"] + x["first"], r["start"] + x["last"] - 1 + length) for r in found or () for x in r["runs"])
                merged: list[list[int]] = []
                for first, last in ranges:
                    if merged and first <= merged[-1][1]:
                        merged[-1][1] = max(merged[-1][1], last)
                    else:
                        merged.append([first, last])
                out.append([{"first": a, "last": b} for a, b in merged])
            return ids, data, out

        return spans

    joined = rows.join(covered.hint("shuffle_hash"), "key", "left")
    return map_lists(joined.select("doc_id", "text", "runs"), setup, f"doc_id {id_type}, data binary, spans {span}")


def without_spans(data: bytes, spans: list[dict]) -> bytes:
    kept, at = [], 0
    for s in spans:
        kept.append(data[at : s["first"]])
        at = s["last"]
    return b"".join([*kept, data[at:]])


def repeated_bytes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Bytes of every document covered by repeated strings of 400 bytes, and a digest of the rest."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")

    def setup():
        def digest(ids, data, spans):
            removed = [sum(s["last"] - s["first"] for s in found) for found in spans]
            kept = [hashlib.sha256(without_spans(d, s)).hexdigest() for d, s in zip(data, spans)]
            return ids, [len(d) for d in data], removed, [len(s) for s in spans], kept

        return digest

    id_type = docs.schema["doc_id"].dataType.simpleString()
    return map_lists(find_repeats(docs), setup, f"doc_id {id_type}, n_bytes long, n_removed long, n_spans long, kept_sha256 string")
