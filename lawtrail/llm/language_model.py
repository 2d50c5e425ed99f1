"""Language-model scores of whole texts, from n-gram tries spread over the cluster."""

from __future__ import annotations

from array import array
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
import zstandard
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lawtrail.llm.batches import arrow_schema, slices, to_batch
from lawtrail.llm.fingerprints import mix
from lawtrail.llm.labelled import fold
from lawtrail.llm.ngram_trie import LOWEST, BigramTrie
from lawtrail.session import scratch_root

#: Id of the end of a text (also the context of its first word), and the context under which words are counted alone.
END, ANY = 0, 1
#: Ids of common words are small numbers; those of all others are hashes with this bit set.
_HASHED = 1 << 62
_END_WORD = b" "


def tokens_of(text: str | None) -> list[bytes]:
    """Words between ASCII white space, with A-Z in lower case."""
    return (text or "").encode().lower().split()


def count_words(texts: DataFrame) -> DataFrame:
    """word (binary) and n over all texts; each text also counts one end, under a single space."""
    schema = arrow_schema("word binary, n long")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: Counter = Counter()
        for part in slices(batches):
            for text in part.column(0).to_pylist():
                counts.update(tokens_of(text))
                counts[_END_WORD] += 1
            if len(counts) > 500_000:
                yield to_batch((counts.keys(), counts.values()), schema)
                counts = Counter()
        yield to_batch((counts.keys(), counts.values()), schema)

    return texts.select("text").mapInArrow(run, "word binary, n long").groupBy("word").agg(F.sum("n").alias("n"))


@dataclass
class CommonWords:
    """Ids and counts of the most frequent words, and totals over all training tokens.

    Only a shortcut: the counts of all other words are looked up in the shards. Its size is bounded by the
    parameter of ``common_words``, whatever the corpus.
    """

    ids: dict[bytes, int]
    counts: np.ndarray
    tokens: int
    distinct: int

    def base(self, counts: np.ndarray) -> np.ndarray:
        """log10 of the add-half unigram probability for words of these counts."""
        return np.log10((counts + 0.5) / (self.tokens + 0.5 * (self.distinct + 1)))


def common_words(counts: DataFrame, limit: int) -> CommonWords:
    """The most frequent words, down to the count at which at most ``limit`` remain."""
    by_count = counts.groupBy("n").agg(F.count("*").alias("words")).orderBy(F.desc("n")).collect()
    least, room = float("inf"), limit
    for row in by_count:
        room -= row.words
        if room < 0:
            break
        least = row.n
    total, distinct = sum(r.n * r.words for r in by_count), sum(r.words for r in by_count)
    kept = (F.col("n") >= least) | (F.col("word") == F.lit(_END_WORD))
    common = counts.where(kept).orderBy(F.desc("n"), "word").collect()
    words = {bytes(r.word): r.n for r in common}
    ends = words.pop(_END_WORD, 0)
    return CommonWords({w: k + 2 for k, w in enumerate(words)}, np.array([ends, 0, *words.values()], float), total, distinct)


def _pack(*arrays: np.ndarray) -> bytes:
    """Arrays of one length as compressed byte planes."""
    planes = [np.ascontiguousarray(a.view(np.uint8).reshape(-1, a.itemsize).T).tobytes() for a in arrays]
    return zstandard.compress(b"".join(planes), 1)


def _unpack(packed: bytes, *kinds: type) -> list[np.ndarray]:
    raw = np.frombuffer(zstandard.decompress(packed), np.uint8)
    sizes = [np.dtype(k).itemsize for k in kinds]
    n, at, out = len(raw) // sum(sizes), 0, []
    for kind, size in zip(kinds, sizes):
        out.append(np.ascontiguousarray(raw[at : at + n * size].reshape(size, n).T).view(kind).ravel())
        at += n * size
    return out


class _Slice:
    """What one slice of texts asks of the shards: its distinct token pairs, and its distinct uncommon words.

    ``tokens`` are positions in the rising ``ids``, each text followed by its end; ids[0] is the end.
    """

    def __init__(self, tokens: np.ndarray, ids: np.ndarray, shards: int):
        self.codes, self.back = np.unique(np.append(0, tokens[:-1]) * len(ids) + tokens, return_inverse=True)
        self.first, self.second = self.codes // len(ids), self.codes % len(ids)
        self.uncommon = np.flatnonzero(ids >= _HASHED)
        self.contexts = np.append(ids[self.first], np.full(len(self.uncommon), ANY))
        self.words = np.append(ids[self.second], ids[self.uncommon])
        mixed = mix(self.contexts.view(np.uint64) * np.uint64(0x9E3779B97F4A7C15) + self.words.view(np.uint64))
        to = (mixed >> np.uint64(33)) % np.uint64(shards)
        self.order = np.argsort(to.astype(np.uint16) if shards < 1 << 16 else to, kind="stable")
        self.edges = np.searchsorted(to[self.order], np.arange(shards + 1))


def score_texts(docs: DataFrame, training: Column, vocabulary: int = 131_072, prior: float = 5.0,
                shard_tokens: int = 3_000_000) -> DataFrame:
    """log10 probability of every whole text under a bigram model learnt from the ``training`` rows.

    A word is drawn given the word before it: its count after that word, smoothed with ``prior``
    times as many draws from the words' overall shares. Every word and every pair is counted as itself; the
    ``vocabulary`` most frequent words only have shorter ids. Each slice of texts sums its own pairs and sends every distinct
    one once to the pair's shard, so neither a word nor a pair gathers in one task, however often it occurs. A shard
    adds up the counts, builds its trie and answers each slice, which then scores its texts.

    Returns doc_id, training, n_tokens (with the end), n_known, train_tokens, base_score (add-half
    unigrams) and score. Null and empty texts are one end. Repeated rows are each
    answered; other columns are ignored.
    """
    spark = docs.sparkSession
    scratch_root(spark)
    rows = docs.select("doc_id", "text", F.coalesce(training, F.lit(False)).alias("training"))
    counted = count_words(rows.where("training")).checkpoint()
    common = common_words(counted, vocabulary)
    shards = max(1, -(-rows_tokens(common, rows) // shard_tokens))
    shared = spark.sparkContext.broadcast(common)
    id_type = docs.schema["doc_id"].dataType.simpleString()
    slice_type = f"doc_ids array<{id_type}>, training array<boolean>, n_tokens array<long>, tokens binary, ids binary"
    dealt_type, answer_type = f"shard int, slice long, pairs binary, {slice_type}", f"slice long, shard int, counts binary, {slice_type}"
    out_type = f"doc_id {id_type}, training boolean, n_tokens long, n_known long, train_tokens long, base_score double, score double"
    dealt_schema, answer_schema, out_schema = arrow_schema(dealt_type), arrow_schema(answer_type), arrow_schema(out_type)

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Per slice: one row with its texts as numbers, and one a shard with the pairs asked there and their training counts."""
        id_of = shared.value.ids.get
        at = TaskContext.get().partitionId() << 36
        for part in slices(batches, 2048):
            doc_ids, texts, train = (c.to_pylist() for c in part.columns)
            seen, tokens, sizes = {_END_WORD: 0}, array("i"), []
            for text in texts:
                words = tokens_of(text)
                tokens.extend([seen.setdefault(w, len(seen)) for w in words])
                tokens.append(0)
                sizes.append(len(words) + 1)
            ids = [id_of(w) or xxhash.xxh64_intdigest(w) >> 2 | _HASHED for w in seen]
            ids[0] = END
            ids, place = np.unique(np.array(ids, np.int64), return_inverse=True)
            tokens = place[np.frombuffer(tokens, np.int32)]
            asked, trained = _Slice(tokens, ids, shards), np.repeat(np.array(train, float), sizes)
            counts = np.append(np.bincount(asked.back, trained), np.bincount(tokens, trained, len(ids))[asked.uncommon]).astype(np.uint32)
            keeper = int(mix(np.array([at], np.uint64))[0]) % shards
            yield to_batch(zip((keeper, at, None, doc_ids, train, sizes, _pack(tokens.astype(np.uint32)), _pack(ids))), dealt_schema)
            out = []
            for s in np.flatnonzero(np.diff(asked.edges)).tolist():
                here = asked.order[asked.edges[s] : asked.edges[s + 1]]
                out.append((s, at, _pack(np.diff(asked.contexts[here], prepend=0), asked.words[here], counts[here]), *[None] * 5))
            yield to_batch(zip(*out), dealt_schema)
            at += 1

    def count(table: pa.Table) -> pa.Table:
        """One shard: add up the slices' counts, build the trie, and answer each slice in its own order."""
        is_slice = pa.compute.is_null(table["pairs"])
        told = table.filter(is_slice).rename_columns({"pairs": "counts"}).select(answer_schema.names).cast(answer_schema)
        dealt = table.filter(pa.compute.invert(is_slice))
        if not len(dealt):
            return told
        contexts, words, counts = zip(*(_unpack(p, np.int64, np.int64, np.uint32) for p in dealt["pairs"].to_pylist()))
        ends = np.cumsum([len(w) for w in words])
        found = _pair_counts(np.concatenate([np.cumsum(c) for c in contexts]), np.concatenate(words), np.concatenate(counts))
        answers = [_pack(part) for part in np.split(found, ends[:-1])]
        none = [None] * len(answers)
        answered = to_batch((dealt["slice"].to_pylist(), dealt["shard"].to_pylist(), answers, *[none] * 5), answer_schema)
        return pa.concat_tables([told, pa.Table.from_batches([answered])])

    def finish(table: pa.Table) -> pa.Table:
        """One slice: put the shards' counts to its pairs and words, and sum by text."""
        common: CommonWords = shared.value
        is_slice = pa.compute.is_null(table["counts"])
        told = table.filter(is_slice).to_pylist()[0]
        (tokens,), (ids,) = _unpack(told["tokens"], np.uint32), _unpack(told["ids"], np.int64)
        tokens = tokens.astype(np.int64)
        asked = _Slice(tokens, ids, shards)
        answers = table.filter(pa.compute.invert(is_slice)).sort_by("shard")["counts"].to_pylist()
        found = np.empty(len(asked.order))
        found[asked.order] = np.concatenate([_unpack(a, np.int64)[0] for a in answers])
        of_word = common.counts[np.where(ids < _HASHED, ids, ANY)]
        of_word[asked.uncommon] = found[len(asked.codes) :]
        base, context = common.base(of_word), of_word[asked.first]
        drawn = prior * context + 20
        score = np.log10((found[: len(asked.codes)] + drawn * 10 ** base[asked.second]) / (context + drawn))
        sizes = np.array(told["n_tokens"])
        starts = np.cumsum(sizes) - sizes
        columns = (told["doc_ids"], told["training"], sizes, np.add.reduceat((of_word > 0)[tokens].astype(np.int64), starts),
                   np.full(len(sizes), common.tokens), np.add.reduceat(base[tokens], starts), np.add.reduceat(score[asked.back], starts))
        return pa.Table.from_batches([to_batch(columns, out_schema)])

    dealt = rows.mapInArrow(deal, dealt_type)
    return dealt.groupBy("shard").applyInArrow(count, answer_type).groupBy("slice").applyInArrow(finish, out_type)


def rows_tokens(common: CommonWords, rows: DataFrame) -> int:
    """Tokens to expect over all rows, from those of the training rows."""
    share = rows.agg(F.count("*").alias("all"), F.count_if("training").alias("training")).first()
    return int(common.tokens * share["all"] / max(share["training"], 1)) + share["all"]


def _pair_counts(contexts: np.ndarray, words: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """For each entry the sum of the counts of all entries with its context and word.

    Sums of pairs are read from the trie, which holds them as log10 shares of 10**16: exact up to
    a thousand, within 0.03 % above. Counts of single words are exact.
    """
    names, local = np.unique(np.concatenate([contexts, words]), return_inverse=True)
    codes, back = np.unique(local[: len(words)] * len(names) + local[len(words) :], return_inverse=True)
    seen = np.bincount(back, counts)
    first, second, trained = codes // len(names), codes % len(names), seen > 0
    trie = BigramTrie(first[trained], second[trained], np.log10(seen[trained]) + LOWEST, len(names))
    stored = np.nan_to_num(np.rint(10 ** (trie.log10(first, second) - LOWEST)))
    return np.where(names[first] == ANY, seen, stored).astype(np.int64)[back]


def document_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Model and unigram scores of every document, learnt from four fifths of the documents."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    scored = score_texts(docs, fold(5) != 1)
    return scored.select("doc_id", (~F.col("training")).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")
