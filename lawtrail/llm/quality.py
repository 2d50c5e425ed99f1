"""Text quality from how well two trained dictionaries compress a text."""

from __future__ import annotations

import math
from dataclasses import dataclass

import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lawtrail.llm.batches import map_lists
from lawtrail.llm.labelled import fold, sample_labelled


@dataclass(frozen=True)
class QualityModel:
    """Dictionaries of good and bad text, and the line from size difference to log-odds."""

    good: bytes
    bad: bytes
    slope: float = 0.0
    intercept: float = 0.0

    def differences(self):
        """A function giving (bad - good) / (bad + good) of a text's compressed sizes."""
        good, bad = (zstandard.ZstdCompressor(level=3, dict_data=zstandard.ZstdCompressionDict(d) if d else None,
                                              write_checksum=False) for d in (self.good, self.bad))

        def difference(text: str | None) -> float:
            raw = (text or "").encode()
            a, b = len(good.compress(raw)), len(bad.compress(raw))
            return (b - a) / (b + a)

        return difference

    def score(self, difference: float) -> float:
        return 1 / (1 + math.exp(-max(-30.0, min(30.0, self.slope * difference + self.intercept))))


def _dictionary(texts: list[str], size: int) -> bytes:
    pieces = [raw[i : i + 4096] for t in texts if (raw := t.encode()) for i in range(0, len(raw), 4096)]
    try:
        return zstandard.train_dictionary(size, pieces).as_bytes()
    except zstandard.ZstdError:  # too little text to train on: the text itself serves
        return b"".join(pieces)[-size:]


def _logistic(points: list[tuple[float, int]], steps: int = 50) -> tuple[float, float]:
    """Slope and intercept by Newton's method, with a slight pull to zero."""
    a = b = 0.0
    for _ in range(steps):
        ga, gb, haa, hab, hbb = 1e-4 * a, 1e-4 * b, 1e-4, 0.0, 1e-4
        for x, y in points:
            p = 1 / (1 + math.exp(-max(-30.0, min(30.0, a * x + b))))
            w = max(p * (1 - p), 1e-9)
            ga, gb = ga + (p - y) * x, gb + p - y
            haa, hab, hbb = haa + w * x * x, hab + w * x, hbb + w
        det = haa * hbb - hab * hab
        a, b = a - (hbb * ga - hab * gb) / det, b - (haa * gb - hab * ga) / det
    return a, b


def fit_quality(docs: DataFrame, labels: DataFrame, per_label: int = 3_000, dictionary_bytes: int = 112_640) -> QualityModel:
    """Fit on about ``per_label`` documents of quality 1 and of quality 0.

    ``docs`` needs doc_id and text, ``labels`` doc_id and quality. Half of the sample
    builds the dictionaries, half the calibration, which then allows for how common each
    label is. Without labelled texts of both kinds the score is 0.5 for every text.
    """
    sample, counts = sample_labelled(labels.select("doc_id", "quality"), "quality", per_label)
    texts: dict[int, list[str]] = {0: [], 1: []}
    picked = docs.select("doc_id", "text").where(F.col("text").isNotNull()).join(F.broadcast(sample), "doc_id")
    for text, quality in picked.select("text", "quality").toLocalIterator():
        texts[int(quality == 1)].append(text)
    if not texts[0] or not texts[1]:
        return QualityModel(b"", b"")
    parts = {k: (sorted(v)[::2], sorted(v)[1::2] or v) for k, v in texts.items()}
    model = QualityModel(_dictionary(parts[1][0], dictionary_bytes), _dictionary(parts[0][0], dictionary_bytes))
    difference = model.differences()
    slope, intercept = _logistic([(difference(t), k) for k in (0, 1) for t in parts[k][1]])
    good = counts.get(1, 0)
    prior = good * len(texts[0]) / ((sum(counts.values()) - good) * len(texts[1]))
    return QualityModel(model.good, model.bad, slope, intercept + math.log(prior))


def score_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """doc_id and score (0 to 1, higher is better) of every whole text; null counts as empty.

    Repeated rows are each answered; columns other than doc_id and text are ignored.
    """

    def setup():
        difference = model.differences()
        return lambda ids, texts: (ids, [model.score(difference(t)) for t in texts])

    id_type = docs.schema["doc_id"].dataType.simpleString()
    return map_lists(docs.select("doc_id", "text"), setup, f"doc_id {id_type}, score double")


def document_quality(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Quality score of every document, learnt from labels of two thirds of the documents."""
    docs, labels = (spark.read.parquet(f"{sf_dir}/{t}.parquet") for t in ("documents", "labels"))
    scored = score_quality(docs, fit_quality(docs, labels.where(fold(3) != 1)))
    return scored.select("doc_id", (fold(3) == 1).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))
