"""Bounded samples of labelled rows for fitting classifiers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def fold(folds: int) -> Column:
    """The fold of a document, from the CRC-32 of its id as text; a null id is in fold 0."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")), F.lit(0)) % folds


def sample_labelled(rows: DataFrame, label: str, per_label: int) -> tuple[DataFrame, dict]:
    """About ``per_label`` rows of each value of ``label``, chosen by a hash of doc_id, and the full counts.

    Rows without a label are left out.
    """
    known = rows.where(F.col(label).isNotNull())
    counts = {value: n for value, n in known.groupBy(label).count().collect()}
    ticket = F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000))
    chosen = F.lit(False)
    for value, n in counts.items():
        chosen = chosen | ((F.col(label) == F.lit(value)) & (ticket < int(min(1.0, per_label / n) * 1_000_000)))
    return known.where(chosen), counts
