"""Map whole documents in Arrow batches, with plain Python lists on the inside."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType, _parse_datatype_string

#: Rows handed to a mapper at once; keeps a task's Python memory near one slice of texts.
SLICE_ROWS = 512


def in_small_batches(df: DataFrame) -> DataFrame:
    """``df``, after telling the session to hand Python a thousand rows at a time: whole texts are large rows."""
    df.sparkSession.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "1000")
    return df


def map_lists(df: DataFrame, setup: Callable[[], Callable], schema: str) -> DataFrame:
    """Apply a function of column lists to slices of ``df``.

    ``setup()`` runs once per task and returns the function; that takes the columns of
    a slice as lists, in order, and returns the output columns as lists.
    """
    out = arrow_schema(schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        apply = setup()
        for part in slices(batches):
            yield to_batch(apply(*(c.to_pylist() for c in part.columns)), out)

    return in_small_batches(df).mapInArrow(run, schema)


def slices(batches: Iterator[pa.RecordBatch], rows: int = SLICE_ROWS) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for start in range(0, batch.num_rows, rows):
            yield batch.slice(start, rows)


def arrow_schema(schema: str) -> pa.Schema:
    parsed = _parse_datatype_string(schema)
    assert isinstance(parsed, StructType)
    return to_arrow_schema(parsed)


def to_batch(columns, schema: pa.Schema) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(c, type=f.type) for c, f in zip(columns, schema)], schema=schema)


def content_key() -> Column:
    """A 16-byte key of doc_id and text: equal for repeated rows, and only for them."""
    identity = F.concat(F.coalesce(F.col("doc_id").cast("string"), F.lit("")), F.lit(" "), F.coalesce("text", F.lit("")))
    return F.unhex(F.md5(identity.cast("binary")))
