"""Structured Streaming: load snapshot objects into history as they land, with the change facts they cause.

The stream reads the files of a landing table. Within a micro-batch and from one to the next, objects are taken in the order
they landed, so it does not matter how files are split into micro-batches, as long as they arrive in that order. The first
landing of a key counts, even if it is rejected; a later one is ignored. Keys already in the warehouse are skipped, so a
replayed micro-batch adds nothing, and the stream's checkpoint records the files consumed.

Change facts are stored in the same run as the links they come from: a stop can neither lose nor repeat one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lawtrail.plans.silver import Warehouse, merge_objects, source_guard
from lawtrail.session import new_scratch_dir
from lawtrail.sources import snapshots as S

KEY = "raw_object_key"
LANDING_SCHEMA = "raw_object_key string, collected_at date, document_id string, text string, landed_at timestamp"


def arrival() -> Column:
    """Landing time, then key: the order of the stream."""
    return F.concat(F.date_format("landed_at", "yyyy-MM-dd HH:mm:ss.SSSSSS"), F.lit(" "), F.col(KEY))


def first_landings(batch: DataFrame) -> DataFrame:
    """The first landing (earliest ``landed_at``) of each object key in a micro-batch."""
    place = F.row_number().over(Window.partitionBy(KEY).orderBy("landed_at"))
    first = batch.where(F.col(KEY).endswith("/raw.txt")).withColumn("_place", place).where("_place = 1").drop("_place")
    return first.withColumn("collected_at", F.call_function("try_to_date", F.substring_index(KEY, "/", 1), F.lit("yyyy-MM-dd")))


def run_to_end(spark: SparkSession, landings: str, sources: DataFrame, wh: Warehouse, checkpoint: str, files_per_batch: int = 1000) -> None:
    """Load everything that has landed at ``landings`` and not been consumed, then stop.

    ``checkpoint`` names a lasting folder; with the same one, a later call goes on where this one ended.
    """
    source_guard(sources)

    def each_batch(rows: DataFrame, _: int) -> None:
        seen = wh.ledger().select(KEY).unionByName(wh.read_table("quarantine").select(KEY))
        merge_objects(wh, first_landings(rows).join(seen, KEY, "left_anti"), sources, seq=arrival())

    stream = spark.readStream.schema(LANDING_SCHEMA).option("maxFilesPerTrigger", files_per_batch).parquet(landings)
    stream.writeStream.foreachBatch(each_batch).option("checkpointLocation", checkpoint).trigger(availableNow=True).start().awaitTermination()


def _streamed(spark: SparkSession, root: str, warehouse: str | None) -> Warehouse:
    """The history at ``warehouse`` (a new one if none is named) after streaming the folder's landings into it."""
    path = warehouse or new_scratch_dir(spark, "stream")
    wh = Warehouse(spark, f"{path}/history")
    if not wh.committed():
        wh.init_ledger(S.read_table(spark, root, "processed_objects"))
    # A pattern, because a stream reads a table that is a single file only by one.
    run_to_end(spark, f"{root}/snapshots.parquet*", S.read_table(spark, root, "sources"), wh, f"{path}/consumed")
    return wh


def stream_silver(spark: SparkSession, root: str, warehouse: str | None = None) -> DataFrame:
    """Law versions after all landings of the folder have been streamed, numbered in the order they arrived."""
    versions = _streamed(spark, root, warehouse).history().versions
    return versions.select(F.col("law_title_ar").alias("title_ar"), "issue_date", "hash", "version_number")


def stream_change_feed(spark: SparkSession, root: str, warehouse: str | None = None) -> DataFrame:
    """The change facts that streaming the folder's landings emitted, each once."""
    return _streamed(spark, root, warehouse).read_table("facts").drop("batch")
