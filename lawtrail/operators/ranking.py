"""Window functions over groups of any size, without putting a whole group into one task.

``row_number() OVER (PARTITION BY g ORDER BY o)`` sends every row of a group to one task. When one group
holds a large share of all rows (one law collected far more often than the others), that task becomes the
whole job. The functions here divide a group into blocks that follow each other in its order, work inside each
block, and add what the earlier blocks contribute, taken from a table of one row per group and block.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lawtrail.session import written


def dense_sequence(df: DataFrame, group: str, order: str, block: Column, out: str) -> DataFrame:
    """Add ``out`` = 1, 2, ... within each ``group`` in ``order`` (values of ``order`` unique per group).

    ``block`` must rise with ``order``, such as the day an ordered key starts with.
    """
    blocked = df.withColumn("_block", block)
    counts = blocked.groupBy(group, "_block").agg(F.count("*").alias("_rows"))
    earlier = Window.partitionBy(group).orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(group, "_block", F.coalesce(F.sum("_rows").over(earlier), F.lit(0)).alias("_offset"))
    place = F.row_number().over(Window.partitionBy(group, "_block").orderBy(order))
    return blocked.withColumn(out, place).join(offsets, [group, "_block"]).withColumn(out, F.col(out) + F.col("_offset")).drop("_block", "_offset")


def distributed_lag(df: DataFrame, group: list[str], order: str, value: str, out: str, block_size: int = 10_000) -> DataFrame:
    """Add ``out`` = ``value`` of the previous row of the same group in ``order`` (NULL for the first).

    Equal to ``lag(value) OVER (PARTITION BY group ORDER BY order)``; ``order`` is a number, unique per group, and a
    block holds the rows of ``block_size`` consecutive ones.
    """
    blocked = df.withColumn("_block", F.floor(F.col(order) / block_size))
    inside = Window.partitionBy(*group, "_block").orderBy(order)
    ends = blocked.groupBy(*group, "_block").agg(F.max_by(value, order).alias("_end"))
    before = ends.select(*group, "_block", F.lag("_end").over(Window.partitionBy(*group).orderBy("_block")).alias("_edge"))
    local = blocked.withColumn("_lag", F.lag(value).over(inside)).withColumn("_first", F.row_number().over(inside) == 1)
    found = F.when(F.col("_first"), F.col("_edge")).otherwise(F.col("_lag"))
    return local.join(before, [*group, "_block"]).withColumn(out, found).drop("_block", "_lag", "_first", "_edge")


def distributed_running_sum(df: DataFrame, group: list[str], order: list[str], value: str, out: str,
                            partitions: int | None = None) -> DataFrame:
    """Add ``out`` = sum of ``value`` over the group's rows up to and including this one in ``order``.

    Equal to ``sum(value) OVER (PARTITION BY group ORDER BY order ROWS UNBOUNDED PRECEDING)`` on rows whose
    order keys are distinct or whose ties do not matter to the caller: range-partitioned on (group, order),
    summed inside each partition, plus the group's total in earlier partitions.
    """
    spark = df.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    # Written once, so that the totals and the rows they are added to come from the same range partitioning.
    ranged = written(df.repartitionByRange(n, *group, *order).withColumn("_pid", F.spark_partition_id()), "ranges")
    w = Window.partitionBy("_pid", *group).orderBy(*order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    local = ranged.withColumn("_local", F.sum(value).over(w))
    totals = ranged.groupBy("_pid", *group).agg(F.sum(value).alias("_total"))
    before = Window.partitionBy(*group).orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.withColumn("_off", F.coalesce(F.sum("_total").over(before), F.lit(0))).drop("_total")
    j = local.join(offsets, ["_pid", *group])
    return j.withColumn(out, F.col("_local") + F.col("_off")).drop("_pid", "_local", "_off")
