"""The snapshot store: reading objects, the ledger of processed keys, and landing new objects.

A snapshot *object* is the latest landing of a ``raw_object_key``
(``<YYYY-MM-DD>/<document_id>/raw.txt``).  The store may hold several landings
of one key (exact copies and same-day re-landings); :func:`latest_objects`
keeps the last.  Deduplication hash-partitions the rows by key, so every
per-object operator downstream runs without another shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

KEY = "raw_object_key"
SNAPSHOT_COLUMNS = [KEY, "collected_at", "document_id", "text"]


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one Parquet table ``<root>/<name>.parquet``."""
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


def latest_objects(landings: DataFrame, date: str | None = None) -> DataFrame:
    """One row per key: the latest landing; optionally only keys of one collection date.

    The date filter is a key-prefix filter, so it reaches the Parquet scan.
    Rows equal in ``landed_at`` and key are copies, so any of them may stand for the object.
    """
    if date is not None:
        landings = landings.filter(F.col(KEY).startswith(f"{date}/"))
    w = Window.partitionBy(KEY).orderBy(F.col("landed_at").desc())
    return landings.withColumn("_rn", F.row_number().over(w)).filter(F.col("_rn") == 1).drop("_rn")


def scan_snapshots(landings: DataFrame, date: str | None = None) -> DataFrame:
    """Objects of the store whose key ends in '/raw.txt': raw_object_key, collected_at, document_id, text.

    ``collected_at`` and ``document_id`` are read from the key.  An unknown date
    gives an empty result.
    """
    objs = latest_objects(landings.filter(F.col(KEY).endswith("/raw.txt")), date)
    return objs.select(
        KEY,
        F.call_function("try_to_date", F.substring_index(F.col(KEY), "/", 1), F.lit("yyyy-MM-dd")).alias("collected_at"),
        F.split_part(F.col(KEY), F.lit("/"), F.lit(2)).alias("document_id"),
        "text",
        "landed_at",
    )


def duplicate_landings(landings: DataFrame) -> DataFrame:
    """Keys landed more than once, with landing count, distinct texts (NULL is one value) and time span."""
    return (
        landings.groupBy(KEY)
        .agg(
            F.count(F.lit(1)).alias("landings"),
            (F.count_distinct(F.sha2(F.col("text"), 256)) + F.max(F.col("text").isNull().cast("int"))).cast("long").alias("distinct_texts"),
            F.min("landed_at").alias("first_landed_at"),
            F.max("landed_at").alias("last_landed_at"),
        )
        .filter(F.col("landings") > 1)
    )


def pending_snapshots(objects: DataFrame, ledger: DataFrame) -> DataFrame:
    """Objects whose key is not in the ledger (exact match)."""
    return objects.join(ledger.select(KEY), KEY, "left_anti")


def upsert_table(target: DataFrame, incoming: DataFrame, keys: list[str], mode: str = "keep",
                 update_cols: list[str] | None = None) -> DataFrame:
    """Keyed merge that never deletes.

    ``keep``: a key already in the target keeps its row; new keys are added.
    ``overwrite``: on an existing key, ``update_cols`` take the incoming values,
    even NULLs (chosen by a presence flag, not by ``coalesce``).
    """
    if mode == "keep":
        return target.unionByName(incoming.join(target.select(*keys), keys, "left_anti"))
    if mode != "overwrite":
        raise ValueError(f"unknown mode {mode!r}")
    cols = [c for c in target.columns if c not in keys]
    update_cols = update_cols if update_cols is not None else cols
    t = target.select(*keys, *[F.col(c).alias(f"_t_{c}") for c in cols], F.lit(True).alias("_in_t"))
    i = incoming.select(*keys, *[F.col(c).alias(f"_i_{c}") for c in cols], F.lit(True).alias("_in_i"))
    j = t.join(i, keys, "full_outer")
    out = []
    for c in cols:
        if c in update_cols:
            out.append(F.when(F.col("_in_i").isNotNull(), F.col(f"_i_{c}")).otherwise(F.col(f"_t_{c}")).alias(c))
        else:
            out.append(F.when(F.col("_in_t").isNotNull(), F.col(f"_t_{c}")).otherwise(F.col(f"_i_{c}")).alias(c))
    return j.select(*keys, *out)


def mark_processed(ledger: DataFrame, loaded_keys: DataFrame, run_time) -> DataFrame:
    """Ledger plus the keys of loaded objects, each key once; old keys keep their time."""
    new = loaded_keys.select(KEY).distinct().withColumn("processed_at", F.lit(run_time).cast("timestamp"))
    return upsert_table(ledger.select(KEY, "processed_at"), new, [KEY], "keep")


def land_snapshots(store_objects: DataFrame, new_objects: DataFrame) -> DataFrame:
    """Store after landing: new objects replace stored objects of the same key; nothing is deleted."""
    cols = SNAPSHOT_COLUMNS
    kept = store_objects.select(*cols).join(new_objects.select(KEY), KEY, "left_anti")
    return kept.unionByName(new_objects.select(*cols))



# Equivalent SQL (DuckDB) for the store-level jobs above, over tables registered
# under their own names.  Used by the tests to check the DataFrame versions.

LATEST_OBJECTS_SQL = """
SELECT raw_object_key,
       CAST(split_part(raw_object_key, '/', 1) AS DATE) AS collected_at,
       split_part(raw_object_key, '/', 2) AS document_id,
       text
FROM (
  SELECT *, row_number() OVER (PARTITION BY raw_object_key ORDER BY landed_at DESC) AS rn
  FROM snapshots WHERE raw_object_key LIKE '%/raw.txt'
) WHERE rn = 1
"""

DUPLICATE_LANDINGS_SQL = """
SELECT raw_object_key,
       count(*) AS landings,
       count(DISTINCT text) + max(CASE WHEN text IS NULL THEN 1 ELSE 0 END) AS distinct_texts,
       min(landed_at) AS first_landed_at,
       max(landed_at) AS last_landed_at
FROM snapshots GROUP BY raw_object_key HAVING count(*) > 1
"""

PENDING_OBJECTS_SQL = """
SELECT o.* FROM (""" + LATEST_OBJECTS_SQL + """) o
WHERE NOT EXISTS (SELECT 1 FROM processed_objects p WHERE p.raw_object_key = o.raw_object_key)
"""

LEDGER_UPSERT_KEEP_SQL = """
SELECT raw_object_key, processed_at FROM processed_objects
UNION ALL
SELECT o.raw_object_key, o.landed_at AS processed_at
FROM (
  SELECT *, row_number() OVER (PARTITION BY raw_object_key ORDER BY landed_at DESC) AS rn
  FROM snapshots WHERE raw_object_key LIKE '%/raw.txt'
) o
WHERE o.rn = 1 AND NOT EXISTS (SELECT 1 FROM processed_objects p WHERE p.raw_object_key = o.raw_object_key)
"""
