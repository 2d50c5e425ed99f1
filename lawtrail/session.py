"""Spark session settings and the shared scratch folder for written intermediate tables."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def local_session(cores: int | str = "*", shuffle_partitions: int = 8, app: str = "lawtrail") -> SparkSession:
    """A local session with the settings this library expects (UTC, AQE on, no web UI)."""
    builder = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.driver.memory", "8g")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
    )
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def scratch_root(spark: SparkSession) -> str:
    """The shared folder for written intermediate tables: the session's checkpoint directory.

    On a cluster this is ``spark.checkpoint.dir`` (a shared file system).  Only
    when the session names none (a local run or a test) is a private folder
    created and registered as the checkpoint directory.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    conf = spark.conf.get("spark.checkpoint.dir", None)
    if not conf:
        conf = tempfile.mkdtemp(prefix="lawtrail-checkpoint-")
    sc.setCheckpointDir(conf)
    return sc.getCheckpointDir() or conf


def new_scratch_dir(spark: SparkSession, name: str) -> str:
    """A fresh, unique folder under the shared scratch root, for one run's tables."""
    root = scratch_root(spark).rstrip("/")
    if root.startswith("file:"):
        root = root[len("file:"):]
    path = f"{root}/{name}-{uuid.uuid4().hex[:12]}"
    if "://" not in path:
        os.makedirs(path, exist_ok=True)
    return path


def written(df: DataFrame, name: str = "table") -> DataFrame:
    """The rows of ``df``, written once under the shared scratch root, for plans that read them several times."""
    path = f"{new_scratch_dir(df.sparkSession, name)}/rows"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
