"""Bronze jobs: fetched law pages to catalog records, landed snapshots and attachments, and the run log.

The run date defaults to the current date in Asia/Riyadh and the run instant
to the current time; both can be passed explicitly for reruns.  Files are
written under a fresh folder of the session's shared scratch root.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lawtrail.operators import pages as H
from lawtrail.plans.folder import today_in_riyadh
from lawtrail.session import new_scratch_dir
from lawtrail.sources import generations
from lawtrail.sources import snapshots as S

KEY = "raw_object_key"


def _pages(spark: SparkSession, root: str) -> DataFrame:
    return S.read_table(spark, root, "law_pages")


def _now() -> _dt.datetime:
    return _dt.datetime.now(_dt.timezone.utc).replace(tzinfo=None)


def key_pages(spark: SparkSession, root: str) -> DataFrame:
    return H.key_pages(_pages(spark, root)).select("url", "fetched_at", "document_id", "failed")


def _parsed_ok(spark: SparkSession, root: str) -> DataFrame:
    return H.parsed(_pages(spark, root).filter(F.col("html").isNotNull()))


def page_text(spark: SparkSession, root: str) -> DataFrame:
    return _parsed_ok(spark, root).select("url", "fetched_at", H.page_text(None).alias("text"))


def page_fields(spark: SparkSession, root: str) -> DataFrame:
    return H.with_fields(_parsed_ok(spark, root)).select("url", "fetched_at", *H.FIELD_LABELS)


def page_dates(spark: SparkSession, root: str) -> DataFrame:
    df = H.with_fields(_parsed_ok(spark, root))
    return df.select(
        "url", "fetched_at",
        H.gregorian_iso(F.col("issue_text")).alias("issue_date"),
        H.gregorian_iso(F.col("publication_text")).alias("publication_date"),
    )


def page_status(spark: SparkSession, root: str) -> DataFrame:
    df = H.with_fields(_parsed_ok(spark, root))
    return df.select("url", "fetched_at", H.status_col(F.col("status_text"), H.spaced_text()).alias("status"))


def page_descriptors(spark: SparkSession, root: str) -> DataFrame:
    return H.describe(_parsed_ok(spark, root)).select("url", "fetched_at", "law_name", "law_description", "issuing_tool")


def translation_links(spark: SparkSession, root: str) -> DataFrame:
    return _parsed_ok(spark, root).select("url", "fetched_at", H.translation_link().alias("translated_document_url"))


def catalog(spark: SparkSession, root: str, run_date: str | None = None, run_time=None) -> DataFrame:
    run_date = run_date or today_in_riyadh()
    return H.page_catalog(_pages(spark, root), S.read_table(spark, root, "attachments"), run_date, run_time or _now())


def page_catalog(spark: SparkSession, root: str, run_date: str | None = None) -> DataFrame:
    """The catalog of the folder's fetched pages, written as Parquet (failures included) and returned."""
    cat = catalog(spark, root, run_date)
    out = new_scratch_dir(spark, "catalog")
    cat.write.mode("overwrite").parquet(out)
    return spark.read.parquet(out)


def new_objects(spark: SparkSession, pages: DataFrame, run_date: str) -> DataFrame:
    """Snapshot objects of one run: each keyed page's text under '<run_date>/<document_id>/raw.txt'."""
    ok = H.key_pages(pages).filter(F.col("document_id").isNotNull() & F.col("html").isNotNull())
    latest = H.latest_page_per_document(ok)
    text = H.parsed(latest).select("document_id", H.page_text(None).alias("text"))
    return text.select(
        F.concat(F.lit(run_date + "/"), F.col("document_id"), F.lit("/raw.txt")).alias(KEY),
        F.lit(run_date).cast("date").alias("collected_at"),
        "document_id",
        "text",
    )


def landed_store(spark: SparkSession, root: str, run_date: str) -> DataFrame:
    store = S.scan_snapshots(S.read_table(spark, root, "snapshots"))
    return S.land_snapshots(store, new_objects(spark, _pages(spark, root), run_date))


def land_snapshots(spark: SparkSession, root: str, run_date: str | None = None, out: str | None = None) -> DataFrame:
    """The snapshot store after landing the run's pages, written partitioned by collection date.

    It takes the place of the store published under ``out`` (by default the scratch folder) before.
    """
    store = landed_store(spark, root, run_date or today_in_riyadh())
    place = generations.replace(spark, out or new_scratch_dir(spark, "snapshots"), store.write.partitionBy("collected_at").parquet)
    return spark.read.parquet(place).select(*S.SNAPSHOT_COLUMNS)


def attachments_of(cat: DataFrame, attachments: DataFrame) -> DataFrame:
    ok = cat.filter(F.col("error").isNull())
    att = attachments.select(F.col("url").alias("translated_document_url"), "content")
    j = ok.join(att, "translated_document_url", "left")
    return j.select(
        "document_id", "source_url",
        F.when(F.col("content").isNotNull(), F.col("bronze_pdf_path")).alias("bronze_pdf_path"),
        "content",
    )


def land_attachments(spark: SparkSession, root: str, run_date: str | None = None, out: str | None = None) -> DataFrame:
    """Translated documents of catalogued pages (path NULL when none); the stored ones are published under ``out``."""
    run_date = run_date or today_in_riyadh()
    cat = catalog(spark, root, run_date)
    docs = attachments_of(cat, S.read_table(spark, root, "attachments"))
    stored = docs.filter(F.col("content").isNotNull()).withColumn("collected_at", F.lit(run_date).cast("date"))
    generations.replace(spark, out or new_scratch_dir(spark, "attachments"), stored.write.partitionBy("collected_at").parquet)
    return docs


def log_of(cat: DataFrame) -> DataFrame:
    failed = F.col("error").isNotNull() & (F.col("error") != "")
    return cat.select("source_url", F.when(failed, F.lit("FAILED")).otherwise(F.lit("SUCCESS")).alias("status"), "error")


def summary_of(log: DataFrame) -> DataFrame:
    return log.agg(
        F.count(F.lit(1)).cast("long").alias("total"),
        F.count_if(F.col("status") == "SUCCESS").cast("long").alias("successful"),
        F.count_if(F.col("status") == "FAILED").cast("long").alias("failed"),
    )


def ingest_log(spark: SparkSession, root: str, run_date: str | None = None, out: str | None = None) -> DataFrame:
    """One log row per fetched page; as CSV with a header it takes the place of the log published under ``out`` before."""
    log = log_of(catalog(spark, root, run_date))
    generations.replace(spark, out or new_scratch_dir(spark, "ingest-log"), log.write.option("header", True).csv)
    return log


def ingest_summary(spark: SparkSession, root: str, run_date: str | None = None) -> DataFrame:
    return summary_of(log_of(catalog(spark, root, run_date)))


def ingest(spark: SparkSession, root: str, run_date: str, run_time, out_root: str) -> DataFrame:
    """Run the bronze job into the new folder ``out_root``: catalog, landed objects, attachments, log; returns the catalog."""
    pages = _pages(spark, root)
    cat = H.page_catalog(pages, S.read_table(spark, root, "attachments"), run_date, run_time)
    cat.write.parquet(f"{out_root}/catalog")
    cat = spark.read.parquet(f"{out_root}/catalog")
    new = new_objects(spark, pages, run_date).withColumn("landed_at", F.lit(run_time).cast("timestamp"))
    new.write.partitionBy("collected_at").parquet(f"{out_root}/objects")
    docs = attachments_of(cat, S.read_table(spark, root, "attachments"))
    docs.filter(F.col("content").isNotNull()).write.parquet(f"{out_root}/attachments")
    log = log_of(cat)
    log.write.option("header", True).csv(f"{out_root}/log")
    summary_of(log).write.parquet(f"{out_root}/summary")
    return cat


def ingest_pages(spark: SparkSession, root: str, run_date: str | None = None) -> DataFrame:
    """Bronze job for one run date; returns the catalog it wrote."""
    return ingest(spark, root, run_date or today_in_riyadh(), _now(), new_scratch_dir(spark, "bronze"))


def discover_links(spark: SparkSession, root: str) -> DataFrame:
    return H.discover_links(S.read_table(spark, root, "listing_pages"))


def crawl_coverage(spark: SparkSession, root: str) -> DataFrame:
    links = H.discover_links(S.read_table(spark, root, "listing_pages"))
    return H.crawl_coverage(links, _pages(spark, root))


def run_collection_day(spark: SparkSession, root: str, run_date: str | None = None) -> DataFrame:
    """Daily job: bronze for the run date, then history over pending objects, then the star schema."""
    from lawtrail.plans import gold, silver

    run_date = run_date or today_in_riyadh()
    run_time = _now()
    work = new_scratch_dir(spark, "collection-day")
    ingest(spark, root, run_date, run_time, f"{work}/bronze")
    landed = spark.read.parquet(f"{work}/bronze/objects")
    store = S.read_table(spark, root, "snapshots").select(KEY, "collected_at", "document_id", "text", "landed_at")
    store = store.unionByName(landed.select(KEY, "collected_at", "document_id", "text", "landed_at"))
    wh = silver.Warehouse(spark, f"{work}/warehouse")
    wh.init_ledger(S.read_table(spark, root, "processed_objects"))
    silver.load(spark, wh, store, S.read_table(spark, root, "sources"), run_time=run_time)
    return gold.publish(spark, wh, f"{work}/star")
