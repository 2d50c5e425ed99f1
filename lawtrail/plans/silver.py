"""Silver jobs: incremental, idempotent loads of snapshot objects into lasting history tables.

Storage layout under a warehouse folder (any Hadoop file system)::

    log/table=<t>/run=<n>/   rows run n added to table t (history tables, facts, ledger, quarantine)
    _commits/<n>/            written last: run n is visible only once this exists

Every table is an append-only log. Readers see the rows of committed runs; for the two tables whose rows may be
restated (a law version's status, a version's extraction diagnostics) they take the latest batch's row per key.
A run that stops midway leaves no commit marker, so its rows stay invisible and its objects stay pending: the next
run loads them again under a new number. Rejected objects never reach the ledger and are kept in a quarantine table
with their reason.
"""

from __future__ import annotations

import datetime as _dt
import time
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from lawtrail.operators import commencement as E
from lawtrail.operators import history as V
from lawtrail.session import new_scratch_dir, written
from lawtrail.sources import snapshots as S

KEY = "raw_object_key"
RESTATED_KEYS = {"versions": ["law_version_id"], "extraction": ["law_version_id", "field_name"]}
LOG_TABLES = dict(
    V.SCHEMAS,
    ledger="raw_object_key string, processed_at timestamp",
    quarantine="raw_object_key string, collected_at date, reject_reason string, text string",
)
#: Objects merged in one step of a backfill; a step holds whole collection dates.
STEP_OBJECTS = 5_000_000


def _log_schema() -> str:
    cols = {name: typ for schema in LOG_TABLES.values() for name, typ in V.columns_of(schema)}
    return ", ".join(f"{n} {t}" for n, t in cols.items()) + ", table string, run bigint"


class Warehouse:
    """History tables, facts, ledger and quarantine kept as one Parquet log partitioned by (table, run).

    A run writes all its rows in one job, then a commit marker; only committed runs are read. Run numbers grow
    with time (single writer) and are never reused, so rows of an attempt that stopped before its commit stay
    invisible for good.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = spark, root.rstrip("/")
        self._committed: dict[int, set[str]] | None = None

    def _runs(self) -> dict[int, set[str]]:
        """Committed runs and the tables they wrote, read once from the markers and then kept up to date by this writer."""
        if self._committed is None:
            try:
                lines = [r[0].split() for r in self.spark.read.text(f"{self.root}/_commits/*").collect()]
            except AnalysisException as e:
                if e.getCondition() != "PATH_NOT_FOUND":
                    raise
                lines = []
            self._committed = {int(run): set(tables) for run, *tables in filter(None, lines)}
        return self._committed

    def committed(self) -> list[int]:
        """Numbers of the committed runs."""
        return sorted(self._runs())

    def read_table(self, table: str, runs: list[int] | None = None) -> DataFrame:
        schema = LOG_TABLES[table]
        runs = [run for run, tables in self._runs().items() if table in tables and (runs is None or run in runs)]
        if not runs:
            return V.empty_table(self.spark, schema)
        cols = [n for n, _ in V.columns_of(schema)]
        df = self.spark.read.schema(_log_schema()).parquet(f"{self.root}/log")
        df = df.filter((F.col("table") == table) & F.col("run").isin(runs)).select(*cols)
        if table not in RESTATED_KEYS:
            return df
        latest = df.groupBy(*RESTATED_KEYS[table]).agg(F.max_by(F.struct(*cols), "batch").alias("latest"))
        return latest.select("latest.*")

    def history(self, runs: list[int] | None = None) -> V.History:
        return V.History(**{name: self.read_table(name, runs) for name in V.SCHEMAS})

    def ledger(self) -> DataFrame:
        return self.read_table("ledger")

    def new_run(self) -> int:
        return max([int(time.time() * 1000)] + [c + 1 for c in self.committed()])

    def append(self, tables: dict[str, DataFrame]) -> int:
        """Write the rows of one run in one job, then its commit marker; returns its number."""
        run = self.new_run()
        parts = [df.select(*[F.col(n).cast(t) for n, t in V.columns_of(LOG_TABLES[name])]).withColumn("table", F.lit(name))
                 for name, df in tables.items()]
        rows = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), parts).withColumn("run", F.lit(run).cast("bigint"))
        rows.hint("rebalance", "table").write.mode("append").partitionBy("table", "run").parquet(f"{self.root}/log")
        marker = self.spark.range(1).select(F.lit(" ".join([str(run), *tables])).alias("value"))
        marker.coalesce(1).write.text(f"{self.root}/_commits/{run}")
        self._runs()[run] = set(tables)
        return run

    def init_ledger(self, ledger: DataFrame) -> None:
        """Start from an existing ledger of processed keys."""
        self.append({"ledger": ledger.select(KEY, F.col("processed_at").cast("timestamp"))})


def source_guard(sources: DataFrame, name: str = V.DEFAULT_SOURCE) -> None:
    """Fail before writing anything when no source has exactly the workload's name."""
    if sources.filter(F.col("name_en") == F.lit(name)).isEmpty():
        raise ValueError(f"no source named {name!r}")


def _now() -> _dt.datetime:
    return _dt.datetime.now(_dt.timezone.utc).replace(tzinfo=None)


def _batch(run: int) -> Column:
    """Number of an object's batch: runs follow each other, and within a run the days its objects' order starts with."""
    days = F.datediff(F.call_function("try_to_date", F.substring("seq", 1, 10)), F.lit("1970-01-01"))
    return F.lit(run * 100_000) + F.coalesce(F.least(F.greatest(days, F.lit(0)), F.lit(99_999)), F.lit(0))


def merge_objects(wh: Warehouse, objects: DataFrame, sources: DataFrame, run_time=None, source_name: str = V.DEFAULT_SOURCE,
                  seq: str | Column = KEY, ledger: DataFrame | None = None) -> DataFrame:
    """Add objects to the warehouse's history as one run; its rows carry a batch number for each day of ``seq``.

    Loaded objects enter the ledger, rejected ones the quarantine, both with the run's history rows. ``ledger`` gives other
    rows for the ledger in place of the loaded objects'. Nothing is written when no object is new: none loads, and all
    rejects are in quarantine. Returns one row per object (see :func:`lawtrail.operators.history.load_report`), with
    ``new_version``.
    """
    spark = wh.spark
    docs = V.prepare_docs(objects, sources, E.hijri_month_table(spark), source_name, seq)
    docs = written(docs.withColumn("batch", _batch(wh.new_run())).drop("text"), "objects")
    rejected = docs.where("not loaded").select(KEY, "collected_at", "reject_reason")
    rejected = rejected.join(wh.read_table("quarantine").select(KEY), KEY, "left_anti")
    stored = wh.history()
    if ledger is not None or not docs.where("loaded").isEmpty() or not rejected.isEmpty():
        loaded = docs.where("loaded").select(KEY, F.lit(run_time or _now()).cast("timestamp").alias("processed_at"))
        quarantine = rejected.join(objects.select(KEY, "text"), KEY)
        wh.append(dict(V.Merge(stored, docs, objects).tables(), ledger=loaded if ledger is None else ledger, quarantine=quarantine))
    after = wh.history()
    known = stored.versions.select("law_version_id", F.lit(True).alias("_known"))
    report = V.load_report(docs, after.versions, after.links).join(known, "law_version_id", "left")
    return report.withColumn("new_version", F.when(F.col("loaded"), F.col("_known").isNull())).drop("law_version_id", "_known")


def load(spark: SparkSession, wh: Warehouse, landings: DataFrame, sources: DataFrame, date: str | None = None,
         run_time=None, source_name: str = V.DEFAULT_SOURCE) -> DataFrame:
    """Load the pending objects of ``landings``, all or those of one collection date, in one run (see :func:`merge_objects`)."""
    source_guard(sources, source_name)
    pending = S.pending_snapshots(S.scan_snapshots(landings, date), wh.ledger())
    return merge_objects(wh, pending, sources, run_time, source_name)


REPORT = ["raw_object_key", "loaded", "reject_reason", "title_ar", "issue_date", "version_number", "is_changed", "articles"]
NIGHTLY_REPORT = ["raw_object_key", "loaded", "reject_reason", "title_ar", "issue_date", "version_number", "new_version", "articles", "changed_articles"]


def _warehouse(spark: SparkSession, root: str, path: str | None) -> Warehouse:
    """The warehouse at ``path``, or a new one; an empty one starts with the folder's ledger."""
    wh = Warehouse(spark, path or new_scratch_dir(spark, "warehouse"))
    if not wh.committed():
        wh.init_ledger(S.read_table(spark, root, "processed_objects"))
    return wh


def load_silver(spark: SparkSession, root: str, warehouse: str | None = None, date: str | None = None) -> DataFrame:
    """Load every pending object of the folder's store into the history at ``warehouse`` (a new one if none is named).

    A rerun on the same input finds only the rejected objects pending, and writes nothing.
    """
    wh = _warehouse(spark, root, warehouse)
    return load(spark, wh, S.read_table(spark, root, "snapshots"), S.read_table(spark, root, "sources"), date).select(*REPORT)


def mark_processed(spark: SparkSession, root: str, warehouse: str | None = None) -> DataFrame:
    """The ledger after loading the folder's pending objects: old keys keep their time, loaded keys are added."""
    wh = _warehouse(spark, root, warehouse)
    load(spark, wh, S.read_table(spark, root, "snapshots"), S.read_table(spark, root, "sources"))
    return wh.ledger()


def continue_history(spark: SparkSession, root: str, date: str | None = None, warehouse: str | None = None) -> DataFrame:
    """Nightly load: the pending objects, all or those of one collection date, added to what earlier runs stored.

    Where ``warehouse`` has no history yet, the folder's ledger tells which objects earlier runs took; their history is
    built first, so that versions and change flags continue from it.
    """
    wh = Warehouse(spark, warehouse or new_scratch_dir(spark, "warehouse"))
    landings, sources = S.read_table(spark, root, "snapshots"), S.read_table(spark, root, "sources")
    if not wh.committed():
        source_guard(sources)
        ledger = S.read_table(spark, root, "processed_objects").select(KEY, F.col("processed_at").cast("timestamp"))
        earlier = S.scan_snapshots(landings).join(ledger.select(KEY), KEY, "left_semi")
        merge_objects(wh, earlier, sources, ledger=ledger)
    return load(spark, wh, landings, sources, date).select(*NIGHTLY_REPORT)


def steps_of(dates: list[tuple[str, int]], objects: int = STEP_OBJECTS) -> list[tuple[str, str]]:
    """Consecutive collection dates (with their object counts) as ranges that hold about ``objects`` each."""
    ranges, held = [], 0
    for date, count in dates:
        if not ranges or held + count > objects:
            ranges.append((date, date))
            held = 0
        ranges[-1] = (ranges[-1][0], date)
        held += count
    return ranges


def backfill(spark: SparkSession, wh: Warehouse, landings: DataFrame, sources: DataFrame, step_objects: int = STEP_OBJECTS) -> None:
    """Load all pending objects by collection date, in ascending order.

    Every date is a batch of its own. Dates are committed in steps that hold many of them, so that texts are read once
    and small dates cost no jobs of their own; a stopped backfill resumes with the first step not committed.
    """
    source_guard(sources)
    day = F.substring_index(KEY, "/", 1)
    pending = S.pending_snapshots(S.scan_snapshots(landings), wh.ledger())
    dates = [tuple(r) for r in pending.groupBy(day.alias("day")).agg(F.count("*")).orderBy("day").collect()]
    for first, last in steps_of(dates, step_objects):
        objects = S.scan_snapshots(landings.where(day.between(first, last)))
        merge_objects(wh, S.pending_snapshots(objects, wh.ledger()), sources)


def backfill_by_date(spark: SparkSession, root: str, warehouse: str | None = None) -> DataFrame:
    """History rebuilt date by date from an empty ledger; one report row per object."""
    wh = Warehouse(spark, warehouse or new_scratch_dir(spark, "backfill"))
    landings, sources = S.read_table(spark, root, "snapshots"), S.read_table(spark, root, "sources")
    backfill(spark, wh, landings, sources)
    docs = V.prepare_docs(S.scan_snapshots(landings), sources, E.hijri_month_table(spark))
    h = wh.history()
    return V.load_report(docs, h.versions, h.links).select(*REPORT)
