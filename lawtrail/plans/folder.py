"""Jobs over a folder of raw tables.

Each public function takes a session and a folder holding the raw Parquet
tables (``snapshots``, ``sources``, ``processed_objects``, ``law_pages``,
``listing_pages``, ``attachments``) and returns one result DataFrame.  They
wire the operators of :mod:`lawtrail.operators` to the tables; the operators
themselves take and return DataFrames and know nothing of folders.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lawtrail.operators import commencement as E
from lawtrail.operators import documents as D
from lawtrail.operators import history as V
from lawtrail.operators import marts as G
from lawtrail.operators import portal as O
from lawtrail.operators import quality as Q
from lawtrail.operators import redlines
from lawtrail.operators import references
from lawtrail.operators import reports as R
from lawtrail.operators import timeline as T
from lawtrail.session import new_scratch_dir, written
from lawtrail.sources import snapshots as S

KEY = "raw_object_key"


def _t(spark: SparkSession, root: str, name: str) -> DataFrame:
    return S.read_table(spark, root, name)


def objects(spark: SparkSession, root: str, date: str | None = None) -> DataFrame:
    """Snapshot objects (latest landing per key) of the folder's store."""
    return S.scan_snapshots(_t(spark, root, "snapshots"), date)


def prepared(spark: SparkSession, root: str, dated: bool = True) -> DataFrame:
    """Every object validated, with header, status, fingerprint and law, and with its effective date if ``dated``."""
    return V.prepare_docs(objects(spark, root), _t(spark, root, "sources"), E.hijri_month_table(spark) if dated else None)


def valid_objects(spark: SparkSession, root: str, dated: bool = False) -> DataFrame:
    return prepared(spark, root, dated).filter(F.col("loaded"))


def history(spark: SparkSession, root: str) -> V.Merge:
    """History of all objects in one batch, from empty tables (ledger ignored); each table is planned when it is asked for."""
    return V.Merge(V.History.empty(spark), prepared(spark, root), objects(spark, root))


def shared_history(spark: SparkSession, root: str) -> V.Merge:
    """As :func:`history`, for results that need several of its tables: headers are read once and written without the texts."""
    return V.Merge(V.History.empty(spark), written(prepared(spark, root).drop("text"), "objects"), objects(spark, root))


def star(spark: SparkSession, root: str, contents: bool = False) -> G.Star:
    return G.Star(spark, shared_history(spark, root), contents)


def _by_law(df: DataFrame, *columns: str | Column) -> DataFrame:
    """The columns named, after the law's title and issue date."""
    return df.select(F.col("law_title_ar").alias("title_ar"), "issue_date", *columns)


# ---------------------------------------------------------------------------
# Snapshot store
# ---------------------------------------------------------------------------


def scan_snapshots(spark: SparkSession, root: str, date: str | None = None) -> DataFrame:
    return objects(spark, root, date).select(*S.SNAPSHOT_COLUMNS)


def duplicate_landings(spark: SparkSession, root: str) -> DataFrame:
    return S.duplicate_landings(_t(spark, root, "snapshots"))


def pending_snapshots(spark: SparkSession, root: str) -> DataFrame:
    return S.pending_snapshots(objects(spark, root), _t(spark, root, "processed_objects")).select(*S.SNAPSHOT_COLUMNS)


def upsert_table(spark: SparkSession, root: str, mode: str = "keep") -> DataFrame:
    """The ledger upserted with every object keyed by its landing time."""
    target = _t(spark, root, "processed_objects").select(KEY, "processed_at")
    incoming = objects(spark, root).select(KEY, F.col("landed_at").alias("processed_at"))
    return S.upsert_table(target, incoming, [KEY], mode, ["processed_at"])


# ---------------------------------------------------------------------------
# Structuring documents
# ---------------------------------------------------------------------------


def validate_snapshots(spark: SparkSession, root: str) -> DataFrame:
    return D.validate_snapshots(objects(spark, root))


def _int_number(df: DataFrame) -> DataFrame:
    """``number`` as an int; NULL for those that are none."""
    return df.withColumn("number", F.col("number").try_cast("int"))


def _valid_text(spark: SparkSession, root: str) -> DataFrame:
    return valid_objects(spark, root).select(KEY, "text")


def extract_headers(spark: SparkSession, root: str) -> DataFrame:
    """Header fields of objects that pass validation; unreadable headers carry HEADER_UNREADABLE."""
    objs = objects(spark, root)
    valid = objs.filter(D.reject_reason_col(F.col("text")).isNull())
    h = D.with_headers(valid).withColumn("collected_at", D.key_date(F.col(KEY)))
    ok = F.col("header_reject").isNull()
    return h.select(
        KEY,
        *[F.when(ok, F.col(c)).alias(c) for c in ["title_ar", "issue_date", "issue_date_hijri", "publication_date", "publication_date_hijri"]],
        "collected_at",
        F.col("header_reject").alias("reject_reason"),
    )


def extract_statuses(spark: SparkSession, root: str) -> DataFrame:
    objs = objects(spark, root)
    return D.extract_statuses(objs.filter(D.reject_reason_col(F.col("text")).isNull()))


def reject_report(spark: SparkSession, root: str) -> DataFrame:
    docs = prepared(spark, root, dated=False)
    return docs.filter(F.col("reject_reason").isNotNull()).groupBy("reject_reason").agg(F.count(F.lit(1)).cast("long").alias("objects"))


def fingerprint_texts(spark: SparkSession, root: str) -> DataFrame:
    return D.fingerprint_texts(objects(spark, root))


def normalize_corpus(spark: SparkSession, root: str) -> DataFrame:
    return D.normalize_corpus(objects(spark, root))


def find_chapters(spark: SparkSession, root: str) -> DataFrame:
    return _int_number(D.find_chapters(_valid_text(spark, root)))


def dedupe_chapters(spark: SparkSession, root: str) -> DataFrame:
    return D.dedupe_chapters(D.find_chapters(_valid_text(spark, root)))


def segment_articles(spark: SparkSession, root: str) -> DataFrame:
    return _int_number(D.segment_articles(_valid_text(spark, root)))


def drop_repeated_index(spark: SparkSession, root: str) -> DataFrame:
    return _int_number(D.kept_sections(_valid_text(spark, root)))


def resolve_amendments(spark: SparkSession, root: str) -> DataFrame:
    return _int_number(D.resolve_amendments(D.kept_sections(_valid_text(spark, root))))


def clean_articles(spark: SparkSession, root: str) -> DataFrame:
    return _int_number(D.clean_articles(D.resolve_amendments(D.kept_sections(_valid_text(spark, root)))))


def assign_chapters(spark: SparkSession, root: str) -> DataFrame:
    arts = _int_number(D.parse_articles(_valid_text(spark, root)))
    return arts.select(KEY, "number", "title_ar", "chapter_title_ar")


def complete_articles(spark: SparkSession, root: str) -> DataFrame:
    """Article texts of every valid object, read without the losses of :func:`clean_articles`."""
    laws = valid_objects(spark, root).select(KEY, "title_ar", "issue_date")
    articles = D.complete_articles(_valid_text(spark, root)).drop("title_ar")
    return articles.join(laws, KEY).select(KEY, "title_ar", "issue_date", "chapter_title_ar", "number", "content_ar")


def masked_law_versions(spark: SparkSession, root: str) -> DataFrame:
    """Versions per law by full-text fingerprint and by one that ignores the view-counter line."""
    from lawtrail.functions.patterns import VIEW_COUNTER_LABEL
    from lawtrail.functions.text import fingerprint

    valid = valid_objects(spark, root)
    t = F.regexp_replace(F.col("text"), "\r\n?", "\n")
    masked = F.regexp_replace(t, f"(?m)(^{VIEW_COUNTER_LABEL}[ \\t\\r]*\\n)[^\\n]*(\\n|\\z)", "$1")
    return valid.select("title_ar", "issue_date", "hash", fingerprint(masked).alias("_masked")).groupBy("title_ar", "issue_date").agg(
        F.count_distinct("hash").cast("long").alias("versions"), F.count_distinct("_masked").cast("long").alias("masked_versions")
    )


# ---------------------------------------------------------------------------
# Effective dates
# ---------------------------------------------------------------------------


def classify_commencement(spark: SparkSession, root: str) -> DataFrame:
    return E.classify_commencement(_valid_text(spark, root))


def resolve_durations(spark: SparkSession, root: str) -> DataFrame:
    return E.resolve_durations(E.classify_commencement(_valid_text(spark, root)))


def convert_hijri_dates(spark: SparkSession, root: str) -> DataFrame:
    c = E.classify_commencement(_valid_text(spark, root)).filter(F.col("rule") == "EXPLICIT_HIJRI_DATE")
    out = E.convert_hijri_dates(c, E.hijri_month_table(spark))
    return out.select(KEY, "hijri_year", "hijri_month", "hijri_day", "gregorian_date")


def effective_dates(spark: SparkSession, root: str) -> DataFrame:
    return valid_objects(spark, root, dated=True).select(
        KEY, "effective_date", F.col("ext_status").alias("status"), F.col("ext_reason").alias("reason"), "rule"
    )


def dependent_effective_dates(spark: SparkSession, root: str) -> DataFrame:
    """When laws take effect that wait for another law, found by following the chain of laws to a date."""
    columns = ["collected_at", KEY, "publication_date", "rule", "duration_text", "ext_status", "effective_date"]
    newest = valid_objects(spark, root, dated=True).groupBy("title_ar", "issue_date").agg(F.max(F.struct(*columns)).alias("newest"))
    newest = written(newest.select("title_ar", "issue_date", "newest.*"), "newest")
    return references.dependent_effective_dates(newest.join(objects(spark, root).select(KEY, "text"), KEY))


# ---------------------------------------------------------------------------
# History
# ---------------------------------------------------------------------------


def attach_source(spark: SparkSession, root: str) -> DataFrame:
    return valid_objects(spark, root).select(KEY, "source_id")


def merge_statuses(spark: SparkSession, root: str) -> DataFrame:
    return history(spark, root).statuses.select("status_ar", "status_en")


def merge_laws(spark: SparkSession, root: str) -> DataFrame:
    return history(spark, root).laws.drop("law_id", "batch")


def version_laws(spark: SparkSession, root: str) -> DataFrame:
    return _by_law(history(spark, root).versions, "hash", "version_number", "is_changed", KEY, "collected_at", "effective_date", "status_ar")


def merge_extraction_status(spark: SparkSession, root: str) -> DataFrame:
    return _by_law(history(spark, root).extraction, "hash", "field_name", "status", "reason", "detected_rule")


def merge_chapters(spark: SparkSession, root: str) -> DataFrame:
    ch = history(spark, root).chapters
    return _by_law(ch, F.col("title_ar").alias("chapter_title_ar"), F.col("title_en").alias("chapter_title_en"))


def merge_article_revisions(spark: SparkSession, root: str) -> DataFrame:
    return _by_law(
        history(spark, root).articles, "chapter_title_ar", F.col("title_ar").alias("article_title_ar"), "hash", "content_ar", "title_en", "content_en")


def version_articles(spark: SparkSession, root: str) -> DataFrame:
    h = shared_history(spark, root)
    links = h.links.join(h.versions.select("law_version_id", "status_ar"), "law_version_id")
    return _by_law(links, "version_number", "chapter_title_ar", "article_title_ar", "hash", "status_ar", "is_changed")


def check_article_links(spark: SparkSession, root: str) -> DataFrame:
    h = shared_history(spark, root)
    return Q.check_article_links(h.links, h.revisions, h.chapters, h.versions)


def commencement_audit(spark: SparkSession, root: str) -> DataFrame:
    return R.commencement_audit(history(spark, root))


def current_articles(spark: SparkSession, root: str) -> DataFrame:
    return R.current_articles(shared_history(spark, root))


def article_change_events(spark: SparkSession, root: str) -> DataFrame:
    return R.article_change_events(shared_history(spark, root)).drop("law_id", "hash")


# ---------------------------------------------------------------------------
# Star schema, checks and measures
# ---------------------------------------------------------------------------


def dim_regulations(spark: SparkSession, root: str) -> DataFrame:
    return star(spark, root)["dim_regulations"].drop("regulation_id")


def dim_articles(spark: SparkSession, root: str) -> DataFrame:
    return star(spark, root, contents=True)["dim_articles"].select(
        "title_ar", "issue_date", "chapter_title_ar", "chapter_title_en", "article_title_ar", "article_title_en",
        "content_ar", "content_en", "hash",
    )


def dim_date(spark: SparkSession, root: str) -> DataFrame:
    return star(spark, root)["dim_date"]


FACT_COLUMNS = ["title_ar", "issue_date", "chapter_title_ar", "article_title_ar", "hash", "version_number", "date_key", "change_type_key"]


def fact_article_changes(spark: SparkSession, root: str) -> DataFrame:
    return star(spark, root)["fact_article_changes"].select(*FACT_COLUMNS)


def fact_all_changes(spark: SparkSession, root: str) -> DataFrame:
    """Facts of added and deleted articles beside the updated ones."""
    return G.fact_all_changes(shared_history(spark, root)).select(*FACT_COLUMNS)


def table_row_counts(spark: SparkSession, root: str) -> DataFrame:
    return Q.table_row_counts(spark, star(spark, root))


def duplicate_keys(spark: SparkSession, root: str) -> DataFrame:
    return Q.duplicate_keys(star(spark, root))


def orphan_articles(spark: SparkSession, root: str) -> DataFrame:
    return Q.orphan_articles(star(spark, root))


def missing_current_version(spark: SparkSession, root: str) -> DataFrame:
    return Q.missing_current_version(star(spark, root))


def orphan_facts(spark: SparkSession, root: str) -> DataFrame:
    return Q.orphan_facts(star(spark, root))


def invalid_fact_dates(spark: SparkSession, root: str) -> DataFrame:
    return Q.invalid_fact_dates(star(spark, root))


def duplicate_fact_events(spark: SparkSession, root: str) -> DataFrame:
    return Q.duplicate_fact_events(star(spark, root))


def reconcile_changes(spark: SparkSession, root: str) -> DataFrame:
    s = star(spark, root)
    return Q.reconcile_changes(s.history.links, s)


def change_report(spark: SparkSession, root: str) -> DataFrame:
    return Q.change_report(star(spark, root))


def validate_gold(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """The star schema's check report, also written to the new folder ``out`` if one is named."""
    s = star(spark, root)
    report = Q.validate_gold(spark, s, s.history.links)
    if out:
        report.coalesce(1).write.option("header", True).csv(out)
    return report


def total_regulations(spark: SparkSession, root: str) -> DataFrame:
    return R.total_regulations(star(spark, root))


def status_distribution(spark: SparkSession, root: str) -> DataFrame:
    return R.status_distribution(star(spark, root))


def publication_trends(spark: SparkSession, root: str) -> DataFrame:
    return R.publication_trends(star(spark, root))


def article_counts(spark: SparkSession, root: str) -> DataFrame:
    return R.article_counts(star(spark, root)).drop("regulation_id")


def regulation_register(spark: SparkSession, root: str) -> DataFrame:
    return R.regulation_register(star(spark, root))


def change_monitoring(spark: SparkSession, root: str) -> DataFrame:
    return R.change_monitoring(star(spark, root))


def approx_change_monitoring(spark: SparkSession, root: str) -> DataFrame:
    return R.approx_change_monitoring(star(spark, root))


def today_in_riyadh() -> str:
    """The current date in Asia/Riyadh (UTC+3, no daylight saving)."""
    return (_dt.datetime.now(_dt.timezone.utc) + _dt.timedelta(hours=3)).date().isoformat()


# ---------------------------------------------------------------------------
# Timelines and audits over all objects
# ---------------------------------------------------------------------------


def late_snapshots(spark: SparkSession, root: str) -> DataFrame:
    """Objects that landed after an object of the same law with a later collection date had landed."""
    return T.late_objects(valid_objects(spark, root))


def _articles_of(spark: SparkSession, root: str, keys: DataFrame) -> DataFrame:
    """Articles of the objects with these keys."""
    return T.article_rows(objects(spark, root).select(KEY, "text").join(keys, KEY, "left_semi"))


def article_history(spark: SparkSession, root: str) -> DataFrame:
    """Every (logical article, content) seen in any valid object, with first/last collection date and object count."""
    docs = written(valid_objects(spark, root).select(KEY, "title_ar", "issue_date", "collected_at"), "objects")
    return T.article_history(_articles_of(spark, root, docs), docs)


CHANGE_WINDOW = ("2025-12-31", "2026-12-31")


def changes_between_dates(spark: SparkSession, root: str, d1: str = CHANGE_WINDOW[0], d2: str = CHANGE_WINDOW[1]) -> DataFrame:
    """Articles added, deleted or reworded between each law's state at ``d1`` and at ``d2``."""
    states = written(T.states_at(valid_objects(spark, root), d1, d2), "states").where("not key <=> previous")
    keys = states.select(F.explode(F.array("key", "previous")).alias(KEY))
    changes = T.compare_articles(states, _articles_of(spark, root, keys), T.LAW).where("change_type is not null")
    return changes.select(*T.LOGICAL, "change_type")


def _daily(spark: SparkSession, root: str) -> tuple[DataFrame, DataFrame]:
    states = written(T.daily_states(valid_objects(spark, root)), "states")
    return states, _articles_of(spark, root, states.select(F.col("key").alias(KEY)))


def article_change_feed_by_day(spark: SparkSession, root: str) -> DataFrame:
    """Every article added, updated or deleted on each collection day, with the old and new wording."""
    return T.daily_changes(*_daily(spark, root))


def article_redlines(spark: SparkSession, root: str) -> DataFrame:
    """Word by word, what changed in every article that was reworded from one collection day to the next."""
    return redlines.article_redlines(article_change_feed_by_day(spark, root))


def law_timeline(spark: SparkSession, root: str) -> DataFrame:
    """The periods in which each law's articles and status stood unchanged."""
    return T.law_periods(*_daily(spark, root))


# ---------------------------------------------------------------------------
# Portal
# ---------------------------------------------------------------------------


def _law_documents(spark: SparkSession, root: str) -> DataFrame:
    newest = written(O.newest_objects(valid_objects(spark, root, dated=True)), "newest")
    texts = objects(spark, root).select(KEY, "text").join(newest.select(KEY), KEY, "left_semi")
    return written(O.law_documents(newest, texts), "documents")


def publish_law_documents(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Each law's newest text as one nested document, also written as JSON lines to ``out`` (or the scratch folder)."""
    documents = _law_documents(spark, root)
    documents.write.json(f"{out or new_scratch_dir(spark, 'published')}/documents")
    return documents


# Objections before the administrative court, keeping records, suspending a decision.
PHRASES = ["التظلم أمام المحكمة الإدارية", "حفظ السجلات", "تعليق تنفيذ القرار"]


def search_articles(spark: SparkSession, root: str, phrases: list[str] = PHRASES, k: int = 10) -> DataFrame:
    """The most relevant current articles for each phrase."""
    return O.search_articles(_law_documents(spark, root), phrases, k)
