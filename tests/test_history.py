import datetime

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F

from lawtrail.operators import history as V
from lawtrail.operators import commencement as E
from lawtrail.operators import marts as G
from lawtrail.operators import quality as Q
from lawtrail.plans.silver import Warehouse, backfill, load, steps_of
from lawtrail.streaming.feed import run_to_end

# Invented laws for the tests: a header plus numbered articles.
SOURCE = ("s1", "National Legislation Bureau")


def law(title, articles, views="10", status="ساري"):
    head = (f"عدد مرات التصفح\n{views}\nالاسم\n{title}\nتاريخ الإصدار\n1445/01/01 هـ  الموافق : 19/07/2023 مـ\n"
            f"تاريخ النشر\n1445/01/05 هـ  الموافق : 23/07/2023 مـ\nالحالة\n{status}\n")
    names = ["الأولى", "الثانية", "الثالثة", "الرابعة"]
    body = "".join(f"المادة {names[i]}:\n{a}\n" for i, a in enumerate(articles))
    return head + body + "يعمل به من تاريخ نشره\n"


def landings(spark, rows):
    data = [(f"{d}/{doc}/raw.txt", t, f"{d} 01:00:00") for d, doc, t in rows]
    return spark.createDataFrame(data, "raw_object_key string, text string, landed_at string").withColumn(
        "landed_at", F.col("landed_at").cast("timestamp")).withColumn("collected_at", F.to_date(F.substring("raw_object_key", 1, 10)))


SOURCES = ([SOURCE], "id string, name_en string")


def build(spark, rows):
    from lawtrail.sources.snapshots import scan_snapshots

    objs = scan_snapshots(landings(spark, rows))
    docs = V.prepare_docs(objs, spark.createDataFrame(*SOURCES), E.hijri_month_table(spark))
    return V.Merge(V.History.empty(spark), docs, objs)


DAYS = [
    ("2025-01-01", "aa", law("نظام أ", ["نص 1", "نص 2"], "1")),
    ("2025-01-02", "bb", law("نظام أ", ["نص 1", "نص 2 معدل", "نص 3"], "2")),   # same law, new document id
    ("2025-01-03", "aa", law("نظام أ", ["نص 1", "نص 2"], "1")),                # back to the first text
    ("2025-01-01", "cc", law("نظام ب", ["أ"])),
    ("2025-01-01", "dd", "صفحة خطأ"),
]


def test_versions_and_changes(spark):
    h = build(spark, DAYS)
    laws = {r["title_ar"] for r in h.laws.collect()}
    assert laws == {"نظام أ", "نظام ب"}
    v = {(r["version_number"], r["raw_object_key"]) for r in h.versions.join(h.laws, "law_id").filter(F.col("title_ar") == "نظام أ").collect()}
    assert v == {(1, "2025-01-01/aa/raw.txt"), (2, "2025-01-02/bb/raw.txt")}
    changed = h.links.filter("is_changed").select("article_title_ar", "version_number").collect()
    assert [(r[0], r[1]) for r in changed] == [("المادة الثانية", 2)]
    star = G.build_star(spark, h)
    reg = star["dim_regulations"].filter(F.col("title_ar") == "نظام أ").first()
    assert reg["current_version"] == 2 and str(reg["effective_date"]) == "2023-07-23"
    assert star["fact_article_changes"].count() == 1
    checks = {r[0]: r[1] for r in Q.validate_gold(spark, star, h.links).collect()}
    assert checks["duplicate_regulations"] == 0 and checks["orphan_articles"] == 0 and checks["invalid_fact_dates"] == 0
    assert checks["silver_changed_articles"] == checks["gold_updated_articles"] == 1
    assert Q.check_article_links(h.links, h.articles, h.chapters, h.versions).count() == 0


def test_planted_faults_are_caught(spark):
    h = build(spark, DAYS)
    star = G.build_star(spark, h)
    dup = star["fact_article_changes"].unionByName(star["fact_article_changes"])
    bad = dict(star, fact_article_changes=dup.withColumn("date_key", F.lit(19000101)))
    assert Q.duplicate_fact_events(bad).count() == 1
    assert Q.invalid_fact_dates(bad).first()[0] == 2
    orphan = dict(star, dim_regulations=star["dim_regulations"].limit(0))
    assert Q.orphan_articles(orphan).first()[0] == star["dim_articles"].count()
    links = h.links.withColumn("article_id", F.lit("missing"))
    assert {r[2] for r in Q.check_article_links(links, h.articles, h.chapters, h.versions).collect()} == {"MISSING_ARTICLE"}


HISTORY = {
    "statuses": ["status_ar", "status_en"], "laws": ["title_ar", "issue_date", "collected_at"],
    "versions": ["law_version_id", "version_number", "status_ar", "raw_object_key"],
    "extraction": ["law_version_id", "status", "detected_rule"], "chapters": ["chapter_id", "title_ar"],
    "articles": ["article_id", "content_ar"], "links": ["article_id", "law_version_id", "is_changed"],
    "facts": ["title_ar", "article_title_ar", "version_number", "date_key"],
}


def rows_of(history, tables=HISTORY):
    return {t: sorted(tuple(r) for r in getattr(history, t).select(*c).collect()) for t, c in tables.items()}


def test_days_one_by_one_equal_one_batch_and_reruns_write_nothing(spark, tmp_path):
    sources, objs = spark.createDataFrame(*SOURCES), landings(spark, DAYS)
    whole = rows_of(build(spark, DAYS))
    wh = Warehouse(spark, str(tmp_path / "daily"))
    added = {}
    for d in ["2025-01-01", "2025-01-02", "2025-01-03"]:
        added |= {r.raw_object_key: r for r in load(spark, wh, objs, sources, date=d).collect()}
    assert rows_of(wh.history()) == whole
    second = added["2025-01-02/bb/raw.txt"]
    assert (second.new_version, second.version_number, second.articles, second.changed_articles) == (True, 2, 3, 1)
    assert not added["2025-01-03/aa/raw.txt"].new_version and added["2025-01-01/dd/raw.txt"].new_version is None

    before = wh.committed()
    assert [r.reject_reason for r in load(spark, wh, objs, sources).collect()] == ["MISSING_FIELDS"]
    assert Warehouse(spark, wh.root).committed() == before and wh.ledger().count() == 4
    assert wh.read_table("quarantine").count() == 1


def test_a_stopped_backfill_resumes_where_it_ended(spark, tmp_path, monkeypatch):
    sources, objs = spark.createDataFrame(*SOURCES), landings(spark, DAYS)
    wh, mark, marked = Warehouse(spark, str(tmp_path / "backfill")), DataFrameWriter.text, []

    def stops_at_the_second(self, path, *args):  # its rows are written, its marker is not
        if marked:
            raise InterruptedError
        marked.append(mark(self, path, *args))

    with monkeypatch.context() as m, pytest.raises(InterruptedError):
        m.setattr(DataFrameWriter, "text", stops_at_the_second)
        backfill(spark, wh, objs, sources, step_objects=1)
    wh = Warehouse(spark, wh.root)
    assert len(wh.committed()) == 1
    backfill(spark, wh, objs, sources, step_objects=1)
    assert len(wh.committed()) == 3 and rows_of(wh.history()) == rows_of(build(spark, DAYS))


def test_collection_dates_are_grouped_by_their_objects():
    dates = [("a", 3), ("b", 3), ("c", 9), ("d", 1)]
    assert steps_of(dates, 6) == [("a", "b"), ("c", "c"), ("d", "d")]
    assert steps_of(dates, 100) == [("a", "d")] and steps_of([]) == []


LANDED = [  # in landing order: the first landing of a key counts, also when it is an error page
    ("2025-01-02", "bb", law("نظام أ", ["نص 1", "نص 2 معدل", "نص 3"], "2")),
    ("2025-01-05", "ee", "صفحة خطأ"),
    ("2025-01-01", "aa", law("نظام أ", ["نص 1", "نص 2"], "1")),  # late: the higher number
    ("2025-01-05", "ee", law("نظام ج", ["نص"])),
    ("2025-01-02", "bb", law("نظام أ", ["نص آخر"], "2")),
    ("2025-01-06", "aa", law("نظام أ", ["نص 1 معدل", "نص 2"], "3")),
]


@pytest.mark.parametrize("batches", [1, 3])
def test_streamed_history_follows_the_order_of_landing(spark, tmp_path, batches):
    sources = spark.createDataFrame(*SOURCES)
    landed = landings(spark, LANDED).drop("landed_at").withColumns({"document_id": F.split_part("raw_object_key", F.lit("/"), F.lit(2))}).collect()
    wh, each = Warehouse(spark, str(tmp_path / "history")), len(LANDED) // batches
    for start in range(0, len(LANDED), each):
        rows = [(*r, datetime.datetime(2025, 2, 1, start + i)) for i, r in enumerate(landed[start : start + each])]
        arrived = spark.createDataFrame(rows, "raw_object_key string, text string, collected_at date, document_id string, landed_at timestamp")
        arrived.coalesce(1).write.mode("append").parquet(str(tmp_path / "landed"))
        run_to_end(spark, str(tmp_path / "landed"), sources, wh, str(tmp_path / "consumed"))
    found = {(r.raw_object_key, r.version_number) for r in wh.history().versions.collect()}
    assert found == {("2025-01-02/bb/raw.txt", 1), ("2025-01-01/aa/raw.txt", 2), ("2025-01-06/aa/raw.txt", 3)}
    facts = [(r.article_title_ar, r.version_number) for r in wh.read_table("facts").collect()]
    assert sorted(facts) == [("المادة الأولى", 3), ("المادة الثانية", 2)]


def test_article_contents_are_carried_only_for_tables_that_hold_them(spark):
    h = build(spark, DAYS)
    assert h.links.count() and "content_ar" not in h._held.columns
    columns = h.revisions.columns
    assert "content_ar" not in columns and sorted(h.revisions.collect()) == sorted(h.articles.select(columns).collect())
