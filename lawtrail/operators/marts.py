"""The star schema of regulation changes, built from the history tables.

Four dimensions (regulations, articles, calendar, change types) and one
factless fact table of article changes.  Every table is a full rebuild from
history; because history is append-only, the rebuild equals keyed upserts of
the new rows into the previous tables.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lawtrail.operators.history import UPDATED, History, Merge

CHANGE_TYPES = [(1, "Added"), (2, "Updated"), (3, "Deleted")]


def current_versions(versions: DataFrame) -> DataFrame:
    """Highest version of each law: law_id, current_version, law_version_id, effective_date, status_id.

    A grouped ``max_by`` (combined before the shuffle) rather than a window,
    so a law with very many versions costs one partial aggregate per task.
    """
    top = versions.groupBy("law_id").agg(
        F.max_by(F.struct("version_number", "law_version_id", "effective_date", "status_id"), F.col("version_number")).alias("v")
    )
    return top.select(
        "law_id",
        F.col("v.version_number").alias("current_version"),
        F.col("v.law_version_id").alias("current_version_id"),
        F.col("v.effective_date").alias("effective_date"),
        F.col("v.status_id").alias("status_id"),
    )


def dim_regulations(h: History | Merge) -> DataFrame:
    """regulation_id, title_ar, title_en, issue_date, publication_date, Hijri dates, current_version,
    effective_date, status_en, status_ar; laws without a version keep NULLs."""
    cur = current_versions(h.versions)
    st = h.statuses.select("status_id", "status_en", "status_ar")
    return (
        h.laws.join(cur, "law_id", "left")
        .join(st, "status_id", "left")
        .select(
            F.col("law_id").alias("regulation_id"),
            "title_ar", "title_en", "issue_date", "publication_date", "issue_date_hijri", "publication_date_hijri",
            "current_version", "effective_date", "status_en", "status_ar",
        )
    )


def dim_articles(h: History | Merge, contents: bool = True) -> DataFrame:
    """Every stored article revision with its chapter and regulation; of a merge, also without the ``contents``."""
    return (h.articles if contents else h.revisions).select(
        "article_id", "chapter_id", F.col("law_id").alias("regulation_id"), F.col("law_title_ar").alias("title_ar"), "issue_date",
        "chapter_title_ar", "chapter_title_en", F.col("title_ar").alias("article_title_ar"), F.col("title_en").alias("article_title_en"),
        *(["content_ar", "content_en"] if contents else []), "hash",
    )


def dim_date(h: History | Merge) -> DataFrame:
    """One row per day between the least and greatest issue or effective date (publication dates do not count)."""
    dates = h.laws.select(F.col("issue_date").alias("d")).unionByName(h.versions.select(F.col("effective_date").alias("d")))
    bounds = dates.agg(F.min("d").alias("lo"), F.max("d").alias("hi")).filter(F.col("lo").isNotNull())
    days = bounds.select(F.explode(F.sequence("lo", "hi", F.expr("INTERVAL 1 DAY"))).alias("full_date"))
    return days.select(
        F.date_format("full_date", "yyyyMMdd").cast("int").alias("date_key"),
        "full_date",
        F.year("full_date").alias("year"),
        F.month("full_date").alias("month"),
        F.rpad(F.date_format("full_date", "MMMM"), 9, " ").alias("month_name"),
        F.dayofmonth("full_date").alias("day"),
        F.rpad(F.date_format("full_date", "EEEE"), 9, " ").alias("weekday"),
    )


def dim_change_type(spark: SparkSession) -> DataFrame:
    """change_type_key, change_type: 1 Added, 2 Updated, 3 Deleted."""
    return spark.createDataFrame(CHANGE_TYPES, "change_type_key int, change_type string")


def _date_key(day: str):
    return F.date_format(day, "yyyyMMdd").cast("int").alias("date_key")


def fact_article_changes(h: History | Merge) -> DataFrame:
    """One Updated fact per changed article link, dated by its version's effective date.

    Carries ids (regulation_id, article_id, law_version_id) and natural keys.
    """
    return h.links.filter(F.col("is_changed")).select(
        F.col("law_id").alias("regulation_id"), "article_id", "law_version_id", F.col("law_title_ar").alias("title_ar"), "issue_date",
        "chapter_title_ar", "article_title_ar", "hash", "version_number", _date_key("effective_date"), F.lit(UPDATED).alias("change_type_key"),
    )


def fact_all_changes(h: History | Merge) -> DataFrame:
    """The Updated facts, and one fact for each article added or deleted from one version to the next.

    A deleted article has the revision the version before held, and the date of the version that left it out.
    """
    from lawtrail.operators.reports import article_change_events

    keys = {name: key for key, name in CHANGE_TYPES if key != UPDATED}
    key = F.coalesce(*[F.when(F.col("change_type") == name, F.lit(k)) for name, k in keys.items()])
    moved = article_change_events(h).where(F.col("change_type").isin(*keys)).withColumn("change_type_key", key)
    dates = h.versions.select("law_id", "version_number", "effective_date")
    moved = moved.join(dates, ["law_id", "version_number"]).withColumn("date_key", _date_key("effective_date"))
    columns = ["title_ar", "issue_date", "chapter_title_ar", "article_title_ar", "hash", "version_number", "date_key", "change_type_key"]
    return fact_article_changes(h).select(*columns).unionByName(moved.select(*columns))


STAR_TABLES = ["dim_regulations", "dim_articles", "dim_date", "dim_change_type", "fact_article_changes"]


class Star(dict):
    """The star schema of a history, by table name; a table is planned when it is first asked for.

    Measures and checks read no article's content; for them, a merge's ``dim_articles`` can do without ``contents``.
    """

    def __init__(self, spark: SparkSession, history: History | Merge, contents: bool = True):
        super().__init__()
        self.spark, self.history, self.contents = spark, history, contents

    def __missing__(self, name: str) -> DataFrame:
        build = {"dim_regulations": dim_regulations, "dim_articles": partial(dim_articles, contents=self.contents), "dim_date": dim_date,
                 "fact_article_changes": fact_article_changes}
        self[name] = dim_change_type(self.spark) if name == "dim_change_type" else build[name](self.history)
        return self[name]


def build_star(spark: SparkSession, h: History | Merge) -> dict[str, DataFrame]:
    star = Star(spark, h)
    return {name: star[name] for name in STAR_TABLES}
