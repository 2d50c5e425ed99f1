"""Integrity checks of the star schema and its reconciliation with history.

Each check is one small aggregate; the anti joins against dimensions are
ordinary joins that AQE may turn into broadcasts once it has measured the
dimension, never a broadcast of a table whose size grows unchecked.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lawtrail.operators.marts import STAR_TABLES, UPDATED


def side_by_side(*one_row_frames: DataFrame) -> DataFrame:
    """Columns of several one-row aggregates in one row (an equi-join on a constant key, each side one row)."""
    keyed = [df.withColumn("_one", F.lit(1)) for df in one_row_frames]
    return reduce(lambda a, b: a.join(F.broadcast(b), "_one"), keyed).drop("_one")


def table_row_counts(spark: SparkSession, star: dict[str, DataFrame]) -> DataFrame:
    """table_name, row_count for the five star-schema tables (0 for an empty table)."""
    parts = [star[name].agg(F.count(F.lit(1)).cast("long").alias("row_count")).select(F.lit(name).alias("table_name"), "row_count")
             for name in STAR_TABLES]
    return reduce(DataFrame.unionByName, parts)


def duplicate_keys(star: dict[str, DataFrame]) -> DataFrame:
    """Rows minus distinct non-NULL keys, for regulations and for articles."""
    reg = star["dim_regulations"].agg((F.count(F.lit(1)) - F.count_distinct("regulation_id")).cast("long").alias("duplicate_regulations"))
    art = star["dim_articles"].agg((F.count(F.lit(1)) - F.count_distinct("article_id")).cast("long").alias("duplicate_articles"))
    return side_by_side(reg, art)


def orphan_articles(star: dict[str, DataFrame]) -> DataFrame:
    """Article rows whose regulation is NULL or missing from the regulation dimension."""
    regs = star["dim_regulations"].select("regulation_id").filter(F.col("regulation_id").isNotNull()).distinct()
    orphans = star["dim_articles"].join(regs, "regulation_id", "left_anti")
    return orphans.agg(F.count(F.lit(1)).cast("long").alias("orphan_articles"))


def missing_current_version(star: dict[str, DataFrame]) -> DataFrame:
    return star["dim_regulations"].agg(F.count_if(F.col("current_version").isNull()).cast("long").alias("missing_current_version"))


def orphan_facts(star: dict[str, DataFrame]) -> DataFrame:
    """Facts whose regulation, and facts whose article, matches no dimension row."""
    fact = star["fact_article_changes"]
    regs = star["dim_regulations"].select("regulation_id").distinct()
    arts = star["dim_articles"].select("article_id").distinct()
    a = fact.join(regs, "regulation_id", "left_anti").agg(F.count(F.lit(1)).cast("long").alias("orphan_fact_regulations"))
    b = fact.join(arts, "article_id", "left_anti").agg(F.count(F.lit(1)).cast("long").alias("orphan_fact_articles"))
    return side_by_side(a, b)


def invalid_fact_dates(star: dict[str, DataFrame]) -> DataFrame:
    """Facts with a non-NULL date key missing from the calendar."""
    cal = star["dim_date"].select("date_key")
    bad = star["fact_article_changes"].filter(F.col("date_key").isNotNull()).join(cal, "date_key", "left_anti")
    return bad.agg(F.count(F.lit(1)).cast("long").alias("invalid_fact_dates"))


FACT_EVENT = ["regulation_id", "article_id", "law_version_id", "change_type_key"]


def duplicate_fact_events(star: dict[str, DataFrame]) -> DataFrame:
    """Fact events (regulation, article, version, type; NULLs equal) recorded more than once."""
    return (
        star["fact_article_changes"].groupBy(*FACT_EVENT)
        .agg(F.count(F.lit(1)).cast("long").alias("occurrences"))
        .filter(F.col("occurrences") > 1)
    )


def reconcile_changes(links: DataFrame, star: dict[str, DataFrame]) -> DataFrame:
    """Changed article links in history against Updated facts."""
    s = links.agg(F.count_if(F.col("is_changed")).cast("long").alias("silver_changed_articles"))
    g = star["fact_article_changes"].agg(F.count_if(F.col("change_type_key") == UPDATED).cast("long").alias("gold_updated_articles"))
    return side_by_side(s, g)


def change_report(star: dict[str, DataFrame]) -> DataFrame:
    """Every change with regulation and article titles, version and change type, ordered for reading."""
    types = F.broadcast(star["dim_change_type"])  # three rows
    named = star["fact_article_changes"].withColumnsRenamed({"title_ar": "regulation", "article_title_ar": "article"}).join(types, "change_type_key")
    return named.select("regulation", "article", "version_number", "change_type", "date_key", "article_id", "law_version_id").orderBy(
        "regulation", "article", "version_number"
    )


def check_article_links(links: DataFrame, articles: DataFrame, chapters: DataFrame, versions: DataFrame) -> DataFrame:
    """Links whose revision or version is missing, or whose revision's chapter is of another law."""
    l = links.select("article_id", "law_version_id")
    art_law = articles.select("article_id", "chapter_id").join(chapters.select("chapter_id", F.col("law_id").alias("_a_law")), "chapter_id", "left")
    ver = versions.select("law_version_id", F.col("law_id").alias("_v_law"))
    j = l.join(art_law.select("article_id", "_a_law", F.lit(True).alias("_has_a")), "article_id", "left").join(
        ver.withColumn("_has_v", F.lit(True)), "law_version_id", "left"
    )
    missing_a = j.filter(F.col("_has_a").isNull()).select("article_id", "law_version_id", F.lit("MISSING_ARTICLE").alias("violation"))
    missing_v = j.filter(F.col("_has_v").isNull()).select("article_id", "law_version_id", F.lit("MISSING_VERSION").alias("violation"))
    mismatch = j.filter(F.col("_has_a") & F.col("_has_v") & ~F.col("_a_law").eqNullSafe(F.col("_v_law"))).select(
        "article_id", "law_version_id", F.lit("LAW_MISMATCH").alias("violation")
    )
    return missing_a.unionByName(missing_v).unionByName(mismatch)


def validate_gold(spark: SparkSession, star: dict[str, DataFrame], links: DataFrame) -> DataFrame:
    """All checks as rows of (check_name, value): 15 rows."""
    counts = table_row_counts(spark, star).select(F.concat(F.lit("rows_"), F.col("table_name")).alias("check_name"), F.col("row_count").alias("value"))

    def melt(df: DataFrame) -> DataFrame:
        return df.select(F.explode(F.array(*[F.struct(F.lit(c).alias("check_name"), F.col(c).cast("long").alias("value")) for c in df.columns])).alias("kv")).select("kv.*")

    parts = [
        counts,
        melt(duplicate_keys(star)),
        melt(orphan_articles(star)),
        melt(missing_current_version(star)),
        melt(orphan_facts(star)),
        melt(invalid_fact_dates(star)),
        duplicate_fact_events(star).agg(F.count(F.lit(1)).cast("long").alias("duplicate_fact_events")).transform(melt),
        melt(reconcile_changes(links, star)),
    ]
    return reduce(DataFrame.unionByName, parts)
