"""Dashboard measures and audits over the star schema and history."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lawtrail.operators.history import History


def total_regulations(star: dict[str, DataFrame]) -> DataFrame:
    return star["dim_regulations"].agg(F.count(F.lit(1)).cast("long").alias("total_regulations"))


def status_distribution(star: dict[str, DataFrame]) -> DataFrame:
    """Regulations per current status (NULL its own group) and their share of all regulations."""
    counts = star["dim_regulations"].groupBy("status_en").agg(F.count(F.lit(1)).cast("long").alias("n"))
    # The per-status table has one row per distinct status, so the total is a tiny window.
    total = F.sum("n").over(Window.partitionBy())
    return counts.withColumn("share", F.col("n") / total)


def publication_trends(star: dict[str, DataFrame]) -> DataFrame:
    return star["dim_regulations"].groupBy(F.year("publication_date").alias("year")).agg(F.count(F.lit(1)).cast("long").alias("n"))


def article_counts(star: dict[str, DataFrame]) -> DataFrame:
    """Logical articles and revisions per regulation that has articles."""
    return star["dim_articles"].groupBy("regulation_id", "title_ar", "issue_date").agg(
        F.count_distinct("chapter_title_ar", "article_title_ar").cast("long").alias("articles"),
        F.count(F.lit(1)).cast("long").alias("revisions"),
    )


def regulation_register(star: dict[str, DataFrame]) -> DataFrame:
    counts = article_counts(star).select("regulation_id", "articles")
    return (
        star["dim_regulations"].join(counts, "regulation_id", "left")
        .select("title_ar", "issue_date", "publication_date", "effective_date", "status_en", "current_version",
                F.coalesce(F.col("articles"), F.lit(0)).cast("long").alias("articles"))
        .orderBy("title_ar", "issue_date")
    )


def _facts_by_month(star: dict[str, DataFrame]) -> DataFrame:
    cal = star["dim_date"].select("date_key", "year", "month")
    types = F.broadcast(star["dim_change_type"])  # three rows
    return star["fact_article_changes"].join(cal, "date_key", "left").join(types, "change_type_key", "left")


def change_monitoring(star: dict[str, DataFrame]) -> DataFrame:
    """Facts and distinct regulations per (year, month, change type)."""
    return _facts_by_month(star).groupBy("year", "month", "change_type").agg(
        F.count(F.lit(1)).cast("long").alias("changes"),
        F.count_distinct("regulation_id").cast("long").alias("regulations"),
    )


def approx_change_monitoring(star: dict[str, DataFrame], lg_k: int = 14) -> DataFrame:
    """As :func:`change_monitoring`, with a mergeable HLL sketch estimate of distinct regulations.

    DataSketches HLL keeps exact coupons while a group is small (so small
    counts come out exact) and has a relative standard error of about
    1.04 / sqrt(2**lg_k) (0.8% at lg_k = 14) once it switches to registers.
    Sketches combine before the shuffle, so no group's ids are collected.
    """
    return _facts_by_month(star).groupBy("year", "month", "change_type").agg(
        F.count(F.lit(1)).cast("long").alias("changes"),
        F.hll_sketch_estimate(F.hll_sketch_agg("regulation_id", lg_k)).cast("double").alias("regulations_estimate"),
    )


def commencement_audit(h: History) -> DataFrame:
    """Law versions per detected rule, extraction status and reason."""
    return h.extraction.groupBy("detected_rule", "status", "reason").agg(F.count(F.lit(1)).cast("long").alias("law_versions"))


def current_articles(h: History) -> DataFrame:
    """Articles of each law's highest version, with chapter and content."""
    top = h.versions.groupBy("law_id").agg(F.max_by("law_version_id", "version_number").alias("law_version_id"))
    contents = h.articles.select("article_id", "content_ar")  # before the links, which then need no reading of their own
    links = h.links.join(top, "law_version_id", "left_semi")
    return links.join(contents, "article_id").select(
        F.col("law_title_ar").alias("title_ar"), "issue_date", "version_number", "chapter_title_ar", "article_title_ar", "content_ar"
    )


def article_change_events(h: History) -> DataFrame:
    """Added, Updated and Deleted logical articles between each version v > 1 and version v - 1 of its law.

    ``hash`` is the revision that version v holds, or for a deleted article the one that v - 1 held.
    """
    law = ["law_id", F.col("law_title_ar").alias("title_ar"), "issue_date"]
    # Every link stands for its own version and, as the earlier state, for the next one.
    state = F.explode(F.array(F.struct(F.col("version_number").alias("v"), F.col("hash").alias("new"), F.lit(None).cast("string").alias("old")),
                              F.struct((F.col("version_number") + 1).alias("v"), F.lit(None).cast("string").alias("new"), F.col("hash").alias("old"))))
    pairs = h.links.select(*law, "chapter_title_ar", "article_title_ar", state.alias("s")).groupBy(
        "law_id", "title_ar", "issue_date", "chapter_title_ar", "article_title_ar", F.col("s.v").alias("version_number")
    ).agg(F.max("s.new").alias("_new"), F.max("s.old").alias("_old"))
    kind = (
        F.when(F.col("_old").isNull(), F.lit("Added"))
        .when(F.col("_new").isNull(), F.lit("Deleted"))
        .when(F.col("_new") != F.col("_old"), F.lit("Updated"))
    )
    changes = pairs.withColumn("change_type", kind).where("change_type is not null and version_number > 1")
    # The state after a law's last version is no change.
    return changes.join(h.versions.select("law_id", "version_number"), ["law_id", "version_number"], "left_semi").select(
        "law_id", "title_ar", "issue_date", "version_number", "chapter_title_ar", "article_title_ar", "change_type",
        F.coalesce("_new", "_old").alias("hash"),
    )
