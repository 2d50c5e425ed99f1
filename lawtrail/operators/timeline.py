"""Timelines over collection and landing dates: late objects, article histories, changes between dates."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lawtrail.functions.text import fingerprint
from lawtrail.operators import documents as D
from lawtrail.operators.ranking import distributed_running_sum

KEY = "raw_object_key"
LAW = ["title_ar", "issue_date"]
LOGICAL = LAW + ["chapter_title_ar", "article_title_ar"]
DAY_BITS = 22  # days from 1970 to the end of year 9999, the last a date can hold


def late_objects(objects: DataFrame) -> DataFrame:
    """Objects o with ``overtaken_by`` = #objects p of the same law with p.collected_at > o.collected_at
    and p.landed_at < o.landed_at; only objects with at least one such p.

    A two-dimensional dominance count done without pairing objects: the
    collection days after o's day split into at most ``DAY_BITS`` aligned
    blocks of 2**L days.  Each object is filed once per level under its own
    block; each object asks, per level, the block just after its own (when
    that block lies wholly after its day) how many filed objects landed
    before it -- a running count over landing time within the block.
    """
    o = objects.select(KEY, *LAW, "collected_at", "landed_at", F.datediff("collected_at", F.lit("1970-01-01")).alias("_day"))
    levels = F.sequence(F.lit(0), F.lit(DAY_BITS - 1))
    filed = o.select(*LAW, "landed_at", F.explode(levels).alias("_lvl"), "_day").select(
        *LAW, "_lvl", F.expr("shiftright(_day, _lvl)").alias("_blk"), "landed_at",
        F.lit(1).alias("_filed"), F.lit(None).cast("string").alias(KEY),
    )
    asks = o.select(KEY, *LAW, "landed_at", F.explode(levels).alias("_lvl"), "_day").filter(
        (F.expr("shiftright(_day, _lvl)") % 2) == 0
    ).select(
        *LAW, "_lvl", (F.expr("shiftright(_day, _lvl)") + 1).alias("_blk"), "landed_at",
        F.lit(0).alias("_filed"), KEY,
    )
    both = filed.unionByName(asks)
    # Asks sort before filed rows landed at the same instant, so only strictly earlier landings count.
    # Range-partitioned running count, so a law holding many objects is not one task per block.
    counted = distributed_running_sum(both, [*LAW, "_lvl", "_blk"], ["landed_at", "_filed"], "_filed", "_before")
    counted = counted.filter(F.col("_filed") == 0)
    per_object = counted.groupBy(KEY).agg(F.sum("_before").cast("long").alias("overtaken_by"))
    return (
        o.join(per_object, KEY)
        .filter(F.col("overtaken_by") > 0)
        .select(KEY, *LAW, "collected_at", "landed_at", "overtaken_by")
    )


def article_rows(valid: DataFrame) -> DataFrame:
    """Articles of valid objects (raw_object_key, text) with their content fingerprint."""
    return D.parse_articles(valid).select(
        KEY, "chapter_title_ar", F.col("title_ar").alias("article_title_ar"), "content_ar", fingerprint(F.col("content_ar")).alias("hash"))


def article_history(articles: DataFrame, objects: DataFrame) -> DataFrame:
    """Per (logical article, content fingerprint): first and last collection date and number of objects."""
    return articles.join(objects.select(KEY, *LAW, "collected_at"), KEY).groupBy(*LOGICAL, "hash").agg(
        F.min("collected_at").alias("first_seen"),
        F.max("collected_at").alias("last_seen"),
        F.count_distinct(KEY).cast("long").alias("objects"),
    )


# ---------------------------------------------------------------------------
# States of a law and what changed between them
# ---------------------------------------------------------------------------


def states_at(objects: DataFrame, d1: str, d2: str) -> DataFrame:
    """title_ar, issue_date, key and previous: each law's object at date ``d2`` and at ``d1``.

    A law's state at a date is the object with the greatest collection date not after it (ties: greatest key). Laws
    without one at ``d2`` are left out; those without one at ``d1`` have a NULL ``previous``.
    """
    def state(date):
        return F.max(F.when(F.col("collected_at") <= F.lit(date).cast("date"), F.struct("collected_at", KEY)))[KEY]

    return objects.groupBy(*LAW).agg(state(d2).alias("key"), state(d1).alias("previous")).where("key is not null")


def daily_states(objects: DataFrame) -> DataFrame:
    """One row per law and collection date: title_ar, issue_date, collected_at, status_ar, key and previous.

    ``key`` is the day's object (the greatest), ``previous`` and ``previous_status`` those of the law's collection date
    before. A law has at most one row a day here, however often it was collected.
    """
    days = objects.groupBy(*LAW, "collected_at").agg(F.max(F.struct(F.col(KEY).alias("key"), "status_ar")).alias("state"))
    before = F.lag("state").over(Window.partitionBy(*LAW).orderBy("collected_at"))
    return days.withColumn("before", before).select(
        *LAW, "collected_at", "state.*", F.col("before.key").alias("previous"), F.col("before.status_ar").alias("previous_status"))


def compare_articles(states: DataFrame, articles: DataFrame, by: list[str]) -> DataFrame:
    """Every logical article of a state or the one before, with its ``new`` and ``old`` hash and content (NULL where absent)
    and its change_type: Added, Deleted, Updated, or NULL for equal content.

    ``by`` names the columns that identify a row of ``states``.
    """
    sides = F.explode(F.array(F.struct(F.col("key").alias(KEY), F.lit(True).alias("is_new")), F.struct(F.col("previous").alias(KEY), F.lit(False).alias("is_new"))))
    held = states.select(*by, sides.alias("side")).select(*by, "side.*").where(f"{KEY} is not null").join(articles, KEY)
    content = F.struct("hash", "content_ar")
    pairs = held.groupBy(*by, "chapter_title_ar", "article_title_ar").agg(
        F.max(F.when(F.col("is_new"), content)).alias("new"), F.max(F.when(~F.col("is_new"), content)).alias("old"))
    kind = (
        F.when(F.col("old").isNull(), F.lit("Added"))
        .when(F.col("new").isNull(), F.lit("Deleted"))
        .when(F.col("new.hash") != F.col("old.hash"), F.lit("Updated"))
    )
    return pairs.withColumn("change_type", kind)


def daily_changes(states: DataFrame, articles: DataFrame) -> DataFrame:
    """Articles added, updated and deleted on each collection date of each law (see :func:`daily_states`), with both wordings."""
    changes = compare_articles(states, articles, [*LAW, "collected_at", "previous"]).where("change_type is not null")
    return changes.select(
        "collected_at", *LAW, "chapter_title_ar", "article_title_ar", "change_type", F.col("previous").isNull().alias("new_law"),
        F.col("old.content_ar").alias("old_content_ar"), F.col("new.content_ar").alias("new_content_ar"))


def law_periods(states: DataFrame, articles: DataFrame) -> DataFrame:
    """The successive periods in which a law's articles and status stood unchanged, by collection date.

    Periods of a law follow each other without gaps, and the last is open. Each counts its articles, and those added,
    deleted and updated since the period before; in the first all are added.
    """
    day = [*LAW, "collected_at"]
    compared = compare_articles(states, articles, day).groupBy(*day).agg(
        F.count("new").alias("articles"), *[F.count_if(F.col("change_type") == kind).alias(kind.lower()) for kind in ("Added", "Deleted", "Updated")])
    counts = ["articles", "added", "deleted", "updated"]
    days = states.join(compared, day, "left").select(*day, "status_ar", "previous", "previous_status", *[F.coalesce(c, F.lit(0)).alias(c) for c in counts])
    changed = F.col("previous").isNull() | ~F.col("status_ar").eqNullSafe(F.col("previous_status")) | (F.col("added") + F.col("deleted") + F.col("updated") > 0)
    in_time = Window.partitionBy(*LAW).orderBy("collected_at")
    return days.where(changed).select(
        *LAW, F.row_number().over(in_time).alias("period"), F.col("collected_at").alias("valid_from"),
        F.date_sub(F.lead("collected_at").over(in_time), 1).alias("valid_to"), "status_ar", *counts)
