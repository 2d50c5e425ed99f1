"""Effective dates of laws that wait for another law of the collection."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lawtrail.functions.text import WS, normalize_arabic
from lawtrail.operators.commencement import duration_cols
from lawtrail.session import written

LAW = ["title_ar", "issue_date"]
FROM_LAW, AFTER_REGULATION = "FROM_REFERENCE_EVENT", "AFTER_EXECUTIVE_REGULATION"
#: "from the date on which (another law) takes effect", and how the regulation that carries out a law is titled.
FROM_START_OF = "من تاريخ نفاذ"
REGULATION_OF = "اللائحة التنفيذية ل"


def named_sources(waiting: DataFrame, titles: DataFrame) -> DataFrame:
    """title_ar, issue_date and source: the title that each text names first after the words "from the start of".

    Of several titles that begin at one place the longest counts. A title is met as whole words only. Every stretch from
    such a place to the end of a word, up to the length of the longest title, is looked up by equality.
    ``waiting`` has title_ar, issue_date and text, ``titles`` one normalised ``title`` a row.
    """
    longest = titles.agg(F.max(F.length("title"))).first()[0] or 1
    places = F.regexp_extract_all(normalize_arabic(F.col("text")), F.lit(rf"(?s){FROM_START_OF}{WS}++(?=(.{{1,{longest + 1}}}))"), F.lit(1))
    following = waiting.select(*LAW, F.posexplode(places).alias("place", "after"))
    ends = F.filter(F.sequence(F.lit(1), F.least(F.length("after"), F.lit(longest))),
                    lambda n: ~F.substring("after", n, F.lit(2)).rlike(r"^[\p{L}\p{N}]{2}$"))
    stretches = following.select(*LAW, "place", "after", F.explode(ends).alias("n")).select(*LAW, "place", F.substring("after", F.lit(1), F.col("n")).alias("title"))
    best = F.min_by("title", F.struct("place", -F.length("title")))
    return stretches.join(titles, "title").groupBy(*LAW).agg(best.alias("source"))


def follow_sources(laws: DataFrame) -> DataFrame:
    """Give each law the date at the end of its chain of sources.

    ``laws`` has title (normalised), latest (whether it is the law meant by that title), date, and next: the title whose date
    it takes over, or NULL. Each pass doubles the distance followed, so a chain of n laws takes log2(n) passes; what is still
    open after them runs in a circle and has no date.
    """
    reach, open_ = 1, laws.where("next is not null").count()
    while reach <= 2 * open_:
        ahead = laws.where("latest").select(F.col("title").alias("next"), F.col("date").alias("ahead_date"), F.col("next").alias("ahead_next"))
        moved = laws.join(ahead, "next", "left").withColumns({"date": F.coalesce("date", "ahead_date"), "next": F.col("ahead_next")})
        laws, reach = written(moved.select(laws.columns), "chains"), 2 * reach
    return laws


def dependent_effective_dates(newest: DataFrame) -> DataFrame:
    """title_ar, issue_date, rule, source_title and effective_date of every law that takes effect by another law.

    A law may start with another law, whose own date may depend on a third one, or some time after the regulation that
    carries it out is published. Of laws with one title the latest issued is meant. Without a source, with a source that
    has no date, or in a circle of laws the date is NULL.

    ``newest`` holds one object a law with its text, publication_date, rule, duration_text, ext_status and effective_date.
    """
    title = normalize_arabic(F.col("title_ar"))
    waits = F.coalesce((F.col("ext_status") == "NOT_COMPUTABLE") & F.col("rule").isin(FROM_LAW, AFTER_REGULATION), F.lit(False))
    laws = newest.withColumns({"title": title, "waits": waits})
    meant = written(laws.groupBy("title").agg(F.max(F.struct("issue_date", "title_ar", "publication_date")).alias("source")), "titles")
    named = named_sources(laws.where(F.col("waits") & (F.col("rule") == FROM_LAW)), meant.select("title"))
    named = named.select(F.struct(*LAW).alias("law"), F.col("source").alias("named"))

    source = F.when(F.col("rule") == FROM_LAW, F.col("named")).otherwise(F.concat(F.lit(REGULATION_OF), "title"))
    linked = laws.withColumn("law", F.struct(*LAW)).join(named, "law", "left").withColumn("source_name", F.when(F.col("waits"), source))
    sources = meant.select(F.col("title").alias("source_name"), "source")
    unit, value = duration_cols(F.col("duration_text"))
    published = F.col("source.publication_date")
    after = F.when(unit == "days", F.date_add(published, value)).when(unit == "months", F.add_months(published, value))
    states = linked.join(sources, "source_name", "left").join(meant.select("title", F.col("source").alias("own")), "title").select(
        *LAW, "title", "waits", "rule", F.col("source.title_ar").alias("source_title"),
        (F.struct("issue_date", "title_ar") == F.struct("own.issue_date", "own.title_ar")).alias("latest"),
        F.when(~F.col("waits"), F.col("effective_date")).when(F.col("rule") == AFTER_REGULATION, after).alias("date"),
        F.when(F.col("waits") & (F.col("rule") == FROM_LAW) & F.col("source").isNotNull(), F.col("source_name")).alias("next"))
    return follow_sources(written(states, "chains")).where("waits").select(*LAW, "rule", "source_title", F.col("date").alias("effective_date"))
