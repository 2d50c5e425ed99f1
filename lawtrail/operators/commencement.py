"""When a law takes effect: commencement rule, delay, Hijri dates and the effective date.

A text is cut into clauses at the verbs of commencement.  Each clause names an event
(publication, approval, ...) and how it counts from it; the two give the rule.  Of several
clauses the one whose rule comes first in the list of rules decides, wherever it stands.
All of it is expressions over one row, so it runs inside the scan's stage.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lawtrail.functions import patterns as P
from lawtrail.functions.text import DIGIT, normalize_arabic, to_int

KEY = "raw_object_key"
HIJRI_FIRST_YEAR = 1343
HIJRI_LAST_YEAR = 1500


def duration_cols(d: Column):
    """(unit, value) of a delay phrase by ordered lookup; both NULL when unreadable.

    The first run of digits (any script) is a number of days; then day phrases,
    then month phrases, then a year (12 months).
    """
    digits = F.regexp_extract(d, f"({DIGIT}+)", 1)
    unit = F.when(digits != "", F.lit("days"))
    value = F.when(digits != "", to_int(digits))
    for phrase, days in P.DAY_PHRASES:
        unit = unit.when(d.contains(phrase), F.lit("days"))
        value = value.when(d.contains(phrase), F.lit(days))
    for phrase, months in P.MONTH_PHRASES:
        unit = unit.when(d.contains(phrase), F.lit("months"))
        value = value.when(d.contains(phrase), F.lit(months))
    year = None
    for w in P.YEAR_WORDS:
        year = d.contains(w) if year is None else (year | d.contains(w))
    unit = unit.when(year, F.lit("months"))
    value = value.when(year, F.lit(12))
    return unit, value


def _lookup(table: dict, key: Column) -> Column:
    return F.try_element_at(F.create_map(*[F.lit(x) for kv in table.items() for x in kv]), key)


def _read_clause(clause: Column) -> Column:
    """How a clause counts, its delay phrase and its event as worded; the event is empty when it names none."""
    before, count, delay, dated, event = (F.regexp_extract(clause, P.java(P.CLAUSE), k) for k in range(1, 6))
    at_once = (dated == "") & (F.size(F.split(F.trim(before), " ")) <= 3)
    return F.struct(
        F.coalesce(_lookup(P.COUNTING_WORDS, count), F.when(at_once, F.lit("at once")).otherwise(F.lit("from"))).alias("counting"),
        F.when(delay != "", delay).alias("delay"), event.alias("event"),
    )


def with_commencement(df: DataFrame, text: str = "text") -> DataFrame:
    """Add ``rule``, ``duration_text`` and ``_hijri`` (struct y, m, d) found on the normalised text.

    ``rule`` is NULL when no clause gives one.  A delay counted from the start of some period is
    passed over when it cannot be read.
    """
    events = {wording: event for event, wordings in P.EVENT_WORDINGS.items() for wording in wordings}
    ranks = {f"{event}, {way}": i for i, (_, event, ways) in enumerate(P.COMMENCEMENT_RULES) for way in ways}
    rules = F.array(*[F.lit(rule) for rule, _, _ in P.COMMENCEMENT_RULES])
    skipped = [rule for rule, _, _ in P.COMMENCEMENT_RULES].index(P.SKIPPED_WHEN_UNREADABLE)

    def ranked(c):
        event = F.coalesce(_lookup(events, c["event"]), F.lit("hijri date"))
        return F.struct(_lookup(ranks, F.concat_ws(", ", event, c["counting"])).alias("rank"), c["delay"].alias("delay"), c["event"].alias("event"))

    # Only lines that may name an event are normalised and cut into clauses: few of a text.
    lines = F.regexp_extract_all(text, F.lit(P.java(P.event_lines(), multiline=True)), 0)
    spaced = F.regexp_replace(normalize_arabic(F.array_join(lines, "\n")), P.java(r"[\s&&[^\n]]+"), " ")
    # A clause without an event is dropped first, because reading it would try every length of its other parts in vain.
    clauses = F.filter(F.split(spaced, P.java(r"\n|" + P.CLAUSE_START)), lambda c: c.rlike(P.java("^" + P.CLAUSE_START)) & c.rlike(P.java(P.EVENT)))
    read = F.filter(F.transform(clauses, _read_clause), lambda c: c["event"] != "")
    found = F.filter(F.transform(read, ranked), lambda c: c["rank"].isNotNull() & (
        (c["rank"] != skipped) | duration_cols(c["delay"])[0].isNotNull()))
    df = df.withColumn("_clause", F.array_min(found))
    date = F.split("_clause.event", P.java(r"[^\d]+"))
    df = df.withColumns({
        "rule": F.try_element_at(rules, F.col("_clause.rank") + 1),
        "duration_text": F.col("_clause.delay"),
        "_hijri": F.when(F.try_element_at(rules, F.col("_clause.rank") + 1) == "EXPLICIT_HIJRI_DATE", F.struct(
            to_int(date[2]).alias("y"), to_int(date[1]).alias("m"), to_int(date[0]).alias("d"),
        )),
    })
    return df.drop("_clause")


def classify_commencement(objects: DataFrame) -> DataFrame:
    """raw_object_key, rule, duration_text, hijri_year, hijri_month, hijri_day."""
    df = with_commencement(objects.select(KEY, "text"))
    return df.select(
        KEY, "rule", "duration_text",
        F.col("_hijri.y").alias("hijri_year"), F.col("_hijri.m").alias("hijri_month"), F.col("_hijri.d").alias("hijri_day"),
    )


def resolve_durations(classified: DataFrame) -> DataFrame:
    """raw_object_key, duration_text, unit, value for rows with a delay phrase."""
    unit, value = duration_cols(F.col("duration_text"))
    return classified.filter(F.col("duration_text").isNotNull()).select(
        KEY, "duration_text", unit.alias("unit"), value.alias("value")
    )


_MONTHS: list = []


def _umm_al_qura_months(jvm) -> list:
    if _MONTHS:
        return _MONTHS
    rows = []
    hijrah = jvm.java.time.chrono.HijrahDate
    for y in range(HIJRI_FIRST_YEAR, HIJRI_LAST_YEAR + 1):
        for m in range(1, 13):
            d = hijrah.of(y, m, 1)
            rows.append((y, m, int(d.toEpochDay()), int(d.lengthOfMonth())))
    _MONTHS.extend(rows)
    return _MONTHS


def hijri_month_table(spark: SparkSession) -> DataFrame:
    """Umm al-Qura months 1343-1500: hijri_year, hijri_month, first_day (date), days.

    Month starts and lengths come from the JVM's Umm al-Qura calendar
    (``java.time.chrono.HijrahDate``), read once on the driver.  The table has
    a fixed size (158 years x 12 months), so it is safe to broadcast.
    """
    rows = _umm_al_qura_months(spark.sparkContext._jvm)
    df = spark.createDataFrame(list(rows), "hijri_year int, hijri_month int, epoch_day int, days int")
    return df.select("hijri_year", "hijri_month", F.date_add(F.lit("1970-01-01").cast("date"), F.col("epoch_day")).alias("first_day"), "days")


def convert_hijri_dates(df: DataFrame, months: DataFrame, y: str = "hijri_year", m: str = "hijri_month",
                        d: str = "hijri_day", out: str = "gregorian_date") -> DataFrame:
    """Add the Gregorian date of (year, month, day) in Umm al-Qura; NULL when invalid or out of range."""
    mt = F.broadcast(months.select(F.col("hijri_year").alias("_y"), F.col("hijri_month").alias("_m"), "first_day", "days"))
    j = df.join(mt, (F.col(y) == F.col("_y")) & (F.col(m) == F.col("_m")), "left")
    ok = (F.col(d) >= 1) & (F.col(d) <= F.col("days"))
    return j.withColumn(out, F.when(ok, F.date_add(F.col("first_day"), F.col(d) - 1))).drop("_y", "_m", "first_day", "days")


def effective_cols(rule: Column, unit: Column, value: Column, hijri_date: Column, pub: Column, issue: Column):
    """(effective_date, status, reason) from the rule, its delay and anchor dates."""
    delayed = F.when(unit == "days", F.date_add(pub, value)).when(unit == "months", F.add_months(pub, value))
    delay_rule = rule.isin(*P.DELAY_RULES)
    pub_rules = rule.isin("FROM_PUBLICATION", "NEXT_DAY_FROM_PUBLICATION", "FIRST_MONTH_AFTER_PUBLICATION_DELAY", "AFTER_PUBLICATION")
    date = (
        F.when(rule == "FROM_PUBLICATION", pub)
        .when(rule == "NEXT_DAY_FROM_PUBLICATION", F.date_add(pub, 1))
        .when(rule == "FIRST_MONTH_AFTER_PUBLICATION_DELAY", F.date_add(F.last_day(delayed), 1))
        .when(rule == "AFTER_PUBLICATION", delayed)
        .when(rule == "FROM_ISSUANCE", issue)
        .when(rule == "EXPLICIT_HIJRI_DATE", hijri_date)
    )
    missing = F.create_map(*[F.lit(x) for kv in P.MISSING_ANCHOR.items() for x in kv])
    status = (
        F.when(rule.isNull(), F.lit("NOT_FOUND"))
        .when(delay_rule & unit.isNull(), F.lit("ERROR"))
        .when(pub_rules & pub.isNull(), F.lit("NOT_COMPUTABLE"))
        .when((rule == "FROM_ISSUANCE") & issue.isNull(), F.lit("NOT_COMPUTABLE"))
        .when((rule == "EXPLICIT_HIJRI_DATE") & hijri_date.isNull(), F.lit("NOT_COMPUTABLE"))
        .when(rule.isin(*P.MISSING_ANCHOR.keys()), F.lit("NOT_COMPUTABLE"))
        .otherwise(F.lit("EXTRACTED"))
    )
    reason = (
        F.when(rule.isNull(), F.lit("NO_RECOGNIZED_RULE"))
        .when(delay_rule & unit.isNull(), F.lit("DURATION_PARSE_FAILED"))
        .when(pub_rules & pub.isNull(), F.lit("PUBLICATION_DATE_MISSING"))
        .when((rule == "FROM_ISSUANCE") & issue.isNull(), F.lit("ISSUE_DATE_MISSING"))
        .when((rule == "EXPLICIT_HIJRI_DATE") & hijri_date.isNull(), F.lit("HIJRI_DATE_CONVERSION_FAILED"))
        .when(rule.isin(*P.MISSING_ANCHOR.keys()), F.try_element_at(missing, rule))
    )
    return F.when(status == "EXTRACTED", date), status, reason


def with_effective_dates(docs: DataFrame, months: DataFrame) -> DataFrame:
    """Add rule, delay, effective_date, ext_status and ext_reason to prepared objects.

    Needs ``text``, ``publication_date`` and ``issue_date``.
    """
    df = with_commencement(docs)
    unit, value = duration_cols(F.col("duration_text"))
    df = df.withColumns({
        "_unit": unit, "_value": value,
        "_hy": F.col("_hijri.y"), "_hm": F.col("_hijri.m"), "_hd": F.col("_hijri.d"),
    })
    df = convert_hijri_dates(df, months, "_hy", "_hm", "_hd", "_hijri_date")
    date, status, reason = effective_cols(F.col("rule"), F.col("_unit"), F.col("_value"), F.col("_hijri_date"),
                                          F.col("publication_date"), F.col("issue_date"))
    df = df.withColumns({"effective_date": date, "ext_status": status, "ext_reason": reason})
    return df.drop("_hijri", "_unit", "_value", "_hy", "_hm", "_hd", "_hijri_date")
