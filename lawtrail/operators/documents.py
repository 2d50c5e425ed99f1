"""Structuring law snapshots: validation, header fields, status, chapters and articles.

Every operator here is narrow per snapshot object: it works inside one row, or
on rows exploded from one row and grouped by ``raw_object_key``.  When the
input is hash-partitioned by ``raw_object_key`` (as :func:`lawtrail.sources.
snapshots.latest_objects` leaves it), the windows and aggregates keyed on the
object reuse that partitioning and add no shuffle.
"""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lawtrail.functions import ordinals
from lawtrail.functions import patterns as P
from lawtrail.functions.text import WS, ascii_digits, collapse_ws, fingerprint, holds, normalize_arabic, strip

KEY = "raw_object_key"
HEADER_COLUMNS = ["title_ar", "issue_date", "issue_date_hijri", "publication_date", "publication_date_hijri"]


def _nullif_empty(c: Column) -> Column:
    return F.nullif(c, F.lit(""))


def _extract(col: Column, pattern: str, group: int, **flags) -> Column:
    """First match's group, or NULL when the pattern does not match."""
    return _nullif_empty(F.regexp_extract(col, P.java(pattern, **flags), group))


# ---------------------------------------------------------------------------
# Validation, header, status
# ---------------------------------------------------------------------------


def _top(text: Column) -> Column:
    """The lines that begin in a text's first 2,000 characters. The header usually stands there."""
    end = F.locate("\n", text, 2000)
    return F.when(end > 0, F.left(text, end)).otherwise(text)


def _first_in(text: Column, pattern: str) -> Column:
    """Group 1 of the first match, which is looked for in the whole text only if the top has none; '' without any."""
    return F.coalesce(_nullif_empty(F.regexp_extract(_top(text), pattern, 1)), F.regexp_extract(text, pattern, 1))


def reject_reason_col(text: Column) -> Column:
    """Why a snapshot cannot be loaded: NULL_TEXT, MISSING_FIELDS, MISSING_STATUS, or NULL."""
    has_all = None
    for label in P.HEADER_LABELS:
        c = text.contains(label)
        has_all = c if has_all is None else (has_all & c)
    return (
        F.when(text.isNull(), F.lit("NULL_TEXT"))
        .when(~has_all, F.lit("MISSING_FIELDS"))
        .when(_first_in(text, P.java(P.line_after(P.STATUS_LABEL))) == "", F.lit("MISSING_STATUS"))
    )


def validate_snapshots(objects: DataFrame) -> DataFrame:
    """Accept objects that carry the four header labels and a status line.

    Returns ``raw_object_key, valid, reject_reason``; rejected objects keep their reason.
    """
    reason = reject_reason_col(F.col("text"))
    return objects.select(KEY, reason.isNull().alias("valid"), reason.alias("reject_reason"))


def with_headers(objects: DataFrame) -> DataFrame:
    """Add title, issue and publication dates (Hijri text and Gregorian date) and a header reject reason.

    The title is the stripped line between a line 'الاسم' and a line starting
    'تاريخ الإصدار'; each date line follows its label.  A publication line
    without both dates gives NULL publication columns.  Missing title or issue
    dates, or an impossible Gregorian date, give ``header_reject = 'HEADER_UNREADABLE'``.
    Each regular expression runs once per row: every stage is its own column.
    """
    text = F.col("text")
    df = objects.withColumns({
        "_title": _first_in(text, P.java("^" + P.line_after(P.NAME_LABEL, P.ISSUE_LABEL), multiline=True)),
        "_il": _first_in(text, P.java(P.line_after(P.ISSUE_LABEL, P.PUBLICATION_LABEL))),
        "_pl": _first_in(text, P.java(P.line_after(P.PUBLICATION_LABEL, P.STATUS_LABEL))),
    })
    hijri, gregorian = P.java(P.HIJRI_DATE), P.java(P.GREGORIAN_DATE)

    def later(line):  # what follows the Hijri date
        return F.try_element_at(F.split(line, hijri, 2), F.lit(2))

    df = df.withColumns({
        "_ih": F.regexp_extract("_il", hijri, 0), "_ig": F.regexp_extract(later("_il"), gregorian, 0),
        "_ph": F.regexp_extract("_pl", hijri, 0), "_pg": F.regexp_extract(later("_pl"), gregorian, 0),
    })

    def greg(c):
        return F.call_function("try_to_date", ascii_digits(F.col(c)), F.lit("dd/MM/yyyy"))

    pub_found = (F.col("_ph") != "") & (F.col("_pg") != "")
    df = df.withColumns({
        "title_ar": _nullif_empty(strip(F.col("_title"))),
        "issue_date_hijri": F.when(F.col("_ih") != "", F.concat(F.col("_ih"), F.lit(" هـ"))),
        "issue_date": F.when(F.col("_ig") != "", greg("_ig")),
        "_pub_found": pub_found,
        "publication_date_hijri": F.when(pub_found, F.concat(F.col("_ph"), F.lit(" هـ"))),
        "publication_date": F.when(pub_found, greg("_pg")),
    })
    bad = (
        F.col("title_ar").isNull()
        | F.col("issue_date").isNull()
        | F.col("issue_date_hijri").isNull()
        | (F.col("_pub_found") & F.col("publication_date").isNull())
    )
    df = df.withColumn("header_reject", F.when(bad, F.lit("HEADER_UNREADABLE")))
    return df.drop("_title", "_il", "_pl", "_ih", "_ig", "_ph", "_pg", "_pub_found")


def key_date(key: Column) -> Column:
    """Collection date written as the key's first segment."""
    return F.call_function("try_to_date", F.substring_index(key, "/", 1), F.lit("yyyy-MM-dd"))


def with_statuses(df: DataFrame) -> DataFrame:
    """Add status_ar, the stripped line after 'الحالة', and status_en, its English name by exact match."""
    df = df.withColumn("_status", _first_in(F.col("text"), P.java(P.line_after(P.STATUS_LABEL))))
    df = df.withColumn("status_ar", F.when(F.col("_status") != "", strip(F.col("_status")))).drop("_status")
    names = F.create_map(*[F.lit(x) for kv in P.STATUS_NAMES.items() for x in kv])
    return df.withColumn("status_en", F.coalesce(F.try_element_at(names, F.col("status_ar")), F.col("status_ar")))


def extract_statuses(valid: DataFrame) -> DataFrame:
    return with_statuses(valid.select(KEY, "text")).select(KEY, "status_ar", "status_en")


def prepare(objects: DataFrame) -> DataFrame:
    """Validate, read headers and status, and fingerprint every object.

    Adds ``reject_reason`` (validation first, then header), ``loaded`` (no
    reason), header columns, ``status_ar``, ``status_en`` and ``hash``.  Keeps
    ``text`` for later parsing.
    """
    df = objects.withColumn("_valid_reject", reject_reason_col(F.col("text")))
    df = with_statuses(with_headers(df))
    # A filter on columns made by expressions repeats these, all searches of the text included; one on a generated row reads it.
    read = [F.coalesce("_valid_reject", "header_reject").alias("reject_reason"), *HEADER_COLUMNS, "status_ar", "status_en"]
    df = df.select(*objects.drop("collected_at").columns, F.explode(F.array(F.struct(*read))).alias("_read"))
    df = df.select(*objects.drop("collected_at").columns, "_read.*").withColumns({
        "hash": fingerprint(F.col("text")),
        "collected_at": key_date(F.col(KEY)),
        "loaded": F.col("reject_reason").isNull(),
    })
    # Header columns of rejected objects are meaningless.
    return df.withColumns({c: F.when(F.col("loaded"), F.col(c)) for c in HEADER_COLUMNS})


# ---------------------------------------------------------------------------
# Segmentation
# ---------------------------------------------------------------------------


def _cut(df: DataFrame, heading: str, bodies: bool = True) -> DataFrame:
    """Each text cut at its headings: raw_object_key, piece, heading, body, length (of the body), at.

    Piece 0 is what precedes the first heading; ``at`` is the offset of a piece's heading in the text. ``heading`` starts with
    the line feed before a heading's line. Everything that follows reads short headings instead of the text. Without
    ``bodies`` only their lengths are kept.
    """
    text, pattern = F.concat(F.lit("\n"), "text"), P.java(heading)
    heads, between = F.concat(F.array(F.lit("")), F.regexp_extract_all(text, F.lit(pattern), 0)), F.split(text, pattern, -1)
    held = F.arrays_zip(heads.alias("heading"), (between if bodies else F.transform(between, F.length)).alias("body"))
    rows = df.select(KEY, F.posexplode(held).alias("piece", "_held")).select(KEY, "piece", "_held.heading", "_held.body")
    rows = rows.withColumn("length", F.length("body")) if bodies else rows.withColumnRenamed("body", "length")
    before = Window.partitionBy(KEY).orderBy("piece").rowsBetween(Window.unboundedPreceding, -1)
    return rows.withColumn("at", F.coalesce(F.sum(F.length("heading") + F.col("length")).over(before), F.lit(0)))


def _longest(text: Column, names: dict[str, int]) -> Column:
    """length and number of the longest of the wordings that the text starts with; NULL if there is none."""
    found = F.regexp_extract(text, "^(?:" + "|".join(sorted(names, key=len, reverse=True)) + ")", 0)
    known = [F.struct(F.lit(len(w)).alias("length"), F.lit(n).cast("long").alias("number")) for w, n in names.items()]
    return F.try_element_at(F.create_map(*[c for w, known_as in zip(names, known) for c in (F.lit(w), known_as)]), found)


def _read_numeral(df: DataFrame, src: str) -> DataFrame:
    """Add ``_digits``, the digits that ``src`` starts with, in brackets or not ('' if none)."""
    return df.withColumn("_digits", F.regexp_extract(src, P.java(r"^(?:\(\s*\d+\s*\)|\d+)"), 0))


def _value(digits: Column) -> Column:
    """The number that digits state, with or without brackets; NULL for over 18 of them."""
    plain = ascii_digits(F.regexp_replace(digits, P.java(r"[\s()]"), ""))
    return F.when(F.length(plain) <= 18, plain.try_cast("long"))


def _read_ordinal(df: DataFrame, src: str, upto: int) -> DataFrame:
    """Add ``_ordinal`` (length, number): the longest written feminine ordinal that ``src`` starts with.

    Up to 30 the wordings are looked up. Beyond, an ordinal is read by its parts: a unit that tens may follow, or a whole
    number below a hundred, then 'after the hundred'.
    """
    if upto <= 30:
        return df.withColumn("_ordinal", _longest(F.col(src), P.ARTICLE_NAMES))
    df = df.withColumns({"_unit": _longest(F.col(src), ordinals.UNITS), "_whole": _longest(F.col(src), ordinals.BELOW_HUNDRED_AND_HUNDREDS)})
    df = df.withColumn("_tens", _longest(F.substr(F.col(src), F.col("_unit.length") + 1), ordinals.AND_TENS))
    both = F.struct((F.col("_unit.length") + F.col("_tens.length")).alias("length"), (F.col("_unit.number") + F.col("_tens.number")).alias("number"))
    df = df.withColumn("_small", F.when(F.col("_tens").isNotNull(), both).when(F.col("_whole").isNotNull(), F.struct("_whole.length", "_whole.number")))
    df = df.withColumn("_after", F.when(F.col("_small.number") < 100, _longest(F.substr(F.col(src), F.col("_small.length") + 1), ordinals.AFTER_HUNDREDS)))
    total = [(F.col(f"_small.{c}") + F.coalesce(f"_after.{c}", F.lit(0))).alias(c) for c in ("length", "number")]
    return df.withColumn("_ordinal", F.when(F.col("_small").isNotNull(), F.struct(*total))).drop("_unit", "_whole", "_tens", "_small", "_after")


def segment_articles(valid: DataFrame, complete: bool = False) -> DataFrame:
    """One row per article heading: raw_object_key, pos, number, start, section.

    ``start`` is the 0-based offset just after the heading; ``section`` the stripped text up to the next heading or the end.
    Headings are found in one search of the text; their numbers are read in a step of its own.

    A heading takes the rest of the line that its number's next visible character stands in: a heading alone on its line
    swallows the next one, which is then no heading itself. With ``complete`` it ends with its own line, and ordinals up to
    999 are read instead of 30; numbers of over 18 digits are then no headings, and otherwise have no ``number``.
    """
    rows = _cut(valid, P.article_heading(complete)).where("piece > 0")
    rows = rows.withColumn("_opening", F.regexp_extract("heading", P.java(r"^\n\(?(?:ال)?مادة\s*(?:رقم\s*)?"), 0))
    rows = rows.withColumn("_stated", F.substr("heading", F.length("_opening") + 1))
    rows = _read_ordinal(_read_numeral(rows, "_stated"), "_stated", 999 if complete else 30)
    return rows.select(
        KEY, F.col("piece").alias("pos"), F.coalesce("_ordinal.number", _value(F.col("_digits"))).alias("number"),
        (F.col("at") + F.length("heading") - 1).cast("int").alias("start"), strip(F.col("body")).alias("section"))


def drop_repeated_index(sections_rows: DataFrame) -> DataFrame:
    """Drop the heading list repeated after a law (from the first 1 after a number >= 2)."""
    w = Window.partitionBy(KEY).orderBy("pos")
    flag = F.coalesce((F.col("number") == 1) & (F.lag("number").over(w) >= 2), F.lit(False))
    df = sections_rows.withColumn("_flag", flag)
    cut = F.min(F.when(F.col("_flag"), F.col("pos"))).over(Window.partitionBy(KEY))
    return df.withColumn("_cut", cut).filter(F.col("_cut").isNull() | (F.col("pos") < F.col("_cut"))).drop("_flag", "_cut")


def kept_sections(valid: DataFrame, complete: bool = False) -> DataFrame:
    """Article sections without the repeated heading list."""
    return drop_repeated_index(segment_articles(valid, complete))


# ---------------------------------------------------------------------------
# Amendments and body clean-up
# ---------------------------------------------------------------------------


def _with_replacement(df: DataFrame, src: str, out: str, marker: str | None) -> DataFrame:
    """Add ``out``: text of ``src`` after its last amendment marker, stripped of leading white space
    and ':;،,.-'; NULL when there is no marker or nothing follows it."""
    pattern = P.java(marker or P.amendment_marker(), dotall=True)
    df = df.withColumn("_parts", F.split(F.col(src), pattern, -1))
    df = df.withColumn("_clean", F.when(F.size("_parts") > 1, strip(F.regexp_replace(strip(F.element_at("_parts", -1)), P.java(P.REPLACEMENT_LEAD), ""))))
    return df.withColumn(out, F.when(F.col("_clean") != "", F.col("_clean"))).drop("_parts", "_clean")


def resolve_amendments(sections_rows: DataFrame, marker: str | None = None) -> DataFrame:
    """One row per (object, article number): first section's start and text, overridden by the latest replacement.

    In the first section only the text after 'تعديلات المادة' is searched for
    a replacement (the text before it is the base); later sections are
    searched whole.  The last non-empty replacement in position order wins.
    ``marker``, from :func:`lawtrail.functions.patterns.amendment_marker`, recognises other wordings.
    """
    phrase = P.AMENDMENTS_PHRASE
    sec = F.col("section")
    amended = holds(sec, phrase)
    df = sections_rows.withColumn("_first", F.col("pos") == F.min("pos").over(Window.partitionBy(KEY, "number")))
    df = df.withColumns({
        "_src": F.when(F.col("_first"), F.when(amended, F.substr(sec, F.instr(sec, phrase) + F.lit(len(phrase))))).otherwise(sec),
        "_base": F.when(F.col("_first"), F.when(amended, strip(F.substring_index(sec, phrase, 1))).otherwise(sec)),
    })
    df = _with_replacement(df, "_src", "_cand", marker).select(KEY, "number", "pos", "start", "_base", "_cand")
    return df.groupBy(KEY, "number").agg(
        F.min_by("start", "pos").alias("start"),
        F.max(F.when(F.col("_cand").isNotNull(), F.struct("pos", "_cand"))).alias("_last"),
        F.max("_base").alias("_base"),
    ).select(KEY, "number", "start", F.coalesce(F.col("_last._cand"), F.col("_base")).alias("content"))


def _before_form(content: Column) -> Column:
    """Content before the first feedback-form marker that occurs anywhere, the markers tried in list order."""
    cut = F.coalesce(*[F.when(content.contains(m), F.substring_index(content, m, 1)) for m in P.FORM_MARKERS])
    return F.when(content.rlike("|".join(P.FORM_MARKERS)), cut).otherwise(content)  # Few articles hold any: one search rules them out.


def clean_articles(resolved: DataFrame, whole_lines: bool = False) -> DataFrame:
    """raw_object_key, number, start, title_ar (canonical), content_ar (cleaned).

    The body is cut at the feedback form: before the first marker that occurs, or with ``whole_lines`` before the first line
    that is a marker and nothing else. Then one wrapping pair of parentheses is removed.
    """
    df = resolved.withColumn("_c", strip(F.col("content")))
    cut = F.split("_c", P.java(P.form_line(), multiline=True), 2)[0] if whole_lines else _before_form(F.col("_c"))
    df = df.withColumn("_c", strip(cut))
    df = df.withColumn("_o", F.when(F.col("_c").startswith("("), strip(F.substr(F.col("_c"), F.lit(2)))))
    o = F.col("_o")
    closed = (
        F.when(o.endswith(")."), strip(o.substr(F.lit(1), F.length(o) - 2)))
        .when(o.endswith(")"), strip(o.substr(F.lit(1), F.length(o) - 1)))
        .otherwise(o)
    )
    return df.select(
        KEY, "number", "start",
        ordinals.article_title(F.col("number")).alias("title_ar"),
        F.coalesce(closed, F.col("_c")).alias("content_ar"),
    )


# ---------------------------------------------------------------------------
# Chapters
# ---------------------------------------------------------------------------


def find_chapters(valid: DataFrame) -> DataFrame:
    """One row per chapter heading: raw_object_key, number, remainder, start.

    A heading is a line that starts with the word for a chapter and a number. 'الفصل' headings are used when a text has
    any, else 'الباب' ones; a text with neither gets the placeholder (NULL number and remainder, start 0).
    """
    # Looking for a line with either word is far cheaper than searching a text that has none for headings.
    text = F.col("text")
    worded = reduce(or_, [text.startswith(w) | text.contains(f"\n{w}") for w in P.CHAPTER_WORDS])
    rows = _cut(valid.select(KEY, F.when(~worded, "").otherwise(text).alias("text")), P.chapter_heading(), bodies=False)
    rows = rows.withColumn("_opening", F.regexp_extract("heading", P.java(rf"^\n(?:{'|'.join(P.CHAPTER_WORDS)})\s*"), 0))
    rows = _read_numeral(rows.withColumn("_stated", F.substr("heading", F.length("_opening") + 1)), "_stated")
    rows = rows.withColumn("_ordinal", _longest(F.col("_stated"), P.CHAPTER_NAMES))
    end = F.coalesce("_ordinal.length", F.length("_digits"))
    rows = rows.withColumns({
        "number": F.coalesce("_ordinal.number", _value(F.col("_digits"))),
        "_word": F.coalesce(*[F.when(F.startswith("_opening", F.lit(f"\n{w}")), F.lit(i)) for i, w in enumerate(P.CHAPTER_WORDS)]),
        "remainder": strip(F.substr("_stated", end + 1)),
    })
    rows = rows.withColumn("_used", F.min("_word").over(Window.partitionBy(KEY)))
    none = F.col("_used").isNull()
    return rows.where((F.col("_word") == F.col("_used")) | (none & (F.col("piece") == 0))).select(
        KEY, *[F.when(~none, F.col(c)).alias(c) for c in ("number", "remainder")], F.when(none, 0).otherwise(F.col("at")).cast("int").alias("start"))


def _with_clean_remainder(df: DataFrame, src: str, out: str) -> DataFrame:
    """Tidy a chapter heading's remainder, one projection per step: a leading colon, one enclosing
    pair of parentheses, a leading colon again, space before punctuation, white-space runs, one
    final period, one final colon."""
    lead_colon = f"^{WS}*:{WS}*"
    r = F.col(out)
    df = df.withColumn(out, strip(F.regexp_replace(F.coalesce(F.col(src), F.lit("")), lead_colon, "")))
    df = df.withColumn(out, F.when(r.startswith("(") & r.endswith(")") & (F.length(r) >= 2), strip(r.substr(F.lit(2), F.length(r) - 2))).otherwise(r))
    df = df.withColumn(out, strip(F.regexp_replace(r, lead_colon, "")))
    df = df.withColumn(out, collapse_ws(F.regexp_replace(r, f"{WS}+([،؛:,.])", "$1")))
    df = df.withColumn(out, strip(F.regexp_replace(r, f"{WS}*\\.{WS}*\\z", "")))
    return df.withColumn(out, strip(F.regexp_replace(r, f"{WS}*:{WS}*\\z", "")))


def dedupe_chapters(chapter_rows: DataFrame) -> DataFrame:
    """One row per (object, chapter title): raw_object_key, title_ar, title_en, start (least).

    The title is the canonical chapter title of the number, plus ': ' and the
    cleaned remainder when that is not empty; the placeholder keeps 'بدون فصول'.
    """
    df = _with_clean_remainder(chapter_rows, "remainder", "_rem")
    prefix = ordinals.chapter_title(F.col("number"))
    title = F.when(F.col("number").isNull() & F.col("remainder").isNull(), F.lit(ordinals.PLACEHOLDER_CHAPTER_AR)).otherwise(
        F.when(F.col("_rem") != "", F.concat(prefix, F.lit(": "), F.col("_rem"))).otherwise(prefix)
    )
    titled = df.select(
        KEY, title.alias("title_ar"),
        F.when(F.col("number").isNull() & F.col("remainder").isNull(), F.lit(ordinals.PLACEHOLDER_CHAPTER_EN)).alias("title_en"),
        "start",
    )
    return titled.groupBy(KEY, "title_ar").agg(F.max("title_en").alias("title_en"), F.min("start").alias("start"))


def assign_chapters(articles: DataFrame, chapters: DataFrame) -> DataFrame:
    """As-of match of each article to the chapter with the greatest start not after its own.

    Articles before every chapter take the placeholder chapter.  Returns the
    article rows with ``chapter_title_ar`` added.
    """
    ch = chapters.select(KEY, F.col("start"), F.lit(0).alias("_kind"), F.col("title_ar").alias("_chapter"))
    ar = articles.withColumn("_kind", F.lit(1)).withColumn("_chapter", F.lit(None).cast("string"))
    both = ar.unionByName(ch, allowMissingColumns=True)
    w = Window.partitionBy(KEY).orderBy("start", "_kind").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    both = both.withColumn("chapter_title_ar", F.coalesce(F.last("_chapter", ignorenulls=True).over(w), F.lit(ordinals.PLACEHOLDER_CHAPTER_AR)))
    return both.filter(F.col("_kind") == 1).drop("_kind", "_chapter")


def articles_in(valid: DataFrame, chapters: DataFrame) -> DataFrame:
    """Articles of each valid object, each in the chapter it stands in: raw_object_key, number, start, title_ar, content_ar,
    chapter_title_ar."""
    sections = kept_sections(valid)
    return assign_chapters(clean_articles(resolve_amendments(sections.filter(F.col("number").isNotNull()))), chapters)


def parse_articles(valid: DataFrame) -> DataFrame:
    """Articles and their chapters, both read from the texts of valid objects."""
    return articles_in(valid, dedupe_chapters(find_chapters(valid)))


def complete_articles(valid: DataFrame, marker: str | None = None) -> DataFrame:
    """Articles as :func:`parse_articles` gives them, without its known losses.

    A heading ends with its line, so an article's first line is kept; written ordinals are read up to 999; feedback-form
    labels end an article only as lines of their own, so the same words inside a sentence stay; and one more wording
    introduces amended text (``marker`` names others).
    """
    marker = marker or P.amendment_marker(phrases=[*P.AMENDMENT_PHRASES, *P.MORE_AMENDMENT_PHRASES])
    articles = clean_articles(resolve_amendments(kept_sections(valid, complete=True), marker), whole_lines=True)
    return assign_chapters(articles, dedupe_chapters(find_chapters(valid)))


def normalize_corpus(objects: DataFrame) -> DataFrame:
    return objects.select(KEY, normalize_arabic(F.col("text")).alias("normalized"))


def fingerprint_texts(objects: DataFrame) -> DataFrame:
    return objects.select(KEY, fingerprint(F.col("text")).alias("hash"))
