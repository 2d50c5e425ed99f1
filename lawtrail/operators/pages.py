"""Catalog records from fetched law pages and links from listing pages.

The HTML of each page is read once (:func:`lawtrail.functions.html.with_parsed_html`);
every field below is a column expression over the resulting struct.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lawtrail.functions.html import with_parsed_html
from lawtrail.functions.patterns import java
from lawtrail.functions.text import strip

BASE_URL = "https://portal.example.org"
DETAIL_NEEDLE = "/BoeLaws/Laws/LawDetails/"
SOURCE_NAME = "National Legislation Bureau"
DOCUMENT_TYPE = "Law"

# Labels of the fields read from a law page, in output order.
FIELD_LABELS = {
    "name": "الاسم",
    "issue_text": "تاريخ الإصدار",
    "publication_text": "تاريخ النشر",
    "status_text": "الحالة",
    "tool_text": "أدوات إصدار النظام",
}
# Page-status prefixes (compared in lower case) and the status they mean, in test order.
STATUS_PREFIXES = [("Active", "Active"), ("Repealed", "Repealed"), ("ساري", "Active"), ("لاغي", "Repealed"), ("ملغي", "Repealed")]
# Anchor texts (lower case) of a link to the translated document.
TRANSLATION_LINK_TEXTS = ["translated document", "الوثيقة المترجمة"]
DOCUMENT_ID = r"/LawDetails/([0-9a-fA-F-]+)/"
# Labels inside running text; letter case and the space between their words do not matter.
GREGORIAN_LABELS = ["Corresponding To", "الموافق"]
STATUS_TEXT_LABEL, NAME_TEXT_LABEL, DESCRIPTION_TEXT_LABEL = "Law Status", "Law name", "Law description"
ISSUE_TOOLS_LABEL = "Issue Tools"


def _label(*labels: str) -> str:
    return "(?iu)" + java("(?:" + "|".join(x.replace(" ", r"\s*") for x in labels) + ")")


def value_after(text: Column, label: str, value: str) -> Column:
    """The value (a pattern) right after the first label that has one there; NULL if none."""
    value = "(?iu)" + java(r"^\s*" + value)
    pieces = F.split(text, label)
    hit = F.try_element_at(F.filter(F.slice(pieces, 2, F.size(pieces)), lambda p: p.rlike(value)), F.lit(1))
    return F.regexp_extract(hit, value, 1)


def absolute_url(href: Column, base_url: str = BASE_URL) -> Column:
    """Resolve a link against the site root: absolute links stay, '//host' takes https, others join the root."""
    return (
        F.when(href.rlike(r"^[A-Za-z][A-Za-z0-9+.-]*:"), href)
        .when(href.startswith("//"), F.concat(F.lit("https:"), href))
        .when(href.startswith("/") | href.startswith("?") | href.startswith("#"), F.concat(F.lit(base_url), href))
        .otherwise(F.concat(F.lit(base_url + "/"), F.regexp_replace(href, r"^(\./|\.\./)+", "")))
    )


def key_pages(pages: DataFrame) -> DataFrame:
    """Add ``document_id`` (hex-and-dash id after '/LawDetails/' and before '/') and ``failed``."""
    doc = F.nullif(F.regexp_extract("url", DOCUMENT_ID, 1), F.lit(""))
    df = pages.withColumn("document_id", doc)
    return df.withColumn(
        "failed", F.col("document_id").isNull() | F.col("fetch_error").isNotNull() | F.col("html").isNull()
    )


def parsed(pages: DataFrame) -> DataFrame:
    """Pages with their parsed struct in ``page`` (NULL when the fetch failed)."""
    return with_parsed_html(pages, "html", "page")


def label_value(label: str) -> Column:
    """Value beside the first label element containing ``label`` that has one; NULL if none."""
    hits = F.filter(F.col("page.labels"), lambda x: x["text"].contains(label) & x["value"].isNotNull())
    return F.try_element_at(hits, F.lit(1))["value"]


def with_fields(df: DataFrame) -> DataFrame:
    return df.withColumns({name: label_value(label) for name, label in FIELD_LABELS.items()})


def page_text(df: DataFrame) -> Column:
    return F.array_join("page.texts", "\n")


def spaced_text(df: DataFrame | None = None) -> Column:
    return F.array_join("page.texts", " ")


def gregorian_iso(field: Column) -> Column:
    """'yyyy-mm-dd' from the first d/m/yyyy after 'الموافق' or 'Corresponding To'; digits kept as written."""
    date = F.split(value_after(field, _label(*GREGORIAN_LABELS), r":?\s*(\d{1,2}/\d{1,2}/\d{4})"), "/")
    return F.when(date.isNotNull(), F.concat_ws("-", date[2], F.lpad(date[1], 2, "0"), F.lpad(date[0], 2, "0")))


def status_col(status_text: Column, text: Column) -> Column:
    """Active/Repealed by case-insensitive prefix, else the stripped text; 'Law Status' text as fallback."""
    s = strip(status_text)
    mapped = None
    for prefix, value in STATUS_PREFIXES:
        hit = F.lower(s).startswith(prefix.lower())
        mapped = F.when(hit, F.lit(value)) if mapped is None else mapped.when(hit, F.lit(value))
    mapped = mapped.otherwise(s)
    fallback = F.initcap(value_after(text, _label(STATUS_TEXT_LABEL), "(Active|Repealed)"))
    return F.when(status_text.isNotNull(), mapped).otherwise(fallback)


def _between(text: Column, label: str, next_label: str) -> Column:
    """Text between a label and the next other label, stripped; NULL unless both stand there."""
    rest = F.split(F.try_element_at(F.split(text, _label(label), 2), F.lit(2)), _label(next_label), 2)
    return F.when(F.size(rest) == 2, strip(rest[0]))


def issuing_tool_fallback() -> Column:
    hits = F.filter(F.col("page.labels"), lambda x: x["text"].contains(ISSUE_TOOLS_LABEL) & x["parent_link"].isNotNull())
    return F.try_element_at(hits, F.lit(1))["parent_link"]


def translation_link(base_url: str = BASE_URL) -> Column:
    def wanted(a):
        t = F.lower(a["text"])
        cond = None
        for w in TRANSLATION_LINK_TEXTS:
            cond = t.contains(w) if cond is None else (cond | t.contains(w))
        return cond

    first = F.try_element_at(F.filter(F.col("page.anchors"), wanted), F.lit(1))
    return absolute_url(first["href"], base_url)


def describe(pages_parsed: DataFrame, base_url: str = BASE_URL) -> DataFrame:
    """Every field of the catalog that comes from the page itself (fields, dates, status, descriptors, link)."""
    df = with_fields(pages_parsed).withColumn("_text", spaced_text())
    return df.withColumns({
        "issue_date": gregorian_iso(F.col("issue_text")),
        "publication_date": gregorian_iso(F.col("publication_text")),
        "status": status_col(F.col("status_text"), F.col("_text")),
        "law_name": F.coalesce(F.col("name"), _between(F.col("_text"), NAME_TEXT_LABEL, DESCRIPTION_TEXT_LABEL)),
        "law_description": F.coalesce(F.col("page.brief"), _between(F.col("_text"), DESCRIPTION_TEXT_LABEL, NAME_TEXT_LABEL)),
        "issuing_tool": F.coalesce(F.col("tool_text"), issuing_tool_fallback()),
        "translated_document_url": translation_link(base_url),
    })


CATALOG_COLUMNS = [
    "document_id", "law_name", "law_description", "document_type", "issue_date", "publication_date", "status",
    "issuing_tool", "source_name", "source_url", "translated_document_url", "bronze_txt_path", "bronze_pdf_path",
    "collected_at", "error",
]


def page_catalog(pages: DataFrame, attachments: DataFrame, run_date: str, run_time, base_url: str = BASE_URL,
                 source_name: str = SOURCE_NAME) -> DataFrame:
    """The catalog record of every fetched page (repeats kept); a failed page keeps only its URL and error.

    ``bronze_pdf_path`` is set when the translation link has a stored
    attachment (an exact URL match); the attachments' URLs are joined, not broadcast.
    """
    df = describe(parsed(key_pages(pages)), base_url)
    att = attachments.select(F.col("url").alias("translated_document_url")).distinct().withColumn("_has_pdf", F.lit(True))
    df = df.join(att, "translated_document_url", "left")
    ok = ~F.col("failed")
    error = (
        F.when(F.col("fetch_error").isNotNull(), F.col("fetch_error"))
        .when(F.col("html").isNull(), F.lit("fetch returned no content"))
        .when(F.col("document_id").isNull(), F.concat(F.lit("no document id in URL: "), F.col("url")))
    )
    base = {
        "document_id": F.col("document_id"),
        "law_name": F.col("law_name"),
        "law_description": F.col("law_description"),
        "document_type": F.lit(DOCUMENT_TYPE),
        "issue_date": F.col("issue_date"),
        "publication_date": F.col("publication_date"),
        "status": F.col("status"),
        "issuing_tool": F.col("issuing_tool"),
        "source_name": F.lit(source_name),
        "translated_document_url": F.col("translated_document_url"),
        "bronze_txt_path": F.concat(F.lit(run_date + "/"), F.col("document_id"), F.lit("/raw.txt")),
        "bronze_pdf_path": F.when(F.col("_has_pdf"), F.concat(F.lit(run_date + "/"), F.col("document_id"), F.lit("/translated.pdf"))),
    }
    cols = [F.when(ok, c).alias(n) for n, c in base.items()]
    return df.select(
        *cols,
        F.col("url").alias("source_url"),
        F.lit(run_time).cast("timestamp").alias("collected_at"),
        F.when(~ok, F.coalesce(error, F.lit("page could not be read"))).alias("error"),
    ).select(*CATALOG_COLUMNS)


def discover_links(listings: DataFrame, base_url: str = BASE_URL, needle: str = DETAIL_NEEDLE) -> DataFrame:
    """Law links of listing pages up to the first page without one: url, page_number, position (first seen)."""
    p = with_parsed_html(listings.select("page_number", "html"), "html", "page")
    p = p.select("page_number", F.filter("page.anchors", lambda a: a["href"].contains(needle)).alias("_links"))
    # One row: the first page without links (NULL when every page has some), joined on a constant key.
    stop = p.filter(F.size("_links") == 0).agg(F.min("page_number").alias("_stop")).withColumn("_one", F.lit(1))
    kept = p.withColumn("_one", F.lit(1)).join(F.broadcast(stop), "_one").filter(
        F.col("_stop").isNull() | (F.col("page_number") < F.col("_stop"))
    )
    links = kept.select("page_number", F.posexplode("_links").alias("_i", "_a")).select(
        "page_number",
        (F.col("_i") + 1).cast("int").alias("position"),
        F.when(F.col("_a.href").startswith("/"), F.concat(F.lit(base_url), F.col("_a.href"))).otherwise(F.col("_a.href")).alias("url"),
    )
    first = links.groupBy("url").agg(F.min(F.struct("page_number", "position")).alias("_f"))
    return first.select("url", F.col("_f.page_number").alias("page_number"), F.col("_f.position").alias("position"))


def crawl_coverage(links: DataFrame, pages: DataFrame, base_url: str = BASE_URL) -> DataFrame:
    """Each discovered link: whether some fetched page has that URL, and whether every such fetch failed."""
    fetched = key_pages(pages).select(absolute_url(F.col("url"), base_url).alias("url"), "failed")
    per_url = fetched.groupBy("url").agg(F.min(F.col("failed").cast("int")).alias("_all_failed"))
    j = links.join(per_url, "url", "left")
    return j.select(
        "url", "page_number",
        F.col("_all_failed").isNotNull().alias("fetched"),
        F.coalesce(F.col("_all_failed") == 1, F.lit(False)).alias("failed"),
    )


def latest_page_per_document(pages_ok: DataFrame) -> DataFrame:
    """One page per document id: the one fetched last (ties: greatest URL)."""
    w = Window.partitionBy("document_id").orderBy(F.col("fetched_at").desc(), F.col("url").desc())
    return pages_ok.withColumn("_rn", F.row_number().over(w)).filter(F.col("_rn") == 1).drop("_rn")


# Equivalent SQL (DuckDB) of :func:`key_pages` over the table ``law_pages``, used by the tests.
KEYED_PAGES_SQL = r"""
SELECT url, fetched_at,
       NULLIF(regexp_extract(url, '/LawDetails/([0-9a-fA-F-]+)/', 1), '') AS document_id,
       (NULLIF(regexp_extract(url, '/LawDetails/([0-9a-fA-F-]+)/', 1), '') IS NULL
        OR fetch_error IS NOT NULL OR html IS NULL) AS failed
FROM law_pages
"""
