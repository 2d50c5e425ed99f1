"""Version history of laws and articles, merged batch by batch into append-only tables.

Identities:

* a **law** is (source, title, issue date) -- never the page's document id;
* a **law version** is a law plus the fingerprint of its whole text;
* a **logical article** is law + chapter title + article title, and an
  **article revision** is a logical article plus the fingerprint of its content.

Surrogate ids are SHA-256 digests of the delimited natural keys, so they are
the same in every run and need no sequence.  Objects are merged in the order of
their ``seq``: the object key for loads of a store, the landing time for a stream.
"First" means the least ``seq``; rows already stored come before any new row.

Only the text of a law version's first object is segmented into articles. Law title and
issue date are carried on every row, so that no reader joins on the law, which may be one
for a large share of all rows.
"""

from __future__ import annotations

from dataclasses import dataclass, fields
from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lawtrail.functions.ordinals import PLACEHOLDER_CHAPTER_AR, PLACEHOLDER_CHAPTER_EN
from lawtrail.functions.text import fingerprint
from lawtrail.operators import documents as D
from lawtrail.operators.ranking import dense_sequence, distributed_lag
from lawtrail.session import written

KEY = "raw_object_key"
SEP = "\u001f"
DEFAULT_SOURCE = "National Legislation Bureau"
UPDATED = 2

LAW = "law_id string, law_title_ar string, issue_date date"
SCHEMAS = {
    "statuses": "status_id string, status_ar string, status_en string, batch long",
    "laws": "law_id string, source_id string, title_ar string, issue_date date, title_en string, "
            "issue_date_hijri string, publication_date date, publication_date_hijri string, collected_at date, batch long",
    "versions": f"law_version_id string, {LAW}, version_number int, status_id string, status_ar string, effective_date date, "
                "hash string, raw_object_key string, is_changed boolean, collected_at date, batch long",
    "extraction": f"law_version_id string, {LAW}, hash string, field_name string, status string, reason string, "
                  "detected_rule string, batch long",
    "chapters": f"chapter_id string, {LAW}, title_ar string, title_en string, batch long",
    "articles": f"article_id string, chapter_id string, {LAW}, chapter_title_ar string, chapter_title_en string, "
                "title_ar string, title_en string, content_ar string, content_en string, hash string, batch long",
    "links": f"article_id string, law_version_id string, {LAW}, version_number int, effective_date date, "
             "chapter_title_ar string, article_title_ar string, hash string, is_changed boolean, batch long",
    # Changed links as the star schema's fact table holds them.
    "facts": "title_ar string, issue_date date, chapter_title_ar string, article_title_ar string, hash string, "
             "version_number int, date_key int, change_type_key int, batch long",
}


def columns_of(schema: str) -> list[tuple[str, str]]:
    return [tuple(c.strip().split(" ", 1)) for c in schema.split(",")]


def empty_table(spark: SparkSession, schema: str) -> DataFrame:
    """A table without rows that the optimizer knows to be empty, so that joins with it vanish."""
    return spark.range(1).where(F.lit(False)).select(*[F.lit(None).cast(t).alias(n) for n, t in columns_of(schema)])


@dataclass
class History:
    """The history tables (see ``SCHEMAS`` for their columns)."""

    statuses: DataFrame
    laws: DataFrame
    versions: DataFrame
    extraction: DataFrame
    chapters: DataFrame
    articles: DataFrame
    links: DataFrame
    facts: DataFrame

    @classmethod
    def empty(cls, spark: SparkSession) -> "History":
        return cls(**{name: empty_table(spark, schema) for name, schema in SCHEMAS.items()})

    def tables(self) -> dict[str, DataFrame]:
        return {f.name: getattr(self, f.name) for f in fields(self)}


def digest(*cols: Column) -> Column:
    """Surrogate id: SHA-256 of the natural key's parts joined by a unit separator."""
    return F.sha2(F.concat_ws(SEP, *[F.coalesce(c.cast("string"), F.lit("\u0000")) for c in cols]), 256)


def law_id(source_id: Column, title_ar: Column, issue_date: Column) -> Column:
    return digest(source_id, title_ar, issue_date)


# ---------------------------------------------------------------------------
# Sources and statuses
# ---------------------------------------------------------------------------


def attach_source(docs: DataFrame, sources: DataFrame, name: str = DEFAULT_SOURCE) -> DataFrame:
    """Add ``source_id``: the id of the source whose name equals ``name`` exactly, else NULL.

    The sources table is a small fixed list, so it is broadcast.
    """
    src = sources.filter(F.col("name_en") == F.lit(name)).select(F.col("id").alias("source_id"), F.lit(name).alias("_source_name"))
    return docs.withColumn("_source_name", F.lit(name)).join(F.broadcast(src), "_source_name", "left").drop("_source_name")


# ---------------------------------------------------------------------------
# Merging a batch
# ---------------------------------------------------------------------------

LAW_COLUMNS = ["law_id", "law_title_ar", "issue_date"]
LOGICAL = ["law_id", "chapter_title_ar", "article_title_ar"]


class Merge:
    """What a batch of prepared objects (see :func:`prepare_docs`) adds to stored history.

    Each table is an attribute of that name, with the columns of ``SCHEMAS``, and is planned when it is first asked for:
    a caller pays only for the tables it uses. Rows for versions and extraction restate a stored version that the
    batch saw again. Objects carry the number of the batch they belong to; one merge may span several, such as one for
    each collection date, and gives the rows that merging them one after the other would add.

    ``texts`` has the objects' raw_object_key and text; only those of new versions are read. Merged into
    :meth:`History.empty`, the tables are the whole history of the objects.
    """

    def __init__(self, stored: History, docs: DataFrame, texts: DataFrame):
        self.stored, self.texts = stored, texts
        self.docs = docs.where("loaded").withColumnRenamed("title_ar", "law_title_ar")

    def _rows(self, table: str, df: DataFrame) -> DataFrame:
        return df.select(*[F.col(n).cast(t) for n, t in columns_of(SCHEMAS[table])])

    def tables(self) -> dict[str, DataFrame]:
        self._headings, self._articles  # All tables together need both, so each is read once.
        return {name: getattr(self, name) for name in SCHEMAS}

    @cached_property
    def statuses(self) -> DataFrame:
        """Status lines not stored yet."""
        seen = self.docs.where("status_ar is not null").groupBy("status_ar", "status_en").agg(F.min("batch").alias("batch"))
        new = seen.join(self.stored.statuses.select("status_ar"), "status_ar", "left_anti")
        return self._rows("statuses", new.withColumn("status_id", digest(F.col("status_ar"))))

    @cached_property
    def laws(self) -> DataFrame:
        """New laws, one per (source, title, issue date), with the first object's attributes."""
        attributes = F.struct("seq", "issue_date_hijri", "publication_date", "publication_date_hijri", "collected_at", "batch")
        first = self.docs.groupBy("law_id", "source_id", "law_title_ar", "issue_date").agg(F.min(attributes).alias("first"))
        new = first.join(self.stored.laws.select("law_id"), "law_id", "left_anti")
        named = new.select("law_id", "source_id", F.col("law_title_ar").alias("title_ar"), "issue_date", "first.*")
        return self._rows("laws", named.withColumn("title_en", F.lit(None).cast("string")))

    @cached_property
    def _seen(self) -> DataFrame:
        """One row for each law version in the batch: its number, first object, and last state in each batch.

        A fingerprint new to its law becomes version ``stored maximum + rank of its first object``; a known one keeps
        its number. Written once, since every other table starts from it.
        """
        first = F.struct("seq", F.col(KEY).alias("key"), "collected_at", "effective_date")
        last = F.struct("seq", "status_ar", "ext_status", "ext_reason", "rule")
        by_batch = self.docs.groupBy(*LAW_COLUMNS, "hash", "batch").agg(F.min(first).alias("first"), F.max(last).alias("last"))
        seen = by_batch.groupBy(*LAW_COLUMNS, "hash").agg(
            F.min("first").alias("first"), F.min("batch").alias("batch"), F.collect_list(F.struct("batch", "last")).alias("states"))
        seen = seen.withColumns({"seq": F.col("first.seq"), "law_version_id": digest(F.col("law_id"), F.col("hash"))})
        stored = self.stored.versions
        known = seen.join(stored.select("law_version_id", "version_number", KEY, F.col("collected_at").alias("_at"), F.col("effective_date").alias("_from")),
                          "law_version_id")
        known = known.withColumn("first", F.struct("seq", F.col(KEY).alias("key"), F.col("_at").alias("collected_at"), F.col("_from").alias("effective_date")))
        new = seen.join(stored.select("law_version_id"), "law_version_id", "left_anti")
        # Both kinds of seq start with a day.
        new = dense_sequence(new, "law_id", "seq", F.substring("seq", 1, 10), "_place")
        greatest = stored.groupBy("law_id").agg(F.max("version_number").alias("_stored"))
        new = new.join(greatest, "law_id", "left").withColumn("version_number", F.coalesce("_stored", F.lit(0)) + F.col("_place"))
        columns = ["law_version_id", *LAW_COLUMNS, "hash", F.col("version_number").cast("int"), "first", "batch", "states"]
        rows = new.select(*columns, F.lit(True).alias("is_new")).unionByName(known.select(*columns, F.lit(False).alias("is_new")))
        return written(rows, "versions")

    @cached_property
    def _states(self) -> DataFrame:
        return self._seen.select("law_version_id", *LAW_COLUMNS, "hash", "version_number", "first.*", F.explode("states").alias("_state")).select(
            "*", "_state.batch", F.col("key").alias(KEY), "_state.last.status_ar", "_state.last.ext_status", "_state.last.ext_reason", "_state.last.rule")

    @cached_property
    def versions(self) -> DataFrame:
        """Every version seen, with the status of its last object in each batch."""
        states = self._states.withColumns({"status_id": digest(F.col("status_ar")), "is_changed": F.col("version_number") > 1})
        return self._rows("versions", states)

    @cached_property
    def extraction(self) -> DataFrame:
        """How the effective date of each version's last object was found."""
        return self._rows("extraction", self._states.withColumns({
            "field_name": F.lit("effective_date"), "status": F.col("ext_status"), "reason": F.col("ext_reason"), "detected_rule": F.col("rule")}))

    @cached_property
    def _new_versions(self) -> DataFrame:
        return self._seen.where("is_new").select(
            F.col("first.key").alias(KEY), "law_version_id", *LAW_COLUMNS, "version_number", "batch", "first.seq", "first.effective_date")

    @cached_property
    def _new_texts(self) -> DataFrame:
        return self.texts.select(KEY, "text").join(self._new_versions.select(KEY), KEY, "left_semi")

    @cached_property
    def _headings(self) -> DataFrame:
        """Chapters of every new version's first object."""
        return written(D.dedupe_chapters(D.find_chapters(self._new_texts)), "chapters")

    def _read_articles(self, *contents: str) -> DataFrame:
        """Articles of every new version, with their chapter, ids and content fingerprint, and with ``contents`` if named."""
        # Chapters that are not written yet are found in the same pass over the texts.
        chapters = self._headings if "_headings" in self.__dict__ else D.dedupe_chapters(D.find_chapters(self._new_texts))
        parsed = D.articles_in(self._new_texts, chapters).withColumnRenamed("title_ar", "article_title_ar")
        parsed = parsed.select(KEY, "chapter_title_ar", "article_title_ar", fingerprint(F.col("content_ar")).alias("hash"), *contents)
        rows = parsed.join(self._new_versions, KEY).withColumn("chapter_id", digest(F.col("law_id"), F.col("chapter_title_ar")))
        return written(rows.withColumn("article_id", digest(F.col("chapter_id"), F.col("article_title_ar"), F.col("hash"))), "articles")

    @cached_property
    def _articles(self) -> DataFrame:
        """Articles of every new version with their contents, which are together as long as the texts."""
        return self._read_articles("content_ar")

    @cached_property
    def _held(self) -> DataFrame:
        """Articles of every new version; without contents, unless those were read before."""
        return self._articles if "_articles" in self.__dict__ else self._read_articles()

    @cached_property
    def chapters(self) -> DataFrame:
        """Chapters not stored yet, one per (law, chapter title), with or without articles."""
        headed = self._headings.join(self._new_versions, KEY).select(*LAW_COLUMNS, "title_ar", "title_en", "batch")
        bare = self._held.where(F.col("chapter_title_ar") == PLACEHOLDER_CHAPTER_AR).select(
            *LAW_COLUMNS, F.col("chapter_title_ar").alias("title_ar"), F.lit(PLACEHOLDER_CHAPTER_EN).alias("title_en"), "batch")
        seen = headed.unionByName(bare).groupBy(*LAW_COLUMNS, "title_ar").agg(F.max("title_en").alias("title_en"), F.min("batch").alias("batch"))
        seen = seen.withColumn("chapter_id", digest(F.col("law_id"), F.col("title_ar")))
        return self._rows("chapters", seen.join(self.stored.chapters.select("chapter_id"), "chapter_id", "left_anti"))

    @cached_property
    def articles(self) -> DataFrame:
        """Revisions not stored yet: one per (logical article, content fingerprint), holding the content first seen."""
        return self._rows("articles", self._revisions(self._articles, "content_ar").withColumn("content_en", F.lit(None)))

    @cached_property
    def revisions(self) -> DataFrame:
        """As ``articles``, without the contents: for ids, titles and counts, which need not carry them."""
        return self._revisions(self._held).select(*[n for n, _ in columns_of(SCHEMAS["articles"]) if not n.startswith("content")])

    def _revisions(self, rows: DataFrame, *contents: str) -> DataFrame:
        first = rows.groupBy("article_id", "chapter_id", *LAW_COLUMNS, "chapter_title_ar", "article_title_ar", "hash").agg(
            F.min(F.struct("seq", *contents, "batch")).alias("first"))
        new = first.join(self.stored.articles.select("article_id"), "article_id", "left_anti")
        return new.select("*", "first.*").withColumns({
            "title_ar": F.col("article_title_ar"), "title_en": F.lit(None).cast("string"),
            "chapter_title_en": F.when(F.col("chapter_title_ar") == PLACEHOLDER_CHAPTER_AR, F.lit(PLACEHOLDER_CHAPTER_EN))})

    @cached_property
    def links(self) -> DataFrame:
        """Links of article revisions to new law versions.

        A link is changed when the nearest lower version of the law that holds the same logical article had a different
        content fingerprint. Stored links take part in that comparison and never change themselves.
        """
        # One row for each article title of a version: only its first object is read, and a title stands for one number.
        new = self._held
        mine = [*LOGICAL, "version_number", "hash"]
        before = self.stored.links.join(new.select(*LOGICAL).distinct(), LOGICAL, "left_semi").select(*mine, F.lit(None).alias("_row"))
        payload = F.struct("article_id", "law_version_id", "law_title_ar", "issue_date", "effective_date", "batch")
        compared = distributed_lag(before.unionByName(new.select(*mine, payload.alias("_row"))), LOGICAL, "version_number", "hash", "_before")
        changed = F.coalesce(F.col("_before") != F.col("hash"), F.lit(False))
        return self._rows("links", compared.where("_row is not null").select("*", "_row.*").withColumn("is_changed", changed))

    @cached_property
    def facts(self) -> DataFrame:
        return self._rows("facts", self.links.where("is_changed").withColumns({
            "title_ar": F.col("law_title_ar"), "change_type_key": F.lit(UPDATED),
            "date_key": F.date_format("effective_date", "yyyyMMdd").cast("int")}))


def prepare_docs(objects: DataFrame, sources: DataFrame, months: DataFrame | None, source_name: str = DEFAULT_SOURCE,
                 seq: str | Column = KEY, batch: Column | None = None) -> DataFrame:
    """Objects ready to load: validated, headers read, fingerprinted, source and law attached, effective date computed.

    ``seq`` orders them, and must start with a day; ``batch`` is the number of the batch each belongs to. Without the
    calendar's ``months`` effective dates are left out, and the texts are not searched for commencement clauses.
    """
    from lawtrail.operators.commencement import with_effective_dates

    df = D.prepare(objects).withColumns({"seq": F.col(seq) if isinstance(seq, str) else seq, "batch": F.lit(0) if batch is None else batch})
    df = attach_source(df, sources, source_name)
    df = df.withColumn("law_id", F.when(F.col("loaded"), law_id(F.col("source_id"), F.col("title_ar"), F.col("issue_date"))))
    df = df.withColumn("law_version_id", digest(F.col("law_id"), F.col("hash")))
    return df if months is None else with_effective_dates(df, months)


def load_report(docs: DataFrame, versions: DataFrame, links: DataFrame) -> DataFrame:
    """One row per object: loaded, reject_reason, law, version_number, is_changed, and the version's article links."""
    links = links.join(docs.select("law_version_id"), "law_version_id", "left_semi")
    counts = links.groupBy("law_version_id").agg(F.count("*").alias("articles"), F.count_if("is_changed").alias("changed_articles"))
    found = docs.where("loaded").select(KEY, "law_version_id").join(versions.select("law_version_id", "version_number"), "law_version_id")
    found = found.join(counts, "law_version_id", "left")
    rows = docs.select(KEY, "loaded", "reject_reason", "title_ar", "issue_date").join(found, KEY, "left")
    number = F.col("version_number")
    return rows.select(
        KEY, "loaded", "reject_reason", *[F.when(F.col("loaded"), F.col(c)).alias(c) for c in ("title_ar", "issue_date")],
        "version_number", (number > 1).alias("is_changed"),
        *[F.when(F.col("loaded"), F.coalesce(c, F.lit(0))).cast("long").alias(c) for c in ("articles", "changed_articles")], "law_version_id",
    )
