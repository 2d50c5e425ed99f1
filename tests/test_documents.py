import pytest
from pyspark.sql import functions as F
from lawtrail.operators import documents as D
from lawtrail.sources.snapshots import scan_snapshots

HEADER = "الاسم\nنظام تجريبي\nتاريخ الإصدار\n1445/01/01 هـ  الموافق : 19/07/2023 مـ\nتاريخ النشر\n1445/01/05 هـ  الموافق : 23/07/2023 مـ\nالحالة\nساري\n"

# Invented law texts for the tests, each exercising one heading or body rule.
TEXTS = {
    "colon": HEADER + "المادة الأولى :\nنص أول\nالمادة الثانية :\nنص ثان\n",
    "no_colon": HEADER + "المادة الأولى\nسطر يضيع\nسطر يبقى\nالمادة الثانية:\nب\n",
    "misspelt": HEADER + "المادة الأولى:\nأ\nالمادة الثانية عشر:\nمكرر\nالمادة الحادية عشر:\nيلتحق\n",
    "digits": HEADER + "المادة (١):\nأ\nمادة 2 :\nب\nالمادة رقم (3)\n\nج\n(المادة الرابعة)\nد\n",
    "index": HEADER + "المادة الأولى:\nأ\nالمادة الثانية:\nب\nالاسم\nالمادة الأولى\nالمادة الثانية\n",
    "amend": HEADER + "المادة الأولى:\nالأصل\nتعديلات المادة\nوبهذا يصبح نص المادة كما يلي: النص الجديد\nالمادة الثانية:\n(بين قوسين).\n"
             "المادة الأولى:\nويكون نص المادة الأولى كالتالي - الأحدث\n",
    "amend2": HEADER + "المادة الأولى:\nأ\nالمادة الثانية:\nب\nالمادة الثانية:\nويكون نص المادة الثانية كالتالي - الأحدث\n",
    "chapters": HEADER + "المادة الأولى:\nقبل الفصول\nالفصل الأول : ( أحكام عامة ) .\nالمادة الثانية:\nب\nالفصل (2)\nالمادة الثالثة:\nج\nالفصل الأول: أحكام عامة\n",
    "bab": HEADER + "الباب الأول: تمهيد\nالمادة الأولى:\nأ\n",
    "crlf": (HEADER + "المادة الأولى:  \nنص  \t\nتعليق على النص\n").replace("\n", "\r\n"),
    "no_articles": HEADER + "أولاً: بند\nثانياً: بند\n",
}


def _objects(spark, texts):
    rows = [(f"2025-01-01/{k}/raw.txt", t) for k, t in texts.items()]
    return spark.createDataFrame(rows, "raw_object_key string, text string")


def test_specific_rules(spark):
    arts = {(r["raw_object_key"].split("/")[1], r["number"]): r for r in D.parse_articles(_objects(spark, TEXTS)).collect()}
    assert arts[("no_colon", 1)]["content_ar"] == "سطر يبقى"          # the heading swallows the next line
    assert ("misspelt", 12) not in arts and ("misspelt", 11) not in arts
    assert arts[("digits", 1)]["title_ar"] == "المادة الأولى"
    assert arts[("digits", 4)]["content_ar"] == ""  # a bare heading takes the next line with it
    assert ("index", 1) in arts and ("index", 3) not in arts
    assert arts[("amend", 1)]["content_ar"] == "النص الجديد"  # the later 'article 1' starts the repeated index
    assert arts[("amend2", 2)]["content_ar"] == "الأحدث"
    assert arts[("amend", 2)]["content_ar"] == "بين قوسين"
    assert arts[("chapters", 1)]["chapter_title_ar"] == "بدون فصول"
    # The final period is removed after the parentheses test, so they stay.
    assert arts[("chapters", 2)]["chapter_title_ar"] == "الفصل الأول: ( أحكام عامة )"
    assert arts[("chapters", 3)]["chapter_title_ar"] == "الفصل الثاني"
    assert arts[("bab", 1)]["chapter_title_ar"] == "الفصل الأول: تمهيد"
    assert arts[("crlf", 1)]["content_ar"] == "نص"
    assert not any(k == "no_articles" for k, _ in arts)


def test_chapters_placeholder_and_dedupe(spark):
    rows = D.dedupe_chapters(D.find_chapters(_objects(spark, TEXTS))).collect()
    by = {}
    for r in rows:
        by.setdefault(r["raw_object_key"].split("/")[1], set()).add(r["title_ar"])
    assert by["no_articles"] == {"بدون فصول"}
    assert by["chapters"] == {"الفصل الأول: ( أحكام عامة )", "الفصل الثاني", "الفصل الأول: أحكام عامة"}


def test_strip_takes_every_white_space_off_the_ends_without_a_pattern(spark):
    from lawtrail.functions.text import strip

    outside = "".join(chr(cp) for cp in range(0x10000) if chr(cp).isspace())
    texts = [outside + "a \u00a0 b" + outside, outside, "", "\u200b a", None]
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, t string").select("i", strip(F.col("t")).alias("s"))
    assert [r["s"] for r in df.orderBy("i").collect()] == [t if t is None else t.strip() for t in texts]
    assert "regexp" not in str(strip(F.col("t")))


def test_normalize_is_idempotent(spark):
    from lawtrail.functions.text import normalize_arabic

    df = spark.createDataFrame([("يَعْمَلُ  بِهِ\t\tمن ـ تاريخ\r\n",)], "t string")
    once = df.select(normalize_arabic(F.col("t")).alias("n"))
    twice = once.select(normalize_arabic(F.col("n")).alias("n"))
    assert once.first()[0] == twice.first()[0] == "يعمل به من ـ تاريخ\r\n"


def test_header_fields(spark):
    texts = {"ok": TEXTS["colon"], "nopub": TEXTS["colon"].replace("1445/01/05 هـ  الموافق : 23/07/2023 مـ", "غير محدد"),
             "bad": TEXTS["colon"].replace("19/07/2023", "31/02/2023")}
    h = {r["raw_object_key"].split("/")[1]: r for r in D.with_headers(_objects(spark, texts)).collect()}
    assert h["ok"]["title_ar"] == "نظام تجريبي" and str(h["ok"]["issue_date"]) == "2023-07-19"
    assert h["ok"]["issue_date_hijri"] == "1445/01/01 هـ" and h["ok"]["header_reject"] is None
    assert h["nopub"]["publication_date"] is None and h["nopub"]["header_reject"] is None
    assert h["bad"]["header_reject"] == "HEADER_UNREADABLE"


def test_validation_reasons(spark):
    texts = {"ok": TEXTS["colon"], "fields": "صفحة خطأ", "status": HEADER.replace("الحالة\nساري\n", "الحالة")}
    rows = _objects(spark, texts).union(spark.createDataFrame([("2025-01-01/n/raw.txt", None)], "raw_object_key string, text string"))
    got = {r[0].split("/")[1]: r[2] for r in D.validate_snapshots(rows).collect()}
    assert got == {"ok": None, "fields": "MISSING_FIELDS", "status": "MISSING_STATUS", "n": "NULL_TEXT"}




def test_high_numbers_keep_their_articles_and_chapters(spark):
    from lawtrail.operators import documents

    # Made-up text with numbers beyond the written ordinals.
    text = "الفصل الأول: عام\nالمادة (1000):\nنص أول\nالمادة (1001):\nنص ثان\n"
    rows = documents.parse_articles(spark.createDataFrame([("2025-01-01/a/raw.txt", text)], "raw_object_key string, text string"))
    assert {r.title_ar for r in rows.collect()} == {"المادة (1000)", "المادة (1001)"}
    chapters = spark.createDataFrame([("k", 120, "x", 0)], "raw_object_key string, number int, remainder string, start int")
    assert documents.dedupe_chapters(chapters).first().title_ar == "الفصل (120): x"


def test_texts_are_sorted_once_to_find_articles(spark):
    texts = _objects(spark, {"a": TEXTS["colon"]})
    plan = D.segment_articles(texts)._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("Window [") == 1


def test_header_below_the_first_lines(spark):
    texts = _objects(spark, {"a": HEADER, "b": "مقدمة طويلة\n" * 500 + HEADER})
    rows = D.prepare(texts).select("title_ar", "issue_date", "status_ar", "reject_reason").collect()
    assert rows[0] == rows[1] and rows[0].title_ar == "نظام تجريبي" and rows[0].status_ar == "ساري" and rows[0].reject_reason is None


def test_kept_objects_are_searched_for_headers_once(spark):
    texts = spark.createDataFrame([("2025-01-01/a/raw.txt", "a text without headers")], "raw_object_key string, text string")
    read = D.prepare(texts)

    def searches(df):
        return df._jdf.queryExecution().optimizedPlan().toString().count("regexp_extract(")

    assert 0 < searches(read.where("loaded")) <= searches(read)


def test_feedback_form_labels_are_tried_in_their_order(spark):
    # Made up: the label tried first stands after another one.
    rows = [("k", 1, 0, "نص المادة تعليق ثم الاسم والبقية"), ("k", 2, 9, "نص المادة تعليق"), ("k", 3, 20, "نص المادة")]
    cleaned = D.clean_articles(spark.createDataFrame(rows, "raw_object_key string, number long, start int, content string"))
    assert [r.content_ar for r in cleaned.orderBy("number").collect()] == ["نص المادة تعليق ثم", "نص المادة", "نص المادة"]
