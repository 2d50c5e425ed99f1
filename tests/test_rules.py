import datetime as dt

import pytest
from pyspark.sql import functions as F
from lawtrail.operators import commencement as E

# Invented commencement clauses, one per rule, with the rule and delay they should yield.
CLAUSES = [
    ("يعمل به من تاريخ نشره", "FROM_PUBLICATION", None),
    ("نفاذ الترتيبات من تاريخ نشرها في الجريدة الرسمية", "FROM_PUBLICATION", None),
    ("يعمل به من اليوم التالي لتاريخ نشره", "NEXT_DAY_FROM_PUBLICATION", None),
    ("يعمل به ابتداء من اول الشهر التالي لانقضاء ستين يوما من تاريخ نشره", "FIRST_MONTH_AFTER_PUBLICATION_DELAY", "ستين يوما"),
    ("يعمل به بعد تسعين يوما من نشر لائحته التنفيذية", "AFTER_EXECUTIVE_REGULATION", "تسعين يوما"),
    ("يعمل بهذا النظام بعد مضي ثلاثين يومًا من تاريخ نشره", "AFTER_PUBLICATION", "ثلاثين يوما"),
    ("يعمل به من تاريخ صدوره", "FROM_ISSUANCE", None),
    ("يسري مفعول هذا النظام من تاريخ تصديقه ونشره", "FROM_RATIFICATION_AND_PUBLICATION", None),
    ("يدخل هذا النظام حيز النفاذ بعد ثلاثة اشهر من مصادقة جميع الدول الاعضاء عليه", "AFTER_ALL_STATES_RATIFICATION", "ثلاثة اشهر"),
    ("يدخل هذا النظام حيز النفاذ بعد مضي ثلاثين يوما من تاريخ ايداع وثيقة التصديق", "AFTER_RATIFICATION_DEPOSIT", "ثلاثين يوما"),
    ("يدخل حيز النفاذ من تاريخ ايداع وثيقة التصديق", "FROM_RATIFICATION_DEPOSIT", None),
    ("يعمل به بعد ستين يوما من تاريخ اعتماده", "AFTER_APPROVAL", "ستين يوما"),
    ("يعمل به من تاريخ الموافقة عليه", "FROM_APPROVAL", None),
    ("يعمل بهذه الآلية من تاريخ نفاذ نظام القضاء", "FROM_REFERENCE_EVENT", None),
    ("يعمل به بعد تسعين يوما من بداية مدة المجلس", "AFTER_REFERENCE_EVENT", "تسعين يوما"),
    ("يعمل به من التاريخ الذي يحدده الوزير", "DATE_DETERMINED_BY_AUTHORITY", None),
    ("ينفذ النظام اعتبارا من 1 / 1 / 1440 هـ", "EXPLICIT_HIJRI_DATE", None),
    ("لا شيء هنا", None, None),
]


def test_each_rule(spark):
    rows = [(f"k{i}", t) for i, (t, _, _) in enumerate(CLAUSES)]
    df = E.classify_commencement(spark.createDataFrame(rows, "raw_object_key string, text string"))
    got = {r["raw_object_key"]: (r["rule"], r["duration_text"]) for r in df.collect()}
    for i, (_, rule, delay) in enumerate(CLAUSES):
        assert got[f"k{i}"] == (rule, delay), CLAUSES[i][0]


def test_rule_order_beats_position(spark):
    text = "يعمل به من تاريخ صدوره ثم يعمل به من تاريخ نشره"
    df = E.classify_commencement(spark.createDataFrame([("k", text)], "raw_object_key string, text string"))
    assert df.first()["rule"] == "FROM_PUBLICATION"


@pytest.mark.parametrize("phrase,unit,value", [
    ("180 يوما", "days", 180), ("٩٠ يوما", "days", 90), ("6 أشهر", "days", 6), ("مائة وثمانين يوما", "days", 180),
    ("ستة أشهر", "months", 6), ("أربعة أشهر", "months", 1), ("ثمانية عشر شهرا", "months", 18), ("سنة", "months", 12),
    ("مدة غير معلومة", None, None),
])
def test_durations(spark, phrase, unit, value):
    df = spark.createDataFrame([("k", phrase)], "raw_object_key string, duration_text string")
    r = E.resolve_durations(df).first()
    assert (r["unit"], r["value"]) == (unit, value)


def test_effective_dates(spark):

    rows = [
        ("AFTER_PUBLICATION", "months", 1, dt.date(2024, 1, 31), dt.date(2024, 2, 29), "EXTRACTED"),
        ("FIRST_MONTH_AFTER_PUBLICATION_DELAY", "days", 20, dt.date(2023, 12, 20), dt.date(2024, 2, 1), "EXTRACTED"),
        ("NEXT_DAY_FROM_PUBLICATION", None, None, dt.date(2023, 12, 31), dt.date(2024, 1, 1), "EXTRACTED"),
        ("AFTER_PUBLICATION", None, None, dt.date(2023, 12, 31), None, "ERROR"),
        ("FROM_PUBLICATION", None, None, None, None, "NOT_COMPUTABLE"),
        (None, None, None, dt.date(2023, 1, 1), None, "NOT_FOUND"),
    ]
    df = spark.createDataFrame(rows, "rule string, unit string, value int, pub date, want date, want_status string")
    d, s, _ = E.effective_cols(F.col("rule"), F.col("unit"), F.col("value"), F.lit(None).cast("date"), F.col("pub"), F.lit(None).cast("date"))
    for r in df.select("want", "want_status", d.alias("d"), s.alias("s")).collect():
        assert (r["d"], r["s"]) == (r["want"], r["want_status"])


def test_hijri_conversion(spark):
    months = E.hijri_month_table(spark)
    rows = [("a", 1445, 1, 1), ("b", 1445, 13, 1), ("c", 1445, 1, 31), ("d", 1342, 1, 1), ("e", 1443, 9, 11)]
    df = spark.createDataFrame(rows, "raw_object_key string, hijri_year int, hijri_month int, hijri_day int")
    got = {r[0]: r["gregorian_date"] for r in E.convert_hijri_dates(df, months).collect()}
    assert got["a"] == dt.date(2023, 7, 19)
    assert got["b"] is None and got["c"] is None and got["d"] is None
    assert got["e"] == dt.date(2022, 4, 12)
    assert months.count() == (1500 - 1343 + 1) * 12


# Invented clauses in wordings that a text may use and the ones above do not.
@pytest.mark.parametrize("text,rule", [
    ("ويعمل بهذا النظام من تاريخ نشره", "FROM_PUBLICATION"),
    ("يعمل به من تاريخ نشره", "FROM_PUBLICATION"),                       # no-break spaces
    ("يعمل بهذا النظام اعتبارا من تاريخ نشره", None),                              # dated wording is not a rule
    ("يعمل به ابتداء من أول الشهر التالي لانقضاء ستين يوما من تاريخ نشره", None),   # 'first' with hamza
    ("يعمل به بعد وقت ما من بداية السنة\nيعمل به من التاريخ الذي يحدده الوزير", "DATE_DETERMINED_BY_AUTHORITY"),
    ("يبلغ هذا القرار لمن يلزم لتنفيذه", None),
    ("", None),
    (None, None),
])
def test_other_wordings(spark, text, rule):
    df = spark.createDataFrame([("k", text)], "raw_object_key string, text string")
    assert E.classify_commencement(df).first()["rule"] == rule


def test_white_space_of_any_width_is_stripped_and_visible_ends_stay(spark):
    from lawtrail.functions.text import strip

    texts = ["نص ", "نص　", "نص  \n", "نص\u0085", "ب", "\U0001F600", " ", "", "a", "é\t", "ن é"]
    rows = spark.createDataFrame([(t,) for t in texts], "t string").select("t", strip(F.col("t")).alias("s")).collect()
    assert [r.s for r in rows] == [r.t.strip() for r in rows]
