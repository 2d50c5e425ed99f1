"""Dates of laws that wait for other laws, on small invented laws."""

import datetime as dt

from lawtrail.operators import references

SCHEMA = ("title_ar string, issue_date date, text string, publication_date date, rule string, duration_text string, "
          "ext_status string, effective_date date")
DAY, ISSUED = dt.date(2020, 1, 31), dt.date(2019, 1, 1)


def law(title, text="", rule="FROM_PUBLICATION", date=None, issued=ISSUED, published=None, delay=None):
    status = "NOT_COMPUTABLE" if rule in (references.FROM_LAW, references.AFTER_REGULATION) else "EXTRACTED"
    return title, issued, text, published, rule, delay, status, date


def waiting(title, source, **more):
    return law(title, f"يعمل به {references.FROM_START_OF} {source}.", references.FROM_LAW, **more)


def found(spark, laws):
    rows = references.dependent_effective_dates(spark.createDataFrame(laws, SCHEMA)).collect()
    return {(r.title_ar, r.issue_date): (r.source_title, r.effective_date) for r in rows}


def test_chain_of_twenty_and_circles(spark):
    chain = [waiting(f"نظام {k}", f"نظام {k + 1}") for k in range(20)] + [law("نظام 20", date=DAY)]
    circle = [waiting("دائرة أ", "دائرة ب"), waiting("دائرة ب", "دائرة ج"), waiting("دائرة ج", "دائرة أ"), waiting("قبلها", "دائرة أ"), waiting("نفسه", "نفسه")]
    dates = found(spark, chain + circle)
    assert len(dates) == 25
    assert all(dates[f"نظام {k}", ISSUED] == (f"نظام {k + 1}", DAY) for k in range(20))
    assert {dates[t, ISSUED] for t in ("دائرة أ", "دائرة ب", "دائرة ج", "قبلها", "نفسه")} == {
        ("دائرة ب", None), ("دائرة ج", None), ("دائرة أ", None), ("نفسه", None)}


def test_which_law_is_meant(spark):
    older, later = dt.date(2001, 1, 1), dt.date(2002, 2, 2)
    start = references.FROM_START_OF
    dates = found(spark, [
        law("نظام العمل", date=older, issued=older), law("نظام العمل", date=later, issued=later), law("نظام العمل البحري", date=DAY),
        waiting("الأطول", "نظام  العَمل البحري"),  # runs of spaces and diacritics don't matter
        waiting("كلمات كاملة", "نظام العمل البحرية"),
        waiting("مجهول", "قانون آخر"),
        law("الأول", f"{start} شيء، و{start} نظام العمل، و{start} نظام العمل البحري", references.FROM_LAW),
        waiting("بلا تاريخ إصدار", "نظام العمل", issued=None),
    ])
    assert dates == {
        ("الأطول", ISSUED): ("نظام العمل البحري", DAY), ("كلمات كاملة", ISSUED): ("نظام العمل", later), ("مجهول", ISSUED): (None, None),
        ("الأول", ISSUED): ("نظام العمل", later), ("بلا تاريخ إصدار", None): ("نظام العمل", later)}


def test_after_the_regulation(spark):
    after = references.AFTER_REGULATION
    dates = found(spark, [
        law("نظام أ", rule=after, delay="تسعين يوما"), law("اللائحة التنفيذية لنظام أ", published=DAY),
        law("نظام ب", rule=after, delay="تسعين يوما"), waiting("تابع", "نظام أ"),
        law("نظام ج", rule=after, delay="تسعين يوما"), law("اللائحة التنفيذية لنظام ج")])
    ninety = DAY + dt.timedelta(90)
    assert dates == {
        ("نظام أ", ISSUED): ("اللائحة التنفيذية لنظام أ", ninety), ("نظام ب", ISSUED): (None, None), ("تابع", ISSUED): ("نظام أ", ninety),
        ("نظام ج", ISSUED): ("اللائحة التنفيذية لنظام ج", None)}
    assert found(spark, []) == {}
