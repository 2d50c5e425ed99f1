"""States of laws over time and the complete article reader, against plain Python on whole texts."""

import itertools

import pytest
from lawtrail.operators import documents as D


def by_day(states):
    return [list(day)[-1] for _, day in itertools.groupby(states, key=lambda s: s[0])]


# Invented text with an article for each loss of the plain reader.
COMPLETE = (
    "المادة الأولى\nسطر أول\nسطر ثان وفيه تعليق على الاسم\nالمادة الثانية عشر:\nأ\nالمادة الثانية والثلاثون :\nب\n"
    "المادة الخامسة بعد المائة\nج\nالمادة المائتان\nد\nالمادة الحادية والعشرون بعد الثلاثمائة: عنوان\nهـ\nتعديلات المادة\n"
    "لتكون بالنص الآتي: الجديد\nالمادة (1234567890123456789):\nبقية\nالمادة (12345678901):\nو\n  الاسم \t\nاسمك\n"
)


@pytest.mark.parametrize("line_end", ["\n", "\r\n"])
def test_complete_articles(spark, line_end):
    rows = spark.createDataFrame([("2025-01-01/a/raw.txt", COMPLETE.replace("\n", line_end))], "raw_object_key string, text string")
    found = {r.number: r.content_ar.replace("\r\n", "\n") for r in D.complete_articles(rows).collect()}
    assert found == {
        1: "سطر أول\nسطر ثان وفيه تعليق على الاسم", 12: "أ", 32: "ب", 105: "ج", 200: "د",
        321: "الجديد\nالمادة (1234567890123456789):\nبقية", 12345678901: "و",
    }


def test_every_ordinal_is_read(spark):
    from lawtrail.functions.ordinals import feminine_ordinal

    texts = [(f"2025-01-01/{n}/raw.txt", f"المادة {feminine_ordinal(n)}: عنوان\nنص") for n in range(1, 1000)]
    rows = D.segment_articles(spark.createDataFrame(texts, "raw_object_key string, text string"), complete=True).collect()
    assert len(rows) == 999 and all(r.raw_object_key.split("/")[1] == str(r.number) for r in rows)
