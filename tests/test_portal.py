"""Nested law documents and article search, against plain Python."""

import math
import re
from lawtrail.plans import folder

HEADER = "الاسم\n{}\nتاريخ الإصدار\n1445/01/01 هـ  الموافق : 19/07/2023 مـ\nتاريخ النشر\nغير محدد\nالحالة\nساري\n"
# Invented laws: articles before the first chapter, an empty chapter, an older text, and one without articles.
LAWS = [
    ("2025-02-01/a/raw.txt", HEADER.format("أ") + "المادة الأولى:\nتمهيد\nالفصل الأول: عام\nالمادة الثالثة:\nج\nالمادة الثانية:\nب\nالفصل الثاني\n"),
    ("2025-01-01/b/raw.txt", HEADER.format("أ") + "المادة الأولى:\nقديم\n"),
    ("2025-01-01/c/raw.txt", HEADER.format("ب") + "نص بلا مواد\n"),
]


def test_documents_in_reading_order(spark, tmp_path):
    rows = spark.createDataFrame([(k, "x", t) for k, t in LAWS], "raw_object_key string, document_id string, text string")
    rows.selectExpr("*", "to_date(substring(raw_object_key, 1, 10)) AS collected_at", "timestamp'2025-03-01' AS landed_at").write.parquet(f"{tmp_path}/snapshots.parquet")
    spark.createDataFrame([("s", "National Legislation Bureau")], "id string, name_en string").write.parquet(f"{tmp_path}/sources.parquet")
    found = {r.title_ar: r for r in folder.publish_law_documents(spark, str(tmp_path), f"{tmp_path}/out").collect()}
    chapters = [(c.title_ar, [tuple(a) for a in c.articles]) for c in found["أ"].chapters]
    # An article's text runs to the next article, so it holds the chapter heading between them.
    first, second = "تمهيد\nالفصل الأول: عام", "ب\nالفصل الثاني"
    assert chapters == [("بدون فصول", [(1, first)]), ("الفصل الأول: عام", [(3, "ج"), (2, second)]), ("الفصل الثاني", [])]
    assert found["ب"].chapters == [] and str(found["أ"].collected_at) == "2025-02-01"
    assert spark.read.json(f"{tmp_path}/out/documents").count() == 2
