import pyarrow as pa
from lawtrail.operators import pages as H

# Invented pages for the tests: one Arabic-label page, one English-style page, one failed fetch.
ARABIC = """<html><head><title>تفاصيل</title><script>var x = "لا";</script></head><body>
<nav><a href="/0">الرئيسية</a></nav><!-- تعليق -->
<div class="row"><label>الاسم</label><span>نظام تجريبي</span></div>
<div class="system_brief"><h3>نبذة</h3><div class="HTMLContainer"><p>وصف &amp; مختصر</p></div></div>
<div class="row"><label>تاريخ الإصدار</label><span>1445/01/01 هـ  الموافق : 9/7/2023 مـ</span></div>
<div class="row"><label>تاريخ النشر</label> 1445/01/05 هـ الموافق: 23/07/2023 مـ</div>
<div class="row"><label>الحالة</label><span>  ساري المفعول</span></div>
<div class="row"><label>أدوات إصدار النظام</label><span>مرسوم ملكي</span></div>
<a href="/Files/t.pdf">الوثيقة المترجمة</a>
<form><label>الإسم</label><input name="n"></form></body></html>"""
ENGLISH = """<html><body><p>Law name My Law Law description About it. Law Name</p>
<p>Issue Date 1444 Corresponding To 1/2/2022</p><p>Law Status active law</p>
<div><label>Issue Tools</label><a href="/t">Decree 7</a></div>
<a href="https://x.example/doc.pdf">Translated Document</a></body></html>"""


def test_catalog(spark):
    rows = [
        ("https://portal.example.org/BoeLaws/Laws/LawDetails/ab-12/1", ARABIC, None),
        ("/BoeLaws/Laws/LawDetails/CD-34/1", ENGLISH, None),
        ("https://portal.example.org/BoeLaws/Laws/LawDetails/ef-56/1", None, "timeout"),
        ("https://portal.example.org/BoeLaws/Laws/Folders/1", ARABIC, None),
    ]
    pages = spark.createDataFrame(rows, "url string, html string, fetch_error string")
    att = spark.createDataFrame([("https://portal.example.org/Files/t.pdf", b"%PDF")], "url string, content binary")
    cat = {r["source_url"]: r for r in H.page_catalog(pages, att, "2026-01-01", "2026-01-01 00:00:00").collect()}
    a = cat[rows[0][0]]
    assert a["document_id"] == "ab-12" and a["law_name"] == "نظام تجريبي" and a["law_description"] == "وصف & مختصر"
    assert (a["issue_date"], a["publication_date"], a["status"]) == ("2023-07-09", "2023-07-23", "Active")
    assert a["translated_document_url"] == "https://portal.example.org/Files/t.pdf"
    assert a["bronze_pdf_path"] == "2026-01-01/ab-12/translated.pdf" and a["bronze_txt_path"] == "2026-01-01/ab-12/raw.txt"
    e = cat[rows[1][0]]
    assert (e["document_id"], e["law_name"], e["law_description"]) == ("CD-34", "My Law", "About it.")
    assert (e["issue_date"], e["status"], e["issuing_tool"]) == (None, "Active", "Decree 7")  # dates come from labels only
    assert e["translated_document_url"] == "https://x.example/doc.pdf" and e["bronze_pdf_path"] is None
    for bad in (rows[2][0], rows[3][0]):
        assert cat[bad]["error"] and cat[bad]["document_id"] is None and cat[bad]["law_name"] is None


def test_discover_links(spark):
    def listing(*hrefs):
        return "<ul>" + "".join(f'<li><a href="{h}">x</a></li>' for h in hrefs) + '</ul><a href="/BoeLaws/Laws/Search?page=2">next</a>'

    rows = [
        (1, listing("/BoeLaws/Laws/LawDetails/a/1", "/BoeLaws/Laws/LawDetails/b/1", "/BoeLaws/Laws/LawDetails/a/1")),
        (2, listing("https://portal.example.org/BoeLaws/Laws/LawDetails/b/1", "/BoeLaws/Laws/LawDetails/c/1")),
        (3, listing()),
        (4, listing("/BoeLaws/Laws/LawDetails/d/1")),
    ]
    df = spark.createDataFrame(rows, "page_number bigint, html string")
    got = {r["url"].rsplit("/", 2)[1]: (r["page_number"], r["position"]) for r in H.discover_links(df).collect()}
    assert got == {"a": (1, 1), "b": (1, 2), "c": (2, 2)}


def test_key_pages_match_equivalent_sql(spark, data_dir):
    import duckdb

    for folder in ("odd", "sf0.001"):
        path = f"{data_dir}/{folder}/law_pages.parquet"
        got = sorted((r[0], r[2], r[3]) for r in H.key_pages(spark.read.parquet(path)).select("url", "fetched_at", "document_id", "failed").collect())
        con = duckdb.connect()
        con.execute(f"CREATE VIEW law_pages AS SELECT * FROM '{path}'")
        want = sorted((r[0], r[2], r[3]) for r in con.execute(H.KEYED_PAGES_SQL).fetchall())
        assert got == want
