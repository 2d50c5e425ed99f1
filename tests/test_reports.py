from pyspark.sql import functions as F

from lawtrail.operators import marts as G
from lawtrail.operators import quality as Q
from lawtrail.operators import reports as R
from test_history import DAYS, build


def _star(spark, n_regs):
    fact = spark.range(n_regs * 3).select(
        (F.col("id") % n_regs).cast("string").alias("regulation_id"),
        F.when(F.col("id") % 2 == 0, F.lit(20240105)).otherwise(F.lit(None)).cast("int").alias("date_key"),
        F.lit(2).alias("change_type_key"),
    )
    cal = spark.createDataFrame([(20240105, 2024, 1)], "date_key int, year int, month int")
    types = spark.createDataFrame([(1, "Added"), (2, "Updated"), (3, "Deleted")], "change_type_key int, change_type string")
    return {"fact_article_changes": fact, "dim_date": cal, "dim_change_type": types}


def test_approximate_measure_is_close_and_exact_when_small(spark):
    for n in (40, 20000):
        star = _star(spark, n)
        exact = {(r[0], r[1], r[2]): (r[3], r[4]) for r in R.change_monitoring(star).collect()}
        approx = {(r[0], r[1], r[2]): (r[3], r[4]) for r in R.approx_change_monitoring(star).collect()}
        assert exact.keys() == approx.keys()
        for k, (changes, regs) in exact.items():
            assert approx[k][0] == changes
            if regs < 100:
                assert approx[k][1] == regs
            assert abs(approx[k][1] - regs) <= 0.05 * regs


def test_measures_and_checks_of_a_small_history(spark):
    star = G.Star(spark, build(spark, DAYS))
    assert R.total_regulations(star).first()[0] == 2
    assert [tuple(r) for r in R.status_distribution(star).collect()] == [("Active", 2, 1.0)]
    assert [tuple(r) for r in R.publication_trends(star).collect()] == [(2023, 2)]
    # Three articles in all texts of the first law, one of them in two wordings.
    assert {(r.title_ar, r.articles, r.revisions) for r in R.article_counts(star).collect()} == {("نظام أ", 3, 4), ("نظام ب", 1, 1)}
    assert [(r.title_ar, r.current_version, r.articles) for r in R.regulation_register(star).collect()] == [("نظام أ", 2, 3), ("نظام ب", 1, 1)]
    assert [(r.year, r.month, r.changes, r.regulations) for r in R.change_monitoring(star).collect()] == [(2023, 7, 1, 1)]
    days = star["dim_date"].orderBy("date_key").collect()
    assert [(d.date_key, d.day, d.weekday) for d in days] == [(20230700 + d, d, w.ljust(9)) for d, w in zip(range(19, 24), (
        "Wednesday", "Thursday", "Friday", "Saturday", "Sunday"))]
    [report] = Q.change_report(star).collect()
    assert (report.regulation, report.article, report.version_number, report.change_type) == ("نظام أ", "المادة الثانية", 2, "Updated")
    kinds = {(r.article_title_ar, r.change_type_key) for r in G.fact_all_changes(star.history).collect()}
    assert kinds == {("المادة الثانية", 2), ("المادة الثالثة", 1)}

    regulations = star["dim_regulations"]
    star["dim_regulations"] = regulations.unionByName(regulations.withColumn("current_version", F.lit(None).cast("int")))
    assert Q.duplicate_keys(star).first()[0] == 2 and Q.missing_current_version(star).first()[0] == 2
    star["dim_regulations"] = regulations.where(F.col("title_ar") != "نظام أ")
    assert tuple(Q.orphan_facts(star).first()) == (1, 0)
