import random

from pyspark.sql import Window
from pyspark.sql import functions as F

from lawtrail.operators.ranking import dense_sequence, distributed_lag


def _rows():
    rnd = random.Random(7)
    rows = [("hot", "a", v, f"h{rnd.randint(0, 3)}") for v in range(1, 400)]          # one group holds most rows
    rows += [(f"g{i}", "b", v, f"h{rnd.randint(0, 2)}") for i in range(30) for v in range(1, rnd.randint(2, 9))]
    return rows


def test_distributed_lag_equals_window(spark):
    df = spark.createDataFrame(_rows(), "law string, art string, v int, h string")
    want = df.withColumn("p", F.lag("h").over(Window.partitionBy("law", "art").orderBy("v")))
    got = distributed_lag(df, ["law", "art"], "v", "h", "p", block_size=7)
    assert sorted(map(tuple, got.select("law", "art", "v", "h", "p").collect())) == sorted(map(tuple, want.collect()))


def test_dense_sequence_equals_row_number(spark):
    df = spark.createDataFrame([(r[0], f"k{r[2]:05d}") for r in _rows()], "g string, o string")
    want = df.withColumn("n", F.row_number().over(Window.partitionBy("g").orderBy("o")).cast("long"))
    got = dense_sequence(df, "g", "o", F.substring("o", 1, 5), "n")
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, want.collect()))


def test_distributed_running_sum_equals_window(spark):
    from lawtrail.operators.ranking import distributed_running_sum

    df = spark.createDataFrame([(r[0], r[2], int(r[3][1:])) for r in _rows()], "g string, t int, x int")
    w = Window.partitionBy("g").orderBy("t").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    want = df.withColumn("s", F.sum("x").over(w))
    got = distributed_running_sum(df, ["g"], ["t"], "x", "s", partitions=7)
    assert sorted(map(tuple, got.select("g", "t", "x", "s").collect())) == sorted(map(tuple, want.collect()))


def test_late_objects_brute_force(spark):
    import datetime as dt

    from lawtrail.operators.timeline import late_objects

    rnd = random.Random(3)
    rows = []
    for i in range(300):
        law = "hot" if i % 3 else f"l{i % 5}"
        c = dt.date(2025, 1, 1) + dt.timedelta(days=rnd.randint(0, 60))
        landed = dt.datetime.combine(c, dt.time()) + dt.timedelta(hours=rnd.choice([1, 2, 30 * 24, 5 * 24]))
        rows.append((f"k{i}", law, dt.date(2000, 1, 1), c, landed))
    df = spark.createDataFrame(rows, "raw_object_key string, title_ar string, issue_date date, collected_at date, landed_at timestamp")
    got = {r[0]: r["overtaken_by"] for r in late_objects(df).collect()}
    want = {}
    for k, law, _, c, landed in rows:
        n = sum(1 for _, law2, _, c2, l2 in rows if law2 == law and c2 > c and l2 < landed)
        if n:
            want[k] = n
    assert got == want
