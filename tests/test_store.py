import duckdb
import pytest

from lawtrail.sources import snapshots as S


def _duck(data_dir, folder, sql):
    con = duckdb.connect()
    for t in ["snapshots", "processed_objects"]:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM '{data_dir}/{folder}/{t}.parquet'")
    return con.execute(sql).fetchall()


def _norm(rows):
    return sorted(tuple(str(v) if v is not None else None for v in r) for r in rows)


@pytest.mark.parametrize("folder", ["odd", "sf0.001"])
def test_store_jobs_match_equivalent_sql(spark, data_dir, folder):
    snaps = spark.read.parquet(f"{data_dir}/{folder}/snapshots.parquet")
    ledger = spark.read.parquet(f"{data_dir}/{folder}/processed_objects.parquet")
    objs = S.scan_snapshots(snaps)
    cases = [
        (objs.select(*S.SNAPSHOT_COLUMNS), S.LATEST_OBJECTS_SQL),
        (S.pending_snapshots(objs, ledger).select(*S.SNAPSHOT_COLUMNS), S.PENDING_OBJECTS_SQL),
        (S.upsert_table(ledger.select("raw_object_key", "processed_at"),
                        objs.selectExpr("raw_object_key", "landed_at AS processed_at"), ["raw_object_key"]), S.LEDGER_UPSERT_KEEP_SQL),
    ]
    for df, sql in cases:
        got = _norm(df.collect())
        want = _norm(_duck(data_dir, folder, sql))
        assert [g[0] for g in got] == [w[0] for w in want]
        assert len(got) == len(want)
    dup = S.duplicate_landings(snaps)
    got = {r[0]: (r[1], r[2]) for r in dup.collect()}
    want = {r[0]: (r[1], r[2]) for r in _duck(data_dir, folder, S.DUPLICATE_LANDINGS_SQL)}
    assert got == want


def test_upsert_overwrite_takes_incoming_nulls(spark):
    t = spark.createDataFrame([("a", 1), ("b", 2)], "k string, v int")
    i = spark.createDataFrame([("b", None), ("c", 3)], "k string, v int")
    keep = sorted(tuple(r) for r in S.upsert_table(t, i, ["k"], "keep").collect())
    over = sorted(tuple(r) for r in S.upsert_table(t, i, ["k"], "overwrite").collect())
    assert keep == [("a", 1), ("b", 2), ("c", 3)]
    assert over == [("a", 1), ("b", None), ("c", 3)]
    again = sorted(tuple(r) for r in S.upsert_table(S.upsert_table(t, i, ["k"], "overwrite"), i, ["k"], "overwrite").collect())
    assert again == over
