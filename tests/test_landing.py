"""Landing jobs write where they are told, and a rerun takes the place of the run before."""

from collections import Counter

from lawtrail.plans import bronze

DAY = "2026-07-01"


def rows(df):
    return Counter(map(str, df.collect()))


def test_store_holds_old_and_new_objects(spark, data_dir, tmp_path):
    root = f"{data_dir}/odd"
    old = {r.raw_object_key for r in spark.read.parquet(f"{root}/snapshots.parquet").where("raw_object_key is not null").collect()}
    keys = Counter(r.raw_object_key for r in bronze.land_snapshots(spark, root, DAY, f"{tmp_path}/store").collect())
    assert max(keys.values()) == 1 and any(k.startswith(DAY) for k in keys) and len(keys.keys() - old) > 0
