"""Nearest rows against a full comparison, on made-up vectors."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from lawtrail.llm import nearest_codes


@pytest.mark.parametrize("indexed", [100, 1_000_000])
def test_nearest_rows_equal_a_full_comparison(spark, monkeypatch, indexed):
    monkeypatch.setattr(nearest_codes, "INDEXED", indexed)
    rng = np.random.default_rng(4)
    centres = rng.normal(size=(6, 40))
    vectors = [(i, (centres[i % 6] + rng.normal(size=40) * 0.6).tolist()) for i in range(300)]
    vectors += [(i, vectors[0][1]) for i in range(300, 330)] + [vectors[20], (None, vectors[7][1]), (340, None), (360, []), (380, [1.0, None])]
    rows = spark.createDataFrame(vectors, "vec_id long, embedding array<float>").repartition(3)
    found = nearest_codes.nearest_rows(rows, F.col("vec_id") % 20 == 0, 7).collect()

    stored = [(i, [x is not None and x > 0 for x in v] + [False] * (40 - len(v))) for i, v in vectors if v]
    expected = []
    for i, bits in stored:
        if i is not None and i % 20 == 0:
            near = sorted((sum(a != b for a, b in zip(bits, other)), -1 if j is None else j) for j, other in stored)[:7]
            expected += [(i, rank, j, d) for rank, (d, j) in enumerate(near, 1)]
    assert sorted((r.vec_id, r.rank, -1 if r.near_id is None else r.near_id, r.distance) for r in found) == sorted(expected)


def test_no_vectors(spark):
    none = spark.createDataFrame([], "vec_id long, embedding array<float>")
    assert nearest_codes.nearest_rows(none, F.lit(True)).count() == 0
