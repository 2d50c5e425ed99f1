"""Whitening against a plain calculation, on made-up vectors."""

import numpy as np
import pytest

from lawtrail.llm.whitening import eigenvectors, whiten


def _spread(values, seed=1):
    q = np.linalg.qr(np.random.default_rng(seed).normal(size=(len(values), len(values))))[0].astype(np.longdouble)
    for _ in range(3):  # orthogonal to the last bit
        q = q @ (3 * np.eye(len(q)) - q.T @ q) / 2
    return q, (q * np.array(values, np.longdouble)) @ q.T


@pytest.mark.parametrize("values", [[9, 5, 3, 2, 1], [7, 7 - 1e-9, 7 - 2e-9, 2, 1e-3, 0], [1e12, 1e12 - 1, 3, 2], [4, 1, 1, 1, 0.5]])
def test_eigenvectors_to_double_precision_even_where_clustered(values):
    q, matrix = _spread(values)
    found, axes = eigenvectors(matrix)
    assert np.allclose(found.astype(float), values, rtol=1e-14, atol=1e-14 * values[0])
    assert np.abs(axes.T @ axes - np.eye(len(values))).max() < 1e-15
    assert np.abs(matrix @ axes - axes * found).max() < 1e-15 * values[0]
    for i, v in enumerate(values):
        if values.count(v) == 1:
            assert abs(abs(q[:, i] @ axes[:, i]) - 1) < 1e-15


def test_whitened_rows(spark):
    rng = np.random.default_rng(2)
    clean = (rng.normal(size=(400, 12)) @ rng.normal(size=(12, 12)) / 9).astype(np.float32)
    clean[7] = clean[8]
    clean[9, 8:] = 0
    rows = [(i, v.tolist(), "x") for i, v in enumerate(clean)]
    rows[9] = (9, clean[9, :8].tolist(), "shorter than the others")
    odd = [(None, rows[3][1], None), rows[5], (900, None, "x"), (901, [1.0, None], "x"), (902, [float("nan")] * 12, "x"), (903, [float("inf")], "x")]
    found = whiten(spark.createDataFrame(rows + odd, "vec_id long, embedding array<float>, n string").repartition(5), 8).collect()

    x = np.floor(1024 * np.vstack([clean, clean[[3, 5]]]).astype(float)).astype(np.int64) + 100_000
    n, total = len(x), x.sum(axis=0)
    values, axes = np.linalg.eigh(np.cov(x.T, bias=True))
    expected = np.abs((x - total / n) @ axes[:, ::-1][:, :8] / np.sqrt(values[::-1][:8]))
    ids = [*range(400), None, 5]
    key = lambda r: (-1 if r[0] is None else r[0], r[1])
    want = sorted(((i, c + 1, int(((n * x[k] - total) ** 2).sum()), expected[k, c]) for k, i in enumerate(ids) for c in range(8)), key=key)
    got = sorted(((r.vec_id, r.component, r.deviation, abs(r.whitened)) for r in found), key=key)
    assert [g[:3] for g in got] == [w[:3] for w in want]
    assert np.allclose([g[3] for g in got], [w[3] for w in want], atol=1e-9)
    assert {r.n for r in found} == {n} and max(r.identity_error for r in found) < 1e-9
    assert sorted({r.explained for r in found}, reverse=True) == pytest.approx(values[::-1][:8] / values.sum())


def test_vectors_without_variance(spark):
    schema = "vec_id long, embedding array<float>"
    assert whiten(spark.createDataFrame([], schema)).count() == 0
    assert whiten(spark.createDataFrame([(1, None)], schema)).count() == 0
    single = whiten(spark.createDataFrame([(1, [0.5, 2.0])], schema)).collect()
    assert [(r.component, r.deviation, r.whitened, r.explained, r.identity_error) for r in single] == [(1, 0, None, 0, 0), (2, 0, None, 0, 0)]
    line = whiten(spark.createDataFrame([(1, [0.5, 2.0]), (2, [1.5, 2.0])], schema)).collect()
    assert sorted((r.component, r.whitened and abs(r.whitened)) for r in line) == [(1, 1), (1, 1), (2, None), (2, None)]
