"""Whitening of embeddings along the leading eigenvectors of their exact covariance."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lawtrail.llm.batches import arrow_schema, to_batch

#: Entries are counted in steps of 1/SCALE, so that sums and products of them are whole numbers.
SCALE = 1024
#: Most corrections of the eigenvectors; each about squares their error, and four are usual.
CORRECTIONS = 12
_LONG = 2**63


def _whole_vectors(column: pa.Array, width: int | None = None) -> tuple[np.ndarray, np.ndarray]:
    """floor(SCALE * entry) of every vector without null or non-finite entries, one row each, and their places."""
    sizes = column.value_lengths().fill_null(0).to_numpy(zero_copy_only=False).astype(np.int64)
    values = column.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    row = np.repeat(np.arange(len(sizes)), sizes)
    whole = column.is_valid().to_numpy(zero_copy_only=False) & (np.bincount(row, ~np.isfinite(values), len(sizes)) == 0)
    out = np.zeros((len(sizes), int(sizes.max(initial=0)) if width is None else width))
    inside = whole[row]
    out[row[inside], (np.arange(len(values)) - np.repeat(np.cumsum(sizes) - sizes, sizes))[inside]] = np.floor(SCALE * values[inside])
    return out[whole], np.flatnonzero(whole)


def _sum_products(vectors: DataFrame, width: int, prepare: Callable[[np.ndarray], np.ndarray], size: int) -> np.ndarray:
    """Sums over all rows of a*b for every two columns a and b of ``prepare(rows)``, as Python integers or floats.

    A task sends one row for each pair of columns. Products of whole numbers stay exact while a task's sum is
    below 2**53, and the tasks' sums are added as decimals.
    """
    upper = np.triu_indices(size)
    schema = arrow_schema("a int, b int, product double")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((size, size))
        for batch in batches:
            rows = prepare(_whole_vectors(batch["embedding"], width)[0])
            total += rows.T @ rows
        yield to_batch((*upper, total[upper]), schema)

    sums = vectors.mapInArrow(run, "a int, b int, product double").groupBy("a", "b")
    out = np.zeros((size, size), object)
    for a, b, product in sums.agg(F.sum(F.col("product").cast("decimal(38,9)"))).collect():
        out[a, b] = out[b, a] = product
    return out


def eigenvectors(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Eigenvalues, falling, and unit eigenvectors (columns) of a symmetric matrix, to double precision.

    Single-precision eigenvectors are corrected by matrix products in the widest float: every off-diagonal entry of
    X'AX, divided by the distance of its two eigenvalues, tells how much of one vector to add to the other. Where
    eigenvalues are closer than the present error, that quotient means nothing: the vectors of such a cluster are
    turned by the eigenvectors of their own small, shifted matrix, in which the distances are large again.
    """
    a = matrix.astype(np.longdouble)
    scale = np.abs(a).max(initial=0) or 1
    a = a / scale
    x = np.linalg.eigh(a.astype(np.float32))[1].astype(np.longdouble)
    before = np.inf
    for _ in range(CORRECTIONS):
        error = np.eye(len(a)) - x.T @ x
        product = x.T @ a @ x
        values = np.diag(product) / (1 - np.diag(error))
        unsure = 2 * (np.linalg.norm(product - np.diag(values)) + np.linalg.norm(a) * np.linalg.norm(error))
        apart = values - values[:, None]
        clear = np.abs(apart) > unsure
        x += x @ np.where(clear, (product + values * error) / np.where(clear, apart, 1), error / 2)
        if unsure >= before / 2:  # only rounding is left
            break
        before = unsure
        order = np.argsort(-values)
        for cluster in np.split(order, np.flatnonzero(-np.diff(values[order]) > unsure) + 1):
            if len(cluster) > 1:
                part = x[:, cluster]
                shifted = part.T @ (a @ part - values[cluster].mean() * part)
                x[:, cluster] = part @ np.linalg.eigh(shifted.astype(np.float64))[1]
    x /= np.linalg.norm(x, axis=0)  # before the eigenvalues, which a longer vector would make greater
    values = np.einsum("ij,ij->j", x, a @ x)
    order = np.argsort(-values, kind="stable")
    return values[order] * scale, x[:, order]


def whiten(vectors: DataFrame, components: int = 8) -> DataFrame:
    """Every whole vector on the leading components, in units of their standard deviation.

    Entries become whole numbers, x = floor(1024 * entry); adding a constant to all of them would change no result.
    Three passes over ``embedding`` gather the sums of x, the products of centred x, and those of the whitened
    values; each sends numbers of dimensions, not rows. Sums and products are whole numbers, so the covariance has
    no rounding error however many rows there are.

    Returns vec_id, component (from 1, by falling variance), n (vectors used), deviation (squared distance of n*x from
    the sum of all x; null where it exceeds a long), whitened, explained (share of the variance) and identity_error
    (greatest entry of the whitened values' covariance minus the identity). Null vectors and those with null, infinite
    or NaN entries are left out; shorter ones count as ending in zeros; repeated rows each count. A component
    without any variance has null in ``whitened`` and does not count in ``identity_error``. Other columns are ignored.
    """
    vectors = vectors.select("vec_id", "embedding")
    sum_schema = arrow_schema("dimension int, total long")

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, _ = _whole_vectors(batch["embedding"])
            yield to_batch((np.arange(-1, rows.shape[1]), np.append(len(rows), rows.sum(axis=0))), sum_schema)

    told = dict(vectors.mapInArrow(add_up, "dimension int, total long").groupBy("dimension").agg(F.sum("total")).collect())
    n, width = told.pop(-1, 0), len(told)
    # Centred by the nearest whole number first; what is left of the mean is at most one half.
    sums = np.array([told[d] for d in range(width)], np.int64)
    middle = (2 * sums + n) // (2 * n or 1)
    rest = sums - n * middle
    products = _sum_products(vectors, width, lambda rows: rows - middle, width)
    exact = [[n * int(products[a, b]) - int(rest[a]) * int(rest[b]) for b in range(width)] for a in range(width)]
    high = np.array(exact, np.float64).reshape(width, width)
    low = np.array([[v - int(h) for v, h in zip(*row)] for row in zip(exact, high)], np.float64).reshape(width, width)
    covariance = (high.astype(np.longdouble) + low) / (n * n or 1)

    values, axes = eigenvectors(covariance)
    values, axes = values[:components], axes[:, :components]
    trace = float(np.trace(covariance))
    varied = values > 1e-15 * trace
    basis = (axes / np.sqrt(np.where(varied, values, np.inf))).astype(np.float64)
    explained = (values / (trace or 1)).clip(0).astype(np.float64)
    offset = rest / (n or 1)

    def project(rows: np.ndarray) -> np.ndarray:
        return (rows - middle - offset) @ basis

    size = len(values)
    spread = _sum_products(vectors, width, project, size).astype(np.float64) / (n or 1)
    identity_error = float(np.abs(spread - np.diag(varied.astype(float))).max(initial=0))
    id_type = vectors.schema["vec_id"].dataType.simpleString()
    out_type = f"vec_id {id_type}, component int, n long, deviation long, whitened double, explained double, identity_error double"
    out_schema = arrow_schema(out_type)

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, places = _whole_vectors(batch["embedding"], width)
            apart = n * (rows.astype(np.int64) - middle) - rest
            small = np.abs(apart).max(initial=0) < (_LONG / (width or 1)) ** 0.5
            squares = (apart if small else apart.astype(object)) ** 2
            deviation = [d if d < _LONG else None for d in squares.sum(axis=1).tolist()]
            whitened = np.where(varied, project(rows), np.nan).ravel()
            yield to_batch((
                batch["vec_id"].take(pa.array(np.repeat(places, size))), np.tile(np.arange(1, size + 1), len(rows)),
                np.full(len(whitened), n), [d for d in deviation for _ in range(size)],
                pa.array(whitened, from_pandas=True), np.tile(explained, len(rows)), np.full(len(whitened), identity_error),
            ), out_schema)

    return vectors.mapInArrow(write, out_type)


def whitened_embeddings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All embeddings on their eight leading components."""
    return whiten(spark.read.parquet(f"{sf_dir}/embeddings.parquet"))
