"""Whitening of embeddings: leading components, uncorrelated and of unit variance.

Two passes over the distinct vectors add up their means and, centred by these, their
covariance: every task sums its own part and only sums travel. The covariance is as small
as the vectors are long, so its leading components are found in one place: Householder
reflections make it tridiagonal, bisection by Sturm counts closes in on the eigenvalues
asked for, and inverse iteration gives their vectors, kept at right angles where
eigenvalues are close. All rows are then projected on them.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sparsely.llm.tables import map_batches, staged

#: Steps for each unit of an embedding's entries.
STEPS = 256
#: Eigenvalues within this part of the largest are one cluster.
CLOSE = 1e-3


def tridiagonal(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray, list[np.ndarray]]:
    """Diagonal, off-diagonal and reflections of a symmetric matrix in tridiagonal form."""
    a, reflections = np.array(matrix, float), []
    for k in range(len(a) - 2):
        v = a[k + 1 :, k].copy()
        v[0] += np.copysign(np.linalg.norm(v), v[0])
        length = np.linalg.norm(v)
        v = v / length if length > 0 else v
        reflections.append(v)
        a[k + 1 :, k:] -= 2 * np.outer(v, v @ a[k + 1 :, k:])
        a[k:, k + 1 :] -= 2 * np.outer(a[k:, k + 1 :] @ v, v)
    return np.diag(a).copy(), np.diag(a, -1).copy(), reflections


def eigenvalue(diagonal: np.ndarray, beside: np.ndarray, rank: int) -> float:
    """The eigenvalue that ``rank`` others exceed, to the last bit that bisection can tell."""
    reach = np.abs(np.append(beside, 0)) + np.abs(np.append(0, beside))
    low, high = float(np.min(diagonal - reach)), float(np.max(diagonal + reach))
    tiny = np.finfo(float).tiny + np.finfo(float).eps ** 2 * max(abs(low), abs(high))
    squares = np.append(0, beside**2).tolist()
    while low < (middle := (low + high) / 2) < high:
        larger, pivot = 0, 1.0
        for d, square in zip(diagonal.tolist(), squares):
            pivot = d - middle - square / pivot
            pivot = pivot if abs(pivot) > tiny else -tiny
            larger += pivot > 0
        low, high = (middle, high) if larger > rank else (low, middle)
    return high


def leading_components(matrix: np.ndarray, most: int) -> tuple[np.ndarray, np.ndarray]:
    """Up to ``most`` eigenvalues, falling, and their unit vectors as columns; those not above rounding are left out."""
    diagonal, beside, reflections = tridiagonal(matrix)
    size = len(diagonal)
    values = np.array([eigenvalue(diagonal, beside, rank) for rank in range(min(most, size))])
    least = size * np.finfo(float).eps * max(values, default=0.0)
    values = values[values > least]
    band, vectors = np.diag(diagonal) + np.diag(beside, 1) + np.diag(beside, -1), np.zeros((size, len(values)))
    for k, value in enumerate(values):
        cluster = vectors[:, :k][:, values[:k] - value < CLOSE * values[0]]
        # Off the eigenvalue by less than rounding, further for each of a cluster, so that the system can be solved.
        shifted = band - (value + (k + 1) * np.finfo(float).eps * values[0]) * np.eye(size)
        x = np.random.default_rng(k).standard_normal(size)
        for _ in range(4):
            x = np.linalg.solve(shifted, x / np.linalg.norm(x))
            for _ in range(2):
                x = x / np.linalg.norm(x)
                x -= cluster @ (cluster.T @ x)
        vectors[:, k] = x / np.linalg.norm(x)
    for k, v in reversed(list(enumerate(reflections))):
        vectors[k + 1 :] -= 2 * np.outer(v, v @ vectors[k + 1 :])
    return values, vectors


def _matrix(vectors: pa.Array) -> np.ndarray:
    return vectors.flatten().to_numpy(zero_copy_only=False).reshape(len(vectors), -1)


def _sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    total = 0
    for batch in batches:
        total = total + _matrix(batch.column(0)).sum(axis=0) if len(batch) else total
    if np.ndim(total):
        yield pa.record_batch([pa.array(np.arange(len(total))), pa.array(total)], ["at", "total"])


def _covariance(vectors: DataFrame, n: int, mean: np.ndarray, weights: np.ndarray | None = None) -> np.ndarray:
    """Covariance of centred vectors, or of what ``weights`` make of them."""

    def products(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = 0
        for batch in batches:
            centred = _matrix(batch.column(0)) - mean if len(batch) else np.zeros((0, len(mean)))
            centred = centred if weights is None else centred @ weights
            total = total + centred.T @ centred
        if np.ndim(total):
            yield pa.record_batch([pa.array(np.arange(total.size)), pa.array(total.ravel())], ["at", "total"])

    size = len(mean) if weights is None else weights.shape[1]
    rows = map_batches(vectors, products, "at long, total double").groupBy("at").agg(F.sum("total").alias("total")).collect()
    found = np.zeros(size * size)
    for row in rows:
        found[row["at"]] = row["total"] / n
    return found.reshape(size, size)


def whitened(rows: DataFrame, vector: str = "embedding", components: int = 4) -> DataFrame:
    """A row for each of ``rows`` and each leading component, without the column ``vector``.

    An entry c counts as ``floor(256 * c)``. The mean and the covariance (with divisor n) are those of
    the n distinct vectors, so copies don't weigh more. Added columns: component (from 1), n,
    deviation (squared distance from the mean, times n squared; exact, null beyond 38 digits),
    whitened (place on the component, in standard deviations), explained (the component's share
    of the variance) and identity_error (the largest difference between the covariance of the
    whitened distinct vectors and the identity). Columns so called are replaced.

    Rows whose vector is null, empty or holds a null or an entry that isn't finite are dropped, and so are
    those of another length than most distinct vectors. Components without variance are left out:
    if all vectors are equal, or there is none, the result is empty.
    """
    rows = rows.drop("component", "n", "deviation", "whitened", "explained", "identity_error")
    finite = lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < float("inf"))
    usable = F.coalesce(F.forall(F.col(vector).cast("array<double>"), finite), F.lit(False)) & (F.size(vector) > 0)
    steps = F.transform(F.col(vector).cast("array<double>"), lambda c: F.floor(c * STEPS))
    kept = rows.where(usable).select(steps.alias("x"), F.struct(*(rows[c] for c in rows.columns if c != vector)).alias("row"))

    distinct = staged(kept.select("x").distinct(), "vectors")
    lengths = distinct.groupBy(F.size("x").alias("length")).agg(F.count("*").alias("n"))
    length, n = lengths.orderBy(F.desc("n"), "length").first() or (0, 0)
    distinct = distinct.where(F.size("x") == length)
    sums = map_batches(distinct, _sums, "at long, total long").groupBy("at").agg(F.sum(F.col("total").cast("decimal(38,0)")).alias("total"))
    sums = [int(row["total"]) for row in sums.orderBy("at").collect()]
    mean = np.array([total / n for total in sums])
    covariance = _covariance(distinct, n, mean)
    values, vectors = leading_components(covariance, components)
    weights = vectors / np.sqrt(values)
    error = np.abs(_covariance(distinct, n, mean, weights) - np.eye(len(values))).max(initial=0.0) if len(values) else 0.0

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        whole = np.array(sums, np.int64)
        for batch in batches:
            if not len(batch):
                continue
            x = _matrix(batch.column(0))
            places = (x - mean) @ weights
            lists = pa.ListArray.from_arrays(np.arange(len(x) + 1, dtype=np.int32) * weights.shape[1], places.ravel())
            squares, products = (_exact((x * other).sum(axis=1), (x * other.astype(float)).sum(axis=1)) for other in (x, whole))
            yield pa.record_batch([batch.column(1), lists, squares, products], ["row", "places", "squares", "products"])

    schema = f"row {kept.schema['row'].dataType.simpleString()}, places array<double>, squares long, products long"
    found = map_batches(kept.where(F.size("x") == length), project, schema)
    whole = lambda value: F.lit(str(value)).cast("decimal(38,0)")
    deviation = F.try_subtract(F.try_multiply(whole(n * n), F.col("squares").cast("decimal(19,0)")), F.try_multiply(whole(2 * n), F.col("products").cast("decimal(19,0)")))
    deviation = F.try_add(deviation, whole(sum(total * total for total in sums))).cast("decimal(38,0)")
    found = found.select("row", deviation.alias("deviation"), F.posexplode("places").alias("at", "whitened"))
    explained = F.get(F.array(*map(F.lit, (values / np.trace(covariance)).tolist())).cast("array<double>"), F.col("at"))
    return found.select(
        "row.*", (F.col("at") + 1).alias("component"), F.lit(n).cast("long").alias("n"), "deviation", "whitened",
        explained.alias("explained"), F.lit(float(error)).alias("identity_error"),
    )


def _exact(total: np.ndarray, about: np.ndarray) -> pa.Array:
    """Whole sums, null where they are too large for 64 bits."""
    return pa.array(total, pa.int64(), mask=np.abs(about) > 9.2e18)
