"""Whitening of vectors: coordinates along their principal components, each with unit variance.

Spark sums the vectors and the products of what is left after taking off the mean.  The matrix of
these sums, whose size follows the length of a vector, is made tridiagonal by reflections; counting
sign changes finds its largest eigenvalues, and inverse iteration their vectors.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, functions as F

from clicktide.llm.components import stored
from clicktide.sources.tables import read_table

COMPONENTS = 8
#: Eigenvalues below this share of the largest one are rounding errors.
FLAT = 1e-13
#: Eigenvalues as close as this share of the largest one have their vectors made orthogonal.
CLUSTER = 1e-3


class Whitening(NamedTuple):
    """What was fitted to the vectors of one length; components are in columns."""
    n: int
    sums: list[int]
    variance: float
    values: np.ndarray
    components: np.ndarray


def tridiagonal(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray, list[np.ndarray]]:
    """Diagonal and off-diagonal of a similar tridiagonal matrix, and the normals of the
    reflections that lead to it."""
    matrix = matrix.copy()
    normals = []
    for k in range(len(matrix) - 2):
        normal = matrix[k + 1:, k].copy()
        normal[0] += np.copysign(np.linalg.norm(normal), normal[0])
        size = np.linalg.norm(normal)
        normal = normal / size if size else normal
        normals.append(normal)
        rest = matrix[k + 1:, k:]
        rest -= 2 * np.outer(normal, normal @ rest)
        rest = matrix[k:, k + 1:]
        rest -= 2 * np.outer(rest @ normal, normal)
    return np.diag(matrix).copy(), np.diag(matrix, -1).copy(), normals


def largest_eigenvalues(diagonal: np.ndarray, beside: np.ndarray, count: int) -> np.ndarray:
    """The ``count`` largest eigenvalues, falling, each by halving an interval that holds it.

    The number of negative pivots of T - x is the number of eigenvalues below x.
    """
    size = len(diagonal)
    reach = np.abs(np.append(beside, 0)) + np.abs(np.append(0, beside))
    low = np.full(count, (diagonal - reach).min())
    high = np.full(count, (diagonal + reach).max())
    wanted = size - 1 - np.arange(count)
    tiny = np.finfo(float).tiny / np.finfo(float).eps + np.finfo(float).eps ** 2 * np.abs(high).max()
    while True:
        middle = low + (high - low) / 2
        if ((middle <= low) | (middle >= high)).all():
            return middle
        below = np.zeros(count, int)
        pivot = np.ones(count)
        for i in range(size):
            pivot = diagonal[i] - middle - (beside[i - 1] ** 2 / pivot if i else 0)
            pivot = np.where(np.abs(pivot) < tiny, -tiny, pivot)
            below += pivot < 0
        low, high = np.where(below <= wanted, middle, low), np.where(below <= wanted, high, middle)


def solve(diagonal: np.ndarray, beside: np.ndarray, right: np.ndarray, tiny: float) -> np.ndarray:
    """The solution of a tridiagonal system by elimination with row exchanges."""
    size = len(diagonal)
    rows = np.zeros((size, 3))
    right = right.copy()
    now = [diagonal[0], beside[0] if size > 1 else 0.0, 0.0]
    for i in range(size - 1):
        below = [beside[i], diagonal[i + 1], beside[i + 1] if i + 2 < size else 0.0]
        if abs(below[0]) > abs(now[0]):
            now, below = below, now
            right[i], right[i + 1] = right[i + 1], right[i]
        now[0] = now[0] or tiny
        share = below[0] / now[0]
        rows[i] = now
        right[i + 1] -= share * right[i]
        now = [below[1] - share * now[1], below[2] - share * now[2], 0.0]
    rows[-1] = [now[0] if abs(now[0]) > tiny else tiny, 0, 0]
    for i in reversed(range(size)):
        for step in (1, 2):
            if i + step < size:
                right[i] -= rows[i, step] * right[i + step]
        right[i] /= rows[i, 0]
    return right


def leading_components(matrix: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``count`` largest eigenvalues of a symmetric matrix, falling, and their unit vectors
    as columns; vectors of equal values are any orthogonal ones."""
    scale = np.abs(matrix).max()
    if not scale:
        return np.zeros(count), np.eye(len(matrix))[:, :count]
    diagonal, beside, normals = tridiagonal(matrix / scale)
    values = largest_eigenvalues(diagonal, beside, count)
    tiny = np.finfo(float).eps * max(np.abs(diagonal).max(), np.abs(beside).max(initial=0))
    start = np.random.default_rng(0)
    vectors = np.zeros((len(matrix), count))
    for k, value in enumerate(values):
        near = vectors[:, :k][:, values[:k] - value <= CLUSTER * values[0]]
        vector = start.standard_normal(len(matrix))
        for _ in range(4):
            for _ in range(2):
                vector -= near @ (near.T @ vector)
            vector = solve(diagonal - value, beside, vector / np.linalg.norm(vector), tiny)
        for _ in range(2):
            vector -= near @ (near.T @ vector)
        vectors[:, k] = vector / np.linalg.norm(vector)
    for k in reversed(range(len(normals))):
        vectors[k + 1:] -= 2 * np.outer(normals[k], normals[k] @ vectors[k + 1:])
    return values * scale, vectors


def on_grid(vectors: DataFrame, steps: int = 1024, offset: int = 100_000) -> DataFrame:
    """``vectors`` with ``embedding`` as whole numbers, ``floor(steps * c) + offset``, whose sums
    don't depend on their order.  Vectors that are null or hold a null, a NaN or an infinite
    number are left out."""
    sound = F.col("embedding").isNotNull() & ~F.exists(
        "embedding", lambda c: c.isNull() | F.isnan(c) | (F.abs(c) == float("inf")))
    return vectors.where(sound).withColumn("embedding", F.transform(
        "embedding", lambda c: F.floor(c.cast("double") * steps) + offset))


def _by_length(batch: pa.RecordBatch):
    """Each length of the batch's vectors, the places of those that have it, and their entries."""
    vectors = batch.column("embedding")
    sizes = pc.list_value_length(vectors).to_numpy(zero_copy_only=False)
    for size in np.unique(sizes[sizes > 0]).tolist():
        places = np.flatnonzero(sizes == size)
        yield size, places, vectors.take(pa.array(places)).flatten().to_numpy().reshape(-1, size)


def _rows(**columns) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(v) for v in columns.values()], [*columns])


def deviations(vectors: np.ndarray, n: int, sums: list[int]) -> np.ndarray:
    """Whole vectors without their mean, exact but for the last division."""
    whole, rest = np.array([divmod(s, n) for s in sums]).T
    return (vectors - whole) - rest / n


def fit_whitening(vectors: DataFrame, components: int = COMPONENTS) -> dict[int, Whitening]:
    """Means and leading components of whole-number vectors ``embedding``, for each length.

    Tasks add up their own vectors and products; only one sum for each entry of a vector, and for
    each two entries, reach the Spark driver.
    """
    def add(batches):
        for batch in batches:
            for size, places, found in _by_length(batch):
                yield _rows(size=[size] * size, n=[len(places)] * size, place=np.arange(size),
                            value=found.sum(axis=0))

    totals = vectors.select("embedding").mapInArrow(
        add, "size long, n long, place long, value long").groupBy("size", "place").agg(
        F.sum("n").alias("n"), F.sum("value").alias("value")).toPandas().sort_values("place")
    means = {size: (int(group["n"].iloc[0]), group["value"].tolist())
             for size, group in totals.groupby("size")}

    def multiply(batches):
        for batch in batches:
            for size, _, found in _by_length(batch):
                found = deviations(found, *means[size])
                yield _rows(size=[size] * size ** 2, place=np.arange(size ** 2),
                            value=(found.T @ found).ravel())

    products = vectors.select("embedding").mapInArrow(
        multiply, "size long, place long, value double").groupBy("size", "place").agg(
        F.sum("value").alias("value")).toPandas().sort_values("place")
    fitted = {}
    for size, group in products.groupby("size"):
        n, sums = means[size]
        covariance = group["value"].to_numpy().reshape(size, size) / n
        fitted[size] = Whitening(n, sums, float(np.trace(covariance)), *leading_components(
            (covariance + covariance.T) / 2, min(components, size)))
    return fitted


def exact_squares(vectors: np.ndarray, n: int, sums: list[int]) -> list[int | None]:
    """Squared distances between n times each vector and the sum of all; null beyond 64 bits."""
    if float(np.abs(vectors).max()) * n > 2 ** 61:
        vectors = vectors.astype(object)
    apart = vectors * n - np.array(sums, vectors.dtype)
    if float(np.abs(apart).max()) ** 2 * len(sums) > 2 ** 62:
        apart = apart.astype(object)
    return [s if s < 2 ** 63 else None for s in (apart ** 2).sum(axis=1).tolist()]


def whiten(vectors: DataFrame, fitted: dict[int, Whitening]) -> DataFrame:
    """Whole-number vectors in the components that were fitted to those of their length.

    Returns for each vector with entries ``vec_id``, its ``length``, the number ``n`` of such
    vectors, ``deviation``, the exact squared distance between n times the vector and the sum of
    all (null beyond 64 bits), its ``whitened`` coordinates, and the share of all variance that
    each component has, in ``explained``.  Along components in which the vectors don't differ the
    coordinate is null and the share 0.
    """
    def project(batches):
        for batch in batches:
            for size, places, found in _by_length(batch):
                fit = fitted[size]
                spread = fit.values > FLAT * fit.values[0]
                scale = np.sqrt(np.where(spread, fit.values, 1))
                flat = np.broadcast_to(~spread, (len(found), len(spread)))
                whitened = deviations(found, fit.n, fit.sums) @ fit.components / scale
                shares = np.where(spread, fit.values, 0) / (fit.variance or 1)
                ends = pa.array(np.arange(len(found) + 1) * len(spread), pa.int32())
                yield pa.RecordBatch.from_arrays(
                    [batch.column("vec_id").take(pa.array(places)),
                     *(pa.array([v] * len(found), pa.int64()) for v in (size, fit.n)),
                     pa.array(exact_squares(found, fit.n, fit.sums), pa.int64()),
                     pa.ListArray.from_arrays(ends, pa.array(whitened.ravel(), mask=flat.ravel())),
                     pa.ListArray.from_arrays(ends, pa.array(np.tile(shares, len(found))))],
                    ["vec_id", "length", "n", "deviation", "whitened", "explained"])

    return vectors.select("vec_id", "embedding").mapInArrow(
        project, "vec_id long, length long, n long, deviation long, whitened array<double>, "
                 "explained array<double>")


def identity_error(whitened: DataFrame) -> float | None:
    """How far the covariance of whitened vectors is from the identity, at its worst entry."""
    size = whitened.agg(F.max(F.size("whitened"))).first()[0] or 0
    entry = [F.get("whitened", F.lit(i)) for i in range(size)]
    errors = [F.abs(F.covar_pop(entry[i], entry[j]) - float(i == j))
              for i in range(size) for j in range(i + 1)]
    worst = whitened.groupBy("length").agg(F.array_max(F.array(*errors)).alias("error"))
    return worst.agg(F.max("error")).first()[0]


def whitened_embeddings(spark: SparkSession, base: str) -> DataFrame:
    """All sound stored embeddings in their leading components, one row for each component."""
    vectors = on_grid(read_table(spark, base, "embeddings"))
    whitened = stored(whiten(vectors, fit_whitening(vectors)), "whitened")
    return whitened.select(
        "vec_id", "n", "deviation",
        F.posexplode(F.arrays_zip("whitened", "explained")).alias("place", "found")).select(
        "vec_id", (F.col("place") + 1).alias("component"), "n", "deviation", "found.whitened",
        "found.explained", F.lit(identity_error(whitened)).cast("double").alias("identity_error"))
