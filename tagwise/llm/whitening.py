"""Whitening of embeddings: uncorrelated components of variance one.

Vectors are put on a whole-number grid first, so that counts and sums are exact
and equal vectors are recognised as equal. Every distinct vector counts once in
the fit, so a vector that was stored a million times does not turn the axes.

Spark does what grows with the table: distinct vectors, their sums, the centred
products and the projection. Only the covariance matrix, whose size depends on
the number of dimensions alone, is decomposed in one place: Householder
reflections make it tridiagonal, counting sign changes of its Sturm sequence
closes in on the largest eigenvalues, and inverse iteration finds their vectors.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tagwise.llm.tables import read_table, saved

GRID = 64
GRID_ORIGIN = 1_000_000
#: Larger entries are no meaningful coordinates, and their grid values would not be exact.
LARGEST_ENTRY = float(1 << 40)
_EPS = np.finfo(np.float64).eps


def tridiagonal(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Diagonal, side diagonal and rotation of a symmetric matrix: ``matrix = rotation @ T @ rotation.T``."""
    a = np.array(matrix, dtype=np.float64)
    size = len(a)
    rotation = np.eye(size)
    for k in range(size - 2):
        mirror = a[k + 1:, k].copy()
        length = np.linalg.norm(mirror)
        if np.linalg.norm(mirror[1:]) == 0:
            continue
        target = -np.copysign(length, mirror[0])
        mirror[0] -= target
        mirror /= np.linalg.norm(mirror)
        rest = a[k + 1:, k + 1:]
        turned = rest @ mirror
        turned -= (mirror @ turned) * mirror
        rest -= 2 * (np.outer(mirror, turned) + np.outer(turned, mirror))
        a[k + 1:, k] = a[k, k + 1:] = 0
        a[k + 1, k] = a[k, k + 1] = target
        rotation[:, k + 1:] -= 2 * np.outer(rotation[:, k + 1:] @ mirror, mirror)
    return np.diag(a).copy(), np.diag(a, 1).copy(), rotation


def eigenvalues_below(diagonal: np.ndarray, side: np.ndarray, points: np.ndarray) -> np.ndarray:
    """How many eigenvalues of a tridiagonal matrix are smaller than each point (Sturm count)."""
    tiny = np.finfo(np.float64).tiny
    below = np.zeros(len(points), dtype=np.int64)
    pivot = np.ones(len(points))
    squares = np.concatenate([[0.0], side ** 2])
    for entry, square in zip(diagonal, squares):
        pivot = entry - points - square / pivot
        pivot = np.where(np.abs(pivot) < tiny, -tiny, pivot)
        below += pivot < 0
    return below


def leading_eigenvalues(diagonal: np.ndarray, side: np.ndarray, count: int) -> np.ndarray:
    """The ``count`` largest eigenvalues of a tridiagonal matrix, falling, each closed in by bisection."""
    size = len(diagonal)
    reach = np.abs(np.concatenate([side, [0.0]])) + np.abs(np.concatenate([[0.0], side]))
    low = np.full(count, (diagonal - reach).min())
    high = np.full(count, (diagonal + reach).max())
    margin = 2 * _EPS * max(abs(low[0]), abs(high[0])) + np.finfo(np.float64).tiny
    low, high = low - margin, high + margin
    wanted = size - np.arange(count)  # below the k-th largest lie size - k others
    while True:
        middle = (low + high) / 2
        if np.all((middle <= low) | (middle >= high)):
            return middle
        over = eigenvalues_below(diagonal, side, middle) >= wanted
        high = np.where(over, middle, high)
        low = np.where(over, low, middle)


def leading_components(covariance: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray]:
    """Largest eigenvalues of a symmetric matrix, falling, and their unit eigenvectors as columns.

    Eigenvalues that are zero up to rounding are left out. Vectors of close
    eigenvalues are made orthogonal to each other in every step of the
    iteration, as it would find the same one again otherwise.
    """
    size = len(covariance)
    diagonal, side, rotation = tridiagonal(covariance)
    values = leading_eigenvalues(diagonal, side, min(count, size))
    norm = max(np.abs(diagonal).max(), np.abs(side).max(initial=0.0))
    values = values[values > 8 * size * _EPS * norm]
    matrix = np.diag(diagonal) + np.diag(side, 1) + np.diag(side, -1)
    vectors = np.zeros((size, len(values)))
    for k, value in enumerate(values):
        cluster = vectors[:, [j for j in range(k) if values[j] - value <= 1e-3 * norm]]
        # a shift beside the eigenvalue keeps the system solvable
        shifted = matrix - (value + (len(cluster.T) + 1) * 2 * _EPS * norm) * np.eye(size)
        found = np.random.default_rng(k).standard_normal(size)
        for _ in range(5):
            found = np.linalg.solve(shifted, found / np.linalg.norm(found))
            for _ in range(2):
                found -= cluster @ (cluster.T @ found)
        vectors[:, k] = found / np.linalg.norm(found)
    return values, rotation @ vectors


def _matrix(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def _products(fit: DataFrame, values_of) -> np.ndarray:
    """Sum of the outer products of all rows of ``values_of(batch)``, added up in Spark."""
    def partial(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            if batch.num_rows:
                values = values_of(_matrix(batch.column(0)))
                total = values.T @ values if total is None else total + values.T @ values
        if total is not None:
            i, j = np.triu_indices(len(total))
            yield pa.RecordBatch.from_arrays([pa.array(i, pa.int32()), pa.array(j, pa.int32()), pa.array(total[i, j])],
                                             ["i", "j", "value"])

    cells = fit.mapInArrow(partial, "i int, j int, value double").groupBy("i", "j").agg(F.sum("value")).collect()
    result = np.zeros((max(c[0] for c in cells) + 1,) * 2)
    for i, j, value in cells:
        result[i, j] = result[j, i] = value
    return result


def _column_sums(fit: DataFrame) -> tuple[int, list[int]]:
    """Number of rows, and the exact sum of each dimension."""
    def partial(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, total = 0, 0
        for batch in batches:
            if batch.num_rows:
                rows += batch.num_rows
                total = total + _matrix(batch.column(0)).sum(axis=0)
        if rows:
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(total), dtype=np.int32)), pa.array(total),
                                              pa.array(np.full(len(total), rows))], ["i", "total", "rows"])

    sums = (fit.mapInArrow(partial, "i int, total long, rows long").groupBy("i")
            .agg(F.sum("total"), F.sum("rows")).orderBy("i").collect())
    return sums[0][2], [s[1] for s in sums]


def whiten(vectors: DataFrame, *, id_col: str = "vec_id", vector_col: str = "embedding",
           components: int = 16) -> DataFrame:
    """Project every vector on the leading principal components, scaled to variance one.

    Returns a row per vector and component: the id column, ``component`` (from
    1, by falling variance), ``n`` (distinct vectors fitted), ``deviation`` (the
    squared distance from the mean, times ``n`` squared, exact; null if too large for a
    long), ``whitened``, ``explained`` (the component's share of all variance) and
    ``identity_error`` (how far the covariance of the whitened fit is from the
    identity, at most).

    Vectors that are null or empty, or hold a null, non-finite or absurdly large
    entry, are left out, as are those that do not have the table's most frequent length.
    Repeated rows are all returned. Components without variance are left
    out, so a table with a single distinct vector gives no rows.
    """
    source = F.col(f"`{vector_col}`").cast("array<double>")
    fine = F.forall(source, lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < LARGEST_ENTRY))
    grid = F.transform(source, lambda c: F.floor(c * GRID) + GRID_ORIGIN)
    rows = vectors.where(fine & (F.size(source) > 0)).select(F.col(f"`{id_col}`").alias("id"), grid.alias("x"))
    result_type = ("component int, n long, deviation long, whitened double, explained double, identity_error double")
    nothing = vectors.limit(0).select(
        F.col(f"`{id_col}`"), *[F.lit(None).cast(t).alias(c) for c, t in (f.split(" ") for f in result_type.split(", "))])

    length = (rows.groupBy(F.size("x").alias("size")).count().orderBy(F.desc("count"), F.desc("size")).first())
    if length is None:
        return nothing
    rows = rows.where(F.size("x") == length["size"])
    fit = saved(rows.select("x").distinct(), "distinct-vectors")
    n, sums = _column_sums(fit)
    base = np.array([s // n for s in sums])  # whole part of the mean: centred grid values stay exact
    rest = np.array([s % n for s in sums])
    offset = rest / n
    covariance = _products(fit, lambda x: (x - base).astype(np.float64)) / n - np.outer(offset, offset)
    variance = float(np.trace(covariance))
    if variance <= 0:
        return nothing
    values, axes = leading_components(covariance, components)
    axes = axes / np.sqrt(values)

    def project(x: np.ndarray) -> np.ndarray:
        return ((x - base) - offset) @ axes

    spread = _products(fit, lambda x: np.column_stack([project(x), np.ones(len(x))])) / n
    means = spread[:-1, -1]
    error = float(np.abs(spread[:-1, :-1] - np.outer(means, means) - np.eye(len(values))).max())

    @F.arrow_udf("struct<deviation: long, whitened: array<double>>")
    def whitened(column: pa.Array) -> pa.Array:
        if not len(column):
            return pa.array([], pa.struct([("deviation", pa.int64()), ("whitened", pa.list_(pa.float64()))]))
        x = _matrix(column)
        size = (((x - base) * float(n) - rest) ** 2).sum(axis=1)
        with np.errstate(over="ignore"):
            exact = (((x - base) * n - rest) ** 2).sum(axis=1)
        places = np.arange(len(x) + 1, dtype=np.int32) * len(values)
        return pa.StructArray.from_arrays(
            [pa.array(exact, mask=size >= 2.0 ** 63), pa.ListArray.from_arrays(pa.array(places), pa.array(project(x).reshape(-1)))],
            ["deviation", "whitened"])

    shares = F.array(*[F.lit(float(v) / variance) for v in values])
    return (rows.select("id", whitened("x").alias("w"))
            .select("id", "w.deviation", F.posexplode("w.whitened").alias("k", "whitened"))
            .select(F.col("id").alias(id_col), (F.col("k") + 1).alias("component"), F.lit(n).cast("long").alias("n"), "deviation",
                    "whitened", F.get(shares, F.col("k")).alias("explained"), F.lit(error).alias("identity_error")))


def document_embedding_components(spark: SparkSession, folder: str) -> DataFrame:
    """The 16 leading whitened components of every embedding."""
    return whiten(read_table(spark, folder, "embeddings"))
