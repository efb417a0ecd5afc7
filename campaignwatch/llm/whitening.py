"""Whitening of embeddings: projections on the leading principal components, scaled to unit variance.

Vectors are taken as whole numbers (``SCALE`` steps per unit), so that sums do
not depend on their order.  Every distinct vector counts once in the fit.
Spark sums the vectors and then the products of their centred entries; the
driver gets one matrix of the dimension's size.  Its leading eigenvectors come
from a Householder reduction to tridiagonal form, bisection by Sturm counts for
the eigenvalues, and inverse iteration, in which vectors of close eigenvalues
are kept at right angles.  The few components travel to all tasks for the projection.

Defined results: vectors that are null, or hold nulls or numbers that are not
finite, are left out, and so are those of another length than most; whole
numbers beyond 64 bits stop at that bound; components without variance are left
out, so equal vectors give no component; an empty table gives an empty result.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from campaignwatch.llm.common import checkpointed

SCALE = 256
COMPONENTS = 4
EPS = np.finfo(float).eps
# Eigenvalues closer than this share of the largest are a cluster.
CLUSTER = 1e-3
ITERATIONS = 6


def tridiagonal(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Diagonal, its neighbour and the rotation Q with matrix = Q T Q', by Householder reflections."""
    a, q = matrix.astype(float).copy(), np.eye(len(matrix))
    for k in range(len(a) - 2):
        v = a[k + 1:, k].copy()
        v[0] += np.copysign(np.linalg.norm(v), v[0])
        length = np.linalg.norm(v)
        if length == 0:
            continue
        v /= length
        a[k + 1:] -= 2 * np.outer(v, v @ a[k + 1:])
        a[:, k + 1:] -= 2 * np.outer(a[:, k + 1:] @ v, v)
        q[:, k + 1:] -= 2 * np.outer(q[:, k + 1:] @ v, v)
    return np.diag(a).copy(), np.diag(a, -1).copy(), q


def above(diagonal: np.ndarray, beside: np.ndarray, points: np.ndarray) -> np.ndarray:
    """How many eigenvalues lie above each point, by the signs of a Sturm sequence."""
    tiny = EPS * (np.abs(diagonal).max() + np.abs(beside).max(initial=0)) + np.finfo(float).tiny
    term, count = diagonal[0] - points, np.zeros(len(points), int)
    for i in range(len(diagonal)):
        if i:
            term = diagonal[i] - points - beside[i - 1] ** 2 / term
        term = np.where(np.abs(term) < tiny, -tiny, term)
        count += term > 0
    return count


def leading_values(diagonal: np.ndarray, beside: np.ndarray, k: int) -> np.ndarray:
    """The ``k`` largest eigenvalues, falling, by bisection."""
    reach = np.abs(np.r_[0, beside]) + np.abs(np.r_[beside, 0])
    low, high = np.full(k, (diagonal - reach).min()), np.full(k, (diagonal + reach).max())
    while True:
        middle = (low + high) / 2
        if ((middle <= low) | (middle >= high) | (high - low <= EPS * np.abs(high))).all():
            return middle
        up = above(diagonal, beside, middle) > np.arange(k)
        low, high = np.where(up, middle, low), np.where(up, high, middle)


def solve_shifted(diagonal: np.ndarray, beside: np.ndarray, shift: float, b: np.ndarray, tiny: float) -> np.ndarray:
    """Solves (T - shift) x = b by elimination with row exchanges; pivots of zero become ``tiny``."""
    n, x = len(diagonal), b.tolist()
    main, next1, next2 = (diagonal - shift).tolist(), [*beside.tolist(), 0.0], [0.0] * n
    for i in range(n - 1):
        below = float(beside[i])
        if abs(below) > abs(main[i]):
            main[i], below = below, main[i]
            next1[i], main[i + 1] = main[i + 1], next1[i]
            next2[i], next1[i + 1] = next1[i + 1], 0.0
            x[i], x[i + 1] = x[i + 1], x[i]
        main[i] = main[i] or tiny
        factor = below / main[i]
        main[i + 1] -= factor * next1[i]
        next1[i + 1] -= factor * next2[i]
        x[i + 1] -= factor * x[i]
    main[-1] = main[-1] if abs(main[-1]) > tiny else tiny
    for i in range(n - 1, -1, -1):
        for other, beyond in ((i + 1, next1), (i + 2, next2)):
            if other < n:
                x[i] -= beyond[i] * x[other]
        x[i] /= main[i]
    return np.array(x)


def leading_components(matrix: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """The largest eigenvalues of a symmetric matrix, up to ``k`` above rounding, and their unit vectors as rows."""
    size = np.abs(matrix).max(initial=0)
    if size == 0:
        return np.zeros(0), np.zeros((0, len(matrix)))
    diagonal, beside, q = tridiagonal(matrix / size)
    values = leading_values(diagonal, beside, min(k, len(matrix)))
    values = values[values > len(matrix) * 8 * EPS * values[0]]
    random, vectors = np.random.default_rng(1), []
    for i, value in enumerate(values):
        x = random.standard_normal(len(matrix))
        close = [v for v, other in zip(vectors, values) if other - value <= CLUSTER * values[0]]
        for _ in range(ITERATIONS):
            x = solve_shifted(diagonal, beside, value, x / np.linalg.norm(x), EPS * values[0])
            x /= np.abs(x).max()
            for v in close + close:  # twice, as the first pass leaves rounding errors
                x -= (v @ x) * v
        vectors.append(x / np.linalg.norm(x))
    return values * size, np.array(vectors).reshape(-1, len(matrix)) @ q.T


@dataclass
class Whitening:
    """A fit over ``n`` distinct vectors: their sums per dimension, eigenvalues, components (one per row) and total variance."""

    n: int
    sums: list[int]
    values: np.ndarray
    components: np.ndarray
    variance: float


def whole_vectors(vectors: DataFrame, column: str = "embedding", scale: int = SCALE) -> DataFrame:
    """The usable rows of ``vectors`` with ``column`` as whole numbers."""
    entry_ok = lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < float("inf"))
    rows = vectors.where(F.col(column).isNotNull() & (F.size(column) > 0) & F.forall(column, entry_ok))
    usual = rows.groupBy(F.size(column).alias("length")).count().orderBy(F.desc("count"), F.desc("length")).first()
    rows = rows.where(F.size(column) == (usual.length if usual else 0))
    return rows.withColumn(column, F.transform(column, lambda c: F.floor(c.cast("double") * scale)))


def covariance(fit: DataFrame, column: str, n: int, sums: list[int]) -> np.ndarray:
    """Covariance of the rows of ``fit``; only sums of products leave a task."""
    size, middle = len(sums), np.array([round(s / n) for s in sums], float)

    def products(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros((size, size))
        for batch in batches:
            if len(batch):
                x = np.stack(batch[column]) - middle
                total += x.T @ x
        i, j = np.triu_indices(size)
        yield pd.DataFrame({"i": i, "j": j, "product": total[i, j]})

    out = np.zeros((size, size))
    for r in fit.select(column).mapInPandas(products, "i int, j int, product double").groupBy("i", "j").agg(F.sum("product").alias("p")).collect():
        out[r.i, r.j] = out[r.j, r.i] = r.p
    # The products are taken around whole numbers next to the means, which keeps them exact.
    rest = np.array([s - n * int(m) for s, m in zip(sums, middle)], float) / n
    return out / n - np.outer(rest, rest)


def fit_whitening(fit: DataFrame, column: str = "embedding", components: int = COMPONENTS) -> Whitening:
    """Fits on distinct whole-number vectors, which are read twice."""
    each = fit.select(F.posexplode(column).alias("i", "x")).groupBy("i")
    sums = sorted(each.agg(F.count("x").alias("n"), F.sum(F.col("x").cast("decimal(38,0)")).alias("s")).collect())
    n, totals = sums[0].n if sums else 1, [int(r.s) for r in sums]
    matrix = covariance(fit, column, n, totals)
    values, vectors = leading_components(matrix, components)
    return Whitening(n, totals, values, vectors, float(np.trace(matrix)))


def whitened(model: Whitening, column: str = "embedding") -> Column:
    """The whitened coordinates of a whole-number vector, one per component."""
    mean = np.array([s / model.n for s in model.sums])
    scaled = model.components.T / np.sqrt(model.values)

    def project(vectors: pd.Series) -> pd.Series:
        return pd.Series(list((np.stack(vectors) - mean) @ scaled)) if len(vectors) else pd.Series([], dtype=object)

    return F.pandas_udf(project, "array<double>")(column)


def deviation(model: Whitening, column: str = "embedding") -> Column:
    """Squared distance from the mean, times n squared, as an exact decimal; null beyond 38 digits."""
    n, sums = model.n, np.array(model.sums, object)

    def distance(vectors: pd.Series) -> pd.Series:
        return pd.Series([str(((n * v.astype(object) - sums) ** 2).sum()) for v in vectors], dtype=object)

    return F.pandas_udf(distance, "string")(column).try_cast("decimal(38,0)")


def identity_error(fit: DataFrame, model: Whitening, column: str = "embedding") -> float:
    """The largest difference between the covariance of the whitened ``fit`` and the identity."""
    k = len(model.values)
    w = fit.select(whitened(model, column).alias("w")).select(*[F.col("w")[i].alias(f"w{i}") for i in range(k)])
    pairs = [(i, j) for i in range(k) for j in range(i, k)]
    found = w.agg(*[F.covar_pop(f"w{i}", f"w{j}") for i, j in pairs]).first() if pairs else []
    return max((abs(c - (i == j)) for c, (i, j) in zip(found, pairs)), default=0.0)


def distinct_vectors(rows: DataFrame, column: str = "embedding") -> DataFrame:
    """Every vector once, computed and stored."""
    return checkpointed(rows.select(column).distinct())


def whiten(vectors: DataFrame, column: str = "embedding", components: int = COMPONENTS, scale: int = SCALE) -> DataFrame:
    """The usable rows with ``column`` replaced by its whitened coordinates; all other columns stay."""
    rows = whole_vectors(vectors, column, scale)
    model = fit_whitening(distinct_vectors(rows, column), column, components)
    return rows.withColumn(column, whitened(model, column))
