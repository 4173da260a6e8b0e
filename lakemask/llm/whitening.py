"""Whitening: vectors projected on their principal components, each scaled to variance one.

The covariance matrix is never built.  Its leading eigenvectors are found by the Jacobi-Davidson
method, which only asks for products of the matrix with a few columns; each product is one pass
over the centred vectors in Spark.  Per step:

* Rayleigh-Ritz: the best eigenvectors within the space searched so far, and their residuals.
* Pairs whose residuals are down to rounding are locked and left out of the search.
* For each other pair, a few steps of MINRES solve the correction equation, projected away from
  the vectors known so far.  The corrections widen the space.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakemask.llm.text import staged, table
from lakemask.llm.vectors import matrix, summed, usable

INNER_STEPS = 4  # of MINRES per correction; each is a pass over the vectors
MAX_STEPS = 60
EPS = float(np.finfo(float).eps)

Product = Callable[[np.ndarray], np.ndarray]


def _minres(product: Product, right: np.ndarray, steps: int, reduction: float) -> np.ndarray:
    """Approximate solutions of symmetric systems, one per column of ``right``, solved side by side."""
    size = np.linalg.norm(right, axis=0)
    safe = lambda x: np.where(x == 0, 1, x)
    v, before, beta = right / safe(size), np.zeros_like(right), np.zeros_like(size)
    x, w, w_before = np.zeros_like(right), np.zeros_like(right), np.zeros_like(right)
    left, (c, c_before), (s, s_before) = size.copy(), (np.ones_like(size),) * 2, (np.zeros_like(size),) * 2
    for _ in range(steps):
        p = product(v)
        alpha = (v * p).sum(axis=0)
        p = p - alpha * v - beta * before
        following = np.linalg.norm(p, axis=0)
        # Givens rotations keep the tridiagonal matrix of the Lanczos steps triangular.
        diagonal = c * alpha - c_before * s * beta
        scale = np.hypot(diagonal, following)
        w, w_before = (v - s_before * beta * w_before - (s * alpha + c_before * c * beta) * w) / safe(scale), w
        c, c_before, s, s_before = diagonal / safe(scale), c, following / safe(scale), s
        x = x + c * left * w
        left = -s * left
        before, v, beta = v, p / safe(following), following
        if (np.abs(left) <= reduction * size).all():
            break
    return x


def _orthonormal(columns: np.ndarray, *others: np.ndarray) -> np.ndarray:
    """An orthonormal basis of what ``columns`` add to the orthonormal columns of ``others``."""
    known = np.concatenate(others, axis=1) if others else columns[:, :0]
    for _ in range(2):  # the second time removes what rounding left
        columns = columns - known @ (known.T @ columns)
        norms = np.linalg.norm(columns, axis=0)
        columns = columns[:, norms > 0] / norms[norms > 0]
        u, size, _ = np.linalg.svd(columns, full_matrices=False)
        columns = u[:, size > 1e-8]
    return columns[:, :max(len(columns) - known.shape[1], 0)]


def leading_eigenpairs(product: Product, dim: int, k: int, seed: int = 1) -> tuple[np.ndarray, np.ndarray]:
    """The ``k`` largest eigenvalues of a symmetric matrix, falling, and their unit eigenvectors as columns.

    ``product`` multiplies the matrix (``dim`` by ``dim``, no negative eigenvalues) with some columns.
    """
    k = min(k, dim)
    space = _orthonormal(np.random.default_rng(seed).normal(size=(dim, min(2 * k, dim))))
    image = product(space)
    locked = np.zeros((dim, 0))
    for step in range(MAX_STEPS):
        small = space.T @ image
        values, turn = np.linalg.eigh((small + small.T) / 2)
        values, turn = values[::-1], turn[:, ::-1]
        space, image = space @ turn, image @ turn
        wanted = k - locked.shape[1]
        residual = image[:, :wanted] - space[:, :wanted] * values[:wanted]
        residual -= locked @ (locked.T @ residual)
        norms = np.linalg.norm(residual, axis=0)
        top = max(values[0], np.linalg.norm(image, axis=0).max(initial=0)) if not locked.shape[1] else top
        # Rounding in the products sets the floor.  Sums over very many vectors round more, so the
        # bound doubles whenever five steps have not reached it.
        done = int(np.argmin(np.append(norms <= 8 * np.sqrt(dim) * EPS * top * 2 ** (step // 5), False)))
        locked = np.concatenate([locked, space[:, :done]], axis=1)
        if locked.shape[1] == k:
            break
        space, image, residual, values = space[:, done:], image[:, done:], residual[:, done:], values[done:]
        asked = residual.shape[1]
        if space.shape[1] > 8 * k:
            space, image = space[:, :2 * k], image[:, :2 * k]
        known = np.concatenate([locked, space[:, :asked]], axis=1)
        away = lambda x: x - known @ (known.T @ x)
        shift = values[:asked]
        steps = _minres(lambda v: away(product(away(v)) - shift * away(v)), away(-residual), INNER_STEPS, 0.01)
        new = _orthonormal(steps, locked, space)
        if not new.shape[1]:
            new = _orthonormal(np.random.default_rng(seed + 1).normal(size=(dim, asked)), locked, space)
        space, image = np.concatenate([space, new], axis=1), np.concatenate([image, product(new)], axis=1)
    else:
        raise ArithmeticError("the residuals of the eigenvectors do not fall")
    small = locked.T @ product(locked)
    values, turn = np.linalg.eigh((small + small.T) / 2)
    return values[::-1], (locked @ turn)[:, ::-1]


@dataclass(frozen=True)
class Whitening:
    """The fit: number and sums of the vectors, their variance, and the components (as columns) with theirs."""
    n: int
    sums: np.ndarray
    variance: float
    values: np.ndarray
    components: np.ndarray

    def centred(self, points: np.ndarray) -> np.ndarray:
        """Distances to the mean; the difference is taken in integers, so only the division rounds."""
        return (self.n * points - self.sums) / max(self.n, 1)

    def apply(self, points: np.ndarray) -> np.ndarray:
        return self.centred(points) @ self.components / np.sqrt(self.values)


def fit(vectors: DataFrame, k: int, vector: str = "v") -> Whitening:
    """Fit the ``k`` leading components to all rows.

    ``vector`` holds integers (bigint), all arrays of one length; n times a component has to fit
    into a long.  Components without variance are left out, so there can be fewer than ``k``:
    none for an empty table, or where all vectors are equal.
    """
    rows = vectors.select(vector)
    first = rows.first()
    if first is None:
        return Whitening(0, np.zeros(0, np.int64), 0.0, np.zeros(0), np.zeros((0, 0)))
    dim = len(first[0])
    sums = summed(rows, lambda b: np.append(matrix(b.column(0)).sum(axis=0), b.num_rows), (dim + 1,), "bigint")
    mean = Whitening(int(sums[dim]), sums[:dim], 0.0, np.zeros(0), np.zeros((dim, 0)))
    variance = float(summed(rows, lambda b: (mean.centred(matrix(b.column(0))) ** 2).sum(keepdims=True), (1, 1), "double")[0, 0]) / mean.n

    def product(columns: np.ndarray) -> np.ndarray:
        def part(batch: pa.RecordBatch) -> np.ndarray:
            points = mean.centred(matrix(batch.column(0)))
            return points.T @ (points @ columns)

        return summed(rows, part, columns.shape, "double") / mean.n

    if not variance:
        return mean
    values, components = leading_eigenpairs(product, dim, k)
    some = values > dim * EPS * variance
    return Whitening(mean.n, mean.sums, variance, values[some], components[:, some])


def embedding_components(spark: SparkSession, tables_dir: str, k: int = 8) -> DataFrame:
    """The ``k`` leading whitened components of every embedding, in 1/1024 steps.

    Embeddings that are null or hold null or non-finite components are left out, and so are
    those whose length is not the most common one.  ``deviation`` is null where it exceeds a long.
    """
    x = table(spark, tables_dir, "embeddings").where(usable(F.col("embedding")) & (F.size("embedding") > 0))
    lengths = x.groupBy(F.size("embedding").alias("dim")).count().orderBy(F.desc("count"), "dim").first()
    steps = F.transform("embedding", lambda c: F.floor(c.cast("double") * 1024) + 100_000)
    rows = staged(x.where(F.size("embedding") == (lengths.dim if lengths else 0)).select("vec_id", steps.alias("v")), "whitening")
    found = fit(rows, k)
    m = len(found.values)
    covariance = summed(rows.select("v"), lambda b: (lambda w: w.T @ w)(found.apply(matrix(b.column(0)))), (m, m), "double") if m else np.zeros((0, 0))
    error = float(np.abs(covariance / max(found.n, 1) - np.eye(m)).max(initial=0))

    def apply(v: pa.Array) -> pa.Array:
        points = matrix(v)
        off = found.n * points - found.sums
        exact = (off.astype(float) ** 2).sum(axis=1) < 2.0 ** 63
        white = found.apply(points)
        return pa.StructArray.from_arrays(
            [pa.array((off ** 2).sum(axis=1), mask=~exact),
             pa.ListArray.from_arrays(pa.array(np.arange(len(points) + 1, dtype=np.int32) * m), pa.array(white.ravel()))],
            ["deviation", "white"])

    white = rows.select("vec_id", F.arrow_udf(apply, "deviation bigint, white array<double>")("v").alias("w"))
    each = white.select("vec_id", F.col("w.deviation").alias("deviation"), F.posexplode("w.white").alias("place", "whitened"))
    explained = F.array(*[F.lit(float(e / found.variance)) for e in found.values]) if m else F.array().cast("array<double>")
    return each.select("vec_id", (F.col("place") + 1).cast("int").alias("component"), F.lit(found.n).cast("bigint").alias("n"),
                       "deviation", "whitened", F.get(explained, F.col("place")).alias("explained"),
                       F.lit(error).alias("identity_error"))
