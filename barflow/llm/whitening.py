"""Whitening of embeddings: project them on their main components and bring each to variance one.

Spark sums up the covariance of all vectors. The components come from spectral divide and conquer on that small matrix:
the polar factor of the covariance less a shift is the sign of each eigenvalue's distance to the shift, so it gives the
projector on all directions of larger variance. Each side is then split in the same way, until single directions are
left. The polar factor is found by the QR-based dynamically weighted Halley (QDWH) iteration, in at most a few rounds.

Vectors hold whole numbers (fixed-point values), so that sums are exact and every run gives the same components.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from decimal import Decimal

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F

EPS = np.finfo(float).eps


def polar_factor(matrix: np.ndarray) -> np.ndarray:
    """The orthogonal polar factor of a symmetric matrix: the same eigenvectors, each eigenvalue replaced by its sign."""
    size = len(matrix)
    x = matrix / np.linalg.norm(matrix, 1)  # no eigenvalue is now above 1
    low = EPS / 10  # nor, unless it is zero, below this
    while abs(low - 1) > 10 * EPS:
        square = low * low
        d = np.cbrt(4 * (1 - square) / square**2)
        a = np.sqrt(1 + d) + np.sqrt(8 - 4 * d + 8 * (2 - square) / (square * np.sqrt(1 + d))) / 2
        b = (a - 1) ** 2 / 4
        c = a + b - 1
        q, _ = np.linalg.qr(np.vstack([np.sqrt(c) * x, np.eye(size)]))
        x = b / c * x + (a - b / c) / np.sqrt(c) * q[:size] @ q[size:].T
        x = (x + x.T) / 2
        low = min(1.0, low * (a + b * square) / (1 + c * square))
    return x


def _basis(projector: np.ndarray, rank: int) -> np.ndarray:
    """Orthonormal columns that span the range of a projector."""
    columns = np.random.default_rng(0).standard_normal((len(projector), rank))
    for _ in range(2):
        columns, _ = np.linalg.qr(projector @ columns)
    return columns


def split(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Bases of two invariant subspaces of a symmetric matrix: that of its larger eigenvalues, and that of the others.

    The shift is the mean eigenvalue, which has eigenvalues on both sides. If one lies on it, its sign is open, and the
    next shift is tried. All of them stay nearer to the mean than the extreme eigenvalues can be.
    """
    size, one = len(matrix), np.eye(len(matrix))
    mean = np.trace(matrix) / size
    spread = np.linalg.norm(matrix - mean * one) / size
    for step in (0.0, 0.5, -0.5, 0.3, -0.3, 0.7, -0.7, *np.linspace(-0.9, 0.9, 2 * size)):
        signs = polar_factor(matrix - (mean + step * spread) * one)
        if np.linalg.norm(signs @ signs - one) < 1e-10 * size:
            break
    upper = (one + signs) / 2
    rank = min(max(round(np.trace(upper)), 1), size - 1)
    return _basis(upper, rank), _basis(one - upper, size - rank)


def components_of(matrix: np.ndarray, most: int) -> tuple[np.ndarray, np.ndarray]:
    """The largest eigenvalues of a symmetric matrix, falling, and their unit eigenvectors as columns; ``most`` at most.

    Parts of the space that can't hold any of them are never split.
    """
    scale, vectors = np.linalg.norm(matrix), []
    parts = [np.eye(len(matrix))]
    while parts and len(vectors) < most:
        basis = parts.pop()
        inner = basis.T @ matrix @ basis
        inner = (inner + inner.T) / 2
        if np.linalg.norm(inner - np.diag(np.diag(inner))) <= EPS * scale:  # one direction, or several of equal variance
            vectors += [basis[:, i] for i in np.argsort(-np.diag(inner), kind="stable")]
        else:
            upper, lower = split(inner)
            parts += [basis @ lower, basis @ upper]
    found = np.array(vectors).reshape(-1, len(matrix)).T
    values = np.einsum("ij,ij->j", found, matrix @ found)
    order = np.argsort(-values, kind="stable")[:most]
    return values[order], found[:, order]


def _matrix(vectors: pa.Array, size: int) -> np.ndarray:
    return vectors.flatten().to_numpy(zero_copy_only=False).reshape(-1, size)


def _second_moments(vectors: DataFrame, size: int, prepare: Callable[[np.ndarray], np.ndarray]) -> np.ndarray:
    """The sum, over all vectors, of a prepared vector times itself as a matrix. Each task adds up its own vectors first."""

    def partial(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            rows = prepare(_matrix(batch.column(0), size))
            total = rows.T @ rows + (0 if total is None else total)
        if total is not None:
            places = np.arange(total.size)
            yield pa.RecordBatch.from_arrays([pa.array(places), pa.array(total.ravel())], ["place", "part"])

    sums = vectors.mapInArrow(partial, "place long, part double").groupBy("place").agg(F.sum("part").alias("sum")).toPandas()
    width = round(len(sums) ** 0.5)
    return sums.sort_values("place")["sum"].to_numpy().reshape(width, width)


@dataclass(frozen=True)
class Whitening:
    """A fitted whitening. ``apply`` needs no shuffle: all it knows is a small matrix."""

    n: int
    sums: np.ndarray  # of each dimension, whole numbers
    explained: list[float]  # share of all variance, per component
    matrix: np.ndarray  # components as columns, each divided by its standard deviation
    identity_error: float  # largest entry of the whitened vectors' covariance minus the identity

    def apply(self, vector: Column) -> Column:
        """``whitened`` (a value per component) and ``deviation`` of a vector; null unless it is as long as those fitted.

        ``deviation`` is the sum over dimensions of (n * x - sum)^2, exact: n^2 times the squared distance from the mean.
        """
        size, matrix = len(self.sums), self.matrix
        centre, mean_rest, rest = _centre(self.n, self.sums)

        @F.arrow_udf("struct<whitened: array<double>, squares: bigint, cross: bigint>")
        def project(vectors: pa.Array) -> pa.Array:
            rows = _matrix(vectors, size) - centre
            values = (rows - mean_rest) @ matrix
            ends = np.arange(len(rows) + 1, dtype=np.int32) * matrix.shape[1]
            lists = pa.ListArray.from_arrays(pa.array(ends), pa.array(values.ravel()))
            return pa.StructArray.from_arrays(
                [lists, pa.array((rows * rows).sum(axis=1)), pa.array(rows @ rest)], ["whitened", "squares", "cross"]
            )

        nothing = F.transform(F.sequence(F.lit(1), F.lit(size)), lambda _: F.lit(0).cast("long"))
        fits = F.coalesce(F.size(vector) == size, F.lit(False))
        found = project(F.when(fits, vector).otherwise(nothing))
        whole = lambda number: F.lit(Decimal(number)).cast("decimal(38,0)")
        times = lambda column, number: (column.cast("decimal(19,0)") * F.lit(Decimal(number))).cast("decimal(38,0)")
        twice = times(found["cross"], 2 * self.n)
        deviation = times(found["squares"], self.n**2) - twice + whole(sum(int(r) ** 2 for r in rest))
        return F.when(fits, F.struct(found["whitened"].alias("whitened"), deviation.cast("decimal(38,0)").alias("deviation")))


def _centre(n: int, sums: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Whole numbers near the mean, the mean's distance from them, and n times that distance, which is whole again."""
    centre = (2 * sums + n) // (2 * n)
    rest = sums - n * centre
    return centre, rest / n, rest


def fit_whitening(vectors: DataFrame, most: int) -> Whitening | None:
    """Fit to all rows of ``vectors``, whose only column holds arrays of whole numbers without nulls.

    The most frequent length counts (of equally frequent ones the longest); vectors of other lengths are left out, as are
    empty ones. Directions in which vectors don't differ are no components. None if there are no vectors.
    """
    (name,) = vectors.columns
    lengths = vectors.filter(F.size(name) > 0).groupBy(F.size(name).alias("size")).agg(F.count("*").alias("n"))
    usual = lengths.orderBy(F.desc("n"), F.desc("size")).first()
    if usual is None:
        return None
    size, n = usual
    vectors = vectors.filter(F.size(name) == size)
    sums = vectors.select(F.posexplode(name)).groupBy("pos").agg(F.sum("col").alias("sum")).toPandas()
    sums = sums.sort_values("pos")["sum"].to_numpy()
    centre, mean_rest, _ = _centre(n, sums)

    # Entries less their centre are small whole numbers: their products and sums are exact, in any order.
    moments = _second_moments(vectors, size, lambda rows: (rows - centre).astype(float))
    covariance = moments / n - np.outer(mean_rest, mean_rest)
    variances, components = components_of(covariance, most)
    differs = variances > size * EPS * max(np.trace(covariance), 0)
    variances, matrix = variances[differs], components[:, differs] / np.sqrt(variances[differs])
    error = 0.0
    if len(variances):
        whitened = _second_moments(vectors, size, lambda rows: (rows - centre - mean_rest) @ matrix) / n
        error = float(np.abs(whitened - np.eye(len(variances))).max())
    return Whitening(n, sums, (variances / np.trace(covariance)).tolist() if len(variances) else [], matrix, error)
