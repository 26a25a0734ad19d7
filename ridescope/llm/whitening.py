"""PCA whitening of embeddings by the Jacobi-Davidson method.

The covariance matrix is never formed. Spark only multiplies it with a few
vectors at a time: each task centres its rows and sums their outer products
with these vectors. The eigenvectors of the largest eigenvalues are searched in
a small subspace (Rayleigh-Ritz). Every step adds to it, for each pair still
wanted, an approximate solution of the projected correction equation from a few
MINRES steps. Pairs are locked when their residual is down to rounding error.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# A residual is rounding error below this share of the largest eigenvalue.
TOLERANCE = 1e-14
# MINRES steps for each correction; all pairs share a step's pass over the rows.
INNER_STEPS = 2
# Vectors of the search space, as a multiple of the pairs wanted, before it is
# cut back to the best ones.
SPACE = 8
SEED = 20
# Vector components that a task reads in each pass.
VALUES_IN_PART = 500_000


def _matrix(column: pa.Array) -> np.ndarray:
    """Vectors of equal length as rows."""
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


@dataclass
class Centre:
    """The exact mean of ``n`` whole-numbered vectors, as their sums."""

    n: int
    sums: np.ndarray

    def deviations(self, x: np.ndarray) -> np.ndarray:
        """``x`` less the mean, whose whole part is taken off exactly."""
        return (x - self.sums // self.n) - (self.sums % self.n) / self.n

    def exact_distance(self, x: np.ndarray) -> list[int | None]:
        """Sum of ``(n * x - sums) ** 2`` for each row, or null beyond 64 bits."""
        far = self.n * x - self.sums
        if float(np.abs(far).max(initial=0)) ** 2 * x.shape[1] < 2**62:
            return (far * far).sum(axis=1).tolist()
        wide = (far.astype(object) ** 2).sum(axis=1)
        return [int(d) if d < 2**63 else None for d in wide]


def _centre(rows: DataFrame, dims: int) -> Centre:
    """Number and sums of all vectors, in one pass."""

    def partial(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        n, sums = 0, np.zeros(dims, np.int64)
        for batch in batches:
            n, sums = n + batch.num_rows, sums + _matrix(batch.column("x")).sum(axis=0)
        columns = [np.arange(dims), np.full(dims, n), sums]
        yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["dimension", "n", "total"])

    parts = rows.select("x").mapInArrow(partial, "dimension long, n long, total long")
    summed = sorted(parts.groupBy("dimension").agg(F.sum("n"), F.sum("total")).collect())
    return Centre(summed[0][1], np.array([row[2] for row in summed]))


def covariance_times(rows: DataFrame, centre: Centre, vectors: np.ndarray) -> tuple[np.ndarray, float]:
    """The covariance matrix of ``rows`` times ``vectors``, and the matrix's trace.

    One pass over the rows. Only one row for each dimension comes back.
    """
    dims, width = vectors.shape
    names = ["dimension", "squares", *(f"v{k}" for k in range(width))]

    def partial(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total, squares = np.zeros((dims, width)), np.zeros(dims)
        for batch in batches:
            c = centre.deviations(_matrix(batch.column("x")))
            total += c.T @ (c @ vectors)
            squares += (c * c).sum(axis=0)
        columns = [np.arange(dims), squares, *total.T]
        yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], names)

    schema = ", ".join(["dimension long", *(f"{name} double" for name in names[1:])])
    parts = rows.select("x").mapInArrow(partial, schema)
    summed = parts.groupBy("dimension").agg(*(F.sum(name).alias(name) for name in names[1:])).collect()
    table = np.array(sorted(tuple(row) for row in summed))[:, 1:] / centre.n
    return table[:, 1:], float(table[:, 0].sum())


def _minres(times: Callable, shifts: np.ndarray, rhs: np.ndarray, project: Callable, steps: int) -> np.ndarray:
    """Approximate solutions of ``P (A - shift) P t = rhs``, one for each column.

    All columns take their steps together, so that each step is one product.
    """
    t, scale = np.zeros_like(rhs), np.linalg.norm(rhs, axis=0)
    scale[scale == 0] = 1
    before, now = np.zeros_like(rhs), rhs / scale
    beta, residual = np.zeros(rhs.shape[1]), scale.copy()
    cos, sin = (np.ones(rhs.shape[1]), np.ones(rhs.shape[1])), (np.zeros(rhs.shape[1]), np.zeros(rhs.shape[1]))
    paths = (np.zeros_like(rhs), np.zeros_like(rhs))
    for _ in range(steps):
        # Lanczos: the next direction, orthogonal to the last two.
        ahead = project(times(now) - now * shifts) - before * beta
        alpha = (now * ahead).sum(axis=0)
        ahead = ahead - now * alpha
        grown = np.linalg.norm(ahead, axis=0)
        # Givens rotations keep the small tridiagonal system triangular.
        far, near = sin[0] * beta, cos[0] * beta
        upper, corner = cos[1] * near + sin[1] * alpha, -sin[1] * near + cos[1] * alpha
        pivot = np.hypot(corner, grown)
        pivot[pivot == 0] = 1
        cos, sin = (cos[1], corner / pivot), (sin[1], grown / pivot)
        path = (now - paths[1] * upper - paths[0] * far) / pivot
        t = t + path * (cos[1] * residual)
        residual, paths = -sin[1] * residual, (paths[1], path)
        before, beta = now, grown
        now = ahead / np.where(grown > 0, grown, 1)
    return t


def _orthonormal(new: np.ndarray, basis: np.ndarray) -> np.ndarray:
    """An orthonormal basis of what ``new`` adds to the orthonormal ``basis``."""
    for _ in range(2):
        new = new - basis @ (basis.T @ new)
        norms = np.linalg.norm(new, axis=0)
        new = new[:, norms > 0] / norms[norms > 0]
    left, size, _ = np.linalg.svd(new, full_matrices=False)
    left = left[:, size > 1e-8]
    left = left - basis @ (basis.T @ left)
    return np.linalg.qr(left)[0]


def largest_eigenpairs(times: Callable[[np.ndarray], np.ndarray], dims: int, count: int) -> tuple[np.ndarray, np.ndarray]:
    """The largest eigenvalues, falling, and unit eigenvectors of a symmetric
    positive semidefinite operator known only by its products."""
    count = min(count, dims)
    draw = np.random.default_rng(SEED)
    basis = np.linalg.qr(draw.standard_normal((dims, min(2 * count, dims))))[0]
    images = times(basis)
    while True:
        # Rayleigh-Ritz: the best approximations that the subspace holds.
        small = basis.T @ images
        values, turns = np.linalg.eigh((small + small.T) / 2)
        values, turns = values[::-1], turns[:, ::-1]
        pairs, products = basis @ turns[:, :count], images @ turns[:, :count]
        residuals = products - pairs * values[:count]
        sizes = np.linalg.norm(residuals, axis=0)
        locked = sizes <= TOLERANCE * max(values[0], 0) * np.sqrt(dims)
        if locked.all() or basis.shape[1] == dims:
            return values[:count], pairs
        if basis.shape[1] + count > SPACE * count and dims > SPACE * count:
            basis, images = basis @ turns[:, : 2 * count], images @ turns[:, : 2 * count]
        wanted = ~locked

        def project(v: np.ndarray) -> np.ndarray:
            return v - pairs @ (pairs.T @ v)

        # Far from a solution, a shift beyond the spectrum's upper end leads to
        # the largest eigenvalues and not just to the nearest ones.
        close = sizes[wanted] < 1e-3 * (values[0] - values[min(count, len(values) - 1)] + sizes.min())
        shifts = np.where(close, values[:count][wanted], values[0] + sizes.max())
        steps = _minres(times, shifts, -project(residuals[:, wanted]), project, INNER_STEPS)
        added = _orthonormal(steps, basis)
        if not added.shape[1]:
            added = _orthonormal(draw.standard_normal((dims, 1)), basis)
        basis, images = np.hstack([basis, added]), np.hstack([images, times(added)])


def whiten(vectors: DataFrame, components: int = 8, vec_id: str = "vec_id", vector: str = "vector") -> DataFrame:
    """Each vector's whitened coordinates along the main components of all.

    ``vector`` is an array of whole numbers. Returns a row for each vector and
    component: ``vec_id``, ``component`` (from 1, by falling eigenvalue), ``n``
    (vectors in the fit), ``deviation`` (sum of ``(n * x - sums) ** 2`` over the
    dimensions, exact, null beyond 64 bits), ``whitened`` (the centred vector's
    projection on the unit eigenvector over the eigenvalue's root), ``explained``
    (the eigenvalue's share of the variance) and ``identity_error`` (the largest
    difference between the whitened vectors' covariance and the identity).

    Vectors that are null, empty or hold a null take no part, nor do those of
    another length than most (of equally common lengths, the smallest counts).
    Rows without an id and rows that repeat one are vectors like all others.
    Components without variance are left out, as nothing can be scaled to
    their size: a table that is empty or of equal vectors gives no rows.
    """
    spark = vectors.sparkSession
    rows = vectors.select(F.col(vec_id).alias("vec_id"), F.col(vector).cast("array<long>").alias("x"))
    rows = rows.where("size(x) > 0 AND forall(x, c -> c IS NOT NULL)")
    schema = f"vec_id {rows.schema['vec_id'].dataType.simpleString()}, component int, n long, deviation long, "
    schema += "whitened double, explained double, identity_error double"
    common = rows.groupBy(F.size("x").alias("dims")).count().orderBy(F.desc("count"), "dims").first()
    if common is None:
        return spark.createDataFrame([], schema)
    dims = common["dims"]
    parts = common["count"] * dims // VALUES_IN_PART + 1
    rows = rows.where(F.size("x") == dims).coalesce(parts).checkpoint()
    centre = _centre(rows, dims)
    values, pairs = largest_eigenpairs(lambda v: covariance_times(rows, centre, v)[0], dims, components)
    trace = covariance_times(rows, centre, pairs)[1]
    varied = values > trace * dims * np.finfo(float).eps
    values, pairs = values[varied], pairs[:, varied]
    if not len(values):
        return spark.createDataFrame([], schema)
    scaled = pairs / np.sqrt(values)
    spread = scaled.T @ covariance_times(rows, centre, scaled)[0]
    error = float(np.abs(spread - np.eye(len(values))).max())
    count, shares = len(values), values / trace

    def projected(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x, each = _matrix(batch.column("x")), np.repeat(np.arange(batch.num_rows), count)
            columns = {
                "vec_id": batch.column("vec_id").take(pa.array(each)),
                "component": pa.array(np.tile(np.arange(1, count + 1, dtype=np.int32), len(x))),
                "n": pa.array(np.full(len(each), centre.n)),
                "deviation": pa.array(centre.exact_distance(x), pa.int64()).take(pa.array(each)),
                "whitened": pa.array((centre.deviations(x) @ scaled).ravel()),
                "explained": pa.array(np.tile(shares, len(x))),
                "identity_error": pa.array(np.full(len(each), error)),
            }
            yield pa.RecordBatch.from_arrays(list(columns.values()), list(columns))

    return rows.mapInArrow(projected, schema)
