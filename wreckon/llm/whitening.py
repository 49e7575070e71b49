"""Whitening of embeddings by the leading principal components of all vectors.

The components come from the Jacobi-Davidson method. The covariance matrix is never formed:
each step multiplies it with a few directions in one pass over the centred vectors. A search
subspace is projected (Rayleigh-Ritz), a correction equation per component is solved by a few
MINRES steps and extends the subspace, and components are locked once their residuals are
down to double precision.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wreckon.llm.store import read_table, stored

TOLERANCE = 1e-13  # residuals, relative to the largest variance
INNER_STEPS = 4
SPARE_DIRECTIONS = 8
WIDEST_BASIS = 10  # in multiples of the first one
MAX_OUTER_STEPS = 200


def _sum_over(vectors: DataFrame, column: str, part: Callable[[np.ndarray], np.ndarray], shape: tuple[int, ...]) -> np.ndarray:
    """Sum of ``part(rows)`` over all row blocks of a vector column, added up across tasks by Spark."""

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(shape)
        for batch in batches:
            if batch.num_rows:
                total += part(batch.column(0).flatten().to_numpy().reshape(batch.num_rows, -1))
        cells = [pa.array(np.arange(total.size)), pa.array(total.ravel())]
        yield pa.RecordBatch.from_arrays(cells, ["cell", "value"])

    cells = vectors.select(column).mapInArrow(add, "cell long, value double").groupBy("cell").agg(F.sum("value").alias("value"))
    found, out = cells.toArrow(), np.zeros(int(np.prod(shape)))
    out[found["cell"].to_numpy()] = found["value"].to_numpy()
    return out.reshape(shape)


def _minres(apply: Callable[[np.ndarray], np.ndarray], wanted: np.ndarray, steps: int) -> np.ndarray:
    """Approximate solutions of symmetric systems, one per column, by a few MINRES steps side by side."""
    tiny = np.finfo(float).tiny
    size = np.linalg.norm(wanted, axis=0)
    first = np.maximum(size, tiny)
    solution, older, newer = (np.zeros_like(wanted) for _ in range(3))
    before, now = np.zeros_like(wanted), wanted / first
    rest, length, cosine, sine, slope, skipped = size, np.zeros_like(size), -np.ones_like(size), 0 * size, 0 * size, 0 * size
    for _ in range(steps):
        image = apply(now) - length * before
        diagonal = (now * image).sum(axis=0)
        image -= diagonal * now
        length = np.linalg.norm(image, axis=0)
        # Rotate the new column of the tridiagonal matrix to triangular form.
        two_above, skipped = skipped, sine * length
        above, corner = cosine * slope + sine * diagonal, sine * slope - cosine * diagonal
        slope = -cosine * length
        pivot = np.maximum(np.hypot(corner, length), np.finfo(float).eps * first)
        cosine, sine = corner / pivot, length / pivot
        older, newer = newer, (now - two_above * older - above * newer) / pivot
        solution += cosine * rest * newer
        rest = sine * rest
        before, now = now, np.where(length > np.finfo(float).eps * first, image / np.maximum(length, tiny), 0)
    return solution


def _orthonormal(new: np.ndarray, *against: np.ndarray) -> np.ndarray:
    """``new`` made orthonormal and orthogonal to the other columns; what vanishes is left out."""
    others = np.hstack(against)
    for _ in range(2):
        new = new - others @ (others.T @ new)
        size = np.linalg.norm(new, axis=0)
        new = new[:, size > 0] / size[size > 0]
        left, values, _ = np.linalg.svd(new, full_matrices=False)
        new = left[:, values > 1e-10]
    return new


def leading_eigenvectors(product: Callable[[np.ndarray], np.ndarray], size: int, count: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``count`` largest eigenvalues of a symmetric operator, falling, and their unit vectors.

    ``product`` multiplies the operator with the columns of a matrix. Each outer step takes
    ``INNER_STEPS + 1`` products. Fails if residuals don't reach :data:`TOLERANCE`.
    """
    count = min(count, size)
    start = np.random.default_rng(0).standard_normal((size, min(size, count + SPARE_DIRECTIONS)))
    locked = np.zeros((size, 0))
    basis = _orthonormal(start, locked)
    image = product(basis)
    for _ in range(MAX_OUTER_STEPS):
        projected = basis.T @ image
        values, turn = np.linalg.eigh((projected + projected.T) / 2)
        values, turn = values[::-1], turn[:, ::-1]
        basis, image = basis @ turn, image @ turn
        missing = count - locked.shape[1]
        scale = max(scale, values[0]) if locked.shape[1] else max(values[0], 0.0)
        residual = image[:, :missing] - basis[:, :missing] * values[:missing]
        residual -= locked @ (locked.T @ residual)
        open_ones = np.linalg.norm(residual, axis=0) > TOLERANCE * scale
        ready = int(np.argmax(open_ones)) if open_ones.any() else missing
        wanted = basis[:, ready:missing]
        locked, basis, image = np.hstack([locked, basis[:, :ready]]), basis[:, ready:], image[:, ready:]
        if locked.shape[1] == count:
            break
        shifts, known = values[ready:missing], np.hstack([locked, wanted])

        def apart(x: np.ndarray) -> np.ndarray:
            return x - known @ (known.T @ x)

        def shifted(x: np.ndarray) -> np.ndarray:
            return apart(product(x) - shifts * x)

        steps = min(INNER_STEPS, max(1, size - known.shape[1]))
        more = _orthonormal(_minres(shifted, -apart(residual[:, ready:]), steps), locked, basis)
        if basis.shape[1] + more.shape[1] > WIDEST_BASIS * (count + SPARE_DIRECTIONS):  # start again from the best ones
            keep = count - locked.shape[1] + SPARE_DIRECTIONS
            basis, image = basis[:, :keep], image[:, :keep]
        if more.shape[1]:
            basis, image = np.hstack([basis, more]), np.hstack([image, product(more)])
        elif basis.shape[1] + locked.shape[1] == size:  # nothing is left to search; multiply afresh
            image = product(basis)
    else:
        raise ArithmeticError(f"{count - locked.shape[1]} components did not converge")
    projected = locked.T @ product(locked)
    values, turn = np.linalg.eigh((projected + projected.T) / 2)
    return values[::-1], locked @ turn[:, ::-1]


@dataclass(frozen=True)
class Whitening:
    """What was fitted: vector count, sums per dimension, and the components with their variances."""

    count: int
    sums: np.ndarray
    total_variance: float
    variances: np.ndarray
    components: np.ndarray  # one per column

    def apply(self, vectors: DataFrame, column: str = "vector", output: str = "whitened") -> DataFrame:
        """Add each vector's coordinates along the components, in units of their standard deviation."""
        mean = self.sums / max(self.count, 1)
        scaled = self.components / np.sqrt(self.variances)

        @F.pandas_udf("array<double>")
        def project(found):
            rows = np.stack(found.to_list()) if len(found) else np.zeros((0, len(mean)))
            return type(found)(list((rows - mean) @ scaled), index=found.index)

        return vectors.withColumn(output, project(F.col(column)))


def usable_vectors(rows: DataFrame, column: str) -> DataFrame:
    """Rows whose vector is complete: not null or empty, all entries finite, and as long as most are."""
    entries = F.col(column)
    bad = F.exists(entries, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    rows = rows.where(entries.isNotNull() & (F.size(entries) > 0) & ~bad)
    usual = rows.groupBy(F.size(entries).alias("size")).count().orderBy(F.desc("count"), F.desc("size")).first()
    return rows.where(F.size(entries) == usual["size"]) if usual else rows


def fit_whitening(vectors: DataFrame, column: str = "vector", components: int = 32) -> Whitening:
    """Fit to all rows of a column of equally long ``array<double>`` vectors.

    Directions without variance can't be whitened and are left out, so equal vectors, a single
    one or an empty table give no components. ``vectors`` is read many times and should be stored.
    """
    one = vectors.select(column).first()
    size = len(one[0]) if one else 0
    found = _sum_over(vectors, column, lambda x: np.r_[len(x), x.sum(axis=0)], (size + 1,))
    count, sums = int(found[0]), found[1:]
    mean = sums / max(count, 1)

    def squares(x: np.ndarray) -> np.ndarray:
        return np.square(x - mean).sum(keepdims=True)

    total = float(_sum_over(vectors, column, squares, (1, 1))[0, 0]) / max(count, 1)
    if not total > 0:
        return Whitening(count, sums, 0.0, np.zeros(0), np.zeros((size, 0)))

    def product(directions: np.ndarray) -> np.ndarray:
        def part(x: np.ndarray) -> np.ndarray:
            centred = x - mean
            return centred.T @ (centred @ directions)

        return _sum_over(vectors, column, part, directions.shape) / count

    variances, found = leading_eigenvectors(product, size, components)
    real = variances > 1e-12 * variances[0]
    return Whitening(count, sums, total, variances[real], found[:, real])


def identity_error(whitened: DataFrame, column: str, size: int) -> float:
    """Largest entry of the column's covariance minus the identity, computed from its values."""
    found = _sum_over(whitened, column, lambda x: np.r_[len(x), x.sum(axis=0)], (size + 1,))
    mean = found[1:] / max(found[0], 1)
    squares = _sum_over(whitened, column, lambda x: (x - mean).T @ (x - mean), (size, size))
    return float(np.abs(squares / max(found[0], 1) - np.eye(size)).max(initial=0))


def whitening_report(spark: SparkSession, folder: str, components: int = 32) -> DataFrame:
    """Whitened coordinates of all usable embeddings, one row per vector and component.

    Entries are first rounded down to 64ths, counted in whole steps. ``deviation`` is the squared
    distance from the mean, times the squared number of vectors so that it is a whole number.
    """

    def steps(entries: Column) -> Column:
        return F.transform(entries, lambda c: F.floor(c.cast("double") * 64).cast("double"))

    rows = usable_vectors(read_table(spark, folder, "embeddings").select("vec_id", "embedding"), "embedding")
    vectors = stored(rows.select("vec_id", steps(F.col("embedding")).alias("vector")), "vectors")
    fitted = fit_whitening(vectors, "vector", components)
    whitened = stored(fitted.apply(vectors), "whitened")
    error = identity_error(whitened, "whitened", len(fitted.variances))

    n = F.lit(fitted.count).cast("long")
    sums = F.array(*[F.lit(int(s)) for s in fitted.sums]).cast("array<long>")
    apart = F.zip_with("vector", sums, lambda x, s: n * x.cast("long") - s)
    explained = F.array(*[F.lit(float(v)) for v in fitted.variances / (fitted.total_variance or 1)]).cast("array<double>")
    return whitened.select(
        "vec_id",
        F.aggregate(apart, F.lit(0).cast("long"), lambda total, d: total + d * d).alias("deviation"),
        F.posexplode("whitened").alias("place", "whitened"),
    ).select(
        "vec_id",
        (F.col("place") + 1).cast("int").alias("component"),
        n.alias("n"),
        "deviation",
        "whitened",
        F.get(explained, F.col("place")).alias("explained"),
        F.lit(error).alias("identity_error"),
    )
