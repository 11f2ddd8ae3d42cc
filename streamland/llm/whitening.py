"""Whitening of embeddings along their main components.

Vectors are rounded to whole steps, so that counts, sums and distances are
exact. Spark tasks sum the centred covariance; its size depends on the length
of the vectors alone. The largest eigenvalues are enclosed in an interval by
inertia counts, and FEAST finds their eigenvectors: a contour integral around
the interval, as a sum of complex shifted solves, removes all other directions
from a few random vectors, and a Rayleigh-Ritz step reads the components off.
The result must hold as many eigenvalues as the inertia says there are.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from streamland.llm.tables import staged, table

STEPS = 256
CONTOUR_POINTS = 16
MAX_ROUNDS = 40
# Directions with less than this share of the variance are rounding errors.
FLAT = 1e-12


def eigenvalues_below(matrix: np.ndarray, shift: float) -> int:
    """How many eigenvalues of a symmetric matrix are below ``shift``.

    By Sylvester's law of inertia these are the negative pivots of a symmetric
    elimination of ``matrix - shift``. Where no diagonal entry is large enough
    to divide by, two rows are removed at once; such a pair has one negative
    eigenvalue.
    """
    rest = matrix - shift * np.eye(len(matrix))
    below = 0
    while len(rest):
        diagonal = np.abs(np.diag(rest))
        one = int(diagonal.argmax())
        other = np.abs(rest - np.diag(np.diag(rest)))
        if diagonal[one] >= 0.64 * other.max():
            taken = [one]
            below += rest[one, one] < 0
        else:
            taken = list(np.unravel_index(other.argmax(), other.shape))
            below += 1
        if not diagonal[one] and not other.max():
            break  # all that is left equals the shift
        left = np.setdiff1d(np.arange(len(rest)), taken)
        side = rest[np.ix_(left, taken)]
        rest = rest[np.ix_(left, left)] - side @ np.linalg.solve(rest[np.ix_(taken, taken)], side.T)
    return below


def interval_of_largest(matrix: np.ndarray, count: int) -> tuple[float, float, int]:
    """An interval with the ``count`` largest eigenvalues, and how many it holds (more where they lie close)."""
    size = len(matrix)
    high = float(np.abs(matrix).sum(axis=1).max()) * 1.01
    inside, outside = -high, high
    for _ in range(60):
        middle = (inside + outside) / 2
        held = size - eigenvalues_below(matrix, middle)
        if held >= count:
            inside = middle
        else:
            outside = middle
        if held == count or outside - inside < 1e-10 * high:
            break
    return inside, high, size - eigenvalues_below(matrix, inside)


def main_components(matrix: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``count`` largest eigenvalues of a symmetric matrix, falling, and their unit eigenvectors as columns."""
    size = len(matrix)
    scale = float(np.trace(matrix))
    if not count or scale <= 0:
        return np.zeros(0), np.zeros((size, 0))
    matrix = matrix / scale
    low, high, held = interval_of_largest(matrix, min(count, size))
    centre, radius = (low + high) / 2, (high - low) / 2
    nodes, weights = np.polynomial.legendre.leggauss(CONTOUR_POINTS)
    turns = np.exp(0.5j * np.pi * (nodes + 1))  # upper half of the circle; the lower half is its mirror image
    basis = np.random.default_rng(5).standard_normal((size, min(size, 2 * held + 8)))
    best = np.inf
    for _ in range(MAX_ROUNDS):
        filtered = np.zeros_like(basis)
        for weight, turn in zip(weights, turns):
            solved = np.linalg.solve((centre + radius * turn) * np.eye(size) - matrix, basis.astype(complex))
            filtered += (weight / 2 * radius * turn * solved).real
        basis, _ = np.linalg.qr(filtered)
        values, mix = np.linalg.eigh(basis.T @ matrix @ basis)
        basis, values = (basis @ mix)[:, ::-1], values[::-1]
        error = np.abs(matrix @ basis[:, :held] - basis[:, :held] * values[:held]).max()
        if error >= best / 2 and error < 1e-12:
            break
        best = min(best, error)
    else:
        raise ArithmeticError(f"eigenvectors still off by {best} after {MAX_ROUNDS} rounds")
    found = int((values > low).sum())
    if abs(found - held) > int((np.abs(values - low) < 1e-10).sum()):
        raise ArithmeticError(f"{found} eigenvalues found where inertia counts {held}")
    return values[:count] * scale, basis[:, :count]


def _matrix(column: pa.Array, size: int) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(-1, size)


def covariance(rows: DataFrame, column: str, mean: np.ndarray, count: int) -> np.ndarray:
    """Covariance of a column of vectors of one length around ``mean``, divided by ``count``."""
    size = len(mean)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((size, size))
        for batch in batches:
            centred = _matrix(batch.column(0), size) - mean
            total += centred.T @ centred
        places = [pa.array(np.arange(size * size)), pa.array(total.ravel())]
        yield pa.RecordBatch.from_arrays(places, ["place", "value"])

    sums = rows.select(column).mapInArrow(run, "place long, value double").groupBy("place").agg(F.sum("value").alias("value"))
    result = np.zeros(size * size)
    found = sums.toArrow()
    result[found["place"].to_numpy()] = found["value"].to_numpy()
    return result.reshape(size, size) / count


def rounded(vector: Column) -> Column:
    """Entries in whole steps, rounded down; null unless all entries are finite numbers."""
    number = F.transform(vector, lambda entry: entry.cast("double"))
    finite = F.forall(number, lambda entry: F.coalesce(F.abs(entry) < float("inf"), F.lit(False)))
    return F.when(finite, F.transform(number, lambda entry: F.floor(entry * STEPS)))


def whiten(vectors: DataFrame, id_column: str, vector_column: str, components: int = 4) -> DataFrame:
    """Project every vector on the main components, scaled to variance one.

    Other columns are ignored. Vectors that are null, empty or hold an entry
    that is null or not finite are left out, and so are vectors of another
    length than most (the longer one of equally common lengths). The
    components are those of the distinct rounded vectors, of which there are
    n, so copies don't pull them. Returns a row for each vector and component:
    the id, component (from 1, by falling variance), n, deviation (n squared
    times the squared distance from the mean, exact), whitened, explained (the
    component's share of the variance) and identity_error (largest entry by
    which the covariance of the whitened vectors differs from the identity).
    Components without variance are left out, so equal vectors give no rows.
    """
    spark = vectors.sparkSession
    every = vectors.select(vectors[id_column].alias("id"), rounded(vectors[vector_column]).alias("x"))
    lengths = every.filter(F.size("x") > 0).groupBy(F.size("x").alias("size")).count()
    common = lengths.orderBy(F.desc("count"), F.desc("size")).first()
    size = common["size"] if common else 0
    every = every.filter(F.size("x") == size) if size else every.filter("false")
    distinct = staged(every.select("x").distinct(), "distinct-vectors")
    sums = distinct.select(F.count(F.lit(1)).alias("n"), *[F.sum(F.get("x", i)).alias(f"s{i}") for i in range(size)]).first()
    n, total = sums[0], list(sums[1:])
    mean = np.array([value / n for value in total])
    variance = covariance(distinct, "x", mean, n) if size else np.zeros((0, 0))
    values, basis = main_components(variance, min(components, size))
    values = values[values > FLAT * np.trace(variance)]
    scaled = basis[:, : len(values)] / np.sqrt(values)

    @F.arrow_udf("array<double>")
    def project(column: pa.Array) -> pa.Array:
        result = (_matrix(column, size) - mean) @ scaled
        offsets = pa.array(np.arange(len(result) + 1) * len(values), pa.int32())
        return pa.ListArray.from_arrays(offsets, pa.array(result.ravel()))

    error = 0.0
    if len(values):
        whitened = distinct.select(project("x").alias("whitened"))
        centre = [F.avg(F.get("whitened", i)) for i in range(len(values))]
        identity = covariance(whitened, "whitened", np.array(whitened.agg(*centre).first()), n)
        error = float(np.abs(identity - np.eye(len(values))).max())
    else:
        every = every.filter("false")

    # (n * x - sum)^2 over all entries, from whole numbers.
    number = "decimal(38,0)"
    means = F.array(*[F.lit(value).cast("long") for value in total]).cast("array<bigint>")
    square = F.aggregate("x", F.lit(0).cast(number), lambda sum_, entry: (sum_ + entry * entry).cast(number))
    cross = F.aggregate(F.zip_with("x", means, lambda a, b: a.cast("decimal(19,0)") * b), F.lit(0).cast(number), lambda sum_, entry: (sum_ + entry).cast(number))
    count = F.lit(n).cast("decimal(19,0)")
    squares = F.lit(str(sum(value * value for value in total))).cast(number)
    deviation = count * (count * square - 2 * cross) + squares
    explained = F.array(*[F.lit(float(value / np.trace(variance))) for value in values]).cast("array<double>")
    rows = every.select("id", deviation.cast(number).alias("deviation"), F.posexplode(project("x")).alias("place", "whitened"))
    return rows.select(
        F.col("id").alias(id_column),
        (F.col("place") + 1).alias("component"),
        F.lit(n).cast("long").alias("n"),
        "deviation",
        "whitened",
        F.get(explained, F.col("place")).alias("explained"),
        F.lit(error).alias("identity_error"),
    )


def whitened_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The ``embeddings`` on their four main components."""
    rows = whiten(table(spark, folder, "embeddings"), "vec_id", "embedding")
    return rows.withColumn("deviation", F.col("deviation").cast("long"))
