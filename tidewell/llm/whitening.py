"""Whitening of embedding vectors with exact covariances from variances alone.

Coordinates become whole numbers, so that sums are exact at any size and in any order. A first pass
finds each dimension's mean. A second one sums the squared centred values of every dimension and of
every sum of two dimensions; the covariance of two dimensions is half of what the variance of their sum
exceeds theirs. Only these sums, whose number depends on the dimensions alone, reach the driver, where
the eigenvectors of the covariance matrix are found.
"""

from __future__ import annotations

from collections.abc import Iterator
from decimal import Decimal
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewell.sources.tables import read_table

COMPONENTS = 32
SCALE, SHIFT = 64, 1_000_000
#: Whole coordinates are held within this distance of the shift.
_REACH = 1 << 40


class Whitening(NamedTuple):
    """A fitted transform; components are columns, by falling variance."""

    n: int
    sums: list[int]
    variances: np.ndarray
    components: np.ndarray
    trace: float

    @property
    def centre(self) -> np.ndarray:
        """Each dimension's whole number next to its mean."""
        return np.array([(2 * s + self.n) // (2 * self.n) for s in self.sums], np.int64)

    @property
    def rest(self) -> np.ndarray:
        """What the sums exceed ``n`` times the centre by."""
        return np.array([s - self.n * int(m) for s, m in zip(self.sums, self.centre)], np.int64)


def usable_vectors(vectors: DataFrame) -> tuple[DataFrame, int]:
    """Rows (vec_id, embedding) without null or non-finite entries, and their number of dimensions.

    Where lengths differ, the most frequent one counts, or the longer of two equally frequent ones.
    """
    whole = F.expr("forall(embedding, c -> c IS NOT NULL AND NOT isnan(c) AND abs(c) < double('infinity'))")
    good = vectors.where(F.col("embedding").isNotNull() & whole).select("vec_id", "embedding")
    size = good.groupBy(F.size("embedding").alias("d")).count().orderBy(F.desc("count"), F.desc("d")).first()
    return (good.where(F.size("embedding") == size.d), size.d) if size else (good, 0)


def whole_coordinates(column: pa.Array, dims: int) -> np.ndarray:
    """One row per vector: floor(64 * entry) + 1000000."""
    flat = column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(-1, dims)
    return np.clip(np.floor(flat * SCALE), -_REACH, _REACH).astype(np.int64) + SHIFT


def _squares(y: np.ndarray) -> np.ndarray:
    """Exact sums of squares of every row of ``y`` (dimension i by i) and of every sum of rows i < j."""
    small = 4 * int(np.abs(y).max(initial=0)) ** 2 * max(1, y.shape[1]) < 1 << 62
    y = y if small else y.astype(object)
    out = np.zeros((len(y), len(y)), object)
    for i in range(len(y)):
        pairs = y[i:] + y[i]
        pairs[0] = y[i]
        out[i, i:] = (pairs * pairs).sum(axis=1)
    return out


def _summed(rows: DataFrame, totals, size: int) -> list:
    """Add up the array that ``totals`` makes of each Arrow batch, entry by entry, exactly."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            total = totals(batch.column("embedding")) + (0 if total is None else total)
        if total is not None:
            yield pa.RecordBatch.from_arrays(
                [pa.array(range(size), pa.int32()), pa.array([Decimal(int(x)) for x in total], pa.decimal128(38, 0))],
                names=["entry", "total"])

    found = rows.select("embedding").mapInArrow(run, "entry int, total decimal(38,0)").groupBy("entry").agg(F.sum("total"))
    return [int(x) for _, x in sorted(found.collect())]


def fit_whitening(vectors: DataFrame, dims: int) -> Whitening | None:
    """Fit on all rows of ``vectors``; null if there are none."""
    def sums(column: pa.Array) -> np.ndarray:
        x = whole_coordinates(column, dims)
        return np.append(x.sum(axis=0), len(x)).astype(object)

    if not dims or not (found := _summed(vectors, sums, dims + 1)) or not found[-1]:
        return None
    fit = Whitening(found[-1], found[:-1], np.zeros(0), np.zeros((0, 0)), 0.0)
    n, centre, rest = fit.n, fit.centre, [int(t) for t in fit.rest]
    upper = np.triu_indices(dims)
    squares = _summed(vectors, lambda column: _squares((whole_coordinates(column, dims) - centre).T)[upper], len(upper[0]))
    # n * n times a variance is a whole number, and so is n * n times a covariance.
    spread = {}
    for i, j, q in zip(*upper, squares):
        spread[i, j] = n * q - (rest[i] if i == j else rest[i] + rest[j]) ** 2
    covariance = np.zeros((dims, dims))
    for i, j in spread:
        both = spread[i, j] if i == j else (spread[i, j] - spread[i, i] - spread[j, j]) // 2
        covariance[i, j] = covariance[j, i] = both / n ** 2
    values, axes = np.linalg.eigh(covariance)
    return fit._replace(variances=values[::-1], components=axes[:, ::-1], trace=float(np.trace(covariance)))


def whiten(vectors: DataFrame, components: int = COMPONENTS) -> DataFrame:
    """Project vectors (vec_id, embedding) on their leading components, each with variance one.

    The fit uses all usable vectors. Returns one row for each of them and component: vec_id, component
    (from 1), n, deviation (squared distance from the mean, times n * n, exact), whitened, explained
    (share of the variance) and identity_error (how far the covariance of what is returned lies from
    the identity). Vectors that are null or hold null or non-finite entries are left out, as are those
    of a rare length; repeated ids and rows are vectors of their own. A component without variance, as
    when all vectors are equal, has a null in whitened. Entries beyond 2^34 count as 2^34.
    """
    schema = ("vec_id long, component int, n long, deviation decimal(38,0), whitened double, explained double, "
              "identity_error double")
    vectors, dims = usable_vectors(vectors)
    fit = fit_whitening(vectors, dims)
    if fit is None:
        return vectors.sparkSession.createDataFrame([], schema)
    n, centre, rest, count = fit.n, fit.centre, fit.rest, min(components, dims)
    variances = fit.variances[:count]
    live = variances > fit.variances[0] * dims * np.finfo(float).eps
    axes = fit.components[:, :count] / np.sqrt(np.where(live, variances, 1.0))

    def projected(y: np.ndarray) -> np.ndarray:
        return (y - rest / n) @ axes

    def products(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((count + 1, count + 1))
        for batch in batches:
            w = projected(whole_coordinates(batch.column("embedding"), dims) - centre)
            w = np.column_stack([w, np.ones(len(w))])
            total += w.T @ w
        yield pa.RecordBatch.from_arrays([pa.array(range(total.size), pa.int32()), pa.array(total.ravel())], names=["entry", "total"])

    sums = vectors.select("embedding").mapInArrow(products, "entry int, total double").groupBy("entry").agg(F.sum("total"))
    sums = np.array([x for _, x in sorted(sums.collect())]).reshape(count + 1, count + 1) / n
    error = np.abs(sums[:-1, :-1] - np.outer(sums[-1, :-1], sums[-1, :-1]) - np.eye(count))[np.ix_(live, live)].max(initial=0)
    explained = variances / fit.trace if fit.trace else np.zeros(count)
    level = sum(int(t) ** 2 for t in rest)

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            y = whole_coordinates(batch.column("embedding"), dims) - centre
            wide = dims * int(np.abs(y).max(initial=0)) * max(int(np.abs(y).max(initial=0)), n) >= 1 << 62
            exact = y.astype(object) if wide else y
            # The sum of (n * y - rest)^2, of which only three terms a vector outgrow machine words.
            deviation = [n * n * int(a) - 2 * n * int(b) + level for a, b in zip((exact * exact).sum(axis=1), (exact * rest).sum(axis=1))]
            row = np.repeat(np.arange(len(y)), count)
            size = len(row)
            yield pa.RecordBatch.from_arrays(
                [batch.column("vec_id").cast(pa.int64()).take(pa.array(row)), pa.array(np.tile(np.arange(1, count + 1, dtype=np.int32), len(y))),
                 pa.array(np.full(size, n)), pa.array([Decimal(d) for d in deviation], pa.decimal128(38, 0)).take(pa.array(row)),
                 pa.array(projected(y).ravel(), mask=np.tile(~live, len(y))), pa.array(np.tile(explained, len(y))),
                 pa.array(np.full(size, float(error)))],
                names=["vec_id", "component", "n", "deviation", "whitened", "explained", "identity_error"])

    return vectors.mapInArrow(rows, schema)


def whitening_report(spark: SparkSession, root: str) -> DataFrame:
    """The whitened vectors of the table; a deviation beyond 64 bits is null."""
    return whiten(read_table(spark, root, "embeddings")).withColumn("deviation", F.expr("try_cast(deviation AS long)"))
