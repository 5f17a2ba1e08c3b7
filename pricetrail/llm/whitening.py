"""Whiten embeddings: turn them so that their components are uncorrelated and of equal variance.

The orthogonal factors come from shifted Cholesky QR. Each pass over the vectors sums up
the Gram matrix of the centred rows after solving them through the triangular factors found
so far; its Cholesky factor makes them more orthogonal still. Squaring the vectors
only once they are nearly orthogonal is what keeps small components exact. The composed
factor is as small as a covariance matrix, and its singular vectors are the components.

Vectors that are null, or that hold nulls, NaN or infinite entries, are left out, and so are
those of another length than most. Repeated vectors count once in the fit. Where the vectors
have no variance, whitened values are null. An empty table gives no rows.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pricetrail.session import scratch_path

# Steps of an entry, and what is added to make all of them positive.
SCALE, SHIFT = 64, 1_000_000
# Larger entries are cut to this, so that steps stay exact whole numbers.
LARGEST = float(1 << 40)
MOST_PASSES = 8


def usable(vector: Column | str) -> Column:
    """True for a vector whose entries are all finite numbers."""
    vector = F.col(vector) if isinstance(vector, str) else vector
    finite = lambda c: ~F.isnan(c.cast("double")) & (F.abs(c) < float("inf"))
    return F.coalesce(vector.isNotNull() & F.forall(vector, lambda c: F.coalesce(finite(c), F.lit(False))), F.lit(False))


def steps(vector: Column | str) -> Column:
    """The entries as whole numbers of 1/64, shifted by a million."""
    cut = lambda c: F.greatest(F.least(c.cast("double"), F.lit(LARGEST)), F.lit(-LARGEST))
    return F.transform(vector, lambda c: F.floor(cut(c) * SCALE) + SHIFT)


def _rows(batch: pa.RecordBatch, column: int = 0) -> np.ndarray:
    vectors = batch.column(column)
    return vectors.flatten().to_numpy(zero_copy_only=False).reshape(len(vectors), -1)


def solve_rows(rows: np.ndarray, factor: np.ndarray) -> np.ndarray:
    """rows @ inv(factor) for an upper triangular factor, column by column."""
    solved = np.empty_like(rows)
    for j in range(len(factor)):
        solved[:, j] = (rows[:, j] - solved[:, :j] @ factor[:j, j]) / factor[j, j]
    return solved


def sum_over(vectors: DataFrame, measure: Callable[[np.ndarray], np.ndarray]) -> np.ndarray | None:
    """The sum of measure(block of vectors). Tasks add up their blocks, and a second round of
    few tasks adds up theirs, so the driver gets a bounded number of small matrices."""

    def pack(total: np.ndarray | None) -> Iterator[pa.RecordBatch]:
        if total is not None:
            yield pa.record_batch([pa.array([total.tobytes()], pa.binary()), pa.array([str(total.dtype)])], ["part", "kind"])

    def first(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            if batch.num_rows:
                part = measure(_rows(batch))
                total = part if total is None else total + part
        return pack(total)

    def second(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            for part, kind in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                part = np.frombuffer(part, kind)
                total = part if total is None else total + part
        return pack(total)

    schema = "part binary, kind string"
    parts = vectors.mapInArrow(first, schema).repartition(8).mapInArrow(second, schema).collect()
    return sum(np.frombuffer(p["part"], p["kind"]) for p in parts) if parts else None


@dataclass
class Whitening:
    """What `fit_whitening` learned from n distinct vectors with the given sums."""

    n: int = 0
    sums: np.ndarray = field(default_factory=lambda: np.zeros(0, np.int64))
    variances: np.ndarray = field(default_factory=lambda: np.zeros(0))
    components: np.ndarray = field(default_factory=lambda: np.zeros((0, 0)))  # one a column
    identity_error: float | None = None

    def centred(self, rows: np.ndarray) -> np.ndarray:
        """Differences from the mean; whole numbers until the division, so nothing cancels out."""
        return (self.n * rows - self.sums) / self.n

    def projection(self, most: int | None = None) -> np.ndarray:
        """Components over their standard deviations; those without variance are NaN."""
        variances = self.variances[:most]
        real = np.sqrt(variances) > np.sqrt(self.variances[:1]) * 8 * len(self.variances) * np.finfo(float).eps
        return self.components[:, :most] / np.sqrt(np.where(real, variances, np.nan))

    def deviations(self, rows: np.ndarray) -> list:
        """Exact squared distances of n times the rows from the sums; null beyond 64 bits."""
        apart = self.n * rows - self.sums
        if float(np.abs(apart).max(initial=0)) ** 2 * max(apart.shape[1], 1) < 2.0**62:
            return (apart * apart).sum(axis=1).tolist()
        exact = [sum(int(a) ** 2 for a in row) for row in apart]
        return [d if d < 1 << 63 else None for d in exact]


def fit_whitening(vectors: DataFrame, measured: int = 16) -> Whitening:
    """Components of distinct vectors of whole numbers (the only column of `vectors`, stored).

    Gram passes go on until the rows are orthogonal in every direction in which they differ.
    The first Cholesky factor, and any of a nearly singular matrix, is taken with a small shift
    that keeps it positive. The last Gram matrix is split by its eigenvalues, as some of them
    may be zero. `identity_error` is measured in one more pass, over the first `measured` components.
    """
    counted = sum_over(vectors, lambda rows: np.concatenate([[len(rows)], rows.sum(axis=0)]).astype(np.int64))
    if counted is None:
        return Whitening()
    fit = Whitening(int(counted[0]), counted[1:])
    size = len(fit.sums)
    factors: list[np.ndarray] = []

    def gram(rows: np.ndarray) -> np.ndarray:
        rows = fit.centred(rows)
        for factor in factors:
            rows = solve_rows(rows, factor)
        return (rows.T @ rows).ravel()

    for number in range(MOST_PASSES):
        matrix = sum_over(vectors, gram).reshape(size, size)
        values = np.linalg.eigvalsh(matrix)
        if ((np.abs(values - 1) < 1e-10) | (np.abs(values) < 1e-30)).all() or number == MOST_PASSES - 1:
            break
        # Blocks are summed apart, so rounding grows with the length of the vectors, not with their number.
        shift = 11 * size * (size + 1) * np.finfo(float).eps * values[-1]
        shifted = matrix + (shift if number == 0 or values[0] < shift else 0.0) * np.eye(size)
        factors.append(np.linalg.cholesky(shifted).T)
    values, turned = np.linalg.eigh(matrix)
    composed = np.sqrt(np.maximum(values, 0))[:, None] * turned.T
    for factor in reversed(factors):
        composed = composed @ factor
    _, spread, components = np.linalg.svd(composed)
    fit.variances, fit.components = spread**2 / fit.n, components.T

    projection = fit.projection(measured)
    projection = projection[:, ~np.isnan(projection).any(axis=0)]
    if projection.size:
        def covariance(rows: np.ndarray) -> np.ndarray:
            white = fit.centred(rows) @ projection
            return (white.T @ white).ravel()

        found = sum_over(vectors, covariance).reshape(projection.shape[1], -1) / fit.n
        fit.identity_error = float(np.abs(found - np.eye(len(found))).max())
    return fit


def whiten_embeddings(table: DataFrame, key: str = "vec_id", vector: str = "embedding", most: int = 16) -> DataFrame:
    """(key, component, n, deviation, whitened, explained, identity_error) for every usable vector
    and each of its `most` first components, numbered from 1 by falling variance."""
    spark = table.sparkSession
    returns = T.StructType([table.schema[key], *T.StructType.fromDDL(
        "component int, n long, deviation long, whitened double, explained double, identity_error double"
    )])
    rows = table.where(usable(vector)).select(F.col(key), steps(vector).alias("steps"))
    lengths = rows.groupBy(F.size("steps").alias("length")).count().orderBy(F.desc("count"), F.desc("length")).first()
    if lengths is None or lengths["length"] == 0:
        return spark.createDataFrame([], returns)
    rows = rows.where(F.size("steps") == lengths["length"])
    path = scratch_path(spark, "distinct-vectors")
    rows.select("steps").distinct().write.parquet(path)
    fit = fit_whitening(spark.read.parquet(path), most)
    projection, total = fit.projection(most), float(fit.variances.sum())
    explained = fit.variances[:most] / total if total else np.full(projection.shape[1], np.nan)

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = [f.name for f in returns]
        for batch in batches:
            block, count = _rows(batch, 1), projection.shape[1]
            repeated = np.repeat(np.arange(len(block)), count)
            columns = [
                batch.column(0).take(pa.array(repeated)),
                pa.array(np.tile(np.arange(1, count + 1, dtype=np.int32), len(block))),
                pa.array(np.full(len(repeated), fit.n)),
                pa.array(fit.deviations(block), pa.int64()).take(pa.array(repeated)),
                pa.array((fit.centred(block) @ projection).ravel(), from_pandas=True),
                pa.array(np.tile(explained, len(block)), from_pandas=True),
                pa.array([fit.identity_error] * len(repeated), pa.float64()),
            ]
            yield pa.record_batch(columns, names)

    return rows.mapInArrow(project, returns)
