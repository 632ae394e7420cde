"""Whitened principal components of embeddings.

The leading eigenvectors of the covariance are found by subspace iteration:
a polynomial of the covariance, which is small on the unwanted part of the
spectrum and grows fast above it, is applied to a block of vectors.  Every
step is one distributed pass that multiplies the centred vectors, their
transpose and the block; the covariance itself is never formed.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from logfold.llm.batches import slices

#: Vectors are rounded down to multiples of 1 / STEPS, which makes sums over them exact.
STEPS = 64
#: Larger entries than this would not leave room for exact sums.
LARGEST = float(1 << 24)


def matrices(batches: Iterator[pa.RecordBatch], column: str) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """Slices of the batches, each with its vectors as the rows of a matrix."""
    for batch in batches:
        for part in slices(batch, column):
            yield part, part.column(column).flatten().to_numpy().reshape(part.num_rows, -1)


def sum_over_tasks(df: DataFrame, column: str, part: Callable[[np.ndarray], np.ndarray], kind: str) -> np.ndarray:
    """Sum of ``part`` over all matrices of vectors; one array of its size leaves each task."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = 0
        for _, values in matrices(batches, column):
            total = total + part(values)
        if not np.isscalar(total):
            flat = total.ravel()
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(flat), dtype=np.int32)), pa.array(flat)], ["i", "value"])

    sums = df.select(column).mapInArrow(run, f"i int, value {kind}").groupBy("i").agg(F.sum("value")).collect()
    return np.array([value for _, value in sorted(map(tuple, sums))])


def chebyshev_filter(multiply: Callable[[np.ndarray], np.ndarray], block: np.ndarray, cut: float, degree: int) -> np.ndarray:
    """Apply the Chebyshev polynomial that stays within 1 on ``[0, cut]``; columns are kept near unit length."""
    half = cut / 2
    before, now = block, (multiply(block) - half * block) / half
    for _ in range(degree - 1):
        before, now = now, 2 * (multiply(now) - half * now) / half - before
        scale = np.linalg.norm(now, axis=0)
        before, now = before / scale, now / scale
    return now


def leading_eigenvectors(
    multiply: Callable[[np.ndarray], np.ndarray], width: int, count: int, degree: int = 8, tolerance: float = 1e-13, rounds: int = 60
) -> tuple[np.ndarray, np.ndarray]:
    """The largest eigenvalues, falling, and their unit eigenvectors as columns.

    ``multiply`` applies a symmetric matrix without negative eigenvalues.  The
    result is certified: no residual exceeds ``tolerance`` of the largest
    eigenvalue.
    """
    size = min(width, 3 * count)
    block = np.linalg.qr(np.random.default_rng(7).normal(size=(width, size)))[0]
    best = np.inf
    for _ in range(rounds):
        image = multiply(block)
        inner = block.T @ image
        values, turn = np.linalg.eigh((inner + inner.T) / 2)
        values, turn = values[::-1], turn[:, ::-1]
        block, image = block @ turn, image @ turn
        if values[0] <= 0:
            return values[:0], block[:, :0]
        residual = np.linalg.norm(image - block * values, axis=0)[:count].max() / values[0]
        # Rounding ends the progress at last; then only a residual close to the goal will do.
        if residual <= tolerance or best <= 100 * tolerance and residual > best / 2:
            return values[:count], block[:, :count]
        best = min(best, residual)
        cut = max(values[-1], 1e-12 * values[0])
        # A filter that lifts the largest eigenvalue too far would drown the others in its rounding errors.
        steps = int(np.log(1e10) / np.arccosh(2 * values[0] / cut - 1)) if values[0] > cut else 1
        block = np.linalg.qr(chebyshev_filter(multiply, block, cut, min(degree, max(1, steps))))[0]
    raise ArithmeticError(f"eigenvectors not certified: residual {residual:.1e}")


def whiten(df: DataFrame, stored: Callable[[DataFrame], DataFrame], count: int = 16, key: str = "vec_id", vector: str = "embedding") -> DataFrame:
    """Whitened coordinates of every vector on the ``count`` leading components, one row for each.

    Components are learned from the distinct rounded vectors, so copies don't
    weigh more; ``stored`` writes that table once, as many passes read it.
    Null vectors, those with null or non-finite entries or entries beyond
    ``LARGEST``, and those of another length than most take no part.
    Components without variance are left out, so a table of equal vectors
    gives no rows.  ``deviation`` is null where it exceeds 64 bits.
    """
    sound = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) <= LARGEST))
    rounded = F.transform(vector, lambda x: F.floor(x.cast("double") * STEPS).cast("int")).alias("x")
    rows = df.where(sound & (F.size(vector) > 0)).select(F.col(key).cast("bigint").alias("key"), rounded)
    widths = rows.groupBy(F.size("x").alias("width")).count().orderBy(F.desc("count"), F.desc("width")).first()
    columns = (
        f"`{key}` bigint, component int, n bigint, deviation bigint, whitened double, explained double, identity_error double"
    )
    if widths is None:
        return df.sparkSession.createDataFrame([], columns)
    width = widths["width"]
    rows = rows.where(F.size("x") == width)
    fit = stored(rows.select("x").distinct())

    def moments(x: np.ndarray) -> np.ndarray:
        # Halves of 16 bits keep the sums of squares exact.
        high, low = x.astype(np.int64) >> 16, x.astype(np.int64) & 65535
        return np.concatenate([[len(x)], x.sum(axis=0, dtype=np.int64), *((a * b).sum(axis=0) for a, b in ((high, high), (high, low), (low, low)))])

    exact = [int(value) for value in sum_over_tasks(fit, "x", moments, "bigint")]
    n, sums = exact[0], exact[1 : width + 1]
    high, mixed, low = (exact[1 + i * width : 1 + (i + 1) * width] for i in (1, 2, 3))
    squares = sum((h << 32) + (m << 17) + l for h, m, l in zip(high, mixed, low))
    trace = (n * squares - sum(s * s for s in sums)) / n**2
    mean = np.array([s / n for s in sums])

    def multiply(block: np.ndarray) -> np.ndarray:
        def part(x: np.ndarray) -> np.ndarray:
            centred = x - mean
            return centred.T @ (centred @ block)

        return sum_over_tasks(fit, "x", part, "double").reshape(width, -1) / n

    values, vectors = leading_eigenvectors(multiply, width, count) if trace > 0 else (np.zeros(0), np.zeros((width, 0)))
    kept = values > 1e-12 * (values[0] if len(values) else 1)
    values, vectors = values[kept], vectors[:, kept]
    scaled = vectors / np.sqrt(values)
    error = float(np.abs(scaled.T @ multiply(scaled) - np.eye(len(values))).max()) if len(values) else 0.0
    total = np.array(sums)

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, x in matrices(batches, "x"):
            apart = n * x.astype(np.int64) - total
            if np.abs(apart).max() < (1 << 31) / width**0.5:
                deviation = pa.array((apart**2).sum(axis=1))
            else:
                large = (apart.astype(object) ** 2).sum(axis=1)
                deviation = pa.array([d if d < 1 << 63 else None for d in large], pa.int64())
            place = pa.array(np.repeat(np.arange(len(x)), len(values)))
            yield pa.RecordBatch.from_arrays(
                [batch.column("key").take(place), pa.array(np.tile(np.arange(1, len(values) + 1, dtype=np.int32), len(x))),
                 pa.array(np.full(len(place), n)), deviation.take(place), pa.array(((x - mean) @ scaled).ravel()),
                 pa.array(np.tile(values / trace, len(x))), pa.array(np.full(len(place), error))],
                names,
            )

    names = T._parse_datatype_string(columns).names
    return rows.mapInArrow(project, columns)
