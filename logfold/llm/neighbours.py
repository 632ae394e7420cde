"""Nearest neighbours by inner product, found through low-dimensional projections.

Vectors of about the same length are extended by one coordinate that makes them
equally long, so the largest inner product is the smallest distance.  A few random normal
projections change the squared distance of two vectors by a factor with a
chi-square distribution.  A kd-tree over the projections hands out the
vectors near a query leaf by leaf, each is checked exactly, and a query stops
as soon as any nearer vector would most likely have been met already.
"""

from __future__ import annotations

from collections.abc import Iterator
from statistics import NormalDist

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Queries that are searched together.
TOGETHER = 1 << 11
#: Stands for the length of vectors whose squares vanish.
TINY = 1e-300


def chi_square_quantile(share: float, freedom: int) -> float:
    """Value that a chi-square variable stays below with probability ``share`` (cube-root approximation)."""
    spread = 2 / (9 * freedom)
    return freedom * (1 - spread + NormalDist().inv_cdf(share) * spread**0.5) ** 3


def tree_leaves(points: np.ndarray, leaf_rows: int) -> list[np.ndarray]:
    """Rows of each leaf of a kd-tree that halves the widest dimension."""
    open_nodes, leaves = [np.arange(len(points))], []
    while open_nodes:
        rows = open_nodes.pop()
        if len(rows) <= leaf_rows:
            leaves.append(rows)
            continue
        own = points[rows]
        order = np.argsort(own[:, np.ptp(own, axis=0).argmax()], kind="stable")
        open_nodes += [rows[order[: len(rows) // 2]], rows[order[len(rows) // 2 :]]]
    return leaves


class BlockIndex:
    """One block of candidates, searched through kd-trees over random projections.

    Candidates whose lengths differ by less than a factor of two share a tree
    and a scale, so a few very long vectors don't blur the others.
    """

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, projections: int, confidence: float):
        self.ids, self.vectors = ids, vectors
        self.limit = chi_square_quantile(confidence, projections)
        self.draw = np.random.default_rng(5).normal(size=(vectors.shape[1] + 1, projections))
        norms = np.maximum(np.linalg.norm(vectors, axis=1), TINY)
        band = np.floor(np.log2(norms))
        leaf_rows = max(256, len(ids) // 64)
        leaves, lows, highs, scales = [], [], [], []
        for each in np.unique(band):
            members = np.flatnonzero(band == each)
            longest = norms[members].max()
            scaled = vectors[members] / longest
            extra = np.sqrt(np.maximum(0, 1 - (scaled**2).sum(axis=1)))
            points = scaled @ self.draw[:-1] + extra[:, None] * self.draw[-1]
            for rows in tree_leaves(points, leaf_rows):
                leaves.append(members[rows])
                lows.append(points[rows].min(axis=0))
                highs.append(points[rows].max(axis=0))
                scales.append(longest)
        self.leaves, self.lows, self.highs, self.scales = leaves, np.array(lows), np.array(highs), np.array(scales)

    def search(self, query_ids: np.ndarray, queries: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray]:
        """Keys and scores of up to ``count`` nearest candidates of each query; missing ones score minus infinity."""
        lengths = np.maximum(np.linalg.norm(queries, axis=1), TINY)
        targets = queries / lengths[:, None] @ self.draw[:-1]
        # The largest score that a leaf most likely holds: no nearer vector projects outside of its box.
        reach = np.empty((len(queries), len(self.leaves)))
        for i, (low, high, scale) in enumerate(zip(self.lows, self.highs, self.scales)):
            away = (np.maximum(0, np.maximum(low - targets, targets - high)) ** 2).sum(axis=1)
            reach[:, i] = lengths * scale * (1 - away / (2 * self.limit) + 1e-9)
        visits = np.argsort(-reach, axis=1, kind="stable")
        keys = np.zeros((len(queries), count), np.int64)
        scores = np.full((len(queries), count), -np.inf)
        active = np.arange(len(queries))
        for turn in range(len(self.leaves)):
            leaf = visits[active, turn]
            going_on = reach[active, leaf] >= scores[active, -1]
            active, leaf = active[going_on], leaf[going_on]
            for i in np.unique(leaf):
                self._visit(i, active[leaf == i], query_ids, queries, lengths, keys, scores)
        return keys, scores

    def _visit(self, leaf, some, query_ids, queries, lengths, keys, scores) -> None:
        """Bring the best candidates of queries up to date with those of a leaf."""
        rows, count = self.leaves[leaf], keys.shape[1]
        rough = queries[some] @ self.vectors[rows].T
        # A matrix product may round equal vectors differently: close ones are scored again, each in the same way.
        close = rough >= (scores[some, -1] - 1e-12 * lengths[some] * self.scales[leaf])[:, None]
        close &= query_ids[some][:, None] != self.ids[rows]
        hit = np.flatnonzero(close.any(axis=1))
        if not len(hit):
            return
        some, close = some[hit], close[hit]
        exact = np.full(close.shape, -np.inf)
        asking, found = np.nonzero(close)
        for start in range(0, len(asking), 1 << 14):
            a, f = asking[start : start + (1 << 14)], found[start : start + (1 << 14)]
            exact[a, f] = (self.vectors[rows[f]] * queries[some[a]]).sum(axis=1)
        both = np.concatenate([scores[some], exact], axis=1)
        names = np.concatenate([keys[some], np.broadcast_to(self.ids[rows], exact.shape)], axis=1)
        best = np.lexsort((names, -both), axis=1)[:, :count]
        scores[some], keys[some] = np.take_along_axis(both, best, 1), np.take_along_axis(names, best, 1)


def nearest_neighbours(
    df: DataFrame,
    is_query: Column,
    count: int = 20,
    key: str = "vec_id",
    vector: str = "embedding",
    projections: int = 8,
    confidence: float = 0.95,
    block_rows: int = 1 << 17,
    block_values: int = 1 << 23,
) -> DataFrame:
    """``query_id``, ``rank``, ``vec_id`` and ``score`` of the nearest rows of every query row.

    Nearness is the inner product of the original vectors in double
    precision, ties go to the smaller key, and a query never finds its own
    key.  Null or zero vectors, those with null or non-finite components and
    rows without key take no part; vectors of different lengths never meet.
    Every candidate goes to one block of at most about ``block_rows`` rows and
    ``block_values`` components.  A task indexes one block at a time and lets
    the queries stream past it.
    """
    spark = df.sparkSession
    sound = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    some = F.exists(vector, lambda x: x != 0)
    rows = df.where(sound & some & F.col(key).isNotNull()).select(
        F.size(vector).alias("width"), F.col(key).cast("bigint").alias("id"),
        F.col(vector).cast("array<double>").alias("vector"), is_query.alias("is_query"),
    )
    total, width = rows.agg(F.count("*"), F.max("width")).first()
    least = spark.sparkContext.defaultParallelism if total > 1 << 12 else 1
    blocks = max(least, -(-total // block_rows), -(-total * (width or 1) // block_values))
    own = rows.select("width", F.pmod(F.xxhash64("id"), F.lit(blocks)).alias("block"), F.lit(False).alias("asks"), "id", "vector")
    every = F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)).cast("array<bigint>"))
    asking = rows.where("is_query").select("width", every.alias("block"), F.lit(True).alias("asks"), "id", "vector")
    parts = own.unionByName(asking).repartition(blocks, "width", "block").sortWithinPartitions("width", "block", "asks")

    def matrix(parts: list[pa.RecordBatch]) -> tuple[np.ndarray, np.ndarray]:
        values = [part.column("vector").flatten().to_numpy().reshape(part.num_rows, -1) for part in parts]
        return np.concatenate([part.column("id").to_numpy() for part in parts]), np.concatenate(values)

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block, held, index = None, [], None
        for batch in batches:
            marks = np.stack([batch.column(i).to_numpy(zero_copy_only=False).astype(np.int64) for i in range(3)], axis=1)
            cuts = [0, *(np.flatnonzero((marks[1:] != marks[:-1]).any(axis=1)) + 1).tolist(), len(marks)]
            for start, stop in zip(cuts, cuts[1:]):
                if start == stop:
                    continue
                if tuple(marks[start, :2]) != block:
                    block, held, index = tuple(marks[start, :2]), [], None
                part = batch.slice(start, stop - start)
                if not marks[start, 2]:
                    held.append(part)
                    continue
                if held:
                    index, held = BlockIndex(*matrix(held), projections, confidence), []
                for first in range(0, part.num_rows if index else 0, TOGETHER):
                    ids, queries = matrix([part.slice(first, TOGETHER)])
                    keys, scores = index.search(ids, queries, count)
                    found = scores > -np.inf
                    query = np.broadcast_to(ids[:, None], found.shape)[found]
                    yield pa.RecordBatch.from_pydict({"query_id": query, "vec_id": keys[found], "score": scores[found]})

    near = parts.mapInArrow(search, "query_id bigint, vec_id bigint, score double")
    nearest = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    ranked = near.withColumn("rank", F.row_number().over(nearest)).where(F.col("rank") <= count)
    return ranked.select("query_id", "rank", "vec_id", "score")
