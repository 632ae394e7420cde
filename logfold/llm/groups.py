"""Link rows that share a key and find the groups that the links form."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logfold.config import ensure_checkpoint_dir


def gather(rows: DataFrame, keys: Sequence[str], values: Sequence[str], part_rows: int, size: Column | None = None) -> DataFrame:
    """Bring rows with equal ``keys`` together in ``members``, a list of structs of ``values``.

    A key with more than about ``part_rows`` rows is dealt out over parts, and
    every two parts meet in a list of their own: each pair of rows stands in
    one list at least, and no list grows with its key.  Keys of a single row
    are left out.  Where rows differ in ``size``, ``part_rows`` limits its sum.
    """
    keys = list(keys)
    sizes = rows.groupBy(*keys).agg((F.count("*") if size is None else F.sum(size)).alias("__rows"))
    large = sizes.where(F.col("__rows") > part_rows)
    parts = F.coalesce(F.ceil(F.col("__rows") / part_rows), F.lit(1)).cast("int")
    dealt = rows.join(large, keys, "left").withColumn("__parts", parts)
    dealt = dealt.withColumn("__part", F.pmod(F.xxhash64(*values), "__parts").cast("int"))
    dealt = dealt.withColumn("__other", F.explode(F.sequence(F.lit(0), F.col("__parts") - 1)))
    low, high = F.least("__part", "__other").alias("__low"), F.greatest("__part", "__other").alias("__high")
    lists = dealt.groupBy(*keys, low, high).agg(F.collect_list(F.struct(*values)).alias("members"))
    return lists.where(F.size("members") > 1).select(*keys, "members")


class Forest:
    """Groups of the numbers below ``size``, joined link by link."""

    def __init__(self, size: int):
        self.parent = np.arange(size)

    def roots(self) -> np.ndarray:
        """The smallest member of each number's group."""
        while (up := self.parent[self.parent]).tobytes() != self.parent.tobytes():
            self.parent = up
        return self.parent

    def join(self, left: np.ndarray, right: np.ndarray) -> None:
        """Join the groups of ``left[i]`` and ``right[i]``."""
        roots = self.roots()
        pairs = np.unique(np.stack([roots[left], roots[right]]), axis=1) if len(left) else np.zeros((2, 0), int)
        for a, b in pairs[:, pairs[0] != pairs[1]].T.tolist():
            while self.parent[a] != a:
                a = int(self.parent[a])
            while self.parent[b] != b:
                b = int(self.parent[b])
            self.parent[max(a, b)] = min(a, b)


def connected_components(links: DataFrame) -> DataFrame:
    """Smallest node that each linked ``node`` reaches, as ``component``.

    ``links`` has the columns ``a`` and ``b``.  Neighbours are turned step by
    step into links to the smallest one around them, first for the larger and
    then for the smaller neighbours of every node, until nothing changes; the
    number of steps grows with the logarithm of the longest chain.  Each step
    is stored in the session's checkpoint folder.
    """
    ensure_checkpoint_dir(links.sparkSession)
    state = F.struct(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)")))
    links = links.where(F.col("a") != F.col("b"))
    links = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct().checkpoint()
    before, now = None, links.agg(state).first()[0]
    while now != before and now[0]:
        both = links.union(links.select("b", "a"))
        lowest = both.groupBy("a").agg(F.least("a", F.min("b")).alias("low"))
        larger = both.join(lowest, "a").where(F.col("b") > F.col("a")).select(F.col("b").alias("a"), F.col("low").alias("b"))
        larger = larger.distinct()
        lowest = larger.groupBy("a").agg(F.min("b").alias("low"))
        smaller = larger.join(lowest, "a").where(F.col("b") > F.col("low")).select(F.col("b").alias("a"), F.col("low").alias("b"))
        links = smaller.union(lowest.select("a", "low")).distinct().checkpoint()
        before, now = now, links.agg(state).first()[0]
    return links.select(F.col("a").alias("node"), F.col("b").alias("component"))
