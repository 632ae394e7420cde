"""How many baskets two items share: visits with both pages, members of both events."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def count_shared(rows: DataFrame, basket: Sequence[str], item: str, part_items: int = 1000) -> DataFrame:
    """``item, other, n_both`` for every two items with a common basket, the smaller item first.

    ``rows`` holds each item of a basket once and is read several times.  The
    pairs of a basket are made by a join on the basket and counted where they
    are made.  A basket with more than ``part_items`` items is dealt over
    parts: an item stands in one part and meets the whole basket there, so the
    pairs of a long basket are made by many tasks and each pair once.
    """
    basket = list(basket)
    rows = rows.select(*basket, item)
    long = rows.groupBy(*basket).agg(F.count(F.lit(1)).alias("__n")).where(F.col("__n") > part_items)
    parts = F.coalesce(F.ceil(F.col("__n") / part_items), F.lit(1)).cast("int")
    dealt = rows.join(long, basket, "left").withColumn("__parts", parts)
    left = dealt.select(*basket, F.pmod(F.xxhash64(item), "__parts").cast("int").alias("__part"), item)
    right = dealt.select(
        *basket, F.explode(F.sequence(F.lit(0), F.col("__parts") - 1)).alias("__part"), F.col(item).alias("other")
    )
    pairs = left.join(right, [*basket, "__part"]).where(F.col(item) < F.col("other"))
    return pairs.groupBy(item, "other").agg(F.count(F.lit(1)).alias("n_both"))


def both_ways(pairs: DataFrame, item: str) -> DataFrame:
    """Every pair of ``count_shared`` from either side."""
    return pairs.select(
        F.explode(F.array(F.struct(F.col(item), "other"), F.struct(F.col("other").alias(item), F.col(item).alias("other")))).alias("p"),
        "n_both",
    ).select(f"p.{item}", "p.other", "n_both")
