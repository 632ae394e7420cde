"""Top-k reports, rates and counts.

Global top-k is an aggregation followed by ``orderBy(...).limit(k)``, which
Spark plans as a per-partition top-k with a final merge of at most
``k x partitions`` rows -- no full sort.  Ranks are numbered on those ``k``
rows only.  Per-group top-k uses a window over the already aggregated
counts.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_k(df: DataFrame, order: Sequence[Column], k: int, rank_col: str = "rank") -> DataFrame:
    """The first ``k`` rows of ``df`` in ``order``, numbered 1..k in ``rank_col``.

    ``order`` must be a total order over the rows for the ranks to be
    repeatable.
    """
    head = df.orderBy(*order).limit(k)
    # The window sees at most k rows, so one partition is the right plan.
    w = Window.orderBy(*order)
    return head.withColumn(rank_col, F.row_number().over(w).cast("int"))


def top_k_per_group(
    df: DataFrame, group: Sequence[str], order: Sequence[Column], k: int, rank_col: str = "rank"
) -> DataFrame:
    """The first ``k`` rows of each group in ``order``, numbered from 1."""
    w = Window.partitionBy(*group).orderBy(*order)
    return df.withColumn(rank_col, F.row_number().over(w).cast("int")).where(
        F.col(rank_col) <= k
    )


def match_rate(df: DataFrame, condition: Column, scale: float = 1.0) -> DataFrame:
    """One row ``hits, n, rate``: rows meeting ``condition`` out of all rows.

    ``rate = scale * hits / n`` as a double, NULL when the table is empty; a
    NULL condition does not count as a hit.  One pass with partial
    aggregation.
    """
    agg = df.agg(
        F.count_if(F.coalesce(condition, F.lit(False))).alias("hits"),
        F.count(F.lit(1)).alias("n"),
    )
    return agg.select(
        "hits",
        "n",
        F.try_divide(F.lit(float(scale)) * F.col("hits"), F.col("n")).cast("double").alias("rate"),
    )
