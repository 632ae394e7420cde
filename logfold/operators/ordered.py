"""Order-dependent operators that do not funnel a whole order into one task.

``lag`` and running aggregates over a window with no (or a hot) partition
key put every row in one task.  Both operators here cut the order into
buckets -- a column that is monotone in the order, such as a time bucket or a
sequence block -- and work in two levels:

* inside each ``(keys, bucket)`` an ordinary window does the work in
  parallel;
* a per-bucket summary (one row per non-empty bucket) carries what crosses
  the bucket edge, and a small window over those summaries, per key in
  bucket order, stitches the buckets together.

The summaries are joined back on ``(keys, bucket)``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Lines of a file that one task puts in order.
LINE_BLOCK = 1 << 16


def _null_safe_join(rows: DataFrame, summary: DataFrame, part: Sequence[str]) -> DataFrame:
    renamed = summary.select(
        *[F.col(c).alias("__j_" + c) for c in part],
        *[c for c in summary.columns if c not in part],
    )
    cond = [F.col(c).eqNullSafe(F.col("__j_" + c)) for c in part]
    return rows.join(renamed, on=cond, how="left").drop(*["__j_" + c for c in part])


def with_previous(
    df: DataFrame,
    keys: Sequence[str],
    order_cols: Sequence[str],
    value_cols: Sequence[str],
    bucket: Column,
    prefix: str = "prev_",
) -> DataFrame:
    """Add ``prev_<v>`` for each value column: its value on the previous row.

    The previous row is the one just before in ``order_cols`` order within
    ``keys``; the first row of a key gets NULLs.  ``bucket`` must not
    decrease along the order (for example ``floor(ts / width)`` when ``ts``
    leads the order).  Rows tied on every order column are adjacent in some
    order among themselves; callers whose values differ across ties add a
    tie-breaking order column.
    """
    keys, order_cols, value_cols = list(keys), list(order_cols), list(value_cols)
    part = keys + ["__bkt"]
    rows = df.withColumn("__bkt", bucket)
    w_in = Window.partitionBy(*part).orderBy(*order_cols)
    rows = rows.withColumn("__first", F.row_number().over(w_in) == 1)
    for v in value_cols:
        rows = rows.withColumn(prefix + v, F.lag(v).over(w_in))

    fields = order_cols + [v for v in value_cols if v not in order_cols]
    last = rows.groupBy(*part).agg(F.max(F.struct(*fields)).alias("__last"))
    w_b = Window.partitionBy(*keys).orderBy("__bkt")
    carried = last.withColumn("__carry", F.lag("__last").over(w_b)).select(*part, "__carry")
    joined = _null_safe_join(rows, carried, part)
    for v in value_cols:
        joined = joined.withColumn(
            prefix + v,
            F.when(F.col("__first"), F.col("__carry").getField(v)).otherwise(F.col(prefix + v)),
        )
    return joined.drop("__bkt", "__first", "__carry")


def with_running_max_before(
    df: DataFrame,
    keys: Sequence[str],
    order_col: str,
    value_col: str,
    bucket: Column,
    out_col: str,
) -> DataFrame:
    """Add ``out_col``: the largest ``value_col`` over rows strictly earlier.

    Within ``keys``, rows are in order of ``bucket`` and then of the whole
    number ``order_col``; rows that tie on both are not earlier than one
    another.  NULL for the first row.
    """
    keys = list(keys)
    part = keys + ["__bkt"]
    rows = df.withColumn("__bkt", bucket)
    w_in = Window.partitionBy(*part).orderBy(order_col)
    rows = rows.withColumn(
        "__inmax", F.max(value_col).over(w_in.rangeBetween(Window.unboundedPreceding, -1))
    )
    summary = rows.groupBy(*part).agg(F.max(value_col).alias("__bmax"))
    w_b = Window.partitionBy(*keys).orderBy("__bkt")
    summary = summary.withColumn(
        "__before", F.max("__bmax").over(w_b.rowsBetween(Window.unboundedPreceding, -1))
    ).select(*part, "__before")
    joined = _null_safe_join(rows, summary, part)
    return joined.withColumn(out_col, F.greatest("__inmax", "__before")).drop(
        "__bkt", "__inmax", "__before"
    )


def with_running_sum(
    df: DataFrame, keys: Sequence[str], order_col: str, value_col: str, bucket: Column, out_col: str
) -> DataFrame:
    """Add ``out_col``: the sum of ``value_col`` up to and including each row.

    Within ``keys``, rows are in order of ``bucket`` and then of ``order_col``,
    which must not tie.
    """
    keys = list(keys)
    part = keys + ["__bkt"]
    rows = df.withColumn("__bkt", bucket)
    w_in = Window.partitionBy(*part).orderBy(order_col).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    rows = rows.withColumn("__insum", F.sum(value_col).over(w_in))
    summary = rows.groupBy(*part).agg(F.sum(value_col).alias("__bsum"))
    w_b = Window.partitionBy(*keys).orderBy("__bkt")
    summary = summary.withColumn(
        "__before", F.coalesce(F.sum("__bsum").over(w_b.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    ).select(*part, "__before")
    joined = _null_safe_join(rows, summary, part)
    return joined.withColumn(out_col, F.col("__insum") + F.col("__before")).drop("__bkt", "__insum", "__before")


def line_block(col: str = "line_no") -> Column:
    """Number of the block of ``LINE_BLOCK`` lines that a line belongs to."""
    return F.floor(F.col(col) / F.lit(LINE_BLOCK))


def with_lateness(
    df: DataFrame, ts_col: str, limit_ms: int, largest_before: int | None = None
) -> DataFrame:
    """Flag rows ``late``: over ``limit_ms`` below the largest earlier time.

    Files are read in order of ``modified_at`` and ``file_id``, each file by
    ``line_no``.  ``largest_before`` is the largest time read before all rows.
    """
    flagged = with_running_max_before(
        df,
        keys=[],
        order_col="line_no",
        value_col=ts_col,
        bucket=F.struct("modified_at", "file_id", line_block().alias("block")),
        out_col="__largest",
    )
    before = F.greatest("__largest", F.lit(largest_before).cast("bigint"))
    late = F.coalesce(before - F.col(ts_col) > limit_ms, F.lit(False))
    return flagged.withColumn("late", late).drop("__largest")
