"""Inactivity-gap sessionization that stays parallel under hot keys.

A row starts a new session of its key when its time is more than
``timeout_ms`` after the key's previous row; rows with equal times share a
session, and the first row of a key has session 0.  Session numbers are the
running count of such breaks.

The textbook plan is one window partitioned by the key.  That puts every row
of a key in one task, and a shared proxy address can hold a third of all
rows.  Here the key's time line is cut into buckets of ``bucket_ms`` (no
wider than the timeout, so a bucket never holds a break):

1. each ``(key, bucket)`` is summarised to its first and last time by a
   partial aggregation -- map-side combine, so a hot key costs one partial
   row per task and bucket;
2. a small window over the summaries, per key in bucket order, marks the
   buckets that open a session (first time minus the previous bucket's last
   time over the timeout) and numbers them with a running sum;
3. the numbers are joined back on ``(key, bucket)``.

The rows are never sorted; the summary holds at most one row per non-empty
bucket.  The result does not depend on input order, partitioning or the
bucket width.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

DEFAULT_TIMEOUT_MS = 30 * 60 * 1000
# Five-minute buckets keep a hot key's slice per task small while adding
# at most one summary row per key and five minutes of activity.
DEFAULT_BUCKET_MS = 5 * 60 * 1000


def gap_flag(ts: Column, prev_ts: Column, timeout_ms: int) -> Column:
    """1 when the gap from the previous row is strictly over the timeout."""
    return F.when(ts - prev_ts > F.lit(timeout_ms), F.lit(1)).otherwise(F.lit(0))


def sessionize_single_window(
    df: DataFrame,
    keys: Sequence[str],
    ts_col: str,
    timeout_ms: int = DEFAULT_TIMEOUT_MS,
    out_col: str = "sessionid",
) -> DataFrame:
    """Session numbers from one window per key (fine when no key is hot)."""
    w = Window.partitionBy(*keys).orderBy(ts_col)
    flagged = df.withColumn(
        "__brk", gap_flag(F.col(ts_col), F.lag(ts_col).over(w), timeout_ms)
    )
    running = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return flagged.withColumn(out_col, F.sum("__brk").over(running).cast("int")).drop("__brk")


def sessionize(
    df: DataFrame,
    keys: Sequence[str],
    ts_col: str,
    timeout_ms: int = DEFAULT_TIMEOUT_MS,
    out_col: str = "sessionid",
    bucket_ms: int | None = DEFAULT_BUCKET_MS,
) -> DataFrame:
    """Add ``out_col``, the 0-based session number of each row within ``keys``.

    NULL key values form their own key (compared null-safely); rows with a
    NULL time should be filtered by the caller.  Pass ``bucket_ms=None`` for
    the plain one-window plan.

    Buckets are never wider than the timeout allows, so no gap inside a bucket
    exceeds it: all rows of a bucket share a session and the rows themselves
    need no window: the per-bucket first and last times come from a partial
    aggregation, a small window over those bucket summaries numbers the
    sessions, and the numbers are joined back on ``(keys, bucket)``.
    """
    keys = list(keys)
    if bucket_ms is None:
        return sessionize_single_window(df, keys, ts_col, timeout_ms, out_col)
    # Times are whole milliseconds: a bucket one wider than the timeout holds no larger gap.
    bucket_ms = min(bucket_ms, timeout_ms + 1)

    part = keys + ["__bkt"]
    rows = df.withColumn("__bkt", F.floor(F.col(ts_col) / F.lit(bucket_ms)))
    summary = rows.groupBy(*part).agg(
        F.min(ts_col).alias("__first"), F.max(ts_col).alias("__last")
    )
    w_key = Window.partitionBy(*keys).orderBy("__bkt")
    summary = summary.withColumn(
        "__entry", gap_flag(F.col("__first"), F.lag("__last").over(w_key), timeout_ms)
    )
    summary = summary.select(
        *[F.col(c).alias("__s_" + c) for c in part],
        F.sum("__entry")
        .over(w_key.rowsBetween(Window.unboundedPreceding, Window.currentRow))
        .cast("int")
        .alias(out_col),
    )
    cond = [F.col(c).eqNullSafe(F.col("__s_" + c)) for c in part]
    joined = rows.join(summary, on=cond, how="inner")
    return joined.drop("__bkt", *["__s_" + c for c in part])
