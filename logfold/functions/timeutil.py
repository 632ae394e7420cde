"""Time arithmetic on epoch milliseconds, independent of the session zone.

Reports bucket requests by UTC hour, minute and day.  Doing the bucketing on
``bigint`` epoch milliseconds keeps the result the same whatever
``spark.sql.session.timeZone`` the cluster runs with, and keeps the
expressions inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, TimestampNTZType

MINUTE_MS = 60_000
HOUR_MS = 3_600_000
DAY_MS = 86_400_000


def floor_ms(ms: Column, width_ms: int) -> Column:
    """Start of the ``width_ms`` interval holding ``ms``, aligned to the epoch."""
    return ms - F.pmod(ms, F.lit(width_ms))


def ms_to_timestamp(ms: Column) -> Column:
    """Epoch milliseconds as a ``timestamp`` (an instant)."""
    return F.timestamp_millis(ms)


def bucket_start(ms: Column, width_ms: int) -> Column:
    """The ``timestamp`` starting the epoch-aligned interval holding ``ms``."""
    return F.timestamp_millis(floor_ms(ms, width_ms))


def utc_day(ms: Column) -> Column:
    """The UTC calendar ``date`` of epoch milliseconds."""
    return F.date_from_unix_date(F.floor(ms / F.lit(DAY_MS)).cast("int"))


def epoch_micros(ts: Column, dtype: DataType) -> Column:
    """Epoch microseconds of a ``timestamp`` or ``timestamp_ntz`` column.

    A ``timestamp_ntz`` is read as UTC wall-clock time, so the result does not
    depend on the session zone.
    """
    if isinstance(dtype, TimestampNTZType):
        epoch = F.expr("TIMESTAMP_NTZ'1970-01-01 00:00:00'")
        return F.timestamp_diff("MICROSECOND", epoch, ts)
    return F.unix_micros(ts)


def epoch_millis_truncated(ts: Column, dtype: DataType) -> Column:
    """Epoch milliseconds, dropping (not rounding) the sub-millisecond part."""
    us = epoch_micros(ts, dtype)
    return F.floor(us / F.lit(1000)).cast("bigint")
