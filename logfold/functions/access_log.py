"""Parsing combined-format access-log lines with built-in column functions.

A line is searched (not anchored) for::

    ADDRESS <text without '['> [TIME] "METHOD TARGET PROTOCOL STATUS SIZE REFERRER AGENT

ADDRESS is four dot-joined groups of one to three digits.  TARGET, PROTOCOL
and REFERRER contain no spaces; PROTOCOL keeps the closing quote of the
request, REFERRER and AGENT keep their quotes, and AGENT is the rest of the
line without a trailing carriage return.  The leftmost match counts, so a
collector prefix before the address is allowed.

The whole line is matched once: a single ``regexp_replace`` rewrites a
matching line into its groups joined by spaces (``IP METHOD STATUS SIZE
TARGET PROTOCOL REFERRER TIME]AGENT``), and a ``split`` cuts that apart.  None
of the first seven groups can hold a space and TIME holds no ``]``, so the cut
is exact.  A line that does not match comes back unchanged; a rewritten line
always has one ``[`` fewer than its source, so "changed" is the same as
"matched".  This costs one regex evaluation per line instead of one per field.

A valid line -- the kind the session job keeps -- matches, uses ``GET``, has
a numeric size and a real ``dd/MMM/yyyy:HH:mm:ss Z`` time.  Otherwise its
``reason`` is the first of ``no_match``, ``method``, ``no_size``,
``bad_time``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
)

# Groups: 1 address, 2 time, 3 method, 4 target, 5 protocol, 6 status,
# 7 size, 8 referrer, 9 agent.
LINE_PATTERN = (
    r"([0-9]{1,3}(?:\.[0-9]{1,3}){3})[^\[]*\[([^\]]*)\] "
    r'"([A-Z]+) ([^ ]+) ([^ ]+) ([0-9]+) ([0-9]+|-) ([^ ]+) (.*?)\r?\z'
)

# Leftmost match of LINE_PATTERN, rewritten to space-joined groups.
_REWRITE_PATTERN = r"(?s)^.*?" + LINE_PATTERN
_REWRITE_TEMPLATE = "$1 $3 $6 $7 $4 $5 $8 $2]$9"

# Time layout of the log: day, English month abbreviation, year, 24-hour
# clock and a numeric UTC offset.
LOG_TIME_FORMAT = "dd/MMM/yyyy:HH:mm:ss Z"

REASONS = ("no_match", "method", "no_size", "bad_time")

# The record written by the session job, in its fixed field order.
RECORD_SCHEMA = StructType(
    [
        StructField("ip", StringType(), False),
        StructField("timestamp", LongType(), False),
        StructField("url", StringType(), False),
        StructField("referrer", StringType(), False),
        StructField("useragent", StringType(), False),
        StructField("sessionid", IntegerType(), False),
    ]
)
RECORD_COLUMNS = [f.name for f in RECORD_SCHEMA.fields]


def log_time_millis(time_text: Column) -> Column:
    """Epoch milliseconds of a log TIME, honouring its UTC offset.

    NULL when the text is not a real date (day 00 or 32, 31 February, unknown
    month, hour 24, an unreadable offset).
    """
    return F.unix_millis(F.try_to_timestamp(time_text, F.lit(LOG_TIME_FORMAT)))


def legacy_log_time_millis(time_text: Column, utc_ms: Column) -> Column:
    """The older reading of a log TIME: the offset is ignored and 12:xx is 00:xx.

    The wall-clock time is taken as UTC, so this is the honoured instant
    shifted back by the written offset, minus twelve hours when the hour is
    12.  NULL exactly when ``utc_ms`` is NULL, so both readings keep the same
    lines.
    """
    offset = F.regexp_extract(time_text, r" ([+-])([0-9]{2})([0-9]{2})$", 0)
    sign = F.when(F.substring(offset, 2, 1) == "-", F.lit(-1)).otherwise(F.lit(1))
    off_ms = sign * (
        F.substring(offset, 3, 2).cast("int") * 3_600_000
        + F.substring(offset, 5, 2).cast("int") * 60_000
    )
    hour = F.substring(time_text, 13, 2)
    noon_shift = F.when(hour == "12", F.lit(12 * 3_600_000)).otherwise(F.lit(0))
    return (utc_ms + off_ms - noon_shift).cast("bigint")


def with_parsed(df: DataFrame, value_col: str = "value", legacy_time: bool = False) -> DataFrame:
    """Add the parsed fields, the epoch time and the reason to ``df``.

    Added columns: ``ip, method, url, protocol, status, size, referrer,
    useragent, ts_ms, reason``.  ``ts_ms`` honours the offset unless
    ``legacy_time`` is set.  Fields are NULL when the line does not match;
    ``ts_ms`` is also NULL when the time is unreadable.

    Each costly expression (the regex rewrite, the split, the time parse) is
    its own projected column that later stages reference, so the optimizer
    keeps one evaluation of it per row instead of inlining copies.
    """
    value = F.col(value_col)
    staged = df.withColumn(
        "__lf_rw", F.regexp_replace(value, _REWRITE_PATTERN, _REWRITE_TEMPLATE)
    )
    staged = staged.withColumn(
        "__lf_parts",
        F.when(value.isNotNull() & (F.col("__lf_rw") != value), F.split("__lf_rw", " ", 8)),
    )
    p = F.col("__lf_parts")
    staged = staged.select(
        "*",
        p.getItem(0).alias("ip"),
        p.getItem(1).alias("method"),
        p.getItem(4).alias("url"),
        p.getItem(5).alias("protocol"),
        p.getItem(2).try_cast("int").alias("status"),
        F.when(p.getItem(3) != "-", p.getItem(3).try_cast("bigint")).alias("size"),
        p.getItem(6).alias("referrer"),
        F.expr("substr(__lf_parts[7], instr(__lf_parts[7], ']') + 1)").alias("useragent"),
        F.substring_index(p.getItem(7), "]", 1).alias("__lf_time"),
    )
    staged = staged.withColumn("__lf_utc", log_time_millis(F.col("__lf_time")))
    utc_ms = F.col("__lf_utc")
    ts = legacy_log_time_millis(F.col("__lf_time"), utc_ms) if legacy_time else utc_ms
    reason = (
        F.when(p.isNull(), F.lit("no_match"))
        .when(F.col("method") != "GET", F.lit("method"))
        .when(p.getItem(3) == "-", F.lit("no_size"))
        .when(utc_ms.isNull(), F.lit("bad_time"))
    )
    keep = [c for c in df.columns]
    fields = ["ip", "method", "url", "protocol", "status", "size", "referrer", "useragent"]
    parsed = F.struct(
        *[F.col(c) for c in fields], ts.cast("bigint").alias("ts_ms"), reason.alias("reason")
    )
    # ``inline`` of a one-element array is a generator: filters on the parsed
    # fields cannot be pushed below it, so they never re-inline the regex.
    out = staged.select(*keep, F.inline(F.array(parsed)))
    return out
