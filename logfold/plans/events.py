"""Jobs over the shared ``events`` table.

* ``sessionize_events``          -- each user's events numbered into sessions.
* ``render_access_log``          -- events written as combined-format lines.
* ``sessionize_rendered_events`` -- those lines through the full session job.
* ``event_match_rate``           -- share of events meeting a condition.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import TimestampNTZType

from logfold.functions.timeutil import epoch_millis_truncated
from logfold.operators.ranking import match_rate
from logfold.operators.sessions import sessionize
from logfold.plans.access_log import rejected_lines, sessionize_lines
from logfold.sources import tables


def sessionize_events(spark: SparkSession, data_dir: str) -> DataFrame:
    ev = tables.events(spark, data_dir)
    ts_type = ev.schema["ts"].dataType
    rows = ev.where(F.col("user_id").isNotNull() & F.col("ts").isNotNull()).select(
        "event_id", "user_id", epoch_millis_truncated(F.col("ts"), ts_type).alias("ts_ms")
    )
    return sessionize(rows, ["user_id"], "ts_ms").select("event_id", "user_id", "ts_ms", "sessionid")


def _utc_wall_clock(ts: Column, ntz: bool) -> Column:
    """``dd/MMM/yyyy:HH:mm:ss`` of the UTC wall-clock time of ``ts``."""
    if ntz:
        return F.date_format(ts, "dd/MMM/yyyy:HH:mm:ss")
    return F.date_format(F.to_utc_timestamp(ts, F.current_timezone()), "dd/MMM/yyyy:HH:mm:ss")


def render_access_log(ev: DataFrame) -> DataFrame:
    """One combined-format line (``value``) per complete event."""
    ntz = isinstance(ev.schema["ts"].dataType, TimestampNTZType)
    complete = ev.where(
        F.col("user_id").isNotNull()
        & F.col("ts").isNotNull()
        & F.col("event_type").isNotNull()
        & F.col("event_id").isNotNull()
    )
    line = F.concat(
        F.lit("10.0."),
        F.floor(F.col("user_id") / 256).cast("string"),
        F.lit("."),
        F.pmod(F.col("user_id"), F.lit(256)).cast("string"),
        F.lit(" - - ["),
        _utc_wall_clock(F.col("ts"), ntz),
        F.lit(' +0000] "'),
        F.when(F.col("event_type") == "purchase", F.lit("POST")).otherwise(F.lit("GET")),
        F.lit(" /"),
        F.col("event_type"),
        F.lit("/"),
        F.col("event_id").cast("string"),
        F.lit(' HTTP/1.1" 200 '),
        F.when(F.col("event_type") == "error", F.lit("-")).otherwise(F.lit("512")),
        F.lit(' "-" "agent/1.0 (test)"'),
    )
    return complete.select(line.alias("value"))


def sessionize_rendered_events(spark: SparkSession, data_dir: str) -> DataFrame:
    return sessionize_lines(render_access_log(tables.events(spark, data_dir)))


def rendered_event_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """The rendered lines the session job sets aside, with their reason."""
    return rejected_lines(render_access_log(tables.events(spark, data_dir)))


def event_match_rate(
    spark: SparkSession, data_dir: str, condition: Column | None = None, scale: float = 1.0
) -> DataFrame:
    cond = F.col("event_type") == "error" if condition is None else condition
    return match_rate(tables.events(spark, data_dir), cond, scale)


# DuckDB statements stating the event results; the tests compare with them.
SESSIONIZED_EVENTS_SQL = """
WITH e AS (SELECT event_id, user_id, epoch_us(ts) // 1000 AS ts_ms FROM events
           WHERE user_id IS NOT NULL AND ts IS NOT NULL),
g AS (SELECT *, CASE WHEN ts_ms - lag(ts_ms) OVER (PARTITION BY user_id ORDER BY ts_ms) > 1800000
                     THEN 1 ELSE 0 END AS brk FROM e)
SELECT event_id, user_id, ts_ms,
       CAST(sum(brk) OVER (PARTITION BY user_id ORDER BY ts_ms
                           RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS INTEGER) AS sessionid
FROM g
"""

MATCH_RATE_SQL = """
SELECT count(*) FILTER (WHERE event_type = 'error') AS hits, count(*) AS n,
       CASE WHEN count(*) > 0 THEN (count(*) FILTER (WHERE event_type = 'error'))::DOUBLE / count(*) END AS rate
FROM events
"""
