"""Traffic reports over parsed access-log lines.

"Valid rows" are the records the session job keeps; "timed rows" are all
parsed lines with a readable time, whatever the method.  Every report is an
aggregation with map-side partial combine, so a hot address or page costs
one partial row per task rather than one task for all its rows.  Top-k
reports merge per-partition top-k lists; hourly series are built on epoch
milliseconds so they do not depend on the session time zone.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from logfold.functions.timeutil import HOUR_MS, MINUTE_MS, bucket_start, utc_day
from logfold.operators.ordered import line_block, with_lateness, with_running_max_before
from logfold.operators.ranking import top_k
from logfold.operators.rate_limit import blocked_by_rate_limit
from logfold.plans.access_log import dedupe_lines, parse_lines, valid_records
from logfold.sources import tables
from logfold.sources.sinks import stored

def server_error() -> F.Column:
    """True for a 5xx status."""
    return (F.col("status") >= 500) & (F.col("status") <= 599)


def valid_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid records with their ``file_id`` and ``line_no``."""
    return valid_records(tables.log_lines(spark, data_dir))


def timed_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parsed lines with a readable time, any method."""
    return parse_lines(tables.log_lines(spark, data_dir)).where(F.col("ts_ms").isNotNull())


def top_urls(spark: SparkSession, data_dir: str, k: int = 100) -> DataFrame:
    counts = valid_rows(spark, data_dir).groupBy("url").agg(F.count(F.lit(1)).alias("n"))
    return top_k(counts, [F.col("n").desc(), F.col("url")], k).select("rank", "url", "n")


def top_referrers(spark: SparkSession, data_dir: str, k: int = 50) -> DataFrame:
    counts = (
        valid_rows(spark, data_dir)
        .where(F.col("referrer") != '"-"')
        .groupBy("referrer")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    return top_k(counts, [F.col("n").desc(), F.col("referrer")], k).select("rank", "referrer", "n")


def status_counts_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    rows = timed_rows(spark, data_dir)
    return rows.groupBy(bucket_start(F.col("ts_ms"), HOUR_MS).alias("hour_start"), "status").agg(
        F.count(F.lit(1)).alias("n")
    )


def error_rate_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    rows = timed_rows(spark, data_dir)
    agg = rows.groupBy(bucket_start(F.col("ts_ms"), HOUR_MS).alias("hour_start")).agg(
        F.count_if(server_error()).alias("hits"), F.count(F.lit(1)).alias("n")
    )
    return agg.select("hour_start", "hits", "n", (F.col("hits") / F.col("n")).cast("double").alias("rate"))


def bytes_served_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    rows = timed_rows(spark, data_dir)
    return rows.groupBy(bucket_start(F.col("ts_ms"), HOUR_MS).alias("hour_start")).agg(
        F.count(F.lit(1)).alias("n_requests"),
        F.coalesce(F.sum("size"), F.lit(0)).cast("bigint").alias("n_bytes"),
    )


def busiest_address_minutes(spark: SparkSession, data_dir: str, k: int = 100) -> DataFrame:
    counts = (
        valid_rows(spark, data_dir)
        .groupBy("ip", bucket_start(F.col("timestamp"), MINUTE_MS).alias("minute_start"))
        .agg(F.count(F.lit(1)).alias("n"))
    )
    order = [F.col("n").desc(), F.col("ip"), F.col("minute_start")]
    return top_k(counts, order, k).select("rank", "ip", "minute_start", "n")


def distinct_visitors_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    rows = valid_rows(spark, data_dir)
    return rows.groupBy(utc_day(F.col("timestamp")).alias("day")).agg(
        F.count_distinct("ip").alias("n_visitors")
    )


def distinct_visitors_daily_approx(
    spark: SparkSession, data_dir: str, rsd: float = 0.01
) -> DataFrame:
    """Distinct addresses per day from a HyperLogLog++ sketch of bounded size."""
    rows = valid_rows(spark, data_dir)
    return rows.groupBy(utc_day(F.col("timestamp")).alias("day")).agg(
        F.approx_count_distinct("ip", rsd).cast("bigint").alias("n_visitors_est")
    )


def user_agent_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    rows = valid_rows(spark, data_dir)
    return rows.groupBy("useragent").agg(
        F.count(F.lit(1)).alias("n_requests"), F.count_distinct("ip").alias("n_ips")
    )


def urls_per_address(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every page each address requested, sorted, duplicates kept.

    Requests are counted per page first, so only distinct pages are gathered
    before the list, which is the result itself, is written out.
    """
    counts = valid_rows(spark, data_dir).groupBy("ip", "url").agg(F.count(F.lit(1)).cast("int").alias("n"))
    pages = F.sort_array(F.collect_list(F.struct("url", "n")))
    repeated = F.flatten(F.transform(pages, lambda page: F.array_repeat(page["url"], page["n"])))
    return counts.groupBy("ip").agg(repeated.alias("urls"))


def error_hotspot_urls(spark: SparkSession, data_dir: str, k: int = 20) -> DataFrame:
    rows = timed_rows(spark, data_dir)
    per_url = rows.groupBy("url").agg(
        F.count_if(server_error()).alias("n_errors"), F.count(F.lit(1)).alias("n")
    )
    hot = per_url.where(F.col("n_errors") > 0).withColumn(
        "rate", (F.col("n_errors") / F.col("n")).cast("double")
    )
    return top_k(hot, [F.col("n_errors").desc(), F.col("url")], k).select(
        "rank", "url", "n_errors", "n", "rate"
    )


def new_returning_visitors_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per UTC day, addresses seen for the first time and returning ones.

    Rows shrink to distinct ``(ip, day)`` pairs first; the window that finds
    each address's first day then sees at most one row per active day.
    """
    pairs = valid_rows(spark, data_dir).select("ip", utc_day(F.col("timestamp")).alias("day")).distinct()
    first = pairs.withColumn("first_day", F.min("day").over(Window.partitionBy("ip")))
    return first.groupBy("day").agg(
        F.count_if(F.col("day") == F.col("first_day")).alias("n_new"),
        F.count_if(F.col("day") > F.col("first_day")).alias("n_returning"),
    )


def late_log_lines(spark: SparkSession, data_dir: str, limit_ms: int = 3_600_000) -> DataFrame:
    """Valid rows written well after later-timed valid rows of the same file.

    ``prev_max`` is the largest time over valid rows of the file with a
    smaller line number.  A file is spread over tasks by blocks of lines.
    """
    rows = valid_rows(spark, data_dir).select("file_id", "line_no", "ip", "timestamp")
    with_prev = with_running_max_before(
        rows, ["file_id"], "line_no", "timestamp", bucket=line_block(), out_col="prev_max"
    )
    late = with_prev.where(F.col("prev_max") - F.col("timestamp") > limit_ms)
    return late.select(
        "file_id", "line_no", "ip", "timestamp", (F.col("prev_max") - F.col("timestamp")).alias("lag_ms")
    )


def rate_limit_replay(spark: SparkSession, data_dir: str, limit: int = 20, span_ms: int = 600_000) -> DataFrame:
    """Addresses that a limit of requests per span would block, and how often.

    Every timed request counts, whatever its method or status, and a line
    delivered again counts once.
    """
    lines = dedupe_lines(tables.log_lines(spark, data_dir), tables.log_files(spark, data_dir))
    timed = parse_lines(lines.select("value")).where("ts_ms IS NOT NULL")
    requests = stored(timed.groupBy("ip", "ts_ms").agg(F.count(F.lit(1)).alias("n")), "requests")
    blocked = blocked_by_rate_limit(requests, "ip", "ts_ms", limit, span_ms)
    return blocked.withColumnRenamed("first_blocked", "first_blocked_ts")


def sample_log_lines(
    spark: SparkSession, data_dir: str, fraction: float = 0.01, seed: int = 20250303
) -> DataFrame:
    """A reproducible Bernoulli sample: each row kept with probability ``fraction``.

    A row's place in its file decides, hashed with ``seed``: equal rows are
    drawn apart, the way in which a scan is split makes no difference, and
    nothing is shuffled.
    """
    lines = tables.log_lines(spark, data_dir)
    place = F.xxhash64(F.lit(seed), F.col("_metadata.file_name"), F.col("_metadata.row_index"))
    return lines.where(F.pmod(place, F.lit(1 << 40)) < int(fraction * (1 << 40)))


def hourly_counts_filled(records: DataFrame, ts_col: str = "timestamp") -> DataFrame:
    """Requests per UTC hour, every hour from the first to the last, 0 if none.

    Each hour with requests also yields the empty ones up to the next.
    """
    counts = records.groupBy(F.floor(F.col(ts_col) / HOUR_MS).alias("h")).agg(
        F.count(F.lit(1)).alias("n")
    )
    following = F.lead("h").over(Window.orderBy("h"))  # one row for each hour
    hours = counts.where(F.col("h").isNotNull()).withColumn("last", F.coalesce(following - 1, F.col("h")))
    return hours.select("n", F.posexplode(F.sequence("h", "last")).alias("i", "h")).select(
        "h", F.when(F.col("i") == 0, F.col("n")).otherwise(0).alias("n")
    )


def hourly_traffic_anomalies(
    spark: SparkSession, data_dir: str, window_hours: int = 24, threshold: float = 3.0
) -> DataFrame:
    """Hours whose count departs from the previous 24 hours by over 3 sd.

    The hourly series has one row per hour of the log's span, so the
    trailing window runs over a series that is small whatever the volume.
    """
    series = hourly_counts_filled(valid_rows(spark, data_dir))
    w = Window.orderBy("h").rowsBetween(-window_hours, -1)
    stats = series.select(
        "h",
        "n",
        F.count(F.lit(1)).over(w).alias("k"),
        F.avg("n").over(w).alias("m"),
        F.stddev_pop("n").over(w).alias("s"),
    )
    full = F.col("k") == window_hours
    mean = F.when(full, F.col("m"))
    sd = F.when(full, F.col("s"))
    z = F.when(sd.isNotNull() & (sd != 0), (F.col("n") - mean) / sd)
    return stats.select(
        F.timestamp_millis(F.col("h") * HOUR_MS).alias("hour_start"),
        F.col("n").cast("bigint").alias("n"),
        mean.cast("double").alias("mean"),
        sd.cast("double").alias("sd"),
        z.cast("double").alias("z"),
        F.coalesce(F.abs(z) > threshold, F.lit(False)).alias("anomaly"),
    )


def in_delivery_order(rows: DataFrame, files: DataFrame) -> DataFrame:
    """``rows`` with the ``modified_at`` of their file, which says when the file is read."""
    return rows.join(files.select("file_id", "modified_at"), "file_id")


def stream_status_counts_windowed_batch(
    spark: SparkSession, data_dir: str, limit_ms: int = 7_200_000
) -> DataFrame:
    """Requests per status per minute of request time, rows over 2 h late ignored."""
    rows = timed_rows(spark, data_dir).select("file_id", "line_no", "ts_ms", "status")
    flagged = with_lateness(in_delivery_order(rows, tables.log_files(spark, data_dir)), "ts_ms", limit_ms)
    return (
        flagged.where(~F.col("late"))
        .groupBy(bucket_start(F.col("ts_ms"), MINUTE_MS).alias("window_start"), "status")
        .agg(F.count(F.lit(1)).alias("n"))
    )


def stream_parse_access_logs_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """The typed record table the access-log stream builds, in one batch run."""
    return valid_rows(spark, data_dir).select(
        "file_id", "line_no", "ip", "timestamp", "url", "referrer", "useragent"
    )


def stream_access_sessions_batch(
    spark: SparkSession, data_dir: str, late_ms: int = 7_200_000, timeout_ms: int = 1_800_000
) -> DataFrame:
    """Sessions the access-log stream emits: late rows dropped, then sessionized.

    A row is late when its time is over ``late_ms`` below the largest time
    among valid rows read before it (files in arrival order).
    """
    from logfold.operators.sessions import sessionize

    rows = valid_rows(spark, data_dir).select("file_id", "line_no", "ip", "timestamp")
    flagged = with_lateness(in_delivery_order(rows, tables.log_files(spark, data_dir)), "timestamp", late_ms)
    kept = flagged.where(~F.col("late"))
    sessions = sessionize(kept, ["ip"], "timestamp", timeout_ms=timeout_ms)
    return sessions.groupBy("ip", "sessionid").agg(
        F.min("timestamp").alias("session_start"),
        F.max("timestamp").alias("session_end"),
        F.count(F.lit(1)).alias("n_requests"),
    ).select("ip", "session_start", "session_end", "n_requests")


def _over_parsed(body: str) -> str:
    from logfold.plans.access_log import PARSED_LINES_SQL

    return "WITH parsed AS (" + PARSED_LINES_SQL + "),\nv AS (SELECT * FROM parsed WHERE reason IS NULL),\nt AS (SELECT * FROM parsed WHERE ts_ms IS NOT NULL)\n" + body


# DuckDB statements for the traffic reports over parsed lines.
TOP_URLS_SQL = _over_parsed("""
SELECT row_number() OVER (ORDER BY n DESC, url)::INTEGER AS rank, url, n
FROM (SELECT url, count(*) AS n FROM v GROUP BY url) ORDER BY n DESC, url LIMIT 100
""")

TOP_REFERRERS_SQL = _over_parsed("""
SELECT row_number() OVER (ORDER BY n DESC, referrer)::INTEGER AS rank, referrer, n
FROM (SELECT referrer, count(*) AS n FROM v WHERE referrer <> '"-"' GROUP BY referrer)
ORDER BY n DESC, referrer LIMIT 50
""")

STATUS_COUNTS_HOURLY_SQL = _over_parsed("""
SELECT make_timestamp(ts_ms // 3600000 * 3600000 * 1000) AS hour_start, status, count(*) AS n
FROM t GROUP BY 1, 2
""")

ERROR_RATE_HOURLY_SQL = _over_parsed("""
SELECT make_timestamp(ts_ms // 3600000 * 3600000 * 1000) AS hour_start,
       count(*) FILTER (WHERE status BETWEEN 500 AND 599) AS hits, count(*) AS n,
       (count(*) FILTER (WHERE status BETWEEN 500 AND 599))::DOUBLE / count(*) AS rate
FROM t GROUP BY 1
""")

BYTES_SERVED_HOURLY_SQL = _over_parsed("""
SELECT make_timestamp(ts_ms // 3600000 * 3600000 * 1000) AS hour_start,
       count(*) AS n_requests, coalesce(sum(size), 0)::BIGINT AS n_bytes
FROM t GROUP BY 1
""")

BUSIEST_ADDRESS_MINUTES_SQL = _over_parsed("""
, c AS (SELECT ip, make_timestamp(ts_ms // 60000 * 60000 * 1000) AS minute_start, count(*) AS n
        FROM v GROUP BY 1, 2)
SELECT row_number() OVER (ORDER BY n DESC, ip, minute_start)::INTEGER AS rank, ip, minute_start, n
FROM c ORDER BY n DESC, ip, minute_start LIMIT 100
""").replace("\n, c AS", ",\nc AS")

DISTINCT_VISITORS_DAILY_SQL = _over_parsed("""
SELECT (make_timestamp(ts_ms // 86400000 * 86400000 * 1000))::DATE AS day,
       count(DISTINCT ip) AS n_visitors
FROM v GROUP BY 1
""")

USER_AGENT_COUNTS_SQL = _over_parsed("""
SELECT useragent, count(*) AS n_requests, count(DISTINCT ip) AS n_ips FROM v GROUP BY 1
""")

URLS_PER_ADDRESS_SQL = _over_parsed("""
SELECT ip, list(url ORDER BY url) AS urls FROM v GROUP BY ip
""")

ERROR_HOTSPOT_URLS_SQL = _over_parsed("""
, c AS (SELECT url, count(*) FILTER (WHERE status BETWEEN 500 AND 599) AS n_errors, count(*) AS n
        FROM t GROUP BY url)
SELECT row_number() OVER (ORDER BY n_errors DESC, url)::INTEGER AS rank, url, n_errors, n,
       n_errors::DOUBLE / n AS rate
FROM c WHERE n_errors > 0 ORDER BY n_errors DESC, url LIMIT 20
""").replace("\n, c AS", ",\nc AS")

NEW_RETURNING_SQL = _over_parsed("""
, d AS (SELECT DISTINCT ip, (make_timestamp(ts_ms // 86400000 * 86400000 * 1000))::DATE AS day FROM v),
f AS (SELECT ip, min(day) AS first_day FROM d GROUP BY ip)
SELECT day, count(*) FILTER (WHERE day = first_day) AS n_new,
       count(*) FILTER (WHERE day > first_day) AS n_returning
FROM d JOIN f USING (ip) GROUP BY day
""").replace("\n, d AS", ",\nd AS")

LATE_LOG_LINES_SQL = _over_parsed("""
, m AS (
  SELECT file_id, line_no, ip, ts_ms,
         max(ts_ms) OVER (PARTITION BY file_id ORDER BY line_no
                          RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prev_max
  FROM v)
SELECT file_id, line_no, ip, ts_ms AS "timestamp", prev_max - ts_ms AS lag_ms
FROM m WHERE prev_max - ts_ms > 3600000
""").replace("\n, m AS", ",\nm AS")

HOURLY_ANOMALIES_SQL = _over_parsed("""
, c AS (SELECT ts_ms // 3600000 AS h, count(*) AS n FROM v GROUP BY 1),
cal AS (SELECT unnest(range(min(h), max(h) + 1)) AS h FROM c),
s AS (SELECT cal.h, coalesce(c.n, 0) AS n FROM cal LEFT JOIN c USING (h)),
w AS (
  SELECT h, n,
         count(*) OVER (ORDER BY h ROWS BETWEEN 24 PRECEDING AND 1 PRECEDING) AS k,
         avg(n) OVER (ORDER BY h ROWS BETWEEN 24 PRECEDING AND 1 PRECEDING) AS m,
         stddev_pop(n) OVER (ORDER BY h ROWS BETWEEN 24 PRECEDING AND 1 PRECEDING) AS sd
  FROM s),
z AS (
  SELECT h, n, CASE WHEN k = 24 THEN m END AS mean, CASE WHEN k = 24 THEN sd END AS sd FROM w)
SELECT make_timestamp(h * 3600000 * 1000) AS hour_start, n::BIGINT AS n, mean, sd,
       CASE WHEN sd IS NOT NULL AND sd <> 0 THEN (n - mean) / sd END AS z,
       coalesce(abs(CASE WHEN sd IS NOT NULL AND sd <> 0 THEN (n - mean) / sd END) > 3, false) AS anomaly
FROM z
""").replace("\n, c AS", ",\nc AS")
