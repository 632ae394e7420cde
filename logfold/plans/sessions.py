"""Reports over sessionized request records.

A session is one ``(ip, sessionid)`` of the session job's records, repeated
rows included.  Per-session figures are partial aggregations (min, max,
count, struct min/max), so a very long session is combined map-side instead
of being gathered in one task.  Ordered moves between pages use the bucketed
``with_previous`` operator rather than a window over a whole session.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from logfold.functions.timeutil import HOUR_MS
from logfold.operators.ordered import with_previous
from logfold.operators.pagerank import pagerank
from logfold.operators.ranking import top_k_per_group
from logfold.operators.sessions import DEFAULT_BUCKET_MS
from logfold.plans.access_log import sessionize_access_log
from logfold.sources.sinks import stored

SESSION = ["ip", "sessionid"]


def summarize_sessions(records: DataFrame) -> DataFrame:
    """One row per session: bounds, duration, requests and distinct pages."""
    return (
        records.groupBy(*SESSION)
        .agg(
            F.min("timestamp").alias("first_ts"),
            F.max("timestamp").alias("last_ts"),
            F.count(F.lit(1)).alias("n_requests"),
            F.count_distinct("url").alias("n_urls"),
        )
        .select(
            *SESSION,
            "first_ts",
            "last_ts",
            (F.col("last_ts") - F.col("first_ts")).alias("duration_ms"),
            "n_requests",
            "n_urls",
        )
    )


def session_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return summarize_sessions(sessionize_access_log(spark, data_dir))


def url_paths(records: DataFrame) -> DataFrame:
    """Each session's pages in request order (time, then page), duplicates kept.

    The list is the result, so each session's pages are gathered; the
    gathering is a partial aggregation merged once per session.
    """
    ordered = F.sort_array(F.collect_list(F.struct("timestamp", "url")))
    return records.groupBy(*SESSION).agg(
        F.transform(ordered, lambda s: s.getField("url")).alias("urls")
    )


def session_url_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    return url_paths(sessionize_access_log(spark, data_dir))


def length_distribution(records: DataFrame) -> DataFrame:
    per_session = records.groupBy(*SESSION).agg(F.count(F.lit(1)).alias("n_requests"))
    return per_session.groupBy("n_requests").agg(F.count(F.lit(1)).alias("n_sessions"))


def session_length_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    return length_distribution(sessionize_access_log(spark, data_dir))


def activity_by_address(records: DataFrame) -> DataFrame:
    """Per address: sessions (largest id + 1), requests, first and last time."""
    return records.groupBy("ip").agg(
        (F.max("sessionid").cast("bigint") + 1).alias("n_sessions"),
        F.count(F.lit(1)).alias("n_requests"),
        F.min("timestamp").alias("first_ts"),
        F.max("timestamp").alias("last_ts"),
    )


def address_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    return activity_by_address(sessionize_access_log(spark, data_dir))


def bounces(records: DataFrame) -> DataFrame:
    per_session = records.groupBy(*SESSION).agg(F.count(F.lit(1)).alias("k"))
    agg = per_session.agg(
        F.count_if(F.col("k") == 1).alias("hits"), F.count(F.lit(1)).alias("n")
    )
    return agg.select("hits", "n", F.try_divide(F.col("hits"), F.col("n")).cast("double").alias("rate"))


def bounce_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    return bounces(sessionize_access_log(spark, data_dir))


def landing_exit(records: DataFrame) -> DataFrame:
    """Per page, sessions that start and end on it (order: time, then page)."""
    ends = records.groupBy(*SESSION).agg(
        F.min(F.struct("timestamp", "url")).getField("url").alias("landing"),
        F.max(F.struct("timestamp", "url")).getField("url").alias("exit"),
    )
    marks = ends.select(
        F.explode(
            F.array(
                F.struct(F.col("landing").alias("url"), F.lit(1).alias("l"), F.lit(0).alias("e")),
                F.struct(F.col("exit").alias("url"), F.lit(0).alias("l"), F.lit(1).alias("e")),
            )
        ).alias("m")
    ).select("m.*")
    return marks.groupBy("url").agg(
        F.sum("l").cast("bigint").alias("n_landing"), F.sum("e").cast("bigint").alias("n_exit")
    )


def landing_exit_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    return landing_exit(sessionize_access_log(spark, data_dir))


def transitions(records: DataFrame, bucket_ms: int = DEFAULT_BUCKET_MS) -> DataFrame:
    """Counts of moves ``(from_url, to_url)`` between consecutive requests.

    Within a session, requests are ordered by time, then page; each
    consecutive pair is a move.  The previous page comes from the bucketed
    ``with_previous`` so a long session is spread over many tasks.
    """
    moves = with_previous(
        records.select(*SESSION, "timestamp", "url"),
        keys=SESSION,
        order_cols=["timestamp", "url"],
        value_cols=["url"],
        bucket=F.floor(F.col("timestamp") / F.lit(bucket_ms)),
    )
    return (
        moves.where(F.col("prev_url").isNotNull())
        .groupBy(F.col("prev_url").alias("from_url"), F.col("url").alias("to_url"))
        .agg(F.count(F.lit(1)).alias("n"))
    )


def page_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    return transitions(sessionize_access_log(spark, data_dir))


def next_pages(moves: DataFrame, k: int = 3) -> DataFrame:
    """The ``k`` likeliest next pages of each page with their probabilities.

    ``moves`` is read twice.  Both the totals and the choice of the first
    pages start before the shuffle, so a page with very many successors does
    not reach one task whole.
    """
    totals = moves.groupBy("from_url").agg(F.sum("n").alias("total"))
    probs = moves.join(totals, "from_url").withColumn("prob", F.col("n") / F.col("total"))
    ranked = top_k_per_group(probs, ["from_url"], [F.col("prob").desc(), F.col("to_url")], k)
    return ranked.select("from_url", "rank", "to_url", F.col("prob").cast("double"))


def next_page_model(spark: SparkSession, data_dir: str) -> DataFrame:
    return next_pages(stored(transitions(sessionize_access_log(spark, data_dir)), "moves"))


def url_pagerank(spark: SparkSession, data_dir: str) -> DataFrame:
    """PageRank of pages over the distinct moves between different pages."""
    moves = stored(transitions(sessionize_access_log(spark, data_dir)), "moves")
    nodes = moves.select(F.col("from_url").alias("url")).union(
        moves.select(F.col("to_url").alias("url"))
    ).distinct()
    edges = (
        moves.where(F.col("from_url") != F.col("to_url"))
        .select(F.col("from_url").alias("src"), F.col("to_url").alias("dst"))
        .distinct()
    )
    return pagerank(spark, nodes, edges, node_col="url")


def duration_quantiles(records: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate median, 90th and 99th percentile of session duration.

    ``percentile_approx`` keeps a bounded sketch per partition; with the
    default accuracy the rank error is at most 1/10,000 of the sessions.
    """
    per_session = records.groupBy(*SESSION).agg(
        (F.max("timestamp") - F.min("timestamp")).alias("d")
    )
    q = F.percentile_approx("d", [0.5, 0.9, 0.99], accuracy)
    return per_session.agg(q.alias("q")).select(
        F.col("q")[0].cast("bigint").alias("p50"),
        F.col("q")[1].cast("bigint").alias("p90"),
        F.col("q")[2].cast("bigint").alias("p99"),
    )


def session_duration_quantiles_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    return duration_quantiles(sessionize_access_log(spark, data_dir))


def active_per_hour(records: DataFrame) -> DataFrame:
    """Sessions overlapping each UTC hour (spans are inclusive of both ends)."""
    spans = records.groupBy(*SESSION).agg(
        F.min("timestamp").alias("first_ts"), F.max("timestamp").alias("last_ts")
    )
    hours = spans.select(
        F.explode(
            F.sequence(
                F.floor(F.col("first_ts") / HOUR_MS), F.floor(F.col("last_ts") / HOUR_MS)
            )
        ).alias("h")
    )
    return hours.groupBy("h").agg(F.count(F.lit(1)).alias("n_active")).select(
        F.timestamp_millis(F.col("h") * HOUR_MS).alias("hour_start"), "n_active"
    )


def active_sessions_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    return active_per_hour(sessionize_access_log(spark, data_dir))


def _over_sessions(body: str) -> str:
    from logfold.plans.access_log import SESSIONIZED_RECORDS_SQL

    return "WITH s AS (" + SESSIONIZED_RECORDS_SQL + ")\n" + body


# DuckDB statements for the per-session reports, over the session job's rows.
SESSION_SUMMARY_SQL = _over_sessions("""
SELECT ip, sessionid, min("timestamp") AS first_ts, max("timestamp") AS last_ts,
       max("timestamp") - min("timestamp") AS duration_ms, count(*) AS n_requests,
       count(DISTINCT url) AS n_urls
FROM s GROUP BY ip, sessionid
""")

SESSION_URL_PATHS_SQL = _over_sessions("""
SELECT ip, sessionid, list(url ORDER BY "timestamp", url) AS urls FROM s GROUP BY ip, sessionid
""")

SESSION_LENGTHS_SQL = _over_sessions("""
SELECT n_requests, count(*) AS n_sessions
FROM (SELECT count(*) AS n_requests FROM s GROUP BY ip, sessionid) GROUP BY n_requests
""")

ADDRESS_ACTIVITY_SQL = _over_sessions("""
SELECT ip, count(DISTINCT sessionid) AS n_sessions, count(*) AS n_requests,
       min("timestamp") AS first_ts, max("timestamp") AS last_ts
FROM s GROUP BY ip
""")

BOUNCE_RATE_SQL = _over_sessions("""
SELECT count(*) FILTER (WHERE k = 1) AS hits, count(*) AS n,
       CASE WHEN count(*) > 0 THEN (count(*) FILTER (WHERE k = 1))::DOUBLE / count(*) END AS rate
FROM (SELECT count(*) AS k FROM s GROUP BY ip, sessionid)
""")

LANDING_EXIT_SQL = _over_sessions("""
, o AS (
  SELECT ip, sessionid, url,
         row_number() OVER (PARTITION BY ip, sessionid ORDER BY "timestamp", url) AS a,
         row_number() OVER (PARTITION BY ip, sessionid ORDER BY "timestamp" DESC, url DESC) AS b
  FROM s)
SELECT url, count(*) FILTER (WHERE a = 1) AS n_landing, count(*) FILTER (WHERE b = 1) AS n_exit
FROM o WHERE a = 1 OR b = 1 GROUP BY url
""").replace(")\n, o AS", "),\no AS")

PAGE_TRANSITIONS_SQL = _over_sessions("""
, o AS (
  SELECT url, lag(url) OVER (PARTITION BY ip, sessionid ORDER BY "timestamp", url) AS prev FROM s)
SELECT prev AS from_url, url AS to_url, count(*) AS n FROM o WHERE prev IS NOT NULL GROUP BY 1, 2
""").replace(")\n, o AS", "),\no AS")

ACTIVE_SESSIONS_SQL = _over_sessions("""
, b AS (SELECT min("timestamp") AS f, max("timestamp") AS l FROM s GROUP BY ip, sessionid),
h AS (SELECT unnest(range(f // 3600000, l // 3600000 + 1)) AS h FROM b)
SELECT make_timestamp(h * 3600000 * 1000) AS hour_start, count(*) AS n_active FROM h GROUP BY h
""").replace(")\n, b AS", "),\nb AS")
