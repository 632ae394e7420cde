"""What visitors do within their visits: paths to an order, where buyers come from, pages seen together.

A visit is one ``(ip, sessionid)`` of the session job's records.  Repeated
lines change none of these reports.
"""

from __future__ import annotations

import string
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from logfold.config import scratch_path
from logfold.functions.timeutil import HOUR_MS, utc_day
from logfold.operators.ordered import with_running_max_before
from logfold.operators.overlap import both_ways, count_shared
from logfold.operators.sessions import DEFAULT_BUCKET_MS
from logfold.plans.access_log import dedupe_lines, parse_lines, sessionize_access_log, sessionize_records, valid_records
from logfold.sources import tables
from logfold.sources.sinks import stored, write_parquet

VISIT = ["ip", "sessionid"]
FUNNEL_STEPS = ("/search", "/catalog/", "/api/v2/cart/", "/account/orders")
WEEK_MS = 7 * 24 * HOUR_MS


def funnel(records: DataFrame, steps: Sequence[str] = FUNNEL_STEPS) -> DataFrame:
    """How many visits reach each step, a page whose url starts with the step's prefix, in order.

    A visit's requests are never gathered.  Each five minutes of a visit
    become a small table that says which step follows from each step reached
    before, and the tables of a visit are then applied in order.
    """
    matched = F.filter(
        F.array(*[F.when(F.startswith("url", F.lit(prefix)), F.lit(i + 1)) for i, prefix in enumerate(steps)]),
        lambda step: step.isNotNull(),
    )
    hits = records.select(*VISIT, "timestamp", F.explode(matched).alias("step"))
    # Requests of equal time count as in order, so they stand in the order of their steps.
    in_order = F.array_sort(F.collect_set(F.struct("timestamp", "step")))
    slot = F.floor(F.col("timestamp") / DEFAULT_BUCKET_MS).alias("slot")
    slots = hits.groupBy(*VISIT, slot).agg(in_order.alias("hits"))

    def reached_from(level: int) -> Column:
        onwards = lambda reached, hit: F.when(hit["step"] == reached + 1, reached + 1).otherwise(reached)
        return F.aggregate("hits", F.lit(level), onwards)

    moves = slots.select(*VISIT, "slot", F.array(*[reached_from(i) for i in range(len(steps) + 1)]).alias("next"))
    visits = moves.groupBy(*VISIT).agg(F.array_sort(F.collect_list(F.struct("slot", "next"))).alias("moves"))
    level = F.aggregate("moves", F.lit(0), lambda reached, move: F.get(move["next"], reached))
    counts = visits.select(level.alias("level")).agg(
        F.array(*[F.count_if(F.col("level") > i) for i in range(len(steps))]).alias("n")
    )
    prefix = F.array(*[F.lit(prefix) for prefix in steps])
    report = counts.select("n", F.posexplode("n").alias("pos", "n_sessions"))
    before = F.when(F.col("pos") > 0, F.get("n", F.col("pos") - 1))
    return report.select(
        (F.col("pos") + 1).alias("step"),
        F.get(prefix, F.col("pos")).alias("prefix"),
        "n_sessions",
        F.when(before > 0, F.col("n_sessions") / before).alias("rate"),
    )


def visit_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Visits from search to product page to cart to orders."""
    return funnel(sessionize_access_log(spark, data_dir))


def referring_host(referrer: Column) -> Column:
    """Host name in a referrer, ASCII letters lower-cased; empty if there is none."""
    host = F.regexp_extract(referrer, r'(?s)^.*?://([^/?#:"]*)', 1)
    return F.translate(host, string.ascii_uppercase, string.ascii_lowercase)


def attribute_conversions(
    records: DataFrame, own_host: str, goal: str = "/api/v2/cart/", within_ms: int = WEEK_MS
) -> DataFrame:
    """For each visit that reaches a page below ``goal``, the outside site that last brought the visitor.

    The site may have brought the address in an earlier visit, up to
    ``within_ms`` before.  ``records`` are unnumbered and read several times.
    Arrivals and conversions are put in order within hours; what an hour ends
    with is carried on, so a busy address is spread over its hours.
    """
    conversions = (
        sessionize_records(records)
        .where(F.startswith("url", F.lit(goal)))
        .groupBy(*VISIT)
        .agg(F.min("timestamp").alias("converted_at"))
    )
    arrivals = records.select("ip", "timestamp", referring_host(F.col("referrer")).alias("host"))
    arrivals = arrivals.where(~F.col("host").isin("", own_host)).groupBy("ip", "timestamp").agg(F.min("host").alias("host"))
    # An arrival at the moment of the conversion comes before it.
    moments = arrivals.select(
        "ip", (F.col("timestamp") * 2).alias("moment"), F.struct("timestamp", "host").alias("arrival")
    ).unionByName(
        conversions.select(*VISIT, "converted_at", (F.col("converted_at") * 2 + 1).alias("moment")), allowMissingColumns=True
    )
    hour = F.floor(F.col("moment") / (2 * HOUR_MS))
    joined = with_running_max_before(moments, ["ip"], "moment", "arrival", hour, "last").where("converted_at IS NOT NULL")
    recent = F.col("last.timestamp") >= F.col("converted_at") - within_ms
    return joined.select(
        *VISIT, "converted_at",
        F.when(recent, F.col("last.host")).alias("source"),
        F.when(recent, F.col("last.timestamp")).alias("touched_at"),
    )


def conversion_attribution(spark: SparkSession, data_dir: str, own_host: str = "shop.example.com") -> DataFrame:
    """Credit for every visit that reaches the cart."""
    records = stored(valid_records(tables.log_lines(spark, data_dir).select("value")), "records")
    return attribute_conversions(records, own_host)


def page_affinity(records: DataFrame, one_in: int = 1000, least_visits: int = 2) -> DataFrame:
    """Pairs of pages seen in the same visit, with confidence and lift.

    A pair needs ``least_visits`` and at least one in ``one_in`` of all visits.  Pages
    below that are left out before pairs are made, so the number of pages
    that can form pairs does not grow with the log.
    """
    seen = stored(records.select(*VISIT, "url").distinct(), "pages-of-visits")
    visits = seen.select(*VISIT).distinct().count()
    enough = lambda n: (F.col(n) >= least_visits) & (F.col(n) * one_in >= visits)
    pages = seen.groupBy("url").agg(F.count(F.lit(1)).alias("n")).where(enough("n"))
    pairs = count_shared(seen.join(pages, "url", "leftsemi"), VISIT, "url").where(enough("n_both"))
    sizes = pages.select(F.col("url").alias("other"), F.col("n").alias("n_other"))
    joined = both_ways(pairs, "url").join(pages, "url").join(sizes, "other")
    return joined.select(
        "url", F.col("other").alias("other_url"), "n_both",
        (F.col("n_both") / F.col("n")).alias("confidence"),
        # Multiplied before dividing, so that both directions give the same number.
        (F.col("n_both").cast("double") * visits / (F.col("n").cast("double") * F.col("n_other"))).alias("lift"),
    )


def pages_viewed_together(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pages that visitors view in the same visit more often than chance would have it."""
    return page_affinity(sessionize_access_log(spark, data_dir))


def site_report(lines: DataFrame, files: DataFrame, records_path: str, rejects_path: str) -> DataFrame:
    """Daily visitors, visits, bounces, traffic and errors of delivered log files.

    Each line of a file path counts once, however often it was delivered.
    The session records are stored at ``records_path``, lines that cannot be
    used with their reason at ``rejects_path``.  A visit belongs to the UTC
    day on which it starts.
    """
    spark = lines.sparkSession
    parsed = parse_lines(dedupe_lines(lines, files))
    parsed = stored(
        parsed.select(
            "path", "line_no", F.when(F.col("reason").isNotNull(), F.col("value")).alias("value"), "reason",
            "ip", F.col("ts_ms").alias("timestamp"), "url", "referrer", "useragent", "status", "size",
        ),
        "parsed-lines",
    )
    write_parquet(parsed.where("reason IS NOT NULL").select("path", "line_no", "value", "reason"), rejects_path)
    write_parquet(sessionize_records(parsed.where("reason IS NULL").drop("value", "reason")), records_path)
    records = spark.read.parquet(records_path)

    days = records.groupBy(utc_day(F.col("timestamp")).alias("day")).agg(
        F.count(F.lit(1)).alias("n_requests"),
        F.count_distinct("ip").alias("n_visitors"),
        F.coalesce(F.sum("size"), F.lit(0)).alias("n_bytes"),
        F.count_if(F.col("status").between(500, 599)).alias("n_errors"),
    )
    visits = records.groupBy(*VISIT).agg(
        F.min("timestamp").alias("first"), F.max("timestamp").alias("last"), F.count(F.lit(1)).alias("n")
    )
    started = visits.groupBy(utc_day(F.col("first")).alias("day")).agg(
        F.count(F.lit(1)).alias("n_sessions"),
        F.count_if(F.col("n") == 1).alias("n_bounces"),
        F.avg(F.col("last") - F.col("first")).alias("avg_duration_ms"),
    )
    return days.join(started, "day", "left").select(
        "day", "n_requests", "n_visitors", "n_bytes", "n_errors",
        F.coalesce("n_sessions", F.lit(0)).alias("n_sessions"),
        F.coalesce("n_bounces", F.lit(0)).alias("n_bounces"),
        "avg_duration_ms",
    )


def daily_site_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The daily report, with records and rejected lines in a fresh folder of this run."""
    folder = scratch_path(spark, "site-report")
    return site_report(
        tables.log_lines(spark, data_dir), tables.log_files(spark, data_dir), f"{folder}/records", f"{folder}/rejects"
    )
