"""Looking after a web site with its logs: broken links, and how large a cache should be."""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from logfold.operators.cache_sizes import hits_by_cache_size
from logfold.plans.access_log import dedupe_log_lines, parse_lines


def page_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """GET requests with a real time, each delivered line once."""
    return parse_lines(dedupe_log_lines(spark, data_dir)).where("method = 'GET' AND ts_ms IS NOT NULL")


def own_page(referrer: Column, host: str) -> Column:
    """Path and query of a quoted referrer on ``host``; empty for all others."""
    return F.regexp_extract(referrer, rf'^"(?i:https?://{re.escape(host)})(/[^"]*)', 1)


def broken_links(requests: DataFrame, host: str) -> DataFrame:
    """Links from pages of ``host`` to urls that are missing now: ``page, url, n_requests, n_visitors, last_ts``.

    A url is missing if its latest requests all ended in 404.  Requests are
    summed up for each visitor, then for each link, before links meet what is
    known of their url.
    """
    missed = F.coalesce(F.col("status") == 404, F.lit(False))
    visitors = requests.select("url", own_page(F.col("referrer"), host).alias("page"), "ip", "ts_ms", missed.alias("missed"))
    visitors = visitors.groupBy("url", "page", "ip").agg(
        F.count_if("missed").alias("n"),
        F.max(F.when(F.col("missed"), F.col("ts_ms"))).alias("last_ts"),
        F.max(F.struct("ts_ms", (~F.col("missed")).alias("found"))).alias("latest"),
    )
    links = visitors.groupBy("url", "page").agg(
        F.sum("n").alias("n_requests"), F.count_if(F.col("n") > 0).alias("n_visitors"),
        F.max("last_ts").alias("last_ts"), F.max("latest").alias("latest"),
    )
    missing = links.groupBy("url").agg(F.max("latest").alias("latest")).where("NOT latest.found").select("url")
    broken = links.where((F.col("page") != "") & (F.col("n_requests") > 0)).join(missing, "url", "leftsemi")
    return broken.select("page", "url", "n_requests", "n_visitors", "last_ts")


def broken_site_links(spark: SparkSession, data_dir: str, host: str = "shop.example.com") -> DataFrame:
    """Links on the site's own pages to repair, with the visitors that ran into them."""
    return broken_links(page_requests(spark, data_dir), host)


def cache_size_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of page requests that caches of many sizes in front of the servers would have answered."""
    return hits_by_cache_size(page_requests(spark, data_dir), "url", "ts_ms")
