"""Other forms of the delivered logs: one log for the whole site, and a copy to hand to others."""

from __future__ import annotations

import hmac
import secrets

import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from logfold.config import scratch_path
from logfold.functions.access_log import log_time_millis
from logfold.operators.ordered import line_block, with_running_max_before
from logfold.plans.access_log import dedupe_log_lines, sessionize_access_log
from logfold.sources.sinks import stored

MERGED = "ts_ms bigint, path string, line_no int, value string"


def write_merged_log(lines: DataFrame, folder: str) -> None:
    """Write ``path, line_no, value`` in order of request time, parsable or not.

    A line without a time of its own stays with the nearest one before it in
    its file that has one; without any it comes first.  The files hold the
    lines in order, and so do the names of the files.
    """
    own = log_time_millis(F.regexp_extract("value", r"^[^\[]*\[([^\]]*)\]", 1))
    timed = lines.select("path", "line_no", "value", own.alias("own"))
    timed = timed.withColumn("known", F.when(F.col("own").isNotNull(), F.struct("line_no", "own")))
    timed = with_running_max_before(timed, ["path"], "line_no", "known", line_block(), "before")
    merged = timed.select(F.coalesce("own", "before.own").alias("ts_ms"), "path", "line_no", "value")
    merged.orderBy(F.asc_nulls_first("ts_ms"), "path", "line_no").write.parquet(folder)


def read_merged_log(spark: SparkSession, folder: str) -> DataFrame:
    """A merged log with ``position``, which numbers its lines from 1."""
    lines = spark.read.schema(MERGED).parquet(folder)
    lines = lines.select("*", F.col("_metadata.file_name").alias("file"), F.col("_metadata.row_index").alias("row"))
    # One row for each file.
    number = F.regexp_extract("file", r"^part-(\d+)", 1).cast("int")
    earlier = Window.orderBy(number, "file").rowsBetween(Window.unboundedPreceding, -1)
    files = lines.groupBy("file").agg(F.count(F.lit(1)).alias("n"))
    files = files.select("file", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before"))
    position = (F.col("before") + F.col("row") + 1).alias("position")
    return lines.join(files, "file").select(position, "ts_ms", "path", "line_no", "value")


def merge_server_logs(spark: SparkSession, data_dir: str, folder: str | None = None) -> DataFrame:
    """Merge the logs of all servers at ``folder``, by default a fresh one, and read the result."""
    folder = folder or scratch_path(spark, "merged-log")
    write_merged_log(dedupe_log_lines(spark, data_dir), folder)
    return read_merged_log(spark, folder)


def without_identities(records: DataFrame, secret: bytes, least_addresses: int = 10) -> DataFrame:
    """Session records that don't give visitors away.

    ``visitor`` is a keyed digest of the address: the same for each copy made
    with ``secret``, and of no use without it.  The secret goes to the tasks
    alone and appears in no plan or file.  Urls and referrers lose their
    query, and agents used from fewer than ``least_addresses`` addresses are
    null.  ``records`` are read twice.
    """
    if not secret:
        raise ValueError("an empty secret protects nobody")

    @F.pandas_udf("string")
    def visitor(addresses: pd.Series) -> pd.Series:
        return addresses.map({ip: hmac.digest(secret, ip.encode(), "sha256").hex() for ip in addresses.unique()})

    common = records.groupBy("useragent").agg(F.count_distinct("ip").alias("n")).where(F.col("n") >= least_addresses)
    common = common.select("useragent", F.col("useragent").alias("shown"))
    return records.join(common, "useragent", "left").select(
        visitor("ip").alias("visitor"),
        "timestamp",
        F.regexp_extract("url", "^[^?#]*", 0).alias("url"),
        F.regexp_replace("referrer", r'(?s)[?#].*?("?)\z', "$1").alias("referrer"),
        F.col("shown").alias("useragent"),
        "sessionid",
    )


def shareable_access_log(spark: SparkSession, data_dir: str, secret: bytes | None = None) -> DataFrame:
    """The session records as a copy for others.

    Without a ``secret`` from the caller a new one is drawn and forgotten, so
    the copy fits together with no other.
    """
    return without_identities(stored(sessionize_access_log(spark, data_dir), "sessions"), secret or secrets.token_bytes(32))
