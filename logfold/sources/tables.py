"""Readers for the Parquet tables the jobs consume.

Each table is one Parquet dataset named ``<name>.parquet`` under a data
folder given by the caller.  Reading through Spark keeps column pruning and
filter push-down: a job that touches two columns reads two columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read table ``name`` from ``data_dir``."""
    return spark.read.parquet(table_path(data_dir, name))


def log_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw access-log lines: ``file_id, line_no, value``."""
    return read_table(spark, data_dir, "log_lines")


def log_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delivered log files: ``file_id, host, path, modified_at``."""
    return read_table(spark, data_dir, "log_files")


def feed_frames(spark: SparkSession, data_dir: str) -> DataFrame:
    """Received feed frames: ``seq, received_at, text, data``."""
    return read_table(spark, data_dir, "feed_frames")


def landed_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Text files landed in an input folder: ``file_id, path, modified_at, content``."""
    return read_table(spark, data_dir, "landed_files")


def socket_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines received on a text socket: ``seq, received_at, value``."""
    return read_table(spark, data_dir, "socket_lines")


def events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shared user events: ``event_id, ts, user_id, event_type, value, props``."""
    return read_table(spark, data_dir, "events")


def documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shared documents: ``doc_id, text, lang, source, n_chars``."""
    return read_table(spark, data_dir, "documents")
