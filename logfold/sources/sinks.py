"""Writers for job results.

Writes go through Spark's file committers, so a lost executor or a retried
task never leaves a half-written table behind and a retried job overwrites
its own output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from logfold.config import scratch_path


def write_parquet(df: DataFrame, path: str, mode: str = "overwrite") -> None:
    """Write ``df`` as a Parquet table at ``path``."""
    df.write.mode(mode).parquet(path)


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written once to the shared scratch folder, for plans that read it several times."""
    folder = scratch_path(df.sparkSession, name)
    df.write.parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)


def write_json_lines(df: DataFrame, path: str, mode: str = "overwrite") -> None:
    """Write ``df`` as JSON lines: one object per record, in column order.

    Numbers stay JSON numbers, strings are escaped by the JSON writer, and
    nothing is gathered on the driver.
    """
    df.write.mode(mode).option("ignoreNullFields", "false").json(path)


def read_text_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read files as one row per line (``value``).

    Lines end at ``\\n``, ``\\r\\n`` or ``\\r``; the line end is not part of
    the value.
    """
    return spark.read.text(path)
