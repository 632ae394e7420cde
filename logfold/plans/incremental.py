"""A session table kept equal to a full rebuild as log files keep arriving.

The rows are the session job's records plus ``file_id``, dealt over parts by
address.  A run takes delivered files not yet in the table, and for every
part that those files touch it numbers the sessions again from the stored
rows plus the new ones, as late lines can renumber sessions written before.
Untouched parts are neither read nor written.

Nothing that is stored is ever changed.  A run writes the new parts to a
folder of its own and then a new version: the files that it took, and last
the list of the folders that now hold each part.  A version counts once that
list is complete, so a run stopped at any point leaves the table as it was
and is simply run again.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logfold.functions.access_log import RECORD_COLUMNS
from logfold.operators.sessions import sessionize
from logfold.plans.access_log import valid_records
from logfold.sources import tables

DEFAULT_PARTS = 64
STORED = (
    "ip string, timestamp bigint, url string, referrer string, useragent string, sessionid int, file_id bigint"
)


def _versions(spark: SparkSession, table: str) -> list[str]:
    """Folders of all complete versions, oldest first."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{table}/versions/*/parts/_SUCCESS")
    system = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return sorted(str(s.getPath().getParent().getParent()) for s in system.globStatus(path) or [])


def processed_files(spark: SparkSession, table: str) -> DataFrame:
    """Files that the table holds."""
    versions = _versions(spark, table)
    if not versions:
        return spark.createDataFrame([], "file_id bigint")
    return spark.read.schema("file_id bigint").parquet(*[f"{version}/files" for version in versions])


def stored_parts(spark: SparkSession, table: str) -> dict[int, str]:
    """Folder of each part in the newest version: one entry for each part at most."""
    versions = _versions(spark, table)
    if not versions:
        return {}
    return dict(spark.read.schema("part int, path string").parquet(f"{versions[-1]}/parts").collect())


def pending_files(
    spark: SparkSession,
    files: DataFrame,
    table: str,
    modified_up_to=None,
    max_files: int | None = None,
) -> DataFrame:
    """Delivered files not yet in the table, oldest first."""
    pending = files.join(processed_files(spark, table), "file_id", "left_anti")
    if modified_up_to is not None:
        pending = pending.where(F.col("modified_at") <= F.lit(modified_up_to))
    pending = pending.orderBy("modified_at", "file_id")
    if max_files is not None:
        pending = pending.limit(max_files)
    return pending.select("file_id")


def run_increment(
    spark: SparkSession,
    lines: DataFrame,
    files: DataFrame,
    table: str,
    modified_up_to=None,
    max_files: int | None = None,
    parts: int = DEFAULT_PARTS,
) -> int:
    """Add pending files to the session table at ``table``; returns files added."""
    run = uuid.uuid4().hex[:12]
    version = f"{table}/versions/{len(_versions(spark, table)):08d}-{run}"
    pending_files(spark, files, table, modified_up_to, max_files).write.parquet(f"{version}/files")
    pending = spark.read.parquet(f"{version}/files")
    n_files = pending.count()
    if n_files == 0:
        return 0

    part = F.pmod(F.xxhash64("ip"), F.lit(parts)).cast("int")
    new_rows = (
        valid_records(lines.join(pending, "file_id", "left_semi").select("file_id", "value"))
        .select("file_id", "ip", "timestamp", "url", "referrer", "useragent")
        .withColumn("part", part)
    )
    # At most ``parts`` values, so collecting them is bounded.
    touched = [r["part"] for r in new_rows.select("part").distinct().collect()]
    stored = stored_parts(spark, table)
    old_paths = [stored[p] for p in touched if p in stored]
    combined = new_rows
    if old_paths:
        old = spark.read.schema(STORED).parquet(*old_paths).drop("sessionid").withColumn("part", part)
        combined = old.unionByName(new_rows)
    data = f"{table}/data/{run}"
    numbered = sessionize(combined, ["ip"], "timestamp")
    numbered.select(*RECORD_COLUMNS, "file_id", "part").write.partitionBy("part").parquet(data)
    now = stored | {p: f"{data}/part={p}" for p in touched}
    spark.createDataFrame(sorted(now.items()), "part int, path string").coalesce(1).write.parquet(f"{version}/parts")
    return n_files


def read_session_table(spark: SparkSession, table: str) -> DataFrame:
    """The records of the newest complete version."""
    paths = list(stored_parts(spark, table).values())
    rows = spark.read.schema(STORED).parquet(*paths) if paths else spark.createDataFrame([], STORED)
    return rows.select(*RECORD_COLUMNS)


def sessionize_incremental(spark: SparkSession, data_dir: str, table: str | None = None) -> DataFrame:
    """Build the table from files up to a cutoff, then add the rest in two runs.

    The cutoff is the median delivery time, so both the first build and the
    increments carry real work; the result equals the full session job.
    """
    from logfold.config import scratch_path

    table = table or scratch_path(spark, "sessions-incremental")
    files = tables.log_files(spark, data_dir)
    lines = tables.log_lines(spark, data_dir)
    cutoff = files.agg(F.percentile_approx("modified_at", 0.5)).first()[0]
    run_increment(spark, lines, files, table, modified_up_to=cutoff)
    remaining = pending_files(spark, files, table).count()
    half = max(1, (remaining + 1) // 2)
    while run_increment(spark, lines, files, table, max_files=half):
        pass
    return read_session_table(spark, table)
