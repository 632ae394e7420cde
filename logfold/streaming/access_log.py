"""Access-log streams: typed records, status counts per minute, closed sessions.

Deliveries land in a folder, one file per delivered log file, holding its
rows ``file_id, line_no, value`` and the file's ``modified_at``.  Within a
batch, rows are in order of ``modified_at``, ``file_id`` and ``line_no``,
whatever the order in which they were read.

Lateness follows the stream order exactly: a row is late when its time is
more than the limit below the largest time among rows read before it.  The
largest time is carried between batches as a one-row state table, so the
state stays the size of the lateness bookkeeping, not of the data.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import IntegerType, LongType, StringType, StructField, StructType, TimestampType

from logfold.functions.access_log import with_parsed
from logfold.functions.timeutil import MINUTE_MS, bucket_start
from logfold.operators.ordered import with_lateness
from logfold.operators.sessions import DEFAULT_BUCKET_MS, DEFAULT_TIMEOUT_MS
from logfold.streaming.runner import ANY_AGE, StateTable, write_batch

LINE_SCHEMA = StructType(
    [
        StructField("file_id", LongType()),
        StructField("line_no", IntegerType()),
        StructField("value", StringType()),
        StructField("modified_at", TimestampType()),
    ]
)
MAX_STATE = StructType([StructField("max_ts", LongType())])
OPEN_SESSIONS = StructType(
    [
        StructField("ip", StringType()),
        StructField("session_start", LongType()),
        StructField("session_end", LongType()),
        StructField("n_requests", LongType()),
    ]
)
SIZED_SESSIONS = StructType([*OPEN_SESSIONS, StructField("n_bytes", LongType())])


def delivery_stream(spark: SparkSession, folder: str, files_per_batch: int | None = None) -> DataFrame:
    """Rows of delivered log files as a stream.

    A batch takes all files that have landed since the last one, unless
    ``files_per_batch`` limits it.
    """
    reader = spark.readStream.schema(LINE_SCHEMA).option("maxFileAge", ANY_AGE)
    if files_per_batch is not None:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(folder)


def _largest(df: DataFrame, col: str) -> int | None:
    return df.agg(F.max(col)).first()[0]


def _save_largest(state: StateTable, batch_id: int, batch: DataFrame, ts_col: str, carried: int | None) -> int | None:
    top = max((v for v in (carried, _largest(batch, ts_col)) if v is not None), default=None)
    state.save(state.spark.createDataFrame([(top,)], MAX_STATE), batch_id)
    return top


def parse_stream(
    lines: DataFrame, records_out: str, quarantine_out: str, checkpoint: str, trigger: dict | None = None
) -> StreamingQuery:
    """Append valid records to ``records_out`` and bad lines to ``quarantine_out``.

    Each file is processed exactly once: the file source tracks files in the
    checkpoint, and each batch overwrites its own output folders on replay.
    """

    def on_batch(batch: DataFrame, batch_id: int) -> None:
        parsed = with_parsed(batch.select("file_id", "line_no", "value"), "value")
        parsed = parsed.persist()
        valid = parsed.where(F.col("reason").isNull()).select(
            "file_id", "line_no", "ip", F.col("ts_ms").alias("timestamp"), "url", "referrer", "useragent"
        )
        rejects = parsed.where(F.col("reason").isNotNull()).select(
            "file_id", "line_no", "value", "reason"
        )
        write_batch(valid, records_out, batch_id)
        write_batch(rejects, quarantine_out, batch_id)
        parsed.unpersist()

    return (
        lines.writeStream.foreachBatch(on_batch)
        .option("checkpointLocation", checkpoint)
        .trigger(**(trigger or {"processingTime": "10 seconds"}))
        .start()
    )


def status_counts_stream(
    spark: SparkSession,
    lines: DataFrame,
    output: str,
    state_root: str,
    checkpoint: str,
    limit_ms: int = 7_200_000,
    trigger: dict | None = None,
) -> StreamingQuery:
    """Per-batch request counts per (minute of request time, status).

    Rows over ``limit_ms`` late are dropped.  Each batch writes its counts
    to ``output/batch_id=N``; the table of windows is their sum
    (``status_counts_table``).
    """
    largest = StateTable(spark, state_root, MAX_STATE)

    def on_batch(batch: DataFrame, batch_id: int) -> None:
        parsed = with_parsed(batch, "value").where(F.col("ts_ms").isNotNull())
        parsed = parsed.select("modified_at", "file_id", "line_no", "ts_ms", "status").persist()
        carried = _largest(largest.before(batch_id), "max_ts")
        flagged = with_lateness(parsed, "ts_ms", limit_ms, carried)
        counts = (
            flagged.where(~F.col("late"))
            .groupBy(bucket_start(F.col("ts_ms"), MINUTE_MS).alias("window_start"), "status")
            .agg(F.count(F.lit(1)).alias("n"))
        )
        write_batch(counts, output, batch_id)
        _save_largest(largest, batch_id, parsed, "ts_ms", carried)
        parsed.unpersist()

    return (
        lines.writeStream.foreachBatch(on_batch)
        .option("checkpointLocation", checkpoint)
        .trigger(**(trigger or {"processingTime": "10 seconds"}))
        .start()
    )


def status_counts_table(spark: SparkSession, output: str) -> DataFrame:
    """Windows and their counts summed over all batches written so far."""
    deltas = spark.read.parquet(output)
    return deltas.groupBy("window_start", "status").agg(F.sum("n").cast("bigint").alias("n"))


def session_stream(
    spark: SparkSession,
    lines: DataFrame,
    output: str,
    state_root: str,
    checkpoint: str,
    limit_ms: int = 7_200_000,
    timeout_ms: int = DEFAULT_TIMEOUT_MS,
    trigger: dict | None = None,
    with_bytes: bool = False,
) -> StreamingQuery:
    """Emit each visitor session once it can no longer grow.

    Valid rows over ``limit_ms`` late are dropped.  Open sessions are kept
    as ``(ip, start, end, requests)``; a batch's rows are merged with them as
    intervals: an item joins the session before it when it starts within the
    timeout of the furthest end so far.
    A session whose end is more than ``limit_ms + timeout_ms`` below the
    largest time seen can take no further row (any later row is at most
    ``limit_ms`` below that largest time), so it is written to
    ``output/batch_id=N`` and leaves the state.  State holds only open
    sessions, bounded by the lateness limit.

    ``with_bytes`` adds ``n_bytes``, the bytes sent.  A stream without it may
    be stopped and started again with it, at the same locations: open sessions
    go on, and those that have rows from before the change get a null.
    """
    largest = StateTable(spark, state_root, MAX_STATE)
    kept = SIZED_SESSIONS if with_bytes else OPEN_SESSIONS
    open_sessions = StateTable(spark, f"{state_root}/open", kept)

    def on_batch(batch: DataFrame, batch_id: int) -> None:
        parsed = with_parsed(batch, "value").where(F.col("reason").isNull())
        parsed = parsed.select("modified_at", "file_id", "line_no", "ip", "ts_ms", "size").persist()
        carried = _largest(largest.before(batch_id), "max_ts")
        flagged = with_lateness(parsed, "ts_ms", limit_ms, carried)
        # No gap inside a bucket exceeds the timeout, so its rows are one interval.
        bucket = F.floor(F.col("ts_ms") / min(DEFAULT_BUCKET_MS, timeout_ms + 1))
        fresh = (
            flagged.where(~F.col("late"))
            .groupBy("ip", bucket.alias("bucket"))
            .agg(
                F.min("ts_ms").alias("s"),
                F.max("ts_ms").alias("e"),
                F.count(F.lit(1)).alias("k"),
                F.coalesce(F.sum("size"), F.lit(0)).alias("b"),
            )
            .drop("bucket")
        )
        open_prev = open_sessions.before(batch_id).withColumnsRenamed(
            {"session_start": "s", "session_end": "e", "n_requests": "k", "n_bytes": "b"}
        )
        # An address has one interval for each bucket and open session here.
        items = fresh.unionByName(open_prev, allowMissingColumns=True)
        w = Window.partitionBy("ip").orderBy("s", "e")
        reach = F.max("e").over(w.rowsBetween(Window.unboundedPreceding, -1))
        flagged_items = items.withColumn(
            "brk", F.when(F.col("s") - reach > timeout_ms, 1).otherwise(0)
        ).withColumn("sid", F.sum("brk").over(w.rowsBetween(Window.unboundedPreceding, 0)))
        merged = (
            flagged_items.groupBy("ip", "sid")
            .agg(
                F.min("s").alias("session_start"),
                F.max("e").alias("session_end"),
                F.sum("k").cast("bigint").alias("n_requests"),
                F.when(F.every(F.col("b").isNotNull()), F.sum("b")).alias("n_bytes"),
            )
            .select(*kept.names)
            .persist()
        )
        top = _save_largest(largest, batch_id, parsed, "ts_ms", carried)
        horizon = (top if top is not None else 0) - limit_ms - timeout_ms
        closed = merged.where(F.col("session_end") < horizon)
        still_open = merged.where(F.col("session_end") >= horizon)
        write_batch(closed, output, batch_id)
        open_sessions.save(still_open, batch_id)
        merged.unpersist()
        parsed.unpersist()

    return (
        lines.writeStream.foreachBatch(on_batch)
        .option("checkpointLocation", checkpoint)
        .trigger(**(trigger or {"processingTime": "10 seconds"}))
        .start()
    )


def flush_open_sessions(spark: SparkSession, state_root: str, with_bytes: bool = False) -> DataFrame:
    """Sessions still open in the newest state (for a final report at end of input)."""
    return StateTable(spark, f"{state_root}/open", SIZED_SESSIONS if with_bytes else OPEN_SESSIONS).newest()


def session_table(spark: SparkSession, output: str, state_root: str, with_bytes: bool = False) -> DataFrame:
    """Sessions written so far and those still open, also where a part was written without bytes."""
    kept = SIZED_SESSIONS if with_bytes else OPEN_SESSIONS
    closed = spark.read.schema(kept).parquet(output).select(*kept.names)
    return closed.unionByName(flush_open_sessions(spark, state_root, with_bytes))
