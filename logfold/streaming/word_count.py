"""Landing text files and text sockets: lines stored, words counted per batch or in running totals.

Per-batch counts cover one batch only, as each is counted on its own in
``foreachBatch`` (a streaming ``groupBy().count()`` would accumulate).  A preview
callback sees the batch's top rows.  A socket batch is a micro-batch.  Files
come in much smaller batches than a micro-batch can hold, so that one counts
many of them side by side.
"""

from __future__ import annotations

from collections.abc import Callable
from urllib.parse import unquote

from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from logfold.functions.tokens import file_lines, line_tokens
from logfold.plans.words import landed_lines, word_totals
from logfold.streaming.runner import ANY_AGE, KeyedState, StateTable, with_retries, write_batch

Preview = Callable[[DataFrame, int], None]
TOTALS = "word string, n_total bigint, first_batch timestamp, last_batch timestamp"


def show_top(batch_counts: DataFrame, batch_id: int, rows: int = 10) -> None:
    """Print up to ``rows`` counts of a batch, most frequent first."""
    top = batch_counts.orderBy(F.col("n").desc(), F.col("word")).limit(rows)
    print(f"-- batch {batch_id}")
    top.show(rows, truncate=False)


def batch_word_counts(lines: DataFrame, line_col: str, batch_id: int) -> DataFrame:
    tokens = lines.select(F.explode(line_tokens(F.col(line_col))).alias("word"))
    return tokens.groupBy("word").agg(F.count(F.lit(1)).alias("n")).select(
        F.lit(batch_id).cast("bigint").alias("batch_id"), "word", "n"
    )


def empty_files(folder: str) -> list[tuple[int, str]]:
    """Time in milliseconds and name of each empty file in a folder; Spark's readers leave them out."""
    system, path = fs.FileSystem.from_uri(folder)
    found = system.get_file_info(fs.FileSelector(path))
    return [(f.mtime_ns // 1_000_000, f.base_name) for f in found if f.is_file and not f.size and f.base_name[0] not in "._"]


def file_word_count_stream(
    spark: SparkSession,
    folder: str,
    output: str,
    checkpoint: str,
    since_ms: int | None = None,
    files_per_batch: int = 1,
    trigger: dict | None = None,
    preview: Preview | None = show_top,
    batches_at_once: int = 1_000,
) -> StreamingQuery:
    """Count words in each batch of files landing in ``folder``.

    Files present at start count too.  Each file is read whole
    (``wholetext``) and split at ``\\n``, ``\\r\\n`` or ``\\r``, so a last line
    without a line end counts.  ``since_ms`` keeps only files modified after
    that epoch time.  Progress lives in ``checkpoint``: a restart neither
    repeats nor skips files.  ``trigger`` defaults to a 10-second interval.

    ``output`` gets ``batch_id, word, n``.  Batches are numbered from 0 in
    order of their files' times, ties by name; files without words have a
    number too.  A micro-batch counts up to ``batches_at_once`` of them.
    """
    files = (
        spark.readStream.format("text")
        .option("wholetext", "true")
        .option("maxFilesPerTrigger", files_per_batch * batches_at_once)
        .option("maxFileAge", ANY_AGE)
        .load(folder)
        .select(
            F.unix_millis("_metadata.file_modification_time").alias("mtime"),
            F.col("_metadata.file_path").alias("path"),
            "value",
        )
    )
    text = F.col("value") if since_ms is None else F.when(F.col("mtime") > since_ms, F.col("value"))
    lines = files.select("mtime", "path", F.explode_outer(file_lines(text)).alias("line"))
    # How many batches there were, and the names of the empty files among them.
    numbered = StateTable(spark, f"{checkpoint}/numbers", "batches bigint, empty string")

    def on_batch(batch: DataFrame, batch_id: int) -> None:
        tokens = batch.select("mtime", "path", F.explode_outer(line_tokens(F.col("line"))).alias("word"))
        by_file = tokens.groupBy("mtime", "path", "word").agg(F.count("word").alias("n")).persist()
        found = by_file.select("mtime", "path").distinct().collect()
        arrived = [(mtime, unquote(path.rsplit("/", 1)[1]), path) for mtime, path in found]
        before = numbered.before(batch_id).collect()
        first, known = max((row.batches for row in before), default=0), {row.empty for row in before}
        # An empty file is numbered together with the next one that has a text.
        empty = [(*file, None) for file in empty_files(folder) if file[1] not in known and file < max(arrived, default=(0,))[:2]]
        order = sorted(arrived + empty, key=lambda file: file[:2])
        places = [(path, first + i // files_per_batch) for i, (*_, path) in enumerate(order) if path]
        counts = (
            by_file.where("word IS NOT NULL")
            .join(F.broadcast(spark.createDataFrame(places, "path string, batch_id bigint")), "path")
            .groupBy("batch_id", "word")
            .agg(F.sum("n").alias("n"))
            .persist()
        )
        counts.write.mode("overwrite").parquet(f"{output}/micro_batch={batch_id}")
        following = first - (-len(order) // files_per_batch)
        if preview is not None:
            for number in range(first, following):
                preview(counts.where(F.col("batch_id") == number), number)
        names = [(following, name) for name in (None, *sorted(known - {None}), *(file[1] for file in empty))]
        numbered.save(spark.createDataFrame(names, numbered.schema), batch_id)
        counts.unpersist()
        by_file.unpersist()

    writer = lines.writeStream.foreachBatch(on_batch).option("checkpointLocation", checkpoint)
    writer = writer.trigger(**(trigger or {"processingTime": "10 seconds"}))
    return writer.start()


def socket_word_count_stream(
    spark: SparkSession,
    host: str,
    port: int,
    output: str,
    checkpoint: str,
    batch_seconds: int = 10,
    preview: Preview | None = show_top,
) -> StreamingQuery:
    """Count words per ``batch_seconds`` batch of newline-delimited UTF-8 text.

    The socket source receives on the driver and keeps no replay log; the
    counting itself is distributed.  An idle interval produces no batch.
    """
    lines = spark.readStream.format("socket").option("host", host).option("port", port).load()

    def on_batch(batch: DataFrame, batch_id: int) -> None:
        counts = batch_word_counts(batch, "value", batch_id).persist()
        write_batch(counts, output, batch_id)
        if preview is not None:
            preview(counts, batch_id)
        counts.unpersist()

    return (
        lines.writeStream.foreachBatch(on_batch)
        .option("checkpointLocation", checkpoint)
        .trigger(processingTime=f"{batch_seconds} seconds")
        .start()
    )


def run_socket_word_count(
    spark: SparkSession,
    host: str,
    port: int,
    output: str,
    checkpoint: str,
    attempts: int = 3,
    batch_seconds: int = 10,
) -> None:
    """Run the socket word count, reconnecting at most ``attempts`` times."""
    with_retries(
        lambda: socket_word_count_stream(spark, host, port, output, checkpoint, batch_seconds),
        attempts=attempts,
    )


def store_lines(files: DataFrame, output: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Append the lines of arriving files, ``path`` and ``content``, to ``output``, each file once."""

    def on_batch(batch: DataFrame, batch_id: int) -> None:
        write_batch(landed_lines(batch), output, batch_id)

    writer = files.writeStream.foreachBatch(on_batch).option("checkpointLocation", checkpoint)
    return writer.trigger(**(trigger or {"processingTime": "10 seconds"})).start()


def running_totals(spark: SparkSession, state: str) -> KeyedState:
    """The table that ``total_words`` keeps: one row for each word."""
    return KeyedState(spark, state, TOTALS, "word")


def total_words(spark: SparkSession, lines: DataFrame, state: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Bring the totals of all words up to date after every batch of ``received_at, value``.

    A batch rewrites only the parts of the table that hold one of its words.
    """
    table = running_totals(spark, state)

    def on_batch(batch: DataFrame, batch_id: int) -> None:
        fresh = word_totals(batch).persist()
        both = table.before(batch_id, fresh).unionByName(fresh).groupBy("word")
        first, last = F.min("first_batch").alias("first_batch"), F.max("last_batch").alias("last_batch")
        table.save(both.agg(F.sum("n_total").alias("n_total"), first, last), batch_id)
        fresh.unpersist()

    writer = lines.writeStream.foreachBatch(on_batch).option("checkpointLocation", checkpoint)
    return writer.trigger(**(trigger or {"processingTime": "10 seconds"})).start()
