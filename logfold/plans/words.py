"""Batch jobs over landed text files, socket lines and documents.

Word counts are ``explode`` of the token array followed by a count with
map-side partial aggregation, so a frequent word costs one partial row per
task.  Socket batches are epoch-aligned 10-second intervals of arrival time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logfold.functions.tokens import file_lines, line_tokens, newline_lines
from logfold.operators.ranking import top_k_per_group
from logfold.sources import tables

SOCKET_BATCH_SECONDS = 10


def landed_lines(files: DataFrame) -> DataFrame:
    """One row per line of each landed file: ``path, line_no, line``."""
    return files.select(
        "path", F.posexplode(file_lines(F.col("content"))).alias("pos", "line")
    ).select("path", (F.col("pos") + 1).cast("int").alias("line_no"), "line")


def ingest_landed_lines_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    return landed_lines(tables.landed_files(spark, data_dir))


def count_tokens(lines: DataFrame, line_col: str = "line", group: list[str] | None = None) -> DataFrame:
    """Token counts ``(group..., word, n)`` over the lines."""
    group = group or []
    tokens = lines.select(*group, F.explode(line_tokens(F.col(line_col))).alias("word"))
    return tokens.groupBy(*group, "word").agg(F.count(F.lit(1)).alias("n"))


def word_count_landed_files(spark: SparkSession, data_dir: str) -> DataFrame:
    return count_tokens(landed_lines(tables.landed_files(spark, data_dir)))


def word_count_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    docs = tables.documents(spark, data_dir).where(F.col("text").isNotNull())
    lines = docs.select(F.explode(newline_lines(F.col("text"))).alias("line"))
    return count_tokens(lines)


def landed_file_batches(files: DataFrame) -> DataFrame:
    """Landed files numbered in arrival order (``modified_at``, then ``path``).

    The numbering is a window over the file table, one row per file.
    """
    from pyspark.sql import Window

    w = Window.orderBy("modified_at", "path")
    return files.withColumn("batch_id", (F.row_number().over(w) - 1).cast("bigint"))


def stream_word_count_files_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-batch word counts when each landed file is one batch."""
    files = landed_file_batches(tables.landed_files(spark, data_dir))
    lines = files.select("batch_id", F.explode(file_lines(F.col("content"))).alias("line"))
    return count_tokens(lines, group=["batch_id"])


def socket_batch_start(received_at: F.Column, seconds: int = SOCKET_BATCH_SECONDS) -> F.Column:
    us = seconds * 1_000_000
    return F.timestamp_micros(F.unix_micros(received_at) - F.pmod(F.unix_micros(received_at), F.lit(us)))


def socket_tokens(lines: DataFrame) -> DataFrame:
    """Socket lines as ``seq, batch_start, pos, token``."""
    return lines.select(
        "seq",
        socket_batch_start(F.col("received_at")).alias("batch_start"),
        F.posexplode(line_tokens(F.col("value"))).alias("pos", "token"),
    )


def tokenize_socket_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    toks = socket_tokens(tables.socket_lines(spark, data_dir))
    return toks.select("seq", F.col("pos").cast("int").alias("pos"), "token")


def stream_word_count_socket_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    toks = socket_tokens(tables.socket_lines(spark, data_dir))
    return toks.groupBy("batch_start", F.col("token").alias("word")).agg(
        F.count(F.lit(1)).alias("n")
    )


def word_totals(lines: DataFrame) -> DataFrame:
    """Count of each word with the first and last interval in which it arrived."""
    start = socket_batch_start(F.col("received_at")).alias("batch_start")
    words = lines.select(start, F.explode(line_tokens(F.col("value"))).alias("word"))
    return words.groupBy("word").agg(
        F.count(F.lit(1)).alias("n_total"),
        F.min("batch_start").alias("first_batch"),
        F.max("batch_start").alias("last_batch"),
    )


def stream_running_word_totals_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    return word_totals(tables.socket_lines(spark, data_dir))


def stream_windowed_word_count_batch(
    spark: SparkSession, data_dir: str, length: str = "60 seconds", slide: str = "10 seconds"
) -> DataFrame:
    """Word counts over sliding windows of arrival time."""
    lines = tables.socket_lines(spark, data_dir)
    toks = lines.select(
        F.window("received_at", length, slide).alias("w"),
        F.explode(line_tokens(F.col("value"))).alias("word"),
    )
    return toks.groupBy(F.col("w.start").alias("window_start"), "word").agg(
        F.count(F.lit(1)).alias("n")
    )


def top_words_per_batch(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    counts = stream_word_count_socket_batch(spark, data_dir).where(F.col("word") != "")
    ranked = top_k_per_group(counts, ["batch_start"], [F.col("n").desc(), F.col("word")], k)
    return ranked.select("batch_start", "rank", "word", "n")


def top_words_approx(
    spark: SparkSession, data_dir: str, support: float = 0.01, max_rows: int = 100, tracked: int = 10_000
) -> DataFrame:
    """Words holding at least ``support`` of all tokens, with their estimated counts.

    One pass with a frequent-items sketch of ``tracked`` words; an estimate is
    never too low, and too high by less than a thousandth of all tokens.
    """
    toks = tables.socket_lines(spark, data_dir).select(
        F.explode(line_tokens(F.col("value"))).alias("word")
    )
    found = toks.agg(
        F.expr(f"approx_top_k(word, {max_rows}, {tracked})").alias("top"), F.count(F.lit(1)).alias("m")
    )
    return (
        found.select("m", F.inline("top"))
        .where(F.col("count") >= support * F.col("m"))
        .select(F.col("item").alias("word"), F.col("count").alias("n_est"))
    )


def distinct_words_approx(spark: SparkSession, data_dir: str, rsd: float = 0.005) -> DataFrame:
    """Distinct tokens over all landed files from a HyperLogLog++ sketch."""
    lines = landed_lines(tables.landed_files(spark, data_dir))
    toks = lines.select(F.explode(line_tokens(F.col("line"))).alias("word"))
    return toks.agg(F.approx_count_distinct("word", rsd).cast("bigint").alias("n_est"))


# DuckDB statements stating the text results; the tests compare with them.
_TOKENS_OF = (
    "CASE WHEN rtrim({l}, ' ') = '' AND {l} <> '' THEN []::VARCHAR[] "
    "ELSE string_split(rtrim({l}, ' '), ' ') END"
)

LANDED_LINES_SQL = r"""
WITH s AS (
  SELECT path, content, regexp_split_to_array(content, '\r\n|\r|\n') AS parts FROM landed_files),
t AS (
  SELECT path, CASE WHEN content = '' OR regexp_matches(content, '[\r\n]$')
                    THEN parts[1:len(parts) - 1] ELSE parts END AS lines FROM s)
SELECT path, unnest(generate_series(1, len(lines)))::INTEGER AS line_no, unnest(lines) AS line
FROM t WHERE len(lines) > 0
"""

WORD_COUNT_LANDED_SQL = (
    "WITH ll AS (" + LANDED_LINES_SQL + "),\nw AS (SELECT unnest("
    + _TOKENS_OF.format(l="line")
    + ") AS word FROM ll)\nSELECT word, count(*) AS n FROM w GROUP BY word"
)

WORD_COUNT_DOCUMENTS_SQL = (
    "WITH l AS (SELECT unnest(string_split(text, chr(10))) AS line FROM documents WHERE text IS NOT NULL),\n"
    "w AS (SELECT unnest(" + _TOKENS_OF.format(l="line") + ") AS word FROM l)\n"
    "SELECT word, count(*) AS n FROM w GROUP BY word"
)

_SOCKET_TOKENS_CTE = (
    "st AS (SELECT seq, make_timestamp(epoch_us(received_at) // 10000000 * 10000000) AS batch_start, "
    + _TOKENS_OF.format(l="value")
    + " AS toks FROM socket_lines),\n"
    "sp AS (SELECT seq, batch_start, unnest(generate_series(0, len(toks) - 1)) AS pos, unnest(toks) AS token "
    "FROM st WHERE len(toks) > 0)\n"
)

TOKENIZED_SOCKET_SQL = "WITH " + _SOCKET_TOKENS_CTE + "SELECT seq, pos::INTEGER AS pos, token FROM sp"

SOCKET_BATCH_COUNTS_SQL = (
    "WITH " + _SOCKET_TOKENS_CTE + "SELECT batch_start, token AS word, count(*) AS n FROM sp GROUP BY 1, 2"
)

RUNNING_TOTALS_SQL = (
    "WITH " + _SOCKET_TOKENS_CTE
    + "SELECT token AS word, count(*) AS n_total, min(batch_start) AS first_batch, "
    "max(batch_start) AS last_batch FROM sp GROUP BY 1"
)

TOP_WORDS_PER_BATCH_SQL = (
    "WITH " + _SOCKET_TOKENS_CTE
    + ", c AS (SELECT batch_start, token AS word, count(*) AS n FROM sp WHERE token <> '' GROUP BY 1, 2),\n"
    "r AS (SELECT *, row_number() OVER (PARTITION BY batch_start ORDER BY n DESC, word) AS rank FROM c)\n"
    "SELECT batch_start, rank::INTEGER AS rank, word, n FROM r WHERE rank <= 10"
).replace("\n, c AS", ",\nc AS")

WINDOWED_WORDS_SQL = (
    "WITH " + _SOCKET_TOKENS_CTE
    + ", x AS (SELECT s.token, epoch_us(l.received_at) AS us FROM sp s JOIN socket_lines l USING (seq)),\n"
    "y AS (SELECT token, unnest(generate_series(us // 10000000 - 5, us // 10000000)) AS b FROM x)\n"
    "SELECT make_timestamp(b * 10000000) AS window_start, token AS word, count(*) AS n FROM y GROUP BY 1, 2"
).replace("\n, x AS", ",\nx AS")

FILE_BATCH_COUNTS_SQL = (
    "WITH ll AS (" + LANDED_LINES_SQL + "),\n"
    "b AS (SELECT path, (row_number() OVER (ORDER BY modified_at, path) - 1)::BIGINT AS batch_id FROM landed_files),\n"
    "w AS (SELECT b.batch_id, unnest(" + _TOKENS_OF.format(l="ll.line") + ") AS word FROM ll JOIN b USING (path))\n"
    "SELECT batch_id, word, count(*) AS n FROM w GROUP BY 1, 2"
)
