"""Batch jobs over raw access-log lines.

* ``parse_lines``       -- every line with all its fields and a reason.
* ``valid_records``     -- the lines the session job keeps, typed.
* ``rejected_lines``    -- the lines it sets aside, with the first reason.
* ``sessionize_lines``  -- typed records numbered into per-address sessions.
* ``run_session_job``   -- text files in, Parquet and JSON-lines records and
  a rejects table out, at locations the caller gives.
* ``ingest_report``     -- per delivered file, line counts by outcome.
* ``dedupe_lines``      -- one copy of each line of each file path.

Everything is a narrow projection of the raw lines except the session window
and the per-file aggregations, so the parse runs inside the scan's stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from logfold.functions.access_log import RECORD_COLUMNS, REASONS, with_parsed
from logfold.operators.sessions import DEFAULT_TIMEOUT_MS, sessionize
from logfold.sources import sinks
from logfold.sources import tables
from logfold.sources.sinks import stored

PARSED_COLUMNS = [
    "file_id",
    "line_no",
    "ip",
    "ts_ms",
    "method",
    "url",
    "protocol",
    "status",
    "size",
    "referrer",
    "useragent",
    "reason",
]


def parse_lines(lines: DataFrame, legacy_time: bool = False) -> DataFrame:
    """All parsed fields of every line, plus its reason (NULL when valid)."""
    return with_parsed(lines, "value", legacy_time=legacy_time)


def parse_access_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per raw log line with every field, method, status and size."""
    parsed = parse_lines(tables.log_lines(spark, data_dir))
    return parsed.select(*PARSED_COLUMNS)


def valid_records(lines: DataFrame, legacy_time: bool = False) -> DataFrame:
    """Valid lines as records ``ip, timestamp, url, referrer, useragent``.

    Other input columns (for example ``file_id`` and ``line_no``) are kept.
    """
    parsed = parse_lines(lines, legacy_time=legacy_time)
    keep = [c for c in lines.columns if c != "value"]
    return parsed.where(F.col("reason").isNull()).select(
        *keep,
        "ip",
        F.col("ts_ms").alias("timestamp"),
        "url",
        "referrer",
        "useragent",
    )


def rejected_lines(lines: DataFrame) -> DataFrame:
    """Lines the session job cannot use, unchanged, with the first reason."""
    parsed = parse_lines(lines)
    keep = [c for c in lines.columns if c != "value"]
    return parsed.where(F.col("reason").isNotNull()).select(*keep, "value", "reason")


def access_log_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every raw log line that is not valid, with its reason."""
    return rejected_lines(tables.log_lines(spark, data_dir)).select(
        "file_id", "line_no", "value", "reason"
    )


def sessionize_records(
    records: DataFrame,
    keys: tuple[str, ...] = ("ip",),
    timeout_ms: int = DEFAULT_TIMEOUT_MS,
) -> DataFrame:
    """Number typed records into sessions per ``keys`` by ``timestamp``."""
    return sessionize(records, list(keys), "timestamp", timeout_ms=timeout_ms)


def sessionize_lines(
    lines: DataFrame,
    legacy_time: bool = False,
    keys: tuple[str, ...] = ("ip",),
    timeout_ms: int = DEFAULT_TIMEOUT_MS,
) -> DataFrame:
    """Raw lines to session-numbered records in the six-column schema.

    Numbering reads the records twice, so they are parsed once and stored.
    """
    records = stored(valid_records(lines.select("value"), legacy_time=legacy_time), "records")
    return sessionize_records(records, keys, timeout_ms).select(*RECORD_COLUMNS)


def sessionize_access_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Session-numbered records of all log lines, 30-minute gap, per address."""
    return sessionize_lines(tables.log_lines(spark, data_dir))


def sessionize_access_log_legacy_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """The session job with the older time reading, to compare old outputs."""
    return sessionize_lines(tables.log_lines(spark, data_dir), legacy_time=True)


def legacy_session_differences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Addresses with another number of sessions under the older time reading."""
    counts = [
        sessions.groupBy("ip").agg(F.count_distinct("sessionid").alias(name))
        for sessions, name in (
            (sessionize_access_log(spark, data_dir), "n_sessions"),
            (sessionize_access_log_legacy_time(spark, data_dir), "n_sessions_legacy"),
        )
    ]
    return counts[0].join(counts[1], "ip").where(F.col("n_sessions") != F.col("n_sessions_legacy"))


def sessionize_by_address_and_agent(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessions keyed by address plus agent with a 10-minute timeout."""
    return sessionize_lines(
        tables.log_lines(spark, data_dir), keys=("ip", "useragent"), timeout_ms=10 * 60 * 1000
    )


def run_session_job(
    spark: SparkSession,
    input_path: str,
    output_path: str,
    rejects_path: str | None = None,
    json_path: str | None = None,
    legacy_time: bool = False,
) -> DataFrame:
    """Read log files as text, sessionize, and write the results.

    Writes the records as Parquet at ``output_path`` (six-column schema),
    optionally the rejected lines with their reason at ``rejects_path`` and
    the records as JSON lines at ``json_path``.  The files are read and
    parsed once, and the JSON copy comes from the stored records.  Returns
    the stored records.
    """
    lines = sinks.read_text_lines(spark, input_path)
    rejected = F.col("reason").isNotNull()
    parsed = parse_lines(lines, legacy_time=legacy_time).withColumn("timestamp", F.col("ts_ms"))
    kept = [c for c in RECORD_COLUMNS if c != "sessionid"]
    parsed = stored(parsed.select(*kept, "reason", F.when(rejected, F.col("value")).alias("value")), "parsed-lines")
    records = sessionize_records(parsed.where(~rejected).select(*kept))
    sinks.write_parquet(records.select(*RECORD_COLUMNS), output_path)
    if rejects_path is not None:
        sinks.write_parquet(parsed.where(rejected).select("value", "reason"), rejects_path)
    written = spark.read.parquet(output_path)
    if json_path is not None:
        sinks.write_json_lines(written, json_path)
    return written


def ingest_report(lines: DataFrame, files: DataFrame) -> DataFrame:
    """Per delivered file: its lines and how many are valid or fail per reason.

    Lines are reduced to ``(file_id, reason)`` counts before meeting the file
    table, so the join sees at most five rows per file.
    """
    counts = parse_lines(lines.select("file_id", "value")).groupBy("file_id").agg(
        F.count(F.lit(1)).alias("n_lines"),
        F.count_if(F.col("reason").isNull()).alias("n_valid"),
        *[F.count_if(F.col("reason") == r).alias(f"n_{r}") for r in REASONS],
    )
    count_cols = ["n_lines", "n_valid"] + [f"n_{r}" for r in REASONS]
    report = files.select("file_id", "path", "host").join(counts, "file_id", "left")
    return report.select(
        "file_id", "path", "host", *[F.coalesce(F.col(c), F.lit(0)).alias(c) for c in count_cols]
    )


def log_ingest_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per delivered log file, counts of lines by parse outcome."""
    return ingest_report(tables.log_lines(spark, data_dir), tables.log_files(spark, data_dir))


def dedupe_lines(lines: DataFrame, files: DataFrame) -> DataFrame:
    """One row per ``(path, line_no)`` of the earliest delivery of each path.

    The earliest delivery is chosen on the file table (one row per
    delivery), then the lines are joined to the winners and repeated rows
    (equal ``file_id, line_no``, which are copies) collapse in a distinct.  Only the file table is ranked; the line
    table goes through a single join and a single aggregation.
    """
    w = Window.partitionBy("path").orderBy("modified_at", "file_id")
    winners = (
        files.select("file_id", "path", "modified_at")
        .withColumn("__r", F.row_number().over(w))
        .where(F.col("__r") == 1)
        .select("file_id", "path")
    )
    kept = lines.select("file_id", "line_no", "value").join(winners, "file_id", "inner")
    return kept.dropDuplicates(["file_id", "line_no"]).select(
        "path", "line_no", "file_id", "value"
    )


def dedupe_log_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw lines without re-sent rows and re-delivered files."""
    return dedupe_lines(tables.log_lines(spark, data_dir), tables.log_files(spark, data_dir))


# DuckDB statement over the raw tables that states which fields a line
# yields (plus the raw value last); the tests compare ``parse_access_log``
# with it.
PARSED_LINES_WITH_VALUE_SQL = r"""
WITH m AS (
  SELECT file_id, line_no, value,
         regexp_extract(value,
           '(?s)([0-9]{1,3}(?:\.[0-9]{1,3}){3})[^\[]*\[([^\]]*)\] "([A-Z]+) ([^ ]+) ([^ ]+) ([0-9]+) ([0-9]+|-) ([^ ]+) (.*?)\r?\z',
           ['ip', 'tm', 'method', 'url', 'protocol', 'status', 'size', 'referrer', 'useragent']) AS g,
         regexp_matches(value,
           '(?s)([0-9]{1,3}(?:\.[0-9]{1,3}){3})[^\[]*\[([^\]]*)\] "([A-Z]+) ([^ ]+) ([^ ]+) ([0-9]+) ([0-9]+|-) ([^ ]+) (.*?)\r?\z') AS ok
  FROM log_lines),
p AS (
  SELECT file_id, line_no, value, ok,
         CASE WHEN ok THEN g.ip END AS ip,
         CASE WHEN ok THEN epoch_ms(try_strptime(g.tm, '%d/%b/%Y:%H:%M:%S %z')) END AS ts_ms,
         CASE WHEN ok THEN g.method END AS method,
         CASE WHEN ok THEN g.url END AS url,
         CASE WHEN ok THEN g.protocol END AS protocol,
         CASE WHEN ok THEN TRY_CAST(g.status AS INTEGER) END AS status,
         CASE WHEN ok AND g.size <> '-' THEN TRY_CAST(g.size AS BIGINT) END AS size,
         CASE WHEN ok THEN g.referrer END AS referrer,
         CASE WHEN ok THEN g.useragent END AS useragent,
         g.size AS size_text
  FROM m)
SELECT file_id, line_no, ip, ts_ms, method, url, protocol, status, size, referrer, useragent,
       CASE WHEN NOT ok THEN 'no_match'
            WHEN method <> 'GET' THEN 'method'
            WHEN size_text = '-' THEN 'no_size'
            WHEN ts_ms IS NULL THEN 'bad_time' END AS reason,
       value
FROM p
"""

PARSED_LINES_SQL = (
    "SELECT file_id, line_no, ip, ts_ms, method, url, protocol, status, size, referrer, "
    "useragent, reason FROM (" + PARSED_LINES_WITH_VALUE_SQL + ")"
)

# DuckDB statement for the session job: valid lines numbered into sessions
# per address with a 30-minute gap.
SESSIONIZED_RECORDS_SQL = (
    "WITH parsed AS ("
    + PARSED_LINES_SQL
    + r"""),
v AS (SELECT ip, ts_ms AS "timestamp", url, referrer, useragent FROM parsed WHERE reason IS NULL),
g AS (
  SELECT *, CASE WHEN "timestamp" - lag("timestamp") OVER (PARTITION BY ip ORDER BY "timestamp")
                      > 1800000 THEN 1 ELSE 0 END AS brk
  FROM v)
SELECT ip, "timestamp", url, referrer, useragent,
       CAST(sum(brk) OVER (PARTITION BY ip ORDER BY "timestamp"
                           RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS INTEGER) AS sessionid
FROM g
"""
)

# DuckDB statement for the rejected lines and their first reason.
REJECTED_LINES_SQL = (
    "WITH parsed AS ("
    + PARSED_LINES_WITH_VALUE_SQL
    + """)
SELECT file_id, line_no, value, reason FROM parsed WHERE reason IS NOT NULL
"""
)

# DuckDB statement for per-file line counts by outcome.
INGEST_REPORT_SQL = (
    "WITH parsed AS ("
    + PARSED_LINES_SQL
    + """),
c AS (
  SELECT file_id, count(*) AS n_lines,
         count(*) FILTER (WHERE reason IS NULL) AS n_valid,
         count(*) FILTER (WHERE reason = 'no_match') AS n_no_match,
         count(*) FILTER (WHERE reason = 'method') AS n_method,
         count(*) FILTER (WHERE reason = 'no_size') AS n_no_size,
         count(*) FILTER (WHERE reason = 'bad_time') AS n_bad_time
  FROM parsed GROUP BY file_id)
SELECT f.file_id, f.path, f.host,
       coalesce(n_lines, 0)::BIGINT AS n_lines, coalesce(n_valid, 0)::BIGINT AS n_valid,
       coalesce(n_no_match, 0)::BIGINT AS n_no_match, coalesce(n_method, 0)::BIGINT AS n_method,
       coalesce(n_no_size, 0)::BIGINT AS n_no_size, coalesce(n_bad_time, 0)::BIGINT AS n_bad_time
FROM log_files f LEFT JOIN c USING (file_id)
"""
)

# DuckDB statement for the earliest delivery of each line of each path.
DEDUPED_LINES_SQL = """
WITH w AS (
  SELECT file_id, path FROM (
    SELECT file_id, path, row_number() OVER (PARTITION BY path ORDER BY modified_at, file_id) AS r
    FROM log_files) WHERE r = 1)
SELECT DISTINCT w.path, l.line_no, l.file_id, l.value
FROM log_lines l JOIN w USING (file_id)
"""


def export_session_json(spark: SparkSession, data_dir: str, folder: str) -> DataFrame:
    """Write the session records as JSON lines to ``folder`` and read them back.

    Each line is one object with ``ip, timestamp, url, referrer, useragent,
    sessionid``; numbers stay numbers and strings are JSON-escaped.
    """
    from logfold.functions.access_log import RECORD_SCHEMA

    sinks.write_json_lines(sessionize_access_log(spark, data_dir), folder)
    return spark.read.schema(RECORD_SCHEMA).json(folder).select(*RECORD_COLUMNS)


def session_json_export(spark: SparkSession, data_dir: str, folder: str | None = None) -> DataFrame:
    """The JSON-lines export, by default into a fresh folder of this run."""
    from logfold.config import scratch_path

    return export_session_json(spark, data_dir, folder or scratch_path(spark, "session-json"))
