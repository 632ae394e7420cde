"""Late files, stopped runs and other cases in which data must not get lost."""

from __future__ import annotations

import os

import pytest
from conftest import data_dir
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F
from logfold.operators.pagerank import pagerank
from logfold.operators.sessions import sessionize
from logfold.plans import access_log, incremental, traffic, words
from logfold.sources import tables
from logfold.streaming import access_log as log_streams
from logfold.streaming.runner import KeyedState, run_until_idle
from logfold.streaming.word_count import file_word_count_stream, running_totals, store_lines, total_words


def test_old_file_that_lands_after_a_restart_is_counted_once(spark, scratch):
    def land(name: str, text: str, day: int) -> None:
        path = f"{scratch}/in/{name}"
        with open(path, "w") as file:
            file.write(text)
        os.utime(path, (1_700_000_000 + 86_400 * day,) * 2)

    def run() -> None:
        run_until_idle(
            file_word_count_stream(
                spark, f"{scratch}/in", f"{scratch}/out", f"{scratch}/progress", trigger={"availableNow": True}, preview=None
            )
        )

    os.mkdir(f"{scratch}/in")
    land("new.txt", "a b", 30)
    run()
    land("old.txt", "a", 20)
    run()
    counts = spark.read.parquet(f"{scratch}/out").groupBy("word").agg(F.sum("n")).collect()
    assert {tuple(r) for r in counts} == {("a", 2), ("b", 1)}


@pytest.mark.parametrize("stop_at", range(5))
def test_session_table_survives_a_stop_at_any_write(spark, scratch, monkeypatch, stop_at):
    """A run that breaks off in place of its n-th write leaves the table whole, and the next run completes it."""
    folder = data_dir("sf0.001")
    lines, files = tables.log_lines(spark, folder), tables.log_files(spark, folder)
    middle = files.agg(F.percentile_approx("modified_at", 0.5)).first()[0]
    write, calls = DataFrameWriter.parquet, []

    def stopping(self, path, *args, **options):
        calls.append(path)
        if len(calls) == stop_at + 1:
            raise InterruptedError(path)
        return write(self, path, *args, **options)

    monkeypatch.setattr(DataFrameWriter, "parquet", stopping)
    for limit in (middle, None):
        try:
            incremental.run_increment(spark, lines, files, scratch, limit)
        except InterruptedError:
            incremental.read_session_table(spark, scratch).count()
            incremental.run_increment(spark, lines, files, scratch, limit)
    monkeypatch.undo()
    found, full = incremental.read_session_table(spark, scratch), access_log.sessionize_access_log(spark, folder)
    assert found.exceptAll(full).count() == 0 and full.exceptAll(found).count() == 0


@pytest.mark.parametrize("timeout,sessions", [(0, [0, 0, 1, 2]), (1, [0, 0, 0, 1]), (1000, [0, 0, 0, 0])])
def test_short_session_timeouts(spark, timeout, sessions):
    rows = spark.createDataFrame([("a", t) for t in (5, 5, 6, 8)], "ip string, t bigint")
    assert [r.sessionid for r in sessionize(rows, ["ip"], "t", timeout).orderBy("t", "sessionid").collect()] == sessions


def test_pagerank_of_a_small_graph_and_without_enough_steps(spark):
    nodes = spark.createDataFrame([("a",), ("b",)], "node string")
    edges = spark.createDataFrame([("a", "b")], "src string, dst string")
    # x(a) = 0.075 and x(b) = 0.075 + 0.85 * 0.075 before they are scaled to 1.
    ranks = {r.node: r["rank"] for r in pagerank(spark, nodes, edges).collect()}
    assert ranks["b"] / ranks["a"] == pytest.approx(1.85, rel=1e-4)
    ring = edges.union(edges.select("dst", "src"))
    skewed = ring.union(spark.createDataFrame([("a", "c"), ("c", "a")], "src string, dst string"))
    with pytest.raises(RuntimeError):
        pagerank(spark, nodes.union(spark.createDataFrame([("c",)], "node string")), skewed, max_iter=2)


def test_sample_does_not_depend_on_how_the_scan_is_split(spark):
    folder, split = data_dir("sf0.1"), "spark.sql.files.maxPartitionBytes"
    total, before = tables.log_lines(spark, folder).count(), spark.conf.get(split)
    samples = []
    for size in ("128m", "1m"):
        spark.conf.set(split, size)
        samples.append(sorted(traffic.sample_log_lines(spark, folder).collect()))
    spark.conf.set(split, before)
    assert samples[0] == samples[1]
    assert abs(len(samples[0]) - 0.01 * total) <= 4 * (total * 0.01 * 0.99) ** 0.5 + 1


def test_session_differences_between_time_readings(spark):
    folder = data_dir("sf0.01")
    counts = []
    for job in (access_log.sessionize_access_log, access_log.sessionize_access_log_legacy_time):
        counts.append({r.ip: r.n for r in job(spark, folder).groupBy("ip").agg(F.count_distinct("sessionid").alias("n")).collect()})
    expected = {(ip, n, counts[1][ip]) for ip, n in counts[0].items() if counts[1][ip] != n}
    found = [tuple(r) for r in access_log.legacy_session_differences(spark, folder).collect()]
    assert expected and set(found) == expected and len(found) == len(expected)


def test_word_totals_after_a_stop_between_state_and_progress(spark, scratch, monkeypatch):
    """The second batch is stored, but the stream stops before it notes that; the batch then runs again."""
    lines = tables.socket_lines(spark, data_dir("sf0.001")).select("seq", "received_at", "value")
    save = KeyedState.save

    def stopping(self, df, batch_id):
        save(self, df, batch_id)
        raise InterruptedError(batch_id)

    def run() -> None:
        arrived = spark.readStream.schema(lines.schema).parquet(f"{scratch}/in")
        run_until_idle(total_words(spark, arrived, f"{scratch}/totals", f"{scratch}/progress", trigger={"availableNow": True}))

    for part in range(3):
        lines.where(f"seq % 3 = {part}").write.mode("append").parquet(f"{scratch}/in")
        if part == 1:
            monkeypatch.setattr(KeyedState, "save", stopping)
            with pytest.raises(Exception, match="InterruptedError"):
                run()
            monkeypatch.undo()
        run()
    found, expected = running_totals(spark, f"{scratch}/totals").newest(), words.word_totals(lines)
    assert found.count() and found.exceptAll(expected).count() == 0 and expected.exceptAll(found).count() == 0


def test_lines_of_files_that_land_between_restarts(spark, scratch):
    files = tables.landed_files(spark, data_dir("sf0.001")).select("file_id", "path", "content")
    for part in range(2):
        files.where(f"file_id % 2 = {part}").write.mode("append").parquet(f"{scratch}/in")
        arrived = spark.readStream.schema(files.schema).parquet(f"{scratch}/in")
        run_until_idle(store_lines(arrived, f"{scratch}/lines", f"{scratch}/progress", trigger={"availableNow": True}))
    found, expected = spark.read.parquet(f"{scratch}/lines").drop("batch_id"), words.landed_lines(files)
    assert found.count() and found.exceptAll(expected).count() == 0 and expected.exceptAll(found).count() == 0


def test_session_stream_starts_to_count_bytes(spark, scratch):
    """Log lines made up for this test: one visitor stays over the change, one comes after it."""
    line = '{} - - [10/Mar/2025:{}:00 +0000] "GET / HTTP/1.1" 200 {} "-" "agent"'.format
    deliveries = [
        [line("1.1.1.1", "00:00", 5), line("1.1.1.1", "00:20", 5), line("3.3.3.3", "00:01", 2)],
        [line("1.1.1.1", "00:40", 5), line("2.2.2.2", "00:50", 7), line("2.2.2.2", "00:50", 7)],
        [line("2.2.2.2", "09:00", 1)],
    ]
    for number, rows in enumerate(deliveries):
        df = spark.createDataFrame([(number, i, row) for i, row in enumerate(rows)], "file_id bigint, line_no int, value string")
        df.withColumn("modified_at", F.timestamp_seconds(F.lit(number))).write.mode("append").parquet(f"{scratch}/in")
        lines = log_streams.delivery_stream(spark, f"{scratch}/in")
        places = [f"{scratch}/{name}" for name in ("out", "state", "progress")]
        run_until_idle(log_streams.session_stream(spark, lines, *places, trigger={"availableNow": True}, with_bytes=number > 0))
    found = log_streams.session_table(spark, *places[:2], with_bytes=True)
    assert {(r.ip, r.n_requests, r.n_bytes) for r in found.collect()} == {
        ("1.1.1.1", 3, None), ("3.3.3.3", 1, None), ("2.2.2.2", 2, 14), ("2.2.2.2", 1, 1)
    } and found.count() == 4
