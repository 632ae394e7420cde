"""Feed jobs driven by a client that replays stored frames, with a restart in between."""

from __future__ import annotations

import os
from datetime import datetime, timezone

import pyarrow as pa
import pytest
from conftest import data_dir, rows_of
from pyspark.sql import functions as F
from logfold.plans.event_demand import answers_with_places, first_full, headcount_changes
from logfold.sources import tables
from logfold.sources.feed import Frame, feed_stream
from logfold.streaming import feed
from logfold.streaming.runner import KeyedState


@pytest.fixture(scope="module")
def messages(spark):
    frames = tables.feed_frames(spark, data_dir("sf0.001")).where("text IS NOT NULL OR data IS NOT NULL")
    return [r.text if r.text is not None else bytes(r.data) for r in frames.orderBy("seq").collect()]


def frames_of(spark, messages):
    rows = [(i, None, *((m, None) if isinstance(m, str) else (None, m))) for i, m in enumerate(messages)]
    return spark.createDataFrame(rows, "seq bigint, received_at timestamp, text string, data binary")


def run_with_restart(spark, messages, start):
    """Run a job over the first part of the feed, then start it again over all of it."""
    size = len(messages) // 4 + 1
    for end in (len(messages) // 2, len(messages)):
        query = start(feed_stream(spark, lambda position, end=end: iter(messages[position:end]), batch_messages=size))
        query.processAllAvailable()
        query.stop()


def test_preview_and_a_client_that_keeps_failing(spark, scratch):
    shown = []
    run_with_restart(
        spark, ["a", b"b", "", "c"], lambda frames: feed.preview_messages(frames, lambda top, _: shown.extend(top.collect()), f"{scratch}/1", rows=1)
    )
    assert [tuple(r) for r in shown] == [(0, "a"), (2, "")]

    def broken(position):
        raise ConnectionError("no feed")

    query = feed.preview_messages(feed_stream(spark, broken, attempts=2, wait_s=0), lambda top, _: None, f"{scratch}/2")
    with pytest.raises(Exception, match="no feed"):
        query.processAllAvailable()


def test_full_events_are_announced_once(spark, scratch):
    """An event that fills and empties within one batch, a changed answer, a move between events; made-up answers."""
    answers = [(1, 1, "yes", 1, "a"), (2, 1, "yes", 0, "a"), (2, 2, "no", 0, "a"), (3, 1, "yes", 2, "b"), (1, 0, "no", 0, "a"),
               (3, 5, "yes", 2, "a"), (4, 1, "yes", 0, "b"), (5, 1, "yes", 1, "b"), (2, 3, "yes", 0, "a"), (1, 1, "yes", 1, "a")]
    text = '{{"rsvp_id":{},"mtime":{},"response":"{}","guests":{},"event":{{"event_id":"{}"}}}}'
    messages = [text.format(*answer) for answer in answers]
    frames = frames_of(spark, messages)
    expected = {("a", 1, 3), ("b", 3, 3)}
    assert {(r.event_id, r.seq, r.headcount) for r in first_full(headcount_changes(answers_with_places(frames)), 3).collect()} == expected
    run_with_restart(
        spark, messages, lambda frames: feed.announce_full_events(spark, frames, f"{scratch}/full", f"{scratch}/state", f"{scratch}/progress", 3)
    )
    assert sorted(map(tuple, spark.read.parquet(f"{scratch}/full").select("event_id", "seq", "headcount").collect())) == sorted(expected)


def test_full_events_of_a_feed(spark, scratch, messages):
    run_with_restart(
        spark, messages, lambda frames: feed.announce_full_events(spark, frames, f"{scratch}/full", f"{scratch}/state", f"{scratch}/progress", 5)
    )
    expected = first_full(headcount_changes(answers_with_places(frames_of(spark, messages))), 5).drop("received_at")
    assert expected.count() and rows_of(spark.read.parquet(f"{scratch}/full").drop("batch_id", "received_at")) == rows_of(expected)


def test_frames_received_before_a_stop_are_not_lost(spark, scratch):
    """The client cannot go back: what it sent once comes from the log after a restart."""
    at = datetime(2024, 5, 1, tzinfo=timezone.utc)
    stop = f"{scratch}/stop"

    def client(position):
        sent = f"{scratch}/sent"
        first = len(open(sent).read()) if os.path.exists(sent) else 0
        for i in range(first, 9):
            with open(sent, "a") as file:
                file.write("x")
            yield Frame(10 * i, at, None if i % 3 == 0 else f"t{i}", b"b" if i == 3 else None)

    def text(message):
        failing = F.when(F.lit(os.path.exists(stop)), F.raise_error(F.lit("stopped")).cast("string"))
        return F.struct(F.when(message == "t4", "unwanted").alias("reason"), F.coalesce(failing, F.upper(message)).alias("word"))

    def binary(data):
        return F.struct(F.lit(None).cast("string").alias("reason"), F.hex(data).alias("word"))

    def start():
        frames = feed_stream(spark, client, batch_messages=4, log=f"{scratch}/log")
        return feed.store_decoded(frames, f"{scratch}/out", f"{scratch}/bad", f"{scratch}/progress", text, binary)

    open(stop, "w").close()
    with pytest.raises(Exception, match="stopped"):
        start().processAllAvailable()
    os.rename(stop, f"{stop}ped")
    query = start()
    query.processAllAvailable()
    query.stop()
    found = [tuple(r) for r in spark.read.parquet(f"{scratch}/out").select("seq", "source", "word").orderBy("seq").collect()]
    assert found == [(10, "text", "T1"), (20, "text", "T2"), (30, "binary", "62"), (50, "text", "T5"), (70, "text", "T7"), (80, "text", "T8")]
    bad = [tuple(r) for r in spark.read.parquet(f"{scratch}/bad").select("seq", "reason").orderBy("seq").collect()]
    assert bad == [(0, "empty"), (40, "unwanted"), (60, "empty")]


def test_small_batches_rewrite_only_their_parts(spark, scratch):
    state = KeyedState(spark, scratch, "k bigint, n bigint", "k", parts=16)
    everything = spark.range(200).select(F.col("id").alias("k"), F.lit(0).cast("bigint").alias("n"))
    state.save(everything, 0)
    for batch_id in (1, 2, 3):
        one = spark.createDataFrame([(7, batch_id)], "k bigint, n bigint")
        part = state.before(batch_id, one)
        assert part.count() < 40
        state.save(part.where("k <> 7").unionByName(one), batch_id)
        assert len([f for f in os.listdir(f"{scratch}/v={batch_id}") if f.startswith("part=")]) == 1
    expected = everything.where("k <> 7").unionByName(spark.createDataFrame([(7, 3)], "k bigint, n bigint"))
    assert rows_of(KeyedState(spark, scratch, "k bigint, n bigint", "k", parts=16).newest()) == rows_of(expected)


def test_a_waiting_feed_is_taken_in_few_batches(spark, scratch):
    """All that waits is one batch, in files that several tasks read."""
    batches = []

    def store(batch, batch_id):
        batches.append(batch.rdd.getNumPartitions())
        batch.write.parquet(f"{scratch}/out/{batch_id}")

    sent = [f"m{i}" for i in range(25_000)]
    frames = feed_stream(spark, lambda position: iter(sent[position:]), log=f"{scratch}/log")
    query = frames.writeStream.foreachBatch(store).option("checkpointLocation", f"{scratch}/progress").start()
    query.processAllAvailable()
    query.stop()
    assert batches == [3]
    assert [r.text for r in spark.read.parquet(f"{scratch}/out/0").orderBy("seq").collect()] == sent


def test_messages_that_come_many_at_a_time(spark, scratch):
    """Arrow batches larger than a micro-batch, single frames between them and a broken connection; made-up messages."""
    at = datetime(2024, 5, 1, tzinfo=timezone.utc)
    frames = [Frame(7 * i, at, None if i % 3 == 0 else f"t{i}", b"b" if i % 3 == 0 else None) for i in range(50)]

    def client(position):
        yield from frames[position : position + 2]
        if position + 2 < len(frames):
            yield pa.RecordBatch.from_pylist([f._asdict() for f in frames[position + 2 : position + 30]])
        if position + 30 < len(frames):
            raise ConnectionError("broken off")

    arrived = feed_stream(spark, client, wait_s=0, batch_messages=9, log=f"{scratch}/log")
    query = arrived.writeStream.format("parquet").option("checkpointLocation", f"{scratch}/progress").start(f"{scratch}/out")
    query.processAllAvailable()
    sizes = [progress["numInputRows"] for progress in query.recentProgress if progress["numInputRows"]]
    query.stop()
    assert sizes == [9, 9, 9, 9, 9, 5]
    found = spark.read.parquet(f"{scratch}/out").orderBy("seq").collect()
    assert [(r.seq, r.text, r.data and bytes(r.data)) for r in found] == [(f.seq, f.text, f.data) for f in frames]
