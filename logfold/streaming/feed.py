"""Jobs on the live RSVP feed, each restarting from its own progress.

``frames`` is a stream of ``seq, received_at, text, data``, such as that of
``logfold.sources.feed.feed_stream``.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from logfold.functions.rsvp import Decoder, decode_rsvps, frame_rejects, rsvp_from_json, rsvp_from_utf8, text_preset, with_decoded
from logfold.functions.timeutil import bucket_start
from logfold.operators.ordered import with_running_max_before
from logfold.plans.event_demand import CAPACITY, HEADCOUNTS, STANDING, answers_with_places, first_full, headcount_changes
from logfold.plans.feed import distinct_answers, latest_answers, seq_block
from logfold.streaming.runner import KeyedState, StateTable, write_batch

EVERY_SECOND = {"processingTime": "1 second"}
ANSWERS = (
    "rsvp_id bigint, seq bigint, mtime bigint, response string, guests int, member_id bigint, member_name string, "
    "event_id string, event_name string, event_time bigint, group_id bigint, group_city string, group_country string, "
    "topics array<string>"
)


def _start(frames: DataFrame, on_batch: Callable[[DataFrame, int], None], progress: str, trigger: dict | None) -> StreamingQuery:
    writer = frames.writeStream.foreachBatch(on_batch).option("checkpointLocation", progress)
    return writer.trigger(**(trigger or EVERY_SECOND)).start()


def store_rsvps(frames: DataFrame, output: str, rejects: str, progress: str, trigger: dict | None = None) -> StreamingQuery:
    """Append decoded RSVPs to ``output`` and all other frames, with the reason, to ``rejects``."""

    def on_batch(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        write_batch(decode_rsvps(batch), output, batch_id)
        write_batch(frame_rejects(batch), rejects, batch_id)
        batch.unpersist()

    return _start(frames, on_batch, progress, trigger)


def store_decoded(
    frames: DataFrame,
    output: str,
    rejects: str,
    progress: str,
    text: Decoder = rsvp_from_json,
    binary: Decoder = rsvp_from_utf8,
    trigger: dict | None = None,
) -> StreamingQuery:
    """Append what the caller's decoders read to ``output`` and all other frames, with the reason, to ``rejects``.

    Stored rows carry the frame's number, time of arrival and ``source``
    (text or binary).  Both decoders return structs with the same fields.
    """

    def on_batch(batch: DataFrame, batch_id: int) -> None:
        decoded = with_decoded(batch, text, binary).persist()
        source = F.when(F.col("text").isNotNull(), "text").otherwise("binary").alias("source")
        kept = decoded.where("reject_reason IS NULL").select("seq", "received_at", source, "decoded.*").drop("reason")
        write_batch(kept, output, batch_id)
        rejected = decoded.where("reject_reason IS NOT NULL")
        write_batch(rejected.select("seq", "received_at", F.col("reject_reason").alias("reason")), rejects, batch_id)
        decoded.unpersist()

    return _start(frames, on_batch, progress, trigger)


def announce_full_events(
    spark: SparkSession, frames: DataFrame, output: str, state: str, progress: str, capacity: int = CAPACITY, trigger: dict | None = None
) -> StreamingQuery:
    """Append each event to ``output`` once, in the batch in which its headcount first reaches ``capacity``.

    The state holds the current answers and every event's headcount, and a
    batch rewrites only the parts of it that its answers touch.
    """
    answers = KeyedState(spark, f"{state}/answers", STANDING, "rsvp_id")
    events = KeyedState(spark, f"{state}/events", HEADCOUNTS, "event_id")

    def on_batch(batch: DataFrame, batch_id: int) -> None:
        fresh = answers_with_places(batch).persist()
        standing = answers.before(batch_id, fresh)
        changes = headcount_changes(fresh, standing).persist()
        known = events.before(batch_id, changes)
        full = first_full(changes, capacity, known).persist()
        write_batch(full, output, batch_id)

        held = standing.columns
        newest = standing.unionByName(fresh.select(*held)).groupBy("rsvp_id").agg(F.max(F.struct(*held[1:])).alias("a"))
        answers.save(newest.select("rsvp_id", "a.*"), batch_id)
        moved = changes.select("event_id", F.col("change").alias("headcount"), F.lit(False).alias("announced"))
        told = full.select("event_id", F.lit(0).cast("bigint").alias("headcount"), F.lit(True).alias("announced"))
        counts = known.unionByName(moved).unionByName(told).groupBy("event_id")
        events.save(counts.agg(F.sum("headcount").alias("headcount"), F.max("announced").alias("announced")), batch_id)
        for held_rows in (fresh, changes, full):
            held_rows.unpersist()

    return _start(frames, on_batch, progress, trigger)


def current_answers(spark: SparkSession, root: str) -> KeyedState:
    """The table that ``merge_answers`` keeps: one row for each RSVP."""
    return KeyedState(spark, root, ANSWERS, "rsvp_id")


def merge_answers(spark: SparkSession, frames: DataFrame, root: str, progress: str, trigger: dict | None = None) -> StreamingQuery:
    """Merge each batch into the table of current answers; an older answer never replaces a newer one."""
    table = current_answers(spark, root)

    def on_batch(batch: DataFrame, batch_id: int) -> None:
        fresh = decode_rsvps(batch).persist()
        table.save(latest_answers(table.before(batch_id, fresh).unionByName(fresh)), batch_id)
        fresh.unpersist()

    return _start(frames, on_batch, progress, trigger)


def count_answers(
    spark: SparkSession,
    frames: DataFrame,
    output: str,
    state: str,
    progress: str,
    window_ms: int = 600_000,
    late_ms: int = 3_600_000,
    trigger: dict | None = None,
) -> StreamingQuery:
    """Append each batch's answers per window of answer time; their sum is the count.

    An answer over ``late_ms`` below the largest time before it is dropped.
    The state holds the answers that a repeated message could still be on
    time for, and so does not grow with the feed.
    """
    seen = StateTable(spark, state, "rsvp_id bigint, mtime bigint")

    def on_batch(batch: DataFrame, batch_id: int) -> None:
        rows = decode_rsvps(batch).where("mtime IS NOT NULL").select("seq", "rsvp_id", "mtime", "response").persist()
        before = seen.before(batch_id)
        # The newest answer never leaves the state, so it also holds the largest time.
        largest = before.agg(F.max("mtime")).first()[0]
        flagged = with_running_max_before(rows, [], "seq", "mtime", seq_block(), "largest")
        allowed = F.greatest("largest", F.lit(largest).cast("bigint")) - late_ms
        fresh = distinct_answers(flagged.where(F.coalesce(F.col("mtime") >= allowed, F.lit(True))), ["response"])
        fresh = fresh.join(before, ["rsvp_id", "mtime"], "left_anti").persist()
        window = bucket_start(F.col("mtime"), window_ms).alias("window_start")
        write_batch(fresh.groupBy(window, "response").agg(F.count(F.lit(1)).alias("n")), output, batch_id)
        known = before.unionByName(fresh.select("rsvp_id", "mtime"))
        newest = known.agg(F.max("mtime")).first()[0]
        seen.save(known.where(F.col("mtime") >= F.lit(newest).cast("bigint") - late_ms), batch_id)
        fresh.unpersist()
        rows.unpersist()

    return _start(frames, on_batch, progress, trigger)


def preview_messages(
    frames: DataFrame, show: Callable[[DataFrame, int], None], progress: str, rows: int = 10, trigger: dict | None = None
) -> StreamingQuery:
    """Pass the first ``rows`` text messages of each batch to ``show``."""

    def on_batch(batch: DataFrame, batch_id: int) -> None:
        show(text_preset(batch).orderBy("seq").limit(rows).select("seq", "text"), batch_id)

    return _start(frames, on_batch, progress, trigger)
