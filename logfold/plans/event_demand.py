"""Which events fill up, and which events share their attendees."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from logfold.functions.rsvp import with_decoded
from logfold.operators.ordered import with_running_max_before, with_running_sum
from logfold.operators.overlap import both_ways, count_shared
from logfold.plans.feed import rsvp_latest_upsert, seq_block
from logfold.sources import tables
from logfold.sources.sinks import stored

CAPACITY = 50
#: Current answers as the alerts carry them from batch to batch.
STANDING = "rsvp_id bigint, mtime bigint, seq bigint, event_id string, places bigint"
HEADCOUNTS = "event_id string, headcount bigint, announced boolean"


def answers_with_places(frames: DataFrame) -> DataFrame:
    """``seq, received_at`` and the answer of each decoded frame; ``places`` is what it takes up at its event.

    An answer without a time counts as older than all others.
    """
    rows = with_decoded(frames).where(F.col("reject_reason").isNull()).select("seq", "received_at", "decoded.*")
    coming = (F.col("response") == "yes") & F.col("event_id").isNotNull()
    return rows.select(
        "seq", "received_at", "rsvp_id",
        F.coalesce("mtime", F.lit(-(1 << 63))).alias("mtime"), "event_id",
        F.when(coming, 1 + F.coalesce(F.col("guests").cast("bigint"), F.lit(0))).otherwise(F.lit(0)).alias("places"),
    )


def headcount_changes(answers: DataFrame, standing: DataFrame | None = None) -> DataFrame:
    """``event_id, seq, received_at, change`` for every answer that changes an event's headcount.

    An answer counts if no earlier one of its RSVP is newer; it then takes the
    place of the one that stood, which may have been for another event.
    ``standing`` holds the answers that stood before all of ``answers``.
    """
    rows = answers.withColumn("fresh", F.lit(True))
    if standing is not None:
        rows = rows.unionByName(standing.withColumn("fresh", F.lit(False)), allowMissingColumns=True)
    answer = F.struct("mtime", "seq", "event_id", "places")
    rows = with_running_max_before(rows.withColumn("answer", answer), ["rsvp_id"], "seq", "answer", seq_block(), "old")
    current = rows.where("fresh").where(F.col("old").isNull() | (F.col("answer") > F.col("old")))
    leaves = F.struct(F.col("old.event_id").alias("event_id"), (-F.col("old.places")).alias("change"))
    joins = F.struct("event_id", F.col("places").alias("change"))
    moves = current.select("seq", "received_at", F.explode(F.array(leaves, joins)).alias("move"))
    # Leaving and joining one event is a single change.
    changes = moves.where("move.change <> 0").groupBy("move.event_id", "seq").agg(
        F.first("received_at").alias("received_at"), F.sum("move.change").alias("change")
    )
    return changes.where("change <> 0")


def first_full(changes: DataFrame, capacity: int, known: DataFrame | None = None) -> DataFrame:
    """The first moment at which each event reaches ``capacity``, events announced in ``known`` left out."""
    running = with_running_sum(changes, ["event_id"], "seq", "change", seq_block(), "headcount")
    if known is not None:
        running = running.join(known.withColumnRenamed("headcount", "before"), "event_id", "left")
        running = running.where(~F.coalesce("announced", F.lit(False)))
        running = running.withColumn("headcount", F.col("headcount") + F.coalesce("before", F.lit(0)))
    full = running.where(F.col("headcount") >= capacity).groupBy("event_id")
    return full.agg(F.min(F.struct("seq", "received_at", "headcount")).alias("at")).select("event_id", "at.*")


def stream_event_full_alerts_batch(spark: SparkSession, data_dir: str, capacity: int = CAPACITY) -> DataFrame:
    """Each event that reaches its capacity, with the frame after which it first did."""
    return first_full(headcount_changes(answers_with_places(tables.feed_frames(spark, data_dir))), capacity)


def similar_events(attendance: DataFrame, count: int = 10) -> DataFrame:
    """For each event the ``count`` others that share most of their attendees with it.

    ``attendance`` holds each ``event_id, member_id`` once and is read several
    times.  ``score`` is the number of common attendees over that of either.
    Events with the very same attendees are compared with the rest only once:
    the first of them stands for all, so a member who signs up for everything
    alone does not make a pair of every two events.
    """
    # Two sums over hashed members tell sets apart, whatever the order of their rows.
    sums = [F.sum(F.xxhash64("member_id", F.lit(i)).cast("decimal(38,0)")).alias(f"sum{i}") for i in (0, 1)]
    same = ["n", "sum0", "sum1"]
    events = stored(attendance.groupBy("event_id").agg(F.count(F.lit(1)).alias("n"), *sums), "events")
    kinds = events.groupBy(*same).agg(F.min("event_id").alias("kind"))
    members = events.join(kinds, same).select("event_id", "kind", "n")
    sizes = kinds.select("kind", "n")

    compared = attendance.join(kinds, attendance["event_id"] == kinds["kind"], "leftsemi")
    pairs = both_ways(count_shared(compared, ["member_id"], "event_id"), "event_id")
    pairs = pairs.select(F.col("event_id").alias("kind"), F.col("other").alias("other_kind"), "n_both")
    pairs = pairs.join(sizes, "kind").join(sizes.select(F.col("kind").alias("other_kind"), F.col("n").alias("n_other")), "other_kind")
    score = F.col("n_both") / (F.col("n") + F.col("n_other") - F.col("n_both"))
    pairs = pairs.select("kind", "other_kind", "n_both", score.alias("score"))
    # One more than asked for, as an event may find itself among those of its kind.
    pairs = pairs.unionByName(sizes.select("kind", F.col("kind").alias("other_kind"), F.col("n").alias("n_both"), F.lit(1.0).alias("score")))

    def best(rows: DataFrame, of: str, other: str, limit: int) -> DataFrame:
        order = Window.partitionBy(of).orderBy(F.desc("score"), F.desc("n_both"), other)
        return rows.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= limit)

    first = Window.partitionBy("kind").orderBy("event_id")
    named = members.withColumn("place", F.row_number().over(first)).where(F.col("place") <= count + 1)
    named = named.select(F.col("kind").alias("other_kind"), F.col("event_id").alias("other_event_id"))
    near = best(pairs, "kind", "other_kind", count + 1).drop("rank").join(named, "other_kind")
    near = best(near, "kind", "other_event_id", count + 1).drop("rank", "other_kind")
    others = members.select("event_id", "kind").join(near, "kind").where(F.col("event_id") != F.col("other_event_id"))
    return best(others, "event_id", "other_event_id", count).select("event_id", "rank", "other_event_id", "n_both", "score")


def related_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Events to recommend to the attendees of each event."""
    coming = rsvp_latest_upsert(spark, data_dir).where("response = 'yes' AND event_id IS NOT NULL AND member_id IS NOT NULL")
    return similar_events(stored(coming.select("event_id", "member_id").distinct(), "attendance"))
