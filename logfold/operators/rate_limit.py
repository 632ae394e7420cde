"""Replay of requests against a sliding limit per key.

Whether a request is allowed depends on those allowed before it, so a key's
requests are replayed in order.  Three things keep that parallel and small:

* requests of equal time are counted together first, so a busy key costs one
  row per moment at which it was active, however many requests it sent;
* after a pause of a full span nothing counts any more, so a key's time line
  is cut there and the pieces are replayed by different tasks;
* pieces with no more requests than the limit cannot be blocked and are left
  out.

A task streams through its pieces in order and remembers no more than
``limit`` moments, and while a piece is blocked it skips to the next moment at
which a request can pass.
"""

from __future__ import annotations

from collections import deque
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logfold.operators.sessions import sessionize


class SlidingLimit:
    """Allows ``limit`` requests within any ``span`` and counts those it blocks."""

    def __init__(self, limit: int, span: int):
        self.limit, self.span = limit, span
        self.allowed: deque[tuple[int, int]] = deque()
        self.used = self.blocked = 0
        self.first: int | None = None

    def _block(self, time: int, count: int) -> None:
        self.blocked += count
        self.first = time if self.first is None else self.first

    def replay(self, times: np.ndarray, counts: np.ndarray) -> None:
        """Requests in ascending order of time, ``counts[i]`` of them at ``times[i]``."""
        before = np.concatenate([[0], np.cumsum(counts)])
        at = 0
        while at < len(times):
            time = int(times[at])
            while self.allowed and self.allowed[0][0] <= time - self.span:
                self.used -= self.allowed.popleft()[1]
            room = self.limit - self.used
            if room == 0:
                reopened = at + int(np.searchsorted(times[at:], self.allowed[0][0] + self.span))
                self._block(time, int(before[reopened] - before[at]))
                at = reopened
                continue
            count = int(counts[at])
            self.allowed.append((time, min(room, count)))
            self.used += min(room, count)
            if count > room:
                self._block(time, count - room)
            at += 1


def blocked_by_rate_limit(requests: DataFrame, key: str, time: str, limit: int, span: int) -> DataFrame:
    """``key, n_requests, n_blocked, first_blocked`` of every key with a blocked request.

    ``requests`` has one row per key and whole-number ``time`` with their
    number in ``n``; it is read several times.  A request is allowed if fewer
    than ``limit`` allowed ones of its key lie less than ``span`` before it.
    """
    if limit < 1:
        raise ValueError("limit must be at least 1")
    pieces = sessionize(requests.select(key, time, "n"), [key], time, timeout_ms=span - 1, out_col="piece")
    crowded = pieces.groupBy(key, "piece").agg(F.sum("n").alias("total")).where(F.col("total") > limit)
    in_order = (
        pieces.join(crowded, [key, "piece"], "leftsemi")
        .select(F.col(key).alias("key"), "piece", F.col(time).alias("time"), "n")
        .repartition("key", "piece")
        .sortWithinPartitions("key", "piece", "time")
    )

    def replay(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, state = None, SlidingLimit(limit, span)
        for batch in batches:
            keys, numbers = batch.column("key").to_pylist(), batch.column("piece").to_numpy()
            times, counts = batch.column("time").to_numpy(), batch.column("n").to_numpy()
            same = np.array([a == b for a, b in zip(keys, keys[1:])], bool) & (numbers[1:] == numbers[:-1])
            cuts = [0, *(np.flatnonzero(~same) + 1).tolist(), len(keys)]
            finished = []
            for start, stop in zip(cuts, cuts[1:]):
                if start == stop:
                    continue
                if (keys[start], numbers[start]) != current:
                    finished.append((current, state))
                    current, state = (keys[start], numbers[start]), SlidingLimit(limit, span)
                state.replay(times[start:stop], counts[start:stop])
            yield report(finished)
        yield report([(current, state)])

    def report(finished: list) -> pa.RecordBatch:
        hit = [(piece[0], state.blocked, state.first) for piece, state in finished if state.blocked]
        return pa.RecordBatch.from_pydict({
            "key": pa.array([row[0] for row in hit], pa.string()),
            "blocked": pa.array([row[1] for row in hit], pa.int64()),
            "first": pa.array([row[2] for row in hit], pa.int64()),
        })

    found = in_order.mapInArrow(replay, "key string, blocked bigint, first bigint")
    blocked = found.groupBy(F.col("key").alias(key)).agg(
        F.sum("blocked").alias("n_blocked"), F.min("first").alias("first_blocked")
    )
    totals = requests.groupBy(key).agg(F.sum("n").alias("n_requests"))
    return totals.join(blocked, key).select(key, "n_requests", "n_blocked", "first_blocked")
