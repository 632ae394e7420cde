"""Pack tokenized documents into sequences of one length with almost no gaps.

Only lengths matter for packing, and there are no more lengths than tokens in
a sequence.  So the driver plans with the number of pieces of each length: it
finds *patterns*, lengths that fill a sequence together, and how often each is
used.  The plan stays small however many documents there are.  Tasks then look
up the place of their own pieces in it; no piece is moved.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from logfold.llm.batches import slices
from logfold.llm.token_files import tokenizer_pieces

PIECES = (
    "key bigint, piece int, start bigint, length bigint, tokens binary, task int, place bigint"
)
#: Room for the number of a piece among those of its length in a lookup key.
RANK_BITS = 48
_encoders: dict = {}


class LengthIndex:
    """Available lengths, and which sums two of them form."""

    def __init__(self, counts: np.ndarray):
        self.counts = counts.astype(np.int64)
        size = len(counts)
        here = np.flatnonzero(self.counts)
        self.pairs = np.zeros(2 * size, np.int64)
        for length in here:
            self.pairs[length + here] += 1
        self.pairs[2 * here] += 1
        # Every pair of different lengths was met from both sides, so a pair of equal ones counts twice as well.
        self.pairs //= 2
        self.pairs[2 * here[self.counts[here] == 1]] -= 1

    def take(self, length: int, times: int = 1) -> None:
        before = self.counts[length]
        self.counts[length] -= times
        if before >= 2 > self.counts[length]:
            self.pairs[2 * length] -= 1
        if not self.counts[length]:
            self.pairs[length + np.flatnonzero(self.counts)] -= 1

    def give_back(self, length: int) -> None:
        if not self.counts[length]:
            self.pairs[length + np.flatnonzero(self.counts)] += 1
        self.counts[length] += 1
        if self.counts[length] == 2:
            self.pairs[2 * length] += 1

    def largest(self, limit: int) -> int:
        """The largest available length up to ``limit``, else 0."""
        here = np.flatnonzero(self.counts[: limit + 1])
        return int(here[-1]) if len(here) else 0

    def complement(self, gap: int) -> list[int]:
        """One, two or three available lengths that fill ``gap`` exactly, as few as possible."""
        if self.counts[gap]:
            return [gap]
        if self.pairs[gap]:
            return self._pair(gap)
        here = np.flatnonzero(self.counts[:gap])
        for first in here[self.pairs[gap - here] > 0][::-1].tolist():
            self.take(first)
            rest = self._pair(gap - first) if self.pairs[gap - first] else []
            self.give_back(first)
            if rest:
                return [first, *rest]
        return []

    def _pair(self, total: int) -> list[int]:
        """Two lengths with a given sum, those of which most are left."""
        here = np.flatnonzero(self.counts[:total])
        here = here[(self.counts[total - here] > 0) & ((2 * here != total) | (self.counts[here] > 1))]
        one = int(here[np.argmax(np.minimum(self.counts[here], self.counts[total - here]))])
        return [one, total - one]


def plan_patterns(counts: np.ndarray, capacity: int) -> list[tuple[list[int], int]]:
    """Patterns of lengths with their number of uses; ``counts[i]`` is the number of pieces of length ``i``.

    A sequence starts with the largest piece left.  If one, two or three
    others fill the gap exactly they close it, else the largest that fits is
    added and the smaller gap is tried.  A pattern is used as long as all its
    lengths last, so there are few more patterns than lengths.
    """
    index = LengthIndex(counts)
    patterns = []
    while largest := index.largest(capacity):
        index.take(largest)
        pattern, gap = [largest], capacity - largest
        while gap:
            added = index.complement(gap) or [index.largest(gap)]
            if not added[0]:
                break
            for length in added:
                index.take(length)
            pattern += added
            gap -= sum(added)
        uses = Counter(pattern)
        more = min(int(index.counts[length]) // n for length, n in uses.items())
        for length, n in uses.items() if more else ():
            index.take(length, n * more)
        patterns.append((pattern, more + 1))
    return patterns


def cut_documents(
    df: DataFrame, folder: str, tokenizer: str, end_id: int, capacity: int = 2048, key: str = "doc_id", text: str = "text"
) -> DataFrame:
    """Token ids of all whole texts, cut where a document is longer than ``capacity``; stored in ``folder``.

    ``end_id`` closes every document, also a null or empty one.  Of a long
    document the first piece takes what the full ones leave.  ``start`` is the
    number of the document's ids before a piece, ``tokens`` holds its ids as
    little-endian unsigned 32-bit integers; ``task`` and ``place`` number the
    pieces of each length.  Equal rows and equal keys are documents of their
    own; a null key stays null.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if tokenizer not in _encoders:
            _encoders[tokenizer] = tokenizer_pieces(tokenizer)
        task = TaskContext.get().partitionId()
        seen = np.zeros(capacity + 1, np.int64)
        for batch in batches:
            for part in slices(batch, "text"):
                ids, offsets = _encoders[tokenizer].encode(part.column(1))
                ids = np.insert(ids, offsets[1:], end_id).astype("<u4")
                sizes = np.diff(offsets) + 1
                pieces = -(-sizes // capacity)
                row = np.repeat(np.arange(len(sizes)), pieces)
                number = np.arange(len(row)) - np.repeat(np.cumsum(pieces) - pieces, pieces)
                first = sizes - (pieces - 1) * capacity
                length = np.where(number == 0, first[row], capacity)
                start = np.where(number == 0, 0, first[row] + (number - 1) * capacity)
                place = np.empty(len(row), np.int64)
                order = np.argsort(length, kind="stable")
                lengths, begins, counts = np.unique(length[order], return_index=True, return_counts=True)
                place[order] = np.arange(len(row)) - np.repeat(begins, counts) + np.repeat(seen[lengths], counts)
                seen[lengths] += counts
                ends = np.concatenate([[0], np.cumsum(length)]) * 4
                tokens = pa.Array.from_buffers(
                    pa.binary(), len(row), [None, pa.py_buffer(ends.astype(np.int32)), pa.py_buffer(ids)]
                )
                yield pa.RecordBatch.from_arrays(
                    [part.column(0).take(pa.array(row)), pa.array(number, pa.int32()), pa.array(start), pa.array(length),
                     tokens, pa.array(np.full(len(row), task, np.int32)), pa.array(place)],
                    ["key", "piece", "start", "length", "tokens", "task", "place"],
                )

    rows = df.select(F.col(key).cast("bigint").alias("key"), F.col(text).cast("string").alias("text"))
    rows.mapInArrow(run, PIECES).write.parquet(folder)
    return df.sparkSession.read.schema(PIECES).parquet(folder)


def place_pieces(pieces: DataFrame, capacity: int = 2048) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to pieces from ``cut_documents``; ``task`` and ``place`` go.

    Every sequence is filled from 0 without gaps between its pieces.  Other
    columns of ``pieces`` may be left out or added before.
    """
    held = pieces.groupBy("task", "length").agg(F.count("*").alias("held"))
    before = Window.partitionBy("length").orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    ranks = held.select("task", "length", F.coalesce(F.sum("held").over(before), F.lit(0)).alias("before"))
    counts = np.zeros(capacity + 1, np.int64)
    for length, n in held.groupBy("length").agg(F.sum("held")).collect():
        counts[length] = n

    slots, used, sequence = [], np.zeros(capacity + 1, np.int64), 0
    for pattern, times in plan_patterns(counts, capacity):
        offset = 0
        for length in pattern:
            slots.append(((length << RANK_BITS) + int(used[length]), sequence, offset))
            used[length] += times
            offset += length
        sequence += times
    slots = np.array(sorted(slots), np.int64).reshape(-1, 3)

    kept = [c for c in pieces.columns if c not in ("task", "place")]
    ranked = pieces.join(ranks, ["task", "length"]).select(*kept, (F.col("before") + F.col("place")).alias("rank"))

    def look_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            wanted = (batch.column("length").to_numpy() << RANK_BITS) + batch.column("rank").to_numpy()
            slot = slots[np.searchsorted(slots[:, 0], wanted, "right") - 1]
            found = [pa.array(slot[:, 1] + wanted - slot[:, 0]), pa.array(slot[:, 2])]
            yield pa.RecordBatch.from_arrays(batch.columns[:-1] + found, [*kept, "sequence_id", "offset"])

    added = [T.StructField("sequence_id", T.LongType()), T.StructField("offset", T.LongType())]
    return ranked.mapInArrow(look_up, T.StructType([*ranked.schema.fields[:-1], *added]))


def packed_sequences(placed: DataFrame) -> DataFrame:
    """The ids of every sequence, from placed pieces that still hold their ``tokens``."""
    parts = F.array_sort(F.collect_list(F.struct("offset", "tokens")))
    joined = F.aggregate(parts, F.lit(b""), lambda before, part: F.concat(before, part["tokens"]))
    return placed.groupBy("sequence_id").agg(joined.alias("tokens"))
