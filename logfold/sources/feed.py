"""A live message feed as a stream.

The caller brings the client: a function that connects and yields messages.
One connection receives.  What it received is stored in a log folder before
the stream hears of it, and tasks read it from there, so a stop loses nothing
and only positions pass through the driver.  A batch takes all that is waiting,
in many files that tasks read side by side.  Clients that get many messages at
once can hand them on as Arrow batches, which are stored without a look at
each message.
"""

from __future__ import annotations

import time
import uuid
from collections.abc import Callable, Iterator
from datetime import datetime, timezone
from itertools import chain
from typing import NamedTuple

import pyarrow as pa
import pyarrow.parquet as pq
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.datasource import DataSource, DataSourceStreamReader, InputPartition

from logfold.config import scratch_path

FRAME_SCHEMA = "seq bigint, received_at timestamp, text string, data binary"
#: Messages that the receiving process holds at once; they become one file of the log.
FILE_MESSAGES = 10_000
_STORED = pa.schema([("seq", pa.int64()), ("received_at", pa.timestamp("us", "UTC")), ("text", pa.string()), ("data", pa.binary())])


class Frame(NamedTuple):
    """A message that brings its own number and time of arrival; both contents may be missing."""

    seq: int
    received_at: datetime
    text: str | None
    data: bytes | None


#: Gets the number of messages received so far and yields the next ones: text,
#: bytes, frames, Arrow batches with the columns of many frames, or ``None``
#: when nothing is waiting, which ends the batch.
Client = Callable[[int], Iterator[str | bytes | Frame | pa.RecordBatch | None]]


class Received:
    """Messages in the order in which they came, one by one or many at a time."""

    def __init__(self):
        self.count, self._tables, self._frames = 0, [], []

    def add(self, frame: Frame) -> None:
        self._frames.append(frame)
        self.count += 1

    def add_batch(self, batch: pa.RecordBatch) -> None:
        self._close()
        self._tables.append(pa.Table.from_batches([batch]).select(_STORED.names).cast(_STORED))
        self.count += batch.num_rows

    def _close(self) -> None:
        if self._frames:
            columns = [pa.array(column, field.type) for column, field in zip(zip(*self._frames), _STORED)]
            self._tables.append(pa.table(columns, _STORED))
            self._frames = []

    def table(self) -> pa.Table:
        self._close()
        return pa.concat_tables(self._tables)


class MessageLog:
    """Received messages in files, each named after the position of its first one."""

    def __init__(self, folder: str):
        self.folder = folder

    def _file(self, position: int) -> tuple[fs.FileSystem, str]:
        system, path = fs.FileSystem.from_uri(self.folder)
        return system, f"{path}/{position:020}.parquet"

    def read(self, position: int) -> pa.Table | None:
        system, path = self._file(position)
        if system.get_file_info(path).type == fs.FileType.NotFound:
            return None
        with system.open_input_file(path) as file:
            return pq.read_table(file)

    def count(self, position: int) -> int | None:
        """Number of messages in the file that starts at a position."""
        system, path = self._file(position)
        if system.get_file_info(path).type == fs.FileType.NotFound:
            return None
        with system.open_input_file(path) as file:
            return pq.read_metadata(file).num_rows

    def write(self, position: int, messages: pa.Table) -> None:
        """Store messages as one file; it appears whole or not at all."""
        system, path = self._file(position)
        folder = path.rsplit("/", 1)[0]
        unfinished = f"{folder}/_{uuid.uuid4().hex}"
        system.create_dir(folder, recursive=True)
        with system.open_output_stream(unfinished) as file:
            pq.write_table(messages, file)
        system.move(unfinished, path)


class Span(InputPartition):
    """Messages from one position up to another."""

    def __init__(self, start: int, end: int):
        self.start, self.end = start, end


def feed_stream(
    spark: SparkSession,
    connect: Client,
    attempts: int = 3,
    wait_s: float = 1.0,
    batch_messages: int = 1_000_000,
    log: str | None = None,
) -> DataFrame:
    """Messages of a feed as a stream of ``seq, received_at, text, data``.

    ``seq`` counts the messages from 0 unless they bring their own number.
    After an error the client connects again, at most ``attempts`` times in a
    row, before the stream fails.  A restarted stream that gets the same
    shared folder ``log`` repeats from there what it had received but not
    processed.  Without one it asks the client for it again.  Messages sent
    while disconnected come only if the client can go back to the position it
    is given.
    """
    log = log or scratch_path(spark, "feed")

    def receive(messages: Iterator | None, position: int, count: int) -> tuple[Received, Iterator | None]:
        received = Received()
        failures = 0
        while received.count < count:
            try:
                if messages is None:
                    messages = connect(position + received.count)
                message = next(messages, None)
            except Exception:
                failures += 1
                if failures >= attempts:
                    raise
                messages = None
                time.sleep(wait_s)
                continue
            if message is None:
                break
            failures = 0
            if isinstance(message, pa.RecordBatch):
                room = count - received.count
                received.add_batch(message.slice(0, room))
                if message.num_rows > room:
                    messages = chain([message.slice(room)], messages)
                continue
            if not isinstance(message, Frame):
                text, data = (message, None) if isinstance(message, str) else (None, bytes(message))
                message = Frame(position + received.count, datetime.now(timezone.utc), text, data)
            received.add(message)
        return received, messages

    class Reader(DataSourceStreamReader):
        position = messages = None

        def initialOffset(self) -> dict:
            return {"seq": 0}

        def latestOffset(self) -> dict:
            self.position = self.position or 0
            end = self.position + batch_messages
            while self.position < end:
                # Received before a stop, but not yet seen by the stream.
                stored = MessageLog(log).count(self.position)
                if stored is not None:
                    self.position += stored
                    continue
                wanted = min(FILE_MESSAGES, end - self.position)
                received, self.messages = receive(self.messages, self.position, wanted)
                if received.count:
                    MessageLog(log).write(self.position, received.table())
                    self.position += received.count
                if received.count < wanted:
                    break
            return {"seq": self.position}

        def partitions(self, start: dict, end: dict) -> list[Span]:
            # A restarted stream plans its last batch before it asks for new messages.
            if self.position is None:
                self.position = end["seq"]
            spans, position = [], start["seq"]
            while position < end["seq"]:
                following = position + (MessageLog(log).count(position) or end["seq"] - position)
                spans.append(Span(position, following))
                position = following
            return spans

        def read(self, partition: Span) -> Iterator[pa.RecordBatch]:
            position = partition.start
            while position < partition.end:
                stored = MessageLog(log).read(position)
                if stored is None:
                    received = receive(None, position, min(FILE_MESSAGES, partition.end - position))[0]
                    if not received.count:
                        raise RuntimeError(f"message {position} of the feed is neither stored nor sent again")
                    stored = received.table()
                yield from stored.to_batches()
                position += stored.num_rows

    class Feed(DataSource):
        @classmethod
        def name(cls) -> str:
            return "message_feed"

        def schema(self) -> str:
            return FRAME_SCHEMA

        def streamReader(self, schema) -> Reader:
            return Reader()

    spark.dataSource.register(Feed)
    return spark.readStream.format("message_feed").load()
