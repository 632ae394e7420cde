"""Binary token files with patched frame-of-reference blocks.

A file holds the ids of many documents as one sequence, cut into blocks of
``BLOCK`` ids.  A block stores its smallest id, all others as distances from
it in a bit width that fits ``PERCENTILE`` percent of them, and the rest as
exceptions: their positions and full distances.  Behind the blocks stand the
place of every block, the documents' keys and their lengths, and a fixed tail
that says where those begin:

    blocks | block places | keys | key is known | lengths | counts, MAGIC
"""

from __future__ import annotations

import struct
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from tokenizers import Tokenizer

from logfold.llm.batches import slices
from logfold.llm.files import create, open_input
from logfold.llm.pieces import PieceEncoder

MAGIC = b"PFORIDS1"
BLOCK = 4096
PERCENTILE = 95
_HEAD = struct.Struct("<IBHH")
_TAIL = struct.Struct("<QQQ8s")


def pack_block(ids: np.ndarray) -> bytes:
    """One block of at most ``BLOCK`` ids."""
    lowest = int(ids.min())
    distance = (ids - np.uint32(lowest)).astype("<u4")
    width = int(np.partition(distance, k := (len(ids) - 1) * PERCENTILE // 100)[k]).bit_length()
    odd = np.flatnonzero(distance >> np.uint32(width)) if width < 32 else np.zeros(0, int)
    bits = np.unpackbits(distance.view(np.uint8).reshape(-1, 4), axis=1, bitorder="little")[:, :width]
    packed = np.packbits(bits, bitorder="little").tobytes()
    exceptions = odd.astype("<u2").tobytes() + distance[odd].tobytes()
    return _HEAD.pack(lowest, width, len(ids), len(odd)) + packed + exceptions


def unpack_block(data: bytes) -> np.ndarray:
    """The ids of one block."""
    lowest, width, count, odd = _HEAD.unpack_from(data)
    at = _HEAD.size + (count * width + 7) // 8
    bits = np.zeros((count, 32), np.uint8)
    packed = np.frombuffer(data, np.uint8, at - _HEAD.size, _HEAD.size)
    bits[:, :width] = np.unpackbits(packed, count=count * width, bitorder="little").reshape(count, width)
    distance = np.packbits(bits, axis=1, bitorder="little").reshape(-1).view("<u4")
    if odd:
        distance[np.frombuffer(data, "<u2", odd, at)] = np.frombuffer(data, "<u4", odd, at + 2 * odd)
    return distance + np.uint32(lowest)


class TokenWriter:
    """Writes documents to one file, block by block."""

    def __init__(self, stream):
        self.stream = stream
        self.waiting: list[np.ndarray] = []
        self.ready = 0
        self.places, self.at = [], 0
        self.keys, self.known, self.lengths = [], [], []

    def add(self, keys: list[int | None], lengths: np.ndarray, ids: np.ndarray) -> None:
        """Append documents whose ids stand behind each other."""
        self.keys.append(np.array([k or 0 for k in keys], "<i8"))
        self.known.append(np.array([k is not None for k in keys], np.uint8))
        self.lengths.append(lengths.astype("<u4"))
        self.waiting.append(ids)
        self.ready += len(ids)
        if self.ready >= BLOCK:
            self._write(self.ready - self.ready % BLOCK)

    def _write(self, count: int) -> None:
        ids = np.concatenate(self.waiting)
        for start in range(0, count, BLOCK):
            block = pack_block(ids[start : min(start + BLOCK, count)])
            self.places.append(self.at)
            self.at += len(block)
            self.stream.write(block)
        self.waiting, self.ready = [ids[count:]], len(ids) - count

    def close(self) -> tuple[int, int]:
        """Write the rest and the tables; returns the numbers of documents and ids."""
        if self.ready:
            self._write(self.ready)
        lengths = np.concatenate(self.lengths) if self.lengths else np.zeros(0, "<u4")
        self.stream.write(np.array([*self.places, self.at], "<u8").tobytes())
        for table in (self.keys, self.known, [lengths]):
            self.stream.write(b"".join(x.tobytes() for x in table))
        self.stream.write(_TAIL.pack(len(self.places), len(lengths), self.at, MAGIC))
        self.stream.close()
        return len(lengths), int(lengths.sum(dtype=np.int64))


def read_documents(stream, at_once: int = 1 << 20) -> Iterator[tuple[int | None, np.ndarray]]:
    """Key and ids of each document of a file, reading about ``at_once`` ids at a time."""
    size = stream.size()
    blocks, documents, start, magic = _TAIL.unpack(stream.read_at(_TAIL.size, size - _TAIL.size))
    if magic != MAGIC:
        raise ValueError("not a token file")
    tables = stream.read_at(size - _TAIL.size - start, start)
    places = np.frombuffer(tables, "<u8", blocks + 1)
    keys = np.frombuffer(tables, "<i8", documents, places.nbytes)
    known = np.frombuffer(tables, np.uint8, documents, places.nbytes + keys.nbytes)
    lengths = np.frombuffer(tables, "<u4", documents, places.nbytes + keys.nbytes + known.nbytes)
    ids, block = np.zeros(0, np.uint32), 0
    for key, valid, length in zip(keys.tolist(), known.tolist(), lengths.tolist()):
        if length > len(ids):
            need = block + max(1, -(-(max(length, at_once) - len(ids)) // BLOCK))
            last = min(blocks, need)
            data = stream.read_at(int(places[last] - places[block]), int(places[block]))
            cuts = (places[block : last + 1] - places[block]).tolist()
            ids = np.concatenate([ids, *(unpack_block(data[a:b]) for a, b in zip(cuts, cuts[1:]))])
            block = last
        yield (key if valid else None), ids[:length]
        ids = ids[length:]


def byte_letters() -> dict[int, str]:
    """The printable character that byte-level vocabularies write for each byte.

    Visible Latin-1 characters stand for themselves, all others for the
    characters from 256 on, in order.
    """
    visible = {*range(33, 127), *range(161, 173), *range(174, 256)}
    hidden = [b for b in range(256) if b not in visible]
    return {b: chr(256 + hidden.index(b)) if b not in visible else chr(b) for b in range(256)}


def tokenizer_pieces(definition: str) -> PieceEncoder:
    """Piece encoder for a byte-level tokenizer of the ``tokenizers`` library, given as its JSON."""
    tokenizer = Tokenizer.from_str(definition)
    tokenizer.encode_special_tokens = True
    model, letters = tokenizer.model, byte_letters()

    def encode_pieces(pieces: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        out: list[list[int]] = []
        mixed: list[int] = []
        for i, piece in enumerate(pieces):
            # Letters, with a space before them or not, are one word, which the model takes as it is.
            if piece.isalpha() or piece[:1] == b" " and piece[1:].decode().isalpha():
                out.append([t.id for t in model.tokenize(piece.decode("latin-1").translate(letters))])
            else:
                out.append([])
                mixed.append(i)
        for start in range(0, len(mixed), 1024):
            some = mixed[start : start + 1024]
            encoded = tokenizer.encode_batch_fast([pieces[i].decode() for i in some], add_special_tokens=False)
            for i, each in zip(some, encoded):
                out[i] = each.ids
        return np.fromiter(chain.from_iterable(out), np.uint32), np.fromiter(map(len, out), np.int64, len(out))

    return PieceEncoder(encode_pieces)


WRITTEN = "path string, lowest bigint, documents bigint, ids bigint"
READ = T.StructType(
    [T.StructField("doc_id", T.LongType()), T.StructField("start", T.LongType()), T.StructField("token_bytes", T.BinaryType())]
)
_encoders: dict[str, PieceEncoder] = {}


def write_token_files(
    spark: SparkSession, df: DataFrame, folder: str, tokenizer: str, end_id: int, key: str = "doc_id", text: str = "text"
) -> DataFrame:
    """Write the ids of all whole texts in ascending ``key`` order, one file for each part of the range.

    ``tokenizer`` is the JSON definition of a byte-level tokenizer; ``end_id``
    closes every document, also a null or empty one.  Null keys come first.
    Returns the list of files with their number of documents and ids and
    their place in the whole sequence, stored beside them.
    """

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if tokenizer not in _encoders:
            _encoders[tokenizer] = tokenizer_pieces(tokenizer)
        writer = path = lowest = None
        for batch in batches:
            for part in slices(batch, "text"):
                if writer is None:
                    path, stream = create(f"{folder}/tokens", ".pfor")
                    writer, lowest = TokenWriter(stream), part.column(0)[0].as_py()
                ids, offsets = _encoders[tokenizer].encode(part.column(1))
                closed = np.insert(ids, offsets[1:], end_id)
                writer.add(part.column(0).to_pylist(), np.diff(offsets) + 1, closed)
        if writer is not None:
            documents, ids = writer.close()
            yield pa.RecordBatch.from_pydict({"path": [path], "lowest": pa.array([lowest], pa.int64()), "documents": [documents], "ids": [ids]})

    rows = df.select(F.col(key).cast("bigint").alias("key"), F.col(text).alias("text"))
    rows.repartitionByRange("key").sortWithinPartitions("key").mapInArrow(write, WRITTEN).write.parquet(f"{folder}/written")
    # One row for each file: small enough for a single window.
    before = Window.orderBy(F.col("lowest").asc_nulls_first(), "path").rowsBetween(Window.unboundedPreceding, -1)
    files = spark.read.parquet(f"{folder}/written")
    files.withColumn("start", F.coalesce(F.sum("ids").over(before), F.lit(0))).write.parquet(f"{folder}/files")
    return spark.read.parquet(f"{folder}/files")


def read_token_files(files: DataFrame) -> DataFrame:
    """Every document of the listed files: key, ids before it and its own ids as little-endian 32-bit bytes."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, start in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                rows, size = [], 0
                with open_input(path) as stream:
                    for key, ids in read_documents(stream):
                        rows.append((key, start, ids.tobytes()))
                        start, size = start + len(ids), size + len(ids)
                        if size > 1 << 20:
                            yield _batch(rows)
                            rows, size = [], 0
                if rows:
                    yield _batch(rows)

    # A fixed number of partitions keeps the short list of files from being read by a single task.
    spread = files.select("path", "start").repartition(max(1, files.count()))
    return spread.mapInArrow(read, READ)


def _batch(rows: list[tuple]) -> pa.RecordBatch:
    keys, starts, ids = zip(*rows)
    arrays = [pa.array(keys, pa.int64()), pa.array(starts, pa.int64()), pa.array(ids, pa.binary())]
    return pa.RecordBatch.from_arrays(arrays, READ.names)
