"""Web archives whose records are compressed one by one with a shared dictionary.

An archive is a WARC file in Zstandard frames.  A skippable frame at its head
holds a dictionary built from a sample of the records; every record is a
frame of its own, so a reader can start at any of them.
"""

from __future__ import annotations

import base64
import hashlib
import io
import struct
from collections.abc import Iterator
from urllib.parse import quote

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logfold.llm.batches import slices
from logfold.llm.files import create, open_input

SKIPPABLE = 0x184D2A5D
ID = "urn:record:"
END = b"\r\n\r\n"


def warc_record(key: int, url: str | None, payload: bytes, original: int | None, date: str) -> bytes:
    """A response record, or a revisit of the record ``original`` with the same payload."""
    digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http + payload if original is None else http
    head = [
        "WARC/1.1",
        f"WARC-Type: {'response' if original is None else 'revisit'}",
        f"WARC-Record-ID: <{ID}{key}>",
        f"WARC-Date: {date}",
        f"WARC-Target-URI: {quote(url or f'{ID}{key}', safe=':/?#[]@!$&()*+,;=%~')}",
        f"WARC-Payload-Digest: sha1:{digest}",
        "Content-Type: application/http; msgtype=response",
        f"Content-Length: {len(block)}",
    ]
    if original is not None:
        head.insert(4, f"WARC-Refers-To: <{ID}{original}>")
        head.insert(5, "WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest")
    return "\r\n".join(head).encode() + END + block + END


def build_dictionary(records: list[bytes], size: int = 1 << 16) -> bytes:
    """A dictionary of at most ``size`` bytes; records too few to train one become the dictionary themselves."""
    try:
        return zstandard.train_dictionary(size, records, k=1024, d=8).as_bytes()
    except (zstandard.ZstdError, ValueError):
        return b"".join(records)[-size:]


def _read_headers(stream) -> dict[str, str] | None:
    line = stream.readline()
    if not line:
        return None
    headers = {"": line.decode().strip()}
    while line := stream.readline().strip():
        name, _, value = line.decode().partition(":")
        headers[name.lower()] = value.strip()
    return headers


def read_records(stream) -> Iterator[tuple[int, int, str, str, int | None]]:
    """Key, payload size, payload digest, type and original of each record of an archive.

    Raises an error where a response's payload doesn't have its digest.
    """
    magic, size = struct.unpack("<II", stream.read(8))
    if magic != SKIPPABLE:
        raise ValueError("not an archive with a dictionary")
    dictionary = zstandard.ZstdCompressionDict(stream.read(size)) if size else None
    plain = zstandard.ZstdDecompressor(dict_data=dictionary).stream_reader(stream, read_across_frames=True)
    lines = io.BufferedReader(plain, 1 << 18)
    while (headers := _read_headers(lines)) is not None:
        block = lines.read(int(headers["content-length"]))
        lines.read(len(END))
        http, _, payload = block.partition(END)
        length = int(http.lower().rpartition(b"content-length:")[2])
        digest = headers["warc-payload-digest"].removeprefix("sha1:")
        if headers["warc-type"] == "response":
            if base64.b32encode(hashlib.sha1(payload).digest()).decode() != digest:
                raise ValueError(f"damaged record {headers['warc-record-id']}")
        number = lambda name: int(headers[name].strip("<>").removeprefix(ID)) if name in headers else None
        yield number("warc-record-id"), length, digest, headers["warc-type"], number("warc-refers-to")


def write_archives(
    spark: SparkSession, df: DataFrame, folder: str, key: str = "page_id", url: str = "url", payload: str = "html",
    smallest_revisit: int = 0, sample_rows: int = 1_000, sample_bytes: int = 1 << 15, date: str = "1970-01-01T00:00:00Z",
) -> DataFrame:
    """Write one record for each row and return the list of archives, stored beside them.

    Of rows with equal payloads of at least ``smallest_revisit`` bytes, the
    one with the largest key is kept in full and the others refer to it.  A
    null payload is an empty one; rows with a null key are left out, as a
    record needs an identity.  The dictionary comes from about
    ``sample_rows`` records, of which long ones add their first ``sample_bytes``.
    """
    data = F.coalesce(F.col(payload).cast("binary"), F.lit(b""))
    rows = df.where(F.col(key).isNotNull()).select(F.col(key).cast("bigint").alias("key"), F.col(url).alias("url"), data.alias("payload"))
    rows = rows.withColumn("digest", F.sha1("payload"))
    equal = rows.where(F.octet_length("payload") >= smallest_revisit).groupBy("digest")
    repeated = equal.agg(F.max("key").alias("original"), F.count("*").alias("times")).where("times > 1").drop("times")
    linked = rows.join(repeated, "digest", "left").select(
        "key", "url", "payload", F.when(F.col("original") != F.col("key"), F.col("original")).alias("original")
    )
    share = min(1.0, sample_rows / max(1, df.count()))
    chosen = F.pmod(F.xxhash64("key"), F.lit(1 << 40)) < int(share * (1 << 40))
    sample = rows.where(chosen).select("key", "url", F.substring("payload", 1, sample_bytes))
    dictionary = build_dictionary([warc_record(r[0], r[1], bytes(r[2]), None, date) for r in sample.collect()])

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        stream = path = None
        trained = zstandard.ZstdCompressionDict(dictionary) if dictionary else None
        compressor = zstandard.ZstdCompressor(level=3, dict_data=trained, write_checksum=True)
        for batch in batches:
            for part in slices(batch, "payload"):
                if stream is None:
                    path, stream = create(f"{folder}/archives", ".warc.zst")
                    stream.write(struct.pack("<II", SKIPPABLE, len(dictionary)) + dictionary)
                for row in zip(*(c.to_pylist() for c in part.columns)):
                    stream.write(compressor.compress(warc_record(*row, date)))
        if stream is not None:
            stream.close()
            yield pa.RecordBatch.from_pydict({"path": [path]})

    linked.mapInArrow(write, "path string").write.parquet(f"{folder}/files")
    return spark.read.parquet(f"{folder}/files")


def read_archives(files: DataFrame) -> DataFrame:
    """What the records of the listed archives say of themselves."""
    schema = "page_id bigint, payload_bytes bigint, payload_digest string, record_type string, refers_to bigint"
    types = [pa.int64(), pa.int64(), pa.string(), pa.string(), pa.int64()]
    names = [field.split()[0] for field in schema.split(", ")]

    def batch(rows: list[tuple]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], names)

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for paths in batches:
            for path in paths.column(0).to_pylist():
                rows = []
                with open_input(path) as stream:
                    for record in read_records(stream):
                        rows.append(record)
                        if len(rows) == 10_000:
                            yield batch(rows)
                            rows = []
                if rows:
                    yield batch(rows)

    # A fixed number of partitions keeps the short list of files from being read by a single task.
    return files.select("path").repartition(max(1, files.count())).mapInArrow(read, schema)
