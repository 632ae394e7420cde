"""MinHash fingerprints of documents, and near duplicates found with them.

Every shingle of words is a 32-bit number; a number of universal hash
functions permutes all of them at once in numpy, and the smallest value under
each makes the signature.  Bands of the signature bring candidates together
in Spark, where the Jaccard similarity of their shingles decides.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from logfold.config import scratch_path
from logfold.llm.batches import add_columns, per_text, slices
from logfold.llm.groups import connected_components, gather

PERMUTATIONS = 64
WORDS = 5
#: Hexadecimal digits of a signature value in a fingerprint.
DIGITS = 4
_SPACE = np.zeros(256, bool)
_SPACE[[32, *range(9, 14)]] = True
_BASE = 0x9E3779B97F4A7C15
_draw = np.random.default_rng(1)
_FACTORS = (_draw.integers(0, 1 << 31, PERMUTATIONS, np.uint32) << np.uint32(1)) + np.uint32(1)
_SHIFTS = _draw.integers(0, 1 << 32, PERMUTATIONS, np.uint32)


def shingles(texts: list[bytes], words: int = WORDS) -> tuple[np.ndarray, np.ndarray]:
    """A number for each run of ``words`` words, and the offsets between texts.

    A shorter text is one shingle as a whole; one without words has none.
    """
    data = np.frombuffer(b" " + b" ".join(texts) + b" ", np.uint8)
    begins = 1 + np.concatenate([[0], np.cumsum([len(t) + 1 for t in texts])]).astype(np.int64)
    space = _SPACE[data]
    edges = np.flatnonzero(space[1:] != space[:-1]) + 1
    starts, ends = edges[::2], edges[1::2]
    first = np.searchsorted(starts, begins)
    # The hash of a word is a difference of running sums, brought back to the first power.
    powers = np.cumprod(np.full(len(data), _BASE, np.uint64))
    inverse = np.cumprod(np.full(len(data), pow(_BASE, -1, 1 << 64), np.uint64))
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum((data + np.uint64(1)) * powers, dtype=np.uint64)])
    hashes = (sums[ends] - sums[starts]) * inverse[starts]
    hashes ^= hashes >> np.uint64(32)
    # Zeros behind every text keep a shingle from reading the next one.
    counts = np.diff(first)
    at = np.arange(len(starts)) + np.repeat(np.arange(len(counts)), counts) * words
    padded = np.zeros(len(starts) + words * (len(counts) + 1), np.uint64)
    padded[at] = hashes
    mixed = np.zeros(len(at), np.uint64)
    for i in range(words):
        mixed = (mixed ^ padded[at + i]) * np.array(0xBF58476D1CE4E5B9, np.uint64)
        mixed ^= mixed >> np.uint64(29)
    number = np.arange(len(at)) - np.repeat(first[:-1], counts)
    kept = number < np.repeat(np.maximum(counts - words + 1, 1), counts)
    return (mixed[kept] >> np.uint64(16)).astype(np.uint32), np.concatenate([[0], np.cumsum(kept)])[first]


def signatures(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Smallest value of each text (rows) under each permutation (columns)."""
    out = np.empty((PERMUTATIONS, len(offsets) - 1), np.uint32)
    for i in range(PERMUTATIONS):
        out[i] = per_text(np.minimum, values * _FACTORS[i] + _SHIFTS[i], offsets, 0xFFFFFFFF)
    return out.T


def fingerprints(texts: list[bytes]) -> np.ndarray:
    """The 16 lower bits of each value of the signatures; minima have zeros in front."""
    return (signatures(*shingles(texts)) & np.uint32(0xFFFF)).astype(">u2")


def _written(marks: np.ndarray) -> list[str]:
    raw = np.ascontiguousarray(marks).tobytes().hex()
    width = PERMUTATIONS * DIGITS
    return [raw[i : i + width] for i in range(0, len(raw), width)]


def likeness(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Share of equal values in two fingerprints, an estimate of the Jaccard similarity."""
    return (left == right).mean(axis=-1)


COMPARED = T.StructType(
    [
        T.StructField("n_chars", T.LongType()),
        T.StructField("edited_sha256", T.StringType()),
        T.StructField("fingerprint", T.StringType()),
        T.StructField("edited_fingerprint", T.StringType()),
        T.StructField("near_edited", T.DoubleType()),
        T.StructField("near_next", T.DoubleType()),
    ]
)


def with_next_in_order(df: DataFrame, key: str, ranges: int) -> DataFrame:
    """Deal rows over ranges of descending ``key``, each closed by the first row of the next.

    Adds ``range`` and ``closing``, true for the rows that only close a
    range.  The last range is closed by the very first row.
    """
    cuts = df.select(F.percentile_approx(key, [i / ranges for i in range(1, ranges)], 10_000)).first()[0] if ranges > 1 else []
    cuts = sorted(set(cuts or []))
    above = F.aggregate(F.array(*[F.lit(c) for c in cuts]).cast("array<bigint>"), F.lit(0), lambda n, c: n + (F.col(key) <= c).cast("int"))
    placed = df.withColumn("range", above)
    # One row for each range.
    heads = sorted(placed.groupBy("range").agg(F.max(key)).collect())
    if not heads:
        return placed.withColumn("closing", F.lit(False))
    closes = {head[1]: heads[i - 1][0] for i, head in enumerate(heads)}
    closed = F.create_map(*[F.lit(x) for pair in closes.items() for x in pair])[F.col(key)]
    both = F.array_compact(F.array(
        F.struct(F.col("range").alias("range"), F.lit(False).alias("closing")),
        F.when(closed.isNotNull(), F.struct(closed.alias("range"), F.lit(True).alias("closing"))),
    ))
    placed = placed.withColumn("__at", F.explode(both)).drop("range")
    return placed.select(*df.columns, "__at.range", "__at.closing")


def compare_with_edits(df: DataFrame, edit: Callable[[str, str], str], key: str = "doc_id", text: str = "text") -> DataFrame:
    """Fingerprint each text, an edited copy of it, and the text that follows in descending ``key``.

    ``edit`` gets a text and the following one and returns the edited text.
    ``near_edited`` and ``near_next`` say how alike the fingerprints are.  A
    null text is an empty one, and two texts without words are alike.  Rows
    with a null key are left out, as they have no place in the order.
    """
    spark = df.sparkSession
    rows = df.where(F.col(key).isNotNull()).select(F.col(key).cast("bigint").alias(key), F.coalesce(text, F.lit("")).alias("text"))
    ranges = int(spark.conf.get("spark.sql.shuffle.partitions"))
    ordered = with_next_in_order(rows, key, ranges).repartition(ranges, "range")
    ordered = ordered.sortWithinPartitions("range", "closing", F.desc(key))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting = None
        for batch in batches:
            for part in slices(batch, "text"):
                keys, texts, ranges, closing = (part.column(i).to_pylist() for i in range(4))
                if waiting is not None:
                    keys, texts, ranges, closing = ([a, *b] for a, b in zip(waiting, (keys, texts, ranges, closing)))
                waiting = keys[-1], texts[-1], ranges[-1], closing[-1]
                own = [i for i in range(len(keys) - 1) if not closing[i]]
                if own:
                    edited = [edit(texts[i], texts[i + 1]).encode() for i in own]
                    marks, changed = fingerprints([t.encode() for t in texts]), fingerprints(edited)
                    hashed = [sha256(t).hexdigest() for t in edited]
                    yield pa.RecordBatch.from_arrays(
                        [
                            pa.array([keys[i] for i in own], pa.int64()),
                            pa.array([len(texts[i]) for i in own], pa.int64()),
                            pa.array(hashed),
                            pa.array(_written(marks[own])),
                            pa.array(_written(changed)),
                            pa.array(likeness(marks[own], changed)),
                            pa.array(likeness(marks[own], marks[np.array(own) + 1])),
                        ],
                        [key, *COMPARED.names],
                    )

    return ordered.mapInArrow(run, T.StructType([T.StructField(key, T.LongType()), *COMPARED]))


MARKED = T.StructType([T.StructField("same", T.BinaryType()), T.StructField("bands", T.ArrayType(T.LongType()))])
SETS = T.StructType([T.StructField("same", T.BinaryType()), T.StructField("shingles", T.ArrayType(T.IntegerType()))])
#: Bits of the table that tells keys in candidate groups from most others.
KEY_BITS = 1 << 26
#: Shingles of a candidate group that are compared with as many others at once.
PART_SHINGLES = 1 << 20


def _sets(column: pa.Array) -> tuple[np.ndarray, np.ndarray, list[np.ndarray], pa.Array]:
    """Shingles of each text, the offsets between them, their distinct values in order, and a digest of those."""
    values, offsets = shingles([(t or "").encode("utf-8", "replace") for t in column.to_pylist()])
    sets = [np.unique(values[a:b]) for a, b in zip(offsets, offsets[1:])]
    return values, offsets, sets, pa.array([sha256(each.tobytes()).digest()[:16] for each in sets], pa.binary())


def similar_sets(sets: list[np.ndarray], threshold: float) -> np.ndarray:
    """For each set the first of those that it reaches over pairs with a Jaccard similarity of ``threshold``.

    One set at a time is compared with all that are not yet reached, so a
    group of copies takes one step however large it is.
    """
    sizes = np.array([len(each) for each in sets])
    groups = np.full(len(sets), -1)
    codes = np.unique(np.concatenate(sets), return_inverse=True)[1]
    starts = np.cumsum(sizes) - sizes
    inside = np.zeros(len(codes) + 1, np.int64)
    for first in range(len(sets)):
        if groups[first] >= 0:
            continue
        groups[first], waiting = first, [first]
        rest = np.flatnonzero(groups < 0)
        while waiting and len(rest):
            one = waiting.pop()
            own = codes[starts[one] : starts[one] + sizes[one]]
            inside[own] = 1
            sums = np.concatenate([[0], np.cumsum(inside[codes])])
            inside[own] = 0
            shared = sums[starts[rest] + sizes[rest]] - sums[starts[rest]]
            # Two texts without shingles are alike.
            near = shared >= threshold * (sizes[rest] + sizes[one] - shared)
            groups[rest[near]] = first
            waiting += rest[near].tolist()
            rest = rest[~near]
    return groups


def near_duplicates(df: DataFrame, key: str = "doc_id", text: str = "text", threshold: float = 0.8, bands: int = 16) -> DataFrame:
    """``key`` and ``component``: the smallest key that a row reaches over near duplicates.

    Two texts are near duplicates if the Jaccard similarity of their
    five-word shingles is at least ``threshold``.  Texts of which one of
    ``bands`` parts of the signatures agrees form candidate groups; only for
    those are shingles read again, each once, and compared.  Texts with equal
    shingles count as one; texts without words are near duplicates of each
    other.  Rows with a null key name no group.
    """
    spark = df.sparkSession
    folder = scratch_path(spark, "near-duplicates")
    texts = df.select(F.col(key).cast("bigint").alias("key"), F.col(text).alias("__text"))

    def mark():
        factors = np.array([pow(_BASE, i + 1, 1 << 62) for i in range(PERMUTATIONS // bands)])
        salts = np.arange(bands) * 0x5851F42D4C957F2D

        def function(column: pa.Array) -> list[pa.Array]:
            values, offsets, _, same = _sets(column)
            parts = signatures(values, offsets).astype(np.int64).reshape(len(column), bands, -1)
            hashed = (parts * factors).sum(axis=2) ^ salts
            return [same, pa.array(list(hashed), pa.list_(pa.int64()))]

        return function

    add_columns(texts, "__text", MARKED, mark).drop("__text").write.parquet(f"{folder}/marked")
    marked = spark.read.parquet(f"{folder}/marked")
    nodes = marked.where("key IS NOT NULL").groupBy("same").agg(F.min("key").alias("node"), F.first("bands").alias("bands"))
    banded = nodes.select("node", F.explode("bands").alias("band"))
    centres = banded.groupBy("band").agg(F.min("node").alias("a"), F.count("*").alias("n")).where("n > 1")
    met = banded.join(centres, "band").select("a", F.col("node").alias("b"))
    reached = connected_components(met)
    # The smallest node of a group reaches no other.
    reached.union(reached.select("component", "component").distinct()).write.parquet(f"{folder}/candidates")
    candidates = spark.read.parquet(f"{folder}/candidates")

    # A table of fixed size lets nearly only texts of candidate groups through.
    place = F.pmod("node", F.lit(KEY_BITS))
    bits = candidates.groupBy(F.shiftright(place, 6).alias("at")).agg(F.bit_or(F.expr("shiftleft(1L, CAST(pmod(node, 64) AS INT))")).alias("bits"))
    found = bits.toArrow()
    table = np.zeros(KEY_BITS // 64, np.int64)
    table[found.column("at").to_numpy()] = found.column("bits").to_numpy()
    sent = spark.sparkContext.broadcast(table)

    def listed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        marks = sent.value
        for batch in batches:
            keys = batch.column(0).to_numpy() % KEY_BITS
            wanted = batch.filter(pa.array(marks[keys >> 6] >> (keys & 63) & 1 > 0))
            for part in slices(wanted, "__text"):
                _, _, sets, same = _sets(part.column(1))
                lists = pa.array([each.view(np.int32) for each in sets], pa.list_(pa.int32()))
                yield pa.RecordBatch.from_arrays([part.column(0), same, lists], ["node", "same", "shingles"])

    read = texts.where("key IS NOT NULL").mapInArrow(listed, T.StructType([T.StructField("node", T.LongType()), *SETS]))
    own = nodes.select("node", "same").join(candidates, "node")
    # The join has dealt rows by both columns already, so copies are dropped where they are.
    read.join(own, ["node", "same"]).dropDuplicates(["node", "same"]).drop("same").write.parquet(f"{folder}/sets")

    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for members in batch.column(0):
                names = members.values.field(0).to_numpy()
                lists = members.values.field(1)
                groups = similar_sets([each.values.to_numpy().view(np.uint32) for each in lists], threshold)
                linked = np.flatnonzero(groups != np.arange(len(groups)))
                yield pa.RecordBatch.from_arrays([pa.array(names[linked]), pa.array(names[groups[linked]])], ["a", "b"])

    sets = spark.read.parquet(f"{folder}/sets")
    links = gather(sets, ["component"], ["node", "shingles"], PART_SHINGLES, F.size("shingles") + 1).select("members").mapInArrow(link, "a bigint, b bigint")
    components = connected_components(links)
    # The components are stored, so the shingles written above are not read again.
    sets_folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{folder}/sets")
    sets_folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(sets_folder, True)
    groups = nodes.select("same", "node").join(components, "node", "left")
    groups = groups.select("same", F.coalesce("component", "node").alias("component"))
    return marked.join(groups, "same", "left").select(F.col("key").alias(key), "component")
