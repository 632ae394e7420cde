"""Near-duplicate documents by SimHash fingerprints.

Fingerprints within the radius of each other agree in some of the blocks
into which their bits are cut; rows that share such blocks are brought
together.  There the fingerprints are stored by bit plane, 64 to a machine
word: one operation compares a bit of one fingerprint with 64 others, and
carry-save counters add up all their distances at once.  A word is given up
when all its fingerprints have left the radius.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from logfold.config import scratch_path
from logfold.llm.batches import add_columns
from logfold.llm.groups import Forest, connected_components, gather

_LOWER = bytes(range(65)) + bytes(range(97, 123)) + bytes(range(91, 256))
#: Comparisons of one fingerprint with 64 others that are made side by side.
AT_ONCE = 1 << 17


def fingerprint(text: str | None, words: int = 4, seed: int = 42) -> int:
    """Majority of the bits of all hashed shingles of ``words`` words; 0 without words."""
    found = (text or "").encode("utf-8", "replace").translate(_LOWER).split()
    if not found:
        return 0
    joined = b" ".join(found)
    ends = np.cumsum([len(w) + 1 for w in found]) - 1
    starts = np.concatenate([[0], ends[:-1] + 1])
    last = max(1, len(found) - words + 1)
    digest = xxhash.xxh64_intdigest
    spans = zip(starts[:last].tolist(), ends[min(words, len(found)) - 1 :].tolist())
    hashes = np.array([digest(joined[a:b], seed) for a, b in spans], "<u8")
    bits = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
    return int(np.packbits(2 * bits.sum(axis=0, dtype=np.int64) > last, bitorder="little").view("<u8")[0])


def add_fingerprints(df: DataFrame, text: str = "text", words: int = 4, seed: int = 42) -> DataFrame:
    """Add ``fingerprint``, the 64 bits of :func:`fingerprint` as a signed integer."""

    def make():
        def function(column: pa.Array) -> list[pa.Array]:
            found = np.array([fingerprint(t, words, seed) for t in column.to_pylist()], np.uint64)
            return [pa.array(found.view(np.int64))]

        return function

    return add_columns(df, text, T.StructType([T.StructField("fingerprint", T.LongType())]), make)


def block_masks(rows: int, radius: int, bits: int = 64, rows_per_key: int = 512) -> list[int]:
    """Bit masks such that fingerprints within ``radius`` agree under one of them.

    Of ``radius + n`` blocks, ``n`` are free of differences.  More blocks make
    more selective keys, so ``n`` rises with the number of fingerprints.
    """
    for free in range(1, 5):
        count = radius + free
        if rows >> (bits * free // count) <= rows_per_key:
            break
    edges = [bits * i // count for i in range(count + 1)]
    blocks = [((1 << b) - 1) ^ ((1 << a) - 1) for a, b in zip(edges, edges[1:])]
    return [sum(some) for some in combinations(blocks, free)]


def close_pairs(values: np.ndarray, sizes: np.ndarray, radius: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Positions of all pairs within ``radius`` bits inside each of the groups that follow each other."""
    words = -(-sizes // 64)
    first = np.cumsum(sizes) - sizes
    first_word = np.cumsum(words) - words
    group = np.repeat(np.arange(len(sizes)), sizes)
    inside = np.arange(len(values)) - first[group]
    # planes[k, w]: bit k of the 64 fingerprints of word w; member[w, lane] is their position.
    lanes = np.zeros((int(words.sum()) * 64, 8), np.uint8)
    place = first_word[group] * 64 + inside
    lanes[place] = values.view(np.uint8).reshape(-1, 8)
    member = np.full(len(lanes), -1)
    member[place] = np.arange(len(values))
    bits = np.unpackbits(lanes, axis=1, bitorder="little").reshape(-1, 64, 64)
    planes = np.ascontiguousarray(np.packbits(bits, axis=1, bitorder="little").transpose(2, 0, 1)).view("<u8")[:, :, 0]
    used = np.packbits((member >= 0).reshape(-1, 64), axis=1, bitorder="little").view("<u8")[:, 0]
    # Each fingerprint meets its own word and those behind it.
    count = words[group] - inside // 64
    ends = np.cumsum(count)
    start = 0
    while start < len(values):
        done = ends[start - 1] if start else 0
        stop = max(start + 1, int(np.searchsorted(ends, done + AT_ONCE, "right")))
        some = count[start:stop]
        query = np.repeat(np.arange(start, stop), some)
        word = np.repeat((place[start:stop] // 64) - (np.cumsum(some) - some), some) + np.arange(len(query))
        start = stop
        one = two = four = more = np.zeros(len(query), np.uint64)
        for k in range(0, 64, 2):
            differ = [planes[j, word] ^ -(values[query] >> np.uint64(j) & np.uint64(1)) for j in (k, k + 1)]
            both = one ^ differ[0]
            carry = one & differ[0] | both & differ[1]
            one = both ^ differ[1]
            two, carry = two ^ carry, two & carry
            four, carry = four ^ carry, four & carry
            more = more | carry
            if k % 8 == 6:
                far, equal = more, ~more
                for counter, bit in ((four, 4), (two, 2), (one, 1)):
                    far = far if radius & bit else far | equal & counter
                    equal = equal & (counter if radius & bit else ~counter)
                near = ~far & used[word]
                open_words = np.flatnonzero(near)
                if len(open_words) < len(query):
                    query, word, near = query[open_words], word[open_words], near[open_words]
                    one, two, four, more = one[open_words], two[open_words], four[open_words], more[open_words]
        row, lane = np.nonzero(np.unpackbits(near.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little"))
        left, right = query[row], member[word[row] * 64 + lane]
        yield left[left < right], right[left < right]


def link_fingerprints(nodes: DataFrame, radius: int = 4, part_rows: int = 4096) -> DataFrame:
    """Links ``a``, ``b`` that join all ``node`` whose ``fingerprint`` lie within ``radius`` bits.

    ``nodes`` has one row for each fingerprint, and ``radius`` is below 8.
    Groups of near fingerprints come out as trees, not as all their pairs.
    """
    masks = [m - (1 << 64) if m >> 63 else m for m in block_masks(nodes.count(), radius)]
    keys = F.array(*[F.struct(F.lit(i).alias("i"), F.col("fingerprint").bitwiseAND(F.lit(m)).alias("v")) for i, m in enumerate(masks)])
    keyed = nodes.select("node", "fingerprint", F.explode(keys).alias("key")).select("node", "fingerprint", "key.i", "key.v")

    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, 1024):
                lists = batch.column(0).slice(start, 1024)
                members = lists.flatten()
                nodes = members.field(0).to_numpy(zero_copy_only=False)
                values = members.field(1).to_numpy(zero_copy_only=False).view(np.uint64)
                forest = Forest(len(nodes))
                for left, right in close_pairs(values, pa.compute.list_value_length(lists).to_numpy().astype(np.int64), radius):
                    forest.join(left, right)
                roots = forest.roots()
                linked = np.flatnonzero(roots != np.arange(len(roots)))
                yield pa.RecordBatch.from_arrays([pa.array(nodes[linked]), pa.array(nodes[roots[linked]])], ["a", "b"])

    return gather(keyed, ["i", "v"], ["node", "fingerprint"], part_rows).select("members").mapInArrow(link, "a bigint, b bigint")


def near_duplicate_groups(df: DataFrame, key: str = "doc_id", text: str = "text", radius: int = 4, words: int = 4) -> DataFrame:
    """``key``, ``fingerprint`` and ``component`` of each row.

    ``component`` is the smallest key that a row reaches over links of at
    most ``radius`` differing bits.  Null and empty texts have fingerprint 0
    and are linked like any other; rows with a null key take part, but name no
    group.
    """
    spark = df.sparkSession
    folder = scratch_path(spark, "fingerprints")
    add_fingerprints(df.select(F.col(key), F.col(text).alias("__text")), "__text", words).drop("__text").write.parquet(folder)
    marked = spark.read.parquet(folder)
    nodes = marked.groupBy("fingerprint").agg(F.min(key).alias("node"))
    links = link_fingerprints(nodes.where(F.col("node").isNotNull()), radius)
    groups = nodes.join(connected_components(links), "node", "left").select(
        "fingerprint", F.coalesce("component", "node").alias("component")
    )
    return marked.join(groups, "fingerprint")


def keep_one_of_each_group(df: DataFrame, key: str = "doc_id", text: str = "text", radius: int = 4, words: int = 4) -> DataFrame:
    """One row of each group of near duplicates: that with the smallest key.

    Rows with a null key stay.
    """
    kept = near_duplicate_groups(df, key, text, radius, words).where(F.col(key) == F.col("component")).select(key).distinct()
    known = df.where(F.col(key).isNotNull()).join(kept, key, "left_semi").dropDuplicates([key])
    return known.unionByName(df.where(F.col(key).isNull()))
