"""Hits of least-recently-used caches of many sizes, from one replay.

A request hits every cache with more places than different other pages were
requested since the page's last request.  So one number for each request
answers for all sizes.

The requests are cut into blocks of time.  What lies between two requests of a
page in different blocks is added up from three parts: pages requested after
the earlier one in its block and not again before the later block, pages last
requested in blocks between, and pages of the later block that are new since
the earlier request.  The first and last are counted in one block each, the
second comes from a small table of how many pages go from block to block.
"""

from __future__ import annotations

from collections import Counter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from logfold.sources.sinks import stored

#: The driver holds one number for every two blocks.
MOST_BLOCKS = 2048
RESULT = "n_pages bigint, n_hits bigint, hit_rate double"


def smaller_before(values: np.ndarray) -> np.ndarray:
    """For each value the number of smaller ones before it.

    Values are dealt out bit by bit, the highest first; two of them part at
    the bit where the smaller one has a 0.
    """
    ranks = np.unique(values, return_inverse=True)[1]
    found, order = np.zeros(len(ranks), np.int64), np.arange(len(ranks))
    for bit in reversed(range(int(ranks.max(initial=0)).bit_length())):
        own = ranks[order]
        one = own >> bit & 1
        zeros = np.cumsum(1 - one)
        first = np.flatnonzero(np.diff(own >> (bit + 1), prepend=-1))
        outside = np.repeat(np.concatenate([[0], zeros])[first], np.diff(first, append=len(own)))
        found[order] += one * (zeros - outside)
        order = order[np.argsort(own >> bit, kind="stable")]
    return found


def _blocks_of_time(rows: DataFrame, count: int) -> DataFrame:
    """Add ``block``: about equally many rows in each, in order of ``time``."""
    shares = [i / count for i in range(1, count)]
    cuts = sorted(set(rows.select(F.percentile_approx("time", shares, 10 * count)).first()[0])) if shares else []
    if not cuts:
        return rows.withColumn("block", F.lit(0))
    ends = [-float("inf"), *map(float, cuts), float("inf")]
    return Bucketizer(splits=ends, inputCol="time", outputCol="block").transform(rows).withColumn("block", F.col("block").cast("int"))


def hits_by_cache_size(requests: DataFrame, page: str, time: str, block_rows: int = 1 << 18) -> DataFrame:
    """``n_pages, n_hits, hit_rate`` of caches for 1, 2, 4 and more pages, up to one that holds all.

    Requests count in order of the whole number ``time``, ties by ``page``.  A
    task holds one block of about ``block_rows`` different requests, or one of
    ``MOST_BLOCKS`` parts of them if there are more.
    """
    spark = requests.sparkSession
    rows = requests.groupBy(F.col(time).alias("time"), F.col(page).alias("page")).agg(F.count(F.lit(1)).alias("n"))
    rows = stored(rows, "requests")
    blocks = min(MOST_BLOCKS, -(-rows.count() // block_rows))
    if not blocks:
        return spark.createDataFrame([], RESULT)
    rows = _blocks_of_time(rows, blocks)
    in_order = Window.partitionBy("page").orderBy("block")  # a row for each block at most
    spans = rows.groupBy("page", "block").agg(F.max("time").alias("last"))
    spans = stored(spans.withColumn("next", F.lead("block", 1).over(in_order)), "pages-of-blocks")

    # Pages last requested in a block (row) or one before it, and not again before another (column).
    kept = np.zeros((blocks, blocks + 1), np.int64)
    block, following, n = spans.groupBy("block", F.coalesce("next", F.lit(blocks))).count().toArrow().columns
    kept[block.to_numpy(), following.to_numpy()] = n.to_numpy()
    kept = kept[:, ::-1].cumsum(axis=1)[:, ::-1].cumsum(axis=0)

    def carry(spans: pa.Table) -> pa.Table:
        spans = spans.sort_by([("last", "descending"), ("page", "descending")])
        block, following = spans["block"][0].as_py(), pc.fill_null(spans["next"], blocks).to_numpy()
        number = np.arange(len(following))
        others = number - smaller_before(following) + kept[following - 1, following] - kept[block, following]
        since = (block << 32) + number[::-1]
        carried = pa.table({"page": spans["page"], "block": spans["next"], "since": since, "others": others})
        return carried.filter(pc.is_valid(spans["next"]))

    def count(requests: pa.Table) -> pa.Table:
        requests = requests.sort_by([("time", "ascending"), ("page", "ascending")])
        pages = requests["page"].combine_chunks().dictionary_encode().indices.to_numpy()
        order = np.argsort(pages, kind="stable")
        again = np.flatnonzero(pages[order][1:] == pages[order][:-1])
        previous = np.full(len(pages), -1)
        previous[order[again + 1]] = order[again]
        here = previous >= 0
        since = np.where(here, (requests["block"][0].as_py() << 32) + previous, pc.fill_null(requests["since"], -1).to_numpy())
        others = np.where(here, -1 - previous, pc.fill_null(requests["others"], 0).to_numpy()) + smaller_before(since)
        # The number of binary digits says which powers of two are larger.
        digits = np.bincount(np.frexp(others[since >= 0].astype(float))[1], minlength=1)
        digits[0] += requests["n"].to_numpy().sum() - len(pages)
        return pa.table({"digits": pa.array(range(-1, len(digits)), pa.int32()), "n": [int((since < 0).sum()), *digits.tolist()]})

    carried = spans.groupBy("block").applyInArrow(carry, "page string, block int, since bigint, others bigint")
    counted = rows.join(carried, ["page", "block"], "left").groupBy("block").applyInArrow(count, "digits int, n bigint")
    found = Counter(dict(map(tuple, counted.groupBy("digits").agg(F.sum("n")).collect())))
    sizes = range((found[-1] - 1).bit_length() + 1)
    hits = [sum(found[digits] for digits in range(size + 1)) for size in sizes]
    return spark.createDataFrame([(1 << size, n, n / found.total()) for size, n in zip(sizes, hits)], RESULT)
