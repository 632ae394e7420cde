"""Broken links, cache sizes, the merged log and the copy for others against plain Python."""

from __future__ import annotations

import random
import re
from collections import Counter, OrderedDict, defaultdict

import pytest
from conftest import data_dir, rows_of
from pyspark.sql import functions as F

from logfold.functions.access_log import log_time_millis
from logfold.operators.cache_sizes import hits_by_cache_size
from logfold.plans import access_log, log_copies, upkeep

SCALES = pytest.mark.parametrize("scale", ["sf0.01", "odd"])


def requests_of(spark, folder):
    parsed = access_log.parse_lines(access_log.dedupe_log_lines(spark, folder)).collect()
    return [r for r in parsed if r.method == "GET" and r.ts_ms is not None]


@SCALES
def test_broken_links(spark, scale):
    requests = requests_of(spark, data_dir(scale))
    latest = defaultdict(lambda: (0, set()))
    for r in requests:
        if r.ts_ms > latest[r.url][0]:
            latest[r.url] = r.ts_ms, set()
        if r.ts_ms == latest[r.url][0]:
            latest[r.url][1].add(r.status)
    links = defaultdict(list)
    for r in requests:
        page = re.match(r'"https?://shop\.example\.com(/[^"]*)', r.referrer, re.IGNORECASE | re.ASCII)
        if page and r.status == 404 and latest[r.url][1] == {404}:
            links[page[1], r.url].append(r)
    expected = Counter((*link, len(rows), len({r.ip for r in rows}), max(r.ts_ms for r in rows)) for link, rows in links.items())
    assert rows_of(upkeep.broken_site_links(spark, data_dir(scale))) == expected


def test_restored_and_foreign_links(spark):
    """Requests made up for this test."""
    rows = [
        ("a", 1, "/gone", 404, '"https://SHOP.test/x?q=1#y"'), ("b", 2, "/gone", 404, '"http://shop.test/x?q=1#y"'),
        ("a", 1, "/back", 404, '"http://shop.test/x"'), ("a", 2, "/back", 200, '"-"'), ("a", 2, "/back", 404, '"http://shop.test/x"'),
        ("a", 3, "/gone", 404, '"http://shop.test.evil.org/x"'), ("a", 3, "/gone", 404, '"http://other.org/http://shop.test/x"'),
    ]
    requests = spark.createDataFrame(rows, "ip string, ts_ms bigint, url string, status int, referrer string")
    assert [tuple(r) for r in upkeep.broken_links(requests, "shop.test").collect()] == [("/x?q=1#y", "/gone", 2, 2, 2)]


def cached(urls):
    """Hits of caches of 1, 2, 4 ... pages, each replayed on its own."""
    sizes, found = [1], []
    while sizes[-1] < len(set(urls)):
        sizes.append(2 * sizes[-1])
    for size in sizes if urls else ():
        cache, hits = OrderedDict(), 0
        for url in urls:
            hits += url in cache
            cache[url] = True
            cache.move_to_end(url)
            if len(cache) > size:
                cache.popitem(last=False)
        found.append((size, hits, round(hits / len(urls), 9)))
    return Counter(found)


@SCALES
def test_cache_sizes(spark, scale):
    requests = sorted((r.ts_ms, r.url.encode()) for r in requests_of(spark, data_dir(scale)))
    assert rows_of(upkeep.cache_size_replay(spark, data_dir(scale))) == cached([url for _, url in requests])


@pytest.mark.parametrize("block_rows", [7, 40, 1000])
def test_cache_sizes_over_blocks(spark, block_rows):
    draw = random.Random(block_rows)
    requests = sorted((draw.randrange(200), f"/{int(draw.paretovariate(0.7)) % 60}") for _ in range(500))
    df = spark.createDataFrame(requests, "t bigint, url string")
    assert rows_of(hits_by_cache_size(df, "url", "t", block_rows)) == cached([url for _, url in requests])
    assert hits_by_cache_size(df.limit(0), "url", "t").count() == 0


@SCALES
def test_merged_log(spark, scratch, scale):
    lines = access_log.dedupe_log_lines(spark, data_dir(scale))
    time = log_time_millis(F.substring_index(F.expr("substr(value, instr(value, '[') + 1)"), "]", 1))
    bracketed = F.col("value").rlike(r"^[^\[]*\[[^\]]*\]")
    rows = lines.select("path", "line_no", "value", F.when(bracketed, time).alias("own")).collect()
    last, expected = {}, []
    for r in sorted(rows, key=lambda r: (r.path, r.line_no)):
        if r.own is not None:
            last[r.path] = r.own
        expected.append((last.get(r.path), r.path.encode(), r.line_no, r.value))
    expected.sort(key=lambda r: (r[0] is not None, r[0] or 0, *r[1:3]))
    found = log_copies.merge_server_logs(spark, data_dir(scale), f"{scratch}/merged")
    in_order = [(r.ts_ms, r.path.encode(), r.line_no, r.value) for r in found.orderBy("position").collect()]
    assert in_order == expected
    assert [r.position for r in found.select("position").orderBy("position").collect()] == list(range(1, len(rows) + 1))
    files = sorted(spark.read.parquet(f"{scratch}/merged").inputFiles())
    assert [r.line_no for name in files for r in spark.read.parquet(name).collect()] == [r[2] for r in expected]


@SCALES
def test_copy_for_others(spark, scale):
    records = access_log.sessionize_access_log(spark, data_dir(scale)).collect()
    users = defaultdict(set)
    for r in records:
        users[r.useragent].add(r.ip)

    def shown(r, visitor):
        referrer = re.split("[?#]", r.referrer)[0]
        quote = '"' if referrer != r.referrer and r.referrer.endswith('"') else ""
        agent = r.useragent if len(users[r.useragent]) >= 10 else None
        return visitor, r.timestamp, re.split("[?#]", r.url)[0], referrer + quote, agent, r.sessionid

    # A secret made up for this test.
    found = log_copies.shareable_access_log(spark, data_dir(scale), b"not a real secret")
    plan = found._jdf.queryExecution().toString()
    assert "not a real secret" not in plan
    rows = Counter(tuple(r) for r in found.collect())
    once = log_copies.without_identities(spark.createDataFrame([(ip,) for ip in {r.ip for r in records}], "ip string").selectExpr(
        "ip", "0L AS timestamp", "ip AS url", "'' AS referrer", "'' AS useragent", "0 AS sessionid"), b"not a real secret")
    names = {r.url: r.visitor for r in once.collect()}
    assert len(set(names.values())) == len(names)
    assert rows == Counter(shown(r, names[r.ip]) for r in records)
    other = log_copies.shareable_access_log(spark, data_dir(scale))
    assert not {r.visitor for r in other.select("visitor").distinct().collect()} & set(names.values())
