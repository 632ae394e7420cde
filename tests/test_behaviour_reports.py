"""Reports on visits, limits, events and words against plain Python."""

from __future__ import annotations

import math
import random
import re
from collections import Counter, defaultdict
from itertools import combinations

import pytest
from conftest import data_dir, rows_of
from pyspark.sql import functions as F

from logfold.functions.tokens import file_lines, line_tokens
from logfold.operators.overlap import count_shared
from logfold.operators.rate_limit import blocked_by_rate_limit
from logfold.plans import access_log, event_demand, traffic, visits, word_index
from logfold.sources import tables

SCALES = pytest.mark.parametrize("scale", ["sf0.01", "odd"])


def visits_of(spark, scale):
    found = defaultdict(list)
    for r in access_log.sessionize_access_log(spark, data_dir(scale)).collect():
        found[r.ip, r.sessionid].append(r)
    return found


def blocked(times, limit, span):
    """Requests that a limit blocks: how many, and the first."""
    allowed, refused = [], []
    for t in sorted(times):
        (allowed if sum(a > t - span for a in allowed[-limit:]) < limit else refused).append(t)
    return (len(times), len(refused), refused[0]) if refused else None


@SCALES
def test_rate_limit(spark, scale):
    folder = data_dir(scale)
    lines = access_log.parse_lines(access_log.dedupe_log_lines(spark, folder))
    times = defaultdict(list)
    for ip, ts in lines.where("ts_ms IS NOT NULL").select("ip", "ts_ms").collect():
        times[ip].append(ts)
    expected = {ip: found for ip, all_of in times.items() if (found := blocked(all_of, 20, 600_000))}
    assert {r.ip: (r.n_requests, r.n_blocked, r.first_blocked_ts) for r in traffic.rate_limit_replay(spark, folder).collect()} == expected


def test_rate_limit_with_ties_and_pauses(spark):
    draw = random.Random(3)
    times = {f"k{i}": [draw.randrange(60 * (i + 1)) for _ in range(200)] for i in range(8)}
    rows = [(key, t, n) for key, all_of in times.items() for t, n in Counter(all_of).items()]
    requests = spark.createDataFrame(rows, "key string, t bigint, n bigint")
    for limit, span in ((1, 1), (3, 10), (7, 25)):
        found = {r.key: tuple(r)[1:] for r in blocked_by_rate_limit(requests, "key", "t", limit, span).collect()}
        assert found == {key: hit for key, all_of in times.items() if (hit := blocked(all_of, limit, span))}


@SCALES
def test_funnel(spark, scale):
    reached = Counter()
    for rows in visits_of(spark, scale).values():
        at = -math.inf
        for step, prefix in enumerate(visits.FUNNEL_STEPS):
            at = min((r.timestamp for r in rows if r.url.startswith(prefix) and r.timestamp >= at), default=None)
            if at is None:
                break
            reached[step] += 1
    found = visits.visit_funnel(spark, data_dir(scale)).orderBy("step").collect()
    assert [(r.step, r.prefix, r.n_sessions) for r in found] == [(i + 1, p, reached[i]) for i, p in enumerate(visits.FUNNEL_STEPS)]
    assert [r.rate for r in found] == [None] + [reached[i] / reached[i - 1] if reached[i - 1] else None for i in (1, 2, 3)]


def test_funnel_in_long_and_empty_visits(spark):
    """Steps hours apart, at the same moment, in the wrong order; made-up requests."""
    hour = 3_600_000
    rows = [("a", 0, h * hour, u) for h, u in enumerate(["/y", "/x", "/z", "/y", "/w", "/z"])]
    rows += [("b", 0, 5, "/y"), ("b", 0, 5, "/x"), ("c", 0, 9, "/y"), ("c", 1, 9, "/x")]
    records = spark.createDataFrame(rows, "ip string, sessionid int, timestamp bigint, url string")
    assert [r.n_sessions for r in visits.funnel(records, ["/x", "/y", "/z"]).orderBy("step").collect()] == [3, 2, 1]
    assert [tuple(r)[2:] for r in visits.funnel(records.limit(0), ["/x", "/y"]).orderBy("step").collect()] == [(0, None), (0, None)]


@SCALES
def test_conversions(spark, scale):
    found_visits = visits_of(spark, scale)
    arrivals = defaultdict(list)
    for (ip, _), rows in found_visits.items():
        for r in rows:
            host = re.match('[^/?#:"]*', r.referrer.split("://", 1)[1])[0].lower() if "://" in r.referrer else ""
            if host not in ("", "shop.example.com"):
                arrivals[ip].append((r.timestamp, host))
    expected = Counter()
    for (ip, number), rows in found_visits.items():
        if at := min((r.timestamp for r in rows if r.url.startswith("/api/v2/cart/")), default=None):
            known = [a for a in arrivals[ip] if at - visits.WEEK_MS <= a[0] <= at]
            last = min((a for a in known if a[0] == max(known)[0]), default=(None, None))
            expected[ip, number, at, last[1], last[0]] += 1
    assert expected and rows_of(visits.conversion_attribution(spark, data_dir(scale))) == expected


@SCALES
def test_pages_viewed_together(spark, scale):
    pages = [{r.url for r in rows} for rows in visits_of(spark, scale).values()]
    single = Counter(url for page in pages for url in page)
    enough = lambda n: n >= 2 and n >= len(pages) / 1000
    frequent = {url for url, n in single.items() if enough(n)}
    both = Counter(pair for page in pages for pair in combinations(sorted(page & frequent), 2))
    expected = Counter()
    for (a, b), n in both.items():
        for x, y in ((a, b), (b, a)) if enough(n) else ():
            expected[x, y, n, round(n / single[x], 9), round(n * len(pages) / (single[x] * single[y]), 9)] += 1
    assert expected and rows_of(visits.pages_viewed_together(spark, data_dir(scale))) == expected


def test_long_baskets_are_dealt_over_parts(spark):
    rows = [(b, i) for b, size in (("a", 40), ("b", 7), ("c", 1)) for i in range(0, size * (1 + (b == "b")), 1 + (b == "b"))]
    pairs = count_shared(spark.createDataFrame(rows, "basket string, item int"), ["basket"], "item", part_items=5)
    baskets = defaultdict(list)
    for basket, item in rows:
        baskets[basket].append(item)
    expected = Counter(pair for items in baskets.values() for pair in combinations(sorted(items), 2))
    assert {(r["item"], r.other): r.n_both for r in pairs.collect()} == expected


@SCALES
def test_site_report(spark, scale):
    folder = data_dir(scale)
    parsed = access_log.parse_lines(access_log.dedupe_log_lines(spark, folder)).where("reason IS NULL").collect()
    day = lambda ms: ms // 86_400_000
    days, times = defaultdict(list), defaultdict(list)
    for r in parsed:
        days[day(r.ts_ms)].append(r)
        times[r.ip].append(r.ts_ms)
    started = defaultdict(list)
    for all_of in times.values():
        start = last = n = None
        for t in [*sorted(all_of), math.inf]:
            if last is None or t - last > 1_800_000:
                if n:
                    started[day(start)].append((last - start, n))
                start, n = t, 0
            last, n = t, n + 1
    expected = {
        d: (len(rows), len({r.ip for r in rows}), sum(r["size"] for r in rows), sum(500 <= r.status <= 599 for r in rows),
            len(started[d]), sum(n == 1 for _, n in started[d]))
        for d, rows in days.items()
    }
    found = visits.daily_site_report(spark, folder).withColumn("day", F.unix_date("day")).collect()
    assert {r.day: tuple(r)[1:7] for r in found} == expected
    for r in found:
        durations = [length for length, _ in started[r.day]]
        assert r.avg_duration_ms == (pytest.approx(sum(durations) / len(durations)) if durations else None)


def nearest_events(attendees, count=10):
    expected = Counter()
    for event, members in attendees.items():
        near = []
        for other, theirs in attendees.items():
            if other != event and (n := len(members & theirs)):
                near.append((-n / len(members | theirs), -n, other))
        for rank, (score, n, other) in enumerate(sorted(near)[:count], 1):
            expected[event, rank, other, -n, round(-score, 9)] += 1
    return expected


def test_related_events_with_equal_attendees(spark):
    draw = random.Random(1)
    attendees = {f"e{i:02}": set(draw.sample(range(6), draw.choice([1, 1, 1, 2, 3]))) for i in range(60)}
    rows = [(event, member) for event, members in attendees.items() for member in members]
    found = event_demand.similar_events(spark.createDataFrame(rows, "event_id string, member_id bigint"), 4)
    assert rows_of(found) == nearest_events(attendees, 4)


def full_events(answers, capacity):
    """First moment at which each event is full, replayed answer by answer."""
    current, heads, full = {}, Counter(), {}
    for r in answers:
        old = current.get(r.rsvp_id)
        if old is None or (r.mtime, r.seq) > (old.mtime, old.seq):
            current[r.rsvp_id] = r
            if old is not None:
                heads[old.event_id] -= old.places
            heads[r.event_id] += r.places
            if r.event_id is not None and heads[r.event_id] >= capacity:
                full.setdefault(r.event_id, (r.seq, heads[r.event_id]))
    return full


@SCALES
@pytest.mark.parametrize("capacity", [3, 50])
def test_full_events(spark, scale, capacity):
    answers = event_demand.answers_with_places(tables.feed_frames(spark, data_dir(scale))).orderBy("seq").collect()
    found = event_demand.stream_event_full_alerts_batch(spark, data_dir(scale), capacity).collect()
    assert {r.event_id: (r.seq, r.headcount) for r in found} == full_events(answers, capacity)


@SCALES
def test_word_index(spark, scratch, scale):
    files = tables.landed_files(spark, data_dir(scale))
    lines = files.select("file_id", "path", F.explode(file_lines(F.col("content"))).alias("line"))
    counts = Counter(
        (r.word, r.file_id, r.path) for r in lines.select("file_id", "path", F.explode(line_tokens(F.col("line"))).alias("word")).collect() if r.word
    )
    spread = Counter(word for word, _, _ in counts)
    total = files.count()
    expected = Counter((*key, n, spread[key[0]], round(n * math.log(total / spread[key[0]]), 9)) for key, n in counts.items())
    index = word_index.word_file_index(spark, data_dir(scale), f"{scratch}/index")
    assert rows_of(index) == expected
    wanted = [min(spread), spread.most_common(1)[0][0]]
    found = word_index.find_words(spark, f"{scratch}/index", wanted)
    assert rows_of(found) == Counter({row: n for row, n in expected.items() if row[0] in wanted})
