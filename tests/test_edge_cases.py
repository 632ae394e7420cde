"""Hand-built edge cases for parsing, session boundaries, tokens and frames."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F
from logfold.functions.tokens import file_lines, line_tokens
from logfold.operators.sessions import sessionize
from logfold.plans.access_log import parse_lines

BASE = '10.0.0.1 - - [05/Mar/2024:04:15:00 +0200] "GET /a HTTP/1.1" 200 512 "-" "agent/1.0 (test)"'

# (replace, with, expected reason, expected ts_ms, expected legacy ts_ms)
PARSE_CASES = [
    (None, None, None, 1709604900000, 1709612100000),
    (":04:", ":12:", None, 1709633700000, 1709597700000),
    (":04:", ":13:", None, 1709637300000, 1709644500000),
    ("200 512", "500 512", None, 1709604900000, None),
    ("10.0.0.1", "web 10.0.0.1", None, 1709604900000, None),
    ('"-"', '"x y"', None, 1709604900000, None),
    ("GET", "POST", "method", None, None),
    ("200 512", "304 -", "no_size", None, None),
    ('512 "-" "agent/1.0 (test)"', "512", "no_match", None, None),
    ("10.0.0.1", "::1", "no_match", None, None),
    ("10.0.0.1", "10-0-0-1", "no_match", None, None),
    ("05/Mar/2024", "junk", "bad_time", None, None),
    ("05/Mar", "32/Jan", "bad_time", None, None),
]


@pytest.mark.parametrize("case", PARSE_CASES, ids=lambda c: f"{c[0]}->{c[1]}")
def test_parse_cases(spark, case):
    old, new, reason, ts, legacy = case
    line = BASE if old is None else BASE.replace(old, new, 1)
    df = spark.createDataFrame([(line,)], "value string")
    row = parse_lines(df).first()
    assert row["reason"] == reason
    if reason is None:
        assert row["ts_ms"] == ts
        if legacy is not None:
            assert parse_lines(df, legacy_time=True).first()["ts_ms"] == legacy
    if (old, new) == ('"-"', '"x y"'):
        assert row["referrer"] == '"x'
        assert row["useragent"] == 'y" "agent/1.0 (test)"'


def test_trailing_carriage_return_leaves_agent(spark):
    df = spark.createDataFrame([(BASE + "\r",)], "value string")
    row = parse_lines(df).first()
    assert row["reason"] is None and row["useragent"] == '"agent/1.0 (test)"'


SESSION_CASES = {
    "solo": ([5], [0]),
    "exact": ([0, 1800000], [0, 0]),
    "over": ([0, 1800001], [0, 1]),
    "chain": ([0, 1200000, 2400000, 3600000], [0, 0, 0, 0]),
    "tie": ([0, 4000000, 4000000], [0, 1, 1]),
    "mix": ([8000000, 0, 4000000], [2, 0, 1]),
}


@pytest.mark.parametrize("bucket_ms", [None, 300_000, 1_800_000, 1])
def test_session_boundaries(spark, bucket_ms):
    rows = [(k, t, i) for k, (ts, _) in SESSION_CASES.items() for i, t in enumerate(ts)]
    df = spark.createDataFrame(rows, "k string, t bigint, i int")
    got = {
        (r["k"], r["i"]): r["sessionid"]
        for r in sessionize(df, ["k"], "t", 1_800_000, bucket_ms=bucket_ms).collect()
    }
    for k, (_, ids) in SESSION_CASES.items():
        assert [got[(k, i)] for i in range(len(ids))] == ids


TOKEN_CASES = [
    ("a b a", ["a", "b", "a"]),
    ("a  b", ["a", "", "b"]),
    (" a", ["", "a"]),
    ("a b  ", ["a", "b"]),
    ("", [""]),
    ("   ", []),
    ("a\tb", ["a\tb"]),
    ("A a,", ["A", "a,"]),
    ("a b", ["a b"]),
]


def test_tokens(spark):
    df = spark.createDataFrame(TOKEN_CASES, "line string, want array<string>")
    for r in df.select("want", line_tokens(F.col("line")).alias("got")).collect():
        assert r["got"] == r["want"]


def test_file_lines(spark):
    cases = [("", []), ("a", ["a"]), ("a\n", ["a"]), ("a\r\nb", ["a", "b"]), ("a\rb\r", ["a", "b"]),
             ("a\n\n", ["a", ""]), ("\n", [""])]
    df = spark.createDataFrame(cases, "c string, want array<string>")
    for r in df.select("want", file_lines(F.col("c")).alias("got")).collect():
        assert r["got"] == r["want"]


def test_file_stream_counts_per_batch_and_restart(spark, scratch):
    from logfold.streaming.runner import run_until_idle
    from logfold.streaming.word_count import file_word_count_stream

    src, out, ckpt = scratch + "/in", scratch + "/out", scratch + "/ckpt"
    os.makedirs(src)
    for i, text in enumerate(["a b a\nc", "a c\n"]):
        path = os.path.join(src, f"f{i}.txt")
        with open(path, "w") as fh:
            fh.write(text)
        os.utime(path, (1_700_000_000 + i, 1_700_000_000 + i))

    def run():
        q = file_word_count_stream(spark, src, out, ckpt, trigger={"availableNow": True}, preview=None)
        run_until_idle(q)

    run()
    got = {(r["batch_id"], r["word"]): r["n"] for r in spark.read.parquet(out).collect()}
    assert got == {(0, "a"): 2, (0, "b"): 1, (0, "c"): 1, (1, "a"): 1, (1, "c"): 1}
    # A new file after a restart is counted once, in its own batch.
    path = os.path.join(src, "f2.txt")
    with open(path, "w") as fh:
        fh.write("b")
    os.utime(path, (1_700_000_010, 1_700_000_010))
    run()
    got = {(r["batch_id"], r["word"]): r["n"] for r in spark.read.parquet(out).collect()}
    assert got[(2, "b")] == 1 and len(got) == 6


def test_many_landed_files_share_a_micro_batch(spark, scratch):
    """Every file keeps its own batch number, also behind empty files and after a restart."""
    from logfold.streaming.runner import run_until_idle
    from logfold.streaming.word_count import file_word_count_stream

    os.makedirs(scratch + "/in")
    texts = ["a", "", "b b", "  ", "", "a b", ""]

    def run(first, last):
        for i in range(first, last):
            path = f"{scratch}/in/file {i}.txt"
            with open(path, "w") as file:
                file.write(texts[i])
            os.utime(path, (1_700_000_000 + i // 2,) * 2)
        query = file_word_count_stream(
            spark, scratch + "/in", scratch + "/out", scratch + "/progress", trigger={"availableNow": True},
            preview=lambda top, number: shown.append((number, top.count())),
        )
        run_until_idle(query)
        return len([p for p in query.recentProgress if p["numInputRows"]])

    shown = []
    assert run(0, 4) == 1
    assert run(4, 7) == 1
    found = {(r.batch_id, r.word, r.n) for r in spark.read.parquet(scratch + "/out").collect()}
    assert found == {(0, "a", 1), (2, "b", 2), (5, "a", 1), (5, "b", 1)}
    assert shown == [(0, 1), (1, 0), (2, 1), (3, 0), (4, 0), (5, 2)]
