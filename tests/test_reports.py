"""Estimates against exact counts, and reports against plain Python."""

from __future__ import annotations

import math
from collections import Counter, defaultdict

from conftest import data_dir, rows_of
from pyspark.sql import functions as F
from logfold.functions.tokens import line_tokens
from logfold.plans import access_log, sessions, words
from logfold.sources import tables


def test_frequent_words(spark):
    folder = data_dir("sf0.1")
    tokens = tables.socket_lines(spark, folder).select(F.explode(line_tokens(F.col("value"))).alias("word"))
    exact = {r.word: r["n"] for r in tokens.groupBy("word").agg(F.count("*").alias("n")).collect()}
    total = sum(exact.values())
    found = {r.word: r.n_est for r in words.top_words_approx(spark, folder).collect()}
    assert {word for word, n in exact.items() if n >= 0.01 * total} <= found.keys()
    assert all(abs(n - exact[word]) <= 0.001 * total for word, n in found.items())


def test_session_durations(spark):
    folder = data_dir("sf0.01")
    durations = sorted(r.duration_ms for r in sessions.session_summary(spark, folder).collect())
    found = sessions.session_duration_quantiles_approx(spark, folder).first()
    for share, value in zip((0.5, 0.9, 0.99), found):
        at = math.ceil(share * len(durations)) - 1
        assert durations[max(at - 2, 0)] <= value <= durations[min(at + 2, len(durations) - 1)]


def test_likeliest_next_pages(spark):
    folder = data_dir("sf0.01")
    moves = defaultdict(Counter)
    for r in sessions.page_transitions(spark, folder).collect():
        moves[r.from_url][r.to_url] = r["n"]
    expected = Counter()
    for page, following in moves.items():
        best = sorted(following.items(), key=lambda item: (-item[1], item[0]))[:3]
        expected.update((page, i + 1, url, round(n / following.total(), 9)) for i, (url, n) in enumerate(best))
    assert rows_of(sessions.next_page_model(spark, folder)) == expected


def test_sessions_parse_the_log_once(spark):
    """What is left to do after the records are stored does not read raw lines."""
    files = sessions.page_transitions(spark, data_dir("sf0.001")).inputFiles()
    assert files and not any("log_lines" in file for file in files)


def test_session_job_from_text_files(spark, scratch):
    # Lines made up for this test.
    line = '192.0.2.7 - - [03/Feb/2021:{}:00 +0000] "GET /a HTTP/1.1" 200 5 "-" "agent"'
    with open(f"{scratch}/log.txt", "w") as file:
        file.write("\n".join([line.format("10:00"), line.format("10:30"), line.format("11:01"), "no request"]))
    stored = access_log.run_session_job(spark, f"{scratch}/log.txt", f"{scratch}/out", f"{scratch}/bad", f"{scratch}/json")
    assert [r.sessionid for r in stored.orderBy("timestamp").collect()] == [0, 0, 1]
    assert [tuple(r) for r in spark.read.parquet(f"{scratch}/bad").collect()] == [("no request", "no_match")]
    assert spark.read.json(f"{scratch}/json").count() == 3
