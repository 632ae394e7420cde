"""Every archive starts with a dictionary, whatever its pages look like."""

from __future__ import annotations

import random
import struct

import pytest

from logfold.llm import warc


@pytest.mark.parametrize("count, words", [(40, 9000), (2, 30), (300, 60)])
def test_long_few_and_short_pages(spark, scratch, count, words):
    draw = random.Random(count)
    pages = [(i, f"http://a.example/{i}", " ".join(draw.choices(["harbour", "lantern", "meadow", "winter"], k=words))) for i in range(count)]
    table = spark.createDataFrame(pages, "page_id bigint, url string, html string").repartition(2)
    archives = warc.write_archives(spark, table, f"file://{scratch}/a")
    for path in {r.path for r in archives.collect()}:
        with open(path.removeprefix("file://"), "rb") as file:
            magic, size = struct.unpack("<II", file.read(8))
        assert magic == warc.SKIPPABLE and size > 100
    assert sorted((r[0], r[1]) for r in warc.read_archives(archives).collect()) == [(i, len(html)) for i, _, html in pages]
