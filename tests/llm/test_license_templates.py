"""Whole license texts in documents, against a plain scan of all blocks."""

from __future__ import annotations

import math
import random

import pytest
from pyspark.sql import functions as F

from logfold.llm import licenses
from logfold.llm.license_templates import PAIRS, families, find_templates, possible_templates, read_templates, sequence

TEMPLATES = read_templates()


def edited(text: str, share: float, draw: random.Random) -> str:
    return " ".join(word if draw.random() > share else "changed" for word in text.split())


def test_all_license_texts_are_found(spark):
    """Each text alone, and with some words replaced among others; made-up surroundings."""
    draw = random.Random(6)
    filler = lambda n: " ".join(draw.choices("boat river stone walks under green evening light".split(), k=n))
    rows = [(label, text) for label, text in TEMPLATES.items()]
    rows += [(label, f"{filler(3000)} {edited(text, 0.03, draw)} {filler(700)}".upper()) for label, text in TEMPLATES.items()]
    rows += [("", filler(5000)), ("", None), ("isc,mit", TEMPLATES["mit"] + filler(900) + " " + TEMPLATES["isc"])]
    table = spark.createDataFrame([(i, text) for i, (_, text) in enumerate(rows)], "doc_id bigint, text string").repartition(4)
    found = {r.doc_id: r for r in licenses.find_licenses(spark, table).collect()}
    assert len(TEMPLATES) >= 10
    for i, (label, _) in enumerate(rows):
        names = [name for name in found[i].labels.split(",") if name in TEMPLATES]
        assert set(label.split(",")) - {""} <= set(names), (label, found[i].labels)
        assert (found[i].score > 0.8) == bool(label)


def test_blocks_equal_a_plain_scan(spark):
    """Short made-up templates, some alike, in texts that hold parts of them."""
    draw = random.Random(9)
    pool = [f"w{i}" for i in range(60)]
    templates = {f"t{i}": " ".join(draw.choices(pool[i * 8 :], k=20 + 9 * i)) for i in range(4)}
    templates["t4"] = templates["t3"] + " and one more clause"
    texts = []
    for i in range(150):
        words = templates[f"t{i % 5}"].split()
        kept = [w for w in words if draw.random() > draw.choice([0.0, 0.1, 0.2, 0.4])]
        around = draw.choices(pool, k=draw.randint(0, 80))
        texts.append(" ".join(around + kept + around[::-1]))
    family = families(templates)
    assert family["t4"] == family["t3"] and len(set(family.values())) == 4

    expected = set()
    for row, text in enumerate(texts):
        best = {}
        for label, template in templates.items():
            own, words = sequence(template), sequence(text)
            step = len(own) // 4
            size = math.ceil(len(own) * 1.2) + step
            pairs = set(zip(own, own[1:]))
            for start in range(0, len(words), step):
                block = words[start : start + size]
                share = len(pairs & set(zip(block, block[1:]))) / len(pairs)
                if len(set(own) & set(block)) >= math.ceil(0.8 * len(set(own))) and share >= PAIRS:
                    best[family[label]] = max(best.get(family[label], (0, 0, "")), (share, len(own), label))
        expected |= {(row, label, round(share, 9)) for share, _, label in best.values()}
    table = spark.createDataFrame(list(enumerate(texts)), "row bigint, text string").select("row", F.split("text", " ").alias("words"))
    table = table.withColumn("possible", possible_templates(F.col("words"), templates, 0.8))
    found = {(r.row, r.label, round(r.share, 9)) for r in find_templates(table, templates, 0.8).collect()}
    assert len(expected) > 40 and found == expected


@pytest.mark.parametrize("templates", [{}, {"mine": " ".join(f"word{i}" for i in range(100))}])
def test_own_templates(spark, templates):
    table = spark.createDataFrame([(1, " ".join(f"Word{i}" for i in range(100))), (2, TEMPLATES["mit"])], "doc_id bigint, text string")
    found = licenses.find_licenses(spark, table, templates=templates, notices={}).orderBy("doc_id").collect()
    assert [r.labels for r in found] == ["mine" if templates else "", ""]
