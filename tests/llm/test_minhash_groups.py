"""Near duplicates by shingles against all pairs in plain Python."""

from __future__ import annotations

import random

import numpy as np
import pytest

from logfold.llm import minhash


def groups_of(texts: dict[int, str | None], threshold: float = 0.8) -> dict[int, int]:
    sets = {}
    for key, text in texts.items():
        words = (text or "").split()
        sets[key] = {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()
    group = {key: key for key in texts}
    for a in sorted(texts):
        for b in sorted(texts):
            shared = len(sets[a] & sets[b])
            if a < b and group[a] != group[b] and shared >= threshold * (len(sets[a]) + len(sets[b]) - shared):
                low, high = sorted((group[a], group[b]))
                group = {key: low if of == high else of for key, of in group.items()}
    return group


@pytest.mark.parametrize("part", [1 << 20, 500])
def test_groups_equal_all_pairs(spark, monkeypatch, part):
    """Copies with some words changed, in chains and large groups, and texts without words; made-up texts."""
    monkeypatch.setattr(minhash, "PART_SHINGLES", part)
    draw = random.Random(4)
    texts: dict[int, str | None] = {}
    for key in range(400):
        if key < 40 or draw.random() < 0.2:
            words = draw.choices([f"w{i}" for i in range(500)], k=draw.randint(3, 150))
        else:
            words = texts[draw.randrange(40 if draw.random() < 0.7 else key)].split()
            for _ in range(draw.choice([0, 1, 2, 5])):
                words[draw.randrange(len(words))] = f"x{draw.randrange(99)}"
        texts[key] = " ".join(words)
    texts |= {500: None, 501: "", 502: " \n", 503: "one", 504: "one"}
    table = spark.createDataFrame(list(texts.items()), "doc_id bigint, text string").repartition(5)
    found = {r.doc_id: r.component for r in minhash.near_duplicates(table).collect()}
    expected = groups_of(texts)
    assert len(set(expected.values())) < 250
    agreeing = sum(found[key] == group for key, group in expected.items())
    assert len(found) == len(texts) and agreeing >= 0.98 * len(texts)


def test_null_and_repeated_keys(spark):
    rows = [(None, "a b c d e f"), (3, "a b c d e f"), (3, "g h i j k l"), (9, "g h i j k l"), (None, "m")]
    found = minhash.near_duplicates(spark.createDataFrame(rows, "doc_id bigint, text string")).collect()
    assert sorted(map(tuple, found), key=str) == [(3, 3), (3, 3), (9, 3), (None, 3), (None, None)]
    assert minhash.near_duplicates(spark.createDataFrame([], "doc_id bigint, text string")).count() == 0


def test_similar_sets():
    sets = [np.arange(a, a + 20, dtype=np.uint32) for a in (0, 100, 1, 3, 101, 50, 2)] + [np.zeros(0, np.uint32)] * 2
    assert minhash.similar_sets(sets, 0.8).tolist() == [0, 1, 0, 0, 1, 5, 0, 7, 7]
