"""Phrases against plain counting of all n-grams."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from logfold.llm import phrases


def expected_phrases(rows, least, count):
    counts, sizes = defaultdict(Counter), Counter()
    for text, lang in rows:
        lang = lang or "und"
        lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split("[.,;:!?\n-\r]", lowered):
            words = re.findall("[^ \t]+", piece)
            sizes[lang] += len(words)
            counts[lang].update(tuple(words[i : i + k]) for k in range(1, 5) for i in range(len(words) - k + 1))
    found = []
    for lang, f in counts.items():
        frequent = {p: a for p, a in f.items() if len(p) > 1 and a >= least}
        hidden = {
            p[i : i + k] for p, a in frequent.items() for k in range(2, len(p)) for i in range(len(p) - k + 1) if 100 * a >= 80 * f[p[i : i + k]]
        }
        best = []
        for p, a in frequent.items():
            if p not in hidden:
                score, cut = min((2_000_000 * a // (f[p[:k]] + f[p[k:]]), k) for k in range(1, len(p)))
                best.append((-score, -a, " ".join(p).encode(), f[p[:cut]], f[p[cut:]]))
        for rank, (score, a, phrase, left, right) in enumerate(sorted(best)[:count], 1):
            found.append((lang, rank, phrase.decode(), -a, left, right, sizes[lang], -score))
    return sorted(found)


@pytest.mark.parametrize("task_places", [phrases.TASK_PLACES, 200])
def test_collocations(spark, task_places):
    """Ties, breaks, other white space, null texts and languages, one word without end; made-up texts."""
    draw = random.Random(5)
    pool = ["sea", "Wind", "wind", "é", "the", "the", "the", "of", "of", "old", "Ünder", "日本", "rock", "a\x0bb", "x,", "y.", "\tz", "q r", "no\n", "rare1", "big ship", "big ship sails"]
    rows = [(" ".join(draw.choices(pool, k=draw.randint(0, 60))) + f" u{i}", draw.choice(["en", "d e", None])) for i in range(300)]
    rows += [(None, "en"), ("", None), ("na " * 2000, "en"), (rows[0][0], "en"), (rows[0][0], "en"), ("...,,", "xx")]
    df = spark.createDataFrame([(text, lang, 1, "p") for text, lang in rows], "text string, lang string, n int, phrase string")
    found = phrases.find_collocations(df.repartition(5), least=6, count=50, task_places=task_places).collect()
    expected = expected_phrases(rows, 6, 50)
    assert len(expected) > 100 and sorted(map(tuple, found)) == expected


def test_empty_tables(spark):
    for rows in ([], [(None, None)], [("one", "en")]):
        assert phrases.find_collocations(spark.createDataFrame(rows, "text string, lang string")).collect() == []


def test_sorting_by_partitions():
    draw = np.random.default_rng(2)
    words = draw.integers(0, 6, (4, 3000))
    words[0] += 1
    for depth in (2, 3):
        words[depth, words[depth - 1] == 0] = 0
    counts = draw.integers(1, 4, 3000)
    expected = Counter()
    for column, n in zip(words.T.tolist(), counts.tolist()):
        for depth in range(2, 5):
            if column[depth - 1]:
                expected[tuple(column[:depth])] += n
    found = {}
    for rows, depths, totals in phrases.equal_partitions(words, counts, np.zeros(3000, int), 25):
        found |= {tuple(words[:d, row].tolist()): int(n) for row, d, n in zip(rows, depths, totals)}
    assert found == {phrase: n for phrase, n in expected.items() if n >= 25}
