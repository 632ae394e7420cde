"""Packed sequences against the tokenizer library and the smallest possible number of sequences."""

from __future__ import annotations

import os
import random
from collections import Counter, defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from logfold.llm import packing

DEFINITION = os.path.join(os.environ.get("TOKENIZER_DIR", "/nowhere"), "byte_bpe_50k.json")


def fewest(lengths, capacity):
    """Smallest number of sequences for a few pieces, by trying every place for each."""
    best = len(lengths)

    def place(rest, gaps):
        nonlocal best
        if len(gaps) >= best:
            return
        if not rest:
            best = len(gaps)
            return
        for i in {gap: i for i, gap in enumerate(gaps) if gap >= rest[0]}.values():
            place(rest[1:], gaps[:i] + [gaps[i] - rest[0]] + gaps[i + 1 :])
        place(rest[1:], gaps + [capacity - rest[0]])

    place(sorted(lengths, reverse=True), [])
    return best


def test_plans_use_every_piece_once():
    draw = random.Random(2)
    spare = 0
    for _ in range(150):
        lengths = [draw.randint(1, 12) for _ in range(draw.randint(0, 9))]
        counts = np.bincount(lengths, minlength=13)
        patterns = packing.plan_patterns(counts, 12)
        used = Counter()
        for pattern, times in patterns:
            assert sum(pattern) <= 12 and times > 0
            used.update({length: n * times for length, n in Counter(pattern).items()})
        assert used == Counter(lengths)
        spare += sum(times for _, times in patterns) - fewest(lengths, 12)
    assert spare <= 3


def test_many_pieces_leave_no_gaps():
    counts = np.zeros(2049, np.int64)
    draw = np.random.default_rng(4)
    np.add.at(counts, np.minimum(2048, draw.lognormal(5, 1.2, 1_000_000).astype(int) + 1), 1)
    counts[1100] += 300_000
    patterns = packing.plan_patterns(counts, 2048)
    assert len(patterns) < 10_000
    # No two pieces over half a sequence fit together.
    fewest_possible = max((counts * np.arange(2049)).sum() / 2048, counts[1025:].sum())
    assert sum(times for _, times in patterns) <= 1.002 * fewest_possible


@pytest.mark.parametrize("count", [0, 1, 60])
def test_packed_documents(spark, scratch, count):
    """Null, empty, repeated and long texts, null and repeated keys, a column named like an added one; made-up texts."""
    draw = random.Random(1)
    texts = [" ".join(draw.choices(["sea", "wind", "über", "日本", "x1", "\n"], k=draw.choice([1, 5, 40, 200]))) for _ in range(count)]
    rows = [(i, text, "p") for i, text in enumerate(texts)] + ([(None, None, "p"), (3, "", "q"), (3, texts[0], "q")] if count else [])
    df = spark.createDataFrame(rows, "doc_id bigint, text string, piece string").repartition(3)
    with open(DEFINITION, encoding="utf-8") as file:
        definition = file.read()
    pieces = packing.cut_documents(df, f"{scratch}/pieces", definition, end_id=0, capacity=50)
    placed = packing.place_pieces(pieces, 50)
    found = placed.collect()

    tokenizer = Tokenizer.from_file(DEFINITION)
    expected = Counter((key, *tokenizer.encode(text or "", add_special_tokens=False).ids, 0) for key, text, _ in rows)
    ids = lambda tokens: tuple(np.frombuffer(bytes(tokens), "<u4").tolist())
    by_start, documents = defaultdict(list), Counter()
    for r in found:
        assert len(ids(r.tokens)) == r.length <= 50
        by_start[r.key].append(r)
    for key, parts in by_start.items():
        if sum(r.piece == 0 for r in parts) == 1:
            parts.sort(key=lambda r: r.piece)
            assert [r.piece for r in parts] == list(range(len(parts)))
            assert all(r.length == 50 for r in parts[1:]) and [r.start for r in parts] == [sum(q.length for q in parts[:i]) for i in range(len(parts))]
            documents[(key, *(i for r in parts for i in ids(r.tokens)))] += 1
    assert documents == Counter({document: n for document, n in expected.items() if document[0] != 3})
    assert sum(r.length for r in found) == sum((len(document) - 1) * n for document, n in expected.items())

    joined = {r.sequence_id: ids(r.tokens) for r in packing.packed_sequences(placed).collect()}
    for r in found:
        assert joined[r.sequence_id][r.offset : r.offset + r.length] == ids(r.tokens)
    assert all(len(sequence) <= 50 for sequence in joined.values())
    total = sum(r.length for r in found)
    assert sum(map(len, joined.values())) == total and len(joined) <= -(-total // 50) + 1
