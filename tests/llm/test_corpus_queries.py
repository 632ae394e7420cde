"""The corpus queries on tables with nulls, empty and repeated texts, against plain Python."""

from __future__ import annotations

import base64
import hashlib
import os
import re
from collections import defaultdict
from zlib import crc32

import corpus_pipeline
import numpy as np
import pandas as pd
import pytest
import tiktoken
import xxhash
from conftest import data_dir
from tokenizers import Tokenizer

from logfold.llm import queries
from logfold.llm.byte_pairs import SPLIT_PATTERN, read_ranks

WORD = re.compile(r"[^\x20\x09-\x0D]+")


@pytest.fixture(scope="module")
def folder():
    return data_dir("odd")


@pytest.fixture(scope="module")
def texts(folder):
    table = pd.read_parquet(f"{folder}/documents.parquet", columns=["doc_id", "text"])
    return {int(key): text or "" for key, text in sorted(zip(table.doc_id, table.text))}


def by_key(df, key="doc_id"):
    rows = df.collect()
    found = {r[key]: r for r in rows}
    assert len(found) == len(rows)
    return found


def ids_crc(ids):
    return crc32(np.array(ids, "<u4").tobytes())


def encoded(texts):
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    tokenizer.encode_special_tokens = True
    return {key: each.ids for key, each in zip(texts, tokenizer.encode_batch(list(texts.values()), add_special_tokens=False))}


def test_predictions(spark, folder, texts):
    for query in (queries.document_languages, queries.document_toxicity):
        found = by_key(query(spark, folder))
        assert found.keys() == texts.keys()
        for key, row in found.items():
            assert row.held_out == (crc32(str(key).encode()) % 5 == 0) and 0 <= row.score <= 1
            if "predicted" in row:
                assert row.predicted == (row.score >= 0.5)
            elif not any(c.isalpha() for c in texts[key]):
                assert row.lang_pred == "und"


def test_mix(spark, folder, texts):
    found = by_key(queries.document_mix(spark, folder))
    assert found.keys() == texts.keys()
    for key, row in found.items():
        assert row.size == len(WORD.findall(texts[key]))
        assert row.taken in (0, row.size, 2 * row.size)


def test_token_files(spark, folder, texts):
    start, expected = 0, {}
    for key, ids in encoded(texts).items():
        expected[key] = (key, start, len(ids) + 1, ids_crc([*ids, 2]))
        start += len(ids) + 1
    assert {key: tuple(r)[:4] for key, r in by_key(queries.document_token_files(spark, folder)).items()} == expected


def test_packing(spark, folder, texts):
    rows = queries.packed_documents(spark, folder).collect()
    pieces, sequences = defaultdict(list), defaultdict(list)
    for r in rows:
        pieces[r.doc_id].append((r.piece, r.start, r.length, r.ids_crc32))
        sequences[r.sequence_id].append((r.offset, r.length))
    for key, ids in encoded(texts).items():
        ids = [*ids, 0]
        first = (len(ids) - 1) % 2048 + 1
        cuts = [0, *range(first, len(ids) + 1, 2048)]
        assert sorted(pieces.pop(key)) == [(i, a, b - a, ids_crc(ids[a:b])) for i, (a, b) in enumerate(zip(cuts, cuts[1:]))]
    assert not pieces
    for parts in sequences.values():
        end = 0
        for offset, length in sorted(parts):
            assert offset == end
            end += length
        assert end <= 2048


def test_byte_pairs(spark, folder, texts):
    ranks = read_ranks(queries.vocabulary_file("byte_bpe_multi_50k.tiktoken"))
    library = tiktoken.Encoding("own", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
    digest = lambda data: hashlib.sha256(data).hexdigest()
    found = by_key(queries.document_byte_pairs(spark, folder))
    assert found.keys() == texts.keys()
    for key, row in found.items():
        ids = library.encode_ordinary(texts[key])
        assert tuple(row)[1:] == (len(ids), digest(",".join(map(str, ids)).encode()), digest(texts[key].encode()))


def test_near_duplicates(spark, folder, texts):
    marks = {}
    lower = str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})
    for key, text in texts.items():
        words = WORD.findall(text.translate(lower))
        shingles = [" ".join(words[i : i + 4]) for i in range(max(1, len(words) - 3))] if words else []
        hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
        marks[key] = sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))
    group = {key: key for key in marks}
    for a in marks:
        for b in marks:
            if a < b and group[a] != group[b] and (marks[a] ^ marks[b]).bit_count() <= 4:
                low, high = sorted((group[a], group[b]))
                group = {key: low if of == high else of for key, of in group.items()}
    found = by_key(queries.near_duplicate_documents(spark, folder))
    assert {key: (r.fingerprint, r.component_id) for key, r in found.items()} == {key: (f"{marks[key]:016x}", group[key]) for key in marks}


def test_fingerprints(spark, folder, texts):
    found = by_key(queries.document_fingerprints(spark, folder))
    assert found.keys() == texts.keys()
    order = sorted(texts, reverse=True)
    of_text, of_group = {}, {}
    for key, following in zip(order, order[1:] + order[:1]):
        row, text = found[key], texts[key]
        n = len(text) // 3
        edited = text[: len(text) - n] + texts[following][:n]
        assert (row.n_chars, row.edited_sha256) == (len(text), hashlib.sha256(edited.encode()).hexdigest())
        assert of_text.setdefault(text, row.fingerprint) == row.fingerprint
        assert of_group.setdefault(text, row.component_id) == row.component_id <= key
        assert 0 <= row.near_edited <= 1 and (row.near_next == 1 or found[following].fingerprint != row.fingerprint)


def test_licenses(spark, folder, texts):
    phrases = {"mit license": "mit", "apache license": "apache", "general public license": "gpl"}
    found = by_key(queries.document_licenses(spark, folder))
    assert found.keys() == texts.keys()
    for key, row in found.items():
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]+", lambda m: m[0].lower(), texts[key]))
        places = [(i, label) for phrase, label in phrases.items() for i in range(len(words)) if words[i : i + len(phrase.split())] == phrase.split()]
        starts = [i for i, _ in places]
        assert (row.n_words, row.n_base) == (len(words), len(places))
        assert (row.first_word, row.last_word) == (min(starts, default=None), max(starts, default=None))
        assert row.base_labels == ",".join(sorted({label for _, label in places}))
        assert set(row.base_labels.split(",")) - {""} <= set(row.labels.split(",")) and 0 <= row.score <= 1


def test_archives(spark, folder):
    table = pd.read_parquet(f"{folder}/pages.parquet", columns=["page_id", "html"])
    pages = {int(key): (html or "").encode() for key, html in zip(table.page_id, table.html)}
    last = {}
    for key in sorted(pages):
        last[pages[key]] = key
    expected = {}
    for key, html in pages.items():
        digest, original = base64.b32encode(hashlib.sha1(html).digest()).decode(), last[html]
        expected[key] = (key, len(html), digest, *(("response", None) if key == original else ("revisit", original)))
    assert {key: tuple(r)[:5] for key, r in by_key(queries.page_archives(spark, folder), "page_id").items()} == expected


def test_neighbours(spark, folder):
    rows = spark.read.parquet(f"{folder}/embeddings.parquet").select("vec_id", "embedding").collect()
    vectors = {r.vec_id: np.array(r.embedding, float) for r in rows if r.embedding and None not in r.embedding}
    vectors = {key: v for key, v in vectors.items() if np.isfinite(v).all() and v.any()}
    found = defaultdict(list)
    for r in queries.embedding_neighbours(spark, folder).orderBy("query_id", "rank").collect():
        found[r.query_id].append((r.vec_id, r.score))
    assert found.keys() == {key for key in vectors if key % 20 == 0}
    hits = total = 0
    for query, near in found.items():
        scores = {key: float((v * vectors[query]).sum()) for key, v in vectors.items() if key != query and len(v) == len(vectors[query])}
        best = sorted(scores, key=lambda key: (-round(scores[key], 9), key))[:20]
        assert len(near) == len(best) and all(score == pytest.approx(scores[key], abs=1e-9) for key, score in near)
        hits, total = hits + len(set(best) & {key for key, _ in near}), total + len(best)
    assert hits >= 0.9 * total


def test_pipeline(spark, folder, texts, scratch):
    found = corpus_pipeline.run(spark, folder).collect()
    assert found and {r.doc_id for r in found} <= texts.keys()
    for row in found:
        assert row.restored and row.n_tokens == len(row.ids)
        assert any(c.isalpha() for c in texts[row.doc_id])
    for name in ("documents", "labels"):
        spark.read.parquet(f"{folder}/{name}.parquet").limit(0).write.parquet(f"{scratch}/{name}.parquet")
    assert corpus_pipeline.run(spark, scratch).count() == 0
