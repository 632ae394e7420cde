"""Corpus operators against plain Python, on small tables with odd rows."""

from __future__ import annotations

import base64
import hashlib
import os
import random
import re
import time

import numpy as np
import pyarrow as pa
import pytest
import tiktoken
import xxhash
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from logfold.llm.groups import connected_components
from logfold.llm import (
    byte_pairs, languages, licenses, minhash, mixing, neighbours, pieces, simhash, token_files, toxicity, warc,
)

SCHEMA = "doc_id bigint, text string, lang string, source string, size string, score string"
#: Invented words per language; the last of each are the invented insults of the toxicity test.
WORDS = {
    "aa": "thon wher shing oftha ently blar grumfol".split(),
    "bb": "schen keitung auver dieß entz pfau lowerix".split(),
}


def text_of(draw: random.Random, lang: str, count: int, toxic: bool = False) -> str:
    words = [draw.choice(WORDS[lang][:-1]) for _ in range(count)]
    for _ in range(3 * toxic):
        words.insert(draw.randrange(len(words)), WORDS[lang][-1] + draw.choice(["a", "en", ""]))
    return " ".join(words)


def test_remembered_pieces_are_rarely_encoded_again():
    """Two pieces that want the same place in the memory both stay; made-up words."""
    asked = []

    def encode_pieces(found):
        asked.append(len(found))
        return np.array([len(piece) for piece in found], np.uint32), np.ones(len(found), np.int64)

    encoder = pieces.PieceEncoder(encode_pieces, slots=1 << 12)
    text = " ".join(f"{'w' * (i % 20)}{chr(97 + i // 26 % 26)}{chr(97 + i % 26)}" for i in range(600))
    expected = [len(word) + (i > 0) for i, word in enumerate(text.split(" "))]
    for _ in range(4):
        assert encoder.encode(pa.array([text, None, ""]))[0].tolist() == expected
    assert asked[-1] < 0.03 * asked[0]


@pytest.fixture(scope="module")
def rows():
    draw = random.Random(3)
    made = [(i, text_of(draw, lang := draw.choice(["aa", "bb"]), draw.randint(5, 80)), lang, f"s{i % 3}", "x", "y") for i in range(120)]
    copied = made[7][1]
    odd = [None, "", "   \n\t ", "12 34", copied, copied, copied + " thon", "word " * 30_000, "é　x  y \x1c\n\nz 😀 don't", "MIT\nLicense, the Apache  license"]
    made += [(200 + i, text, None, None if i % 2 else "s0", None, None) for i, text in enumerate(odd)]
    return made


@pytest.fixture(scope="module")
def table(spark, rows):
    # Columns named like the operators' own output must do no harm.
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def test_languages_of_single_and_mixed_texts(spark, table, rows, empty):
    model = languages.fit_language_model(table)
    found = {r.doc_id: r for r in languages.identify_languages(table, model).collect()}
    assert len(found) == len(rows)
    assert all(found[i].lang_pred == lang for i, _, lang, *_ in rows if lang)
    assert {found[200 + i].lang_pred for i in range(4)} == {"und"}
    draw = random.Random(4)
    both = text_of(draw, "aa", 300) + " " + text_of(draw, "bb", 100)
    mixed = languages.identify_languages(spark.createDataFrame([(both,)], "text string"), model).first()
    assert mixed.languages == ["aa", "bb"] and mixed.shares[0] == pytest.approx(0.75, abs=0.05)
    untaught = languages.fit_language_model(empty)
    assert {r.lang_pred for r in languages.identify_languages(table, untaught).collect()} == {"und"}
    assert languages.identify_languages(empty, model).count() == 0


def test_unlabelled_documents_keep_their_place_in_the_pipeline(spark, table, rows):
    unlabelled = table.withColumn("lang", F.lit(None).cast("string"))
    kept = {r.doc_id for r in corpus_pipeline.drop_undetermined(spark, unlabelled, "").collect()}
    assert kept == {i for i, text, *_ in rows if any(map(str.isalpha, text or ""))}


def test_toxicity_on_held_out_texts(spark, table):
    draw = random.Random(5)
    made = [(i, text_of(draw, lang := draw.choice(["aa", "bb"]), 60, i % 4 == 0), lang, int(i % 4 == 0)) for i in range(600)]
    known = spark.createDataFrame(made[:450], "doc_id bigint, text string, lang string, toxic int")
    spoken = languages.fit_language_model(known)
    model = toxicity.fit_toxicity(known.drop("toxic"), known.select("doc_id", "toxic"), spoken)
    new = spark.createDataFrame(made[450:], "doc_id bigint, text string, lang string, toxic int")
    scored = toxicity.score_toxicity(new, model).collect()
    assert sum(r.predicted == r.toxic for r in scored) >= 0.97 * len(scored)
    odd = toxicity.score_toxicity(table, model).collect()
    assert all(0 <= r.score <= 1 for r in odd) and not any(r.predicted for r in odd if r.doc_id < 120)
    untaught = toxicity.fit_toxicity(known, known.select("doc_id", F.lit(0).alias("toxic")), spoken)
    assert {r.score for r in toxicity.score_toxicity(new, untaught).collect()} == {0.0}


def test_toxicity_learns_from_long_texts(spark):
    """Only long texts show the invented insult."""
    draw = random.Random(6)
    made = [(i, text_of(draw, "aa", 60), 0) for i in range(200)]
    made += [(200 + i, " ".join([text_of(draw, "aa", 400, True)] * 100), 1) for i in range(20)]
    assert min(len(text) for _, text, toxic in made if toxic) > 200_000
    known = spark.createDataFrame(made, "doc_id bigint, text string, toxic int")
    nobody = languages.LanguageModel([], np.zeros((0, languages.CODES), np.float32))
    model = toxicity.fit_toxicity(known.drop("toxic"), known.select("doc_id", "toxic"), nobody)
    scores = model.scores([text_of(draw, "aa", 60, True), text_of(draw, "aa", 60)])
    assert scores[0] > 0.5 > scores[1]


def test_few_toxic_texts_are_learned_in_one_task(spark, monkeypatch):
    """However many parts the texts lie in, the network is exchanged once, not in each of the rounds."""
    draw = random.Random(7)
    made = [(i, text_of(draw, "aa", 30, i % 4 == 0), int(i % 4 == 0)) for i in range(300)]
    known = spark.createDataFrame(made, "doc_id bigint, text string, toxic int").repartition(9)
    parts, total = [], toxicity._total

    def counted(rows, of_task):
        parts.append(rows.rdd.getNumPartitions())
        return total(rows, of_task)

    monkeypatch.setattr(toxicity, "_total", counted)
    nobody = languages.LanguageModel([], np.zeros((0, languages.CODES), np.float32))
    toxicity.fit_toxicity(known.drop("toxic"), known.select("doc_id", "toxic"), nobody)
    assert parts == [1, 1]


def test_trained_copies_exchange_what_changed(spark, monkeypatch):
    """The mean of two copies, weighted by texts, from a small part of their bytes; made-up texts."""
    draw = random.Random(8)
    made = [{"text": text_of(draw, "aa", 30, i % 4 == 0), "label": int(i % 4 == 0)} for i in range(300)]
    shares = [made[:200], made[200:]]
    table = spark.createDataFrame(spark.sparkContext.parallelize(shares, 2).flatMap(list), "text string, label int")
    changes, total = [], toxicity._total

    def kept(rows, of_task):
        changes.extend(of_task(iter([pa.RecordBatch.from_pylist(share)])) for share in shares)
        return total(rows, of_task)

    monkeypatch.setattr(toxicity, "_total", kept)
    network = toxicity.Network(np.linspace(-1, 1, toxicity.BUCKETS))
    start = network.numbers()
    toxicity._train(table, network, 1, 2)
    assert [texts for texts, _ in changes] == [200, 100]
    mean = sum(texts * change[:-1] for texts, change in changes) / 300
    assert np.abs(mean).max() > 0.01 and np.allclose(network.numbers(), start + mean, rtol=0, atol=1e-6)
    for _, change in changes:
        packed = toxicity._packed(change)
        assert np.array_equal(toxicity._unpacked(packed), change)
        assert len(pa.compress(packed, "lz4", asbytes=True)) < 0.1 * start.nbytes


def test_rows_with_wanted_keys_are_all_found(spark):
    rows = spark.range(50_000).withColumnRenamed("id", "k")
    wanted = rows.where("k % 7 = 3")
    found = toxicity._probably_in(rows, wanted, "k")
    assert found.join(wanted, "k").count() == wanted.count()
    assert found.join(wanted, "k", "left_anti").count() < 0.1 * rows.count()


def test_mix_reaches_its_targets(table, rows, empty):
    mixed = mixing.mix_sources(table).collect()
    assert len(mixed) == len(rows)
    sizes = {r.doc_id: len(re.findall(r"[^\x20\x09-\x0D]+", text or "")) for r in mixed for i, text, *_ in rows if i == r.doc_id}
    assert all(r["size"] == sizes[r.doc_id] and 0 <= r.copies <= 2 for r in mixed)
    by_source = {}
    for r in mixed:
        by_source.setdefault(r.source, []).append(r)
    total = sum(sizes.values())
    assert sum(own[0].target for own in by_source.values()) == pytest.approx(min(1.5 * total, 2 * total))
    for own in by_source.values():
        taken = sum(r.copies * r["size"] for r in own)
        assert abs(taken - own[0].target) <= 2 * max(r["size"] for r in own)
    assert sorted(mixing.mix_sources(table.repartition(5)).collect()) == sorted(mixed)
    copies = mixing.take_copies(mixing.mix_sources(table.drop("size", "score")))
    assert copies.count() == sum(r.copies for r in mixed) and copies.columns == ["doc_id", "text", "lang", "source"]
    assert mixing.mix_sources(empty).count() == 0


def test_mix_keeps_its_targets_in_many_parts(spark, monkeypatch):
    made = spark.range(3000).selectExpr("id AS doc_id", "repeat('w ', int(1 + id % 90)) AS text", "if(id % 3 = 0, 'a', null) AS source")
    monkeypatch.setattr(mixing, "PART_ROWS", 7)
    own = mixing.mix_sources(made).groupBy("source").agg(F.sum(F.col("copies") * F.col("size")), F.first("target"), F.count("*"))
    found = {source: (taken, target, rows) for source, taken, target, rows in own.collect()}
    assert {source: each[2] for source, each in found.items()} == {"a": 1000, None: 2000}
    assert all(taken == pytest.approx(target, rel=0.02) for taken, target, _ in found.values())


def test_excess_over_a_source_goes_to_the_others():
    targets = mixing.source_targets([("b", 1000), (None, 1000), ("a", 10)], (3, 1, 2), 1.5, 2)
    assert targets == {"a": 20.0, "b": pytest.approx(3015 / 3 - 20 / 3), None: pytest.approx(2 * (3015 / 3 - 20 / 3))}


@pytest.mark.parametrize("ids", [[5], [7] * 5000, list(range(9000)), [0, 4294967295, 3] * 50])
def test_token_blocks_round_trip(ids):
    ids = np.array(ids, np.uint32)
    blocks = [token_files.unpack_block(token_files.pack_block(ids[i : i + 4096])) for i in range(0, len(ids), 4096)]
    assert np.array_equal(np.concatenate(blocks), ids)


def test_token_files_hold_the_whole_sequence(spark, table, rows, empty, scratch):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    with open(path, encoding="utf-8") as file:
        definition = file.read()
    tokenizer = Tokenizer.from_file(path)
    tokenizer.encode_special_tokens = True
    files = token_files.write_token_files(spark, table, f"file://{scratch}/a", definition, end_id=2)
    read = {r.doc_id: r for r in token_files.read_token_files(files).collect()}
    start = 0
    for key, text, *_ in sorted(rows, key=lambda r: r[0]):
        ids = tokenizer.encode(text or "", add_special_tokens=False).ids + [2]
        assert read[key].start == start and np.frombuffer(read[key].token_bytes, "<u4").tolist() == ids
        start += len(ids)
    none = token_files.write_token_files(spark, empty, f"file://{scratch}/b", definition, end_id=2)
    assert token_files.read_token_files(none).count() == 0


def test_byte_pairs_equal_the_library(table, rows, empty):
    ranks = byte_pairs.read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken"))
    library = tiktoken.Encoding("test", pat_str=byte_pairs.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
    texts = {r[0]: r[1] or "" for r in rows}
    done = byte_pairs.decode_ids(byte_pairs.encode_texts(table, ranks), ranks).collect()
    assert len(done) == len(rows)
    for r in done:
        assert r.ids == library.encode_ordinary(texts[r.doc_id]) and bytes(r.decoded) == texts[r.doc_id].encode()
    at_once = byte_pairs.encode_and_decode(table, ranks).select(*done[0].__fields__).collect()
    assert sorted((r.doc_id, r.ids, r.decoded) for r in at_once) == sorted((r.doc_id, r.ids, r.decoded) for r in done)
    assert byte_pairs.encode_and_decode(empty, ranks).count() == 0
    long = ["ab" * 700, "x" * 999 + "\n\n  y", "   ", "a\x85b c  d", "one,two .three\nfour\n five "]
    encoder = byte_pairs.piece_encoder(ranks, byte_pairs.SPLIT_PATTERN)
    for _ in range(2):  # the second time from memory
        ids, offsets = encoder.encode(pa.array(long))
        assert [ids[a:b].tolist() for a, b in zip(offsets, offsets[1:])] == [library.encode_ordinary(t) for t in long]


def test_very_long_words_take_seconds():
    ranks = byte_pairs.read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken"))
    library = tiktoken.Encoding("test", pat_str=byte_pairs.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
    word = "".join(map(chr, np.random.default_rng(3).integers(97, 123, 300_000)))
    started = time.monotonic()
    ids = byte_pairs.BytePairs(ranks).encode([word.encode()])[0]
    assert time.monotonic() - started < 30  # some 2 seconds on an idle machine
    assert np.frombuffer(ids, "<u4").tolist() == library.encode_ordinary(word)


def _groups(values: list[int], near) -> list[int]:
    """Smallest position reachable from each one."""
    group = list(range(len(values)))
    for _ in values:
        group = [min(group[j] for j in range(len(values)) if near(values[i], values[j])) for i in range(len(values))]
    return group


def test_simhash_groups_equal_brute_force(spark, table, rows, empty):
    def plain(text):
        words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        hashes = [xxhash.xxh64_intdigest(" ".join(words[i : i + 4]).encode(), 42) for i in range(max(1, len(words) - 3))] if words else []
        return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))

    found = {r.doc_id: r for r in simhash.near_duplicate_groups(table).collect()}
    keys = sorted(r[0] for r in rows)
    texts = {r[0]: r[1] for r in rows}
    marks = [plain(texts[k]) for k in keys]
    assert [found[k].fingerprint % (1 << 64) for k in keys] == marks
    group = _groups(marks, lambda a, b: (a ^ b).bit_count() <= 4)
    assert [found[k].component for k in keys] == [keys[i] for i in group]
    kept = simhash.keep_one_of_each_group(table.union(table))
    assert sorted(r.doc_id for r in kept.collect()) == sorted({keys[i] for i in group})
    assert simhash.near_duplicate_groups(empty).count() == 0


@pytest.mark.parametrize("part_rows", [4096, 40])
def test_links_between_fingerprints_lose_no_group(spark, part_rows):
    """Large groups of near fingerprints, also dealt over parts, hang together as under brute force."""
    draw = random.Random(6)
    values = {draw.getrandbits(64) for _ in range(150)}
    centre = draw.getrandbits(64)
    values |= {centre ^ sum(1 << b for b in draw.sample(range(64), draw.randint(1, 6))) for _ in range(150)}
    values = sorted(values)
    nodes = spark.createDataFrame([(i, v - (1 << 64) if v >> 63 else v) for i, v in enumerate(values)], "node bigint, fingerprint bigint")
    links = simhash.link_fingerprints(nodes, 4, part_rows)
    found = {r.node: r.component for r in connected_components(links).collect()}
    assert [found.get(i, i) for i in range(len(values))] == _groups(values, lambda a, b: (a ^ b).bit_count() <= 4)


def test_minhash_estimates_and_groups(spark, table, rows, empty):
    compared = {r.doc_id: r for r in minhash.compare_with_edits(table, lambda text, after: text + after).collect()}
    keys = sorted((r[0] for r in rows), reverse=True)
    texts = {r[0]: r[1] or "" for r in rows}
    for key, after in zip(keys, keys[1:] + keys[:1]):
        edited = texts[key] + texts[after]
        assert compared[key].edited_sha256 == hashlib.sha256(edited.encode()).hexdigest()
        assert compared[key].n_chars == len(texts[key])
    assert compared[204].near_next == 0 or texts[204] == texts[203]
    assert compared[205].near_next == 1 and compared[205].fingerprint == compared[204].fingerprint
    assert minhash.compare_with_edits(empty, lambda text, after: text).count() == 0
    words = [str(i) for i in range(400)]
    near = [" ".join(words), " ".join(words[:395]), " ".join(words[5:]), " ".join(words[:200]), None, ""]
    groups = minhash.near_duplicates(spark.createDataFrame(list(enumerate(near)), "doc_id bigint, text string"))
    assert {r.doc_id: r.component for r in groups.collect()} == {0: 0, 1: 0, 2: 0, 3: 3, 4: 4, 5: 4}


def test_license_phrases_and_notices(spark, table, rows, empty):
    notice = licenses.NOTICES["mit-terms"].replace(" ", "\n  ").upper()
    more = [
        (1, "x " * 500 + notice + " y" * 500), (2, "General public\tLICENSE. mit-license; the mit licensee"),
        (3, "permission granted free of the software"), (4, None), (5, "summit license"),
    ]
    found = {r.doc_id: r for r in licenses.find_licenses(spark, spark.createDataFrame(more, "doc_id bigint, text string")).collect()}
    assert (found[1].labels, found[1].base_labels, found[1].score, found[1].n_base) == ("mit-terms", "", 1.0, 0)
    assert (found[2].base_labels, found[2].n_base, found[2].first_word, found[2].last_word, found[2].n_words) == ("gpl,mit", 2, 0, 3, 8)
    assert all((found[i].labels, found[i].n_base, found[i].first_word) == ("", 0, None) for i in (3, 4, 5))
    odd = {r.doc_id: r for r in licenses.find_licenses(spark, table).collect()}
    assert len(odd) == len(rows) and odd[209].base_labels == "apache,mit" and odd[207].n_words == 30_000
    assert licenses.find_licenses(spark, empty).count() == 0


def test_license_notices_need_their_words_in_order(spark):
    apache, gpl = licenses.NOTICES["apache-2.0"], licenses.NOTICES["gpl-3.0"]
    # Invented sentences around the notices.
    texts = {
        f"Wir kommen mit dem Zug. Released yesterday. {apache}.": "apache,apache-2.0",
        f"Er geht mit ihr. {gpl}.": "gpl,gpl-3.0",
        gpl.replace("version 3", "version 2") + ". 3 files": "gpl",
        "Licensed under CC BY 4.0": "",
        "Licensed under the CC BY-NC 4.0": "cc-by-nc-4.0",
        "x " * 62 + "Released under the MIT License": "mit",
        "license MIT the under released": "",
    }
    table = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    found = {r.doc_id: r.labels for r in licenses.find_licenses(spark, table).collect()}
    assert [found[i] for i in range(len(texts))] == list(texts.values())


def test_archives_round_trip(spark, empty, scratch):
    draw = random.Random(8)
    pages = [(i, f"http://a.example/{i} ü\r\nX: y", text_of(draw, "bb", 50)) for i in range(60)]
    pages += [(100 + i, None, html) for i, html in enumerate([None, "", "same", "same", "same"])]
    table = spark.createDataFrame(pages, "page_id bigint, url string, html string")
    read = {r.page_id: r for r in warc.read_archives(warc.write_archives(spark, table, f"file://{scratch}/a")).collect()}
    assert len(read) == len(pages)
    for key, _, html in pages:
        data = (html or "").encode()
        original = max(k for k, _, other in pages if (other or "") == (html or ""))
        digest = base64.b32encode(hashlib.sha1(data).digest()).decode()
        expected = (key, len(data), digest, "response", None) if key == original else (key, len(data), digest, "revisit", original)
        assert tuple(read[key]) == expected
    none = spark.createDataFrame([], "page_id bigint, url string, html string")
    assert warc.read_archives(warc.write_archives(spark, none, f"file://{scratch}/b")).count() == 0


def test_neighbours_equal_brute_force(spark):
    draw = np.random.default_rng(9)
    vectors = draw.normal(size=(3000, 12)) * draw.uniform(0.5, 2, (3000, 1))
    vectors[50:90] = vectors[40]
    made = [(i, v.tolist()) for i, v in enumerate(vectors)]
    odd = [(9000, None), (9020, [0.0] * 12), (9040, [float("nan")] * 12), (9060, [None] * 12), (9080, [1.0] * 3)]
    table = spark.createDataFrame(made + odd, "vec_id bigint, embedding array<double>")
    found = {}
    for r in neighbours.nearest_neighbours(table, F.col("vec_id") % 20 == 0, count=10, block_rows=1000).orderBy("query_id", "rank").collect():
        found.setdefault(r.query_id, []).append(r)
    hits = 0
    assert len(found) == 150
    for query, got in found.items():
        scores = (vectors * vectors[query]).sum(axis=1)
        scores[query] = -np.inf
        best = np.lexsort((np.arange(3000), -scores))[:10]
        hits += len({*best.tolist()} & {r.vec_id for r in got})
        assert [r["rank"] for r in got] == list(range(1, 11))
        assert all(r.score == pytest.approx(scores[r.vec_id], abs=1e-12) for r in got)
    assert hits >= 0.9 * 1500
