"""License notices in documents.

Two searches run over every whole text.  Short phrases are found wherever
their words stand consecutively.  Longer notices are found by an exact
set-similarity join: texts are cut into overlapping blocks, the tokens of a
block are put in order from the rarest to the most frequent in the corpus,
and a block meets a notice only if they share one of their first tokens, the
block has enough tokens, and enough of them are left behind the shared one.
A notice counts only if its words then stand there in order, with few edits,
and with the words that tell its license from others.  Whole license texts of
any length are found in the same way by blocks of their own length, see
``license_templates``.  Only DataFrame functions are used.
"""

from __future__ import annotations

import math
import re

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from logfold.config import scratch_path
from logfold.llm.license_templates import find_templates, possible_templates, read_templates

#: Label and words of the phrases that are searched as they are.
PHRASES = {"mit": "mit license", "apache": "apache license", "gpl": "general public license"}

#: Label and text of notices that are found by the words they share with a block.
NOTICES = {
    "apache-2.0": "Licensed under the Apache License, Version 2.0",
    "bsd": "Redistribution and use in source and binary forms, with or without modification, are permitted",
    "cc-by-nc-4.0": "Licensed under CC BY-NC 4.0",
    "gpl-3.0": "This work is licensed under the GNU General Public License, version 3",
    "mit": "Released under the MIT License",
    "mit-terms": "Permission is hereby granted, free of charge, to any person obtaining a copy of this software",
    "mpl-2.0": "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0",
}

#: Consecutive words without which a notice names another license, or none.
DISTINCTIVE = {
    "apache-2.0": "Apache License, Version 2.0",
    "cc-by-nc-4.0": "BY-NC 4.0",
    "gpl-3.0": "General Public License, version 3",
    "mit": "MIT License",
    "mpl-2.0": "Mozilla Public License, v. 2.0",
}

#: ASCII letters and digits and everything outside ASCII, as a Java character class.
_WORD = r"0-9A-Za-z\x80-\x{10FFFF}"
#: Words by which a block moves on; a block is over twice as long, so no notice of up to this length is cut.
STEP = 64


def _words(text: Column) -> Column:
    return F.regexp_count(text, F.lit(f"[{_WORD}]+")).cast("bigint")


def _phrase_pattern(phrases: dict[str, str]) -> str:
    """Matches any phrase between word edges, ignoring the case of ASCII letters; the phrase is group 1."""
    each = "|".join(f"[^{_WORD}]+".join(map(re.escape, phrase.split())) for phrase in phrases.values())
    return f"(?i)(?<![{_WORD}])({each})(?![{_WORD}])"


def _sequence(text: str) -> list[str]:
    return re.findall(r"[0-9a-z]+", text.lower())


def _tokens(text: str) -> list[str]:
    return sorted(set(_sequence(text)))


def _fewest_edits(words: Column, letters: dict[str, str]) -> Column:
    """Edits from the notice ``code`` to the most similar run of words that holds ``mark``, null without any.

    Runs are as long as the notice or up to ``more`` words longer.  Words are
    written as one letter each, so that strings can be compared.
    """
    letter_of = F.create_map(*[F.lit(x) for pair in letters.items() for x in pair])
    written = F.array_join(F.transform(words, lambda word: F.coalesce(letter_of[word], F.lit("_"))), "")
    starts, lengths = F.sequence(F.lit(1), F.lit(STEP)), F.sequence(F.length("code"), F.length("code") + F.col("more"))
    cut = lambda text: F.flatten(F.transform(starts, lambda start: F.transform(lengths, lambda length: F.substring(text, start, length))))
    # As a variable of a function the text is written once, not again for each run.
    runs = F.element_at(F.transform(F.array(written), cut), 1)
    runs = F.filter(runs, lambda run: F.contains(run, F.col("mark")))
    return F.array_min(F.transform(runs, lambda run: F.levenshtein(run, F.col("code"))))


def _blocks_of_notices(scanned: DataFrame, notices: dict[str, str], distinctive: dict[str, str], threshold: float) -> DataFrame:
    """Label and share of each notice found in a block of a row of ``scanned``."""
    spark = scanned.sparkSession
    wanted = {label: _tokens(text) for label, text in notices.items()}
    # One row for each token of the notices.
    counted = scanned.select(F.explode("__known").alias("token")).groupBy("token").count().collect()
    frequency = {token: 0 for tokens in wanted.values() for token in tokens} | {r[0]: r[1] for r in counted}
    order = sorted(frequency, key=lambda token: (frequency[token], token))
    letters = {token: chr(0x4E00 + i) for i, token in enumerate(order)}
    write = lambda text: "".join(letters[token] for token in _sequence(text))
    index = []
    for label, tokens in wanted.items():
        tokens.sort(key=order.index)
        need = math.ceil(threshold * len(tokens))
        code, mark = write(notices[label]), write(distinctive.get(label, ""))
        more = len(code) - math.ceil(threshold * len(code))
        index += [(label, token, i, need, tokens, code, mark, more) for i, token in enumerate(tokens[: len(tokens) - need + 1])]
    schema = "label string, token string, i int, need int, notice array<string>, code string, mark string, more int"
    heads = F.broadcast(spark.createDataFrame(index, schema))  # as many rows as the notices have tokens
    least = min(row[3] for row in index)

    starts = F.sequence(F.lit(0), F.greatest(F.size("__words") - 1, F.lit(0)), F.lit(STEP))
    blocks = scanned.where(F.col("__words").isNotNull()).select("__row", "__words", F.explode(starts).alias("start"))
    ordered = F.array(*[F.lit(token) for token in order])
    blocks = blocks.select("__row", F.slice("__words", F.col("start") + 1, math.ceil((3 - threshold) * STEP)).alias("words"))
    blocks = blocks.withColumn("block", F.array_intersect(ordered, "words"))
    blocks = blocks.where(F.size("block") >= least)
    met = blocks.select("__row", "words", "block", F.posexplode("block").alias("j", "token")).join(heads, "token")
    left_in_both = F.least(F.size("notice") - F.col("i"), F.size("block") - F.col("j"))
    met = met.where((F.size("block") >= F.col("need")) & (left_in_both >= F.col("need")))
    met = met.where(F.size(F.array_intersect("block", "notice")) >= F.col("need"))
    share = (F.length("code") - _fewest_edits(F.col("words"), letters)) / F.length("code")
    return met.select("__row", "label", share.alias("share")).where(F.col("share") >= threshold)


def find_licenses(
    spark: SparkSession,
    df: DataFrame,
    text: str = "text",
    phrases: dict[str, str] = PHRASES,
    notices: dict[str, str] = NOTICES,
    threshold: float = 0.8,
    distinctive: dict[str, str] = DISTINCTIVE,
    templates: dict[str, str] | None = None,
) -> DataFrame:
    """The phrases, notices and license texts found in each whole text, beside the other columns of ``df``.

    ``n_words`` counts the words, ``n_base`` the places of phrases;
    ``first_word`` and ``last_word`` are the word positions at which the
    first and last of those start, null without any.  ``base_labels`` names
    the phrases, ``labels`` also the notices and license texts found; both are
    sorted and comma-joined.  A notice is found where a run of words turns into it
    by edits of at most ``1 - threshold`` of its words, with as large a
    share of its distinct words nearby; the run must hold the words that
    ``distinctive`` gives for the label, which are part of the notice.
    ``templates`` are license texts by label, those of the library unless
    given; notices of more than ``STEP`` words are searched like them.
    ``score`` is the largest share of a notice left without edits or of a
    license text's pairs of words, 0 without any.  A null text is an empty one.
    """
    templates = dict(read_templates() if templates is None else templates)
    long = {label: notice for label, notice in notices.items() if len(_sequence(notice)) > STEP}
    # A label may have both a short notice and a whole text.
    templates |= long
    notices = {label: notice for label, notice in notices.items() if label not in long}
    added = ["n_words", "n_base", "first_word", "last_word", "base_labels", "labels", "score"]
    whole = F.coalesce(F.col(text), F.lit(""))
    pattern = F.lit(_phrase_pattern(phrases))
    hint = "(?i)" + "|".join(sorted({re.escape(phrase.split()[-1]) for phrase in phrases.values()}))
    places = F.when(whole.rlike(hint), F.regexp_extract_all(whole, pattern, F.lit(1))).otherwise(F.array().cast("array<string>"))
    others = df.drop(text, *added).columns
    wanted = [_tokens(notice) for notice in notices.values()]
    vocabulary = sorted({token for tokens in wanted for token in tokens})
    possible = F.lit(False)
    for tokens in wanted:
        shared = F.array_intersect("__known", F.array(*[F.lit(token) for token in tokens]))
        possible = possible | (F.size(shared) >= math.ceil(threshold * len(tokens)))
    words = F.split(F.lower(whole), f"[^{_WORD}]+")

    scanned = df.drop(*added).withColumn("__places", places)
    some = F.size("__places") > 0
    around = F.split(whole, pattern, -1)
    last_place = F.element_at("__places", -1)
    first_word = F.when(some, _words(F.element_at(around, 1)))
    last_word = F.when(some, _words(whole) - _words(F.element_at(around, -1)) - _words(last_place))
    plain = F.transform("__places", lambda place: F.lower(F.regexp_replace(place, f"[^{_WORD}]+", " ")))
    label_of = F.create_map(*[F.lit(x) for label, phrase in phrases.items() for x in (phrase, label)])
    scanned = scanned.select(
        *others,
        F.monotonically_increasing_id().alias("__row"),
        _words(whole).alias("n_words"),
        F.size("__places").cast("bigint").alias("n_base"),
        first_word.alias("first_word"),
        last_word.alias("last_word"),
        F.array_distinct(F.transform(plain, lambda phrase: label_of[phrase])).alias("__base"),
        F.array_intersect(words, F.array(*[F.lit(token) for token in vocabulary])).alias("__known"),
        words.alias("__words"),
    )
    scanned = scanned.withColumn("__templates", possible_templates(F.col("__words"), templates, threshold))
    # Only texts with enough words of one notice or license text keep their words.
    scanned = scanned.withColumn("__short", possible)
    scanned = scanned.withColumn("__words", F.when(F.col("__short") | (F.size("__templates") > 0), F.col("__words")))
    folder = scratch_path(spark, "license-scan")
    scanned.write.parquet(folder)
    scanned = spark.read.parquet(folder)
    texts = scanned.where(F.size("__templates") > 0)
    texts = texts.select(F.col("__row").alias("row"), F.col("__words").alias("words"), F.col("__templates").alias("possible"))
    found = find_templates(texts, templates, threshold).withColumnRenamed("row", "__row")
    if notices:
        short = scanned.where("__short").drop("__templates", "__short")
        found = found.unionByName(_blocks_of_notices(short, notices, distinctive, threshold))
    found = found.groupBy("__row").agg(F.collect_set("label").alias("__labels"), F.max("share").alias("score"))
    join = lambda labels: F.array_join(F.array_sort(labels), ",")
    both = F.array_union("__base", F.coalesce("__labels", F.array().cast("array<string>")))
    return scanned.join(found, "__row", "left").select(
        *others,
        "n_words",
        "n_base",
        "first_word",
        "last_word",
        join(F.col("__base")).alias("base_labels"),
        join(both).alias("labels"),
        F.coalesce("score", F.lit(0.0)).alias("score"),
    )
