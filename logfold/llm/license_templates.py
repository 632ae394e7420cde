"""Whole license texts found in documents by an exact set-similarity join.

Each template has blocks of its own: runs of words somewhat longer than the
template that start every quarter of its length, so one of them holds the whole
text wherever it stands.  A block meets a template if it contains a given share
of its distinct words.  With the words of a template in order from the rarest
to the most frequent, such a block must share one of the first few, which is
what the join looks for; its length and the words left behind the shared one
then decide.  Only DataFrame functions are used.
"""

from __future__ import annotations

import math
import re
from pathlib import Path

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

FOLDER = Path(__file__).with_name("license_texts")
#: Share of a template's distinct words, the longest ones, by which whole texts are sifted.
SIFTED = 0.4
#: Least share of a template's pairs of neighbouring words; fewer mean other sentences with the same words.
PAIRS = 0.5


def read_templates(folder: str | Path = FOLDER) -> dict[str, str]:
    """Label and text of every ``.txt`` file in a folder, the label being its name."""
    return {path.stem: path.read_text(encoding="utf-8") for path in sorted(Path(folder).glob("*.txt"))}


def sequence(text: str) -> list[str]:
    """Lower-cased words: ASCII letters and digits, and everything outside ASCII."""
    return re.findall("[0-9a-z\x80-\U0010ffff]+", text.lower())


def _pairs(words: list[str]) -> set[str]:
    return {f"{a} {b}" for a, b in zip(words, words[1:])}


def _needed(words: set[str] | list[str], threshold: float) -> int:
    return math.ceil(threshold * len(set(words)))


def families(templates: dict[str, str]) -> dict[str, str]:
    """For each template the first of those that it is so alike to that one could be taken for the other."""
    pairs = {label: _pairs(sequence(text)) for label, text in templates.items()}
    family: dict[str, str] = {}
    for label, own in pairs.items():
        alike = [other for other in family if len(own & pairs[other]) >= PAIRS * min(len(own), len(pairs[other]))]
        first = min([family[other] for other in alike], default=label)
        merged = {family[other] for other in alike}
        family = {other: first if of in merged else of for other, of in family.items()} | {label: first}
    return family


def possible_templates(words: Column, templates: dict[str, str], threshold: float) -> Column:
    """Labels of the templates that a text with these words might hold.

    A text with enough of a template's words has enough of its longest ones;
    those are rare in other texts.
    """
    if not templates:
        return F.array().cast("array<string>")
    sifted = {}
    for label, text in templates.items():
        distinct = set(sequence(text))
        longest = sorted(distinct, key=lambda word: (-len(word), word))[: math.ceil(SIFTED * len(distinct))]
        sifted[label] = longest, len(longest) - (len(distinct) - _needed(distinct, threshold))
    literal = lambda values: F.array(*[F.lit(value) for value in values])
    shortest = min(_needed(sequence(text), threshold) for text in templates.values())
    fewest = min(need for _, need in sifted.values())
    vocabulary = literal(sorted({word for longest, _ in sifted.values() for word in longest}))

    def labels(shared: Column) -> Column:
        hits = [
            F.when(F.size(F.array_intersect(shared, literal(longest))) >= need, F.lit(label)) for label, (longest, need) in sifted.items()
        ]
        return F.when(F.size(shared) >= fewest, F.array_compact(F.array(*hits)))

    # Bound to a name inside the expression, so that the words are looked up once for all templates.
    shared = F.when(F.size(words) >= shortest, F.array_intersect(words, vocabulary))
    return F.coalesce(F.element_at(F.transform(F.array(shared), labels), 1), F.array().cast("array<string>"))


def find_templates(texts: DataFrame, templates: dict[str, str], threshold: float) -> DataFrame:
    """``row, label, share`` of every template found in a text.

    ``texts`` has ``row``, ``words`` and ``possible``, the labels to look for.
    ``share`` is the share of the template's pairs of neighbouring words in
    the best block.  Of templates of one family, which hold most of each
    other, only the one with the largest share counts, the longer one in a tie.
    """
    spark = texts.sparkSession
    family = families(templates)
    wanted = {label: sequence(text) for label, text in templates.items()}
    vocabulary = spark.createDataFrame([(word,) for word in sorted({w for words in wanted.values() for w in words})], "word string")
    # As many rows as the templates have distinct words.
    seen = texts.where(F.size("possible") > 0).select(F.explode(F.array_distinct("words")).alias("word"))
    frequency = dict(map(tuple, seen.join(F.broadcast(vocabulary), "word").groupBy("word").count().collect()))

    rows, heads = [], []
    for label, words in wanted.items():
        ordered = sorted(set(words), key=lambda word: (frequency.get(word, 0), word))
        need = _needed(ordered, threshold)
        rows.append((label, family[label], len(words), ordered, sorted(_pairs(words)), need))
        heads += [(label, word, place) for place, word in enumerate(ordered[: len(ordered) - need + 1])]
    columns = "label string, family string, length int, template array<string>, pairs array<string>, need int"
    known = F.broadcast(spark.createDataFrame(rows, columns))
    index = F.broadcast(spark.createDataFrame(heads, "label string, first string, place int"))

    step = F.greatest(F.floor(F.col("length") / 4), F.lit(1)).cast("int")
    longest = F.ceil(F.col("length") * (2 - threshold)).cast("int") + step
    starts = F.sequence(F.lit(0), F.greatest(F.size("words") - 1, F.lit(0)), step)
    looked = texts.select("row", "words", F.explode("possible").alias("label")).join(known, "label")
    blocks = looked.select("*", F.explode(starts).alias("start")).withColumn("block", F.slice("words", F.col("start") + 1, longest))
    blocks = blocks.withColumn("shared", F.array_intersect("template", "block")).where(F.size("shared") > 0)
    met = blocks.withColumn("first", F.element_at("shared", 1)).join(index, ["label", "first"])
    left = F.size("template") - F.col("place")
    met = met.where((left >= F.col("need")) & (F.size("shared") >= F.col("need")))
    neighbours = F.zip_with("block", F.slice("block", 2, F.size("block")), lambda a, b: F.concat_ws(" ", a, b))
    share = F.size(F.array_intersect("pairs", neighbours)) / F.size("pairs")
    met = met.select("row", "family", "label", "length", share.alias("share")).where(F.col("share") >= PAIRS)
    best = met.groupBy("row", "family").agg(F.max(F.struct("share", "length", "label")).alias("best"))
    return best.select("row", "best.label", "best.share")
