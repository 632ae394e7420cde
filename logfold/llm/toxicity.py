"""Toxicity scores of whole texts from a small convolutional network.

Every word is the sum of hashed embeddings of itself and its beginnings, so
inflected forms share what is learned.  Filters over one, two and three
neighbouring words are max-pooled over the text and joined by a logistic
unit.  The network learns from all labelled texts: in each round every task
trains a copy on its own texts, and the next round starts from their mean.
A fifth of the texts is kept back to set the decision threshold of each
language, and scores are shifted so that the threshold lies at 0.5.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from logfold.llm.batches import ByteWords, add_columns, per_text, slices
from logfold.llm.languages import LanguageModel
from logfold.sources.sinks import stored

BUCKETS = 1 << 16
DIMENSIONS = 12
WIDTHS = (1, 2, 3)
FILTERS = 6
#: Bytes of the word beginnings that get an embedding; the whole word comes last.
BEGINNINGS = (4, 5, 6, 7)
PIECES = len(BEGINNINGS) + 1
#: Texts of one gradient step.
GROUP = 32
#: Labelled texts, and bytes of them, from which on one more task trains a copy of the network.
LEARNER_TEXTS = 16_384
LEARNER_BYTES = 1 << 26
#: Rows of one bitmap of keys.
BITMAP = 1 << 15
#: Arrays of tasks are added up in so many parts.
PARTS = 64


def piece_ids(words: ByteWords) -> np.ndarray:
    """Embedding rows of each word: its beginnings and the word itself."""
    data = words.bytes
    eight = np.ndarray(len(data) - 7, "<u8", data, strides=(1,))
    sizes = words.ends - words.starts
    masks = np.array([(1 << 8 * n) - 1 for n in range(9)], np.uint64)
    first, last = eight[words.starts], eight[np.maximum(words.ends - 8, words.starts)]
    keys = [first & masks[np.minimum(sizes, n)] for n in BEGINNINGS]
    keys.append((first ^ (last << np.uint64(1))) & masks[np.minimum(sizes, 8)] ^ sizes.astype(np.uint64))
    out = np.empty((len(sizes), PIECES), np.uint16)
    for i, key in enumerate(keys):
        mixed = (key + np.uint64(i + 1)) * np.array(0x9E3779B97F4A7C15, np.uint64)
        out[:, i] = (mixed ^ mixed >> np.uint64(31)) * np.array(0xBF58476D1CE4E5B9, np.uint64) >> np.uint64(48)
    return out


class Network:
    """Embeddings, filters and output unit, with one training step for a group of texts."""

    def __init__(self, association: np.ndarray, seed: int = 7):
        draw = np.random.default_rng(seed)
        self.embeddings = draw.normal(0, 0.02, (BUCKETS, DIMENSIONS)).astype(np.float32)
        # The first dimension starts at how clearly a piece goes with the positive label.
        self.embeddings[:, 0] = association
        self.filters = [draw.normal(0, 0.2, (w, FILTERS, DIMENSIONS)).astype(np.float32) for w in WIDTHS]
        for weights in self.filters:
            weights[:, :, 0] = np.abs(weights[:, :, 0]) + 0.5
        self.bias = np.zeros(FILTERS * len(WIDTHS), np.float32)
        self.weights = np.full(FILTERS * len(WIDTHS), 0.3, np.float32)
        self.offset = np.float32(-1)

    def _arrays(self) -> list[np.ndarray]:
        return [self.embeddings, *self.filters, self.bias, self.weights]

    def numbers(self) -> np.ndarray:
        """All that is learned, in one array."""
        return np.concatenate([a.ravel() for a in self._arrays()] + [[self.offset]]).astype(float)

    def set_numbers(self, numbers: np.ndarray) -> None:
        at = 0
        for array in self._arrays():
            array[...] = numbers[at : at + array.size].reshape(array.shape)
            at += array.size
        self.offset = np.float32(numbers[at])

    def _forward(self, ids: np.ndarray, first: np.ndarray):
        counts = np.diff(first)
        # Zeros behind every text keep a window from reading the next one.
        at = np.arange(len(ids)) + np.repeat(np.arange(len(counts)), counts) * (WIDTHS[-1] - 1)
        rows = np.zeros((len(ids) + (WIDTHS[-1] - 1) * (len(counts) + 1), DIMENSIONS), np.float32)
        rows[at] = sum(self.embeddings[ids[:, i]] for i in range(ids.shape[1]))
        maps = []
        for width, weights in zip(WIDTHS, self.filters):
            window = sum(weights[j] @ rows[j : len(rows) - width + 1 + j].T for j in range(width))
            maps.append(window[:, at])
        maps = np.concatenate(maps) + self.bias[:, None]
        pooled = per_text(np.maximum, maps, first, 0)
        return maps, pooled, rows, at

    def scores(self, ids: np.ndarray, first: np.ndarray) -> np.ndarray:
        """Log-odds of each text."""
        pooled = self._forward(ids, first)[1]
        return self.weights @ np.tanh(pooled) + self.offset

    def train(self, ids: np.ndarray, first: np.ndarray, labels: np.ndarray, rate: float) -> None:
        """One gradient step; only the window that a filter picked in a text is changed."""
        maps, pooled, rows, at = self._forward(ids, first)
        squashed = np.tanh(pooled)
        error = 1 / (1 + np.exp(-(self.weights @ squashed + self.offset))) - labels
        slope = error * self.weights[:, None] * (1 - squashed**2) / len(labels)
        self.weights -= rate * (squashed @ error / len(labels))
        self.offset -= rate * error.mean()
        self.bias -= rate * slope.sum(axis=1)
        full = np.flatnonzero(np.diff(first))
        for i in range(len(maps)):
            width, f = WIDTHS[i // FILTERS], i % FILTERS
            weights = self.filters[i // FILTERS]
            hits = np.flatnonzero(maps[i] == np.repeat(pooled[i], np.diff(first)))
            picked = hits[np.searchsorted(hits, first[:-1][full])]
            for j in range(width):
                into = at[picked] + j
                change = np.outer(slope[i, full], weights[j, f])
                weights[j, f] -= rate * (slope[i, full] @ rows[into])
                inside = picked + j < first[1:][full]
                for piece in ids[picked[inside] + j].T:
                    np.subtract.at(self.embeddings, piece, rate * change[inside])


@dataclass
class ToxicityModel:
    """A trained network with the log-odds at which each language's texts count as toxic."""

    network: Network | None
    languages: LanguageModel
    thresholds: np.ndarray

    def scores(self, texts: list[str | None]) -> np.ndarray:
        """Score of each text, from 0 to 1; a model trained without toxic examples gives 0."""
        if self.network is None:
            return np.zeros(len(texts))
        words = ByteWords(texts)
        logits = self.network.scores(piece_ids(words), words.first)
        limits = self.thresholds[self.languages.best(words)] if self.languages.languages else self.thresholds[-1]
        return 1 / (1 + np.exp(-np.clip(logits - limits, -30, 30).astype(float)))


def _association(seen: np.ndarray, share: float, texts: int) -> np.ndarray:
    """How far each piece's texts are from the usual share of toxic ones, from -1 to 1.

    ``seen`` counts the texts of each label with a piece.  From 8,000 texts on
    the result no longer grows with their number.
    """
    total = seen.sum(axis=0)
    apart = (seen[1] - share * total) / (np.sqrt(total * share * (1 - share)) + 1)
    return np.clip(apart * min(1.0, 8_000 / texts) ** 0.5 / 10, -1, 1)


def _threshold(logits: np.ndarray, clean: np.ndarray, toxic: np.ndarray) -> float:
    """Middle of the range of thresholds with the fewest mistakes; ``logits`` are distinct and rise."""
    missed = np.concatenate([[0], np.cumsum(toxic)])
    false = np.concatenate([np.cumsum(clean[::-1])[::-1], [0]])
    wrong = missed + false
    edges = np.concatenate([[logits[0] - 1], (logits[1:] + logits[:-1]) / 2, [logits[-1] + 1]])
    return float(np.median(edges[wrong == wrong.min()]))


def _texts(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple[ByteWords, np.ndarray]]:
    """Words and labels of some texts at a time."""
    for batch in batches:
        for part in slices(batch, "text"):
            yield ByteWords(part.column("text").to_pylist()), part.column("label").to_numpy()


def _packed(numbers: np.ndarray) -> bytes:
    """First bytes of all numbers, then their second ones and so on: many are alike, so Spark's compression shrinks them."""
    return numbers.view(np.uint8).reshape(-1, numbers.itemsize).T.tobytes()


def _unpacked(packed: bytes) -> np.ndarray:
    places = np.frombuffer(packed, np.uint8).reshape(np.dtype(float).itemsize, -1)
    return np.ascontiguousarray(places.T).view(float).ravel()


def _total(rows: DataFrame, of_task: Callable[[Iterator[pa.RecordBatch]], tuple[int, np.ndarray]]) -> np.ndarray:
    """Sum of the arrays, each times its weight, that ``of_task`` makes of the rows of each task, added up by Spark."""

    def parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        weight, array = of_task(batches)
        numbers = [_packed(part) for part in np.array_split(array, PARTS)]
        columns = [pa.array(range(PARTS), pa.int32()), pa.array([weight] * PARTS, pa.int64()), pa.array(numbers, pa.binary())]
        yield pa.RecordBatch.from_arrays(columns, ["part", "weight", "numbers"])

    def add(found: pa.Table) -> pa.Table:
        # In a fixed order, so that every run gets the same sum.
        weighted = sorted(zip(found["weight"].to_pylist(), found["numbers"].to_pylist()))
        total = sum(weight * _unpacked(numbers) for weight, numbers in weighted)
        return pa.table({"part": found["part"][:1], "numbers": pa.array([total.tobytes()], pa.binary())})

    made = rows.mapInArrow(parts, "part int, weight bigint, numbers binary")
    added = made.groupBy("part").applyInArrow(add, "part int, numbers binary").collect()
    return np.concatenate([np.frombuffer(row.numbers) for row in sorted(added)])


def _count_pieces(batches: Iterator[pa.RecordBatch]) -> tuple[int, np.ndarray]:
    seen = np.zeros((2, BUCKETS))
    for words, labels in _texts(batches):
        pieces = piece_ids(words)
        for label, a, b in zip(labels, words.first, words.first[1:]):
            seen[label, np.unique(pieces[a:b])] += 1
    return 1, seen.ravel()


def _train(rows: DataFrame, network: Network, rounds: int, learners: int) -> None:
    """Train a copy of the network in each of ``learners`` tasks and start the next round from their mean, weighted by texts.

    A single learner needs no mean and goes through all rounds in its task.
    Copies are exchanged as differences from their start: much of a network
    does not change in a round, and the rest only a little.
    """

    def learner(first: int, last: int) -> Callable[[Iterator[pa.RecordBatch]], tuple[int, np.ndarray]]:
        start = network.numbers()

        def train(batches: Iterator[pa.RecordBatch]) -> tuple[int, np.ndarray]:
            own = Network(np.zeros(BUCKETS))
            own.set_numbers(start)
            texts = 0
            kept = list(batches) if last - first > 1 else batches
            for i in range(first, last):
                draw, rate, texts = np.random.default_rng(i), 0.5 / (1 + 5 * i / rounds), 0
                for words, labels in _texts(kept):
                    pieces, counts, order = piece_ids(words), words.counts, draw.permutation(len(labels))
                    for some in np.array_split(order, -(-len(order) // GROUP)):
                        ids = np.concatenate([pieces[words.first[i] : words.first[i + 1]] for i in some])
                        own.train(ids, np.concatenate([[0], np.cumsum(counts[some])]), labels[some].astype(np.float32), rate)
                    texts += len(labels)
            return texts, np.append(own.numbers() - start, 1)

        return train

    step = rounds if learners == 1 else 1
    for first in range(0, rounds, step):
        total = _total(rows, learner(first, first + step))
        network.set_numbers(network.numbers() + total[:-1] / total[-1])


def _thresholds(rows: DataFrame, network: Network, languages: LanguageModel) -> np.ndarray:
    """Best threshold of each language and, last, of all texts, to a thousandth."""

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for words, labels in _texts(batches):
            spoken = languages.best(words) if languages.languages else np.zeros(len(labels), int)
            logits = np.round(network.scores(piece_ids(words), words.first) * 1000).astype(np.int64)
            yield pa.RecordBatch.from_arrays([pa.array(spoken), pa.array(logits), pa.array(labels)], ["language", "logit", "label"])

    scored = rows.mapInArrow(score, "language bigint, logit bigint, label int").groupBy("language", "logit")
    found = scored.agg(F.count_if(F.col("label") == 0).alias("clean"), F.count_if(F.col("label") == 1).alias("toxic")).toPandas()

    def best(part) -> float:
        part = part.groupby("logit")[["clean", "toxic"]].sum().sort_index()
        return _threshold(part.index.to_numpy() / 1000, part["clean"].to_numpy(), part["toxic"].to_numpy())

    thresholds = np.full(len(languages.languages) + 1, best(found))
    for i in range(len(languages.languages)):
        own = found[found["language"] == i]
        if own["clean"].sum() >= 4 and own["toxic"].sum() >= 4:
            thresholds[i] = best(own)
    return thresholds


def _probably_in(rows: DataFrame, wanted: DataFrame, key: str) -> DataFrame:
    """All rows whose ``key`` is in ``wanted`` and few others, without an exchange of rows.

    Each wanted key sets a bit in a table of bitmaps, which has about 16 bits
    for each key and goes to all tasks.
    """
    if rows.schema[key].dataType != wanted.schema[key].dataType:
        return rows
    size = 1 << min(28, max(15, (16 * wanted.count()).bit_length()))
    place = F.pmod(F.xxhash64(key), F.lit(size))
    bitmap, bit = F.floor(place / BITMAP).alias("__bitmap"), place % BITMAP
    known = wanted.groupBy(bitmap).agg(F.bitmap_construct_agg(bit).alias("__bits"))
    byte = F.conv(F.hex(F.substring("__bits", (F.floor(bit / 8) + 1).cast("int"), F.lit(1))), 16, 10).cast("int")
    found = rows.withColumn("__bitmap", bitmap).join(F.broadcast(known), "__bitmap")
    return found.where(F.getbit(byte, (bit % 8).cast("int")) == 1).select(*rows.columns)


def fit_toxicity(
    documents: DataFrame,
    labels: DataFrame,
    languages: LanguageModel,
    key: str = "doc_id",
    text: str = "text",
    label: str = "toxic",
    least_rounds: int = 3,
) -> ToxicityModel:
    """Train on all documents that ``labels`` names.

    Every text is read ``least_rounds`` times, few texts up to twenty times.
    The driver gets the network after each round and counts of scores, but no
    texts.  Rows with a null label or text teach nothing.
    """
    known = labels.where(F.col(label).isin(0, 1) & F.col(key).isNotNull()).select(key, F.col(label).cast("int").alias("__label"))
    texts = documents.where(F.col(text).isNotNull()).select(key, F.col(text).alias("__text"))
    # The join deals the texts out by key, which mixes them; they move only once.
    rows = (
        _probably_in(texts, known, key)
        .join(known.hint("merge"), key)
        .select(F.col("__text").alias("text"), F.col("__label").alias("label"), F.xxhash64(key, F.lit("order")).alias("place"))
        .sortWithinPartitions("place", "text")
    )
    rows = stored(rows, "labelled-texts").withColumn("held", F.pmod("place", F.lit(5)) == 0)
    found = {(r.held, r.label): r["count"] for r in rows.groupBy("held", "label").count().collect()}
    if len({label for _, label in found}) < 2:
        return ToxicityModel(None, languages, np.zeros(len(languages.languages) + 1))
    held, learned = rows.where("held").select("text", "label"), rows.where("NOT held").select("text", "label")
    if len(found) < 4:  # too few texts to keep some back
        held = learned = rows.select("text", "label")
        found = {(False, label): sum(found.get((h, label), 0) for h in (True, False)) for label in (0, 1)}
    clean, toxic = found[False, 0], found[False, 1]
    size = learned.agg(F.sum(F.octet_length("text"))).first()[0]
    learners = max(1, -(-(clean + toxic) // LEARNER_TEXTS), -(-size // LEARNER_BYTES))
    learned = learned.coalesce(learners)
    seen = _total(learned, _count_pieces).reshape(2, BUCKETS)
    network = Network(_association(seen, toxic / (clean + toxic), clean + toxic))
    rounds = min(20, max(least_rounds, -(-38_400 // (clean + toxic))))
    _train(learned, network, rounds, learners)
    return ToxicityModel(network, languages, _thresholds(held, network, languages))


SCORED = T.StructType([T.StructField("score", T.DoubleType()), T.StructField("predicted", T.IntegerType())])


def score_toxicity(df: DataFrame, model: ToxicityModel, text: str = "text") -> DataFrame:
    """Add ``score`` (0 to 1) of each whole text and ``predicted``, 1 from a score of 0.5.

    Null and empty texts are scored like any text without words.
    """

    def make():
        def function(column: pa.Array) -> list[pa.Array]:
            scores = model.scores(column.to_pylist())
            return [pa.array(scores), pa.array((scores >= 0.5).astype(np.int32))]

        return function

    return add_columns(df, text, SCORED, make)
