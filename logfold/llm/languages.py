"""Language identification of whole texts as mixtures of languages.

A text is seen as words drawn from several languages.  Character trigrams
give each word a likelihood under every language; expectation-maximisation
finds the shares that explain all words best, and languages are dropped from
the set, weakest first, while that costs less likelihood than the penalty for
keeping them.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from logfold.llm.batches import ByteWords, add_columns, per_text, slices

UNDETERMINED = "und"
CODES = 1 << 18


def trigram_codes(words: ByteWords) -> np.ndarray:
    """A code below ``CODES`` for the trigram around each letter, word edges included."""
    six = ((words.bytes & 31) | (words.bytes >> 7 << 5)).astype(np.int32)
    at = np.flatnonzero(words.letter)
    return six[at - 1] << 12 | six[at] << 6 | six[at + 1]


@dataclass
class LanguageModel:
    """``log_odds[i, code]`` is the log-likelihood of a trigram under ``languages[i]``."""

    languages: list[str]
    log_odds: np.ndarray

    def words(self, words: ByteWords) -> np.ndarray:
        """Log-likelihood of each word (columns) under each language (rows)."""
        if not len(words.starts):
            return np.zeros((len(self.languages), 0), np.float32)
        codes, lengths = trigram_codes(words), words.ends - words.starts
        first = np.cumsum(lengths) - lengths
        return np.stack([np.add.reduceat(row[codes], first) for row in self.log_odds])

    def best(self, words: ByteWords) -> np.ndarray:
        """Index of the single language that explains each text best, 0 for texts without words."""
        return per_text(np.add, self.words(words), words.first, 0).argmax(axis=0)


def fit_language_model(labelled: DataFrame, text: str = "text", lang: str = "lang") -> LanguageModel:
    """Count trigrams per language over all labelled rows.

    Rows with a null text or language teach nothing.  The counts are summed by Spark, and the driver gets one number
    for each trigram and language.
    """
    rows = labelled.where(F.col(lang).isNotNull() & F.col(text).isNotNull())
    languages = sorted(row[0] for row in rows.select(lang).distinct().collect())
    if not languages:
        return LanguageModel([], np.zeros((0, CODES), np.float32))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[str, np.ndarray] = {}
        for batch in batches:
            for part in slices(batch, text):
                langs = np.array(part.column(lang).to_pylist(), object)
                for one in set(langs):
                    words = ByteWords(part.column(text).take(pa.array(np.flatnonzero(langs == one))).to_pylist())
                    totals.setdefault(one, np.zeros(CODES, np.int64))
                    totals[one] += np.bincount(trigram_codes(words), minlength=CODES)
        for one, counts in totals.items():
            codes = np.flatnonzero(counts)
            arrays = [pa.array([one] * len(codes), pa.string()), pa.array(codes, pa.int64()), pa.array(counts[codes])]
            yield pa.RecordBatch.from_arrays(arrays, ["lang", "code", "n"])

    counts = (
        rows.select(F.col(text).alias(text), F.col(lang).alias(lang))
        .mapInArrow(count, "lang string, code bigint, n bigint")
        .groupBy("lang", "code")
        .agg(F.sum("n").alias("n"))
        .toPandas()
    )
    table = np.full((len(languages), CODES), 0.5)
    row = counts["lang"].map({k: i for i, k in enumerate(languages)}).to_numpy(int)
    table[row, counts["code"].to_numpy(int)] += counts["n"].to_numpy(float)
    table /= table.sum(axis=1, keepdims=True)
    return LanguageModel(languages, np.log(table).astype(np.float32))


def _shares(likelihood, first, mask, shares, steps):
    """Expectation-maximisation within the allowed languages: shares and log-likelihood of each text.

    Languages are rows here, words and texts are columns.
    """
    counts = np.diff(first)
    shares = np.where(mask, shares + 1e-3, 0)
    shares = (shares / shares.sum(axis=0)).astype(np.float32)
    for step in range(steps + 1):
        parts = [row * np.repeat(share, counts) for row, share in zip(likelihood, shares)]
        total = sum(parts) + np.float32(1e-30)
        if step < steps:
            shares = np.stack([per_text(np.add, part / total, first, 0) for part in parts]) / np.maximum(counts, 1)
            shares = shares.astype(np.float32)
    return shares, per_text(np.add, np.log(total), first, 0)


def language_shares(model: LanguageModel, words: ByteWords, penalty: float = 3.0, steps: int = 8) -> np.ndarray:
    """Share of each language (columns) in each text (rows), 0 for languages left out of its set."""
    logs = model.words(words)
    likelihood = np.exp(logs - logs.max(axis=0)) if logs.size else logs
    mask = np.ones((len(model.languages), len(words.counts)), bool)
    shares, fit = _shares(likelihood, words.first, mask, mask.astype(float), steps)
    cost = penalty * np.log1p(words.counts)
    open_texts = np.arange(len(words.counts))
    for _ in range(len(model.languages) - 1):
        counts = words.counts[open_texts]
        if not len(counts):
            break
        inside = np.repeat(np.isin(np.arange(len(words.counts)), open_texts), words.counts)
        smaller = mask[:, open_texts].copy()
        weakest = np.where(smaller, shares[:, open_texts], np.inf).argmin(axis=0)
        smaller[weakest, np.arange(len(open_texts))] = False
        first = np.concatenate([[0], np.cumsum(counts)])
        new, new_fit = _shares(likelihood[:, inside], first, smaller, shares[:, open_texts], steps)
        better = fit[open_texts] - new_fit <= cost[open_texts]
        open_texts = open_texts[better]
        mask[:, open_texts], shares[:, open_texts], fit[open_texts] = smaller[:, better], new[:, better], new_fit[better]
    return shares.T


IDENTIFIED = T.StructType(
    [
        T.StructField("lang_pred", T.StringType()),
        T.StructField("score", T.DoubleType()),
        T.StructField("languages", T.ArrayType(T.StringType())),
        T.StructField("shares", T.ArrayType(T.DoubleType())),
    ]
)


def identify_languages(df: DataFrame, model: LanguageModel, text: str = "text", penalty: float = 3.0) -> DataFrame:
    """Add the languages of each whole text.

    ``languages`` and ``shares`` list the selected set, ``lang_pred`` and
    ``score`` its strongest member (on a tie the first by code point).  A
    text that is null or has no letter gets ``und``, score 0 and empty
    lists, as does every text when the model knows no language.
    """

    def make():
        def function(column: pa.Array) -> list[pa.Array]:
            texts = column.to_pylist()
            if not model.languages:
                shares = np.zeros((len(texts), 1))
            else:
                lettered = np.array([any(map(str.isalpha, t or "")) for t in texts])
                shares = language_shares(model, ByteWords(texts), penalty) * lettered[:, None]
            best, top = shares.argmax(axis=1), shares.max(axis=1)
            names = np.array(model.languages or [UNDETERMINED], object)
            row, member = np.nonzero(shares > 0)
            offsets = pa.array(np.searchsorted(row, np.arange(len(texts) + 1)), pa.int32())
            return [
                pa.array(np.where(top > 0, names[best], UNDETERMINED), pa.string()),
                pa.array(np.clip(top, 0, 1).astype(float)),
                pa.ListArray.from_arrays(offsets, pa.array(names[member], pa.string())),
                pa.ListArray.from_arrays(offsets, pa.array(shares[row, member].astype(float))),
            ]

        return function

    return add_columns(df, text, IDENTIFIED, make)
