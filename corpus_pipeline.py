"""From raw documents to token ids for training, in five stages.

Every stage takes all documents that the one before kept and is stored as a
Parquet table, so a lost executor or a restart repeats one stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logfold.config import scratch_path
from logfold.llm import byte_pairs, languages, mixing, simhash, toxicity
from logfold.llm.queries import vocabulary_file
from logfold.sources.tables import read_table


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove documents that the classifier finds toxic, as learned from the table ``labels``."""
    known = languages.fit_language_model(docs)
    model = toxicity.fit_toxicity(docs, read_table(spark, sf_dir, "labels"), known)
    return toxicity.score_toxicity(docs, model).where("predicted = 0").select(*docs.columns)


def drop_undetermined(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove documents without a recognisable language.

    Where no document is labelled with one, only those without a letter go.
    """
    model = languages.fit_language_model(docs)
    if not model.languages:
        return docs.where(F.col("text").rlike(r"\p{L}"))
    found = languages.identify_languages(docs, model)
    return found.where(F.col("lang_pred") != languages.UNDETERMINED).select(*docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return simhash.keep_one_of_each_group(docs, radius=4, words=4)


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat or leave out documents so that the sources reach their target weights."""
    return mixing.take_copies(mixing.mix_sources(docs))


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of every document; ``restored`` says whether they decode to its text."""
    ranks = byte_pairs.read_ranks(vocabulary_file("byte_bpe_multi_50k.tiktoken"))
    decoded = byte_pairs.encode_and_decode(docs.select("doc_id", "text", "lang", "source"), ranks)
    restored = F.col("decoded") == F.coalesce("text", F.lit("")).cast("binary")
    return decoded.select("doc_id", "lang", "source", F.size("ids").alias("n_tokens"), "ids", restored.alias("restored"))


STAGES = [
    ("toxicity", drop_toxic),
    ("language", drop_undetermined),
    ("near duplicates", drop_near_duplicates),
    ("mix", mix),
    ("byte pairs", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the table ``documents`` and return the last one's result."""
    folder = scratch_path(spark, "corpus")
    docs = read_table(spark, sf_dir, "documents")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
