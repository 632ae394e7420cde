"""The corpus operators applied to a folder of Parquet tables."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from logfold.config import scratch_path
from logfold.llm import (
    byte_pairs, languages, licenses, minhash, mixing, neighbours, packing, phrases, simhash, token_files, toxicity, warc, whitening,
)
from logfold.sources.sinks import stored
from logfold.sources.tables import read_table


def held_out(key: str = "doc_id") -> Column:
    """A fifth of the rows, kept away from every fit."""
    return F.crc32(F.col(key).cast("string").cast("binary")) % 5 == 0


def vocabulary_file(name: str, folder: str | None = None) -> str:
    """Path of a tokenizer's file in ``folder``, by default that of the environment variable TOKENIZER_DIR."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted language of every document, learned from labelled ones that are not held out."""
    documents = read_table(spark, data_dir, "documents")
    model = languages.fit_language_model(documents.where(~held_out()))
    found = languages.identify_languages(documents.select("doc_id", "text"), model)
    return found.select("doc_id", held_out().alias("held_out"), "lang_pred", "score", "languages", "shares")


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document, learned from labelled ones that are not held out."""
    documents = read_table(spark, data_dir, "documents")
    known = languages.fit_language_model(documents.where(~held_out()))
    labels = read_table(spark, data_dir, "labels").where(~held_out())
    model = toxicity.fit_toxicity(documents, labels, known)
    scored = toxicity.score_toxicity(documents.select("doc_id", "text"), model)
    return scored.select("doc_id", held_out().alias("held_out"), "score", "predicted")


def document_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words that a mix of all sources takes from every document."""
    mixed = mixing.mix_sources(read_table(spark, data_dir, "documents").select("doc_id", "text", "source"))
    taken = (F.col("copies") * F.col("size")).alias("taken")
    return mixed.select("doc_id", "size", "source_size", "target", taken, "copies")


def document_token_files(spark: SparkSession, data_dir: str, tokenizers: str | None = None) -> DataFrame:
    """Write all documents as token files, read them back and sum up each document's ids.

    ``tokenizers`` is the folder of vocabulary files, by default the one in
    the environment variable TOKENIZER_DIR.
    """
    with open(vocabulary_file("byte_bpe_50k.json", tokenizers), encoding="utf-8") as file:
        definition = file.read()
    documents = read_table(spark, data_dir, "documents")
    files = token_files.write_token_files(spark, documents, scratch_path(spark, "token-files"), definition, end_id=2)
    return token_files.read_token_files(files).select(
        "doc_id",
        "start",
        (F.octet_length("token_bytes") / 4).cast("bigint").alias("n_tokens"),
        F.crc32("token_bytes").alias("ids_crc32"),
    )


def document_byte_pairs(spark: SparkSession, data_dir: str, tokenizers: str | None = None) -> DataFrame:
    """Encode all documents, decode the ids again and return digests of both.

    ``tokenizers`` is the folder of vocabulary files, by default the one in
    the environment variable TOKENIZER_DIR.
    """
    ranks = byte_pairs.read_ranks(vocabulary_file("byte_bpe_multi_50k.tiktoken", tokenizers))
    documents = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return byte_pairs.encode_and_decode(documents, ranks).select(
        "doc_id",
        F.size("ids").cast("bigint").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ",").cast("binary"), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint of every document and the group of near duplicates that it belongs to."""
    groups = simhash.near_duplicate_groups(read_table(spark, data_dir, "documents"))
    text = F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    return groups.select("doc_id", text.alias("fingerprint"), F.col("component").alias("component_id"))


def page_archives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive all pages, read the archives back and list their records."""
    pages = read_table(spark, data_dir, "pages")
    return warc.read_archives(warc.write_archives(spark, pages, scratch_path(spark, "archives")))


def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 nearest embeddings of every twentieth one."""
    embeddings = read_table(spark, data_dir, "embeddings")
    return neighbours.nearest_neighbours(embeddings, F.col("vec_id") % 20 == 0, count=20)


def end_replaced(text: str, following: str) -> str:
    """``text`` with its last third replaced by the start of another text."""
    count = len(text) // 3
    return text[: len(text) - count] + following[:count]


def document_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """MinHash fingerprint of every document, how it reacts to an edit and to another document, and its near duplicates.

    ``component_id`` is the smallest ``doc_id`` that a document reaches over
    texts whose five-word shingles have a Jaccard similarity of 0.8 or more.
    """
    documents = read_table(spark, data_dir, "documents").select("doc_id", "text")
    groups = minhash.near_duplicates(documents).groupBy("doc_id").agg(F.min("component").alias("component_id"))
    compared = minhash.compare_with_edits(documents, end_replaced)
    # Digests take half the room as bytes while rows are exchanged.
    digests = ["edited_sha256", "fingerprint", "edited_fingerprint"]
    joined = compared.withColumns({c: F.unhex(c) for c in digests}).join(groups, "doc_id")
    return joined.withColumns({c: F.lower(F.hex(c)) for c in digests})


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """License phrases and notices in every document."""
    return licenses.find_licenses(spark, read_table(spark, data_dir, "documents").select("doc_id", "text"))


def packed_documents(spark: SparkSession, data_dir: str, tokenizers: str | None = None) -> DataFrame:
    """Where every piece of every document stands in training sequences of 2048 tokens."""
    with open(vocabulary_file("byte_bpe_50k.json", tokenizers), encoding="utf-8") as file:
        definition = file.read()
    documents = read_table(spark, data_dir, "documents")
    pieces = packing.cut_documents(documents, scratch_path(spark, "pieces"), definition, end_id=0)
    checked = pieces.withColumn("ids_crc32", F.crc32("tokens")).drop("tokens")
    return packing.place_pieces(checked).select(
        F.col("key").alias("doc_id"), "piece", "start", "length", "ids_crc32", "sequence_id", "offset"
    )


def whitened_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """All embeddings on the 16 leading components of their distinct rounded vectors."""
    return whitening.whiten(read_table(spark, data_dir, "embeddings"), lambda df: stored(df, "distinct-vectors"))


def document_phrases(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 2000 strongest phrases of each language."""
    return phrases.find_collocations(read_table(spark, data_dir, "documents"))
