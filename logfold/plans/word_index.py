"""An index over text files: which files contain a word, how often, and how characteristic it is of them."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logfold.config import scratch_path
from logfold.functions.tokens import file_lines, line_tokens
from logfold.sources import tables
from logfold.sources.sinks import stored


def index_words(files: DataFrame) -> DataFrame:
    """One row per word and file: ``word, file_id, path, n, n_files, weight``.

    The weight is the word's count in the file times the logarithm of all
    files over those with the word; a word found everywhere weighs nothing.
    """
    total = files.count()
    words = files.select("file_id", "path", F.explode(file_lines(F.col("content"))).alias("line"))
    words = words.select("file_id", "path", F.explode(line_tokens(F.col("line"))).alias("word")).where("word <> ''")
    counts = stored(words.groupBy("word", "file_id", "path").agg(F.count(F.lit(1)).alias("n")), "word-counts")
    spread = counts.groupBy("word").agg(F.count(F.lit(1)).alias("n_files"))
    weight = F.col("n") * F.log(F.lit(total) / F.col("n_files"))
    return counts.join(spread, "word").select("word", "file_id", "path", "n", "n_files", weight.alias("weight"))


def write_index(index: DataFrame, path: str) -> None:
    """Store an index in order of its words.

    Each file then holds a range of words and each of its row groups a
    smaller one, which lets a search skip all others.  A word found in very
    many files may span several.
    """
    ordered = index.repartitionByRange("word", "file_id").sortWithinPartitions("word", "file_id")
    ordered.write.mode("overwrite").parquet(path)


def find_words(spark: SparkSession, path: str, words: Iterable[str]) -> DataFrame:
    """Files that contain any of ``words``, from the index stored at ``path``."""
    return spark.read.parquet(path).where(F.col("word").isin(*words))


def word_file_index(spark: SparkSession, data_dir: str, path: str | None = None) -> DataFrame:
    """Index the landed text files at ``path``, by default a fresh folder, and read the index back."""
    path = path or scratch_path(spark, "word-index")
    write_index(index_words(tables.landed_files(spark, data_dir)), path)
    return spark.read.parquet(path)
