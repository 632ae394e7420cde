"""Phrases whose words stand together more often than apart.

Words are counted first.  Then every place in a text sends its next words to
the task that owns the leading one, equal ones of a slice of text as one row.
There a multikey quicksort puts them in order word by word: the places that
equal the pivot at some depth share a phrase, and their number is its count.
Partitions that are too small to hold a frequent phrase are abandoned at once,
so little is ever sorted to the end.

Words so common that one task could not take all their places are routed
together with the words behind them.  Phrases of nothing but such words are
counted in several tasks and added up.
"""

from __future__ import annotations

import string
from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logfold.llm.batches import slices
from logfold.operators.ranking import top_k_per_group
from logfold.sources.sinks import stored

LONGEST = 4
#: Places in texts that one task takes about, and the largest number of words routed with those behind them.
TASK_PLACES = 1 << 20
#: Bits of the table that tells frequent words from most others.
FILTER_BITS = 1 << 26
#: Words that a task counts before it passes the counts on.
HELD_WORDS = 1 << 18
_BREAKS = b".,;:!?\n\x0b\x0c\r"
_TABLE = bytes.maketrans(
    string.ascii_uppercase.encode() + _BREAKS + b"\t", string.ascii_lowercase.encode() + b"." * len(_BREAKS) + b" "
)
_MIX = np.uint64(0x9E3779B97F4A7C15)


def words_of(texts: pa.Array) -> list[bytes]:
    """Lower-cased words of all texts, with ``.`` wherever a piece or text ends; null is empty."""
    joined = b".".join(text or b"" for text in texts.cast(pa.large_binary()).to_pylist())
    return joined.translate(_TABLE).replace(b".", b" . ").split()


def by_language(part: pa.RecordBatch) -> Iterator[tuple[str, pa.Array]]:
    """The texts of each language in a batch of ``lang, text``."""
    langs = part.column("lang")
    for lang in langs.unique():
        yield lang.as_py(), part.column("text").filter(pc.equal(langs, lang))


def count_words(rows: DataFrame) -> DataFrame:
    """``lang, phrase, n``: occurrences of every single word."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: dict[str, Counter] = defaultdict(Counter)

        def flush() -> Iterator[pa.RecordBatch]:
            for lang, counts in held.items():
                counts.pop(b".", None)
                words = pa.array(list(counts), pa.binary()).cast(pa.string())
                numbers = pa.array(list(counts.values()), pa.int64())
                yield pa.RecordBatch.from_arrays([pa.repeat(lang, len(words)), words, numbers], ["lang", "phrase", "n"])
            held.clear()

        for batch in batches:
            for part in slices(batch, "text"):
                for lang, texts in by_language(part):
                    held[lang].update(words_of(texts))
                if sum(map(len, held.values())) > HELD_WORDS:
                    yield from flush()
        yield from flush()

    counts = rows.mapInArrow(run, "lang string, phrase string, n bigint")
    return counts.groupBy("lang", "phrase").agg(F.sum("n").alias("n"))


def word_filter(frequent: DataFrame) -> np.ndarray:
    """Marks at the hashes of all frequent words; its size is fixed, so some other words hit a mark too."""
    place = F.pmod(F.xxhash64("phrase"), F.lit(FILTER_BITS))
    marks = frequent.select(F.shiftright(place, 6).alias("at"), F.expr("shiftleft(1L, CAST(pmod(xxhash64(phrase), 64) AS INT))").alias("bit"))
    found = marks.groupBy("at").agg(F.bit_or("bit").alias("bits")).toArrow()
    table = np.zeros(FILTER_BITS // 64, np.int64)
    table[found.column("at").to_numpy()] = found.column("bits").to_numpy()
    return table


def leading_words(rows: DataFrame, marks: np.ndarray, common: set[tuple[str, bytes]], tasks: int) -> DataFrame:
    """The next words behind every place, equal ones of a slice as one row: ``lang, phrase, n, common, route``.

    A phrase ends at infrequent words, at breaks and after ``LONGEST`` words.
    ``common`` is the number of its leading words that are common, ``route``
    a hash of those and the next one.
    """
    sent = rows.sparkSession.sparkContext.broadcast((marks, common))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        marks, common = sent.value
        for batch in batches:
            for part in slices(batch, "text", 1 << 22):
                for lang, texts in by_language(part):
                    yield from suffixes(lang, words_of(texts), marks, common)

    def suffixes(lang: str, found: list[bytes], marks: np.ndarray, common: set) -> Iterator[pa.RecordBatch]:
        coded = pa.array(found, pa.binary()).dictionary_encode()
        words = coded.dictionary.to_pylist()
        hashes = np.array([0, *(xxhash.xxh64_intdigest(word, 42) for word in words)], np.uint64)
        place = (hashes % np.uint64(FILTER_BITS)).astype(np.int64)
        known = marks[place >> 6] >> (place & 63) & 1 > 0
        known[0] = False
        known[1:] &= np.array([word != b"." for word in words], bool)
        usual = np.array([False, *((lang, word) in common for word in words)])

        ids = coded.indices.to_numpy().astype(np.int64) + 1
        ids = np.concatenate([np.where(known[ids], ids, 0), np.zeros(LONGEST, np.int64)])
        columns = [ids[:-LONGEST]]
        for i in range(1, LONGEST):
            columns.append(np.where(columns[-1] > 0, ids[i : i - LONGEST], 0))
        first, second, *rest = (column[columns[1] > 0] for column in columns)
        if not len(first):
            return
        size = len(hashes)
        _, ends = np.unique(rest[0] * size + rest[1], return_inverse=True)
        _, rows, counts = np.unique((first * size + second) * (int(ends.max()) + 1) + ends, return_index=True, return_counts=True)
        chosen = [column[rows] for column in (first, second, *rest)]

        route, leading = np.full(len(rows), xxhash.xxh64_intdigest(lang), np.uint64), np.zeros(len(rows), np.int32)
        for depth, column in enumerate(chosen):
            here = (leading == depth) & (column > 0)
            route[here] = (route[here] ^ hashes[column[here]]) * _MIX
            leading += here & usual[column]
        texts = [coded.dictionary.take(pa.array(column - 1, mask=column == 0)) for column in chosen]
        phrases = pc.binary_join_element_wise(*texts, b" ", null_handling="skip").cast(pa.string())
        yield pa.RecordBatch.from_arrays(
            [pa.repeat(lang, len(rows)), phrases, pa.array(counts), pa.array(leading),
             pa.array(((route >> np.uint64(20)) % np.uint64(64 * tasks)).astype(np.int32))],
            ["lang", "phrase", "n", "common", "route"],
        )

    return rows.mapInArrow(run, "lang string, phrase string, n bigint, common int, route int")


def equal_partitions(
    words: np.ndarray, counts: np.ndarray, common: np.ndarray, least: int
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Multikey quicksort of pointers into ``words``: a pointer, depth and total of each frequent phrase.

    ``words[d]`` holds the word at depth ``d`` of every row, 0 where it has
    ended.  Each turn splits all open partitions by the word at their depth
    into those below, at and above a pivot.  Phrases of a row's ``common``
    first words are reported whatever their total.
    """
    order, starts, depths = np.arange(words.shape[1]), np.zeros(1, np.int64), np.zeros(1, np.int64)
    while len(order):
        sizes = np.diff(starts, append=len(order))
        part = np.repeat(np.arange(len(starts)), sizes)
        word = words[depths[part], order]
        pivot = word[starts + sizes // 2]
        rows, kept_sizes, kept_depths = [], [], []
        for side, here in enumerate((word < pivot[part], word == pivot[part], word > pivot[part])):
            some = order[here]
            size = np.bincount(part[here], minlength=len(starts))
            full = np.flatnonzero(size)
            if not len(full):
                continue
            size, depth = size[full], depths[full] + (side == 1)
            begin = np.cumsum(size) - size
            total, leading = np.add.reduceat(counts[some], begin), np.maximum.reduceat(common[some], begin)
            goes_on = (total >= least) | (leading > depth)
            if side == 1:
                alive = pivot[full] > 0
                hit = alive & (depth > 1) & ((total >= least) | (leading >= depth))
                yield some[begin[hit]], depth[hit], total[hit]
                goes_on &= alive & (depth < len(words))
            rows.append(some[np.repeat(goes_on, size)])
            kept_sizes.append(size[goes_on])
            kept_depths.append(depth[goes_on])
        order, sizes, depths = np.concatenate(rows), np.concatenate(kept_sizes), np.concatenate(kept_depths)
        starts = np.cumsum(sizes) - sizes


def count_phrases(rows: DataFrame, words: DataFrame, least: int, task_places: int = TASK_PLACES) -> DataFrame:
    """``lang, phrase, n`` of all phrases of 2 to ``LONGEST`` words found at least ``least`` times.

    ``words`` holds the counts of single words and is read several times.
    """
    total = words.agg(F.sum("n")).first()[0] or 0
    # A thousandth of a small corpus, a task's load of a larger one: never more than a bounded number of words.
    limit = min(total // 1000, max(task_places, total // TASK_PLACES))
    common = {(lang, word.encode()) for lang, word, _ in words.where(F.col("n") > limit).collect()}
    tasks = max(int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions")), total // task_places)
    found = leading_words(rows, word_filter(words.where(F.col("n") >= least)), common, tasks)

    def sort(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = pa.Table.from_batches(batches, schema)
        if not table.num_rows:
            return
        table = table.combine_chunks()
        phrases, langs = table.column("phrase").chunk(0), table.column("lang").chunk(0).dictionary_encode()
        split = pc.split_pattern(phrases, " ")
        lengths = pc.list_value_length(split).to_numpy()
        coded = split.flatten().dictionary_encode().indices.to_numpy() + 1
        first = np.cumsum(lengths) - lengths
        matrix = np.zeros((LONGEST, len(phrases)), np.int64)
        for depth in range(LONGEST):
            there = lengths > depth
            matrix[depth, there] = coded[first[there] + depth]
        matrix[0] += langs.indices.to_numpy() * (int(coded.max()) + 1)
        counts, common = table.column("n").to_numpy(), table.column("common").to_numpy()
        for rows, depth, n in equal_partitions(matrix, counts, common, least):
            if len(rows):
                texts = [" ".join(text.split(" ")[:d]) for text, d in zip(phrases.take(pa.array(rows)).to_pylist(), depth.tolist())]
                yield pa.RecordBatch.from_arrays([langs.take(pa.array(rows)).dictionary_decode(), pa.array(texts), pa.array(n)], ["lang", "phrase", "n"])

    schema = pa.schema([("lang", pa.string()), ("phrase", pa.string()), ("n", pa.int64()), ("common", pa.int32()), ("route", pa.int32())])
    parts = found.repartition(tasks, "route").mapInArrow(sort, "lang string, phrase string, n bigint")
    return parts.groupBy("lang", "phrase").agg(F.sum("n").alias("n")).where(F.col("n") >= least)


def find_collocations(
    df: DataFrame, least: int = 30, count: int = 2000, covered: int = 80, lang: str = "lang", text: str = "text", task_places: int = TASK_PLACES
) -> DataFrame:
    """The ``count`` best phrases of each language: ``lang, rank, phrase, a, l, r, n, score``.

    A phrase has 2 to 4 words within a piece of text, pieces end at marks and
    line ends, and is found ``a`` times, at least ``least``.  It is as good as
    its weakest cut into two parts: ``score`` is two million times ``a``, over
    ``l`` and ``r``, how often the parts are found.  Phrases that mostly,
    ``covered`` times of 100, stand within one longer phrase are left out.
    ``n`` is the number of words in the language.  Null texts are empty, texts
    of no language belong to ``und``, equal texts count each.
    """
    rows = df.select(F.coalesce(F.col(lang).cast("string"), F.lit("und")).alias("lang"), F.col(text).cast("string").alias("text"))
    words = stored(count_words(rows), "words")
    phrases = stored(count_phrases(rows, words, least, task_places), "phrases")

    parts = phrases.select("lang", "phrase", F.col("n").alias("a"), F.split("phrase", " ").alias("words"))
    spans = lambda column, first, size: F.array_join(F.slice(column, first, size), " ")
    cuts = parts.withColumn("cut", F.explode(F.sequence(F.lit(1), F.size("words") - 1)))
    cuts = cuts.select(
        "lang", "phrase", "a", "cut",
        spans("words", F.lit(1), F.col("cut")).alias("left"),
        spans("words", F.col("cut") + 1, F.size("words")).alias("right"),
    )
    known = phrases.unionByName(words.where(F.col("n") >= least))
    for part, times in (("left", "l"), ("right", "r")):
        cuts = cuts.join(known.select("lang", F.col("phrase").alias(part), F.col("n").alias(times)), ["lang", part])
    # Decimals hold products beyond 64 bits, and div drops the fraction.
    score = F.expr("CAST(2000000 AS DECIMAL(7,0)) * CAST(a AS DECIMAL(20,0)) div (CAST(l AS DECIMAL(20,0)) + r)")
    weakest = cuts.groupBy("lang", "phrase").agg(F.min(F.struct(score.alias("score"), "cut", "a", "l", "r")).alias("c"))

    longer = parts.where(F.size("words") > 2).select("lang", "a", "words", F.explode(F.sequence(F.lit(2), F.size("words") - 1)).alias("size"))
    longer = longer.withColumn("first", F.explode(F.sequence(F.lit(1), F.size("words") - F.col("size") + 1)))
    inner = longer.select("lang", spans("words", F.col("first"), F.col("size")).alias("phrase"), "a")
    inner = inner.groupBy("lang", "phrase").agg(F.max("a").alias("within"))
    own = weakest.select("lang", "phrase", "c.*").join(inner, ["lang", "phrase"], "left")
    wide = lambda column: F.col(column).cast("decimal(20,0)")
    own = own.where(F.col("within").isNull() | (wide("within") * 100 < wide("a") * covered))

    best = top_k_per_group(own, ["lang"], [F.desc("score"), F.desc("a"), F.col("phrase")], count)
    sizes = words.groupBy("lang").agg(F.sum("n").alias("n"))
    return best.join(sizes, "lang").select("lang", "rank", "phrase", "a", "l", "r", "n", "score")
