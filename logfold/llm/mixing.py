"""Mix document sources to target weights by systematic sampling.

Each document has an expected number of copies: the target of its source
over the source's size.  The documents of a source stand in a fixed order,
those of similar size beside each other; the running sum of expected copies,
moved by one random offset, passes a whole number once for each copy taken.
The running sum is built in two levels, so that no task holds a whole source.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Least number of parts into which the documents of one source and size class are dealt.
PARTS = 64
#: Documents of the whole table for each further part.
PART_ROWS = 1 << 20


def word_count(text: str | Column) -> Column:
    """Number of runs without ASCII white space; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("bigint")


def source_targets(
    sizes: Sequence[tuple[str | None, int]], weights: Sequence[float], share: float, most: float
) -> dict[str | None, float]:
    """Target size of each source.

    Sources in code-point order, null last, get ``weights`` in turn.  They
    share ``share`` times the total size; a target stops at ``most`` times
    its source's size, and the excess goes to the others by weight until none
    is above.
    """
    ordered = sorted(sizes, key=lambda s: (s[0] is None, s[0] or ""))
    weight = {name: weights[i % len(weights)] for i, (name, _) in enumerate(ordered)}
    limit = {name: most * size for name, size in ordered}
    targets: dict[str | None, float] = {}
    left, open_sources = share * sum(size for _, size in ordered), list(weight)
    while open_sources:
        unit = left / sum(weight[n] for n in open_sources)
        full = [n for n in open_sources if weight[n] * unit > limit[n]]
        for name in full or open_sources:
            targets[name] = float(limit[name] if full else weight[name] * unit)
        left -= sum(targets[n] for n in full)
        open_sources = [n for n in open_sources if n not in targets]
    return targets


def mix_sources(
    df: DataFrame,
    weights: Sequence[float] = (3, 1, 2),
    share: float = 1.5,
    most: float = 2.0,
    text: str = "text",
    source: str = "source",
    key: str = "doc_id",
    seed: int = 42,
) -> DataFrame:
    """Add how often each document enters the mix.

    ``size`` is the number of words, ``source_size`` that of the whole
    source, ``target`` the words wanted from it and ``copies`` how often the
    document is taken.  Null is a source of its own; documents without words
    are dealt copies like others.  Equal input and seed give equal output;
    which of several wholly equal rows is taken makes no difference.
    """
    # Size classes an eighth of a doubling wide keep documents of similar size together.
    size_class = F.floor(8 * F.log2(F.col("size") + 1)).cast("int")
    parts = max(PARTS, -(-df.count() // PART_ROWS))
    part = F.pmod(F.xxhash64(F.lit(seed), F.col(key)), F.lit(parts)).cast("int")
    sized = df.drop("size", "source_size", "target", "copies").withColumn("size", word_count(F.col(text)))
    sized = sized.withColumns({"__class": size_class, "__part": part})
    groups = sized.groupBy(F.col(source).alias("__source"), "__class", "__part").agg(
        F.count("*").alias("__rows"), F.sum("size").alias("__size")
    )
    groups = groups.persist()
    # The driver gets one row for each source.
    totals = [(r[0], r[1]) for r in groups.groupBy("__source").agg(F.sum("__size")).collect()]
    targets = source_targets(totals, weights, share, most)
    spark = df.sparkSession
    schema = "__name string, source_size bigint, target double"
    plan = spark.createDataFrame([(name, size, targets[name]) for name, size in totals], schema)
    before = Window.partitionBy("__source").orderBy("__class", "__part").rowsBetween(Window.unboundedPreceding, -1)
    # Targets join the short table of parts, so any number of sources will do.
    groups = groups.withColumn("__before", F.coalesce(F.sum("__rows").over(before), F.lit(0))).join(
        plan, F.col("__source").eqNullSafe(F.col("__name"))
    )
    groups = groups.select(
        F.col("__source").alias("__s"), F.col("__class").alias("__c"), F.col("__part").alias("__p"),
        "__before", "source_size", "target",
    )
    within = Window.partitionBy(source, "__class", "__part").orderBy("size", key, F.xxhash64(text))
    ranked = sized.withColumn("__rank", F.row_number().over(within))
    same = F.col(source).eqNullSafe(F.col("__s")) & (F.col("__class") == F.col("__c")) & (F.col("__part") == F.col("__p"))
    ranked = ranked.join(groups, same, "left")
    expected = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    # The offset is a multiple of 2^-20, so that whole numbers of expected copies stay exact.
    offset = F.pmod(F.xxhash64(F.lit(seed), F.col(source)), F.lit(1 << 20)) / F.lit(float(1 << 20))
    rank = F.col("__before") + F.col("__rank")
    copies = F.floor(rank * expected + offset) - F.floor((rank - 1) * expected + offset)
    mixed = ranked.withColumn("copies", copies.cast("int"))
    return mixed.drop("__class", "__part", "__rank", "__before", "__s", "__c", "__p")


def take_copies(mixed: DataFrame) -> DataFrame:
    """Every document as often as ``copies`` says, with the columns it had before."""
    added = {"size", "source_size", "target", "copies"}
    rows = mixed.where(F.col("copies") > 0).withColumn("__copy", F.explode(F.sequence(F.lit(1), F.col("copies"))))
    return rows.select(*[c for c in mixed.columns if c not in added])
