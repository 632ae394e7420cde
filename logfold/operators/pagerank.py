"""PageRank by power iteration over DataFrames.

With the rank of nodes without out-edges spread evenly over all nodes --
the same distribution as the teleport term -- the PageRank vector is
proportional to the solution of

    x(v) = (1 - d) / N + d * sum_{u -> v} x(u) / out(u)

in which the mass of such nodes is simply dropped; normalising ``x`` to sum
1 gives the ranks.  So each step reads the previous table once: the edge
list joined with it and summed per target, plus the constant teleport term.

Iteration starts below the solution and rises towards it.  If no node's rank
rises by more than a share ``q < 1`` of what it rose by in as many steps
before, the same holds ever after, so what is missing is at most
``q / (1 - q)`` times the last rise.  That bounds the relative error of every
single rank.

Nodes get numbers first, so that steps exchange numbers and not names.

Each step's table is cached, so the next step's plan starts from it, and no
job runs between checkpoints.  Every ``checkpoint_every`` steps the table is
checkpointed to the session's checkpoint folder (cutting the lineage, so a
lost executor recomputes at most that many steps) and the bound is compared
with ``rel_tol``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logfold.config import ensure_checkpoint_dir
from logfold.sources.sinks import stored


def pagerank(
    spark: SparkSession,
    nodes: DataFrame,
    edges: DataFrame,
    node_col: str = "node",
    damping: float = 0.85,
    rel_tol: float = 5e-5,
    max_iter: int = 1000,
    checkpoint_every: int = 10,
) -> DataFrame:
    """Stationary PageRank of ``nodes`` (column ``node_col``) over ``edges``.

    ``edges`` has columns ``src, dst`` and should hold distinct pairs.
    Returns ``node_col, rank``; ranks sum to 1.  Raises an error when the
    ranks have not settled after ``max_iter`` steps.
    """
    ensure_checkpoint_dir(spark)
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    names = stored(nodes.select(F.col(node_col).alias("name")).distinct().withColumn("v", F.monotonically_increasing_id()), "nodes")
    n = names.count()
    if n == 0:
        return names.select(F.col("name").alias(node_col), F.lit(0.0).alias("rank"))
    # Nodes by ``v`` and edges by ``src`` share one hash partitioning, so a
    # step's join needs no exchange and only the per-target sum shuffles.
    nodes = names.where("name IS NOT NULL").select("v").repartition(parts, "v").checkpoint()

    out_deg = edges.groupBy("src").agg(F.count(F.lit(1)).alias("deg"))
    sources = names.join(out_deg, F.col("name") == F.col("src")).select("src", F.col("v").alias("from"), (F.lit(1.0) / F.col("deg")).alias("w"))
    targets = names.select(F.col("name").alias("dst"), F.col("v").alias("to"))
    weighted = (
        edges.join(sources, "src")
        .select("dst", "from", "w")
        .join(targets, "dst")
        .select(F.col("from").alias("src"), F.col("to").alias("dst"), "w")
        .repartition(parts, "src")
        .checkpoint()
    )
    teleport = (1.0 - damping) / n
    x = nodes.withColumns({"x": F.lit(teleport), "rise": F.lit(0.0)}).checkpoint()
    last_saved = x
    cached: list[DataFrame] = []

    for step in range(1, max_iter + 1):
        contrib = (
            weighted.join(x.select(F.col("v").alias("src"), "x"), "src")
            .groupBy(F.col("dst").alias("v"))
            .agg(F.sum(F.col("x") * F.col("w")).alias("c"))
        )
        new_x = nodes.join(contrib, "v", "left").select(
            "v", (F.lit(teleport) + F.lit(damping) * F.coalesce("c", F.lit(0.0))).alias("x")
        )
        if step % checkpoint_every == 0 or step == max_iter:
            old = last_saved.select("v", F.col("x").alias("old"), F.col("rise").alias("before"))
            rise = (F.col("x") - F.col("old")).alias("rise")
            new_x = new_x.join(old, "v").select("v", "x", rise, "before").checkpoint()
            for c in cached:
                c.unpersist()
            cached = []
            # Less than this is rounding.
            rising = F.col("rise") > 1e-13 * F.col("x")
            kept = F.coalesce(F.try_divide("rise", "before"), F.lit(float("inf")))
            share, largest = new_x.agg(F.max(F.when(rising, kept)), F.max(F.col("rise") / F.col("x"))).first()
            x = last_saved = new_x
            if share is None or share < 1 and largest * share / (1 - share) <= rel_tol:
                break
            if step == max_iter:
                raise RuntimeError(f"ranks still rise by {largest} of their size after {max_iter} steps")
        else:
            x = new_x.persist()
            cached.append(x)

    total = x.agg(F.sum("x").alias("t"))
    return x.join(names, "v").crossJoin(total).select(
        F.col("name").alias(node_col), (F.col("x") / F.col("t")).alias("rank")
    )
