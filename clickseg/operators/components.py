"""Connected components of a large graph with alternating star contractions.

Large-star and small-star rounds (Kiveris et al., "Connected Components in
MapReduce and Beyond", SoCC 2014) turn every component into a star around
its smallest node in O(log² n) rounds; each round is two aggregations and
two joins. Rounds are checkpointed to the shared folder so the lineage stays
short and a lost executor only repeats one round.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickseg.session import ensure_checkpoint_dir


def _normalise(edges: DataFrame) -> DataFrame:
    return (edges.where(F.col("a") != F.col("b"))
            .select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct())


def _fingerprint(edges: DataFrame) -> tuple[int, int]:
    row = edges.agg(F.count(F.lit(1)).alias("n"),
                    F.sum(F.xxhash64("a", "b").cast("decimal(38,0)")).alias("h")).first()
    return row["n"], row["h"]


def _large_star(edges: DataFrame) -> DataFrame:
    both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    low = both.groupBy("a").agg(F.least(F.col("a"), F.min("b")).alias("m"))
    out = both.join(low, "a").where(F.col("b") > F.col("a")).select(
        F.col("b").alias("a"), F.col("m").alias("b"))
    return _normalise(out)


def _small_star(edges: DataFrame) -> DataFrame:
    down = edges.select(F.col("b").alias("u"), F.col("a").alias("v"))  # v < u
    low = down.groupBy("u").agg(F.min("v").alias("m"))
    joined = down.join(low, "u")
    out = joined.select(F.col("v").alias("a"), F.col("m").alias("b")).unionByName(
        low.select(F.col("u").alias("a"), F.col("m").alias("b")))
    return _normalise(out)


def connected_components(nodes: DataFrame, edges: DataFrame, max_rounds: int = 200) -> DataFrame:
    """(node, root): each node's component, named by its smallest node.

    `nodes` has column `node`; `edges` has columns a and b (node ids).
    Nodes without an edge are their own root.
    """
    ensure_checkpoint_dir(nodes.sparkSession)
    current = _normalise(edges).checkpoint(eager=True)
    mark = _fingerprint(current)
    for _ in range(max_rounds):
        nxt = _small_star(_large_star(current)).checkpoint(eager=True)
        new_mark = _fingerprint(nxt)
        current = nxt
        if new_mark == mark:
            break
        mark = new_mark
    else:
        raise RuntimeError("connected components did not converge")
    both = current.unionByName(current.select(F.col("b").alias("a"), F.col("a").alias("b")))
    roots = (both.groupBy("a").agg(F.least(F.col("a"), F.min("b")).alias("root"))
             .withColumnRenamed("a", "node"))
    return (nodes.select("node").distinct().join(roots, "node", "left")
            .select("node", F.coalesce("root", "node").alias("root")))
