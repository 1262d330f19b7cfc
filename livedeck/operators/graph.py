"""Weighted PageRank over an undirected weighted graph, iterated with DataFrame joins."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from livedeck.runtime import checkpoint_root

DAMPING = 0.85
TOLERANCE = 1e-10
MAX_ITERATIONS = 500


def weighted_pagerank(nodes: DataFrame, edges: DataFrame, damping: float = DAMPING, tol: float = TOLERANCE,
                      max_iter: int = MAX_ITERATIONS) -> DataFrame:
    """Scores r with r(v) = (1 - d)/N + d * (sum_u r(u) w(u,v)/W(u) + sum over W(u) = 0 of r(u)/N).

    ``nodes`` has ``node``; ``edges`` has ``a``, ``b`` and weight ``w`` for each undirected edge
    once. Each iteration joins the ranks to the edges and sums contributions per target; the
    rank mass of nodes without edges is one aggregate spread evenly. Iteration stops when the
    L1 change falls below ``tol``; an error is raised if ``max_iter`` iterations do not reach it. Scores sum to 1. Returns ``node``, ``score``.
    """
    spark = nodes.sparkSession
    checkpoint_root(spark)
    directed = edges.select(F.col("a").alias("src"), F.col("b").alias("dst"), "w").unionByName(
        edges.select(F.col("b").alias("src"), F.col("a").alias("dst"), "w")
    )
    out_weight = directed.groupBy("src").agg(F.sum("w").alias("_out"))
    links = (
        directed.join(out_weight, "src")
        .select("src", "dst", (F.col("w") / F.col("_out")).alias("p"))
        .checkpoint()
    )
    vertices = nodes.select("node").distinct().join(
        out_weight.select(F.col("src").alias("node"), F.lit(False).alias("dangling")), "node", "left"
    ).select("node", F.coalesce("dangling", F.lit(True)).alias("dangling")).checkpoint()
    n = vertices.count()
    if n == 0:
        return vertices.select("node", F.lit(0.0).alias("score"))
    ranks = vertices.select("node", "dangling", F.lit(1.0 / n).alias("r")).checkpoint()
    dangling_mass = ranks.agg(F.coalesce(F.sum(F.when(F.col("dangling"), F.col("r"))), F.lit(0.0))).first()[0]
    for _ in range(max_iter):
        base = (1.0 - damping) / n + damping * dangling_mass / n
        incoming = (
            links.join(ranks.select(F.col("node").alias("src"), "r"), "src")
            .groupBy("dst")
            .agg(F.sum(F.col("r") * F.col("p")).alias("_in"))
        )
        nxt = ranks.join(incoming.withColumnRenamed("dst", "node"), "node", "left").select(
            "node", "dangling", F.col("r").alias("_old"),
            (F.lit(base) + F.lit(damping) * F.coalesce(F.col("_in"), F.lit(0.0))).alias("r"),
        )
        # Each iteration reads the previous ranks twice, so its plan would double every
        # round; a checkpoint to the shared checkpoint folder makes the ranks a leaf again.
        nxt = nxt.checkpoint()
        # One action per iteration: the L1 change and the next iteration's dangling mass.
        change, dangling_mass = nxt.agg(
            F.sum(F.abs(F.col("r") - F.col("_old"))),
            F.coalesce(F.sum(F.when(F.col("dangling"), F.col("r"))), F.lit(0.0)),
        ).first()
        ranks = nxt.drop("_old")
        if change < tol:
            break
    else:
        raise RuntimeError(f"ranks still change by {change} after {max_iter} iterations")
    return ranks.select("node", F.col("r").alias("score"))
