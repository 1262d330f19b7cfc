"""Connected components of a graph given as links between 64-bit node keys."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from livedeck.runtime import Scratch


def connected_components(links: DataFrame, scratch: Scratch) -> DataFrame:
    """``(node, component)`` for every node of ``links`` (long columns ``a`` and ``b``).

    Each pass maps every node to the smallest of itself and its neighbours and replaces the
    nodes of all links by what they map to, until no link joins two nodes. Nodes are compared
    by a hash, so a pass removes a fixed share of them whatever the shape of the graph: the
    number of passes grows with the logarithm of the number of nodes. A node with very many
    links is aggregated before the shuffle. ``component`` is the key of one of the nodes.

    Links with a null end and links of a node to itself count for nothing. Returned rows are
    read from tables of ``scratch``; nothing is gathered on the driver.
    """
    # xxhash64 of one long is a bijection, so hashed keys stand for the nodes.
    links = scratch.store(
        links.where("a IS NOT NULL AND b IS NOT NULL AND a <> b")
        .select(F.xxhash64("a").alias("a"), F.xxhash64("b").alias("b"), F.col("a").alias("node_a"),
                F.col("b").alias("node_b"))
    )
    nodes = links.select(F.col("node_a").alias("node"), F.col("a").alias("root")).union(
        links.select("node_b", "b")).distinct()
    links = links.select("a", "b")
    while not links.isEmpty():
        ends = links.union(links.select("b", "a"))
        smallest = scratch.store(
            ends.groupBy("a").agg(F.min("b").alias("b")).select(F.col("a").alias("old"), F.least("a", "b").alias("new"))
        )
        nodes = nodes.join(smallest, nodes.root == smallest.old, "left").select(
            "node", F.coalesce("new", "root").alias("root"))
        left = smallest.select(F.col("old").alias("a"), F.col("new").alias("new_a"))
        right = smallest.select(F.col("old").alias("b"), F.col("new").alias("new_b"))
        links = scratch.store(
            links.join(left, "a").join(right, "b").where("new_a <> new_b")
            .select(F.least("new_a", "new_b").alias("a"), F.greatest("new_a", "new_b").alias("b")).distinct()
        )
    nodes = scratch.store(nodes)
    names = nodes.groupBy("root").agg(F.min("node").alias("component"))
    return scratch.store(nodes.join(names, "root").select("node", "component"))
