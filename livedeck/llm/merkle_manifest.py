"""Merkle manifest of a dataset: one digest that fixes every row, and proofs for single rows.

Each group of rows (a source, say) is a tree over its rows in the order of their ids; the roots of
the groups, in the order of their names, are the leaves of one more tree. Up to ``FANOUT`` nodes in
a row have their joined digests hashed to the node above them. A manifest is content-addressed: it stores what
each digest was made of, so equal subtrees are stored once and any copy of a record can be checked.

Proofs come from walking down the manifest. The rows asked for start as one request at the root.
At every node, the digits of their ranks tell which children hold them; the request splits into
these, and each part notes the children it did not take. One request stands for all rows below
its node, so a node is looked up once however many rows are asked for. The notes, in reverse order,
are the path from the row to the root.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from livedeck.runtime import Scratch

FANOUT = 16


class Manifest(NamedTuple):
    """Stored tables of a manifest.

    ``leaves``: the given columns, the tree and rank of each row, and ``leaf``, its digest.
    ``trees``: number, group, size, height and root digest of each group's tree.
    ``records``: ``digest`` and its ``children``, in order. ``root``: the digest of everything.
    """

    leaves: DataFrame
    trees: DataFrame
    records: DataFrame
    root: str | None


def row_digest(*columns: Column) -> Column:
    """SHA-256 of the values of a row, each with its length in bytes, so that none can shift."""
    def value(column: Column) -> Column:
        text = column.cast("string")
        return F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-"))

    return F.sha2(F.concat(*map(value, columns)), 256)


def _numbered(rows: DataFrame, order: list[Column], scratch: Scratch) -> DataFrame:
    """``rows`` with ``place``, their number from 0 in the given order.

    Each task numbers its own range of rows; only the ranges' sizes are added up.
    """
    laid = scratch.store(
        rows.repartitionByRange(*order).sortWithinPartitions(*order)
        .withColumn("at", F.monotonically_increasing_id()))
    laid = laid.withColumn("range", F.shiftright("at", 33))
    ranges = laid.groupBy("range").count().select(
        "range", (F.sum("count").over(Window.orderBy("range")) - F.col("count") - F.shiftleft("range", 33)).alias("shift"))
    return laid.join(F.broadcast(ranges), "range").withColumn("place", F.col("at") + F.col("shift")).drop("at", "range", "shift")


def _height(size: int) -> int:
    """Levels above the leaves of a tree of ``size`` leaves."""
    height = 0
    while size > 1:
        size, height = -(-size // FANOUT), height + 1
    return height


def _tree_height(size: Column) -> Column:
    """``_height`` of a column of sizes."""
    return sum(F.when(size > FANOUT ** level, 1).otherwise(0) for level in range(16))


def _grow(nodes: DataFrame, levels: int, scratch: Scratch) -> tuple[DataFrame, list[DataFrame]]:
    """Roots and records of trees, from their leaves (``tree``, ``height``, ``place``, ``digest``).

    A tree of fewer levels is done earlier; its root then moves up as it is.
    """
    records = []
    for level in range(levels):
        runs = nodes.groupBy("tree", "height", F.expr(f"place div {FANOUT}").alias("place")).agg(
            F.sort_array(F.collect_list(F.struct("place", "digest"))).digest.alias("children"))
        grows = F.col("height") > level
        runs = scratch.store(runs.withColumn("digest", F.when(
            grows, F.sha2(F.concat_ws("", "children"), 256)).otherwise(F.col("children")[0])))
        records.append(runs.where(grows).select("digest", "children"))
        nodes = runs.select("tree", "height", "place", "digest")
    return nodes, records


def build_manifest(rows: DataFrame, group: str, key: str, digest: Column, scratch: Scratch) -> Manifest:
    """The manifest of ``rows``: a tree per value of ``group`` (null is one) in the order of ``key``.

    ``digest`` tells a row's digest from its columns. Rows that repeat a key follow each other in
    the order of their digests. All other columns stay with the leaves, so select what is needed.
    An empty table has no trees and no root.
    """
    placed = _numbered(rows.withColumn("leaf", digest), [F.col(group), F.col(key), F.col("leaf")], scratch)
    sizes = placed.groupBy(F.col(group).alias("name")).agg(F.min("place").alias("first"), F.count("*").alias("size"))
    trees = scratch.store(_numbered(sizes, [F.col("first")], scratch).withColumnRenamed("place", "tree")
                          .withColumn("height", _tree_height(F.col("size"))))
    leaves = scratch.store(
        placed.join(trees.select("name", "tree", "height", "first"), F.col(group).eqNullSafe(F.col("name")))
        .withColumn("place", F.col("place") - F.col("first")).drop("name", "first"))
    most, count = trees.agg(F.max("size"), F.count("*")).first()
    roots, records = _grow(leaves.select("tree", "height", "place", F.col("leaf").alias("digest")), _height(most or 0), scratch)
    trees = scratch.store(trees.join(roots.select("tree", "digest"), "tree"))
    top, above = _grow(
        trees.select(F.lit(0).cast("long").alias("tree"), F.lit(_height(count)).alias("height"), F.col("tree").alias("place"), "digest"),
        _height(count), scratch)
    records = [*records, *above]
    known = records[0] if records else top.select("digest", F.array("digest").alias("children")).limit(0)
    for more in records[1:]:
        known = known.unionByName(more)
    root = top.first()
    return Manifest(leaves, trees, scratch.store(known.dropDuplicates(["digest"])), root.digest if root else None)


def _descend(nodes: DataFrame, requests: DataFrame, records: DataFrame, levels: int, scratch: Scratch) -> DataFrame:
    """Walk from ``nodes`` (``tree``, ``height``, ``digest``, ``path``) to the requested leaves.

    ``requests`` has ``tree``, ``place`` and ``request``, which comes back with the found path.
    """
    asked = requests.select("tree", "place", "request")
    by_level = []
    for _ in range(levels):
        digit = F.struct(F.expr(f"CAST(place % {FANOUT} AS INT)").alias("digit"), "request")
        asked = scratch.store(asked.groupBy("tree", F.expr(f"place div {FANOUT}").alias("place")).agg(
            F.collect_list(digit).alias("asked")))
        by_level.append(asked)
        asked = asked.select("tree", "place", F.lit(None).cast(requests.schema["request"].dataType).alias("request"))
    nodes = nodes.withColumn("place", F.lit(0).cast("long")).withColumn("start", F.col("digest"))
    for level in reversed(range(levels)):
        met = scratch.store(nodes.join(by_level[level], ["tree", "place"]))
        child = F.col("children")[F.col("one.digit")]
        others = F.struct(
            F.concat_ws("", F.slice("children", F.lit(1), F.col("one.digit"))).alias("before"),
            F.concat_ws("", F.slice("children", F.col("one.digit") + 2, F.lit(FANOUT))).alias("after"))
        place = (F.col("place") * FANOUT + F.col("one.digit")).alias("place")
        opened = met.where(F.col("height") > level).join(records, "digest").withColumn("one", F.explode("asked")).select(
            "tree", "height", place, child.alias("digest"), F.concat("path", F.array(others)).alias("path"),
            "start", "one.request")
        # A tree of fewer levels waits at its root.
        waiting = met.where(F.col("height") <= level).withColumn("one", F.explode("asked")).select(
            "tree", "height", place, "digest", "path", "start", "one.request")
        nodes = opened.unionByName(waiting)
        if level:
            nodes = nodes.drop("request")
    return nodes if levels else nodes.join(asked, ["tree", "place"])


def prove(manifest: Manifest, requests: DataFrame, scratch: Scratch) -> DataFrame:
    """``request``, ``group_root`` and ``path`` for each of ``requests`` (``tree``, ``place`` and a ``request`` of any type).

    ``group_root`` is the root of the leaf's own tree. ``path`` leads from the leaf to the root: for each node on the way, the joined digests of the
    other children ``before`` and ``after`` it.
    """
    count, most = manifest.trees.agg(F.count("*"), F.max("size")).first()
    empty = F.array().cast("array<struct<before:string,after:string>>")
    top = requests.sparkSession.range(1).select(
        F.lit(0).cast("long").alias("tree"), F.lit(_height(count)).alias("height"), F.lit(manifest.root).cast("string").alias("digest"), empty.alias("path"))
    trees = requests.select("tree").distinct().select(
        F.lit(0).cast("long").alias("tree"), F.col("tree").alias("place"), F.col("tree").alias("request"))
    groups = _descend(top, trees, manifest.records, _height(count), scratch).select(
        F.col("request").alias("tree"), "digest", "path").join(manifest.trees.select("tree", "height"), "tree")
    found = _descend(groups, requests, manifest.records, _height(most or 0), scratch)
    return found.select("request", F.col("start").alias("group_root"), F.reverse("path").alias("path"))


def fold(leaf: Column, path: Column) -> Column:
    """The root that follows from a leaf and its path."""
    return F.aggregate(path, leaf, lambda digest, node: F.sha2(F.concat(node.before, digest, node.after), 256))


def siblings(path: Column) -> Column:
    """All digests of a path, joined in its order."""
    return F.array_join(F.transform(path, lambda node: F.concat(node.before, node.after)), "")
