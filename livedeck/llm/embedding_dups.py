"""Near-duplicate embeddings: random-hyperplane hashing, exact cosines, connected components.

Each of several tables hashes a vector to the signs of its products with random hyperplanes.
Vectors that share a bucket of any table are compared exactly. Two vectors at the threshold
agree on one sign with a known chance, from which the number of tables follows so that a pair
is missed with a chance of at most ``1 - RECALL``.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from livedeck.llm.blocks import by_block, deal_into_blocks, each_block, matrix
from livedeck.llm.components import connected_components
from livedeck.runtime import Scratch

#: Signs per table: choose about log2 of the vectors that one label holds.
SIGNS = 12
RECALL = 0.9995


def tables_needed(threshold: float, signs: int, recall: float = RECALL) -> int:
    """Tables after which a pair at the threshold has met with probability ``recall``."""
    together = (1 - math.acos(threshold) / math.pi) ** signs
    return math.ceil(math.log(1 - recall) / math.log(1 - together))


def _rows(matrix: np.ndarray) -> pa.ListArray:
    """The rows of a matrix as lists."""
    ends = np.arange(0, matrix.size + 1, matrix.shape[1], dtype=np.int32)
    return pa.ListArray.from_arrays(ends, matrix.ravel())


def _compare(group: dict[str, np.ndarray], threshold: float) -> tuple[np.ndarray, list[tuple[int, int]]]:
    """Linked copies of each vector in a block, and links that connect what the block connects.

    A pair counts only in the first table in which both share a bucket.
    """
    vectors, side, table = group["vectors"], group["side"], int(group["table"][0])
    linked = vectors @ vectors.T >= threshold
    np.fill_diagonal(linked, False)
    if side.any():  # two blocks: only pairs across them
        linked &= side[:, None] != side[None, :]
    first, second = np.nonzero(linked)
    for earlier in range(table):
        signs = group["signs"][:, earlier]
        fresh = signs[first] != signs[second]
        first, second = first[fresh], second[fresh]
    copies = np.bincount(first, weights=group["copies"][second], minlength=len(vectors)).astype(np.int64)
    links, unseen = [], linked.any(axis=1)
    while unseen.any():
        root = int(np.argmax(unseen))
        unseen[root] = False
        edge = [root]
        while len(edge):
            edge = np.flatnonzero(linked[edge].any(axis=0) & unseen)
            unseen[edge] = False
            links += [(root, int(i)) for i in edge]
    return copies, links


def near_duplicate_vectors(embeddings: DataFrame, threshold: float = 0.93, signs: int = SIGNS) -> DataFrame:
    """``(vec_id, n_links, component_id, kept)`` for every row of ``embeddings``.

    ``embeddings`` has ``vec_id`` (long), ``embedding`` (array of float or double) and ``label``.
    Two vectors are linked if their labels are equal and not null, they have equal length, and
    their cosine, in double precision, is at least ``threshold``. ``n_links`` counts the other
    vectors linked directly, ``component_id`` is the smallest ``vec_id`` that links lead to, the
    vector's own included, and ``kept`` marks the row that it names.

    Null or empty vectors, zero vectors and vectors with null or non-finite components have no
    links. Repeated rows are vectors of their own. A null ``vec_id`` is never a
    ``component_id`` unless it stands alone. Other columns are ignored.

    Equal vectors are compared once and counted with their number. Buckets of one vector stay
    out of the shuffle, and large buckets are compared block against block in separate tasks.
    """
    tables = tables_needed(threshold, signs)
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    usable = F.col("label").isNotNull() & finite & F.exists("embedding", lambda x: x != 0)

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        planes: dict[int, np.ndarray] = {}
        powers = np.left_shift(1, np.arange(signs, dtype=np.int64))
        for batch in batches:
            sizes = np.diff(batch.column("embedding").offsets)
            for size in np.unique(sizes):
                rows = batch.filter(pa.array(sizes == size))
                vectors = matrix(rows.column("embedding")).astype(np.float64)
                vectors /= np.abs(vectors).max(axis=1, keepdims=True)
                vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
                if size not in planes:
                    planes[size] = np.random.default_rng(int(size)).standard_normal((size, tables * signs))
                codes = ((vectors @ planes[size] > 0).reshape(len(rows), tables, signs) @ powers).astype(np.int32)
                yield pa.RecordBatch.from_arrays(
                    [rows.column("node"), rows.column("copies"), rows.column("space"),
                     _rows(vectors),
                     _rows(codes)],
                    ["node", "copies", "space", "vector", "signs"])

    def compared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in each_block(batches):
            group = {c: rows.column(c).to_numpy(zero_copy_only=False) for c in ("side", "table", "copies")}
            group |= {"vectors": matrix(rows.column("vector")), "signs": matrix(rows.column("signs"))}
            copies, found = _compare(group, threshold)
            ids, linked = rows.column("node").to_numpy(), np.flatnonzero(copies)
            nodes = [*ids[linked], *(ids[i] for i, _ in found)]
            counts = [*copies[linked], *(0 for _ in found)]
            links = [*(None for _ in linked), *(ids[j] for _, j in found)]
            yield pa.RecordBatch.from_arrays(
                [pa.array(nodes, pa.int64()), pa.array(counts, pa.int64()), pa.array(links, pa.int64())],
                ["a", "links", "b"])

    with Scratch(embeddings.sparkSession, "embedding-dups") as scratch:
        rows = embeddings.select(F.col("vec_id").cast("long"), "embedding", "label").withColumn(
            "node", F.when(F.coalesce(usable, F.lit(False)), F.xxhash64("label", "embedding")))
        distinct = rows.where("node IS NOT NULL").groupBy("node").agg(
            F.count("*").alias("copies"), F.first("embedding").alias("embedding"),
            F.first(F.xxhash64("label", F.size("embedding"))).alias("space"))
        coded = scratch.store(distinct.mapInArrow(
            hashed, "node long, copies long, space long, vector array<double>, signs array<int>"))
        places = coded.select("node", F.posexplode("signs").alias("table", "code"), "space").withColumn(
            "bucket", F.xxhash64("space", "table", "code"))
        shared = scratch.store(places.groupBy("bucket").count().where("count > 1"))
        meetings = deal_into_blocks(places.select("bucket", "node", "table"), shared, "bucket", "node").drop("bucket")
        pairs = scratch.store(by_block(meetings.join(coded.drop("space"), "node")).mapInArrow(
            compared, "a long, links long, b long"))
        counts = pairs.groupBy(F.col("a").alias("node")).agg(F.sum("links").alias("links"))
        groups = connected_components(pairs.where("b IS NOT NULL").select("a", "b"), scratch)
        result = scratch.store(
            rows.select("vec_id", "node").join(distinct.select("node", "copies"), "node", "left")
            .join(counts, "node", "left").join(groups, "node", "left")
            .select("vec_id", F.coalesce(F.col("copies") - 1 + F.coalesce("links", F.lit(0)), F.lit(0)).alias("n_links"),
                    F.coalesce("component", "node").alias("component")))
        names = result.where("component IS NOT NULL").groupBy("component").agg(F.min("vec_id").alias("component_id"))
        return scratch.keep(result.join(names, "component", "left").select(
            "vec_id", F.col("n_links").cast("long"), F.coalesce("component_id", "vec_id").alias("component_id"))
            .withColumn("kept", F.coalesce(F.col("vec_id") == F.col("component_id"), F.lit(True))))
