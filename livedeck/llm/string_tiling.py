"""Benchmark decontamination by greedy string tiling.

Texts are word sequences (runs of letters, digits and non-ASCII characters, lower-cased).
Documents and benchmark items that share a run of ``min_match`` words are joined on the hash of
that run. For each such pair, the longest match of words that no tile covers yet becomes a
tile, again and again, until no match of ``min_match`` words is left. The share of the item's
words under tiles tells how much of it the document holds, in whatever order its passages stand.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from livedeck.llm.bitmap import broadcast_bitmap, may_contain
from livedeck.llm.words import ALPHANUMERIC, hash_words, mix, n_grams, text_slices
from livedeck.runtime import Scratch


#: Base of the rolling hash; any odd number has an inverse modulo 2**64.
_BASE = np.uint64(0x9DDFEA08EB382D69)
_INVERSE = np.uint64(pow(int(_BASE), -1, 1 << 64))


def _powers(base: np.uint64, n: int) -> np.ndarray:
    powers = np.full(n, base, np.uint64)
    powers[:1] = 1
    return np.cumprod(powers)


def _rolling(words: np.ndarray, length: int) -> np.ndarray:
    """Karp-Rabin hashes of all runs of ``length`` words, from one pass of prefix sums."""
    sums = np.zeros(len(words) + 1, np.uint64)
    np.cumsum(words * _powers(_BASE, len(words)), out=sums[1:])
    return mix((sums[length:] - sums[:-length]) * _powers(_INVERSE, len(words) - length + 1))


def _matches(document: np.ndarray, item: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Start places of all equal runs of ``length`` words, by their rolling hashes.

    Covered words hash to values that occur nowhere else, so no run reaches across a tile.
    """
    ours, theirs = _rolling(document, length), _rolling(item, length)
    order = np.argsort(theirs, kind="stable")
    theirs = theirs[order]
    low, high = np.searchsorted(theirs, ours, "left"), np.searchsorted(theirs, ours, "right")
    counts = high - low
    rows = np.repeat(np.arange(len(ours)), counts)
    steps = np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts)
    return rows, order[np.repeat(low, counts) + steps]


def _any_match(document: np.ndarray, item: np.ndarray, length: int) -> bool:
    return bool(np.isin(_rolling(document, length), _rolling(item, length)).any())


def tiles(document: np.ndarray, item: np.ndarray, min_match: int) -> list[tuple[int, int, int]]:
    """Greedy tiling of two sequences of word hashes: (place in document, in item, length).

    The longest length that still has matches is found by bisection, so each round costs a few
    passes of the rolling hash. Of several longest matches the first in the document wins.
    """
    document, item, found = document.copy(), item.copy(), []
    fresh = 1  # a covered word gets a hash of its own
    longest = min(len(document), len(item))
    while longest >= min_match:
        if not _any_match(document, item, min_match):
            break
        low, high = min_match, longest
        while low < high:
            middle = (low + high + 1) // 2
            if _any_match(document, item, middle):
                low = middle
            else:
                high = middle - 1
        ours, theirs = _matches(document, item, low)
        longest = low
        taken_ours, taken_theirs = np.zeros(len(document), bool), np.zeros(len(item), bool)
        for i, j in zip(ours.tolist(), theirs.tolist(), strict=True):
            if not taken_ours[i:i + low].any() and not taken_theirs[j:j + low].any():
                taken_ours[i:i + low] = taken_theirs[j:j + low] = True
                found.append((i, j, low))
        for sequence, taken in ((document, taken_ours), (item, taken_theirs)):
            sequence[taken] = np.arange(fresh, fresh + taken.sum(), dtype=np.uint64)
            fresh += int(taken.sum())
    return found


def _lists(arrays: list[np.ndarray]) -> pa.ListArray:
    ends = np.cumsum([0, *map(len, arrays)]).astype(np.int32)
    return pa.ListArray.from_arrays(ends, np.concatenate([*arrays, np.zeros(0, np.uint64)]).view(np.int64))


def contaminated(documents: DataFrame, benchmark: DataFrame, min_match: int = 5, coverage: float = 0.8) -> DataFrame:
    """``(doc_id, item_id, coverage, n_tiles)`` for documents that hold a benchmark item.

    ``documents`` has ``doc_id`` and ``text``, ``benchmark`` has ``item_id`` and ``text``; other
    columns are ignored. A row is returned for each document and item of which tiles of
    ``min_match`` or more words cover at least ``coverage``. Items of fewer words, null and
    empty texts match nothing. Repeated rows of either table give their pair once; a null id is
    an id like any other.

    Only the stretches of a document in which runs of the benchmark occur leave the scan, with
    their word hashes; all other words cannot be part of a tile. A tile of t words begins at least
    ``t / min_match`` runs of the item, so pairs that share too few runs to reach ``coverage`` are
    dropped before their words are joined.
    """
    def items(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            words = hash_words(batch.column("text"), ALPHANUMERIC)
            rows = [words.hashes[a:b] for a, b in zip(words.first[:-1], words.first[1:], strict=True)]
            yield pa.RecordBatch.from_arrays(
                [batch.column("item_id"), _lists(rows), _lists([n_grams(r, min_match) for r in rows])],
                ["item_id", "item_words", "runs"])

    with Scratch(documents.sparkSession, "string-tiling") as scratch:
        known = scratch.store(benchmark.select(F.col("item_id").cast("long"), F.lower("text").alias("text")).mapInArrow(
            items, "item_id long, item_words array<long>, runs array<long>").distinct())
        known = known.withColumn("item", F.xxhash64("item_id", "item_words"))
        runs = known.select("item", F.size("item_words").alias("item_size"), F.explode("runs").alias("run"))
        bitmap = broadcast_bitmap(runs, "run")

        def stretches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                at = 0
                for texts in text_slices(batch.column("text")):
                    words = hash_words(texts, ALPHANUMERIC)
                    grams = n_grams(words.hashes, min_match)
                    hits = np.flatnonzero(may_contain(bitmap.value, grams))
                    rows = np.searchsorted(words.first, hits, "right") - 1
                    inside = hits + min_match <= words.first[rows + 1]
                    hits, rows = hits[inside], rows[inside]
                    first = np.flatnonzero(np.r_[True, rows[1:] != rows[:-1]]) if len(rows) else rows
                    held, found = [], []
                    for hit in np.split(hits, first[1:]) if len(hits) else []:
                        covered = distinct_places(hit, min_match)
                        # A word of its own keeps runs from reaching across the gaps.
                        gaps = np.flatnonzero(np.diff(covered) > 1) + 1
                        held.append(np.insert(words.hashes[covered], gaps, covered[gaps].astype(np.uint64)))
                        found.append(np.unique(grams[hit]))
                    yield pa.RecordBatch.from_arrays(
                        [batch.column("doc_id").take(pa.array(rows[first] + at)), _lists(held), _lists(found)],
                        ["doc_id", "words", "runs"])
                    at += len(texts)

        held = scratch.store(documents.select(F.col("doc_id").cast("long"), F.lower("text").alias("text")).mapInArrow(
            stretches, "doc_id long, words array<long>, runs array<long>").distinct())
        held = held.withColumn("part", F.xxhash64("doc_id", "words"))
        meetings = (
            held.select("part", F.explode("runs").alias("run")).join(runs, "run")
            .groupBy("part", "item", "item_size").count()
            .where(F.col("count") * min_match >= coverage * F.col("item_size"))
        )
        pairs = scratch.store(
            meetings.select("part", "item").join(held.select("part", "doc_id", "words"), "part")
            .join(known.select("item", "item_id", "item_words"), "item")
        )

        @F.arrow_udf("struct<coverage double, n_tiles int>")
        def tiling(ours: pa.Array, theirs: pa.Array) -> pa.Array:
            results = []
            for a, b in zip(ours, theirs, strict=True):
                document, item = (x.values.to_numpy().view(np.uint64) for x in (a, b))
                found = tiles(document, item, min_match)
                results.append({"coverage": sum(t[2] for t in found) / len(item), "n_tiles": len(found)})
            return pa.array(results, pa.struct([("coverage", pa.float64()), ("n_tiles", pa.int32())]))

        return scratch.keep(
            pairs.withColumn("tiling", tiling("words", "item_words"))
            .select("doc_id", "item_id", "tiling.coverage", "tiling.n_tiles")
            .where(F.col("coverage") >= coverage).distinct())


def distinct_places(starts: np.ndarray, length: int) -> np.ndarray:
    """All places covered by runs of ``length`` that begin at the sorted ``starts``."""
    return np.unique(starts[:, None] + np.arange(length))
