"""Ranked word search: the best documents of a corpus for each of many queries.

Terms are runs of letters, digits and non-ASCII characters, A-Z lower-cased. Tasks first turn
their documents into posting lists of the queries' terms. A posting's impact is what the term adds to the
document's score. A sparse table over each list tells the highest impact between any two documents.

For a query, the sum of these maxima bounds the score of every document of an interval. The search
opens the intervals of the highest bounds first: each is split at the document of its largest impact,
which is scored, and what lies left and right of it is bounded anew. It ends when no interval
can beat the documents found so far, so most documents are never looked at. Scores are exact.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from livedeck.llm.words import ALPHANUMERIC, hash_words, text_slices
from livedeck.runtime import Scratch

#: Bytes of text that become one block of posting lists.
BLOCK_TEXT = 1 << 23
#: Postings that a task searches at once.
SEARCH_POSTINGS = 1 << 20
#: Terms of the queries that are searched in one pass over the documents.
QUERY_TERMS = 1 << 22
#: Intervals that are split at once.
OPENED = 64

BLOCK = pa.schema([
    ("n_documents", pa.int64()), ("n_terms", pa.int64()), ("doc_ids", pa.list_(pa.int64())),
    ("lengths", pa.list_(pa.int64())), ("terms", pa.list_(pa.int32())), ("places", pa.list_(pa.int32())),
    ("counts", pa.list_(pa.int32()))])
BLOCK_DDL = ("n_documents long, n_terms long, doc_ids array<long>, lengths array<long>, terms array<int>, "
             "places array<int>, counts array<int>")


class Query(NamedTuple):
    """A query's distinct terms, as numbers in the vocabulary, and how often it has each."""

    item: int
    terms: np.ndarray
    repeats: np.ndarray


class Postings(NamedTuple):
    """Posting lists of a set of documents, one after the other, each in the order of documents.

    ``keys`` is term * number of documents + document. ``highest[k][i]`` is the place of the highest
    impact among the ``2**k`` postings from i on.
    """

    doc_ids: np.ndarray
    keys: np.ndarray
    impacts: np.ndarray
    highest: np.ndarray


def _posting_blocks(vocabulary: np.ndarray):
    """Posting lists of the terms of ``vocabulary`` in each slice of documents."""
    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at, doc_ids = 0, batch.column("doc_id").to_numpy()
            for texts in text_slices(batch.column("text"), BLOCK_TEXT):
                words = hash_words(texts, ALPHANUMERIC)
                lengths = np.diff(words.first)
                row = np.repeat(np.arange(len(texts)), lengths)
                term = np.minimum(np.searchsorted(vocabulary, words.hashes), max(len(vocabulary) - 1, 0))
                known = vocabulary[term] == words.hashes if len(vocabulary) else np.zeros(len(row), bool)
                found = np.sort(term[known] * len(texts) + row[known])
                starts = np.flatnonzero(np.r_[True, found[1:] != found[:-1]][:len(found)])
                counts = np.diff(np.r_[starts, len(found)])
                block = [int((lengths > 0).sum()), len(row), doc_ids[at:at + len(texts)], lengths,
                         found[starts] // len(texts), found[starts] % len(texts), counts]
                yield pa.RecordBatch.from_arrays(
                    [pa.array([value], field.type) for value, field in zip(block, BLOCK, strict=True)], schema=BLOCK)
                at += len(texts)

    return blocks


def _document_counts(size: int):
    """In how many documents of a task's blocks each term stands."""
    def counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(size, np.int64)
        for batch in batches:
            total += np.bincount(batch.column("terms").flatten().to_numpy(), minlength=size)
        found = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(found), pa.array(total[found])], ["term", "documents"])

    return counts


def _range_maxima(impacts: np.ndarray, longest: int) -> np.ndarray:
    """Sparse table: per power of two, the place of the highest impact of as many postings."""
    levels = [np.arange(len(impacts), dtype=np.int32)]
    while 2 ** len(levels) <= longest:
        last, half = levels[-1], 2 ** (len(levels) - 1)
        other = np.r_[last[half:], last[:half]]  # places past the end are never asked for
        levels.append(np.where(impacts[other] > impacts[last], other, last))
    return np.array(levels)


def _merged(blocks: list[pa.StructScalar], weights: np.ndarray, documents: int, terms: int) -> Postings:
    """The posting lists of several blocks as one, with impacts."""
    def column(name: str) -> list[np.ndarray]:
        return [b[name].values.to_numpy() for b in blocks]

    ids, lengths = np.concatenate(column("doc_ids")), np.concatenate(column("lengths"))
    sizes = [len(c) for c in column("doc_ids")]
    place = np.concatenate([c + before for c, before in zip(column("places"), np.cumsum([0, *sizes]), strict=False)])
    term, count = (np.concatenate(column(name)).astype(np.int64) for name in ("terms", "counts"))
    # In the order of ids, an interval's first document is the one that wins a tie.
    order = np.argsort(ids, kind="stable")
    rank = np.empty(len(ids), np.int64)
    rank[order] = np.arange(len(ids))
    keys = term * len(ids) + rank[place]
    measure = 75 + 25 * lengths[place] * documents // max(terms, 1)
    impacts = weights[term] * (1_000_000_000 * count // (1000 * count + 12 * measure))
    by_key = np.argsort(keys)
    longest = int(np.bincount(term).max()) if len(term) else 1
    return Postings(ids[order], keys[by_key], impacts[by_key], _range_maxima(impacts[by_key], longest))


def _maxima(index: Postings, low: np.ndarray, high: np.ndarray) -> np.ndarray:
    """Place of the highest impact among the postings ``low`` to ``high`` (exclusive); -1 without any."""
    length = high - low
    level = np.frexp(np.maximum(length, 1))[1] - 1
    left = index.highest[level, np.minimum(low, len(index.keys) - 1)]
    right = index.highest[level, np.maximum(high - (1 << level), 0)]
    return np.where(length > 0, np.where(index.impacts[right] > index.impacts[left], right, left), -1)


def best_documents(index: Postings, query: Query, limit: int, scores: np.ndarray, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The ``limit`` best documents of ``index`` and those already found, best first, as scores and ids."""
    size = len(index.doc_ids)
    low = np.searchsorted(index.keys, query.terms * size)[None]
    high = np.searchsorted(index.keys, (query.terms + 1) * size)[None]
    held = (high > low)[0]
    terms, repeats, low, high = query.terms[held], query.repeats[held], low[:, held], high[:, held]
    first = np.zeros(1, np.int64)

    def bounded(low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The bound of each interval and the document of its largest impact."""
        place = _maxima(index, low, high)
        parts = np.where(place >= 0, index.impacts[place], 0) * repeats
        top = place[np.arange(len(place)), parts.argmax(1)] if parts.shape[1] else np.zeros(len(place), np.int64)
        return parts.sum(1), index.keys[top] % size if len(index.keys) else top

    bounds, split = bounded(low, high)
    while True:
        hopeful = bounds > 0
        if len(scores) == limit:
            hopeful &= (bounds > scores[-1]) | ((bounds == scores[-1]) & (index.doc_ids[np.minimum(first, size - 1)] <= ids[-1]))
        if not hopeful.any():
            return scores, ids
        low, high, first, bounds, split = (x[hopeful] for x in (low, high, first, bounds, split))
        # Equal bounds: the interval of the smallest id first, which holds the winners of ties.
        order = np.lexsort((first, -bounds)) if len(bounds) > OPENED else np.arange(len(bounds))
        now, later = order[:OPENED], order[OPENED:]
        document = split[now]
        keys = terms * size + document[:, None]
        at = np.searchsorted(index.keys, keys)
        present = index.keys[np.minimum(at, len(index.keys) - 1)] == keys
        gained = (np.where(present, index.impacts[np.minimum(at, len(index.keys) - 1)], 0) * repeats).sum(1)
        scores, ids = np.r_[scores, gained], np.r_[ids, index.doc_ids[document]]
        best = np.lexsort((ids, -scores))[:limit]
        scores, ids = scores[best], ids[best]
        new_low, new_high = np.r_[low[now], at + present], np.r_[at, high[now]]
        new_first = np.r_[first[now], document + 1]
        new_bounds, new_split = bounded(new_low, new_high)
        low, high = np.r_[low[later], new_low], np.r_[high[later], new_high]
        first, bounds, split = np.r_[first[later], new_first], np.r_[bounds[later], new_bounds], np.r_[split[later], new_split]


def _search(queries: list[Query], weights: np.ndarray, documents: int, terms: int, limit: int):
    """The best documents of a task's blocks for every query."""
    def found(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = {query.item: (np.zeros(0, np.int64), np.zeros(0, np.int64)) for query in queries}

        def search(blocks: list[pa.StructScalar]) -> None:
            index = _merged(blocks, weights, documents, terms)
            for query in queries if len(index.keys) else ():
                best[query.item] = best_documents(index, query, limit, *best[query.item])

        waiting, size = [], 0
        for batch in batches:
            for block in batch.to_struct_array():
                waiting.append(block)
                size += len(block["terms"])
                if size >= SEARCH_POSTINGS:
                    search(waiting)
                    waiting, size = [], 0
        if waiting:
            search(waiting)
        for item, (scores, ids) in best.items():
            if len(ids):
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.full(len(ids), item)), pa.array(ids), pa.array(scores)], ["item", "doc_id", "score"])

    return found


def _hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The term hashes of each query."""
    for batch in batches:
        words = hash_words(batch.column("text"), ALPHANUMERIC)
        terms = pa.ListArray.from_arrays(words.first.astype(np.int32), pa.array(words.hashes.view(np.int64)))
        yield pa.RecordBatch.from_arrays([batch.column("item_id"), terms], ["item_id", "terms"])


def search_documents(documents: DataFrame, items: DataFrame, limit: int = 20) -> DataFrame:
    """``(item_id, rank, doc_id, score)``: the ``limit`` best of all documents for each item.

    ``documents`` has ``doc_id`` and ``text``, ``items`` has ``item_id`` and ``text``; other columns
    are ignored. Only documents with a score above 0 are returned, equal ones by ascending id. Null
    and empty texts have no terms. Rows without a ``doc_id`` are left out; rows that repeat one are
    documents of their own. Repeated items count once, and items that share an id but not the
    terms are ranked apart.

    A term that n of N documents hold weighs ``w = floor(1000 ln((2N + 2) / (2n + 1)))``. It adds
    ``w * (10**9 f div (1000 f + 12 m))`` for f occurrences, each time the item has it, where m is
    75 plus 25 times the document's length over the mean length, rounded down.
    """
    documents = documents.where("doc_id IS NOT NULL").select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    item_type = items.schema["item_id"].dataType.simpleString()
    spark = documents.sparkSession
    with Scratch(spark, "ranked-search") as scratch:
        items = scratch.store(items.select("item_id", "text").mapInArrow(
            _hashed, f"item_id {item_type}, terms array<long>").distinct().withColumn("item", F.monotonically_increasing_id()))
        passes = (items.agg(F.sum(F.size("terms"))).first()[0] or 0) // QUERY_TERMS + 1
        results = []
        for number in range(passes):
            asked = items.where(F.pmod(F.xxhash64("item"), F.lit(passes)) == number).select("item", "terms").toArrow()
            lists = [terms.values.to_numpy().view(np.uint64) for terms in asked["terms"]]
            vocabulary = np.unique(np.concatenate([np.zeros(0, np.uint64), *lists]))
            queries = [Query(item, *np.unique(np.searchsorted(vocabulary, terms), return_counts=True))
                       for item, terms in zip(asked["item"].to_pylist(), lists, strict=True)]
            blocks = scratch.store(documents.mapInArrow(_posting_blocks(vocabulary), BLOCK_DDL))
            count, terms = (int(x or 0) for x in blocks.agg(F.sum("n_documents"), F.sum("n_terms")).first())
            held = blocks.select("terms").mapInArrow(_document_counts(len(vocabulary)), "term long, documents long").groupBy(
                "term").agg(F.sum("documents").alias("documents")).toArrow()
            frequency = np.zeros(len(vocabulary), np.int64)
            frequency[held["term"].to_numpy()] = held["documents"].to_numpy()
            weights = np.floor(1000 * np.log((2 * count + 2) / (2 * frequency + 1))).astype(np.int64)
            results.append(scratch.store(blocks.mapInArrow(
                _search(queries, weights, count, terms, limit), "item long, doc_id long, score long")))
        found = results[0]
        for more in results[1:]:
            found = found.unionByName(more)
        rank = F.row_number().over(Window.partitionBy("item").orderBy(F.desc("score"), "doc_id"))
        return scratch.keep(found.withColumn("rank", rank).where(F.col("rank") <= limit).join(
            items.select("item", "item_id"), "item").select("item_id", "rank", "doc_id", "score"))
