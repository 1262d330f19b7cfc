"""Near-duplicate documents: an exact Jaccard join on word n-grams by token-combination prefixes.

The tokens of a document are its distinct n-grams of words. All tokens have one global order,
rare ones first. Of two sets that reach the threshold, each lacks at most ``e`` tokens of the
other, where ``e`` follows from its own size; so they share a token among the first ``e + 1`` of
each. Frequent tokens would make long lists: for them the prefix is extended by one token and
pairs of frequent tokens are indexed, since two similar sets share one rare or two frequent
tokens there. Long sets, whose pairs would be many, index single tokens only; sets near the
border between the two rules follow both.

Sets that share an index entry are compared with one of them, not with each other; most
groups of copies become one component that way. Only entries that still join different
components are then compared pair by pair, so no link between different components is lost
and a group of near copies costs as many comparisons as it has members.

Before two sets are fetched and compared in full, their sizes and the parities of their tokens
in a number of buckets must allow the threshold: every bucket of unequal parity holds a token
that one of them lacks, so the test never drops a similar pair.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from livedeck.llm.bitmap import broadcast_bitmap, may_contain
from livedeck.llm.blocks import by_block, deal_into_blocks, matrix, pairs_to_compare, whole_blocks
from livedeck.llm.components import connected_components
from livedeck.llm.words import distinct, hash_words, mix, n_grams, text_slices, whole_sequence
from livedeck.runtime import Scratch

#: A token is frequent if it stands in more than this share of documents, and in MIN_FREQUENT.
FREQUENT_SHARE = 1e-4
MIN_FREQUENT = 8
#: Buckets of the parity tests, multiples of 64; sets of WIDE_FROM tokens take the second test too.
PARITY_BITS = 512
WIDE_BITS = 8192
WIDE_FROM = 1000
#: Sets of more tokens than this index no pairs.
LONG_SET = 200
#: Entries that a set carries along to tell where it met another one before.
EARLY_ENTRIES = 16


def token_sets(texts: pa.Array, n: int) -> Iterator[np.ndarray]:
    """The sorted distinct n-gram hashes of each text; a shorter text is one token, if any."""
    for part in text_slices(texts):
        words = hash_words(part)
        grams = n_grams(words.hashes, n)
        for start, end in zip(words.first[:-1].tolist(), words.first[1:].tolist(), strict=True):
            if end - start >= n:
                yield distinct(grams[start:end - n + 1])
            elif end > start:
                yield np.array([whole_sequence(words.hashes[start:end])])
            else:
                yield np.zeros(0, np.uint64)


def _slices(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The rows in batches of little text, so that few token sets are held at once."""
    for batch in batches:
        at = 0
        for texts in text_slices(batch.column("text")):
            yield batch.slice(at, len(texts))
            at += len(texts)


def _signed(values: np.ndarray) -> np.ndarray:
    return np.ascontiguousarray(values).view(np.int64)


def frequent_tokens(documents: DataFrame, n: int) -> Broadcast:
    """Tokens of many documents and their order from rare to frequent, as two sorted arrays.

    Every Arrow batch reports the tokens that stand in two of its documents. A token with a
    given share of all documents is reported by most batches; the sums order the frequent
    tokens well, and any order gives the same links. At most (mean tokens of a document) /
    FREQUENT_SHARE tokens can pass, whatever the number of documents.
    """

    def repeated(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = list(token_sets(batch.column("text"), n))
            tokens = np.sort(np.concatenate([*sets, np.zeros(0, np.uint64)]))
            first = np.flatnonzero(np.r_[True, tokens[1:] != tokens[:-1]]) if len(tokens) else np.zeros(0, np.int64)
            counts = np.diff(np.r_[first, len(tokens)])
            twice = counts > 1
            yield pa.RecordBatch.from_arrays(
                [pa.array(_signed(tokens[first[twice]])), pa.array(counts[twice])], ["token", "documents"])

    least = max(MIN_FREQUENT, int(documents.count() * FREQUENT_SHARE))
    found = (
        documents.select("text").mapInArrow(repeated, "token long, documents long")
        .groupBy("token").agg(F.sum("documents").alias("documents")).where(F.col("documents") > least).toArrow()
    )
    tokens = found["token"].to_numpy().view(np.uint64)
    rank = np.empty(len(tokens), np.int64)
    rank[np.lexsort((tokens, found["documents"].to_numpy()))] = np.arange(len(tokens))
    order = np.argsort(tokens)
    return documents.sparkSession.sparkContext.broadcast((tokens[order], rank[order]))


def _lists(arrays: list[np.ndarray]) -> pa.ListArray:
    """Arrays of 64-bit numbers as an Arrow list of longs each."""
    ends = np.cumsum([0, *map(len, arrays)]).astype(np.int32)
    return pa.ListArray.from_arrays(ends, np.concatenate([*map(_signed, arrays), np.zeros(0, np.int64)]))


def index_entries(tokens: np.ndarray, percent: int, frequent: np.ndarray, rank: np.ndarray) -> np.ndarray:
    """Hashes under which a set is indexed; similar but different sets have one in common."""
    if not len(tokens):
        return np.zeros(0, np.uint64)
    missing = len(tokens) - -(-percent * len(tokens) // 100)
    common = np.zeros(len(tokens), bool)
    if len(frequent):
        at = np.minimum(np.searchsorted(frequent, tokens), len(frequent) - 1)
        common = frequent[at] == tokens
    rare = tokens[~common][:missing + 1]
    if len(rare) > missing:
        return rare
    last = tokens[common][np.argsort(rank[at[common]])][:missing + 2 - len(rare)]
    entries = [rare]
    if len(tokens) <= LONG_SET:
        first, second = np.triu_indices(len(last), 1)
        low, high = np.minimum(last[first], last[second]), np.maximum(last[first], last[second])
        entries.append(mix(low * np.uint64(3) + mix(high)))
    if 100 * len(tokens) >= percent * LONG_SET:
        entries.append(last[:missing + 1 - len(rare)])
    return np.concatenate(entries)


def _set_key(tokens: np.ndarray) -> int | None:
    """Equal for equal sets; null for the empty one. The hashes add up to a hash of the set."""
    return int(_signed(mix(tokens.sum(keepdims=True)))[0]) if len(tokens) else None


def _parities(tokens: np.ndarray, bits: int) -> np.ndarray:
    counts = np.bincount((tokens & np.uint64(bits - 1)).astype(np.int64), minlength=bits)
    return np.packbits(counts.astype(np.uint8) & 1).view(np.int64)


def _index(documents: DataFrame, n: int, percent: int) -> DataFrame:
    """Per document its id, set size, a key of its set, and the set's index entries."""
    order = frequent_tokens(documents, n)

    def indexed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        frequent, rank = order.value
        for batch in _slices(batches):
            sizes, keys, entries, parities, wide = [], [], [], [], []
            for tokens in token_sets(batch.column("text"), n):
                sizes.append(len(tokens))
                keys.append(_set_key(tokens))
                parities.append(_parities(tokens, PARITY_BITS))
                wide.append(_parities(tokens, WIDE_BITS) if len(tokens) >= WIDE_FROM else parities[-1][:0])
                entries.append(_signed(index_entries(tokens, percent, frequent, rank)))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(sizes, pa.int64()), pa.array(keys, pa.int64()),
                 *map(_lists, (entries, parities, wide))],
                ["doc_id", "n_shingles", "set_key", "entries", "parities", "wide"])

    return documents.select("doc_id", "text").mapInArrow(
        indexed, "doc_id long, n_shingles long, set_key long, entries array<long>, parities array<long>, wide array<long>")


def _shared_entries(index: DataFrame, scratch: Scratch) -> DataFrame:
    """``(entry, leader, set_key, size)`` for entries that different sets share."""
    shared = scratch.store(
        index.select(F.explode("entries").alias("entry"), "set_key")
        .groupBy("entry").agg(F.min("set_key").alias("leader"), F.max("set_key").alias("last"))
        .where("leader <> last").select("entry", "leader")
    )
    bitmap = broadcast_bitmap(shared, "entry")

    def members(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            entries, lengths = batch.column("entries").flatten(), np.diff(batch.column("entries").offsets)
            hits = np.flatnonzero(may_contain(bitmap.value, entries.to_numpy().view(np.uint64)))
            rows = np.repeat(np.arange(len(lengths)), lengths)[hits]
            yield pa.RecordBatch.from_arrays(
                [entries.take(hits), batch.column("set_key").take(rows), batch.column("n_shingles").take(rows)],
                ["entry", "set_key", "size"])

    # Few entries are shared: the others stay away from the join's shuffle.
    rows = index.select("set_key", "n_shingles", "entries").mapInArrow(
        members, "entry long, set_key long, size long")
    return scratch.store(rows.join(shared, "entry").dropDuplicates(["entry", "set_key"]))


def _near_sizes(percent: int) -> Column:
    return 100 * F.least("size_a", "size_b") >= percent * F.greatest("size_a", "size_b")


def _possible(pairs: DataFrame, index: DataFrame, column: str, percent: int) -> DataFrame:
    """The pairs ``(a, b)`` whose sizes and parities in ``column`` allow the threshold."""
    known = index.where(F.size(column) > 0).groupBy("set_key").agg(
        F.struct(F.first("n_shingles").alias("size"), F.first(column).alias("parities")).alias("known"))
    for side in ("a", "b"):
        pairs = pairs.join(known.select(F.col("set_key").alias(side), F.col("known").alias(f"known_{side}")), side, "left")
    unequal = F.aggregate(
        F.zip_with("known_a.parities", "known_b.parities", lambda x, y: F.bit_count(x.bitwiseXOR(y))),
        F.lit(0), lambda total, bits: total + bits)
    total = F.col("known_a.size") + F.col("known_b.size")
    # With d differing tokens, |A & B| = (total - d) / 2 and |A | B| = (total + d) / 2.
    fits = 100 * (total - unequal) >= percent * (total + unequal)
    return pairs.where(F.coalesce(fits, F.lit(True))).select("a", "b")


def _as(members: DataFrame, side: str) -> DataFrame:
    """The members of entries with their columns named for one side of a pair."""
    return members.withColumnsRenamed({"set_key": side, **{c: f"{c}_{side}" for c in members.columns
                                                          if c not in ("entry", "set_key")}})


def _met_before(early: np.ndarray, first: np.ndarray, second: np.ndarray, entry: np.ndarray) -> np.ndarray:
    """Whether the sets of each pair share one of their ``early`` entries that is smaller than its ``entry``."""
    theirs, met = early[second], np.zeros(len(first), bool)
    for ours in early[first].T:
        met |= (ours < entry) & (theirs == ours[:, None]).any(axis=1)
    return met


def _open_pairs(members: DataFrame, entries: DataFrame, index: DataFrame, percent: int) -> DataFrame:
    """Pairs ``a < b`` of different components that share one of ``entries`` and may be similar.

    Sizes and parities are compared in blocks, so pairs that cannot be similar are never rows.
    A pair is left to the smallest entry that it shares, as far as the few smallest entries of
    each set show it; sets that share many entries nearly always share one of those.
    """

    def possible(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in whole_blocks(batches):
            size, component, keys, entry = (rows.column(c).to_numpy() for c in ("size", "component", "set_key", "entry"))
            parities = matrix(rows.column("parities")).view(np.uint64)  # numpy counts the bits of |x|
            early = matrix(rows.column("early"))
            for first, second in pairs_to_compare(rows):
                small, large = np.minimum(size[first], size[second]), np.maximum(size[first], size[second])
                fits = (100 * small >= percent * large) & (component[first] != component[second])
                first, second, total = first[fits], second[fits], (small + large)[fits]
                unequal = np.bitwise_count(parities[first] ^ parities[second]).sum(axis=1, dtype=np.int64)
                near = 100 * (total - unequal) >= percent * (total + unequal)
                first, second = first[near], second[near]
                fresh = ~_met_before(early, first, second, entry[first])
                a, b = keys[first[fresh]], keys[second[fresh]]
                yield pa.RecordBatch.from_arrays([pa.array(np.minimum(a, b)), pa.array(np.maximum(a, b))], ["a", "b"])

    parities = index.where("set_key IS NOT NULL").groupBy("set_key").agg(F.first("parities").alias("parities"))
    padding = F.array_repeat(F.lit((1 << 63) - 1), EARLY_ENTRIES)
    early = members.join(entries, "entry", "left_semi").groupBy("set_key").agg(
        F.slice(F.concat(F.sort_array(F.collect_list("entry")), padding), 1, EARLY_ENTRIES).alias("early"))
    dealt = deal_into_blocks(members, entries, "entry", "set_key")
    return by_block(dealt.join(parities, "set_key").join(early, "set_key")).mapInArrow(possible, "a long, b long")


def _verified(pairs: DataFrame, documents: DataFrame, index: DataFrame, n: int, percent: int,
              scratch: Scratch) -> DataFrame:
    """Those of the distinct pairs ``(a, b)`` of set keys whose sets reach the threshold."""
    pairs = scratch.store(_possible(pairs, index, "parities", percent))
    pairs = scratch.store(_possible(pairs, index, "wide", percent))
    wanted = pairs.select(F.col("a").alias("set_key")).union(pairs.select("b")).distinct()
    holders = index.join(wanted, "set_key").groupBy("set_key").agg(F.min(F.xxhash64("doc_id")).alias("holder"))
    bitmap = broadcast_bitmap(holders, "holder")

    def tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _slices(batches):
            batch = batch.filter(pa.array(may_contain(bitmap.value, batch.column("key").to_numpy().view(np.uint64))))
            sets = list(token_sets(batch.column("text"), n))
            yield pa.RecordBatch.from_arrays(
                [pa.array(map(_set_key, sets), pa.int64()), _lists(sets)], ["set_key", "tokens"])

    sets = scratch.store(
        documents.select(F.xxhash64("doc_id").alias("key"), "text")
        .mapInArrow(tokens, "set_key long, tokens array<long>").join(wanted, "set_key", "left_semi")
        .dropDuplicates(["set_key"]))
    first = sets.select(F.col("set_key").alias("a"), F.col("tokens").alias("tokens_a"))
    second = sets.select(F.col("set_key").alias("b"), F.col("tokens").alias("tokens_b"))
    both = F.size(F.array_intersect("tokens_a", "tokens_b"))
    return scratch.store(pairs.join(first, "a").join(second, "b").where(
        100 * both >= percent * (F.size("tokens_a") + F.size("tokens_b") - both)).select("a", "b"))


def near_duplicates(documents: DataFrame, n: int = 5, percent: int = 80) -> DataFrame:
    """``(doc_id, n_shingles, component_id)`` for every row of ``documents``.

    Two documents are linked if ``100 * |A & B| >= percent * |A | B|`` for the sets A and B of
    their distinct n-grams of words (runs of characters other than ASCII white space, A-Z
    lower-cased). ``component_id`` is the smallest ``doc_id`` that links lead to, the
    document's own included.

    A text of fewer than ``n`` words is one token. A text without words, or null, has no
    tokens and no links. Equal texts are linked. A repeated ``doc_id`` gives a row for each of
    its rows. A row whose ``doc_id`` is null links its partners but is never their
    ``component_id``. Other columns are ignored.
    """
    documents = documents.select(F.col("doc_id").cast("long"), "text")
    with Scratch(documents.sparkSession, "ngram-join") as scratch:
        index = scratch.store(_index(documents, n, percent))
        members = _shared_entries(index, scratch)
        leaders = _as(members.where("set_key = leader").drop("leader"), "a")
        compared = scratch.store(
            _as(members.where("set_key <> leader").drop("leader"), "b").join(leaders, "entry")
            .where(_near_sizes(percent)).select("a", "b").distinct())
        links = _verified(compared, documents, index, n, percent, scratch)
        groups = connected_components(links, scratch)

        members = scratch.store(
            members.join(groups, members.set_key == groups.node, "left")
            .select("entry", "set_key", "size", F.coalesce("component", "set_key").alias("component")))
        still_open = scratch.store(members.groupBy("entry").agg(
            F.min("component").alias("low"), F.max("component").alias("high"), F.count("*").alias("count"))
            .where("low <> high").select("entry", "count"))
        others = scratch.store(
            _open_pairs(members, still_open, index, percent).distinct()
            .join(compared.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")), ["a", "b"], "left_anti"))
        if not others.isEmpty():
            links = links.union(_verified(others, documents, index, n, percent, scratch))
            groups = connected_components(links, scratch)

        rows = index.select("doc_id", "n_shingles", "set_key").join(
            groups, F.col("set_key") == F.col("node"), "left").select(
            "doc_id", "n_shingles", F.coalesce("component", "set_key").alias("component"))
        smallest = rows.where("component IS NOT NULL").groupBy("component").agg(F.min("doc_id").alias("component_id"))
        return scratch.keep(rows.join(smallest, "component", "left").select(
            "doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id")))
