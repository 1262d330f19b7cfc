"""URL filter lists as Bloom filter cascades.

A single Bloom filter lets a few unlisted keys pass. A cascade removes them for a known set of
keys: its first level encodes the listed keys, the second the unlisted keys that pass the first,
the third the listed keys that pass the second, and so on until a level has no false positives.
Built over all keys that occur in the corpus, it answers exactly for each of them, from a few
bits per listed key, without joining the pages to the list.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from livedeck.llm.license_scan import lower_ascii
from livedeck.llm.words import mix
from livedeck.runtime import Scratch

#: (action, host, path prefix): a rule holds for its host and all subdomains.
RULES = [
    ("allow", "org", "/"),
    ("block", "example.org", "/es/"),
    ("block", "example.org", "/en/1"),
    ("allow", "com", "/fr/"),
    ("block", "com", "/de/"),
]

#: Host words of sites that are blocked when no rule fits.
BLOCKED_WORDS = ["ads", "adult", "adserver", "betting", "casino", "poker", "porn", "tracker", "xxx"]

#: Largest cascade that is sent to the tasks; one byte holds about five listed keys.
MAX_BYTES = 512 << 20

#: Each level leaves about half of the keys to the next; more levels than this mean equal hashes.
MAX_LEVELS = 100

#: Up to this many rules are sent to the tasks that mark the keys; more are joined by a shuffle.
MAX_BROADCAST_RULES = 100_000


@dataclass
class Level:
    """One Bloom filter: bits and the number of hashes per key."""

    bits: np.ndarray
    hashes: int


def _places(keys: np.ndarray, depth: int, hashes: int, size: int) -> np.ndarray:
    """Bit places of each key (a row per key) at a level; levels hash independently."""
    seed = mix(keys + np.uint64((depth + 1) * 0x9E3779B97F4A7C15 % (1 << 64)))
    step = mix(seed) | np.uint64(1)
    return (seed[:, None] + np.arange(hashes, dtype=np.uint64) * step[:, None]) % np.uint64(size)


def _passes(level: Level, depth: int, keys: np.ndarray) -> np.ndarray:
    places = _places(keys, depth, level.hashes, 8 * len(level.bits))
    return ((level.bits[places >> np.uint64(3)] >> (places & np.uint64(7)).astype(np.uint8)) & 1).all(axis=1)


def listed(cascade: list[Level], keys: np.ndarray) -> np.ndarray:
    """For each uint64 key of the universe, whether it is listed."""
    answer, open_keys = np.zeros(len(keys), bool), np.arange(len(keys))
    for depth, level in enumerate(cascade):
        passed = _passes(level, depth, keys[open_keys])
        # Who fails a level belongs to the side that the level does not encode.
        answer[open_keys[~passed]] = depth % 2 == 1
        open_keys = open_keys[passed]
    answer[open_keys] = len(cascade) % 2 == 1
    return answer


def _encode(keys: DataFrame, depth: int, count: int, rate: float) -> Level:
    """A level for ``count`` keys with about the given share of false positives."""
    size = 64 * math.ceil(max(1, count * math.log(1 / rate) / math.log(2) ** 2) / 64)
    hashes = max(1, round(math.log2(1 / rate)))
    if size > 8 * MAX_BYTES:
        raise ValueError(f"the filter for {count} keys needs {size >> 23} MB; divide the list")

    def bits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            places = np.unique(_places(batch.column("key").to_numpy().view(np.uint64), depth, hashes, size))
            yield pa.RecordBatch.from_arrays(
                [pa.array((places >> np.uint64(6)).astype(np.int64)),
                 pa.array((np.uint64(1) << (places & np.uint64(63))).view(np.int64))], ["word", "bits"])

    found = keys.select("key").mapInArrow(bits, "word long, bits long").groupBy("word").agg(
        F.bit_or("bits").alias("bits")).toArrow()
    words = np.zeros(size // 64, np.int64)
    words[found["word"].to_numpy()] = found["bits"].to_numpy()
    return Level(words.view(np.uint8), hashes)


def build_cascade(universe: DataFrame, scratch: Scratch) -> list[Level]:
    """Cascade over ``universe``: distinct long ``key`` and boolean ``listed``.

    Each level halves what the next has to encode. Levels are built by Spark; the driver holds
    only their bits, whose number follows the listed keys, not the universe.
    """
    sides = {bool(r["listed"]): r["count"] for r in universe.groupBy("listed").count().collect()}
    cascade: list[Level] = []
    count = sides.get(True, 0)
    rate = min(0.5, max(count, 1) / max(sides.get(False, 0), 1))
    while count:
        depth = len(cascade)
        if depth == MAX_LEVELS:
            raise ValueError("a listed and an unlisted key have the same hash; no cascade can tell them apart")
        side = universe.where(F.col("listed") == (depth % 2 == 0))
        level = _encode(side, depth, count, rate)
        cascade.append(level)

        def survivors(batches: Iterator[pa.RecordBatch], level: Level = level, depth: int = depth) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                encoded = batch.column("listed").to_numpy(zero_copy_only=False) == (depth % 2 == 0)
                passed = _passes(level, depth, batch.column("key").to_numpy().view(np.uint64))
                yield batch.filter(pa.array(encoded | passed))

        universe = scratch.store(universe.select("key", "listed").mapInArrow(survivors, "key long, listed boolean"))
        count = universe.where(F.col("listed") == (depth % 2 == 1)).count()
        rate = 0.5
    return cascade


def host(url: Column) -> Column:
    """What stands between ``://`` and the next ``/``, ``?`` or ``#``, A-Z lower-cased; else empty."""
    return lower_ascii(F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1), F.lit("")))


def path(url: Column) -> Column:
    """What follows the host up to ``?`` or ``#``; empty without ``://``."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def _known_rules(rules: DataFrame) -> tuple[DataFrame, list[tuple[int, int]]]:
    """Each rule's ``key`` (host and path together) with its ``action``, and the shapes of all rules.

    A shape is a number of host labels and a path length. The driver reads only the shapes,
    whose number is bounded by the longest rule, however many rules there are.
    """
    named = rules.select(
        F.coalesce("action", F.lit("allow")).alias("action"), lower_ascii(F.coalesce("host", F.lit(""))).alias("host"),
        F.coalesce("path", F.lit("")).alias("path"))
    shapes = named.groupBy(F.size(F.split("host", r"\.")).alias("labels"), F.length("path").alias("length")).agg(
        F.count("*").alias("rules")).collect()
    keys = named.groupBy(F.concat("host", "path").alias("key")).agg(F.max("action").alias("action"))
    if sum(r["rules"] for r in shapes) <= MAX_BROADCAST_RULES:
        keys = F.broadcast(keys)
    return keys, sorted((r["labels"], r["length"]) for r in shapes)


def judge_urls(pages: DataFrame, rules: DataFrame | None = None, blocked_words: list[str] | None = None) -> DataFrame:
    """``(page_id, host, path, rule, verdict)`` for every row of ``pages`` (``page_id``, ``url``).

    ``rules`` is a table of ``action`` (``allow`` or ``block``), ``host`` and ``path``, of any
    length. A rule holds for its host and all subdomains where the url's path starts with its
    path; an empty path holds for the whole host, so a list of blocked hosts is such a table.
    ``rule`` is the longest rule that fits, written host and path together, or null; ``verdict``
    is its action. A rule listed with both actions blocks. Without a rule, a host is blocked if
    one of its words (between dots and hyphens) is in ``blocked_words`` and allowed otherwise.

    Null urls and urls without ``://`` have an empty host and path and fit no rule of a host.
    Repeated rows give a row each; empty tables give an empty result; other columns are ignored.

    Rules and blocked hosts are three cascades over all keys that the urls can be looked up by.
    Only the distinct keys meet the rules in a join, while the cascades are built.
    """
    spark = pages.sparkSession
    rules = spark.createDataFrame(RULES, "action string, host string, path string") if rules is None else rules
    words = BLOCKED_WORDS if blocked_words is None else blocked_words
    known, shapes = _known_rules(rules)
    parts = pages.select("page_id", host(F.col("url")).alias("host"), path(F.col("url")).alias("path"))
    # A path shorter than a rule's cannot fit it; its key would stand for another rule.
    rule_keys = F.array(*(
        F.when(F.length("path") >= length, F.concat(F.substring_index("host", ".", -labels), F.substring("path", 1, length)))
        for labels, length in shapes)).cast("array<string>")
    # No host or path holds a question mark: it tells the key of the host's words from a rule's.
    keyed = parts.withColumn("keys", F.concat(F.array_compact(rule_keys), F.array(F.concat("host", F.lit("?")))))
    of_host = F.col("key").endswith("?")
    blocked = F.arrays_overlap(F.split("key", r"[.?-]"), F.array(*map(F.lit, words))) if words else F.lit(False)

    with Scratch(spark, "url-filter") as scratch:
        universe = scratch.store(
            keyed.select(F.explode("keys").alias("key")).distinct().join(known, "key", "left").select(
                F.xxhash64("key").alias("hash"),
                *(F.coalesce(F.col("action") == action, F.lit(False)).alias(action) for action in ("allow", "block")),
                (of_host & blocked).alias("host")))
        cascades = {name: build_cascade(universe.select(F.col("hash").alias("key"), F.col(name).alias("listed")), scratch)
                    for name in ("allow", "block", "host")}
    filters = spark.sparkContext.broadcast(cascades)

    @F.arrow_udf("array<string>")
    def lists(hashes: pa.Array) -> pa.Array:
        """For each key the list that holds it, if any."""
        keys = hashes.flatten().to_numpy().view(np.uint64)
        names = np.full(len(keys), None, object)
        for name, cascade in filters.value.items():
            names[listed(cascade, keys)] = name
        return pa.ListArray.from_arrays(hashes.offsets, pa.array(names, pa.string()))

    marked = keyed.withColumn("lists", lists(F.transform("keys", lambda key: F.xxhash64(key))))
    fitting = F.filter(F.arrays_zip("keys", "lists"), lambda x: x.lists.isin("allow", "block"))
    longest = F.array_max(F.transform(fitting, lambda x: F.struct(
        F.length(x["keys"]).alias("length"), x["keys"].alias("rule"), x.lists.alias("action"))))
    return marked.withColumn("best", longest).select(
        "page_id", "host", "path", F.col("best.rule").alias("rule"),
        F.coalesce("best.action", F.when(F.array_contains("lists", "host"), "block").otherwise("allow")).alias("verdict"))
