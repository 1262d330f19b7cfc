"""Conversations from messages that quote each other, in DataFrame operations only.

Mail and forum exports often lack reply links, but replies quote what they answer. Lines are
parsed by their level of ``>`` marks. A reply that quotes whole mails holds, one level deeper,
what its parent holds; one hash of all quoted levels finds it. Where quotes were cut, single
passages propose parents, and the one that agrees with most of the quoted text is taken.
Following parents gives each message its conversation and place in it.

Thousands may have written the same short text. Its writers and those who quote it are then
never paired: messages are told apart by their sets of such passages, and each quote gets the
latest message before it of the set that agrees most, from one pass in order of the ids.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from livedeck.runtime import Scratch

_MARKS = r"^(?:[ \t]*>)+[ \t]?"
#: Messages that share only passages with more holders than this are compared by their sets of them.
MANY_WRITERS = 50


def _lines(text: Column) -> Column:
    """``array<struct<level, line>>``: the quote level of each line and the line without marks."""
    return F.transform(F.split(F.coalesce(text, F.lit("")), r"\r\n|\r|\n"), lambda line: F.struct(
        F.length(F.regexp_replace(F.regexp_extract(line, _MARKS, 0), "[^>]", "")).alias("level"),
        F.regexp_replace(line, _MARKS, "").alias("line")))


def _plain(line: Column) -> Column:
    """Case, white space and punctuation do not count."""
    return F.regexp_replace(F.lower(line), r"[^\p{L}\p{N}]+", "")


def _blocks(lines: Column) -> Column:
    """``array<struct<level, hash, weight>>``: all lines of each level together, by level."""
    levels = F.array_sort(F.array_distinct(F.transform(lines, lambda x: x.level)))
    plain = F.transform(levels, lambda level: F.struct(level.alias("level"), _plain(F.array_join(
        F.transform(F.filter(lines, lambda x: x.level == level), lambda x: x.line), "")).alias("plain")))
    return _hashed(plain)


def _hashed(plain: Column) -> Column:
    return F.transform(F.filter(plain, lambda x: x.plain != ""), lambda x: F.struct(
        x.level.alias("level"), F.xxhash64(x.plain).alias("hash"), F.length(x.plain).alias("weight")))


def _passages(lines: Column, blocks: Column) -> Column:
    """``array<struct<level, hash, weight>>``: each line, and all lines of a level together."""
    single = _hashed(F.transform(lines, lambda x: F.struct(x.level.alias("level"), _plain(x.line).alias("plain"))))
    return F.array_distinct(F.concat(single, blocks))


def _raised(passages: Column, by: Column | int) -> Column:
    """The passages from level ``by`` on, as a message ``by`` replies earlier holds them."""
    return F.transform(F.filter(passages, lambda x: x.level >= by), lambda x: F.struct(
        (x.level - by).alias("level"), x.hash.alias("hash"), x.weight.alias("weight")))


def _latest_before(asked: DataFrame, written: DataFrame, scratch: Scratch) -> DataFrame:
    """``asked`` (``key``, ``message_id``) with ``author``, the largest smaller id that wrote the key.

    Rows are dealt by ranges of key and id, so a key of many rows spans several parts; what its
    earlier parts wrote is carried over. At most two keys of a part span others.
    """
    rows = asked.select("key", "message_id", F.lit(None).cast("long").alias("wrote")).unionByName(
        written.select("key", "message_id", F.col("message_id").alias("wrote")))
    dealt = scratch.store(rows.repartitionByRange("key", "message_id").withColumn("part", F.spark_partition_id()))
    spanning = dealt.groupBy("part").agg(F.min("key").alias("low"), F.max("key").alias("high")).select(
        "part", F.explode(F.array_distinct(F.array("low", "high"))).alias("key")).groupBy("key").agg(
        F.count("*").alias("parts")).where("parts > 1").select("key")
    carried = dealt.join(F.broadcast(spanning), "key").groupBy("key", "part").agg(F.max("wrote").alias("last")).select(
        "key", "part", F.max("last").over(
            Window.partitionBy("key").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)).alias("carried"))
    earlier = Window.partitionBy("key", "part").orderBy("message_id").rangeBetween(Window.unboundedPreceding, -1)
    return (
        dealt.withColumn("near", F.max("wrote").over(earlier)).where("wrote IS NULL")
        .join(F.broadcast(carried), ["key", "part"], "left")
        .select("key", "message_id", F.coalesce("near", "carried").alias("author")).where("author IS NOT NULL")
    )


def _parents_of_whole_quotes(parsed: DataFrame, scratch: Scratch) -> DataFrame:
    """``(message_id, parent_id)`` where an earlier message holds all quoted levels in full."""
    def key(blocks: Column) -> Column:
        return F.xxhash64("folder", F.transform(blocks, lambda x: F.struct(x.level, x.hash)))

    asked = parsed.where(F.exists("blocks", lambda x: x.level > 0)).select("message_id", key(_raised(F.col("blocks"), 1)).alias("key"))
    # A reply may leave out the deepest levels of its parent.
    written = parsed.where(F.get("blocks", F.lit(0)).level == 0).select(
        "message_id", "folder", "blocks", F.explode(F.sequence(F.lit(1), F.size("blocks"))).alias("levels")).select(
        "message_id", key(F.slice("blocks", F.lit(1), F.col("levels"))).alias("key"))
    return _latest_before(asked, written, scratch).select("message_id", F.col("author").alias("parent_id"))


def _parents_of_cut_quotes(replies: DataFrame, parsed: DataFrame, scratch: Scratch) -> DataFrame:
    """``(message_id, parent_id)`` by the passages that ``replies`` share with earlier messages.

    A candidate wrote a passage itself that the reply quotes. Those that share a passage of few
    holders are compared one by one. What all others share are passages of many holders only, and
    these are compared by their sets of such passages.
    """
    def keys(messages: DataFrame, passages: Column) -> DataFrame:
        """Each passage with its level, as ``key``; ``own`` if the candidate wrote it itself."""
        return messages.select("message_id", "level", "folder", F.explode(passages).alias("p")).select(
            "message_id", "level", F.struct(F.xxhash64("folder", "p.level", "p.hash").alias("key"), (F.col("p.level") == 0).alias("own"),
                                            "p.weight").alias("p")).withColumn("key", F.col("p.key")).distinct()

    levels = F.array_distinct(F.transform(F.filter("passages", lambda x: x.level > 0), lambda x: x.level))
    asked = scratch.store(keys(replies.withColumn("level", F.explode(levels)), _raised(F.col("passages"), F.col("level"))))
    written = scratch.store(keys(parsed.withColumn("level", F.lit(0)), F.col("passages")).join(
        asked.select("key").distinct(), "key", "left_semi"))
    many = scratch.store(written.groupBy("key").count().where(F.col("count") > MANY_WRITERS).select("key"))
    few = asked.join(many, "key", "left_anti").join(
        written.join(many, "key", "left_anti").select("key", F.col("message_id").alias("author")), "key").where(
        "author < message_id").select("message_id", "level", "author").distinct()
    shared = F.array_intersect(_raised(F.col("passages"), F.col("level")), F.col("theirs"))
    compared = (
        few.join(replies.select("message_id", "passages"), "message_id")
        .join(parsed.select(F.col("message_id").alias("author"), F.col("passages").alias("theirs")), "author")
        .withColumn("shared", shared).where(F.exists("shared", lambda x: x.level == 0))
        .select("message_id", "level", "author", _weight("shared").alias("agrees"))
    )
    return compared.unionByName(_latest_by_common_passages(
        asked.join(many, "key", "left_semi"), written.join(many, "key", "left_semi"), scratch)).groupBy("message_id").agg(
        F.max(F.struct("agrees", -F.col("level"), "author")).alias("best")).select("message_id", F.col("best.author").alias("parent_id"))


def _weight(passages: str) -> Column:
    return F.aggregate(passages, F.lit(0).cast("long"), lambda total, x: total + x.weight)


def _latest_by_common_passages(asked: DataFrame, written: DataFrame, scratch: Scratch) -> DataFrame:
    """``(message_id, level, author, agrees)``: for all that a reply may share, the latest before it that holds it.

    Messages with the same set of passages are alike but for their ids. So sets are paired, not
    messages, and what two sets have in common is looked up once for all messages that hold it.
    A message that holds more than that is found by the larger common set as well.
    """
    def sets(rows: DataFrame, name: str) -> DataFrame:
        return scratch.store(rows.groupBy("message_id", "level").agg(F.sort_array(F.collect_set("p")).alias(name)))

    def by_own(kinds: DataFrame, name: str) -> DataFrame:
        """Each set once per passage in it that a candidate must have written itself."""
        return kinds.select(name).distinct().select(name, F.explode(F.filter(name, lambda x: x.own)).alias("own"))

    wanted, held = sets(asked, "wanted"), sets(written, "held")
    common = scratch.store(by_own(wanted, "wanted").join(by_own(held, "held"), "own").select(
        "wanted", F.array_intersect("wanted", "held").alias("common")).distinct())
    holders = by_own(common, "common").join(by_own(held, "held"), "own").where(
        F.size(F.array_except("common", "held")) == 0).select("held", "common").distinct()
    key = F.xxhash64("common").alias("key")
    looked_up = scratch.store(wanted.join(common, "wanted").select("message_id", "level", key, _weight("common").alias("agrees")))
    latest = _latest_before(looked_up.select("key", "message_id").distinct(),
                            held.join(holders, "held").select(key, "message_id"), scratch)
    return looked_up.join(latest, ["key", "message_id"]).select("message_id", "level", "author", "agrees")


def build_conversations(messages: DataFrame) -> DataFrame:
    """Reply-ordered conversations of ``messages`` (``message_id`` long, ``folder``, ``role``, ``text``).

    Returns one row per distinct ``message_id``: ``conversation_id`` (the id of its first
    message), ``depth`` (replies since then, the reading order within the conversation),
    ``message_id``, ``parent_id``, ``role``, ``text`` without quotes, and ``chat``, the same text
    as a turn of a chat template. Ordered by ``depth`` and ``message_id``, every message follows
    the one it answers.

    Only messages of the same ``folder`` link, and only to smaller ids, so links never form a
    loop. The parent is the message that agrees with all quoted levels, else with most of the
    quoted text; of several, the latest before the reply. Of rows that repeat a ``message_id`` one stays. A null id is kept as
    a conversation of its own. Null or empty texts have no passages; a null folder is a folder.
    """
    with Scratch(messages.sparkSession, "quote-threads") as scratch:
        named = messages.select(F.col("message_id").cast("long"), "folder", "role", "text")
        parsed = scratch.store(
            named.where("message_id IS NOT NULL").dropDuplicates(["message_id"])
            .unionByName(named.where("message_id IS NULL"))
            .select("message_id", "folder", "role", _lines(F.col("text")).alias("lines")))
        known = parsed.where("message_id IS NOT NULL").withColumn("blocks", _blocks(F.col("lines")))
        hashed = scratch.store(known.select("message_id", "folder", "blocks"))
        parents = scratch.store(_parents_of_whole_quotes(hashed, scratch))
        cut = scratch.store(hashed.where(F.exists("blocks", lambda x: x.level > 0)).select("message_id").join(
            parents, "message_id", "left_anti"))
        if not cut.isEmpty():
            passages = scratch.store(known.select(
                "message_id", "folder", "blocks", _passages(F.col("lines"), F.col("blocks")).alias("passages")))
            parents = parents.unionByName(_parents_of_cut_quotes(passages.join(cut, "message_id"), passages, scratch))
        links = scratch.store(
            parsed.where("message_id IS NOT NULL").select("message_id").join(parents, "message_id", "left")
            .select("message_id", "parent_id", F.coalesce("parent_id", "message_id").alias("top"),
                    F.col("parent_id").isNotNull().cast("long").alias("depth")))
        # Each pass doubles the distance that a message looks upwards.
        while True:
            above = links.select(F.col("message_id").alias("top"), F.col("top").alias("next"), F.col("depth").alias("more"))
            further = links.where("depth > 0").join(above.where("more > 0"), "top")
            if further.isEmpty():
                break
            links = scratch.store(links.join(above, "top").select(
                "message_id", "parent_id", F.col("next").alias("top"), (F.col("depth") + F.col("more")).alias("depth")))
        own = F.regexp_replace(F.array_join(F.transform(F.filter("lines", lambda x: x.level == 0), lambda x: x.line), "\n"),
                               r"^\s+|\s+\z", "")
        return scratch.keep(
            parsed.join(links, "message_id", "left").select(
                F.col("top").alias("conversation_id"), F.coalesce("depth", F.lit(0).cast("long")).alias("depth"),
                "message_id", "parent_id", "role", own.alias("text"))
            .withColumn("chat", F.concat(F.lit("<|"), F.coalesce("role", F.lit("unknown")), F.lit("|>\n"), "text", F.lit("\n"))))
