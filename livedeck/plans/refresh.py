"""Incremental refresh of the session and round tables after a delivery is merged.

The tables are stored partitioned by ``key_bucket``, a hash of the timeline key K. After the
delivery is merged into the events, the keys with a new, changed or removed event are
found by comparing the event tables; only those timelines are recomputed, and only the
buckets holding them are rewritten. Rows of other keys in those buckets are carried over
unchanged. A bucket is switched to its new files in one step, so a refresh that was stopped
can be run again.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from livedeck import TIMELINE_KEY
from livedeck.operators import rounds as rounds_ops
from livedeck.operators import sessions as session_ops
from livedeck.operators.staged_csv import merge_delivery, parse_event_lines
from livedeck.operators.timeline import materialize
from livedeck.runtime import checkpoint_root
from livedeck.schemas import EVENT_COLUMNS
from livedeck.sources.tables import read_table
from livedeck.storage import DEFAULT_DATABASE, ensure_database, replace_buckets, save_table

K = list(TIMELINE_KEY)

# Number of key buckets of a refreshable table: the unit a refresh rewrites.
KEY_BUCKETS = 256


def key_bucket(buckets: int = KEY_BUCKETS) -> F.Column:
    return F.pmod(F.xxhash64(*[F.col(c) for c in K]), F.lit(buckets)).cast("int")


def touched_keys(before: DataFrame, after: DataFrame) -> DataFrame:
    """Distinct keys K with an event that is new, changed or gone between two event tables."""
    b = before.select(*EVENT_COLUMNS).dropDuplicates()
    a = after.select(*EVENT_COLUMNS)
    return a.subtract(b).select(*K).unionByName(b.subtract(a).select(*K)).distinct()


def delivery_changes(stored: DataFrame, parsed: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The delivery's winning versions and the keys K they touch, read from the delivery only.

    A key is touched when the delivery brings a new event to it, a changed version of one of
    its events, or moves one of its events away (the stored version's key). Exact re-sends
    touch nothing. Only stored rows whose ids the delivery carries are read, so the cost
    follows the delivery, not the event table.
    """
    winners = merge_delivery(stored.limit(0), parsed)
    ids = winners.select("event_id")
    stored_hit = stored.select(*EVENT_COLUMNS).join(ids, "event_id", "left_semi").dropDuplicates()
    changed = winners.subtract(stored_hit)
    moved_from = stored_hit.join(changed.select("event_id"), "event_id", "left_semi")
    keys = changed.select(*K).unionByName(moved_from.select(*K)).distinct()
    return winners, keys


def _semi_on_keys(df: DataFrame, keys: DataFrame, how: str, time: str | None = None) -> DataFrame:
    """Rows of ``df`` with (``left_semi``) or without (``left_anti``) one of ``keys``.

    If ``keys`` have a ``settled`` time, only rows whose ``time`` is later than that of their key count.
    """
    renamed = keys.select(*[F.col(c).alias(f"_k_{c}") for c in keys.columns])
    match = [F.col(c).eqNullSafe(F.col(f"_k_{c}")) for c in K]
    if time and "settled" in keys.columns:
        match.append(F.col("_k_settled").isNull() | (F.col(time) > F.col("_k_settled")))
    return df.join(renamed, match, how)


def touched_buckets(keys: DataFrame, buckets: int = KEY_BUCKETS) -> list[int]:
    """The buckets that hold ``keys``: at most ``buckets`` numbers."""
    return sorted(r[0] for r in keys.select(key_bucket(buckets)).distinct().collect())


def write_bucketed(df: DataFrame, table: str, buckets: int = KEY_BUCKETS) -> DataFrame:
    """Replace ``table`` whole with ``df``, partitioned by key bucket."""
    spark = df.sparkSession
    rows = df.withColumn("key_bucket", key_bucket(buckets)).hint("rebalance", "key_bucket")
    writer = rows.write.mode("overwrite").format("parquet")
    save_table(writer.partitionBy("key_bucket"), spark, table)
    return spark.table(table)


def refresh_buckets(spark: SparkSession, table: str, fresh_rows: DataFrame, keys: DataFrame,
                    buckets: int = KEY_BUCKETS, end: str | None = None) -> DataFrame:
    """Rewrite the buckets of ``keys``: stored rows of other keys plus ``fresh_rows`` of these keys.

    If ``keys`` have a ``settled`` time, their rows whose ``end`` is not later than it stay too.
    """
    stored = spark.table(table)
    hit = touched_buckets(keys, buckets)
    # Bucket numbers as literals let the scan skip the other partitions.
    carried = _semi_on_keys(stored.where(F.col("key_bucket").isin(hit)), keys, "left_anti", end)
    fresh = fresh_rows.withColumn("key_bucket", key_bucket(buckets))
    replace_buckets(carried.unionByName(fresh.select(*stored.columns)), table, "key_bucket", hit)
    return spark.table(table)


def timelines_of_delivery(stored_events: DataFrame, lines: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame]:
    """The keys that a staged delivery touches, and their events before and after it.

    The touched keys come from the delivery; their events after the merge are the stored
    events of those keys with the delivery's versions applied. Lines and events are stored, as
    each is read several times: a line is parsed once.
    """
    checkpoint_root(stored_events.sparkSession)
    parsed = materialize(parse_event_lines(lines))
    winners, keys = delivery_changes(stored_events, parsed)
    keys = keys.checkpoint()
    stored_of_keys = materialize(_semi_on_keys(stored_events.select(*EVENT_COLUMNS), keys, "left_semi"))
    # Null-safe: a delivered event without an id is an event of its keys like any other.
    winning = _semi_on_keys(winners, keys, "left_semi").select(F.col("event_id").alias("_winner"))
    delivered_of_keys = parsed.join(winning, F.col("event_id").eqNullSafe(F.col("_winner")), "left_semi")
    events_of_keys = merge_delivery(stored_of_keys, delivered_of_keys)
    # Events whose new version moved to another key leave the keys they came from.
    return keys, stored_of_keys, materialize(_semi_on_keys(events_of_keys, keys, "left_semi").select(*EVENT_COLUMNS))


def refresh_from_delivery(stored_events: DataFrame, lines: DataFrame, table: str,
                          model: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """Apply a staged delivery to a key-bucketed model table built from ``stored_events``.

    Only the events of touched keys are fed to ``model``. The model rows of those keys are then
    replaced bucket by bucket.
    """
    keys, _, events = timelines_of_delivery(stored_events, lines)
    return refresh_buckets(stored_events.sparkSession, table, model(events), keys)


def _round_marks(rounds: DataFrame) -> DataFrame:
    """One row per round: its outcome, its duration, and a fingerprint of its rows in any order."""
    # Hashes skip nulls, so the null flags are hashed too.
    row = F.xxhash64(*rounds.columns, *[F.col(c).isNull() for c in rounds.columns])
    return rounds.groupBy("start_event_id").agg(
        F.struct(F.count("*").alias("rows"), F.sum(row.cast("decimal(20,0)")).alias("hashes")).alias("mark"),
        F.first("outcome").alias("outcome"), F.first("duration_seconds").alias("duration"))


def delivery_round_changes(spark: SparkSession, root: str) -> DataFrame:
    """The rounds that a staged delivery adds, removes or alters, with outcome and duration before and after.

    Only timelines that the delivery touches are computed. Rounds are compared by fingerprints of
    their rows, so picks may come in any order.
    """
    _, before, after = timelines_of_delivery(read_table(spark, root, "game_events"), read_table(spark, root, "event_file_lines"))
    old, new = (_round_marks(rounds_ops.rounds(e.where("event_id IS NOT NULL"))).alias(side) for e, side in ((before, "old"), (after, "new")))
    change = F.when(F.col("old.mark").isNull(), "added").when(F.col("new.mark").isNull(), "removed").otherwise("altered")
    return old.join(new, "start_event_id", "full").where(~F.col("old.mark").eqNullSafe(F.col("new.mark"))).select(
        "start_event_id", change.alias("change"), F.col("old.outcome").alias("outcome_before"), F.col("new.outcome").alias("outcome_after"),
        F.col("old.duration").alias("duration_before_seconds"), F.col("new.duration").alias("duration_after_seconds"))


def _incremental(spark: SparkSession, root: str, database: str, table: str,
                 model: Callable[[DataFrame], DataFrame]) -> DataFrame:
    ensure_database(spark, database)
    name = f"{database}.{table}"
    stored_events = read_table(spark, root, "game_events")
    write_bucketed(model(stored_events), name)
    lines = read_table(spark, root, "event_file_lines")
    return refresh_from_delivery(stored_events, lines, name, model).drop("key_bucket")


def sessions_incremental_refresh(spark: SparkSession, root: str, database: str = DEFAULT_DATABASE) -> DataFrame:
    """Build the corrected session table, merge the delivery, and refresh only touched keys."""
    return _incremental(spark, root, database, "sessions_corrected_live", session_ops.corrected_sessions)


def rounds_incremental_refresh(spark: SparkSession, root: str, database: str = DEFAULT_DATABASE) -> DataFrame:
    """Build the round table, merge the delivery, and refresh only the touched timelines."""
    return _incremental(spark, root, database, "rounds_live", rounds_ops.rounds)


# ---------------------------------------------------------------------------------------
# Round durations per card, kept current by adding and taking away

DURATIONS_TABLE = "card_round_durations"
CARD_BUCKETS = 64


def duration_counts(rounds: DataFrame) -> DataFrame:
    """Number of rounds per game, picked card and duration; a round counts once per card.

    Unlike a minimum or maximum, these counts can be taken away again.
    """
    picked = rounds.where("picked_card_id IS NOT NULL").select(
        "game_id", "picked_card_id", "duration_seconds", "start_event_id").distinct()
    return picked.groupBy("game_id", "picked_card_id", "duration_seconds").agg(F.count("*").alias("rounds")).withColumn(
        "card_bucket", F.pmod(F.col("picked_card_id"), F.lit(CARD_BUCKETS)).cast("int"))


def refresh_duration_counts(stored_events: DataFrame, lines: DataFrame, table: str) -> None:
    """Apply a staged delivery to counts that were made from ``stored_events``.

    Rounds of the touched timelines are taken away as they were and added as they are now. Only
    buckets of cards whose counts change are written. Once the delivery is merged into the events,
    applying it again touches no timeline and changes nothing.
    """
    spark = stored_events.sparkSession
    _, before, after = timelines_of_delivery(stored_events, lines)
    old, new = (duration_counts(rounds_ops.rounds(e.where("event_id IS NOT NULL"))) for e in (before, after))
    place = ["game_id", "picked_card_id", "duration_seconds", "card_bucket"]
    change = new.unionByName(old.withColumn("rounds", -F.col("rounds"))).groupBy(*place).agg(
        F.sum("rounds").alias("rounds")).where("rounds <> 0").checkpoint()
    hit = sorted(r.card_bucket for r in change.select("card_bucket").distinct().collect())
    stored = spark.table(table)
    current = stored.where(F.col("card_bucket").isin(hit)).unionByName(change).groupBy(*place).agg(
        F.sum("rounds").alias("rounds")).where("rounds > 0")
    replace_buckets(current.select(*stored.columns), table, "card_bucket", hit)


def duration_figures(counts: DataFrame) -> DataFrame:
    """Rounds, and their shortest, mean and longest duration, per game and picked card."""
    seconds = F.sum(F.col("duration_seconds") * F.col("rounds")) / F.sum("rounds")
    return counts.groupBy("game_id", "picked_card_id").agg(
        F.sum("rounds").alias("rounds"), F.min("duration_seconds").alias("min_seconds"), seconds.alias("mean_seconds"),
        F.max("duration_seconds").alias("max_seconds"))


def card_round_duration_refresh(spark: SparkSession, root: str, database: str = DEFAULT_DATABASE) -> DataFrame:
    """Store the round durations per game and picked card, then bring them up to date with the delivery."""
    ensure_database(spark, database)
    name, log = f"{database}.{DURATIONS_TABLE}", read_table(spark, root, "game_events")
    counts = duration_counts(rounds_ops.rounds(log))
    save_table(counts.write.mode("overwrite").format("parquet").partitionBy("card_bucket"), spark, name)
    refresh_duration_counts(log, read_table(spark, root, "event_file_lines"), name)
    return duration_figures(spark.table(name))
