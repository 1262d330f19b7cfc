"""What was known about a viewer and a card when a round began, to predict the round's outcome."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from livedeck.operators.rounds import WON, rounds
from livedeck.operators.timeline import DEFAULT_BUCKET_SECONDS, materialize
from livedeck.plans.models import ROUNDS_SQL
from livedeck.sources.tables import events


def rounds_with_cards(ev: DataFrame) -> DataFrame:
    """One row per round: its ids, viewer and times, the distinct ``cards`` picked, and whether it was ``won``."""
    wins = ev.filter(F.col("message_type_id").isin(*WON) & F.col("event_id").isNotNull()).select(
        F.col("event_id").alias("end_event_id"), F.lit(True).alias("won")).distinct()
    return (
        rounds(ev).groupBy("end_event_id").agg(
            *(F.first(c).alias(c) for c in ("start_event_id", "user_id", "round_start", "round_end")),
            F.collect_set("picked_card_id").alias("cards"))
        .join(wins, "end_event_id", "left").withColumn("won", F.coalesce("won", F.lit(False)))
    )


def earlier_rounds(played: DataFrame, key: str, bucket_seconds: int = DEFAULT_BUCKET_SECONDS) -> DataFrame:
    """For each round of ``played``, the rounds with the same ``key`` that ended before it started.

    Returns ``end_event_id`` and ``key`` with ``earlier`` and ``earlier_won`` (numbers of rounds)
    and ``last_end``. Starts and ends share one time line per key, which is counted bucket by
    bucket; one row per bucket carries the totals of those before it. So a card that all viewers
    pick is many tasks' work, and no two rounds are ever paired.
    """
    starts = played.select(key, "end_event_id", F.col("round_start").alias("at"), F.lit(None).cast("boolean").alias("won"))
    ends = played.select(key, F.lit(None).cast("long").alias("end_event_id"), F.col("round_end").alias("at"), "won")
    line = starts.unionByName(ends).withColumn("us", F.unix_micros("at")).withColumn(
        "bucket", F.floor(F.col("us") / (bucket_seconds * 1_000_000)))
    measures = {"earlier": F.count("won"), "earlier_won": F.count_if("won"), "last_end": F.max(F.when(F.col("won").isNotNull(), F.col("at")))}

    before = Window.partitionBy(key).orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    totals = line.groupBy(key, "bucket").agg(*(m.alias(name) for name, m in measures.items())).select(
        key, "bucket", F.sum("earlier").over(before).alias("n"), F.sum("earlier_won").over(before).alias("n_won"),
        F.max("last_end").over(before).alias("end"))
    within = Window.partitionBy(key, "bucket").orderBy("us").rangeBetween(Window.unboundedPreceding, -1)
    return (
        line.select(key, "bucket", "end_event_id", *(m.over(within).alias(name) for name, m in measures.items()))
        .filter(F.col("end_event_id").isNotNull()).join(totals, [key, "bucket"])
        .select(key, "end_event_id",
                (F.col("earlier") + F.coalesce("n", F.lit(0))).alias("earlier"),
                (F.col("earlier_won") + F.coalesce("n_won", F.lit(0))).alias("earlier_won"),
                F.greatest("last_end", "end").alias("last_end"))
    )


def round_history(ev: DataFrame, bucket_seconds: int = DEFAULT_BUCKET_SECONDS) -> DataFrame:
    """One row per round and distinct picked card, or one with a NULL card, with the history at its start.

    Only rounds that had ended before the round began count, so no feature holds anything that
    was not known then.
    """
    played = materialize(rounds_with_cards(ev))
    of_viewer = earlier_rounds(played, "user_id", bucket_seconds).select(
        "end_event_id", F.col("earlier").alias("viewer_rounds"), F.col("earlier_won").alias("viewer_wins"), "last_end")
    picked = played.withColumn("picked_card_id", F.explode("cards"))
    of_card = earlier_rounds(picked, "picked_card_id", bucket_seconds).select(
        "end_event_id", "picked_card_id", F.col("earlier").alias("card_rounds"), F.col("earlier_won").alias("card_wins"))
    return (
        played.withColumn("picked_card_id", F.explode_outer("cards"))
        .join(of_viewer, "end_event_id").join(of_card, ["end_event_id", "picked_card_id"], "left")
        .select("start_event_id", "picked_card_id", "viewer_rounds", "viewer_wins",
                (F.unix_seconds("round_start") - F.unix_seconds("last_end")).alias("seconds_since_last"),
                F.coalesce("card_rounds", F.lit(0)).alias("card_rounds"), F.coalesce("card_wins", F.lit(0)).alias("card_wins"), "won")
    )


def round_history_features(spark: SparkSession, root: str) -> DataFrame:
    """Point-in-time features of every round of the event table."""
    return round_history(events(spark, root))


ROUND_HISTORY_FEATURES_SQL = f"""
WITH rows AS ({ROUNDS_SQL}),
played AS (SELECT DISTINCT start_event_id, end_event_id, user_id, round_start, round_end,
                  end_event_id IN (SELECT event_id FROM game_events WHERE message_type_id IN (2, 4)) AS won FROM rows),
picked AS (SELECT DISTINCT p.*, r.picked_card_id FROM played p JOIN rows r USING (end_event_id) WHERE r.picked_card_id IS NOT NULL),
viewer AS (SELECT a.end_event_id, COUNT(b.end_event_id) AS viewer_rounds, COUNT(*) FILTER (WHERE b.won) AS viewer_wins,
                  epoch_us(a.round_start) // 1000000 - epoch_us(MAX(b.round_end)) // 1000000 AS seconds_since_last
           FROM played a LEFT JOIN played b ON b.user_id = a.user_id AND b.round_end < a.round_start
           GROUP BY a.end_event_id, a.round_start),
card AS (SELECT a.end_event_id, a.picked_card_id, COUNT(b.end_event_id) AS card_rounds, COUNT(*) FILTER (WHERE b.won) AS card_wins
         FROM picked a LEFT JOIN picked b ON b.picked_card_id = a.picked_card_id AND b.round_end < a.round_start GROUP BY 1, 2)
SELECT p.start_event_id, c.picked_card_id, v.viewer_rounds, v.viewer_wins, v.seconds_since_last,
       COALESCE(c.card_rounds, 0) AS card_rounds, COALESCE(c.card_wins, 0) AS card_wins, p.won
FROM played p JOIN viewer v USING (end_event_id) LEFT JOIN card c USING (end_event_id)
"""
