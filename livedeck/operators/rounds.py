"""Rounds of play: a deal, its reshuffles and picks, and the terminal event that ends it.

Within a timeline K = (season_id, game_id, user_id), message types are: 0 deal (the first
hand or a reshuffle), 1 pick, 2 to 6 terminal (prediction won or lost, match won or lost,
round expired). Other types are not part of any round.

A deal's end is the terminal of K with the smallest event_id among those timed at or after
the deal. For an instant t let f(t) be that smallest id; f never decreases as t grows. Deals
sharing an end form one round whose start is the deal with the smallest id; its reshuffles
are the other deals timed in [start, end] and its picks the picks timed there. Every event
in [start, end] has f = end, so rounds never overlap, and tagging each event with f turns the
interval joins that define rounds into a grouping by end id:

1. ``tag_round_ends`` computes f for every event: a running minimum in each (K, time
   bucket) that starts from the minimum over later buckets, taken from a small summary.
2. Round starts come from an aggregation of numbers by end id, which combines map-side, so one
   very long round is not one task's work. The deals then join their start once, for the hands
   and reshuffles. An end is an event of its own round, so its time and outcome come along.
3. Deals and picks join their round on end id to keep those timed at or after its start.
   Rounds without a pick are known from the aggregation and added, not found by an outer join.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from livedeck import TIMELINE_KEY
from livedeck.functions.timefn import seconds_between
from livedeck.operators.timeline import (
    DEFAULT_BUCKET_SECONDS,
    PART_COLS,
    across_buckets,
    in_bucket,
    materialize,
    with_parts,
)

DEAL = 0
PICK = 1
TERMINALS = (2, 3, 4, 5, 6)
WON = (2, 4)
LOST = (3, 5)

# Stands for the id of a terminal without one, which comes before all others.
NO_ID = -(1 << 63)
# Later than the time of any event, in microseconds.
AFTER_ALL = (1 << 63) - 1

TS = "timestamp_utc"
K = list(TIMELINE_KEY)

_EVENT_COLS = [
    "event_id", *K, TS, "message_type_id", "message_type",
    "hand_shuffled_card_ids", "match_end_card_ids", "selected_card_id",
]


def is_terminal(type_col: Column) -> Column:
    return type_col.between(TERMINALS[0], TERMINALS[-1])


def round_events(events: DataFrame) -> DataFrame:
    """Events that can take part in a round, repeats included: full key, a time and a round type."""
    return events.filter(
        F.col("user_id").isNotNull()
        & F.col("season_id").isNotNull()
        & F.col("game_id").isNotNull()
        & F.col(TS).isNotNull()
        & F.col("message_type_id").between(DEAL, TERMINALS[-1])
    ).select(*_EVENT_COLS)


def tag_round_ends(events: DataFrame, bucket_seconds: int = DEFAULT_BUCKET_SECONDS,
                   checkpoint: bool = True) -> DataFrame:
    """Distinct round events with ``end_event_id``: the smallest id of K's terminals timed at or after them.

    ``events`` are read twice. The first pass reads a few numbers of each and leaves the smallest
    terminal of each (K, bucket). What later buckets have of it enters a bucket as one more row
    after all others, so that the second pass shuffles and sorts the events once. By default the
    result is checkpointed, for callers that read it more than once (rounds, orphan terminals).
    """
    laid = with_parts(round_events(events), TS, bucket_seconds).withColumn(
        "_terminal", F.when(is_terminal(F.col("message_type_id")), F.coalesce("event_id", F.lit(NO_ID))))
    later = F.min("_first").over(across_buckets(F.col("_tb").desc()).rowsBetween(Window.unboundedPreceding, -1))
    carried = laid.groupBy(*PART_COLS).agg(F.min("_terminal").alias("_first")).select(
        *PART_COLS, F.lit(AFTER_ALL).alias("_us"), later.alias("_terminal")).where("_terminal IS NOT NULL")
    # Repeats of an event share its bucket, so they are found without a shuffle of their own.
    tasks = int(events.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    rows = laid.unionByName(carried, allowMissingColumns=True).repartition(tasks, *PART_COLS).dropDuplicates()
    at_or_after = in_bucket(F.col("_us").desc()).rangeBetween(Window.unboundedPreceding, Window.currentRow)
    end = F.min("_terminal").over(at_or_after)
    tagged = rows.withColumn("_end", end).where(F.col(TS).isNotNull()).select(
        *_EVENT_COLS, F.when(F.col("_end") != NO_ID, F.col("_end")).alias("end_event_id"))
    return materialize(tagged) if checkpoint else tagged


def deal_round_end(events: DataFrame, bucket_seconds: int = DEFAULT_BUCKET_SECONDS) -> DataFrame:
    """Every deal with the terminal that ends its round; NULL if the deal was never finished."""
    return (
        tag_round_ends(events, bucket_seconds, checkpoint=False)
        .filter(F.col("message_type_id") == DEAL)
        .select("event_id", *K, TS, "end_event_id")
    )


def orphan_terminals(events: DataFrame, bucket_seconds: int = DEFAULT_BUCKET_SECONDS) -> DataFrame:
    """Terminal events that end no round: no deal of their timeline takes them as its end."""
    tagged = tag_round_ends(events, bucket_seconds)
    used = tagged.filter((F.col("message_type_id") == DEAL) & F.col("end_event_id").isNotNull()).select(
        F.col("end_event_id").alias("event_id")
    ).distinct()
    return (
        tagged.filter(is_terminal(F.col("message_type_id")))
        .join(used, "event_id", "left_anti")
        .select("event_id", *K, TS, "message_type_id")
    )


def rounds(events: DataFrame, bucket_seconds: int = DEFAULT_BUCKET_SECONDS) -> DataFrame:
    """The round table: one row per round and pick, or one row with a NULL pick."""
    tagged = tag_round_ends(events, bucket_seconds)
    in_round = tagged.filter(F.col("end_event_id").isNotNull())

    is_deal, is_end = F.col("message_type_id") == DEAL, F.col("event_id") == F.col("end_event_id")
    deal_id = F.when(is_deal, F.col("event_id"))
    starts = (
        in_round.groupBy("end_event_id")
        .agg(
            F.min(deal_id).alias("start_event_id"),
            F.min_by(TS, deal_id).alias("round_start"),
            *[F.min_by(c, deal_id).alias(c) for c in K],
            F.min(F.when(is_end, F.col(TS))).alias("round_end"),
            F.max(F.when(F.col("message_type_id") == PICK, F.col(TS))).alias("_last_pick"),
        )
        .filter(F.col("start_event_id").isNotNull())
    )

    hands = F.struct(F.col("hand_shuffled_card_ids").alias("hand"), F.col("match_end_card_ids").alias("special"))
    reshuffle_id = F.when(is_deal & (F.col("event_id") != F.col("start_event_id")), F.col("event_id"))
    rounds_of_deals = (
        in_round.filter(is_deal | is_end)
        .select("end_event_id", "event_id", F.col(TS).alias("_at"), "message_type_id", "message_type",
                "hand_shuffled_card_ids", "match_end_card_ids")
        .join(starts, "end_event_id")
        .filter(F.col("_at") >= F.col("round_start"))
        .groupBy("end_event_id")
        .agg(
            *[F.first(c).alias(c) for c in starts.columns if c != "end_event_id"],
            F.first(F.when(is_deal & (F.col("event_id") == F.col("start_event_id")), hands), ignorenulls=True).alias("_first"),
            F.first(F.when(is_end, F.col("message_type")), ignorenulls=True).alias("outcome"),
            F.count(reshuffle_id).alias("reshuffle_count"),
            F.max(reshuffle_id).alias("last_reshuffle_event_id"),
            F.max_by(hands, reshuffle_id).alias("_last"),
        )
        .withColumns({"first_hand": F.col("_first.hand"), "first_special_hand": F.col("_first.special")})
    )
    picks = in_round.filter(F.col("message_type_id") == PICK).select(
        "end_event_id", F.col(TS).alias("_picked_at"), F.col("selected_card_id").alias("picked_card_id")
    )

    # Adaptive execution splits a round of very many picks, as both sides of their inner join
    # come straight from a shuffle: the rounds are read back, not aggregated in the same stage.
    whole = materialize(rounds_of_deals)
    has_pick = F.coalesce(F.col("_last_pick") >= F.col("round_start"), F.lit(False))
    picked = picks.join(whole.filter(has_pick), "end_event_id").filter(F.col("_picked_at") >= F.col("round_start"))
    unpicked = whole.filter(~has_pick).withColumn("picked_card_id", F.lit(None).cast(picks.schema["picked_card_id"].dataType))

    reshuffled = F.col("reshuffle_count") > 0
    return (
        picked.drop("_picked_at").unionByName(unpicked)
        .select(
            "user_id",
            "game_id",
            "season_id",
            "start_event_id",
            "end_event_id",
            "last_reshuffle_event_id",
            "round_start",
            "round_end",
            seconds_between(F.col("round_start"), F.col("round_end")).alias("duration_seconds"),
            "reshuffle_count",
            "first_hand",
            "first_special_hand",
            F.when(reshuffled, F.col("_last.hand")).otherwise(F.col("first_hand")).alias("final_hand"),
            F.when(reshuffled, F.col("_last.special")).otherwise(F.col("first_special_hand")).alias(
                "final_special_hand"
            ),
            "picked_card_id",
            "outcome",
        )
    )

