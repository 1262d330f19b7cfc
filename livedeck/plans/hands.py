"""The per-slot hand table rebuilt from the hand strings of the deals."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from livedeck.operators.rounds import DEAL
from livedeck.sources.tables import events
from livedeck.storage import DEFAULT_DATABASE, write_table


def card_slots(hand: str, match_end: bool) -> Column:
    """The cards of a hand string in order, as structs; pieces that are no 64-bit number are left out."""
    number = r"^\s*(-?[0-9]+)\s*$"
    cards = F.transform(F.split(F.col(hand), ","), lambda piece: F.regexp_extract(piece, number, 1).try_cast("bigint"))
    slots = F.transform(F.filter(cards, lambda card: card.isNotNull()), lambda card: F.struct(
        card.alias("card_id"), F.lit(match_end).alias("match_end_card")))
    return F.coalesce(slots, F.array().cast("array<struct<card_id bigint, match_end_card boolean>>"))


def hands_of_deals(log: DataFrame) -> DataFrame:
    """One row per card slot of each deal, regular cards first."""
    deals = log.where(F.col("message_type_id") == DEAL).select(
        "event_id", "hand_shuffled_card_ids", "match_end_card_ids").distinct()
    slots = F.concat(card_slots("hand_shuffled_card_ids", False), card_slots("match_end_card_ids", True))
    return deals.select("event_id", F.posexplode(slots).alias("position", "slot")).select(
        F.col("position").cast("long").alias("card_position"), "slot.card_id", "event_id", "slot.match_end_card")


def rebuild_card_hands(spark: SparkSession, root: str, database: str = DEFAULT_DATABASE) -> DataFrame:
    """Replace the hand table by the slots that the hand strings of ``game_events`` list."""
    return write_table(hands_of_deals(events(spark, root)), "card_hands", database)


REBUILD_CARD_HANDS_SQL = r"""
WITH deals AS (SELECT DISTINCT event_id, hand_shuffled_card_ids AS h, match_end_card_ids AS m FROM game_events WHERE message_type_id = 0),
pieces AS (
  SELECT event_id, FALSE AS match_end_card, unnest(string_split(h, ',')) AS piece, generate_subscripts(string_split(h, ','), 1) AS i FROM deals
  UNION ALL SELECT event_id, TRUE, unnest(string_split(m, ',')), generate_subscripts(string_split(m, ','), 1) FROM deals)
SELECT row_number() OVER (PARTITION BY event_id ORDER BY match_end_card, i) - 1 AS card_position,
       CAST(trim(piece) AS BIGINT) AS card_id, event_id, match_end_card
FROM pieces WHERE regexp_full_match(trim(piece), '-?[0-9]+') AND TRY_CAST(trim(piece) AS BIGINT) IS NOT NULL
"""
