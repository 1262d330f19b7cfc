"""Tables laid out for equality lookups, and the two named views of the event feed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from livedeck.functions.timefn import utc_date
from livedeck.operators import rounds as rounds_ops
from livedeck.plans.hands import card_slots
from livedeck.plans.models import ROUNDS_SQL
from livedeck.schemas import EVENT_COLUMNS
from livedeck.sources.tables import events, read_table
from livedeck.storage import DEFAULT_DATABASE, ensure_database, write_table, write_view

EVENTS_BY_TYPE_TABLE = "game_events_by_type"
HANDS_BY_CARD_TABLE = "card_hands_by_card"
EVENTS_BY_CARD_TABLE = "game_events_by_card"


def store_events_for_lookup(spark: SparkSession, root: str, database: str = DEFAULT_DATABASE) -> DataFrame:
    """Store distinct events laid out for equality lookups on message_type and on reason.

    Each message type id gets its own folder, so a lookup by type reads one folder; the label
    stays in the files as delivered. Within the folders rows are range-partitioned and sorted
    by reason, so each Parquet file and row group covers a narrow range of reasons and its
    min/max statistics let a lookup by reason skip the others. The event id divides the many
    events that share a type and reason.
    """
    ensure_database(spark, database)
    laid = (
        events(spark, root)
        .dropDuplicates()
        .repartitionByRange("message_type_id", "reason", "event_id")
        .sortWithinPartitions("message_type_id", "reason")
    )
    return write_table(laid, EVENTS_BY_TYPE_TABLE, database, partition_by=["message_type_id"])


def lookup_events_by_reason(spark: SparkSession, root: str, reason: str = "busted",
                            database: str = DEFAULT_DATABASE) -> DataFrame:
    """Distinct events whose reason equals ``reason`` exactly, read from the lookup layout."""
    table = store_events_for_lookup(spark, root, database)
    return table.filter(F.col("reason") == F.lit(reason)).select(*EVENT_COLUMNS)


LOOKUP_EVENTS_BY_REASON_SQL = """
SELECT DISTINCT * FROM game_events WHERE reason = 'busted'
"""


def store_hands_for_lookup(spark: SparkSession, root: str, database: str = DEFAULT_DATABASE) -> DataFrame:
    """Store distinct hand rows range-partitioned and sorted by card_id for lookups by card."""
    ensure_database(spark, database)
    laid = read_table(spark, root, "card_hands").dropDuplicates().repartitionByRange("card_id", "event_id").sortWithinPartitions(
        "card_id", "event_id"
    )
    return write_table(laid, HANDS_BY_CARD_TABLE, database)


def most_frequent_card(hands: DataFrame) -> int | None:
    """The card_id with the most distinct hand rows (smallest id on ties)."""
    top = (
        hands.dropDuplicates().groupBy("card_id").agg(F.count(F.lit(1)).alias("n"))
        .orderBy(F.col("n").desc(), F.col("card_id")).select("card_id").first()
    )
    return None if top is None else top.card_id


def lookup_hands_by_card(spark: SparkSession, root: str, card_id: int | None = None,
                         database: str = DEFAULT_DATABASE) -> DataFrame:
    """All distinct hand rows holding ``card_id`` with the viewer and time of their deal.

    Without ``card_id`` the most frequent card is looked up. Deals missing from the event
    table give NULL viewer and time.
    """
    table = store_hands_for_lookup(spark, root, database)
    if card_id is None:
        card_id = most_frequent_card(table)
    hits = table.filter(F.col("card_id") == F.lit(card_id))
    deals = events(spark, root).select("event_id", "user_id", "timestamp_utc").dropDuplicates(["event_id"])
    return hits.join(deals, "event_id", "left").select(
        "card_position", "card_id", "event_id", "match_end_card", "user_id", "timestamp_utc"
    )


LOOKUP_HANDS_BY_CARD_SQL = """
WITH h AS (SELECT DISTINCT * FROM card_hands),
c AS (SELECT card_id FROM h GROUP BY card_id ORDER BY COUNT(*) DESC, card_id LIMIT 1),
e AS (SELECT event_id, ANY_VALUE(user_id) AS user_id, ANY_VALUE(timestamp_utc) AS timestamp_utc FROM game_events GROUP BY 1)
SELECT h.card_position, h.card_id, h.event_id, h.match_end_card, e.user_id, e.timestamp_utc
FROM h JOIN c USING (card_id) LEFT JOIN e USING (event_id)
"""


#: Columns that hold one card id each, by the role that the card has there.
CARD_ROLES = {"failed": "failed_card_id", "picked": "selected_card_id", "succeeded": "succeeded_card_id"}


def store_cards_of_events(spark: SparkSession, root: str, database: str = DEFAULT_DATABASE) -> DataFrame:
    """Store each event once per card that it names, sorted by card.

    A card may stand in any of five columns, and no order of the events themselves suits lookups in
    all of them. Here one order does: a lookup reads the row groups of its card only.
    """
    hands = [F.transform(card_slots(c, False), lambda s: F.struct(s.card_id.alias("card_id"), F.lit(role).alias("role")))
             for role, c in (("dealt", "hand_shuffled_card_ids"), ("dealt_match_end", "match_end_card_ids"))]
    single = F.array(*[F.struct(F.col(c).cast("long").alias("card_id"), F.lit(role).alias("role")) for role, c in CARD_ROLES.items()])
    named = events(spark, root).dropDuplicates().select(
        "event_id", "user_id", "timestamp_utc", F.explode(F.concat(*hands, single)).alias("named"))
    cards = named.where("named.card_id IS NOT NULL").groupBy("named.card_id", "event_id", "user_id", "timestamp_utc").agg(
        F.sort_array(F.collect_set("named.role")).alias("roles"))
    return write_table(cards.repartitionByRange("card_id", "event_id").sortWithinPartitions("card_id", "event_id"),
                       EVENTS_BY_CARD_TABLE, database)


def most_picked_card(table: DataFrame) -> int | None:
    """The card that most events pick (smallest id on ties)."""
    top = table.where(F.array_contains("roles", "picked")).groupBy("card_id").count().orderBy(F.desc("count"), "card_id").first()
    return None if top is None else top.card_id


def lookup_events_by_card(spark: SparkSession, root: str, card_id: int | None = None,
                          database: str = DEFAULT_DATABASE) -> DataFrame:
    """Every event in which a card was dealt, picked, won or lost, with its roles there.

    Without ``card_id`` the most picked card is looked up.
    """
    table = store_cards_of_events(spark, root, database)
    return table.where(F.col("card_id") == F.lit(most_picked_card(table) if card_id is None else card_id)).drop("card_id")


LOOKUP_EVENTS_BY_CARD_SQL = r"""
WITH e AS (SELECT DISTINCT * FROM game_events),
c AS (SELECT selected_card_id AS c FROM e WHERE selected_card_id IS NOT NULL GROUP BY 1 ORDER BY COUNT(*) DESC, 1 LIMIT 1),
r AS (SELECT event_id, user_id, timestamp_utc, list_filter([
        CASE WHEN list_contains(list_transform(string_split(hand_shuffled_card_ids, ','), lambda x: TRY_CAST(trim(x) AS BIGINT)), c) THEN 'dealt' END,
        CASE WHEN list_contains(list_transform(string_split(match_end_card_ids, ','), lambda x: TRY_CAST(trim(x) AS BIGINT)), c) THEN 'dealt_match_end' END,
        CASE WHEN failed_card_id = c THEN 'failed' END, CASE WHEN selected_card_id = c THEN 'picked' END,
        CASE WHEN succeeded_card_id = c THEN 'succeeded' END], lambda x: x IS NOT NULL) AS roles FROM e, c)
SELECT * FROM r WHERE len(roles) > 0
"""


def _event_kind() -> F.Column:
    t = F.col("message_type_id")
    return (
        F.when(t == rounds_ops.DEAL, "deal")
        .when(t == rounds_ops.PICK, "pick")
        .when(t.between(rounds_ops.TERMINALS[0], rounds_ops.TERMINALS[-1]), "terminal")
        .when(t == 7, "ping")
        .otherwise("other")
    )


def livestream_views_events(spark: SparkSession, root: str) -> DataFrame:
    """The view ``livestream_views_events``: each viewer event once, with its UTC day and kind.

    It keeps events with a viewer and a time, one row per event id, and adds the UTC
    ``activity_date`` and ``event_kind`` (deal, pick, terminal, ping or other) that the
    feed's dashboards group by.
    """
    feed = (
        events(spark, root)
        .filter(F.col("user_id").isNotNull() & F.col("timestamp_utc").isNotNull())
        .dropDuplicates()
        .select(
            "event_id", "user_id", "season_id", "game_id", "timestamp_utc",
            utc_date(F.col("timestamp_utc")).alias("activity_date"),
            "message_type_id", "message_type", _event_kind().alias("event_kind"),
        )
    )
    return write_view(feed, "livestream_views_events")


LIVESTREAM_VIEWS_EVENTS_SQL = """
SELECT DISTINCT event_id, user_id, season_id, game_id, timestamp_utc,
       CAST(timezone('UTC', timestamp_utc) AS DATE) AS activity_date, message_type_id, message_type,
       CASE WHEN message_type_id = 0 THEN 'deal' WHEN message_type_id = 1 THEN 'pick'
            WHEN message_type_id BETWEEN 2 AND 6 THEN 'terminal' WHEN message_type_id = 7 THEN 'ping'
            ELSE 'other' END AS event_kind
FROM game_events WHERE user_id IS NOT NULL AND timestamp_utc IS NOT NULL
"""


def card_round_duration_game(spark: SparkSession, root: str) -> DataFrame:
    """The view ``card_round_duration_game``: round length by picked card and game.

    Per (game_id, card_id) over the rounds in which the card was picked (each round once
    per card): rounds, and the minimum, mean and maximum round length in seconds.
    """
    picked = (
        rounds_ops.rounds(events(spark, root))
        .filter(F.col("picked_card_id").isNotNull())
        .select("game_id", F.col("picked_card_id").alias("card_id"), "start_event_id", "duration_seconds")
        .dropDuplicates(["game_id", "card_id", "start_event_id"])
    )
    view = picked.groupBy("game_id", "card_id").agg(
        F.count(F.lit(1)).alias("rounds"),
        F.min("duration_seconds").alias("min_duration_seconds"),
        F.avg("duration_seconds").alias("avg_duration_seconds"),
        F.max("duration_seconds").alias("max_duration_seconds"),
    )
    return write_view(view, "card_round_duration_game")


CARD_ROUND_DURATION_GAME_SQL = f"""
WITH rr AS ({ROUNDS_SQL}),
p AS (SELECT DISTINCT game_id, picked_card_id AS card_id, start_event_id, duration_seconds FROM rr
      WHERE picked_card_id IS NOT NULL)
SELECT game_id, card_id, COUNT(*) AS rounds, MIN(duration_seconds) AS min_duration_seconds,
       AVG(duration_seconds) AS avg_duration_seconds, MAX(duration_seconds) AS max_duration_seconds
FROM p GROUP BY 1, 2
"""
