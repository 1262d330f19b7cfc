"""Audits of the loaded tables against their declared rules."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from livedeck.operators import audits
from livedeck.schemas import LOAD_ORDER, TABLE_SPECS
from livedeck.sources.tables import read_table


def _union(frames: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)


def audit_not_null(spark: SparkSession, root: str) -> DataFrame:
    """NULL counts of every column declared mandatory, nine rows over the five tables."""
    return _union([
        audits.null_counts(read_table(spark, root, name), name, list(TABLE_SPECS[name].not_null))
        for name in LOAD_ORDER
    ])


AUDIT_NOT_NULL_SQL = """
SELECT 'games' AS table_name, 'game_id' AS column_name, COUNT(*) FILTER (WHERE game_id IS NULL) AS null_rows FROM games
UNION ALL SELECT 'game_seasons', 'season_id', COUNT(*) FILTER (WHERE season_id IS NULL) FROM game_seasons
UNION ALL SELECT 'game_seasons', 'game_id', COUNT(*) FILTER (WHERE game_id IS NULL) FROM game_seasons
UNION ALL SELECT 'cards', 'card_id', COUNT(*) FILTER (WHERE card_id IS NULL) FROM cards
UNION ALL SELECT 'game_events', 'event_id', COUNT(*) FILTER (WHERE event_id IS NULL) FROM game_events
UNION ALL SELECT 'game_events', 'user_id', COUNT(*) FILTER (WHERE user_id IS NULL) FROM game_events
UNION ALL SELECT 'card_hands', 'card_position', COUNT(*) FILTER (WHERE card_position IS NULL) FROM card_hands
UNION ALL SELECT 'card_hands', 'event_id', COUNT(*) FILTER (WHERE event_id IS NULL) FROM card_hands
UNION ALL SELECT 'card_hands', 'card_id', COUNT(*) FILTER (WHERE card_id IS NULL) FROM card_hands
"""


def audit_primary_keys(spark: SparkSession, root: str) -> DataFrame:
    """Key values that are NULL in part or carried by more than one row, per table."""
    return _union([
        audits.key_violations(read_table(spark, root, name), name, list(TABLE_SPECS[name].primary_key))
        for name in LOAD_ORDER
    ])


def _key_sql(table: str, cols: list[str]) -> str:
    rendered = " || '|' || ".join(f"COALESCE(CAST({c} AS VARCHAR), 'NULL')" for c in cols)
    nulls = " OR ".join(f"{c} IS NULL" for c in cols)
    return (
        f"SELECT '{table}' AS table_name, {rendered} AS key_value, COUNT(*) AS rows, "
        f"COUNT(DISTINCT t) AS distinct_rows FROM {table} t GROUP BY 2 "
        f"HAVING COUNT(*) > 1 OR bool_or({nulls})"
    )


AUDIT_PRIMARY_KEYS_SQL = "\nUNION ALL\n".join(
    _key_sql(name, list(TABLE_SPECS[name].primary_key)) for name in LOAD_ORDER
)


def audit_foreign_keys(spark: SparkSession, root: str) -> DataFrame:
    """Child ids missing from their parent along the declared single-column references."""
    games = read_table(spark, root, "games")
    seasons = read_table(spark, root, "game_seasons")
    cards = read_table(spark, root, "cards")
    events = read_table(spark, root, "game_events")
    hands = read_table(spark, root, "card_hands")

    def refs(name, child, col, parent, pcol, small):
        return audits.orphan_values(child, [col], parent, [pcol], small_parent=small).select(
            F.lit(name).alias("reference"), F.col(col).cast("long").alias("orphan_id"), "rows"
        )

    return _union([
        # games and cards are keyed by 16-bit ids, so they hold at most 65,536 rows each.
        refs("game_seasons.game_id", seasons, "game_id", games, "game_id", True),
        refs("card_hands.card_id", hands, "card_id", cards, "card_id", True),
        refs("card_hands.event_id", hands, "event_id", events, "event_id", False),
    ])


AUDIT_FOREIGN_KEYS_SQL = """
SELECT 'game_seasons.game_id' AS reference, CAST(game_id AS BIGINT) AS orphan_id, COUNT(*) AS rows FROM game_seasons
WHERE game_id IS NOT NULL AND game_id NOT IN (SELECT game_id FROM games WHERE game_id IS NOT NULL) GROUP BY 2
UNION ALL
SELECT 'card_hands.card_id', card_id, COUNT(*) FROM card_hands
WHERE card_id IS NOT NULL AND card_id NOT IN (SELECT card_id FROM cards WHERE card_id IS NOT NULL) GROUP BY 2
UNION ALL
SELECT 'card_hands.event_id', event_id, COUNT(*) FROM card_hands
WHERE event_id IS NOT NULL AND event_id NOT IN (SELECT event_id FROM game_events WHERE event_id IS NOT NULL) GROUP BY 2
"""


def audit_season_game_refs(spark: SparkSession, root: str) -> DataFrame:
    """(season, game) pairs of cards and events that the season table lacks as a pair."""
    seasons = read_table(spark, root, "game_seasons")
    frames = []
    for name in ("cards", "game_events"):
        frames.append(
            audits.orphan_values(read_table(spark, root, name), ["season_id", "game_id"], seasons,
                                 ["season_id", "game_id"])
            .select(F.lit(name).alias("table_name"), "season_id", "game_id", "rows")
        )
    return _union(frames)


AUDIT_SEASON_GAME_REFS_SQL = """
SELECT 'cards' AS table_name, season_id, game_id, COUNT(*) AS rows FROM cards c
WHERE season_id IS NOT NULL AND game_id IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM game_seasons s WHERE s.season_id = c.season_id AND s.game_id = c.game_id)
GROUP BY 2, 3
UNION ALL
SELECT 'game_events', season_id, game_id, COUNT(*) FROM game_events e
WHERE season_id IS NOT NULL AND game_id IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM game_seasons s WHERE s.season_id = e.season_id AND s.game_id = e.game_id)
GROUP BY 2, 3
"""


def audit_column_domains(spark: SparkSession, root: str) -> DataFrame:
    """Declared string length limits: rows over the limit and the longest value, per column."""
    return _union([
        audits.length_summary(read_table(spark, root, name), name, TABLE_SPECS[name].max_lengths)
        for name in LOAD_ORDER
        if TABLE_SPECS[name].max_lengths
    ])


def _length_sql(table: str, col: str, n: int) -> str:
    return (
        f"SELECT '{table}' AS table_name, '{col}' AS column_name, CAST({n} AS INTEGER) AS max_allowed, "
        f"COUNT(*) FILTER (WHERE length({col}) > {n}) AS over_limit_rows, "
        f"CAST(MAX(length({col})) AS INTEGER) AS max_length FROM {table}"
    )


AUDIT_COLUMN_DOMAINS_SQL = "\nUNION ALL\n".join(
    _length_sql(name, c, n) for name in LOAD_ORDER for c, n in TABLE_SPECS[name].max_lengths.items()
)
