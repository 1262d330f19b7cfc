"""Declared schema of the game's tables: column types, keys, references and length limits.

Spark's Parquet tables do not enforce keys, NOT NULL or string lengths, so these
declarations drive the audits in ``livedeck.operators.audits`` and the checked loads in
``livedeck.plans.loading``.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import types as T

SHORT = T.ShortType()
LONG = T.LongType()
STR = T.StringType()
BOOL = T.BooleanType()
TS = T.TimestampType()


def _schema(*cols: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in cols])


GAMES_SCHEMA = _schema(("game_id", SHORT), ("name", STR))
GAME_SEASONS_SCHEMA = _schema(("season_id", SHORT), ("name", STR), ("game_id", SHORT))
CARDS_SCHEMA = _schema(
    ("card_id", SHORT), ("game_id", SHORT), ("game_name", STR), ("season_id", SHORT), ("season_name", STR),
    ("card_index", SHORT), ("card_level", SHORT), ("card_type", STR), ("match_end_card", BOOL),
)
EVENT_SCHEMA = _schema(
    ("event_id", LONG), ("user_id", LONG), ("message_type", STR), ("message_type_id", SHORT),
    ("timestamp_utc", TS), ("hand_shuffled_card_ids", STR), ("match_end_card_ids", STR),
    ("selected_card_id", SHORT), ("failed_card_id", SHORT), ("reason", STR),
    ("active_card_failed_card_id_points", SHORT), ("succeeded_card_id", SHORT),
    ("active_card_id_succeeded_points", SHORT), ("season_id", SHORT), ("game_id", SHORT),
)
CARD_HANDS_SCHEMA = _schema(
    ("card_position", LONG), ("card_id", LONG), ("event_id", LONG), ("match_end_card", BOOL)
)
EVENT_COLUMNS = [f.name for f in EVENT_SCHEMA.fields]


@dataclass(frozen=True)
class TableSpec:
    """Declared rules of one table."""

    name: str
    schema: T.StructType
    primary_key: tuple[str, ...]
    not_null: tuple[str, ...]
    max_lengths: dict[str, int] = field(default_factory=dict)
    # (child columns, parent table, parent columns); a NULL in any child column passes.
    references: tuple[tuple[tuple[str, ...], str, tuple[str, ...]], ...] = ()


# The declared rules. String limits are in characters (code points, white space counted).
GAMES = TableSpec("games", GAMES_SCHEMA, ("game_id",), ("game_id",), {"name": 16})
GAME_SEASONS = TableSpec(
    "game_seasons", GAME_SEASONS_SCHEMA, ("season_id", "game_id"), ("season_id", "game_id"), {"name": 13},
    references=((("game_id",), "games", ("game_id",)),),
)
CARDS = TableSpec(
    "cards", CARDS_SCHEMA, ("card_id",), ("card_id",),
    {"game_name": 16, "season_name": 13, "card_type": 36},
    references=((("season_id", "game_id"), "game_seasons", ("season_id", "game_id")),),
)
GAME_EVENTS = TableSpec(
    "game_events", EVENT_SCHEMA, ("event_id",), ("event_id", "user_id"),
    {"message_type": 19, "hand_shuffled_card_ids": 40, "match_end_card_ids": 20, "reason": 12},
    references=((("season_id", "game_id"), "game_seasons", ("season_id", "game_id")),),
)
CARD_HANDS = TableSpec(
    "card_hands", CARD_HANDS_SCHEMA, ("card_position", "event_id", "card_id"),
    ("card_position", "event_id", "card_id"),
    references=((("card_id",), "cards", ("card_id",)), (("event_id",), "game_events", ("event_id",))),
)

TABLE_SPECS = {s.name: s for s in (GAMES, GAME_SEASONS, CARDS, GAME_EVENTS, CARD_HANDS)}
LOAD_ORDER = ("games", "game_seasons", "cards", "game_events", "card_hands")

# Seed rows of the two dimension tables: the games and seasons the game launched with.
SEED_GAMES = [
    (0, "fortnite"),
    (1, "apex_legends"),
    (2, "dead_by_daylight"),
    (3, "dota2"),
]
SEED_GAME_SEASONS = [
    (0, "prequel", 1),
    (1, "test_22", 3),
    (2, "development", 1),
    (3, "season_fall_1", 2),
    (4, "season_beta_1", 0),
    (5, "season_beta_2", 0),
    (6, "season_beta_3", 0),
    (7, "season_beta_4", 0),
    (8, "cb_season_1", 1),
    (8, "cb_season_1", 2),
    (9, "cb_season_2", 1),
    (9, "cb_season_2", 2),
    (10, "cb_season_3", 1),
    (10, "cb_season_3", 2),
]
