"""Reading the stored tables of the game by name."""

from __future__ import annotations

import posixpath

from pyspark.sql import DataFrame, SparkSession

# The six tables of the game, in load order (parents first), then the staged feed.
GAME_TABLES = ("games", "game_seasons", "cards", "game_events", "card_hands")
STAGED_TABLES = ("event_file_lines",)


def table_path(root: str, name: str) -> str:
    return posixpath.join(root.rstrip("/"), f"{name}.parquet")


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """One stored table as a DataFrame; Parquet keeps its schema, so nothing is inferred."""
    return spark.read.parquet(table_path(root, name))


def events(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "game_events")
