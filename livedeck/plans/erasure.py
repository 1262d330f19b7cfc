"""Erasing a viewer on request from the stored, staged and derived tables."""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from livedeck.operators.rounds import rounds
from livedeck.operators.sessions import corrected_sessions
from livedeck.operators.staged_csv import parse_event_lines
from livedeck.sources.tables import read_table
from livedeck.storage import write_table

ERASURE_DATABASE = "livedeck_erasure"


def most_active_viewer(ev: DataFrame) -> int | None:
    """The viewer of the most distinct events, the smallest id on a tie; None without viewers."""
    top = ev.filter(F.col("user_id").isNotNull()).groupBy("user_id").agg(F.count_distinct("event_id").alias("n")).orderBy(
        F.desc("n"), "user_id").first()
    return top.user_id if top else None


def lines_of_viewer(lines: DataFrame, user_id: int) -> tuple[DataFrame, DataFrame]:
    """Places of the staged lines that hold a viewer, and the events that they name.

    A line that does not parse counts if the viewer's id stands in it as a number of its own.
    """
    parsed = parse_event_lines(lines)
    own = parsed.filter(F.col("parsed") & (F.col("user_id") == user_id))
    naming = lines.filter(F.col("line").rlike(rf"(?<![0-9]){re.escape(str(abs(user_id)))}(?![0-9])"))
    place = ["file_path", "line_number"]
    broken = parsed.filter(~F.col("parsed")).select(*place).join(naming.select(*place), place, "left_semi")
    return own.select(*place).unionByName(broken).distinct(), own.select("event_id")


def without_viewer(tables: dict[str, DataFrame], user_id: int) -> dict[str, DataFrame]:
    """``tables`` without what belongs to a viewer.

    ``event_file_lines`` loses the viewer's lines, ``card_hands`` the hands of the viewer's events
    in any event table or line, and every other table the rows of the viewer's ``user_id``.
    """
    places, named = lines_of_viewer(tables["event_file_lines"], user_id)
    own = F.col("user_id").eqNullSafe(F.lit(user_id))
    for name in ("game_events", "cup_events"):
        named = named.unionByName(tables[name].filter(own).select("event_id"))
    kept = {name: df.filter(~own) for name, df in tables.items() if "user_id" in df.columns}
    kept["event_file_lines"] = tables["event_file_lines"].join(places, ["file_path", "line_number"], "left_anti").select(
        *tables["event_file_lines"].columns)
    kept["card_hands"] = tables["card_hands"].join(named.distinct(), "event_id", "left_anti").select(*tables["card_hands"].columns)
    return kept


def erase_viewer(spark: SparkSession, root: str, user_id: int | None = None, database: str = ERASURE_DATABASE) -> DataFrame:
    """Write all tables that hold viewers without one of them, and report what went from each.

    Reads the stored tables under ``root``, derives sessions and rounds from their events, and
    replaces the tables of ``database``, so that no older copy there holds the viewer. Without a
    ``user_id``, the most active viewer goes. Returns table_name, rows_before and rows_removed.

    The tables under ``root`` are the caller's to replace. Working files under the checkpoint
    folder hold events until the cluster's retention policy removes them.
    """
    tables = {name: read_table(spark, root, name) for name in ("game_events", "cup_events", "card_hands", "event_file_lines")}
    tables["viewing_sessions_corrected"] = corrected_sessions(tables["game_events"])
    tables["rounds"] = rounds(tables["game_events"])
    user_id = most_active_viewer(tables["game_events"]) if user_id is None else user_id
    kept = tables if user_id is None else without_viewer(tables, user_id)
    report = []
    for name, before in tables.items():
        rows, left = before.count(), write_table(kept[name], name, database).count()
        report.append((name, rows, rows - left))
    return spark.createDataFrame(report, "table_name string, rows_before bigint, rows_removed bigint")
