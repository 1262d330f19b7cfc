"""The nightly job: from a staged delivery to checked events, sessions, rounds and a report."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from livedeck.operators import rounds as rounds_ops
from livedeck.operators import sessions as session_ops
from livedeck.operators.staged_csv import merge_delivery, parse_event_lines
from livedeck.plans.loading import check_events
from livedeck.runtime import Scratch
from livedeck.schemas import EVENT_COLUMNS
from livedeck.sources.tables import read_table
from livedeck.storage import Release

DATABASE = "nightly"
MEASURES = ("events", "viewers", "sessions", "watch_seconds", "rounds", "rounds_won")


def season_report(events: DataFrame, sessions: DataFrame, rounds: DataFrame) -> DataFrame:
    """Activity per season and game of ``events``; a missing season or game is a value of its own."""
    place = ["season_id", "game_id"]
    ends = events.where(F.col("message_type_id").isin(*rounds_ops.WON)).select(
        F.col("event_id").alias("end_event_id"), F.lit(1).alias("won"))
    # A round has a row per pick.
    played = rounds.select(*place, "start_event_id", "end_event_id").distinct().join(ends, "end_event_id", "left")
    parts = (
        (events, {"events": F.count("*"), "viewers": F.count_distinct("user_id")}),
        (sessions, {"sessions": F.count("*"), "watch_seconds": F.sum("duration_seconds")}),
        (played, {"rounds": F.count("*"), "rounds_won": F.count("won")}),
    )
    counted = [
        rows.groupBy(*place).agg(*[found.get(m, F.lit(0)).cast("long").alias(m) for m in MEASURES]) for rows, found in parts]
    return reduce(DataFrame.unionByName, counted).groupBy(*place).agg(
        *[F.coalesce(F.sum(m), F.lit(0)).alias(m) for m in MEASURES])


def nightly_delivery_run(spark: SparkSession, root: str, database: str = DATABASE) -> DataFrame:
    """Apply the staged delivery to the events, check them, and rebuild all that rests on them.

    Writes the tables ``game_events`` (valid events), ``game_events_quarantine``, ``staged_lines_rejected``,
    ``sessions``, ``rounds`` and ``season_report`` of ``database``, which readers see change together.
    Running it again with the same delivery leaves them unchanged. Returns the report.
    """
    lines = read_table(spark, root, "event_file_lines")
    with Scratch(spark, "nightly") as scratch, Release(spark, database) as release:
        parsed = scratch.store(parse_event_lines(lines))
        release.write("staged_lines_rejected", lines.join(
            parsed.where("NOT parsed").select("file_path", "line_number"), ["file_path", "line_number"]))
        merged = merge_delivery(read_table(spark, root, "game_events"), parsed)
        no_id = F.when(F.col("event_id").isNull(), F.array(F.lit("null_event"))).otherwise(F.array().cast("array<string>"))
        checked = scratch.store(check_events(merged, read_table(spark, root, "game_seasons")).withColumn(
            "reasons", F.concat(no_id, "reasons")))
        release.write("game_events_quarantine", checked.where(F.size("reasons") > 0).select(*EVENT_COLUMNS, "reasons"))
        events = release.write("game_events", checked.where(F.size("reasons") == 0).select(*EVENT_COLUMNS))
        sessions = release.write("sessions", session_ops.corrected_sessions(events))
        rounds = release.write("rounds", rounds_ops.rounds(events))
        release.write("season_report", season_report(events, sessions, rounds))
    return spark.table(f"{database}.season_report")
