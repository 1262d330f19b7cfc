"""Viewing sessions: each viewer's activity per season and game, split at idle gaps.

Two session tables are built from the same event log:

* ``corrected_sessions``: a session starts at a viewer's first event and at every event that
  comes at least ``gap_seconds`` whole seconds after the previous distinct event time. Each
  row gives the true start, end, length and event count.
* ``reference_sessions``: the classic session table, whose definition is kept quirks
  included (see its docstring) so that reports built on it keep their numbers.

Both run as one (K, time bucket) layout with windows plus a small per-bucket summary; see
``livedeck.operators.timeline``. Neither joins events with events.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from livedeck import TIMELINE_KEY
from livedeck.functions.timefn import add_seconds, seconds_between
from livedeck.operators.timeline import (
    DEFAULT_BUCKET_SECONDS,
    KEY_COLS,
    PART_COLS,
    across_buckets,
    attach_summary,
    in_bucket,
    restore,
    with_layout,
)

# An idle gap of this many whole seconds or more ends a viewing session (30 minutes).
SESSION_GAP_SECONDS = 1800

TS = "timestamp_utc"
K = list(TIMELINE_KEY)


def _timeline_rows(events: DataFrame, *cols: str) -> DataFrame:
    """Distinct rows of the given columns for events with a viewer and a time.

    Exact repeats of an event collapse here, in an aggregation that combines them map-side
    before any shuffle, so a burst of re-sent copies never lands whole in one task.
    """
    return (
        events.filter(F.col("user_id").isNotNull() & F.col(TS).isNotNull())
        .select(*K, *cols)
        .dropDuplicates()
    )


def corrected_sessions(events: DataFrame, gap_seconds: int = SESSION_GAP_SECONDS,
                       bucket_seconds: int = DEFAULT_BUCKET_SECONDS) -> DataFrame:
    """One row per session: K, session_start, session_end, duration_seconds, event_count.

    A NULL season or game is a key value of its own. Equal times always share a session.
    """
    lay = with_layout(_timeline_rows(events, "event_id", TS), TS, bucket_seconds)
    prev_in_bucket = F.max(TS).over(in_bucket(F.col("_us")).rangeBetween(Window.unboundedPreceding, -1))
    lay = lay.withColumn("_prev", prev_in_bucket)
    lay = lay.withColumn(
        "_istart",
        F.when(F.col("_prev").isNotNull() & (seconds_between(F.col("_prev"), F.col(TS)) >= gap_seconds), F.col(TS)),
    ).withColumn(
        "_run_start",
        F.max("_istart").over(in_bucket(F.col("_us")).rangeBetween(Window.unboundedPreceding, Window.currentRow)),
    )

    wk = across_buckets(F.col("_tb"))
    summary = (
        lay.groupBy(*PART_COLS)
        .agg(F.min(TS).alias("_bmin"), F.max(TS).alias("_bmax"), F.max("_istart").alias("_blast_istart"))
        .withColumn("_pmax", F.lag("_bmax").over(wk))
        .withColumn(
            "_first_start",
            F.col("_pmax").isNull() | (seconds_between(F.col("_pmax"), F.col("_bmin")) >= gap_seconds),
        )
        .withColumn("_blast_start", F.coalesce(F.col("_blast_istart"), F.when(F.col("_first_start"), F.col("_bmin"))))
        .withColumn("_carried", F.max("_blast_start").over(wk.rowsBetween(Window.unboundedPreceding, -1)))
        .select(*PART_COLS, "_bmin", "_first_start", "_carried")
    )
    tagged = attach_summary(lay, summary).withColumn(
        "session_start",
        F.coalesce(F.col("_run_start"), F.when(F.col("_first_start"), F.col("_bmin")), F.col("_carried")),
    )
    return (
        tagged.groupBy(*KEY_COLS, "session_start")
        .agg(F.max(TS).alias("session_end"), F.count("event_id").alias("event_count"))
        .select(
            restore(F.col("_sk")).alias("season_id"),
            restore(F.col("_gk")).alias("game_id"),
            "user_id",
            "session_start",
            "session_end",
            seconds_between(F.col("session_start"), F.col("session_end")).alias("duration_seconds"),
            "event_count",
        )
    )


def reference_sessions(events: DataFrame, gap_seconds: int = SESSION_GAP_SECONDS,
                       bucket_seconds: int = DEFAULT_BUCKET_SECONDS) -> DataFrame:
    """The classic session table: K, session_start, session_end, duration_seconds.

    For a key K with no NULL part, over its distinct non-NULL times with first time t0 and
    last time T: a break is a time whose gap to the next later time is at least
    ``gap_seconds``; its resume time is the break plus that gap in whole seconds, keeping the
    break's fraction of a second. Each break and the anchor t0 give one row:

    * anchor: (t0, first break later than t0, seconds between), or NULLs if there is none;
    * a break followed by another: (resume, next break, the idle gap itself);
    * the last break: (resume, greatest(resume, T), seconds between).

    So the row of a middle session reports the idle gap before it as its length, a viewer
    with a single session gets a row of NULLs, and a resumed start can fall a fraction of a
    second after its end. A key with a NULL part, or with only NULL times, gives one row of
    NULLs. Rows never repeat.
    """
    with_viewer = events.filter(F.col("user_id").isNotNull())

    # Keys the classic definition cannot place on a timeline: one row of NULLs each.
    untimed = (
        with_viewer.groupBy(*K)
        .agg(F.max(TS).alias("_last"))
        .filter(F.col("season_id").isNull() | F.col("game_id").isNull() | F.col("_last").isNull())
        .select(
            *K,
            F.lit(None).cast("timestamp").alias("session_start"),
            F.lit(None).cast("timestamp").alias("session_end"),
            F.lit(None).cast("long").alias("duration_seconds"),
        )
    )

    times = (
        with_viewer.filter(F.col("season_id").isNotNull() & F.col("game_id").isNotNull() & F.col(TS).isNotNull())
        .select(*K, TS)
        .dropDuplicates()
    )
    lay = with_layout(times, TS, bucket_seconds)
    asc = in_bucket(F.col("_us"))
    lay = lay.withColumn("_lead", F.lead(TS).over(asc))
    lay = lay.withColumn(
        "_ibreak",
        F.when(F.col("_lead").isNotNull() & (seconds_between(F.col(TS), F.col("_lead")) >= gap_seconds), F.col(TS)),
    ).withColumn(
        # Times are distinct here, so the rows before the current one in descending order
        # are exactly the later times of the bucket.
        "_next_ibreak",
        F.min("_ibreak").over(in_bucket(F.col("_us").desc()).rowsBetween(Window.unboundedPreceding, -1)),
    )

    wk = across_buckets(F.col("_tb"))
    whole_key = Window.partitionBy(*KEY_COLS)
    summary = (
        lay.groupBy(*PART_COLS)
        .agg(F.min(TS).alias("_bmin"), F.max(TS).alias("_bmax"), F.min("_ibreak").alias("_bfirst_ibreak"))
        .withColumn("_nmin", F.lead("_bmin").over(wk))
        .withColumn(
            "_last_is_break",
            F.col("_nmin").isNotNull() & (seconds_between(F.col("_bmax"), F.col("_nmin")) >= gap_seconds),
        )
        .withColumn(
            "_bfirst_break", F.coalesce(F.col("_bfirst_ibreak"), F.when(F.col("_last_is_break"), F.col("_bmax")))
        )
        .withColumn(
            "_later_first_break",
            F.min("_bfirst_break").over(
                across_buckets(F.col("_tb").desc()).rowsBetween(Window.unboundedPreceding, -1)
            ),
        )
        .withColumn("_t0", F.min("_bmin").over(whole_key))
        .withColumn("_t_last", F.max("_bmax").over(whole_key))
        .select(*PART_COLS, "_bmax", "_nmin", "_last_is_break", "_later_first_break", "_t0", "_t_last")
    )

    j = attach_summary(lay, summary)
    ts = F.col(TS)
    gap = seconds_between(ts, F.coalesce(F.col("_lead"), F.col("_nmin")))
    next_break = F.coalesce(
        F.col("_next_ibreak"),
        F.when(F.col("_last_is_break") & (ts < F.col("_bmax")), F.col("_bmax")),
        F.col("_later_first_break"),
    )
    j = j.withColumn("_gap", gap).withColumn("_next_break", next_break)
    j = j.withColumn("_resume", add_seconds(ts, F.col("_gap")))
    last_end = F.greatest(F.col("_resume"), F.col("_t_last"))

    def row(start, end, duration):
        return F.struct(
            start.cast("timestamp").alias("session_start"),
            end.cast("timestamp").alias("session_end"),
            duration.cast("long").alias("duration_seconds"),
        )

    has_next = F.col("_next_break").isNotNull()
    break_row = F.when(
        F.col("_gap") >= gap_seconds,
        F.when(has_next, row(F.col("_resume"), F.col("_next_break"), F.col("_gap"))).otherwise(
            row(F.col("_resume"), last_end, seconds_between(F.col("_resume"), last_end))
        ),
    )
    anchor_row = F.when(
        ts == F.col("_t0"),
        F.when(has_next, row(ts, F.col("_next_break"), seconds_between(ts, F.col("_next_break")))).otherwise(
            row(F.lit(None), F.lit(None), F.lit(None))
        ),
    )
    marked = (
        j.select(
            restore(F.col("_sk")).alias("season_id"),
            restore(F.col("_gk")).alias("game_id"),
            "user_id",
            F.explode(F.filter(F.array(anchor_row, break_row), lambda r: r.isNotNull())).alias("_row"),
        )
        .select(*K, "_row.*")
    )
    return marked.unionByName(untimed)


def order_sessions(sessions: DataFrame) -> DataFrame:
    """The stored order of a session table: key columns, then start, NULLs last."""
    return sessions.orderBy(*[F.col(c).asc_nulls_last() for c in (*K, "session_start")])


def next_event_gap(events: DataFrame, bucket_seconds: int = DEFAULT_BUCKET_SECONDS) -> DataFrame:
    """Per distinct (K, time, message type): whole seconds to the key's next strictly later time.

    NULL for the last time of a key, and for keys with a NULL season or game, which the
    classic session definition never pairs. Tied times share one next time.
    """
    lay = with_layout(_timeline_rows(events, TS, "message_type_id"), TS, bucket_seconds)
    later = in_bucket(F.col("_us").desc()).rangeBetween(Window.unboundedPreceding, -1)
    lay = lay.withColumn("_next_in", F.min(TS).over(later))
    summary = (
        lay.groupBy(*PART_COLS)
        .agg(F.min(TS).alias("_bmin"))
        .withColumn("_nmin", F.lead("_bmin").over(across_buckets(F.col("_tb"))))
        .select(*PART_COLS, "_nmin")
    )
    nxt = F.coalesce(F.col("_next_in"), F.col("_nmin"))
    keyed = F.col("season_id").isNotNull() & F.col("game_id").isNotNull()
    return attach_summary(lay, summary).select(
        *K,
        TS,
        "message_type_id",
        F.when(keyed, seconds_between(F.col(TS), nxt)).cast("long").alias("gap_seconds"),
    )


def first_event_per_key(events: DataFrame) -> DataFrame:
    """First event time and number of distinct events of each timeline K.

    Counting distinct ids runs as a two-level aggregation on (K, event_id), so one busy
    viewer is spread over many tasks.
    """
    return (
        events.filter(F.col("user_id").isNotNull())
        .groupBy(*K)
        .agg(F.min(TS).alias("first_event_at"), F.count_distinct("event_id").alias("events"))
    )


def assign_to_sessions(items: DataFrame, sessions: DataFrame, ts_col: str,
                       bucket_seconds: int = DEFAULT_BUCKET_SECONDS) -> DataFrame:
    """Add to each item the ``session_start`` of the session of its timeline that holds it.

    ``items`` carry the timeline key and a time ``ts_col``; ``sessions`` carry the key and
    ``session_start``. The session of an instant is the one with the latest start at or
    before it, so session starts and items are merged into one timeline and that start is
    carried forward: a running maximum inside each (K, bucket) plus the latest start of
    earlier buckets from the summary. This replaces an interval join. Items before the first
    session of their key get NULL.
    """
    starts = sessions.select(*K, F.col("session_start").alias("_t"), F.lit(True).alias("_is_start"))
    marked = items.withColumn("_t", F.col(ts_col)).withColumn("_is_start", F.lit(False))
    both = marked.unionByName(starts, allowMissingColumns=True)
    lay = with_layout(both, "_t", bucket_seconds)
    start_time = F.when(F.col("_is_start"), F.col("_t"))
    lay = lay.withColumn(
        "_run", F.max(start_time).over(in_bucket(F.col("_us")).rangeBetween(Window.unboundedPreceding, Window.currentRow))
    )
    summary = (
        lay.groupBy(*PART_COLS)
        .agg(F.max(start_time).alias("_bstart"))
        .withColumn("_carried", F.max("_bstart").over(across_buckets(F.col("_tb")).rowsBetween(Window.unboundedPreceding, -1)))
        .select(*PART_COLS, "_carried")
    )
    return (
        attach_summary(lay, summary)
        .filter(~F.col("_is_start"))
        .withColumn("session_start", F.coalesce(F.col("_run"), F.col("_carried")))
        .drop("_t", "_is_start", "_run", "_carried", "_sk", "_gk", "_tb", "_us")
    )
