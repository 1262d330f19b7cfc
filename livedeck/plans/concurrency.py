"""Peak number of viewers watching a game at the same moment, per game and UTC day."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from livedeck.functions.timefn import MICROS_PER_SECOND
from livedeck.operators import sessions as session_ops
from livedeck.operators import timeline
from livedeck.plans.models import VIEWING_SESSIONS_CORRECTED_SQL
from livedeck.sources.tables import events

MICROS_PER_DAY = 86_400 * MICROS_PER_SECOND
# Width of the time slices a day's sweep is split into, so one busy game-day is many tasks.
SWEEP_SLICE_MICROS = 3_600 * MICROS_PER_SECOND


def watch_intervals(sessions: DataFrame, slice_micros: int = SWEEP_SLICE_MICROS) -> DataFrame:
    """Per (game_id, user_id), the union of the viewer's session intervals as disjoint intervals.

    A viewer counts once however many of their sessions (of any season) cover an instant,
    so overlapping or touching closed intervals of one viewer and game are merged: an
    interval opens a new group when it starts after every earlier interval has ended.

    Intervals are laid out by (game, viewer, slice of their start) so one viewer's sessions
    spread over many tasks. Two carries cross slice edges through small per-slice
    summaries: the latest end of earlier slices (to find group starts) and the latest group
    start of earlier slices (to label each interval with its group).
    """
    spark = sessions.sparkSession
    n = int(spark.conf.get("spark.sql.shuffle.partitions"))
    part = ["_g", "user_id", "_tb"]
    key = ["_g", "user_id"]
    iv = sessions.select(
        "game_id", "user_id",
        F.unix_micros("session_start").alias("s"), F.unix_micros("session_end").alias("e"),
    ).withColumn("_g", timeline.surrogate(F.col("game_id"))).withColumn("_tb", F.floor(F.col("s") / slice_micros))
    iv = timeline.materialize_bucketed(iv.repartition(n, *part), part, n)

    ordered = Window.partitionBy(*part).orderBy("s", "e")
    earlier_slices = Window.partitionBy(*key).orderBy("_tb").rowsBetween(Window.unboundedPreceding, -1)
    ends = iv.groupBy(*part).agg(F.max("e").alias("_bmax")).withColumn(
        "_carried_end", F.max("_bmax").over(earlier_slices)
    ).select(*part, "_carried_end")
    prior_end = F.greatest(
        F.max("e").over(ordered.rowsBetween(Window.unboundedPreceding, -1)), F.col("_carried_end")
    )
    flagged = iv.join(ends, part).withColumn(
        "_gstart", F.when(prior_end.isNull() | (F.col("s") > prior_end), F.col("s"))
    )
    starts = flagged.groupBy(*part).agg(F.max("_gstart").alias("_bstart")).withColumn(
        "_carried_start", F.max("_bstart").over(earlier_slices)
    ).select(*part, "_carried_start")
    group_start = F.coalesce(
        F.max("_gstart").over(ordered.rowsBetween(Window.unboundedPreceding, 0)), F.col("_carried_start")
    )
    return (
        flagged.join(starts, part)
        .withColumn("_group", group_start)
        .groupBy("game_id", "user_id", "_group")
        .agg(F.min("s").alias("start_us"), F.max("e").alias("end_us"))
        .select("game_id", "user_id", "start_us", "end_us")
    )


def peak_concurrency(intervals: DataFrame) -> DataFrame:
    """Per game and UTC day, the largest number of intervals covering one instant of that day.

    Intervals are closed and, per viewer, disjoint. Each is clipped to every UTC day it
    touches. A sweep then adds +1 at a clipped start and -1 just after a clipped end, so
    the count at an instant is the running sum of the deltas up to it. The running sum is
    computed per hour slice with the total of earlier slices of the day carried in from a
    small per-slice summary, and the peak is the largest running sum.
    """
    day_index = F.sequence(
        F.floor(F.col("start_us") / MICROS_PER_DAY), F.floor(F.col("end_us") / MICROS_PER_DAY)
    )
    per_day = intervals.select("game_id", "start_us", "end_us", F.explode(day_index).alias("_day"))
    day_start = F.col("_day") * MICROS_PER_DAY
    clipped = per_day.select(
        "game_id", "_day",
        F.greatest(F.col("start_us"), day_start).alias("s"),
        F.least(F.col("end_us"), day_start + MICROS_PER_DAY - 1).alias("e"),
    )
    deltas = clipped.select("game_id", "_day", F.col("s").alias("t"), F.lit(1).alias("d")).unionByName(
        clipped.select("game_id", "_day", (F.col("e") + 1).alias("t"), F.lit(-1).alias("d"))
    )
    # Sum the deltas of each instant first, so equal instants are applied together.
    deltas = deltas.groupBy("game_id", "_day", "t").agg(F.sum("d").alias("d")).withColumn(
        "_slice", F.floor(F.col("t") / SWEEP_SLICE_MICROS)
    )
    part = ["game_id", "_day", "_slice"]
    deltas = deltas.repartition(*part)
    local = deltas.withColumn(
        "_run", F.sum("d").over(Window.partitionBy(*part).orderBy("t").rowsBetween(Window.unboundedPreceding, 0))
    )
    slices = (
        local.groupBy(*part)
        .agg(F.sum("d").alias("_slice_sum"), F.max("_run").alias("_slice_peak"))
        .withColumn(
            "_carried",
            F.coalesce(
                F.sum("_slice_sum").over(
                    Window.partitionBy("game_id", "_day").orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)
                ),
                F.lit(0),
            ),
        )
    )
    return (
        slices.groupBy("game_id", "_day")
        .agg(F.max(F.col("_carried") + F.col("_slice_peak")).cast("long").alias("peak_viewers"))
        .select("game_id", F.date_from_unix_date(F.col("_day").cast("int")).alias("activity_date"), "peak_viewers")
    )


def peak_concurrent_viewers(spark: SparkSession, root: str) -> DataFrame:
    """Peak viewers watching the same game at one instant, per game and UTC day, from corrected sessions."""
    sessions = session_ops.corrected_sessions(events(spark, root))
    return peak_concurrency(watch_intervals(sessions))


PEAK_CONCURRENT_VIEWERS_SQL = f"""
WITH s AS ({VIEWING_SESSIONS_CORRECTED_SQL}),
iv AS (SELECT game_id, user_id, session_start AS a, session_end AS b FROM s),
d AS (SELECT game_id, user_id, a, b,
             unnest(generate_series(CAST(timezone('UTC', a) AS DATE), CAST(timezone('UTC', b) AS DATE), INTERVAL 1 DAY)) AS day
      FROM iv),
c AS (SELECT DISTINCT game_id, CAST(day AS DATE) AS activity_date,
             greatest(a, timezone('UTC', day)) AS t FROM d)
SELECT c.game_id, c.activity_date, MAX(n) AS peak_viewers FROM (
  SELECT c.game_id, c.activity_date, c.t,
         (SELECT COUNT(DISTINCT iv.user_id) FROM iv
          WHERE iv.game_id IS NOT DISTINCT FROM c.game_id AND iv.a <= c.t AND iv.b >= c.t) AS n
  FROM c) c
GROUP BY 1, 2
"""
