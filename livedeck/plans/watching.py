"""Reports on how long viewers watch, and on distant events within a session."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from livedeck.operators.audits import dealt
from livedeck.operators.sessions import SESSION_GAP_SECONDS, K, corrected_sessions
from livedeck.plans.models import VIEWING_SESSIONS_CORRECTED_SQL
from livedeck.sources.tables import events

#: Seconds of a timeline that one task counts at a time.
COUNT_BUCKET_SECONDS = 3600


def cut_at_midnight(sessions: DataFrame) -> DataFrame:
    """Sessions once per UTC date that they touch, as ``activity_date``, with their ``seconds`` on it.

    The seconds of a session's dates add up to its duration.
    """
    dates = F.sequence(F.to_date("session_start"), F.to_date("session_end"))
    day = F.col("activity_date").cast("timestamp")
    seconds = F.unix_seconds(F.least("session_end", day + F.expr("INTERVAL 1 DAY"))) - F.unix_seconds(F.greatest("session_start", day))
    return sessions.withColumn("activity_date", F.explode(dates)).withColumn("seconds", seconds)


def daily_watch_time(spark: SparkSession, root: str) -> DataFrame:
    """Viewers and seconds watched per game and UTC date, with sessions cut at midnight."""
    return cut_at_midnight(corrected_sessions(events(spark, root))).groupBy("game_id", "activity_date").agg(
        F.count_distinct("user_id").alias("viewers"), F.sum("seconds").alias("watch_seconds"))


DAILY_WATCH_TIME_SQL = f"""
WITH days AS (
  SELECT *, CAST(unnest(generate_series(date_trunc('day', session_start), session_end, INTERVAL 1 DAY)) AS DATE) AS day
  FROM ({VIEWING_SESSIONS_CORRECTED_SQL}))
SELECT game_id, day AS activity_date, COUNT(DISTINCT user_id) AS viewers,
       CAST(SUM(epoch_us(least(session_end, CAST(day + 1 AS TIMESTAMPTZ))) // 1000000
                - epoch_us(greatest(session_start, CAST(day AS TIMESTAMPTZ))) // 1000000) AS BIGINT) AS watch_seconds
FROM days GROUP BY 1, 2
"""


def hour_of(second: Column) -> Column:
    return F.floor(second / COUNT_BUCKET_SECONDS)


def by_hour(rows: DataFrame, keys: list[str]) -> DataFrame:
    """``rows`` with the ``hour`` of their ``second``, dealt by their keys and hour."""
    return dealt(rows.withColumn("hour", hour_of(F.col("second"))), *keys, "hour")


def running_total(rows: DataFrame, keys: list[str], value: str) -> DataFrame:
    """``rows`` with ``total``: the sum of ``value`` over the rows of their keys up to their ``second``.

    Each row has a second of its own, and its ``hour``. Sums run within an hour, and the sums of
    earlier hours are added from one row per hour, so a long timeline is many tasks' work.
    """
    hours = rows.groupBy(*keys, "hour").agg(F.sum(value).alias("in_hour")).select(
        *keys, "hour", (F.sum("in_hour").over(Window.partitionBy(*keys).orderBy("hour")) - F.col("in_hour")).alias("earlier"))
    within = F.sum(value).over(Window.partitionBy(*keys, "hour").orderBy("second"))
    return rows.withColumn("within", within).join(hours, [*keys, "hour"]).withColumn(
        "total", F.col("within") + F.col("earlier")).drop("hour", "within", "earlier")


def distant_event_pairs(spark: SparkSession, root: str) -> DataFrame:
    """Per timeline, the pairs of events over 30 minutes apart after the start of its last session.

    Timelines without a season or game are left out. No events are paired: each event is also
    entered at the first second that lies far enough behind it, and a running count of those entries
    tells how many partners an event has.
    """
    log = events(spark, root).dropna(subset=K)
    last = corrected_sessions(log).groupBy(*K).agg(F.max(F.struct("session_start", "session_end")).alias("last"))
    # Sessions have no long gaps, so the last one has about as many hours as there are hours with events in it.
    start, end = (hour_of(F.unix_seconds(f"last.session_{c}")) for c in ("start", "end"))
    hours = last.select(*K, F.col("last.session_start").alias("last_start"), F.explode(F.sequence(start, end)).alias("hour"))
    timed = log.where("timestamp_utc IS NOT NULL").select(*K, "event_id", "timestamp_utc", F.unix_seconds("timestamp_utc").alias("second"))
    tail = by_hour(timed, K).distinct().join(hours, [*K, "hour"]).where("timestamp_utc > last_start").groupBy(
        *K, "hour", "second").agg(F.count("*").alias("now")).drop("hour")
    entries = tail.withColumn("second", F.col("second") + SESSION_GAP_SECONDS + 1).withColumnRenamed("now", "distant")
    seconds = by_hour(tail.unionByName(entries, allowMissingColumns=True), K).groupBy(*K, "hour", "second").agg(
        *[F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in ("now", "distant")])
    return running_total(seconds, K, "distant").groupBy(*K).agg(
        F.sum("now").alias("tail_events"), F.sum(F.col("now") * F.col("total")).alias("distant_pairs"))


DISTANT_EVENT_PAIRS_SQL = f"""
WITH last AS (
  SELECT season_id, game_id, user_id, MAX(session_start) AS last_start FROM ({VIEWING_SESSIONS_CORRECTED_SQL})
  WHERE season_id IS NOT NULL AND game_id IS NOT NULL GROUP BY ALL),
tail AS (
  SELECT DISTINCT season_id, game_id, user_id, event_id, epoch_us(timestamp_utc) // 1000000 AS s
  FROM game_events JOIN last USING (season_id, game_id, user_id) WHERE timestamp_utc > last_start),
pairs AS (
  SELECT season_id, game_id, user_id, COUNT(*) AS n FROM tail a JOIN tail b USING (season_id, game_id, user_id)
  WHERE a.s - b.s > 1800 GROUP BY ALL)
SELECT season_id, game_id, user_id, COUNT(*) AS tail_events, coalesce(any_value(n), 0) AS distant_pairs
FROM tail LEFT JOIN pairs USING (season_id, game_id, user_id) GROUP BY ALL
"""


def parallel_watch_time(spark: SparkSession, root: str) -> DataFrame:
    """Per viewer, the seconds watched with simultaneous sessions counted once, and how many ran at once.

    Sessions of all games are taken together. Every second in which sessions start or end changes
    their number; the watched time follows from the seconds at which it leaves or reaches zero.
    """
    sessions = corrected_sessions(events(spark, root))
    total = sessions.groupBy("user_id").agg(F.sum("duration_seconds").alias("session_seconds"))
    turns = F.explode(F.array(*[F.struct(F.unix_seconds(c).alias("second"), F.lit(n).alias("change"))
                                for c, n in (("session_start", 1), ("session_end", -1))]))
    changed = sessions.where("duration_seconds > 0").select("user_id", turns.alias("turn")).select("user_id", "turn.*")
    changes = by_hour(changed, ["user_id"]).groupBy("user_id", "hour", "second").agg(F.sum("change").alias("change"))
    running = running_total(changes, ["user_id"], "change")

    def seconds_with(least: int) -> F.Column:
        before, now = F.col("total") - F.col("change") >= least, F.col("total") >= least
        return F.sum(F.col("second") * (before.cast("long") - now.cast("long")))

    covered = running.groupBy("user_id").agg(
        seconds_with(1).alias("watched_seconds"), seconds_with(2).alias("parallel_seconds"), F.max("total").alias("most_parallel"))
    return total.join(covered, "user_id", "left").select("user_id", "session_seconds", *[
        F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in ("watched_seconds", "parallel_seconds", "most_parallel")])


PARALLEL_WATCH_TIME_SQL = f"""
WITH s AS (SELECT user_id, duration_seconds, epoch_us(session_start) // 1000000 AS a, epoch_us(session_end) // 1000000 AS b
           FROM ({VIEWING_SESSIONS_CORRECTED_SQL})),
points AS (SELECT user_id, a AS p FROM s UNION SELECT user_id, b FROM s),
pieces AS (SELECT user_id, p, LEAD(p) OVER (PARTITION BY user_id ORDER BY p) AS q FROM points),
covered AS (SELECT pieces.user_id, q - p AS length, COUNT(*) AS n FROM pieces JOIN s
            ON s.user_id = pieces.user_id AND a <= p AND b >= q GROUP BY pieces.user_id, p, q),
total AS (SELECT user_id, CAST(SUM(duration_seconds) AS BIGINT) AS session_seconds FROM s GROUP BY 1)
SELECT user_id, any_value(session_seconds) AS session_seconds, CAST(coalesce(SUM(length), 0) AS BIGINT) AS watched_seconds,
       CAST(coalesce(SUM(length) FILTER (n > 1), 0) AS BIGINT) AS parallel_seconds, coalesce(MAX(n), 0) AS most_parallel
FROM total LEFT JOIN covered USING (user_id) GROUP BY 1
"""
