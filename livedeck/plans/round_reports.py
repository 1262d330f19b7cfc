"""Reports built on the round table and the corrected session table.

Rounds are aggregated once per round (by end id, since a round's end event is its own) and
never per pick row unless a report counts picks. Sessions come from the corrected session
job. Every report is an aggregation over those models, so it inherits their skew-proof
layout.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from livedeck import TIMELINE_KEY
from livedeck.functions.timefn import utc_date
from livedeck.operators import rounds as rounds_ops
from livedeck.operators import sessions as session_ops
from livedeck.plans.models import ROUNDS_SQL, VIEWING_SESSIONS_CORRECTED_SQL, VIEWING_SESSIONS_SQL, DEAL_ROUND_END_SQL
from livedeck.sources.tables import events

K = list(TIMELINE_KEY)


def _round_rows(spark: SparkSession, root: str) -> DataFrame:
    return rounds_ops.rounds(events(spark, root))


def _per_round(rows: DataFrame) -> DataFrame:
    """One row per round: its end id, key, times, duration, reshuffles and pick count."""
    return rows.groupBy("end_event_id").agg(
        F.first("start_event_id").alias("start_event_id"),
        F.first("season_id").alias("season_id"),
        F.first("game_id").alias("game_id"),
        F.first("user_id").alias("user_id"),
        F.first("round_start").alias("round_start"),
        F.first("duration_seconds").alias("duration_seconds"),
        F.first("reshuffle_count").alias("reshuffle_count"),
        F.count("picked_card_id").alias("picks"),
    )


def _with_outcome_type(spark: SparkSession, root: str, per_round: DataFrame) -> DataFrame:
    """Attach the message type of each round's end event."""
    ends = (
        events(spark, root)
        .filter(F.col("message_type_id").between(2, 6))
        .select(F.col("event_id").alias("end_event_id"), F.col("message_type_id").alias("outcome_type_id"))
        .dropDuplicates()
    )
    return per_round.join(ends, "end_event_id")


_ROUNDS_CTE = f"rr AS ({ROUNDS_SQL})"
_ROUND_TYPES_CTE = f"""{_ROUNDS_CTE},
pr AS (SELECT end_event_id, ANY_VALUE(season_id) AS season_id, ANY_VALUE(game_id) AS game_id,
              ANY_VALUE(duration_seconds) AS duration_seconds, ANY_VALUE(reshuffle_count) AS reshuffle_count,
              COUNT(picked_card_id) AS picks
       FROM rr GROUP BY end_event_id),
prt AS (SELECT pr.*, e.message_type_id AS outcome_type_id FROM pr
        JOIN (SELECT DISTINCT event_id, message_type_id FROM game_events WHERE message_type_id BETWEEN 2 AND 6) e
          ON e.event_id = pr.end_event_id)"""


def round_outcome_counts(spark: SparkSession, root: str) -> DataFrame:
    """Finished rounds by outcome type per season and game, and how many had a pick."""
    per_round = _with_outcome_type(spark, root, _per_round(_round_rows(spark, root)))
    return per_round.groupBy("season_id", "game_id", "outcome_type_id").agg(
        F.count(F.lit(1)).alias("rounds"), F.count_if(F.col("picks") > 0).alias("rounds_with_pick")
    )


ROUND_OUTCOME_COUNTS_SQL = f"""
WITH {_ROUND_TYPES_CTE}
SELECT season_id, game_id, outcome_type_id, COUNT(*) AS rounds, COUNT(*) FILTER (WHERE picks > 0) AS rounds_with_pick
FROM prt GROUP BY 1, 2, 3
"""


def round_duration_by_outcome(spark: SparkSession, root: str) -> DataFrame:
    """Round length statistics by outcome type across all games."""
    per_round = _with_outcome_type(spark, root, _per_round(_round_rows(spark, root)))
    return per_round.groupBy("outcome_type_id").agg(
        F.count(F.lit(1)).alias("rounds"),
        F.min("duration_seconds").alias("min_duration_seconds"),
        F.max("duration_seconds").alias("max_duration_seconds"),
        F.avg("duration_seconds").alias("avg_duration_seconds"),
    )


ROUND_DURATION_BY_OUTCOME_SQL = f"""
WITH {_ROUND_TYPES_CTE}
SELECT outcome_type_id, COUNT(*) AS rounds, MIN(duration_seconds) AS min_duration_seconds,
       MAX(duration_seconds) AS max_duration_seconds, AVG(duration_seconds) AS avg_duration_seconds
FROM prt GROUP BY 1
"""


def pick_win_rate_by_card(spark: SparkSession, root: str) -> DataFrame:
    """Per picked card: rounds it was picked in that were won or lost, and the win rate."""
    rows = _round_rows(spark, root).filter(F.col("picked_card_id").isNotNull())
    ends = (
        events(spark, root)
        .filter(F.col("message_type_id").between(2, 6))
        .select(F.col("event_id").alias("end_event_id"), F.col("message_type_id").alias("_type"))
        .dropDuplicates()
    )
    pairs = rows.select("start_event_id", "end_event_id", "picked_card_id").dropDuplicates().join(ends, "end_event_id")
    won = F.col("_type").isin(*rounds_ops.WON)
    lost = F.col("_type").isin(*rounds_ops.LOST)
    return (
        pairs.groupBy("picked_card_id")
        .agg(F.count_if(won).alias("rounds_won"), F.count_if(lost).alias("rounds_lost"))
        .filter((F.col("rounds_won") + F.col("rounds_lost")) > 0)
        .withColumn("win_rate", F.col("rounds_won") / (F.col("rounds_won") + F.col("rounds_lost")))
    )


PICK_WIN_RATE_BY_CARD_SQL = f"""
WITH {_ROUNDS_CTE},
p AS (SELECT DISTINCT rr.start_event_id, rr.picked_card_id, e.message_type_id AS t FROM rr
      JOIN (SELECT DISTINCT event_id, message_type_id FROM game_events WHERE message_type_id BETWEEN 2 AND 6) e
        ON e.event_id = rr.end_event_id
      WHERE rr.picked_card_id IS NOT NULL),
c AS (SELECT picked_card_id, COUNT(*) FILTER (WHERE t IN (2, 4)) AS rounds_won,
             COUNT(*) FILTER (WHERE t IN (3, 5)) AS rounds_lost FROM p GROUP BY 1)
SELECT *, rounds_won / (rounds_won + rounds_lost) AS win_rate FROM c WHERE rounds_won + rounds_lost > 0
"""


def reshuffle_rate_by_season(spark: SparkSession, root: str) -> DataFrame:
    """Share of rounds with a reshuffle, and mean reshuffles per round, per season and game."""
    per_round = _per_round(_round_rows(spark, root))
    return per_round.groupBy("season_id", "game_id").agg(
        F.count(F.lit(1)).alias("rounds"),
        F.count_if(F.col("reshuffle_count") > 0).alias("rounds_with_reshuffle"),
        (F.sum("reshuffle_count") / F.count(F.lit(1))).alias("avg_reshuffles"),
    )


RESHUFFLE_RATE_BY_SEASON_SQL = f"""
WITH {_ROUND_TYPES_CTE}
SELECT season_id, game_id, COUNT(*) AS rounds, COUNT(*) FILTER (WHERE reshuffle_count > 0) AS rounds_with_reshuffle,
       SUM(reshuffle_count) / COUNT(*) AS avg_reshuffles
FROM pr GROUP BY 1, 2
"""


def round_funnel(spark: SparkSession, root: str) -> DataFrame:
    """Deals, finished deals, rounds, rounds with a pick and rounds won, per season and game."""
    ev = events(spark, root)
    deals = rounds_ops.deal_round_end(ev).groupBy("season_id", "game_id").agg(
        F.count(F.lit(1)).alias("deals"), F.count("end_event_id").alias("finished_deals")
    )
    per_round = _with_outcome_type(spark, root, _per_round(rounds_ops.rounds(ev)))
    rounds = per_round.groupBy("season_id", "game_id").agg(
        F.count(F.lit(1)).alias("rounds"),
        F.count_if(F.col("picks") > 0).alias("rounds_with_pick"),
        F.count_if(F.col("outcome_type_id").isin(*rounds_ops.WON)).alias("rounds_won"),
    )
    zero = F.lit(0).cast("long")
    return deals.join(rounds, ["season_id", "game_id"], "left").select(
        "season_id", "game_id", "deals", "finished_deals",
        F.coalesce("rounds", zero).alias("rounds"),
        F.coalesce("rounds_with_pick", zero).alias("rounds_with_pick"),
        F.coalesce("rounds_won", zero).alias("rounds_won"),
    )


ROUND_FUNNEL_SQL = f"""
WITH {_ROUND_TYPES_CTE},
de AS ({DEAL_ROUND_END_SQL}),
d AS (SELECT season_id, game_id, COUNT(*) AS deals, COUNT(end_event_id) AS finished_deals FROM de GROUP BY 1, 2),
r AS (SELECT season_id, game_id, COUNT(*) AS rounds, COUNT(*) FILTER (WHERE picks > 0) AS rounds_with_pick,
             COUNT(*) FILTER (WHERE outcome_type_id IN (2, 4)) AS rounds_won FROM prt GROUP BY 1, 2)
SELECT d.season_id, d.game_id, d.deals, d.finished_deals, COALESCE(r.rounds, 0) AS rounds,
       COALESCE(r.rounds_with_pick, 0) AS rounds_with_pick, COALESCE(r.rounds_won, 0) AS rounds_won
FROM d LEFT JOIN r USING (season_id, game_id)
"""


def abandoned_deal_rate_daily(spark: SparkSession, root: str) -> DataFrame:
    """Per game and UTC day of the deal: deals, deals never finished, and their share."""
    return (
        rounds_ops.deal_round_end(events(spark, root))
        .groupBy("game_id", utc_date(F.col("timestamp_utc")).alias("activity_date"))
        .agg(F.count(F.lit(1)).alias("deals"), F.count_if(F.col("end_event_id").isNull()).alias("unfinished_deals"))
        .withColumn("unfinished_share", F.col("unfinished_deals") / F.col("deals"))
    )


ABANDONED_DEAL_RATE_DAILY_SQL = f"""
WITH de AS ({DEAL_ROUND_END_SQL})
SELECT game_id, CAST(timezone('UTC', timestamp_utc) AS DATE) AS activity_date, COUNT(*) AS deals,
       COUNT(*) FILTER (WHERE end_event_id IS NULL) AS unfinished_deals,
       COUNT(*) FILTER (WHERE end_event_id IS NULL) / COUNT(*) AS unfinished_share
FROM de GROUP BY 1, 2
"""


# ---------------------------------------------------------------------------------------
# Sessions

def _sessions(spark: SparkSession, root: str) -> DataFrame:
    return session_ops.corrected_sessions(events(spark, root))


def session_stats_by_season(spark: SparkSession, root: str) -> DataFrame:
    """Sessions, viewers and session lengths per season and game."""
    return (
        _sessions(spark, root)
        .groupBy("season_id", "game_id")
        .agg(
            F.count(F.lit(1)).alias("sessions"),
            F.count_distinct("user_id").alias("viewers"),
            F.sum("duration_seconds").cast("long").alias("total_duration_seconds"),
        )
        .withColumn("avg_duration_seconds", F.col("total_duration_seconds") / F.col("sessions"))
    )


_SESSIONS_CTE = f"s AS ({VIEWING_SESSIONS_CORRECTED_SQL})"

SESSION_STATS_BY_SEASON_SQL = f"""
WITH {_SESSIONS_CTE}
SELECT season_id, game_id, COUNT(*) AS sessions, COUNT(DISTINCT user_id) AS viewers,
       CAST(SUM(duration_seconds) AS BIGINT) AS total_duration_seconds,
       SUM(duration_seconds) / COUNT(*) AS avg_duration_seconds
FROM s GROUP BY 1, 2
"""

# Lower bounds, in seconds, of the session length histogram's buckets.
SESSION_LENGTH_BUCKETS = [0, 1, 60, 300, 900, 1800, 3600, 7200]


def session_length_histogram(spark: SparkSession, root: str) -> DataFrame:
    """Corrected sessions per length bucket; all eight buckets appear, empty ones with 0."""
    sessions = _sessions(spark, root)
    bucket = F.lit(None).cast("long")
    for lower in SESSION_LENGTH_BUCKETS:
        bucket = F.when(F.col("duration_seconds") >= lower, F.lit(lower).cast("long")).otherwise(bucket)
    counts = sessions.groupBy(bucket.alias("bucket_lower_seconds")).agg(F.count(F.lit(1)).alias("sessions"))
    bounds = spark.createDataFrame([(b,) for b in SESSION_LENGTH_BUCKETS], "bucket_lower_seconds bigint")
    return bounds.join(counts, "bucket_lower_seconds", "left").select(
        "bucket_lower_seconds", F.coalesce("sessions", F.lit(0).cast("long")).alias("sessions")
    )


SESSION_LENGTH_HISTOGRAM_SQL = f"""
WITH {_SESSIONS_CTE},
b AS (SELECT CAST(unnest([0, 1, 60, 300, 900, 1800, 3600, 7200]) AS BIGINT) AS bucket_lower_seconds)
SELECT b.bucket_lower_seconds, COUNT(s.duration_seconds) AS sessions FROM b LEFT JOIN s
  ON s.duration_seconds >= b.bucket_lower_seconds
 AND s.duration_seconds < COALESCE((SELECT MIN(x.bucket_lower_seconds) FROM b x WHERE x.bucket_lower_seconds > b.bucket_lower_seconds), 9223372036854775807)
GROUP BY 1
"""


def sessions_reference_vs_corrected_diff(spark: SparkSession, root: str) -> DataFrame:
    """Per timeline, row counts of the classic and the corrected session tables."""
    ev = events(spark, root)
    ref = session_ops.reference_sessions(ev).groupBy(*K).agg(
        F.count(F.lit(1)).alias("reference_rows"),
        F.count_if(F.col("session_start").isNull()).alias("null_rows"),
        F.count_if(F.col("session_start") > F.col("session_end")).alias("inverted_rows"),
    )
    fixed = session_ops.corrected_sessions(ev).groupBy(*K).agg(F.count(F.lit(1)).alias("corrected_rows"))
    fixed = fixed.select(*[F.col(c).alias(f"_c_{c}") for c in K], "corrected_rows")
    zero = F.lit(0).cast("long")
    joined = ref.join(fixed, [F.col(c).eqNullSafe(F.col(f"_c_{c}")) for c in K], "full")
    return joined.select(
        *[F.coalesce(F.col(c), F.col(f"_c_{c}")).alias(c) for c in K],
        F.coalesce("reference_rows", zero).alias("reference_rows"),
        F.coalesce("corrected_rows", zero).alias("corrected_rows"),
        F.coalesce("null_rows", zero).alias("null_rows"),
        F.coalesce("inverted_rows", zero).alias("inverted_rows"),
    )


SESSIONS_REFERENCE_VS_CORRECTED_DIFF_SQL = f"""
WITH r AS ({VIEWING_SESSIONS_SQL}), {_SESSIONS_CTE},
rc AS (SELECT season_id, game_id, user_id, COUNT(*) AS reference_rows,
              COUNT(*) FILTER (WHERE session_start IS NULL) AS null_rows,
              COUNT(*) FILTER (WHERE session_start > session_end) AS inverted_rows FROM r GROUP BY 1, 2, 3),
sc AS (SELECT season_id, game_id, user_id, COUNT(*) AS corrected_rows FROM s GROUP BY 1, 2, 3)
SELECT COALESCE(rc.season_id, sc.season_id) AS season_id, COALESCE(rc.game_id, sc.game_id) AS game_id,
       COALESCE(rc.user_id, sc.user_id) AS user_id, COALESCE(reference_rows, 0) AS reference_rows,
       COALESCE(corrected_rows, 0) AS corrected_rows, COALESCE(null_rows, 0) AS null_rows,
       COALESCE(inverted_rows, 0) AS inverted_rows
FROM rc FULL JOIN sc ON rc.season_id IS NOT DISTINCT FROM sc.season_id AND rc.game_id IS NOT DISTINCT FROM sc.game_id
                     AND rc.user_id = sc.user_id
"""


def session_round_counts(spark: SparkSession, root: str) -> DataFrame:
    """Rounds and picks per corrected session; a round belongs to the session holding its start.

    A round start is an event time of its timeline, so it lies inside exactly one session.
    The round rows carry the start time; sessions and rounds meet in an equi-join on the
    timeline and the session start found for each round through ``assign_to_sessions``.
    """
    ev = events(spark, root)
    sessions = session_ops.corrected_sessions(ev)
    rows = rounds_ops.rounds(ev)
    per_round = rows.groupBy("start_event_id").agg(
        F.first("season_id").alias("season_id"), F.first("game_id").alias("game_id"),
        F.first("user_id").alias("user_id"), F.first("round_start").alias("round_start"),
        F.count("picked_card_id").alias("picks"),
    )
    located = session_ops.assign_to_sessions(per_round, sessions, "round_start")
    counts = located.groupBy(*K, "session_start").agg(
        F.count(F.lit(1)).alias("rounds"), F.sum("picks").cast("long").alias("picks")
    )
    zero = F.lit(0).cast("long")
    return sessions.select(*K, "session_start").join(counts, [*K, "session_start"], "left").select(
        *K, "session_start", F.coalesce("rounds", zero).alias("rounds"), F.coalesce("picks", zero).alias("picks")
    )


SESSION_ROUND_COUNTS_SQL = f"""
WITH {_SESSIONS_CTE}, {_ROUNDS_CTE},
pr AS (SELECT start_event_id, ANY_VALUE(season_id) AS season_id, ANY_VALUE(game_id) AS game_id,
              ANY_VALUE(user_id) AS user_id, ANY_VALUE(round_start) AS round_start, COUNT(picked_card_id) AS picks
       FROM rr GROUP BY 1)
SELECT s.season_id, s.game_id, s.user_id, s.session_start, COUNT(pr.start_event_id) AS rounds,
       CAST(COALESCE(SUM(pr.picks), 0) AS BIGINT) AS picks
FROM s LEFT JOIN pr ON pr.season_id = s.season_id AND pr.game_id = s.game_id AND pr.user_id = s.user_id
                   AND pr.round_start BETWEEN s.session_start AND s.session_end
GROUP BY 1, 2, 3, 4
"""


# Lower bounds, in seconds, of the idle-gap histogram: 1 s, 1 min, 5 min, 15 min, 30 min,
# 1 h, 6 h and 1 day.
GAP_BUCKETS = [0, 1, 60, 300, 900, 1800, 3600, 21600, 86400]


def session_gap_distribution(spark: SparkSession, root: str) -> DataFrame:
    """Idle gaps between consecutive distinct event times of each timeline, per game and gap bucket.

    Only timelines with a season and a game are used, as in the session model. The share of
    gaps around the 30-minute bucket shows how sensitive session counts are to that rule.
    Returns game_id, gap_lower_seconds and gaps (the number of gaps in the bucket).
    """
    gaps = (
        session_ops.next_event_gap(events(spark, root))
        .filter(F.col("gap_seconds").isNotNull())
        .select(*K, "timestamp_utc", "gap_seconds")
        .dropDuplicates([*K, "timestamp_utc"])
    )
    bucket = F.lit(None).cast("long")
    for lower in GAP_BUCKETS:
        bucket = F.when(F.col("gap_seconds") >= lower, F.lit(lower).cast("long")).otherwise(bucket)
    return gaps.groupBy("game_id", bucket.alias("gap_lower_seconds")).agg(F.count(F.lit(1)).alias("gaps"))


SESSION_GAP_DISTRIBUTION_SQL = """
WITH t AS (SELECT DISTINCT season_id, game_id, user_id, timestamp_utc FROM game_events
           WHERE user_id IS NOT NULL AND season_id IS NOT NULL AND game_id IS NOT NULL AND timestamp_utc IS NOT NULL),
g AS (SELECT game_id, epoch_us(LEAD(timestamp_utc) OVER (PARTITION BY season_id, game_id, user_id ORDER BY timestamp_utc)) // 1000000
                      - epoch_us(timestamp_utc) // 1000000 AS gap FROM t),
b AS (SELECT game_id, CASE WHEN gap >= 86400 THEN 86400 WHEN gap >= 21600 THEN 21600 WHEN gap >= 3600 THEN 3600
                           WHEN gap >= 1800 THEN 1800 WHEN gap >= 900 THEN 900 WHEN gap >= 300 THEN 300
                           WHEN gap >= 60 THEN 60 WHEN gap >= 1 THEN 1 ELSE 0 END AS gap_lower_seconds
      FROM g WHERE gap IS NOT NULL)
SELECT game_id, CAST(gap_lower_seconds AS BIGINT) AS gap_lower_seconds, COUNT(*) AS gaps FROM b GROUP BY 1, 2
"""


def card_level_win_rate(spark: SparkSession, root: str) -> DataFrame:
    """Won and lost rounds by the catalogue level of the picked card.

    Each (round, picked card) counts once, as in the per-card win rate; picks of cards the
    catalogue lacks, or whose level is NULL, form the NULL level. The catalogue is keyed by
    a 16-bit card id, so it is broadcast. Returns card_level, rounds_won, rounds_lost and
    win_rate for levels with at least one won or lost round.
    """
    from livedeck.sources.tables import read_table

    rows = _round_rows(spark, root).filter(F.col("picked_card_id").isNotNull())
    ends = (
        events(spark, root)
        .filter(F.col("message_type_id").between(2, 6))
        .select(F.col("event_id").alias("end_event_id"), F.col("message_type_id").alias("_type"))
        .dropDuplicates()
    )
    levels = read_table(spark, root, "cards").select(F.col("card_id").alias("picked_card_id"), "card_level")
    pairs = (
        rows.select("start_event_id", "end_event_id", "picked_card_id").dropDuplicates()
        .join(ends, "end_event_id")
        .join(F.broadcast(levels), "picked_card_id", "left")
    )
    won = F.col("_type").isin(*rounds_ops.WON)
    lost = F.col("_type").isin(*rounds_ops.LOST)
    return (
        pairs.groupBy("card_level")
        .agg(F.count_if(won).alias("rounds_won"), F.count_if(lost).alias("rounds_lost"))
        .filter((F.col("rounds_won") + F.col("rounds_lost")) > 0)
        .withColumn("win_rate", F.col("rounds_won") / (F.col("rounds_won") + F.col("rounds_lost")))
    )


CARD_LEVEL_WIN_RATE_SQL = f"""
WITH {_ROUNDS_CTE},
p AS (SELECT DISTINCT rr.start_event_id, rr.picked_card_id, e.message_type_id AS t FROM rr
      JOIN (SELECT DISTINCT event_id, message_type_id FROM game_events WHERE message_type_id BETWEEN 2 AND 6) e
        ON e.event_id = rr.end_event_id
      WHERE rr.picked_card_id IS NOT NULL),
c AS (SELECT k.card_level, COUNT(*) FILTER (WHERE t IN (2, 4)) AS rounds_won,
             COUNT(*) FILTER (WHERE t IN (3, 5)) AS rounds_lost
      FROM p LEFT JOIN cards k ON k.card_id = p.picked_card_id GROUP BY 1)
SELECT *, rounds_won / (rounds_won + rounds_lost) AS win_rate FROM c WHERE rounds_won + rounds_lost > 0
"""


def scene_reach_daily(spark: SparkSession, root: str) -> DataFrame:
    """Viewers that each season of a game reached with its rounds, per UTC date and so far, and how often.

    A viewer is new on the date of their first round there, so the reach so far is the sum of
    new viewers. Running sums go over one row per date.
    """
    place = ["season_id", "game_id"]
    scenes = rounds_ops.rounds(events(spark, root)).select(
        *place, "user_id", "start_event_id", F.to_date("round_start").alias("activity_date")).distinct()
    visits = scenes.groupBy(*place, "user_id", "activity_date").agg(F.count("*").alias("scenes"))
    first = visits.groupBy(*place, "user_id").agg(F.min("activity_date").alias("activity_date")).groupBy(
        *place, "activity_date").agg(F.count("*").alias("new_viewers"))
    days = visits.groupBy(*place, "activity_date").agg(F.sum("scenes").alias("scenes"), F.count("*").alias("viewers")).join(
        first, [*place, "activity_date"], "left")
    so_far = Window.partitionBy(*place).orderBy("activity_date")
    return days.select(
        *place, "activity_date", "scenes", "viewers", F.coalesce("new_viewers", F.lit(0)).alias("new_viewers"),
        F.sum("new_viewers").over(so_far).alias("reach"),
        (F.sum("scenes").over(so_far) / F.sum("new_viewers").over(so_far)).alias("frequency"))


SCENE_REACH_DAILY_SQL = f"""
WITH s AS (SELECT DISTINCT season_id, game_id, user_id, start_event_id, CAST(timezone('UTC', round_start) AS DATE) AS d FROM ({ROUNDS_SQL})),
days AS (SELECT season_id, game_id, d, COUNT(*) AS scenes, COUNT(DISTINCT user_id) AS viewers FROM s GROUP BY ALL),
so_far AS (SELECT a.season_id, a.game_id, a.d, COUNT(*) AS n, COUNT(DISTINCT s.user_id) AS reach,
                  COUNT(DISTINCT s.user_id) FILTER (s.d < a.d) AS before
           FROM days a JOIN s ON s.season_id = a.season_id AND s.game_id = a.game_id AND s.d <= a.d GROUP BY ALL)
SELECT season_id, game_id, d AS activity_date, scenes, viewers, reach - before AS new_viewers, reach, n / reach AS frequency
FROM days JOIN so_far USING (season_id, game_id, d)
"""
