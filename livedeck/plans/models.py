"""The project's derived tables: sessions, rounds and the staging copy of rounds.

Each ``*_table`` job reads the event table from a folder of stored tables, computes the
model, replaces its catalog table whole and returns the stored rows. The plain functions
return the model without writing it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from livedeck.operators import rounds as rounds_ops
from livedeck.operators import sessions as session_ops
from livedeck.sources.tables import events
from livedeck.storage import DEFAULT_DATABASE, STAGING_DATABASE, qualified, write_table

SESSIONS_TABLE = "sessions"
CORRECTED_SESSIONS_TABLE = "sessions_corrected"
ROUNDS_TABLE = "rounds"


def viewing_sessions(spark: SparkSession, root: str) -> DataFrame:
    """The classic session table, in its stored order (key, start, NULLs last)."""
    return session_ops.order_sessions(session_ops.reference_sessions(events(spark, root)))


def viewing_sessions_corrected(spark: SparkSession, root: str) -> DataFrame:
    return session_ops.corrected_sessions(events(spark, root))


def rounds(spark: SparkSession, root: str) -> DataFrame:
    return rounds_ops.rounds(events(spark, root))


def next_event_gap(spark: SparkSession, root: str) -> DataFrame:
    return session_ops.next_event_gap(events(spark, root))


def first_event_per_key(spark: SparkSession, root: str) -> DataFrame:
    return session_ops.first_event_per_key(events(spark, root))


def deal_round_end(spark: SparkSession, root: str) -> DataFrame:
    return rounds_ops.deal_round_end(events(spark, root))


def orphan_terminals(spark: SparkSession, root: str) -> DataFrame:
    return rounds_ops.orphan_terminals(events(spark, root))


def viewing_sessions_table(spark: SparkSession, root: str, database: str = DEFAULT_DATABASE) -> DataFrame:
    """Build and store the classic session table, sorted by key and start."""
    return write_table(viewing_sessions(spark, root), SESSIONS_TABLE, database)


def viewing_sessions_corrected_table(spark: SparkSession, root: str,
                                     database: str = DEFAULT_DATABASE) -> DataFrame:
    return write_table(viewing_sessions_corrected(spark, root), CORRECTED_SESSIONS_TABLE, database)


def rounds_table(spark: SparkSession, root: str, database: str = DEFAULT_DATABASE) -> DataFrame:
    return write_table(rounds(spark, root), ROUNDS_TABLE, database)


def copy_to_staging(spark: SparkSession, source: str, name: str = ROUNDS_TABLE,
                    staging: str = STAGING_DATABASE) -> DataFrame:
    """Copy a stored table unchanged into the staging namespace, replacing the copy whole."""
    return write_table(spark.table(source), name, staging)


def staging_rounds(spark: SparkSession, root: str, database: str = DEFAULT_DATABASE,
                   staging: str = STAGING_DATABASE) -> DataFrame:
    """Build the round table, then copy the stored table into ``staging``."""
    rounds_table(spark, root, database)
    return copy_to_staging(spark, qualified(ROUNDS_TABLE, database), ROUNDS_TABLE, staging)


def build_all_models(spark: SparkSession, root: str, database: str = DEFAULT_DATABASE,
                     staging: str = STAGING_DATABASE) -> DataFrame:
    """Rebuild the derived tables in dependency order and report their sizes.

    Sessions and rounds each replace their table whole; the staging copy reads the stored
    round table only after that write has finished. Every step overwrites, so a run that
    stopped part-way is simply run again.
    """
    built = [
        ("sessions", viewing_sessions_table(spark, root, database)),
        ("rounds", rounds_table(spark, root, database)),
    ]
    built.append(("staging_rounds", copy_to_staging(spark, qualified(ROUNDS_TABLE, database), ROUNDS_TABLE, staging)))
    counts = None
    for name, table in built:
        part = table.agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(name).alias("table_name"), "row_count")
        counts = part if counts is None else counts.unionByName(part)
    return counts


# ---------------------------------------------------------------------------------------
# The same models stated in SQL over the stored tables, as join-and-aggregate queries that
# pair events directly. They are quadratic per timeline and serve only to check the jobs
# above on small data.

_TIMED_EVENTS_SQL = """
SELECT DISTINCT event_id, user_id, season_id, game_id, timestamp_utc, message_type_id, message_type,
       hand_shuffled_card_ids, match_end_card_ids, selected_card_id
FROM game_events
WHERE user_id IS NOT NULL AND season_id IS NOT NULL AND game_id IS NOT NULL
  AND timestamp_utc IS NOT NULL AND message_type_id IS NOT NULL
"""

_DEAL_ENDS_SQL = """
SELECT d.event_id, d.season_id, d.game_id, d.user_id, d.timestamp_utc, MIN(t.event_id) AS end_event_id
FROM ev d LEFT JOIN ev t
  ON t.season_id = d.season_id AND t.game_id = d.game_id AND t.user_id = d.user_id
 AND t.message_type_id BETWEEN 2 AND 6 AND t.timestamp_utc >= d.timestamp_utc
WHERE d.message_type_id = 0
GROUP BY 1, 2, 3, 4, 5
"""

DEAL_ROUND_END_SQL = f"WITH ev AS ({_TIMED_EVENTS_SQL}) {_DEAL_ENDS_SQL}"

ORPHAN_TERMINALS_SQL = f"""
WITH ev AS ({_TIMED_EVENTS_SQL}), de AS ({_DEAL_ENDS_SQL})
SELECT event_id, season_id, game_id, user_id, timestamp_utc, message_type_id FROM ev
WHERE message_type_id BETWEEN 2 AND 6
  AND event_id NOT IN (SELECT end_event_id FROM de WHERE end_event_id IS NOT NULL)
"""

ROUNDS_SQL = f"""
WITH ev AS ({_TIMED_EVENTS_SQL}),
de AS ({_DEAL_ENDS_SQL}),
r AS (SELECT end_event_id AS end_id, MIN(event_id) AS start_id FROM de WHERE end_event_id IS NOT NULL GROUP BY 1),
rr AS (SELECT r.start_id, r.end_id, s.user_id, s.game_id, s.season_id, s.timestamp_utc AS round_start,
              e.timestamp_utc AS round_end, s.hand_shuffled_card_ids AS first_hand,
              s.match_end_card_ids AS first_special_hand, e.message_type AS outcome
       FROM r JOIN ev s ON s.event_id = r.start_id JOIN ev e ON e.event_id = r.end_id),
rs AS (SELECT rr.end_id, COUNT(d.event_id) AS n, MAX(d.event_id) AS last_id
       FROM rr LEFT JOIN ev d
         ON d.season_id = rr.season_id AND d.game_id = rr.game_id AND d.user_id = rr.user_id
        AND d.message_type_id = 0 AND d.timestamp_utc BETWEEN rr.round_start AND rr.round_end
        AND d.event_id <> rr.start_id
       GROUP BY rr.end_id),
pk AS (SELECT rr.end_id, p.selected_card_id
       FROM rr LEFT JOIN ev p
         ON p.season_id = rr.season_id AND p.game_id = rr.game_id AND p.user_id = rr.user_id
        AND p.message_type_id = 1 AND p.timestamp_utc BETWEEN rr.round_start AND rr.round_end)
SELECT rr.user_id, rr.game_id, rr.season_id, rr.start_id AS start_event_id, rr.end_id AS end_event_id,
       rs.last_id AS last_reshuffle_event_id, rr.round_start, rr.round_end,
       epoch_us(rr.round_end) // 1000000 - epoch_us(rr.round_start) // 1000000 AS duration_seconds,
       rs.n AS reshuffle_count, rr.first_hand, rr.first_special_hand,
       CASE WHEN rs.n > 0 THEN l.hand_shuffled_card_ids ELSE rr.first_hand END AS final_hand,
       CASE WHEN rs.n > 0 THEN l.match_end_card_ids ELSE rr.first_special_hand END AS final_special_hand,
       pk.selected_card_id AS picked_card_id, rr.outcome
FROM rr JOIN rs USING (end_id) LEFT JOIN ev l ON l.event_id = rs.last_id JOIN pk USING (end_id)
"""

VIEWING_SESSIONS_CORRECTED_SQL = """
WITH e AS (SELECT DISTINCT season_id, game_id, user_id, event_id, timestamp_utc AS ts FROM game_events
           WHERE user_id IS NOT NULL AND timestamp_utc IS NOT NULL),
t AS (SELECT DISTINCT season_id, game_id, user_id, ts FROM e),
p AS (SELECT *, LAG(ts) OVER (PARTITION BY season_id, game_id, user_id ORDER BY ts) AS prev FROM t),
s AS (SELECT *, SUM(CASE WHEN prev IS NULL OR epoch_us(ts) // 1000000 - epoch_us(prev) // 1000000 >= 1800 THEN 1 ELSE 0 END)
                OVER (PARTITION BY season_id, game_id, user_id ORDER BY ts ROWS UNBOUNDED PRECEDING) AS sid FROM p),
j AS (SELECT s.season_id, s.game_id, s.user_id, s.sid, s.ts, e.event_id FROM s JOIN e
        ON e.season_id IS NOT DISTINCT FROM s.season_id AND e.game_id IS NOT DISTINCT FROM s.game_id
       AND e.user_id = s.user_id AND e.ts = s.ts)
SELECT season_id, game_id, user_id, MIN(ts) AS session_start, MAX(ts) AS session_end,
       epoch_us(MAX(ts)) // 1000000 - epoch_us(MIN(ts)) // 1000000 AS duration_seconds,
       COUNT(DISTINCT event_id) AS event_count
FROM j GROUP BY season_id, game_id, user_id, sid
"""

VIEWING_SESSIONS_SQL = """
WITH t AS (SELECT DISTINCT season_id, game_id, user_id, timestamp_utc AS ts FROM game_events
           WHERE user_id IS NOT NULL AND season_id IS NOT NULL AND game_id IS NOT NULL AND timestamp_utc IS NOT NULL),
g AS (SELECT *, LEAD(ts) OVER (PARTITION BY season_id, game_id, user_id ORDER BY ts) AS nxt,
             MIN(ts) OVER (PARTITION BY season_id, game_id, user_id) AS t0,
             MAX(ts) OVER (PARTITION BY season_id, game_id, user_id) AS t_last FROM t),
b AS (SELECT *, epoch_us(nxt) // 1000000 - epoch_us(ts) // 1000000 AS gap FROM g),
br AS (SELECT season_id, game_id, user_id, ts AS b, gap, t0, t_last, ts + to_seconds(gap) AS r,
              LEAD(ts) OVER (PARTITION BY season_id, game_id, user_id ORDER BY ts) AS next_b
       FROM b WHERE gap >= 1800),
keys AS (SELECT DISTINCT season_id, game_id, user_id, t0 FROM g),
fb AS (SELECT season_id, game_id, user_id, MIN(b) AS fb FROM br WHERE b > t0 GROUP BY 1, 2, 3),
anchor_rows AS (
  SELECT k.season_id, k.game_id, k.user_id, CASE WHEN fb.fb IS NOT NULL THEN k.t0 END AS session_start,
         fb.fb AS session_end, epoch_us(fb.fb) // 1000000 - epoch_us(k.t0) // 1000000 AS duration_seconds
  FROM keys k LEFT JOIN fb USING (season_id, game_id, user_id)),
break_rows AS (
  SELECT season_id, game_id, user_id, r AS session_start,
         CASE WHEN next_b IS NOT NULL THEN next_b ELSE greatest(r, t_last) END AS session_end,
         CASE WHEN next_b IS NOT NULL THEN gap
              ELSE epoch_us(greatest(r, t_last)) // 1000000 - epoch_us(r) // 1000000 END AS duration_seconds
  FROM br),
untimed AS (
  SELECT season_id, game_id, user_id, CAST(NULL AS TIMESTAMPTZ) AS session_start,
         CAST(NULL AS TIMESTAMPTZ) AS session_end, CAST(NULL AS BIGINT) AS duration_seconds
  FROM game_events WHERE user_id IS NOT NULL GROUP BY 1, 2, 3
  HAVING season_id IS NULL OR game_id IS NULL OR MAX(timestamp_utc) IS NULL)
SELECT DISTINCT * FROM (SELECT * FROM anchor_rows UNION ALL SELECT * FROM break_rows UNION ALL SELECT * FROM untimed)
"""

NEXT_EVENT_GAP_SQL = """
WITH t AS (SELECT DISTINCT season_id, game_id, user_id, timestamp_utc, message_type_id FROM game_events
           WHERE user_id IS NOT NULL AND timestamp_utc IS NOT NULL),
d AS (SELECT DISTINCT season_id, game_id, user_id, timestamp_utc FROM t),
n AS (SELECT *, LEAD(timestamp_utc) OVER (PARTITION BY season_id, game_id, user_id ORDER BY timestamp_utc) AS nxt FROM d)
SELECT t.season_id, t.game_id, t.user_id, t.timestamp_utc, t.message_type_id,
       CASE WHEN t.season_id IS NOT NULL AND t.game_id IS NOT NULL
            THEN epoch_us(n.nxt) // 1000000 - epoch_us(t.timestamp_utc) // 1000000 END AS gap_seconds
FROM t JOIN n ON n.season_id IS NOT DISTINCT FROM t.season_id AND n.game_id IS NOT DISTINCT FROM t.game_id
             AND n.user_id = t.user_id AND n.timestamp_utc = t.timestamp_utc
"""

FIRST_EVENT_PER_KEY_SQL = """
SELECT season_id, game_id, user_id, MIN(timestamp_utc) AS first_event_at, COUNT(DISTINCT event_id) AS events
FROM game_events WHERE user_id IS NOT NULL GROUP BY 1, 2, 3
"""

BUILD_ALL_MODELS_SQL = f"""
SELECT 'sessions' AS table_name, COUNT(*) AS row_count FROM ({VIEWING_SESSIONS_SQL})
UNION ALL SELECT 'rounds', COUNT(*) FROM ({ROUNDS_SQL})
UNION ALL SELECT 'staging_rounds', COUNT(*) FROM ({ROUNDS_SQL})
"""
