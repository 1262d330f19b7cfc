"""Reports over the event log, the card catalogue and the per-slot hand table.

Each report is a function of (spark, folder of stored tables). Aggregations use Spark's
built-in functions, so partial aggregation combines rows map-side before each shuffle and
a busy viewer or card does not land whole in one task. Where SQL can state a report's
result exactly, a constant ``*_SQL`` beside it gives that statement over tables named as
in the folder; the tests compare both.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from livedeck import TIMELINE_KEY
from livedeck.functions.text import normalize_reason
from livedeck.functions.timefn import seconds_between, utc_date
from livedeck.operators.audits import dealt
from livedeck.sources.tables import GAME_TABLES, STAGED_TABLES, read_table

K = list(TIMELINE_KEY)
TS = "timestamp_utc"


def _events(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "game_events")


# ---------------------------------------------------------------------------------------
# Activity

def daily_active_viewers(spark: SparkSession, root: str) -> DataFrame:
    """Distinct viewers and distinct events per game and UTC day, all event types."""
    ev = _events(spark, root).filter(F.col("user_id").isNotNull() & F.col(TS).isNotNull())
    return (
        ev.select("game_id", utc_date(F.col(TS)).alias("activity_date"), "user_id", "event_id")
        .groupBy("game_id", "activity_date")
        .agg(F.count_distinct("user_id").alias("active_viewers"), F.count_distinct("event_id").alias("events"))
    )


DAILY_ACTIVE_VIEWERS_SQL = """
SELECT game_id, CAST(timezone('UTC', timestamp_utc) AS DATE) AS activity_date,
       COUNT(DISTINCT user_id) AS active_viewers, COUNT(DISTINCT event_id) AS events
FROM game_events WHERE user_id IS NOT NULL AND timestamp_utc IS NOT NULL
GROUP BY 1, 2
"""


def event_type_mix_daily(spark: SparkSession, root: str) -> DataFrame:
    """Distinct events per UTC day and message type, with each type's share of the day."""
    daily = (
        _events(spark, root)
        .filter(F.col(TS).isNotNull())
        .select("event_id", "message_type_id", utc_date(F.col(TS)).alias("activity_date"))
        .dropDuplicates()
        .groupBy("activity_date", "message_type_id")
        .agg(F.count(F.lit(1)).alias("events"))
    )
    day_total = F.sum("events").over(Window.partitionBy("activity_date"))
    return daily.withColumn("share", F.col("events") / day_total)


EVENT_TYPE_MIX_DAILY_SQL = """
WITH d AS (
  SELECT CAST(timezone('UTC', timestamp_utc) AS DATE) AS activity_date, message_type_id, COUNT(*) AS events
  FROM (SELECT DISTINCT event_id, message_type_id, timestamp_utc FROM game_events WHERE timestamp_utc IS NOT NULL)
  GROUP BY 1, 2)
SELECT activity_date, message_type_id, events, events / SUM(events) OVER (PARTITION BY activity_date) AS share FROM d
"""


def viewer_activity_top20(spark: SparkSession, root: str) -> DataFrame:
    """The twenty viewers with the most distinct events; ties go to the smaller user_id.

    Per-viewer counts are an aggregation; the top twenty of it are picked with a global
    ``limit`` after ``orderBy``, which Spark runs as a per-partition top-k and a merge.
    """
    per_viewer = (
        _events(spark, root)
        .filter(F.col("user_id").isNotNull())
        .groupBy("user_id")
        .agg(F.count_distinct("event_id").alias("events"), F.min(TS).alias("first_seen"), F.max(TS).alias("last_seen"))
    )
    top = per_viewer.orderBy(F.col("events").desc(), F.col("user_id").asc()).limit(20)
    rank = F.row_number().over(Window.orderBy(F.col("events").desc(), F.col("user_id").asc()))
    return top.select(rank.alias("rank"), "user_id", "events", "first_seen", "last_seen")


VIEWER_ACTIVITY_TOP20_SQL = """
WITH v AS (
  SELECT user_id, COUNT(DISTINCT event_id) AS events, MIN(timestamp_utc) AS first_seen, MAX(timestamp_utc) AS last_seen
  FROM game_events WHERE user_id IS NOT NULL GROUP BY user_id)
SELECT CAST(rank AS INTEGER) AS rank, user_id, events, first_seen, last_seen FROM (
  SELECT ROW_NUMBER() OVER (ORDER BY events DESC, user_id) AS rank, * FROM v) WHERE rank <= 20
"""


def weekly_retention_cohorts(spark: SparkSession, root: str) -> DataFrame:
    """Viewers grouped by the Monday-based UTC week of their first event, active per later week."""
    ev = _events(spark, root).filter(F.col("user_id").isNotNull() & F.col(TS).isNotNull())
    day = utc_date(F.col(TS))
    monday = F.date_sub(day, (F.dayofweek(day) + 5) % 7)
    weeks = ev.select("user_id", monday.alias("week")).dropDuplicates()
    cohort = weeks.groupBy("user_id").agg(F.min("week").alias("cohort_week"))
    sizes = cohort.groupBy("cohort_week").agg(F.count(F.lit(1)).alias("cohort_size"))
    active = (
        weeks.join(cohort, "user_id")
        .select("cohort_week", (F.datediff("week", "cohort_week") / 7).cast("int").alias("week_offset"), "user_id")
        .groupBy("cohort_week", "week_offset")
        .agg(F.count(F.lit(1)).alias("active_viewers"))
    )
    # One row per cohort week: bounded by the weeks the log spans.
    return active.join(F.broadcast(sizes), "cohort_week").select(
        "cohort_week", "week_offset", "cohort_size", "active_viewers"
    )


WEEKLY_RETENTION_COHORTS_SQL = """
WITH w AS (SELECT DISTINCT user_id, CAST(date_trunc('week', timezone('UTC', timestamp_utc)) AS DATE) AS week
           FROM game_events WHERE user_id IS NOT NULL AND timestamp_utc IS NOT NULL),
c AS (SELECT user_id, MIN(week) AS cohort_week FROM w GROUP BY user_id),
s AS (SELECT cohort_week, COUNT(*) AS cohort_size FROM c GROUP BY cohort_week)
SELECT c.cohort_week, CAST((w.week - c.cohort_week) / 7 AS INTEGER) AS week_offset, s.cohort_size,
       COUNT(*) AS active_viewers
FROM w JOIN c USING (user_id) JOIN s USING (cohort_week)
GROUP BY 1, 2, 3
"""


def duplicate_event_report(spark: SparkSession, root: str) -> DataFrame:
    """Event ids delivered more than once, with their number of rows and of distinct rows."""
    ev = _events(spark, root)
    versions = ev.groupBy(*ev.columns).agg(F.count(F.lit(1)).alias("_n"))
    return (
        versions.groupBy("event_id")
        .agg(F.sum("_n").alias("copies"), F.count(F.lit(1)).alias("distinct_versions"))
        .filter(F.col("copies") > 1)
    )


DUPLICATE_EVENT_REPORT_SQL = """
WITH v AS (SELECT *, COUNT(*) AS n FROM game_events GROUP BY ALL)
SELECT event_id, CAST(SUM(n) AS BIGINT) AS copies, COUNT(*) AS distinct_versions FROM v
GROUP BY event_id HAVING SUM(n) > 1
"""


def event_preview(spark: SparkSession, root: str, n: int = 5) -> DataFrame:
    """The ``n`` distinct events with the smallest ids, all columns as stored.

    Only event ids are shuffled to find the smallest ``n`` (repeats collapse map-side);
    the rows of those ids are then fetched with a broadcast of at most ``n`` ids.
    """
    ev = _events(spark, root)
    first_ids = ev.select("event_id").distinct().orderBy("event_id").limit(n)
    return ev.join(F.broadcast(first_ids), "event_id", "left_semi").dropDuplicates().orderBy("event_id").limit(n)


EVENT_PREVIEW_SQL = """
SELECT * FROM (SELECT DISTINCT * FROM game_events) ORDER BY event_id LIMIT 5
"""


# Width, in event ids, of a chunk of the arrival order for the running high mark.
LATE_EVENT_CHUNK_IDS = 1 << 16


def late_event_report(spark: SparkSession, root: str, min_lateness_seconds: int = 300,
                      chunk_ids: int = LATE_EVENT_CHUNK_IDS) -> DataFrame:
    """Events timed well before an event with a smaller id: arrival order versus event time.

    The high mark of an event is the latest time among events with smaller ids. It is a
    running maximum in id order, computed in two passes so that no task sees the whole
    log: a running maximum inside each chunk of ``chunk_ids`` consecutive ids (a chunk holds
    at most that many distinct events), and the maximum of all earlier chunks from a
    summary with one row per chunk.
    """
    ev = (
        _events(spark, root)
        .filter(F.col(TS).isNotNull())
        .select("event_id", "user_id", TS)
        .dropDuplicates()
        .withColumn("_chunk", F.floor(F.col("event_id") / F.lit(chunk_ids)))
    )
    earlier_in_chunk = Window.partitionBy("_chunk").orderBy("event_id").rowsBetween(Window.unboundedPreceding, -1)
    ev = ev.withColumn("_local_mark", F.max(TS).over(earlier_in_chunk))
    # Chunks are grouped again into super-chunks of chunk_ids chunks, so neither level
    # ranks more than chunk_ids rows in one window partition except the few super-chunks.
    chunks = (
        ev.groupBy("_chunk").agg(F.max(TS).alias("_chunk_max"))
        .withColumn("_super", F.floor(F.col("_chunk") / F.lit(chunk_ids)))
    )
    in_super = Window.partitionBy("_super").orderBy("_chunk").rowsBetween(Window.unboundedPreceding, -1)
    chunks = chunks.withColumn("_super_local", F.max("_chunk_max").over(in_super))
    supers = chunks.groupBy("_super").agg(F.max("_chunk_max").alias("_super_max"))
    supers = supers.withColumn(
        "_super_carried", F.max("_super_max").over(Window.orderBy("_super").rowsBetween(Window.unboundedPreceding, -1))
    ).select("_super", "_super_carried")
    carried = chunks.join(supers, "_super").select(
        "_chunk", F.greatest(F.col("_super_local"), F.col("_super_carried")).alias("_carried")
    )
    mark = F.greatest(F.col("_local_mark"), F.col("_carried"))
    return (
        ev.join(carried, "_chunk")
        .withColumn("lateness_seconds", seconds_between(F.col(TS), mark))
        .filter(F.col("lateness_seconds") >= min_lateness_seconds)
        .select("event_id", "user_id", TS, "lateness_seconds")
    )


LATE_EVENT_REPORT_SQL = """
WITH e AS (SELECT DISTINCT event_id, user_id, timestamp_utc FROM game_events WHERE timestamp_utc IS NOT NULL),
m AS (SELECT *, MAX(timestamp_utc) OVER (ORDER BY event_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS mark FROM e)
SELECT event_id, user_id, timestamp_utc,
       epoch_us(mark) // 1000000 - epoch_us(timestamp_utc) // 1000000 AS lateness_seconds
FROM m WHERE epoch_us(mark) // 1000000 - epoch_us(timestamp_utc) // 1000000 >= 300
"""


# ---------------------------------------------------------------------------------------
# Points and outcomes

def viewer_points_by_season(spark: SparkSession, root: str) -> DataFrame:
    """Points won and lost per timeline K, over distinct events; empty sums are 0."""
    ev = _events(spark, root).filter(F.col("user_id").isNotNull()).select(
        "event_id", *K, "active_card_id_succeeded_points", "active_card_failed_card_id_points"
    ).dropDuplicates()
    won = F.coalesce(F.sum("active_card_id_succeeded_points"), F.lit(0)).cast("long")
    lost = F.coalesce(F.sum("active_card_failed_card_id_points"), F.lit(0)).cast("long")
    return (
        ev.groupBy(*K)
        .agg(won.alias("points_won"), lost.alias("points_lost"))
        .withColumn("net_points", F.col("points_won") + F.col("points_lost"))
    )


VIEWER_POINTS_BY_SEASON_SQL = """
SELECT season_id, game_id, user_id,
       CAST(COALESCE(SUM(active_card_id_succeeded_points), 0) AS BIGINT) AS points_won,
       CAST(COALESCE(SUM(active_card_failed_card_id_points), 0) AS BIGINT) AS points_lost,
       CAST(COALESCE(SUM(active_card_id_succeeded_points), 0) + COALESCE(SUM(active_card_failed_card_id_points), 0) AS BIGINT) AS net_points
FROM (SELECT DISTINCT * FROM game_events WHERE user_id IS NOT NULL)
GROUP BY 1, 2, 3
"""


# Sub-groups a (season, game) pair's viewers are ranked in before the final top-k.
LEADERBOARD_SALT = 64


def season_leaderboard_top10(spark: SparkSession, root: str, top: int = 10) -> DataFrame:
    """The ``top`` viewers by net points in each (season, game) pair of the season table.

    Ranking runs in two stages so a season with very many viewers is not one task's sort:
    viewers are first ranked within hash sub-groups of the pair and only each sub-group's
    ``top`` survive; the final ranking then sees at most ``top`` x ``LEADERBOARD_SALT`` rows
    per pair.
    """
    seasons = read_table(spark, root, "game_seasons").select("season_id", "game_id").dropDuplicates()
    points = viewer_points_by_season(spark, root).join(seasons, ["season_id", "game_id"], "left_semi")
    order = [F.col("net_points").desc(), F.col("user_id").asc()]
    salt = F.pmod(F.xxhash64("user_id"), F.lit(LEADERBOARD_SALT))
    local = (
        points.withColumn("_salt", salt)
        .withColumn("_r", F.row_number().over(Window.partitionBy("season_id", "game_id", "_salt").orderBy(*order)))
        .filter(F.col("_r") <= top)
    )
    rank = F.row_number().over(Window.partitionBy("season_id", "game_id").orderBy(*order))
    return (
        local.withColumn("rank", rank)
        .filter(F.col("rank") <= top)
        .select("season_id", "game_id", "rank", "user_id", "net_points")
    )


SEASON_LEADERBOARD_TOP10_SQL = """
WITH p AS (""" + VIEWER_POINTS_BY_SEASON_SQL + """),
r AS (SELECT p.*, ROW_NUMBER() OVER (PARTITION BY p.season_id, p.game_id ORDER BY net_points DESC, user_id) AS rank
      FROM p WHERE (season_id, game_id) IN (SELECT season_id, game_id FROM game_seasons))
SELECT season_id, game_id, CAST(rank AS INTEGER) AS rank, user_id, net_points FROM r WHERE rank <= 10
"""


def failure_reason_counts(spark: SparkSession, root: str) -> DataFrame:
    """Lost and expired outcomes per game and normalised failure reason.

    Events are counted per raw reason first; only the distinct raw reasons of each game go
    through the normalisation, and their counts are then added up per normalised reason.
    """
    per_raw = (
        _events(spark, root)
        .filter(F.col("message_type_id").isin(3, 5, 6) & F.col("reason").isNotNull())
        .select("event_id", "game_id", "reason")
        .dropDuplicates()
        .groupBy("game_id", "reason")
        .agg(F.count(F.lit(1)).alias("_n"))
    )
    return (
        per_raw.select("game_id", normalize_reason(F.col("reason")).alias("reason"), "_n")
        .groupBy("game_id", "reason")
        .agg(F.sum("_n").cast("long").alias("events"))
    )


FAILURE_REASON_COUNTS_SQL = r"""
SELECT game_id, lower(regexp_replace(nfc_normalize(reason), '^\s+|\s+$', '', 'g')) AS reason, COUNT(*) AS events
FROM (SELECT DISTINCT event_id, game_id, reason FROM game_events
      WHERE message_type_id IN (3, 5, 6) AND reason IS NOT NULL)
GROUP BY 1, 2
"""


# ---------------------------------------------------------------------------------------
# Cards and hands

def card_pick_counts(spark: SparkSession, root: str) -> DataFrame:
    """Picks and distinct viewers per selected card, with the card's type from the catalogue.

    The catalogue is a dimension of at most one row per 16-bit card id, so it is broadcast.
    """
    picks = (
        _events(spark, root)
        .filter((F.col("message_type_id") == 1) & F.col("user_id").isNotNull() & F.col("selected_card_id").isNotNull())
        .select("event_id", "user_id", "selected_card_id")
        .dropDuplicates()
        .groupBy("selected_card_id")
        .agg(F.count_distinct("event_id").alias("picks"), F.count_distinct("user_id").alias("viewers"))
    )
    cards = read_table(spark, root, "cards").select(
        F.col("card_id").alias("selected_card_id"), "card_type", F.lit(True).alias("known_card")
    )
    return picks.join(F.broadcast(cards), "selected_card_id", "left").select(
        "selected_card_id", "picks", "viewers", "card_type", F.coalesce(F.col("known_card"), F.lit(False)).alias("known_card")
    )


CARD_PICK_COUNTS_SQL = """
WITH p AS (SELECT selected_card_id, COUNT(DISTINCT event_id) AS picks, COUNT(DISTINCT user_id) AS viewers
           FROM game_events WHERE message_type_id = 1 AND user_id IS NOT NULL AND selected_card_id IS NOT NULL
           GROUP BY 1)
SELECT p.*, c.card_type, c.card_id IS NOT NULL AS known_card
FROM p LEFT JOIN cards c ON c.card_id = p.selected_card_id
"""


def hand_card_frequency(spark: SparkSession, root: str) -> DataFrame:
    """Slots, deals and match-end slots per card over distinct hand rows."""
    hands = dealt(read_table(spark, root, "card_hands"), "event_id", "card_id").dropDuplicates()
    in_deal = hands.groupBy("event_id", "card_id").agg(
        F.count(F.lit(1)).alias("slots"), F.count(F.when(F.col("match_end_card"), 1)).alias("match_end_slots"))
    freq = in_deal.groupBy("card_id").agg(
        F.sum("slots").alias("slots"), F.count("event_id").alias("deals"), F.sum("match_end_slots").alias("match_end_slots"))
    cards = read_table(spark, root, "cards").select(
        F.col("card_id").cast("long").alias("card_id"), F.lit(True).alias("known_card")
    )
    return freq.join(F.broadcast(cards), "card_id", "left").select(
        "card_id", "slots", "deals", "match_end_slots", F.coalesce(F.col("known_card"), F.lit(False)).alias("known_card")
    )


HAND_CARD_FREQUENCY_SQL = """
WITH h AS (SELECT DISTINCT * FROM card_hands)
SELECT h.card_id, COUNT(*) AS slots, COUNT(DISTINCT h.event_id) AS deals,
       COUNT(*) FILTER (WHERE h.match_end_card) AS match_end_slots,
       bool_or(c.card_id IS NOT NULL) AS known_card
FROM h LEFT JOIN cards c ON c.card_id = h.card_id GROUP BY h.card_id
"""


def denormalized_name_drift(spark: SparkSession, root: str) -> DataFrame:
    """Cards whose copied game or season name differs from the dimension tables' name."""
    cards = read_table(spark, root, "cards")
    games = read_table(spark, root, "games").select("game_id", F.col("name").alias("_game"))
    seasons = read_table(spark, root, "game_seasons").select(
        "season_id", "game_id", F.col("name").alias("_season")
    ).dropDuplicates(["season_id", "game_id"])
    # games is keyed by a 16-bit id, so it has at most 65,536 rows; the season table's
    # size has no such bound and is left to adaptive execution.
    joined = cards.join(F.broadcast(games), "game_id", "left").join(seasons, ["season_id", "game_id"], "left")
    fields = F.array(
        F.struct(F.lit("game_name").alias("field"), F.col("game_name").alias("card_value"), F.col("_game").alias("expected_value")),
        F.struct(F.lit("season_name").alias("field"), F.col("season_name").alias("card_value"), F.col("_season").alias("expected_value")),
    )
    return (
        joined.select("card_id", F.explode(fields).alias("_f"))
        .select("card_id", "_f.*")
        .filter(~F.col("card_value").eqNullSafe(F.col("expected_value")))
    )


DENORMALIZED_NAME_DRIFT_SQL = """
WITH j AS (
  SELECT c.card_id, c.game_name, c.season_name, g.name AS game_expected, s.name AS season_expected
  FROM cards c LEFT JOIN games g ON g.game_id = c.game_id
  LEFT JOIN (SELECT DISTINCT season_id, game_id, name FROM game_seasons) s ON s.season_id = c.season_id AND s.game_id = c.game_id)
SELECT card_id, 'game_name' AS field, game_name AS card_value, game_expected AS expected_value FROM j
WHERE game_name IS DISTINCT FROM game_expected
UNION ALL
SELECT card_id, 'season_name', season_name, season_expected FROM j WHERE season_name IS DISTINCT FROM season_expected
"""


def card_pair_cooccurrence(spark: SparkSession, root: str) -> DataFrame:
    """Deals holding each pair of regular cards (card_a < card_b).

    A hand holds 3 to 7 regular cards, so a deal gives at most 21 pairs; pairs are made per
    deal from its small card set and then counted by a map-side combined aggregation.
    """
    regular = (
        read_table(spark, root, "card_hands")
        .filter(F.col("match_end_card") == F.lit(False))
        .select("event_id", "card_id")
        .dropDuplicates()
    )
    a = regular.select("event_id", F.col("card_id").alias("card_a"))
    b = regular.select("event_id", F.col("card_id").alias("card_b"))
    return (
        a.join(b, "event_id")
        .filter(F.col("card_a") < F.col("card_b"))
        .groupBy("card_a", "card_b")
        .agg(F.count(F.lit(1)).alias("deals"))
    )


CARD_PAIR_COOCCURRENCE_SQL = """
WITH r AS (SELECT DISTINCT event_id, card_id FROM card_hands WHERE match_end_card = false)
SELECT a.card_id AS card_a, b.card_id AS card_b, COUNT(*) AS deals
FROM r a JOIN r b ON a.event_id = b.event_id AND a.card_id < b.card_id GROUP BY 1, 2
"""


def hand_string_reconciliation(spark: SparkSession, root: str) -> DataFrame:
    """Deals whose hand strings disagree with their per-slot hand rows, per kind of card."""
    from livedeck.functions.text import card_id_list

    deals = (
        _events(spark, root)
        .filter(F.col("message_type_id") == 0)
        .select("event_id", "hand_shuffled_card_ids", "match_end_card_ids")
        .dropDuplicates()
    )
    strings = deals.select(
        "event_id",
        F.explode(
            F.array(
                F.struct(F.lit("regular").alias("kind"), card_id_list(F.col("hand_shuffled_card_ids")).alias("string_cards")),
                F.struct(F.lit("match_end").alias("kind"), card_id_list(F.col("match_end_card_ids")).alias("string_cards")),
            )
        ).alias("_k"),
    ).select("event_id", "_k.*")
    slots = (
        read_table(spark, root, "card_hands")
        .filter(F.col("match_end_card").isNotNull())
        .dropDuplicates()
        .select(
            "event_id",
            F.when(F.col("match_end_card"), F.lit("match_end")).otherwise(F.lit("regular")).alias("kind"),
            F.struct("card_position", "card_id").alias("_slot"),
        )
        .groupBy("event_id", "kind")
        .agg(F.array_sort(F.collect_list("_slot")).alias("_slots"))
        .select("event_id", "kind", F.transform("_slots", lambda s: s["card_id"]).alias("slot_cards"))
    )
    empty = F.array().cast("array<bigint>")
    return (
        strings.join(slots, ["event_id", "kind"], "left")
        .select("event_id", "kind", "string_cards", F.coalesce(F.col("slot_cards"), empty).alias("slot_cards"))
        .filter(~(F.col("string_cards") == F.col("slot_cards")))
    )


HAND_STRING_RECONCILIATION_SQL = """
WITH d AS (SELECT DISTINCT event_id, hand_shuffled_card_ids, match_end_card_ids FROM game_events WHERE message_type_id = 0),
s AS (SELECT event_id, 'regular' AS kind, hand_shuffled_card_ids AS txt FROM d
      UNION ALL SELECT event_id, 'match_end', match_end_card_ids FROM d),
sl AS (SELECT event_id, kind,
              list_transform(list_filter(list_transform(string_split(COALESCE(txt, ''), ','), lambda p: trim(p)),
                                         lambda p: p <> ''), lambda p: TRY_CAST(p AS BIGINT)) AS string_cards FROM s),
h AS (SELECT DISTINCT * FROM card_hands WHERE match_end_card IS NOT NULL),
hl AS (SELECT event_id, CASE WHEN match_end_card THEN 'match_end' ELSE 'regular' END AS kind,
              list(card_id ORDER BY card_position, card_id) AS slot_cards FROM h GROUP BY 1, 2)
SELECT sl.event_id, sl.kind, sl.string_cards, COALESCE(hl.slot_cards, CAST([] AS BIGINT[])) AS slot_cards
FROM sl LEFT JOIN hl USING (event_id, kind)
WHERE sl.string_cards IS DISTINCT FROM COALESCE(hl.slot_cards, CAST([] AS BIGINT[]))
"""


def table_row_counts(spark: SparkSession, root: str) -> DataFrame:
    """Rows and distinct rows of each input table, in one aggregation pass per table."""
    out = None
    for name in (*GAME_TABLES, *STAGED_TABLES):
        t = read_table(spark, root, name)
        row = (
            t.groupBy(*t.columns)
            .agg(F.count(F.lit(1)).alias("_n"))
            .agg(F.coalesce(F.sum("_n"), F.lit(0)).cast("long").alias("row_count"), F.count(F.lit(1)).alias("distinct_rows"))
            .select(F.lit(name).alias("table_name"), "row_count", "distinct_rows")
        )
        out = row if out is None else out.unionByName(row)
    return out


TABLE_ROW_COUNTS_SQL = """
SELECT 'games' AS table_name, (SELECT COUNT(*) FROM games) AS row_count, (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM games)) AS distinct_rows
UNION ALL SELECT 'game_seasons', (SELECT COUNT(*) FROM game_seasons), (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM game_seasons))
UNION ALL SELECT 'cards', (SELECT COUNT(*) FROM cards), (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM cards))
UNION ALL SELECT 'game_events', (SELECT COUNT(*) FROM game_events), (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM game_events))
UNION ALL SELECT 'card_hands', (SELECT COUNT(*) FROM card_hands), (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM card_hands))
UNION ALL SELECT 'event_file_lines', (SELECT COUNT(*) FROM event_file_lines), (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM event_file_lines))
"""
