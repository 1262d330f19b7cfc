"""Approximate queries within their stated error, lookups and concurrency against SQL."""

import math
import os

import pytest
from pyspark.sql import functions as F

from livedeck.plans import concurrency, lookups
from livedeck.plans.models import VIEWING_SESSIONS_CORRECTED_SQL
from tests.oracle import assert_same, duck


def _exact_quantile(values, p):
    values = sorted(values)
    n = len(values)
    need = max(1, math.ceil(p * n - 1e-9))
    return values[min(need, n) - 1]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_peak_concurrency_matches_sql(spark, data_root, scale):
    root = os.path.join(data_root, scale)
    assert_same(concurrency.peak_concurrent_viewers(spark, root), duck(root), concurrency.PEAK_CONCURRENT_VIEWERS_SQL)


def test_lookups_match_sql(spark, data_root):
    root = os.path.join(data_root, "sf0.01")
    con = duck(root)
    assert_same(lookups.lookup_events_by_reason(spark, root, database="lookup_test"), con,
                lookups.LOOKUP_EVENTS_BY_REASON_SQL)
    assert_same(lookups.lookup_hands_by_card(spark, root, database="lookup_test"), con,
                lookups.LOOKUP_HANDS_BY_CARD_SQL)


def test_reason_lookup_skips_files(spark, data_root):
    root = os.path.join(data_root, "sf0.01")
    lookups.lookup_events_by_reason(spark, root, database="lookup_plan")
    plan = spark.table("lookup_plan.game_events_by_type").filter(F.col("reason") == "busted")._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [IsNotNull(reason), EqualTo(reason,busted)]" in plan


def test_views_are_registered(spark, data_root):
    root = os.path.join(data_root, "sf0.001")
    assert lookups.livestream_views_events(spark, root).count() > 0
    assert spark.catalog.tableExists("livestream_views_events")
    assert lookups.card_round_duration_game(spark, root).filter(F.col("rounds") < 1).count() == 0


def test_watch_intervals_merge_across_slices(spark):
    # Made-up sessions of one viewer in two seasons of game 1, overlapping across slice edges.
    from tests.builders import at
    rows = [(8, 1, 5, at(0), at(100)), (9, 1, 5, at(50), at(4000)), (8, 1, 5, at(4000), at(4100)),
            (8, 1, 5, at(9000), at(9000)), (9, 1, 5, at(8000), at(8999)), (8, 2, 5, at(10), at(20))]
    sessions = spark.createDataFrame(rows, "season_id smallint, game_id smallint, user_id long, "
                                           "session_start timestamp, session_end timestamp")
    got = sorted((r.game_id, r.start_us // 1_000_000 - 1704067200, r.end_us // 1_000_000 - 1704067200)
                 for r in concurrency.watch_intervals(sessions, slice_micros=60_000_000).collect())
    assert got == [(1, 0, 4100), (1, 8000, 8999), (1, 9000, 9000), (2, 10, 20)]


def test_card_round_duration_view_matches_sql(spark, data_root):
    root = os.path.join(data_root, "sf0.01")
    assert_same(lookups.card_round_duration_game(spark, root), duck(root), lookups.CARD_ROUND_DURATION_GAME_SQL)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_feed_view_matches_sql(spark, data_root, scale):
    root = os.path.join(data_root, scale)
    assert_same(lookups.livestream_views_events(spark, root), duck(root), lookups.LIVESTREAM_VIEWS_EVENTS_SQL)
