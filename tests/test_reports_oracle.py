"""Report jobs against their SQL statements at sf0.01 and on the odd tables."""

import os

import pytest

from livedeck.plans import reports
from tests.oracle import assert_same, duck

CASES = [
    ("daily_active_viewers", reports.daily_active_viewers, reports.DAILY_ACTIVE_VIEWERS_SQL),
    ("event_type_mix_daily", reports.event_type_mix_daily, reports.EVENT_TYPE_MIX_DAILY_SQL),
    ("viewer_activity_top20", reports.viewer_activity_top20, reports.VIEWER_ACTIVITY_TOP20_SQL),
    ("weekly_retention_cohorts", reports.weekly_retention_cohorts, reports.WEEKLY_RETENTION_COHORTS_SQL),
    ("duplicate_event_report", reports.duplicate_event_report, reports.DUPLICATE_EVENT_REPORT_SQL),
    ("event_preview", reports.event_preview, reports.EVENT_PREVIEW_SQL),
    ("late_event_report", reports.late_event_report, reports.LATE_EVENT_REPORT_SQL),
    ("viewer_points_by_season", reports.viewer_points_by_season, reports.VIEWER_POINTS_BY_SEASON_SQL),
    ("season_leaderboard_top10", reports.season_leaderboard_top10, reports.SEASON_LEADERBOARD_TOP10_SQL),
    ("card_pick_counts", reports.card_pick_counts, reports.CARD_PICK_COUNTS_SQL),
    ("hand_card_frequency", reports.hand_card_frequency, reports.HAND_CARD_FREQUENCY_SQL),
    ("denormalized_name_drift", reports.denormalized_name_drift, reports.DENORMALIZED_NAME_DRIFT_SQL),
    ("card_pair_cooccurrence", reports.card_pair_cooccurrence, reports.CARD_PAIR_COOCCURRENCE_SQL),
    ("table_row_counts", reports.table_row_counts, reports.TABLE_ROW_COUNTS_SQL),
    ("failure_reason_counts", reports.failure_reason_counts, reports.FAILURE_REASON_COUNTS_SQL),
    ("hand_string_reconciliation", reports.hand_string_reconciliation, reports.HAND_STRING_RECONCILIATION_SQL),
]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_report_matches_sql(spark, data_root, scale, name, job, sql):
    root = os.path.join(data_root, scale)
    assert_same(job(spark, root), duck(root), sql)


def test_late_events_with_small_chunks(spark, data_root):
    # Tiny chunks make the running high mark cross chunk and super-chunk edges constantly.
    root = os.path.join(data_root, "odd")
    assert_same(reports.late_event_report(spark, root, chunk_ids=16), duck(root), reports.LATE_EVENT_REPORT_SQL)
