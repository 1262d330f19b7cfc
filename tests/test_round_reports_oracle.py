"""Reports over rounds and sessions against their SQL statements at sf0.01 and on odd tables."""

import os

import pytest

from livedeck.plans import round_reports as rr
from tests.oracle import assert_same, duck

CASES = [
    ("round_outcome_counts", rr.round_outcome_counts, rr.ROUND_OUTCOME_COUNTS_SQL),
    ("round_duration_by_outcome", rr.round_duration_by_outcome, rr.ROUND_DURATION_BY_OUTCOME_SQL),
    ("pick_win_rate_by_card", rr.pick_win_rate_by_card, rr.PICK_WIN_RATE_BY_CARD_SQL),
    ("reshuffle_rate_by_season", rr.reshuffle_rate_by_season, rr.RESHUFFLE_RATE_BY_SEASON_SQL),
    ("round_funnel", rr.round_funnel, rr.ROUND_FUNNEL_SQL),
    ("abandoned_deal_rate_daily", rr.abandoned_deal_rate_daily, rr.ABANDONED_DEAL_RATE_DAILY_SQL),
    ("session_stats_by_season", rr.session_stats_by_season, rr.SESSION_STATS_BY_SEASON_SQL),
    ("session_length_histogram", rr.session_length_histogram, rr.SESSION_LENGTH_HISTOGRAM_SQL),
    ("sessions_reference_vs_corrected_diff", rr.sessions_reference_vs_corrected_diff,
     rr.SESSIONS_REFERENCE_VS_CORRECTED_DIFF_SQL),
    ("session_round_counts", rr.session_round_counts, rr.SESSION_ROUND_COUNTS_SQL),
    ("session_gap_distribution", rr.session_gap_distribution, rr.SESSION_GAP_DISTRIBUTION_SQL),
    ("card_level_win_rate", rr.card_level_win_rate, rr.CARD_LEVEL_WIN_RATE_SQL),
]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_round_report_matches_sql(spark, data_root, scale, name, job, sql):
    root = os.path.join(data_root, scale)
    assert_same(job(spark, root), duck(root), sql)
