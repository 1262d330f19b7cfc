"""Hand-worked session cases, one key each; times are seconds after 2024-01-01 UTC."""

import pytest

from livedeck.operators.sessions import corrected_sessions, reference_sessions
from tests.builders import event, events_df, secs

CASES = {
    "S1": ([0, 600, 3000, 3300, 9000, 9060],
           {(0, 600, 600), (3000, 3300, 2400), (9000, 9060, 60)},
           {(0, 600, 600), (3000, 3300, 300), (9000, 9060, 60)}),
    "S2": ([0, 100, 200], {(None, None, None)}, {(0, 200, 200)}),
    "S3": ([0, 5000, 5100, 9000],
           {(0, 5100, 5100), (5000, 5100, 5000), (9000, 9000, 0)},
           {(0, 0, 0), (5000, 5100, 100), (9000, 9000, 0)}),
    "S4": ([0, 5000, 5100], {(None, None, None), (5000, 5100, 100)}, {(0, 0, 0), (5000, 5100, 100)}),
    "S5": ([0, 1799, 3599], {(0, 1799, 1799), (3599, 3599, 0)}, {(0, 1799, 1799), (3599, 3599, 0)}),
    "S6": ([0, 10.9, 1810.1, 9000.5],
           {(0, 10.9, 10), (1810.9, 1810.1, 1800), (9000.1, 9000.5, 0)},
           {(0, 10.9, 10), (1810.1, 1810.1, 0), (9000.5, 9000.5, 0)}),
    "S7": ([0, 60, 60, 4000], {(0, 60, 60), (4000, 4000, 0)}, {(0, 60, 60), (4000, 4000, 0)}),
}


def _rows(df):
    return {(secs(r.session_start), secs(r.session_end), r.duration_seconds) for r in df.collect()}


@pytest.mark.parametrize("bucket", [3600, 7])
@pytest.mark.parametrize("case", sorted(CASES))
def test_session_cases(spark, case, bucket):
    times, expected_ref, expected_fixed = CASES[case]
    ev = events_df(spark, [event(i + 1, t) for i, t in enumerate(times)])
    assert _rows(reference_sessions(ev, bucket_seconds=bucket)) == expected_ref
    fixed = corrected_sessions(ev, bucket_seconds=bucket)
    assert {(a, b, c) for a, b, c in _rows(fixed)} == expected_fixed


def test_null_game_and_null_time(spark):
    rows = [event(1, 0, game_id=None), event(2, 60, game_id=None), event(3, 4000, game_id=None),
            event(4, None, user_id=2)]
    ev = events_df(spark, rows)
    ref = sorted((r.user_id, r.game_id, r.session_start) for r in reference_sessions(ev).collect())
    assert ref == [(1, None, None), (2, 1, None)]
    fixed = sorted((r.user_id, r.game_id, secs(r.session_start), secs(r.session_end), r.event_count)
                   for r in corrected_sessions(ev).collect())
    assert fixed == [(1, None, 0, 60, 2), (1, None, 4000, 4000, 1)]


def test_repeats_and_ties_count_once(spark):
    rows = [event(1, 0), event(1, 0), event(2, 0), event(3, 100), event(4, 5000)]
    fixed = corrected_sessions(events_df(spark, rows), bucket_seconds=60).collect()
    got = sorted((secs(r.session_start), r.event_count) for r in fixed)
    assert got == [(0, 3), (5000, 1)]
