"""History of viewers and cards at the start of each round."""

import os

import pytest

from livedeck.plans import history
from tests.builders import event, events_df
from tests.oracle import assert_same, duck


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_history_equals_the_quadratic_join(spark, data_root, scale):
    root = os.path.join(data_root, scale)
    assert_same(history.round_history_features(spark, root), duck(root), history.ROUND_HISTORY_FEATURES_SQL)


@pytest.mark.parametrize("bucket", [3600, 7])
def test_only_rounds_that_ended_before_count(spark, bucket):
    # Viewer 1 wins a round over seconds 0 to 10; one round starts as it ends, one later.
    # Viewer 2 picks the same card while viewer 1 still plays, and afterwards.
    rows = [event(1, 0, 0), event(2, 1, 1, selected_card_id=5), event(3, 10, 2),
            event(4, 10, 0, game_id=2), event(5, 12, 3, game_id=2),
            event(6, 30, 0, season_id=9), event(7, 31, 1, season_id=9, selected_card_id=5), event(8, 31, 1, season_id=9, selected_card_id=5),
            event(9, 40, 6, season_id=9),
            event(10, 5, 0, user_id=2), event(11, 6, 1, user_id=2, selected_card_id=5), event(12, 20, 4, user_id=2)]
    found = {r.start_event_id: tuple(r)[1:] for r in history.round_history(events_df(spark, rows), bucket).collect()}
    assert found == {1: (5, 0, 0, None, 0, 0, True), 4: (None, 0, 0, None, 0, 0, False),
                     6: (5, 2, 1, 18, 2, 2, False), 10: (5, 0, 0, None, 0, 0, True)}


def test_no_events_have_no_history(spark):
    assert history.round_history(events_df(spark, [])).isEmpty()
