"""Hand-worked round cases. Events are (id, type, seconds); a deal's hand is h<id>."""

import pytest

from livedeck.operators.rounds import deal_round_end, orphan_terminals, rounds
from tests.builders import event, events_df

CASES = {
    "R1": ([(1, 0, 0), (2, 1, 5), (3, 2, 20)], {(1, 3, 20, 0, None, "h1", 2)}),
    "R2": ([(11, 0, 0), (12, 0, 3), (13, 0, 6), (14, 1, 8), (15, 4, 30)], {(11, 15, 30, 2, 13, "h13", 14)}),
    "R3": ([(21, 0, 0), (22, 1, 2), (23, 1, 4), (24, 3, 9)],
           {(21, 24, 9, 0, None, "h21", 22), (21, 24, 9, 0, None, "h21", 23)}),
    "R4": ([(31, 0, 0), (32, 5, 7), (33, 6, 8), (34, 0, 20)], {(31, 32, 7, 0, None, "h31", None)}),
    "R5": ([(41, 0, 0), (42, 2, 10), (43, 0, 10), (44, 1, 10), (45, 3, 50)], {(41, 42, 10, 1, 43, "h43", 44)}),
    "R6": ([(51, 0, 0), (53, 2, 10), (52, 3, 40)], {(51, 52, 40, 0, None, "h51", None)}),
    "R7": ([(62, 0, 0), (63, 1, 2), (61, 0, 5), (64, 2, 9)], {(61, 64, 4, 0, None, "h61", None)}),
    "R9": ([(81, 0, 0), (82, 7, 5), (83, 2, 90000)], {(81, 83, 90000, 0, None, "h81", None)}),
}


def _rows(df):
    return [(r.start_event_id, r.end_event_id, r.duration_seconds, r.reshuffle_count,
             r.last_reshuffle_event_id, r.final_hand, r.picked_card_id) for r in df.collect()]


@pytest.mark.parametrize("bucket", [3600, 7])
@pytest.mark.parametrize("case", sorted(CASES))
def test_round_cases(spark, case, bucket):
    evs, expected = CASES[case]
    df = events_df(spark, [event(i, s, t) for i, t, s in evs])
    got = _rows(rounds(df, bucket_seconds=bucket))
    assert sorted(got, key=str) == sorted(expected, key=str)
    assert len(got) == len(expected)


def test_null_game_gives_nothing(spark):
    df = events_df(spark, [event(71, 0, 0, game_id=None), event(72, 5, 2, game_id=None)])
    assert rounds(df).count() == 0


def test_null_last_hand_and_null_picks(spark):
    rows = [event(1, 0, 0), event(2, 3, 0, hand_shuffled_card_ids=None, match_end_card_ids=None),
            event(3, 4, 1, selected_card_id=None), event(4, 5, 1, selected_card_id=None), event(5, 9, 2)]
    got = rounds(events_df(spark, rows)).collect()
    assert len(got) == 2
    assert all(r.final_hand is None and r.first_hand == "h1" and r.reshuffle_count == 1 for r in got)
    assert all(r.picked_card_id is None for r in got)


def test_repeated_picks_give_repeated_rows(spark):
    rows = [event(1, 0, 0), event(2, 2, 1, selected_card_id=7), event(3, 3, 1, selected_card_id=7),
            event(3, 3, 1, selected_card_id=7), event(4, 9, 2)]
    got = rounds(events_df(spark, rows)).collect()
    assert sorted(r.picked_card_id for r in got) == [7, 7]


def test_deal_ends_and_orphans(spark):
    rows = [event(31, 0, 0), event(32, 7, 5), event(33, 8, 6), event(34, 20, 0), event(35, 1, 3)]
    df = events_df(spark, rows)
    ends = {r.event_id: r.end_event_id for r in deal_round_end(df).collect()}
    assert ends == {31: 32, 34: None}
    assert sorted(r.event_id for r in orphan_terminals(df).collect()) == [33, 35]
