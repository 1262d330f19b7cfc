"""Erasing a viewer from stored, staged and derived tables."""

import os

import pytest

from livedeck.operators.rounds import rounds
from livedeck.plans import erasure
from livedeck.plans.models import ROUNDS_SQL, VIEWING_SESSIONS_CORRECTED_SQL
from livedeck.schemas import EVENT_SCHEMA
from tests.builders import event, events_df
from tests.oracle import duck


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_counts_equal_sql_and_nothing_is_left(spark, data_root, scale):
    root = os.path.join(data_root, scale)
    found = {r.table_name: (r.rows_before, r.rows_removed) for r in erasure.erase_viewer(spark, root).collect()}
    con = duck(root)
    con.execute(f"CREATE VIEW cup_events AS SELECT * FROM read_parquet('{root}/cup_events.parquet')")
    user = con.sql("SELECT user_id FROM game_events WHERE user_id IS NOT NULL GROUP BY 1 "
                   "ORDER BY COUNT(DISTINCT event_id) DESC, 1 LIMIT 1").fetchall()[0][0]
    sources = {"game_events": "game_events", "cup_events": "cup_events", "rounds": f"({ROUNDS_SQL})",
               "viewing_sessions_corrected": f"({VIEWING_SESSIONS_CORRECTED_SQL})"}
    for name, source in sources.items():
        assert found[name] == con.sql(f"SELECT COUNT(*), COUNT(*) FILTER (WHERE user_id = {user}) FROM {source}").fetchall()[0], name
        assert spark.table(f"{erasure.ERASURE_DATABASE}.{name}").filter(f"user_id = {user}").isEmpty()
    assert len(found) == 6 and found["card_hands"][1] > 0


def test_lines_and_hands_of_the_viewer_go(spark):
    # Events and staged lines made up for the test; the viewer's id is 12.
    def line(event_id, user_id):
        return ",".join([str(event_id), str(user_id), *[""] * (len(EVENT_SCHEMA.fields) - 2)])

    lines = ["header 12", line(70, 12), line(71, 13), "broken 12", "broken 112", "broken 12x", line(12, 3), None]
    hands = [(1, 5, 1, False), (1, 5, 2, False), (1, 5, 70, False), (1, 5, 90, False), (1, 5, None, False)]
    tables = {
        "game_events": events_df(spark, [event(1, 0, user_id=12), event(2, 0, user_id=3), event(3, 0, user_id=None)]),
        "cup_events": events_df(spark, [event(90, 0, user_id=12)]),
        "card_hands": spark.createDataFrame(hands, "card_position long, card_id long, event_id long, match_end_card boolean"),
        "event_file_lines": spark.createDataFrame([("f", i + 1, text) for i, text in enumerate(lines)],
                                                  "file_path string, line_number long, line string"),
    }
    tables["rounds"] = rounds(tables["game_events"])
    kept = erasure.without_viewer(tables, 12)
    assert sorted(r.event_id for r in kept["game_events"].collect()) == [2, 3] and kept["cup_events"].isEmpty()
    assert {r.event_id for r in kept["card_hands"].collect()} == {2, None}
    assert sorted(r.line_number for r in kept["event_file_lines"].collect()) == [1, 3, 5, 7, 8]
    again = erasure.without_viewer(kept, 12)
    assert {name: df.count() for name, df in again.items()} == {name: df.count() for name, df in kept.items()}
