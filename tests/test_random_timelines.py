"""Random small event logs: the bucketed jobs equal their SQL statements at any bucket width.

The logs are made up for the test: few viewers, seasons and games, times drawn from a
short span so ties, gaps near 30 minutes and bucket edges are frequent, NULL key parts,
times and types, exact repeats, and ids that do not follow time.
"""

import datetime as dt
import random

import duckdb
import pandas as pd
import pytest

from livedeck.operators import rounds as rounds_ops
from livedeck.operators import sessions as session_ops
from livedeck.plans import models
from livedeck.schemas import EVENT_COLUMNS
from tests.builders import EPOCH, event, events_df
from tests.oracle import assert_same


def _random_rows(seed, n=400):
    rng = random.Random(seed)
    rows = []
    ids = rng.sample(range(1, 10 * n), n)
    for eid in ids:
        seconds = rng.choice([rng.randint(0, 20000), rng.randint(0, 40) * 900, rng.randint(0, 200) * 30])
        seconds += rng.choice([0, 0, 0.25, 0.999999])
        row = event(
            eid, seconds,
            rng.choice([0, 0, 0, 1, 1, 2, 3, 4, 5, 6, 7, None]),
            user_id=rng.choice([1, 2, 3, None]) if rng.random() < 0.05 else rng.choice([1, 2, 3]),
            season_id=rng.choice([8, 9, None]) if rng.random() < 0.1 else rng.choice([8, 9]),
            game_id=rng.choice([1, 2, None]) if rng.random() < 0.1 else rng.choice([1, 2]),
        )
        if rng.random() < 0.03:
            row["timestamp_utc"] = None
        if row["message_type_id"] == 0 and rng.random() < 0.1:
            row["hand_shuffled_card_ids"] = None
        rows.append(row)
        if rng.random() < 0.05:
            rows.append(dict(row))
    return rows


def _duck(rows):
    frame = pd.DataFrame([[r[c] for c in EVENT_COLUMNS] for r in rows], columns=EVENT_COLUMNS)
    for c in ("event_id", "user_id", "message_type_id", "selected_card_id", "failed_card_id",
              "active_card_failed_card_id_points", "succeeded_card_id", "active_card_id_succeeded_points",
              "season_id", "game_id"):
        frame[c] = frame[c].astype("Int64")
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    con.register("raw", frame)
    con.execute(
        "CREATE VIEW game_events AS SELECT event_id, user_id, message_type, CAST(message_type_id AS SMALLINT) AS message_type_id, "
        "CAST(timestamp_utc AS TIMESTAMPTZ) AS timestamp_utc, hand_shuffled_card_ids, match_end_card_ids, "
        "CAST(selected_card_id AS SMALLINT) AS selected_card_id, CAST(failed_card_id AS SMALLINT) AS failed_card_id, reason, "
        "CAST(active_card_failed_card_id_points AS SMALLINT) AS active_card_failed_card_id_points, "
        "CAST(succeeded_card_id AS SMALLINT) AS succeeded_card_id, "
        "CAST(active_card_id_succeeded_points AS SMALLINT) AS active_card_id_succeeded_points, "
        "CAST(season_id AS SMALLINT) AS season_id, CAST(game_id AS SMALLINT) AS game_id FROM raw")
    return con


@pytest.mark.parametrize("seed", [1, 2, 3])
@pytest.mark.parametrize("bucket", [3600, 45])
def test_random_logs_match_sql(spark, seed, bucket):
    rows = _random_rows(seed)
    ev = events_df(spark, rows)
    con = _duck(rows)
    assert_same(session_ops.corrected_sessions(ev, bucket_seconds=bucket), con, models.VIEWING_SESSIONS_CORRECTED_SQL)
    assert_same(session_ops.reference_sessions(ev, bucket_seconds=bucket), con, models.VIEWING_SESSIONS_SQL)
    assert_same(session_ops.next_event_gap(ev, bucket_seconds=bucket), con, models.NEXT_EVENT_GAP_SQL)
    assert_same(rounds_ops.rounds(ev, bucket_seconds=bucket), con, models.ROUNDS_SQL)
    assert_same(rounds_ops.deal_round_end(ev, bucket_seconds=bucket), con, models.DEAL_ROUND_END_SQL)
    assert_same(rounds_ops.orphan_terminals(ev, bucket_seconds=bucket), con, models.ORPHAN_TERMINALS_SQL)


def test_epoch_is_utc():
    assert EPOCH.utcoffset() == dt.timedelta(0)
