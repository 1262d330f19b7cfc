"""The model jobs against their SQL statements at sf0.01."""

import os

import pytest

from livedeck.plans import models
from tests.oracle import assert_same, duck

CASES = [
    ("rounds", models.rounds, models.ROUNDS_SQL),
    ("viewing_sessions_corrected", models.viewing_sessions_corrected, models.VIEWING_SESSIONS_CORRECTED_SQL),
    ("viewing_sessions", models.viewing_sessions, models.VIEWING_SESSIONS_SQL),
    ("next_event_gap", models.next_event_gap, models.NEXT_EVENT_GAP_SQL),
    ("first_event_per_key", models.first_event_per_key, models.FIRST_EVENT_PER_KEY_SQL),
    ("deal_round_end", models.deal_round_end, models.DEAL_ROUND_END_SQL),
    ("orphan_terminals", models.orphan_terminals, models.ORPHAN_TERMINALS_SQL),
]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_model_matches_sql(spark, data_root, scale, name, job, sql):
    root = os.path.join(data_root, scale)
    if not os.path.isdir(root):
        pytest.skip(f"no {scale} tables")
    assert_same(job(spark, root), duck(root), sql)
