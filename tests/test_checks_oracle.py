"""Audits and checked loads against their SQL statements."""

import os

import pytest

from livedeck.plans import checks, loading
from tests.oracle import assert_same, duck

AUDITS = [
    ("audit_not_null", checks.audit_not_null, checks.AUDIT_NOT_NULL_SQL),
    ("audit_primary_keys", checks.audit_primary_keys, checks.AUDIT_PRIMARY_KEYS_SQL),
    ("audit_foreign_keys", checks.audit_foreign_keys, checks.AUDIT_FOREIGN_KEYS_SQL),
    ("audit_season_game_refs", checks.audit_season_game_refs, checks.AUDIT_SEASON_GAME_REFS_SQL),
    ("audit_column_domains", checks.audit_column_domains, checks.AUDIT_COLUMN_DOMAINS_SQL),
]

LOADS = [
    ("load_cards", loading.load_cards, loading.LOAD_CARDS_SQL),
    ("load_events_quarantine", loading.load_events_quarantine, loading.LOAD_EVENTS_QUARANTINE_SQL),
    ("load_card_hands", loading.load_card_hands, loading.LOAD_CARD_HANDS_SQL),
]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name,job,sql", AUDITS, ids=[c[0] for c in AUDITS])
def test_audit_matches_sql(spark, data_root, scale, name, job, sql):
    root = os.path.join(data_root, scale)
    assert_same(job(spark, root), duck(root), sql)


@pytest.mark.parametrize("name,job,sql", LOADS, ids=[c[0] for c in LOADS])
def test_load_report_matches_sql(spark, data_root, name, job, sql):
    root = os.path.join(data_root, "sf0.01")
    assert_same(job(spark, root, database="load_test"), duck(root), sql)


def test_load_writes_accepted_and_quarantine(spark, data_root):
    root = os.path.join(data_root, "sf0.01")
    reported = loading.load_events_quarantine(spark, root, database="load_twice").count()
    first = (spark.table("load_twice.game_events").count(), spark.table("load_twice.game_events_quarantine").count())
    loading.load_events_quarantine(spark, root, database="load_twice")
    second = (spark.table("load_twice.game_events").count(), spark.table("load_twice.game_events_quarantine").count())
    assert first == second
    assert sum(first) == reported
    assert spark.table("load_twice.game_events").select("event_id").distinct().count() == first[0]


def test_star_schema_all_or_nothing(spark, data_root):
    root = os.path.join(data_root, "sf0.01")
    got = {r.table_name: (r.loaded, r.rows_read, r.rows_loaded)
           for r in loading.load_star_schema(spark, root, database="star_test").collect()}
    assert list(got) == ["games", "game_seasons", "cards", "game_events", "card_hands"]
    # The event feed repeats rows and the catalogue has dirty cards, so those fail whole,
    # and hands then fail against the missing parents.
    assert got["games"][0] and got["game_seasons"][0]
    assert not got["game_events"][0] and got["game_events"][2] == 0
    assert not got["card_hands"][0]
    assert spark.catalog.tableExists("star_test.games")
    assert not spark.catalog.tableExists("star_test.game_events")
