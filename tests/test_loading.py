"""Loads of small tables that the tests make up: whole schemas and staging folders."""

import os

import pytest

from livedeck import schemas
from livedeck.plans import loading
from tests.builders import event, events_df

CARD = (5, 1, "apex_legends", 8, "cb_season_1", 1, 1, "plain", False)
BLOCKED = {
    None: set(),
    "games": {"games", "game_seasons", "cards", "game_events", "card_hands"},
    "game_seasons": {"game_seasons", "cards", "game_events", "card_hands"},
    "cards": {"cards", "card_hands"},
    "game_events": {"game_events", "card_hands"},
    "card_hands": {"card_hands"},
}


@pytest.mark.parametrize("bad", BLOCKED)
def test_star_schema_loads_clean_tables_and_blocks_children_of_bad_ones(spark, scratch_dir, bad):
    tables = {
        "games": spark.createDataFrame(schemas.SEED_GAMES, schemas.GAMES_SCHEMA),
        "game_seasons": spark.createDataFrame(schemas.SEED_GAME_SEASONS, schemas.GAME_SEASONS_SCHEMA),
        "cards": spark.createDataFrame([CARD], schemas.CARDS_SCHEMA),
        "game_events": events_df(spark, [event(1, 0), event(2, 10, 1)]),
        "card_hands": spark.createDataFrame([(0, 5, 1, False)], schemas.CARD_HANDS_SCHEMA),
    }
    for name, rows in tables.items():
        # A repeated row breaks the key of its table.
        rows = rows.union(rows.limit(1)) if name == bad else rows
        rows.write.parquet(os.path.join(scratch_dir, f"{name}.parquet"))
    report = loading.load_star_schema(spark, scratch_dir, database=f"star_{bad}").collect()
    assert [r.table_name for r in report] == list(schemas.LOAD_ORDER)
    assert {r.table_name for r in report if not r.loaded} == BLOCKED[bad]
    for r in report:
        assert spark.catalog.tableExists(f"star_{bad}.{r.table_name}") == r.loaded


def _write(stage, name, lines):
    path = os.path.join(stage, name)
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w") as fh:
        fh.write("\n".join(lines) + "\n")
    return os.path.getsize(path)


def test_staging_folder_loads_into_checked_tables(spark, scratch_dir):
    # Made-up exports: events in two files at different depths, one bad row in each table.
    header = {n: ",".join(s.schema.names) for n, s in schemas.TABLE_SPECS.items()}
    cards = _write(scratch_dir, "cards/all.csv", [
        header["cards"], "5,1,apex_legends,8,cb_season_1,1,1,plain,false", "6,0,fortnite,8,cb_season_1,1,1,plain,false"])
    events = _write(scratch_dir, "game_events/a.csv", [
        header["game_events"], '1,7,deal,0,2024-01-01 00:00:00,"5,6",\\N,,,"",,,,8,1'])
    events += _write(scratch_dir, "game_events/late/b.csv", [
        header["game_events"], "2,,deal,0,2024-01-01 00:01:00,,,,,,,,,8,1"])
    hands = _write(scratch_dir, "card_hands/all.csv", [header["card_hands"], "0,5,1,false", "1,6,1,false"])
    got = {r.table_name: tuple(r)[1:] for r in loading.load_staged_exports(spark, scratch_dir, "staged_exports_test").collect()}
    assert got == {"cards": (1, cards, 1, 1), "game_events": (2, events, 1, 1), "card_hands": (1, hands, 1, 1)}
    loaded = spark.table("staged_exports_test.game_events").first()
    assert (loaded.event_id, loaded.hand_shuffled_card_ids, loaded.match_end_card_ids, loaded.reason) == (1, "5,6", None, "")
