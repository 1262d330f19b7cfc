"""Incremental refresh ends equal to a full rebuild over the merged events."""

import os

import pytest

from livedeck import storage
from livedeck.operators import rounds as rounds_ops
from livedeck.operators import sessions as session_ops
from livedeck.plans import delivery, refresh
from tests.builders import event, events_df


def _same(a, b):
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_sessions_refresh_equals_rebuild(spark, data_root, scale):
    root = os.path.join(data_root, scale)
    got = refresh.sessions_incremental_refresh(spark, root, database=f"refresh_s_{scale.replace('.', '_')}")
    full = session_ops.corrected_sessions(delivery.merged_events(spark, root))
    assert _same(got, full)


def test_rounds_refresh_equals_rebuild(spark, data_root):
    root = os.path.join(data_root, "sf0.01")
    got = refresh.rounds_incremental_refresh(spark, root, database="refresh_r")
    full = rounds_ops.rounds(delivery.merged_events(spark, root))
    assert _same(got, full)


def test_delivery_touches_few_keys(spark, data_root):
    from livedeck.operators.staged_csv import parse_event_lines

    root = os.path.join(data_root, "sf0.01")
    stored = spark.read.parquet(os.path.join(root, "game_events.parquet"))
    lines = spark.read.parquet(os.path.join(root, "event_file_lines.parquet"))
    _, keys = refresh.delivery_changes(stored, parse_event_lines(lines))
    exact = refresh.touched_keys(stored, delivery.merged_events(spark, root))
    assert _same(keys, exact)
    assert 0 < keys.count() < stored.select("season_id", "game_id", "user_id").distinct().count()


def test_refresh_stopped_between_buckets_can_be_repeated(spark, monkeypatch):
    before = [event(i, 10 * i, user_id=i) for i in range(1, 13)]
    late = [event(100 + i, 5000 + i, user_id=i) for i in range(1, 7)]
    table = "stopped_refresh_test"
    refresh.write_bucketed(session_ops.corrected_sessions(events_df(spark, before)), table, 4)
    keys = events_df(spark, late).select(*refresh.K).distinct()
    fresh = session_ops.corrected_sessions(events_df(spark, before[:6] + late))
    switch, calls = storage.point_bucket, []

    def stop_after_one(*args):
        if calls:
            raise RuntimeError("stopped")
        calls.append(args)
        switch(*args)

    monkeypatch.setattr(storage, "point_bucket", stop_after_one)
    with pytest.raises(RuntimeError):
        refresh.refresh_buckets(spark, table, fresh, keys, 4)
    monkeypatch.setattr(storage, "point_bucket", switch)
    spark.catalog.refreshTable(table)
    got = refresh.refresh_buckets(spark, table, fresh, keys, 4).drop("key_bucket")
    assert _same(got, session_ops.corrected_sessions(events_df(spark, before + late)))


def test_refresh_reads_only_touched_buckets(spark):
    refresh.write_bucketed(events_df(spark, [event(i, i, user_id=i) for i in range(40)]), "pruned_refresh_test", 8)
    keys = events_df(spark, [event(1, 0, user_id=3)]).select(*refresh.K)
    hit = refresh.touched_buckets(keys, 8)
    assert len(hit) == 1
    refresh.refresh_buckets(spark, "pruned_refresh_test", events_df(spark, []), keys, 8)
    rows = spark.table("pruned_refresh_test")
    assert rows.count() == 39 and rows.where("user_id = 3").isEmpty()
    new = [f for f in rows.inputFiles() if "_version-" in f]
    assert new and all(f"key_bucket={hit[0]}/" in f for f in new)
