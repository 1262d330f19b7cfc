"""The nightly job, round changes and reports on watching, against SQL or a full rebuild."""

import os
from collections import Counter

import pytest
from pyspark.sql import functions as F

from livedeck.operators import rounds as rounds_ops
from livedeck.operators import sessions as session_ops
from livedeck.operators.staged_csv import parse_event_lines
from livedeck.plans import delivery, hands, lookups, nightly, refresh, round_reports, watching
from livedeck.plans.loading import card_catalogue_update, check_events
from livedeck.schemas import EVENT_COLUMNS
from livedeck.storage import Release
from tests.builders import event, events_df
from tests.oracle import assert_same, duck
from tests.test_staging_folder import parse_plain

CASES = [
    (watching.daily_watch_time, watching.DAILY_WATCH_TIME_SQL),
    (watching.distant_event_pairs, watching.DISTANT_EVENT_PAIRS_SQL),
    (hands.rebuild_card_hands, hands.REBUILD_CARD_HANDS_SQL),
    (watching.parallel_watch_time, watching.PARALLEL_WATCH_TIME_SQL),
    (round_reports.scene_reach_daily, round_reports.SCENE_REACH_DAILY_SQL),
    (lookups.lookup_events_by_card, lookups.LOOKUP_EVENTS_BY_CARD_SQL),
]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize(("job", "sql"), CASES, ids=lambda x: getattr(x, "__name__", ""))
def test_job_matches_sql(spark, data_root, scale, job, sql):
    root = os.path.join(data_root, scale)
    assert_same(job(spark, root), duck(root), sql)


def test_sessions_are_cut_at_midnight(spark):
    # Events made up for the test: from 23:00 until after the next midnight but one, 20 minutes apart.
    log = events_df(spark, [event(i, 23 * 3600 + i * 1200) for i in range(80)])
    days = watching.cut_at_midnight(session_ops.corrected_sessions(log)).orderBy("activity_date").collect()
    assert [d.seconds for d in days] == [3600, 86400, 79 * 1200 - 90000]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_round_changes_equal_a_full_comparison(spark, data_root, scale):
    root = os.path.join(data_root, scale)
    sides = []
    for log in (spark.read.parquet(os.path.join(root, "game_events.parquet")), delivery.merged_events(spark, root)):
        found = {}
        for row in rounds_ops.rounds(log.where("event_id IS NOT NULL")).collect():
            found.setdefault(row.start_event_id, Counter())[row] += 1
        sides.append(found)
    before, after = sides
    expected = set()
    for start in before.keys() | after.keys():
        old, new = before.get(start), after.get(start)
        if old != new:
            a, b = (next(iter(rows)) if rows else None for rows in (old, new))
            expected.add((start, "added" if not old else "removed" if not new else "altered", a and a.outcome, b and b.outcome,
                          a and a.duration_seconds, b and b.duration_seconds))
    assert {tuple(r) for r in refresh.delivery_round_changes(spark, root).collect()} == expected


def _places(df, *counts):
    return {(r.season_id, r.game_id): tuple(r[c] for c in counts) for r in df.collect()}


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_nightly_run_reports_valid_events_and_can_be_repeated(spark, data_root, scale):
    root, database = os.path.join(data_root, scale), f"nightly_{scale.replace('.', '_')}"
    report = sorted(map(tuple, nightly.nightly_delivery_run(spark, root, database).collect()), key=str)
    seasons = spark.read.parquet(os.path.join(root, "game_seasons.parquet"))
    valid = check_events(delivery.merged_events(spark, root), seasons).where("accepted AND event_id IS NOT NULL").drop("accepted", "reasons")
    found = {row[:2]: row[2:] for row in report}
    place = ["season_id", "game_id"]
    events = _places(valid.groupBy(*place).agg(F.count("*").alias("n"), F.count_distinct("user_id").alias("v")), "n", "v")
    sessions = _places(session_ops.corrected_sessions(valid).groupBy(*place).agg(
        F.count("*").alias("n"), F.sum("duration_seconds").alias("s")), "n", "s")
    won = valid.where("message_type_id IN (2, 4)").select(F.col("event_id").alias("end_event_id")).withColumn("won", F.lit(1))
    rounds = _places(rounds_ops.rounds(valid).dropDuplicates(["start_event_id"]).join(won, "end_event_id", "left").groupBy(*place).agg(
        F.count("*").alias("n"), F.count("won").alias("w")), "n", "w")
    assert found == {k: (*events[k], *sessions.get(k, (0, 0)), *rounds.get(k, (0, 0))) for k in events}
    again = nightly.nightly_delivery_run(spark, root, database)
    assert sorted(map(tuple, again.collect()), key=str) == report


def test_a_stopped_release_changes_nothing(spark):
    def write(value, stop=False):
        with Release(spark, "release_test") as release:
            release.write("one", spark.range(value))
            assert not stop
            release.write("two", spark.range(value))

    def seen():
        return [spark.table(f"release_test.{name}").count() for name in ("one", "two")]

    write(3)
    assert seen() == [3, 3]
    with pytest.raises(AssertionError):
        write(5, stop=True)
    assert seen() == [3, 3]
    for value in (7, 8, 9):
        write(value)
        assert seen() == [value, value]
    plan = spark.table("release_test.one")._jdf.queryExecution().optimizedPlan().toString()
    assert "Union" not in plan


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_event_status_equals_a_plain_comparison(spark, data_root, scale):
    root, sent = os.path.join(data_root, scale), {}
    lines = parse_event_lines(spark.read.parquet(os.path.join(root, "event_file_lines.parquet"))).where("event_id IS NOT NULL")
    for row in sorted(lines.distinct().collect(), key=lambda r: (r.file_path, r.line_number)):
        sent.setdefault(row.event_id, []).append(row)
    stored = {r.event_id: r for r in spark.read.parquet(os.path.join(root, "game_events.parquet")).collect()}
    expected = {}
    for i, rows in sent.items():
        changed = sorted(c for c in EVENT_COLUMNS if i in stored and rows[-1][c] != stored[i][c])
        expected[i] = (len(rows), "new" if i not in stored else "corrected" if changed else "resent", changed)
    assert {r[0]: tuple(r)[1:] for r in delivery.delivery_event_status(spark, root).collect()} == expected


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_refreshed_durations_equal_a_rebuild(spark, data_root, scale):
    root, database = os.path.join(data_root, scale), f"durations_{scale.replace('.', '_')}"
    merged = delivery.merged_events(spark, root).where("event_id IS NOT NULL")
    rebuilt = set(map(tuple, refresh.duration_figures(refresh.duration_counts(rounds_ops.rounds(merged))).collect()))
    assert set(map(tuple, refresh.card_round_duration_refresh(spark, root, database).collect())) == rebuilt
    # Applied once more to the merged events, the delivery changes nothing.
    table = f"{database}.{refresh.DURATIONS_TABLE}"
    refresh.refresh_duration_counts(merged, spark.read.parquet(os.path.join(root, "event_file_lines.parquet")), table)
    assert set(map(tuple, refresh.duration_figures(spark.table(table)).collect())) == rebuilt


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_catalogue_changes_equal_a_plain_comparison(spark, data_root, scale):
    root, sent = os.path.join(data_root, scale), {}
    for r in sorted(spark.read.parquet(os.path.join(root, "card_file_lines.parquet")).collect(), key=lambda r: r[:2]):
        row = parse_plain("cards", r.line) if r.line_number > 1 else None
        if row and row["card_id"] is not None:
            sent[row["card_id"]] = row
    stored = {r.card_id: r.asDict() for r in spark.read.parquet(os.path.join(root, "cards.parquet")).collect()}
    expected = {}
    for i, row in sent.items():
        old = stored.get(i)
        changed = sorted(c for c in row if old and row[c] != old[c])
        if not old or changed:
            expected[i] = ("changed" if old else "added", changed, old and old["card_level"], row["card_level"])
    database = f"catalogue_{scale.replace('.', '_')}"
    assert {r[0]: tuple(r)[1:] for r in card_catalogue_update(spark, root, database).collect()} == expected
    assert {r.card_id: r.asDict() for r in spark.table(f"{database}.cards").collect()} == stored | sent
