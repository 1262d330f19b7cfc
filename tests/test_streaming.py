"""Streaming jobs on small feeds built by the tests: restarts and late events.

All events and staged lines here are made up for the tests.
"""

import os
import random
import time

import pytest

from pyspark.sql import functions as F

from livedeck.operators import rounds as rounds_ops
from livedeck.operators import sessions as session_ops
from livedeck.operators.staged_csv import merge_delivery, parse_event_lines
from livedeck.schemas import EVENT_COLUMNS
from livedeck.streaming import ingest, timelines, windows
from livedeck.streaming.sources import event_stream
from tests.builders import event, events_df

HEADER = ",".join(EVENT_COLUMNS)


def _line(eid, user, type_id, ts, reason=""):
    return f"{eid},{user},t{type_id},{type_id},{ts},,,,,{reason},,,,8,1"


def _write(stage, name, lines):
    path = os.path.join(stage, name)
    with open(path, "w") as fh:
        fh.write("\n".join([HEADER, *lines]) + "\n")
    time.sleep(0.05)


def _same(a, b):
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_ingest_resumes_after_stop(spark, scratch_dir):
    stage = os.path.join(scratch_dir, "stage")
    os.makedirs(stage)
    stored = events_df(spark, [event(1, 0, 0), event(2, 10, 1), event(2, 10, 1)])
    table = "ingest_restart_test"
    ingest.start_event_table(stored, table)
    _write(stage, "f1.csv", [_line(3, 1, 2, "2024-01-01 00:01:00"), _line(2, 1, 1, "2024-01-01 00:00:20")])
    _write(stage, "f2.csv", [_line(4, 1, 0, "2024-01-01T00:05:00.000000Z"), "not,a,valid,line"])
    checkpoint = os.path.join(scratch_dir, "ck")
    quarantine = os.path.join(scratch_dir, "q")
    ingest.ingest(ingest.stage_file_stream(spark, stage), table, quarantine, checkpoint).awaitTermination()
    first = spark.table(table).count()
    # More files land after the stop; the restarted query takes only those.
    _write(stage, "f3.csv", [_line(3, 1, 3, "2024-01-01 00:02:00"), _line(5, 2, 0, "2024-01-01 00:09:00")])
    ingest.ingest(ingest.stage_file_stream(spark, stage), table, quarantine, checkpoint).awaitTermination()
    # The micro-batches rewrote the table from the stream's own session.
    spark.catalog.refreshTable(table)
    got = spark.table(table).select(*EVENT_COLUMNS)
    lines = [(f"f{i}.csv", n + 1, text) for i, body in enumerate([
        [HEADER, _line(3, 1, 2, "2024-01-01 00:01:00"), _line(2, 1, 1, "2024-01-01 00:00:20")],
        [HEADER, _line(4, 1, 0, "2024-01-01T00:05:00.000000Z"), "not,a,valid,line"],
        [HEADER, _line(3, 1, 3, "2024-01-01 00:02:00"), _line(5, 2, 0, "2024-01-01 00:09:00")],
    ], start=1) for n, text in enumerate(body)]
    expected = merge_delivery(stored, parse_event_lines(spark.createDataFrame(lines, "file_path string, line_number bigint, line string")))
    assert first == 4
    assert _same(got, expected)
    assert got.filter(F.col("event_id") == 3).select("message_type_id").first()[0] == 3
    assert spark.read.parquet(quarantine).count() == 1


def test_ingest_writes_only_what_a_batch_brings(spark, scratch_dir):
    # Staged lines made up for the test; the second feed numbers its batches from zero again.
    ingest.start_event_table(events_df(spark, [event(i, i) for i in range(1, 2001)] + [event(None, 0)]), "ingest_size_test")
    written = spark.table("ingest_size_test_stored").inputFiles()
    for feed, eid, reason in (("a", 7, "first"), ("b", 7, "second"), ("b", "", "no id")):
        lines = [(f"{feed}.csv", 0, HEADER), (f"{feed}.csv", 0, _line(eid, 1, 2, "2024-01-01 00:01:00", reason))]
        batch = spark.createDataFrame(lines, "file_path string, block long, value string").coalesce(1)
        ingest.upsert_batch(batch, int(eid == ""), "ingest_size_test", os.path.join(scratch_dir, feed))
    spark.catalog.refreshTable("ingest_size_test")
    got = spark.table("ingest_size_test")
    assert {(r.event_id, r.reason) for r in got.where("reason IS NOT NULL").collect()} == {(7, "second"), (None, "no id")}
    assert got.count() == 2001
    assert spark.table("ingest_size_test_stored").inputFiles() == written
    assert spark.table("ingest_size_test_changes").count() == 3


def test_late_event_merges_sessions(spark, scratch_dir):
    feed = os.path.join(scratch_dir, "feed")
    early = [event(1, 0), event(2, 600), event(3, 4000)]
    late = [event(4, 2300)]
    events_df(spark, early).write.parquet(os.path.join(feed, "b1"))
    time.sleep(0.05)
    events_df(spark, late).write.parquet(os.path.join(feed, "b2"))
    table = "stream_sessions_test"
    q = timelines.maintain_sessions(event_stream(spark, os.path.join(feed, "*")), os.path.join(scratch_dir, "store"),
                                    table, os.path.join(scratch_dir, "ck"))
    q.awaitTermination()
    spark.catalog.refreshTable(table)
    got = spark.table(table).drop("key_bucket")
    assert got.count() == 1
    assert _same(got, session_ops.corrected_sessions(events_df(spark, early + late)))


MODELS = {"sessions": (session_ops.corrected_sessions, timelines.sessions_settled),
          "rounds": (rounds_ops.rounds, timelines.rounds_settled)}


@pytest.mark.parametrize("name", MODELS)
def test_batches_in_any_order_equal_the_model_of_all_events(spark, scratch_dir, name):
    # Times hardly follow ids, some events come twice, and the last batch has the smallest ids.
    model, settled = MODELS[name]
    rng = random.Random(7)
    events = [event(i, 60 * i + rng.randrange(-9000, 9000), rng.choice([0, 0, 1, 2, 3]), user_id=rng.choice([1, 1, 2, None]))
              for i in range(100, 300)]
    batches = [events[50:120], events[120:] + events[60:70], events[:50]]
    for i, batch in enumerate(batches):
        timelines.apply_batch(events_df(spark, batch), i, model, os.path.join(scratch_dir, "store"), f"any_order_{name}", settled(), 4)
        spark.catalog.refreshTable(f"any_order_{name}")
        seen = events_df(spark, [e for b in batches[:i + 1] for e in b])
        assert _same(spark.table(f"any_order_{name}").drop("key_bucket"), model(seen))


@pytest.mark.parametrize("name", MODELS)
def test_a_batch_recomputes_only_what_it_can_change(spark, scratch_dir, name):
    model, settled = MODELS[name]
    fed = []

    def counted(events):
        fed.append(events.count())
        return model(events)

    early = [event(i, 4000 * i, 2 * (i % 2)) for i in range(40)]
    late = [event(i, 4000 * i, 2 * (i % 2)) for i in range(40, 44)]
    for i, batch in enumerate((early, late)):
        timelines.apply_batch(events_df(spark, batch), i, counted, os.path.join(scratch_dir, "store"), f"settled_{name}", settled(), 4)
    assert fed == [40, 4]
    spark.catalog.refreshTable(f"settled_{name}")
    assert _same(spark.table(f"settled_{name}").drop("key_bucket"), model(events_df(spark, early + late)))


def test_window_counts_keep_only_new_tokens_of_a_batch(spark, scratch_dir):
    # The second batch repeats an event and a viewer, brings a late event, and is replayed.
    batches = [[event(1, 0), event(2, 400)], [event(2, 400), event(3, 10), event(4, 20, user_id=2)]]
    for i in (0, 1, 1):
        windows.count_batch(events_df(spark, batches[i]), i, windows.viewer_tokens, ["viewers", "events"], scratch_dir, "window_counts_test")
    spark.catalog.refreshTable("window_counts_test")
    assert sorted((r.viewers, r.events) for r in spark.table("window_counts_test").collect()) == [(1, 1), (2, 3)]
    assert spark.read.parquet(os.path.join(scratch_dir, "tokens", "batch_id=1")).count() == 3
