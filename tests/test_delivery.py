"""Staged delivery: parsing against a plain Python CSV reading, merging, reports and resume."""

import csv
import datetime as dt
import os
import re

import pytest
from pyspark.sql import functions as F

from livedeck.operators.staged_csv import merge_delivery, parse_event_lines
from livedeck.plans import delivery
from livedeck.runtime import Scratch
from livedeck.schemas import EVENT_COLUMNS, EVENT_SCHEMA
from livedeck.sources.stage import list_stage, read_stage_lines
from tests.oracle import assert_same, duck

INT = re.compile(r"^[+-]?[0-9]+$")
SPACE = re.compile(r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}(\.\d+)?$")
ISO = re.compile(r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}\.\d{6}Z$")


def python_parse(line):
    """Plain reading of one data line with the csv module; None if it does not parse."""
    if line.count('"') % 2:
        return None
    raw = next(csv.reader([line], quotechar='"', doublequote=True, strict=False))
    pieces = re.split(r',(?=(?:[^"]*"[^"]*")*[^"]*$)', line)
    if len(pieces) != 15 or len(raw) != 15:
        return None
    out = []
    for piece, value, field in zip(pieces, raw, EVENT_SCHEMA.fields):
        quoted = len(piece) >= 2 and piece.startswith('"') and piece.endswith('"')
        v = value if quoted else (None if piece in ("", "\\N") else piece)
        t = field.dataType.simpleString()
        if v is not None and t in ("bigint", "smallint"):
            bits = 63 if t == "bigint" else 15
            if not INT.match(v) or not -(2 ** bits) <= int(v) < 2 ** bits:
                return None
            v = int(v)
        elif v is not None and t == "timestamp":
            if not (SPACE.match(v) or ISO.match(v)):
                return None
            try:
                v = dt.datetime.fromisoformat(v.replace("Z", "")[:26]).replace(tzinfo=dt.timezone.utc)
            except ValueError:
                return None
        out.append(v)
    return tuple(out)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_parse_matches_python_reading(spark, data_root, scale):
    root = os.path.join(data_root, scale)
    lines = spark.read.parquet(os.path.join(root, "event_file_lines.parquet"))
    got = {(r.file_path, r.line_number): (tuple(r[c] for c in EVENT_COLUMNS) if r.parsed else None)
           for r in parse_event_lines(lines).collect()}
    expected = {(r.file_path, r.line_number): python_parse(r.line) for r in lines.collect() if r.line_number != 1}
    assert {k: _utc(v) for k, v in got.items()} == expected


def _utc(values):
    if values is None:
        return None
    return tuple(v.replace(tzinfo=dt.timezone.utc) if isinstance(v, dt.datetime) and v.tzinfo is None else v
                 for v in values)


def test_quotes_nulls_and_empty_strings(spark):
    # Made-up lines covering the quoting rules.
    rows = [("f.csv", 1, "header"),
            ("f.csv", 2, '7,1,"a""b",0,2024-01-01 00:00:00,"1,2,3","",,\\N,,,,,1,2'),
            ("f.csv", 3, '8,1,x,0,2024-01-01T00:00:00.000001Z,,,,,,,,,1'),
            ("f.csv", 4, '9,1,x,0,2024-02-30 00:00:00,,,,,,,,,1,2')]
    lines = spark.createDataFrame(rows, "file_path string, line_number bigint, line string")
    got = {r.line_number: r for r in parse_event_lines(lines).collect()}
    assert set(got) == {2, 3, 4}
    assert got[2].parsed and got[2].message_type == 'a"b' and got[2].hand_shuffled_card_ids == "1,2,3"
    assert got[2].match_end_card_ids == "" and got[2].selected_card_id is None and got[2].failed_card_id is None
    assert not got[3].parsed and got[3].event_id is None
    assert not got[4].parsed


def test_merge_last_version_wins_and_is_idempotent(spark, data_root):
    root = os.path.join(data_root, "sf0.01")
    stored = spark.read.parquet(os.path.join(root, "game_events.parquet"))
    parsed = parse_event_lines(spark.read.parquet(os.path.join(root, "event_file_lines.parquet")))
    once = merge_delivery(stored, parsed).cache()
    twice = merge_delivery(once, parsed)
    assert once.count() == once.select("event_id").distinct().count()
    assert once.exceptAll(twice).count() == 0 and twice.exceptAll(once).count() == 0
    # The winning version of a re-sent event is its last parsed line.
    last = (parsed.filter("parsed").groupBy("event_id").agg(F.max_by(F.struct(*EVENT_COLUMNS), F.struct("file_path", "line_number")).alias("r"))
            .select("r.*"))
    assert last.exceptAll(once.join(last.select("event_id"), "event_id").select(*EVENT_COLUMNS)).count() == 0


def test_file_listing_matches_sql(spark, data_root):
    root = os.path.join(data_root, "sf0.01")
    assert_same(delivery.staged_file_listing(spark, root), duck(root), delivery.STAGED_FILE_LISTING_SQL)


def test_resume_after_stops_equals_one_merge(spark, data_root, scratch_dir):
    root = os.path.join(data_root, "odd")
    lines = spark.read.parquet(os.path.join(root, "event_file_lines.parquet"))
    stored = spark.read.parquet(os.path.join(root, "game_events.parquet"))
    # Split the delivery into several files so that stops fall between them.
    split = lines.withColumn("file_path", F.concat("file_path", F.lit("#"), (F.col("line_number") % 3).cast("string")))
    header = lines.filter("line_number = 1")
    split = split.filter("line_number != 1").unionByName(
        header.crossJoin(spark.range(3).withColumnRenamed("id", "_i")).select(
            F.concat("file_path", F.lit("#"), F.col("_i").cast("string")).alias("file_path"), "line_number", "line"))
    state = os.path.join(scratch_dir, "state")
    assert len(delivery.load_staged_files(split, state, stop_after_files=1)) == 1
    # A file cut short: its folder holds partial output but the ledger does not list it.
    partial = parse_event_lines(split.filter(F.col("file_path").endswith("#1")).limit(3))
    partial.write.mode("overwrite").parquet(delivery._file_folder(state, sorted(
        r.file_path for r in split.select("file_path").distinct().collect())[1]))
    delivery.load_staged_files(split, state)
    assert delivery.load_staged_files(split, state) == []
    resumed = delivery.merge_loaded_files(stored, state)
    direct = merge_delivery(stored, parse_event_lines(split))
    assert resumed.count() == direct.count()
    assert resumed.exceptAll(direct).count() == 0


def test_changed_and_removed_files_are_loaded_anew(spark, data_root, scratch_dir):
    root = os.path.join(data_root, "odd")
    lines = spark.read.parquet(os.path.join(root, "event_file_lines.parquet"))
    stored = spark.read.parquet(os.path.join(root, "game_events.parquet"))
    first = lines.filter("line_number <= 40")
    second = lines.filter("line_number = 1 OR line_number BETWEEN 41 AND 80")
    gone = first.withColumn("file_path", F.concat("file_path", F.lit("#gone")))
    state = os.path.join(scratch_dir, "state")
    delivery.load_staged_files(first.unionByName(gone), state)
    for delivered in (second, first):
        assert delivery.load_staged_files(delivered, state)
        assert delivery.load_staged_files(delivered, state) == []
        found = delivery.merge_loaded_files(stored, state)
        direct = merge_delivery(stored, parse_event_lines(delivered))
        assert found.exceptAll(direct).isEmpty() and direct.exceptAll(found).isEmpty()


def test_many_files_are_loaded_in_few_steps(spark, scratch_dir, monkeypatch):
    # Staged lines made up for the test; one file is sent again with another card.
    def staged(card):
        rows = [(f"{i:02d}.csv", n, line) for i in range(20) for n, line in (
            (1, "header"), (2, f"{i},1,pick,1,2024-01-01 00:00:00,,,{card if i == 3 else 1},,,,,,8,1"))]
        return spark.createDataFrame(rows, "file_path string, line_number bigint, line string")

    steps, record = [], delivery._record
    monkeypatch.setattr(delivery, "_record", lambda *args: steps.append(1) or record(*args))
    state = os.path.join(scratch_dir, "state")
    assert len(delivery.load_staged_files(staged(5), state)) == 20 and len(steps) <= delivery.LOAD_STEPS
    assert delivery.load_staged_files(staged(7), state) == ["03.csv"]
    stored = spark.createDataFrame([], parse_event_lines(staged(5)).schema)
    found = {r.event_id: r.selected_card_id for r in delivery.merge_loaded_files(stored, state).collect()}
    assert found == {i: 7 if i == 3 else 1 for i in range(20)}


def test_read_stage_lines_from_files(spark, scratch_dir):
    stage = os.path.join(scratch_dir, "stage")
    os.makedirs(os.path.join(stage, "a"))
    with open(os.path.join(stage, "a", "one.csv"), "w") as fh:
        fh.write("h1\nx,1\ny,2\n")
    with open(os.path.join(stage, "two.csv"), "w") as fh:
        fh.write("h2\r\nz,3")
    with Scratch(spark, "lines") as scratch:
        got = sorted((r.file_path, r.line_number, r.line) for r in read_stage_lines(spark, stage, scratch).collect())
    assert got == [("a/one.csv", 1, "h1"), ("a/one.csv", 2, "x,1"), ("a/one.csv", 3, "y,2"),
                   ("two.csv", 1, "h2"), ("two.csv", 2, "z,3")]
    sizes = {os.path.basename(r.file_path): r.bytes for r in list_stage(spark, stage).collect()}
    assert sizes == {"one.csv": 11, "two.csv": 7}


def test_blocks_of_a_file_are_numbered_on(spark, scratch_dir):
    for name, count in (("large.csv", 2000), ("small.csv", 3)):
        with open(os.path.join(scratch_dir, name), "w") as fh:
            fh.writelines(f"line {i}\n" for i in range(1, count + 1))
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "1k")
    try:
        with Scratch(spark, "lines") as scratch:
            lines = read_stage_lines(spark, scratch_dir, scratch)
            assert lines.count() == 2003 and lines.where("line <> concat('line ', line_number)").isEmpty()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_file_load_report_matches_python_counts(spark, data_root, scale):
    root = os.path.join(data_root, scale)
    lines = spark.read.parquet(os.path.join(root, "event_file_lines.parquet")).collect()
    expected = {}
    for r in lines:
        entry = expected.setdefault(r.file_path, [0, 0, 0, set()])
        if r.line_number == 1:
            continue
        parsed = python_parse(r.line)
        entry[0] += 1
        entry[1 if parsed is not None else 2] += 1
        if parsed is not None and parsed[0] is not None:
            entry[3].add(parsed[0])
    got = {r.file_path: [r.data_lines, r.parsed_lines, r.rejected_lines, r.distinct_event_ids]
           for r in delivery.stage_file_load_report(spark, root, database=f"ledger_{scale.replace('.', '_')}").collect()}
    assert got == {k: [a, b, c, len(d)] for k, (a, b, c, d) in expected.items()}
