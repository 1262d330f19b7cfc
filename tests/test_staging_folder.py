"""The staging folder load against a plain Python reading of the same files."""

import csv
import os
import re

import pytest

from livedeck.plans import loading
from livedeck.schemas import TABLE_SPECS
from tests.test_delivery import INT, python_parse

TABLES = {"cards": "card_file_lines", "game_events": "event_file_lines", "card_hands": "hand_file_lines"}


def _value(text, kind):
    """(value, whether it parses) of one field that is not NULL."""
    if kind == "string":
        return text, True
    if kind == "boolean":
        return text.lower() == "true", text.lower() in ("true", "false")
    bits = {"smallint": 15, "bigint": 63}[kind]
    return (int(text), -2 ** bits <= int(text) < 2 ** bits) if INT.match(text) else (None, False)


def parse_plain(name, line):
    """The fields of a line by name; None if it does not parse."""
    fields = TABLE_SPECS[name].schema.fields
    if name == "game_events":
        row = python_parse(line)
        return None if row is None else dict(zip([f.name for f in fields], row, strict=True))
    if name == "cards":
        raw = next(csv.reader([line], strict=True))
        quoted = [f.startswith('"') for f in re.findall(r'(?:^|,)((?:"(?:[^"]|"")*")|[^,]*)', line)]
    else:
        raw = line.split(",")
        quoted = [False] * len(raw)
    if len(raw) != len(fields):
        return None
    row = {}
    for field, text, in_quotes in zip(fields, raw, quoted, strict=True):
        row[field.name], fits = (None, True) if not in_quotes and text in ("", "\\N") else _value(text, field.dataType.simpleString())
        if not fits:
            return None
    return row


def _expected(lines, pairs):
    """Reasons against every line, tables in their loading order."""
    found, accepted = {}, {}
    for name in loading.STAGED_TABLES:
        spec, rows, reasons = TABLE_SPECS[name], {}, {}
        for place, line in lines[name].items():
            row = rows[place] = parse_plain(name, line)
            if row is None:
                reasons[place] = {"unparsed"}
                continue
            mine = reasons[place] = set()
            if any(row[c] is None for c in spec.not_null):
                mine.add("null_value")
            if any(row[c] is not None and len(row[c]) > n for c, n in spec.max_lengths.items()):
                mine.add("too_long")
            if name == "card_hands":
                known = {"card_id": {k[0] for k in accepted["cards"]}, "event_id": {k[0] for k in accepted["game_events"]}}
                if any(row[c] is not None and row[c] not in ids for c, ids in known.items()):
                    mine.add("unknown_parent")
            elif None not in (row["season_id"], row["game_id"]) and (row["season_id"], row["game_id"]) not in pairs:
                mine.add("unknown_season_game")
        keys = {place: row and tuple(row[c] for c in spec.primary_key) for place, row in rows.items()}
        last = {}
        for place in sorted(rows):
            if not reasons[place]:
                last[keys[place]] = place
        for place, key in keys.items():
            if key and None not in key and last.get(key, place) > place:
                reasons[place].add("superseded")
        accepted[name] = {keys[place] for place in rows if not reasons[place]}
        found |= {(name, *place): sorted(r) for place, r in reasons.items()}
    return found, accepted


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_every_line_is_accounted_for(spark, data_root, scratch_dir, scale):
    root, lines = os.path.join(data_root, scale), {}
    for name, table in TABLES.items():
        stored = {(r.file_path, r.line_number): r.line for r in spark.read.parquet(os.path.join(root, f"{table}.parquet")).collect()}
        lines[name] = {place: line for place, line in stored.items() if place[1] > 1}
        for path in {path for path, _ in stored}:
            os.makedirs(os.path.dirname(os.path.join(scratch_dir, path)), exist_ok=True)
            with open(os.path.join(scratch_dir, path), "w", newline="") as fh:
                fh.writelines(stored[place] + "\n" for place in sorted(p for p in stored if p[0] == path))
    seasons = spark.read.parquet(os.path.join(root, "game_seasons.parquet"))
    expected, accepted = _expected(lines, {(r.season_id, r.game_id) for r in seasons.collect()})
    database = f"staging_{scale.replace('.', '_')}"
    found = loading.load_staging_folder(spark, scratch_dir, seasons, database).collect()
    assert {(r.table_name, r.file_path, r.line_number): r.reasons for r in found} == expected
    assert len(found) == len(expected) and all(r.accepted == (not r.reasons) for r in found)
    for name, keys in accepted.items():
        stored = spark.table(f"{database}.{name}").select(*TABLE_SPECS[name].primary_key).collect()
        assert len(stored) == len(keys) and {tuple(r) for r in stored} == keys
    rejected = spark.table(f"{database}.staged_lines_rejected").collect()
    assert {(r.table_name, r.file_path, r.line_number, r.line) for r in rejected} == {
        (*k, lines[k[0]][k[1:]]) for k, reasons in expected.items() if reasons}
