"""Long quoted fields, look-alike file names and white space in staged text."""

from pyspark.sql import functions as F

from livedeck.functions.text import card_id_list
from livedeck.operators.staged_csv import merge_delivery, parse_event_lines
from livedeck.plans.delivery import _file_folder
from livedeck.schemas import EVENT_COLUMNS
from tests.builders import events_df


def _line(reason: str) -> str:
    fields = {"event_id": "7", "user_id": "1", "message_type_id": "3", "reason": reason}
    return ",".join(fields.get(c, "") for c in EVENT_COLUMNS)


def test_fields_of_many_doubled_quotes_and_of_a_megabyte_parse(spark):
    quotes, long = '""' * 50_000, "x" * 1_000_000
    lines = spark.createDataFrame(
        [("a.csv", 2, _line(f'"{quotes}"')), ("a.csv", 3, _line(f'"{long}"'))],
        "file_path string, line_number bigint, line string")
    reasons = {r.line_number: r.reason for r in parse_event_lines(lines).collect()}
    assert reasons == {2: '"' * 50_000, 3: long}


def test_files_with_look_alike_paths_have_folders_of_their_own():
    assert _file_folder("state", "a/b.csv") != _file_folder("state", "a_b.csv")


def test_pieces_of_any_white_space_are_dropped(spark):
    row = spark.createDataFrame([("1,\t, 2\n,",)], "ids string").select(card_id_list(F.col("ids")).alias("ids")).first()
    assert row.ids == [1, 2]


def test_a_line_is_split_once_however_its_fields_are_used(spark):
    lines = spark.createDataFrame([("a.csv", 2, "1")], "file_path string, line_number bigint, line string")
    delivered = merge_delivery(events_df(spark, []), parse_event_lines(lines))
    plan = delivered._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("split(line") == 1
