"""Physical plans: pruned and filtered scans, no Python in the model jobs, no event re-shuffle."""

import os

import pytest
from pyspark.sql import functions as F

from livedeck.operators import rounds as rounds_ops
from livedeck.operators import sessions as session_ops
from livedeck.plans import reports
from livedeck.sources.tables import events
from tests.builders import event, events_df


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def _indent(line):
    return len(line) - len(line.lstrip(" :+-"))


def _parents_of_layout_scans(plan):
    """The first operator above each scan of a laid-out timeline, skipping row conversions."""
    lines = plan.splitlines()
    parents = []
    for i, line in enumerate(lines):
        if "Scan" in line and "livedeck_scratch.layout" in line:
            depth = _indent(line)
            for above in reversed(lines[:i]):
                if _indent(above) < depth:
                    depth = _indent(above)
                    name = above.strip(" :+-").split(" ")[0].split("(")[0]
                    if name not in ("ColumnarToRow", "Project", "Filter", "InputAdapter", "WholeStageCodegen"):
                        parents.append(name)
                        break
    return parents


@pytest.fixture()
def sf(data_root):
    return os.path.join(data_root, "sf0.001")


def test_report_scans_read_only_needed_columns(spark, sf):
    plan = _plan(reports.daily_active_viewers(spark, sf))
    assert "ReadSchema: struct<event_id:bigint,user_id:bigint,timestamp_utc:timestamp,game_id:smallint>" in plan
    assert "IsNotNull(user_id)" in plan and "IsNotNull(timestamp_utc)" in plan


def test_type_filter_reaches_the_scan(spark, sf):
    plan = _plan(reports.card_pick_counts(spark, sf))
    assert "EqualTo(message_type_id,1)" in plan


@pytest.mark.parametrize("job", [session_ops.corrected_sessions, session_ops.reference_sessions,
                                 session_ops.next_event_gap, rounds_ops.rounds])
def test_models_run_without_python_and_read_a_bucketed_layout(spark, sf, job):
    plan = _plan(job(events(spark, sf)))
    assert "PythonUDF" not in plan and "ArrowEvalPython" not in plan and "BatchEvalPython" not in plan
    if job is not rounds_ops.rounds:
        assert "Bucketed: true" in plan
        # Windows and the summary aggregation read the bucketed layout directly: the
        # events are not shuffled again after the layout is written.
        parents = _parents_of_layout_scans(plan)
        assert parents and "Exchange" not in parents, parents


def test_a_round_with_most_picks_is_split(spark):
    settings = {"spark.sql.autoBroadcastJoinThreshold": "-1",
                "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "20KB",
                "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
                "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10KB",
                "spark.sql.files.maxPartitionBytes": "20KB", "spark.sql.files.openCostInBytes": "1"}
    small = [event(1000 * user + i, 10 * i, kind, user_id=user, selected_card_id=1) for user in range(2, 60) for i, kind in enumerate((0, 1, 2))]
    picks = spark.range(100_000, 140_000).selectExpr(
        "id AS event_id", "1L AS user_id", "id % 5000 + 1 AS later", "id AS card")
    base = events_df(spark, [*small, event(1, 0), event(900_000, 6000, 2)])
    sample = events_df(spark, [event(2, 1, 1)])
    many = picks.join(sample.drop("event_id", "user_id"), how="left").withColumn(
        "timestamp_utc", F.expr("timestamp_utc + make_interval(0, 0, 0, 0, 0, 0, later)")).withColumn(
        "selected_card_id", F.expr("CAST(card % 100 AS SMALLINT)")).select(base.columns)
    before = {name: spark.conf.get(name) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        found = rounds_ops.rounds(base.unionByName(many), bucket_seconds=300)
        assert len(found.collect()) == 40_000 + 58
        assert "skew=true" in _plan(found)
    finally:
        for name, value in before.items():
            spark.conf.set(name, value)


def test_rounds_shuffle_events_once_before_they_are_tagged(spark):
    tagged = rounds_ops.tag_round_ends(events_df(spark, [event(1, 0), event(2, 9, 2)]), checkpoint=False)
    plan = _plan(tagged)
    assert "livedeck_scratch.layout" not in plan and "Join" not in plan
