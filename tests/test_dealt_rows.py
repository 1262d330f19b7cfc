"""Rows of large tables are dealt over all shuffle partitions before they are compared."""

import os

from livedeck.operators import audits
from livedeck.plans import loading, reports, watching

SLOTS = "card_position short, card_id long, event_id long, match_end_card boolean"


def _compared_as_read(df):
    """Whether rows are aggregated in the tasks that read them."""
    steps = [line.strip(" :+-") for line in df._jdf.queryExecution().optimizedPlan().toString().splitlines()]
    above = steps[:next(i for i, s in enumerate(steps) if s.startswith(("Relation", "LogicalRDD")))]
    return next(s for s in reversed(above) if s.startswith(("Aggregate", "RepartitionByExpression"))).startswith("Aggregate")


def _slots(spark):
    # Hand slots made up for the test.
    return spark.createDataFrame([(0, 1, 1, False), (0, 1, 1, False), (1, 1, 1, True), (0, 2, 2, None), (0, 2, None, True)], SLOTS)


def test_key_violations(spark):
    found = audits.key_violations(_slots(spark), "card_hands", ["event_id", "card_id"])
    assert not _compared_as_read(found)
    assert {tuple(r) for r in found.collect()} == {("card_hands", "1|1", 3, 2), ("card_hands", "NULL|2", 1, 1)}


def test_keys_checked_before_a_load(spark):
    assert not _compared_as_read(loading._violations("card_hands", _slots(spark), {}))


def test_hand_card_frequency(spark, scratch_dir):
    _slots(spark).write.parquet(os.path.join(scratch_dir, "card_hands.parquet"))
    spark.createDataFrame([(1,)], "card_id short").write.parquet(os.path.join(scratch_dir, "cards.parquet"))
    found = reports.hand_card_frequency(spark, scratch_dir)
    assert not _compared_as_read(found)
    assert {tuple(r) for r in found.collect()} == {(1, 2, 1, 1, True), (2, 2, 1, 1, False)}


def test_running_total(spark):
    keys = ["user_id"]
    rows = spark.createDataFrame([(1, 10, 1), (1, 4000, 2), (1, 4001, 3), (2, 5, 4)], "user_id long, second long, n long")
    dealt = watching.by_hour(rows, keys)
    assert dealt.rdd.getNumPartitions() == int(spark.conf.get("spark.sql.shuffle.partitions"))
    assert {(r.second, r.total) for r in watching.running_total(dealt, keys, "n").collect()} == {(10, 1), (4000, 3), (4001, 6), (5, 4)}
