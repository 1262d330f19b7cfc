"""Staged CSV files read with the declared schema; seeded dimension tables."""

import os

import pytest
from pyspark.sql import types as T

from livedeck.operators import audits
from livedeck.plans import loading
from livedeck.sources.stage import read_staged_csv

SCHEMA = T.StructType([T.StructField("id", T.LongType()), T.StructField("text", T.StringType()),
                       T.StructField("n", T.ShortType())])


def _write(folder, name, body):
    os.makedirs(folder, exist_ok=True)
    with open(os.path.join(folder, name), "w") as fh:
        fh.write(body)


def test_quotes_nulls_and_headers(spark, scratch_dir):
    # Made-up staged files: two under one prefix, each with its own header.
    stage = os.path.join(scratch_dir, "stage", "events")
    _write(stage, "a.csv", 'id,text,n\n1,"1,2,3",5\n2,"a""b",\n')
    _write(stage, "b.csv", 'id,text,n\n3,\\N,7\n4,"",8\n')
    rows = {r.id: (r.text, r.n) for r in read_staged_csv(spark, stage, SCHEMA).collect()}
    assert rows == {1: ("1,2,3", 5), 2: ('a"b', None), 3: (None, 7), 4: ("", 8)}


def test_bad_value_fails_the_load(spark, scratch_dir):
    stage = os.path.join(scratch_dir, "bad")
    _write(stage, "a.csv", "id,text,n\n1,x,40000\n")
    with pytest.raises(Exception):
        read_staged_csv(spark, stage, SCHEMA).collect()


def test_seeded_dimensions_pass_their_audits(spark):
    tables = loading.seed_dimensions(spark, database="seed_test")
    assert tables["games"].count() == 4 and tables["game_seasons"].count() == 14
    assert audits.key_violations(tables["game_seasons"], "game_seasons", ["season_id", "game_id"]).count() == 0
    assert audits.orphan_values(tables["game_seasons"], ["game_id"], tables["games"], ["game_id"]).count() == 0
    lengths = {r.column_name: r.over_limit_rows for r in audits.length_summary(tables["game_seasons"], "game_seasons", {"name": 13}).collect()}
    assert lengths == {"name": 0}


def test_table_rewrite_in_a_fresh_catalog(spark, scratch_dir):
    # A table folder left by an earlier session that the catalog does not know.
    from livedeck.storage import write_table
    spark.sql("CREATE DATABASE IF NOT EXISTS rewrite_test")
    write_table(spark.range(3), "t", "rewrite_test")
    spark.sql("DROP TABLE rewrite_test.t")
    assert write_table(spark.range(5), "t", "rewrite_test").count() == 5


def test_create_typed_table_keeps_the_declared_schema(spark):
    from livedeck.schemas import EVENT_SCHEMA
    from livedeck.storage import create_typed_table
    table = create_typed_table(spark, "typed_test", "game_events", EVENT_SCHEMA)
    assert table.count() == 0
    assert [(f.name, f.dataType) for f in table.schema.fields] == [(f.name, f.dataType) for f in EVENT_SCHEMA.fields]
