"""Run a SQL statement with DuckDB over the stored tables and compare it with a DataFrame."""

from __future__ import annotations

import datetime as dt
import math
import os
from collections import Counter

import duckdb

TABLES = ("games", "game_seasons", "cards", "game_events", "card_hands", "event_file_lines")


def duck(root: str):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(root, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, dt.datetime):
        if v.tzinfo is None:
            v = v.replace(tzinfo=dt.timezone.utc)
        return v.astimezone(dt.timezone.utc).isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return round(v, 9)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def rows_of_arrow(table):
    cols = table.column_names
    return cols, [tuple(_norm(r[c]) for c in cols) for r in table.to_pylist()]


def assert_same(df, con, sql, keyless_ok=True):
    spark_cols, spark_rows = rows_of_arrow(df.toArrow())
    duck_cols, duck_rows = rows_of_arrow(con.sql(sql).to_arrow_table())
    assert spark_cols == duck_cols, (spark_cols, duck_cols)
    a, b = Counter(spark_rows), Counter(duck_rows)
    only_spark = list((a - b).elements())[:5]
    only_duck = list((b - a).elements())[:5]
    assert a == b, f"{len(spark_rows)} vs {len(duck_rows)} rows; spark only {only_spark}; sql only {only_duck}"
