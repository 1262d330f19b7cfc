"""Parsing staged CSV lines into typed rows, and merging delivered events into stored ones.

A line splits on commas outside double quotes. A quoted field loses its enclosing quotes
and each doubled quote inside becomes one; an empty unquoted field or an unquoted ``\\N`` is
NULL, while a quoted empty field is an empty string. In files without quoting, a double quote
is plain text. A line parses when it has exactly the fields of its table, its integers are decimal and fit
their type, its booleans are ``true`` or ``false`` in any case, and its times are valid UTC
times written ``YYYY-MM-DD HH:MM:SS[.f]`` or ``YYYY-MM-DDTHH:MM:SS.ffffffZ``. Everything runs as built-in string expressions on the
executors; no Python touches a line.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from livedeck.schemas import EVENT_COLUMNS, EVENT_SCHEMA

# A comma followed by an even number of quotes up to the end of the line lies outside quotes.
# Possessive groups never step back, so long fields do not exhaust the matcher's stack.
FIELD_SEPARATOR = r',(?=(?:[^"]*+"[^"]*+")*+[^"]*+$)'
QUOTED_FIELD = r'^"((?:[^"]|"")*+)"$'
DECIMAL_INTEGER = r"^[+-]?[0-9]+$"
SPACE_TIME = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?$"
ISO_UTC_TIME = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}\.[0-9]{6}Z$"
NULL_MARKER = "\\N"

LINE_COLUMNS = ["file_path", "line_number", "line"]


def field_value(raw: Column, quoted: bool = True) -> Column:
    """The text of one raw field, or NULL for an empty unquoted field or an unquoted NULL marker."""
    if not quoted:
        return F.when((raw != "") & (raw != F.lit(NULL_MARKER)), raw)
    unquoted = F.replace(F.regexp_extract(raw, QUOTED_FIELD, 1), F.lit('""'), F.lit('"'))
    return (
        F.when(raw.startswith('"') & raw.rlike(QUOTED_FIELD), unquoted)
        .when((raw == "") | (raw == F.lit(NULL_MARKER)), F.lit(None).cast("string"))
        .otherwise(raw)
    )


def _typed(value: Column, dtype) -> tuple[Column, Column]:
    """(typed value, valid flag) for one field value."""
    name = dtype.simpleString()
    if name in ("bigint", "smallint"):
        typed = F.when(value.rlike(DECIMAL_INTEGER), value.try_cast(name))
        return typed, value.isNull() | typed.isNotNull()
    if name == "boolean":
        typed = F.when(F.lower(value).isin("true", "false"), F.lower(value) == "true")
        return typed, value.isNull() | typed.isNotNull()
    if name == "timestamp":
        well_formed = value.rlike(SPACE_TIME) | value.rlike(ISO_UTC_TIME)
        as_utc = F.concat(F.regexp_replace(value, "Z$", ""), F.lit("Z"))
        typed = F.when(well_formed, as_utc.try_cast("timestamp"))
        return typed, value.isNull() | typed.isNotNull()
    return value, F.lit(True)


def parse_lines(lines: DataFrame, schema: StructType, quoted: bool = True) -> DataFrame:
    """Typed rows of ``schema`` from staged lines (file_path, line_number, line).

    Line 1 of each file is its header and is skipped. Returns file_path, line_number,
    ``parsed`` and the columns of ``schema``, all NULL when the line does not parse.
    """
    data = lines.filter(F.col("line_number") != 1)
    data = _once(data, F.split(F.col("line"), FIELD_SEPARATOR if quoted else ",", -1), "_fields").select(
        "file_path", "line_number", "_fields")
    typed_cols, checks = [], [F.size("_fields") == len(schema.fields)]
    for i, field in enumerate(schema.fields):
        raw = F.try_element_at(F.col("_fields"), F.lit(i + 1))
        typed, ok = _typed(field_value(raw, quoted), field.dataType)
        typed_cols.append(typed.cast(field.dataType).alias(field.name))
        checks.append(ok)
    parsed = checks[0]
    for c in checks[1:]:
        parsed = parsed & c
    row = F.when(F.coalesce(parsed, F.lit(False)), F.struct(*typed_cols))
    out = _once(data, row, "_row")
    return out.select(
        "file_path", "line_number", F.col("_row").isNotNull().alias("parsed"),
        *[F.col("_row")[c].alias(c) for c in schema.names],
    )


def _once(df: DataFrame, value: Column, name: str) -> DataFrame:
    """``df`` with ``value`` as a column that is worked out once per row.

    An ordinary column is copied into each filter and column that uses it, so a line would be split
    again for every field and every check of it. What an explode returns is not copied.
    """
    return df.select("*", F.explode(F.array(value)).alias(name))


def parse_event_lines(lines: DataFrame) -> DataFrame:
    """Typed event rows from staged lines of the event feed."""
    return parse_lines(lines, EVENT_SCHEMA)


def merge_delivery(stored: DataFrame, parsed: DataFrame) -> DataFrame:
    """Upsert parsed delivery rows into the stored events by event_id; the last version wins.

    Versions of one event are ordered: the stored row first, then delivery lines by
    file_path and line_number. One aggregation by event_id keeps the last with ``max_by``;
    it combines map-side, so a much re-sent event does not weigh on one task. Merging the
    same delivery again leaves the result unchanged.
    """
    row = F.struct(*[F.col(c) for c in EVENT_COLUMNS])
    base = stored.select(*EVENT_COLUMNS).dropDuplicates().select(
        F.col("event_id").alias("_id"), row.alias("_row"),
        F.struct(F.lit(0).alias("p"), F.lit("").alias("f"), F.lit(0).cast("long").alias("n")).alias("_v"),
    )
    delivered = parsed.filter(F.col("parsed")).select(
        F.col("event_id").alias("_id"), row.alias("_row"),
        F.struct(F.lit(1).alias("p"), F.col("file_path").alias("f"), F.col("line_number").alias("n")).alias("_v"),
    )
    return (
        base.unionByName(delivered)
        .groupBy("_id")
        .agg(F.max_by("_row", "_v").alias("_row"))
        .select("_row.*")
    )
