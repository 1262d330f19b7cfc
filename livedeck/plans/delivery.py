"""Jobs over the staged delivery of the event feed: parse, report, merge, resume.

The staged files arrive as lines (file_path, line_number, line): either the stored
``event_file_lines`` table, or lines read from a staging folder with
``livedeck.sources.stage.read_stage_lines``.

Merged event tables are written as a new versioned table, and a catalog view is then
pointed at it in one statement, so readers of the view see the old or the new table and
never a half-written one.
"""

from __future__ import annotations

import hashlib
import posixpath
import re
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from livedeck.operators.staged_csv import merge_delivery, parse_event_lines
from livedeck.runtime import state_dir
from livedeck.schemas import EVENT_COLUMNS
from livedeck.sources.tables import read_table
from livedeck.storage import DEFAULT_DATABASE, ensure_database, write_table

MERGED_EVENTS_VIEW = "game_events_current"


def _lines(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "event_file_lines")


def publish_events(merged: DataFrame, database: str = DEFAULT_DATABASE, view: str = MERGED_EVENTS_VIEW) -> DataFrame:
    """Write a merged event table as a new version and switch the view to it."""
    spark = merged.sparkSession
    version = f"game_events_v{uuid.uuid4().hex[:12]}"
    write_table(merged, version, database)
    spark.sql(f"CREATE OR REPLACE VIEW {database}.{view} AS SELECT * FROM {database}.{version}")
    return spark.table(f"{database}.{view}")


def stage_events_csv_load(spark: SparkSession, root: str, database: str = DEFAULT_DATABASE) -> DataFrame:
    """Parse every staged line into the typed event schema; quarantine lines that do not parse.

    Returns one row per data line: file_path, line_number, parsed and the 15 event columns.
    The lines that do not parse are written with their text to ``staged_lines_rejected``.
    """
    lines = _lines(spark, root)
    parsed = parse_event_lines(lines)
    rejected = parsed.filter(~F.col("parsed")).select("file_path", "line_number").join(
        lines, ["file_path", "line_number"]
    )
    write_table(rejected, "staged_lines_rejected", database)
    return parsed


def staged_file_listing(spark: SparkSession, root: str) -> DataFrame:
    """Each staged file with its line count (header included) and size in bytes.

    A file's size is the UTF-8 length of its lines plus one byte per line break.
    """
    return _lines(spark, root).groupBy("file_path").agg(
        F.count(F.lit(1)).alias("lines"),
        F.sum(F.octet_length("line") + 1).cast("long").alias("bytes"),
    )


STAGED_FILE_LISTING_SQL = """
SELECT file_path, COUNT(*) AS lines, CAST(SUM(strlen(line) + 1) AS BIGINT) AS bytes
FROM event_file_lines GROUP BY file_path
"""


def file_load_report(parsed: DataFrame) -> DataFrame:
    """Per file: data lines, parsed and rejected lines, and distinct event ids parsed."""
    return parsed.groupBy("file_path").agg(
        F.count(F.lit(1)).alias("data_lines"),
        F.count_if(F.col("parsed")).alias("parsed_lines"),
        F.count_if(~F.col("parsed")).alias("rejected_lines"),
        F.count_distinct(F.when(F.col("parsed"), F.col("event_id"))).alias("distinct_event_ids"),
    )


def stage_file_load_report(spark: SparkSession, root: str, database: str = DEFAULT_DATABASE) -> DataFrame:
    """The ledger of loaded staged files, written as ``staged_file_ledger`` and returned.

    Files with no data line (a header only) are listed with zero counts.
    """
    lines = _lines(spark, root)
    report = file_load_report(parse_event_lines(lines))
    files = lines.select("file_path").distinct()
    zero = F.lit(0).cast("long")
    ledger = files.join(report, "file_path", "left").select(
        "file_path", *[F.coalesce(c, zero).alias(c) for c in ("data_lines", "parsed_lines", "rejected_lines", "distinct_event_ids")]
    )
    return write_table(ledger, "staged_file_ledger", database)


def merged_events(spark: SparkSession, root: str) -> DataFrame:
    """The event table after the staged delivery is upserted into it."""
    return merge_delivery(read_table(spark, root, "game_events"), parse_event_lines(_lines(spark, root)))


def merge_event_delivery(spark: SparkSession, root: str, database: str = DEFAULT_DATABASE) -> DataFrame:
    """Parse the delivery, quarantine bad lines, upsert by event_id and publish the result."""
    stage_events_csv_load(spark, root, database)
    return publish_events(merged_events(spark, root), database)


def delivery_event_status(spark: SparkSession, root: str) -> DataFrame:
    """For each delivered event: new, resent or corrected against the stored one, and in which columns.

    The last of its lines counts. Lines that do not parse or name no event are left out.
    """
    row = F.struct(*EVENT_COLUMNS)
    delivered = parse_event_lines(_lines(spark, root)).where("event_id IS NOT NULL").groupBy("event_id").agg(
        F.count("*").alias("lines"), F.max_by(row, F.struct("file_path", "line_number")).alias("sent"))
    # Stored rows of one event are equal.
    stored = read_table(spark, root, "game_events").select("event_id", row.alias("stored"))
    met = delivered.join(stored, "event_id", "left").dropDuplicates(["event_id"])
    differs = [F.when(~F.col(f"sent.{c}").eqNullSafe(F.col(f"stored.{c}")), F.lit(c)) for c in sorted(EVENT_COLUMNS)]
    known = F.col("stored").isNotNull()
    changed = F.when(known, F.filter(F.array(*differs), lambda c: c.isNotNull())).otherwise(F.array().cast("array<string>"))
    return met.withColumn("changed_columns", changed).select(
        "event_id", "lines",
        F.when(~known, "new").when(F.size("changed_columns") == 0, "resent").otherwise("corrected").alias("status"),
        "changed_columns")


# ---------------------------------------------------------------------------------------
# Load in steps that survives stops

# A load takes about this many steps however many files there are; a stop costs one step.
LOAD_STEPS = 8


def _file_folder(state: str, file_path: str) -> str:
    safe = re.sub(r"[^A-Za-z0-9_.-]", "_", file_path)[:150]
    # The digest tells apart paths that look alike once their separators are replaced.
    return posixpath.join(state, "files", f"{safe}-{hashlib.sha256(file_path.encode()).hexdigest()[:16]}")


_LEDGER = "file_path string, step long, fingerprint string, loaded_with string"


def _ledger(spark: SparkSession, state: str) -> dict[str, tuple[int, str | None, str | None]]:
    """The last step and fingerprint of each file, and the name under which its rows are stored.

    There is no fingerprint if its rows do not count, and no name for files stored alone.
    """
    try:
        rows = spark.read.schema(_LEDGER).parquet(posixpath.join(state, "ledger")).groupBy("file_path").agg(
            F.max(F.struct("step", "fingerprint", "loaded_with")).alias("last")).collect()
        return {r.file_path: (r["last"].step or 0, r["last"].fingerprint, r["last"].loaded_with) for r in rows}
    except AnalysisException as exc:
        # The ledger folder appears with the first recorded file.
        if "PATH_NOT_FOUND" in str(exc):
            return {}
        raise


def _record(spark: SparkSession, state: str, entries: list[tuple[str, int, str | None, str | None]]) -> None:
    spark.createDataFrame(entries, _LEDGER).coalesce(1).write.mode("append").parquet(posixpath.join(state, "ledger"))


def _fingerprints(lines: DataFrame) -> dict[str, str]:
    """Per file its line count and the sum of its line hashes."""
    hashed = F.xxhash64("line_number", "line").cast("decimal(20,0)")
    rows = lines.groupBy("file_path").agg(F.concat_ws(":", F.count("*"), F.sum(hashed)).alias("fingerprint")).collect()
    return {r.file_path: r.fingerprint for r in sorted(rows, key=lambda r: r.file_path)}


def load_staged_files(lines: DataFrame, state: str, stop_after_files: int | None = None) -> list[str]:
    """Parse and store staged files in a few steps, recording each file in a durable ledger.

    The files that are not yet in the ledger are dealt into LOAD_STEPS groups. The parsed rows of
    a group are written to a folder of its own (overwriting any partial output of an interrupted
    attempt), and only then are its files appended to the ledger, each with a fingerprint of its
    lines. A restart therefore skips recorded files and redoes those that were cut short, without
    duplicating rows. A file whose lines have changed since is loaded again, and one that ``lines``
    no longer holds stops counting. Returns the files loaded by this call.
    ``stop_after_files`` ends the call early, as a stop would.
    """
    spark = lines.sparkSession
    ledger, files = _ledger(spark, state), _fingerprints(lines)
    # Withdrawn before their folders are touched, so a stop leaves no half-replaced file counted.
    stale = [(f, step + 1, None, None) for f, (step, known, _) in ledger.items() if known is not None and files.get(f) != known]
    if stale:
        _record(spark, state, stale)
        ledger |= {f: (step, None, None) for f, step, _, _ in stale}
    pending = [f for f in files if ledger.get(f, (0, None, None))[1] is None][:stop_after_files]
    size = max(1, -(-len(pending) // LOAD_STEPS))
    for first in range(0, len(pending), size):
        group = pending[first:first + size]
        # The same files make the same name, so only files that are not counted are overwritten.
        name = "\n".join(group)
        together = hashlib.sha256(name.encode()).hexdigest() if len(group) > 1 else None
        parsed = parse_event_lines(lines.filter(F.col("file_path").isin(group)))
        parsed.withColumn("loaded_with", F.lit(together).cast("string")).write.mode("overwrite").parquet(
            _file_folder(state, together or name))
        _record(spark, state, [(f, ledger.get(f, (0, None, None))[0] + 1, files[f], together) for f in group])
    return pending


def merge_loaded_files(stored: DataFrame, state: str) -> DataFrame:
    """The stored events with every ledger-recorded file merged in, last version winning."""
    spark = stored.sparkSession
    done = sorted((f, together or "") for f, (_, fingerprint, together) in _ledger(spark, state).items() if fingerprint is not None)
    schema = parse_event_lines_schema(spark)
    if not done:
        return merge_delivery(stored, spark.createDataFrame([], schema))
    folders = sorted({_file_folder(state, together or f) for f, together in done})
    parsed = spark.read.schema(StructType([*schema.fields, StructField("loaded_with", StringType())])).parquet(*folders)
    # A group's folder still holds the old rows of files that were loaded again since.
    counted = spark.createDataFrame(done, "file_path string, loaded_with string")
    return merge_delivery(stored, parsed.fillna("", ["loaded_with"]).join(counted, ["file_path", "loaded_with"], "left_semi"))


def parse_event_lines_schema(spark: SparkSession):
    empty = spark.createDataFrame([], "file_path string, line_number bigint, line string")
    return parse_event_lines(empty).schema


def resume_interrupted_stage_load(spark: SparkSession, root: str, database: str = DEFAULT_DATABASE,
                                  state: str | None = None) -> DataFrame:
    """Load the delivery's files under a durable ledger, then publish the merged events.

    Run again after a stop, it continues where it stopped and ends with the same table as one
    uninterrupted merge. ``state`` defaults to a folder that follows from ``root`` and
    ``database``, so a restarted job finds its ledger; a new delivery there is told by its lines.
    """
    state = state or state_dir(spark, "staged_load", hashlib.sha256(f"{root}\n{database}".encode()).hexdigest()[:32])
    load_staged_files(_lines(spark, root), state)
    merged = merge_loaded_files(read_table(spark, root, "game_events"), state)
    ensure_database(spark, database)
    return publish_events(merged, database)

