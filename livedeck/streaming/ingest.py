"""Continuous ingest of staged event files: parse each new file and upsert its events.

The event table is a view of two stored tables: the events it started from, and the changes
that arrived since. Each micro-batch parses its new files, sets aside lines that do not parse, and
adds the last version of each event id in the batch (by file path, then line number) to the
changes. So a batch writes as much as it brings, however large the table is. The view has the last
version of each changed id, and all other events as they were. Files are taken one micro-batch at
a time in arrival order, and the query's checkpoint records which files were processed, so after a
restart no file is applied twice and none is skipped; a batch that is replayed replaces its own changes.
"""

from __future__ import annotations

import posixpath
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from livedeck.operators.audits import dealt
from livedeck.operators.staged_csv import merge_delivery, parse_event_lines
from livedeck.runtime import Scratch
from livedeck.schemas import EVENT_COLUMNS
from livedeck.sources.stage import number_lines, relative_path
from livedeck.storage import save_table

def stage_file_stream(spark: SparkSession, stage: str, glob: str = "", files_per_batch: int = 1) -> DataFrame:
    """New files under ``stage`` at any depth (below those that match ``glob``) as a stream of lines.

    Rows are (file_path relative to ``stage``, block, value), still without line numbers: these
    take all blocks of a file, and each batch has whole files.
    """
    root = stage.rstrip("/") + "/"
    files = spark.readStream.options(maxFilesPerTrigger=files_per_batch, lineSep="\n", recursiveFileLookup=True)
    return files.format("text").load(root + glob).select(
        relative_path(F.col("_metadata.file_path"), root).alias("file_path"),
        F.col("_metadata.file_block_start").alias("block"), "value")


def start_event_table(stored: DataFrame, table: str) -> None:
    """Create the ingested event table ``table`` from the stored events, each exact repeat once.

    The stored events are bucketed by id, so that reading the table does not shuffle them. When many
    changes have gathered, a new table started from this one holds them as stored events.
    """
    spark, columns = stored.sparkSession, ", ".join(EVENT_COLUMNS)
    rows = dealt(stored.select(*EVENT_COLUMNS), "event_id").dropDuplicates()
    buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
    save_table(rows.write.mode("overwrite").format("parquet").bucketBy(buckets, "event_id"), spark, f"{table}_stored")
    none = stored.select(*EVENT_COLUMNS).limit(0).withColumns({
        "applied": F.current_timestamp(), "feed": F.lit(""), "batch_id": F.lit(0).cast("long")})
    save_table(none.write.mode("overwrite").format("parquet").partitionBy("feed", "batch_id"), spark, f"{table}_changes")
    spark.sql(f"""
        CREATE OR REPLACE VIEW {table} AS
        SELECT {columns} FROM {table}_stored AS s
        WHERE NOT EXISTS (SELECT 1 FROM {table}_changes AS c WHERE c.event_id = s.event_id)
          AND (event_id IS NOT NULL OR (SELECT COUNT(*) FROM {table}_changes WHERE event_id IS NULL) = 0)
        UNION ALL
        SELECT event.* FROM (SELECT max_by(struct({columns}), struct(applied, batch_id)) AS event
                             FROM {table}_changes GROUP BY event_id)""")


def upsert_batch(lines: DataFrame, batch_id: int, table: str, quarantine: str) -> None:
    """Parse one batch of staged lines, quarantine bad ones and upsert the rest by event_id.

    ``lines`` are rows of ``stage_file_stream``. An event without an id replaces the stored one
    without an id. A batch is known by its number and its feed's folder ``quarantine``.
    """
    spark = lines.sparkSession
    with Scratch(spark, "ingest") as scratch:
        lines = number_lines(lines, scratch)
        parsed = scratch.store(parse_event_lines(lines))
        if parsed.isEmpty():
            return
        rejected = parsed.filter(~F.col("parsed")).select("file_path", "line_number")
        rejected.join(lines, ["file_path", "line_number"]).write.mode("overwrite").parquet(
            posixpath.join(quarantine, f"batch_id={batch_id}")
        )
        winners = merge_delivery(parsed.select(*EVENT_COLUMNS).limit(0), parsed)
        feed = uuid.uuid5(uuid.NAMESPACE_URL, quarantine).hex
        spark.sql(f"INSERT OVERWRITE {table}_changes PARTITION (feed = '{feed}', batch_id = {batch_id}) "
                  "SELECT *, current_timestamp() FROM {winners}", winners=winners)


def ingest(stream: DataFrame, table: str, quarantine: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Start the ingest query: every new staged file is parsed and upserted into ``table``."""

    def each(batch: DataFrame, batch_id: int) -> None:
        upsert_batch(batch, batch_id, table, quarantine)

    writer = stream.writeStream.option("checkpointLocation", checkpoint).foreachBatch(each)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()
