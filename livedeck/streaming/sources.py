"""Streaming readers of the event feed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from livedeck.schemas import EVENT_SCHEMA


def event_stream(spark: SparkSession, folder: str, files_per_batch: int = 1) -> DataFrame:
    """Event files landing in ``folder`` (Parquet, the event schema) as a stream of event rows.

    Files are taken in arrival order, ``files_per_batch`` per micro-batch; the query's
    checkpoint records which files were read.
    """
    return spark.readStream.schema(EVENT_SCHEMA).option("maxFilesPerTrigger", files_per_batch).parquet(folder)
