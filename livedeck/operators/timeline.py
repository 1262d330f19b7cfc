"""Viewer timelines laid out for parallel, skew-proof scans.

A timeline is the event sequence of one key K = (season_id, game_id, user_id). One viewer can
hold a large share of all events, so a timeline is never handed whole to one task. Events are
hash-partitioned by (K, time bucket) instead, and every scan runs in two passes:

1. Inside each (K, bucket), window functions compute what depends only on that bucket.
2. A summary with one row per non-empty (K, bucket) carries values across bucket edges (the
   previous bucket's last time, the next bucket's first time, running minima). The summary
   is small next to the events, and joining it back on (K, bucket) shuffles only the summary,
   because the events are already partitioned that way.

``season_id`` and ``game_id`` may be NULL and a NULL is a key value of its own. Joins would
reject NULL keys, so the layout adds non-NULL surrogates ``_sk`` and ``_gk``.
"""

from __future__ import annotations

import posixpath
import uuid

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from livedeck.functions.timefn import time_bucket

# Width of a timeline bucket. An hour keeps a busy viewer's timeline spread over many tasks
# while typical viewers, who play in bursts, touch only a few buckets.
DEFAULT_BUCKET_SECONDS = 3600

# Surrogate for a NULL season or game: outside the 16-bit range of the real values.
NULL_KEY_PART = 1 << 16

KEY_COLS = ["_sk", "_gk", "user_id"]
PART_COLS = KEY_COLS + ["_tb"]

# Catalog database of the bucketed scratch tables a job writes under the checkpoint folder.
SCRATCH_DATABASE = "livedeck_scratch"


def surrogate(c: Column) -> Column:
    return F.coalesce(c.cast("int"), F.lit(NULL_KEY_PART))


def restore(c: Column) -> Column:
    return F.when(c != NULL_KEY_PART, c).cast("short")


def with_parts(df: DataFrame, ts: str, bucket_seconds: int) -> DataFrame:
    """Add key surrogates, the time bucket and the time in microseconds."""
    return (
        df.withColumn("_sk", surrogate(F.col("season_id")))
        .withColumn("_gk", surrogate(F.col("game_id")))
        .withColumn("_tb", time_bucket(F.col(ts), bucket_seconds))
        .withColumn("_us", F.unix_micros(F.col(ts)))
    )


def with_layout(df: DataFrame, ts: str = "timestamp_utc",
                bucket_seconds: int = DEFAULT_BUCKET_SECONDS, checkpoint: bool = True) -> DataFrame:
    """Add key surrogates, the time bucket and epoch columns, then partition by (K, bucket).

    The laid-out rows are read twice, by the in-bucket windows and by the bucket summary,
    so by default they are written once as a table bucketed by (K, bucket) under the shared
    checkpoint folder (see ``materialize_bucketed``). Reading it back keeps the partitioning,
    so the windows, the summary aggregation and the summary join add no shuffle of events.
    """
    n = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    laid = with_parts(df, ts, bucket_seconds).repartition(n, *PART_COLS)
    return materialize_bucketed(laid, PART_COLS, n) if checkpoint else laid


def materialize_bucketed(df: DataFrame, cols: list[str], buckets: int) -> DataFrame:
    """Write ``df`` as a table bucketed by ``cols`` under the checkpoint folder and read it back.

    A plain ``checkpoint()`` forgets the hash partitioning when adaptive execution is on,
    so every later window or join would shuffle the rows again. A bucketed table keeps it:
    its scan reports hash partitioning on ``cols`` with ``buckets`` partitions, the same
    hash Spark's shuffles use. The write also cuts the lineage, so a lost executor does not
    send the job back to the raw events.
    """
    from livedeck.runtime import checkpoint_root

    spark = df.sparkSession
    name = f"layout_{uuid.uuid4().hex}"
    path = posixpath.join(checkpoint_root(spark), "livedeck", "layouts", name)
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {SCRATCH_DATABASE}")
    (df.write.mode("overwrite").format("parquet").bucketBy(buckets, *cols).option("path", path)
     .saveAsTable(f"{SCRATCH_DATABASE}.{name}"))
    return spark.table(f"{SCRATCH_DATABASE}.{name}")


def in_bucket(order: Column) -> Window:
    """Window over one (K, bucket), ordered by ``order``."""
    return Window.partitionBy(*PART_COLS).orderBy(order)


def across_buckets(order: Column) -> Window:
    """Window over the bucket summary of one K, ordered by ``order``."""
    return Window.partitionBy(*KEY_COLS).orderBy(order)


def attach_summary(events: DataFrame, summary: DataFrame) -> DataFrame:
    """Join the per-(K, bucket) summary back to the events of that bucket."""
    return events.join(summary, on=PART_COLS, how="inner")


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` as Parquet under the shared checkpoint folder and continue from the files.

    Several branches of a job read the result; Catalyst prunes and filters each branch
    differently, so their shuffles would not be shared and the whole upstream plan would
    run once per branch. Reading Parquet files back, each branch scans only its columns and
    pushes its filters into the scan, and the lineage is cut, so a lost executor does not
    send the job back to the raw events.
    """
    from livedeck.runtime import checkpoint_root

    spark = df.sparkSession
    path = posixpath.join(checkpoint_root(spark), "livedeck", "stages", uuid.uuid4().hex)
    df.write.parquet(path)
    return spark.read.parquet(path)
