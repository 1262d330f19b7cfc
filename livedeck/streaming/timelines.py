"""Session and round tables maintained from the event stream, revised by late events.

Per micro-batch (``foreachBatch``):

1. The batch's events are stored under ``<store>/batch_id=<id>/key_bucket=<b>``. A batch
   replayed after a stop overwrites its own folder, so no event is stored twice.
2. The timeline keys K present in the batch are the keys whose model rows may change: a
   late event can merge two sessions, split none, or move a round's end.
3. The model rows of a key that end before the batch can matter are settled (see
   ``sessions_settled`` and ``rounds_settled``). The key is recomputed from its stored events
   after that time, reading only the key-bucket folders of the batch. The key buckets of the
   model table are rewritten, carrying settled rows and those of other keys over unchanged
   (see ``livedeck.plans.refresh``).

State across batches is thus the stored events, partitioned by key bucket, plus the
streaming checkpoint. No key's events are ever gathered in the state store, so one very
active viewer does not become one huge state entry.
"""

from __future__ import annotations

import posixpath
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from livedeck import TIMELINE_KEY
from livedeck.functions.timefn import seconds_between
from livedeck.operators import rounds as rounds_ops
from livedeck.operators import sessions as session_ops
from livedeck.plans.refresh import KEY_BUCKETS, _semi_on_keys, key_bucket, refresh_buckets, touched_buckets, write_bucketed
from livedeck.schemas import EVENT_COLUMNS

K = list(TIMELINE_KEY)


def sessions_settled() -> tuple[str, Column]:
    """A session is settled if it ended a whole idle gap before the key's first event in the batch."""
    gap = seconds_between(F.col("session_end"), F.col("first_time"))
    return "session_end", gap >= session_ops.SESSION_GAP_SECONDS


def rounds_settled() -> tuple[str, Column]:
    """A round is settled if its end is earlier than all of the key's events in the batch, in time and by id.

    No later terminal has a smaller id than the end of a round, so no event up to a settled end
    belongs to a later round, and none of the batch can end a round before it.
    """
    return "round_end", (F.col("round_end") < F.col("first_time")) & (F.col("end_event_id") < F.col("first_id"))


def settled_keys(batch: DataFrame, stored: DataFrame | None, end: str, settled: Column, buckets: int) -> DataFrame:
    """The keys of ``batch`` with ``settled``: the time up to which their rows in ``stored`` stay, or NULL."""
    no_id = F.count_if(F.col("event_id").isNull()) > 0  # an event without an id comes before all others
    keys = batch.groupBy(*K).agg(F.min("timestamp_utc").alias("first_time"),
                                 F.when(~no_id, F.min("event_id")).alias("first_id")).checkpoint()
    if stored is None:
        return keys.select(*K, F.lit(None).cast("timestamp").alias("settled"))
    rows = stored.where(F.col("key_bucket").isin(touched_buckets(keys, buckets)))
    named = keys.select(*[F.col(c).alias(f"_k_{c}") for c in K], "first_time", "first_id")
    found = named.join(rows, [F.col(c).eqNullSafe(F.col(f"_k_{c}")) for c in K], "left")
    return found.groupBy(*[F.col(f"_k_{c}").alias(c) for c in K]).agg(
        F.max(F.when(settled, F.col(end))).alias("settled")).checkpoint()


def apply_batch(batch: DataFrame, batch_id: int, model: Callable[[DataFrame], DataFrame], store: str, table: str,
                settled: tuple[str, Column], buckets: int = KEY_BUCKETS) -> None:
    """Store one micro-batch of events and refresh the model rows that it can change."""
    spark = batch.sparkSession
    batch = batch.select(*EVENT_COLUMNS).persist()
    try:
        if batch.isEmpty():
            if not spark.catalog.tableExists(table):
                write_bucketed(model(batch), table, buckets)
            return
        (batch.withColumn("key_bucket", key_bucket(buckets)).hint("rebalance", "key_bucket").write.mode("overwrite")
         .partitionBy("key_bucket").parquet(posixpath.join(store, f"batch_id={batch_id}")))
        known = spark.catalog.tableExists(table)
        keys = settled_keys(batch, spark.table(table) if known else None, *settled, buckets)
        stored = spark.read.parquet(store).where(F.col("key_bucket").isin(touched_buckets(keys, buckets)))
        fresh = model(_semi_on_keys(stored, keys, "left_semi", "timestamp_utc").select(*EVENT_COLUMNS))
        if not known:
            write_bucketed(fresh, table, buckets)
        else:
            refresh_buckets(spark, table, fresh, keys, buckets, end=settled[0])
    finally:
        batch.unpersist()


def maintain(stream: DataFrame, model: Callable[[DataFrame], DataFrame], settled: tuple[str, Column], store: str, table: str,
             checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Start a query that keeps ``table`` equal to ``model`` over all events read so far."""

    def each(batch: DataFrame, batch_id: int) -> None:
        apply_batch(batch, batch_id, model, store, table, settled)

    writer = stream.writeStream.option("checkpointLocation", checkpoint).foreachBatch(each)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def maintain_sessions(stream: DataFrame, store: str, table: str, checkpoint: str, available_now: bool = True):
    """Corrected viewing sessions kept current; late events join or split sessions."""
    return maintain(stream, session_ops.corrected_sessions, sessions_settled(), store, table, checkpoint, available_now)


def maintain_rounds(stream: DataFrame, store: str, table: str, checkpoint: str, available_now: bool = True):
    """The round table kept current; late deals, picks or terminals revise their rounds."""
    return maintain(stream, rounds_ops.rounds, rounds_settled(), store, table, checkpoint, available_now)
