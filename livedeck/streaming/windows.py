"""Live event-time window counts over the event stream.

Each event gives tokens (its id, or its viewer in a window), and each token counts once. Per
micro-batch, the tokens that no earlier batch had are stored with their counts, in a folder of the
batch; a batch replayed after a stop overwrites its own. The result is the sum of all batches'
counts, so late events count in the window of their own time however late they arrive. A batch
compares its tokens only with stored ones of the days that it touches. Tokens lie in files, not in
the executors' memory, so the history may be of any length.
"""

from __future__ import annotations

import posixpath
from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from livedeck.functions.timefn import utc_date
from livedeck.operators.rounds import TERMINALS
from livedeck.storage import save_table


def outcome_tokens(events: DataFrame) -> DataFrame:
    """Terminal events with their game, one-minute window and outcome type."""
    return events.filter(
        F.col("timestamp_utc").isNotNull() & F.col("message_type_id").between(TERMINALS[0], TERMINALS[-1])
    ).select("game_id", F.window("timestamp_utc", "1 minute").start.alias("window_start"),
             F.col("message_type_id").alias("outcome_type_id"), F.lit("events").alias("kind"), F.col("event_id").alias("token"))


def viewer_tokens(events: DataFrame) -> DataFrame:
    """Viewers and events with their game and five-minute window."""
    ev = events.filter(F.col("user_id").isNotNull() & F.col("timestamp_utc").isNotNull()).select(
        "game_id", F.window("timestamp_utc", "5 minutes").start.alias("window_start"), "user_id", "event_id")
    return ev.select("game_id", "window_start", F.lit("viewers").alias("kind"), F.col("user_id").alias("token")).unionByName(
        ev.select("game_id", "window_start", F.lit("events").alias("kind"), F.col("event_id").alias("token")))


def count_batch(batch: DataFrame, batch_id: int, tokens: Callable[[DataFrame], DataFrame], kinds: list[str], store: str,
                table: str) -> None:
    """Add the tokens that are new in one micro-batch to the counts in ``table``."""
    spark = batch.sparkSession
    found = tokens(batch).distinct().withColumn("day", utc_date(F.col("window_start")))
    place = [c for c in found.columns if c not in ("kind", "token", "day")]
    seen, counts = posixpath.join(store, "tokens"), posixpath.join(store, "counts")
    if batch_id > 0:
        days = [r.day for r in found.select("day").distinct().collect()]
        earlier = spark.read.parquet(seen).where(
            (F.col("batch_id") < batch_id) & F.col("day").isin(days))
        names = [c for c in found.columns if c != "day"]
        earlier = earlier.select(*[F.col(c).alias(f"_{c}") for c in names])
        found = found.join(earlier, [F.col(c).eqNullSafe(F.col(f"_{c}")) for c in names], "left_anti")
    own = f"batch_id={batch_id}"
    found.write.mode("overwrite").parquet(posixpath.join(seen, own))
    new = spark.read.schema(found.schema).parquet(posixpath.join(seen, own))
    new.groupBy(*place).agg(*[F.count_if(F.col("kind") == kind).alias(kind) for kind in kinds]).write.mode(
        "overwrite").parquet(posixpath.join(counts, own))
    total = spark.read.parquet(counts).where(F.col("batch_id") <= batch_id).groupBy(*place).agg(
        *[F.sum(kind).alias(kind) for kind in kinds])
    save_table(total.write.mode("overwrite").format("parquet"), spark, table)


def _maintain(stream: DataFrame, tokens: Callable[[DataFrame], DataFrame], kinds: list[str], store: str, table: str,
              checkpoint: str, available_now: bool) -> StreamingQuery:
    def each(batch: DataFrame, batch_id: int) -> None:
        count_batch(batch, batch_id, tokens, kinds, store, table)

    writer = stream.writeStream.option("checkpointLocation", checkpoint).foreachBatch(each)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def maintain_outcome_counts(stream: DataFrame, store: str, table: str, checkpoint: str, available_now: bool = True):
    """Keep ``table`` at the terminal events per game, one-minute window and outcome type."""
    return _maintain(stream, outcome_tokens, ["events"], store, table, checkpoint, available_now)


def maintain_active_viewers(stream: DataFrame, store: str, table: str, checkpoint: str, available_now: bool = True):
    """Keep ``table`` at the distinct viewers and events per game and five-minute window."""
    return _maintain(stream, viewer_tokens, ["viewers", "events"], store, table, checkpoint, available_now)
