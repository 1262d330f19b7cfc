"""Small event tables built inside tests. All rows are made up for the tests."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import types as T

from livedeck.schemas import EVENT_SCHEMA

EPOCH = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)


def at(seconds):
    if seconds is None:
        return None
    return EPOCH + dt.timedelta(seconds=seconds)


def event(event_id, seconds, type_id=0, user_id=1, season_id=8, game_id=1, **extra):
    row = {f.name: None for f in EVENT_SCHEMA.fields}
    row.update(
        event_id=event_id,
        user_id=user_id,
        message_type_id=type_id,
        message_type=f"type_{type_id}" if type_id is not None else None,
        timestamp_utc=at(seconds),
        season_id=season_id,
        game_id=game_id,
    )
    if type_id == 0:
        row["hand_shuffled_card_ids"] = f"h{event_id}"
        row["match_end_card_ids"] = f"m{event_id}"
    if type_id == 1:
        row["selected_card_id"] = event_id
    row.update(extra)
    return row


def events_df(spark, rows):
    fields = [f.name for f in EVENT_SCHEMA.fields]
    return spark.createDataFrame([tuple(r[c] for c in fields) for r in rows], EVENT_SCHEMA)


def secs(ts):
    if ts is None:
        return None
    return round((ts.replace(tzinfo=dt.timezone.utc) - EPOCH).total_seconds(), 6) if ts.tzinfo is None else round((ts - EPOCH).total_seconds(), 6)
