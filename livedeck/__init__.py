"""livedeck: Spark jobs over the event log of a card-prediction game played by live-stream viewers.

The package loads the game's tables, audits them against their declared rules, splits each
viewer's activity into viewing sessions, rebuilds rounds of play, and derives reports from
both. Every job is a function from DataFrames (or a table folder) to a DataFrame, expressed
with Spark's DataFrame API so that Catalyst plans it and executors run it at scale.
"""

TIMELINE_KEY = ("season_id", "game_id", "user_id")

__all__ = ["TIMELINE_KEY"]
