"""Run one job by name over a folder of stored tables.

    python -m livedeck rounds s3a://bucket/tables --table analytics.rounds
    python -m livedeck daily_active_viewers /data/tables --show 20
    python -m livedeck --list
"""

from __future__ import annotations

import argparse
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from livedeck.plans import (
    checks,
    concurrency,
    delivery,
    erasure,
    estimates,
    hands,
    history,
    learning,
    loading,
    lookups,
    models,
    nightly,
    refresh,
    reports,
    round_reports,
    watching,
)
from livedeck.runtime import build_session

MODULES = (models, loading, checks, delivery, refresh, nightly, reports, round_reports, watching, hands, history, erasure, estimates,
           concurrency, lookups, learning)


def jobs() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Every public job of the plan modules whose first two parameters are (spark, root)."""
    found = {}
    for module in MODULES:
        for name, fn in vars(module).items():
            if name.startswith("_") or not callable(fn) or getattr(fn, "__module__", None) != module.__name__:
                continue
            code = getattr(fn, "__code__", None)
            if code is not None and code.co_varnames[:2] == ("spark", "root"):
                found[name] = fn
    return dict(sorted(found.items()))


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="livedeck", description="Run a livedeck job over a folder of tables.")
    parser.add_argument("job", nargs="?", help="job name; see --list")
    parser.add_argument("root", nargs="?", help="folder holding game_events.parquet and the other tables")
    parser.add_argument("--table", help="save the result as this catalog table (database.name)")
    parser.add_argument("--show", type=int, default=0, help="print this many result rows")
    parser.add_argument("--list", action="store_true", help="list the jobs and exit")
    args = parser.parse_args(argv)
    registry = jobs()
    if args.list or not args.job:
        print("\n".join(registry))
        return
    if args.job not in registry or not args.root:
        parser.error(f"unknown job {args.job!r} or missing table folder; see --list")
    spark = build_session(f"livedeck-{args.job}")
    result = registry[args.job](spark, args.root)
    if args.table:
        result.write.mode("overwrite").saveAsTable(args.table)
    if args.show:
        result.show(args.show, truncate=False)
    if not args.table and not args.show:
        result.write.format("noop").mode("overwrite").save()
