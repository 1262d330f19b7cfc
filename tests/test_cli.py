"""The command-line runner finds the jobs and runs one."""

import os

from livedeck import cli


def test_jobs_are_listed():
    names = cli.jobs()
    for name in ("rounds", "viewing_sessions_corrected", "audit_not_null", "daily_active_viewers",
                 "merge_event_delivery", "peak_concurrent_viewers", "card_cooccurrence_rank"):
        assert name in names


def test_runs_a_job(spark, data_root, capsys):
    cli.main(["daily_active_viewers", os.path.join(data_root, "sf0.001"), "--show", "2"])
    assert "active_viewers" in capsys.readouterr().out
