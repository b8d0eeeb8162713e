"""The command-line entry point."""

import os
import tempfile

from table_checks import data_dir
from voxtally.__main__ import available_jobs, main


def test_lists_every_job(capsys):
    assert main(["--list"]) == 0
    out = capsys.readouterr().out
    assert "vote_changes" in out and "stream_vote_changes" in out
    assert len(available_jobs()) >= 70


def test_runs_a_job_with_parameters(spark):
    out = os.path.join(tempfile.mkdtemp(prefix="run-cli-"), "result")
    assert main(["open_polls", data_dir("sf0.001"), "--set", "as_of=2026-05-21T00:00:00Z", "--out", out]) == 0
    assert spark.read.parquet(out).columns == ["poll_id", "group_id", "voting_end_utc"]


def test_explains_a_plan(spark, capsys):
    assert main(["enabled_polls", data_dir("sf0.001"), "--explain"]) == 0
    assert "PushedFilters" in capsys.readouterr().out
