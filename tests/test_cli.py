"""The command-line entry point runs a named job."""

from __future__ import annotations

import datetime as dt
import functools
import tempfile

import pytest

from sift import jobs
from sift.__main__ import job_names, main


def test_lists_every_job():
    names = job_names()
    assert "search_report" in names and "refresh_day" in names and "stream_run_log" in names


def test_runs_a_job_to_parquet(spark, tables_small):
    out = tempfile.mkdtemp(prefix="sift-cli-") + "/out"
    assert main(["search_metrics_for_day", tables_small, "--run-date", "2025-04-12", "--output", out], spark) == 0
    rows = spark.read.parquet(out).collect()
    assert len(rows) <= 1 and all(str(r["date"]) == "2025-04-11" for r in rows)


def test_options_are_those_of_the_job(spark, monkeypatch):
    given = {}

    @functools.wraps(jobs.backfill_days)
    def recorded(spark, tables_dir, **options):
        given.update(options)
        return spark.range(1)

    monkeypatch.setattr(jobs, "backfill_days", recorded)
    assert main(["backfill_days", "x", "--first-run", "2025-04-01", "--last-run", "2025-04-02"], spark) == 0
    assert given == {"first_run": dt.date(2025, 4, 1), "last_run": dt.date(2025, 4, 2)}
    with pytest.raises(SystemExit):
        main(["search_metrics", "x", "--run-date", "2025-04-12"], spark)
