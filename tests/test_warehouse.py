"""Jobs that store tables go on with those of the warehouse they are given."""

from __future__ import annotations

import datetime as dt
import tempfile

import pytest

from sift import jobs


@pytest.fixture
def warehouse():
    return tempfile.mkdtemp(prefix="sift-wh-")


def test_logs_grow_with_every_run(spark, tables_small, warehouse):
    once = jobs.run_log(spark, tables_small, warehouse=warehouse).count()
    assert jobs.run_log(spark, tables_small, warehouse=warehouse).count() == 2 * once
    jobs.split_logs(spark, tables_small, warehouse=warehouse)
    assert spark.read.parquet(f"{warehouse}/run_log").count() == 3 * once
    merged = jobs.merge_check_log(spark, tables_small, warehouse=f"{warehouse}/merged").count()
    assert jobs.merge_check_log(spark, tables_small, warehouse=f"{warehouse}/merged").count() == merged


def test_daily_jobs_replace_their_day_and_keep_the_others(spark, tables_small, warehouse):
    for run in (10, 11, 11):
        jobs.search_metrics_for_day(spark, tables_small, run_date=dt.date(2025, 4, run), warehouse=warehouse)
    assert sorted(r["date"].day for r in spark.read.parquet(f"{warehouse}/search_metrics").collect()) == [9, 10]
    for run in (10, 11, 11):
        jobs.load_search_events(spark, tables_small, run_date=dt.date(2025, 4, run), warehouse=warehouse)
    stored = spark.read.parquet(f"{warehouse}/search_events")
    assert sorted(r["date"].day for r in stored.select("date").distinct().collect()) == [9, 10]
    full = jobs.load_search_events(spark, tables_small)
    assert stored.count() == full.where("date in (DATE'2025-04-09', DATE'2025-04-10')").count()


def test_streams_resume(spark, tables_small, warehouse):
    once = jobs.stream_run_log(spark, tables_small, warehouse=warehouse).count()
    assert jobs.stream_run_log(spark, tables_small, warehouse=warehouse).count() == once > 0


def test_stored_metrics_are_changed_in_place(spark, tables_small, warehouse):
    merged = jobs.upsert_daily_metrics(spark, tables_small, warehouse=warehouse).count()
    left = jobs.expire_old_days(spark, tables_small, keep_days=5, warehouse=warehouse).count()
    assert left < merged
    assert jobs.expire_old_days(spark, tables_small, keep_days=5, warehouse=warehouse).count() == left
