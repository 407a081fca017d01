"""Loads and checks build each table once, and counts shuffle their rows no more than needed."""

from __future__ import annotations

import datetime as dt
import tempfile

import pytest

from sift import jobs
from sift.operators.daily import search_daily
from sift.operators.ranking import all_dimension_counts, keyword_counts
from sift.plans import builds, incremental
from tests import rows as R


@pytest.fixture
def calls(monkeypatch):
    """How often each build was declared."""
    counted: dict[str, int] = {}

    def count(name, build):
        def run(*args, **kwargs):
            counted[name] = counted.get(name, 0) + 1
            return build(*args, **kwargs)

        return run

    for name in ("search_clicks", "search_metrics", "search_report"):
        monkeypatch.setattr(builds, name, count(name, getattr(builds, name)))
    return counted


def test_backfill_builds_the_report_once(spark, calls):
    src = incremental.Sources(R.searches(spark, R.EDGE_SEARCHES), R.clicks(spark, R.EDGE_CLICKS), R.keywords(spark, R.EDGE_KEYWORDS))
    wh = incremental.Warehouse(spark, tempfile.mkdtemp(prefix="sift-wh-"))
    found = incremental.backfill_days(wh, src, dt.date(2024, 1, 2), dt.date(2024, 1, 3))
    assert [r["total_searches"] for r in found.orderBy("date").collect()] == [3, 2]
    assert calls == {"search_clicks": 1, "search_metrics": 1, "search_report": 1}


def test_checked_tables_are_built_once(spark, tables_small, calls):
    assert set(jobs.built_outputs(spark, tables_small)) == set(jobs.CHECKED_OUTPUTS)
    assert calls == {"search_clicks": 1, "search_metrics": 1, "search_report": 1}


def test_daily_counts_of_ids_in_several_visits(spark):
    rows = [("s1", "v1", "u", "2024-01-01 10:00:00"), ("s1", "v2", "u", "2024-01-01 10:00:05"), ("s1", None, "u", "2024-01-01 11:00:00"),
            ("s2", "v1", "u", "2024-01-01 10:00:02"), ("s2", "v1", "u", "2024-01-01 10:00:02"), ("s3", "v1", "u", None)]
    days = search_daily(R.searches(spark, rows))
    assert [tuple(r)[1:] for r in days.collect()] == [(2, 2, 3, 2000, 4)]
    assert "Expand" not in days._jdf.queryExecution().executedPlan().toString()


def test_keyword_counts_shuffle_keywords_once(spark):
    clicked = R.searches(spark, R.EDGE_SEARCHES).selectExpr("date(datetime) as date", "id")
    counts = keyword_counts(clicked, R.keywords(spark, R.EDGE_KEYWORDS * 2).hint("merge"))
    plan = counts._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange hashpartitioning") == 3  # searches, keywords, and their counts
    assert {(r["value"], r["n"]) for r in counts.collect()} == {("red", 2), ("shoe", 1), ("hat", 1)}


def test_dimension_counts_shuffle_click_rows_once(spark):
    rows = [("2024-01-01", "s1", "A", "P"), ("2024-01-01", "s1", "A", "Q"), ("2024-01-01", "s2", "A", None), ("2024-01-02", "s1", "B", "P")]
    clicked = spark.createDataFrame(rows, "date string, id string, c_product string, sourcename string").selectExpr("date(date) as date", "id", "c_product", "sourcename")
    counts = all_dimension_counts(clicked, ["c_product", "sourcename"])
    assert counts._jdf.queryExecution().executedPlan().toString().count("Exchange hashpartitioning(date") == 2  # click rows, and their counts
    assert {(r["date"].day, r["value"], r["clicked_searches"]) for r in counts.collect()} == {(1, "A", 2), (1, "P", 1), (1, "Q", 1), (1, None, 1), (2, "B", 1), (2, "P", 1)}
