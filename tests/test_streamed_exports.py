"""Streaming jobs over exports that are stored as folders of many parts."""

from __future__ import annotations

import datetime as dt
import tempfile

import pytest

from sift import jobs
from tests import rows as R


@pytest.fixture(scope="module")
def parts(spark):
    folder = tempfile.mkdtemp(prefix="sift-parts-")
    R.searches(spark, R.EDGE_SEARCHES).repartition(3).write.parquet(f"{folder}/search_events.parquet")
    R.clicks(spark, R.EDGE_CLICKS).repartition(3).write.parquet(f"{folder}/click_events.parquet")
    R.keywords(spark, R.EDGE_KEYWORDS).repartition(3).write.parquet(f"{folder}/search_keywords.parquet")
    return folder


def found(df):
    return sorted((tuple(r) for r in df.collect()), key=str)


def day(n):
    return dt.date(2024, 1, n)


def test_daily_engagement(spark, parts):
    want = [(day(1), 3, 2, 2, 1), (day(2), 2, 2, 1, 1), (day(3), 1, 1, 0, 0), (day(4), 1, 1, 1, 1)]
    assert found(jobs.stream_daily_engagement(spark, parts)) == want


def test_keyword_counts(spark, parts):
    want = [(day(1), "red", 2), (day(1), "shoe", 1), (day(2), "hat", 1), (day(4), "hat", 1)]
    assert found(jobs.stream_keyword_counts(spark, parts)) == want


def test_search_clicks(spark, parts):
    rows = jobs.stream_search_clicks(spark, parts).select("date", "id", "clickid", "search_rank", "diff_time_search")
    assert found(rows) == [
        (day(1), "s1", "c1", 1, None),
        (day(1), "s2", "c2", 2, 1500),
        (day(1), "s2", "c3", 2, 1500),
        (day(2), "s3", "c4", 3, 1500),
        (day(4), "s7", "c6", 1, None),
    ]


def test_visit_sequence(spark, parts):
    rows = jobs.stream_visit_sequence(spark, parts).where("visitid = 'v1'").select("id", "search_rank", "diff_time_search")
    assert found(rows) == [("s1", 1, None), ("s2", 2, 1500), ("s3", 3, 1500)]


@pytest.mark.parametrize("job", [jobs.stream_search_clicks, jobs.stream_daily_engagement, jobs.stream_keyword_counts])
def test_exports_without_rows(spark, job):
    folder = tempfile.mkdtemp(prefix="sift-parts-")
    R.searches(spark, []).write.parquet(f"{folder}/search_events.parquet")
    R.clicks(spark, []).write.parquet(f"{folder}/click_events.parquet")
    R.keywords(spark, []).write.parquet(f"{folder}/search_keywords.parquet")
    assert found(job(spark, folder)) == []
