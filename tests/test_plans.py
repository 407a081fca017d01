"""Physical-plan properties that matter at scale: day filters reach the
Parquet scan, scans read only the columns used, and per-group top-k windows
keep a partial limit before the shuffle."""

from __future__ import annotations

import datetime as dt
import re

from sift.plans import builds
from sift.sources.tables import read_export


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def _scans(plan: str, table: str) -> list[str]:
    return [line for line in plan.split("\n") if "FileScan parquet" in line and f"{table}.parquet" in line]


def test_day_filter_is_pushed_to_the_scan(spark, tables_small):
    s = read_export(spark, tables_small, "search_events")
    c = read_export(spark, tables_small, "click_events")
    plan = _plan(builds.search_clicks_for_day(s, c, dt.date(2025, 3, 5)))
    scans = _scans(plan, "search_events")
    assert scans and all("GreaterThanOrEqual(datetime" in x and "LessThan(datetime" in x for x in scans)


def test_click_table_reads_only_needed_columns(spark, tables_small):
    s = read_export(spark, tables_small, "search_events")
    c = read_export(spark, tables_small, "click_events")
    plan = _plan(builds.search_clicks(s, c))
    for line in _scans(plan, "search_events"):
        read = re.search(r"ReadSchema: struct<([^>]*)>", line).group(1)
        names = {f.split(":")[0] for f in read.split(",")}
        assert names <= {"id", "datetime", "visitid", "userid", "c_product", "browser"}
    for line in _scans(plan, "click_events"):
        read = re.search(r"ReadSchema: struct<([^>]*)>", line).group(1)
        assert {f.split(":")[0] for f in read.split(",")} <= {"clickid", "searchid", "visitid", "clickrank", "sourcename"}


def test_top_lists_limit_each_group_before_shuffling(spark, tables_small):
    s = read_export(spark, tables_small, "search_events")
    c = read_export(spark, tables_small, "click_events")
    k = read_export(spark, tables_small, "search_keywords")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        plan = _plan(builds.top_n_metrics_intended(builds.clicked_searches(s, c), k))
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
    partial = [line for line in plan.split("\n") if "WindowGroupLimit" in line and "Partial" in line]
    assert len(partial) >= 3
