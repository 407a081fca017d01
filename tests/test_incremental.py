"""Daily loads: stored rows equal the full build, reruns change nothing,
backfills resume after a stop."""

from __future__ import annotations

import datetime as dt
import tempfile

import pytest
from pyspark.sql import functions as F

from sift.plans import builds, incremental
from sift.plans.incremental import Sources, Warehouse
from tests import rows as R


def _sources(spark):
    return Sources(
        R.searches(spark, R.EDGE_SEARCHES),
        R.clicks(spark, R.EDGE_CLICKS),
        R.keywords(spark, R.EDGE_KEYWORDS),
    )


def _snapshot(wh, names):
    return {n: sorted((tuple(r) for r in wh.read(n).collect()), key=str) for n in names if wh.exists(n)}


TABLES = ["search_clicks", "search_metrics", "top_n_metrics", "search_report", "search_report_layered"]


def test_refresh_day_matches_full_report_and_is_idempotent(spark):
    src = _sources(spark)
    wh = Warehouse(spark, tempfile.mkdtemp(prefix="sift-wh-"))
    first = incremental.refresh_day(wh, src, dt.date(2024, 1, 3))
    metrics = builds.search_metrics(src.searches, builds.search_clicks(src.searches, src.clicks))
    full = builds.search_report(metrics, builds.search_clicks(src.searches, src.clicks), src.keywords)
    want = full.where(F.col("date") == F.lit(dt.date(2024, 1, 2))).collect()
    assert first.collect() == want
    incremental.refresh_day(wh, src, dt.date(2024, 1, 5))
    before = _snapshot(wh, TABLES)
    again = incremental.refresh_day(wh, src, dt.date(2024, 1, 5))
    assert _snapshot(wh, TABLES) == before
    assert again.collect() == full.where(F.col("date") == F.lit(dt.date(2024, 1, 4))).collect()
    runs = wh.read("run_log").where(F.col("date") == F.lit(dt.date(2024, 1, 5))).count()
    assert runs == len(TABLES)


def test_first_load_into_an_empty_warehouse_can_be_repeated(spark):
    src = _sources(spark)
    wh = Warehouse(spark, tempfile.mkdtemp(prefix="sift-wh-"))
    incremental.refresh_day(wh, src, dt.date(2024, 1, 3))
    before = _snapshot(wh, TABLES)
    incremental.refresh_day(wh, src, dt.date(2024, 1, 3))
    assert _snapshot(wh, TABLES) == before


def test_stopped_backfills_are_resumed_by_their_range(spark):
    wh = Warehouse(spark, tempfile.mkdtemp(prefix="sift-wh-"))
    day = lambda d: dt.date(2024, 1, d)
    incremental._mark(wh, (day(2), day(5)), day(2))
    incremental._mark(wh, (day(2), day(3)), day(2))
    incremental._mark(wh, (day(2), day(3)), None)
    assert incremental.finished_run_dates(wh) == {(day(2), day(5)): {day(2)}}


def test_intended_refresh_equals_full_intended_build(spark):
    src = _sources(spark)
    wh = Warehouse(spark, tempfile.mkdtemp(prefix="sift-wh-"))
    sc = builds.search_clicks(src.searches, src.clicks)
    full = builds.search_report_intended(
        builds.search_metrics(src.searches, sc, intended=True), builds.top_n_metrics_intended(sc, src.keywords)
    )
    # Start from an empty warehouse holding only the first day, then load
    # each later day incrementally.
    first = Sources(src.searches.where(F.col("datetime") < F.lit(builds.day_start(dt.date(2024, 1, 2)))), src.clicks, src.keywords)
    incremental.refresh_day_intended(wh, first, dt.date(2024, 1, 2))
    for run in (dt.date(2024, 1, 3), dt.date(2024, 1, 4), dt.date(2024, 1, 5)):
        incremental.refresh_day_intended(wh, src, run)
    stored = sorted(wh.read("search_report_intended").collect())
    assert stored == sorted(full.collect())


def test_backfill_resumes_after_a_stop(spark, monkeypatch):
    src = _sources(spark)
    wh = Warehouse(spark, tempfile.mkdtemp(prefix="sift-wh-"))
    load, ran = incremental.refresh_day, []

    def stops_at_the_third(wh, src, run, rules=None):
        if run == dt.date(2024, 1, 4) and len(ran) == 2:
            ran.append("stop")
            raise RuntimeError("stopped")
        ran.append(run)
        return load(wh, src, run, rules)

    monkeypatch.setattr(incremental, "refresh_day", stops_at_the_third)
    with pytest.raises(RuntimeError, match="stopped"):
        incremental.backfill_days(wh, src, dt.date(2024, 1, 2), dt.date(2024, 1, 5))
    span = dt.date(2024, 1, 2), dt.date(2024, 1, 5)
    assert incremental.finished_run_dates(wh) == {span: {dt.date(2024, 1, 2), dt.date(2024, 1, 3)}}
    before = _snapshot(wh, ["search_report"])
    rows = incremental.backfill_days(wh, src, dt.date(2024, 1, 2), dt.date(2024, 1, 5)).collect()
    assert ran == [dt.date(2024, 1, 2), dt.date(2024, 1, 3), "stop", dt.date(2024, 1, 4), dt.date(2024, 1, 5)]
    after = _snapshot(wh, ["search_report"])
    assert set(map(str, before["search_report"])) <= set(map(str, after["search_report"]))
    assert sorted(r["date"] for r in rows) == [dt.date(2024, 1, 1), dt.date(2024, 1, 2), dt.date(2024, 1, 4)]
    assert incremental.finished_run_dates(wh) == {}


def test_a_second_backfill_takes_in_late_clicks(spark):
    src = _sources(spark)
    wh = Warehouse(spark, tempfile.mkdtemp(prefix="sift-wh-"))
    early = Sources(src.searches, src.clicks.limit(1), src.keywords)
    run = dt.date(2024, 1, 3)
    incremental.backfill_days(wh, early, run, run)
    incremental.backfill_days(wh, src, run, run)
    day = F.col("date") == F.lit(dt.date(2024, 1, 2))
    want = builds.search_clicks_for_day(src.searches, src.clicks, dt.date(2024, 1, 2)).count()
    assert wh.read("search_clicks").where(day).count() == want


def test_upsert_replaces_stored_days(spark):
    target = tempfile.mkdtemp(prefix="sift-up-") + "/m"
    src = _sources(spark)
    fresh = builds.search_metrics(src.searches, builds.search_clicks(src.searches, src.clicks))
    old = fresh.withColumn("date", F.date_sub("date", 1)).unionByName(fresh.where(F.col("date") == F.lit(dt.date(2024, 1, 1))))
    from sift.sinks import overwrite_table, read_table
    from sift.schemas import DAILY_METRICS

    overwrite_table(old, target, "date")
    incremental.upsert_daily_metrics(target, fresh)
    incremental.upsert_daily_metrics(target, fresh)
    got = read_table(spark, target, DAILY_METRICS)
    assert got.where(F.col("date") == F.lit(dt.date(2024, 1, 1))).count() == 1
    assert got.where(F.col("date") == F.lit(dt.date(2023, 12, 31))).count() == 1
    fresh_days = [r["date"] for r in fresh.select("date").collect()]
    assert incremental.reconcile(fresh, got.where(F.col("date").isin(fresh_days))).count() == 0


def test_reconcile_counts_repeats(spark):
    a = spark.createDataFrame([(1, "x"), (1, "x"), (2, None)], "k int, v string")
    b = spark.createDataFrame([(1, "x"), (2, None), (3, "z")], "k int, v string")
    got = sorted((r["side"], r["k"]) for r in incremental.reconcile(a, b).collect())
    assert got == [("extra", 3), ("missing", 1)]
