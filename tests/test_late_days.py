"""Late searches and clicks: a reload brings the stored days to what a full build holds."""

from __future__ import annotations

import datetime as dt
import tempfile

import pytest
from pyspark.sql import functions as F

from sift.operators import daily
from sift.plans import builds, incremental, late_days, visits
from sift.plans.incremental import Sources, Warehouse
from tests import rows as R

TABLES = [f"{name}_intended" for name in ("search_clicks", "search_metrics", "top_n_metrics", "search_report")]
SINCE = R.ts("2024-01-03 12:00:00")

# Made-up events over ten days. s3 and the click c5 come two days late.
SEARCHES = [(f"s{i}", "long" if i % 2 else f"v{i}", f"u{i % 3}", f"2024-01-{1 + i:02d} 09:00:00", "A", "X") for i in range(10)]
CLICKS = [(f"c{i}", f"s{i}", "long" if i % 2 else f"v{i}", 1 + i % 3, "P") for i in range(10) if i != 4]


@pytest.fixture(scope="module")
def log(spark):
    searches, clicks = R.searches(spark, SEARCHES), R.clicks(spark, CLICKS)
    keywords = R.keywords(spark, [(f"s{i}", f"k{i % 4}") for i in range(10)])
    late = F.when(F.col("id") == "s3", F.expr("interval 2 days")).otherwise(F.expr("interval 1 minute"))
    searches = searches.withColumn("batchid", F.lit("b"))
    arrived = searches.select("id", "batchid", "datetime", (F.col("datetime") + late).alias("arrived_at"))
    times = searches.select(F.col("id").alias("searchid"), "datetime")
    late = F.when(F.col("clickid") == "c5", F.expr("interval 2 days")).otherwise(F.expr("interval 2 minutes"))
    clicked = clicks.select("clickid", "searchid").join(times, "searchid").select("clickid", "searchid", (F.col("datetime") + late).alias("arrived_at"))
    return Sources(searches, clicks, keywords, arrived), clicked


def content(wh, name):
    return sorted((tuple(r) for r in wh.read(name).collect()), key=str)


def files(wh):
    found = wh.spark.read.option("recursiveFileLookup", "true").format("binaryFile")
    return {r["path"] for name in TABLES for r in found.load(wh.path(name)).select("path").collect()}


def built(spark, src):
    wh = Warehouse(spark, tempfile.mkdtemp(prefix="sift-wh-"))
    for name in TABLES:
        incremental.build_intended(wh, src, name)
    return wh


def test_reload_equals_a_full_build_and_touches_only_what_changes(spark, log, monkeypatch):
    src, click_arrivals = log
    early = Sources(src.searches.where("id != 's3'"), src.clicks.where("clickid != 'c5'"), src.keywords)
    wh, full = built(spark, early), built(spark, src)
    first_days = {f for f in files(wh) if "date=2024-01-01" in f or "date=2024-01-03" in f}

    # A reload that stops between two tables is made good by the next one.
    store = late_days._store_changed

    def stops(wh, name, *args):
        if name == "top_n_metrics_intended":
            raise RuntimeError("stopped")
        store(wh, name, *args)

    monkeypatch.setattr(late_days, "_store_changed", stops)
    with pytest.raises(RuntimeError, match="stopped"):
        late_days.reload_late_days(wh, src, src.arrivals, click_arrivals, SINCE)
    monkeypatch.setattr(late_days, "_store_changed", store)
    report = late_days.reload_late_days(wh, src, src.arrivals, click_arrivals, SINCE)
    assert sorted(r["date"].day for r in report.collect()) == [4, 6]
    for name in TABLES:
        assert content(wh, name) == content(full, name), name
    after = files(wh)
    assert first_days <= after
    late_days.reload_late_days(wh, src, src.arrivals, click_arrivals, SINCE)
    assert files(wh) == after


def test_a_first_reload_counts_all_days_once(spark, log, monkeypatch):
    """New tables and the late days among them come from the same counts and lists."""
    src, click_arrivals = log
    full, counted = built(spark, src), []
    for module, name in ((daily, "search_daily"), (builds, "top_n_metrics_intended")):
        build = getattr(module, name)
        monkeypatch.setattr(module, name, lambda *args, name=name, build=build: counted.append(name) or build(*args))
    wh = Warehouse(spark, tempfile.mkdtemp(prefix="sift-wh-"))
    report = late_days.reload_late_days(wh, src, src.arrivals, click_arrivals, SINCE)
    assert sorted(r["date"].day for r in report.collect()) == [4, 6]
    assert counted == ["search_daily", "top_n_metrics_intended"]
    for name in TABLES:
        assert content(wh, name) == content(full, name), name


def test_nothing_late_changes_nothing(spark, log):
    src, click_arrivals = log
    wh = built(spark, src)
    before = files(wh)
    assert late_days.reload_late_days(wh, src, src.arrivals, click_arrivals, R.ts("2024-03-01 00:00:00")).collect() == []
    assert files(wh) == before


def test_daily_load_reads_the_summary_instead_of_the_visits_past(spark, log):
    """The same day with and without the summary; with it, only the day's searches are scanned."""
    src, _ = log
    day = dt.date(2024, 1, 8)
    wh, plain = built(spark, src), built(spark, src)
    incremental.refresh_day_intended(wh, src, day + dt.timedelta(days=1))
    incremental.refresh_day_intended(plain, Sources(src.searches, src.clicks, src.keywords), day + dt.timedelta(days=1))
    assert wh.exists("visit_summary") and not plain.exists("visit_summary")
    for name in TABLES:
        assert content(wh, name) == content(plain, name), name

    path = tempfile.mkdtemp(prefix="sift-s-") + "/searches"
    src.searches.write.parquet(path)
    stored = visits.visit_store(spark, wh.path("visit_summary")).read(visits.TABLE)
    prior = visits.before(stored, src.searches.select("visitid").distinct().withColumn("first", F.lit(day)))
    rows = builds.search_clicks_for_days_by_summary(spark.read.parquet(path), src.clicks, [day], prior)
    scans = [line for line in rows._jdf.queryExecution().executedPlan().toString().splitlines() if "FileScan" in line and path in line]
    assert scans and all("GreaterThanOrEqual(datetime,2024-01-08" in line for line in scans)


def test_a_search_copied_on_another_day_keeps_both_ranks(spark, log):
    src, _ = log
    copy = src.searches.where("id = 's7'").withColumn("datetime", F.lit(R.ts("2024-01-02 09:30:00")))
    again = Sources(src.searches.unionByName(copy), src.clicks, src.keywords, src.arrivals)
    wh, full = built(spark, src), built(spark, again)
    incremental.refresh_day_intended(wh, again, dt.date(2024, 1, 9))
    day = F.col("date") == F.lit(dt.date(2024, 1, 8))
    read = lambda w: sorted((tuple(r) for r in w.read(TABLES[0]).where(day).collect()), key=str)
    assert len(read(full)) == 2 and read(wh) == read(full)
