"""Reloading the days that late searches and clicks belong to.

The nightly load stores a day once. Rows that arrive afterwards are missing from it,
and from what later days say about it: ranks of a visit's later searches, and moving
averages. A reload finds these days by the rows' arrival times, and brings the
intended tables to what a full build over all rows would hold. A stored day is
written only if its rows change, so all others keep their files, and a reload that
was stopped, or is run again, has only the rest to do.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sift.functions.columns import utc_date
from sift.operators.daily import (
    METRIC_COLUMNS,
    MOVING_SQL,
    daily_counts,
    finish_metrics,
    with_moving_sums,
)
from sift.plans import builds
from sift.plans.incremental import TABLE_SCHEMAS, Sources, Warehouse, build_intended
from sift.plans.visits import dates
from sift.sinks.tables import in_days, read_columns, replace_days, stage


def _came_late(since: dt.datetime):
    """Whether a row was delivered from ``since`` on, after its search's UTC day."""
    return (F.col("arrived_at") >= F.lit(since)) & (utc_date(F.col("arrived_at")) > utc_date(F.col("datetime")))


def late_searches(search_arrivals: DataFrame, click_arrivals: DataFrame, since: dt.datetime) -> DataFrame:
    """(id, date, searched) of the searches that came late themselves (searched) or
    got a late click."""
    came = _came_late(since)
    date = utc_date(F.col("datetime")).alias("date")
    own = search_arrivals.where(came).select("id", date, F.lit(True).alias("searched"))
    clicks = click_arrivals.where(F.col("arrived_at") >= F.lit(since)).select("searchid", "arrived_at")
    clicked = search_arrivals.drop("arrived_at").join(clicks, F.col("id") == F.col("searchid")).where(came)
    return own.unionByName(clicked.select("id", date, F.lit(False).alias("searched"))).distinct()


def _days_after(stored: DataFrame, searches: DataFrame, late: DataFrame) -> list[dt.date | None]:
    """Stored days whose click rows may have other ranks or gaps now: those of the
    late searches' visits from then on, and those that hold a copy of a late search."""
    late = late.where("searched").select(F.col("id").alias("_id"), F.col("date").alias("_date"))
    visits = searches.join(late, searches["id"] == late["_id"]).groupBy(F.col("visitid").alias("_visit")).agg(
        F.min("_date").alias("_first")
    )
    after = F.col("date").isNull() | (F.col("date") >= F.col("_first"))
    of_visits = stored.join(visits, stored["visitid"].eqNullSafe(visits["_visit"]) & after, "left_semi")
    return dates(of_visits.unionByName(stored.join(late, stored["id"] == late["_id"], "left_semi")))


def _contents(rows: DataFrame) -> DataFrame:
    """(date, rows, low, high): how many rows a day has, and sums of two halves of their
    digests, which tell the contents of days apart. They are added up where the rows
    lie, so none of these is shuffled."""
    digest = F.sha2(F.to_json(F.struct(*rows.columns), {"ignoreNullFields": "false"}), 256)
    half = lambda start: F.sum(F.conv(F.substring("_digest", start, 15), 16, 10).cast("decimal(20,0)"))
    return rows.select("date", digest.alias("_digest")).groupBy("date").agg(
        F.count("*").alias("rows"), half(1).alias("low"), half(16).alias("high")
    )


def _store_changed(wh: Warehouse, name: str, rows: DataFrame, days: list[dt.date | None]) -> None:
    """Replace those of ``days`` whose stored rows are not exactly ``rows``, which must
    not be read from the table itself."""
    fresh, stored = (_contents(read_columns(r.where(in_days(days)), TABLE_SCHEMAS[name])) for r in (rows, wh.read(name)))
    # A day that both sides have alike comes twice.
    differing = dates(fresh.unionByName(stored).groupBy(*fresh.columns).count().where("count = 1"))
    if differing:
        replace_days(rows.where(in_days(differing)), wh.path(name), differing, TABLE_SCHEMAS[name])


def _metrics(stored: DataFrame, fresh: DataFrame, days: list[dt.date]) -> DataFrame:
    """The whole metrics table with fresh rows for some days, given as their daily
    counts. It has a row a day."""
    kept = stored.where(~in_days(days)).withColumn("_p", (F.col("percentage_search") * 1_000_000).cast("decimal(38,0)"))
    both = stage(with_moving_sums(fresh.unionByName(kept, allowMissingColumns=True)), "metric-days")
    changed = finish_metrics(both.where(in_days(days)), "total_visits")
    moved = both.where(~in_days(days)).withColumns({c: F.expr(sql) for c, sql in MOVING_SQL.items()})
    return changed.unionByName(moved.select(*METRIC_COLUMNS))


def reload_late_days(
    wh: Warehouse, src: Sources, search_arrivals: DataFrame, click_arrivals: DataFrame, since: dt.datetime
) -> DataFrame:
    """Bring the stored intended tables up to date with all rows that came late since
    ``since``, the time of the previous reload. Tables that do not exist yet are built
    in full; what is counted for that serves the reloaded days as well. Returns the
    stored report rows of the days with late rows."""
    late = stage(late_searches(search_arrivals, click_arrivals, since), "late-searches")
    days = dates(late)

    clicks = None
    if not wh.exists("search_clicks_intended"):
        clicks = stage(builds.search_clicks(src.searches, src.clicks), "click-rows", partition_by="date")
        wh.store_all("search_clicks_intended", clicks, even=False)
    stored_sc = wh.read("search_clicks_intended")
    if days:
        # With all rows at hand, comparing every day costs less than finding those that
        # late rows reach: that takes joins of all searches, the comparison no shuffle.
        touched = sorted({*days, *(_days_after(stored_sc, src.searches, late) if clicks is None else dates(clicks))}, key=str)
        if clicks is None:
            rows = builds.search_clicks_for_days_intended(src.searches, src.clicks, touched)
            clicks = stage(rows, "click-rows", even=False)
        _store_changed(wh, "search_clicks_intended", clicks, touched)
        stored_sc = wh.read("search_clicks_intended")
    day_sc = stored_sc.where(in_days(days))

    counts = None
    if not wh.exists("search_metrics_intended"):
        counts = stage(daily_counts(src.searches, stored_sc), "daily-counts")
        wh.store_all("search_metrics_intended", finish_metrics(with_moving_sums(counts), "total_visits"))
    every = days
    if days:
        if counts is None:
            counts = daily_counts(src.searches.where(builds.on_days(days)), day_sc)
        metrics = stage(_metrics(wh.read("search_metrics_intended"), counts.where(in_days(days)), days), "metrics")
        every = sorted({*days, *dates(metrics)})
        _store_changed(wh, "search_metrics_intended", metrics, every)

    lists = None
    if not wh.exists("top_n_metrics_intended"):
        lists = stage(builds.top_n_metrics_intended(stored_sc, src.keywords), "lists")
        wh.store_all("top_n_metrics_intended", lists)
    if days:
        if lists is None:
            lists = stage(builds.top_n_metrics_intended(day_sc, src.keywords), "lists")
        _store_changed(wh, "top_n_metrics_intended", lists, days)

    if not wh.exists("search_report_intended"):
        build_intended(wh, src, "search_report_intended")
    if days:
        metrics, lists = wh.read("search_metrics_intended"), wh.read("top_n_metrics_intended")
        _store_changed(wh, "search_report_intended", stage(builds.search_report_intended(metrics, lists), "report"), every)
    return wh.read("search_report_intended").where(in_days(days))
