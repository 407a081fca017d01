"""Full and single-day builds of the click table, metrics, lists and reports.

These functions only declare plans; storing and reading back is done by the
callers in :mod:`sift.plans.incremental` and :mod:`sift.jobs`.

Two readings exist for the daily jobs. The *as-scheduled* builds are what
the scheduled daily load stores: its day filter sits before the in-visit
ranking and the moving average, and the product, source and browser lists
rank days within each value. The *intended* builds follow the metric
definitions: a day built alone equals that day of a full build, and lists
rank values within each day.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sift.operators.attribution import assemble_search_clicks, attribute_clicks, clicked_rows
from sift.operators.daily import METRIC_COLUMNS, daily_metrics
from sift.operators.ranking import (
    DIMENSIONS,
    best_days_lists,
    dimension_counts,
    dimension_lists_per_date,
    empty_list,
    keyword_counts,
    latest_pairs,
    top_days_per_value,
    top_per_date,
)
from sift.operators.sequence import prior_summary, search_sequence

LIST_COLUMNS = ["top_10_keywords", "top_items", "top_sources", "top_browsers"]
REPORT_COLUMNS = (
    METRIC_COLUMNS[:6]
    + ["mavg_perc_7days", "percentage_diff"]
    + METRIC_COLUMNS[8:]
    + LIST_COLUMNS
)
LAYERED_COLUMNS = METRIC_COLUMNS + LIST_COLUMNS


def day_start(day: dt.date) -> dt.datetime:
    return dt.datetime(day.year, day.month, day.day, tzinfo=dt.timezone.utc)


def on_day(ts: Column, day: dt.date) -> Column:
    """Instants on a UTC day, as a range Parquet can use to skip data."""
    start = day_start(day)
    return (ts >= F.lit(start)) & (ts < F.lit(start + dt.timedelta(days=1)))


def previous_day(run_date: dt.date) -> dt.date:
    """The day a scheduled run for ``run_date`` processes."""
    return run_date - dt.timedelta(days=1)


# --------------------------------------------------------------------------
# Click table


def search_clicks(searches: DataFrame, clicks: DataFrame) -> DataFrame:
    """Full build of the click table: each click matched to its search and
    visit, with the search's rank in the visit and the gap since the visit's
    previous search."""
    return assemble_search_clicks(attribute_clicks(searches, clicks), search_sequence(searches))


def clicked_searches(searches: DataFrame, clicks: DataFrame) -> DataFrame:
    """The click table's rows without rank and gap, for measures that only
    count distinct searches, visits, clicks or values (metrics, top lists,
    reports); see :func:`sift.operators.attribution.clicked_rows`."""
    return clicked_rows(attribute_clicks(searches, clicks))


def search_clicks_for_day(searches: DataFrame, clicks: DataFrame, day: dt.date) -> DataFrame:
    """The click rows of one day as the scheduled load builds them: ranks and
    gaps count only that day's searches, so visits restart at midnight."""
    todays = searches.where(on_day(F.col("datetime"), day))
    return assemble_search_clicks(attribute_clicks(todays, clicks), search_sequence(todays))


def on_days(days: list[dt.date | None]) -> Column:
    """Searches of some UTC days; None stands for searches without a time."""
    found = F.lit(False)
    for day in days:
        found = found | (F.col("datetime").isNull() if day is None else on_day(F.col("datetime"), day))
    return found


def search_clicks_for_days_intended(
    searches: DataFrame, clicks: DataFrame, days: list[dt.date]
) -> DataFrame:
    """The click rows of some days exactly as a full build gives them.

    Ranks need the searches of the visits involved, on any day, but no other
    visit: the searches are cut down to the visits of the rows being built.
    Within each such visit, searches earlier than every row being built only
    add to counts and the first gap, so they are summarised per visit (a
    distinct count and the latest time) instead of being ranked: a visit
    that spans months costs one aggregate over its history, and only its
    recent searches go through the ranking. ``None`` in ``days`` stands for
    searches without a time.
    """
    todays = searches.where(on_days(days))
    ids = todays.select(F.col("id").alias("_wanted")).distinct()
    rows = searches.select("id", "visitid", "datetime")
    # Per visit, the earliest time of a search row the output pairs with.
    cuts = rows.join(ids, rows["id"] == ids["_wanted"], "left_semi").groupBy(
        F.col("visitid").alias("_visit")
    ).agg(F.min("datetime").alias("_cut"))
    needed = rows.join(cuts, rows["visitid"].eqNullSafe(cuts["_visit"]))
    earlier = F.coalesce(F.col("datetime") < F.col("_cut"), F.lit(False))
    recent = needed.where(~earlier).select("id", "visitid", "datetime")
    summary = prior_summary(needed.where(earlier).select("id", "visitid", "datetime"))
    sequence = search_sequence(recent, prior=summary)
    return assemble_search_clicks(attribute_clicks(todays, clicks), sequence)


def search_clicks_for_days_by_summary(
    searches: DataFrame, clicks: DataFrame, days: list[dt.date], prior: DataFrame
) -> DataFrame:
    """The click rows of some days as a full build gives them, from the searches of
    these days alone and those between them.

    ``prior`` tells what each visit had before the first day: visitid, rows (its
    distinct searches) and last (the latest one's time). Every search of the days
    must have all its copies within them; see :func:`copies_elsewhere`.
    """
    todays = searches.where(on_days(days))
    start, end = day_start(min(days)), day_start(max(days) + dt.timedelta(days=1))
    recent = searches.where((F.col("datetime") >= F.lit(start)) & (F.col("datetime") < F.lit(end)))
    return assemble_search_clicks(attribute_clicks(todays, clicks), search_sequence(recent, prior=prior))


def copies_elsewhere(searches: DataFrame, clicks: DataFrame, days: list[dt.date]) -> DataFrame:
    """Searches of other days that share their id with a clicked search of ``days``:
    the click table pairs their ranks with its clicks. Reads only ids and times."""
    clicked = searches.where(on_days(days)).select("id").join(
        clicks.select(F.col("searchid").alias("id")), "id", "left_semi"
    ).distinct()
    return searches.where(~F.coalesce(on_days(days), F.lit(False))).select("id").join(clicked, "id", "left_semi")


# --------------------------------------------------------------------------
# Daily metrics


def search_metrics(searches: DataFrame, sc: DataFrame, intended: bool = False) -> DataFrame:
    """Daily engagement table from searches and the click table."""
    return daily_metrics(searches, sc, "total_visits" if intended else "total_searches")


def search_metrics_for_day(searches: DataFrame, sc: DataFrame, day: dt.date) -> DataFrame:
    """One day's metrics as the scheduled load computes them: its moving window
    holds only that day, so the average equals the day's value."""
    todays = searches.where(on_day(F.col("datetime"), day))
    return daily_metrics(todays, sc.where(F.col("date") == F.lit(day)))


# --------------------------------------------------------------------------
# Top lists


def top_keywords(sc: DataFrame, keywords: DataFrame, n: int = 10) -> DataFrame:
    return top_per_date(keyword_counts(sc, keywords), "top_10_keywords", n)


def top_of_dimension(sc: DataFrame, name: str, n: int = 10) -> DataFrame:
    """As-scheduled list: values for which the date is one of their n best
    days; for users, the n latest (date, user) pairs."""
    counts = dimension_counts(sc, DIMENSIONS[name])
    if name == "top_users":
        return latest_pairs(counts, name, n)
    return top_days_per_value(counts, name, n)


BEST_DAY_LISTS = {name: DIMENSIONS[name] for name in ("top_items", "top_sources", "top_browsers")}


def _best_day_lists(sc: DataFrame, n: int) -> DataFrame:
    """The product, source and browser lists from one shared pass; a date
    must have kept a pair in each, as a join of the three lists requires."""
    lists = best_days_lists(sc, BEST_DAY_LISTS, n)
    return lists.where(" AND ".join(f"{c} IS NOT NULL" for c in BEST_DAY_LISTS))


def daily_lists(sc: DataFrame, keywords: DataFrame, n: int = 10) -> DataFrame:
    """The keyword, product, source and browser lists that the list table and the
    report share."""
    return top_keywords(sc, keywords, n).join(_best_day_lists(sc, n), "date")


def top_n_metrics(sc: DataFrame, keywords: DataFrame, n: int = 10, lists: DataFrame | None = None) -> DataFrame:
    """The five as-scheduled lists joined on date (usually only the latest
    dates survive, because the user list keeps n pairs). ``lists`` are the
    daily lists of ``sc`` if they are at hand."""
    lists = daily_lists(sc, keywords, n) if lists is None else lists
    out = lists.join(top_of_dimension(sc, "top_users", n), "date")
    return out.select("date", *LIST_COLUMNS, "top_users")


def top_n_metrics_intended(sc: DataFrame, keywords: DataFrame, n: int = 10) -> DataFrame:
    """Each day's leading keywords, products, sources and browsers (dense
    rank within the day) and exactly n users; one row per date with a click."""
    dates = sc.where(F.col("date").isNotNull()).select("date").distinct()
    per_day = dimension_lists_per_date(sc, {**BEST_DAY_LISTS, "top_users": "userid"}, n, exact=("userid",))
    out = dates.join(top_keywords(sc, keywords, n), "date", "left").join(per_day, "date", "left")
    return out.select(
        "date", *[F.coalesce(F.col(c), empty_list()).alias(c) for c in LIST_COLUMNS + ["top_users"]]
    )


# --------------------------------------------------------------------------
# Reports


def _report_columns(metrics: DataFrame) -> list[Column]:
    cols = []
    for c in REPORT_COLUMNS:
        if c == "percentage_diff":
            cols.append(F.col("percentage_difference").alias("percentage_diff"))
        else:
            cols.append(F.col(c))
    return cols


def search_report(
    metrics: DataFrame, sc: DataFrame, keywords: DataFrame, n: int = 10, lists: DataFrame | None = None
) -> DataFrame:
    """Flagship report: metrics joined on date to the keyword, product,
    source and browser lists. The moving average is computed over all
    metric rows before the join. ``lists`` are the daily lists of ``sc`` if
    they are at hand."""
    out = metrics.join(daily_lists(sc, keywords, n) if lists is None else lists, "date")
    return out.select(_report_columns(out))


def search_report_intended(metrics_intended: DataFrame, lists_intended: DataFrame) -> DataFrame:
    """Intended report: every metrics day with its per-day lists."""
    lists = lists_intended.select(
        "date", *[F.coalesce(F.col(c), empty_list()).alias(c) for c in LIST_COLUMNS]
    )
    out = metrics_intended.join(lists, "date", "left")
    filled = [
        F.coalesce(F.col(c), empty_list()).alias(c) if c in LIST_COLUMNS else col
        for c, col in zip(REPORT_COLUMNS, _report_columns(out))
    ]
    return out.select(filled)


def search_report_layered(metrics: DataFrame, lists: DataFrame) -> DataFrame:
    """Second report version, from the stored metrics and list tables."""
    out = metrics.join(lists.select("date", *LIST_COLUMNS), "date")
    return out.select(*LAYERED_COLUMNS)


def newest_first(df: DataFrame) -> DataFrame:
    return df.orderBy(F.col("date").desc())


def rows_of_day(df: DataFrame, day: dt.date) -> DataFrame:
    return df.where(F.col("date") == F.lit(day))


__all__ = [
    "LAYERED_COLUMNS",
    "LIST_COLUMNS",
    "REPORT_COLUMNS",
    "day_start",
    "newest_first",
    "on_day",
    "previous_day",
    "rows_of_day",
    "search_clicks",
    "search_clicks_for_day",
    "search_clicks_for_days_intended",
    "search_metrics",
    "search_metrics_for_day",
    "search_report",
    "search_report_intended",
    "search_report_layered",
    "top_keywords",
    "top_n_metrics",
    "top_n_metrics_intended",
    "top_of_dimension",
]
