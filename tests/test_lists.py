"""Top lists and keyword measures on the edge rows."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from sift.operators.ranking import keyword_stats
from sift.plans import builds
from tests import rows as R


def _edge(spark):
    s = R.searches(spark, R.EDGE_SEARCHES)
    sc = builds.search_clicks(s, R.clicks(spark, R.EDGE_CLICKS))
    return s, sc, R.keywords(spark, R.EDGE_KEYWORDS)


def test_keyword_stats(spark):
    _, sc, kw = _edge(spark)
    got = {(r["date"], r["keyword"]): (r["clicked_searches"], r["avg_rank"]) for r in keyword_stats(sc, kw).collect()}
    assert got[(dt.date(2024, 1, 1), "red")] == (2, Decimal("2.67"))
    assert got[(dt.date(2024, 1, 1), "shoe")] == (1, Decimal("3.50"))


def test_sources_as_scheduled_and_intended(spark):
    _, sc, kw = _edge(spark)
    literal = {r["date"]: r["top_sources"] for r in builds.top_of_dimension(sc, "top_sources", n=1).collect()}
    assert literal == {dt.date(2024, 1, 1): ["P", "Q"], dt.date(2024, 1, 2): ["Q"]}
    intended = {r["date"]: r["top_sources"] for r in builds.top_n_metrics_intended(sc, kw, n=1).collect()}
    assert intended == {dt.date(2024, 1, 1): ["P"], dt.date(2024, 1, 2): ["Q"], dt.date(2024, 1, 4): ["P"]}


def test_null_only_day_gets_empty_list(spark):
    _, sc, _ = _edge(spark)
    items = {r["date"]: r["top_items"] for r in builds.top_of_dimension(sc, "top_items").collect()}
    assert items[dt.date(2024, 1, 4)] == []


def test_ties_keep_more_than_n_keywords(spark):
    # Eleven keywords of one clicked search all tie at rank 1.
    s = R.searches(spark, [("t1", "tv", "u", "2024-01-01 10:00:00")])
    c = R.clicks(spark, [("tc", "t1", "tv", 1, "P")])
    kw = R.keywords(spark, [("t1", f"k{i:02d}") for i in range(11)] + [("t1", None)])
    sc = builds.search_clicks(s, c)
    (row,) = builds.top_keywords(sc, kw).collect()
    assert row["top_10_keywords"] == [f"k{i:02d}" for i in range(11)]


def test_user_list_takes_latest_pairs(spark):
    # Twelve users on the last day: only ten (by user id) are kept, and
    # earlier days drop out of the joined table.
    srows = [(f"a{i}", f"av{i}", f"user{i:02d}", "2024-01-05 10:00:00") for i in range(12)]
    srows.append(("old", "ov", "olduser", "2024-01-01 10:00:00"))
    crows = [(f"ac{i}", f"a{i}", f"av{i}", 1, "P") for i in range(12)] + [("oc", "old", "ov", 1, "P")]
    sc = builds.search_clicks(R.searches(spark, srows), R.clicks(spark, crows))
    got = builds.top_of_dimension(sc, "top_users").collect()
    assert [(r["date"], r["top_users"]) for r in got] == [(dt.date(2024, 1, 5), [f"user{i:02d}" for i in range(10)])]


def test_reports_agree_when_lists_do(spark):
    s, sc, kw = _edge(spark)
    metrics = builds.search_metrics(s, sc)
    report = builds.newest_first(builds.search_report(metrics, sc, kw)).collect()
    assert [r["date"] for r in report] == sorted((r["date"] for r in report), reverse=True)
    assert report and all(r["percentage_diff"] is not None for r in report)
