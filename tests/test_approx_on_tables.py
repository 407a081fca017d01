"""Approximate jobs on the odd-rows tables, held to their stated bounds
against exact counts from the reference SQL."""

from __future__ import annotations

import math

from sift import jobs
from sift.plans import analysis_sql as ref
from tests.compare import duck


def test_distinct_estimates_within_five_percent(spark, tables_odd):
    for job, sql, col in (
        (jobs.approx_daily_visits, ref.EXACT_DAILY_VISITS_SQL, "visits_estimate"),
        (jobs.approx_distinct_users, ref.EXACT_DAILY_USERS_SQL, "users_estimate"),
    ):
        exact = dict(duck(tables_odd, sql)[1])
        got = {r["date"]: r[col] for r in job(spark, tables_odd).collect()}
        assert set(got) == set(exact)
        for d, n in exact.items():
            assert abs(got[d] - n) <= 0.05 * n


def test_heavy_hitter_keywords_meet_their_guarantees(spark, tables_odd):
    _, rows = duck(tables_odd, ref.EXACT_KEYWORD_PAIRS_SQL)
    got = {(r["date"], r["keyword"]): r["est_pairs"] for r in jobs.approx_top_keywords(spark, tables_odd).collect()}
    for d, w, c, total in rows:
        if w is None:
            continue
        if c >= 0.05 * total:
            assert (d, w) in got
        if c < 0.04 * total:
            assert (d, w) not in got
        if (d, w) in got:
            assert abs(got[(d, w)] - c) <= 0.01 * total


def _within_rank(values: list[int], q: float, got: int) -> bool:
    n = len(values)
    exact = math.ceil(q * n)
    slack = 0.01 * n
    ranks = [i + 1 for i, v in enumerate(values) if v == got]
    return any(abs(r - exact) <= slack for r in ranks)


def test_response_time_quantiles_within_rank_bound(spark, tables_odd):
    rows = duck(
        tables_odd,
        "SELECT DATE '1970-01-01' + CAST(epoch_us(datetime) // 86400000000 AS INTEGER) AS d, responsetimems "
        "FROM search_events WHERE datetime IS NOT NULL AND responsetimems IS NOT NULL",
    )[1]
    by_day: dict = {}
    for d, v in rows:
        by_day.setdefault(d, []).append(v)
    got = {r["date"]: r for r in jobs.approx_response_time_quantiles(spark, tables_odd).collect()}
    assert set(got) == set(by_day)
    for d, values in by_day.items():
        values.sort()
        for name, q in (("p50", 0.5), ("p95", 0.95), ("p99", 0.99)):
            assert _within_rank(values, q, got[d][name]), (d, name)


def test_response_time_by_results_within_rank_bound(spark, tables_odd):
    rows = duck(
        tables_odd,
        "SELECT DATE '1970-01-01' + CAST(epoch_us(datetime) // 86400000000 AS INTEGER) AS d, "
        "CASE WHEN numberofresults IS NULL THEN NULL WHEN numberofresults = 0 THEN '0' "
        "WHEN numberofresults <= 10 THEN '1-10' WHEN numberofresults <= 100 THEN '11-100' ELSE '101+' END AS band, "
        "responsetimems FROM search_events WHERE datetime IS NOT NULL AND responsetimems IS NOT NULL",
    )[1]
    groups: dict = {}
    for d, band, v in rows:
        groups.setdefault((d, band), []).append(v)
    got = {(r["date"], r["results_band"]): r for r in jobs.response_time_by_results(spark, tables_odd).collect()}
    assert set(got) == set(groups)
    for key, values in groups.items():
        values.sort()
        assert got[key]["searches"] == len(values)
        for name, q in (("p50", 0.5), ("p95", 0.95)):
            assert _within_rank(values, q, got[key][name]), (key, name)
