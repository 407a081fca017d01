"""Daily metrics: the stored golden row, the edge rows and exact rounding."""

from __future__ import annotations

import datetime as dt
from decimal import ROUND_HALF_UP, Decimal

from hypothesis import given, settings
from hypothesis import strategies as st

from sift.functions.columns import half_up_quotient, percent_of
from sift.operators.daily import daily_metrics
from sift.plans import builds
from tests import rows as R

D = Decimal


def test_edge_rows_full_build(spark):
    s = R.searches(spark, R.EDGE_SEARCHES)
    sc = builds.search_clicks(s, R.clicks(spark, R.EDGE_CLICKS))
    got = {r["date"]: r for r in builds.search_metrics(s, sc).collect()}
    assert sorted(got) == [dt.date(2024, 1, 1), dt.date(2024, 1, 2), dt.date(2024, 1, 4)]
    d1, d2, d4 = got[dt.date(2024, 1, 1)], got[dt.date(2024, 1, 2)], got[dt.date(2024, 1, 4)]
    assert (d1.searches_w_ckick, d1.total_searches, d1.vistis_w_click, d1.total_visits) == (2, 3, 1, 2)
    assert d1.percentage_search == D("66.666700") and d1.percentage_difference == 0
    assert d1.click_rate == D("33.333300") and d1.bounce_rate == D("50")
    assert (d1.avg_time_spent, d1.avg_sess_visit, d1.avg_sess_clicks) == (D("750"), D("1.5"), D("1.5"))
    assert d2.mavg_perc_7days == D("58.333350") and d2.percentage_difference == D("-16.666700")
    assert (d2.avg_time_spent, d2.avg_sess_visit, d2.avg_sess_clicks) == (0, 1, 1)
    assert d4.mavg_perc_7days == D("72.222233") and d4.percentage_difference == D("27.777767")
    assert d4.bounce_rate == 0


def test_golden_row(spark):
    # 15 searches in 13 visits, two visits with two searches 1199 and 589 ms
    # apart; 20 independent click rows each with its own search and visit.
    day = "2024-05-01"
    rows = []
    for i in range(11):
        rows.append((f"g{i}", f"gv{i}", "u", f"{day} 10:{i:02d}:00.000"))
    rows += [("g11", "gv11", "u", f"{day} 11:00:00.000"), ("g12", "gv11", "u", f"{day} 11:00:01.199")]
    rows += [("g13", "gv12", "u", f"{day} 12:00:00.000"), ("g14", "gv12", "u", f"{day} 12:00:00.589")]
    s = R.searches(spark, rows)
    sc = spark.createDataFrame(
        [(dt.date(2024, 5, 1), f"x{i}", f"xv{i}", f"xc{i}") for i in range(20)], "date date, id string, visitid string, clickid string"
    )
    (m,) = daily_metrics(s, sc).collect()
    assert (m.searches_w_ckick, m.total_searches, m.vistis_w_click, m.total_visits) == (20, 15, 20, 13)
    assert m.percentage_search == D("133.333300") and m.mavg_perc_7days == D("133.333300")
    assert m.percentage_difference == 0 and m.click_rate == D("133.333300")
    assert m.bounce_rate == D("-53.846200")
    assert m.avg_time_spent == D("137.538462") and m.avg_sess_visit == D("1.153846") and m.avg_sess_clicks == 1


def test_moving_average_uses_seven_rows(spark):
    s_rows, sc_rows = [], []
    for d in range(1, 11):
        day = dt.date(2024, 2, d)
        for k in range(d):
            s_rows.append((f"s{d}-{k}", f"v{d}-{k}", "u", f"{day.isoformat()} 08:00:0{k % 10}"))
        sc_rows.append((day, f"s{d}-0", f"v{d}-0", f"c{d}"))
    s = R.searches(spark, s_rows)
    sc = spark.createDataFrame(sc_rows, "date date, id string, visitid string, clickid string")
    got = {r["date"].day: r for r in daily_metrics(s, sc).collect()}
    ps = {d: (D(1) / D(d)).quantize(D("0.000001"), ROUND_HALF_UP) * 100 for d in range(1, 11)}
    for d in range(1, 11):
        window = [ps[x] for x in range(max(1, d - 6), d + 1)]
        mean = sum(window) / len(window)
        assert got[d].mavg_perc_7days == mean.quantize(D("0.000001"), ROUND_HALF_UP)
        diff = ((ps[d] - mean) * 100 / ps[d]).quantize(D("0.000001"), ROUND_HALF_UP)
        assert got[d].percentage_difference == diff


@settings(max_examples=60, deadline=None)
@given(st.integers(-(10**15), 10**15), st.integers(-(10**9), 10**9))
def test_half_up_quotient_matches_decimal(spark_session_for_hypothesis, num, den):
    spark = spark_session_for_hypothesis
    row = spark.range(1).select(half_up_quotient(f"CAST({num} AS BIGINT)", f"CAST({den} AS BIGINT)").alias("q")).first()
    if den == 0:
        assert row.q is None
    else:
        want = (D(num) / D(den)).quantize(D(1), ROUND_HALF_UP)
        assert row.q == want


def test_percent_rounds_before_scaling(spark):
    got = spark.range(1).select(percent_of("20", "15").alias("p")).first().p
    assert got == D("133.333300")
