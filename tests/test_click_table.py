"""The in-visit sequence and the click table on hand-built rows."""

from __future__ import annotations

import datetime as dt
import random

from pyspark.sql import functions as F

from sift.operators.sequence import search_sequence
from sift.plans import builds
from tests import rows as R


def test_edge_rows_full_build(spark):
    s = R.searches(spark, R.EDGE_SEARCHES)
    c = R.clicks(spark, R.EDGE_CLICKS)
    got = {r["clickid"]: (r["date"], r["search_rank"], r["diff_time_search"]) for r in builds.search_clicks(s, c).collect()}
    assert got == {
        "c1": (dt.date(2024, 1, 1), 1, None),
        "c2": (dt.date(2024, 1, 1), 2, 1500),
        "c3": (dt.date(2024, 1, 1), 2, 1500),
        "c4": (dt.date(2024, 1, 2), 3, 1500),
        "c6": (dt.date(2024, 1, 4), 1, None),
    }


def test_edge_rows_nightly_day_restarts_at_midnight(spark):
    s = R.searches(spark, R.EDGE_SEARCHES)
    c = R.clicks(spark, R.EDGE_CLICKS)
    got = builds.search_clicks_for_day(s, c, dt.date(2024, 1, 2)).collect()
    assert [(r["clickid"], r["search_rank"], r["diff_time_search"]) for r in got] == [("c4", 1, None)]


def test_intended_day_equals_full_build_day(spark):
    s = R.searches(spark, R.EDGE_SEARCHES)
    c = R.clicks(spark, R.EDGE_CLICKS)
    full = builds.search_clicks(s, c)
    for day in [dt.date(2024, 1, d) for d in range(1, 5)]:
        part = builds.search_clicks_for_days_intended(s, c, [day])
        want = full.where(F.col("date") == F.lit(day))
        assert sorted(part.collect()) == sorted(want.collect())


def test_repeated_search_rows_multiply_clicks(spark):
    # The same search row twice: the click pairs with both copies.
    s = R.searches(spark, [("s1", "v1", "u1", "2024-01-01 10:00:00"), ("s1", "v1", "u1", "2024-01-01 10:00:00")])
    c = R.clicks(spark, [("c1", "s1", "v1", 1, "P")])
    out = builds.search_clicks(s, c).collect()
    assert len(out) == 2 and all(r["search_rank"] == 1 for r in out)


def _ms(t: dt.datetime) -> int:
    return (t - dt.datetime(1970, 1, 1, tzinfo=t.tzinfo)) // dt.timedelta(milliseconds=1)


def _brute_sequence(rows):
    distinct = sorted(set(rows), key=lambda r: (str(r[1]), r[2] is None, r[2] or dt.datetime.min, r[0]))
    out = {}
    for i, v, t in distinct:
        visit = [x for x in distinct if x[1] == v]
        if t is None:
            rank = 1 + sum(1 for x in visit if x[2] is not None)
        else:
            rank = 1 + sum(1 for x in visit if x[2] is not None and x[2] < t)
        ordered = sorted(visit, key=lambda x: (x[2] is None, x[2] or dt.datetime.min, x[0]))
        pos = ordered.index((i, v, t))
        prev = ordered[pos - 1][2] if pos > 0 else None
        gap = None
        if t is not None and prev is not None:
            gap = _ms(t) - _ms(prev)
        out[(i, v, t)] = (rank, gap)
    return out


def test_sequence_matches_brute_force_with_ties_nulls_and_long_visits(spark):
    rnd = random.Random(7)
    base = dt.datetime(2024, 3, 1, tzinfo=dt.timezone.utc)
    rows = []
    for n in range(400):
        visit = rnd.choice(["v1", "v2", "v3", None, "crawler", "crawler", "crawler"])
        if rnd.random() < 0.05:
            t = None
        else:
            # Ties, sub-millisecond steps and hours-long visits all occur.
            t = base + dt.timedelta(seconds=rnd.choice([0, 30, 59, 60, 61, 3600, 86399, 86400, 90000]) + rnd.randint(0, 3),
                                    microseconds=rnd.choice([0, 900, 1100, 500000]))
        rows.append((f"id{n % 350}", visit, t))
    rows += rows[:20]
    df = spark.createDataFrame(rows, "id string, visitid string, datetime timestamp")
    got = {
        (r["id"], r["visitid"], r["datetime"].replace(tzinfo=dt.timezone.utc) if r["datetime"] else None): (
            r["search_rank"],
            r["diff_time_search"],
        )
        for r in search_sequence(df, block_seconds=60).collect()
    }
    want = _brute_sequence(rows)
    assert got == want


def test_intended_days_match_full_build_on_random_visits(spark):
    rnd = random.Random(21)
    base = dt.datetime(2024, 5, 1, tzinfo=dt.timezone.utc)
    srows = []
    for n in range(300):
        visit = rnd.choice(["long", "long", "long", "w1", "w2", None, f"v{n % 17}"])
        t = None if rnd.random() < 0.04 else base + dt.timedelta(seconds=rnd.randint(0, 4 * 86400) // 30 * 30)
        srows.append((f"s{n}", visit, "u", t))
    # Resent ids with another time, on another day, and exact copies.
    for n in range(0, 300, 23):
        i, v, u, t = srows[n]
        srows.append((i, v, u, (t or base) + dt.timedelta(days=1, seconds=7)))
    srows += srows[:15]
    crows = []
    for n, (i, v, _, _) in enumerate(srows):
        if rnd.random() < 0.3:
            crows.append((f"c{n}", i, v if rnd.random() > 0.1 else "other", rnd.randint(1, 5), rnd.choice(["P", "Q"]), None))
    s = spark.createDataFrame(
        [(i, v, u, t, "A", "X", "desktop", "q", None, 1, None) for i, v, u, t in srows], R.SEARCH_SCHEMA
    )
    c = spark.createDataFrame(crows, R.CLICK_SCHEMA)
    full = sorted(tuple(r) for r in builds.search_clicks(s, c).where(F.col("date").isNotNull()).collect())
    days = sorted({r["date"] for r in builds.search_clicks(s, c).collect() if r["date"] is not None})
    parts = []
    for day in days:
        parts += [tuple(r) for r in builds.search_clicks_for_days_intended(s, c, [day]).collect()]
    assert sorted(parts) == full
    together = sorted(tuple(r) for r in builds.search_clicks_for_days_intended(s, c, days[1:3]).collect())
    assert together == sorted(r for r in full if r[0] in days[1:3])
