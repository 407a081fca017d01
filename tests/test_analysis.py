"""Analyses on hand-built rows."""

from __future__ import annotations

import datetime as dt
import json

from sift.operators.attribution import late_clicks, orphan_clicks
from tests import rows as R


def test_orphans_with_reasons(spark):
    s = R.searches(spark, R.EDGE_SEARCHES)
    c = R.clicks(spark, R.EDGE_CLICKS + [("c8", None, "v1", 1, "P"), ("c9", "s1", None, 1, "P"), ("c5", "s5", "v9", 1, "P")])
    got = sorted((r["clickid"], r["reason"]) for r in orphan_clicks(s, c).collect())
    assert got == [("c5", "other_visit"), ("c5", "other_visit"), ("c7", "no_search"), ("c8", "no_key"), ("c9", "no_key")]


def test_late_clicks(spark):
    s = R.searches(spark, [("s1", "v1", "u", "2024-01-01 23:00:00"), ("s2", "v2", "u", "2024-01-01 10:00:00")])
    c = R.clicks(spark, [
        ("c1", "s1", "v1", 1, "P", "2024-01-02 00:30:00"),
        ("c2", "s1", "v1", 1, "P", "2024-01-04 00:30:00"),
        ("c3", "s2", "v2", 1, "P", "2024-01-01 10:01:00"),
        ("c4", "s2", "v9", 1, "P", "2024-01-05 10:01:00"),
    ])
    (row,) = late_clicks(s, c).collect()
    assert (row["date"], row["late_clicks"], row["max_days_late"]) == (dt.date(2024, 1, 1), 2, 3)
