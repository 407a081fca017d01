"""Rule checks: each kind seen to pass and to fail."""

from __future__ import annotations

import datetime as dt

from sift.operators.quality import accepted_value_violations, check_results, unique_violations
from sift.schemas import QUALITY_RULES

D1, D2 = dt.date(2024, 1, 1), dt.date(2024, 1, 2)


def test_rule_kinds(spark):
    t = spark.createDataFrame(
        [(D1, "a", "Chrome"), (D1, "a", "chrome"), (D1, None, "Edge"), (D2, "b", None), (D2, "c", "Chrome ")],
        "date date, id string, browser string",
    )
    rules = spark.createDataFrame(
        [
            (1, "t", "id", "not_null", None, None, "yesterday"),
            (2, "t", "id", "not_null", None, None, "all"),
            (3, "t", "id", "unique", None, None, "all"),
            (4, "t", "browser", "accepted_values", ["Chrome", "Edge"], None, "yesterday"),
            (5, "t", "browser", "accepted_values", ["Chrome", "Edge"], None, "all"),
            (6, "t", None, "column_count", None, 3, "all"),
            (7, "t", None, "column_count", None, 4, "all"),
            (8, "t", None, "not_null", None, None, "yesterday"),
            (9, "t", "missing", "unique", None, None, "all"),
        ],
        QUALITY_RULES,
    )
    got = {r["rule_id"]: (r["status"], r["failures"]) for r in check_results({"t": t}, rules, D2).collect()}
    assert got == {
        1: ("pass", 0), 2: ("fail", 1), 3: ("fail", 1), 4: ("fail", 1), 5: ("fail", 2),
        6: ("pass", 0), 7: ("fail", 1), 8: ("pass", 0), 9: ("pass", 0),
    }
    bad = {(r["rule_id"], r["value"]): r["rows"] for r in accepted_value_violations({"t": t}, rules, D2).collect()}
    assert bad == {(4, "Chrome "): 1, (5, "chrome"): 1, (5, "Chrome "): 1}


def test_unique_violations(spark):
    t = spark.createDataFrame([("a", "x"), ("a", "y"), ("b", "y"), (None, None), (None, None)], "id string, clickid string")
    got = {(r["column_name"], r["value"]): r["occurrences"] for r in unique_violations(t, ["id", "clickid"]).collect()}
    assert got == {("id", "a"): 2, ("clickid", "y"): 2}
