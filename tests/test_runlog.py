"""Audit-log parsing on hand-built invocation records (made up for the tests)."""

from __future__ import annotations

import datetime as dt

from sift.operators import runlog
from sift.schemas import INVOCATION_RESULTS


def _result(uid, status, rows=None, failures=None, timing=2, message="ok"):
    steps = [("compile", "2025-03-01T10:00:00Z", "2025-03-01T10:00:01Z"), ("execute", "2025-03-02T10:00:01Z", "2025-03-02T10:00:05Z")]
    return ((uid,), status, message, 1.5, failures, (rows,) if rows is not None else None, steps[:timing])


def _inv(spark, records):
    return spark.createDataFrame(records, INVOCATION_RESULTS)


T0 = dt.datetime(2025, 3, 2, 12, 0, tzinfo=dt.timezone.utc)


def test_run_and_check_rows(spark):
    records = [
        ("i1", T0, ("run", ["daily", "other"]), [_result("model.shop.daily", "success", rows=7), _result("model.shop.empty", "success")]),
        ("i2", T0, ("test", ["daily"]), [
            _result("test.shop.unique_id.ab12", "fail", rows=1, failures=3, message='he said "no"\nand left'),
            _result("test.shop.not_null_x.cd34", "pass", rows=1, failures=0, timing=1),
        ]),
        ("i3", T0, ("compile", ["daily"]), [_result("model.shop.daily", "success", rows=7)]),
        ("i4", T0, ("run", None), []),
        ("i5", T0, ("run", []), [_result("model.shop.daily", "error", rows=0)]),
    ]
    inv = _inv(spark, records)
    runs = sorted((tuple(r) for r in runlog.run_log(inv).collect()), key=str)
    assert runs == sorted([
        (dt.date(2025, 3, 2), "daily", "daily", "success", "ok", 1.5, 7),
        (dt.date(2025, 3, 2), "daily", "empty", "success", "ok", 1.5, 0),
        (dt.date(2025, 3, 2), None, "daily", "error", "ok", 1.5, 0),
    ], key=str)
    checks = {r["test_name"]: r for r in runlog.check_log(inv).collect()}
    assert checks["unique_id"]["rows_affected"] == 1 and checks["unique_id"]["number_of_failures"] == 3
    assert checks["unique_id"]["message"] == 'he said "no"\nand left'
    assert checks["not_null_x"]["rows_affected"] == 0 and checks["not_null_x"]["date"] is None
    split = runlog.split_logs(inv).collect()
    assert sorted(r["log"] for r in split) == ["run", "run", "run", "test", "test"]
    assert all(r["number_of_failures"] is None for r in split if r["log"] == "run")


def test_latest_check_wins(spark):
    later = T0 + dt.timedelta(hours=1)
    records = [
        ("a", T0, ("test", ["m"]), [_result("test.p.t1.x", "fail", failures=5)]),
        ("b", later, ("test", ["m"]), [_result("test.p.t1.x", "pass", failures=0)]),
        ("c", later, ("test", ["m"]), [_result("test.p.t2.x", "fail", failures=1), _result("test.p.t2.y", "fail", failures=2)]),
    ]
    got = {r["test_name"]: (r["status"], r["number_of_failures"]) for r in runlog.latest_checks(_inv(spark, records)).collect()}
    assert got == {"t1": ("pass", 0), "t2": ("fail", 2)}


def test_trends(spark):
    records = [
        ("a", T0, ("run", ["m"]), [_result("model.p.x", "success", rows=3), _result("model.p.x", "error", rows=2)]),
        ("b", T0, ("test", ["m"]), [_result("test.p.t.x", "fail", failures=4), _result("test.p.t.y", "error", failures=None)]),
    ]
    inv = _inv(spark, records)
    (trend,) = runlog.model_run_trend(runlog.run_log(inv)).collect()
    assert (trend["runs"], trend["errors"], trend["total_execution_time"], trend["total_rows_affected"]) == (2, 1, 3.0, 5)
    (fail,) = runlog.failing_tests(runlog.check_log(inv)).collect()
    assert (fail["test_name"], fail["failing_days"], fail["total_failures"]) == ("t", 1, 4)
