"""Analyses of queries, documents, split tests and users: hand-written cases, and the
reference SQL on the odd rows."""

from __future__ import annotations

import datetime as dt
import math
import tempfile

import pytest
from pyspark.sql import functions as F

from sift import jobs
from sift.plans import best_days, search_quality as quality
from sift.plans import search_quality_sql as ref
from tests import rows as R
from tests.compare import assert_same

CASES = {
    "visit_summary_store": (jobs.visit_summary_store, ref.VISIT_SUMMARY_STORE_SQL),
    "merge_open_days": (jobs.merge_open_days, ref.MERGE_OPEN_DAYS_SQL),
    "best_days_store": (jobs.best_days_store, ref.BEST_DAYS_STORE_SQL),
    "query_reformulations": (jobs.query_reformulations, ref.QUERY_REFORMULATIONS_SQL),
    "keyword_best_documents": (jobs.keyword_best_documents, ref.KEYWORD_BEST_DOCUMENTS_SQL),
    "split_test_results": (jobs.split_test_results, ref.SPLIT_TEST_RESULTS_SQL),
    "active_users": (jobs.active_users, ref.ACTIVE_USERS_SQL),
}


@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_reference_on_odd_rows(spark, tables_odd, name):
    job, sql = CASES[name]
    assert_same(job(spark, tables_odd), tables_odd, sql)


def table(spark, shape, *rows):
    return spark.createDataFrame(list(rows), shape)


def found(df):
    return sorted((tuple(r) for r in df.collect()), key=str)


def search(i, visit, minute, query):
    return f"s{i}", visit, R.ts(f"2024-01-01 {minute // 60:02d}:{minute % 60:02d}:00"), query


def test_reformulations_across_blocks_of_a_visit(spark):
    """Neighbours in one minute, hours apart, at the same time, and with an empty query between."""
    searches = table(
        spark, "id string, visitid string, datetime timestamp, queryexpression string",
        search(1, "v", 0, "shoo"), search(2, "v", 0, "shoe"), search(3, "v", 5, "hat"), search(4, "v", 700, "hats"),
        search(5, "w", 1, "shoo"), search(6, "w", 90, "shoe"), search(7, "w", 91, "hat"), search(8, "w", 92, ""), search(9, "w", 93, "hats"),
        search(10, "x", 1, "same"), search(11, "x", 2, "same"), search(2, "v", 0, "shoe"),
    )
    clicks = table(
        spark, "searchid string, visitid string",
        *((f"s{i}", v) for i, v in [(2, "v"), (4, "v"), (6, "w"), (9, "w"), (11, "x"), (3, "other"), (3, None)]),
    )
    assert found(quality.query_reformulations(searches, clicks)) == [("hat", "hats", 1, 1), ("shoo", "shoe", 2, 2)]


def test_a_keyword_lists_its_ten_best_documents(spark):
    ids = range(40)
    searches = table(spark, "id string, visitid string", *((f"s{i}", "v") for i in ids), ("s1", "v"))
    clicks = table(
        spark, "searchid string, visitid string, clickrank int, documenturl string",
        *((f"s{i}", "v", 1, f"doc{i % 12:02d}") for i in ids), ("s0", "v", 2, "doc00"), ("s0", "v", 1, None), ("s5", "x", 1, "doc99"),
    )
    keywords = table(spark, "searchid string, keyword string", *((f"s{i}", "all") for i in ids), ("s7", "one"), ("s7", "one"), ("s8", None))
    rows = found(quality.keyword_best_documents(searches, clicks, keywords))
    assert rows == sorted([("all", k + 1, f"doc{k:02d}", 4 if k < 4 else 3) for k in range(10)] + [("one", 1, "doc07", 1)], key=str)


def test_split_test_scores(spark):
    shape = "splittestrunname string, splittestrunversion string, id string, visitid string"
    searches = table(spark, shape, *(("t", "a" if i < 10 else "b", f"s{i}", "v") for i in range(20)), ("t", "a", "s0", "v"), ("t", None, "s1", "v"), ("u", "z", "s0", "v"))
    clicks = table(
        spark, "searchid string, visitid string, clickrank int, documenturl string",
        ("s0", "v", 2, "d"), ("s0", "v", 4, "d"), ("s1", "v", 0, "d"), ("s2", "other", 1, "d"), *((f"s{i}", "v", 1, "d") for i in range(10, 16)),
    )
    a, b, z = found(quality.split_test_results(searches, clicks))
    assert a == ("t", "a", 10, 2, 0.2, 0.05, None, None)
    assert b[:5] == ("t", "b", 10, 6, 0.6) and b[5] == pytest.approx(0.6)
    assert b[6:] == pytest.approx((0.4, 0.4 / math.sqrt(0.4 * 0.6 * 0.2)))
    assert z == ("u", "z", 1, 1, 1.0, 0.5, None, None)


def test_active_users_by_hand(spark):
    day = lambda n: R.ts("2024-01-01 12:00:00") + dt.timedelta(days=n - 1)
    rows = [("a", 1), ("a", 1), ("b", 1), ("a", 3), ("a", 8), ("b", 31), ("b", 62), (None, 63)]
    searches = table(spark, "userid string, datetime timestamp", *((u, day(n)) for u, n in rows), ("c", None))
    got = {r["date"].timetuple().tm_yday: tuple(r)[1:] for r in quality.active_users(searches).collect()}
    assert got == {1: (2, 2, 2, 2, 0), 3: (1, 2, 2, 0, 0), 8: (1, 1, 2, 0, 0), 31: (1, 1, 2, 0, 0), 62: (1, 1, 1, 0, 1), 63: (0, 1, 1, 0, 0)}


def test_best_days_do_not_depend_on_the_order_of_loads(spark):
    """A value with more than ten days, loaded in two orders; then a day loses its clicks."""
    date = lambda d: dt.date(2024, 1, d)
    rows = [(date(d), f"s{d}-{k}", "A", "P", None) for d in range(1, 15) for k in range(d % 13 + 1)] + [(None, "x", "A", None, "X")]
    sc = table(spark, "date date, id string, c_product string, sourcename string, browser string", *rows)
    days = [date(d) for d in range(1, 15)]
    stores = [best_days.best_days_store(spark, tempfile.mkdtemp(prefix="sift-best-")) for _ in range(2)]
    best_days.load_days(stores[0], sc, [*days, None])
    for part in (days[7:], [None, days[3]], days[:7]):
        best_days.load_days(stores[1], sc, part)
    full, stepwise = (found(s.read("best_days")) for s in stores)
    assert full == stepwise and ("c_product", "A", date(12), 13, 1) in full and ("c_product", "A", date(2), 3, 11) not in full
    kept = stores[1].folders("value_days")["2024-01-05"]
    best_days.load_days(stores[1], sc.where("id not like 's12-%'"), [date(12)])
    assert stores[1].folders("value_days")["2024-01-05"] == kept
    best_days.load_days(stores[0], sc.where("id not like 's12-%'"), [*days, None])
    assert found(stores[0].read("best_days")) == found(stores[1].read("best_days"))


def test_one_table_is_checked_without_the_others(spark, tables_small):
    run = dt.date(2025, 4, 12)
    every = {r["rule_id"]: r for r in jobs.run_quality_checks(spark, tables_small, run_date=run).collect()}
    warehouse, seen = tempfile.mkdtemp(prefix="sift-wh-"), {}
    for name in jobs.CHECKED_OUTPUTS:
        rows = jobs.check_one_table(spark, tables_small, table=name, run_date=run, warehouse=warehouse).collect()
        seen |= {r["rule_id"]: (r["status"], r["failures"]) for r in rows if r["rule_id"] is not None}
        assert [r["rule_kind"] for r in rows if r["rule_id"] is None] == ["metric_threshold"] * (name == "daily_search_metrics")
    assert seen == {k: (r["status"], r["failures"]) for k, r in every.items()}
    assert spark.read.parquet(f"{warehouse}/check_log").count() == len(seen) + 1
    assert jobs.check_one_table(spark, tables_small, table="unknown").collect() == []
    plan = jobs.built_output(spark, tables_small, "daily_search_metrics")._jdf.queryExecution().executedPlan().toString()
    assert "search_events.parquet" in plan and "search_keywords.parquet" not in plan


def test_merging_twice_gives_the_same_table(spark, tables_small):
    warehouse = tempfile.mkdtemp(prefix="sift-wh-")
    first = found(jobs.merge_open_days(spark, tables_small, warehouse=warehouse))
    assert found(jobs.merge_open_days(spark, tables_small, warehouse=warehouse)) == first
