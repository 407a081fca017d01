"""How the click share came about, and publishing checked days: hand-written cases, and
the reference SQL on the given tables."""

from __future__ import annotations

import datetime as dt
import tempfile
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from sift import jobs
from sift.plans import click_share
from sift.plans import click_share_sql as ref
from tests import rows as R
from tests.compare import assert_same

CASES = {
    "metrics_as_known": (jobs.metrics_as_known, ref.METRICS_AS_KNOWN_SQL),
    "click_share_drivers": (jobs.click_share_drivers, ref.CLICK_SHARE_DRIVERS_SQL),
    "publish_checked_day": (jobs.publish_checked_day, ref.PUBLISH_CHECKED_DAY_SQL),
}


@pytest.mark.parametrize("folder", ["tables_odd", "tables_small"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_reference(spark, request, folder, name):
    job, sql = CASES[name]
    path = request.getfixturevalue(folder)
    assert_same(job(spark, path), path, sql)


def test_counts_change_when_rows_arrive(spark):
    """A search delivered twice, one without a batch, one never delivered, and a click
    that arrives before its search."""
    at = lambda day: R.ts(f"2024-01-{day:02d} 08:00:00")
    searches = spark.createDataFrame(
        [("s1", "b", "v", at(1)), ("s2", None, "v", at(1)), ("s3", "b", "v", at(1)), ("s4", "b", "v", None)],
        "id string, batchid string, visitid string, datetime timestamp",
    )
    clicks = spark.createDataFrame([("c1", "s1", "v"), ("c2", "s2", "v"), ("c3", "s1", "other")], "clickid string, searchid string, visitid string")
    came = spark.createDataFrame(
        [("s1", "b", at(3)), ("s1", "b", at(1)), ("s2", None, at(5)), ("s3", "x", at(1)), ("s4", "b", at(1))],
        "id string, batchid string, arrived_at timestamp",
    )
    clicked = spark.createDataFrame([("c1", at(4)), ("c2", at(2)), ("c3", at(1))], "clickid string, arrived_at timestamp")
    rows = sorted(tuple(r) for r in click_share.metrics_as_known(searches, clicks, came, clicked).collect())
    day = lambda n: dt.date(2024, 1, n)
    assert rows == [
        (day(1), day(1), 1, 0, Decimal(0)), (day(1), day(4), 1, 1, Decimal(100)), (day(1), day(5), 2, 2, Decimal(100)),
    ]


def test_contributions_add_up_to_the_change(spark, tables_medium):
    rows = jobs.click_share_drivers(spark, tables_medium)
    off = rows.groupBy("date", "dimension").agg(
        F.abs(F.sum("contribution") - F.first("share_change")).alias("off"), F.count("*").alias("n")
    )
    assert off.count() and off.where("off > 0.000001 * (n + 1)").isEmpty()
