"""Typed loads: kept plus quarantined rows equal the input, text is kept
byte for byte, and a changed schema fails the load."""

from __future__ import annotations

import datetime as dt
import tempfile

import pytest
from pyspark.sql import functions as F

from sift import schemas
from sift.sources import SchemaMismatch, load_search_events, load_search_keywords
from sift.sources.tables import read_export


def _paths():
    root = tempfile.mkdtemp(prefix="sift-load-")
    return root + "/table", root + "/quarantine"


def test_search_load_splits_and_counts(spark, tables_odd):
    raw = spark.read.parquet(f"{tables_odd}/search_events.parquet")
    table, quarantine = _paths()
    kept = load_search_events(raw, table, quarantine)
    bad = spark.read.parquet(quarantine)
    assert kept.count() + bad.count() == raw.count()
    assert bad.where(F.col("reason").isNull()).count() == 0
    assert kept.columns == schemas.SEARCH_EVENTS.fieldNames() + ["date"]
    # Text is stored unchanged, blanks and case included.
    assert sorted(r[0] for r in kept.select("c_product").distinct().collect() if r[0] is not None) == sorted(
        r[0] for r in raw.where(F.col("id").isNotNull() & F.col("datetime").isNotNull()).select("c_product").distinct().collect()
        if r[0] is not None
    )


def test_reload_replaces_only_that_day(spark, tables_small):
    raw = read_export(spark, tables_small, "search_events")
    table, quarantine = _paths()
    load_search_events(raw, table, quarantine)
    day = dt.date(2025, 3, 5)
    before_other = spark.read.parquet(table).where(F.col("date") != F.lit(day)).count()
    partial = raw.where(F.col("id") < "8")
    load_search_events(partial, table, quarantine, days=[day])
    after = spark.read.parquet(table)
    assert after.where(F.col("date") != F.lit(day)).count() == before_other
    want = partial.where(F.col("datetime").isNotNull()).where(
        (F.col("datetime") >= F.lit(dt.datetime(2025, 3, 5, tzinfo=dt.timezone.utc)))
        & (F.col("datetime") < F.lit(dt.datetime(2025, 3, 6, tzinfo=dt.timezone.utc)))
    ).count()
    assert after.where(F.col("date") == F.lit(day)).count() == want


def test_changed_type_fails(spark):
    df = spark.createDataFrame([("s1", 5)], "searchid string, keyword int")
    table, quarantine = _paths()
    with pytest.raises(SchemaMismatch):
        load_search_keywords(df, table, quarantine)


def test_keyword_load_keeps_null_and_empty_keywords(spark):
    # Made-up keyword rows, including a NULL search id for the quarantine.
    df = spark.createDataFrame([("s1", " Battery "), ("s1", ""), ("s2", None), (None, "x")], schemas.SEARCH_KEYWORDS)
    table, quarantine = _paths()
    kept = load_search_keywords(df, table, quarantine)
    assert sorted(kept.collect(), key=str) == sorted([("s1", " Battery "), ("s1", ""), ("s2", None)], key=str)
    assert spark.read.parquet(quarantine).count() == 1
