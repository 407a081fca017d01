"""Day replacement, merges, expiry and appends on Parquet folders."""

from __future__ import annotations

import datetime as dt
import tempfile

import pytest
from pyspark.sql import types as T

from sift import schemas
from sift.sinks import tables
from sift.sinks import append_rows, expire_days, merge_days_by_key, read_table, replace_days, stored_days
from sift.sinks.workspace import new_location, remove_location

SCHEMA = T.StructType([T.StructField("date", T.DateType()), T.StructField("k", T.StringType()), T.StructField("v", T.LongType())])
D1, D2, D3 = dt.date(2024, 1, 1), dt.date(2024, 1, 2), dt.date(2024, 1, 3)


def _table(spark, rows):
    return spark.createDataFrame(rows, SCHEMA)


def _path():
    return tempfile.mkdtemp(prefix="sift-test-") + "/t"


def test_replace_day_is_idempotent_and_leaves_other_days(spark):
    path = _path()
    replace_days(_table(spark, [(D1, "a", 1), (D2, "b", 2)]), path, [D1, D2], SCHEMA)
    for _ in range(2):
        replace_days(_table(spark, [(D2, "c", 3)]), path, [D2], SCHEMA)
    got = sorted(tuple(r) for r in read_table(spark, path, SCHEMA).collect())
    assert got == [(D1, "a", 1), (D2, "c", 3)]


def test_empty_day_is_cleared(spark):
    path = _path()
    replace_days(_table(spark, [(D1, "a", 1), (D2, "b", 2)]), path, [D1, D2], SCHEMA)
    replace_days(_table(spark, []), path, [D2], SCHEMA)
    assert [tuple(r) for r in read_table(spark, path, SCHEMA).collect()] == [(D1, "a", 1)]
    assert stored_days(spark, path) == [D1]


def test_rows_outside_the_days_are_rejected(spark):
    path = _path()
    try:
        replace_days(_table(spark, [(D3, "x", 1)]), path, [D1], SCHEMA)
    except Exception as e:
        assert "outside" in str(e)
    else:
        raise AssertionError("expected a failure")


def test_merge_by_key_replaces_matches_only(spark):
    path = _path()
    replace_days(_table(spark, [(D1, "a", 1), (D1, "b", 2), (D2, "a", 3), (None, "n", 4)]), path, [D1, D2, None], SCHEMA)
    merge_days_by_key(_table(spark, [(D1, "a", 10), (D1, "c", 30), (None, "n", 40)]), path, ["date", "k"], SCHEMA)
    got = sorted((tuple(r) for r in read_table(spark, path, SCHEMA).collect()), key=str)
    assert got == sorted([(D1, "a", 10), (D1, "b", 2), (D1, "c", 30), (D2, "a", 3), (None, "n", 40)], key=str)


def test_expire_keeps_recent_days(spark):
    path = _path()
    replace_days(_table(spark, [(D1, "a", 1), (D2, "b", 2), (D3, "c", 3)]), path, [D1, D2, D3], SCHEMA)
    gone = expire_days(spark, path, SCHEMA, run_date=dt.date(2024, 1, 4), keep_days=2)
    assert gone == [D1]
    assert expire_days(spark, path, SCHEMA, run_date=dt.date(2024, 1, 4), keep_days=2) == []
    assert sorted(r["date"] for r in read_table(spark, path, SCHEMA).collect()) == [D2, D3]


def test_append_keeps_repeats_and_empty_appends_nothing(spark):
    path = tempfile.mkdtemp(prefix="sift-test-") + "/log"
    rows = _table(spark, [(D1, "a", 1), (D1, "a", 1)])
    append_rows(rows, path, SCHEMA)
    append_rows(_table(spark, []), path, SCHEMA)
    assert read_table(spark, path, SCHEMA).count() == 2


def test_a_folder_left_by_a_stopped_first_write_is_no_table(spark, tmp_path):
    path = str(tmp_path / "stopped")
    (tmp_path / "stopped" / "_temporary" / "0").mkdir(parents=True)
    assert not tables.table_exists(spark, path)
    tables.ensure_table(spark, path, schemas.DAILY_METRICS, "date")
    assert tables.table_exists(spark, path)
    assert tables.read_table(spark, path, schemas.DAILY_METRICS).count() == 0


def test_only_folders_of_this_run_are_removed(spark):
    mine, other = new_location(spark, "stage"), _path()
    for path in (mine, other):
        _table(spark, [(D1, "a", 1)]).write.parquet(path)
    remove_location(spark, mine)
    assert not tables.table_exists(spark, mine)
    with pytest.raises(ValueError):
        remove_location(spark, other)
    assert tables.table_exists(spark, other)
