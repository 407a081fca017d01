"""Tables that change by one switch: what readers see after stopped changes."""

from __future__ import annotations

import datetime as dt
import tempfile

import pytest
from pyspark.sql import types as T

from sift.sinks.versions import VersionedTables

DAY = [dt.date(2024, 1, d) for d in range(1, 6)]
SCHEMA = T.StructType().add("date", "date").add("key", "string").add("n", "integer")


@pytest.fixture
def tables(spark):
    return VersionedTables(spark, tempfile.mkdtemp(prefix="sift-versions-"), {"a": SCHEMA, "b": SCHEMA})


def rows(spark, *values):
    return spark.createDataFrame(list(values), SCHEMA)


def content(tables, name="a"):
    return sorted((tuple(r) for r in tables.read(name).collect()), key=str)


def test_a_change_replaces_whole_days_of_all_its_tables(spark, tables):
    assert not tables.exists() and content(tables) == []
    first = rows(spark, (DAY[0], "x", 1), (DAY[1], "x", 2), (None, "x", 3))
    tables.publish({"a": (first, [DAY[0], DAY[1], None]), "b": (first.limit(0), [])}, {"upto": 1})
    kept = tables.folders("a")[DAY[0].isoformat()]
    tables.publish({"a": (rows(spark, (DAY[1], "y", 4)), [DAY[1], None])}, {"more": 2})
    assert content(tables) == [(DAY[0], "x", 1), (DAY[1], "y", 4)]
    assert content(tables, "b") == []
    assert tables.folders("a")[DAY[0].isoformat()] == kept
    assert tables.notes() == {"upto": 1, "more": 2}


def test_a_stopped_change_leaves_the_old_version(spark, tables, monkeypatch):
    tables.publish({"a": (rows(spark, (DAY[0], "x", 1)), [DAY[0]])})

    def stop(*_):
        raise KeyboardInterrupt

    monkeypatch.setattr(tables, "_switch", stop)
    with pytest.raises(KeyboardInterrupt):
        tables.publish({"a": (rows(spark, (DAY[0], "x", 2)), [DAY[0]]), "b": (rows(spark, (DAY[0], "x", 2)), [DAY[0]])})
    assert content(tables) == [(DAY[0], "x", 1)] and content(tables, "b") == []


def test_readers_and_second_writers(spark, tables):
    tables.publish({"a": (rows(spark, (DAY[0], "x", 1)), [DAY[0]])})
    before = tables.read("a")
    version = tables._version(1)
    tables.publish({"a": (rows(spark, (DAY[0], "x", 2)), [DAY[0]])})
    assert [r["n"] for r in before.collect()] == [1]
    with pytest.raises(RuntimeError, match="another writer"):
        tables._switch(2, version)
    assert content(tables) == [(DAY[0], "x", 2)]


def test_rows_outside_the_days_are_refused(spark, tables):
    with pytest.raises(Exception, match="outside the days"):
        tables.publish({"a": (rows(spark, (DAY[0], "x", 1)), [DAY[1]])})
    assert not tables.exists()


def test_merge_by_key_changes_open_days_only(spark, tables):
    old = [(DAY[0], "x", 1), (DAY[2], "x", 1), (DAY[2], "y", 1), (DAY[3], "z", 1), (DAY[4], None, 1), (None, "x", 1)]
    tables.publish({"a": (rows(spark, *old), [*DAY, None])})
    before = tables.folders("a")
    source = [(DAY[0], "x", 2), (DAY[3], "x", 2), (DAY[3], None, 2), (None, "n", 2)]
    tables.merge("a", rows(spark, *source), ["key"], open_from=DAY[2])
    # The key moved from one open day to another; closed days and other keys stay.
    expected = [(DAY[0], "x", 1), (DAY[2], "y", 1), (DAY[3], "z", 1), (DAY[3], "x", 2), (DAY[3], None, 2), (None, "x", 1)]
    assert content(tables) == sorted(expected, key=str)
    after = tables.folders("a")
    assert all(after[day] == before[day] for day in (DAY[0].isoformat(), "__HIVE_DEFAULT_PARTITION__"))
    tables.merge("a", rows(spark, *source), ["key"], open_from=DAY[2])
    assert content(tables) == sorted(expected, key=str)
    tables.merge("a", rows(spark, (DAY[0], "w", 5)), ["date", "key"])
    assert (DAY[0], "w", 5) in content(tables) and (DAY[0], "x", 1) in content(tables)
