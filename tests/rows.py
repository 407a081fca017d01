"""Small hand-built inputs for the tests. All ids, users and values are made
up for the tests."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

UTC = dt.timezone.utc

SEARCH_SCHEMA = (
    "id string, visitid string, userid string, datetime timestamp, c_product string, "
    "browser string, devicecategory string, queryexpression string, visitorid string, "
    "responsetimems bigint, searchcustomdata string"
)
CLICK_SCHEMA = "clickid string, searchid string, visitid string, clickrank bigint, sourcename string, datetime timestamp"
KEYWORD_SCHEMA = "searchid string, keyword string"


def ts(text: str | None) -> dt.datetime | None:
    if text is None:
        return None
    return dt.datetime.fromisoformat(text).replace(tzinfo=UTC)


def searches(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    """Rows of (id, visitid, userid, time text, product, browser), padded."""
    full = []
    for r in rows:
        r = list(r) + [None] * (6 - len(r))
        full.append((r[0], r[1], r[2], ts(r[3]), r[4], r[5], "desktop", "q", None, 100, None))
    return spark.createDataFrame(full, SEARCH_SCHEMA)


def clicks(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    """Rows of (clickid, searchid, visitid, clickrank, sourcename[, time])."""
    full = [tuple(list(r) + [None] * (6 - len(r)))[:5] + (ts(r[5]) if len(r) > 5 else None,) for r in rows]
    return spark.createDataFrame(full, CLICK_SCHEMA)


def keywords(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    return spark.createDataFrame(rows, KEYWORD_SCHEMA)


# A visit crossing midnight, a search without a click, a click from another
# visit and a click naming no search.
EDGE_SEARCHES = [
    ("s1", "v1", "u1", "2024-01-01 23:59:58.000", "A", "X"),
    ("s2", "v1", "u1", "2024-01-01 23:59:59.500", "A", "X"),
    ("s3", "v1", "u1", "2024-01-02 00:00:01.000", "B", "X"),
    ("s4", "v2", "u2", "2024-01-01 10:00:00.000", None, "Y"),
    ("s5", "v3", "u3", "2024-01-02 09:00:00.000", "B", "Y"),
    ("s6", "v4", "u1", "2024-01-03 09:00:00.000", "A", "X"),
    ("s7", "v5", "u2", "2024-01-04 09:00:00.000", None, "Y"),
]
EDGE_CLICKS = [
    ("c1", "s1", "v1", 1, "P"),
    ("c2", "s2", "v1", 2, "P"),
    ("c3", "s2", "v1", 5, "Q"),
    ("c4", "s3", "v1", 1, "Q"),
    ("c5", "s5", "v9", 1, "P"),
    ("c6", "s7", "v5", 3, "P"),
    ("c7", "s99", "v1", 1, "P"),
]
EDGE_KEYWORDS = [
    ("s1", "red"),
    ("s2", "red"),
    ("s2", "shoe"),
    ("s3", "hat"),
    ("s7", "hat"),
]
