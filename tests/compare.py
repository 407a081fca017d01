"""Comparing Spark results with reference SQL run in DuckDB."""

from __future__ import annotations

import collections
import datetime as dt
import decimal
import os

import duckdb

EXPORT_TABLES = [
    "search_events",
    "click_events",
    "search_keywords",
    "invocation_results",
    "stored_daily_metrics",
    "quality_rules",
    "search_arrivals",
    "click_arrivals",
]


def _norm(v):
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, float):
        return float(f"{v:.10g}")
    if isinstance(v, decimal.Decimal):
        return v.normalize() if v == v else v
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x)) for k, x in v.items()))
    if hasattr(v, "asDict"):
        return _norm(tuple(v))
    return v


def duck(tables_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in EXPORT_TABLES:
        path = os.path.join(tables_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def rows_of(df) -> list[tuple]:
    return [tuple(_norm(x) for x in r) for r in df.collect()]


def assert_same(df, tables_dir: str, sql: str, ordered: bool = False) -> None:
    cols, expected = duck(tables_dir, sql)
    assert [c.lower() for c in cols] == df.columns, (cols, df.columns)
    got = rows_of(df)
    exp = [tuple(_norm(x) for x in r) for r in expected]
    if ordered:
        assert got == exp
        return
    g, e = collections.Counter(got), collections.Counter(exp)
    missing = list((e - g).elements())[:5]
    extra = list((g - e).elements())[:5]
    assert not missing and not extra, f"missing {missing}\nextra {extra}\n({len(got)} vs {len(exp)} rows)"
