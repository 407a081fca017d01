"""Typed loads of the raw exports.

A load checks the export against its fixed schema (failing on a missing
column or a changed type), splits off rows that cannot be stored (NULL key or
time) into a quarantine table with the reason, and stores the kept rows
unchanged. Search and click rows are stored by UTC day; reloading a day
replaces only that day's partition.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sift import schemas
from sift.functions.columns import utc_date
from sift.sinks.tables import in_days, overwrite_table, read_table, replace_days
from sift.sources.tables import check_schema


def split_valid(df: DataFrame, required: list[str]) -> tuple[DataFrame, DataFrame]:
    """(kept, quarantined): rows with every required column set, and the
    others with a ``reason`` naming the first missing one."""
    ok: Column = F.lit(True)
    reason: Column = F.lit(None).cast("string")
    for c in reversed(required):
        reason = F.when(F.col(c).isNull(), F.lit(f"null_{c}")).otherwise(reason)
    for c in required:
        ok = ok & F.col(c).isNotNull()
    return df.where(ok), df.where(~ok).withColumn("reason", reason)


def _with_date(df: DataFrame) -> DataFrame:
    return df.withColumn("date", utc_date(F.col("datetime")))


def _dated_schema(schema: T.StructType) -> T.StructType:
    return T.StructType(list(schema.fields) + [T.StructField("date", T.DateType(), True)])


def _load_by_day(
    raw: DataFrame,
    schema: T.StructType,
    key: str,
    table_path: str,
    quarantine_path: str,
    days: list[dt.date] | None,
) -> DataFrame:
    spark = raw.sparkSession
    typed = check_schema(raw, schema)
    kept, bad = split_valid(typed, [key, "datetime"])
    dated = _with_date(kept)
    out_schema = _dated_schema(schema)
    bad = _with_date(bad)
    if days is None:
        overwrite_table(dated, table_path, "date")
        overwrite_table(bad, quarantine_path, "date")
    else:
        replace_days(dated.where(in_days(days)), table_path, days, out_schema)
        quarantine = T.StructType([*schema.fields, T.StructField("reason", T.StringType()), out_schema["date"]])
        replace_days(bad.where(in_days(days)), quarantine_path, days, quarantine)
    return read_table(spark, table_path, out_schema)


def load_search_events(
    raw: DataFrame, table_path: str, quarantine_path: str, days: list[dt.date] | None = None
) -> DataFrame:
    """Store search rows with an id and a time by UTC day; quarantine the rest.

    With ``days`` only those days' partitions are replaced (a reload).
    """
    return _load_by_day(raw, schemas.SEARCH_EVENTS, "id", table_path, quarantine_path, days)


def load_click_events(
    raw: DataFrame, table_path: str, quarantine_path: str, days: list[dt.date] | None = None
) -> DataFrame:
    """Store click rows with a click id and a time by UTC day; quarantine the rest."""
    return _load_by_day(raw, schemas.CLICK_EVENTS, "clickid", table_path, quarantine_path, days)


def load_search_keywords(raw: DataFrame, table_path: str, quarantine_path: str) -> DataFrame:
    """Store keyword rows with a search id unchanged; quarantine the rest."""
    spark = raw.sparkSession
    typed = check_schema(raw, schemas.SEARCH_KEYWORDS)
    kept, bad = split_valid(typed, ["searchid"])
    overwrite_table(kept, table_path)
    bad.write.mode("overwrite").parquet(quarantine_path)
    return read_table(spark, table_path, schemas.SEARCH_KEYWORDS)
