"""Column-level building blocks.

All of these are built-in Spark expressions, so they stay inside whole-stage
code generation. Calendar fields are computed from epoch seconds rather than
through the session time zone, so a job gives UTC days whatever zone the
session uses.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Stored metrics are fixed-point with six decimals.
METRIC_TYPE = T.DecimalType(18, 6)
_SECONDS_PER_DAY = 86_400
_SECONDS_PER_HOUR = 3_600


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def utc_date(ts: Column | str) -> Column:
    """Calendar date of an instant in UTC, independent of the session zone."""
    days = F.floor(F.unix_seconds(_col(ts)) / F.lit(_SECONDS_PER_DAY)).cast("int")
    return F.date_from_unix_date(days)


def utc_hour(ts: Column | str) -> Column:
    """Hour of day 0-23 of an instant in UTC."""
    hours = F.floor(F.unix_seconds(_col(ts)) / F.lit(_SECONDS_PER_HOUR))
    return F.pmod(hours, F.lit(24)).cast("int")


def week_start(date: Column | str) -> Column:
    """Monday of the ISO week holding a date."""
    d = _col(date)
    # dayofweek is 1 for Sunday ... 7 for Saturday; Monday maps to 0 days back.
    return F.date_sub(d, F.pmod(F.dayofweek(d) + F.lit(5), F.lit(7)).cast("int"))


def epoch_millis(ts: Column | str) -> Column:
    """Whole milliseconds since the epoch, rounded down (floor for sub-ms)."""
    return F.unix_millis(_col(ts))


def _wide(sql: str) -> str:
    return f"CAST(({sql}) AS DECIMAL(38,0))"


def half_up_quotient_sql(num: str, den: str) -> str:
    """SQL for num / den rounded half away from zero to a whole number.

    ``num`` and ``den`` are SQL expressions with integer values (longs or
    scale-0 decimals, up to 38 digits). NULL when den is 0. The division is
    of an exact multiple, so no rounding or floating point is involved.
    """
    n, d = _wide(num), _wide(den)
    top = f"(abs({n}) * 2 + abs({d}))"
    bottom = f"(abs({d}) * 2)"
    floor_q = f"CAST(({top} - pmod({top}, {bottom})) / {bottom} AS DECIMAL(38,0))"
    sign = f"(CAST(sign({n}) AS INT) * CAST(sign({d}) AS INT))"
    return f"(CASE WHEN {d} = 0 THEN CAST(NULL AS DECIMAL(38,0)) ELSE CAST({sign} * {floor_q} AS DECIMAL(38,0)) END)"


def half_up_quotient(num: str, den: str) -> Column:
    """num / den (SQL expressions) rounded half away from zero, exactly."""
    return F.expr(half_up_quotient_sql(num, den))


def ratio_sql(num: str, den: str) -> str:
    """SQL for the millionths of num/den, rounded half up (an integer)."""
    return half_up_quotient_sql(f"{_wide(num)} * 1000000", den)


def ratio(num: str, den: str) -> Column:
    """Millionths of num/den, rounded half up to six decimals (as an integer)."""
    return F.expr(ratio_sql(num, den))


def metric_sql(millionths: str) -> str:
    """SQL turning an integer count of millionths into a decimal(18,6)."""
    return f"CAST({_wide(millionths)} / CAST(1000000 AS DECIMAL(7,0)) AS DECIMAL(18,6))"


def millionths_to_metric(millionths: str) -> Column:
    """An integer count of millionths (SQL) as a decimal(18,6) metric."""
    return F.expr(metric_sql(millionths))


def percent_of(num: str, den: str) -> Column:
    """100 * (num/den rounded half up to six decimals), as decimal(18,6)."""
    return F.expr(metric_sql(f"{ratio_sql(num, den)} * 100"))


def exact_mean(total: str, count: str) -> Column:
    """Mean of integers given their sum and count (SQL), rounded half up to
    six decimals, as decimal(18,6)."""
    return F.expr(metric_sql(ratio_sql(total, count)))


def first_of_array(arr: Column) -> Column:
    """First element of an array; NULL for an empty or NULL array."""
    return F.get(arr, 0)


def sorted_values(value: Column, weight: Column) -> Column:
    """Aggregate: non-NULL values ordered by weight descending, then value.

    Strings compare in binary order. An empty group gives an empty array.
    """
    entry = F.when(value.isNotNull(), F.struct((-weight).alias("w"), value.alias("v")))
    return F.transform(F.sort_array(F.collect_list(entry)), lambda e: e["v"])


def normalize_rows_affected(rows: Column, status: Column) -> Column:
    """Rows affected as logged: 0 for a passing check or a missing count."""
    return (
        F.when(status == F.lit("pass"), F.lit(0).cast("bigint"))
        .when(rows.isNull(), F.lit(0).cast("bigint"))
        .otherwise(rows.cast("bigint"))
    )
