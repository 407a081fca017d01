"""Daily engagement measures and the metric formulas.

Counts are exact distinct counts (Spark plans them with partial aggregation,
so a hot visit or day is combined before the shuffle). Percentages and means
are exact fixed-point values rounded half up to six decimals.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sift.functions.columns import (
    epoch_millis,
    half_up_quotient_sql,
    metric_sql,
    ratio_sql,
    utc_date,
)

METRIC_COLUMNS = [
    "date",
    "searches_w_ckick",
    "total_searches",
    "vistis_w_click",
    "total_visits",
    "percentage_search",
    "percentage_difference",
    "mavg_perc_7days",
    "click_rate",
    "bounce_rate",
    "avg_time_spent",
    "avg_sess_visit",
    "avg_sess_clicks",
]

MOVING_ROWS = 7


def dated_searches(searches: DataFrame) -> DataFrame:
    """Search rows with a time, with their UTC date as ``date``."""
    return searches.where(F.col("datetime").isNotNull()).withColumn("date", utc_date(F.col("datetime")))


def clicked_daily(sc: DataFrame) -> DataFrame:
    """Per date of the click table: clicked searches, clicked visits and the
    distinct (search, click) pairs behind the mean clicks per search."""
    return (
        sc.where(F.col("date").isNotNull())
        .groupBy("date")
        .agg(
            F.count_distinct("id").alias("searches_w_ckick"),
            F.count_distinct("visitid").alias("vistis_w_click"),
            F.count_distinct("id", "clickid").alias("_search_clicks"),
        )
    )


def visit_days(searches: DataFrame) -> DataFrame:
    """One row per (visitid, date) of searches with a time; NULL visitid is a
    group. First and last time, duration in ms and distinct searches."""
    grouped = dated_searches(searches).groupBy("visitid", "date").agg(
        F.min("datetime").alias("first_search"),
        F.max("datetime").alias("last_search"),
        F.count_distinct("id").alias("searches"),
    )
    duration = epoch_millis(F.col("last_search")) - epoch_millis(F.col("first_search"))
    return grouped.select("*", duration.cast("bigint").alias("duration_ms"))


def search_daily(searches: DataFrame) -> DataFrame:
    """Per date of searches: distinct searches and visits, and the visit-day
    sums behind time per visit and searches per visit.

    The searches are dealt out by day and id once. There the rows of one search meet,
    and one of them stands for it in the day's count. The rest are sums over visits."""
    rows = dated_searches(searches).select("date", "id", "visitid", "datetime").repartition("date", "id")
    rows = rows.groupBy("date", "id", "visitid").agg(F.min("datetime").alias("_from"), F.max("datetime").alias("_to"))
    same_search = Window.partitionBy("date", "id").orderBy("visitid")
    rows = rows.withColumn("_first", F.col("id").isNotNull() & (F.row_number().over(same_search) == 1))
    per_visit = rows.groupBy("date", "visitid").agg(
        F.count_if("_first").alias("_new"),
        F.count("id").alias("_searches"),
        (epoch_millis(F.max("_to")) - epoch_millis(F.min("_from"))).cast("bigint").alias("_duration"),
    )
    return per_visit.groupBy("date").agg(
        F.sum("_new").alias("total_searches"),
        F.count("visitid").alias("total_visits"),
        F.count(F.lit(1)).alias("_visit_groups"),
        F.sum("_duration").alias("_duration_sum"),
        F.sum("_searches").alias("_searches_sum"),
    )


def daily_counts(searches: DataFrame, sc: DataFrame) -> DataFrame:
    """What the metrics of each date of the click table need from that date alone."""
    days = clicked_daily(sc).join(search_daily(searches), "date")
    return days.withColumn("_p", F.expr(f"{ratio_sql('searches_w_ckick', 'total_searches')} * 100"))


def daily_metrics(
    searches: DataFrame, sc: DataFrame, click_rate_base: str = "total_searches"
) -> DataFrame:
    """The daily engagement table: one row per date with a click-table row.

    ``click_rate_base`` is the denominator of click_rate: 'total_searches' as
    the stored job computes it, or 'total_visits' as the metric is described.
    The moving average runs over the output rows by date (fewer at the start);
    its window holds one row per day.
    """
    if click_rate_base not in ("total_searches", "total_visits"):
        raise ValueError("click_rate_base must be total_searches or total_visits")
    return finish_metrics(with_moving_sums(daily_counts(searches, sc)), click_rate_base)


def with_moving_sums(days: DataFrame) -> DataFrame:
    """Add the sum _s and count _n of _p over each row and the six before it by date."""
    window = Window.orderBy("date").rowsBetween(-(MOVING_ROWS - 1), 0)
    return days.withColumns({"_s": F.sum("_p").over(window), "_n": F.count("_p").over(window)})


# The columns that depend on other days: on _p, and its moving sum _s and count _n.
MOVING_SQL = {
    "percentage_difference": metric_sql(half_up_quotient_sql("(_p * _n - _s) * 100000000", "(_p * _n)")),
    "mavg_perc_7days": metric_sql(half_up_quotient_sql("_s", "_n")),
}


def finish_metrics(days: DataFrame, click_rate_base: str = "total_searches") -> DataFrame:
    """Metric columns from daily counts, _p (millionths of percentage_search),
    and the moving window's sum _s and count _n of _p."""
    exprs = {
        "percentage_search": metric_sql("_p"),
        **MOVING_SQL,
        "click_rate": metric_sql(f"{ratio_sql('vistis_w_click', click_rate_base)} * 100"),
        "bounce_rate": metric_sql(f"100000000 - {ratio_sql('vistis_w_click', 'total_visits')} * 100"),
        "avg_time_spent": metric_sql(ratio_sql("_duration_sum", "_visit_groups")),
        "avg_sess_visit": metric_sql(ratio_sql("_searches_sum", "_visit_groups")),
        "avg_sess_clicks": metric_sql(ratio_sql("_search_clicks", "searches_w_ckick")),
    }
    counts = ["searches_w_ckick", "total_searches", "vistis_w_click", "total_visits"]
    select = ["date"] + [f"CAST({c} AS BIGINT) AS {c}" for c in counts]
    select += [f"{exprs[c]} AS {c}" for c in METRIC_COLUMNS[5:]]
    return days.selectExpr(*select)


def drift_rows(metrics: DataFrame, as_written: bool = True, threshold: int = 10) -> DataFrame:
    """Days flagged by the click-share drift check.

    ``as_written`` keeps the stored check's predicate (difference below the
    threshold or above its negative), which every non-NULL value meets; the
    other form flags differences of at least the threshold either way.
    """
    d = F.col("percentage_difference")
    t = F.lit(threshold)
    cond = (d < t) | (d > -t) if as_written else (d >= t) | (d <= -t)
    return metrics.where(cond).select("date", "percentage_search", "mavg_perc_7days", "percentage_difference")
