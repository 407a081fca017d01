"""How the daily click share came about: what was known of it when, and which products,
browsers, countries, devices and query pipelines moved it."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sift.functions.columns import METRIC_TYPE, percent_of, utc_date
from sift.operators.daily import MOVING_ROWS, dated_searches

DRIVERS = ["c_product", "browser", "country", "devicecategory", "querypipeline"]


def metrics_as_known(
    searches: DataFrame, clicks: DataFrame, search_arrivals: DataFrame, click_arrivals: DataFrame
) -> DataFrame:
    """Searches, clicked searches and click share of each day as they stood on every
    later day that changed them: (date, known_on, total_searches, searches_w_ckick,
    percentage_search). Rows count from the day of their first delivery on.

    A search is known from one day on, and known as clicked from one day on, so the
    counts are running sums over how many became so each day.
    """
    first = F.min(utc_date(F.col("arrived_at")))
    came = search_arrivals.groupBy(F.col("id").alias("_id"), F.col("batchid").alias("_batch")).agg(first.alias("known"))
    known = (
        searches.where(F.col("datetime").isNotNull())
        .join(came, (F.col("id") == F.col("_id")) & F.col("batchid").eqNullSafe(F.col("_batch")))
        .groupBy(utc_date(F.col("datetime")).alias("date"), "id", "visitid").agg(F.min("known").alias("known"))
    )
    clicked = (
        clicks.join(click_arrivals.groupBy("clickid").agg(first.alias("clicked")), "clickid")
        .groupBy(F.col("searchid").alias("id"), "visitid").agg(F.min("clicked").alias("clicked"))
    )
    each = known.join(clicked, ["id", "visitid"], "left").groupBy("date", "id").agg(
        F.min("known").alias("known"), F.min(F.when(F.col("clicked").isNotNull(), F.greatest("known", "clicked"))).alias("clicked")
    )
    became = F.explode(
        F.array(F.struct(F.col("known").alias("on"), F.lit(1).alias("s"), F.lit(0).alias("c")),
                F.struct(F.col("clicked").alias("on"), F.lit(0).alias("s"), F.lit(1).alias("c")))
    )
    steps = each.select("date", became.alias("b")).where("b.on is not null").groupBy("date", F.col("b.on").alias("known_on")).agg(
        F.sum("b.s").alias("s"), F.sum("b.c").alias("c")
    )
    # One row for each day and day of delivery by now.
    so_far = Window.partitionBy("date").orderBy("known_on")
    return steps.select(
        "date", "known_on", F.sum("s").over(so_far).alias("total_searches"), F.sum("c").over(so_far).alias("searches_w_ckick")
    ).withColumn("percentage_search", percent_of("searches_w_ckick", "total_searches"))


def _rounded(value):
    """Half up to six decimals. Doubles that lie next to a half count as halves."""
    return F.round(F.round(value, 10).cast("decimal(28,10)"), 6).cast(METRIC_TYPE)


def click_share_drivers(searches: DataFrame, clicks: DataFrame) -> DataFrame:
    """What moved each day's click share off its moving average: (date, dimension, value,
    searches, clicked_searches, share_change, contribution).

    A value contributes by how many more clicked searches than the average share it
    brought, compared with what it usually brings. If every search has one value, the
    contributions of a dimension add up to the change. A value that is missing on a day
    but occurred in its window has a row as well.
    """
    hits = clicks.select(F.col("searchid").alias("id"), "visitid").distinct().withColumn("hit", F.lit(True))
    rows = dated_searches(searches).select("date", "id", "visitid", *DRIVERS).join(hits, ["id", "visitid"], "left")
    # The whole day is counted as one more dimension.
    values = [F.struct(F.lit(d).alias("dimension"), F.col(d).alias("value")) for d in DRIVERS]
    day = F.struct(F.lit(None).cast("string").alias("dimension"), F.lit(None).cast("string").alias("value"))
    counts = (
        rows.select("date", "id", "hit", F.explode(F.array(day, *values)).alias("v"))
        .groupBy("date", "v.dimension", "v.value", "id").agg(F.max("hit").alias("hit"))
        .groupBy("date", "dimension", "value").agg(F.count("*").alias("n"), F.count("hit").alias("c"))
    )
    # One row for each day.
    by_day = Window.orderBy("date")
    moving = by_day.rowsBetween(1 - MOVING_ROWS, 0)
    days = counts.where("dimension is null and c > 0").select(
        "date", F.row_number().over(by_day).alias("place"), F.col("n").alias("total"), (F.lit(100.0) * F.col("c") / F.col("n")).alias("share")
    ).withColumns({"mean": F.avg("share").over(moving), "days": F.count("*").over(moving)})
    # A day's counts enter the windows of that day and of the six after it.
    spread = counts.where("dimension is not null").join(days.select("date", "place", "total"), "date").select(
        "dimension", "value", "n", "c", "total", F.explode(F.sequence("place", F.col("place") + MOVING_ROWS - 1)).alias("at"), "place"
    )
    own = lambda c: F.sum(F.when(F.col("at") == F.col("place"), F.col(c)).otherwise(0))
    windows = spread.groupBy("at", "dimension", "value").agg(
        own("n").alias("searches"), own("c").alias("clicked_searches"),
        F.sum(F.lit(100.0) * F.col("c") / F.col("total")).alias("clicked"), F.sum(F.col("n") / F.col("total")).alias("weight"),
    )
    today = (F.lit(100.0) * F.col("clicked_searches") - F.col("mean") * F.col("searches")) / F.col("total")
    usual = (F.col("clicked") - F.col("mean") * F.col("weight")) / F.col("days")
    return windows.join(days, F.col("at") == F.col("place")).select(
        "date", "dimension", "value", "searches", "clicked_searches",
        _rounded(F.col("share") - F.col("mean")).alias("share_change"), _rounded(today - usual).alias("contribution"),
    )
