"""What to improve in a search service, read from its searches and clicks."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sift.functions.columns import utc_date

# Searches of a visit are looked at in blocks of this many seconds, so that a very
# long visit is spread over many tasks.
BLOCK_SECONDS = 60


def _clicked(searches: DataFrame, clicks: DataFrame) -> DataFrame:
    """(id, visitid, clickrank, documenturl) of clicks that match a search of their visit."""
    pairs = searches.select("id", "visitid").distinct()
    c = clicks.select("searchid", F.col("visitid").alias("_visit"), "clickrank", "documenturl")
    return pairs.join(c, (F.col("id") == F.col("searchid")) & (F.col("visitid") == F.col("_visit"))).select(
        "id", "visitid", "clickrank", "documenturl"
    )


def query_reformulations(searches: DataFrame, clicks: DataFrame) -> DataFrame:
    """Rewordings that rescued a query: (from_query, to_query, rewrites, visits).

    Counts how often, and in how many visits, a search without a click was directly
    followed by one of another query that got one. Searches with an empty query, or
    without any, keep their place in the visit but are no part of a rewording.
    """
    dated = searches.where(F.col("datetime").isNotNull() & F.col("visitid").isNotNull())
    found = dated.groupBy("visitid", "id").agg(F.min("datetime").alias("time"), F.min("queryexpression").alias("query"))
    c = clicks.select(F.col("searchid").alias("id"), "visitid").distinct().withColumn("hit", F.lit(True))
    found = found.join(c, ["id", "visitid"], "left").select(
        "visitid", F.floor(F.unix_seconds("time") / F.lit(BLOCK_SECONDS)).alias("block"), "time", "id",
        F.struct("query", F.coalesce("hit", F.lit(False)).alias("hit")).alias("search"),
    )
    # The next search is in the same block, or it is the first of the visit's next one.
    firsts = found.groupBy("visitid", "block").agg(F.min_by("search", F.struct("time", "id")).alias("first"))
    firsts = firsts.select(
        "visitid", "block", F.lead("first").over(Window.partitionBy("visitid").orderBy("block")).alias("first_of_next")
    )
    in_block = Window.partitionBy("visitid", "block").orderBy("time", "id")
    followed = found.withColumn("next", F.lead("search").over(in_block)).join(firsts, ["visitid", "block"])
    pairs = followed.select("visitid", "search", F.coalesce("next", "first_of_next").alias("next")).where(
        "NOT search.hit AND next.hit AND search.query != next.query AND search.query != '' AND next.query != ''"
    )
    return pairs.groupBy(F.col("search.query").alias("from_query"), F.col("next.query").alias("to_query")).agg(
        F.count("*").alias("rewrites"), F.count_distinct("visitid").alias("visits")
    )


def keyword_best_documents(searches: DataFrame, clicks: DataFrame, keywords: DataFrame, n: int = 10) -> DataFrame:
    """The documents that most searches with a keyword led to: (keyword, position,
    documenturl, clicked_searches), at most ``n`` for each keyword.

    A search's documents and keywords are made distinct before they are joined, and
    counts are combined and cut to the best in every task before those of a keyword
    meet, so a keyword of very many searches is no single task.
    """
    led = _clicked(searches, clicks).where(F.col("documenturl").isNotNull()).select("id", "documenturl").distinct()
    kw = keywords.where(F.col("keyword").isNotNull()).select(F.col("searchid").alias("id"), "keyword").distinct()
    counts = led.join(kw, "id").groupBy("keyword", "documenturl").agg(F.count("*").alias("clicked_searches"))
    best = Window.partitionBy("keyword").orderBy(F.desc("clicked_searches"), "documenturl")
    placed = counts.withColumn("position", F.row_number().over(best)).where(F.col("position") <= n)
    return placed.select("keyword", F.col("position").cast("bigint").alias("position"), "documenturl", "clicked_searches")


def split_test_results(searches: DataFrame, clicks: DataFrame) -> DataFrame:
    """How the versions of each split test did: share of searches with a click, mean
    reciprocal rank of the first useful result, and the share's distance from that of
    the test's first version (the control) with its z-score."""
    listed = searches.select(
        F.col("splittestrunname").alias("test"), F.col("splittestrunversion").alias("version"), "id"
    ).where("test IS NOT NULL AND version IS NOT NULL").distinct()
    best = _clicked(searches, clicks).groupBy("id").agg(
        F.lit(1).alias("hit"), F.min(F.when(F.col("clickrank") >= 1, F.col("clickrank"))).alias("best")
    )
    versions = listed.join(best, "id", "left").groupBy("test", "version").agg(
        F.count("*").alias("searches"),
        F.count("hit").alias("clicked_searches"),
        F.avg(F.coalesce(F.lit(1.0) / F.col("best"), F.lit(0.0))).alias("mean_reciprocal_rank"),
    )
    # One row for each version by now.
    by_version = Window.partitionBy("test").orderBy("version")
    control = lambda c: F.first(c).over(by_version).alias(f"_{c}")
    compared = versions.select("*", *map(control, ("version", "searches", "clicked_searches"))).selectExpr(
        "*", "clicked_searches / searches AS click_share", "_clicked_searches / _searches AS _share",
        "(clicked_searches + _clicked_searches) / (searches + _searches) AS _p",
    ).selectExpr("*", "sqrt(_p * (1 - _p) * (1 / searches + 1 / _searches)) AS _root")
    other = F.col("version") != F.col("_version")
    difference = F.col("click_share") - F.col("_share")
    return compared.select(
        "test", "version", "searches", "clicked_searches", "click_share", "mean_reciprocal_rank",
        F.when(other, difference).alias("share_difference"),
        F.when(other & (F.col("_root") > 0), difference / F.nullif(F.col("_root"), F.lit(0.0))).alias("z_score"),
    )


def active_users(searches: DataFrame) -> DataFrame:
    """Per day: users active within the last 1, 7 and 30 days, users seen for the first
    time, and users who return after 30 days without a search.

    Each of a user's days counts as the start of a stretch that ends after the period,
    or at the user's next day if that comes first. Running sums of starts less ends
    give exact distinct counts without a row for every day of every user.
    """
    days = searches.where(F.col("datetime").isNotNull()).select(utc_date(F.col("datetime")).alias("date"), "userid").distinct()
    by_user = Window.partitionBy("userid").orderBy("date")
    active = days.where(F.col("userid").isNotNull()).select(
        "date", F.lag("date").over(by_user).alias("before"), F.lead("date").over(by_user).alias("after")
    )
    periods = {"active_1_day": 1, "active_7_days": 7, "active_30_days": 30}
    starts = active.groupBy("date").agg(
        F.count("*").alias("starts"),
        F.count_if(F.col("before").isNull()).alias("new_users"),
        F.count_if(F.datediff("date", "before") > 30).alias("returning_users"),
    )
    steps = starts.select("date", *(F.col("starts").alias(name) for name in periods))
    for name, length in periods.items():
        end = F.least(F.date_add("date", length), "after")
        ends = active.groupBy(end.alias("date")).agg((-F.count("*")).alias(name))
        steps = steps.unionByName(ends, allowMissingColumns=True)
    # One row for each calendar day by now.
    steps = steps.groupBy("date").agg(*(F.coalesce(F.sum(name), F.lit(0)).alias(name) for name in periods))
    running = steps.select("date", *(F.sum(name).over(Window.orderBy("date")).alias(name) for name in periods))
    counts = running.join(starts.drop("starts"), "date", "left")
    zero = lambda name: F.coalesce(name, F.lit(0)).cast("bigint").alias(name)
    return days.select("date").distinct().join(counts, "date", "left").select(
        "date", *map(zero, [*periods, "new_users", "returning_users"])
    )
