"""Daily top lists over the click table.

All counts are distinct clicked searches. Lists hold non-NULL values ordered
by count descending, then value in binary order. Dense ranks keep ties, so a
"top 10" may list more than ten values. Filters on a rank let Spark insert a
partial per-group limit before the shuffle.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sift.functions.columns import half_up_quotient_sql, sorted_values

DIMENSIONS = {
    "top_items": "c_product",
    "top_sources": "sourcename",
    "top_browsers": "browser",
    "top_users": "userid",
}

def dimension_counts(sc: DataFrame, column: str) -> DataFrame:
    """(date, value, n): distinct clicked searches per date and value of a
    column; NULL is a value."""
    return sc.groupBy("date", F.col(column).alias("value")).agg(F.count_distinct("id").alias("n"))


def all_dimension_counts(sc: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """(date, dimension, value, clicked_searches) for product, source,
    browser and user in one pass.

    The click rows are dealt out by day and search once. There each search's values
    are told apart, so what is left to add up are counts per value."""
    columns = columns or ["c_product", "sourcename", "browser", "userid"]
    rows = sc.select("date", "id", *columns).repartition("date", "id")
    stacked = rows.select(
        "date",
        "id",
        F.explode(
            F.array(*[F.struct(F.lit(c).alias("dimension"), F.col(c).alias("value")) for c in columns])
        ).alias("_d"),
    )
    pairs = stacked.select("date", "id", "_d.dimension", "_d.value").distinct()
    return pairs.groupBy("date", "dimension", "value").agg(F.count("id").alias("clicked_searches"))


def keyword_counts(sc: DataFrame, keywords: DataFrame) -> DataFrame:
    """(date, value, n): distinct clicked searches per date and keyword.

    The clicked searches are reduced to distinct keys before the join, so no
    click-by-keyword product is formed. Repeated keyword rows meet after it, where
    all rows of a search already lie together, so keywords are shuffled only once.
    """
    searches = sc.where(F.col("id").isNotNull()).groupBy("id").agg(F.collect_set(F.struct("date")).alias("_days"))
    searches = searches.select("id", F.explode("_days").alias("_day")).select("id", "_day.date")
    pairs = searches.join(keywords.select("searchid", "keyword"), F.col("id") == F.col("searchid"))
    pairs = pairs.select("id", "date", "keyword").distinct()
    return pairs.groupBy("date", F.col("keyword").alias("value")).agg(F.count(F.lit(1)).alias("n"))


def _list_per_date(kept: DataFrame, name: str) -> DataFrame:
    return kept.groupBy("date").agg(sorted_values(F.col("value"), F.col("n")).alias(name))


def top_per_date(counts: DataFrame, name: str, n: int = 10, rank_nulls: bool = True) -> DataFrame:
    """Values whose dense rank by count within their date is at most n.

    With ``rank_nulls`` the NULL value takes part in the ranking (and is then
    left out of the list); otherwise only non-NULL values are ranked.
    """
    if not rank_nulls:
        counts = counts.where(F.col("value").isNotNull())
    w = Window.partitionBy("date").orderBy(F.col("n").desc())
    kept = counts.withColumn("_rank", F.dense_rank().over(w)).where(F.col("_rank") <= n)
    return _list_per_date(kept, name)


def top_days_per_value(counts: DataFrame, name: str, n: int = 10) -> DataFrame:
    """Pairs (value, date) where the date is among the value's n best days
    (dense rank by count), listed per date. Dates with no kept pair have no
    row; a date that kept only NULL gets an empty list."""
    w = Window.partitionBy("value").orderBy(F.col("n").desc())
    kept = counts.withColumn("_rank", F.dense_rank().over(w)).where(F.col("_rank") <= n)
    return _list_per_date(kept, name)


def latest_pairs(counts: DataFrame, name: str, n: int = 10) -> DataFrame:
    """The n latest (date, value) pairs, by date descending then value with
    NULL last, grouped by date. The choice ignores activity; within a date
    the list is ordered by count."""
    kept = counts.orderBy(F.col("date").desc(), F.col("value").asc_nulls_last()).limit(n)
    return _list_per_date(kept, name)


def _pivot_lists(kept: DataFrame, names: dict[str, str]) -> DataFrame:
    """One row per date with one list column per dimension (NULL where the
    date kept nothing for it)."""
    lists = kept.groupBy("date", "dimension").agg(sorted_values(F.col("value"), F.col("n")).alias("_list"))
    return lists.groupBy("date").agg(
        *[F.max(F.when(F.col("dimension") == col, F.col("_list"))).alias(name) for name, col in names.items()]
    )


def dimension_lists_per_date(sc: DataFrame, names: dict[str, str], n: int = 10, exact: tuple[str, ...] = ()) -> DataFrame:
    """Per date, one list per dimension of the values leading that date.

    ``names`` maps output column to click-table column. Values are ranked
    within (dimension, date) by clicked searches with a dense rank (ties
    kept); dimensions in ``exact`` keep exactly the n highest, ties broken
    by value. NULL values are not ranked. Each window filters on a single
    rank, so Spark keeps only the leading values per group before the shuffle.
    """
    group = Window.partitionBy("dimension", "date")

    def leading(columns: list[str], rank: Column) -> DataFrame:
        counts = all_dimension_counts(sc, columns).where(F.col("value").isNotNull()).withColumnRenamed("clicked_searches", "n")
        return counts.withColumn("_rank", rank).where(F.col("_rank") <= n).drop("_rank")

    tied = [c for c in names.values() if c not in exact]
    single = [c for c in names.values() if c in exact]
    parts = [leading(tied, F.dense_rank().over(group.orderBy(F.col("n").desc())))] if tied else []
    if single:
        parts.append(leading(single, F.row_number().over(group.orderBy(F.col("n").desc(), F.col("value").asc()))))
    return _pivot_lists(reduce(DataFrame.unionByName, parts), names)


def best_days_lists(sc: DataFrame, names: dict[str, str], n: int = 10) -> DataFrame:
    """Per date, one list per dimension of the values for which the date is
    among their n best days (dense rank by clicked searches within each
    value, NULL a value that is ranked but never listed). Dates keeping no
    pair of a dimension get NULL for it; callers join or fill as needed."""
    counts = all_dimension_counts(sc, list(names.values())).withColumnRenamed("clicked_searches", "n")
    w = Window.partitionBy("dimension", "value").orderBy(F.col("n").desc())
    kept = counts.withColumn("_rank", F.dense_rank().over(w)).where(F.col("_rank") <= n)
    return _pivot_lists(kept, names)


def keyword_stats(sc: DataFrame, keywords: DataFrame) -> DataFrame:
    """Per (date, keyword): clicked searches and mean click rank over the
    (click row, keyword row) pairs, rounded half up to two decimals.

    Clicks are first reduced to a rank sum and count per (date, search), and
    keyword rows to a multiplicity per (search, keyword), so the join never
    forms the click-by-keyword product.
    """
    per_search = sc.groupBy("date", "id").agg(
        F.sum("clickrank").alias("_rank_sum"), F.count("clickrank").alias("_rank_n")
    )
    kw = keywords.groupBy("searchid", "keyword").agg(F.count(F.lit(1)).alias("_m"))
    pairs = per_search.join(kw, per_search["id"] == kw["searchid"])
    agg = pairs.groupBy("date", "keyword").agg(
        F.count(F.lit(1)).alias("clicked_searches"),
        F.sum(F.col("_rank_sum") * F.col("_m")).alias("_s"),
        F.sum(F.col("_rank_n") * F.col("_m")).alias("_n"),
    )
    hundredths = half_up_quotient_sql("_s * 100", "_n")
    return agg.selectExpr(
        "date",
        "keyword",
        "CAST(clicked_searches AS BIGINT) AS clicked_searches",
        f"CASE WHEN _n > 0 THEN CAST({hundredths} / CAST(100 AS DECIMAL(3,0)) AS DECIMAL(18,2)) END AS avg_rank",
    )


def empty_list():
    """An empty array<string> literal, for dates with nothing to list."""
    return F.array().cast("array<string>")


__all__ = [
    "DIMENSIONS",
    "all_dimension_counts",
    "best_days_lists",
    "dimension_lists_per_date",
    "dimension_counts",
    "empty_list",
    "keyword_counts",
    "keyword_stats",
    "latest_pairs",
    "top_days_per_value",
    "top_per_date",
]
