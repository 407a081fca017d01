"""Approximate measures for very large logs.

Distinct counts use HyperLogLog++ and quantiles use Greenwald-Khanna
summaries, both built into Spark and merged across partitions. Heavy-hitter
keywords use per-partition top-k summaries: each partition keeps its k most
frequent keys per day (an undercount of at most its rows/(k+1) for any key),
so only k keys per day and partition cross the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Relative standard error of the distinct-count sketches.
DISTINCT_RSD = 0.01
# Quantile sketch accuracy: rank error at most n / accuracy.
QUANTILE_ACCURACY = 10_000


def approx_distinct_per_day(rows: DataFrame, column: str, name: str) -> DataFrame:
    return rows.groupBy("date").agg(
        F.approx_count_distinct(column, rsd=DISTINCT_RSD).cast("double").alias(name)
    )


def approx_quantiles_per_day(
    rows: DataFrame, column: str, quantiles: dict[str, float]
) -> DataFrame:
    names = list(quantiles)
    qs = F.percentile_approx(column, [quantiles[n] for n in names], QUANTILE_ACCURACY)
    agg = rows.where(F.col(column).isNotNull()).groupBy("date").agg(qs.alias("_q"))
    return agg.select("date", *[F.col("_q")[i].cast("bigint").alias(n) for i, n in enumerate(names)])


# Distinct values that the heavy-hitter sketch tracks; its estimates are off by a
# few rows in as many.
TRACKED = 10_000


def heavy_hitters(pairs: DataFrame, share: float = 0.05, margin: float = 0.01) -> DataFrame:
    """Keywords holding at least ``share`` of their day's (search, keyword)
    pairs, with estimated counts, in one pass.

    No keyword below ``share - margin`` is listed. At most 1 / (share - margin)
    keywords can hold that much of a day, so the sketch returns no more.
    """
    most = int(1 / (share - margin)) + 1
    days = pairs.where(F.col("date").isNotNull()).groupBy("date").agg(
        F.count(F.lit(1)).alias("_total"), F.expr(f"approx_top_k(keyword, {2 * most}, {TRACKED})").alias("_top")
    )
    found = days.select("date", "_total", F.inline("_top").alias("keyword", "est_pairs"))
    return found.where(
        F.col("keyword").isNotNull() & (F.col("est_pairs") >= F.col("_total") * (share - margin / 2))
    ).select("date", "keyword", F.col("est_pairs").cast("bigint").alias("est_pairs"))
