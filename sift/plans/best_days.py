"""The ten best days of every product, source and browser, kept from load to load.

The store holds two tables: how many clicked searches each value had on each day,
and the days that are among a value's best. A load counts its own days only, from
their click rows, and ranks anew the values it met or had stored for these days.
Because all days' counts are kept, a day that loses clicks in a reload gives its
place back to the day that had it before.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sift.operators.ranking import all_dimension_counts
from sift.sinks.tables import in_days, stage
from sift.sinks.versions import VersionedTables

VALUE_COLUMNS = ["c_product", "sourcename", "browser"]
VALUE_DAYS = T.StructType(
    [
        T.StructField("dimension", T.StringType()),
        T.StructField("value", T.StringType()),
        T.StructField("date", T.DateType()),
        T.StructField("clicked_searches", T.LongType()),
    ]
)
BEST_DAYS = T.StructType([*VALUE_DAYS.fields, T.StructField("day_rank", T.LongType())])


def best_days_store(spark: SparkSession, root: str) -> VersionedTables:
    return VersionedTables(spark, root, {"value_days": VALUE_DAYS, "best_days": BEST_DAYS})


def load_days(store: VersionedTables, sc: DataFrame, days: list[dt.date | None], n: int = 10) -> None:
    """Take the click rows of some days into the store, in place of what it has of them.
    Only these days of ``sc`` are read; None stands for clicked searches without a time."""
    fresh = stage(all_dimension_counts(sc.where(in_days(days)), VALUE_COLUMNS).select(*VALUE_DAYS.fieldNames()), "value-days")
    counts, best = store.read("value_days"), store.read("best_days")
    of_days = counts.where(in_days(days)).select("dimension", "value")
    touched = fresh.select("dimension", "value").union(of_days).distinct().toDF("_dimension", "_value")
    same = (F.col("dimension") == F.col("_dimension")) & F.col("value").eqNullSafe(F.col("_value"))
    every = counts.where(~F.coalesce(in_days(days), F.lit(False))).unionByName(fresh)
    rank = F.dense_rank().over(Window.partitionBy("dimension", "value").orderBy(F.desc("clicked_searches")))
    ranked = every.join(touched, same, "left_semi").withColumn("day_rank", rank.cast("bigint")).where(F.col("day_rank") <= n)
    new = stage(best.join(touched, same, "left_anti").unionByName(ranked), "best-days")

    # Of the best days, write those on which any value came, went or changed its rank.
    moved = new.exceptAll(best).select("date").union(best.exceptAll(new).select("date")).distinct()
    moved = [r["date"] for r in moved.collect()]
    store.publish({"value_days": (fresh, days), "best_days": (new.where(in_days(moved)), moved)})
