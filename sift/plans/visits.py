"""A stored running summary of every visit.

One row per visit and UTC day with a search: how many distinct searches the visit
has had up to the end of that day, and the latest of them. With it, a daily load
knows a visit's past without reading the past's searches.

Each load takes the searches that arrived since the one before. Most belong to the
last day; a late one changes its own day's row and, through the running number,
every later row of its visit. Counts of the days concerned are taken anew from the
search log, so repeated, resent or once more loaded rows change nothing, and the
summary does not depend on the order of arrival.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sift import schemas
from sift.functions.columns import utc_date
from sift.plans.builds import day_start
from sift.sinks.tables import in_days, stage
from sift.sinks.versions import VersionedTables

VISIT_DAYS = T.StructType(
    [
        schemas.SEARCH_EVENTS["visitid"],
        T.StructField("date", T.DateType()),
        T.StructField("searches", T.LongType()),
        T.StructField("latest_search", T.TimestampType()),
    ]
)
TABLE = "visit_days"


def visit_store(spark: SparkSession, root: str) -> VersionedTables:
    return VersionedTables(spark, root, {TABLE: VISIT_DAYS})


def distinct_per_day(searches: DataFrame) -> DataFrame:
    """(visitid, date, own, latest_search): distinct searches of each visit on each day."""
    rows = searches.where(F.col("datetime").isNotNull()).select("id", "visitid", "datetime").distinct()
    return rows.groupBy("visitid", utc_date(F.col("datetime")).alias("date")).agg(
        F.count("*").alias("own"), F.max("datetime").alias("latest_search")
    )


def before(visit_days: DataFrame, visits: DataFrame) -> DataFrame:
    """What visits had before a day of theirs: (visitid, rows, last). ``visits`` has one
    row for each, with visitid and that day as ``first``; null stands for after all days."""
    v = visits.select(F.col("visitid").alias("_visit"), "first")
    earlier = F.coalesce(F.col("date") < F.col("first"), F.lit(True))
    return visit_days.join(v, visit_days["visitid"].eqNullSafe(v["_visit"]) & earlier).groupBy("visitid").agg(
        F.max("searches").alias("rows"), F.max("latest_search").alias("last")
    )


def corrected(visit_days: DataFrame, counts: DataFrame) -> DataFrame:
    """The rows that change when visits have new ``counts`` (visitid, date, own,
    latest_search) on some days: those of these visits from the first such day on."""
    first = counts.groupBy("visitid").agg(F.min("date").alias("first"))
    v = first.select(F.col("visitid").alias("_visit"), "first")
    stored = visit_days.join(v, visit_days["visitid"].eqNullSafe(v["_visit"]))
    order = Window.partitionBy("visitid").orderBy("date")
    # A running number less the one before it is the day's own.
    own = stored.withColumn("own", F.col("searches") - F.lag("searches", 1, 0).over(order)).select(
        "visitid", "date", "own", "latest_search", "first", F.lit(0).alias("new")
    )
    new = counts.join(v, counts["visitid"].eqNullSafe(v["_visit"])).select(
        "visitid", "date", "own", "latest_search", "first", F.lit(1).alias("new")
    )
    days = own.unionByName(new).groupBy("visitid", "date").agg(
        F.max_by("own", "new").alias("own"), F.max_by("latest_search", "new").alias("latest_search"), F.max("first").alias("first")
    )
    running = days.withColumn("searches", F.sum("own").over(order))
    return running.where(F.col("date") >= F.col("first")).select(*VISIT_DAYS.fieldNames())


def with_others(stored: DataFrame, rows: DataFrame, days: list[dt.date | None]) -> DataFrame:
    """``rows``, and the stored rows of ``days`` but those of the same visit and day."""
    new = rows.select(F.col("visitid").alias("_visit"), F.col("date").alias("_date")).distinct()
    others = stored.where(in_days(days))
    same = others["visitid"].eqNullSafe(new["_visit"]) & others["date"].eqNullSafe(new["_date"])
    return others.join(new, same, "left_anti").unionByName(rows)


def dates(rows: DataFrame) -> list[dt.date | None]:
    """The days of some rows: a short list however many rows there are."""
    return [r["date"] for r in rows.select("date").distinct().collect()]


def _arrived(searches: DataFrame, arrivals: DataFrame) -> DataFrame:
    """Searches with the time they first arrived; without a record of it, their own."""
    s = searches.select("id", "batchid", "visitid", "datetime")
    a = arrivals.groupBy(
        F.col("id").alias("_id"), F.col("batchid").alias("_batch"), F.col("datetime").alias("_time")
    ).agg(F.min("arrived_at").alias("arrived_at"))
    same = (s["id"] == a["_id"]) & s["batchid"].eqNullSafe(a["_batch"]) & (s["datetime"] == a["_time"])
    return s.join(a, same, "left").select(
        "id", "visitid", "datetime", F.coalesce("arrived_at", "datetime").alias("arrived_at")
    )


def last_arrival(searches: DataFrame, arrivals: DataFrame) -> dt.datetime:
    """The end of the last UTC day on which a search was made or arrived."""
    read = ((searches, "datetime"), (arrivals, "arrived_at"))
    days = [df.agg(F.max(utc_date(F.col(c)))).first()[0] for df, c in read]
    return day_start(max((d for d in days if d), default=dt.date(1970, 1, 1)) + dt.timedelta(days=1))


def load_arrivals(
    store: VersionedTables, searches: DataFrame, arrivals: DataFrame, until: dt.datetime
) -> None:
    """Take in the searches that arrived after the last load and not after ``until``.

    Reads only the days these searches belong to, and changes only rows of their
    visits. The new rows and the time up to which arrivals are loaded are published
    together, so a load that was stopped is simply run again. Loading up to an
    earlier or the same time changes nothing.
    """
    until = until.astimezone(dt.timezone.utc)
    loaded = store.notes().get("arrived_until")
    since = dt.datetime.fromisoformat(loaded) if loaded else None
    if since is not None and until <= since:
        return
    notes = {"arrived_until": until.isoformat()}
    log, times = searches, arrivals
    if since is not None:
        new = arrivals.where((F.col("arrived_at") > F.lit(since)) & (F.col("arrived_at") <= F.lit(until)))
        day = utc_date(F.col("datetime"))
        # Whole days, so that their counts are complete. Searches without a record of
        # their arrival count as arrived at their own time.
        span = [since.date(), until.date(), *(d for d in new.agg(F.min(day), F.max(day)).first() if d is not None)]
        low, high = day_start(min(span)), day_start(max(span) + dt.timedelta(days=1))
        near = (F.col("datetime") >= F.lit(low)) & (F.col("datetime") < F.lit(high))
        log, times = searches.where(near), arrivals.where(near)
    known = _arrived(log, times).where(F.col("arrived_at") <= F.lit(until)).withColumn("date", utc_date(F.col("datetime")))
    counts = distinct_per_day(known)
    if since is not None:
        new = known.where(F.col("arrived_at") > F.lit(since)).select(
            F.col("visitid").alias("_visit"), F.col("date").alias("_date")
        ).distinct()
        counts = counts.join(new, counts["visitid"].eqNullSafe(new["_visit"]) & (counts["date"] == new["_date"]), "left_semi")
    stored = store.read(TABLE)
    rows = stage(corrected(stored, stage(counts, "visit-counts")), "visit-days")
    days = dates(rows)
    store.publish({TABLE: (with_others(stored, rows, days), days)}, notes)
