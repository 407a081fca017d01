"""Streaming jobs.

Searches, clicks and keywords may arrive in any order and any day late, and
the click table's ranks depend on every search of a visit. Holding all of
that as streaming join state would grow without bound, so each job lands
its micro-batches in narrow, append-only landing tables (one partition per
batch id, overwritten if a batch is retried) and then rebuilds only the
output days the batch touched, replacing those day partitions. The
checkpoint records committed offsets: after a stop, a restart resumes with
the next batch, and a retried batch rewrites the same partitions, so no row
is lost or doubled.

The run log needs no history, so it is a plain stateless stream into
Spark's exactly-once Parquet file sink.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from sift import schemas
from sift.functions.columns import utc_date
from sift.operators.attribution import CLICK_COLUMNS, SEARCH_COLUMNS, attribute_clicks
from sift.operators.runlog import run_log
from sift.plans.builds import search_clicks_for_days_intended
from sift.sinks.tables import ensure_table, read_table, replace_days, table_exists

SEARCH_FIELDS = T.StructType([schemas.SEARCH_EVENTS[c] for c in SEARCH_COLUMNS])
CLICK_FIELDS = T.StructType([schemas.CLICK_EVENTS[c] for c in CLICK_COLUMNS])
KEYWORD_FIELDS = schemas.SEARCH_KEYWORDS

ENGAGEMENT = T.StructType(
    [
        T.StructField("date", T.DateType()),
        T.StructField("total_searches", T.LongType()),
        T.StructField("total_visits", T.LongType()),
        T.StructField("searches_w_ckick", T.LongType()),
        T.StructField("vistis_w_click", T.LongType()),
    ]
)
KEYWORD_COUNTS = T.StructType(
    [
        T.StructField("date", T.DateType()),
        T.StructField("keyword", T.StringType()),
        T.StructField("searches", T.LongType()),
    ]
)


def file_stream(
    spark: SparkSession,
    folder: str,
    name: str,
    schema: T.StructType,
    files_per_batch: int = 1,
    batch_bytes: int | None = None,
) -> DataFrame:
    """Stream the Parquet files of one table in a folder, oldest first. They lie in the
    folder itself or, for a table of many parts, in a folder of the table's name.

    ``batch_bytes`` ends batches by the size of their files instead of their number, so
    that a table of many small parts takes few batches."""
    reader = spark.readStream.schema(schema)
    if batch_bytes:
        reader = reader.option("maxBytesPerTrigger", batch_bytes)
    else:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(f"{folder.rstrip('/')}/{name}*.parquet")


def _tagged(streams: dict[str, tuple[DataFrame, T.StructType]]) -> DataFrame:
    """Union differently shaped streams as (kind, one struct per kind)."""
    parts = []
    for kind, (df, _) in streams.items():
        cols = [F.lit(kind).alias("kind")]
        for other, (_, fields) in streams.items():
            if other == kind:
                cols.append(F.struct(*[F.col(f.name) for f in fields.fields]).alias(other))
            else:
                cols.append(F.lit(None).cast(fields).alias(other))
        parts.append(df.select(*cols))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


class Landing:
    """Append-only landing tables under one folder.

    Rows land in one partition per batch id, so a retried batch overwrites
    exactly what it wrote before. Searches are also partitioned by their UTC
    day, so rebuilding a few days reads only those days' searches.
    """

    DATED = {"s"}

    def __init__(self, spark: SparkSession, root: str, kinds: dict[str, T.StructType]):
        self.spark = spark
        self.root = root.rstrip("/")
        self.kinds = kinds

    def path(self, kind: str) -> str:
        return f"{self.root}/{kind}"

    def _partitions(self, kind: str) -> list[str]:
        return ["date", "batch_id"] if kind in self.DATED else ["batch_id"]

    def land(self, batch: DataFrame, batch_id: int) -> None:
        for kind in self.kinds:
            rows = batch.where(F.col("kind") == kind).select(f"{kind}.*")
            if kind in self.DATED:
                rows = rows.withColumn("date", utc_date(F.col("datetime")))
            rows = rows.withColumn("batch_id", F.lit(batch_id).cast("bigint"))
            (
                rows.write.mode("overwrite")
                .option("partitionOverwriteMode", "dynamic")
                .partitionBy(*self._partitions(kind))
                .parquet(self.path(kind))
            )

    def all(self, kind: str) -> DataFrame:
        extra = [T.StructField("date", T.DateType())] if kind in self.DATED else []
        schema = T.StructType(list(self.kinds[kind].fields) + extra + [T.StructField("batch_id", T.LongType())])
        if not table_exists(self.spark, self.path(kind)):
            return self.spark.createDataFrame([], schema)
        return read_table(self.spark, self.path(kind), schema)

    def batch(self, kind: str, batch_id: int) -> DataFrame:
        return self.all(kind).where(F.col("batch_id") == F.lit(batch_id))


def _days(df: DataFrame) -> list[dt.date | None]:
    """Distinct dates of a small key set (at most one per day)."""
    return [r["date"] for r in df.select("date").distinct().collect()]


def _search_days(searches: DataFrame) -> DataFrame:
    """(date, id, visitid) of landed searches; date is a partition column."""
    return searches.select("date", "id", "visitid")


def _run(query_df: DataFrame, handler, checkpoint: str) -> StreamingQuery:
    return (
        query_df.writeStream.foreachBatch(handler)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )


def stream_search_clicks(
    searches: DataFrame, clicks: DataFrame, table_path: str, landing_root: str, checkpoint: str
) -> StreamingQuery:
    """Keep the click table at ``table_path`` equal to a full build over the
    rows seen so far. A new search can change ranks of its visit's later
    searches and a resent id adds pairings, so a batch rebuilds every day
    holding a search of a touched visit or id, or the search of a new click."""
    spark = searches.sparkSession
    landing = Landing(spark, landing_root, {"s": SEARCH_FIELDS, "c": CLICK_FIELDS})

    def handle(batch: DataFrame, batch_id: int) -> None:
        landing.land(batch, batch_id)
        ensure_table(spark, table_path, schemas.SEARCH_CLICKS, "date")
        all_s, all_c = landing.all("s"), landing.all("c")
        new_s, new_c = landing.batch("s", batch_id), landing.batch("c", batch_id)
        known = _search_days(all_s)
        all_s = all_s.select(*SEARCH_COLUMNS)
        visits = new_s.select(F.col("visitid").alias("_v")).distinct()
        ids = new_s.select(F.col("id").alias("_i")).distinct()
        keys = new_c.select(F.col("searchid").alias("_i"), F.col("visitid").alias("_cv")).distinct()
        touched = (
            known.join(visits, known["visitid"].eqNullSafe(visits["_v"]), "left_semi")
            .unionByName(known.join(ids, known["id"] == ids["_i"], "left_semi"))
            .unionByName(
                known.join(keys, (known["id"] == keys["_i"]) & (known["visitid"] == keys["_cv"]), "left_semi")
            )
        )
        days = _days(touched)
        if days:
            rows = search_clicks_for_days_intended(all_s, all_c, days)
            replace_days(rows, table_path, days, schemas.SEARCH_CLICKS)

    return _run(_tagged({"s": (searches, SEARCH_FIELDS), "c": (clicks, CLICK_FIELDS)}), handle, checkpoint)


def stream_daily_engagement(
    searches: DataFrame, clicks: DataFrame, table_path: str, landing_root: str, checkpoint: str
) -> StreamingQuery:
    """Daily search, visit, clicked-search and clicked-visit counts, exact,
    rebuilt for each day a batch touches."""
    spark = searches.sparkSession
    landing = Landing(spark, landing_root, {"s": SEARCH_FIELDS, "c": CLICK_FIELDS})

    def handle(batch: DataFrame, batch_id: int) -> None:
        landing.land(batch, batch_id)
        ensure_table(spark, table_path, ENGAGEMENT, "date")
        all_s, all_c = landing.all("s"), landing.all("c")
        known = _search_days(all_s).where(F.col("date").isNotNull())
        new_days = _search_days(landing.batch("s", batch_id)).where(F.col("date").isNotNull()).select("date")
        keys = landing.batch("c", batch_id).select(F.col("searchid").alias("_i"), F.col("visitid").alias("_cv"))
        clicked_days = known.join(
            keys, (known["id"] == keys["_i"]) & (known["visitid"] == keys["_cv"]), "left_semi"
        ).select("date")
        days = [d for d in _days(new_days.unionByName(clicked_days)) if d is not None]
        if not days:
            return
        dated = all_s.where(F.col("date").isin(days))
        totals = dated.groupBy("date").agg(
            F.count_distinct("id").alias("total_searches"), F.count_distinct("visitid").alias("total_visits")
        )
        matched = attribute_clicks(dated.drop("date"), all_c).withColumn("date", utc_date(F.col("datetime")))
        clicked = matched.groupBy("date").agg(
            F.count_distinct("id").alias("searches_w_ckick"), F.count_distinct("visitid").alias("vistis_w_click")
        )
        out = totals.join(clicked, "date", "left").select(
            "date",
            "total_searches",
            "total_visits",
            F.coalesce("searches_w_ckick", F.lit(0)).alias("searches_w_ckick"),
            F.coalesce("vistis_w_click", F.lit(0)).alias("vistis_w_click"),
        )
        replace_days(out, table_path, days, ENGAGEMENT)

    return _run(_tagged({"s": (searches, SEARCH_FIELDS), "c": (clicks, CLICK_FIELDS)}), handle, checkpoint)


def stream_keyword_counts(
    searches: DataFrame, keywords: DataFrame, table_path: str, landing_root: str, checkpoint: str
) -> StreamingQuery:
    """Distinct searches per (date, keyword), whichever side arrives first."""
    spark = searches.sparkSession
    landing = Landing(spark, landing_root, {"s": SEARCH_FIELDS, "k": KEYWORD_FIELDS})

    def handle(batch: DataFrame, batch_id: int) -> None:
        landing.land(batch, batch_id)
        ensure_table(spark, table_path, KEYWORD_COUNTS, "date")
        all_s, all_k = landing.all("s"), landing.all("k")
        known = _search_days(all_s).where(F.col("date").isNotNull())
        new_days = _search_days(landing.batch("s", batch_id)).where(F.col("date").isNotNull()).select("date")
        new_ids = landing.batch("k", batch_id).select(F.col("searchid").alias("_i")).distinct()
        kw_days = known.join(new_ids, known["id"] == new_ids["_i"], "left_semi").select("date")
        days = [d for d in _days(new_days.unionByName(kw_days)) if d is not None]
        if not days:
            return
        dated = known.where(F.col("date").isin(days)).select("date", "id")
        pairs = dated.join(all_k, dated["id"] == all_k["searchid"])
        out = pairs.groupBy("date", "keyword").agg(F.count_distinct("id").alias("searches"))
        replace_days(out, table_path, days, KEYWORD_COUNTS)

    return _run(_tagged({"s": (searches, SEARCH_FIELDS), "k": (keywords, KEYWORD_FIELDS)}), handle, checkpoint)


def stream_run_log(invocations: DataFrame, sink_path: str, checkpoint: str) -> StreamingQuery:
    """Append run-log rows for each arriving invocation record, exactly once."""
    return (
        run_log(invocations)
        .writeStream.format("parquet")
        .option("path", sink_path)
        .option("checkpointLocation", checkpoint)
        .outputMode("append")
        .trigger(availableNow=True)
        .start()
    )
