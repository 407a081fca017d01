"""Every search's place in its visit, kept current while searches stream in.

The stored sequence holds each distinct search with its rank in the visit and the
time since the visit's previous search. A new search is usually its visit's latest
and only adds a row. A late one also moves the searches after it, so a batch ranks
its visits anew from their first new search on. What came before is known from the
visits' running summary and is neither read nor ranked again.

Sequence, summary and the number of the batch are published in one step. A batch
that is repeated after a stop finds its number and changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from sift import schemas
from sift.functions.columns import utc_date
from sift.operators.sequence import search_sequence
from sift.plans.visits import TABLE, VISIT_DAYS, before, corrected, dates, distinct_per_day, with_others
from sift.sinks.tables import in_days, stage
from sift.sinks.versions import VersionedTables

KEYS = ["id", "visitid", "datetime"]
SEQUENCE = T.StructType(
    [T.StructField("date", T.DateType()), *(schemas.SEARCH_EVENTS[c] for c in KEYS)]
    + [schemas.SEARCH_CLICKS[c] for c in ("search_rank", "diff_time_search")]
)


def sequence_store(spark: SparkSession, root: str) -> VersionedTables:
    return VersionedTables(spark, root, {"sequence": SEQUENCE, TABLE: VISIT_DAYS})


def add_searches(store: VersionedTables, searches: DataFrame, notes: dict | None = None) -> None:
    """Take some searches into the stored sequence. Those it holds already change nothing."""
    sequence, visit_days = store.read("sequence"), store.read(TABLE)
    new = stage(searches.select(*KEYS).distinct().withColumn("date", utc_date(F.col("datetime"))), "searches", even=False)
    if store.holds("sequence", days := dates(new)):
        known = sequence.where(in_days(days)).select(*(F.col(c).alias(f"_{c}") for c in KEYS))
        same = F.lit(True)
        for c in KEYS:
            same = same & new[c].eqNullSafe(known[f"_{c}"])
        new = stage(new.join(known, same, "left_anti"), "new-searches", even=False)

    rows, prior = new.select(*KEYS), None
    if store.folders("sequence"):
        # Each visit with the day of its first new search; null if these have no time.
        visits = new.groupBy("visitid").agg(F.min("date").alias("first"))
        v = visits.select(F.col("visitid").alias("_visit"), "first")
        from_then_on = F.col("date").isNull() | (F.col("date") >= F.col("first"))
        moved = sequence.join(v, sequence["visitid"].eqNullSafe(v["_visit"]) & from_then_on).select(*KEYS)
        rows = stage(moved.unionByName(rows), "visits-to-rank", even=False)
        prior = before(visit_days, visits)

    ranked = search_sequence(rows, prior=prior).withColumn("date", utc_date(F.col("datetime")))
    ranked = stage(ranked.select(*SEQUENCE.fieldNames()), "ranked-searches", even=False)
    counts = stage(distinct_per_day(rows), "visit-counts", even=False)
    summary = stage(corrected(visit_days, counts), "visit-days", even=False)
    changes = {}
    for name, stored, changed in (("sequence", sequence, ranked), (TABLE, visit_days, summary)):
        if days := dates(changed):
            changes[name] = with_others(stored, changed, days) if store.holds(name, days) else changed, days
    store.publish(changes, notes)


def stream_visit_sequence(searches: DataFrame, root: str, checkpoint: str) -> StreamingQuery:
    """Keep the sequence under ``root`` equal to that of all searches seen so far."""
    store = sequence_store(searches.sparkSession, root)

    def handle(batch: DataFrame, batch_id: int) -> None:
        # Another checkpoint counts its own batches.
        if store.notes().get(checkpoint, -1) < batch_id:
            add_searches(store, batch, {checkpoint: batch_id})

    return (
        searches.select(*KEYS).writeStream.foreachBatch(handle)
        .option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    )
