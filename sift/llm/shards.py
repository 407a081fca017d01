"""Dealing documents into shards that all have the corpus's mixture of sources.

Within each source the rows are shuffled by a seeded hash and ranked; row r of
n gets the fraction (r - 1/2) / n. Sorted by that fraction, the sources are
interleaved in proportion to their sizes everywhere, so any run of consecutive
rows holds the mixture, and equal runs become the shards.

Ranks are taken in buckets of a bounded number of rows and shifted by the
counts of the buckets before, so neither a source that holds much of the corpus
nor the whole order is ever sorted in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sift.llm.texts import stored

ROWS_PER_BUCKET = 5_000


def stratified_shards(rows: DataFrame, shards: int = 8, seed: int = 17) -> DataFrame:
    """``rows`` (doc_id, source and any others) with shard (from 0) and slot
    (position in the shard, from 0, without gaps). Input columns of these two names
    are replaced.

    Shards differ by at most one row, and the same rows, seed and number of
    shards always give the same result. A null source is a source of its own.
    """
    kept = F.struct(*(F.col(f"`{c}`") for c in rows.columns if c not in ("shard", "slot")))
    rows = stored(rows.select("doc_id", "source", kept.alias("row")), "shard-rows")
    total = rows.count()
    buckets = total // ROWS_PER_BUCKET + 1
    drawn = F.xxhash64(F.lit(seed), F.col("doc_id"))
    rows = rows.withColumns({"_drawn": drawn, "_bucket": F.pmod(drawn, F.lit(buckets))})

    sizes = rows.groupBy(F.col("source").alias("_source"), F.col("_bucket").alias("_b")).count()
    sizes = sizes.select(
        "_source", "_b",
        _before("count", Window.partitionBy("_source").orderBy("_b")).alias("_before"),
        F.sum("count").over(Window.partitionBy("_source")).alias("_of"),
    )
    ranked = rows.join(sizes, F.col("source").eqNullSafe(F.col("_source")) & (F.col("_bucket") == F.col("_b"))).withColumn(
        "_rank", F.col("_before") + F.row_number().over(Window.partitionBy("source", "_bucket").orderBy("_drawn", "doc_id"))
    )
    fraction = (F.col("_rank") - 0.5) / F.col("_of")
    ranked = stored(
        ranked.withColumns({"_fraction": fraction, "_part": F.floor(fraction * buckets)}).select(
            *[c for c in rows.columns if c != "_bucket"], "_fraction", "_part"
        ),
        "shard-fractions",
    )
    parts = ranked.groupBy("_part").count()
    parts = parts.select("_part", _before("count", Window.orderBy("_part")).alias("_before"))
    place = F.col("_before") + F.row_number().over(Window.partitionBy("_part").orderBy("_fraction", "_drawn", "doc_id")) - 1
    placed = ranked.join(parts, "_part").withColumn("_place", place)
    shard = F.floor(F.col("_place") * shards / F.lit(max(total, 1)))
    first = F.ceil(shard * F.lit(total) / shards)
    return placed.select("row.*", shard.cast("int").alias("shard"), (F.col("_place") - first).cast("long").alias("slot"))


def _before(column: str, window: Window) -> Column:
    return F.coalesce(F.sum(column).over(window.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
