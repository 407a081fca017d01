"""Order of searches inside a visit.

A visit's searches are ranked by time (ties share a rank, the next rank skips,
a missing time ranks last) and each search gets the milliseconds since the
visit's previous search, ordered by time and then id.

A plain ``Window.partitionBy("visitid")`` would put a whole visit in one task.
Crawler visits can hold a large share of all searches, so the window work is
split into blocks of (visit, hour of the search time):

1. rows are dealt out by block and de-duplicated there;
2. each block is summarised by its row count and latest time;
3. a small window over each visit's block summaries gives, per block, the
   number of the visit's rows in earlier blocks and the latest earlier time;
4. the summaries go back to their blocks' rows, and a window over each
   block adds its local rank and previous time.

Equal times always fall in the same block, so rank = rows in earlier blocks +
local rank. Most visits have one block, so there are few summaries to shuffle; a
visit spanning months has one block per active hour, and its block-summary window
holds one row per hour, not per search.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sift.functions.columns import epoch_millis

# Blocks of this many seconds split long visits across tasks.
DEFAULT_BLOCK_SECONDS = 3600
# Block number for searches without a time: after every real block.
_LAST_BLOCK = 9_223_372_036_854_775_807
# Block number of a summary of earlier searches: before every real block.
_PRIOR_BLOCK = -9_223_372_036_854_775_808


def dedupe_searches(searches: DataFrame) -> DataFrame:
    """One row per distinct (id, visitid, datetime); NULLs compare equal."""
    return searches.select("id", "visitid", "datetime").distinct()


def prior_summary(earlier: DataFrame) -> DataFrame:
    """(visitid, rows, last): distinct searches and latest time per visit."""
    distinct = earlier.select("id", "visitid", "datetime").distinct()
    return distinct.groupBy("visitid").agg(F.count(F.lit(1)).alias("rows"), F.max("datetime").alias("last"))


def _visit_key(visitid: Column) -> list[Column]:
    # NULL visitid is one visit of its own; a flag keeps it apart from any
    # real value and keeps the keys non-NULL so joins stay plain equi-joins.
    return [
        visitid.isNull().alias("_vnull"),
        F.coalesce(visitid, F.lit("")).alias("_vkey"),
    ]


def _block(ts: Column, seconds: int) -> Column:
    return F.coalesce(F.floor(F.unix_seconds(ts) / F.lit(seconds)), F.lit(_LAST_BLOCK))


def search_sequence(
    searches: DataFrame, block_seconds: int = DEFAULT_BLOCK_SECONDS, prior: DataFrame | None = None
) -> DataFrame:
    """Rank and gap of every distinct search in its visit.

    Input needs id, visitid and datetime. Output: one row per distinct
    (id, visitid, datetime) with search_rank and diff_time_search (NULL for a
    visit's first search or when either time is NULL).

    ``prior`` optionally summarises each visit's distinct searches that are
    earlier than every search given (columns visitid, rows, last): they count
    towards ranks and the first gap without being ranked themselves.
    """
    keyed = searches.select(
        "id", "visitid", "datetime", *_visit_key(F.col("visitid")),
        _block(F.col("datetime"), block_seconds).alias("_blk"),
    )
    # Copies lie in one block, so dealing rows out by block serves every step but one.
    dealt = keyed.repartition("_vnull", "_vkey", "_blk")
    distinct_rows = dealt.dropDuplicates(["_vnull", "_vkey", "_blk", "datetime", "id"])
    blocks = distinct_rows.groupBy("_vnull", "_vkey", "_blk").agg(
        F.count(F.lit(1)).alias("_rows"), F.max("datetime").alias("_last")
    )
    if prior is not None:
        earlier = prior.select(
            *_visit_key(F.col("visitid")),
            F.lit(_PRIOR_BLOCK).cast("bigint").alias("_blk"),
            F.col("rows").cast("bigint").alias("_rows"),
            F.col("last").alias("_last"),
        )
        blocks = blocks.unionByName(earlier)
    by_visit = Window.partitionBy("_vnull", "_vkey").orderBy("_blk")
    blocks = blocks.select(
        "_vnull", "_vkey", "_blk",
        F.coalesce(
            F.sum("_rows").over(by_visit.rowsBetween(Window.unboundedPreceding, -1)),
            F.lit(0),
        ).alias("_before"),
        F.lag("_last").over(by_visit).alias("_prev_last"),
    )
    joined = distinct_rows.join(blocks, ["_vnull", "_vkey", "_blk"])
    in_block = Window.partitionBy("_vnull", "_vkey", "_blk")
    with_prev = joined.withColumn(
        "_prev",
        F.lag("datetime").over(in_block.orderBy(F.col("datetime").asc_nulls_last(), "id")),
    )
    ranked = with_prev.withColumn(
        "_local_rank", F.rank().over(in_block.orderBy(F.col("datetime").asc_nulls_last()))
    )
    previous = F.coalesce(F.col("_prev"), F.col("_prev_last"))
    return ranked.select(
        "id",
        "visitid",
        "datetime",
        (F.col("_before") + F.col("_local_rank")).cast("bigint").alias("search_rank"),
        (epoch_millis(F.col("datetime")) - epoch_millis(previous)).cast("bigint").alias("diff_time_search"),
    )
