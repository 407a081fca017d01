"""Matching clicks to the searches they came from.

A click belongs to a search when its searchid is the search's id and both
carry the same non-NULL visit id. Only the columns the click table needs
cross the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sift.functions.columns import utc_date

SEARCH_COLUMNS = ["id", "visitid", "datetime", "userid", "c_product", "browser"]
CLICK_COLUMNS = ["clickid", "searchid", "visitid", "clickrank", "sourcename"]


def attribute_clicks(searches: DataFrame, clicks: DataFrame) -> DataFrame:
    """Inner join of searches and clicks on search id and visit id.

    One row per (search row, click row) pair; repeated input rows multiply.
    Clicks with no search, with a NULL key or from another visit drop out.
    """
    s = searches.select(*SEARCH_COLUMNS)
    c = clicks.select(
        "clickid", "searchid", F.col("visitid").alias("_click_visitid"), "clickrank", "sourcename"
    )
    # As a range, so that the rows are dealt out by search id alone: then ranks, which
    # are attached by it, and counts of searches need no further shuffle of them.
    same_visit = s["visitid"].between(c["_click_visitid"], c["_click_visitid"])
    return s.join(c, (s["id"] == c["searchid"]) & same_visit, "inner")


def assemble_search_clicks(attributed: DataFrame, sequence: DataFrame) -> DataFrame:
    """Attach rank and gap to attributed clicks by search id.

    Each distinct (id, visitid, datetime) row of the sequence with the click's
    search id pairs with the click, as the click table is defined.
    """
    seq = sequence.select(
        F.col("id").alias("_seq_id"), "search_rank", "diff_time_search"
    )
    joined = attributed.join(seq, attributed["id"] == seq["_seq_id"], "inner")
    return joined.select(
        utc_date(F.col("datetime")).alias("date"),
        "id",
        "visitid",
        "clickid",
        F.col("clickrank").cast("bigint").alias("clickrank"),
        "c_product",
        "sourcename",
        "browser",
        "search_rank",
        "diff_time_search",
        "userid",
    )


def clicked_rows(attributed: DataFrame) -> DataFrame:
    """Attributed clicks in click-table columns, without rank and gap.

    Every attributed search has its own (id, visitid, datetime) row in the
    sequence, so attaching ranks only repeats rows, never drops one: any
    distinct count over these rows equals the same count over the click
    table, without ranking every search of every visit.
    """
    return attributed.select(
        utc_date(F.col("datetime")).alias("date"),
        "id",
        "visitid",
        "clickid",
        F.col("clickrank").cast("bigint").alias("clickrank"),
        "c_product",
        "sourcename",
        "browser",
        "userid",
    )


def orphan_clicks(searches: DataFrame, clicks: DataFrame) -> DataFrame:
    """Clicks that match no search in the same visit, with the reason.

    reason is 'no_key' when searchid or visitid is NULL, 'no_search' when no
    search has that id, else 'other_visit'. Repeated click rows stay.
    """
    keys = searches.select("id", "visitid")
    pairs = keys.dropDuplicates()
    ids = keys.select(F.col("id").alias("_known_id")).distinct()
    c = clicks.select("clickid", "searchid", "visitid")
    keyed = c.where(F.col("searchid").isNotNull() & F.col("visitid").isNotNull())
    unmatched = keyed.join(
        pairs,
        (keyed["searchid"] == pairs["id"]) & (keyed["visitid"] == pairs["visitid"]),
        "left_anti",
    )
    with_reason = unmatched.join(
        ids, unmatched["searchid"] == ids["_known_id"], "left"
    ).select(
        "clickid",
        "searchid",
        "visitid",
        F.when(F.col("_known_id").isNull(), F.lit("no_search"))
        .otherwise(F.lit("other_visit"))
        .alias("reason"),
    )
    no_key = c.where(F.col("searchid").isNull() | F.col("visitid").isNull()).withColumn(
        "reason", F.lit("no_key")
    )
    return no_key.unionByName(with_reason)


def late_clicks(searches: DataFrame, clicks: DataFrame) -> DataFrame:
    """Per search day: clicks recorded on a later UTC day than their search."""
    s = searches.select(
        F.col("id"), F.col("visitid"), utc_date(F.col("datetime")).alias("_sdate")
    ).where(F.col("_sdate").isNotNull())
    c = clicks.select(
        "clickid", "searchid", F.col("visitid").alias("_cv"), utc_date(F.col("datetime")).alias("_cdate")
    ).where(F.col("_cdate").isNotNull())
    pairs = s.join(c, (s["id"] == c["searchid"]) & (s["visitid"] == c["_cv"])).where(
        F.col("_cdate") > F.col("_sdate")
    )
    return pairs.groupBy(F.col("_sdate").alias("date")).agg(
        F.count_distinct("clickid").alias("late_clicks"),
        F.max(F.datediff("_cdate", "_sdate")).cast("bigint").alias("max_days_late"),
    )
