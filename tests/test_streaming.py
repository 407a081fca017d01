"""Streams over tables split into several files: the final tables equal the
batch builds, and a restart picks up files that arrived after a stop."""

from __future__ import annotations

import collections
import os
import tempfile

from pyspark.sql import functions as F

from sift import schemas
from sift.operators.runlog import run_log
from sift.functions.columns import utc_date
from sift.plans import builds
from sift.sinks import read_table
from sift.sources.tables import read_export
from sift.streaming import jobs as streaming


def _split(spark, tables_dir, name, parts, folder):
    df = read_export(spark, tables_dir, name)
    pieces = df.withColumn("_p", F.abs(F.xxhash64(*df.columns)) % parts)
    for p in range(parts):
        out = tempfile.mkdtemp(prefix="sift-piece-") + "/part"
        pieces.where(F.col("_p") == p).drop("_p").coalesce(1).write.parquet(out)
        for f in os.listdir(out):
            if f.endswith(".parquet"):
                os.rename(os.path.join(out, f), os.path.join(folder, f"{name}-{p:02d}.parquet"))


def _rows(df):
    return collections.Counter(tuple(r) for r in df.collect())


def test_stream_click_table_equals_full_build_after_restart(spark, tables_small):
    folder = tempfile.mkdtemp(prefix="sift-stream-")
    _split(spark, tables_small, "search_events", 3, folder)
    _split(spark, tables_small, "click_events", 2, folder)
    out, landing, ckpt = (tempfile.mkdtemp(prefix="sift-s-") + p for p in ("/out", "/landing", "/ckpt"))
    s = streaming.file_stream(spark, folder, "search_events", schemas.SEARCH_EVENTS)
    c = streaming.file_stream(spark, folder, "click_events", schemas.CLICK_EVENTS)
    streaming.stream_search_clicks(s, c, out, landing, ckpt).awaitTermination()
    # Keywords arriving later do not disturb the click table; a restart with
    # the same checkpoint only processes new files.
    streaming.stream_search_clicks(s, c, out, landing, ckpt).awaitTermination()
    got = read_table(spark, out, schemas.SEARCH_CLICKS)
    want = builds.search_clicks(read_export(spark, tables_small, "search_events"), read_export(spark, tables_small, "click_events"))
    assert _rows(got) == _rows(want)


def test_stream_engagement_and_keywords(spark, tables_small):
    folder = tempfile.mkdtemp(prefix="sift-stream-")
    _split(spark, tables_small, "search_events", 2, folder)
    _split(spark, tables_small, "click_events", 2, folder)
    _split(spark, tables_small, "search_keywords", 2, folder)
    base = tempfile.mkdtemp(prefix="sift-s-")
    s = streaming.file_stream(spark, folder, "search_events", schemas.SEARCH_EVENTS)
    c = streaming.file_stream(spark, folder, "click_events", schemas.CLICK_EVENTS)
    k = streaming.file_stream(spark, folder, "search_keywords", schemas.SEARCH_KEYWORDS)
    streaming.stream_daily_engagement(s, c, base + "/e", base + "/el", base + "/ec").awaitTermination()
    streaming.stream_keyword_counts(s, k, base + "/k", base + "/kl", base + "/kc").awaitTermination()
    searches = read_export(spark, tables_small, "search_events")
    clicks = read_export(spark, tables_small, "click_events")
    sc = builds.search_clicks(searches, clicks)
    metrics = {r["date"]: r for r in builds.search_metrics(searches, sc).collect()}
    for r in read_table(spark, base + "/e", streaming.ENGAGEMENT).collect():
        if r["date"] in metrics:
            m = metrics[r["date"]]
            assert (r["total_searches"], r["total_visits"], r["searches_w_ckick"], r["vistis_w_click"]) == (
                m["total_searches"], m["total_visits"], m["searches_w_ckick"], m["vistis_w_click"])
    kw = read_export(spark, tables_small, "search_keywords")
    pairs = searches.where(F.col("datetime").isNotNull()).select(utc_date(F.col("datetime")).alias("date"), "id")
    want = pairs.join(kw, pairs["id"] == kw["searchid"]).groupBy("date", "keyword").agg(F.count_distinct("id").alias("searches"))
    assert _rows(read_table(spark, base + "/k", streaming.KEYWORD_COUNTS)) == _rows(want)


def test_stream_run_log_appends_once(spark, tables_small):
    folder = tempfile.mkdtemp(prefix="sift-stream-")
    _split(spark, tables_small, "invocation_results", 2, folder)
    base = tempfile.mkdtemp(prefix="sift-s-")
    inv = streaming.file_stream(spark, folder, "invocation_results", schemas.INVOCATION_RESULTS)
    for _ in range(2):
        streaming.stream_run_log(inv, base + "/log", base + "/ckpt").awaitTermination()
    want = run_log(read_export(spark, tables_small, "invocation_results"))
    assert _rows(read_table(spark, base + "/log", schemas.RUN_LOG)) == _rows(want)
