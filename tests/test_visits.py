"""The visits' running summary and the streamed sequence: the same whatever the
order and division in which searches arrive."""

from __future__ import annotations

import datetime as dt
import random
import tempfile

import pytest
from pyspark.sql import functions as F

from sift.operators.sequence import search_sequence
from sift.plans import visits
from sift.streaming import visit_sequence
from tests.rows import UTC

START = dt.datetime(2024, 1, 1, 22, tzinfo=UTC)
SCHEMA = "id string, batchid string, visitid string, datetime timestamp, arrived_at timestamp"


def made_up_log(seed: int) -> list[tuple]:
    """Made-up searches of a few visits over five days, some late, resent or without a time."""
    rng = random.Random(seed)
    rows = []
    for i in range(120):
        time = START + dt.timedelta(minutes=rng.randrange(5 * 24 * 60) // 30 * 30)
        arrived = time + dt.timedelta(minutes=rng.choice([1, 1, 1, 1500, 4000]))
        rows.append((f"s{i}", "b1", rng.choice(["v1", "v1", "v2", "v3", None]), time if i % 17 else None, arrived))
    return rows + [(r[0], "b2", *r[2:4], r[4] + dt.timedelta(hours=1)) for r in rows[:20]] + rows[30:40]


def plain_summary(rows) -> list[tuple]:
    distinct = {(r[0], r[2], r[3]) for r in rows if r[3]}
    out = []
    for visit, day in {(v, t.date()) for _, v, t in distinct}:
        times = [t for _, v, t in distinct if v == visit and t.date() <= day]
        out.append((visit, day, len(times), max(times).replace(tzinfo=None)))
    return sorted(out, key=str)


def stored(store) -> list[tuple]:
    rows = store.read(visits.TABLE).withColumn("latest_search", F.date_format("latest_search", "yyyy-MM-dd HH:mm:ss"))
    return sorted(((r[0], r[1], r[2], dt.datetime.fromisoformat(r[3])) for r in rows.collect()), key=str)


@pytest.mark.parametrize("hours", [[400], [30, 54, 400], [27, 40, 55, 80, 400]])
def test_summary_does_not_depend_on_arrival(spark, hours):
    log = made_up_log(len(hours))
    searches = spark.createDataFrame(log, SCHEMA)
    arrivals = searches.where("id != 's3'").select("id", "batchid", "datetime", "arrived_at")
    store = visits.visit_store(spark, tempfile.mkdtemp(prefix="sift-visits-"))
    for h in hours:
        visits.load_arrivals(store, searches, arrivals, START + dt.timedelta(hours=h))
    assert stored(store) == plain_summary(log)
    before = store.folders(visits.TABLE)
    visits.load_arrivals(store, searches, arrivals, START + dt.timedelta(hours=hours[-1]))
    assert store.folders(visits.TABLE) == before


def test_a_late_search_changes_only_its_own_visit_and_later_days(spark):
    day = lambda d, h=1: dt.datetime(2024, 1, d, h, tzinfo=UTC)
    log = [
        ("a", "b", "v1", day(1), day(1, 2)), ("b", "b", "v1", day(3), day(3, 2)), ("c", "b", "v2", day(1), day(1, 2)),
        ("d", "b", "v2", day(4), day(4, 2)), ("late", "b", "v1", day(2), day(5)), ("e", "b", "v2", day(4, 5), day(5)),
    ]
    searches = spark.createDataFrame(log, SCHEMA)
    arrivals = searches.select("id", "batchid", "datetime", "arrived_at")
    store = visits.visit_store(spark, tempfile.mkdtemp(prefix="sift-visits-"))
    visits.load_arrivals(store, searches, arrivals, day(4, 3))
    first_day = store.folders(visits.TABLE)["2024-01-01"]
    visits.load_arrivals(store, searches, arrivals, day(6))
    assert stored(store) == plain_summary(log)
    assert store.folders(visits.TABLE)["2024-01-01"] == first_day


def ranked(df) -> list[tuple]:
    return sorted((tuple(r) for r in df.select("id", "visitid", F.col("datetime").cast("string"), "search_rank", "diff_time_search").collect()), key=str)


def test_streamed_sequence_equals_that_of_all_searches(spark, monkeypatch):
    """Files in random order, a stop in the middle of a batch, and a restart."""
    log = made_up_log(9)
    random.Random(2).shuffle(log)
    searches = spark.createDataFrame(log, SCHEMA).select("id", "visitid", "datetime")
    folder, root = tempfile.mkdtemp(prefix="sift-in-"), tempfile.mkdtemp(prefix="sift-seq-")
    searches.repartition(4).write.mode("append").parquet(folder)

    def run():
        stream = spark.readStream.schema(searches.schema).option("maxFilesPerTrigger", 1).parquet(folder)
        visit_sequence.stream_visit_sequence(stream, root, f"{root}_checkpoint").awaitTermination()

    publish, calls = visit_sequence.VersionedTables.publish, []

    def stops_after_publishing(self, *args):
        calls.append(args)
        publish(self, *args)
        if len(calls) == 2:
            raise RuntimeError("stopped")

    monkeypatch.setattr(visit_sequence.VersionedTables, "publish", stops_after_publishing)
    with pytest.raises(Exception, match="stopped"):
        run()
    run()
    assert len(calls) == 4
    store = visit_sequence.sequence_store(spark, root)
    assert ranked(store.read("sequence")) == ranked(search_sequence(searches))
    assert stored(store) == plain_summary(log)


def test_searches_of_new_days_are_not_compared_with_stored_ones(spark, monkeypatch):
    staged, stage = [], visit_sequence.stage

    def noting(df, name, **how):
        staged.append(name)
        return stage(df, name, **how)

    monkeypatch.setattr(visit_sequence, "stage", noting)
    searches = spark.createDataFrame(made_up_log(5), SCHEMA)
    later = searches.where("datetime >= '2024-01-04'")
    store = visit_sequence.sequence_store(spark, tempfile.mkdtemp(prefix="sift-seq-"))
    visit_sequence.add_searches(store, searches.where("datetime < '2024-01-04'"))
    assert staged == ["searches", "ranked-searches", "visit-counts", "visit-days"]
    visit_sequence.add_searches(store, later)
    assert "new-searches" not in staged
    visit_sequence.add_searches(store, searches)
    assert "new-searches" in staged
    assert ranked(store.read("sequence")) == ranked(search_sequence(searches))
