"""Daily loads into stored tables.

A *warehouse* is a folder holding the stored tables below, each a Parquet
table partitioned by date:

    search_clicks, search_metrics, top_n_metrics, search_report,
    search_report_layered                 (as the scheduled load stores them)
    search_clicks_intended, search_metrics_intended,
    top_n_metrics_intended, search_report_intended   (intended reading)
    run_log, check_log                    (audit logs, partitioned by date)
    backfill_progress                     (finished run dates of a backfill)

Every step replaces whole day partitions, so a rerun or a restart after a
stop leaves the tables as one clean run would; audit rows are merged on
their declared keys for the same reason.
"""

from __future__ import annotations

import copy
import datetime as dt
import time
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sift import schemas
from sift.functions.columns import ratio_sql
from sift.operators.daily import (
    METRIC_COLUMNS,
    MOVING_ROWS,
    clicked_daily,
    finish_metrics,
    search_daily,
)
from sift.operators.quality import check_results
from sift.plans import builds, visits
from sift.sinks.tables import (
    append_rows,
    merge_days_by_key,
    overwrite_table,
    read_table,
    replace_days,
    stage,
    table_exists,
)

REPORT_SCHEMA = T.StructType(
    [
        schemas.DAILY_METRICS[c] if c != "percentage_diff" else T.StructField("percentage_diff", T.DecimalType(18, 6))
        for c in builds.REPORT_COLUMNS[:13]
    ]
    + [schemas.TOP_LISTS[c] for c in builds.LIST_COLUMNS]
)
LAYERED_SCHEMA = T.StructType(
    list(schemas.DAILY_METRICS.fields) + [schemas.TOP_LISTS[c] for c in builds.LIST_COLUMNS]
)
PROGRESS_SCHEMA = T.StructType(
    [
        T.StructField("run_date", T.DateType()),
        T.StructField("finished_at", T.TimestampType()),
        T.StructField("first_run", T.DateType()),
        T.StructField("last_run", T.DateType()),
    ]
)

TABLE_SCHEMAS = {
    "search_clicks": schemas.SEARCH_CLICKS,
    "search_metrics": schemas.DAILY_METRICS,
    "top_n_metrics": schemas.TOP_LISTS,
    "search_report": REPORT_SCHEMA,
    "search_report_layered": LAYERED_SCHEMA,
    "search_clicks_intended": schemas.SEARCH_CLICKS,
    "search_metrics_intended": schemas.DAILY_METRICS,
    "top_n_metrics_intended": schemas.TOP_LISTS,
    "search_report_intended": REPORT_SCHEMA,
}

# Rule-set table names and the stored tables they check.
RULE_TARGETS = {
    "search_clicks": "search_clicks",
    "daily_search_metrics": "search_metrics",
    "daily_top_lists": "top_n_metrics",
    "search_report": "search_report",
    "search_report_v2": "search_report_layered",
}


class Warehouse:
    """Paths of the stored tables under one root folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def path(self, name: str) -> str:
        return f"{self.root}/{name}"

    def exists(self, name: str) -> bool:
        return table_exists(self.spark, self.path(name))

    def read(self, name: str) -> DataFrame:
        schema = TABLE_SCHEMAS.get(name) or {"run_log": schemas.RUN_LOG, "check_log": schemas.CHECK_LOG}[name]
        return read_table(self.spark, self.path(name), schema)

    def store_day(self, name: str, df: DataFrame, day: dt.date) -> None:
        """Replace one day of a table; a missing table gets only that day
        (callers build missing tables in full first)."""
        replace_days(df, self.path(name), [day], TABLE_SCHEMAS[name])

    def store_all(self, name: str, df: DataFrame, even: bool = True) -> None:
        overwrite_table(df.select(*TABLE_SCHEMAS[name].fieldNames()), self.path(name), "date", even)


class Sources:
    """The export tables a load reads. With the searches' ``arrivals`` the intended
    load keeps a summary of every visit instead of reading the visits' past. Loads of
    several days share the build over all rows that they find in ``full``."""

    full: FullBuild | None = None

    def __init__(self, searches: DataFrame, clicks: DataFrame, keywords: DataFrame, arrivals: DataFrame | None = None):
        self.searches = searches
        self.clicks = clicks
        self.keywords = keywords
        self.arrivals = arrivals


class FullBuild:
    """Metrics, lists and report over all rows of the sources. Each is built once, when
    first asked for, and serves every table and day that a load stores."""

    def __init__(self, src: Sources):
        self.src = src

    @cached_property
    def clicks(self) -> DataFrame:
        return stage(builds.clicked_searches(self.src.searches, self.src.clicks), "clicked-searches", even=False)

    @cached_property
    def metrics(self) -> DataFrame:
        return stage(builds.search_metrics(self.src.searches, self.clicks), "metrics")

    @cached_property
    def lists(self) -> DataFrame:
        return stage(builds.daily_lists(self.clicks, self.src.keywords), "lists")

    @cached_property
    def report(self) -> DataFrame:
        return stage(builds.search_report(self.metrics, self.clicks, self.src.keywords, lists=self.lists), "report")


def _log_runs(wh: Warehouse, run_date: dt.date, day: dt.date, timings: dict[str, float]) -> None:
    """Record this run's stored tables in the run log, one row per table,
    merged on (date, model, run_id) so a rerun replaces its own rows."""
    counts = None
    for name in timings:
        part = wh.read(name).where(F.col("date") == F.lit(day)).groupBy().count().select(
            F.lit(name).alias("model"), F.col("count").alias("rows_affected")
        )
        counts = part if counts is None else counts.unionByName(part)
    stored = {r["model"]: r["rows_affected"] for r in counts.collect()}
    rows = [
        (run_date, name, name, "success", f"stored {day.isoformat()}", float(seconds), stored[name])
        for name, seconds in timings.items()
    ]
    df = wh.spark.createDataFrame(rows, schemas.RUN_LOG)
    merge_days_by_key(df, wh.path("run_log"), ["date", "model", "run_id"], schemas.RUN_LOG)


def _log_checks(wh: Warehouse, rules: DataFrame, run_date: dt.date, day: dt.date) -> DataFrame:
    """Apply the rule set to the stored tables (day-scoped rules look at
    ``day``) and merge the results into the check log."""
    tables = {rule_name: wh.read(stored) for rule_name, stored in RULE_TARGETS.items()}
    results = stage(check_results(tables, rules, day), "check-results")
    rule_info = rules.select("rule_id", "rule_kind", "column_name")
    rows = results.join(rule_info, "rule_id").select(
        F.lit(run_date).alias("date"),
        F.col("target_table").alias("model"),
        F.concat_ws("_", "rule_kind", "target_table", F.coalesce("column_name", F.lit("table"))).alias("test_name"),
        "status",
        F.lit(None).cast("string").alias("message"),
        F.lit(None).cast("double").alias("execution_time"),
        F.when(F.col("status") == "pass", F.lit(0)).otherwise(F.lit(1)).cast("bigint").alias("rows_affected"),
        F.col("failures").alias("number_of_failures"),
    )
    merge_days_by_key(rows, wh.path("check_log"), ["date", "model", "test_name"], schemas.CHECK_LOG)
    return results


def refresh_day(
    wh: Warehouse, src: Sources, run_date: dt.date, rules: DataFrame | None = None
) -> DataFrame:
    """The scheduled load for ``run_date``: stores yesterday's click rows,
    metrics, top lists and both reports, checks them and logs the run.

    Returns the stored flagship report row of that day (or no row).
    """
    day = builds.previous_day(run_date)
    timings: dict[str, float] = {}
    full = src.full or FullBuild(src)

    t = time.time()
    # A new table is filled by a full build, then gets the day like any other night,
    # so that a second run for the same date finds what it would store.
    new_clicks = not wh.exists("search_clicks")
    if new_clicks:
        wh.store_all("search_clicks", builds.search_clicks(src.searches, src.clicks))
    wh.store_day("search_clicks", builds.search_clicks_for_day(src.searches, src.clicks, day), day)
    timings["search_clicks"] = time.time() - t
    stored_sc = wh.read("search_clicks")
    day_sc = stored_sc.where(F.col("date") == F.lit(day))
    if new_clicks:
        full.clicks = stored_sc

    t = time.time()
    if not wh.exists("search_metrics"):
        wh.store_all("search_metrics", full.metrics)
    wh.store_day("search_metrics", builds.search_metrics_for_day(src.searches, day_sc, day), day)
    timings["search_metrics"] = time.time() - t

    t = time.time()
    lists = builds.top_n_metrics(stored_sc, src.keywords, lists=full.lists if new_clicks else None)
    if wh.exists("top_n_metrics"):
        wh.store_day("top_n_metrics", builds.rows_of_day(lists, day), day)
    else:
        wh.store_all("top_n_metrics", lists)
    timings["top_n_metrics"] = time.time() - t

    t = time.time()
    if wh.exists("search_report"):
        wh.store_day("search_report", builds.rows_of_day(full.report, day), day)
    else:
        wh.store_all("search_report", full.report)
    timings["search_report"] = time.time() - t

    t = time.time()
    layered = builds.search_report_layered(
        wh.read("search_metrics").where(F.col("date") == F.lit(day)),
        wh.read("top_n_metrics").where(F.col("date") == F.lit(day)),
    )
    if wh.exists("search_report_layered"):
        wh.store_day("search_report_layered", layered, day)
    else:
        wh.store_all(
            "search_report_layered",
            builds.search_report_layered(wh.read("search_metrics"), wh.read("top_n_metrics")),
        )
    timings["search_report_layered"] = time.time() - t

    if rules is not None:
        _log_checks(wh, rules, run_date, day)
    _log_runs(wh, run_date, day, timings)
    return wh.read("search_report").where(F.col("date") == F.lit(day))


def _metrics_with_history(
    searches: DataFrame, day_sc: DataFrame, stored: DataFrame, day: dt.date
) -> DataFrame:
    """Intended metrics row of ``day``: the day's counts, with the moving
    average over the six stored rows before it."""
    todays = searches.where(builds.on_day(F.col("datetime"), day))
    counts = clicked_daily(day_sc).join(search_daily(todays), "date")
    today = counts.withColumn("_p", F.expr(f"{ratio_sql('searches_w_ckick', 'total_searches')} * 100"))
    earlier = (
        stored.where(F.col("date") < F.lit(day))
        .orderBy(F.col("date").desc())
        .limit(MOVING_ROWS - 1)
        .select("date", (F.col("percentage_search") * F.lit(1_000_000)).cast("decimal(38,0)").alias("_p"))
    )
    window = Window.orderBy("date").rowsBetween(-(MOVING_ROWS - 1), 0)
    rows = today.unionByName(earlier, allowMissingColumns=True)
    rows = rows.withColumn("_s", F.sum("_p").over(window)).withColumn("_n", F.count("_p").over(window))
    return finish_metrics(rows.where(F.col("date") == F.lit(day)), "total_visits")


def _intended_clicks(wh: Warehouse, src: Sources, day: dt.date) -> DataFrame:
    """The day's click rows with ranks and gaps that count the visits' earlier searches."""
    if src.arrivals is not None:
        store = visits.visit_store(wh.spark, wh.path("visit_summary"))
        visits.load_arrivals(store, src.searches, src.arrivals, visits.last_arrival(src.searches, src.arrivals))
        if builds.copies_elsewhere(src.searches, src.clicks, [day]).isEmpty():
            todays = src.searches.where(builds.on_day(F.col("datetime"), day)).select("visitid").distinct()
            prior = visits.before(store.read(visits.TABLE), todays.withColumn("first", F.lit(day)))
            return builds.search_clicks_for_days_by_summary(src.searches, src.clicks, [day], prior)
    return builds.search_clicks_for_days_intended(src.searches, src.clicks, [day])


def build_intended(wh: Warehouse, src: Sources, name: str) -> None:
    """Build one intended table in full, from the stored ones it depends on."""
    clicks = "search_clicks_intended"
    if name == clicks:
        rows = builds.search_clicks(src.searches, src.clicks)
    elif name == "search_metrics_intended":
        rows = builds.search_metrics(src.searches, wh.read(clicks), intended=True)
    elif name == "top_n_metrics_intended":
        rows = builds.top_n_metrics_intended(wh.read(clicks), src.keywords)
    else:
        rows = builds.search_report_intended(wh.read("search_metrics_intended"), wh.read("top_n_metrics_intended"))
    wh.store_all(name, rows)


def refresh_day_intended(wh: Warehouse, src: Sources, run_date: dt.date) -> DataFrame:
    """Intended daily load: stored day ``run_date - 1`` of every intended
    table equals that day of a full intended build. Missing tables are
    built in full. Returns the stored intended report row of the day."""
    day = builds.previous_day(run_date)
    if not wh.exists("search_clicks_intended"):
        build_intended(wh, src, "search_clicks_intended")
    else:
        wh.store_day("search_clicks_intended", _intended_clicks(wh, src, day), day)
    stored_sc = wh.read("search_clicks_intended")
    day_sc = stored_sc.where(F.col("date") == F.lit(day))

    if not wh.exists("search_metrics_intended"):
        build_intended(wh, src, "search_metrics_intended")
    else:
        stored = wh.read("search_metrics_intended")
        wh.store_day("search_metrics_intended", _metrics_with_history(src.searches, day_sc, stored, day), day)

    if not wh.exists("top_n_metrics_intended"):
        build_intended(wh, src, "top_n_metrics_intended")
    else:
        wh.store_day("top_n_metrics_intended", builds.top_n_metrics_intended(day_sc, src.keywords), day)

    metrics = wh.read("search_metrics_intended").where(F.col("date") == F.lit(day))
    lists = wh.read("top_n_metrics_intended").where(F.col("date") == F.lit(day))
    report = builds.search_report_intended(metrics, lists)
    if not wh.exists("search_report_intended"):
        build_intended(wh, src, "search_report_intended")
    else:
        wh.store_day("search_report_intended", report, day)
    return wh.read("search_report_intended").where(F.col("date") == F.lit(day))


def finished_run_dates(wh: Warehouse) -> dict[tuple[dt.date, dt.date], set[dt.date]]:
    """For each backfill that was stopped, by its first and last run date, the run
    dates that it finished."""
    if not wh.exists("backfill_progress"):
        return {}
    marks = read_table(wh.spark, wh.path("backfill_progress"), PROGRESS_SCHEMA)
    completed = Window.partitionBy("first_run", "last_run")
    marks = marks.withColumn("completed", F.max(F.when(F.col("run_date").isNull(), F.col("finished_at"))).over(completed))
    open_ = marks.where("run_date is not null and (completed is null or finished_at > completed)")
    found: dict = {}
    for r in open_.select("first_run", "last_run", "run_date").distinct().collect():
        found.setdefault((r["first_run"], r["last_run"]), set()).add(r["run_date"])
    return found


def _mark(wh: Warehouse, span: tuple[dt.date, dt.date], run: dt.date | None) -> None:
    mark = wh.spark.createDataFrame([(run, dt.datetime.now(dt.timezone.utc), *span)], PROGRESS_SCHEMA)
    append_rows(mark, wh.path("backfill_progress"), PROGRESS_SCHEMA)


def backfill_days(
    wh: Warehouse, src: Sources, first_run: dt.date, last_run: dt.date, rules: DataFrame | None = None
) -> DataFrame:
    """Run the daily load for every run date from first_run to last_run in
    order. Each finished run date is recorded, so a restart over the same run
    dates resumes after the last one. Returns the stored report rows of the reloaded days."""
    if first_run > last_run:
        raise ValueError("first run date is after the last")
    span = first_run, last_run
    done = finished_run_dates(wh).get(span, set())
    run, src = first_run, copy.copy(src)
    src.full = FullBuild(src)
    while run <= last_run:
        if run not in done:
            refresh_day(wh, src, run, rules)
            _mark(wh, span, run)
        run += dt.timedelta(days=1)
    _mark(wh, span, None)  # complete: the next backfill starts afresh
    first_day, last_day = builds.previous_day(first_run), builds.previous_day(last_run)
    return wh.read("search_report").where(F.col("date").between(F.lit(first_day), F.lit(last_day)))


def upsert_daily_metrics(target_path: str, fresh: DataFrame) -> None:
    """Merge fresh daily metrics into a date-partitioned metrics table:
    days in ``fresh`` replace every stored row of that date; other days stay.
    New files are written before a day is swapped in."""
    staged = stage(fresh.select(*METRIC_COLUMNS), "upsert-source")
    days = sorted(r["date"] for r in staged.select("date").distinct().collect() if r["date"] is not None)
    if days:
        replace_days(staged.where(F.col("date").isNotNull()), target_path, days, schemas.DAILY_METRICS)


def reconcile(expected: DataFrame, actual: DataFrame) -> DataFrame:
    """Rows of expected missing from actual ('missing') and rows of actual
    not in expected ('extra'), matched as multisets with NULL equal to NULL."""
    cols = expected.columns
    actual = actual.select(*cols)
    missing = expected.exceptAll(actual).select(F.lit("missing").alias("side"), *cols)
    extra = actual.exceptAll(expected).select(F.lit("extra").alias("side"), *cols)
    return missing.unionByName(extra)
