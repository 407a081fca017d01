"""Named jobs over a folder of export tables.

Each job takes a SparkSession and the folder holding the exports
(``search_events.parquet``, ``click_events.parquet`` and so on), runs one
end-to-end plan, stores what the job is meant to store under the session's
storage root, and returns the result as a DataFrame. Nothing is collected to
the driver except a run date derived from the data and small rule tables.
"""

from __future__ import annotations

import datetime as dt
import functools
import threading

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sift import schemas
from sift.functions.columns import utc_date
from sift.plans import builds
from sift.sinks import append_rows, new_location, read_table, replace_days, stage
from sift.sources.tables import read_export


# --------------------------------------------------------------------------
# Inputs


class _Exports:
    """The export tables of one folder, each scanned once per job run."""

    def __init__(self, spark: SparkSession, tables_dir: str):
        self.spark = spark
        self.tables_dir = tables_dir
        self.frames: dict[str, DataFrame] = {}

    def get(self, name: str) -> DataFrame:
        if name not in self.frames:
            self.frames[name] = read_export(self.spark, self.tables_dir, name)
        return self.frames[name]


_local = threading.local()


def _open_exports() -> list[_Exports]:
    if not hasattr(_local, "exports"):
        _local.exports = []
    return _local.exports


def _export(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    for e in _open_exports():
        if e.spark is spark and e.tables_dir == tables_dir:
            return e.get(name)
    return read_export(spark, tables_dir, name)


def _job(fn):
    """Run a job with its export scans shared between the parts that read
    the same table; the scans are dropped when the job returns."""

    @functools.wraps(fn)
    def run(spark: SparkSession, tables_dir: str, *args, **kwargs):
        _open_exports().append(_Exports(spark, tables_dir))
        try:
            return fn(spark, tables_dir, *args, **kwargs)
        finally:
            _open_exports().pop()

    return run


def _searches(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _export(spark, tables_dir, "search_events")


def _clicks(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _export(spark, tables_dir, "click_events")


def _keywords(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _export(spark, tables_dir, "search_keywords")


def default_run_date(searches: DataFrame) -> dt.date:
    """The scheduled run after the last day with searches: that day is the
    one a daily job would process."""
    last = searches.select(F.max(utc_date(F.col("datetime"))).alias("d")).first()["d"]
    if last is None:
        raise ValueError("no search has a time; pass a run date")
    return last + dt.timedelta(days=1)


def _place(spark: SparkSession, warehouse: str | None, name: str) -> str:
    """Where a job keeps a table: in the warehouse it is given, so that the next run goes
    on with it, else in a new folder."""
    return f"{warehouse.rstrip('/')}/{name}" if warehouse else new_location(spark, name)


def _stored(df: DataFrame, name: str) -> DataFrame:
    """Store a daily table partitioned by date and return it read back."""
    return stage(df, name, partition_by="date")


def _clicked(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Click rows without rank and gap: enough for every distinct count."""
    return builds.clicked_searches(_searches(spark, tables_dir), _clicks(spark, tables_dir))


def _click_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The full click table as a plan. Jobs that read it several times share
    its shuffles through Spark's exchange reuse."""
    return builds.search_clicks(_searches(spark, tables_dir), _clicks(spark, tables_dir))


# --------------------------------------------------------------------------
# Click table


@_job
def search_clicks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Full build of the click table, stored partitioned by date."""
    return _stored(_click_table(spark, tables_dir), "search_clicks")


def _replace_one_day(df: DataFrame, name: str, day: dt.date, schema, warehouse: str | None) -> DataFrame:
    spark = df.sparkSession
    path = _place(spark, warehouse, name)
    replace_days(df, path, [day], schema)
    return read_table(spark, path, schema).where(F.col("date") == F.lit(day))


@_job
def search_clicks_for_day(
    spark: SparkSession, tables_dir: str, run_date: dt.date | None = None, warehouse: str | None = None
) -> DataFrame:
    """Nightly click rows for the day before the run date (ranks restart at
    midnight), replacing only that day's partition."""
    searches = _searches(spark, tables_dir)
    day = builds.previous_day(run_date or default_run_date(searches))
    rows = builds.search_clicks_for_day(searches, _clicks(spark, tables_dir), day)
    return _replace_one_day(rows, "search_clicks", day, schemas.SEARCH_CLICKS, warehouse)


@_job
def search_clicks_for_day_intended(
    spark: SparkSession, tables_dir: str, run_date: dt.date | None = None, warehouse: str | None = None
) -> DataFrame:
    """Click rows for the day before the run date, equal to that day of a
    full build, replacing only that day's partition."""
    searches = _searches(spark, tables_dir)
    day = builds.previous_day(run_date or default_run_date(searches))
    rows = builds.search_clicks_for_days_intended(searches, _clicks(spark, tables_dir), [day])
    return _replace_one_day(rows, "search_clicks_intended", day, schemas.SEARCH_CLICKS, warehouse)


@_job
def dedupe_searches(spark: SparkSession, tables_dir: str) -> DataFrame:
    from sift.operators.sequence import dedupe_searches as dedupe

    return dedupe(_searches(spark, tables_dir))


@_job
def search_sequence(spark: SparkSession, tables_dir: str) -> DataFrame:
    from sift.operators.sequence import search_sequence as sequence

    return sequence(_searches(spark, tables_dir))


# --------------------------------------------------------------------------
# Metrics


@_job
def search_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Full build of the daily engagement table, stored partitioned by date."""
    sc = _clicked(spark, tables_dir)
    return _stored(builds.search_metrics(_searches(spark, tables_dir), sc), "search_metrics")


@_job
def search_metrics_intended(spark: SparkSession, tables_dir: str) -> DataFrame:
    sc = _clicked(spark, tables_dir)
    return builds.search_metrics(_searches(spark, tables_dir), sc, intended=True)


@_job
def search_metrics_for_day(
    spark: SparkSession, tables_dir: str, run_date: dt.date | None = None, warehouse: str | None = None
) -> DataFrame:
    searches = _searches(spark, tables_dir)
    day = builds.previous_day(run_date or default_run_date(searches))
    todays = searches.where(builds.on_day(F.col("datetime"), day))
    sc = builds.clicked_searches(todays, _clicks(spark, tables_dir))
    rows = builds.search_metrics_for_day(searches, sc, day)
    return _replace_one_day(rows, "search_metrics", day, schemas.DAILY_METRICS, warehouse)


# --------------------------------------------------------------------------
# Top lists


def _lists_input(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, DataFrame]:
    return _clicked(spark, tables_dir), _keywords(spark, tables_dir)


@_job
def top_keywords(spark: SparkSession, tables_dir: str) -> DataFrame:
    sc, kw = _lists_input(spark, tables_dir)
    return builds.top_keywords(sc, kw)


@_job
def top_items(spark: SparkSession, tables_dir: str) -> DataFrame:
    return builds.top_of_dimension(_clicked(spark, tables_dir), "top_items")


@_job
def top_sources(spark: SparkSession, tables_dir: str) -> DataFrame:
    return builds.top_of_dimension(_clicked(spark, tables_dir), "top_sources")


@_job
def top_browsers(spark: SparkSession, tables_dir: str) -> DataFrame:
    return builds.top_of_dimension(_clicked(spark, tables_dir), "top_browsers")


@_job
def top_users(spark: SparkSession, tables_dir: str) -> DataFrame:
    return builds.top_of_dimension(_clicked(spark, tables_dir), "top_users")


@_job
def top_n_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five daily lists as the scheduled load joins them, stored by date."""
    sc, kw = _lists_input(spark, tables_dir)
    return _stored(builds.top_n_metrics(sc, kw), "top_n_metrics")


@_job
def top_n_metrics_intended(spark: SparkSession, tables_dir: str) -> DataFrame:
    sc, kw = _lists_input(spark, tables_dir)
    return builds.top_n_metrics_intended(sc, kw)


@_job
def top_n_metrics_for_day(
    spark: SparkSession, tables_dir: str, run_date: dt.date | None = None, warehouse: str | None = None
) -> DataFrame:
    searches = _searches(spark, tables_dir)
    day = builds.previous_day(run_date or default_run_date(searches))
    sc, kw = _lists_input(spark, tables_dir)
    rows = builds.rows_of_day(builds.top_n_metrics(sc, kw), day)
    return _replace_one_day(rows, "top_n_metrics", day, schemas.TOP_LISTS, warehouse)


@_job
def keyword_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean click rank is over click-table rows, repeats included, so this
    one reads the full click table."""
    from sift.operators.ranking import keyword_stats as stats

    return stats(_click_table(spark, tables_dir), _keywords(spark, tables_dir))


@_job
def daily_dimension_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    from sift.operators.ranking import all_dimension_counts

    return all_dimension_counts(_clicked(spark, tables_dir))


# --------------------------------------------------------------------------
# Reports


@_job
def search_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Flagship daily report, stored by date and returned newest day first."""
    searches = _searches(spark, tables_dir)
    sc, kw = _lists_input(spark, tables_dir)
    metrics = builds.search_metrics(searches, sc)
    report = builds.search_report(metrics, sc, kw)
    return builds.newest_first(_stored(report, "search_report"))


@_job
def search_report_intended(spark: SparkSession, tables_dir: str) -> DataFrame:
    searches = _searches(spark, tables_dir)
    sc, kw = _lists_input(spark, tables_dir)
    metrics = builds.search_metrics(searches, sc, intended=True)
    lists = builds.top_n_metrics_intended(sc, kw)
    return builds.newest_first(builds.search_report_intended(metrics, lists))


@_job
def search_report_layered(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Report built from the stored metrics and list tables."""
    searches = _searches(spark, tables_dir)
    sc, kw = _lists_input(spark, tables_dir)
    metrics = _stored(builds.search_metrics(searches, sc), "search_metrics")
    lists = _stored(builds.top_n_metrics(sc, kw), "top_n_metrics")
    report = builds.search_report_layered(metrics, lists)
    return builds.newest_first(_stored(report, "search_report_layered"))


@_job
def search_report_layered_for_day(
    spark: SparkSession, tables_dir: str, run_date: dt.date | None = None, warehouse: str | None = None
) -> DataFrame:
    searches = _searches(spark, tables_dir)
    day = builds.previous_day(run_date or default_run_date(searches))
    clicks = _clicks(spark, tables_dir)
    todays = searches.where(builds.on_day(F.col("datetime"), day))
    day_sc = builds.clicked_searches(todays, clicks)
    metrics = builds.search_metrics_for_day(searches, day_sc, day)
    sc, kw = _lists_input(spark, tables_dir)
    lists = builds.rows_of_day(builds.top_n_metrics(sc, kw), day)
    report = builds.search_report_layered(metrics, lists)
    return _replace_one_day(report, "search_report_layered", day, _layered_schema(), warehouse)


def _layered_schema():
    from pyspark.sql import types as T

    fields = list(schemas.DAILY_METRICS.fields) + [
        f for f in schemas.TOP_LISTS.fields if f.name in builds.LIST_COLUMNS
    ]
    return T.StructType(fields)


# --------------------------------------------------------------------------
# Outputs checked by the rule set


CHECKED_OUTPUTS = ["search_clicks", "daily_search_metrics", "daily_top_lists", "search_report", "search_report_v2"]


def built_output(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """One of the checked tables, by its rule-set name, built in full from what it needs."""
    if name == "search_clicks":
        return _click_table(spark, tables_dir)
    if name == "search_report_v2":
        parts = (built_output(spark, tables_dir, part) for part in ("daily_search_metrics", "daily_top_lists"))
        return builds.search_report_layered(*parts)
    sc, kw = _lists_input(spark, tables_dir)
    if name == "daily_top_lists":
        return builds.top_n_metrics(sc, kw)
    metrics = builds.search_metrics(_searches(spark, tables_dir), sc)
    return metrics if name == "daily_search_metrics" else builds.search_report(metrics, sc, kw)


class StoredOutputs:
    """The checked tables, by their rule-set names. Each is built in full and staged when
    first asked for, from the staged tables that it needs."""

    def __init__(self, spark: SparkSession, tables_dir: str):
        self.spark = spark
        self.tables_dir = tables_dir
        self.searches, self.keywords = _searches(spark, tables_dir), _keywords(spark, tables_dir)
        self.staged: dict[str, DataFrame] = {}

    def __call__(self, name: str) -> DataFrame:
        if name not in self.staged:
            self.staged[name] = stage(self._build(name), name, even=name != "search_clicks")
        return self.staged[name]

    def _build(self, name: str) -> DataFrame:
        if name == "search_clicks":
            return _click_table(self.spark, self.tables_dir)
        if name == "search_report_v2":
            return builds.search_report_layered(self("daily_search_metrics"), self("daily_top_lists"))
        sc = self("search_clicks")
        if name == "daily_search_metrics":
            return builds.search_metrics(self.searches, sc)
        if name == "lists":
            return builds.daily_lists(sc, self.keywords)
        if name == "daily_top_lists":
            return builds.top_n_metrics(sc, self.keywords, lists=self("lists"))
        return builds.search_report(self("daily_search_metrics"), sc, self.keywords, lists=self("lists"))


def built_outputs(spark: SparkSession, tables_dir: str) -> dict[str, DataFrame]:
    """The five checked tables, by their rule-set names, each built once."""
    outputs = StoredOutputs(spark, tables_dir)
    return {name: outputs(name) for name in CHECKED_OUTPUTS}


def _rules(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _export(spark, tables_dir, "quality_rules")


@_job
def run_quality_checks(
    spark: SparkSession, tables_dir: str, run_date: dt.date | None = None, warehouse: str | None = None
) -> DataFrame:
    """Apply the stored rule set to the built tables; append the results to
    a check log and return pass or fail with a failure count per rule."""
    from sift.operators.quality import check_results

    searches = _searches(spark, tables_dir)
    day = builds.previous_day(run_date or default_run_date(searches))
    results = stage(check_results(built_outputs(spark, tables_dir), _rules(spark, tables_dir), day), "checks")
    _log_rule_results(results, day, _place(spark, warehouse, "check_log"))
    return results


def _log_rule_results(results: DataFrame, day: dt.date, path: str) -> None:
    rows = results.select(
        F.lit(day).alias("date"),
        F.col("target_table").alias("model"),
        F.concat(F.lit("rule_"), F.col("rule_id").cast("string")).alias("test_name"),
        "status",
        F.lit(None).cast("string").alias("message"),
        F.lit(None).cast("double").alias("execution_time"),
        F.lit(0).cast("bigint").alias("rows_affected"),
        F.col("failures").alias("number_of_failures"),
    )
    append_rows(rows, path, schemas.CHECK_LOG)


@_job
def publish_checked_day(
    spark: SparkSession, tables_dir: str, run_date: dt.date = dt.date(2025, 4, 12), warehouse: str | None = None
) -> DataFrame:
    """Build the five tables, check them, and publish the day before the run date of
    those that pass. Readers of the published tables never see unchecked rows."""
    from sift.plans import publishing

    day, log = builds.previous_day(run_date), _place(spark, warehouse, "check_log")
    return publishing.publish_checked_day(
        publishing.published_tables(spark, _place(spark, warehouse, "published")),
        StoredOutputs(spark, tables_dir),
        _rules(spark, tables_dir),
        day,
        lambda results: _log_rule_results(results, day, log),
    )


@_job
def check_one_table(
    spark: SparkSession,
    tables_dir: str,
    table: str = "daily_search_metrics",
    run_date: dt.date = dt.date(2025, 4, 12),
    warehouse: str | None = None,
) -> DataFrame:
    """Apply one table's rules to it, and the threshold test to the daily metrics,
    without building any table that it does not need. The results are appended to the
    check log in ``warehouse``."""
    from sift.operators.daily import drift_rows
    from sift.operators.quality import check_results

    day = builds.previous_day(run_date)
    rules = _rules(spark, tables_dir).where(F.col("target_table") == table)
    shape = "rule_id bigint, rule_kind string, column_name string, status string, failures bigint"
    results = spark.createDataFrame([], shape)
    if table not in CHECKED_OUTPUTS and not rules.isEmpty():
        raise ValueError(f"there are rules for {table}, but no such table")
    if table == "daily_search_metrics" or not rules.isEmpty():
        built = built_output(spark, tables_dir, table)
        if table != "search_clicks":
            # A row for each day: cheap to store, and then built once for all checks.
            built = stage(built, table)
        results = check_results({table: built}, rules, day).join(
            rules.select("rule_id", "rule_kind", "column_name"), "rule_id"
        ).select("rule_id", "rule_kind", "column_name", "status", "failures")
        if table == "daily_search_metrics":
            drift = drift_rows(built, as_written=False).agg(F.count("*").alias("failures"))
            results = results.unionByName(
                drift.selectExpr(
                    "CAST(NULL AS BIGINT) AS rule_id", "'metric_threshold' AS rule_kind", "'percentage_difference' AS column_name",
                    "IF(failures = 0, 'pass', 'fail') AS status", "failures",
                )
            )
    results = stage(results, "checks")
    name = F.coalesce(F.concat(F.lit("rule_"), F.col("rule_id").cast("string")), F.col("rule_kind"))
    append_rows(
        results.select(
            F.lit(day).alias("date"), F.lit(table).alias("model"), name.alias("test_name"), "status",
            F.lit(None).cast("string").alias("message"), F.lit(None).cast("double").alias("execution_time"),
            F.lit(0).cast("bigint").alias("rows_affected"), F.col("failures").alias("number_of_failures"),
        ),
        _place(spark, warehouse, "check_log"),
        schemas.CHECK_LOG,
    )
    return results


@_job
def accepted_value_violations(
    spark: SparkSession, tables_dir: str, run_date: dt.date | None = None
) -> DataFrame:
    from sift.operators.quality import accepted_value_violations as violations

    searches = _searches(spark, tables_dir)
    day = builds.previous_day(run_date or default_run_date(searches))
    return violations(built_outputs(spark, tables_dir), _rules(spark, tables_dir), day)


@_job
def unique_violations(spark: SparkSession, tables_dir: str) -> DataFrame:
    from sift.operators.quality import unique_violations as violations

    return violations(_click_table(spark, tables_dir), ["id", "clickid"])


@_job
def metric_drift_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The stored threshold test, predicate as written."""
    from sift.operators.daily import drift_rows

    return drift_rows(search_metrics(spark, tables_dir), as_written=True)


@_job
def metric_drift_check_intended(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Days whose click share is ten percent or more off its moving average."""
    from sift.operators.daily import drift_rows

    return drift_rows(search_metrics(spark, tables_dir), as_written=False)


# --------------------------------------------------------------------------
# Run logs


def _invocations(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _export(spark, tables_dir, "invocation_results")


@_job
def run_log(spark: SparkSession, tables_dir: str, warehouse: str | None = None) -> DataFrame:
    """Append the model-run results to a typed run-log table; return it."""
    from sift.operators import runlog

    path = _place(spark, warehouse, "run_log")
    append_rows(runlog.run_log(_invocations(spark, tables_dir)), path, schemas.RUN_LOG)
    return read_table(spark, path, schemas.RUN_LOG)


@_job
def check_log(spark: SparkSession, tables_dir: str, warehouse: str | None = None) -> DataFrame:
    """Append the test-run results to a typed check-log table; return it."""
    from sift.operators import runlog

    path = _place(spark, warehouse, "check_log")
    append_rows(runlog.check_log(_invocations(spark, tables_dir)), path, schemas.CHECK_LOG)
    return read_table(spark, path, schemas.CHECK_LOG)


@_job
def split_logs(spark: SparkSession, tables_dir: str, warehouse: str | None = None) -> DataFrame:
    """Route mixed results to both logs in one pass and return them tagged."""
    from sift.operators import runlog

    rows = stage(runlog.split_logs(_invocations(spark, tables_dir)), "split-logs")
    runs = rows.where(F.col("log") == "run").select(*[F.col("name").alias("run_id") if c == "run_id" else c for c in runlog.RUN_COLUMNS])
    tests = rows.where(F.col("log") == "test").select(
        *[F.col("name").alias("test_name") if c == "test_name" else c for c in runlog.CHECK_COLUMNS]
    )
    append_rows(runs, _place(spark, warehouse, "run_log"), schemas.RUN_LOG)
    append_rows(tests, _place(spark, warehouse, "check_log"), schemas.CHECK_LOG)
    return rows


@_job
def merge_check_log(spark: SparkSession, tables_dir: str, warehouse: str | None = None) -> DataFrame:
    """Upsert the latest result per (date, model, test) into a check log."""
    from sift.operators import runlog
    from sift.sinks import merge_days_by_key

    path = _place(spark, warehouse, "check_log")
    latest = runlog.latest_checks(_invocations(spark, tables_dir))
    merge_days_by_key(latest, path, ["date", "model", "test_name"], schemas.CHECK_LOG)
    return read_table(spark, path, schemas.CHECK_LOG)


@_job
def model_run_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    from sift.operators import runlog

    return runlog.model_run_trend(runlog.run_log(_invocations(spark, tables_dir)))


@_job
def failing_tests(spark: SparkSession, tables_dir: str) -> DataFrame:
    from sift.operators import runlog

    return runlog.failing_tests(runlog.check_log(_invocations(spark, tables_dir)))


# --------------------------------------------------------------------------
# Analyses


@_job
def visit_durations(spark: SparkSession, tables_dir: str) -> DataFrame:
    from sift.plans import analysis

    return analysis.visit_durations(_searches(spark, tables_dir))


@_job
def custom_data_pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    from sift.plans import analysis

    return analysis.custom_data_pairs(_searches(spark, tables_dir))


@_job
def zero_click_searches(spark: SparkSession, tables_dir: str) -> DataFrame:
    from sift.plans import analysis

    return analysis.zero_click_searches(_searches(spark, tables_dir), _clicked(spark, tables_dir))


@_job
def orphan_clicks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clicks that match no search of their visit, written to a quarantine
    table and returned with the reason."""
    from sift.operators.attribution import orphan_clicks as orphans

    rows = orphans(_searches(spark, tables_dir), _clicks(spark, tables_dir))
    return stage(rows, "orphan_clicks")


@_job
def late_clicks(spark: SparkSession, tables_dir: str) -> DataFrame:
    from sift.operators.attribution import late_clicks as late

    return late(_searches(spark, tables_dir), _clicks(spark, tables_dir))


@_job
def dimension_click_share(spark: SparkSession, tables_dir: str) -> DataFrame:
    from sift.plans import analysis

    return analysis.dimension_click_share(_searches(spark, tables_dir), _clicked(spark, tables_dir))


@_job
def keyword_click_share(spark: SparkSession, tables_dir: str) -> DataFrame:
    from sift.plans import analysis

    sc, kw = _lists_input(spark, tables_dir)
    return analysis.keyword_click_share(_searches(spark, tables_dir), sc, kw)


@_job
def weekly_search_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    from sift.plans import analysis

    return analysis.weekly_search_metrics(_searches(spark, tables_dir), _clicked(spark, tables_dir))


@_job
def user_activity(spark: SparkSession, tables_dir: str) -> DataFrame:
    from sift.plans import analysis

    return analysis.user_activity(_searches(spark, tables_dir), _clicked(spark, tables_dir))


@_job
def hourly_search_volume(spark: SparkSession, tables_dir: str) -> DataFrame:
    from sift.plans import analysis

    return analysis.hourly_search_volume(_searches(spark, tables_dir))


@_job
def heavy_visits(spark: SparkSession, tables_dir: str, threshold: int = 1000) -> DataFrame:
    from sift.plans import analysis

    return analysis.heavy_visits(_searches(spark, tables_dir), threshold)


@_job
def click_rank_distribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    from sift.plans import analysis

    return analysis.click_rank_distribution(_clicked(spark, tables_dir))


@_job
def query_reformulations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rewordings that got a click where the query before had none."""
    from sift.plans import search_quality

    return search_quality.query_reformulations(_searches(spark, tables_dir), _clicks(spark, tables_dir))


@_job
def keyword_best_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For each keyword, the ten documents that most searches with it led to."""
    from sift.plans import search_quality

    return search_quality.keyword_best_documents(
        _searches(spark, tables_dir), _clicks(spark, tables_dir), _keywords(spark, tables_dir)
    )


@_job
def split_test_results(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Click share and first useful result of each split test's versions."""
    from sift.plans import search_quality

    return search_quality.split_test_results(_searches(spark, tables_dir), _clicks(spark, tables_dir))


@_job
def active_users(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Users active in the last 1, 7 and 30 days, new and returning ones, per day."""
    from sift.plans import search_quality

    return search_quality.active_users(_searches(spark, tables_dir))


@_job
def metrics_as_known(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each day's click share as it stood whenever late rows changed it."""
    from sift.plans import click_share

    arrivals = (_export(spark, tables_dir, name) for name in ("search_arrivals", "click_arrivals"))
    return click_share.metrics_as_known(_searches(spark, tables_dir), _clicks(spark, tables_dir), *arrivals)


@_job
def click_share_drivers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What moved each day's click share off its moving average."""
    from sift.plans import click_share

    return click_share.click_share_drivers(_searches(spark, tables_dir), _clicks(spark, tables_dir))


# --------------------------------------------------------------------------
# Approximate measures


@_job
def approx_daily_visits(spark: SparkSession, tables_dir: str) -> DataFrame:
    from sift.operators.daily import dated_searches
    from sift.operators.sketches import approx_distinct_per_day

    return approx_distinct_per_day(dated_searches(_searches(spark, tables_dir)), "visitid", "visits_estimate")


@_job
def approx_distinct_users(spark: SparkSession, tables_dir: str) -> DataFrame:
    from sift.operators.daily import dated_searches
    from sift.operators.sketches import approx_distinct_per_day

    return approx_distinct_per_day(dated_searches(_searches(spark, tables_dir)), "userid", "users_estimate")


@_job
def approx_response_time_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    from sift.operators.daily import dated_searches
    from sift.operators.sketches import approx_quantiles_per_day

    rows = dated_searches(_searches(spark, tables_dir))
    return approx_quantiles_per_day(rows, "responsetimems", {"p50": 0.5, "p95": 0.95, "p99": 0.99})


@_job
def approx_visit_duration_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    from sift.operators.daily import visit_days
    from sift.operators.sketches import approx_quantiles_per_day

    rows = visit_days(_searches(spark, tables_dir))
    return approx_quantiles_per_day(rows, "duration_ms", {"p50": 0.5, "p95": 0.95})


@_job
def approx_top_keywords(spark: SparkSession, tables_dir: str) -> DataFrame:
    from sift.operators.daily import dated_searches
    from sift.operators.sketches import heavy_hitters

    s = dated_searches(_searches(spark, tables_dir)).select("id", "date")
    kw = _keywords(spark, tables_dir)
    pairs = s.join(kw, s["id"] == kw["searchid"]).select("date", "keyword")
    return heavy_hitters(pairs)


@_job
def visitor_stitching(spark: SparkSession, tables_dir: str) -> DataFrame:
    from sift.operators.graph import stitch_visitors

    return stitch_visitors(_searches(spark, tables_dir))


# --------------------------------------------------------------------------
# Typed loads


@_job
def load_search_events(
    spark: SparkSession, tables_dir: str, run_date: dt.date | None = None, warehouse: str | None = None
) -> DataFrame:
    """Store the typed export by day. With a run date, only the day before it."""
    from sift.sources import loaders

    raw = spark.read.parquet(f"{tables_dir.rstrip('/')}/search_events.parquet")
    return loaders.load_search_events(
        raw,
        _place(spark, warehouse, "search_events"),
        _place(spark, warehouse, "search_events_quarantine"),
        [builds.previous_day(run_date)] if run_date else None,
    )


@_job
def load_click_events(
    spark: SparkSession, tables_dir: str, run_date: dt.date | None = None, warehouse: str | None = None
) -> DataFrame:
    """Store the typed export by day. With a run date, only the day before it."""
    from sift.sources import loaders

    raw = spark.read.parquet(f"{tables_dir.rstrip('/')}/click_events.parquet")
    return loaders.load_click_events(
        raw,
        _place(spark, warehouse, "click_events"),
        _place(spark, warehouse, "click_events_quarantine"),
        [builds.previous_day(run_date)] if run_date else None,
    )


@_job
def load_search_keywords(spark: SparkSession, tables_dir: str, warehouse: str | None = None) -> DataFrame:
    from sift.sources import loaders

    raw = spark.read.parquet(f"{tables_dir.rstrip('/')}/search_keywords.parquet")
    return loaders.load_search_keywords(
        raw, _place(spark, warehouse, "search_keywords"), _place(spark, warehouse, "search_keywords_quarantine")
    )


# --------------------------------------------------------------------------
# Incremental loads


def _sources(spark: SparkSession, tables_dir: str):
    from sift.plans.incremental import Sources

    return Sources(_searches(spark, tables_dir), _clicks(spark, tables_dir), _keywords(spark, tables_dir))


@_job
def refresh_day(
    spark: SparkSession, tables_dir: str, run_date: dt.date | None = None, warehouse: str | None = None
) -> DataFrame:
    """The scheduled daily load into a warehouse folder (a fresh one unless
    given); returns the stored report row of the processed day."""
    from sift.plans.incremental import Warehouse, refresh_day as refresh

    src = _sources(spark, tables_dir)
    run = run_date or default_run_date(src.searches)
    wh = Warehouse(spark, warehouse or new_location(spark, "warehouse"))
    return refresh(wh, src, run, _rules(spark, tables_dir))


@_job
def refresh_day_intended(
    spark: SparkSession, tables_dir: str, run_date: dt.date | None = None, warehouse: str | None = None
) -> DataFrame:
    from sift.plans.incremental import Warehouse, refresh_day_intended as refresh

    src = _sources(spark, tables_dir)
    src.arrivals = _export(spark, tables_dir, "search_arrivals")
    run = run_date or default_run_date(src.searches)
    wh = Warehouse(spark, warehouse or new_location(spark, "warehouse"))
    return refresh(wh, src, run)


@_job
def reload_late_days(
    spark: SparkSession,
    tables_dir: str,
    since: dt.datetime = dt.datetime(2025, 3, 15, tzinfo=dt.timezone.utc),
    warehouse: str | None = None,
) -> DataFrame:
    """Reload the days of searches and clicks that came late since the last reload."""
    from sift.plans.incremental import Warehouse
    from sift.plans.late_days import reload_late_days as reload

    arrivals = (_export(spark, tables_dir, name) for name in ("search_arrivals", "click_arrivals"))
    wh = Warehouse(spark, warehouse or new_location(spark, "warehouse"))
    return reload(wh, _sources(spark, tables_dir), *arrivals, since)


# Days a default backfill reloads, ending at the latest run date.
DEFAULT_BACKFILL_DAYS = 3


@_job
def backfill_days(
    spark: SparkSession,
    tables_dir: str,
    first_run: dt.date | None = None,
    last_run: dt.date | None = None,
    warehouse: str | None = None,
) -> DataFrame:
    """Reload run dates first_run..last_run (by default the last three)."""
    from sift.plans.incremental import Warehouse, backfill_days as backfill

    src = _sources(spark, tables_dir)
    last = last_run or default_run_date(src.searches)
    first = first_run or last - dt.timedelta(days=DEFAULT_BACKFILL_DAYS - 1)
    wh = Warehouse(spark, warehouse or new_location(spark, "warehouse"))
    return builds.newest_first(backfill(wh, src, first, last, _rules(spark, tables_dir)))


def _stored_metrics(spark: SparkSession, tables_dir: str, warehouse: str | None) -> str:
    """The stored metrics table, by date. A new warehouse takes over the exported one."""
    from sift.sinks import overwrite_table, table_exists

    path = _place(spark, warehouse, "stored_daily_metrics")
    if not table_exists(spark, path):
        overwrite_table(read_export(spark, tables_dir, "stored_daily_metrics"), path, "date")
    return path


@_job
def upsert_daily_metrics(spark: SparkSession, tables_dir: str, warehouse: str | None = None) -> DataFrame:
    """Merge a fresh full build of the metrics into the stored table by date."""
    from sift.plans.incremental import upsert_daily_metrics as upsert

    target = _stored_metrics(spark, tables_dir, warehouse)
    sc = _clicked(spark, tables_dir)
    upsert(target, builds.search_metrics(_searches(spark, tables_dir), sc))
    return read_table(spark, target, schemas.DAILY_METRICS)


@_job
def merge_open_days(
    spark: SparkSession, tables_dir: str, run_date: dt.date = dt.date(2025, 3, 6), warehouse: str | None = None
) -> DataFrame:
    """Merge fresh metrics into the stored table, where only days from the one before
    the run date on may change. A new warehouse takes over the exported table first."""
    from sift.sinks import VersionedTables

    name = "stored_daily_metrics"
    root = _place(spark, warehouse, "open_days")
    table = VersionedTables(spark, root, {name: schemas.DAILY_METRICS})
    if not table.exists():
        stored = read_export(spark, tables_dir, name)
        table.publish({name: (stored, [r["date"] for r in stored.select("date").distinct().collect()])})
    fresh = builds.search_metrics(_searches(spark, tables_dir), _clicked(spark, tables_dir))
    table.merge(name, stage(fresh, "metrics"), ["date"], open_from=builds.previous_day(run_date))
    return table.read(name)


# Nightly loads that a new store of best days gets after its first one.
DEFAULT_BEST_DAYS_LOADS = 2


@_job
def best_days_store(spark: SparkSession, tables_dir: str, warehouse: str | None = None) -> DataFrame:
    """Bring the stored best days of all products, sources and browsers up to date:
    the last day's click rows, or all days of a new store."""
    from sift.plans import best_days
    from sift.plans.visits import dates

    store = best_days.best_days_store(spark, _place(spark, warehouse, "best_days"))
    sc = _stored(_clicked(spark, tables_dir), "search_clicks")
    days = sorted(dates(sc), key=str)
    dated = [d for d in days if d is not None]
    if not store.exists():
        nights = dated[-DEFAULT_BEST_DAYS_LOADS:]
        best_days.load_days(store, sc, [d for d in days if d not in nights])
    else:
        nights = dated[-1:]
    for day in nights:
        best_days.load_days(store, sc, [day])
    return store.read("best_days")


@_job
def expire_old_days(
    spark: SparkSession,
    tables_dir: str,
    run_date: dt.date | None = None,
    keep_days: int = 30,
    warehouse: str | None = None,
) -> DataFrame:
    """Drop stored metric days older than keep_days before the run date
    (by default the day after the table's last stored day)."""
    from sift.sinks import expire_days, stored_days

    target = _stored_metrics(spark, tables_dir, warehouse)
    if run_date is None:
        days = stored_days(spark, target)
        if not days:
            return read_table(spark, target, schemas.DAILY_METRICS)
        run_date = days[-1] + dt.timedelta(days=1)
    expire_days(spark, target, schemas.DAILY_METRICS, run_date, keep_days)
    return read_table(spark, target, schemas.DAILY_METRICS)


@_job
def reconcile_stored_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    from sift.plans.incremental import reconcile

    expected = read_export(spark, tables_dir, "stored_daily_metrics")
    sc = _clicked(spark, tables_dir)
    return reconcile(expected, builds.search_metrics(_searches(spark, tables_dir), sc))


# Nightly loads that the summary's default run makes after its first one.
DEFAULT_SUMMARY_LOADS = 2


@_job
def visit_summary_store(
    spark: SparkSession, tables_dir: str, until: dt.datetime | None = None, warehouse: str | None = None
) -> DataFrame:
    """Bring the stored summary of every visit up to date with what has arrived.

    Continues the store in ``warehouse``; a new store is filled up to two days ago
    first and then by nightly loads, like an old one.
    """
    from sift.plans import visits

    searches, arrivals = _searches(spark, tables_dir), _export(spark, tables_dir, "search_arrivals")
    store = visits.visit_store(spark, _place(spark, warehouse, "visit_summary"))
    until = until or visits.last_arrival(searches, arrivals)
    nights = 0 if store.exists() else DEFAULT_SUMMARY_LOADS
    for night in range(nights, -1, -1):
        visits.load_arrivals(store, searches, arrivals, until - dt.timedelta(days=night))
    return store.read(visits.TABLE)


# --------------------------------------------------------------------------
# Streaming


# A batch rebuilds whole days, so it takes as many of the waiting files as fit.
STREAM_BATCH_BYTES = 1 << 30


def _export_stream(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    from sift.streaming import jobs as streaming

    return streaming.file_stream(spark, tables_dir, name, schemas.EXPORTS[name], batch_bytes=STREAM_BATCH_BYTES)


def _stream_folder_run(spark: SparkSession, warehouse: str | None, name: str, start) -> str:
    from sift.streaming import jobs as streaming

    out = _place(spark, warehouse, name)
    query = start(streaming, out, f"{out}-landing", f"{out}-checkpoint")
    query.awaitTermination()
    return out


@_job
def stream_search_clicks(spark: SparkSession, tables_dir: str, warehouse: str | None = None) -> DataFrame:
    """Run the streaming click table over the export files until caught up."""
    from sift.streaming import jobs as streaming

    s = _export_stream(spark, tables_dir, "search_events")
    c = _export_stream(spark, tables_dir, "click_events")
    out = _stream_folder_run(
        spark, warehouse, "stream_search_clicks", lambda m, o, l, k: m.stream_search_clicks(s, c, o, l, k)
    )
    return read_table(spark, out, schemas.SEARCH_CLICKS)


@_job
def stream_daily_engagement(spark: SparkSession, tables_dir: str, warehouse: str | None = None) -> DataFrame:
    from sift.streaming import jobs as streaming

    s = _export_stream(spark, tables_dir, "search_events")
    c = _export_stream(spark, tables_dir, "click_events")
    out = _stream_folder_run(
        spark, warehouse, "stream_daily_engagement", lambda m, o, l, k: m.stream_daily_engagement(s, c, o, l, k)
    )
    return read_table(spark, out, streaming.ENGAGEMENT)


@_job
def stream_keyword_counts(spark: SparkSession, tables_dir: str, warehouse: str | None = None) -> DataFrame:
    from sift.streaming import jobs as streaming

    s = _export_stream(spark, tables_dir, "search_events")
    k = _export_stream(spark, tables_dir, "search_keywords")
    out = _stream_folder_run(
        spark, warehouse, "stream_keyword_counts", lambda m, o, l, c: m.stream_keyword_counts(s, k, o, l, c)
    )
    return read_table(spark, out, streaming.KEYWORD_COUNTS)


@_job
def stream_visit_sequence(spark: SparkSession, tables_dir: str, warehouse: str | None = None) -> DataFrame:
    """Take newly exported searches into the stored sequence of every visit. With the
    same ``warehouse`` the stream resumes where it stopped."""
    from sift.streaming import jobs as streaming, visit_sequence

    root = _place(spark, warehouse, "visit_sequence")
    searches = _export_stream(spark, tables_dir, "search_events")
    visit_sequence.stream_visit_sequence(searches, root, f"{root}_checkpoint").awaitTermination()
    return visit_sequence.sequence_store(spark, root).read("sequence").drop("date")


@_job
def stream_run_log(spark: SparkSession, tables_dir: str, warehouse: str | None = None) -> DataFrame:
    from sift.streaming import jobs as streaming

    inv = _export_stream(spark, tables_dir, "invocation_results")
    sink = _place(spark, warehouse, "stream_run_log")
    query = streaming.stream_run_log(inv, sink, f"{sink}-checkpoint")
    query.awaitTermination()
    return read_table(spark, sink, schemas.RUN_LOG)


# --------------------------------------------------------------------------
# Models


@_job
def click_propensity_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score every search with a click-propensity model fitted on the
    earlier days; one row per search."""
    from sift.plans.models import click_propensity

    sc = _clicked(spark, tables_dir)
    return stage(click_propensity(_searches(spark, tables_dir), sc), "click_propensity")


@_job
def metric_anomaly_detection(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per day and metric: expected value, z-score and anomaly flag."""
    from sift.plans.models import metric_anomalies

    return metric_anomalies(search_metrics(spark, tables_dir))


@_job
def daily_propensity_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per day: searches, clicked searches and the number the propensity
    model expected, split by whether the day was used for fitting."""
    from sift.plans.models import click_propensity, daily_propensity_summary as summary

    scored = stage(click_propensity(_searches(spark, tables_dir), _clicked(spark, tables_dir)), "click_propensity")
    return summary(scored)


@_job
def origin_click_share(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per day and search origin page: searches, clicked searches, share."""
    from sift.plans import analysis

    return analysis.origin_click_share(_searches(spark, tables_dir), _clicks(spark, tables_dir))


@_job
def response_time_by_results(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per day and result-count band: searches and approximate median and
    95th-percentile response time, to relate latency to result volume."""
    from sift.operators.daily import dated_searches
    from sift.operators.sketches import QUANTILE_ACCURACY
    from sift.plans.analysis import result_band

    rows = dated_searches(_searches(spark, tables_dir)).where(F.col("responsetimems").isNotNull())
    banded = rows.withColumn("results_band", result_band())
    q = F.percentile_approx("responsetimems", [0.5, 0.95], QUANTILE_ACCURACY)
    agg = banded.groupBy("date", "results_band").agg(F.count(F.lit(1)).alias("searches"), q.alias("_q"))
    return agg.select(
        "date",
        "results_band",
        "searches",
        F.col("_q")[0].cast("bigint").alias("p50"),
        F.col("_q")[1].cast("bigint").alias("p95"),
    )
