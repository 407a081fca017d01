"""Audit logs from the batch tool's invocation records.

Each invocation record carries the command (``args.which``), the selected
models and a list of results. One explode turns them into one row per
result; the run log keeps model runs and the check log keeps test runs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sift.functions.columns import first_of_array, normalize_rows_affected

RUN_COLUMNS = ["date", "model", "run_id", "status", "message", "execution_time", "rows_affected"]
CHECK_COLUMNS = [
    "date",
    "model",
    "test_name",
    "status",
    "message",
    "execution_time",
    "rows_affected",
    "number_of_failures",
]


def result_rows(invocations: DataFrame, commands: list[str]) -> DataFrame:
    """One row per result of the invocations of the given commands, with the
    fields both logs need, the command, and the result's position."""
    picked = invocations.where(F.col("args.which").isin(commands))
    exploded = picked.select(
        "invocation_id",
        "generated_at",
        F.col("args.which").alias("which"),
        F.col("args.select").alias("_select"),
        F.posexplode("results").alias("position", "_r"),
    )
    completed = F.get(F.col("_r.timing"), 1)["completed_at"]
    return exploded.select(
        "invocation_id",
        "generated_at",
        "which",
        "position",
        F.try_to_date(F.substring_index(completed, "T", 1)).alias("date"),
        first_of_array(F.col("_select")).alias("model"),
        F.get(F.split(F.col("_r.node.unique_id"), r"\."), 2).alias("name"),
        F.col("_r.status").alias("status"),
        F.col("_r.message").alias("message"),
        F.col("_r.execution_time").alias("execution_time"),
        normalize_rows_affected(F.col("_r.adapter_response.rows_affected"), F.col("_r.status")).alias(
            "rows_affected"
        ),
        F.col("_r.failures").alias("number_of_failures"),
    )


def run_log(invocations: DataFrame) -> DataFrame:
    """Run-log rows: one per model result of a ``run`` command."""
    rows = result_rows(invocations, ["run"])
    return rows.select(*[F.col("name").alias("run_id") if c == "run_id" else c for c in RUN_COLUMNS])


def check_log(invocations: DataFrame) -> DataFrame:
    """Check-log rows: one per test result of a ``test`` command."""
    rows = result_rows(invocations, ["test"])
    return rows.select(*[F.col("name").alias("test_name") if c == "test_name" else c for c in CHECK_COLUMNS])


def split_logs(invocations: DataFrame) -> DataFrame:
    """Both logs from one pass: ``log`` says which one a row belongs to.
    Run rows carry no failure count."""
    rows = result_rows(invocations, ["run", "test"])
    return rows.select(
        F.col("which").alias("log"),
        "date",
        "model",
        "name",
        "status",
        "message",
        "execution_time",
        "rows_affected",
        F.when(F.col("which") == "test", F.col("number_of_failures")).cast("bigint").alias(
            "number_of_failures"
        ),
    )


def latest_checks(invocations: DataFrame) -> DataFrame:
    """One check-log row per (date, model, test_name): the latest result by
    generation time, then invocation id, then position in the results.

    A max over a struct is an ordinary aggregate, so Spark combines it
    before the shuffle and a busy key never gathers in one task.
    """
    rows = result_rows(invocations, ["test"]).withColumnRenamed("name", "test_name")
    payload = [c for c in CHECK_COLUMNS if c not in ("date", "model", "test_name")]
    best = rows.groupBy("date", "model", "test_name").agg(
        F.max(F.struct("generated_at", "invocation_id", "position", *payload)).alias("_best")
    )
    return best.select("date", "model", "test_name", *[F.col(f"_best.{c}").alias(c) for c in payload])


def model_run_trend(runs: DataFrame) -> DataFrame:
    """Per (date, run_id) of the run log: runs, errors, total execution time
    and rows affected."""
    return runs.groupBy("date", "run_id").agg(
        F.count(F.lit(1)).alias("runs"),
        F.count_if(F.col("status") == "error").alias("errors"),
        # Summed exactly, so the total does not depend on the order rows meet.
        F.sum(F.col("execution_time").cast("decimal(38,12)")).cast("double").alias("total_execution_time"),
        F.sum("rows_affected").cast("bigint").alias("total_rows_affected"),
    )


def failing_tests(checks: DataFrame) -> DataFrame:
    """Per test of the check log: days failing, last failure and failures."""
    failed = checks.where(F.col("status").isin("fail", "error"))
    return failed.groupBy("test_name").agg(
        F.count_distinct("date").alias("failing_days"),
        F.max("date").alias("last_failure"),
        F.coalesce(F.sum("number_of_failures"), F.lit(0)).cast("bigint").alias("total_failures"),
    )
