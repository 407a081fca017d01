"""Reference SQL for the audit-log jobs (DuckDB, over ``invocation_results``).
Tests compare the Spark jobs with these."""

from __future__ import annotations

_RESULTS = """results AS (
  SELECT i.invocation_id, i.generated_at, i.args.which AS which, i.args.select[1] AS model, p AS position,
         i.results[p] AS r
  FROM invocation_results i, range(1, len(i.results) + 1) t(p)
  WHERE i.args.which IN ('run', 'test')),
rows AS (
  SELECT *, TRY_CAST(split_part(r.timing[2].completed_at, 'T', 1) AS DATE) AS date,
    str_split(r.node.unique_id, '.')[3] AS name, r.status AS status, r.message AS message,
    r.execution_time AS execution_time,
    CAST(CASE WHEN r.status = 'pass' OR r.adapter_response.rows_affected IS NULL THEN 0
              ELSE r.adapter_response.rows_affected END AS BIGINT) AS rows_affected,
    r.failures AS number_of_failures
  FROM results)"""

# One row per model result of a run command.
RUN_LOG_SQL = f"""WITH {_RESULTS}
SELECT date, model, name AS run_id, status, message, execution_time, rows_affected FROM rows WHERE which = 'run'"""

# One row per test result of a test command.
CHECK_LOG_SQL = f"""WITH {_RESULTS}
SELECT date, model, name AS test_name, status, message, execution_time, rows_affected, number_of_failures
FROM rows WHERE which = 'test'"""

# Both logs tagged by kind.
SPLIT_LOGS_SQL = f"""WITH {_RESULTS}
SELECT which AS log, date, model, name, status, message, execution_time, rows_affected,
  CASE WHEN which = 'test' THEN number_of_failures END AS number_of_failures
FROM rows"""

# The latest test result per (date, model, test name).
MERGE_CHECK_LOG_SQL = f"""WITH {_RESULTS},
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY date, model, name
                               ORDER BY generated_at DESC, invocation_id DESC, position DESC) AS k
  FROM rows WHERE which = 'test')
SELECT date, model, name AS test_name, status, message, execution_time, rows_affected, number_of_failures
FROM ranked WHERE k = 1"""

# Runs, errors, time and rows per day and model run.
MODEL_RUN_TREND_SQL = f"""WITH {_RESULTS}
SELECT date, name AS run_id, CAST(count(*) AS BIGINT) AS runs,
  CAST(count(*) FILTER (WHERE status = 'error') AS BIGINT) AS errors,
  CAST(sum(CAST(execution_time AS DECIMAL(38,12))) AS DOUBLE) AS total_execution_time, CAST(sum(rows_affected) AS BIGINT) AS total_rows_affected
FROM rows WHERE which = 'run' GROUP BY date, name"""

# Failing tests: days failing, last failure and total failures.
FAILING_TESTS_SQL = f"""WITH {_RESULTS}
SELECT name AS test_name, CAST(count(DISTINCT date) AS BIGINT) AS failing_days, max(date) AS last_failure,
  CAST(coalesce(sum(number_of_failures), 0) AS BIGINT) AS total_failures
FROM rows WHERE which = 'test' AND status IN ('fail', 'error') GROUP BY name"""
