"""Column expressions shared by the jobs: UTC calendar fields, epoch
milliseconds and exact half-up decimal ratios."""

from sift.functions.columns import (
    METRIC_TYPE,
    epoch_millis,
    exact_mean,
    first_of_array,
    half_up_quotient,
    half_up_quotient_sql,
    metric_sql,
    millionths_to_metric,
    normalize_rows_affected,
    percent_of,
    ratio,
    ratio_sql,
    sorted_values,
    utc_date,
    utc_hour,
    week_start,
)

__all__ = [
    "METRIC_TYPE",
    "epoch_millis",
    "exact_mean",
    "first_of_array",
    "half_up_quotient",
    "half_up_quotient_sql",
    "metric_sql",
    "millionths_to_metric",
    "normalize_rows_affected",
    "percent_of",
    "ratio",
    "ratio_sql",
    "sorted_values",
    "utc_date",
    "utc_hour",
    "week_start",
]
