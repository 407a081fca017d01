"""Analyses, storage jobs and logs against their reference SQL."""

from __future__ import annotations

import pytest

from sift import jobs
from sift.operators import runlog_sql as logs
from sift.plans import analysis_sql as ref
from tests.compare import assert_same

CASES = {
    "visit_durations": (jobs.visit_durations, ref.VISIT_DURATIONS_SQL),
    "zero_click_searches": (jobs.zero_click_searches, ref.ZERO_CLICK_SEARCHES_SQL),
    "orphan_clicks": (jobs.orphan_clicks, ref.ORPHAN_CLICKS_SQL),
    "late_clicks": (jobs.late_clicks, ref.LATE_CLICKS_SQL),
    "dimension_click_share": (jobs.dimension_click_share, ref.DIMENSION_CLICK_SHARE_SQL),
    "keyword_click_share": (jobs.keyword_click_share, ref.KEYWORD_CLICK_SHARE_SQL),
    "weekly_search_metrics": (jobs.weekly_search_metrics, ref.WEEKLY_SEARCH_METRICS_SQL),
    "user_activity": (jobs.user_activity, ref.USER_ACTIVITY_SQL),
    "hourly_search_volume": (jobs.hourly_search_volume, ref.HOURLY_SEARCH_VOLUME_SQL),
    "heavy_visits": (jobs.heavy_visits, ref.HEAVY_VISITS_SQL),
    "click_rank_distribution": (jobs.click_rank_distribution, ref.CLICK_RANK_DISTRIBUTION_SQL),
    "unique_violations": (jobs.unique_violations, ref.UNIQUE_VIOLATIONS_SQL),
    "metric_drift_check": (jobs.metric_drift_check, ref.METRIC_DRIFT_CHECK_SQL),
    "metric_drift_check_intended": (jobs.metric_drift_check_intended, ref.METRIC_DRIFT_CHECK_INTENDED_SQL),
    "reconcile_stored_metrics": (jobs.reconcile_stored_metrics, ref.RECONCILE_STORED_METRICS_SQL),
    "upsert_daily_metrics": (jobs.upsert_daily_metrics, ref.UPSERT_DAILY_METRICS_SQL),
    "expire_old_days": (jobs.expire_old_days, ref.EXPIRE_OLD_DAYS_SQL),
    "load_search_events": (jobs.load_search_events, ref.LOAD_SEARCH_EVENTS_SQL),
    "load_click_events": (jobs.load_click_events, ref.LOAD_CLICK_EVENTS_SQL),
    "load_search_keywords": (jobs.load_search_keywords, ref.LOAD_SEARCH_KEYWORDS_SQL),
    "stream_daily_engagement": (jobs.stream_daily_engagement, ref.STREAM_DAILY_ENGAGEMENT_SQL),
    "stream_keyword_counts": (jobs.stream_keyword_counts, ref.STREAM_KEYWORD_COUNTS_SQL),
    "run_log": (jobs.run_log, logs.RUN_LOG_SQL),
    "check_log": (jobs.check_log, logs.CHECK_LOG_SQL),
    "split_logs": (jobs.split_logs, logs.SPLIT_LOGS_SQL),
    "merge_check_log": (jobs.merge_check_log, logs.MERGE_CHECK_LOG_SQL),
    "model_run_trend": (jobs.model_run_trend, logs.MODEL_RUN_TREND_SQL),
    "failing_tests": (jobs.failing_tests, logs.FAILING_TESTS_SQL),
    "stream_run_log": (jobs.stream_run_log, logs.RUN_LOG_SQL),
    "visitor_stitching": (jobs.visitor_stitching, ref.VISITOR_STITCHING_SQL),
    "custom_data_pairs": (jobs.custom_data_pairs, ref.CUSTOM_DATA_PAIRS_SQL),
    "origin_click_share": (jobs.origin_click_share, ref.ORIGIN_CLICK_SHARE_SQL),
}


@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_reference_on_odd_rows(spark, tables_odd, name):
    job, sql = CASES[name]
    assert_same(job(spark, tables_odd), tables_odd, sql)
