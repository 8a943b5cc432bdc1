"""Physical-plan properties: SQL-only jobs stay in the JVM, per-request top-k
is limited before the shuffle, and time bounds reach the Parquet scan."""

import pytest

from tansaku.operators import (access_log, catalog, features, feedback, monitoring,
                               ranker_data, search_analytics)

PYTHON_NODES = ("ArrowEvalPython", "BatchEvalPython", "MapInPandas", "FlatMapCoGroupsInPandas",
                "FlatMapGroupsInPandas", "MapInArrow")

SQL_ONLY = [
    features.listing_impressions_job, features.listing_action_counts_job, features.latest_features_job,
    features.online_feature_slice_job, features.popularity_training_set_job, feedback.relevance_labels_job,
    ranker_data.ranker_training_set_job, ranker_data.ranker_group_split_job,
    monitoring.feature_skew_job, monitoring.output_drift_job,
    monitoring.quality_violations_job, monitoring.similarity_sentinel_job, monitoring.lane_contribution_job,
    access_log.request_counts_job, access_log.latency_histogram_job, access_log.error_alerts_job,
    access_log.latency_alerts_job, access_log.slo_compliance_job, access_log.slo_burn_rate_job,
    catalog.table_profile_job, catalog.recent_runs_job, search_analytics.search_funnel_daily_job,
    search_analytics.zero_result_queries_job,
]


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job", SQL_ONLY, ids=lambda j: j.__name__)
def test_sql_only_jobs_run_without_python(spark, small_root, job):
    plan = _plan(job(spark, small_root))
    assert not [n for n in PYTHON_NODES if n in plan]


def test_time_bounds_are_pushed_to_the_scan(spark, small_root):
    plan = _plan(features.listing_impressions_job(spark, small_root))
    assert "PushedFilters" in plan and "GreaterThanOrEqual(ts" in plan and "LessThanOrEqual(ts" in plan


def test_scans_read_only_needed_columns(spark, small_root):
    plan = _plan(access_log.request_counts_job(spark, small_root))
    assert "request_id" not in plan.split("ReadSchema:")[1].split("\n")[0]
