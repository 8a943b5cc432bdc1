import pytest

from tansaku.operators import monitoring, ranker_data
from tests.compare import assert_same


@pytest.mark.parametrize("job,sql", [
    (ranker_data.ranker_feature_frame_job, ranker_data.RANKER_FEATURE_FRAME_SQL),
    (ranker_data.ranker_training_set_job, ranker_data.RANKER_TRAINING_SET_SQL),
    (ranker_data.request_group_sizes_job, ranker_data.REQUEST_GROUP_SIZES_SQL),
    (ranker_data.ranker_group_split_job, ranker_data.RANKER_GROUP_SPLIT_SQL),
    (monitoring.feature_skew_job, monitoring.FEATURE_SKEW_SQL),
    (monitoring.skew_report_job, monitoring.SKEW_REPORT_SQL),
    (monitoring.volume_sentinel_job, monitoring.VOLUME_SENTINEL_SQL),
    (monitoring.similarity_sentinel_job, monitoring.SIMILARITY_SENTINEL_SQL),
    (monitoring.monitoring_validation_job, monitoring.MONITORING_VALIDATION_SQL),
    (monitoring.output_drift_job, monitoring.OUTPUT_DRIFT_SQL),
    (monitoring.quality_violations_job, monitoring.QUALITY_VIOLATIONS_SQL),
    (monitoring.feature_freshness_job, monitoring.FEATURE_FRESHNESS_SQL),
    (monitoring.rank_diff_daily_job, monitoring.RANK_DIFF_DAILY_SQL),
    (monitoring.retrain_decision_job, monitoring.RETRAIN_DECISION_SQL),
    (monitoring.metric_gate_job, monitoring.METRIC_GATE_SQL),
    (monitoring.search_volume_job, monitoring.SEARCH_VOLUME_SQL),
    (monitoring.lane_contribution_job, monitoring.LANE_CONTRIBUTION_SQL),
])
def test_against_reference_sql(spark, root, duck, job, sql):
    assert_same(job(spark, root), duck, sql)


def _scored(spark, groups):
    rows = []
    for rid, labels in groups.items():
        n = len(labels)
        for i, lab in enumerate(labels):
            rows.append((rid, f"p{i}", float(n - i), i + 1, lab))
    return spark.createDataFrame(rows, "request_id string, property_id string, score double, "
                                       "lexical_rank bigint, label bigint")


def test_top_scan_jobs_window_and_order(spark):
    from pyspark.sql import functions as F
    from tansaku.operators.catalog import top_scan_jobs
    # Made-up job history: one job outside the window, a NULL size, a tie.
    rows = [("j1", "a@x", "2026-11-30 10:00:00", 5_000_000_000, "q1"),
            ("j2", "b@x", "2026-11-20 10:00:00", 9_000_000_000, "q2"),
            ("j3", "a@x", "2026-11-29 10:00:00", None, "q3"),
            ("j4", "c@x", "2026-11-28 10:00:00", 5_000_000_000, "q4"),
            ("j5", "c@x", "2026-11-27 10:00:00", 7_500_000_000, "q5")]
    jobs = spark.createDataFrame(rows, "job_id string, user_email string, creation_time string, "
                                       "total_bytes_processed bigint, query string").withColumn(
        "creation_time", F.col("creation_time").cast("timestamp"))
    out = top_scan_jobs(jobs, "2026-12-01T00:00:00Z", n=3).collect()
    assert [(r["position"], r["job_id"], r["gb_processed"]) for r in out] == [
        (1, "j5", 7.5), (2, "j1", 5.0), (3, "j4", 5.0)]
