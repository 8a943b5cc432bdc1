from datetime import date

import pytest

from tansaku.operators import catalog, features, log_checks
from tansaku.operators.listings import clean_listings
from tansaku.sources.storage import table_store
from tansaku.sources.tables import read_table
from tests.compare import assert_same, rows_of_spark
from tests.conftest import data_root, duck_for


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", [
    (log_checks.log_reconciliation_job, log_checks.LOG_RECONCILIATION_SQL),
    (log_checks.serving_feature_audit_job, log_checks.SERVING_FEATURE_AUDIT_SQL)])
def test_against_reference_sql(spark, folder, job, sql):
    root = data_root(folder)
    assert_same(job(spark, root), duck_for(root), sql)


def test_backfilled_days_equal_daily_builds(spark, small_root):
    clean = clean_listings(read_table(spark, small_root, "listings"))
    logs, feedback = (read_table(spark, small_root, name) for name in ("search_logs", "feedback_events"))
    days = [date(2026, 10, 5), date(2026, 11, 30)]
    found = rows_of_spark(features.features_backfill(clean, logs, feedback, days))[1]
    want = [row for d in days for row in rows_of_spark(features.features_daily(clean, logs, feedback, f"{d} 00:00:00"))[1]]
    assert sorted(found, key=str) == sorted(want, key=str)


def test_missing_days_and_rerun(spark, small_root):
    snapshots = read_table(spark, small_root, "listing_snapshots")
    gaps = features.missing_days(snapshots)
    built = features.feature_backfill_job(spark, small_root)
    assert {r[0] for r in built.select("event_date").distinct().collect()} == set(gaps)
    assert features.missing_days(snapshots.select("event_date").union(built.select("event_date"))) == []


def test_backfill_completes_the_refreshed_table(spark, root):
    today = rows_of_spark(features.features_daily_job(spark, root))[1]
    gaps = features.missing_days(read_table(spark, root, "listing_snapshots"))
    built = rows_of_spark(features.feature_backfill_job(spark, root))[1]
    assert gaps and built
    assert features.feature_backfill_job(spark, root).count() == 0
    table = spark.read.parquet(f"{table_store(spark, root, 'features')}/listing_snapshots").select(*features.SNAPSHOT_COLUMNS)
    assert sorted(rows_of_spark(table)[1], key=str) == sorted(today + built, key=str)


def test_catalog_preview(spark, small_root):
    rows = catalog.data_catalog_preview_job(spark, small_root).collect()
    for name in ("listings", "listing_snapshots", "search_logs", "feedback_events"):
        own = sorted((r for r in rows if r["table_name"] == name), key=lambda r: r["position"])
        assert [r["position"] for r in own] == list(range(1, 13))
        assert all((r["ts"] is None) == name.startswith("listing") for r in own)
    assert all(r["result_count"] is None for r in rows if r["table_name"] != "search_logs")


def test_scan_costs_come_largest_first(spark, small_root):
    rows = sorted(catalog.scan_cost_report_job(spark, small_root).collect(), key=lambda r: r["position"])
    sizes = [r["gb_processed"] or 0 for r in rows]
    assert sizes and sizes == sorted(sizes, reverse=True)
