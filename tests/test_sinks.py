import datetime as dt
from pyspark.sql import types as T

from tansaku.operators.features import refresh_daily_features
from tansaku.operators.listings import clean_listings
from tansaku.sources.tables import read_table


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_daily_refresh_rerun_leaves_table_unchanged(spark, root, scratch_dir):
    clean = clean_listings(read_table(spark, root, "listings"))
    logs, fb = read_table(spark, root, "search_logs"), read_table(spark, root, "feedback_events")
    snap, report = f"{scratch_dir}/snap", f"{scratch_dir}/snap_report"
    first = _rows(refresh_daily_features(clean, logs, fb, snap, report))
    table_once = _rows(spark.read.parquet(snap))
    second = _rows(refresh_daily_features(clean, logs, fb, snap, report))
    assert first == second
    assert _rows(spark.read.parquet(snap)) == table_once
    assert set(r["check"] for r in spark.read.parquet(report).collect()) <= {"quality_violations",
                                                                            "feature_freshness"}
