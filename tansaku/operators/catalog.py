"""Catalogue reports: table profiles, run history and newest-row previews.

Previews are global top-n queries (``orderBy().limit(n)``), which Spark runs as
``TakeOrderedAndProject``: each task keeps its own n best rows and only those
reach the final merge, so n bounds the data moved, not the table size.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tansaku.operators.features import latest_features
from tansaku.operators.listings import clean_listings
from tansaku.sources.sinks import conform
from tansaku.sources.tables import RANKER_FEATURES, read_table

CATALOG_SCHEMA = T.StructType([T.StructField(name, kind()) for name, kind in {
    "property_id": T.StringType, "event_date": T.DateType, "title": T.StringType, "city": T.StringType,
    "ward": T.StringType, "layout": T.StringType, "rent": T.LongType, "walk_min": T.LongType, "age_years": T.LongType,
    "area_m2": T.DoubleType, "pet_ok": T.BooleanType, "ctr": T.DoubleType, "fav_rate": T.DoubleType,
    "inquiry_rate": T.DoubleType, "request_id": T.StringType, "ts": T.TimestampType, "query": T.StringType,
    "top_k": T.LongType, "result_count": T.LongType, "action": T.StringType}.items()])

# Marker column per profiled table.
PROFILE_MARKERS = [
    ("listings", "updated_at"), ("listing_vectors", "generated_at"), ("listing_snapshots", "event_date"),
    ("search_logs", "ts"), ("ranking_log", "ts"), ("feedback_events", "ts"), ("training_runs", "finished_at"),
]


def _numbered(df: DataFrame, order, n: int) -> DataFrame:
    """The first n rows in ``order`` with a 1-based position (n bounds the window)."""
    top = df.orderBy(*order).limit(n)
    return top.withColumn("position", F.row_number().over(Window.orderBy(*order)).cast("bigint"))


def table_profile(tables: dict[str, DataFrame]) -> DataFrame:
    """Row count and newest non-NULL time marker per table (one aggregate each)."""
    parts = []
    for name, marker in PROFILE_MARKERS:
        df = tables[name]
        m = F.col(marker)
        if name == "listing_snapshots":
            m = F.col(marker).cast("timestamp")
        parts.append(df.agg(F.count(F.lit(1)).alias("row_count"), F.max(m).alias("latest_marker"))
                     .select(F.lit(name).alias("table_name"), "row_count", "latest_marker"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def recent_runs(runs: DataFrame, n: int = 5) -> DataFrame:
    order = [F.col("finished_at").desc_nulls_last(), F.col("run_id").desc()]
    return _numbered(runs, order, n).select(
        "position", "run_id", "finished_at", F.col("metrics.ndcg_at_10").alias("ndcg_at_10"),
        F.col("metrics.map").alias("map"), F.col("metrics.recall_at_20").alias("recall_at_20"), "model_path")


def latest_model(runs: DataFrame) -> DataFrame:
    """The newest finished run, whose model serving should load."""
    return (runs.where(F.col("finished_at").isNotNull())
            .orderBy(F.col("finished_at").desc(), F.col("run_id").desc()).limit(1)
            .select("run_id", "finished_at", "model_path"))


def table_preview(log: DataFrame, n: int = 12) -> DataFrame:
    """Newest ranking-log rows with the feature struct flattened."""
    n = max(1, min(500, int(n)))
    order = [F.col("ts").desc(), F.col("request_id").asc(), F.col("property_id").asc(),
             F.col("final_rank").asc()]
    return _numbered(log, order, n).select(
        "position", "request_id", "ts", "property_id", "lexical_rank", "semantic_rank", "rrf_rank",
        "final_rank", "score", "me5_score", "model_path",
        *[F.col("features").getField(f).alias(f"feature_{f}") for f in RANKER_FEATURES])


def embedding_preview(vectors: DataFrame, n: int = 12, head: int = 3) -> DataFrame:
    """Newest stored vectors with their length and first elements."""
    order = [F.col("generated_at").desc(), F.col("property_id").asc()]
    return _numbered(vectors, order, n).select(
        "position", "property_id", "model_name", "generated_at",
        F.when(F.col("embedding").isNotNull(), F.size("embedding")).cast("bigint").alias("dim"),
        F.slice("embedding", 1, head).alias("head"))


def data_catalog_preview(clean: DataFrame, latest: DataFrame, search_logs: DataFrame, feedback: DataFrame,
                         n: int = 12) -> DataFrame:
    """The first listings and latest features by id and the newest searches and feedback, in one table.

    A row fills the columns that its own table has; ties go by all columns.
    """
    searches = search_logs.withColumn(
        "result_count", F.when(F.col("result_property_ids").isNotNull(), F.size("result_property_ids")))
    parts = [("listings", clean, F.col("property_id").asc()), ("listing_snapshots", latest, F.col("property_id").asc()),
             ("search_logs", searches, F.col("ts").desc()), ("feedback_events", feedback, F.col("ts").desc())]
    out = None
    for name, table, first in parts:
        rows = conform(table, CATALOG_SCHEMA)
        top = _numbered(rows, [first, *[F.col(c).asc_nulls_first() for c in rows.columns]], n).select(
            F.lit(name).alias("table_name"), "position", *rows.columns)
        out = top if out is None else out.unionByName(top)
    return out


def top_scan_jobs(jobs: DataFrame, as_of=None, n: int = 20, days: int = 7) -> DataFrame:
    """Jobs created in the ``days`` before ``as_of``, largest bytes scanned
    first, in units of 10^9 bytes.

    ``jobs`` is a job-history table with job_id, user_email, creation_time,
    total_bytes_processed and query, as warehouses expose it.
    """
    from datetime import timedelta

    from tansaku.functions.timeutil import parse_as_of
    from tansaku.sources.tables import time_bound
    end = parse_as_of(as_of)
    recent = jobs.where(time_bound("creation_time", end - timedelta(days=days), end))
    order = [F.col("total_bytes_processed").desc_nulls_last(), F.col("job_id").asc()]
    return _numbered(recent, order, n).select(
        "position", "job_id", "user_email", "creation_time",
        F.round(F.col("total_bytes_processed") / F.lit(1e9), 3).alias("gb_processed"), "query")


def table_profile_job(spark: SparkSession, root: str) -> DataFrame:
    return table_profile({name: read_table(spark, root, name, [marker]) for name, marker in PROFILE_MARKERS})


def recent_runs_job(spark: SparkSession, root: str) -> DataFrame:
    return recent_runs(read_table(spark, root, "training_runs"))


def latest_model_job(spark: SparkSession, root: str) -> DataFrame:
    return latest_model(read_table(spark, root, "training_runs"))


def table_preview_job(spark: SparkSession, root: str) -> DataFrame:
    return table_preview(read_table(spark, root, "ranking_log"))


def embedding_preview_job(spark: SparkSession, root: str) -> DataFrame:
    return embedding_preview(read_table(spark, root, "listing_vectors"))


def data_catalog_preview_job(spark: SparkSession, root: str) -> DataFrame:
    return data_catalog_preview(
        clean_listings(read_table(spark, root, "listings")), latest_features(read_table(spark, root, "listing_snapshots")),
        read_table(spark, root, "search_logs"), read_table(spark, root, "feedback_events"))


def scan_cost_report_job(spark: SparkSession, root: str) -> DataFrame:
    return top_scan_jobs(read_table(spark, root, "scan_jobs"))


TABLE_PROFILE_SQL =" UNION ALL ".join(
    f"SELECT '{name}' AS table_name, count(*) AS row_count, "
    f"max(CAST({marker} AS TIMESTAMPTZ)) AS latest_marker FROM {name}"
    for name, marker in PROFILE_MARKERS)

RECENT_RUNS_SQL = """
SELECT CAST(row_number() OVER (ORDER BY finished_at DESC NULLS LAST, run_id DESC) AS BIGINT) AS position,
  run_id, finished_at, metrics.ndcg_at_10 AS ndcg_at_10, metrics.map AS map,
  metrics.recall_at_20 AS recall_at_20, model_path
FROM training_runs ORDER BY finished_at DESC NULLS LAST, run_id DESC LIMIT 5
"""

LATEST_MODEL_SQL = """
SELECT run_id, finished_at, model_path FROM training_runs WHERE finished_at IS NOT NULL
ORDER BY finished_at DESC, run_id DESC LIMIT 1
"""

TABLE_PREVIEW_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY ts DESC, request_id, property_id, final_rank) AS BIGINT) AS position,
  request_id, ts, property_id, lexical_rank, semantic_rank, rrf_rank, final_rank, score, me5_score, model_path,
  {", ".join(f"features.{f} AS feature_{f}" for f in RANKER_FEATURES)}
FROM ranking_log ORDER BY ts DESC, request_id, property_id, final_rank LIMIT 12
"""

EMBEDDING_PREVIEW_SQL = """
SELECT CAST(row_number() OVER (ORDER BY generated_at DESC, property_id) AS BIGINT) AS position,
  property_id, model_name, generated_at, CAST(len(embedding) AS BIGINT) AS dim, embedding[1:3] AS head
FROM listing_vectors ORDER BY generated_at DESC, property_id LIMIT 12
"""
