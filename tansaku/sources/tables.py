"""Typed scans of the catalogue, log and model tables.

Every table is one Parquet dataset ``<root>/<name>.parquet``.  Scans name the
columns they need so Catalyst prunes the read schema, and time bounds are
written as literal predicates so they reach the Parquet reader as pushed
filters.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tansaku.functions.timeutil import ts_lit
from tansaku.session import configure

FILTERS_TYPE = T.StructType([
    T.StructField("max_rent", T.LongType()),
    T.StructField("layout", T.StringType()),
    T.StructField("max_walk_min", T.LongType()),
    T.StructField("pet_ok", T.BooleanType()),
    T.StructField("max_age", T.LongType()),
])

# The ten ranker features, in the one order shared by training, scoring,
# logging and monitoring.  The first seven describe the listing, the last three
# the query.
RANKER_FEATURES = [
    "rent", "walk_min", "age_years", "area_m2", "ctr", "fav_rate", "inquiry_rate",
    "me5_score", "lexical_rank", "semantic_rank",
]
LISTING_FEATURES = RANKER_FEATURES[:7]

FEATURES_TYPE = T.StructType([T.StructField(n, T.DoubleType()) for n in RANKER_FEATURES])

LISTINGS_SCHEMA = T.StructType([
    T.StructField("property_id", T.StringType()),
    T.StructField("title", T.StringType()),
    T.StructField("description", T.StringType()),
    T.StructField("city", T.StringType()),
    T.StructField("ward", T.StringType()),
    T.StructField("rent", T.LongType()),
    T.StructField("management_fee", T.LongType()),
    T.StructField("layout", T.StringType()),
    T.StructField("area_m2", T.DoubleType()),
    T.StructField("age_years", T.LongType()),
    T.StructField("walk_min", T.LongType()),
    T.StructField("pet_ok", T.BooleanType()),
    T.StructField("created_at", T.TimestampType()),
    T.StructField("updated_at", T.TimestampType()),
])

RANKING_LOG_SCHEMA = T.StructType([
    T.StructField("request_id", T.StringType()),
    T.StructField("ts", T.TimestampType()),
    T.StructField("property_id", T.StringType()),
    T.StructField("schema_version", T.LongType()),
    T.StructField("lexical_rank", T.LongType()),
    T.StructField("semantic_rank", T.LongType()),
    T.StructField("rrf_rank", T.LongType()),
    T.StructField("final_rank", T.LongType()),
    T.StructField("score", T.DoubleType()),
    T.StructField("me5_score", T.DoubleType()),
    T.StructField("features", FEATURES_TYPE),
    T.StructField("model_path", T.StringType()),
])

FEEDBACK_SCHEMA = T.StructType([
    T.StructField("request_id", T.StringType()),
    T.StructField("property_id", T.StringType()),
    T.StructField("action", T.StringType()),
    T.StructField("ts", T.TimestampType()),
])

SEARCH_LOG_SCHEMA = T.StructType([
    T.StructField("request_id", T.StringType()),
    T.StructField("ts", T.TimestampType()),
    T.StructField("query", T.StringType()),
    T.StructField("filters", FILTERS_TYPE),
    T.StructField("top_k", T.LongType()),
    T.StructField("result_property_ids", T.ArrayType(T.StringType())),
    T.StructField("model_path", T.StringType()),
    T.StructField("latency_ms", T.DoubleType()),
])

HOUSING_INPUTS = ["MedInc", "HouseAge", "AveRooms", "AveBedrms", "Population",
                  "AveOccup", "Latitude", "Longitude"]
HOUSING_SCHEMA = T.StructType(
    [T.StructField("house_id", T.LongType())]
    + [T.StructField(c, T.DoubleType()) for c in HOUSING_INPUTS + ["Price"]]
)

TABLE_NAMES = [
    "listings", "listing_vectors", "listing_snapshots", "search_requests", "search_logs",
    "ranking_log", "feedback_events", "bus_messages", "training_runs", "access_log",
    "housing", "eval_files", "scan_jobs",
]


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str,
               columns: Sequence[str] | None = None) -> DataFrame:
    """Scan one table, optionally projecting columns (nested names allowed)."""
    configure(spark)
    df = spark.read.parquet(table_path(root, name))
    if columns:
        df = df.select(*columns)
    return df


def time_bound(col: str | Column, since: datetime | None = None, until: datetime | None = None,
               since_inclusive: bool = True, until_inclusive: bool = True) -> Column:
    """A literal time-range predicate, pushed down to the scan."""
    c = F.col(col) if isinstance(col, str) else col
    cond = F.lit(True)
    if since is not None:
        cond = cond & ((c >= ts_lit(since)) if since_inclusive else (c > ts_lit(since)))
    if until is not None:
        cond = cond & ((c <= ts_lit(until)) if until_inclusive else (c < ts_lit(until)))
    return cond


def scan_table(spark: SparkSession, root: str, name: str, columns: Sequence[str] | None = None,
               time_col: str | None = None, since: datetime | None = None,
               until: datetime | None = None) -> DataFrame:
    """Typed scan with projection and an inclusive time bound on ``time_col``."""
    df = spark.read.parquet(table_path(root, name))
    if time_col is not None and (since is not None or until is not None):
        df = df.where(time_bound(time_col, since, until))
    if columns:
        df = df.select(*columns)
    configure(spark)
    return df
