"""Ranker training data: feature frames, labelled training rows, groups, splits."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tansaku.functions.timeutil import parse_as_of
from tansaku.operators.feedback import GAIN_SQL, relevance_labels
from tansaku.sources.tables import LISTING_FEATURES, RANKER_FEATURES, read_table, time_bound

TRAINING_DAYS = 90
TRAIN_RATIO = 0.8


def ranker_feature_frame(log: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """The ten ranker features as doubles in fixed order, NULL as 0.0.

    The seven listing features come from the logged struct, the three query
    features from the row's own columns.
    """
    listing = [F.coalesce(F.col("features").getField(n).cast("double"), F.lit(0.0)).alias(n)
               for n in LISTING_FEATURES]
    query = [F.coalesce(F.col(n).cast("double"), F.lit(0.0)).alias(n)
             for n in ("me5_score", "lexical_rank", "semantic_rank")]
    return log.select("request_id", "property_id", *listing, *query, *keep)


def zero_fill(df: DataFrame) -> DataFrame:
    """Apply the 0.0 default to the ten feature columns of a training set."""
    return df.select(*[F.coalesce(F.col(c).cast("double"), F.lit(0.0)).alias(c) if c in RANKER_FEATURES
                       else F.col(c) for c in df.columns])


def ranker_training_set(log: DataFrame, feedback: DataFrame, as_of=None, days: int = TRAINING_DAYS,
                        keep: tuple[str, ...] = ()) -> DataFrame:
    """Windowed log rows with a logged rent, left-joined to graded labels.

    Labels are aggregated to one row per (request, listing) before the join,
    so the join never multiplies log rows.  ``keep`` carries extra log
    columns (such as the logged score) through.
    """
    end = parse_as_of(as_of)
    start = end - timedelta(days=days)
    rows = (log.where(time_bound("ts", start, end) & F.col("features.rent").isNotNull())
            .select("request_id", "property_id",
                    *[F.col("features").getField(n).alias(n) for n in RANKER_FEATURES], *keep))
    labels = relevance_labels(feedback.where(time_bound("ts", start, end)))
    return (rows.join(labels, ["request_id", "property_id"], "left")
            .withColumn("label", F.coalesce(F.col("label"), F.lit(0)).cast("bigint"))
            .select("request_id", "property_id", *RANKER_FEATURES, "label", *keep))


def request_group_sizes(training: DataFrame) -> DataFrame:
    return training.groupBy("request_id").agg(F.count(F.lit(1)).alias("n_rows"))


def md5_bucket(col: str, buckets: int = 10):
    """First 8 hex digits of the MD5 of the text, unsigned, modulo ``buckets``."""
    return F.pmod(F.conv(F.substring(F.md5(F.col(col)), 1, 8), 16, 10).cast("bigint"),
                  F.lit(buckets)).cast("bigint")


def ranker_group_split(training: DataFrame, ratio: float = TRAIN_RATIO) -> DataFrame:
    """Deterministic split by request: bucket < int(ratio * 10) is train."""
    cut = int(ratio * 10)
    return (training.select("request_id").distinct()
            .withColumn("bucket", md5_bucket("request_id"))
            .withColumn("split", F.when(F.col("bucket") < cut, "train").otherwise("valid")))


def assign_split(training: DataFrame, ratio: float = TRAIN_RATIO) -> DataFrame:
    """Attach the split column to every training row (no extra shuffle)."""
    cut = int(ratio * 10)
    return training.withColumn("split", F.when(md5_bucket("request_id") < cut, "train").otherwise("valid"))


def _training(spark: SparkSession, root: str, keep: tuple[str, ...] = ()) -> DataFrame:
    return ranker_training_set(read_table(spark, root, "ranking_log"),
                               read_table(spark, root, "feedback_events"), keep=keep)


def ranker_feature_frame_job(spark: SparkSession, root: str) -> DataFrame:
    return ranker_feature_frame(read_table(spark, root, "ranking_log"))


def ranker_training_set_job(spark: SparkSession, root: str) -> DataFrame:
    return _training(spark, root)


def request_group_sizes_job(spark: SparkSession, root: str) -> DataFrame:
    return request_group_sizes(_training(spark, root))


def ranker_group_split_job(spark: SparkSession, root: str) -> DataFrame:
    return ranker_group_split(_training(spark, root))


RANKER_FEATURE_FRAME_SQL = """
SELECT request_id, property_id,
  COALESCE(features.rent, 0.0) AS rent, COALESCE(features.walk_min, 0.0) AS walk_min,
  COALESCE(features.age_years, 0.0) AS age_years, COALESCE(features.area_m2, 0.0) AS area_m2,
  COALESCE(features.ctr, 0.0) AS ctr, COALESCE(features.fav_rate, 0.0) AS fav_rate,
  COALESCE(features.inquiry_rate, 0.0) AS inquiry_rate, COALESCE(me5_score, 0.0) AS me5_score,
  COALESCE(CAST(lexical_rank AS DOUBLE), 0.0) AS lexical_rank,
  COALESCE(CAST(semantic_rank AS DOUBLE), 0.0) AS semantic_rank
FROM ranking_log
"""

TRAINING_WINDOW_SQL = ("ts >= TIMESTAMPTZ '2026-09-02 00:00:00+00' "
                       "AND ts <= TIMESTAMPTZ '2026-12-01 00:00:00+00'")

RANKER_TRAINING_SET_SQL = f"""
WITH lab AS (
  SELECT request_id, property_id, max({GAIN_SQL}) AS label FROM feedback_events
  WHERE {TRAINING_WINDOW_SQL} GROUP BY request_id, property_id)
SELECT l.request_id, l.property_id, l.features.rent AS rent, l.features.walk_min AS walk_min,
  l.features.age_years AS age_years, l.features.area_m2 AS area_m2, l.features.ctr AS ctr,
  l.features.fav_rate AS fav_rate, l.features.inquiry_rate AS inquiry_rate,
  l.features.me5_score AS me5_score, l.features.lexical_rank AS lexical_rank,
  l.features.semantic_rank AS semantic_rank, CAST(COALESCE(lab.label, 0) AS BIGINT) AS label
FROM ranking_log l LEFT JOIN lab ON l.request_id = lab.request_id AND l.property_id = lab.property_id
WHERE {TRAINING_WINDOW_SQL.replace('ts', 'l.ts')} AND l.features.rent IS NOT NULL
"""

REQUEST_GROUP_SIZES_SQL = f"""
SELECT request_id, count(*) AS n_rows FROM ({RANKER_TRAINING_SET_SQL}) GROUP BY request_id
"""

RANKER_GROUP_SPLIT_SQL = f"""
SELECT request_id, b AS bucket, CASE WHEN b < 8 THEN 'train' ELSE 'valid' END AS split FROM (
  SELECT request_id,
    CAST(('0x' || substr(md5(request_id), 1, 8))::UBIGINT % 10 AS BIGINT) AS b
  FROM (SELECT DISTINCT request_id FROM ({RANKER_TRAINING_SET_SQL})))
"""
