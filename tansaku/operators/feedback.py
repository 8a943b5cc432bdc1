"""Feedback validation and graded relevance labels."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tansaku.sources.tables import read_table

ACCEPTED_ACTIONS = ["click", "favorite", "inquiry"]
# Graded relevance of each accepted action; any other action is 0.
ACTION_GAIN = {"inquiry": 3, "favorite": 2, "click": 1}


def feedback_validation(feedback: DataFrame) -> DataFrame:
    """Flag each raw feedback row; only exact click/favorite/inquiry pass."""
    ok = F.coalesce(F.col("action").isin(*ACCEPTED_ACTIONS), F.lit(False))
    return feedback.select(
        "request_id", "property_id", "action", "ts",
        ok.alias("accepted"),
        F.when(ok, F.lit(None).cast("string")).otherwise(F.lit("invalid_action")).alias("reason"))


def split_feedback(feedback: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(accepted rows in the feedback form, rejected rows with their reason)."""
    checked = feedback_validation(feedback)
    accepted = checked.where("accepted").select("request_id", "property_id", "action", "ts")
    rejected = checked.where("NOT accepted").select("request_id", "property_id", "action", "ts", "reason")
    return accepted, rejected


def write_validated_feedback(feedback: DataFrame, feedback_path: str, quarantine_path: str) -> None:
    """Append accepted rows to the feedback table and the rest to a quarantine."""
    accepted, rejected = split_feedback(feedback)
    accepted.write.mode("append").parquet(feedback_path)
    rejected.write.mode("append").parquet(quarantine_path)


def action_gain():
    a = F.col("action")
    expr = F.lit(0)
    for action, gain in sorted(ACTION_GAIN.items(), key=lambda kv: kv[1]):
        expr = F.when(a == action, F.lit(gain)).otherwise(expr)
    return expr.cast("bigint")


def relevance_labels(feedback: DataFrame) -> DataFrame:
    """Strongest action per (request, listing): inquiry 3, favorite 2, click 1, else 0."""
    return (feedback.groupBy("request_id", "property_id")
            .agg(F.max(action_gain()).alias("label")))


def feedback_validation_job(spark: SparkSession, root: str) -> DataFrame:
    """Flag every row, and land accepted and rejected rows in a new folder."""
    from tansaku.sources.storage import run_dir
    raw = read_table(spark, root, "feedback_events")
    out = run_dir(spark, "feedback_validation")
    write_validated_feedback(raw, f"{out}/feedback_events", f"{out}/feedback_quarantine")
    return feedback_validation(raw)


def relevance_labels_job(spark: SparkSession, root: str) -> DataFrame:
    return relevance_labels(read_table(spark, root, "feedback_events"))


FEEDBACK_VALIDATION_SQL = """
SELECT request_id, property_id, action, ts,
       COALESCE(action IN ('click', 'favorite', 'inquiry'), false) AS accepted,
       CASE WHEN COALESCE(action IN ('click', 'favorite', 'inquiry'), false) THEN NULL
            ELSE 'invalid_action' END AS reason
FROM feedback_events
"""

GAIN_SQL = ("CASE action WHEN 'inquiry' THEN 3 WHEN 'favorite' THEN 2 WHEN 'click' THEN 1 ELSE 0 END")

RELEVANCE_LABELS_SQL = f"""
SELECT request_id, property_id, CAST(max({GAIN_SQL}) AS BIGINT) AS label
FROM feedback_events GROUP BY request_id, property_id
"""
