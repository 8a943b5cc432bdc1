"""Retraining on request: one training run answers all open triggers of the message bus."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tansaku.operators.messages import decode
from tansaku.plans.ranker_training import retrain_run
from tansaku.sources.storage import path_exists, run_dir, table_store
from tansaku.sources.tables import read_table

TRIGGERS = "retrain-triggers"


def trigger_states(messages: DataFrame, runs: DataFrame) -> DataFrame:
    """Every trigger once: the reason why it is invalid, and the first finished run that began after it.

    Empty data is a valid trigger; other data must be one JSON object.  The run
    history is small, so all its finished runs travel as one array.
    """
    once = messages.where(F.col("subscription") == TRIGGERS).dropDuplicates(["message_id"])
    finished = F.array_sort(F.collect_list(F.struct("started_at", "run_id")))
    history = runs.where("finished_at is not null").agg(finished.alias("runs")).scalar()
    reason = F.when(F.octet_length("data") > 0, F.col("_reject"))
    later = F.filter(F.col("runs"), lambda run: run["started_at"] >= F.col("publish_time"))
    return decode(once).withColumn("runs", history).select(
        "message_id", "publish_time", reason.alias("reason"),
        F.when(reason.isNull(), F.try_element_at(later, F.lit(1))["run_id"]).alias("covered_by"))


def answer_triggers(states: DataFrame, answered_path: str, retrain) -> DataFrame:
    """Call ``retrain`` (which returns a run id) if any valid trigger is neither covered nor answered before.

    The triggers that a run answered are kept under ``answered_path``, so a
    second call finds nothing to do.
    """
    spark = states.sparkSession
    schema = "message_id string, new_run_id string"

    def answered() -> DataFrame:
        return spark.read.schema(schema).parquet(answered_path) if path_exists(spark, answered_path) else spark.createDataFrame([], schema)

    waiting = states.where("reason is null and covered_by is null").select("message_id").join(answered(), "message_id", "left_anti")
    if not waiting.isEmpty():
        waiting.withColumn("new_run_id", F.lit(retrain())).write.mode("append").parquet(answered_path)
    status = F.when(F.col("reason").isNotNull(), "invalid").when(F.col("covered_by").isNotNull(), "covered").otherwise("retrained")
    return states.join(answered(), "message_id", "left").select(
        "message_id", "publish_time", status.alias("status"), "covered_by",
        F.when(status == "retrained", F.col("new_run_id")).alias("new_run_id"))


def retrain_on_triggers_job(spark: SparkSession, root: str) -> DataFrame:
    """Train once for all open triggers, record the run, and set invalid triggers aside."""
    store, runs = table_store(spark, root, "ranker"), read_table(spark, root, "training_runs")
    states = trigger_states(read_table(spark, root, "bus_messages"), runs)
    work = run_dir(spark, "retrain_on_triggers")
    states.where("reason is not null").select("message_id", "reason").write.parquet(f"{work}/invalid_triggers")

    def retrain() -> str:
        return retrain_run(runs, read_table(spark, root, "ranking_log"), read_table(spark, root, "feedback_events"), work,
                           f"{store}/training_runs", force=True).first()["run_id"]

    return answer_triggers(states, f"{store}/answered_triggers", retrain)
