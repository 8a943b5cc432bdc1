"""Stream of labelled training rows: every served candidate with the feedback it drew.

A candidate waits for feedback until both logs have moved on by ``wait``; then it
is appended once, with its strongest feedback as label.  Both logs arrive in one
stream and are kept below the work folder, by day and batch:

- ``candidates`` and ``feedback`` hold what has arrived;
- ``clock`` holds the latest times seen up to each batch;
- ``rows`` holds the finished training rows.

A batch reads only the days whose candidates it finishes, so its work doesn't
grow with the history.  Every table is a function of the input and of earlier
batches, and a batch that runs again after a failure replaces its own files: no
row is lost or appended twice.
"""

from __future__ import annotations

from datetime import timedelta
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tansaku.operators.feedback import GAIN_SQL, action_gain
from tansaku.sources.storage import path_exists, run_dir
from tansaku.sources.tables import FEATURES_TYPE, FEEDBACK_SCHEMA, RANKING_LOG_SCHEMA, table_path

WAIT = timedelta(days=1)
_FEATURES = FEATURES_TYPE.simpleString()
_CANDIDATE = ["request_id", "property_id", "ts", "features"]
_STORED = {
    "candidates": f"request_id string, property_id string, ts timestamp, features {_FEATURES}, day date, batch_id long",
    "feedback": "request_id string, property_id string, ts timestamp, label long, day date, batch_id long",
}
ROW_SCHEMA = f"request_id string, property_id string, ts timestamp, features {_FEATURES}, label long"


def log_events(log: DataFrame, feedback: DataFrame) -> DataFrame:
    """Both logs as one table or stream; ``label`` is NULL in rows of the ranking log."""
    return log.select(*_CANDIDATE, F.lit(None).cast("long").alias("label")).unionByName(
        feedback.select("request_id", "property_id", "ts", F.lit(None).cast(FEATURES_TYPE).alias("features"),
                        action_gain().alias("label")))


def _micros(time: Column | str) -> Column:
    return F.unix_micros(time)


def _between(column: str, low: int | None, high: int) -> Column:
    """A time range in microseconds, end exclusive, that prunes days and reaches the scan."""
    ends = [(F.timestamp_micros(F.lit(x).cast("long")), last) for x, last in ((low, False), (high, True)) if x is not None]
    tests = [t for end, last in ends for t in (
        (F.col(column) < end) if last else (F.col(column) >= end),
        (F.col("day") <= F.to_date(end)) if last else (F.col("day") >= F.to_date(end)))]
    return reduce(Column.__and__, tests)


def _keep(rows: DataFrame, folder: str, name: str, batch_id: int) -> None:
    (rows.withColumn("day", F.to_date("ts")).withColumn("batch_id", F.lit(batch_id)).write.partitionBy("day", "batch_id")
     .mode("overwrite").option("partitionOverwriteMode", "dynamic").parquet(f"{folder}/{name}"))


def label_batch(events: DataFrame, batch_id: int, folder: str, wait: timedelta = WAIT) -> None:
    """Take in one batch of ``log_events`` and append the candidates that it finishes."""
    spark, span = events.sparkSession, wait // timedelta(microseconds=1)
    served, given = F.col("label").isNull(), F.col("label").isNotNull()
    before = spark.read.parquet(f"{folder}/clock/batch_id={batch_id - 1}").first() if batch_id else None
    newest = events.agg(F.max(F.when(served, _micros("ts"))).alias("served"), F.max(F.when(given, _micros("ts"))).alias("given")).first()
    clock = [max((x[k] for x in (before, newest) if x and x[k] is not None), default=None) for k in ("served", "given")]

    new = events.where(served & F.col("features.rent").isNotNull() & F.col("ts").isNotNull()).select(*_CANDIDATE)
    _keep(new.distinct(), folder, "candidates", batch_id)
    # Only positive gains change a label, and of equal rows one is enough.
    _keep(events.where(given & (F.col("label") > 0) & F.col("ts").isNotNull()).groupBy("request_id", "property_id", "ts").agg(
        F.max("label").alias("label")), folder, "feedback", batch_id)
    candidates, feedback = (spark.read.schema(schema).parquet(f"{folder}/{name}").where(F.col("batch_id") <= batch_id)
                            for name, schema in _STORED.items())

    finished = spark.createDataFrame([], ROW_SCHEMA)
    if None not in clock:
        now, last = min(clock) - span, min(before) - span if before and None not in before else None
        due = candidates.where(_between("ts", last, now))
        if last is not None:
            # Candidates that arrive when their time is over are finished at once, unless they are redelivered.
            late = candidates.where((F.col("batch_id") == batch_id) & _between("ts", None, last))
            oldest = late.agg(F.min(_micros("ts"))).first()[0]
            if oldest is not None:
                known = candidates.where((F.col("batch_id") < batch_id) & _between("ts", oldest, last)).select(*_CANDIDATE)
                due = due.select(*_CANDIDATE).union(late.select(*_CANDIDATE).subtract(known))
                last = oldest
        due = due.select(*_CANDIDATE).distinct()
        near = feedback.where(_between("ts", None if last is None else last - span, now + span + 1)).groupBy(
            "request_id", "property_id", "ts").agg(F.max("label").alias("label")).withColumnRenamed("ts", "given")
        apart = F.abs(_micros("ts") - _micros("given")) <= span
        labels = due.join(near, ["request_id", "property_id"]).where(apart).groupBy("request_id", "property_id", "ts").agg(F.max("label").alias("label"))
        finished = due.join(labels, ["request_id", "property_id", "ts"], "left").select(
            *_CANDIDATE, F.coalesce("label", F.lit(0)).cast("long").alias("label"))
    finished.write.mode("overwrite").parquet(f"{folder}/rows/batch_id={batch_id}")
    spark.createDataFrame([tuple(clock)], "served long, given long").write.mode("overwrite").parquet(f"{folder}/clock/batch_id={batch_id}")


def start_training_rows(events: DataFrame, folder: str, wait: timedelta = WAIT) -> StreamingQuery:
    """Run the stream over all input there is, from where the last run in ``folder`` ended."""
    def take(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        try:
            label_batch(batch, batch_id, folder, wait)
        finally:
            batch.unpersist()

    return events.writeStream.foreachBatch(take).option("checkpointLocation", f"{folder}/checkpoint").trigger(availableNow=True).start()


def training_rows(spark: SparkSession, folder: str) -> DataFrame:
    """All rows that the stream in ``folder`` has appended."""
    if not path_exists(spark, f"{folder}/rows"):
        return spark.createDataFrame([], ROW_SCHEMA)
    return spark.read.schema(ROW_SCHEMA).parquet(f"{folder}/rows/batch_id=*")


def _log_stream(spark: SparkSession, root: str, name: str, schema) -> DataFrame:
    """A table under ``root`` as a stream, whether it is one file or a folder of files."""
    path = spark._jvm.org.apache.hadoop.fs.Path(table_path(root, name))
    if path.getFileSystem(spark._jsc.hadoopConfiguration()).getFileStatus(path).isDirectory():
        return spark.readStream.schema(schema).parquet(path.toString())
    return spark.readStream.schema(schema).option("pathGlobFilter", path.getName()).parquet(root)


def training_rows_job(spark: SparkSession, root: str) -> DataFrame:
    """Run the stream over both whole logs; return the rows it appended."""
    folder = run_dir(spark, "training_rows")
    start_training_rows(log_events(_log_stream(spark, root, "ranking_log", RANKING_LOG_SCHEMA),
                                   _log_stream(spark, root, "feedback_events", FEEDBACK_SCHEMA)), folder).awaitTermination()
    return training_rows(spark, folder)


TRAINING_ROWS_SQL = f"""
WITH c AS (SELECT DISTINCT request_id, property_id, ts, features FROM ranking_log WHERE features.rent IS NOT NULL),
t AS (SELECT least((SELECT max(ts) FROM ranking_log), (SELECT max(ts) FROM feedback_events)) AS latest)
SELECT c.request_id, c.property_id, c.ts, c.features, CAST(COALESCE((
    SELECT max({GAIN_SQL}) FROM feedback_events f WHERE f.request_id = c.request_id AND f.property_id = c.property_id
      AND f.ts BETWEEN c.ts - INTERVAL 1 DAY AND c.ts + INTERVAL 1 DAY), 0) AS BIGINT) AS label
FROM c, t WHERE c.ts + INTERVAL 1 DAY < t.latest AND t.latest IS NOT NULL
"""
