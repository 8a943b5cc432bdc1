"""Structured Streaming jobs over the message bus.

``message_ingest``: lands ranking-log, feedback and alert messages in their
fixed table forms and quarantines the rest.  Each micro-batch is written by
``foreachBatch`` into a folder named after its batch id, in overwrite mode,
so a batch replayed after a failure replaces its own output instead of
adding to it.  A message id lands at most once: copies inside a batch are
dropped, and ids already landed by earlier batches are removed with an anti
join on the landed table.  Copies of a message share its publish time, so only
landed rows of the batch's own time range are read.  No unbounded state store is needed, because the
landed table itself is the record of what was seen.

``hourly_ctr``: impressions and rank-one clicks per listing in hourly
tumbling windows.  The watermark trails the largest event time by the
allowed lateness; a window is emitted in append mode once its end is at or
behind the watermark, and rows for windows already closed are dropped.
State per open window and listing is two counters.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from tansaku.operators.messages import ALERTS, FEEDBACK, RANKING, decode, hourly_ctr, land_decoded, ranking_events

BUS_SCHEMA = T.StructType([
    T.StructField("subscription", T.StringType()),
    T.StructField("message_id", T.StringType()),
    T.StructField("publish_time", T.TimestampType()),
    T.StructField("data", T.BinaryType()),
])
LANDED_TABLES = {RANKING: "ranking_log", FEEDBACK: "feedback_events", ALERTS: "model_monitoring_alerts"}
QUARANTINE_TABLE = "quarantine"
BATCH_COLUMN = "batch_id"


def bus_stream(spark: SparkSession, folder: str, file_glob: str = "*.parquet",
               max_files_per_trigger: int | None = None) -> DataFrame:
    """Parquet files of bus messages arriving in ``folder``, as a stream."""
    reader = spark.readStream.schema(BUS_SCHEMA).option("pathGlobFilter", file_glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(folder)


def _table_exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hpath)


def read_landed(spark: SparkSession, root: str, table: str) -> DataFrame | None:
    """A landed table without its batch and publish time; None before the first batch."""
    path = f"{root.rstrip('/')}/{table}"
    if not _table_exists(spark, path):
        return None
    return spark.read.parquet(path).drop(BATCH_COLUMN, "publish_time")


def land_batch(batch: DataFrame, batch_id: int, root: str) -> None:
    """Land one micro-batch: new message ids only, each once."""
    spark = batch.sparkSession
    # Kept with the parsed payload: every field of every table would parse it again.
    batch = decode(batch.where(F.col("subscription").isin(*LANDED_TABLES))).persist()
    try:
        span = batch.select(F.unix_micros("publish_time").alias("t")).agg(F.min("t"), F.max("t")).first()
        published = F.col("publish_time").isNull() | F.col("publish_time").between(*[F.timestamp_micros(F.lit(t).cast("long")) for t in span])
        for subscription, table in LANDED_TABLES.items():
            landed, quarantined = land_decoded(batch, subscription)
            fresh = landed.dropDuplicates(["message_id"])
            path = f"{root.rstrip('/')}/{table}"
            if _table_exists(spark, path):
                seen = spark.read.parquet(path).where((F.col(BATCH_COLUMN) != batch_id) & published).select("message_id")
                fresh = fresh.join(seen, "message_id", "left_anti")
            fresh.write.mode("overwrite").parquet(f"{path}/{BATCH_COLUMN}={batch_id}")
            (quarantined.withColumn("subscription", F.lit(subscription)).dropDuplicates(["message_id"])
             .write.mode("overwrite")
             .parquet(f"{root.rstrip('/')}/{QUARANTINE_TABLE}/table={table}/{BATCH_COLUMN}={batch_id}"))
    finally:
        batch.unpersist()


def start_message_ingest(stream: DataFrame, root: str, checkpoint: str, available_now: bool = True,
                         processing_time: str | None = None) -> StreamingQuery:
    writer = (stream.writeStream.foreachBatch(lambda df, bid: land_batch(df, bid, root))
              .option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(
        processingTime=processing_time or "1 minute")
    return writer.start()


def hourly_ctr_stream(stream: DataFrame, lateness_seconds: int = 0, seconds: int = 3600) -> DataFrame:
    """The windowed counts of a ranking-message stream, closed windows only
    once written in append mode."""
    events = ranking_events(stream).withWatermark("event_time", f"{lateness_seconds} seconds")
    return hourly_ctr(events, seconds)


def start_hourly_ctr(stream: DataFrame, sink: str, checkpoint: str, lateness_seconds: int = 0,
                     available_now: bool = True, processing_time: str | None = None) -> StreamingQuery:
    writer = (hourly_ctr_stream(stream, lateness_seconds).writeStream.outputMode("append").format("parquet")
              .option("path", sink).option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(
        processingTime=processing_time or "1 minute")
    return writer.start()


# -- jobs -------------------------------------------------------------------------------------

def bus_table_stream(spark: SparkSession, root: str) -> DataFrame:
    """The bus table under ``root`` as a stream, whether it is one file or a folder of files."""
    path = spark._jvm.org.apache.hadoop.fs.Path(f"{root.rstrip('/')}/bus_messages.parquet")
    if path.getFileSystem(spark._jsc.hadoopConfiguration()).getFileStatus(path).isDirectory():
        return bus_stream(spark, path.toString())
    return bus_stream(spark, root, "bus_messages.parquet")


def message_ingest_stream_job(spark: SparkSession, root: str) -> DataFrame:
    """Land the whole bus table as one stream run; return the landed ranking rows."""
    from tansaku.sources.storage import run_dir
    out = run_dir(spark, "message_ingest")
    start_message_ingest(bus_table_stream(spark, root), f"{out}/tables",
                         f"{out}/checkpoint").awaitTermination()
    columns = ["message_id", "request_id", "ts", "property_id", "schema_version", "lexical_rank", "semantic_rank",
               "rrf_rank", "final_rank", "score", "me5_score", "features", "model_path"]
    return read_landed(spark, f"{out}/tables", LANDED_TABLES[RANKING]).select(*columns)


def hourly_ctr_stream_job(spark: SparkSession, root: str) -> DataFrame:
    """Run the hourly click-through stream over the whole bus table; return
    the windows it appended."""
    from tansaku.sources.storage import run_dir
    out = run_dir(spark, "hourly_ctr")
    start_hourly_ctr(bus_table_stream(spark, root), f"{out}/ranking_log_hourly_ctr",
                     f"{out}/checkpoint").awaitTermination()
    return spark.read.parquet(f"{out}/ranking_log_hourly_ctr").select(
        "window_start", "window_end", "property_id", "impressions", "clicks", "ctr")
