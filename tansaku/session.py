"""Spark session defaults for the search and ranking jobs.

The jobs assume the session time zone is UTC: stored instants are UTC and the
business day (Asia/Tokyo) is derived explicitly.  ``configure`` applies the
runtime SQL settings every job relies on; ``build_session`` is a convenience
for scripts and tests.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

# Runtime SQL settings the jobs rely on.  Adaptive execution re-plans joins and
# splits skewed partitions at runtime (one listing sits in a tenth of the
# ranking log, and common terms dominate the keyword index).
RUNTIME_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # A file's size says little about its rows in memory: ids and dates compress well, and millions of them
    # would be collected on the driver.  Only tiny files are broadcast by that guess; adaptive execution
    # broadcasts the rest by measured size.
    "spark.sql.autoBroadcastJoinThreshold": "256k",
    "spark.sql.adaptive.autoBroadcastJoinThreshold": "10m",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    # Bus payloads may repeat a key; the last value wins, as in common JSON readers.
    "spark.sql.variant.allowDuplicateKeys": "true",
}


def configure(spark: SparkSession) -> SparkSession:
    """Apply the runtime settings the jobs need to an existing session."""
    for key, value in RUNTIME_CONF.items():
        if spark.conf.get(key, None) != value:
            spark.conf.set(key, value)
    return spark


def build_session(master: str = "local[*]", shuffle_partitions: int = 8,
                  app_name: str = "tansaku", extra: dict | None = None) -> SparkSession:
    builder = (
        SparkSession.builder.master(master)
        .appName(app_name)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.ui.enabled", "false")
        .config("spark.driver.memory", "8g")
    )
    for key, value in {**RUNTIME_CONF, **(extra or {})}.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return configure(spark)


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared checkpoint folder the cluster names in ``spark.checkpoint.dir``.

    Iterative jobs cut their lineage there.  The folder must be visible to every
    executor, so the jobs never invent a machine-local one.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get("spark.checkpoint.dir", None)
    if not configured:
        configured = spark.conf.get("spark.sql.warehouse.dir").rstrip("/") + "/checkpoints"
    sc.setCheckpointDir(configured)
    return configured
