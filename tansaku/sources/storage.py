"""Where jobs write their tables when the caller names no path.

Jobs that must leave tables behind (models, indexes, landed streams) write
under one shared base folder: ``spark.tansaku.output.dir`` when the session
sets it, else a ``tansaku-output`` folder beside the session's checkpoint
folder, else one in the session's warehouse folder.  Both are shared storage on a cluster, never a machine-local
temporary folder.  Every run gets its own new sub-folder, so a job never
overwrites a path another run is reading.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


OUTPUT_DIR_CONF = "spark.tansaku.output.dir"


def output_base(spark: SparkSession) -> str:
    configured = spark.conf.get(OUTPUT_DIR_CONF, None)
    if configured:
        return configured.rstrip("/")
    shared = (spark.conf.get("spark.checkpoint.dir", None)
              or spark.sparkContext.getConf().get("spark.checkpoint.dir", None))
    if not shared and spark.sparkContext.getCheckpointDir():
        # The context's folder is a per-application child of the shared one.
        shared = spark.sparkContext.getCheckpointDir().rstrip("/").rsplit("/", 1)[0]
    if not shared:
        # Without a checkpoint folder, tables go where the session keeps its tables.
        shared = spark.conf.get("spark.sql.warehouse.dir")
    return shared.rstrip("/") + "/tansaku-output"


def run_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job``."""
    return f"{output_base(spark)}/{job}/{uuid.uuid4().hex}"


def table_store(spark: SparkSession, root: str, area: str) -> str:
    """The stable folder where jobs over the tables in ``root`` keep the
    tables of one area (snapshots, models, monitoring results), so that
    reruns replace or append to the same tables."""
    import hashlib
    tag = hashlib.md5(root.rstrip("/").encode()).hexdigest()[:12]
    return f"{output_base(spark)}/{area}/{tag}"


def table_state(table: DataFrame) -> str:
    """A name for the present contents of a table read from files: it changes with their paths, sizes and times."""
    files = table.select("_metadata.file_path", "_metadata.file_size", "_metadata.file_modification_time").distinct()
    return f"{files.agg(F.bit_xor(F.xxhash64(*files.columns))).first()[0] or 0:x}".replace("-", "m")


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists in the file system it names."""
    target = spark._jvm.org.apache.hadoop.fs.Path(path)
    return target.getFileSystem(spark._jsc.hadoopConfiguration()).exists(target)
