"""Reproducible shuffle of a table into shards of equal row counts.

Rows get a global number that depends only on their contents.  A Feistel
network permutes the numbers; the permuted number gives shard and slot.  So the
place of a row can be computed from its number, without moving any text, and
the same table is dealt out the same way however it is stored.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tansaku.llm.tables import stored
from tansaku.sources.storage import run_dir
from tansaku.sources.tables import table_path

SHARDS = 40
ROUNDS = 4
# Row numbers are counted within buckets of about this many rows, then shifted by the rows of the buckets before.
BUCKET_ROWS = 200_000
# Rows that are alike in every respect are numbered in runs of this length.
RUN = 100_000


def permuted(number: Column, wide: int, high: int, seed: int, rounds: int = ROUNDS) -> Column:
    """Feistel permutation of 0 to wide * high - 1.  Each round shifts one half by a hash of the other; the
    halves take turns."""
    shift = lambda half, k, other, size: F.pmod(half + F.pmod(F.xxhash64(F.lit(seed), k, other), F.lit(size)), F.lit(size))
    pair = lambda left, right: F.struct(left.cast("long").alias("left"), right.cast("long").alias("right"))
    return F.aggregate(
        F.sequence(F.lit(1), F.lit(rounds)), pair(F.call_function("div", number, F.lit(wide)), number % wide),
        lambda at, k: F.when(k % 2 == 0, pair(at["left"], shift(at["right"], k, at["left"], wide))).otherwise(
            pair(shift(at["left"], k, at["right"], high), at["right"])),
        lambda at: at["left"] * wide + at["right"])


def walked(rows: DataFrame, column: str, size: int, seed: int) -> DataFrame:
    """Permute ``column``, which holds numbers below ``size``, within 0 to size - 1.

    The network works on a rectangle of numbers slightly larger than ``size``;
    a number that lands outside walks on until it is back inside.  The longest
    walk is found beforehand from the numbers outside, fewer than sqrt(size) + 1.
    """
    if size < 2:
        return rows
    wide = math.isqrt(size - 1) + 1
    high = -(-size // wide)
    step = lambda c: permuted(F.col(c), wide, high, seed)
    outside = rows.sparkSession.range(size, wide * high).select(F.col("id").alias("n"))
    rows = rows.withColumn(column, step(column))
    while outside.limit(1).count():
        rows = rows.withColumn(column, F.when(F.col(column) < size, F.col(column)).otherwise(step(column)))
        outside = outside.select(step("n").alias("n")).where(F.col("n") >= size)
    return rows


def shuffled_shards(docs: DataFrame, shards: int = SHARDS, seed: int = 0) -> DataFrame:
    """Shard and slot of every row of ``docs`` (doc_id, text).

    Shards differ by at most one row, and slots run from 0 without gaps.  Returns
    doc_id, ``size`` (UTF-8 bytes of the text plus 16) and ``text_crc32`` (0
    for a NULL or empty text) with them.  Repeated rows are interchangeable and
    each get a place of their own; other columns are ignored.
    """
    text = F.coalesce("text", F.lit(""))
    alike = docs.select(docs["doc_id"].cast("long"), (F.octet_length(text) + 16).cast("long").alias("size"),
                        F.crc32(text).alias("text_crc32"), F.xxhash64(text).alias("digest"))
    folder = run_dir(docs.sparkSession, "shuffled_shards")
    alike = stored(alike.groupBy(alike.columns).agg(F.count("*").alias("n")), folder, "rows")
    total = alike.agg(F.sum("n")).first()[0] or 0
    buckets = 1 + total // BUCKET_ROWS
    # A bucket is a range of hashes: its rows are few, because rows that are alike count as one here.
    columns = alike.columns[:4]
    alike = alike.withColumn("bucket", F.pmod(F.xxhash64(*columns), F.lit(buckets)))
    before = alike.groupBy("bucket").agg(F.sum("n").alias("n")).selectExpr("bucket", "sum(n) over (order by bucket) - n as before")
    number = alike.join(F.broadcast(before), "bucket").selectExpr(
        *columns, "n", f"before + sum(n) over (partition by bucket order by {', '.join(columns)}) - n as number")
    runs = number.select(*columns, "n", "number", F.explode(F.sequence(F.lit(0).cast("long"), F.col("n") - 1, F.lit(RUN).cast("long"))).alias("run"))
    rows = runs.select(*columns, F.explode(F.sequence(F.col("number") + F.col("run"), F.col("number") + F.least(
        F.col("run") + RUN, F.col("n")) - 1)).alias("place"))
    return walked(rows, "place", total, seed).select(
        "doc_id", "size", "text_crc32", (F.col("place") % shards).cast("int").alias("shard"),
        F.expr(f"place div {shards}").alias("slot"))


def document_shards_job(spark: SparkSession, root: str) -> DataFrame:
    """Every document's place in a shuffle into 40 shards of equal row counts."""
    return shuffled_shards(spark.read.parquet(table_path(root, "documents"))).select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))
