"""Token counts of texts, with a cache that is keyed by content.

Counts are stored under the digest of the text and of the tokenizer.  A run
joins its texts to the stored counts, encodes each text that is missing once,
however often it occurs, and appends the new counts.
"""

from __future__ import annotations

import hashlib
import json
from collections.abc import Iterator

import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tansaku.llm import arrays
from tansaku.llm.tables import sized, stored, tokenizer_file
from tansaku.sources.storage import path_exists, run_dir, table_store
from tansaku.sources.tables import table_path

TOKEN_LIMIT = 1024
# How byte-level BPE vocabularies of this family split a text before merging.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def byte_bpe(vocabulary: bytes) -> tiktoken.Encoding:
    """The encoding of a byte-level BPE ``tokenizer.json``.  Its merges must be numbered in order of rank."""
    spec = json.loads(vocabulary)
    model, special = spec["model"], {x["content"]: x["id"] for x in spec["added_tokens"]}
    # The file writes printable bytes as themselves and the others as the characters from 256 on.
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    byte = {chr(b): b for b in printable} | {chr(256 + k): b for k, b in enumerate(sorted({*range(256)} - {*printable}))}
    ranks = {bytes(byte[c] for c in token): rank for token, rank in model["vocab"].items() if token not in special}
    merged = ["".join(x.split(" ") if isinstance(x, str) else x) for x in model["merges"]]
    if spec.get("normalizer") or [model["vocab"][x] for x in merged] != list(range(256, 256 + len(merged))):
        raise ValueError("not a byte-level BPE vocabulary whose merges are numbered in order")
    return tiktoken.Encoding("byte_bpe", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens=special)


def token_counts(docs: DataFrame, vocabulary_path: str, cache_path: str, limit: int = TOKEN_LIMIT) -> DataFrame:
    """Tokens of every row of ``docs`` (doc_id, text), and whether they exceed ``limit``.

    ``vocabulary_path`` is a byte-level BPE ``tokenizer.json`` on the machine
    that starts the job.  No begin or end tokens are added; the strings of
    special tokens inside a text count as those tokens.  A NULL counts as an
    empty text, with 0 tokens.  Repeated rows each get their count; other
    columns are ignored.  ``cache_path`` is a Parquet table that may not exist
    yet; runs may share it.
    """
    spark = docs.sparkSession
    arrays.bound_batches(spark)
    with open(vocabulary_path, "rb") as f:
        vocabulary = f.read()
    tokenizer = hashlib.sha256(vocabulary + PATTERN.encode()).hexdigest()
    shared = spark.sparkContext.broadcast(vocabulary)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoding = byte_bpe(shared.value)
        for batch in batches:
            counts = [len(encoding.encode(x.as_py(), allowed_special="all")) for x in batch.column(1)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(counts, pa.int64())], ["content", "n_tokens"])

    folder = run_dir(spark, "token_counts")
    text = F.coalesce("text", F.lit(""))
    rows = docs.select(docs["doc_id"].cast("long"), text.alias("text"), F.unhex(F.sha2(text, 256)).alias("content"))
    missing, known = rows.select("content", "text"), None
    if path_exists(spark, cache_path):
        known = spark.read.parquet(cache_path).where(F.col("tokenizer") == tokenizer).select("content", "n_tokens")
        missing = missing.join(known, "content", "left_anti")
    counts = stored(missing.dropDuplicates(["content"]).mapInArrow(encode, "content binary, n_tokens long"), folder, "new")
    if known is not None:
        wanted = rows.select("content").distinct()
        counts = stored(counts.union(known.join(wanted, "content", "left_semi")).dropDuplicates(["content"]), folder, "all")
        new = spark.read.parquet(f"{folder}/new")
    else:
        new = counts
    new.withColumn("tokenizer", F.lit(tokenizer)).write.mode("append").partitionBy("tokenizer").parquet(cache_path)
    return rows.select("doc_id", F.octet_length("text").cast("long").alias("n_bytes"), "content").join(sized(counts), "content").select(
        "doc_id", "n_bytes", "n_tokens", (F.col("n_tokens") > limit).alias("over_limit"))


def document_tokens_job(spark: SparkSession, root: str, vocabulary_path: str | None = None) -> DataFrame:
    """Tokens of every document, by default with the 50k vocabulary in TOKENIZER_DIR; each ``root`` has its own cache."""
    return token_counts(spark.read.parquet(table_path(root, "documents")), vocabulary_path or tokenizer_file("byte_bpe_50k.json"),
                        table_store(spark, root, "token_cache"))
