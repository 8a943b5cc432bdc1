"""Listing vectors: validation, passage hashing, change detection, encoding.

The content hash salts the passage with the model name, so a new model
changes every hash and an incremental refresh re-encodes exactly the passages
whose (listing, hash) pair is not stored yet: an anti join, never a driver-side
hash map.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tansaku.functions.text import tokenize_text, ustrip
from tansaku.functions.timeutil import parse_as_of, ts_lit
from tansaku.operators.listings import clean_listings
from tansaku.sources.tables import read_table

DEFAULT_DIM = 64
DEFAULT_MODEL = "textenc-base-v2"
QUERY_PREFIX = "query: "
PASSAGE_PREFIX = "passage: "
HASH_SEPARATOR = "\u001f"
PASSAGE_JOINER = "。"  # the ideographic full stop between title and description
STORE_COLUMNS = ["property_id", "embedding", "text_hash", "model_name", "generated_at"]


def _finite_elements(vec: Column) -> Column:
    return F.forall(vec, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))


def vector_norm(vec: Column) -> Column:
    return F.sqrt(F.aggregate(vec, F.lit(0.0), lambda acc, x: acc + x * x))


def usable_vector(vec: Column, dim: Column | int | None = None) -> Column:
    """Non-NULL, non-empty, finite, non-zero norm and (optionally) of length ``dim``."""
    ok = vec.isNotNull() & (F.size(vec) > 0) & _finite_elements(vec) & (vector_norm(vec) > 0)
    if dim is not None:
        ok = ok & (F.size(vec) == (F.lit(dim) if isinstance(dim, int) else dim))
    return F.coalesce(ok, F.lit(False))


def embedding_validation(vectors: DataFrame, dim: int = DEFAULT_DIM) -> DataFrame:
    """Reasons a stored vector cannot be indexed, in a fixed order, and its norm."""
    e = F.col("embedding")
    nonempty = e.isNotNull() & (F.size(e) > 0)
    reasons = F.when(e.isNull(), F.array(F.lit("null"))).otherwise(F.array_compact(F.array(
        F.when(F.size(e) == 0, F.lit("empty")),
        F.when(F.lit(dim > 0) & (F.size(e) > 0) & (F.size(e) != dim), F.lit("wrong_length")),
        F.when(F.exists(e, lambda x: x.isNull()), F.lit("null_element")),
        F.when(F.exists(e, lambda x: F.isnan(x)), F.lit("nan")),
        F.when(F.exists(e, lambda x: F.abs(x) == float("inf")), F.lit("infinite")),
    )))
    norm = F.when(nonempty & _finite_elements(e), vector_norm(e))
    return vectors.select("property_id", (F.size(reasons) == 0).alias("valid"), reasons.alias("reasons"),
                          norm.alias("norm"))


def passage_hashes(clean: DataFrame, model_name: str = DEFAULT_MODEL) -> DataFrame:
    """Passage text and its model-salted SHA-256 for every cleaned row with a title."""
    text = ustrip(F.concat(F.col("title"), F.lit(PASSAGE_JOINER), F.coalesce(F.col("description"), F.lit(""))))
    return (clean.where(F.col("title").isNotNull())
            .select("property_id", text.alias("text"), "updated_at")
            .withColumn("text_hash", F.sha2(F.concat(F.lit(model_name + HASH_SEPARATOR), F.col("text")), 256))
            .withColumn("model_name", F.lit(model_name)))


def changed_passages(passages: DataFrame, store: DataFrame, full_refresh: bool = False) -> DataFrame:
    """Passages whose (property_id, text_hash) is not stored yet (all on full refresh)."""
    rows = passages.select("property_id", "text_hash", "text")
    if not full_refresh:
        rows = rows.join(store.select("property_id", "text_hash"), ["property_id", "text_hash"], "left_anti")
    return rows.distinct()


def latest_passages(passages: DataFrame) -> DataFrame:
    """One passage per listing: latest ``updated_at`` (NULL oldest), then larger hash."""
    w = Window.partitionBy("property_id").orderBy(F.col("updated_at").desc_nulls_last(),
                                                  F.col("text_hash").desc())
    return passages.withColumn("_r", F.row_number().over(w)).where("_r = 1").drop("_r")


# -- encoders ---------------------------------------------------------------------------------

def hashing_vector(text: str, dim: int = DEFAULT_DIM) -> np.ndarray:
    """Signed feature hashing of the text's tokens, L2-normalised.

    A stand-in that exercises the pipeline without a neural model: it matches
    shared tokens, not meaning.
    """
    vec = np.zeros(dim)
    for tok in tokenize_text(text):
        h = xxhash.xxh64_intdigest(tok.encode("utf-8"))
        vec[h % dim] += 1.0 if (h >> 63) & 1 else -1.0
    n = np.linalg.norm(vec)
    return vec / n if n > 0 else vec


def hashing_encoder(dim: int = DEFAULT_DIM):
    """An encoder Column function: text column -> L2-normalised array<double>.

    Runs as an iterator pandas UDF over Arrow batches; a neural model would be
    loaded once per task at the top of ``encode`` and applied per batch.
    """
    @F.pandas_udf(T.ArrayType(T.DoubleType()))
    def encode(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield texts.map(lambda t: hashing_vector(t, dim).tolist() if t is not None else None)

    return encode


def encode_texts(df: DataFrame, col: str, kind: str = "query", encoder=None, out: str = "embedding") -> DataFrame:
    """Prefix texts with 'query: ' or 'passage: ' and encode them in batches."""
    prefix = PASSAGE_PREFIX if kind == "passage" else QUERY_PREFIX
    enc = encoder or hashing_encoder()
    return df.withColumn(out, enc(F.concat(F.lit(prefix), F.col(col))))


def refresh_embeddings(listings: DataFrame, store: DataFrame, as_of=None, model_name: str = DEFAULT_MODEL,
                       encoder=None, full_refresh: bool = False) -> tuple[DataFrame, DataFrame]:
    """(store after the refresh, one-row counts) for an incremental re-encode.

    Unchanged store rows pass through untouched (ids no longer listed stay);
    changed listings get the new hash, model name, ``as_of`` and vector.
    """
    passages = latest_passages(passage_hashes(clean_listings(listings), model_name))
    changed = passages if full_refresh else passages.join(
        store.select("property_id", "text_hash"), ["property_id", "text_hash"], "left_anti")
    encoded = encode_texts(changed, "text", "passage", encoder).select(
        "property_id", "embedding", "text_hash", F.lit(model_name).alias("model_name"),
        ts_lit(parse_as_of(as_of)).alias("generated_at"))
    kept = store.join(encoded.select("property_id"), "property_id", "left_anti").select(*STORE_COLUMNS)
    refreshed = kept.unionByName(encoded)
    counts = passages.agg(F.count(F.lit(1)).alias("total")).crossJoin(
        changed.agg(F.count(F.lit(1)).alias("encoded"))).select(
        "total", (F.col("total") - F.col("encoded")).alias("unchanged"), "encoded")
    return refreshed, counts


def text_encoding(texts: DataFrame, col: str = "text", kind: str = "query", encoder=None) -> DataFrame:
    return encode_texts(texts, col, kind, encoder)


# -- jobs -------------------------------------------------------------------------------------

def embedding_validation_job(spark: SparkSession, root: str) -> DataFrame:
    return embedding_validation(read_table(spark, root, "listing_vectors"))


def passage_hashes_job(spark: SparkSession, root: str) -> DataFrame:
    return passage_hashes(clean_listings(read_table(spark, root, "listings"))).select(
        "property_id", "text", "text_hash", "model_name")


def changed_passages_job(spark: SparkSession, root: str) -> DataFrame:
    return changed_passages(passage_hashes(clean_listings(read_table(spark, root, "listings"))),
                            read_table(spark, root, "listing_vectors"))


def embedding_refresh_job(spark: SparkSession, root: str) -> DataFrame:
    """Refresh into a new folder (never over the store being read), with the
    total, unchanged and encoded counts beside it; return the new store.

    New vectors come from the adopted encoder, if there is one.  After adopting
    another encoder, run ``refresh_embeddings`` with ``full_refresh`` once, so that
    all vectors are comparable.
    """
    from tansaku.operators.encoder import adopted_encoder
    from tansaku.sources.storage import run_dir
    refreshed, counts = refresh_embeddings(read_table(spark, root, "listings"), read_table(spark, root, "listing_vectors"),
                                           encoder=adopted_encoder(spark, root))
    out = run_dir(spark, "embedding_refresh")
    refreshed.write.parquet(f"{out}/listing_vectors")
    counts.write.parquet(f"{out}/counts")
    return spark.read.parquet(f"{out}/listing_vectors")


def text_encoding_job(spark: SparkSession, root: str) -> DataFrame:
    """Encode every request query and every listing passage of the tables."""
    queries = read_table(spark, root, "search_requests").select(
        F.col("request_id").alias("id"), F.lit("query").alias("kind"), F.col("query").alias("text"))
    passages = passage_hashes(clean_listings(read_table(spark, root, "listings"))).select(
        F.col("property_id").alias("id"), F.lit("passage").alias("kind"), "text")
    enc = hashing_encoder()
    prefixed = queries.unionByName(passages).withColumn(
        "input", F.concat(F.when(F.col("kind") == "passage", F.lit(PASSAGE_PREFIX)).otherwise(F.lit(QUERY_PREFIX)),
                          F.col("text")))
    return prefixed.withColumn("embedding", enc(F.col("input"))).select("id", "kind", "text", "embedding")


EMBEDDING_VALIDATION_SQL = """
WITH r AS (SELECT property_id, embedding,
  CASE WHEN embedding IS NULL THEN ['null'] ELSE list_filter([
    CASE WHEN len(embedding) = 0 THEN 'empty' END,
    CASE WHEN len(embedding) > 0 AND len(embedding) <> 64 THEN 'wrong_length' END,
    CASE WHEN list_bool_or(list_transform(embedding, lambda x: x IS NULL)) THEN 'null_element' END,
    CASE WHEN list_bool_or(list_transform(embedding, lambda x: isnan(x))) THEN 'nan' END,
    CASE WHEN list_bool_or(list_transform(embedding, lambda x: isinf(x))) THEN 'infinite' END],
    lambda x: x IS NOT NULL) END AS reasons FROM listing_vectors)
SELECT property_id, len(reasons) = 0 AS valid, reasons,
  CASE WHEN embedding IS NOT NULL AND len(embedding) > 0
        AND NOT list_bool_or(list_transform(embedding, lambda x: x IS NULL OR isnan(x) OR isinf(x)))
       THEN sqrt(list_sum(list_transform(embedding, lambda x: x * x))) END AS norm
FROM r
"""
