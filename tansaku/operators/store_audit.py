"""Listings that search can't find or shows without data, because its stores disagree."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tansaku.operators.embeddings import DEFAULT_DIM, latest_passages, passage_hashes, usable_vector
from tansaku.operators.features import latest_features
from tansaku.operators.lexical import standing_keyword_index
from tansaku.operators.listings import clean_listings
from tansaku.sources.tables import read_table


def search_store_audit(clean: DataFrame, keywords: DataFrame, vectors: DataFrame, snapshots: DataFrame) -> DataFrame:
    """Every listing id with at least one problem, and its problems in a fixed order.

    ``keywords`` is the standing keyword index.  An id that only the vector
    store or the snapshots know is 'not_listed' and has no other problem.
    """
    def marked(rows: DataFrame, name: str, value: Column = F.lit(True)) -> DataFrame:
        return rows.groupBy("property_id").agg(F.max(value).alias(name))

    passages = latest_passages(passage_hashes(clean)).select("property_id", F.col("text_hash").alias("current"))
    stored = vectors.groupBy("property_id").agg(
        F.max(~usable_vector(F.col("embedding"), DEFAULT_DIM)).alias("bad"), F.collect_set("text_hash").alias("hashes"))
    known = marked(clean, "listed").join(marked(latest_features(snapshots), "featured"), "property_id", "full").join(stored, "property_id", "full")
    words = marked(keywords.select(F.explode("entries.property_id").alias("property_id")), "worded")
    stale = F.exists("hashes", lambda h: h != F.col("current"))
    checks = {"no_keywords": F.col("worded").isNull(), "no_passage": F.col("current").isNull(), "no_vector": F.col("hashes").isNull(),
              "bad_vector": F.col("bad"), "stale_vector": stale, "no_features": F.col("featured").isNull()}
    found = F.when(F.col("listed").isNull(), F.array(F.lit("not_listed"))).otherwise(
        F.array_compact(F.array(*[F.when(check, F.lit(name)) for name, check in checks.items()])))
    return known.join(words, "property_id", "left").join(passages, "property_id", "left").select(
        "property_id", found.alias("problems")).where(F.size("problems") > 0)


def search_store_audit_job(spark: SparkSession, root: str) -> DataFrame:
    return search_store_audit(clean_listings(read_table(spark, root, "listings")), standing_keyword_index(spark, root),
                              read_table(spark, root, "listing_vectors"), read_table(spark, root, "listing_snapshots"))
