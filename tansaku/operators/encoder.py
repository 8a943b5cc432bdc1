"""A text encoder learned from the catalogue by latent semantic analysis.

Terms that occur in the same passages get similar vectors: these are the leading
singular vectors of the passages' weighted term counts, found by Spark's
distributed decomposition.  A text is the sum of its terms' vectors, scaled to
length one.  The vocabulary is bounded, so the encoder fits on every executor
whatever the size of the catalogue.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.ml.feature import IDF, CountVectorizer
from pyspark.mllib.linalg.distributed import RowMatrix
from pyspark.mllib.util import MLUtils
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tansaku.functions.text import tokenize, tokenize_text
from tansaku.operators.embeddings import DEFAULT_DIM, encode_texts, hashing_encoder, latest_passages, passage_hashes
from tansaku.operators.eval_cases import load_eval_cases
from tansaku.operators.listings import clean_listings
from tansaku.operators.semantic import semantic_search
from tansaku.sources.storage import path_exists, run_dir, table_store
from tansaku.sources.tables import FILTERS_TYPE, read_table

# The most frequent terms are learned; they take 16 MB on every executor.
VOCABULARY = 1 << 16
RECALL_K = 10
TERM_SCHEMA = "term string, vector array<double>"


def learn_terms(texts: DataFrame, dim: int = DEFAULT_DIM, vocabulary: int = VOCABULARY) -> DataFrame:
    """A vector for each frequent term of ``texts`` (text).  Rows without terms teach nothing."""
    spark = texts.sparkSession
    terms = texts.where("text is not null").select(tokenize("text").alias("terms")).where(F.size("terms") > 0).persist()
    try:
        if terms.isEmpty():
            return spark.createDataFrame([], TERM_SCHEMA)
        counts = CountVectorizer(inputCol="terms", outputCol="counts", vocabSize=vocabulary).fit(terms)
        counted = counts.transform(terms).select("counts")
        weights = IDF(inputCol="counts", outputCol="weighted").fit(counted)
        rows = MLUtils.convertVectorColumnsFromML(weights.transform(counted).select("weighted"), "weighted").persist()
        try:
            found = RowMatrix(rows, numCols=len(counts.vocabulary)).computeSVD(min(dim, len(counts.vocabulary)))
            vectors = found.V.toArray() * weights.idf.toArray()[:, None]
        finally:
            rows.unpersist()
    finally:
        terms.unpersist()
    vectors = np.pad(vectors, ((0, 0), (0, dim - vectors.shape[1])))
    return spark.createDataFrame(pd.DataFrame({"term": counts.vocabulary, "vector": vectors.tolist()}), TERM_SCHEMA)


def term_encoder(terms: DataFrame, dim: int = DEFAULT_DIM) -> Callable[[Column], Column]:
    """An encoder Column function from the table that ``learn_terms`` returns.

    A text without known terms becomes a zero vector, and a NULL stays NULL.
    """
    known = terms.toPandas()
    vectors = np.array(known["vector"].tolist(), np.float32).reshape(-1, dim)
    shared = terms.sparkSession.sparkContext.broadcast(({term: k for k, term in enumerate(known["term"])}, vectors))

    def vector(text: str) -> list[float]:
        places, vectors = shared.value
        total = vectors[[places[x] for x in tokenize_text(text) if x in places]].sum(0, dtype=float) if places else np.zeros(dim)
        length = np.linalg.norm(total)
        return (total / length if length > 1e-9 else np.zeros(dim)).tolist()

    @F.pandas_udf("array<double>")
    def encode(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield texts.map(lambda x: vector(x) if x is not None else None)

    return encode


def case_recall(passages: DataFrame, cases: DataFrame, encoder: Callable[[Column], Column], k: int = RECALL_K) -> DataFrame:
    """Share of each case's relevant passages among the ``k`` nearest to its query.

    ``passages`` has property_id and text, ``cases`` request_id, query and the
    relevant ids, all with a passage.  A query with a zero vector finds nothing.
    """
    requests = encode_texts(cases, "query", "query", encoder, "query_vector").select(
        "request_id", "query", "query_vector", F.lit(None).cast(FILTERS_TYPE).alias("filters"), F.lit(k).cast("long").alias("top_k"))
    stored = encode_texts(passages, "text", "passage", encoder).select("property_id", "embedding")
    hits = semantic_search(requests, stored, None, k, filter_scope="lexical").groupBy("request_id").agg(F.collect_set("property_id").alias("found"))
    return cases.join(hits, "request_id", "left").select("request_id", F.coalesce(
        F.size(F.array_intersect("relevant", "found")) / F.size("relevant"), F.lit(0.0)).alias("recall"))


def train_encoder(listings: DataFrame, files: DataFrame, folder: str, present: Callable[[Column], Column] | None = None) -> DataFrame:
    """Learn an encoder from the listings' passages and compare it with the ``present`` one on judged queries.

    The term vectors are written to ``folder``.  Returns one row: the numbers of
    passages and cases, both mean recalls (NULL without cases), and whether the
    learned encoder is better.
    """
    spark = listings.sparkSession
    latest_passages(passage_hashes(clean_listings(listings))).select("property_id", "text").write.parquet(f"{folder}/passages")
    passages = spark.read.parquet(f"{folder}/passages")
    learn_terms(passages).write.parquet(f"{folder}/terms")
    judged = load_eval_cases(files)[0].select(F.concat_ws("#", "file_name", "case_index").alias("request_id"), "query",
                                              F.explode("relevant_property_ids").alias("property_id"))
    judged.join(passages.select("property_id"), "property_id").groupBy("request_id", "query").agg(
        F.collect_set("property_id").alias("relevant")).write.parquet(f"{folder}/cases")
    cases = spark.read.parquet(f"{folder}/cases")
    learned = term_encoder(spark.read.parquet(f"{folder}/terms"))
    means = [case_recall(passages, cases, x).agg(F.avg("recall").alias(name))
             for x, name in ((learned, "recall_at_10"), (present or hashing_encoder(), "baseline_recall_at_10"))]
    counts = [x.agg(F.count("*").alias(name)) for x, name in ((passages, "passages"), (cases, "cases"))]
    return counts[0].crossJoin(counts[1]).crossJoin(means[0]).crossJoin(means[1]).withColumn(
        "adopted", F.coalesce(F.col("recall_at_10") > F.col("baseline_recall_at_10"), F.lit(False)))


def adopted_encoder(spark: SparkSession, root: str) -> Callable[[Column], Column] | None:
    """The encoder last adopted for the tables in ``root``, if there is one."""
    terms = f"{table_store(spark, root, 'encoder')}/terms"
    return term_encoder(spark.read.parquet(terms)) if path_exists(spark, f"{terms}/_SUCCESS") else None


def encoder_training_job(spark: SparkSession, root: str) -> DataFrame:
    """Train an encoder, and put it into service for the embedding refresh if it beats the default one."""
    folder = run_dir(spark, "encoder_training")
    train_encoder(read_table(spark, root, "listings"), read_table(spark, root, "eval_files"), folder).write.parquet(f"{folder}/report")
    report = spark.read.parquet(f"{folder}/report")
    if report.first()["adopted"]:
        spark.read.parquet(f"{folder}/terms").write.mode("overwrite").parquet(f"{table_store(spark, root, 'encoder')}/terms")
    return report
