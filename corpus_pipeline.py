"""From raw documents to training pieces.

Each stage takes all that the one before has kept and returns a DataFrame.
``run`` writes every stage as Parquet on shared storage and reads it again,
so a lost executor never costs more than the stage at work.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tansaku.llm import decontamination, jaccard, quality, secrets, subwords
from tansaku.llm.tables import stored, tokenizer_file
from tansaku.sources.storage import run_dir
from tansaku.sources.tables import table_path


def keep_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that are long enough and don't repeat themselves."""
    return quality.well_written(docs)


def keep_one_of_similar(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group that shares four fifths of its five-word runs."""
    return jaccard.one_of_each(docs)


def keep_uncontaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that quote no benchmark item."""
    return decontamination.decontaminated(docs, spark.read.parquet(table_path(sf_dir, "benchmark")))


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, with their credentials masked."""
    return secrets.redacted(docs).withColumn("n_chars", F.coalesce(F.length("text").cast("long"), "n_chars"))


def encode_pieces(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sampled piece ids of every document."""
    return subwords.encode_texts(docs, tokenizer_file("piece_bpe_32k.model"))


STAGES = [
    ("quality rules", keep_quality),
    ("n-gram Jaccard join", keep_one_of_similar),
    ("benchmark decontamination", keep_uncontaminated),
    ("secret scans", redact_secrets),
    ("SentencePiece encoding", encode_pieces),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents in ``sf_dir``."""
    folder, docs = run_dir(spark, "corpus_pipeline"), spark.read.parquet(table_path(sf_dir, "documents"))
    for number, (_, stage) in enumerate(STAGES, 1):
        docs = stored(stage(spark, docs, sf_dir), folder, f"stage_{number}")
    return docs
