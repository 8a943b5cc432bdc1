"""Backtest of the ranker on weeks after its training data.

The ranker is trained as of four weeks ago and then orders the requests of each
week since.  Comparing it with plain retrieval order shows what it adds, and
comparing the weeks shows how fast it ages.
"""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tansaku.functions.timeutil import parse_as_of
from tansaku.operators.metrics import ranking_metrics_by_request
from tansaku.operators.ranker import RankerModel, RankerParams, score_candidates
from tansaku.operators.ranker_data import ranker_training_set, zero_fill
from tansaku.plans.ranker_training import train_and_evaluate, training_sides
from tansaku.sources.tables import read_table, time_bound

WEEKS = 4
# Retrieval orders to compare with, and the logged rank that each follows.
ORDERS = {"fused": "rrf_rank", "keyword": "lexical_rank", "vector": "semantic_rank"}
_NO_RANK = 2**62
_WEEK = 7 * 86_400_000_000


def unseen_rows(log: DataFrame, feedback: DataFrame, cut: datetime, as_of: datetime | None = None) -> DataFrame:
    """Labelled rows of requests that were first served after ``cut``, with their time and logged ranks (``by_...``)."""
    ranked = log.select("*", *[F.coalesce(F.col(c), F.lit(_NO_RANK)).cast("long").alias(f"by_{c}") for c in ORDERS.values()])
    rows = ranker_training_set(ranked, feedback, as_of, keep=("ts", *(f"by_{c}" for c in ORDERS.values())))
    return rows.join(log.where(time_bound("ts", until=cut)).select("request_id").distinct(), "request_id", "left_anti")


def weekly_comparison(rows: DataFrame, cut: datetime, score: str = "score") -> DataFrame:
    """Mean NDCG@10 per week after ``cut`` under the ranker's ``score`` and each retrieval order.

    ``gain`` is the ranker's mean lead over fused retrieval, with a 95 % interval
    from the spread between requests.
    """
    since = F.unix_micros(F.min("ts")) - F.unix_micros(F.lit(cut))
    found = rows.groupBy("request_id").agg(F.ceil(since / F.lit(_WEEK)).cast("long").alias("week"))
    for name, by in {"ranker": F.col(score), **{k: -F.col(f"by_{c}") for k, c in ORDERS.items()}}.items():
        ndcg = ranking_metrics_by_request(rows.withColumn("_by", by), "_by", tiebreak=("by_lexical_rank", "property_id"))
        found = found.join(ndcg.select("request_id", F.col("ndcg_at_10").alias(name)), "request_id")
    lead = F.col("ranker") - F.col("fused")
    error = 1.96 * F.stddev_samp(lead) / F.sqrt(F.count("*"))
    return found.groupBy("week").agg(
        F.count("*").alias("requests"), *[F.avg(k).alias(f"{k}_ndcg") for k in ("ranker", *ORDERS)],
        F.avg(lead).alias("gain"), (F.avg(lead) - error).alias("gain_low"), (F.avg(lead) + error).alias("gain_high"))


def backtest(log: DataFrame, feedback: DataFrame, as_of=None, params: RankerParams | None = None) -> tuple[RankerModel, DataFrame]:
    """Train as of ``WEEKS`` weeks before ``as_of``; return that ranker and the comparison of the weeks since."""
    end = parse_as_of(as_of)
    cut = end - timedelta(weeks=WEEKS)
    model, _ = train_and_evaluate(*training_sides(log, feedback, cut), params)
    return model, weekly_comparison(score_candidates(zero_fill(unseen_rows(log, feedback, cut, end)), model), cut)


def ranker_backtest_job(spark: SparkSession, root: str) -> DataFrame:
    return backtest(read_table(spark, root, "ranking_log"), read_table(spark, root, "feedback_events"))[1]
