"""How much a listing's position alone drives clicks.

A listing is acted on when the user looks at its position and finds it
attractive.  Expectation maximisation tells both apart, as the same listing is shown
at different positions.  Showings are counted once per listing and position.  A
listing's attractiveness follows from its own counts and from the examination of the
positions in earlier rounds, so a round needs no state on the executors and
returns one row per position.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tansaku.operators.feedback import ACCEPTED_ACTIONS
from tansaku.sources.storage import run_dir
from tansaku.sources.tables import read_table

ROUNDS = 50
START = 0.5


def showings(search_logs: DataFrame, feedback: DataFrame) -> DataFrame:
    """Per listing, its positions with the showings there and those acted on.  Repeated rows count once."""
    shown = search_logs.select("request_id", F.posexplode("result_property_ids").alias("position", "property_id")).where(
        "property_id is not null").distinct()
    acted = feedback.where(F.col("action").isin(*ACCEPTED_ACTIONS)).select("request_id", "property_id").distinct().withColumn("acted", F.lit(1))
    cells = shown.join(acted, ["request_id", "property_id"], "left").groupBy("property_id", (F.col("position") + 1).cast("long").alias("position")).agg(
        F.count(F.lit(1)).alias("shown"), F.count("acted").alias("acted"))
    return cells.groupBy("property_id").agg(F.collect_list(F.struct("position", "shown", "acted")).alias("cells"))


def _unseen(e: np.ndarray, a: np.ndarray) -> np.ndarray:
    """Chance that a position was looked at although the listing there drew no action."""
    return np.divide(e * (1 - a), 1 - e * a, out=np.zeros_like(e), where=e * a < 1)


def position_bias(shown: DataFrame, rounds: int = ROUNDS) -> DataFrame:
    """Examination of each position relative to the first, after ``rounds`` rounds over the rows of ``showings``."""
    spark = shown.sparkSession
    totals = {r[0]: (r[1], r[2]) for r in shown.select(F.inline("cells")).groupBy("position").agg(F.sum("shown"), F.sum("acted")).collect()}
    places = np.array(sorted(totals), np.int64)
    history = [np.full(len(places), START)]

    def expected(past: list[np.ndarray]):
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                cells = batch.column(0)
                row = np.repeat(np.arange(len(cells)), cells.value_lengths().to_numpy())
                position, n, hit = (x.to_numpy() for x in cells.flatten().flatten())
                at, n_row = np.searchsorted(places, position), np.bincount(row, n, len(cells))
                a = np.full(len(cells), START)
                for e in past[:-1]:
                    # The same chance for the listing, with the roles of both factors exchanged.
                    a = np.bincount(row, hit + (n - hit) * _unseen(a[row], e[at]), len(cells)) / n_row
                looked = np.bincount(at, hit + (n - hit) * _unseen(past[-1][at], a[row]), len(places))
                yield pa.RecordBatch.from_arrays([pa.array(places), pa.array(looked)], ["position", "looked"])
        return run

    for _ in range(rounds if len(places) else 0):
        looked = dict(shown.select("cells").mapInArrow(expected(history), "position long, looked double").groupBy("position").agg(F.sum("looked")).collect())
        history.append(np.array([looked[p] / totals[p][0] for p in places.tolist()]))
    first = dict(zip(places.tolist(), history[-1].tolist()))
    rows = [(p, *totals[p], first[p] / first[1] if first.get(1) else None) for p in places.tolist()]
    return spark.createDataFrame(rows, "position long, shown long, acted long, examination double")


def position_bias_job(spark: SparkSession, root: str) -> DataFrame:
    path = f"{run_dir(spark, 'position_bias')}/showings"
    showings(read_table(spark, root, "search_logs"), read_table(spark, root, "feedback_events")).write.parquet(path)
    return position_bias(spark.read.parquet(path))
