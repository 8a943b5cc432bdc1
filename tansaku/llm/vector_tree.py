"""Approximate nearest neighbours by inner product in a tree of k-means cells.

The tree is fitted on a bounded sample and then takes in every vector.  A query
walks it best bin first: a priority queue always opens the node that promises the
largest product, until enough leaves are visited.  How many are enough is measured:
for a few queries the true neighbours are found among all vectors, and visits
widen until the leaves hold the wanted share of them.

Leaves that lie side by side share a shelf of bounded size, and shelves and blocks
of queries meet in tasks.  Equal vectors count as one point, which keeps only as many ids as a result can
hold.  So copies cost nothing, however many there are.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tansaku.llm.tables import sized, stored
from tansaku.sources.storage import run_dir
from tansaku.sources.tables import table_path

TOP = 20
RECALL = 0.95
SAMPLE = 50_000  # vectors that the tree is fitted on
TRIALS = 300  # queries that tell how many leaves to visit
FAN = 8
LEAF = 40  # sampled vectors in a leaf at most
STEPS = 8
REACH = 3  # standard deviations of its members that a node may exceed its centre by
SHELF = 1 << 12  # points
QUERIES = 1 << 16
_ROWS = 512
_BATCH = 2000


@dataclass
class Tree:
    """Of all nodes the ``centres``, the ``spreads`` of their members and the ranges of their ``children``; a leaf has none."""

    centres: np.ndarray
    spreads: np.ndarray
    children: list[range]

    def leaf_of(self, vectors: np.ndarray) -> np.ndarray:
        """The leaf of each vector: from the root down, always the nearest centre."""
        node = np.zeros(len(vectors), np.int64)
        pending = [0]
        while pending:
            top = pending.pop()
            rows = np.flatnonzero(node == top)
            if len(rows) and self.children[top]:
                below = self.children[top]
                node[rows] = below.start + _nearest(vectors[rows], self.centres[below.start:below.stop])
                pending += below
        return node

    def visits(self, vectors: np.ndarray, leaves: int | None = None) -> Iterator[list[int]]:
        """For each vector, the first ``leaves`` leaves (all if None) that a best-bin-first walk reaches."""
        for low in range(0, len(vectors), _ROWS):
            some = vectors[low:low + _ROWS]
            for fit in (-some @ self.centres.T - REACH * np.linalg.norm(some, axis=1)[:, None] * self.spreads).tolist():
                queue, found = [(0.0, 0)], []
                while queue and (leaves is None or len(found) < leaves):
                    _, node = heapq.heappop(queue)
                    if self.children[node]:
                        for child in self.children[node]:
                            heapq.heappush(queue, (fit[child], child))
                    else:
                        found.append(node)
                yield found


def _nearest(vectors: np.ndarray, centres: np.ndarray) -> np.ndarray:
    return np.argmin((centres ** 2).sum(axis=1) - 2 * vectors @ centres.T, axis=1)


def fit_tree(vectors: np.ndarray, fan: int = FAN, leaf: int = LEAF) -> Tree:
    """Split ``vectors`` by k-means again and again, until at most ``leaf`` are together or they can't be told apart."""
    pick = np.random.default_rng(0)
    centres, spreads, children, pending = [vectors.mean(axis=0)], [0.0], [range(0)], [(0, np.arange(len(vectors)))]
    while pending:
        node, rows = pending.pop()
        spreads[node] = ((vectors[rows] - centres[node]) ** 2).mean() ** 0.5
        if len(rows) <= leaf:
            continue
        own = vectors[rows]
        middle = own[pick.choice(len(rows), fan, replace=False)]
        for _ in range(STEPS):
            cell = _nearest(own, middle)
            held = np.unique(cell)
            middle = np.array([own[cell == k].mean(axis=0) for k in held])
        cell = _nearest(own, middle)
        if len(np.unique(cell)) < 2:
            continue
        children[node] = range(len(centres), len(centres) + len(middle))
        pending += [(len(centres) + k, rows[cell == k]) for k in range(len(middle))]
        centres += list(middle)
        spreads += [0.0] * len(middle)
        children += [range(0)] * len(middle)
    return Tree(np.array(centres), np.array(spreads), children)


def _matrix(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return column.flatten().to_numpy().reshape(len(column), -1) if len(column) else np.zeros((0, 1))


def _points(vectors: DataFrame, top: int) -> DataFrame:
    """Distinct vectors: ``point`` names one, ``ids`` are the smallest that hold it, one more than a result needs."""
    ranked = vectors.withColumn("rank", F.row_number().over(Window.partitionBy("point").orderBy("vec_id"))).where(F.col("rank") <= top + 1)
    return ranked.groupBy("point").agg(F.first("vector").alias("vector"), F.sort_array(F.collect_list("vec_id")).alias("ids"))


def _in_leaves(points: DataFrame, tree: Tree) -> DataFrame:
    shared = points.sparkSession.sparkContext.broadcast(tree)

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            leaf = shared.value.leaf_of(_matrix(batch.column(1))) if len(batch) else np.zeros(0, np.int64)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(leaf)], [*batch.schema.names, "leaf"])

    return points.select("point", "vector", "ids").mapInArrow(place, points.select("point", "vector", "ids").schema.add("leaf", "long"))


def enough_leaves(points: DataFrame, tree: Tree, asked: np.ndarray, top: int, recall: float) -> int:
    """Leaves to visit so that they hold the share ``recall`` of the true neighbours of the vectors ``asked``."""
    shared = points.sparkSession.sparkContext.broadcast(asked)

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if len(batch):
                fit = shared.value @ _matrix(batch.column(0)).T
                best = np.argsort(-fit, axis=1)[:, :top + 1]
                trial = np.repeat(np.arange(len(fit)), best.shape[1])
                yield pa.RecordBatch.from_arrays([pa.array(trial), pa.array(fit[trial, best.ravel()]), batch.column(1).take(pa.array(best.ravel()))],
                                                 ["trial", "score", "leaf"])

    found = points.select("vector", "leaf").mapInArrow(search, "trial long, score double, leaf long").withColumn(
        "rank", F.row_number().over(Window.partitionBy("trial").orderBy(F.desc("score")))).where(F.col("rank") <= top + 1)
    order = [{leaf: k for k, leaf in enumerate(leaves)} for leaves in tree.visits(asked)]
    needed = sorted(order[x.trial][x.leaf] for x in found.collect())
    return needed[max(0, int(np.ceil(recall * len(needed))) - 1)] + 1


def shelves(sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First shelf of each leaf and how many it fills, from the leaves' ``sizes``: small leaves share one."""
    first, parts, shelf, held = np.zeros(len(sizes), np.int64), np.maximum(1, -(-sizes // SHELF)), 0, 0
    for leaf, size in enumerate(sizes.tolist()):
        if held and held + size > SHELF:
            shelf, held = shelf + 1, 0
        first[leaf], held = shelf, held + size
        if parts[leaf] > 1:
            shelf, held = shelf + int(parts[leaf]), 0
    return first, parts


def _best(asked: pa.Table, points: pa.Table, top: int) -> pa.Table:
    """The best ids on a shelf for each query, among the leaves that it visits."""
    out = [(np.zeros(0, np.int64), np.zeros(0), np.zeros(0, np.int64))]
    points = points.sort_by("leaf")
    vectors, ids = _matrix(points.column("vector")), points.column("ids").combine_chunks()
    first, every = np.append(0, np.cumsum(ids.value_lengths().to_numpy())), ids.flatten().to_numpy()
    owner, leaf = np.repeat(np.arange(len(points)), np.diff(first)), points.column("leaf").to_numpy()
    for low in range(0, len(asked) if len(points) else 0, _ROWS):
        some = asked.slice(low, _ROWS)
        queries, visited = _matrix(some.column("vector")), some.column("leaves").combine_chunks()
        query, goal = np.repeat(np.arange(len(some)), visited.value_lengths().to_numpy()), visited.flatten().to_numpy()
        fit = np.full((len(some), len(points)), -np.inf)
        for k in np.unique(goal):
            rows, (a, b) = query[goal == k], np.searchsorted(leaf, (k, k + 1))
            fit[rows, a:b] = queries[rows] @ vectors[a:b].T
        fit = fit[:, owner]
        n = min(top + 1, len(every))
        # All that tie with the last one stay for the choice by id.
        least = np.partition(fit, len(every) - n, axis=1)[:, len(every) - n]
        query, place = np.nonzero((fit >= least[:, None]) & (fit > -np.inf))
        score, vec_id = fit[query, place], every[place]
        order = np.lexsort((vec_id, -score, query))
        query = query[order]
        kept = np.arange(len(query)) - np.searchsorted(query, query) < n
        out.append((query[kept] + low, score[order[kept]], vec_id[order[kept]]))
    query, score, vec_id = (np.concatenate(x) for x in zip(*out))
    return pa.table({"point": asked.column("point").take(pa.array(query)), "score": score, "vec_id": vec_id})


def nearest_vectors(vectors: DataFrame, asked: Column, top: int = TOP, recall: float = RECALL, sample: int = SAMPLE) -> DataFrame:
    """The ``top`` vectors of the largest inner product for every row of ``vectors`` (vec_id, embedding) that fulfils ``asked``.

    Returns query_id, rank (from 1), vec_id and score, computed from the vectors in double
    precision; ties go to the smaller vec_id.  A query doesn't find its own id.  ``recall`` is
    the share of true neighbours that the visited leaves should hold.

    Vectors that are NULL, all zero, or hold a NULL or non-finite number take
    no part, nor do rows without an id and vectors of another length than most.  A
    repeated id is found as often as it stands there.  Other columns are ignored.
    """
    spark = vectors.sparkSession
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", str(_BATCH))
    folder = run_dir(spark, "nearest_vectors")
    usable = vectors.select(vectors["vec_id"].cast("long"), vectors["embedding"].cast("array<double>").alias("vector"), F.coalesce(asked, F.lit(False)).alias("asked")).where(
        F.col("vec_id").isNotNull() & F.forall("vector", lambda x: x.isNotNull() & (F.abs(x) < float("inf"))) & F.exists("vector", lambda x: x != 0))
    size = usable.groupBy(F.size("vector").alias("size")).count().orderBy(F.desc("count"), "size").first()
    if not size:
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    # Two hashes, so that different vectors don't share a name by chance.
    usable = usable.where(F.size("vector") == size["size"]).withColumn(
        "point", F.concat_ws(":", F.xxhash64("vector"), F.xxhash64(F.lit(1), "vector")))
    points = stored(_points(usable.select("vec_id", "vector", "point"), top), folder, "points")
    queries = stored(usable.where("asked").select("point", F.col("vec_id").alias("query_id")), folder, "queries")

    drawn = points.orderBy(F.xxhash64("point")).limit(sample).select("vector").toArrow().column(0)
    tree = fit_tree(_matrix(drawn))
    points = stored(_in_leaves(points, tree), folder, "leaves")
    wanted = stored(points.join(queries.select("point").distinct(), "point", "left_semi").select("point", "vector"), folder, "wanted")
    trials = _matrix(wanted.orderBy(F.xxhash64(F.lit(2), "point")).limit(TRIALS).select("vector").toArrow().column(0))
    leaves = enough_leaves(points, tree, trials, top, recall) if len(trials) else 1
    sizes = np.zeros(len(tree.children), np.int64)
    for leaf, n in points.groupBy("leaf").count().collect():
        sizes[leaf] = n
    shared = spark.sparkContext.broadcast((tree, *shelves(sizes)))

    def visit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tree, first, parts = shared.value
        for batch in batches:
            rows, goals = [], []
            for row, found in enumerate(tree.visits(_matrix(batch.column(1)), leaves) if len(batch) else []):
                own: dict[int, list[int]] = {}
                for leaf in found:
                    for shelf in range(first[leaf], first[leaf] + parts[leaf]):
                        own.setdefault(shelf, []).append(leaf)
                rows += [row] * len(own)
                goals += own.items()
            yield pa.RecordBatch.from_arrays([*(x.take(pa.array(rows, pa.int64())) for x in batch.columns), pa.array([x for x, _ in goals], pa.int64()),
                                              pa.array([x for _, x in goals], pa.list_(pa.int64()))], ["point", "vector", "shelf", "leaves"])

    # Many queries come in several blocks, and each shelf meets all of them.
    blocks = 1 + wanted.count() // QUERIES
    visits = wanted.mapInArrow(visit, "point string, vector array<double>, shelf long, leaves array<long>").withColumn(
        "block", F.pmod(F.xxhash64("point"), F.lit(blocks)))
    place = spark.createDataFrame([(k, int(a), int(n)) for k, (a, n) in enumerate(zip(*shelves(sizes)))], "leaf long, first long, parts long")
    stock = points.join(F.broadcast(place), "leaf").select(
        "vector", "ids", "leaf", (F.col("first") + F.pmod(F.xxhash64("point"), "parts")).alias("shelf"),
        F.explode(F.sequence(F.lit(0).cast("long"), F.lit(blocks - 1).cast("long"))).alias("block"))
    found = visits.groupBy("shelf", "block").cogroup(stock.groupBy("shelf", "block")).applyInArrow(
        lambda asked, points: _best(asked, points, top), "point string, score double, vec_id long")
    best = found.withColumn("rank", F.row_number().over(Window.partitionBy("point").orderBy(F.desc("score"), "vec_id"))).where(F.col("rank") <= top + 1)
    best = best.groupBy("point").agg(F.sort_array(F.collect_list(F.struct("rank", "vec_id", "score"))).alias("found"))
    own = F.filter("found", lambda x: x["vec_id"] != F.col("query_id"))
    return queries.join(best, "point").select("query_id", F.posexplode(F.slice(own, 1, top)).alias("rank", "x")).select(
        "query_id", (F.col("rank") + 1).alias("rank"), "x.vec_id", "x.score")


def embedding_neighbours_job(spark: SparkSession, root: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth one."""
    return nearest_vectors(spark.read.parquet(table_path(root, "embeddings")), F.col("vec_id") % 20 == 0)
