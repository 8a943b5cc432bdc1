"""Nearest vectors against all inner products."""

import numpy as np
from pyspark.sql import functions as F

from tansaku.llm import vector_tree

SCHEMA = "vec_id long, embedding array<float>, point string, leaf int"


def nearest(rows, asked, top):
    usable = [(i, np.array(v, float)) for i, v in rows if i is not None and v and len(v) == 8 and None not in v and np.isfinite(v).all() and any(v)]
    out = {}
    for i, v in usable:
        if asked(i):
            out[i] = sorted((-round(float(v @ x), 9), j) for j, x in usable if j != i)[:top]
    return {(i, k + 1, j, -s) for i, found in out.items() for k, (s, j) in enumerate(found)}


def test_exact_when_all_leaves_are_visited(spark):
    pick = np.random.default_rng(3)
    rows = [(k, pick.normal(size=8).astype(np.float32).tolist()) for k in range(300)]
    # Many copies of one vector, a few of another, and rows that take no part.
    rows += [(1000 + k, rows[0][1]) for k in range(60)] + [(2000 + k, rows[1][1]) for k in range(3)]
    rows += [(3000, None), (3005, []), (3010, [0.0] * 8), (3015, [1.0] * 7 + [None]), (3020, [float("nan")] * 8), (3025, [float("inf")] + [1.0] * 7), (3030, [1.0] * 5), (None, rows[2][1])]
    table = spark.createDataFrame([(*x, "x", 1) for x in rows], SCHEMA)
    for top in (5, 20):
        got = vector_tree.nearest_vectors(table.repartition(5), F.col("vec_id") % 5 == 0, top, recall=1.0).collect()
        want = nearest(rows, lambda i: i % 5 == 0, top)
        assert len(got) == len(want) and {(x.query_id, x.rank, x.vec_id, round(x.score, 9)) for x in got} == want


def test_few_rows(spark):
    table = spark.createDataFrame([(5, [1.0, 0.0], "x", 1), (6, [0.5, 1.0], "x", 1)], SCHEMA)
    asked = F.col("vec_id") % 5 == 0
    assert [tuple(x) for x in vector_tree.nearest_vectors(table, asked).collect()] == [(5, 1, 6, 0.5)]
    for none in (table.where("false"), table.where("vec_id = 5"), table.where("vec_id = 6")):
        assert vector_tree.nearest_vectors(none, asked).count() == 0


def test_recall_and_large_leaves():
    pick = np.random.default_rng(4)
    vectors = pick.normal(size=(60, 16)).repeat(50, axis=0) + pick.normal(size=(3000, 16)) * 0.2
    tree = vector_tree.fit_tree(vectors)
    leaf, asked = tree.leaf_of(vectors), vectors[::50]
    assert all(not tree.children[k] for k in np.unique(leaf))
    found = [np.isin(leaf[np.argsort(-(vectors @ q))[:20]], leaves).mean() for q, leaves in zip(asked, tree.visits(asked, 12))]
    assert np.mean(found) > 0.9
    first, parts = vector_tree.shelves(np.array([10, 0, vector_tree.SHELF * 3 - 5, 7, vector_tree.SHELF - 7, 1]))
    assert (first.tolist(), parts.tolist()) == ([0, 0, 1, 4, 4, 5], [1, 1, 3, 1, 1, 1])
