"""Merkle manifest of a dataset: one root digest, and a proof for every row.

Rows are the leaves of one tree per source, and the roots of those trees are the
leaves of a tree over all sources.  Every node is kept as a record that leads
from its digest to those of its children.  A proof starts at the root and
follows the digits of the row's rank down these records; the children it passes
by are what a holder of the row needs to compute the root again.

Records are kept in packs, each a subtree of a few hundred leaves.  One task
builds or descends a pack, so trees of any size take few shuffles, and a large
source spreads over as many tasks as it has packs.
"""

from __future__ import annotations

import hashlib
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tansaku.llm.tables import sized, stored
from tansaku.sources.storage import run_dir

FAN = 3
HEIGHT = 6
PACK = FAN ** HEIGHT
COLUMNS = ("doc_id", "source", "lang", "n_chars", "text")

PATH = "array<struct<before: string, after: string>>"
_PATH = pa.list_(pa.struct([("before", pa.string()), ("after", pa.string())]))
_RECORDS = "tree string, pack long, height int, digest string, children array<string>, top boolean, total long"


def row_digest(*values: Column) -> Column:
    """SHA-256 over the lengths and texts of ``values``; a NULL differs from an empty text."""
    texts = [value.cast("string") for value in values]
    return F.sha2(F.concat(*(F.coalesce(F.concat(F.octet_length(x), F.lit(":"), x), F.lit("-")) for x in texts)), 256)


@dataclass
class Manifest:
    """``rows`` (tree, place, leaf, doc_id, source and kept columns) with the records of both kinds of tree, lowest packs first."""

    rows: DataFrame
    sources: DataFrame
    row_packs: list[DataFrame]
    source_packs: list[DataFrame]
    root: str | None


def _placed(rows: DataFrame, order: list[str], folder: str, name: str) -> DataFrame:
    """Number the rows of each ``tree`` from 0 on, in ``order``, and add how many the tree has."""
    # Sorted files hold the rows in order; a row's place is that in its file plus the rows of its tree in earlier ones.
    rows = stored(rows.repartitionByRange("tree", *order).sortWithinPartitions("tree", *order).withColumn(
        "place", F.monotonically_increasing_id()), folder, name).withColumn("file", F.shiftright("place", 33))
    files = rows.groupBy("tree", "file").agg(F.min("place").alias("first"), F.count("*").alias("n"))
    tree = Window.partitionBy("tree")
    files = stored(files.select("tree", "file", (F.sum("n").over(tree.orderBy("file")) - F.col("n") - F.col("first")).alias("shift"),
                                F.sum("n").over(tree).alias("total")), folder, f"{name}_files")
    return rows.join(sized(files), ["tree", "file"]).withColumn("place", F.col("place") + F.col("shift")).drop("file", "shift")


def _packed(key: tuple, nodes: pa.Table) -> pa.Table:
    """The records of one pack, from its lowest nodes up."""
    order = np.argsort(nodes.column("place").to_numpy())
    level = nodes.column("digest").take(order).to_pylist()
    height, total = 0, nodes.column("total")[0].as_py()
    records = [] if total > 1 else [(0, level[0], [])]
    while total > 1 and height < HEIGHT:
        height, total = height + 1, -(-total // FAN)
        runs = [level[k:k + FAN] for k in range(0, len(level), FAN)]
        level = [hashlib.sha256("".join(run).encode()).hexdigest() for run in runs]
        records += zip([height] * len(runs), level, runs)
    heights, digests, children = zip(*records)
    n = len(records)
    return pa.table([pa.array([key[0].as_py()] * n, pa.string()), pa.array([key[1].as_py()] * n, pa.int64()), pa.array(heights, pa.int32()),
                     pa.array(digests), pa.array(children, pa.list_(pa.string())), pa.array([k == n - 1 for k in range(n)]), pa.array([total] * n, pa.int64())],
                    ["tree", "pack", "height", "digest", "children", "top", "total"])


def _build(nodes: DataFrame, folder: str, name: str) -> list[DataFrame]:
    """Packs over ``nodes`` (tree, place, total, digest), level by level, until every tree has one top."""
    packs = []
    while not packs or (packs[-1].agg(F.max("total")).first()[0] or 0) > 1:
        nodes = nodes.select("tree", F.expr(f"place div {PACK}").alias("pack"), "place", "digest", "total")
        packs.append(stored(nodes.groupBy("tree", "pack").applyInArrow(_packed, _RECORDS), folder, f"{name}_{len(packs)}"))
        nodes = packs[-1].where("top").select("tree", F.col("pack").alias("place"), "digest", "total")
    return packs


def manifest(docs: DataFrame, columns: tuple[str, ...] = COLUMNS, keep: tuple[str, ...] = ()) -> Manifest:
    """Build the trees over all rows of ``docs`` (doc_id, source and the digested ``columns``).

    Sources are ordered bytewise, NULL first, and the rows of a source by
    doc_id, those without one first.  Rows that share an id are ordered by their digests;
    repeated rows are leaves of their own.  Long texts enter only as digests.  ``keep`` names
    columns to carry along with the rows; all others are ignored.  An empty
    table has no root.
    """
    folder = run_dir(docs.sparkSession, "manifest")
    leaves = stored(docs.select(
        F.coalesce(F.concat(F.lit("1"), docs["source"]), F.lit("0")).alias("tree"), docs["doc_id"].cast("long"), docs["source"],
        row_digest(*(docs[c] for c in columns)).alias("leaf"), *keep), folder, "leaves")
    rows = stored(_placed(leaves, ["doc_id", "leaf"], folder, "sorted"), folder, "rows")
    row_packs = _build(rows.select("tree", "place", "total", F.col("leaf").alias("digest")), folder, "row_packs")
    subroots = row_packs[-1].where("top").select(F.lit("").alias("tree"), F.col("tree").alias("source_tree"), F.col("digest").alias("subroot"))
    sources = stored(_placed(subroots, ["source_tree"], folder, "subroots"), folder, "sources")
    source_packs = _build(sources.withColumnRenamed("subroot", "digest"), folder, "source_packs")
    root = source_packs[-1].where("top").first()
    return Manifest(rows, sources, row_packs, source_packs, root and root["digest"])


def _walk(digest: str, place: int, height: int, children: dict[str, list[str]]) -> list[tuple[str, str]]:
    """Follow the digits of ``place`` down from ``digest``; what stands beside the path, lowest level first."""
    path = []
    for level in reversed(range(height)):
        at, run = place // FAN ** level % FAN, children[digest]
        path.append(("".join(run[:at]), "".join(run[at + 1:])))
        digest = run[at]
    return path[::-1]


def _descend(packs: list[DataFrame], asked: DataFrame, above: DataFrame) -> DataFrame:
    """Add to each row of ``asked`` (tree, place, ...) its ``path`` to the root.  ``above`` (tree, path) leads on from the tops."""
    above = above.withColumn("pack", F.lit(0).cast("long"))
    schema = asked.withColumn("pack", F.lit(0).cast("long")).withColumn("path", F.lit(None).cast(PATH)).schema

    def follow(rows: pa.Table, records: pa.Table) -> pa.Table:
        children = dict(zip(records.column("digest").to_pylist(), records.column("children").to_pylist()))
        top = records.filter(records.column("top"))
        paths = []
        if len(rows):
            start, height, rest = (top.column(c)[0].as_py() for c in ("digest", "height", "path"))
            rest = [(x["before"], x["after"]) for x in rest]
            paths = [_walk(start, place % PACK, height, children) + rest for place in rows.column("place").to_pylist()]
        ends = np.cumsum([0, *map(len, paths)]).astype(np.int32)
        steps = pa.StructArray.from_arrays([pa.array([x[k] for path in paths for x in path], pa.string()) for k in (0, 1)], fields=list(_PATH.value_type))
        return rows.append_column("path", pa.ListArray.from_arrays(pa.array(ends), steps))

    for level in reversed(range(len(packs))):
        # Above the lowest level, the packs below are what is asked for.
        rows = asked if not level else asked.select("tree", F.expr(f"place div {PACK ** level}").alias("place")).distinct()
        rows = rows.withColumn("pack", F.expr(f"place div {PACK}"))
        tops = packs[level].where("top").join(above, ["tree", "pack"]).select("tree", "pack", "height", "digest", "children", "top", "path")
        records = tops.unionByName(packs[level].where("not top").drop("total"), allowMissingColumns=True)
        kind = schema if not level else "tree string, place long, pack long, path " + PATH
        found = rows.groupBy("tree", "pack").cogroup(records.groupBy("tree", "pack")).applyInArrow(follow, kind)
        above = found.select("tree", F.col("place").alias("pack"), "path") if level else found.drop("pack")
    return above


def proofs(made: Manifest, rows: DataFrame | None = None) -> DataFrame:
    """Proof of each of the manifest's rows, or of those in ``rows``, a part of ``made.rows``.

    Adds ``subroot`` (the root of the row's source) and ``path``: for each level
    from the row up, the digests before and after it in its run.
    """
    start = made.rows.sparkSession.createDataFrame([("", [])], f"tree string, path {PATH}")
    sources = _descend(made.source_packs, made.sources, start).select(F.col("source_tree").alias("tree"), "subroot", "path")
    found = _descend(made.row_packs, made.rows if rows is None else rows, sources.select("tree", "path"))
    subroots = made.sources.select(F.col("source_tree").alias("tree"), "subroot")
    return found.join(sized(subroots), "tree").drop("tree", "place", "total")


def folded_root(leaf: Column | str, path: Column | str) -> Column:
    """The root that a row's digest and its proof lead to."""
    leaf = F.col(leaf) if isinstance(leaf, str) else leaf
    return F.aggregate(path, leaf, lambda digest, step: F.sha2(F.concat(step["before"], digest, step["after"]), 256))


def path_digest(path: Column | str) -> Column:
    """SHA-256 over all digests of a proof, from the row up."""
    return F.sha2(F.array_join(F.transform(path, lambda step: F.concat(step["before"], step["after"])), ""), 256)
