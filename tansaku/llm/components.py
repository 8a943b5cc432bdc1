"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tansaku.session import checkpoint_dir


def _settled(edges: DataFrame) -> bool:
    """Whether every node of ``edges`` leads straight to its root: it has one edge up, and none leads to it."""
    ends = edges.select(F.explode(F.array(
        F.struct(F.col("a").alias("node"), F.lit(1).alias("up")), F.struct(F.col("b").alias("node"), F.lit(0).alias("up")))).alias("e")).select("e.*")
    return ends.groupBy("node").agg(F.sum("up").alias("n"), F.min("up").alias("least")).where(
        "n > 1 or n = 1 and least = 0").agg(F.count("*")).first()[0] == 0


def connected_components(links: DataFrame) -> DataFrame:
    """Label every node of ``links`` (a, b) with the smallest node it reaches: (node, root).

    Alternates two steps until every node is linked with its root alone: every node passes its smallest
    neighbour to its larger neighbours, then to its smaller ones.  Long chains
    fold in a few rounds, and no component has to fit in one task.  Repeated
    links and links of a node with itself change nothing; rows with a NULL end
    are no links.
    """
    checkpoint_dir(links.sparkSession)
    edges = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where(
        "a is not null and b is not null and a <> b").distinct().checkpoint()
    while not _settled(edges):
        both = edges.union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least("a", F.min("b")).alias("m"))
        edges = both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b"))
        least = edges.groupBy("a").agg(F.min("b").alias("m"))
        edges = edges.join(least, "a").select(F.explode(F.array(
            F.struct(F.greatest("b", "m").alias("a"), F.least("b", "m").alias("b")),
            F.struct("a", F.col("m").alias("b")))).alias("e")).select("e.*").where("a <> b").distinct().checkpoint()
    roots = edges.select(F.col("a").alias("node"), F.col("b").alias("root"))
    return roots.union(edges.select(F.col("b").alias("node"), F.col("b").alias("root")).distinct())
