"""Connected components of large undirected graphs."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from qualitymeter.llm.worktables import stored


def components(edges: DataFrame) -> DataFrame:
    """Label the nodes of ``edges`` (columns ``a`` and ``b``) by component.

    Returns ``node`` and ``label``, which is one of the component's nodes. Each round
    merges every node into its lowest neighbour, in the order of a fixed hash, and
    keeps only edges between merged nodes. A constant share of the nodes goes in every
    round, so long chains and stars of any size take few rounds. Self-loops and
    repeated edges do no harm; nodes without other edges are absent.
    """
    edges = stored(edges.where("a != b").select("a", "b").distinct(), "edges")
    labels = None
    while not edges.isEmpty():
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        lowest = both.groupBy("a").agg(F.min(_ranked("b")).alias("near"))
        merged = stored(lowest.select(F.col("a").alias("node"),
                                      F.least("near", _ranked("a"))["node"].alias("into")), "merged-nodes")
        if labels is None:
            labels = merged.withColumnRenamed("into", "label")
        else:
            moved = merged.select(F.col("node").alias("label"), "into")
            labels = stored(labels.join(moved, "label", "left")
                            .select("node", F.coalesce("into", "label").alias("label")), "labels")
        a = merged.select(F.col("node").alias("a"), F.col("into").alias("new_a"))
        b = merged.select(F.col("node").alias("b"), F.col("into").alias("new_b"))
        edges = stored(edges.join(a, "a").join(b, "b").where("new_a != new_b")
                       .select(F.col("new_a").alias("a"), F.col("new_b").alias("b")).distinct(), "edges")
    return labels if labels is not None else edges.select(F.col("a").alias("node"), F.col("b").alias("label"))


def _ranked(node: str) -> Column:
    return F.struct(F.xxhash64(node).alias("rank"), F.col(node).alias("node"))
