"""Exact top-k search by inner product with one KD-tree per shard.

Vectors are dealt into shards of bounded size. Each shard builds a tree by median
splits and keeps the tight box of every node. A query visits the nodes best first
and stops when no box can reach its kth best score so far. That score, found in the
query's own shard first, travels to all other shards.
"""

from __future__ import annotations

import heapq

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from qualitymeter.llm.worktables import stored
from qualitymeter.tables import read_table

SHARD_ROWS = 8192
QUERY_BLOCK = 8192
LEAF_ROWS = 256
FOUND = "query_id long, vec_id long, score long"
EXACT_DOUBLE = 2 ** 53


class BoxTree:
    """A KD-tree over integer vectors with a tight bounding box for every node."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray):
        # Doubles add integers exactly below 2**53 and multiply matrices faster.
        reach = float(np.abs(vectors.astype(float)).max(initial=0)) ** 2 * max(1, vectors.shape[1])
        self.kind = np.float64 if reach < EXACT_DOUBLE else np.int64
        self.ids, self.vectors = ids, vectors.astype(self.kind)
        self.children: list[tuple[int, int] | None] = []
        self.leaves: list[np.ndarray | None] = []
        boxes: list[tuple[np.ndarray, np.ndarray]] = []
        self._split(np.arange(len(ids)), boxes)
        self.low, self.high = (np.stack(side) for side in zip(*boxes))

    def _split(self, rows: np.ndarray, boxes: list) -> int:
        node, own = len(boxes), self.vectors[rows]
        low, high = own.min(axis=0), own.max(axis=0)
        boxes.append((low, high))
        self.children.append(None)
        self.leaves.append(rows)
        if len(rows) > LEAF_ROWS and (high > low).any():
            order = np.argpartition(own[:, np.argmax(high - low)], len(rows) // 2)
            halves = np.split(rows[order], [len(rows) // 2])
            self.leaves[node] = None
            self.children[node] = tuple(self._split(half, boxes) for half in halves)
        return node

    def bounds(self, queries: np.ndarray) -> np.ndarray:
        """For each query and node, the highest score that a vector in the box could have."""
        queries = queries.astype(self.kind)
        return np.maximum(queries, 0) @ self.high.T + np.minimum(queries, 0) @ self.low.T

    def search(self, own_id: int, query: np.ndarray, bounds: np.ndarray, k: int,
               floor: float) -> tuple[np.ndarray, np.ndarray]:
        """The k best (ids, scores) that reach ``floor``, ties to the smaller id."""
        ids, scores = np.zeros(0, np.int64), np.zeros(0, self.kind)
        query, open_nodes = query.astype(self.kind), [(-bounds[0], 0)]
        while open_nodes and -open_nodes[0][0] >= floor:
            node = heapq.heappop(open_nodes)[1]
            if self.children[node]:
                for child in self.children[node]:
                    heapq.heappush(open_nodes, (-bounds[child], child))
                continue
            rows = self.leaves[node]
            found = self.vectors[rows] @ query
            good = (found >= floor) & (self.ids[rows] != own_id)
            if good.any():
                ids = np.concatenate([ids, self.ids[rows[good]]])
                scores = np.concatenate([scores, found[good]])
                best = np.lexsort((ids, -scores))[:k]
                ids, scores = ids[best], scores[best]
                if len(ids) == k:
                    floor = max(floor, scores[-1])
        return ids, scores


def _vectors(table: pa.Table) -> np.ndarray:
    column = table["vector"].combine_chunks()
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1 if len(column) else 0)


def _search(k: int):
    def search(shard: pa.Table, queries: pa.Table) -> pa.Table:
        parts = [(np.zeros(0, np.int64),) * 3]
        if len(shard) and len(queries):
            tree = BoxTree(shard["vec_id"].to_numpy(), _vectors(shard))
            asked = _vectors(queries)
            floors = queries["floor"].to_numpy()
            for own, query, bound, floor in zip(queries["vec_id"].to_numpy(), asked,
                                                tree.bounds(asked), floors):
                ids, scores = tree.search(own, query, bound, k, floor)
                parts.append((np.full(len(ids), own), ids, scores.astype(np.int64)))
        return pa.table([np.concatenate(x) for x in zip(*parts)], ["query_id", "vec_id", "score"])
    return search


def top_products(vectors: DataFrame, queries: DataFrame, k: int, *, key: str = "vec_id",
                 vector: str = "vector") -> DataFrame:
    """Each query's ``k`` highest integer inner products: ``query_id``, ``rank``, ``vec_id``, ``score``.

    Both tables hold a long key and an array of longs. A query does not find
    the row with its own key. Equal scores rank by smaller key. Fewer than ``k`` rows
    come back when there are fewer candidates. Vectors meet only those of their own
    length. NULL vectors, vectors with a NULL and rows without a key take no part.
    A repeated query is answered once; repeated candidates are found as often as they occur.
    """
    usable = F.col(key).isNotNull() & F.col(vector).isNotNull() & ~F.exists(vector, lambda x: x.isNull())
    plain = (F.col(key).alias("vec_id"), F.col(vector).alias("vector"), F.size(vector).alias("width"))
    rows = vectors.where(usable).select(*plain)
    asked = queries.where(usable).select(*plain).dropDuplicates(["vec_id"])
    n_rows, n_asked = rows.count(), asked.count()
    shards, blocks = n_rows // SHARD_ROWS + 1, n_asked // QUERY_BLOCK + 1
    shard = F.pmod(F.xxhash64("vec_id"), F.lit(shards)).cast("int")
    block = F.pmod(F.xxhash64(F.lit(1), "vec_id"), F.lit(blocks)).cast("int")
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    sharded = rows.withColumn("shard", shard).withColumn("block", every(blocks))
    asked = asked.withColumn("home", shard).withColumn("block", block)
    keys = ["width", "shard", "block"]

    def searched(part: DataFrame) -> DataFrame:
        return (sharded.groupBy(*keys).cogroup(part.groupBy(*keys))
                .applyInArrow(_search(k), FOUND))

    home = stored(searched(asked.withColumn("shard", F.col("home"))
                           .withColumn("floor", F.lit(float("-inf")))), "home-matches")
    floors = (home.groupBy("query_id").agg(F.count("*").alias("found"), F.min("score").alias("kth"))
              .where(F.col("found") == k).select(F.col("query_id").alias("vec_id"), "kth"))
    away = (asked.join(floors, "vec_id", "left").withColumn("shard", every(shards))
            .where("shard != home")
            .withColumn("floor", F.coalesce(F.col("kth").cast("double"), F.lit(float("-inf")))))
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (home.unionByName(searched(away)).withColumn("rank", F.row_number().over(order))
            .where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score"))


def whole_steps(embedding: str, steps: int) -> Column:
    """Components as whole numbers of 1/steps, rounded down; NULL if any is not a finite number."""
    infinite = F.exists(embedding, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    whole = F.transform(embedding, lambda x: F.floor(x.cast("double") * steps))
    return F.when(~infinite, whole)


def nearest_embeddings_from(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 5 embeddings with the highest inner product for every fiftieth one."""
    rows = stored(read_table(spark, tables_dir, "embeddings")
                  .select("vec_id", whole_steps("embedding", 256).alias("vector")), "vectors")
    return top_products(rows, rows.where("vec_id % 50 = 0"), 5)
