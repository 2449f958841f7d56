"""Sharding by longest-processing-time scheduling.

Documents with equal texts stay together. Units of work, largest first, go to the
least-loaded shard through a heap. A group far larger than the average share is a
unit of its own; smaller groups are hashed into a fixed number of units first, so
the schedule has a bounded length at any corpus size.
"""

from __future__ import annotations

import heapq

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from qualitymeter.llm.worktables import stored
from qualitymeter.tables import read_table

ROW_OVERHEAD = 8
ROWS_PER_SLICE = 100_000


def longest_first(sizes: list[tuple[int, int]], shards: int) -> list[tuple[int, int]]:
    """Assign (unit, size) pairs to shards: largest first, each to the least loaded.

    Returns (unit, shard) pairs. Equal sizes go in order of unit, equal loads to
    the lower shard.
    """
    loads = [(0, shard) for shard in range(shards)]
    placed = []
    for unit, size in sorted(sizes, key=lambda pair: (-pair[1], pair[0])):
        load, shard = heapq.heappop(loads)
        placed.append((unit, shard))
        heapq.heappush(loads, (load + size, shard))
    return placed


def shard_documents(docs: DataFrame, shards: int, *, key: str = "doc_id", text: str = "text",
                    units_per_shard: int = 1000) -> DataFrame:
    """Place every document in one of ``shards`` shards of nearly equal bytes.

    Returns the key, ``size`` (UTF-8 bytes of the text plus 8), ``text_crc32``,
    ``shard`` and ``slot``, a gapless number from 0 within the shard. A NULL text
    counts as empty, and all empty texts form one group. The driver handles at
    most ``2 * shards * units_per_shard`` (unit, size) pairs: groups above
    total / (shards * units_per_shard) bytes, of which there are fewer than that
    many, and as many hashed units of smaller groups. An empty table gives an
    empty result.
    """
    spark = docs.sparkSession
    units = shards * units_per_shard
    body = F.coalesce(F.col(text), F.lit(""))
    rows = stored(docs.select(
        F.col(key), F.xxhash64(body).alias("group"),
        (F.octet_length(body) + ROW_OVERHEAD).cast("long").alias("size"),
        F.crc32(body.cast("binary")).alias("text_crc32")), "text-groups")
    total, count = rows.agg(F.sum("size"), F.count("*")).first()
    large = (rows.groupBy("group").agg(F.sum("size").alias("bytes"))
             .where(F.col("bytes") > (total or 0) / units))
    large = stored(large, "large-groups")
    # A large group is its own unit; its number cannot meet the hashed ones below.
    groups = F.broadcast(large.select("group", F.lit(True).alias("alone")))
    unit = F.when(F.col("alone"), F.col("group")).otherwise(F.pmod("group", F.lit(units)))
    rows = rows.join(groups, "group", "left").withColumn("unit", F.struct(
        F.coalesce("alone", F.lit(False)).alias("alone"), unit.alias("number")))
    sizes = [(tuple(r["unit"]), r["bytes"]) for r in
             rows.groupBy("unit").agg(F.sum("size").alias("bytes")).toLocalIterator()]
    schedule = spark.createDataFrame(
        [(alone, number, shard) for (alone, number), shard in longest_first(sizes, shards)],
        "alone boolean, number long, shard int")
    placed = rows.drop("alone").join(
        F.broadcast(schedule.select(F.struct("alone", "number").alias("unit"), "shard")), "unit")
    return _numbered(placed, key, count).select(key, "size", "text_crc32", "shard", "slot")


def _numbered(placed: DataFrame, key: str, count: int) -> DataFrame:
    """Add ``slot``: rows are numbered inside hashed slices of a shard, after the slices before."""
    slices = count // ROWS_PER_SLICE + 1
    placed = placed.withColumn("slice", F.pmod(F.xxhash64(key), F.lit(slices)).cast("int"))
    per_slice = placed.groupBy("shard", "slice").agg(F.count("*").alias("rows"))
    earlier = (Window.partitionBy("shard").orderBy("slice")
               .rowsBetween(Window.unboundedPreceding, -1))
    starts = per_slice.select("shard", "slice",
                              F.coalesce(F.sum("rows").over(earlier), F.lit(0)).alias("start"))
    within = Window.partitionBy("shard", "slice").orderBy(key, "text_crc32")
    return (placed.withColumn("place", F.row_number().over(within) - 1)
            .join(starts, ["shard", "slice"])
            .withColumn("slot", (F.col("start") + F.col("place")).cast("long")))


def document_shards_from(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents in 24 shards of nearly equal bytes, equal texts together."""
    placed = shard_documents(read_table(spark, tables_dir, "documents"), 24)
    return placed.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard",
                         "slot", F.lit(None).cast("int").alias("grown_shard"))
