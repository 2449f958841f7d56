"""Numbering the rows of a table in order without gathering them in one task."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from qualitymeter.llm.worktables import stored


def numbered(df: DataFrame, order: list[Column], output: str) -> DataFrame:
    """``df`` plus ``output``: the place of each row in ``order``, from 1 and without gaps.

    A range shuffle deals the rows into ordered parts. Each part is numbered by itself
    and begins where the parts before it end; only one row per part meets in a task.
    The order should be strict: of equal rows, any may come first.
    """
    parts = stored(df.repartitionByRange(*order).withColumn("_part", F.spark_partition_id()), "ordered-parts")
    earlier = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    sizes = (parts.groupBy("_part").agg(F.count("*").alias("_size"))
             .select("_part", F.coalesce(F.sum("_size").over(earlier), F.lit(0)).alias("_before")))
    inside = Window.partitionBy("_part").orderBy(*order)
    return (parts.withColumn(output, F.row_number().over(inside)).join(sizes, "_part")
            .select(*df.columns, (F.col(output) + F.col("_before")).alias(output)))
