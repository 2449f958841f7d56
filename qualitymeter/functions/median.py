"""Exact lower median per group without gathering a group into one task.

The lower median of n values is the ceil(n/2)-th smallest. Exact percentile
aggregates and rank windows both hold a whole group in one task, which fails
when one group carries a large share of the rows. Instead this is a distributed
selection:

1. A mergeable quantile sketch (``percentile_approx``) per group gives two
   values around the target rank, with a margin larger than the sketch's error.
2. One aggregation, combined map-side, counts the values below that bracket and
   the occurrences of each distinct value inside it.
3. A running sum over the few distinct values inside the bracket finds the
   exact value.

Only the bracket, about ``6 / accuracy`` of a group's positions, meets in one
task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from qualitymeter.functions.joins import join_null_safe

_ACCURACY = 10_000


def lower_median(df: DataFrame, keys: list[str], value: str, accuracy: int = _ACCURACY) -> DataFrame:
    """Return ``keys..., n, median``: the exact lower median of non-NULL ``value``.

    Groups whose values are all NULL have no row. NaN sorts above every number,
    as in Spark's ordering.
    """
    vals = df.select(*keys, F.col(value).alias("_v")).where(F.col("_v").isNotNull())
    margin = 3.0 / accuracy
    around = [max(0.0, 0.5 - margin), min(1.0, 0.5 + margin)]
    bounds = (vals.groupBy(*keys)
              .agg(F.count(F.lit(1)).alias("n"),
                   F.percentile_approx("_v", around, accuracy).alias("_b"))
              .select(*keys, "n", F.col("_b")[0].alias("_lo"), F.col("_b")[1].alias("_hi")))
    # All values below the bracket are counted under NULL, which sorts first.
    counted = (join_null_safe(vals, bounds, keys).where(F.col("_v") <= F.col("_hi"))
               .groupBy(*keys, "n", F.when(F.col("_v") >= F.col("_lo"), F.col("_v")).alias("_v"))
               .agg(F.count(F.lit(1)).alias("_c")))
    running = Window.partitionBy(*keys).orderBy("_v").rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    return (counted.withColumn("_upto", F.sum("_c").over(running))
            .where(F.col("_v").isNotNull() & (2 * F.col("_upto") >= F.col("n")))
            .groupBy(*keys, "n").agg(F.min("_v").alias("median")))
