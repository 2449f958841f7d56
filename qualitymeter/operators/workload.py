"""The measured workload: generated ranges, their cross product, and its count.

The counting query is parameterised SQL text; sizes are bound as named
arguments, never spliced into the text. Counting the product needs no rows of
it: each range is counted on its own and the counts are multiplied.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from qualitymeter.tables import read_table

COUNT_SQL = """
SELECT (SELECT COUNT(*) FROM range(:a)) * (SELECT COUNT(*) FROM range(:b))
       * (SELECT COUNT(*) FROM range(:c)) AS count
"""


def range_source(spark: SparkSession, n: int) -> DataFrame:
    """Integers 0 to n-1 as column ``id``."""
    return spark.range(max(int(n), 0))


def cross_product(spark: SparkSession, a: int, b: int, c: int) -> DataFrame:
    """Every (x, y, z) with 0 <= x < a, 0 <= y < b, 0 <= z < c."""
    xs = range_source(spark, a).select(F.col("id").alias("x"))
    ys = range_source(spark, b).select(F.col("id").alias("y"))
    zs = range_source(spark, c).select(F.col("id").alias("z"))
    return xs.crossJoin(ys).crossJoin(zs)


def count_cross_product(spark: SparkSession, a: int, b: int, c: int) -> DataFrame:
    """One row: the number of rows of the three-way cross join."""
    return spark.sql(COUNT_SQL, args={"a": int(a), "b": int(b), "c": int(c)})


def distinct_counts(df: DataFrame, columns: list[str]) -> list[int]:
    """Exact distinct non-NULL values per column (one aggregation, small result)."""
    row = df.agg(*[F.count_distinct(c).alias(c) for c in columns]).first()
    return [int(row[c]) for c in columns]


# Runs over a folder of input tables. Sizes are derived from the tables so the
# work follows their scale.

def range_source_from(spark: SparkSession, tables_dir: str) -> DataFrame:
    n = read_table(spark, tables_dir, "price_observations").count()
    return range_source(spark, n)


def cross_join_from(spark: SparkSession, tables_dir: str) -> DataFrame:
    results = read_table(spark, tables_dir, "check_results")
    a, b, c = distinct_counts(results, ["check", "constraint", "tabela_referente"])
    return cross_product(spark, a, b, c)


def sql_count_from(spark: SparkSession, tables_dir: str) -> DataFrame:
    prices = read_table(spark, tables_dir, "price_observations")
    a, b, c = distinct_counts(prices, ["dataColeta", "lojaDescricao", "produtoIdentificador"])
    return count_cross_product(spark, a, b, c)
