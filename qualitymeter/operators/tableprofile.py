"""Profiles that help to get to know a table, and a product list agreed from its rows."""

from __future__ import annotations

from itertools import combinations, permutations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from qualitymeter.functions.columns import ratio
from qualitymeter.operators.pricehistory import trimmed
from qualitymeter.operators.pricequality import DATE, PRICES, PRODUCT, STORE
from qualitymeter.tables import read_table

DESCRIPTION = "produtoDescricao"


def column_profile(df: DataFrame) -> DataFrame:
    """One row per column: completeness, exact distinct values, the commonest value's rows.

    Number columns also get minimum, maximum, mean and population deviation of their finite
    values, text columns their shortest and longest length. Every row is turned into one
    (column, value) pair per column, so one aggregation counts the values of all columns,
    combined before the shuffle. All NaN are one value, as are 0 and -0.
    """
    kinds = dict(df.dtypes)
    numbers = [c for c, kind in kinds.items() if kind in ("double", "float", "int", "bigint")]

    def value(column: str) -> Column:
        text = F.lit(None) if column in numbers else F.col(column)
        number = F.col(column) if column in numbers else F.lit(None)
        return F.struct(F.lit(column).alias("column"), text.cast("string").alias("text"),
                        number.cast("double").alias("number"))

    counted = (df.select(F.inline(F.array(*[value(c) for c in kinds])))
               .groupBy("column", "text", "number").agg(F.count("*").alias("times")))
    present = F.col("text").isNotNull() | F.col("number").isNotNull()
    lengths = F.when(F.col("column").isin([c for c in kinds if kinds[c] == "string"]), F.length("text")).cast("long")
    profile = counted.groupBy("column").agg(
        ratio(F.sum(F.when(present, F.col("times")).otherwise(0)), F.sum("times")).alias("completeness"),
        F.count_if(present).alias("distinctValues"), F.max(F.when(present, F.col("times"))).alias("topCount"),
        F.min(lengths).alias("minLength"), F.max(lengths).alias("maxLength"))

    def spread(column: str) -> Column:
        number = F.col(column).cast("double")
        finite = F.when(~F.isnan(number) & (F.abs(number) < float("inf")), number)
        return F.struct(F.lit(column).alias("column"), F.min(finite).alias("minimum"), F.max(finite).alias("maximum"),
                        F.avg(finite).alias("mean"), F.stddev_pop(finite).alias("stdDev"))

    spark = df.sparkSession
    columns = spark.createDataFrame(list(kinds.items()), "column string, type string")
    spreads = (df.agg(F.array(*[spread(c) for c in numbers]).alias("all")).select(F.inline("all")) if numbers
               else spark.createDataFrame([], "column string, minimum double, maximum double, mean double, stdDev double"))
    return (columns.join(profile, "column", "left").join(spreads, "column", "left")
            .select("column", "type", "completeness", F.coalesce("distinctValues", F.lit(0)).alias("distinctValues"),
                    F.coalesce("topCount", F.lit(0)).alias("topCount"), "minimum", "maximum", "mean", "stdDev",
                    "minLength", "maxLength"))


# Longer texts are compared by their digest, which is as long as this.
_DIGEST_LENGTH = 64


def _comparable(column: str, kind: str) -> Column:
    """A value as short text that is equal exactly for equal values; all NaN are one, as are 0 and -0."""
    if kind in ("double", "float"):
        return F.when(F.col(column) == 0, F.lit("0")).otherwise(F.col(column).cast("string"))
    text = F.col(column).cast("string")
    return F.when(F.length(text) < _DIGEST_LENGTH, text).otherwise(F.sha2(text, 256))


def column_dependencies(df: DataFrame) -> DataFrame:
    """How far each column determines each other one: one row per ordered pair of columns.

    ``kept`` counts the rows that stay when every value of the determinant keeps its most
    frequent dependent value; ``strength`` is their share. ``repeatedRows`` are the rows
    whose determinant value repeats, without which a dependency says nothing. Rows with a
    NULL in either column do not count. Both directions of a pair share one count of value
    pairs, combined before the shuffle, so frequent values do no harm.
    """
    values = [(c, _comparable(c, kind)) for c, kind in df.dtypes]
    pairs = [F.struct(F.lit(a).alias("a"), F.lit(b).alias("b"), of_a.alias("of_a"), of_b.alias("of_b"))
             for (a, of_a), (b, of_b) in combinations(values, 2)]
    counted = (df.select(F.inline(F.array(*pairs))).where("of_a IS NOT NULL AND of_b IS NOT NULL")
               .groupBy("a", "b", "of_a", "of_b").agg(F.count("*").alias("times")))

    def direction(determinant: str, dependent: str) -> Column:
        return F.struct(F.col(determinant).alias("determinant"), F.col(dependent).alias("dependent"),
                        F.col(f"of_{determinant}").alias("value"), F.col("times"))

    per_value = (counted.select(F.inline(F.array(direction("a", "b"), direction("b", "a"))))
                 .groupBy("determinant", "dependent", "value")
                 .agg(F.sum("times").alias("rows"), F.max("times").alias("kept")))
    measured = per_value.groupBy("determinant", "dependent").agg(
        F.sum("rows").alias("rows"), F.sum("kept").alias("kept"),
        F.sum(F.when(F.col("rows") > 1, F.col("rows"))).alias("repeatedRows"))
    every = df.sparkSession.createDataFrame(list(permutations(df.columns, 2)), "determinant string, dependent string")
    return (every.join(measured, ["determinant", "dependent"], "left").fillna(0, ["rows", "kept", "repeatedRows"])
            .select("determinant", "dependent", "rows", "kept", ratio(F.col("kept"), F.col("rows")).alias("strength"),
                    "repeatedRows"))


def composed(text: str) -> Column:
    """Text in composed Unicode form (NFC), by the library Spark itself uses for collations."""
    # The method does not take NULL.
    form = F.java_method(F.lit("com.ibm.icu.text.Normalizer"), F.lit("compose"), F.coalesce(text, F.lit("")), F.lit(False))
    return F.when(F.col(text).isNotNull(), form)


def product_catalog(prices: DataFrame) -> DataFrame:
    """One row per product code with the description that most of its rows carry.

    Descriptions that differ only in Unicode form or in blanks around them are one spelling.
    Equal counts go to the lowest description by code point. Only distinct descriptions of
    a product are composed.
    """
    coded = prices.withColumn("code", trimmed(PRODUCT)).where(F.col("code") != "")
    spellings = (coded.where(F.col(DESCRIPTION).isNotNull()).groupBy("code", DESCRIPTION).agg(F.count("*").alias("times"))
                 .select("code", trimmed(composed(DESCRIPTION)).alias("description"), "times")
                 .where(F.col("description") != "")
                 .groupBy("code", "description").agg(F.sum("times").alias("times")))
    agreed = spellings.groupBy("code").agg(
        F.min(F.struct((-F.col("times")).alias("rank"), "description"))["description"].alias("description"),
        F.count("*").alias("spellings"))
    store = F.nullif(F.upper(trimmed(STORE)), F.lit(""))
    seen = coded.groupBy("code").agg(F.count_distinct(store).alias("stores"), F.min(DATE).alias("firstSeen"),
                                     F.max(DATE).alias("lastSeen"))
    return (seen.join(agreed, "code", "left")
            .select("code", "description", F.coalesce("spellings", F.lit(0)).alias("spellings"), "stores",
                    "firstSeen", "lastSeen"))


def column_profile_from(spark: SparkSession, tables_dir: str) -> DataFrame:
    return column_profile(read_table(spark, tables_dir, PRICES))


def column_dependencies_from(spark: SparkSession, tables_dir: str) -> DataFrame:
    return column_dependencies(read_table(spark, tables_dir, PRICES))


def product_catalog_from(spark: SparkSession, tables_dir: str) -> DataFrame:
    return product_catalog(read_table(spark, tables_dir, PRICES))


def _profile_sql(column: str, kind: str) -> str:
    text, number = kind == "string", kind == "double"
    value = f"CASE WHEN isnan({column}) THEN 'NaN' ELSE CAST({column} + 0 AS VARCHAR) END" if number else column
    finite = f"FILTER (WHERE isfinite({column}))"
    return f"""
SELECT '{column}' AS "column", '{kind}' AS type, count({column}) / nullif(count(*), 0) AS completeness,
       count(DISTINCT {value}) AS distinctValues,
       coalesce((SELECT max(n) FROM (SELECT count(*) AS n FROM price_observations WHERE {column} IS NOT NULL
                                     GROUP BY {value})), 0) AS topCount,
       {f"min({column}) {finite}" if number else "NULL"} AS minimum, {f"max({column}) {finite}" if number else "NULL"} AS maximum,
       {f"avg({column}) {finite}" if number else "NULL"} AS mean, {f"stddev_pop({column}) {finite}" if number else "NULL"} AS stdDev,
       {f"min(length({column}))" if text else "NULL"} AS minLength, {f"max(length({column}))" if text else "NULL"} AS maxLength
FROM price_observations"""


def _dependency_sql(determinant: str, dependent: str) -> str:
    return f"""
SELECT '{determinant}' AS determinant, '{dependent}' AS dependent, CAST(coalesce(sum(n), 0) AS BIGINT) AS rows,
       CAST(coalesce(sum(top), 0) AS BIGINT) AS kept, sum(top) / sum(n) AS strength,
       CAST(coalesce(sum(n) FILTER (WHERE n > 1), 0) AS BIGINT) AS repeatedRows
FROM (SELECT x, sum(n) AS n, max(n) AS top
      FROM (SELECT {determinant} AS x, {dependent} AS y, count(*) AS n FROM price_observations
            WHERE {determinant} IS NOT NULL AND {dependent} IS NOT NULL GROUP BY ALL)
      GROUP BY x)"""


_PRICE_COLUMNS = [("dataColeta", "date"), ("produtoIdentificador", "string"), ("lojaDescricao", "string"),
                  ("precoTratado", "double"), ("produtoDescricao", "string"), ("arquivoOrigem", "string")]

# Reference SQL (DuckDB) over table price_observations.
COLUMN_PROFILE_SQL = " UNION ALL ".join(_profile_sql(*column) for column in _PRICE_COLUMNS)

COLUMN_DEPENDENCIES_SQL = " UNION ALL ".join(
    _dependency_sql(*pair) for pair in permutations([column for column, _ in _PRICE_COLUMNS], 2))

PRODUCT_CATALOG_SQL = r"""
WITH t AS (
    SELECT trim(produtoIdentificador, E' \t\r\n') AS code, trim(nfc_normalize(produtoDescricao), E' \t\r\n') AS description,
           upper(trim(lojaDescricao, E' \t\r\n')) AS store, dataColeta
    FROM price_observations
),
s AS (
    SELECT code, description, row_number() OVER (PARTITION BY code ORDER BY count(*) DESC, description) AS place
    FROM t WHERE description != '' GROUP BY code, description
)
SELECT t.code, (SELECT s.description FROM s WHERE s.code = t.code AND place = 1) AS description,
       count(DISTINCT nullif(t.description, '')) AS spellings, count(DISTINCT nullif(store, '')) AS stores,
       min(dataColeta) AS firstSeen, max(dataColeta) AS lastSeen
FROM t WHERE t.code != '' GROUP BY t.code
"""
