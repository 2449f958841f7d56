"""Reports over the retail price observations.

Collection keys are (date, product, store) and compare exactly: no trimming or
case folding. One store and a few products hold a large share of the rows, so
every grouping here is a partial aggregation that combines hot keys map-side,
and the only windows run over one product and store's collection days.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from qualitymeter.functions.columns import ratio
from qualitymeter.functions.median import lower_median
from qualitymeter.operators.pricequality import DATE, PRICE, PRICE_KEY, PRICES, PRODUCT, STORE
from qualitymeter.tables import read_table

FILE = "arquivoOrigem"


def _usable_price() -> Column:
    return F.col(PRICE).isNotNull() & ~F.isnan(F.col(PRICE))


def key_duplicates(prices: DataFrame) -> DataFrame:
    """Keys (NULL matching NULL, all-NULL keys left out) seen more than once.

    ``prices`` counts distinct non-NULL prices, all NaN counting as one value.
    """
    any_key = F.col(DATE).isNotNull() | F.col(PRODUCT).isNotNull() | F.col(STORE).isNotNull()
    return (prices.where(any_key).groupBy(*PRICE_KEY)
            .agg(F.count(F.lit(1)).alias("rows"), F.count_distinct(PRICE).alias("prices"))
            .where(F.col("rows") > 1))


def conflicting_duplicates(prices: DataFrame) -> DataFrame:
    """Complete keys carrying two or more different usable prices."""
    complete = F.col(DATE).isNotNull() & F.col(PRODUCT).isNotNull() & F.col(STORE).isNotNull()
    usable = F.when(_usable_price(), F.col(PRICE))
    return (prices.where(complete).groupBy(*PRICE_KEY)
            .agg(F.count_distinct(usable).alias("_n"), F.min(usable).alias("minPrice"),
                 F.max(usable).alias("maxPrice"), F.count_distinct(FILE).alias("files"))
            .where(F.col("_n") >= 2).drop("_n"))


def daily_store_stats(prices: DataFrame) -> DataFrame:
    """Per collection day and store: observations, products and price range."""
    usable = F.when(_usable_price(), F.col(PRICE))
    return (prices.where(F.col(DATE).isNotNull() & F.col(STORE).isNotNull())
            .groupBy(DATE, STORE)
            .agg(F.count(F.lit(1)).alias("observations"),
                 F.count_distinct(PRODUCT).alias("products"),
                 F.min(usable).alias("minPrice"), F.max(usable).alias("maxPrice"),
                 F.avg(usable).alias("avgPrice")))


def day_over_day_change(prices: DataFrame) -> DataFrame:
    """Daily average price per product and store, against its previous collection day."""
    complete = (F.col(DATE).isNotNull() & F.col(PRODUCT).isNotNull()
                & F.col(STORE).isNotNull() & _usable_price())
    daily = (prices.where(complete).groupBy(PRODUCT, STORE, DATE)
             .agg(F.avg(PRICE).alias("price")))
    order = Window.partitionBy(PRODUCT, STORE).orderBy(DATE)
    with_prev = daily.withColumn("previousPrice", F.lag("price").over(order))
    change = F.col("price") - F.col("previousPrice")
    return with_prev.select(PRODUCT, STORE, DATE, "price", "previousPrice",
                            change.alias("change"),
                            ratio(change, F.col("previousPrice")).alias("pctChange"))


def outlier_flags(prices: DataFrame, factor: float = 10.0) -> DataFrame:
    """Observations more than ``factor`` times above or below the product's median.

    The median is the exact lower median of the product's positive prices,
    computed without gathering a product's rows in one task.
    """
    positive = F.col(PRICE) > 0
    valid = prices.where(F.col(PRODUCT).isNotNull() & positive & ~F.isnan(F.col(PRICE)))
    medians = lower_median(valid, [PRODUCT], PRICE).select(
        PRODUCT, F.col("median").alias("medianPrice"))
    far = ((F.col(PRICE) > F.lit(factor) * F.col("medianPrice"))
           | (F.col(PRICE) < F.col("medianPrice") / F.lit(factor)))
    return (valid.join(medians, PRODUCT).where(far)
            .select(PRODUCT, STORE, DATE, PRICE, "medianPrice"))


def approx_product_distinctness(prices: DataFrame) -> DataFrame:
    """Distinct products per store, counted exactly.

    HyperLogLog sketches err by whole values on small counts (one register
    collision among 16 products is a 6 % error), so a per-store error bound
    cannot be kept with them. The exact count is a two-phase aggregation:
    distinct (store, product) pairs are combined map-side, then counted per
    store, so a store holding many rows still sends each product once per
    partition.
    """
    return (prices.where(F.col(STORE).isNotNull()).groupBy(STORE)
            .agg(F.count_distinct(PRODUCT).alias("products")))


def approx_price_quantiles(prices: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate median, 90th and 99th percentile of usable prices per store."""
    return (prices.where(F.col(STORE).isNotNull() & _usable_price()).groupBy(STORE)
            .agg(F.percentile_approx(PRICE, [0.5, 0.9, 0.99], accuracy).alias("_q"))
            .select(STORE, F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"),
                    F.col("_q")[2].alias("p99")))


def current_prices(prices: DataFrame) -> DataFrame:
    """Current price per product and store: the newest collection wins.

    Ties on date go to the greatest file name, then the greatest price. Rows
    missing any key or price, or with a NaN price, are ignored. Because the
    winner is a maximum, merging in any batching gives the same table.
    """
    usable = (F.col(DATE).isNotNull() & F.col(PRODUCT).isNotNull()
              & F.col(STORE).isNotNull() & _usable_price())
    best = F.max(F.struct(F.col(DATE), F.col(FILE), F.col(PRICE))).alias("_w")
    return (prices.where(usable).groupBy(PRODUCT, STORE).agg(best)
            .select(PRODUCT, STORE, F.col(f"_w.{DATE}").alias(DATE),
                    F.col(f"_w.{PRICE}").alias(PRICE), F.col(f"_w.{FILE}").alias(FILE)))


def merge_current(current: DataFrame, batch: DataFrame) -> DataFrame:
    """Merge a batch of observations into the current-price table."""
    columns = [PRODUCT, STORE, DATE, PRICE, FILE]
    return current_prices(current.select(*columns).unionByName(batch.select(*columns)))


# Runs over a folder of input tables.

def _prices(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, PRICES)


def price_key_duplicates_from(spark, tables_dir):
    return key_duplicates(_prices(spark, tables_dir))


def price_conflicting_duplicates_from(spark, tables_dir):
    return conflicting_duplicates(_prices(spark, tables_dir))


def price_daily_store_stats_from(spark, tables_dir):
    return daily_store_stats(_prices(spark, tables_dir))


def price_day_over_day_change_from(spark, tables_dir):
    return day_over_day_change(_prices(spark, tables_dir))


def price_outlier_flags_from(spark, tables_dir):
    return outlier_flags(_prices(spark, tables_dir))


def approx_product_distinctness_from(spark, tables_dir):
    return approx_product_distinctness(_prices(spark, tables_dir))


def approx_price_quantiles_from(spark, tables_dir):
    return approx_price_quantiles(_prices(spark, tables_dir))


# Reference SQL (DuckDB) over table price_observations for the reports above.
PRICE_KEY_DUPLICATES_SQL = """
SELECT dataColeta, produtoIdentificador, lojaDescricao, CAST(count(*) AS BIGINT) AS rows,
       CAST(count(DISTINCT precoTratado) AS BIGINT) AS prices
FROM price_observations
WHERE dataColeta IS NOT NULL OR produtoIdentificador IS NOT NULL OR lojaDescricao IS NOT NULL
GROUP BY ALL HAVING count(*) > 1
"""

PRICE_CONFLICTING_DUPLICATES_SQL = """
SELECT dataColeta, produtoIdentificador, lojaDescricao,
       min(precoTratado) FILTER (WHERE NOT isnan(precoTratado)) AS minPrice,
       max(precoTratado) FILTER (WHERE NOT isnan(precoTratado)) AS maxPrice,
       CAST(count(DISTINCT arquivoOrigem) AS BIGINT) AS files
FROM price_observations
WHERE dataColeta IS NOT NULL AND produtoIdentificador IS NOT NULL AND lojaDescricao IS NOT NULL
GROUP BY ALL
HAVING count(DISTINCT precoTratado) FILTER (WHERE NOT isnan(precoTratado)) >= 2
"""

PRICE_DAILY_STORE_STATS_SQL = """
SELECT dataColeta, lojaDescricao, CAST(count(*) AS BIGINT) AS observations,
       CAST(count(DISTINCT produtoIdentificador) AS BIGINT) AS products,
       min(precoTratado) FILTER (WHERE NOT isnan(precoTratado)) AS minPrice,
       max(precoTratado) FILTER (WHERE NOT isnan(precoTratado)) AS maxPrice,
       avg(precoTratado) FILTER (WHERE NOT isnan(precoTratado)) AS avgPrice
FROM price_observations
WHERE dataColeta IS NOT NULL AND lojaDescricao IS NOT NULL
GROUP BY ALL
"""

PRICE_DAY_OVER_DAY_CHANGE_SQL = """
WITH daily AS (
    SELECT produtoIdentificador, lojaDescricao, dataColeta, avg(precoTratado) AS price
    FROM price_observations
    WHERE dataColeta IS NOT NULL AND produtoIdentificador IS NOT NULL
      AND lojaDescricao IS NOT NULL AND precoTratado IS NOT NULL AND NOT isnan(precoTratado)
    GROUP BY ALL
),
p AS (
    SELECT *, lag(price) OVER (PARTITION BY produtoIdentificador, lojaDescricao
                               ORDER BY dataColeta) AS previousPrice
    FROM daily
)
SELECT produtoIdentificador, lojaDescricao, dataColeta, price, previousPrice,
       price - previousPrice AS change,
       (price - previousPrice) / nullif(previousPrice, 0) AS pctChange
FROM p
"""

PRICE_OUTLIER_FLAGS_SQL = """
WITH v AS (
    SELECT * FROM price_observations
    WHERE produtoIdentificador IS NOT NULL AND precoTratado > 0 AND NOT isnan(precoTratado)
),
r AS (
    SELECT produtoIdentificador, precoTratado,
           row_number() OVER (PARTITION BY produtoIdentificador ORDER BY precoTratado) AS k,
           count(*) OVER (PARTITION BY produtoIdentificador) AS n
    FROM v
),
m AS (SELECT produtoIdentificador, precoTratado AS medianPrice FROM r
      WHERE k = CAST(ceil(n / 2.0) AS BIGINT))
SELECT v.produtoIdentificador, v.lojaDescricao, v.dataColeta, v.precoTratado, m.medianPrice
FROM v JOIN m USING (produtoIdentificador)
WHERE v.precoTratado > 10 * m.medianPrice OR v.precoTratado < m.medianPrice / 10
"""

PRICE_CURRENT_UPSERT_SQL = """
SELECT produtoIdentificador, lojaDescricao,
       arg_max(dataColeta, (dataColeta, arquivoOrigem, precoTratado)) AS dataColeta,
       arg_max(precoTratado, (dataColeta, arquivoOrigem, precoTratado)) AS precoTratado,
       arg_max(arquivoOrigem, (dataColeta, arquivoOrigem, precoTratado)) AS arquivoOrigem
FROM price_observations
WHERE dataColeta IS NOT NULL AND produtoIdentificador IS NOT NULL AND lojaDescricao IS NOT NULL
  AND precoTratado IS NOT NULL AND NOT isnan(precoTratado)
GROUP BY produtoIdentificador, lojaDescricao
"""

PRICE_FILE_QUALITY_SQL = """
SELECT arquivoOrigem, CAST(count(*) AS BIGINT) AS rows,
       count(dataColeta) / count(*) AS dateCompleteness,
       count(produtoIdentificador) / count(*) AS productCompleteness,
       count(lojaDescricao) / count(*) AS storeCompleteness,
       count(*) FILTER (WHERE precoTratado IS NULL OR precoTratado >= 0 OR isnan(precoTratado))
           / count(*) AS nonNegativeShare
FROM price_observations GROUP BY arquivoOrigem
"""

PRODUCTS_PER_STORE_SQL = """
SELECT lojaDescricao, CAST(count(DISTINCT produtoIdentificador) AS BIGINT) AS products
FROM price_observations WHERE lojaDescricao IS NOT NULL GROUP BY lojaDescricao
"""
