"""The clean price table and what is derived from it: validity periods and a price index.

A clean row is the one price of a product in a store on a day. Product codes and store
labels are trimmed, labels are in upper case, and unusable rows are set aside with a reason.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from qualitymeter.operators.pricequality import DATE, PRICE, PRICE_KEY, PRICES, PRODUCT, STORE
from qualitymeter.operators.prices import FILE
from qualitymeter.tables import read_table

BLANKS = " \t\r\n"
REASON = "reason"


def trimmed(column: str | Column) -> Column:
    """Text without the spaces, tabs and line breaks around it."""
    return F.btrim(column, F.lit(BLANKS))


def _reasons() -> Column:
    """Why a row is unusable, all reasons in one text; empty for usable rows."""
    def missing(column: str) -> Column:
        return F.coalesce(trimmed(column) == "", F.lit(True))

    price = F.col(PRICE)
    faults = {
        "no date": F.col(DATE).isNull(),
        "no product": missing(PRODUCT),
        "no store": missing(STORE),
        "no price": price.isNull() | F.isnan(price),
        "infinite price": F.abs(price) == float("inf"),
        "negative price": (price < 0) & (price != float("-inf")),
    }
    return F.concat_ws(", ", *[F.when(fault, F.lit(name)) for name, fault in faults.items()])


def with_reasons(prices: DataFrame) -> DataFrame:
    """``prices`` plus ``reason``: why a row can't enter the clean table, NULL if it can."""
    return prices.withColumn(REASON, F.nullif(_reasons(), F.lit("")))


def one_price_per_key(usable: DataFrame, *more: str) -> DataFrame:
    """One row per day, product and store: that of the greatest file name, then the greatest price.

    With ``more`` columns, one such row for each of their values.
    """
    newest = F.max(F.struct(FILE, PRICE)).alias("_newest")
    return (usable.groupBy(*more, DATE, trimmed(PRODUCT).alias(PRODUCT), F.upper(trimmed(STORE)).alias(STORE)).agg(newest)
            .select(*more, *PRICE_KEY, F.col(f"_newest.{PRICE}").alias(PRICE), F.col(f"_newest.{FILE}").alias(FILE)))


def clean_prices(prices: DataFrame) -> DataFrame:
    """The clean table of all usable rows of ``prices``."""
    return one_price_per_key(with_reasons(prices).where(F.col(REASON).isNull()))


def price_periods(clean: DataFrame) -> DataFrame:
    """Periods of unchanged price per product and store, without gaps or overlaps.

    A period lasts until the day before the next one begins; the last one is open
    (``validTo`` is NULL). Days without an observation belong to the period before them.
    Windows hold one product's days in one store, so they grow with time only.
    """
    days = Window.partitionBy(PRODUCT, STORE).orderBy(DATE)
    begins = ~F.col(PRICE).eqNullSafe(F.lag(PRICE).over(days))
    numbered = (clean.withColumn("_begins", begins.cast("int"))
                .withColumn("_period", F.sum("_begins").over(days)))
    periods = (numbered.groupBy(PRODUCT, STORE, "_period")
               .agg(F.min(DATE).alias("validFrom"), F.first(PRICE).alias(PRICE), F.count("*").alias("observedDays")))
    following = F.lead("validFrom").over(Window.partitionBy(PRODUCT, STORE).orderBy("_period"))
    return periods.select(PRODUCT, STORE, "validFrom", F.date_sub(following, 1).alias("validTo"), PRICE, "observedDays")


def price_index(clean: DataFrame) -> DataFrame:
    """A chained index of all product prices: one row per day, 100 on the first day.

    Each day's link is the geometric mean, over products priced on this day and on the
    observed day before it, of how their price changed. Prices of 0 take no part.
    """
    logs = (clean.where(F.col(PRICE) > 0).groupBy(PRODUCT, DATE).agg(F.avg(F.log(PRICE)).alias("_log")))
    days = logs.select(DATE).distinct().select(DATE, F.row_number().over(Window.orderBy(DATE)).alias("_day"))
    own_days = Window.partitionBy(PRODUCT).orderBy("_day")
    # A product's change counts if its price before is from the day before.
    change = F.when(F.lag("_day").over(own_days) == F.col("_day") - 1, F.col("_log") - F.lag("_log").over(own_days))
    links = (logs.join(days, DATE).select(DATE, change.alias("_change"))
             .groupBy(DATE).agg(F.count("_change").alias("matched"), F.coalesce(F.avg("_change"), F.lit(0.0)).alias("_link")))
    so_far = F.sum("_link").over(Window.orderBy(DATE))
    return links.select(F.col(DATE).alias("day"), "matched", F.exp("_link").alias("link"),
                        (100 * F.exp(so_far)).alias("priceIndex"))


def price_history_periods_from(spark: SparkSession, tables_dir: str) -> DataFrame:
    return price_periods(clean_prices(read_table(spark, tables_dir, PRICES)))


def price_index_daily_from(spark: SparkSession, tables_dir: str) -> DataFrame:
    return price_index(clean_prices(read_table(spark, tables_dir, PRICES)))


# Reference SQL (DuckDB) over table price_observations.
CLEAN_PRICES_SQL = r"""
WITH t AS (
    SELECT dataColeta, trim(produtoIdentificador, E' \t\r\n') AS produtoIdentificador,
           upper(trim(lojaDescricao, E' \t\r\n')) AS lojaDescricao, precoTratado, arquivoOrigem
    FROM price_observations
)
SELECT dataColeta, produtoIdentificador, lojaDescricao,
       arg_max(precoTratado, (arquivoOrigem, precoTratado)) AS precoTratado, max(arquivoOrigem) AS arquivoOrigem
FROM t
WHERE dataColeta IS NOT NULL AND produtoIdentificador != '' AND lojaDescricao != ''
  AND precoTratado >= 0 AND isfinite(precoTratado)
GROUP BY ALL
"""

# What every load changes: each load's clean table against that of the load before it.
PRICE_RESTATEMENT_SQL = r"""
WITH t AS (
    SELECT list_filter(regexp_extract_all(replace(arquivoOrigem, '/', '//'), '/(\d{4}-\d{2}-\d{2})/', 1),
                       lambda x: TRY_CAST(x AS DATE) IS NOT NULL)[1] AS load,
           dataColeta, trim(produtoIdentificador, E' \t\r\n') AS product, upper(trim(lojaDescricao, E' \t\r\n')) AS store,
           precoTratado AS price, arquivoOrigem AS file
    FROM price_observations
),
k AS (
    SELECT CAST(load AS DATE) AS fileDate, dataColeta, product, store, max((file, price)) AS best
    FROM t WHERE load IS NOT NULL AND dataColeta IS NOT NULL AND product != '' AND store != '' AND price >= 0 AND isfinite(price)
    GROUP BY ALL
),
h AS (SELECT *, max(best) OVER (PARTITION BY dataColeta, product, store ORDER BY fileDate) AS held FROM k),
c AS (SELECT *, lag(held) OVER (PARTITION BY dataColeta, product, store ORDER BY fileDate) AS prior FROM h)
SELECT fileDate, dataColeta, CAST(fileDate - dataColeta AS INTEGER) AS daysLate,
       count(*) FILTER (WHERE prior IS NULL) AS added, count(*) FILTER (WHERE prior[2] != held[2]) AS changed
FROM c GROUP BY ALL HAVING added + changed > 0
"""

PRICE_PERIODS_SQL = f"""
WITH c AS ({CLEAN_PRICES_SQL}),
b AS (
    SELECT *, precoTratado IS DISTINCT FROM lag(precoTratado) OVER k AS begins FROM c
    WINDOW k AS (PARTITION BY produtoIdentificador, lojaDescricao ORDER BY dataColeta)
),
n AS (SELECT *, sum(CAST(begins AS INT)) OVER (PARTITION BY produtoIdentificador, lojaDescricao ORDER BY dataColeta)
             AS period FROM b)
SELECT produtoIdentificador, lojaDescricao, min(dataColeta) AS validFrom,
       CAST(lead(min(dataColeta)) OVER (PARTITION BY produtoIdentificador, lojaDescricao ORDER BY period)
            - INTERVAL 1 DAY AS DATE) AS validTo,
       any_value(precoTratado) AS precoTratado, count(*) AS observedDays
FROM n GROUP BY produtoIdentificador, lojaDescricao, period
"""

PRICE_INDEX_SQL = f"""
WITH p AS (
    SELECT dataColeta AS day, produtoIdentificador, exp(avg(ln(precoTratado))) AS price
    FROM ({CLEAN_PRICES_SQL}) WHERE precoTratado > 0 GROUP BY ALL
),
d AS (SELECT day, lag(day) OVER (ORDER BY day) AS before FROM (SELECT DISTINCT day FROM p)),
m AS (
    SELECT d.day, count(old.price) AS matched, coalesce(exp(avg(ln(p.price / old.price))), 1) AS link
    FROM d JOIN p ON p.day = d.day
    LEFT JOIN p AS old ON old.day = d.before AND old.produtoIdentificador = p.produtoIdentificador
    GROUP BY d.day
)
SELECT day, matched, link, 100 * product(link) OVER (ORDER BY day) AS priceIndex FROM m
"""
