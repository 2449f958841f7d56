"""Quality profile and verification of the retail price table.

The price table has one row per collected price: collection date
(``dataColeta``), product code (``produtoIdentificador``), store label
(``lojaDescricao``) and cleaned price (``precoTratado``). Its intended key is
(date, product, store). The profile is eight analyzers; the check 'Exemple
Check' at level Warning holds six constraints over the same columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from qualitymeter.operators.analyzers import (
    Completeness, Compliance, Maximum, Size, distinctness, run_analysis, uniqueness,
)
from qualitymeter.operators.checks import (
    WARNING, Check, check_status, constraint_metrics, verification_results, verify,
)
from qualitymeter.tables import read_table

PRICES = "price_observations"
DATE, PRODUCT, STORE, PRICE = ("dataColeta", "produtoIdentificador", "lojaDescricao",
                               "precoTratado")
PRICE_KEY = [DATE, PRODUCT, STORE]

# Store labels counted by the compliance analyzer.
DEFAULT_STORES = ("SUPERLUZ_00001",)

CHECK_DESCRIPTION = "Exemple Check"


def store_predicate(stores: tuple[str, ...]) -> str:
    quoted = ", ".join("'" + s.replace("'", "''") + "'" for s in stores)
    return f"{STORE} in ({quoted})"


def price_analyzers(stores: tuple[str, ...] = DEFAULT_STORES) -> list:
    """The eight profile analyzers, in their reporting order."""
    return [
        Size(),
        Completeness(DATE), Completeness(PRODUCT), Completeness(STORE),
        distinctness(PRODUCT),
        uniqueness(*PRICE_KEY),
        Compliance(STORE, store_predicate(stores)),
        Maximum(PRICE),
    ]


def price_check(level: str = WARNING) -> Check:
    """The six-constraint check of the price table."""
    return (Check(level, CHECK_DESCRIPTION)
            .is_complete(DATE)
            .is_complete(PRODUCT)
            .is_complete(STORE)
            .has_uniqueness(PRICE_KEY, lambda x: x == 1)
            .has_completeness(PRODUCT, lambda x: x >= 0.95)
            .is_non_negative(PRICE))


def profile(prices: DataFrame, stores: tuple[str, ...] = DEFAULT_STORES) -> DataFrame:
    return run_analysis(prices, price_analyzers(stores))


def _prices(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, PRICES)


# Runs over a folder of input tables.

def dq_size_from(spark, tables_dir):
    return run_analysis(_prices(spark, tables_dir), [Size()])


def dq_completeness_from(spark, tables_dir):
    return run_analysis(_prices(spark, tables_dir),
                        [Completeness(c) for c in PRICE_KEY])


def dq_distinctness_from(spark, tables_dir):
    return run_analysis(_prices(spark, tables_dir), [distinctness(PRODUCT)])


def dq_uniqueness_from(spark, tables_dir):
    return run_analysis(_prices(spark, tables_dir), [uniqueness(*PRICE_KEY)])


def dq_compliance_from(spark, tables_dir):
    return run_analysis(_prices(spark, tables_dir),
                        [Compliance(STORE, store_predicate(DEFAULT_STORES))])


def dq_maximum_from(spark, tables_dir):
    return run_analysis(_prices(spark, tables_dir), [Maximum(PRICE)])


def dq_analysis_from(spark, tables_dir):
    return profile(_prices(spark, tables_dir))


def _constraints(check: Check, texts: list[str]) -> Check:
    return Check(check.level, check.description,
                 tuple(c for c in check.constraints if c.text in texts))


def check_is_complete_from(spark, tables_dir):
    check = _constraints(price_check(), [f"isComplete({c})" for c in PRICE_KEY])
    return constraint_metrics(_prices(spark, tables_dir), check)


def check_has_completeness_from(spark, tables_dir):
    check = _constraints(price_check(), [f"hasCompleteness({PRODUCT})"])
    return constraint_metrics(_prices(spark, tables_dir), check)


def check_has_uniqueness_from(spark, tables_dir):
    check = _constraints(price_check(), [f"hasUniqueness({','.join(PRICE_KEY)})"])
    return constraint_metrics(_prices(spark, tables_dir), check)


def check_is_non_negative_from(spark, tables_dir):
    check = _constraints(price_check(), [f"isNonNegative({PRICE})"])
    return constraint_metrics(_prices(spark, tables_dir), check)


def check_status_from(spark, tables_dir):
    return check_status(_prices(spark, tables_dir), price_check())


def verification_suite_from(spark, tables_dir):
    return verify(_prices(spark, tables_dir), [price_check()])


def check_results_table_from(spark, tables_dir):
    return verification_results(_prices(spark, tables_dir), [price_check()])


# The eight profile metrics of the price table, as DuckDB SQL over price_observations.
DQ_ANALYSIS_SQL = """
WITH n AS (SELECT count(*) AS n FROM price_observations),
d AS (SELECT count(*) AS groups, sum(c) AS rows_in
      FROM (SELECT count(*) AS c FROM price_observations
            WHERE produtoIdentificador IS NOT NULL GROUP BY produtoIdentificador)),
u AS (SELECT CAST(count(*) FILTER (WHERE c = 1) AS BIGINT) AS ones, sum(c) AS rows_in
      FROM (SELECT count(*) AS c FROM price_observations
            WHERE dataColeta IS NOT NULL OR produtoIdentificador IS NOT NULL
               OR lojaDescricao IS NOT NULL
            GROUP BY dataColeta, produtoIdentificador, lojaDescricao))
SELECT 'Dataset' AS entity, '*' AS instance, 'Size' AS name, CAST(n AS DOUBLE) AS value FROM n
UNION ALL SELECT 'Column', 'dataColeta', 'Completeness',
    (SELECT count(dataColeta) FROM price_observations) / nullif(n, 0) FROM n
UNION ALL SELECT 'Column', 'produtoIdentificador', 'Completeness',
    (SELECT count(produtoIdentificador) FROM price_observations) / nullif(n, 0) FROM n
UNION ALL SELECT 'Column', 'lojaDescricao', 'Completeness',
    (SELECT count(lojaDescricao) FROM price_observations) / nullif(n, 0) FROM n
UNION ALL SELECT 'Column', 'produtoIdentificador', 'Distinctness',
    groups / nullif(rows_in, 0) FROM d
UNION ALL SELECT 'Mutlicolumn', 'dataColeta,produtoIdentificador,lojaDescricao', 'Uniqueness',
    ones / nullif(rows_in, 0) FROM u
UNION ALL SELECT 'Column', 'lojaDescricao', 'Compliance',
    (SELECT count(*) FROM price_observations WHERE lojaDescricao IN ('SUPERLUZ_00001'))
        / nullif(n, 0) FROM n
UNION ALL SELECT 'Column', 'precoTratado', 'Maximum',
    (SELECT CASE WHEN bool_or(isnan(precoTratado)) THEN 'NaN'::DOUBLE
                 ELSE max(precoTratado) END FROM price_observations)
"""
