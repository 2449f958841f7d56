"""Comparing a serving table with the history it was loaded from."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def reconcile(history: DataFrame, serving: DataFrame, *, run: str = "execution_id") -> DataFrame:
    """Per run, how many rows the serving table lacks and how many it has beyond its history.

    Rows are compared on all columns of the history, repeats by their number: of a row with
    h copies in the history and s in the serving table, h - s are missing or s - h extra.
    NULL equals NULL, and instants are compared to the whole second, as serving tables keep
    them. A changed row is both missing and extra. Runs without a difference have no row.
    """
    def side(rows: DataFrame, historic: int) -> DataFrame:
        return rows.select(*[F.date_trunc("second", name).alias(name) if kind == "timestamp" else F.col(name)
                             for name, kind in history.dtypes], F.lit(historic).alias("_historic"))

    per_row = (side(history, 1).unionByName(side(serving, 0)).groupBy(*history.columns)
               .agg(F.sum("_historic").alias("_h"), F.sum(1 - F.col("_historic")).alias("_s")))
    surplus = F.col("_h") - F.col("_s")
    return (per_row.groupBy(run)
            .agg(F.sum("_h").alias("historyRows"), F.sum("_s").alias("servingRows"),
                 F.sum(F.greatest(surplus, F.lit(0))).alias("missing"),
                 F.sum(F.greatest(-surplus, F.lit(0))).alias("extra"))
            .where("missing > 0 OR extra > 0"))
