"""Merged histories, comparisons after a load, and runs that must end as failed."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from qualitymeter.plans import jobs

COLUMNS = "execution_id string, constraint string, constraint_message string, execution_ts timestamp"
NOON = dt.datetime(2026, 11, 3, 12, 0, 0, 123456)


def rows(df):
    return sorted(map(tuple, df.collect()), key=str)


def runs(spark, *found):
    return spark.createDataFrame([(*row, NOON) for row in found], COLUMNS)


def test_lost_added_and_changed_rows_fail_the_run(spark, tmp_path):
    kept = runs(spark, ("same", "k", None), ("lost", "k", "m"), ("lost", "k", "m"), ("changed", "k", None), ("changed", "j", "m"))
    serving = runs(spark, ("same", "k", None), ("lost", "k", "m"), ("changed", "k", ""), ("changed", "j", "m"), ("new", "k", None))
    serving = serving.withColumn("execution_ts", F.date_trunc("second", "execution_ts"))
    with pytest.raises(jobs.RunFailed, match="3 runs"):
        jobs.run_reconcile(kept, serving, str(tmp_path / "report"))
    assert rows(spark.read.parquet(str(tmp_path / "report"))) == [("changed", 2, 2, 1, 1), ("lost", 2, 1, 1, 0), ("new", 0, 1, 0, 1)]
    jobs.run_reconcile(kept, kept, str(tmp_path / "equal"))
    assert spark.read.parquet(str(tmp_path / "equal")).count() == 0


def test_price_file_that_gains_rows_is_merged_again(spark, tmp_path):
    columns = "dataColeta date, produtoIdentificador string, lojaDescricao string, precoTratado double, arquivoOrigem string"
    day = dt.date(2026, 11, 3)
    first = [(day, "1", "A", 1.0, "raw/2026-11-03/a.csv"), (day, "1", "A", 5.0, None)]
    more = first + [(day, "2", "A", 2.0, "raw/2026-11-03/a.csv")]
    state = str(tmp_path / "state")
    jobs.upsert_current_prices(spark, spark.createDataFrame(first, columns), state)
    merged = jobs.upsert_current_prices(spark, spark.createDataFrame(more, columns), state)
    assert rows(merged.select("produtoIdentificador", "precoTratado")) == [("1", 1.0), ("2", 2.0)]
