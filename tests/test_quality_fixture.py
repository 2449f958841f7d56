"""Analyzers and checks over small price tables with known metric values."""

import datetime as dt
import math

import pytest

from qualitymeter.operators.analyzers import (
    Completeness, Compliance, Maximum, Size, distinctness, run_analysis, uniqueness,
)
from qualitymeter.operators.checks import Check, ERROR, verification_results, verify
from qualitymeter.operators.pricequality import price_check

SCHEMA = "dataColeta date, produtoIdentificador string, lojaDescricao string, precoTratado double"
D = dt.date


def _prices(spark, rows=None):
    rows = rows if rows is not None else [
        (D(2024, 1, 1), "P1", "STORE_A", 10.5),
        (D(2024, 1, 1), "P2", "STORE_A", 4.0),
        (D(2024, 1, 1), "P2", "STORE_A", 4.5),
        (D(2024, 1, 2), "P1", "STORE_A", 11.0),
        (D(2024, 1, 2), "P3", "STORE_B", -1.0),
        (D(2024, 1, 2), None, "STORE_B", 7.25),
        (D(2024, 1, 3), "P4", "STORE_B", None),
        (D(2024, 1, 3), "P5", None, 99.9),
    ]
    return spark.createDataFrame(rows, SCHEMA)


ANALYZERS = [Size(), Completeness("dataColeta"), Completeness("produtoIdentificador"),
             Completeness("lojaDescricao"), distinctness("produtoIdentificador"),
             uniqueness("dataColeta", "produtoIdentificador", "lojaDescricao"),
             Compliance("lojaDescricao", "lojaDescricao in ('STORE_A')"),
             Maximum("precoTratado")]


def _metrics(df):
    return {(r.entity, r.instance, r.name): r.value for r in run_analysis(df, ANALYZERS).collect()}


def test_profile_values(spark):
    m = _metrics(_prices(spark))
    assert m[("Dataset", "*", "Size")] == 8
    assert m[("Column", "dataColeta", "Completeness")] == 1
    assert m[("Column", "produtoIdentificador", "Completeness")] == 7 / 8
    assert m[("Column", "lojaDescricao", "Completeness")] == 7 / 8
    assert m[("Column", "produtoIdentificador", "Distinctness")] == pytest.approx(5 / 7)
    key = ("Mutlicolumn", "dataColeta,produtoIdentificador,lojaDescricao", "Uniqueness")
    assert m[key] == 6 / 8
    assert m[("Column", "lojaDescricao", "Compliance")] == 4 / 8
    assert m[("Column", "precoTratado", "Maximum")] == 99.9


def test_check_rows(spark):
    rows = verification_results(_prices(spark), [price_check()]).collect()
    status = {r.constraint: (r.constraint_status, r.constraint_message) for r in rows}
    assert status["isComplete(dataColeta)"] == ("Success", "")
    assert status["isComplete(produtoIdentificador)"] == \
        ("Failure", "value 0.875000 failed the assertion")
    assert status["hasCompleteness(produtoIdentificador)"][0] == "Failure"
    assert status["isNonNegative(precoTratado)"] == \
        ("Failure", "value 0.875000 failed the assertion")
    assert {r.check_status for r in rows} == {"Warning"}
    assert [r.constraint for r in rows][0] == "isComplete(dataColeta)"


def test_empty_table_fails_every_constraint(spark):
    empty = _prices(spark, [])
    m = _metrics(empty)
    assert m[("Dataset", "*", "Size")] == 0
    assert all(v is None for k, v in m.items() if k[2] not in ("Size",))
    rows = verification_results(empty, [price_check(ERROR)]).collect()
    assert {r.constraint_status for r in rows} == {"Failure"}
    assert {r.constraint_message for r in rows} == {"no value"}
    assert {r.check_status for r in rows} == {"Error"}


def test_nan_and_all_null_key(spark):
    rows = [(None, None, None, float("nan")), (D(2024, 1, 1), "", "S", -0.0),
            (D(2024, 1, 1), "", "S", 1.0)]
    m = _metrics(_prices(spark, rows))
    assert math.isnan(m[("Column", "precoTratado", "Maximum")])
    key = ("Mutlicolumn", "dataColeta,produtoIdentificador,lojaDescricao", "Uniqueness")
    assert m[key] == 0.0  # the all-NULL row is outside every group
    assert m[("Column", "produtoIdentificador", "Completeness")] == pytest.approx(2 / 3)
    nonneg = verify(_prices(spark, rows), [Check("Warning", "c").is_non_negative("precoTratado")])
    assert nonneg.first().failedConstraints == 0


def test_completeness_threshold_is_inclusive(spark):
    rows = [(D(2024, 1, 1), f"P{i}", "S", 1.0) for i in range(19)] + [(D(2024, 1, 1), None, "S", 1.0)]
    check = Check("Warning", "c").has_completeness("produtoIdentificador", lambda x: x >= 0.95)
    assert verify(_prices(spark, rows), [check]).first().check_status == "Success"


def test_fused_run_equals_single_runs(spark):
    df = _prices(spark)
    fused = _metrics(df)
    for a in ANALYZERS:
        alone = run_analysis(df, [a]).first().value
        assert alone == pytest.approx(fused[(a.entity, a.instance, a.name)])


def test_profile_plan_scans_once_without_python(spark, tmp_path):
    path = str(tmp_path / "prices")
    _prices(spark).write.parquet(path)
    df = spark.read.parquet(path)
    plan = run_analysis(df, ANALYZERS)._jdf.queryExecution().executedPlan().toString()
    assert "PythonUDF" not in plan and "BatchEvalPython" not in plan
    # scalar metrics and both key sets come from one grouping-sets aggregation
    assert plan.count("FileScan parquet") == 1
