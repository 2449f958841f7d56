"""Checks: ordered constraints with a severity, verified against a table.

A constraint pairs an analyzer with an assertion over its metric. Assertions
receive a ``Column`` and return a boolean ``Column``, so plain comparisons such
as ``lambda x: x >= 0.95`` work unchanged and stay inside Spark. A NULL metric
(for example any ratio over an empty table) fails its constraint.

``verify`` evaluates every check of a suite in a single analysis run: the
metrics of all constraints are computed once (scalar metrics in one scan, one
grouping per key set) and the assertions are then applied to that one-row
metric table, so adding constraints adds no scan.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from qualitymeter.operators.analyzers import (
    Completeness, Compliance, metric_value, run_analysis, uniqueness,
)

SUCCESS = "Success"
FAILURE = "Failure"
WARNING = "Warning"
ERROR = "Error"

RESULT_COLUMNS = ["check", "check_level", "check_status", "constraint",
                  "constraint_status", "constraint_message"]


@dataclass(frozen=True)
class Constraint:
    text: str
    analyzer: object
    assertion: Callable[[Column], Column]


@dataclass(frozen=True)
class Check:
    """A described group of constraints; failing status is the check's level."""
    level: str
    description: str
    constraints: tuple[Constraint, ...] = field(default_factory=tuple)

    def _add(self, constraint: Constraint) -> "Check":
        return Check(self.level, self.description, self.constraints + (constraint,))

    def is_complete(self, column: str) -> "Check":
        return self._add(Constraint(f"isComplete({column})", Completeness(column),
                                    lambda m: m == 1))

    def has_completeness(self, column: str, assertion: Callable[[Column], Column]) -> "Check":
        return self._add(Constraint(f"hasCompleteness({column})", Completeness(column),
                                    assertion))

    def has_uniqueness(self, columns: list[str],
                       assertion: Callable[[Column], Column]) -> "Check":
        return self._add(Constraint(f"hasUniqueness({','.join(columns)})",
                                    uniqueness(*columns), assertion))

    def is_non_negative(self, column: str) -> "Check":
        # NULL passes; NaN passes because Spark orders NaN above every number.
        analyzer = Compliance(f"{column} is non-negative",
                              f"COALESCE(`{column}`, 0.0) >= 0")
        return self._add(Constraint(f"isNonNegative({column})", analyzer,
                                    lambda m: m == 1))


def _status(passed: Column) -> Column:
    return F.when(passed, F.lit(SUCCESS)).otherwise(F.lit(FAILURE))


def _message(metric: Column, passed: Column) -> Column:
    return (F.when(passed, F.lit(""))
            .when(metric.isNull(), F.lit("no value"))
            .otherwise(F.format_string("value %f failed the assertion", metric)))


def check_analyzers(checks: list[Check]) -> list:
    """The analyzers behind every constraint of the checks, each once."""
    return list(dict.fromkeys(c.analyzer for check in checks for c in check.constraints))


def _metric_row(data: DataFrame, checks: list[Check],
                metrics: DataFrame | None = None) -> tuple[DataFrame, list[list[str]]]:
    """One row holding every constraint's metric, from one analysis run.

    ``metrics`` may supply already computed metric rows (for example, read back
    from the repository) instead of analysing ``data`` again.
    """
    if metrics is None:
        metrics = run_analysis(data, check_analyzers(checks))
    names: list[list[str]] = []
    aggs = []
    for i, check in enumerate(checks):
        names.append([])
        for j, constraint in enumerate(check.constraints):
            name = f"c{i}_{j}"
            names[i].append(name)
            aggs.append(metric_value(metrics, constraint.analyzer).alias(name))
    return metrics.agg(*aggs), names


def _passed(check: Check, j: int, metric: Column) -> Column:
    return F.coalesce(check.constraints[j].assertion(metric), F.lit(False))


def constraint_metrics(data: DataFrame, check: Check) -> DataFrame:
    """One row per constraint: ``constraint, constraint_status, metric``."""
    row, names = _metric_row(data, [check])
    structs = [F.struct(F.lit(c.text).alias("constraint"),
                        _status(_passed(check, j, F.col(n))).alias("constraint_status"),
                        F.col(n).alias("metric"))
               for j, (c, n) in enumerate(zip(check.constraints, names[0]))]
    return row.select(F.inline(F.array(*structs)))


def _check_status(check: Check, names: list[str]) -> Column:
    all_pass = F.lit(True)
    for j, n in enumerate(names):
        all_pass = all_pass & _passed(check, j, F.col(n))
    return F.when(all_pass, F.lit(SUCCESS)).otherwise(F.lit(check.level))


def verification_results(data: DataFrame | None, checks: list[Check],
                         metrics: DataFrame | None = None) -> DataFrame:
    """One row per constraint of every check, with the check's overall status."""
    row, names = _metric_row(data, checks, metrics)
    structs = []
    for i, check in enumerate(checks):
        status = _check_status(check, names[i])
        for j, (constraint, n) in enumerate(zip(check.constraints, names[i])):
            passed = _passed(check, j, F.col(n))
            structs.append(F.struct(
                F.lit(check.description).alias("check"),
                F.lit(check.level).alias("check_level"),
                status.alias("check_status"),
                F.lit(constraint.text).alias("constraint"),
                _status(passed).alias("constraint_status"),
                _message(F.col(n), passed).alias("constraint_message")))
    return row.select(F.inline(F.array(*structs)))


def verify(data: DataFrame, checks: list[Check]) -> DataFrame:
    """One row per check: ``check, check_level, check_status, failedConstraints``."""
    row, names = _metric_row(data, checks)
    structs = []
    for i, check in enumerate(checks):
        failed = F.lit(0)
        for j, n in enumerate(names[i]):
            failed = failed + F.when(_passed(check, j, F.col(n)), 0).otherwise(1)
        structs.append(F.struct(
            F.lit(check.description).alias("check"),
            F.lit(check.level).alias("check_level"),
            _check_status(check, names[i]).alias("check_status"),
            failed.cast("int").alias("failedConstraints")))
    return row.select(F.inline(F.array(*structs)))


def check_status(data: DataFrame, check: Check) -> DataFrame:
    """The check's overall status: ``check, check_level, check_status``."""
    return verify(data, [check]).select("check", "check_level", "check_status")
