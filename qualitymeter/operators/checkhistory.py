"""Reports over the appended history of constraint verification results.

A run is (table, execution_id), where the table label is trimmed and
lower-cased so that ' Teste' and 'teste' are one table. A constraint passes in a
run when every row of it there says 'Success'; repeated rows count once. A
run's instant is its greatest ``execution_ts``; runs without one are left out.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from qualitymeter.functions.columns import ratio, trimmed_lower
from qualitymeter.functions.previous import with_last_marked, with_previous
from qualitymeter.tables import read_table

RESULTS = "check_results"
RUN = ["table", "execution_id"]


def _run_day() -> Column:
    return F.floor(F.unix_seconds("execution_ts") / 86_400)


def constraint_runs(results: DataFrame) -> DataFrame:
    """One row per (table, run, constraint): passed, the run's instant."""
    per = (results.withColumn("table", trimmed_lower(F.col("tabela_referente")))
           .groupBy(*RUN, "constraint")
           .agg(F.bool_and(F.col("constraint_status") == "Success").alias("passed"),
                F.max("execution_ts").alias("_ts"),
                F.max("check_status").alias("_status")))
    instants = (per.groupBy(*RUN).agg(F.max("_ts").alias("execution_ts"),
                                      F.max("_status").alias("check_status"))
                .where(F.col("execution_ts").isNotNull()))
    return per.drop("_ts", "_status").join(instants, RUN)


def quality_history(results: DataFrame) -> DataFrame:
    """Pass rate per table and run, with the change from the table's previous run.

    The previous run comes from ``with_previous``, which takes a table's runs day
    by day instead of in one window partition.
    """
    runs = (constraint_runs(results).groupBy(*RUN, "execution_ts")
            .agg(F.count(F.lit(1)).alias("constraints"),
                 F.count_if("passed").alias("passed"))
            .withColumn("passRate", ratio(F.col("passed"), F.col("constraints"))))
    linked = with_previous(runs, ["table"], ["execution_ts", "execution_id"], _run_day(), ["passRate"])
    return linked.select(*runs.columns,
                         (F.col("passRate") - F.col("previous_passRate")).alias("change"))


def latest_check_status(results: DataFrame) -> DataFrame:
    """For each table, the status and failed constraints of its latest run."""
    runs = (constraint_runs(results).groupBy(*RUN, "execution_ts", "check_status")
            .agg(F.count_if(~F.col("passed")).alias("failed")))
    newest = F.max(F.struct("execution_ts", "execution_id", "check_status", "failed"))
    return (runs.groupBy("table").agg(newest.alias("_r"))
            .select("table", "_r.execution_id", "_r.execution_ts", "_r.check_status",
                    "_r.failed"))


def constraint_failure_streaks(results: DataFrame) -> DataFrame:
    """Maximal stretches of consecutive failing runs per table and constraint.

    A failing run starts a streak when the run before it passed or there is
    none; every failing run then belongs to the latest start at or before it.
    Both steps take a series day by day (``with_previous``, ``with_last_marked``),
    so a constraint with very many runs is not one task.
    """
    series = ["table", "constraint"]
    order = ["execution_ts", "execution_id"]
    runs = with_previous(constraint_runs(results), series, order, _run_day(), ["passed"])
    starts = runs.withColumn(
        "_start", ~F.col("passed") & F.coalesce(F.col("previous_passed"), F.lit(True)))
    grouped = with_last_marked(starts, series, order, _run_day(), "_start",
                               ["execution_id", "execution_ts"], prefix="_first_")
    return (grouped.where(~F.col("passed"))
            .groupBy(*series, F.col("_first_execution_id").alias("firstExecutionId"))
            .agg(F.min("_first_execution_ts").alias("startTs"),
                 F.max("execution_ts").alias("endTs"),
                 F.count(F.lit(1)).alias("runs")))


def constraint_pass_rates(results: DataFrame) -> DataFrame:
    """Per table and constraint: runs holding it, failing runs, failure rate, last failure.

    Shows which constraints fail chronically rather than once.
    """
    runs = constraint_runs(results)
    return (runs.groupBy("table", "constraint")
            .agg(F.count(F.lit(1)).alias("runs"),
                 F.count_if(~F.col("passed")).alias("failedRuns"),
                 F.max(F.when(~F.col("passed"), F.col("execution_ts"))).alias("lastFailureTs"))
            .withColumn("failureRate", ratio(F.col("failedRuns"), F.col("runs"))))


# Runs over a folder of input tables.

def quality_history_from(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality_history(read_table(spark, tables_dir, RESULTS))


def latest_check_status_from(spark: SparkSession, tables_dir: str) -> DataFrame:
    return latest_check_status(read_table(spark, tables_dir, RESULTS))


def constraint_failure_streaks_from(spark: SparkSession, tables_dir: str) -> DataFrame:
    return constraint_failure_streaks(read_table(spark, tables_dir, RESULTS))


def constraint_pass_rates_from(spark: SparkSession, tables_dir: str) -> DataFrame:
    return constraint_pass_rates(read_table(spark, tables_dir, RESULTS))


# Reference SQL (DuckDB) over table check_results for the reports above.
_CONSTRAINT_RUNS_SQL = r"""
WITH per AS (
    SELECT lower(regexp_replace(tabela_referente, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g')) AS "table", execution_id, "constraint",
           bool_and(constraint_status = 'Success') AS passed,
           max(execution_ts) AS ts, max(check_status) AS status
    FROM check_results GROUP BY ALL
),
runs AS (
    SELECT "table", execution_id, max(ts) AS execution_ts, max(status) AS check_status
    FROM per GROUP BY ALL HAVING max(ts) IS NOT NULL
),
cr AS (
    SELECT per."table", per.execution_id, per."constraint", per.passed, runs.execution_ts,
           runs.check_status
    FROM per JOIN runs USING ("table", execution_id)
)
"""

QUALITY_HISTORY_SQL = _CONSTRAINT_RUNS_SQL + """,
r AS (
    SELECT "table", execution_id, execution_ts, CAST(count(*) AS BIGINT) AS constraints,
           CAST(count(*) FILTER (WHERE passed) AS BIGINT) AS passed
    FROM cr GROUP BY ALL
)
SELECT "table", execution_id, execution_ts, constraints, passed,
       passed / constraints AS passRate,
       passed / constraints - lag(passed / constraints) OVER (
           PARTITION BY "table" ORDER BY execution_ts, execution_id) AS change
FROM r
"""

LATEST_CHECK_STATUS_SQL = _CONSTRAINT_RUNS_SQL + """,
r AS (
    SELECT "table", execution_id, execution_ts, check_status,
           CAST(count(*) FILTER (WHERE NOT passed) AS BIGINT) AS failed
    FROM cr GROUP BY ALL
)
SELECT "table", arg_max(execution_id, (execution_ts, execution_id)) AS execution_id,
       max(execution_ts) AS execution_ts,
       arg_max(check_status, (execution_ts, execution_id)) AS check_status,
       arg_max(failed, (execution_ts, execution_id)) AS failed
FROM r GROUP BY "table"
"""

CONSTRAINT_FAILURE_STREAKS_SQL = _CONSTRAINT_RUNS_SQL + """,
g AS (
    SELECT *, row_number() OVER (PARTITION BY "table", "constraint"
                                 ORDER BY execution_ts, execution_id)
            - row_number() OVER (PARTITION BY "table", "constraint", passed
                                 ORDER BY execution_ts, execution_id) AS island
    FROM cr
)
SELECT "table", "constraint", arg_min(execution_id, (execution_ts, execution_id))
           AS firstExecutionId,
       min(execution_ts) AS startTs, max(execution_ts) AS endTs, CAST(count(*) AS BIGINT) AS runs
FROM g WHERE NOT passed GROUP BY "table", "constraint", island
"""

CONSTRAINT_PASS_RATES_SQL = _CONSTRAINT_RUNS_SQL + """
SELECT "table", "constraint", CAST(count(*) AS BIGINT) AS runs,
       CAST(count(*) FILTER (WHERE NOT passed) AS BIGINT) AS failedRuns,
       max(execution_ts) FILTER (WHERE NOT passed) AS lastFailureTs,
       count(*) FILTER (WHERE NOT passed) / count(*) AS failureRate
FROM cr GROUP BY "table", "constraint"
"""

FAILURE_ALERTS_SQL = r"""
SELECT execution_id, "constraint", any_value(lower(regexp_replace(tabela_referente, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g'))) AS "table",
       any_value(check_level) AS check_level, max(execution_ts) AS execution_ts
FROM check_results WHERE constraint_status = 'Failure'
GROUP BY execution_id, "constraint"
"""
