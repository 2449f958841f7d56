"""Continuously maintained tables from arriving event lines, results and prices.

Every stream reads a folder (or glob) of Parquet files as a file source, keeps
its progress in a checkpoint folder and so resumes after a stop without losing
or repeating input. Three ways of writing give exact results:

* Event lines are appended with their place in the log, and nothing is remembered
  between batches. Copies are settled, and facts that arrive in any order (a task and
  the job that lists its stage) are joined, when the table is read.
* Alerts must be raised once, so they are de-duplicated on their key in Spark's state
  store. There is no watermark, because copies may arrive days apart.
* Counts per price file are appended per micro-batch into their own ``_batch=<id>``
  folder and read back with the newest batch winning per key. A replayed batch
  recomputes the same rows, so a repeat inside one folder changes nothing.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from qualitymeter.functions.columns import ratio, trimmed_lower
from qualitymeter.plans.eventmetrics import task_metrics_from_parts
from qualitymeter.sources.eventlog import (
    JOB_END, JOB_START, TASK_END, events_of, job_end_columns, job_start_columns,
    stage_job_map, task_end_columns,
)

# Where an event line stands; copies of a line stand in the same place.
PLACE = ("log_path", "line_no")
TASK = ("appId", "stageId", "stageAttemptId", "taskId")


def read_stream(spark: SparkSession, source: str) -> DataFrame:
    """A Parquet folder or glob as a file stream, with the schema of its files."""
    return spark.readStream.schema(spark.read.parquet(source).schema).parquet(source)


def _append(df: DataFrame, path: str, checkpoint: str, partition_by=None):
    writer = (df.writeStream.format("parquet").outputMode("append")
              .option("checkpointLocation", checkpoint).trigger(availableNow=True))
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    return writer.start(path)


def _changelog(df: DataFrame, path: str, checkpoint: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("append").parquet(f"{path}/_batch={batch_id}")

    return (df.writeStream.outputMode("update").foreachBatch(write)
            .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())


def read_changelog(spark: SparkSession, path: str, keys: list[str]) -> DataFrame:
    """Current rows of a changelog table: per key, the row of the newest batch."""
    log = spark.read.parquet(path)
    values = [c for c in log.columns if c not in keys and c != "_batch"]
    newest = F.max_by(F.struct(*values), F.col("_batch")).alias("_r")
    return log.groupBy(*keys).agg(newest).select(*keys, "_r.*")


def _await(*queries) -> None:
    for q in queries:
        q.awaitTermination()


# Task metrics.

def run_task_metrics_stream(spark: SparkSession, source: str, state: str) -> None:
    """Ingest new event lines as task ends and job starts, each with its place in the log.

    Nothing is remembered between batches: copies are told apart by their place when the
    table is read, so the stream needs no state however long it runs.
    """
    lines = read_stream(spark, source)
    tasks = task_end_columns(events_of(lines, TASK_END), *PLACE)
    listed = job_start_columns(events_of(lines, JOB_START), *PLACE).drop("stageInfos")
    _await(_append(tasks, f"{state}/tasks", f"{state}/_checkpoints/tasks"),
           _append(listed, f"{state}/stage_jobs", f"{state}/_checkpoints/stage_jobs"))


def read_task_metrics(spark: SparkSession, state: str) -> DataFrame:
    """The current task-metrics table from the stream's stored parts: of several lines for
    one task or job, the first by log file and line counts, whichever arrived first."""
    def first_lines(name: str, *keys: str) -> DataFrame:
        order = Window.partitionBy(*keys).orderBy(*PLACE)
        stored = spark.read.parquet(f"{state}/{name}").withColumn("_place", F.row_number().over(order))
        return stored.where("_place = 1").drop("_place", *PLACE)

    tasks = first_lines("tasks", *TASK)
    jobs = first_lines("stage_jobs", "appId", "jobId").where("jobId IS NOT NULL")
    return task_metrics_from_parts(tasks, stage_job_map(jobs))


# Job status.

def run_job_status_stream(spark: SparkSession, source: str, state: str) -> None:
    """Ingest job starts and ends, each with its place in the log; nothing is remembered."""
    lines = read_stream(spark, source)
    starts = (job_start_columns(events_of(lines, JOB_START), *PLACE)
              .select("appId", "jobId", F.lit("start").alias("kind"), *PLACE, "jobGroup",
                      "submissionTime", F.size("stageIds").alias("numStages")))
    ends = (job_end_columns(events_of(lines, JOB_END), *PLACE)
            .select("appId", "jobId", F.lit("end").alias("kind"), *PLACE, "completionTime", "result"))
    events = starts.unionByName(ends, allowMissingColumns=True).where(F.col("jobId").isNotNull())
    _await(_append(events, f"{state}/job_events", f"{state}/_checkpoints/job_events"))


def read_job_status(spark: SparkSession, state: str) -> DataFrame:
    """Current job history: one row per started job, with its end once it arrived.

    Of several starts or ends of one job, the first by log file and line counts.
    """
    def first(kind: str, *columns: str) -> Column:
        return F.min_by(F.struct(*columns), F.when(F.col("kind") == kind, F.struct(*PLACE))).alias(kind)

    jobs = spark.read.parquet(f"{state}/job_events").groupBy("appId", "jobId").agg(
        first("start", "jobGroup", "submissionTime", "numStages"), first("end", "completionTime", "result"))
    return (jobs.where(F.col("start").isNotNull())
            .select("appId", "jobId", "start.jobGroup", "start.submissionTime", "end.completionTime",
                    (F.col("end.completionTime") - F.col("start.submissionTime")).alias("durationMs"),
                    "end.result", "start.numStages"))


# Alerts on failed constraints.

def run_failure_alerts(spark: SparkSession, source: str, state: str) -> None:
    """Emit one alert per failed (run, constraint) and instant, once, across restarts."""
    results = read_stream(spark, source)
    alerts = (results.where(F.col("constraint_status") == "Failure")
              .select("execution_id", "constraint",
                      trimmed_lower(F.col("tabela_referente")).alias("table"),
                      "check_level", "execution_ts")
              .dropDuplicates(["execution_id", "constraint", "execution_ts"]))
    _await(_append(alerts, f"{state}/alerts", f"{state}/_checkpoints/alerts"))


def read_alerts(spark: SparkSession, state: str) -> DataFrame:
    """One alert per failed (run, constraint), with the greatest instant seen so far."""
    latest = F.max_by(F.struct("table", "check_level"), F.coalesce("execution_ts", F.lit("0001-01-01").cast("timestamp")))
    return (spark.read.parquet(f"{state}/alerts").groupBy("execution_id", "constraint")
            .agg(latest.alias("_latest"), F.max("execution_ts").alias("execution_ts"))
            .select("execution_id", "constraint", "_latest.*", "execution_ts"))


# Quality per arriving price file.

def run_price_file_quality(spark: SparkSession, source: str, state: str) -> None:
    """Keep per-file counts of rows, present key values and non-negative prices."""
    prices = read_stream(spark, source)
    per_file = prices.groupBy("arquivoOrigem").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count("dataColeta").alias("_dates"),
        F.count("produtoIdentificador").alias("_products"),
        F.count("lojaDescricao").alias("_stores"),
        F.count_if(F.col("precoTratado").isNull() | (F.col("precoTratado") >= 0))
        .alias("_nonneg"))
    _await(_changelog(per_file, f"{state}/files", f"{state}/_checkpoints/files"))


def read_price_file_quality(spark: SparkSession, state: str) -> DataFrame:
    files = read_changelog(spark, f"{state}/files", ["arquivoOrigem"])
    return files.select(
        "arquivoOrigem", "rows",
        ratio(F.col("_dates"), F.col("rows")).alias("dateCompleteness"),
        ratio(F.col("_products"), F.col("rows")).alias("productCompleteness"),
        ratio(F.col("_stores"), F.col("rows")).alias("storeCompleteness"),
        ratio(F.col("_nonneg"), F.col("rows")).alias("nonNegativeShare"))


# Hourly task activity.

def run_task_activity(spark: SparkSession, source: str, state: str) -> None:
    """Ingest what the hourly table needs of each task end; nothing is remembered."""
    tasks = (task_end_columns(events_of(read_stream(spark, source), TASK_END), *PLACE)
             .select(*TASK, *PLACE, "finishTime", "reason", "executorRunTime"))
    _await(_append(tasks, f"{state}/tasks", f"{state}/_checkpoints/tasks"))


def read_task_activity(spark: SparkSession, state: str) -> DataFrame:
    """Task attempts, failures and run time per application and hour, each task counted once."""
    tasks = (spark.read.parquet(f"{state}/tasks").groupBy(*TASK)
             .agg(F.min_by(F.struct("finishTime", "reason", "executorRunTime"), F.struct(*PLACE)).alias("first"))
             .select("appId", "first.*"))
    failed = ~F.coalesce(F.col("reason").isin("Success", "TaskKilled"), F.lit(False))
    hour = F.timestamp_millis(F.col("finishTime") - F.pmod("finishTime", F.lit(3_600_000)))
    return (tasks.groupBy("appId", hour.alias("hour"))
            .agg(F.count("*").alias("attempts"), F.count_if(failed).alias("failed"),
                 F.sum("executorRunTime").alias("executorRunTime")))
