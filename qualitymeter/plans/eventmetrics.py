"""Task, stage and job metric tables computed from listener event logs.

These are the four execution-metric tables (per task attempt, per application
task totals, per completed stage attempt, per application stage totals) plus the
job history, all as DataFrame queries over the raw event lines. Joins and
groupings are keyed by application first, so one long-running application
spreads over many partitions through its stage and task ids.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from qualitymeter.sources.eventlog import (
    COUNTERS, JOB_START, LOCALITY_CODES, STAGE_COMPLETED, TASK_END, counter_columns, events_of, job_ends, job_starts,
    stage_job_map, task_ends,
)
from qualitymeter.sources.eventlog import read_event_lines
from qualitymeter.tables import table_path

EVENT_LINES = "event_log_lines"
# Logs of applications on machines that can be taken away.
CLUSTER_LINES = "cluster_log_lines"

# Counters that are maxima rather than sums in the per-application totals.
MAX_COUNTERS = ("resultSize", "peakExecutionMemory")

TASK_COLUMNS = [
    "appId", "taskId", "jobId", "jobGroup", "stageId", "stageAttemptId", "index",
    "launchTime", "finishTime", "duration", "schedulerDelay", "executorId", "host",
    "taskLocality", "speculative", "gettingResultTime", "successful", *COUNTERS,
]


def _locality_code(name: Column) -> Column:
    codes = F.create_map(*[x for i, n in enumerate(LOCALITY_CODES)
                           for x in (F.lit(n), F.lit(i))])
    return codes[name].cast("int")


def task_metrics(lines: DataFrame) -> DataFrame:
    """One row per task attempt with timing, placement and the 26 counters.

    The job of a task is the lowest job whose JobStart lists the task's stage.
    """
    return task_metrics_from_parts(task_ends(lines), stage_job_map(job_starts(lines)))


def task_metrics_from_parts(tasks: DataFrame, stage_jobs: DataFrame) -> DataFrame:
    """Task rows from de-duplicated task ends and the stage-to-job map."""
    duration = F.col("finishTime") - F.col("launchTime")
    getting = F.when(F.col("gettingResultAt") > 0,
                     F.col("finishTime") - F.col("gettingResultAt")).otherwise(F.lit(0))
    joined = (tasks.join(stage_jobs, ["appId", "stageId"], "left")
              .withColumn("duration", duration)
              .withColumn("gettingResultTime", getting.cast("long")))
    delay = F.greatest(F.lit(0).cast("long"),
                       F.col("duration") - F.col("executorRunTime")
                       - F.col("executorDeserializeTime") - F.col("resultSerializationTime")
                       - F.col("gettingResultTime"))
    return joined.select(
        "appId", "taskId", F.col("jobId").cast("int").alias("jobId"), "jobGroup",
        F.col("stageId").cast("int").alias("stageId"),
        F.col("stageAttemptId").cast("int").alias("stageAttemptId"),
        "index", "launchTime", "finishTime", "duration", delay.alias("schedulerDelay"),
        "executorId", "host", _locality_code(F.col("locality")).alias("taskLocality"),
        "speculative", "gettingResultTime",
        F.coalesce(F.col("reason") == "Success", F.lit(False)).alias("successful"),
        *COUNTERS)


def _task_totals(keys: list[str]) -> list[Column]:
    totals = [
        F.count(F.lit(1)).alias("numtasks"),
        (F.max("finishTime") - F.min("launchTime")).alias("elapsedTime"),
        F.sum("duration").alias("duration"),
        F.sum("schedulerDelay").alias("schedulerDelayTime"),
        F.sum("gettingResultTime").alias("gettingResultTime"),
    ]
    for name in COUNTERS:
        agg = F.max(name) if name in MAX_COUNTERS else F.sum(name)
        totals.append(agg.cast("long").alias(name))
    return totals


def agg_task_metrics(tasks: DataFrame) -> DataFrame:
    """Per application: task count, elapsed span and counter totals."""
    return tasks.groupBy("appId").agg(*_task_totals(["appId"]))


def metrics_scope(tasks: DataFrame) -> DataFrame:
    """Task totals per measured scope, identified by application and job group.

    A run marks its work with a job group; tasks of jobs without a group are
    outside every scope.
    """
    return (tasks.where(F.col("jobGroup").isNotNull())
            .groupBy("appId", "jobGroup").agg(*_task_totals(["appId", "jobGroup"])))


def stage_metrics(lines: DataFrame) -> DataFrame:
    """One row per completed stage attempt with the sums of its tasks' counters.

    Job starts, stage completions and task ends are parsed in one pass over the log and
    brought together by grouping: first per stage attempt, then per stage, which takes
    the lowest job that lists it.
    """
    ev, info = F.col("ev"), F.col("ev.`Stage Info`")
    kind = ev["Event"]
    events = events_of(lines, TASK_END, STAGE_COMPLETED, JOB_START).select(
        F.col("app_id").alias("appId"), "log_path", "line_no", kind.alias("kind"),
        F.when(kind == JOB_START, ev["Job ID"]).alias("jobId"),
        ev["Properties"]["spark.jobGroup.id"].alias("jobGroup"), ev["Stage IDs"].alias("listed"),
        F.coalesce(info["Stage ID"], ev["Stage ID"]).alias("stageId"),
        F.coalesce(info["Stage Attempt ID"], ev["Stage Attempt ID"]).alias("stageAttemptId"),
        ev["Task Info"]["Task ID"].alias("taskId"),
        F.when(kind == STAGE_COMPLETED, F.struct(
            info["Stage Name"].alias("name"), info["Submission Time"].alias("submissionTime"),
            info["Completion Time"].alias("completionTime"), info["Number of Tasks"].alias("numTasks"))).alias("stage"),
        *counter_columns(ev["Task Metrics"]))
    same_event = Window.partitionBy("appId", "kind", "jobId", "stageId", "stageAttemptId", "taskId")
    first = F.row_number().over(same_event.orderBy("log_path", "line_no"))
    stages = F.when(F.col("kind") == JOB_START, F.col("listed")).otherwise(F.array("stageId"))
    rows = (events.withColumn("_place", first).where("_place = 1").withColumn("stageId", F.explode(stages))
            .where("stageId IS NOT NULL"))
    job = F.when(F.col("jobId").isNotNull(), F.struct("jobId", "jobGroup"))
    attempts = rows.groupBy("appId", "stageId", "stageAttemptId").agg(
        F.min(job).alias("job"), F.max("stage").alias("stage"), *[F.sum(name).alias(name) for name in COUNTERS])
    completed = F.when(F.col("stage").isNotNull(), F.struct("stageAttemptId", "stage", *COUNTERS))
    joined = (attempts.groupBy("appId", "stageId")
              .agg(F.min("job").alias("job"), F.collect_list(completed).alias("attempts"))
              .select("appId", "stageId", "job.*", F.inline("attempts"))
              .select("appId", "jobId", "jobGroup", "stageId", "stageAttemptId", "stage.*", *COUNTERS))
    return joined.select(
        "appId", F.col("jobId").cast("int").alias("jobId"), "jobGroup",
        F.col("stageId").cast("int").alias("stageId"),
        F.col("stageAttemptId").cast("int").alias("stageAttemptId"),
        "name", "submissionTime", "completionTime",
        (F.col("completionTime") - F.col("submissionTime")).alias("stageDuration"),
        F.col("numTasks").cast("int").alias("numTasks"), *COUNTERS)


def agg_stage_metrics(stages: DataFrame) -> DataFrame:
    """Per application: stage count, task count, elapsed span and counter totals."""
    totals = [
        F.count(F.lit(1)).alias("numStages"),
        F.sum("numTasks").cast("long").alias("numTasks"),
        (F.max("completionTime") - F.min("submissionTime")).alias("elapsedTime"),
        F.sum("stageDuration").alias("stageDuration"),
    ]
    for name in COUNTERS:
        agg = F.max(name) if name in MAX_COUNTERS else F.sum(name)
        totals.append(agg.cast("long").alias(name))
    return stages.groupBy("appId").agg(*totals)


def job_history(lines: DataFrame) -> DataFrame:
    """One row per job: group, start, end, duration, result and listed stage count."""
    starts = job_starts(lines)
    ends = job_ends(lines)
    joined = starts.join(ends, ["appId", "jobId"], "left")
    return joined.select(
        "appId", F.col("jobId").cast("int").alias("jobId"), "jobGroup", "submissionTime",
        "completionTime",
        (F.col("completionTime") - F.col("submissionTime")).alias("durationMs"),
        "result", F.size("stageIds").cast("int").alias("numStages"))


# Runs over a folder of input tables.

def task_metrics_from(spark: SparkSession, tables_dir: str) -> DataFrame:
    return task_metrics(read_event_lines(spark, table_path(tables_dir, EVENT_LINES)))


def agg_task_metrics_from(spark: SparkSession, tables_dir: str) -> DataFrame:
    return agg_task_metrics(task_metrics_from(spark, tables_dir))


def stage_metrics_from(spark: SparkSession, tables_dir: str) -> DataFrame:
    return stage_metrics(read_event_lines(spark, table_path(tables_dir, EVENT_LINES)))


def agg_stage_metrics_from(spark: SparkSession, tables_dir: str) -> DataFrame:
    return agg_stage_metrics(stage_metrics_from(spark, tables_dir))


def metrics_scope_from(spark: SparkSession, tables_dir: str) -> DataFrame:
    return metrics_scope(task_metrics_from(spark, tables_dir))


def job_history_from(spark: SparkSession, tables_dir: str) -> DataFrame:
    return job_history(read_event_lines(spark, table_path(tables_dir, EVENT_LINES)))
