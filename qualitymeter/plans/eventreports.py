"""Operational reports over listener event logs.

Diagnostics that a job-history or profiling UI would show, expressed as
DataFrame queries: stage skew and spill, straggling tasks, executor use,
unreliable hosts, per-application summaries, failed and skipped work, the
slowest jobs and the event-log files that reached the collector late.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from qualitymeter.functions.columns import ratio, utc_day_from_millis
from qualitymeter.functions.median import lower_median
from qualitymeter.plans.eventmetrics import (
    CLUSTER_LINES, EVENT_LINES, job_history, stage_metrics, task_metrics,
)
from qualitymeter.sources.eventlog import (
    APP_END, APP_START, EXECUTOR_ADDED, EXECUTOR_REMOVED, JOB_END, JOB_START, LOG_START, STAGE_COMPLETED,
    TASK_END, app_starts, event_time, events_of, events_of_any_kind, job_ends, job_starts, lines_with_event_time,
    stage_completions, stage_submissions, task_ends,
)
from qualitymeter.session import reusable
from qualitymeter.sources.eventlog import read_event_lines
from qualitymeter.tables import table_path



def _failed():
    """A task attempt failed: it neither succeeded nor was killed on purpose."""
    return ~F.coalesce(F.col("reason").isin("Success", "TaskKilled"), F.lit(False))

_STAGE_KEY = ["appId", "stageId", "stageAttemptId"]


def stage_diagnostics(tasks: DataFrame) -> DataFrame:
    """Per stage attempt: task skew, spill, GC share and failed tasks.

    The task rows are read three times (totals, median bracket, median pass),
    so the columns needed are materialised once first.
    """
    tasks = reusable(tasks.select(*_STAGE_KEY, "successful", "duration", "memoryBytesSpilled",
                                  "diskBytesSpilled", "jvmGCTime", "executorRunTime"))
    per_stage = tasks.groupBy(*_STAGE_KEY).agg(
        F.count(F.lit(1)).alias("tasks"),
        F.count_if(~F.col("successful")).alias("failedTasks"),
        F.max(F.when(F.col("successful"), F.col("duration"))).alias("maxDuration"),
        F.sum(F.col("memoryBytesSpilled") + F.col("diskBytesSpilled")).alias("spillBytes"),
        F.sum("jvmGCTime").alias("_gc"),
        F.sum("executorRunTime").alias("_run"))
    medians = lower_median(tasks.where(F.col("successful")), _STAGE_KEY, "duration")
    joined = per_stage.join(medians.select(*_STAGE_KEY, F.col("median").alias("medianDuration")),
                            _STAGE_KEY, "left")
    return joined.select(
        *_STAGE_KEY, "tasks", "failedTasks", "maxDuration",
        F.col("medianDuration").cast("long").alias("medianDuration"),
        F.when(F.col("medianDuration") != 0,
               ratio(F.col("maxDuration"), F.col("medianDuration"))).alias("skew"),
        F.col("spillBytes").cast("long").alias("spillBytes"),
        ratio(F.col("_gc"), F.col("_run")).alias("gcShare"))


def straggler_tasks(tasks: DataFrame, factor: float = 5.0) -> DataFrame:
    """Successful tasks that ran more than ``factor`` times their stage's median."""
    done = reusable(tasks.where(F.col("successful")).select(*_STAGE_KEY, "taskId", "duration"))
    medians = lower_median(done, _STAGE_KEY, "duration")
    return (done.join(medians, _STAGE_KEY)
            .where(F.col("duration") > F.lit(factor) * F.col("median"))
            .select(*_STAGE_KEY, "taskId", "duration",
                    F.col("median").cast("long").alias("medianDuration")))


def executor_utilization(tasks: DataFrame) -> DataFrame:
    """Per application and executor: tasks, busy time, active span and busy share."""
    per = (tasks.where(F.col("executorId").isNotNull())
           .groupBy("appId", "executorId")
           .agg(F.count(F.lit(1)).alias("tasks"),
                F.sum("duration").alias("busyTime"),
                F.min("launchTime").alias("firstLaunch"),
                F.max("finishTime").alias("lastFinish")))
    return per.withColumn("busyShare", ratio(F.col("busyTime"),
                                             F.col("lastFinish") - F.col("firstLaunch")))


def host_failure_hotspots(lines: DataFrame) -> DataFrame:
    """Per host and UTC day of task finish: attempts, failed attempts, failure share."""
    per = (task_ends(lines)
           .groupBy("host", utc_day_from_millis(F.col("finishTime")).alias("day"))
           .agg(F.count(F.lit(1)).alias("attempts"), F.count_if(_failed()).alias("failed")))
    return per.withColumn("failureShare", ratio(F.col("failed"), F.col("attempts")))


# Fields executor_loss_report reads from any event, parsed in one pass.
_LOSS_SCHEMA = T.StructType([
    T.StructField("Event", T.StringType()),
    T.StructField("Timestamp", T.LongType()),
    T.StructField("Executor ID", T.StringType()),
    T.StructField("Removed Reason", T.StringType()),
    T.StructField("Executor Info", T.StructType([T.StructField("Host", T.StringType())])),
    T.StructField("Task Info", T.StructType([T.StructField("Task ID", T.LongType()),
                                             T.StructField("Executor ID", T.StringType())])),
    T.StructField("Task End Reason", T.StructType([T.StructField("Reason", T.StringType())])),
])


def executor_loss_report(lines: DataFrame) -> DataFrame:
    """Executors removed while their application ran, and the work lost with them.

    ``failedTaskIds`` are the tasks that failed on the executor at any time;
    ``resubmittedTasks`` counts finished tasks that had to run again because their
    output was lost. An executor reported as removed or added several times has its
    earliest report. One scan: facts are first reduced per executor and task.
    """
    wanted = [EXECUTOR_ADDED, EXECUTOR_REMOVED, TASK_END]
    named = lines.where(F.col("line").rlike("|".join(wanted)))
    event, reason = F.col("ev.Event"), F.col("ev.`Task End Reason`.Reason")
    ended = event == TASK_END

    def earliest(kind: str, detail: str) -> Column:
        at = F.col("ev.Timestamp")
        text = F.col(f"ev.{detail}")
        return F.min(F.when(event == kind, F.struct(
            at.isNull(), at.alias("at"), text.isNull(), text.alias("text"))))

    executor = F.when(ended, F.col("ev.`Task Info`.`Executor ID`")).otherwise(F.col("ev.`Executor ID`"))
    failed = ended & ~reason.isin("Success", "TaskKilled", "Resubmitted")
    per_task = (events_of_any_kind(named, _LOSS_SCHEMA, ["app_id"])
                .where(F.col("_valid") & event.isin(wanted) & executor.isNotNull())
                .groupBy(F.col("app_id").alias("appId"), executor.alias("executorId"),
                         F.when(ended, F.col("ev.`Task Info`.`Task ID`")).alias("taskId"))
                .agg(earliest(EXECUTOR_REMOVED, "`Removed Reason`").alias("removed"),
                     earliest(EXECUTOR_ADDED, "`Executor Info`.Host").alias("added"),
                     F.max(failed).alias("failed"),
                     F.max(ended & (reason == "Resubmitted")).alias("again")))
    per_executor = per_task.groupBy("appId", "executorId").agg(
        F.min("removed").alias("removed"), F.min("added").alias("added"),
        F.sort_array(F.collect_list(F.when(F.col("failed"), F.col("taskId")))).alias("failedTaskIds"),
        F.count_if(F.col("again") & F.col("taskId").isNotNull()).alias("resubmittedTasks"))
    return (per_executor.where(F.col("removed").isNotNull())
            .select("appId", "executorId", F.col("added.text").alias("host"),
                    F.col("added.at").alias("addedTime"), F.col("removed.at").alias("removedTime"),
                    F.col("removed.text").alias("reason"),
                    F.size("failedTaskIds").cast("long").alias("failedTasks"),
                    "failedTaskIds", "resubmittedTasks"))


def failure_causes(lines: DataFrame) -> DataFrame:
    """Failed tasks by cause, with the time lost and the failed jobs that listed their stages.

    A cause is the class of the exception, or the kind of failure where there is none.
    Each task counts once per cause with its longest run. The log is read once: only
    failed tasks, job starts and failed jobs are kept for the joins.
    """
    ev = F.col("ev")
    kind, reason = ev["Event"], ev["Task End Reason"]
    failed_task = (kind == TASK_END) & ~reason["Reason"].isin("Success", "TaskKilled", "Resubmitted")
    failed_job = (kind == JOB_END) & (ev["Job Result"]["Result"] == "JobFailed")
    info = ev["Task Info"]
    facts = reusable(
        events_of(lines, TASK_END, JOB_START, JOB_END).where(failed_task | failed_job | (kind == JOB_START))
        .select(F.col("app_id").alias("appId"), kind.alias("kind"), ev["Job ID"].alias("jobId"), ev["Stage ID"].alias("stageId"),
                ev["Stage IDs"].alias("stages"), info["Task ID"].alias("taskId"),
                (info["Finish Time"] - info["Launch Time"]).alias("ms"),
                F.coalesce(reason["Class Name"], reason["Reason"]).alias("cause")))
    tasks = (facts.where(F.col("kind") == TASK_END).groupBy("cause", "appId", "stageId", "taskId")
             .agg(F.max("ms").alias("ms")))
    lost = (tasks.groupBy("cause", "appId", "taskId").agg(F.max("ms").alias("ms")).groupBy("cause")
            .agg(F.count("taskId").alias("tasks"), F.count_distinct("appId").alias("applications"),
                 F.coalesce(F.sum("ms"), F.lit(0)).alias("lostMs")))
    listed = facts.where(F.col("kind") == JOB_START).select("appId", "jobId", F.explode("stages").alias("stageId"))
    jobs = (facts.where(F.col("kind") == JOB_END).select("appId", "jobId").distinct().join(listed, ["appId", "jobId"])
            .join(tasks.select("cause", "appId", "stageId").distinct(), ["appId", "stageId"])
            .select("cause", "appId", "jobId").distinct().groupBy("cause").agg(F.count("*").alias("failedJobs")))
    return (lost.join(jobs, "cause", "left")
            .select("cause", "tasks", "applications", "lostMs", F.coalesce("failedJobs", F.lit(0)).alias("failedJobs")))


# Fields app_summary reads from any event, parsed in one pass.
_SUMMARY_SCHEMA = T.StructType([
    T.StructField("Event", T.StringType()),
    T.StructField("App Name", T.StringType()),
    T.StructField("User", T.StringType()),
    T.StructField("Timestamp", T.LongType()),
    T.StructField("Spark Version", T.StringType()),
    T.StructField("Job ID", T.IntegerType()),
    T.StructField("Job Result", T.StructType([T.StructField("Result", T.StringType())])),
    T.StructField("Stage Info", T.StructType([T.StructField("Stage ID", T.IntegerType()),
                                              T.StructField("Stage Attempt ID",
                                                            T.IntegerType())])),
    T.StructField("Task Info", T.StructType([T.StructField("Task ID", T.LongType())])),
])


def app_summary(lines: DataFrame) -> DataFrame:
    """One row per application with identity, time span and work counts.

    One scan and one parse of the log: each event becomes (app, kind, key);
    a hash ``distinct`` on those keeps each job, failed job, completed stage
    attempt and task once, and a per-application aggregation counts them.
    """
    parsed = (events_of_any_kind(lines, _SUMMARY_SCHEMA, ["app_id", "log_path", "line_no"])
              .where("_valid").select("app_id", "log_path", "line_no", "ev.*"))
    event = F.col("Event")
    job = F.col("`Job ID`").cast("string")
    kind_key = (
        F.when(event == JOB_START, F.struct(F.lit("jobs").alias("kind"), job.alias("key")))
        .when((event == JOB_END) & (F.col("`Job Result`.Result") == "JobFailed"),
              F.struct(F.lit("failedJobs").alias("kind"), job.alias("key")))
        .when(event == STAGE_COMPLETED,
              F.struct(F.lit("stages").alias("kind"),
                       F.concat_ws(":", F.col("`Stage Info`.`Stage ID`"),
                                   F.col("`Stage Info`.`Stage Attempt ID`")).alias("key")))
        .when(event == TASK_END,
              F.struct(F.lit("tasks").alias("kind"),
                       F.col("`Task Info`.`Task ID`").cast("string").alias("key")))
        .otherwise(F.struct(F.lit("other").alias("kind"), F.lit(None).cast("string")
                            .alias("key"))))
    where = F.struct("log_path", "line_no")
    per_key = (parsed.select(F.col("app_id").alias("appId"), kind_key.alias("k"), event, where
                             .alias("at"), F.col("`App Name`").alias("appName"),
                             F.col("User").alias("user"), F.col("Timestamp").alias("ts"),
                             F.col("`Spark Version`").alias("version"))
               .groupBy("appId", F.col("k.kind").alias("kind"), F.col("k.key").alias("key"))
               .agg(F.min(F.when(F.col("Event") == APP_START,
                                 F.struct("at", "appName", "user", "ts"))).alias("start"),
                    F.max(F.when(F.col("Event") == APP_END, F.col("ts"))).alias("end"),
                    F.min(F.when(F.col("Event") == LOG_START, F.struct("at", "version")))
                    .alias("log")))
    counted = F.col("key").isNotNull()
    out = per_key.groupBy("appId").agg(
        F.min("start").alias("start"), F.max("end").alias("endTime"),
        F.min("log").alias("log"),
        *[F.count_if(counted & (F.col("kind") == k)).alias(k)
          for k in ("jobs", "failedJobs", "stages", "tasks")])
    return out.select(
        "appId", F.col("start.appName").alias("appName"), F.col("start.user").alias("user"),
        F.col("log.version").alias("sparkVersion"), F.col("start.ts").alias("startTime"),
        "endTime", *[F.col(k).cast("long").alias(k)
                     for k in ("jobs", "failedJobs", "stages", "tasks")])


def job_group_costs(tasks: DataFrame) -> DataFrame:
    """Per job group across applications: applications, tasks and executor time."""
    return (tasks.where(F.col("jobGroup").isNotNull())
            .groupBy("jobGroup")
            .agg(F.count_distinct("appId").alias("apps"),
                 F.count(F.lit(1)).alias("tasks"),
                 F.sum("executorRunTime").alias("executorRunTime"),
                 F.sum("executorCpuTime").alias("executorCpuTime"),
                 F.sum("shuffleBytesWritten").alias("shuffleBytesWritten")))


def failed_jobs_report(lines: DataFrame) -> DataFrame:
    """Failed jobs with group, end time, message and failed task attempts."""
    starts = job_starts(lines)
    failed = job_ends(lines).where(F.col("result") == "JobFailed")
    listed = starts.select("appId", "jobId", F.explode("stageIds").alias("stageId")).distinct()
    bad_tasks = (task_ends(lines).where(_failed())
                 .select("appId", "stageId", "taskId"))
    failed_tasks = (failed.select("appId", "jobId")
                    .join(listed, ["appId", "jobId"])
                    .join(bad_tasks, ["appId", "stageId"])
                    .groupBy("appId", "jobId")
                    .agg(F.count_distinct("taskId").alias("failedTasks")))
    return (failed.join(starts.select("appId", "jobId", "jobGroup"), ["appId", "jobId"], "left")
            .join(failed_tasks, ["appId", "jobId"], "left")
            .select("appId", F.col("jobId").cast("int").alias("jobId"), "jobGroup",
                    "completionTime", "message",
                    F.coalesce(F.col("failedTasks"), F.lit(0)).cast("long")
                    .alias("failedTasks")))


def skipped_stages(lines: DataFrame) -> DataFrame:
    """Stages a job lists but that the application never submitted."""
    listed = (job_starts(lines)
              .select("appId", "jobId", F.explode("stageIds").alias("stageId")).distinct())
    submitted = stage_submissions(lines).select("appId", "stageId").distinct()
    return (listed.join(submitted, ["appId", "stageId"], "left_anti")
            .select("appId", F.col("jobId").cast("int").alias("jobId"),
                    F.col("stageId").cast("int").alias("stageId")))


# Fields in_progress_apps reads from any event, parsed in one pass.
_ACTIVITY_SCHEMA = T.StructType([
    T.StructField("Event", T.StringType()),
    T.StructField("Job ID", T.IntegerType()),
    T.StructField("Timestamp", T.LongType()),
    T.StructField("Submission Time", T.LongType()),
    T.StructField("Completion Time", T.LongType()),
    T.StructField("Task Info", T.StructType([T.StructField("Finish Time", T.LongType()),
                                             T.StructField("Launch Time", T.LongType())])),
])


def in_progress_apps(lines: DataFrame) -> DataFrame:
    """Applications without an end event, with last activity and open jobs.

    One scan and one parse: per (application, job) the job's start and end are
    flagged, then one per-application aggregation counts the jobs still open.
    """
    parsed = (events_of_any_kind(lines, _ACTIVITY_SCHEMA, ["app_id"])
              .where("_valid").select("app_id", event_time().alias("t"), "ev.*"))
    event = F.col("Event")
    is_job = event.isin(JOB_START, JOB_END) & F.col("`Job ID`").isNotNull()
    per_job = (parsed.select(F.col("app_id").alias("appId"),
                             F.when(is_job, F.col("`Job ID`")).alias("jobId"),
                             event.alias("event"), "t")
               .groupBy("appId", "jobId")
               .agg(F.max("t").alias("t"),
                    F.count_if(F.col("event") == APP_END).alias("ends"),
                    F.count_if(F.col("event") == JOB_START).alias("starts"),
                    F.count_if(F.col("event") == JOB_END).alias("jobEnds")))
    open_job = F.col("jobId").isNotNull() & (F.col("starts") > 0) & (F.col("jobEnds") == 0)
    apps = per_job.groupBy("appId").agg(F.max("t").alias("lastEventTime"),
                                        F.sum("ends").alias("_ends"),
                                        F.count_if(open_job).alias("openJobs"))
    return apps.where(F.col("_ends") == 0).select("appId", "lastEventTime", "openJobs")


def spill_heavy_stages_top(stages: DataFrame, limit: int = 20) -> DataFrame:
    """The stage attempts that spilled the most bytes, ranked.

    ``orderBy(...).limit(n)`` plans a per-partition top-n followed by a small
    merge, so only n rows per partition move.
    """
    spill = F.col("memoryBytesSpilled") + F.col("diskBytesSpilled")
    top = (stages.select(*_STAGE_KEY, spill.alias("spillBytes"))
           .where(F.col("spillBytes") > 0)
           .orderBy(F.desc("spillBytes"), "appId", "stageId", "stageAttemptId")
           .limit(limit))
    order = Window.orderBy(F.desc("spillBytes"), "appId", "stageId", "stageAttemptId")
    return top.select(F.row_number().over(order).cast("int").alias("rank"),
                      *_STAGE_KEY, "spillBytes")


def slowest_jobs_top(jobs: DataFrame, limit: int = 10) -> DataFrame:
    """The longest completed jobs across applications, ranked."""
    top = (jobs.where(F.col("durationMs").isNotNull())
           .select("appId", "jobId", "durationMs", "result")
           .orderBy(F.desc("durationMs"), "appId", "jobId")
           .limit(limit))
    order = Window.orderBy(F.desc("durationMs"), "appId", "jobId")
    return top.select(F.row_number().over(order).cast("int").alias("rank"),
                      "appId", "jobId", "durationMs", "result")


def late_log_files(lines: DataFrame, max_delay_ms: int = 86_400_000) -> DataFrame:
    """Event-log files collected more than ``max_delay_ms`` after their last event.

    One scan: the last event time comes from the file's valid lines and the
    collection time from all of its lines, in the same per-file aggregation.
    """
    per_file = (lines_with_event_time(lines).groupBy("log_path")
                .agg(F.max("event_time").alias("lastEventTime"),
                     F.min("ingested_at").alias("ingestedAt"),
                     F.min("app_id").alias("app_id")))
    delay = F.unix_millis(F.col("ingestedAt")) - F.col("lastEventTime")
    return (per_file.where(F.col("lastEventTime").isNotNull())
            .withColumn("delayMs", delay)
            .where(F.col("delayMs") > max_delay_ms)
            .select("log_path", "app_id", "lastEventTime", "ingestedAt", "delayMs"))


def run_cost_history(lines: DataFrame) -> DataFrame:
    """Per application name and UTC day: runs, stages, time, CPU, shuffle and spill."""
    stages = stage_metrics(lines)
    names = app_starts(lines).select("appId", "appName")
    return (stages.join(names, "appId", "left")
            .groupBy("appName", utc_day_from_millis(F.col("completionTime")).alias("day"))
            .agg(F.count_distinct("appId").alias("runs"),
                 F.count(F.lit(1)).alias("stages"),
                 F.sum("stageDuration").alias("stageDuration"),
                 F.sum("executorCpuTime").alias("executorCpuTime"),
                 F.sum(F.col("shuffleTotalBytesRead") + F.col("shuffleBytesWritten"))
                 .alias("shuffleBytes"),
                 F.sum(F.col("memoryBytesSpilled") + F.col("diskBytesSpilled"))
                 .alias("spillBytes")))


def approx_task_duration_quantiles(tasks: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate median and 95th percentile of successful task duration per stage.

    ``percentile_approx`` keeps a mergeable sketch per group, so partial results
    combine map-side and no group is gathered in one place.
    """
    return (tasks.where(F.col("successful"))
            .groupBy(*_STAGE_KEY)
            .agg(F.count(F.lit(1)).alias("tasks"),
                 F.percentile_approx("duration", [0.5, 0.95], accuracy).alias("_q"))
            .select(*_STAGE_KEY, "tasks", F.col("_q")[0].cast("double").alias("p50"),
                    F.col("_q")[1].cast("double").alias("p95")))


def stage_skew_trend(lines: DataFrame, threshold: float = 3.0) -> DataFrame:
    """Per application name and UTC day of stage completion: skewed stage share.

    A completed stage attempt is skewed when its longest successful task ran
    more than ``threshold`` times its median task. The daily share shows
    whether an application's data is drifting toward hot keys.
    """
    diagnostics = stage_diagnostics(task_metrics(lines))
    done = (stage_completions(lines)
            .select("appId", "stageId", "stageAttemptId",
                    utc_day_from_millis(F.col("completionTime")).alias("day")))
    names = app_starts(lines).select("appId", "appName")
    joined = (done.join(diagnostics, _STAGE_KEY, "left").join(names, "appId", "left"))
    skewed = F.coalesce(F.col("skew") > threshold, F.lit(False))
    return (joined.groupBy("appName", "day")
            .agg(F.count(F.lit(1)).alias("stages"), F.count_if(skewed).alias("skewedStages"),
                 F.max("skew").alias("maxSkew"))
            .withColumn("skewedShare", ratio(F.col("skewedStages"), F.col("stages"))))


# Runs over a folder of input tables.

def _lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_event_lines(spark, table_path(tables_dir, EVENT_LINES))


def stage_diagnostics_from(spark, tables_dir):
    return stage_diagnostics(task_metrics(_lines(spark, tables_dir)))


def straggler_tasks_from(spark, tables_dir):
    return straggler_tasks(task_metrics(_lines(spark, tables_dir)))


def executor_utilization_from(spark, tables_dir):
    return executor_utilization(task_metrics(_lines(spark, tables_dir)))


def host_failure_hotspots_from(spark, tables_dir):
    return host_failure_hotspots(_lines(spark, tables_dir))


def executor_loss_report_from(spark, tables_dir):
    return executor_loss_report(read_event_lines(spark, table_path(tables_dir, CLUSTER_LINES)))


def failure_causes_from(spark, tables_dir):
    """Causes over the logs of all machines, those that can be taken away included."""
    return failure_causes(_lines(spark, tables_dir).unionByName(read_event_lines(spark, table_path(tables_dir, CLUSTER_LINES))))


def app_summary_from(spark, tables_dir):
    return app_summary(_lines(spark, tables_dir))


def job_group_costs_from(spark, tables_dir):
    return job_group_costs(task_metrics(_lines(spark, tables_dir)))


def failed_jobs_report_from(spark, tables_dir):
    return failed_jobs_report(_lines(spark, tables_dir))


def skipped_stages_from(spark, tables_dir):
    return skipped_stages(_lines(spark, tables_dir))


def in_progress_apps_from(spark, tables_dir):
    return in_progress_apps(_lines(spark, tables_dir))


def spill_heavy_stages_top_from(spark, tables_dir):
    return spill_heavy_stages_top(stage_metrics(_lines(spark, tables_dir)))


def slowest_jobs_top_from(spark, tables_dir):
    return slowest_jobs_top(job_history(_lines(spark, tables_dir)))


def late_log_files_from(spark, tables_dir):
    return late_log_files(_lines(spark, tables_dir))


def run_cost_history_from(spark, tables_dir):
    return run_cost_history(_lines(spark, tables_dir))


def approx_task_duration_quantiles_from(spark, tables_dir):
    return approx_task_duration_quantiles(task_metrics(_lines(spark, tables_dir)))



def stage_skew_trend_from(spark, tables_dir):
    return stage_skew_trend(_lines(spark, tables_dir))
