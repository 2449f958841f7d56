"""Reports that compare whole applications: trust in their logs, slower runs, cluster load."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from qualitymeter.functions.columns import sum0, utc_day_from_millis
from qualitymeter.functions.previous import with_previous
from qualitymeter.plans.eventmetrics import CLUSTER_LINES, EVENT_LINES
from qualitymeter.session import reusable
from qualitymeter.sources.eventlog import (
    APP_END, APP_START, EVENT_SCHEMAS, STAGE_COMPLETED, TASK_END, TASK_START, events_of, events_of_any_kind,
    read_event_lines,
)
from qualitymeter.tables import table_path

HOUR_MS = 3_600_000

# What the audit reads from any event, parsed in one pass.
_AUDIT_SCHEMA = T.StructType([*[f for f in EVENT_SCHEMAS[TASK_END].fields if f.name != "Task Metrics"],
                              EVENT_SCHEMAS[STAGE_COMPLETED]["Stage Info"]])


def event_log_audit(lines: DataFrame) -> DataFrame:
    """Lost and damaged lines per application, and whether its metrics can be trusted.

    Gaps show in three ways: line numbers that are missing from a file, tasks that started
    but never ended, and completed stages with fewer successful tasks than they had. The
    last lines of a file leave no gap in its numbers, so only the tasks tell of them.
    """
    ev, info, stage = F.col("ev"), F.col("ev.`Task Info`"), F.col("ev.`Stage Info`")
    facts = reusable(
        events_of_any_kind(lines, _AUDIT_SCHEMA, ["app_id", "log_path", "line_no"])
        .select(F.col("app_id").alias("appId"), "log_path", "line_no", F.col("_valid").alias("valid"),
                F.when(F.col("_valid"), ev["Event"]).alias("kind"), info["Task ID"].alias("taskId"),
                F.coalesce(stage["Stage ID"], ev["Stage ID"]).alias("stageId"),
                F.coalesce(stage["Stage Attempt ID"], ev["Stage Attempt ID"]).alias("attempt"),
                F.when(ev["Task End Reason"]["Reason"] == "Success", info["Index"]).alias("finished"),
                stage["Number of Tasks"].alias("tasks"), stage["Failure Reason"].alias("failure"))
        .dropDuplicates(["appId", "log_path", "line_no"]))

    files = facts.groupBy("appId", "log_path").agg(
        F.count("*").alias("lines"), F.count_if(~F.col("valid")).alias("bad"), F.max("line_no").alias("last"),
        F.coalesce(F.bool_or(F.col("kind") == APP_END), F.lit(False)).alias("ended"))
    apps = files.groupBy("appId").agg(
        F.sum("lines").alias("lines"), F.sum("bad").alias("badLines"),
        F.sum(F.col("last") - F.col("lines")).alias("missingLines"), F.bool_or("ended").alias("ended"))
    open_tasks = (facts.where(F.col("kind").isin(TASK_START, TASK_END) & F.col("taskId").isNotNull())
                  .groupBy("appId", "taskId").agg(F.bool_or(F.col("kind") == TASK_END).alias("closed"))
                  .where("NOT closed").groupBy("appId").agg(F.count("*").alias("openTasks")))
    completed = F.col("kind") == STAGE_COMPLETED
    missing = F.greatest(F.col("tasks") - F.col("finished"), F.lit(0))
    stages = (facts.where(F.col("kind").isin(STAGE_COMPLETED, TASK_END) & F.col("stageId").isNotNull())
              .groupBy("appId", "stageId", "attempt")
              .agg(F.bool_or(completed).alias("completed"), F.count(F.when(completed, F.col("failure"))).alias("failures"),
                   F.max("tasks").alias("tasks"), F.count_distinct("finished").alias("finished"))
              .where("completed AND failures = 0").groupBy("appId")
              .agg(F.count_if(missing > 0).alias("shortStages"), sum0(missing).alias("missingTasks")))

    faults = ["badLines", "missingLines", "openTasks", "missingTasks"]
    counts = ["lines", "badLines", "missingLines", "openTasks", "shortStages", "missingTasks"]
    audit = (apps.join(open_tasks, "appId", "left").join(stages, "appId", "left")
             .select("appId", *[F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in counts], "ended"))
    return audit.withColumn("trusted", F.col("ended") & (F.greatest(*faults) == 0))


def run_slowdown_causes(lines: DataFrame) -> DataFrame:
    """Each finished run of an application against the run before it of the same name.

    Names the stage whose time grew most. Stage times of the earlier run enter with a
    minus sign, so one sum per run and stage name gives the growth, also for stages that
    only one of the two runs has.
    """
    ev, stage = F.col("ev"), F.col("ev.`Stage Info`")
    kind = ev["Event"]
    facts = reusable(
        events_of(lines, APP_START, APP_END, STAGE_COMPLETED)
        .select(F.col("app_id").alias("appId"), "log_path", "line_no", kind.alias("kind"), ev["Timestamp"].alias("at"),
                ev["App Name"].alias("appName"), stage["Stage ID"].alias("stageId"),
                stage["Stage Attempt ID"].alias("attempt"), stage["Stage Name"].alias("stage"),
                (stage["Completion Time"] - stage["Submission Time"]).alias("ms")))

    named_start = (F.col("kind") == APP_START) & F.col("at").isNotNull() & F.col("appName").isNotNull()
    ended = F.col("kind") == APP_END
    runs = (facts.where(F.col("kind").isin(APP_START, APP_END)).groupBy("appId")
            .agg(F.min(F.when(named_start, F.struct("at", "appName"))).alias("start"),
                 F.max(F.when(ended, F.col("at"))).alias("end"), F.bool_or(ended).alias("ended"))
            .where("ended AND start IS NOT NULL")
            .select("appId", "start.appName", F.col("start.at").alias("startTime"),
                    (F.col("end") - F.col("start.at")).alias("durationMs")))
    pairs = reusable(
        with_previous(runs, ["appName"], ["startTime", "appId"], utc_day_from_millis(F.col("startTime")),
                      ["appId", "durationMs"], "before_")
        .where("before_appId IS NOT NULL")
        .select("appId", "appName", "startTime", "durationMs", F.col("before_appId").alias("previousAppId"),
                F.col("before_durationMs").alias("previousDurationMs"),
                (F.col("durationMs") - F.col("before_durationMs")).alias("changeMs")))

    attempts = (facts.where((F.col("kind") == STAGE_COMPLETED) & F.col("stageId").isNotNull())
                .groupBy("appId", "stageId", "attempt")
                .agg(F.min_by(F.struct("stage", "ms"), F.struct("log_path", "line_no")).alias("first")))
    times = attempts.groupBy("appId", "first.stage").agg(F.sum("first.ms").alias("ms")).where("stage IS NOT NULL")
    now = times.join(pairs.select("appId"), "appId").select("appId", "stage", "ms")
    before = (times.withColumnRenamed("appId", "previousAppId").join(pairs.select("appId", "previousAppId"), "previousAppId")
              .select("appId", "stage", (-F.col("ms")).alias("ms")))
    grown = (now.unionByName(before).groupBy("appId", "stage").agg(F.sum("ms").alias("ms")).where("ms > 0")
             .groupBy("appId").agg(F.min(F.struct((-F.col("ms")).alias("less"), "stage")).alias("most"))
             .select("appId", F.col("most.stage").alias("grownStage"), (-F.col("most.less")).alias("grownMs")))
    return pairs.join(grown, "appId", "left")


def cluster_load_hourly(lines: DataFrame) -> DataFrame:
    """Tasks of all applications per UTC hour, and how many ran at the same moment.

    A task adds one where it starts and takes one away where it ends. These steps are
    summed by millisecond first, so the running sum over an hour sees at most 3.6 million
    rows however many tasks there are. Tasks still running at the full hour start anew
    there, which makes hours independent of each other.
    """
    info = F.col("ev.`Task Info`")
    tasks = (events_of(lines, TASK_END).where(info["Task ID"].isNotNull())
             .groupBy("app_id", info["Task ID"].alias("taskId"))
             .agg(F.min(info["Launch Time"]).alias("start"), F.max(info["Finish Time"]).alias("end"))
             .where("start < end"))
    hours = F.sequence(F.floor(F.col("start") / HOUR_MS), F.floor((F.col("end") - 1) / HOUR_MS))
    opens = F.col("hour") * HOUR_MS
    parts = (tasks.select("start", "end", F.explode(hours).alias("hour"))
             .select("hour", F.greatest("start", opens).alias("start"), F.least("end", opens + HOUR_MS).alias("end")))

    def step(at: str, change: int, tasks: int, ms):
        return F.struct(F.col(at).alias("at"), F.lit(change).alias("change"), F.lit(tasks).alias("tasks"), ms.alias("ms"))

    steps = (parts.select("hour", F.inline(F.array(step("start", 1, 1, F.col("end") - F.col("start")),
                                                   step("end", -1, 0, F.lit(0).cast("long")))))
             .groupBy("hour", "at").agg(*[F.sum(c).alias(c) for c in ("change", "tasks", "ms")]))
    running = F.sum("change").over(Window.partitionBy("hour").orderBy("at"))
    return (steps.withColumn("running", running).groupBy("hour")
            .agg(F.sum("tasks").alias("tasks"), F.sum("ms").alias("busyMs"),
                 F.min(F.struct((-F.col("running")).alias("less"), "at")).alias("peak"))
            .select(F.timestamp_millis(opens).alias("hour"), "tasks", "busyMs",
                    (-F.col("peak.less")).alias("peakTasks"), F.col("peak.at").alias("peakAt")))


def event_log_audit_from(spark: SparkSession, tables_dir: str) -> DataFrame:
    return event_log_audit(read_event_lines(spark, table_path(tables_dir, EVENT_LINES)))


def run_slowdown_causes_from(spark: SparkSession, tables_dir: str) -> DataFrame:
    return run_slowdown_causes(read_event_lines(spark, table_path(tables_dir, EVENT_LINES)))


def cluster_load_hourly_from(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load over the logs of all machines, those that can be taken away included."""
    both = [read_event_lines(spark, table_path(tables_dir, name)) for name in (EVENT_LINES, CLUSTER_LINES)]
    return cluster_load_hourly(both[0].unionByName(both[1]))
