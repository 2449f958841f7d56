"""Metric tables over a small hand-written event log with known totals."""

from pyspark.sql import functions as F

from qualitymeter.plans import eventmetrics as em
from qualitymeter.plans import eventreports as er
from qualitymeter.plans import stagegraph
from tests.eventlog_rows import lines_frame, small_log

# Damaged lines as a collector may deliver them (made up for the test).
DAMAGED = ["", "\x00\x00\x00", "null", '{"Event":"SparkListenerTaskEnd","Stage ID":',
           '{"Event": 5}', "   "]


def _lines(spark):
    clean = lines_frame(spark, small_log(), extra_lines=DAMAGED)
    return clean.unionByName(clean)  # every line delivered twice


def test_task_rows_and_delays(spark):
    tasks = em.task_metrics(_lines(spark)).orderBy("taskId").collect()
    assert [t.schedulerDelay for t in tasks] == [8, 15, 20, 0, 5]
    assert [t.jobId for t in tasks] == [0, 0, 1, 1, 2]
    assert [t.jobGroup for t in tasks] == ["run-1", "run-1", "run-1", "run-1", "other"]
    assert [t.successful for t in tasks] == [True, True, False, True, True]
    assert tasks[1].executorCpuTime == 300
    assert tasks[1].gettingResultTime == 10


def test_scope_totals(spark):
    scope = em.metrics_scope(em.task_metrics(_lines(spark)))
    run1 = scope.where(F.col("jobGroup") == "run-1").first()
    assert (run1.numtasks, run1.elapsedTime, run1.duration, run1.schedulerDelayTime) == \
        (4, 600, 590, 43)
    assert (run1.executorRunTime, run1.executorCpuTime, run1.gettingResultTime,
            run1.resultSize) == (495, 390, 10, 3000)


def test_stage_totals(spark):
    stages = em.stage_metrics(_lines(spark))
    run1 = stages.where(F.col("jobGroup") == "run-1")
    totals = em.agg_stage_metrics(run1).first()
    assert (totals.numStages, totals.numTasks, totals.elapsedTime, totals.stageDuration,
            totals.resultSize) == (2, 3, 620, 540, 4000)


def test_jobs_and_skipped_stage(spark):
    lines = _lines(spark)
    jobs = {r.jobId: r for r in em.job_history(lines).collect()}
    assert jobs[1].numStages == 2 and jobs[2].result == "JobFailed"
    skipped = [(r.jobId, r.stageId) for r in er.skipped_stages(lines).collect()]
    assert skipped == [(1, 1)]
    failed = er.failed_jobs_report(lines).collect()
    assert [(r.jobId, r.jobGroup, r.message, r.failedTasks) for r in failed] == \
        [(2, "other", "boom", 0)]


def test_app_summary_counts(spark):
    app = er.app_summary(_lines(spark)).first()
    assert (app.appName, app.user, app.sparkVersion, app.jobs, app.failedJobs, app.stages,
            app.tasks) == ("demo", "etl", "4.1.2", 3, 1, 3, 5)
    assert er.in_progress_apps(_lines(spark)).count() == 0


def test_stage_depth_and_critical_path(spark):
    lines = _lines(spark)
    depth = {r.stageId: r.depth for r in stagegraph.stage_dependency_depth(lines).collect()}
    assert depth == {0: 0, 1: 0, 2: 1, 3: 0}
    paths = {r.jobId: (r.criticalPathMs, r.stages)
             for r in stagegraph.stage_critical_path(lines).collect()}
    assert paths == {0: (420, 1), 1: (120, 2), 2: (70, 1)}


def test_job_without_stages_has_empty_path(spark):
    from tests.eventlog_rows import job_start
    lines = lines_frame(spark, small_log() + [job_start(7, None, [])])
    paths = {r.jobId: (r.criticalPathMs, r.stages)
             for r in stagegraph.stage_critical_path(lines).collect()}
    assert paths[7] == (0, 0)
