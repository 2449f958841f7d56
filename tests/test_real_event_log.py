"""Metric tables over an event log that Spark itself wrote."""

import os
import subprocess
import sys
import textwrap

from pyspark.sql import functions as F

from qualitymeter.plans import eventmetrics as em
from qualitymeter.plans import eventreports as er
from qualitymeter.sources.eventlog import TASK_END, read_log_files

WORKLOAD = textwrap.dedent("""
    import sys
    from qualitymeter.operators.workload import count_cross_product
    from qualitymeter.session import build_session
    spark = build_session("local[2]", app_name="logged-run", conf={
        "spark.eventLog.enabled": "true", "spark.eventLog.dir": sys.argv[1],
        "spark.eventLog.compress": "false", "spark.eventLog.rolling.enabled": "true",
        "spark.sql.shuffle.partitions": "4"})
    spark.sparkContext.setJobGroup("run-logged", "measured workload")
    assert count_cross_product(spark, 20, 30, 40).collect()[0][0] == 24000
    spark.stop()
""")


def test_real_log_parses_and_counts(spark, tmp_path):
    log_dir = tmp_path / "spark-events"
    log_dir.mkdir()
    repo = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
    env = {**os.environ, "PYTHONPATH": repo}
    subprocess.run([sys.executable, "-c", WORKLOAD, f"file://{log_dir}"], check=True,
                   env=env, timeout=600, capture_output=True)
    lines = read_log_files(spark, f"file://{log_dir}")
    task_end_lines = lines.where(F.col("line").contains(TASK_END)).count()
    assert task_end_lines > 0
    tasks = em.task_metrics(lines)
    totals = em.agg_task_metrics(tasks).collect()
    assert len(totals) == 1 and totals[0].numtasks == task_end_lines
    scope = em.metrics_scope(tasks).collect()
    assert [r.jobGroup for r in scope] == ["run-logged"]
    assert scope[0].numtasks == task_end_lines
    jobs = em.job_history(lines).collect()
    assert jobs and all(j.result == "JobSucceeded" and j.jobGroup == "run-logged" for j in jobs)
    app = er.app_summary(lines).first()
    assert app.appName == "logged-run" and app.endTime is not None and app.tasks == task_end_lines
    stages = em.stage_metrics(lines)
    assert stages.agg(F.sum("executorRunTime")).first()[0] == totals[0].executorRunTime


def test_metrics_over_ingested_events_equal_raw_lines(spark, data_root, tmp_path):
    from qualitymeter.plans import jobs
    from qualitymeter.tables import table_path
    tables = f"{data_root}/sf0.01"
    source = table_path(tables, "event_log_lines")
    glob = source[:-1] + "[" + source[-1] + "]"
    events = jobs.ingest_event_lines(spark, glob, str(tmp_path / "events"),
                                     str(tmp_path / "quarantine"), str(tmp_path / "ckpt"))
    raw = spark.read.parquet(source)
    ingested = spark.read.parquet(str(tmp_path / "events"))
    assert events.count() == ingested.count()

    def rows(df):
        return sorted(map(tuple, df.collect()), key=str)
    assert rows(em.task_metrics(ingested)) == rows(em.task_metrics(raw))
    assert rows(em.stage_metrics(ingested)) == rows(em.stage_metrics(raw))
    bad = spark.read.parquet(str(tmp_path / "quarantine"))
    assert bad.count() + ingested.count() == raw.dropDuplicates(["log_path", "line_no"]).count()
