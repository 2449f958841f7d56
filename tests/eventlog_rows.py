"""A small listener event log built from the rows the tests describe."""

from __future__ import annotations

import datetime as dt
import json


def job_start(job, group, stages, submitted=900):
    infos = [{"Stage ID": s, "Stage Attempt ID": 0, "Stage Name": f"stage {s}",
              "Number of Tasks": 1, "Parent IDs": parents}
             for s, parents in stages]
    props = {"spark.jobGroup.id": group} if group else {}
    return {"Event": "SparkListenerJobStart", "Job ID": job, "Submission Time": submitted,
            "Stage Infos": infos, "Stage IDs": [s for s, _ in stages], "Properties": props}


def job_end(job, completed, result="JobSucceeded", message=None):
    res = {"Result": result}
    if message:
        res["Exception"] = {"Message": message}
    return {"Event": "SparkListenerJobEnd", "Job ID": job, "Completion Time": completed,
            "Job Result": res}


def stage_submitted(stage, attempt=0):
    return {"Event": "SparkListenerStageSubmitted",
            "Stage Info": {"Stage ID": stage, "Stage Attempt ID": attempt}}


def stage_completed(stage, submitted, completed, tasks, attempt=0):
    return {"Event": "SparkListenerStageCompleted",
            "Stage Info": {"Stage ID": stage, "Stage Attempt ID": attempt,
                           "Stage Name": f"stage {stage}", "Number of Tasks": tasks,
                           "Submission Time": submitted, "Completion Time": completed}}


def task_end(stage, task, index, launch, finish, reason="Success", run=None, deser=None,
             ser=None, getting=0, cpu=None, size=None, host="h1", executor="1", attempt=0):
    event = {"Event": "SparkListenerTaskEnd", "Stage ID": stage, "Stage Attempt ID": attempt,
             "Task End Reason": {"Reason": reason},
             "Task Info": {"Task ID": task, "Index": index, "Attempt": 0,
                           "Launch Time": launch, "Executor ID": executor, "Host": host,
                           "Locality": "NODE_LOCAL", "Speculative": False,
                           "Getting Result Time": getting, "Finish Time": finish}}
    if run is not None:
        event["Task Metrics"] = {"Executor Run Time": run, "Executor Deserialize Time": deser,
                                 "Result Serialization Time": ser, "Executor CPU Time": cpu,
                                 "Result Size": size}
    return event


def small_log():
    """Three jobs: run-1 (jobs 0, 1; stage 1 skipped), other (job 2)."""
    return [
        {"Event": "SparkListenerLogStart", "Spark Version": "4.1.2"},
        {"Event": "SparkListenerApplicationStart", "App Name": "demo", "App ID": "app-1",
         "Timestamp": 900, "User": "etl"},
        job_start(0, "run-1", [(0, [])]),
        stage_submitted(0),
        task_end(0, 1, 0, 1000, 1100, run=80, deser=10, ser=2, cpu=50_000_000, size=1000),
        task_end(0, 2, 1, 1000, 1400, run=350, deser=20, ser=5, getting=1390,
                 cpu=300_999_999, size=3000),
        stage_completed(0, 990, 1410, 2),
        job_end(0, 1450),
        job_start(1, "run-1", [(1, []), (2, [1])]),
        stage_submitted(2),
        task_end(2, 3, 0, 1500, 1520, reason="ExceptionFailure"),
        task_end(2, 4, 0, 1530, 1600, run=65, deser=10, ser=0, cpu=40_000_000, size=500),
        stage_completed(2, 1490, 1610, 1),
        job_end(1, 1650),
        job_start(2, "other", [(3, [])]),
        stage_submitted(3),
        task_end(3, 5, 0, 2000, 2050, run=40, deser=5, ser=0, cpu=10_000_000, size=100),
        stage_completed(3, 1990, 2060, 1),
        job_end(2, 2100, "JobFailed", "boom"),
        {"Event": "SparkListenerApplicationEnd", "Timestamp": 2200},
    ]


def lines_frame(spark, events, app="app-1", path=None, extra_lines=()):
    """Rows of the raw event-line table for one log file."""
    path = path or f"spark-events/eventlog_v2_{app}/events_1_{app}"
    at = dt.datetime(2026, 11, 2, tzinfo=dt.timezone.utc)
    texts = [json.dumps(e) for e in events] + list(extra_lines)
    rows = [(path, app, i + 1, t, at) for i, t in enumerate(texts)]
    return spark.createDataFrame(
        rows, "log_path string, app_id string, line_no bigint, line string, "
              "ingested_at timestamp")
