"""Streams give the batch result across restarts, copies and late files."""

import datetime as dt
import json

from qualitymeter.plans import eventmetrics as em
from qualitymeter.plans import jobs
from qualitymeter.sources.eventlog import EVENT_SCHEMAS
from qualitymeter.streaming import jobs as streams
from tests.eventlog_rows import job_end, job_start, lines_frame, small_log


def _drop(spark, df, folder, name):
    df.coalesce(1).write.mode("append").parquet(f"{folder}/{name}")


def _same(a, b):
    def rows(df):
        return sorted((tuple(r) for r in df.select(*sorted(df.columns)).collect()), key=str)
    return rows(a) == rows(b)


def test_task_metrics_stream_with_restart_and_late_job_start(spark, tmp_path):
    events = small_log()
    job_starts = [e for e in events if e["Event"] == "SparkListenerJobStart"]
    others = [e for e in events if e["Event"] != "SparkListenerJobStart"]
    source = str(tmp_path / "in")
    state = str(tmp_path / "state")
    first = lines_frame(spark, others, path="p/events_1")
    late = lines_frame(spark, job_starts, path="p/events_2")
    first.write.parquet(f"{source}/f1")
    streams.run_task_metrics_stream(spark, f"{source}/*", state)
    assert streams.read_task_metrics(spark, state).where("jobId IS NOT NULL").count() == 0
    first.write.parquet(f"{source}/f2")  # the same file delivered again
    late.write.parquet(f"{source}/f3")
    streams.run_task_metrics_stream(spark, f"{source}/*", state)
    want = em.task_metrics(first.unionByName(late))
    assert _same(streams.read_task_metrics(spark, state), want)


def test_job_status_stream_end_before_start(spark, tmp_path):
    events = small_log()
    ends = [e for e in events if e["Event"] == "SparkListenerJobEnd"]
    rest = [e for e in events if e["Event"] != "SparkListenerJobEnd"]
    source, state = str(tmp_path / "in"), str(tmp_path / "state")
    lines_frame(spark, ends, path="p/1").write.parquet(f"{source}/a")
    streams.run_job_status_stream(spark, f"{source}/*", state)
    lines_frame(spark, rest, path="p/2").write.parquet(f"{source}/b")
    streams.run_job_status_stream(spark, f"{source}/*", state)
    want = em.job_history(lines_frame(spark, events))
    assert _same(streams.read_job_status(spark, state), want)


def test_job_status_keeps_the_first_of_two_ends(spark, tmp_path):
    start, late, early = job_start(7, "g", [(0, [])]), job_end(7, 2000, "JobFailed", "x"), job_end(7, 1500)
    source, state = str(tmp_path / "in"), str(tmp_path / "state")
    second = lines_frame(spark, [late], path="p/2")
    second.write.parquet(f"{source}/a")
    streams.run_job_status_stream(spark, f"{source}/*", state)
    first = lines_frame(spark, [start, early], path="p/1")
    first.write.parquet(f"{source}/b")
    streams.run_job_status_stream(spark, f"{source}/*", state)
    got = streams.read_job_status(spark, state)
    assert [(r.completionTime, r.result) for r in got.collect()] == [(1500, "JobSucceeded")]
    assert _same(got, em.job_history(first.unionByName(second)))


def _ingest(spark, folder):
    return jobs.ingest_event_lines(spark, f"{folder}/in/*", f"{folder}/events", f"{folder}/bad", f"{folder}/state")


def test_ingest_adds_only_lines_that_a_repeated_log_file_has_gained(spark, tmp_path):
    events = small_log()
    lines_frame(spark, events[:8], path="p/1", extra_lines=["{cut"]).write.parquet(f"{tmp_path}/in/a")
    assert _ingest(spark, tmp_path).count() == 8
    # The log file arrives again: the damaged line is whole, and more lines follow.
    whole = lines_frame(spark, events, path="p/1")
    whole.unionByName(whole).write.parquet(f"{tmp_path}/in/b")
    got = _ingest(spark, tmp_path)
    assert sorted(r.line_no for r in got.collect()) == list(range(1, len(events) + 1))
    assert [r.line for r in spark.read.parquet(f"{tmp_path}/bad").collect()] == ["{cut"]


def test_batch_repeated_after_a_stop_adds_what_is_missing(spark, tmp_path):
    lines = lines_frame(spark, small_log(), path="p/1", extra_lines=["[]"])
    lines.write.parquet(f"{tmp_path}/in/a")
    _ingest(spark, tmp_path)
    # A new progress folder that knows the log files stands for a batch that was not committed.
    spark.read.parquet(f"{tmp_path}/state/logs").write.parquet(f"{tmp_path}/again/logs")
    got = jobs.ingest_event_lines(spark, f"{tmp_path}/in/*", f"{tmp_path}/events", f"{tmp_path}/bad",
                                  f"{tmp_path}/again")
    assert got.count() == len(small_log()) and spark.read.parquet(f"{tmp_path}/bad").count() == 1


def test_ingest_parses_every_kind_with_its_own_schema(spark, tmp_path):
    odd = {"Event": "SparkListenerJobEnd", "Job ID": "not a number", "Completion Time": 5}
    unknown = {"Event": "SparkListenerUnheardOf", "Timestamp": 9, "Job ID": 1}
    lines = lines_frame(spark, [*small_log(), odd, unknown], path="p/1")
    lines.write.parquet(f"{tmp_path}/in/a")
    _ingest(spark, tmp_path)
    events = jobs.read_events(spark, f"{tmp_path}/events")
    job_ends = events.where("SparkListenerJobEnd IS NOT NULL").select("event", "SparkListenerJobEnd.`Job ID`")
    assert sorted(map(tuple, job_ends.collect()), key=str) == [
        *[("SparkListenerJobEnd", i) for i in range(3)], ("SparkListenerJobEnd", None)]
    row = events.where("event = 'SparkListenerUnheardOf'").first()
    assert row.event_time == 9 and all(row[kind] is None for kind in EVENT_SCHEMAS)
    for query in (em.task_metrics, em.stage_metrics, em.job_history):
        assert _same(query(events), query(lines))


def test_alerts_once_across_restarts(spark, tmp_path):
    schema = ("check string, check_level string, check_status string, constraint string, "
              "constraint_status string, constraint_message string, execution_id string, "
              "execution_ts timestamp, tabela_referente string")
    ts = dt.datetime(2026, 11, 3, tzinfo=dt.timezone.utc)
    rows = [("c", "Warning", "Warning", "k1", "Failure", "m", "r1", ts, " Prices "),
            ("c", "Warning", "Warning", "k2", "Success", "", "r1", ts, " Prices ")]
    df = spark.createDataFrame(rows, schema)
    source, state = str(tmp_path / "in"), str(tmp_path / "state")
    df.write.parquet(f"{source}/a")
    streams.run_failure_alerts(spark, f"{source}/*", state)
    df.write.parquet(f"{source}/b")
    streams.run_failure_alerts(spark, f"{source}/*", state)
    alerts = streams.read_alerts(spark, state).collect()
    assert [(a.execution_id, a.constraint, a.table) for a in alerts] == [("r1", "k1", "prices")]


def test_price_file_quality_accumulates_split_files(spark, tmp_path):
    schema = ("dataColeta date, produtoIdentificador string, lojaDescricao string, "
              "precoTratado double, produtoDescricao string, arquivoOrigem string")
    d = dt.date(2026, 11, 1)
    part1 = spark.createDataFrame([(d, "p", "s", 1.0, "x", "f1"), (None, "p", "s", -1.0, "x", "f1")],
                                  schema)
    part2 = spark.createDataFrame([(d, None, "s", float("nan"), "x", "f1")], schema)
    source, state = str(tmp_path / "in"), str(tmp_path / "state")
    part1.write.parquet(f"{source}/a")
    streams.run_price_file_quality(spark, f"{source}/*", state)
    part2.write.parquet(f"{source}/b")
    streams.run_price_file_quality(spark, f"{source}/*", state)
    row = streams.read_price_file_quality(spark, state).first()
    assert (row.rows, row.dateCompleteness, row.productCompleteness, row.nonNegativeShare) == \
        (3, 2 / 3, 2 / 3, 2 / 3)


def test_hourly_activity_counts_each_task_once(spark, tmp_path):
    lines = lines_frame(spark, small_log())
    source, state = str(tmp_path / "in"), str(tmp_path / "state")
    lines.write.parquet(f"{source}/a")
    streams.run_task_activity(spark, f"{source}/*", state)
    lines.write.parquet(f"{source}/b")
    streams.run_task_activity(spark, f"{source}/*", state)
    rows = streams.read_task_activity(spark, state).collect()
    assert [(r.attempts, r.failed, r.executorRunTime) for r in rows] == [(5, 1, 535)]
    assert json.dumps(rows[0].hour.isoformat()).startswith('"1970-01-01T')
