"""Registered runs over a small table made up here, against values worked out by hand."""

import datetime as dt

import pytest

from qualitymeter.operators import pricequality
from qualitymeter.plans import eventreports, runs
from tests.eventlog_rows import job_end, job_start, lines_frame, task_end

DAY = dt.date(2026, 11, 1)
RUN = ("teste", dt.date(2024, 1, 31), "00000000-0000-0000-0000-000000000001", dt.datetime(2024, 1, 31))


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("tables"))
    rows = [(DAY, "1", "SUPERLUZ_00001", 1.5), (DAY, "1", "SUPERLUZ_00001", -2.0), (DAY, "2", "B", 3.0), (None, None, "B", None)]
    (spark.createDataFrame(rows, "dataColeta date, produtoIdentificador string, lojaDescricao string, precoTratado double")
     .write.parquet(f"{folder}/price_observations.parquet"))
    return folder


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=str)


@pytest.mark.parametrize("run, expected", [
    (pricequality.check_is_complete_from, [
        ("isComplete(dataColeta)", "Failure", 0.75), ("isComplete(lojaDescricao)", "Success", 1.0),
        ("isComplete(produtoIdentificador)", "Failure", 0.75)]),
    (pricequality.check_has_completeness_from, [("hasCompleteness(produtoIdentificador)", "Failure", 0.75)]),
    (pricequality.check_has_uniqueness_from, [
        ("hasUniqueness(dataColeta,produtoIdentificador,lojaDescricao)", "Failure", 0.5)]),
    (pricequality.check_is_non_negative_from, [("isNonNegative(precoTratado)", "Failure", 0.75)]),
], ids=["complete", "completeness", "uniqueness", "non-negative"])
def test_constraints_report_their_metric(spark, tables, run, expected):
    assert rows(run(spark, tables)) == expected


def test_projection_and_stamps(spark, tables):
    assert rows(runs.project_columns_from(spark, tables)) == [(None,), (DAY,), (DAY,), (DAY,)]
    stamped = runs.stamp_run_from(spark, tables)
    assert stamped.columns[-4:] == ["tabela_referente", "execution_date", "execution_id", "execution_ts"]
    assert {tuple(r)[-4:] for r in stamped.collect()} == {RUN} and stamped.count() == 4
    results = runs.stamp_check_results_from(spark, tables)
    assert results.columns[-3:] == ["execution_id", "execution_ts", "tabela_referente"]
    assert {tuple(r)[-3:] for r in results.collect()} == {(RUN[2], RUN[3], RUN[0])} and results.count() == 6


def test_saved_metrics_carry_their_key(spark, tables):
    saved = runs.repository_save_from(spark, tables).collect()
    assert {(r.dataset_date, r.tag, r.saved_at) for r in saved} == {(1706659200000, "exemple_2024-01-31", RUN[3])}
    assert {(r.name, r.instance): r.value for r in saved if r.name != "Completeness"} == {
        ("Size", "*"): 4.0, ("Distinctness", "produtoIdentificador"): pytest.approx(2 / 3), ("Maximum", "precoTratado"): 3.0,
        ("Uniqueness", "dataColeta,produtoIdentificador,lojaDescricao"): 0.5, ("Compliance", "lojaDescricao"): 0.5}


def test_failures_are_grouped_by_cause(spark):
    def failed(stage, task, ms, reason, cause=None):
        event = task_end(stage, task, 0, 1000, 1000 + ms, reason=reason)
        event["Task End Reason"]["Class Name"] = cause
        return event

    events = [job_start(0, None, [(0, []), (1, [])]), job_start(1, None, [(1, [])]), job_start(2, None, [(2, [])]),
              failed(0, 1, 10, "ExceptionFailure", "x.Oops"), failed(0, 1, 30, "ExceptionFailure", "x.Oops"),
              failed(1, 2, 5, "ExecutorLostFailure"), failed(2, 3, 7, "ExecutorLostFailure"),
              failed(2, 4, 9, "TaskKilled"), failed(2, 5, 9, "Resubmitted"), task_end(2, 6, 0, 1, 2),
              job_end(0, 9, "JobFailed"), job_end(1, 9, "JobFailed"), job_end(2, 9)]
    lines = lines_frame(spark, events)
    other = lines_frame(spark, [failed(0, 1, 2, "ExecutorLostFailure")], app="app-2")
    causes = eventreports.failure_causes(lines.unionByName(lines).unionByName(other))
    assert rows(causes) == [("ExecutorLostFailure", 3, 2, 14, 2), ("x.Oops", 1, 1, 30, 1)]
