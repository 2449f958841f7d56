"""Damaged lines, late files and values that do not fit. All rows are made up for the tests."""

import datetime as dt

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from qualitymeter.operators.checkhistory import quality_history
from qualitymeter.plans import eventmetrics, jobs
from qualitymeter.session import work_path
from qualitymeter.sources import csv
from qualitymeter.sources.eventlog import envelopes, quarantine
from qualitymeter.streaming.jobs import read_task_metrics, run_task_metrics_stream

SCHEMA = "log_path string, app_id string, line_no long, line string, ingested_at timestamp"
GOOD = '{"Event":"A","Timestamp":5}'
BAD = [GOOD + "]", GOOD + "] junk", GOOD + ',{"_end":1}]', GOOD + ',{"_end":1}', "[" + GOOD + "]", GOOD + GOOD, GOOD + "," + GOOD, GOOD + " rest", '{"Event":5,"x":{"Event":"a"}}', "", "null", "[]",
       '{"Event":"A","Timest', '{"Event":null}', None]


def _lines(spark, lines):
    rows = [("p", "app", i, line, None) for i, line in enumerate(lines, 1)]
    return spark.createDataFrame(rows, SCHEMA)


def test_only_whole_events_count(spark):
    lines = _lines(spark, [GOOD, *BAD])
    assert [tuple(r) for r in envelopes(lines).select("line_no", "event", "event_time").collect()] == [(1, "A", 5)]
    assert quarantine(lines).count() == len(BAD)


def test_one_task_row_per_key_is_the_first_line(spark):
    end = ('{"Event":"SparkListenerTaskEnd","Stage ID":1,"Stage Attempt ID":0,"Task Info":'
           '{"Task ID":7,"Index":0,"Launch Time":1,"Finish Time":3,"Host":"%s"}}')
    rows = eventmetrics.task_metrics(_lines(spark, [end % "first", end % "second"])).collect()
    assert [r["host"] for r in rows] == ["first"]


def test_stream_keeps_the_same_line_as_the_batch(spark, tmp_path):
    end = ('{"Event":"SparkListenerTaskEnd","Stage ID":1,"Stage Attempt ID":0,"Task Info":'
           '{"Task ID":7,"Index":0,"Launch Time":1,"Finish Time":3,"Host":"%s"}}')
    lines = _lines(spark, [end % "first", end % "second"])
    for number in (2, 1):
        lines.where(F.col("line_no") == number).write.parquet(f"{tmp_path}/in/{number}")
        run_task_metrics_stream(spark, f"{tmp_path}/in/*", f"{tmp_path}/state")
    assert [r["host"] for r in read_task_metrics(spark, f"{tmp_path}/state").collect()] == ["first"]


def test_late_price_file_is_merged_in_a_second_run(spark):
    columns = ("dataColeta date, produtoIdentificador string, lojaDescricao string, precoTratado double, "
               "produtoDescricao string, arquivoOrigem string")
    day = dt.date(2026, 11, 3)

    def prices(*files):
        return spark.createDataFrame([(d, "1", "A_00001", p, "x", f"raw/precos/{n}.csv") for d, p, n in files], columns)

    state = work_path(spark, "late-prices")
    old = (day, 1.0, "2026-11-03/a")
    jobs.upsert_current_prices(spark, prices(old), state)
    newer = (day + dt.timedelta(days=1), 2.0, "2026-11-04/b")
    undated = (day + dt.timedelta(days=2), 3.0, "none/c")
    result = jobs.upsert_current_prices(spark, prices(old, newer), state)
    assert [r["precoTratado"] for r in result.collect()] == [2.0]
    jobs.upsert_current_prices(spark, prices(old, newer, undated), state)
    again = jobs.upsert_current_prices(spark, prices(old, newer, undated), state)
    assert [r["precoTratado"] for r in again.collect()] == [3.0]


def test_text_that_looks_like_the_null_marker_survives(spark):
    path = work_path(spark, "marker")
    values = ["\\N", "\\\\N", None, "", "N", "a\\N"]
    csv.write_csv(spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i int, v string"), path)
    back = csv.read_csv(spark, path, T.StructType.fromDDL("i int, v string")).orderBy("i")
    assert [r["v"] for r in back.collect()] == values


def test_table_names_lose_all_white_space_around_them(spark):
    instant = dt.datetime(2026, 11, 3)
    rows = [("c", "Error", "Success", "x", "Success", "", str(i), instant, name)
            for i, name in enumerate(["precos", "precos\t", " Precos\n"])]
    results = spark.createDataFrame(rows, (
        "check string, check_level string, check_status string, constraint string, constraint_status string, "
        "constraint_message string, execution_id string, execution_ts timestamp, tabela_referente string"))
    assert [r[0] for r in quality_history(results).select(F.col("table")).distinct().collect()] == ["precos"]
