"""Models and rolling checks against direct computations in Python."""

import collections
import datetime as dt
import math

import numpy as np
import pytest

from qualitymeter.operators import repository as rp
from qualitymeter.plans import eventmetrics as em
from qualitymeter.plans import models


@pytest.fixture(scope="module")
def sf_dir(data_root):
    return f"{data_root}/sf0.01"


def test_runtime_regression_matches_numpy(spark, sf_dir):
    rows = em.task_metrics_from(spark, sf_dir).where("successful").collect()
    x = np.array([[r[f] for f in models.RUNTIME_FEATURES] for r in rows], dtype=float)
    y = np.array([r.executorRunTime for r in rows], dtype=float)
    design = np.column_stack([np.ones(len(y)), x])
    coef = np.linalg.lstsq(design, y, rcond=None)[0]
    got = {r.term: r.coefficient
           for r in models.task_runtime_regression_from(spark, sf_dir).collect()}
    assert got["intercept"] == pytest.approx(coef[0], rel=1e-6, abs=1e-6)
    for f, c in zip(models.RUNTIME_FEATURES, coef[1:]):
        assert got[f] == pytest.approx(c, rel=1e-6, abs=1e-12)
    resid = y - design @ coef
    assert got["r2"] == pytest.approx(1 - resid @ resid / ((y - y.mean()) @ (y - y.mean())))


def test_forecast_matches_least_squares_line(spark, sf_dir):
    stages = em.stage_metrics_from(spark, sf_dir).collect()
    from qualitymeter.sources.eventlog import app_starts
    from qualitymeter.tables import read_table
    names = {r.appId: r.appName
             for r in app_starts(read_table(spark, sf_dir, "event_log_lines")).collect()}
    daily = collections.defaultdict(float)
    for s in stages:
        day = (dt.datetime(1970, 1, 1) + dt.timedelta(milliseconds=s.completionTime)).date()
        daily[(names.get(s.appId), day)] += s.stageDuration
    per_name = collections.defaultdict(list)
    for (name, day), total in daily.items():
        per_name[name].append((day, total))
    got = {r.appName: r for r in models.stage_runtime_forecast_from(spark, sf_dir).collect()}
    assert got.keys() == per_name.keys()
    next_day = max(day for _, day in daily) + dt.timedelta(days=1)
    for name, points in per_name.items():
        last = max(d for d, _ in points)
        xs = np.array([(d - dt.date(1970, 1, 1)).days for d, _ in points], dtype=float)
        ys = np.array([t for _, t in points])
        if len(points) > 1 and xs.std() > 0:
            slope, intercept = np.polyfit(xs, ys, 1)
            want = max(0.0, intercept + slope * (next_day - dt.date(1970, 1, 1)).days)
        else:
            want = ys.mean()
        assert (got[name].lastDay, got[name].forecastDay) == (last, next_day)
        assert got[name].forecastStageDurationMs == pytest.approx(want, rel=1e-6, abs=1e-6)


def test_anomalies_match_all_earlier_points(spark, sf_dir):
    points = rp.series_points(spark.read.parquet(f"{sf_dir}/metric_repository.parquet"))
    series = collections.defaultdict(list)
    for r in points.collect():
        series[(r.dataset, r.entity, r.instance, r.name)].append((r.dataset_date, r.tag, r.value))
    got = {(r.dataset, r.entity, r.instance, r.name, r.dataset_date): r
           for r in rp.metric_anomaly_model_from(spark, sf_dir).collect()}
    checked = 0
    for key, pts in series.items():
        pts.sort()
        for i, (date, _, value) in enumerate(pts):
            prior = [v for _, _, v in pts[:i]]
            row = got[(*key, date)]
            assert row.basis == len(prior)
            if len(prior) >= 3:
                mean = sum(prior) / len(prior)
                sd = math.sqrt(sum((v - mean) ** 2 for v in prior) / (len(prior) - 1))
                assert row.lowerBound == pytest.approx(mean - 3 * sd)
                assert row.anomaly == (value < mean - 3 * sd or value > mean + 3 * sd)
                checked += 1
            else:
                assert row.lowerBound is None and row.anomaly is False
    assert checked > 0


def test_a_value_that_is_no_number_leaves_later_ranges_alone(spark):
    values = [2.0, 4.0, 6.0, float("nan"), 4.0, 99.0]
    rows = [(i * 86_400_000, "t", "Column", "x", "Mean", v, dt.datetime(2024, 1, 1)) for i, v in enumerate(values)]
    repository = spark.createDataFrame(rows, "dataset_date long, tag string, entity string, instance string, "
                                             "name string, value double, saved_at timestamp")
    found = rp.metric_anomalies(repository).orderBy("dataset_date").collect()
    assert [r.basis for r in found] == [0, 1, 2, 3, 3, 4]
    assert [r.anomaly for r in found] == [False, False, False, True, False, True]


def test_old_points_still_widen_the_range(spark):
    values = [0.0, 10.0] * 10 + [5.0] * 31 + [9.0, 30.0]
    rows = [(i * 3_600_000, "t", "Column", "x", "Mean", v, dt.datetime(2024, 1, 1)) for i, v in enumerate(values)]
    repository = spark.createDataFrame(rows, "dataset_date long, tag string, entity string, instance string, "
                                             "name string, value double, saved_at timestamp")
    found = rp.metric_anomalies(repository).orderBy("dataset_date").collect()
    assert [r.basis for r in found] == list(range(53))
    assert [r.anomaly for r in found[-2:]] == [False, True]
