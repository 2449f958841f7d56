"""Capacity-planning models over the job metrics.

Both models reduce the data with distributed aggregations to a few numbers per
group and solve only those small systems: the regression keeps the 5x5 normal
equations (summed across all tasks), the forecast keeps per-group least-squares
sums (``regr_slope``/``regr_intercept``).
"""

from __future__ import annotations

import numpy as np
from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from qualitymeter.functions.columns import utc_day_from_millis
from qualitymeter.plans.eventmetrics import EVENT_LINES, stage_metrics, task_metrics
from qualitymeter.session import reusable
from qualitymeter.sources.eventlog import app_starts
from qualitymeter.sources.eventlog import read_event_lines
from qualitymeter.tables import table_path

RUNTIME_FEATURES = ["bytesRead", "shuffleTotalBytesRead", "shuffleBytesWritten",
                    "memoryBytesSpilled"]


def fit_linear_model(df: DataFrame, target: str, features: list[str]) -> dict[str, float]:
    """Ordinary least squares with intercept over every row, equal weights.

    Pass 1 takes the means; pass 2 sums the centred cross-products (numerically
    stable for byte-sized values); the small system is solved with a
    least-squares solver, which also settles features that never vary. Pass 3
    computes R^2 on the training rows.
    """
    cols = [target, *features]
    # Three passes read the same narrow rows; keep them rather than re-derive
    # them from the source each time.
    data = df.select(*[F.col(c).cast("double").alias(c) for c in cols]).dropna().persist(
        StorageLevel.MEMORY_AND_DISK)
    try:
        return _fit(data, target, features)
    finally:
        data.unpersist()


def _fit(data: DataFrame, target: str, features: list[str]) -> dict[str, float]:
    cols = [target, *features]
    means_row = data.agg(F.count(F.lit(1)).alias("_n"),
                         *[F.avg(c).alias(c) for c in cols]).first()
    n = means_row["_n"]
    if not n:
        return {"intercept": float("nan"), **{f: float("nan") for f in features},
                "r2": float("nan")}
    mean = {c: float(means_row[c]) for c in cols}
    centred = {c: F.col(c) - F.lit(mean[c]) for c in cols}
    sums = []
    for i, a in enumerate(features):
        for b in features[i:]:
            sums.append(F.sum(centred[a] * centred[b]).alias(f"xx_{a}_{b}"))
        sums.append(F.sum(centred[a] * centred[target]).alias(f"xy_{a}"))
    sums.append(F.sum(centred[target] * centred[target]).alias("yy"))
    s = data.agg(*sums).first()
    k = len(features)
    xtx = np.zeros((k, k))
    xty = np.zeros(k)
    for i, a in enumerate(features):
        for j in range(i, k):
            xtx[i, j] = xtx[j, i] = s[f"xx_{a}_{features[j]}"]
        xty[i] = s[f"xy_{a}"]
    coef = np.linalg.lstsq(xtx, xty, rcond=None)[0]
    intercept = mean[target] - float(np.dot(coef, [mean[f] for f in features]))
    predicted = F.lit(intercept)
    for c, f in zip(coef, features):
        predicted = predicted + F.lit(float(c)) * F.col(f)
    sse = data.agg(F.sum((F.col(target) - predicted) ** 2).alias("sse")).first()["sse"]
    sst = float(s["yy"])
    r2 = 1.0 - float(sse) / sst if sst > 0 else float("nan")
    return {"intercept": intercept, **{f: float(c) for f, c in zip(features, coef)}, "r2": r2}


def task_runtime_regression(tasks: DataFrame) -> DataFrame:
    """Task run time against input, shuffle and spill volumes; one row per term."""
    fit = fit_linear_model(tasks.where(F.col("successful")), "executorRunTime",
                           RUNTIME_FEATURES)
    rows = [(term, fit[term]) for term in ["intercept", *RUNTIME_FEATURES, "r2"]]
    return tasks.sparkSession.createDataFrame(rows, "term string, coefficient double")


def stage_runtime_forecast(lines: DataFrame) -> DataFrame:
    """Next-day total stage run time per application name, from a linear trend.

    Daily totals of stage duration per application name are fitted with a
    least-squares line over the day number; the forecast is the line at the day
    after the last day of the whole log, floored at 0, so that idle applications
    are forecast for the same day. With a single day the forecast is that day's total.
    """
    stages = stage_metrics(lines).join(app_starts(lines).select("appId", "appName"),
                                       "appId", "left")
    daily = (stages.groupBy("appName",
                            utc_day_from_millis(F.col("completionTime")).alias("day"))
             .agg(F.sum("stageDuration").cast("double").alias("total")))
    daily = reusable(daily)
    last_day = daily.agg(F.max("day")).first()[0]
    x = F.unix_date(F.col("day")).cast("double")
    per_name = daily.groupBy("appName").agg(
        F.count(F.lit(1)).alias("days"),
        F.max("day").alias("lastDay"),
        F.avg("total").alias("meanDailyMs"),
        F.regr_slope(F.col("total"), x).alias("slopeMsPerDay"),
        F.regr_intercept(F.col("total"), x).alias("_b0"))
    next_day = F.date_add(F.lit(last_day).cast("date"), 1)
    trend = F.col("_b0") + F.col("slopeMsPerDay") * F.unix_date(next_day).cast("double")
    forecast = F.greatest(F.lit(0.0), F.coalesce(trend, F.col("meanDailyMs")))
    return per_name.select("appName", "days", "lastDay", next_day.alias("forecastDay"),
                           "meanDailyMs", "slopeMsPerDay",
                           forecast.alias("forecastStageDurationMs"))


def task_runtime_regression_from(spark: SparkSession, tables_dir: str) -> DataFrame:
    lines = read_event_lines(spark, table_path(tables_dir, EVENT_LINES))
    return task_runtime_regression(task_metrics(lines))


def stage_runtime_forecast_from(spark: SparkSession, tables_dir: str) -> DataFrame:
    return stage_runtime_forecast(read_event_lines(spark, table_path(tables_dir, EVENT_LINES)))
