"""Metrics repository: analyzer metrics stored under result keys, append only.

A result key is a time (epoch milliseconds) and a tag. Each save appends rows
``dataset_date, tag, entity, instance, name, value, saved_at`` to a Parquet
folder; nothing stored is rewritten. When a key and metric were saved more than
once, reading takes the newest save (greatest ``saved_at``; on a tie the
greatest value, NULL losing to any number).
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from qualitymeter.functions.columns import ratio
from qualitymeter.functions.previous import with_earlier_spread, with_previous
from qualitymeter.operators.stamps import _ts
from qualitymeter.tables import read_table

REPOSITORY = "metric_repository"
KEY = ["dataset_date", "tag", "entity", "instance", "name"]
SERIES = ["dataset", "entity", "instance", "name"]


def keyed_metrics(metrics: DataFrame, dataset_date: int, tag: str,
                  saved_at: dt.datetime) -> DataFrame:
    """Metric rows (entity, instance, name, value) under one result key."""
    return metrics.select(
        F.lit(dataset_date).cast("long").alias("dataset_date"), F.lit(tag).alias("tag"),
        "entity", "instance", "name", F.col("value").cast("double").alias("value"),
        _ts(saved_at).alias("saved_at"))


def save(metrics: DataFrame, path: str, dataset_date: int, tag: str,
         saved_at: dt.datetime, files: int = 1) -> DataFrame:
    """Append metrics under a result key; returns the rows appended."""
    rows = keyed_metrics(metrics, dataset_date, tag, saved_at)
    rows.repartition(files).write.mode("append").parquet(path)
    return rows


def latest(repository: DataFrame) -> DataFrame:
    """One row per key and metric: the newest save wins."""
    best = F.max(F.struct(F.col("saved_at"), F.col("value").isNotNull().alias("_has"),
                          F.col("value"))).alias("_w")
    return (repository.groupBy(*KEY).agg(best)
            .select(*KEY, F.col("_w.value").alias("value"),
                    F.col("_w.saved_at").alias("saved_at")))


def series_points(repository: DataFrame) -> DataFrame:
    """Latest metric values as series points; dataset = tag without its date."""
    dataset = F.regexp_replace(F.col("tag"), r"_\d{4}-\d{2}-\d{2}$", "")
    return (latest(repository).where(F.col("value").isNotNull())
            .select(dataset.alias("dataset"), "entity", "instance", "name",
                    "dataset_date", "tag", "value"))


def metric_change_flags(repository: DataFrame, threshold: float = 0.1) -> DataFrame:
    """Points that moved more than ``threshold`` (relative) from the previous point.

    Points are ordered by key time, then tag; the previous point comes from
    ``with_previous``, so one very long series is spread over several tasks.
    """
    points = series_points(repository)
    day = F.floor(F.col("dataset_date") / 86_400_000)
    prev = (with_previous(points, SERIES, ["dataset_date", "tag"], day, ["value"])
            .withColumnRenamed("previous_value", "previous").drop("tag"))
    rel = ratio(F.abs(F.col("value") - F.col("previous")), F.abs(F.col("previous")))
    return (prev.where(F.col("previous").isNotNull())
            .withColumn("relChange", rel)
            .withColumn("flagged", F.coalesce(F.col("relChange") > threshold, F.lit(False))))


def repository_metric_trend(repository: DataFrame) -> DataFrame:
    """Per series and UTC day of the key time: points, min, max and mean."""
    day = F.date_from_unix_date(F.floor(F.col("dataset_date") / 86_400_000).cast("int"))
    return (series_points(repository).drop("tag")
            .groupBy(*SERIES, day.alias("day"))
            .agg(F.count(F.lit(1)).alias("points"), F.min("value").alias("minValue"),
                 F.max("value").alias("maxValue"), F.avg("value").alias("avgValue")))


def metric_anomalies(repository: DataFrame, min_points: int = 3, width: float = 3.0) -> DataFrame:
    """Learned normal range per metric series, and the points outside it.

    Each point is judged against all points before it in its series: the range is
    mean +- ``width`` standard deviations, and needs at least ``min_points`` earlier
    points. A series with no spread flags any change. Values that are not finite are
    judged but not learnt from, since one of them would leave no range for the rest.
    """
    day = F.floor(F.col("dataset_date") / 86_400_000)
    finite = F.when(F.abs("value") < float("inf"), F.col("value"))
    stats = with_earlier_spread(series_points(repository).withColumn("_finite", finite),
                                SERIES, ["dataset_date", "tag"], day, "_finite")
    lower = F.col("expected") - F.lit(width) * F.col("spread")
    upper = F.col("expected") + F.lit(width) * F.col("spread")
    trained = F.col("basis") >= min_points
    return stats.select(
        *SERIES, "dataset_date", "value", "basis",
        F.when(trained, lower).alias("lowerBound"),
        F.when(trained, upper).alias("upperBound"),
        F.coalesce(trained & ((F.col("value") < lower) | (F.col("value") > upper)),
                   F.lit(False)).alias("anomaly"))


# Runs over a folder of input tables.

def repository_latest_from(spark: SparkSession, tables_dir: str) -> DataFrame:
    return latest(read_table(spark, tables_dir, REPOSITORY))


def metric_change_flags_from(spark: SparkSession, tables_dir: str) -> DataFrame:
    return metric_change_flags(read_table(spark, tables_dir, REPOSITORY))


def repository_metric_trend_from(spark: SparkSession, tables_dir: str) -> DataFrame:
    return repository_metric_trend(read_table(spark, tables_dir, REPOSITORY))


def metric_anomaly_model_from(spark: SparkSession, tables_dir: str) -> DataFrame:
    return metric_anomalies(read_table(spark, tables_dir, REPOSITORY))


# Reference SQL (DuckDB) over table metric_repository for the reads above.
REPOSITORY_LATEST_SQL = """
SELECT dataset_date, tag, entity, instance, name, value, saved_at
FROM (
    SELECT *, row_number() OVER (
        PARTITION BY dataset_date, tag, entity, instance, name
        ORDER BY saved_at DESC, value IS NOT NULL DESC, value DESC) AS r
    FROM metric_repository
) WHERE r = 1
"""

_POINTS_SQL = """
WITH latest AS (""" + REPOSITORY_LATEST_SQL + """),
pts AS (
    SELECT regexp_replace(tag, '_[0-9]{4}-[0-9]{2}-[0-9]{2}$', '') AS dataset, entity, instance,
           name, dataset_date, tag, value
    FROM latest WHERE value IS NOT NULL
)
"""

METRIC_CHANGE_FLAGS_SQL = _POINTS_SQL + """,
p AS (
    SELECT *, lag(value) OVER (PARTITION BY dataset, entity, instance, name
                               ORDER BY dataset_date, tag) AS previous
    FROM pts
)
SELECT dataset, entity, instance, name, dataset_date, value, previous,
       abs(value - previous) / nullif(abs(previous), 0) AS relChange,
       coalesce(abs(value - previous) / nullif(abs(previous), 0) > 0.1, false) AS flagged
FROM p WHERE previous IS NOT NULL
"""

REPOSITORY_METRIC_TREND_SQL = _POINTS_SQL + """
SELECT dataset, entity, instance, name,
       CAST(to_timestamp(dataset_date / 1000.0) AT TIME ZONE 'UTC' AS DATE) AS day,
       CAST(count(*) AS BIGINT) AS points, min(value) AS minValue, max(value) AS maxValue,
       avg(value) AS avgValue
FROM pts GROUP BY ALL
"""
