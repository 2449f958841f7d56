"""Scheduled runs over a folder of input tables.

Each function takes a session and the folder holding the input tables, runs one
job of the platform end to end, and returns the rows that job reports. Files
the run writes (histories, serving tables, checkpoints) go to a new folder under
the session's checkpoint folder.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from qualitymeter.operators import repository, storage
from qualitymeter.operators.analyzers import run_analysis
from qualitymeter.operators.checks import check_analyzers
from qualitymeter.operators.pricequality import PRICES, check_results_table_from, price_check, profile
from qualitymeter.operators.stamps import stamp_check_results, stamp_run
from qualitymeter.plans import eventmetrics, jobs, restatement
from qualitymeter.session import work_path
from qualitymeter.sources.serving import VERIFICATION_RESULTS, CatalogTable
from qualitymeter.streaming import jobs as streams
from qualitymeter.tables import read_table, table_path

# The run context used by scheduled runs unless a caller passes its own.
DEFAULT_RUN = jobs.RunContext(table="teste", run_id="00000000-0000-0000-0000-000000000001",
                              instant=dt.datetime(2024, 1, 31, tzinfo=dt.timezone.utc))


def serving_results_table(spark: SparkSession, root: str) -> CatalogTable:
    name = "serving_results_" + root.rstrip("/").rsplit("-", 1)[-1][:12]
    return CatalogTable(spark, VERIFICATION_RESULTS, name, f"{root}/serving")


def price_quality_run_from(spark: SparkSession, tables_dir: str) -> DataFrame:
    root = work_path(spark, "price-quality")
    return jobs.price_quality_run(read_table(spark, tables_dir, PRICES), f"{root}/repository",
                                  f"{root}/check_results", DEFAULT_RUN,
                                  serving_results_table(spark, root))


def price_quality_local_run_from(spark: SparkSession, tables_dir: str) -> DataFrame:
    root = work_path(spark, "price-quality-local")
    return jobs.price_quality_run(read_table(spark, tables_dir, PRICES), f"{root}/repository",
                                  f"{root}/check_results", DEFAULT_RUN, None)


def check_results_publish_from(spark: SparkSession, tables_dir: str) -> DataFrame:
    root = work_path(spark, "publish")
    serving = serving_results_table(spark, root)
    results = read_table(spark, tables_dir, "check_results")
    jobs.publish_results(results, serving)
    return jobs.publish_results(results, serving)


def repository_save_from(spark: SparkSession, tables_dir: str) -> DataFrame:
    root = work_path(spark, "repository")
    run = DEFAULT_RUN
    metrics = profile(read_table(spark, tables_dir, PRICES))
    repository.save(metrics, f"{root}/repository", run.millis, f"exemple_{run.date}",
                    run.instant)
    return spark.read.parquet(f"{root}/repository")


def repository_save_verify_from(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Save the metrics that the six price constraints test, under their own key."""
    root = work_path(spark, "repository-verify")
    metrics = run_analysis(read_table(spark, tables_dir, PRICES), check_analyzers([price_check()]))
    # The repository names a rule on one column by that column.
    metrics = metrics.withColumn("instance", F.regexp_replace("instance", " is non-negative$", ""))
    repository.save(metrics, f"{root}/repository", DEFAULT_RUN.millis,
                    f"verify_exemple_{DEFAULT_RUN.date}", DEFAULT_RUN.instant)
    return spark.read.parquet(f"{root}/repository")


def stamp_run_from(spark: SparkSession, tables_dir: str) -> DataFrame:
    run = DEFAULT_RUN
    return stamp_run(read_table(spark, tables_dir, PRICES), run.table, run.date, run.run_id,
                     run.instant)


def stamp_check_results_from(spark: SparkSession, tables_dir: str) -> DataFrame:
    run = DEFAULT_RUN
    return stamp_check_results(check_results_table_from(spark, tables_dir), run.run_id,
                               run.instant, run.table)


def project_columns_from(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, PRICES).select("dataColeta")


def metrics_tables_conform_from(spark: SparkSession, tables_dir: str) -> DataFrame:
    tasks = eventmetrics.task_metrics_from(spark, tables_dir)
    return jobs.conform_task_metrics(tasks, DEFAULT_RUN, work_path(spark, "conform"))[0]


def price_current_upsert_from(spark: SparkSession, tables_dir: str) -> DataFrame:
    return jobs.upsert_current_prices(spark, read_table(spark, tables_dir, PRICES),
                                      work_path(spark, "current-prices"))


def price_clean_load_from(spark: SparkSession, tables_dir: str) -> DataFrame:
    root = work_path(spark, "clean-prices")
    jobs.load_clean_prices(read_table(spark, tables_dir, PRICES), root)
    return jobs.read_clean_prices(spark, root)


def late_price_restatement_from(spark: SparkSession, tables_dir: str) -> DataFrame:
    return restatement.apply_price_loads(read_table(spark, tables_dir, PRICES), work_path(spark, "restated-prices"))


# Object-store housekeeping applied to the listing.

def _listing(spark, tables_dir):
    return read_table(spark, tables_dir, storage.LISTING)


def storage_retention_cleanup_from(spark: SparkSession, tables_dir: str) -> DataFrame:
    listing = _listing(spark, tables_dir)
    plan = storage.retention_plan(listing, storage.RETENTION_TARGETS, 7, storage.SNAPSHOT)
    return jobs.apply_deletes(listing, plan, work_path(spark, "listing") + "/listing")


def storage_prefix_purge_from(spark: SparkSession, tables_dir: str) -> DataFrame:
    listing = _listing(spark, tables_dir)
    plan = storage.purge_plan(listing, storage.PURGE_TARGETS)
    return jobs.apply_deletes(listing, plan, work_path(spark, "listing") + "/listing")


def storage_bucket_purge_from(spark: SparkSession, tables_dir: str) -> DataFrame:
    listing = _listing(spark, tables_dir)
    plan = storage.purge_plan(listing, storage.PURGED_BUCKETS)
    return jobs.apply_deletes(listing, plan, work_path(spark, "listing") + "/listing")


def staging_mirror_sync_from(spark: SparkSession, tables_dir: str) -> DataFrame:
    return jobs.apply_mirror(_listing(spark, tables_dir),
                             work_path(spark, "listing") + "/listing")


# Event-log ingestion and streams. A table file is addressed as a one-file glob
# so that the stream's file source can watch it.

def _stream_source(tables_dir: str, name: str) -> str:
    path = table_path(tables_dir, name)
    return path[:-1] + "[" + path[-1] + "]"


def event_log_ingest_from(spark: SparkSession, tables_dir: str) -> DataFrame:
    root = work_path(spark, "ingest")
    return jobs.ingest_event_lines(spark, _stream_source(tables_dir, "event_log_lines"),
                                   f"{root}/events", f"{root}/quarantine",
                                   f"{root}/_checkpoints")


def event_log_stream_task_metrics_from(spark: SparkSession, tables_dir: str) -> DataFrame:
    state = work_path(spark, "task-stream")
    streams.run_task_metrics_stream(spark, _stream_source(tables_dir, "event_log_lines"), state)
    return streams.read_task_metrics(spark, state)


def job_status_stream_from(spark: SparkSession, tables_dir: str) -> DataFrame:
    state = work_path(spark, "job-stream")
    streams.run_job_status_stream(spark, _stream_source(tables_dir, "event_log_lines"), state)
    return streams.read_job_status(spark, state)


def check_failure_alert_stream_from(spark: SparkSession, tables_dir: str) -> DataFrame:
    state = work_path(spark, "alerts")
    streams.run_failure_alerts(spark, _stream_source(tables_dir, "check_results"), state)
    return streams.read_alerts(spark, state)


def price_file_quality_stream_from(spark: SparkSession, tables_dir: str) -> DataFrame:
    state = work_path(spark, "price-files")
    streams.run_price_file_quality(spark, _stream_source(tables_dir, PRICES), state)
    return streams.read_price_file_quality(spark, state)


def task_activity_hourly_stream_from(spark: SparkSession, tables_dir: str) -> DataFrame:
    state = work_path(spark, "task-activity")
    streams.run_task_activity(spark, _stream_source(tables_dir, "event_log_lines"), state)
    return streams.read_task_activity(spark, state)
