"""End-to-end jobs: the platform's scheduled work, composed from the operators.

Every job takes its inputs as DataFrames or paths and its run context (run id,
instant, table label) as arguments. Histories only grow; serving tables are
created from their declared schemas; reloads validate their source before
emptying a target and report per table.
"""

from __future__ import annotations

import datetime as dt
import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from qualitymeter.functions.joins import join_null_safe
from qualitymeter.operators import repository, stamps, storage
from qualitymeter.operators.analyzers import run_analysis
from qualitymeter.operators.checks import check_analyzers, verification_results
from qualitymeter.operators.pricehistory import REASON, one_price_per_key, with_reasons
from qualitymeter.operators.pricequality import price_analyzers, price_check
from qualitymeter.operators.prices import merge_current
from qualitymeter.operators.reconcile import reconcile
from qualitymeter.operators.workload import count_cross_product
from qualitymeter.plans import eventmetrics
from qualitymeter.session import reusable, work_path
from qualitymeter.sources import csv as csvio
from qualitymeter.sources import history
from qualitymeter.sources.eventlog import RAW_SCHEMA, parsed_events, quarantine
from qualitymeter.sources.serving import (
    TASK_METRICS, CatalogTable, JdbcTable, TableSpec, complete, shape, sorted_for_write,
)


@dataclass(frozen=True)
class RunContext:
    """One run's identity: fixed once, shared by everything the run writes."""
    table: str
    run_id: str
    instant: dt.datetime

    @property
    def date(self) -> str:
        return self.instant.astimezone(dt.timezone.utc).strftime("%Y-%m-%d")

    @property
    def millis(self) -> int:
        return int(self.instant.timestamp() * 1000)


ServingTable = CatalogTable | JdbcTable

# Most files that one load writes for a day.
FILES_PER_DAY = 4
# Copies of an event line agree in these.
LINE_KEY = ["log_path", "line_no"]


# Price quality.

def price_quality_run(prices: DataFrame, repository_path: str, results_path: str,
                      run: RunContext, serving: ServingTable | None = None,
                      label: str = "exemple") -> DataFrame:
    """Profile and verify the price table, record metrics and results, publish.

    The profile and the check's metrics come from one analysis run (one scan)
    and are appended to the repository under two keys: the profile under
    ``<label>_<date>`` and the verification metrics under
    ``verify_<label>_<date>``. Results are derived from the same metrics,
    stamped, appended to the results history and, when ``serving`` is
    given, published without repeating execution ids already there. A rerun
    of the same run id appends no second copy of its results. The job
    succeeds whatever the check's status.
    """
    check = price_check()
    profile = price_analyzers()
    verify_set = check_analyzers([check])
    # One analysis run for both keys; its dozen rows are materialised once so
    # the repository write and the verification do not scan the prices again.
    metrics = reusable(run_analysis(prices, profile + verify_set))

    def subset(analyzers):
        wanted = F.lit(False)
        for a in analyzers:
            wanted = wanted | ((F.col("entity") == a.entity) & (F.col("instance") == a.instance)
                               & (F.col("name") == a.name))
        return metrics.where(wanted)

    profile_tag = f"{label}_{run.date}"
    verify_tag = f"verify_{label}_{run.date}"
    saved = (repository.keyed_metrics(subset(profile), run.millis, profile_tag, run.instant)
             .unionByName(repository.keyed_metrics(subset(verify_set), run.millis, verify_tag,
                                                   run.instant)))
    history.append(saved, repository_path)
    results = stamps.stamp_check_results(
        verification_results(None, [check], subset(verify_set)),
        run.run_id, run.instant, run.table)
    if not _has_run(prices.sparkSession, results_path, run.run_id):
        history.append(results, results_path)
    if serving is not None:
        publish_results(history.read(prices.sparkSession, results_path)
                        .where(F.col("execution_id") == run.run_id), serving)
    return (history.read(prices.sparkSession, results_path)
            .where(F.col("execution_id") == run.run_id))


def _has_run(spark: SparkSession, path: str, run_id: str) -> bool:
    """Whether a results history already holds rows of this run (a rerun)."""
    stored = history.read_if_written(spark, path)
    return stored is not None and not stored.where(F.col("execution_id") == run_id).isEmpty()


def publish_results(results: DataFrame, serving: ServingTable) -> DataFrame:
    """Append result rows whose execution id is not yet in the serving table.

    Rows of a new execution id are copied as they are, repeats included, so a
    rerun adds nothing and a partly new history adds only its new runs.
    """
    serving.create()
    published = serving.read().select("execution_id").distinct()
    fresh = results.join(published, "execution_id", "left_anti")
    serving.append(fresh.select(*results.columns))
    return serving.read()


# Execution metrics of a measured run.

def measured_query_run(spark: SparkSession, lines: DataFrame, sizes: tuple[int, int, int],
                       run: RunContext, history_root: str) -> DataFrame:
    """Run the counting workload and record its scope's metrics to four histories.

    The workload runs under the run id as its job group; the metrics are the
    task and stage rows of that group in the event log, stamped with one run id
    and one instant, appended to ``task_metrics``, ``agg_task_metrics``,
    ``stage_metrics`` and ``agg_stage_metrics`` under ``history_root``.
    """
    sc = spark.sparkContext
    sc.setJobGroup(run.run_id, "measured workload")
    try:
        count = count_cross_product(spark, *sizes).collect()[0]["count"]
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    tables = scope_metrics(lines, run.run_id)
    for name, df in tables.items():
        stamped = stamps.stamp_run(df, run.table, run.date, run.run_id, run.instant)
        history.append(stamped, f"{history_root}/{name}", files=1 if name.startswith("agg_") else None)
    return spark.createDataFrame([(int(count),)], "count bigint")


def scope_metrics(lines: DataFrame, job_group: str) -> dict[str, DataFrame]:
    """The four metric tables restricted to one job group."""
    tasks = eventmetrics.task_metrics(lines).where(F.col("jobGroup") == job_group)
    stages = eventmetrics.stage_metrics(lines).where(F.col("jobGroup") == job_group)
    return {
        "task_metrics": tasks,
        "agg_task_metrics": eventmetrics.agg_task_metrics(tasks),
        "stage_metrics": stages,
        "agg_stage_metrics": eventmetrics.agg_stage_metrics(stages),
    }


class RunFailed(RuntimeError):
    """A run that finished its work and wrote its report, but must count as failed."""


def reload_tables(spark: SparkSession, entries: list[tuple[str, ServingTable, str]]) -> DataFrame:
    """Empty and reload serving tables from Parquet histories, one by one.

    Each source is read, cast and written to a staging folder before the target is
    touched, so a missing source, a value that does not fit or a NULL in a required
    column leaves the target's rows in place. Should the last step fail, the error names
    the staging folder, which then holds the only complete copy. Returns
    ``table, status, rows, error`` per entry.
    """
    report = []
    for name, target, source in entries:
        staging = None
        try:
            data = history.read(spark, source)
            missing = [n for n, _ in target.spec.columns if n not in data.columns]
            if missing:
                raise ValueError(f"source lacks columns {missing}")
            folder = work_path(spark, "reload")
            complete(data, target.spec).write.parquet(folder)
            staged = spark.read.schema(target.spec.schema).parquet(folder)
            rows = staged.count()
            target.create()
            staging = folder
            target.replace(staged)
            report.append((name, "loaded", rows, None))
        except Exception as exc:  # reported per table, then the loop carries on
            where = f" (all rows are in {staging})" if staging else ""
            report.append((name, "failed", 0, f"{type(exc).__name__}: {exc}{where}"))
    return spark.createDataFrame(report, "table string, status string, rows bigint, error string")


def run_reload(spark: SparkSession, entries: list[tuple[str, ServingTable, str]], report_path: str) -> None:
    """Reload all tables, write the report, and fail the run if any table failed."""
    reload_tables(spark, entries).coalesce(1).write.parquet(report_path)
    failed = spark.read.parquet(report_path).where("status = 'failed'").select("table").collect()
    if failed:
        raise RunFailed(f"reload failed for {sorted(row[0] for row in failed)}")


def run_reconcile(history_rows: DataFrame, serving_rows: DataFrame, report_path: str) -> None:
    """Compare a serving table with its history, write the report, and fail the run on any difference."""
    reconcile(history_rows, serving_rows).write.parquet(report_path)
    differing = history_rows.sparkSession.read.parquet(report_path).count()
    if differing:
        raise RunFailed(f"{differing} runs differ between the serving table and its history")


# Files.

def extract_column(spark: SparkSession, source: str, target: str, column: str,
                   null_value: str = "", line_breaks: bool = True) -> tuple[DataFrame, DataFrame]:
    """Report a headered CSV's inferred schema and write one column as CSV.

    The schema is inferred once and reused for the read. The target folder's
    earlier content is replaced (that is the job's purpose), and it is written with this
    package's NULL marker, so a row whose only value is NULL survives. ``line_breaks``
    says whether values may hold them. Returns (schema report, read-back of the target).
    """
    schema = csvio.infer_schema(spark, source, null_value, line_breaks)
    report = csvio.schema_report(spark, schema)
    data = csvio.read_csv(spark, source, schema, null_value, line_breaks)
    csvio.write_csv(csvio.project(data, [column]), target)
    field = schema[column]
    back = csvio.read_csv(spark, target, T.StructType([field]), line_breaks=line_breaks)
    return report, back


# Object store.

def apply_deletes(listing: DataFrame, plan: DataFrame, listing_out: str) -> DataFrame:
    """Delete the plan's objects from the listing and return what was deleted.

    The new listing is written to ``listing_out``; the returned rows are the
    store objects present before and absent after.
    """
    after = storage.listing_after_delete(listing, plan)
    after.write.mode("errorifexists").parquet(listing_out)
    return storage.deleted_objects(listing, listing.sparkSession.read.parquet(listing_out))


def apply_mirror(listing: DataFrame, listing_out: str) -> DataFrame:
    """Copy missing or changed staged files into the store listing.

    Returns one row per copied (bucket, object_key) with its action.
    """
    plan = storage.mirror_plan(listing)
    after = storage.listing_after_mirror(listing, plan, storage.s3_uri)
    after.write.mode("errorifexists").parquet(listing_out)
    return plan.select("bucket", "object_key", "action")


# Event-log ingestion.

def ingest_event_lines(spark: SparkSession, source: str, events_out: str,
                       quarantine_out: str, checkpoint: str) -> DataFrame:
    """Parse raw event lines incrementally into a table partitioned by app and day.

    The source folder is read as a stream, so each run takes only files not seen before.
    Every event kind is parsed with its own declared schema into a column of its own.
    Lines that are not valid events go, with their location, to ``quarantine_out``.

    Copies of a line (same path and line number) are written once. No state is kept for
    that: lines of a log file that came before are compared with what is stored. A batch
    notes its log files before it writes, so a batch repeated after a stop adds just what
    is missing. A line that was cut off when its file first came is added once it is whole.
    """
    raw = spark.readStream.schema(spark.read.parquet(source).schema).parquet(source)
    logs_out = f"{checkpoint}/logs"

    def take(batch: DataFrame, batch_id: int) -> None:
        session, lines = batch.sparkSession, batch.dropDuplicates(LINE_KEY)
        logs, known = batch.select("log_path").distinct(), history.read_if_written(session, logs_out)
        again = known is not None and not known.join(logs, "log_path", "left_semi").isEmpty()

        def unstored(rows: DataFrame, path: str) -> DataFrame:
            stored = history.read_if_written(session, path) if again else None
            return rows if stored is None else rows.join(stored.select(*LINE_KEY), LINE_KEY, "left_anti")

        history.append(logs, logs_out)
        lines = unstored(lines, events_out)
        bad = unstored(quarantine(lines), quarantine_out)
        _by_app_and_day(parsed_events(lines)).write.mode("append").partitionBy("app_id", "day").parquet(events_out)
        bad.write.mode("append").parquet(quarantine_out)

    (raw.writeStream.foreachBatch(take).option("checkpointLocation", f"{checkpoint}/events")
     .trigger(availableNow=True).start().awaitTermination())
    return read_events(spark, events_out).select("app_id", "log_path", "line_no", "event", "event_time", "line")


def _by_app_and_day(events: DataFrame) -> DataFrame:
    day = F.date_from_unix_date(F.floor(F.col("event_time") / 86_400_000).cast("int"))
    # Adaptive execution splits an application's day by size, so that none fills one task.
    return events.withColumn("day", day).hint("rebalance", F.col("app_id"), F.col("day"))


def read_events(spark: SparkSession, path: str) -> DataFrame:
    """An ingested events table. Every function that takes raw event lines takes it too,
    and reads the parsed columns instead of the text."""
    # Partition values are text: an application named 0042 keeps its zeros.
    schema = _by_app_and_day(parsed_events(spark.createDataFrame([], RAW_SCHEMA))).schema
    return spark.read.schema(schema).parquet(path)


# Serving-table shaping.

def conform_and_write(df: DataFrame, spec: TableSpec, path: str) -> tuple[DataFrame, int]:
    """Write rows shaped to a serving table, sorted by its key within each file.

    Returns (read-back of the written rows, number of rejected rows). Rejected rows are
    counted while the others are written, so the query runs once.
    """
    counts = Observation()
    shaped, whole = shape(df, spec)
    observed = shaped.observe(counts, F.count_if(~whole).alias("rejected"))
    sorted_for_write(observed.where(whole), spec).write.mode("errorifexists").parquet(path)
    return df.sparkSession.read.parquet(path), counts.get["rejected"]


def conform_task_metrics(tasks: DataFrame, run: RunContext, root: str) -> tuple[DataFrame, DataFrame]:
    """Write stamped task rows for the serving table, and a report of written and rejected rows.

    Returns the written rows and the report (``table, written, rejected``), kept in
    ``task_metrics`` and ``report`` under ``root``.
    """
    stamped = stamps.stamp_run(tasks, run.table, run.date, run.run_id, run.instant)
    written, rejected = conform_and_write(stamped, TASK_METRICS, f"{root}/task_metrics")
    spark = tasks.sparkSession
    (spark.createDataFrame([(TASK_METRICS.name, written.count(), rejected)], "table string, written long, rejected long")
     .coalesce(1).write.parquet(f"{root}/report"))
    return written, spark.read.parquet(f"{root}/report")


# Clean prices.

def load_clean_prices(prices: DataFrame, root: str) -> DataFrame:
    """Write the clean price table by day, and unusable rows, unchanged, with their reasons.

    Every load writes its own folder and is recorded last, so a stopped load leaves the
    table of the load before it, and loading the same rows again changes nothing. Returns
    the load's report: ``path, loaded_at, read, accepted, rejected``.
    """
    path = f"{root}/load-{uuid.uuid4().hex}"
    marked = with_reasons(prices)
    marked.where(F.col(REASON).isNotNull()).write.parquet(f"{path}/quarantine")
    (one_price_per_key(marked.where(F.col(REASON).isNull()))
     .repartition("dataColeta", F.pmod(F.xxhash64("produtoIdentificador"), F.lit(FILES_PER_DAY)))
     .write.partitionBy("dataColeta").parquet(f"{path}/clean"))
    report = marked.agg(F.count("*").alias("read"), F.count_if(F.col(REASON).isNull()).alias("accepted"),
                        F.count(REASON).alias("rejected"))
    history.append(report.select(F.lit(path).alias("path"), F.current_timestamp().alias("loaded_at"), "*"), f"{root}/loads")
    return price_load_reports(prices.sparkSession, root).where(F.col("path") == path)


def price_load_reports(spark: SparkSession, root: str) -> DataFrame:
    """The reports of all loads under ``root``."""
    return history.read(spark, f"{root}/loads")


def read_clean_prices(spark: SparkSession, root: str) -> DataFrame:
    """The clean price table of the last complete load."""
    newest = price_load_reports(spark, root).orderBy(F.desc("loaded_at")).first()["path"]
    columns = ("dataColeta date, produtoIdentificador string, lojaDescricao string, precoTratado double, "
               "arquivoOrigem string")
    return spark.read.schema(columns).parquet(f"{newest}/clean").select(*T.StructType.fromDDL(columns).names)


# Current prices.

# Batch number of files without a date, after all dated ones.
UNDATED = 2_000_000_000


def upsert_current_prices(spark: SparkSession, observations: DataFrame, state: str,
                          batch_days: int = 7) -> DataFrame:
    """Merge new and changed files into the current-price table, in file-date order.

    Files are taken in batches of ``batch_days`` file dates; files without a valid date
    in their name come last. Each batch's result is written to a new folder, together
    with the name, row count and checksum of its files, and only then recorded. A restart
    resumes after the last recorded batch. A file that arrives late is merged whatever its
    date, and one that has gained rows is merged again: merging a row twice changes nothing
    (the merge keeps the maximum).
    """
    columns = ["produtoIdentificador", "lojaDescricao", "dataColeta", "precoTratado",
               "arquivoOrigem"]
    done = history.read_if_written(spark, f"{state}/_done")
    recorded = done.orderBy("version").collect() if done else []
    version = recorded[-1]["version"] if recorded else 0
    current = (spark.read.parquet(recorded[-1]["path"]) if recorded else
               spark.createDataFrame([], observations.select(*columns).schema))
    checksum = F.sum(F.xxhash64(*columns).cast("decimal(20,0)")).cast("string")
    files = observations.groupBy("arquivoOrigem").agg(F.count("*").alias("rows"), checksum.alias("checksum"))
    if recorded:
        known = spark.read.parquet(*[batch["files"] for batch in recorded])
        files = files.join(known, files.columns, "left_anti")
    file_date = F.regexp_extract(F.col("arquivoOrigem"), r"(\d{4}-\d{2}-\d{2})", 1).try_cast("date")
    window = F.coalesce(F.floor(F.unix_date(file_date) / batch_days), F.lit(UNDATED)).cast("int")
    # Written once by batch, so that every merge reads only its own part.
    split = f"{state}/new-{uuid.uuid4().hex}"
    files.withColumn("_batch", window).write.partitionBy("_batch").parquet(f"{split}/files")
    files = spark.read.schema(files.withColumn("_batch", window).schema).parquet(f"{split}/files")
    fresh = join_null_safe(observations.select(*columns), files.select("arquivoOrigem", "_batch"),
                           ["arquivoOrigem"]).where("_batch IS NOT NULL")
    fresh.write.partitionBy("_batch").parquet(f"{split}/rows")
    fresh = spark.read.schema(fresh.schema).parquet(f"{split}/rows")
    for row in files.select("_batch").distinct().orderBy("_batch").collect():
        version += 1
        path = f"{state}/v={version:06d}-{uuid.uuid4().hex}"
        in_batch = F.col("_batch") == row["_batch"]
        merge_current(current, fresh.where(in_batch)).write.mode("errorifexists").parquet(f"{path}/prices")
        files.where(in_batch).drop("_batch").write.parquet(f"{path}/files")
        spark.createDataFrame([(version, f"{path}/prices", f"{path}/files")],
                              "version int, path string, files string") \
            .write.mode("append").parquet(f"{state}/_done")
        current = spark.read.parquet(f"{path}/prices")
    return current.select(*columns)
