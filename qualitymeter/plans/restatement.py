"""A clean price table that follows its collection files, late ones included.

A load is all rows whose file carries one date. The table lies under one folder:
``clean/run=<id>/dataColeta=<day>`` holds days as some run left them, ``report/run=<id>``
what its loads changed, and ``runs`` one record per finished run. A day's newest folder
counts, so days that a load does not change keep their files, and a run that stops
before its record is as if it had never begun.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, Row, SparkSession, Window
from pyspark.sql import functions as F

from qualitymeter.operators.pricehistory import REASON, one_price_per_key, with_reasons
from qualitymeter.operators.pricequality import DATE, PRICE, PRICE_KEY, PRODUCT, STORE
from qualitymeter.operators.prices import FILE
from qualitymeter.plans.jobs import FILES_PER_DAY
from qualitymeter.session import reusable
from qualitymeter.sources import history

LOAD = "fileDate"
_CLEAN = f"{DATE} date, {PRODUCT} string, {STORE} string, {PRICE} double, {FILE} string"
_REPORT = f"{LOAD} date, {DATE} date, daysLate int, added bigint, changed bigint"
_RUN = ("place int, id string, from_start boolean, "
        "loads array<struct<fileDate: date, rows: bigint, checksum: string>>, days array<date>")


def file_date(file: str) -> Column:
    """The first part of a path between two slashes that is a calendar date; NULL if none is."""
    parts = F.regexp_extract_all(file, F.lit(r"/(\d{4}-\d{2}-\d{2})(?=/)"))
    return F.get(F.filter(F.transform(parts, lambda part: part.try_cast("date")), lambda day: day.isNotNull()), F.lit(0))


def _runs(spark: SparkSession, root: str) -> list[Row]:
    """The finished runs that make up the table, in order: the last one from the start and those after it."""
    recorded = history.read_if_written(spark, f"{root}/runs")
    runs = recorded.orderBy("place").collect() if recorded else []
    start = max((i for i, run in enumerate(runs) if run["from_start"]), default=0)
    return runs[start:]


def _clean_of(spark: SparkSession, root: str, runs: list[Row]) -> DataFrame:
    newest = {day: run["id"] for run in runs for day in run["days"]}
    if not newest:
        return spark.createDataFrame([], _CLEAN)
    folders = [f"{root}/clean/run={run}/{DATE}={day}" for day, run in newest.items()]
    return (spark.read.schema(f"{_CLEAN}, run string").option("basePath", f"{root}/clean").parquet(*folders)
            .select(*PRICE_KEY, PRICE, FILE))


def read_clean_prices(spark: SparkSession, root: str) -> DataFrame:
    """The clean price table after the last finished run."""
    return _clean_of(spark, root, _runs(spark, root))


def read_restatements(spark: SparkSession, root: str) -> DataFrame:
    """Prices that each load added to and changed on each day, for all loads applied so far."""
    folders = [f"{root}/report/run={run['id']}" for run in _runs(spark, root)]
    return spark.read.schema(_REPORT).parquet(*folders) if folders else spark.createDataFrame([], _REPORT)


def apply_price_loads(prices: DataFrame, root: str) -> DataFrame:
    """Bring the clean table under ``root`` up to date with all loads in ``prices``; return the report.

    Loads that were applied before are skipped, and may be missing from ``prices``. New ones
    apply together, with the same table and report as one by one. If a load has gained rows
    or comes before the last one applied, the table is built anew from all loads, which must
    then be there. Rows of files without a date are left out.
    """
    spark = prices.sparkSession
    dated = prices.withColumn(LOAD, file_date(FILE)).where(F.col(LOAD).isNotNull())
    checksum = F.sum(F.xxhash64(*PRICE_KEY, PRICE, FILE).cast("decimal(20,0)")).cast("string").alias("checksum")
    # One row per calendar day, so this stays small.
    loads = {row[LOAD]: row for row in dated.groupBy(LOAD).agg(F.count("*").alias("rows"), checksum).collect()}
    runs = _runs(spark, root)
    known = {load[LOAD]: load for run in runs for load in run["loads"]}
    fresh = sorted(loads.keys() - known.keys())
    place = runs[-1]["place"] + 1 if runs else 0
    if known and (any(known.get(day, load) != load for day, load in loads.items()) or (fresh and fresh[0] < max(known))):
        if missing := known.keys() - loads.keys():
            raise ValueError(f"earlier loads changed, but rows of {len(missing)} loads are gone, such as {min(missing)}")
        runs, fresh = [], sorted(loads)
    if not fresh:
        return read_restatements(spark, root)

    usable = with_reasons(dated.where(F.col(LOAD).isin(fresh))).where(F.col(REASON).isNull())
    arrived = reusable(one_price_per_key(usable, LOAD))
    touched = [row[0] for row in arrived.select(DATE).distinct().collect()]
    before = _clean_of(spark, root, runs).where(F.col(DATE).isin(touched)).withColumn(LOAD, F.lit(None).cast("date"))
    # The price held after each load is the greatest so far; what the table held before comes first.
    by_load = Window.partitionBy(*PRICE_KEY).orderBy(F.asc_nulls_first(LOAD))
    price = F.struct(FILE, PRICE)
    steps = reusable(arrived.unionByName(before).select(
        *PRICE_KEY, LOAD, F.max(price).over(by_load.rowsBetween(Window.unboundedPreceding, -1)).alias("prior"),
        F.max(price).over(by_load.rowsBetween(Window.unboundedPreceding, 0)).alias("held"),
        F.lead(F.lit(True)).over(by_load).isNull().alias("last")))
    changes = steps.where(F.col(LOAD).isNotNull() & ~F.col("prior").eqNullSafe(F.col("held")))

    run = uuid.uuid4().hex
    (changes.groupBy(LOAD, DATE)
     .agg(F.count_if(F.col("prior").isNull()).alias("added"), F.count_if(F.col("prior")[PRICE] != F.col("held")[PRICE]).alias("changed"))
     .where("added + changed > 0")
     .select(LOAD, DATE, F.datediff(LOAD, DATE).alias("daysLate"), "added", "changed")
     .write.parquet(f"{root}/report/run={run}"))
    days = sorted(row[0] for row in changes.select(DATE).distinct().collect())
    (steps.where(F.col("last") & F.col(DATE).isin(days)).select(*PRICE_KEY, f"held.{PRICE}", f"held.{FILE}")
     .repartition(DATE, F.pmod(F.xxhash64(PRODUCT), F.lit(FILES_PER_DAY)))
     .write.partitionBy(DATE).parquet(f"{root}/clean/run={run}"))
    record = (place, run, not runs, [tuple(loads[day]) for day in fresh], days)
    spark.createDataFrame([record], _RUN).coalesce(1).write.mode("append").parquet(f"{root}/runs")
    return read_restatements(spark, root)
