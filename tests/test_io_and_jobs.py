"""Files, histories, serving tables, housekeeping and the workload, on built rows."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from qualitymeter.operators import storage
from qualitymeter.operators.workload import count_cross_product, cross_product, range_source
from qualitymeter.plans import jobs
from qualitymeter.sources import csv as csvio

UTC = dt.timezone.utc
TEXT_SCHEMA = "id int, txt string, price double, day date"


def test_csv_round_trip_keeps_text_exact(spark, tmp_path):
    rows = [(1, "comma, and \"quote\"", 1.5, dt.date(2024, 1, 1)),
            (2, "", float("nan"), None),
            (3, None, None, dt.date(2024, 1, 2)),
            (4, "  padded  ", -0.0, dt.date(2024, 1, 3)),
            (5, "Mãe NFD and Mãe NFC " + "x" * 5000, 2.0, dt.date(2024, 1, 4)),
            (6, "line\nbreak", 3.0, None)]
    df = spark.createDataFrame(rows, TEXT_SCHEMA)
    path = str(tmp_path / "csv")
    csvio.write_csv(df, path)
    back = csvio.read_csv(spark, path, df.schema)
    assert back.exceptAll(df).count() == 0 and df.exceptAll(back).count() == 0


def test_one_column_csv_keeps_null_rows(spark, tmp_path):
    df = spark.createDataFrame([(dt.date(2024, 1, 1),), (None,), (None,)], "d date")
    path = str(tmp_path / "one")
    csvio.write_csv(df, path)
    assert csvio.read_csv(spark, path, df.schema).count() == 3
    assert csvio.read_csv(spark, path, df.schema, line_breaks=False).count() == 3


def test_large_csv_without_line_breaks_is_read_by_several_tasks(spark, tmp_path):
    path = str(tmp_path / "csv")
    csvio.write_csv(spark.range(20_000).selectExpr("id", "'a, b' AS text"), path, files=1)
    spark.conf.set("spark.sql.files.maxPartitionBytes", "64k")
    try:
        whole, split = (csvio.read_csv(spark, path, line_breaks=breaks) for breaks in (True, False))
        parts = [df.select(F.spark_partition_id()).distinct().count() for df in (whole, split)]
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert parts[0] == 1 and parts[1] > 1 and split.exceptAll(whole).isEmpty() and split.count() == 20_000


def test_extract_column_reports_schema_and_overwrites(spark, tmp_path):
    src = str(tmp_path / "src")
    prices = spark.createDataFrame([(dt.date(2024, 1, 1), "P1", 1.0), (None, "P2", 2.0)],
                                   "dataColeta date, produto string, preco double")
    prices.coalesce(1).write.option("header", "true").csv(src)
    target = str(tmp_path / "out")
    spark.createDataFrame([("stale",)], "x string").write.csv(target)
    report, back = jobs.extract_column(spark, src, target, "dataColeta")
    types = {r.name: r.type for r in report.collect()}
    assert types["dataColeta"] == "date" and types["preco"] == "double"
    assert back.columns == ["dataColeta"] and back.count() == 2


LISTING = ("object_uri string, side string, bucket string, object_key string, "
           "size_bytes bigint, modified_at timestamp, etag string")
AS_OF = dt.datetime(2026, 12, 1, tzinfo=UTC)


def _listing(spark):
    def row(side, bucket, key, days, size=10, etag="e"):
        uri = (f"s3://{bucket}/{key}" if side == "store" else f"file:///staging/{bucket}/{key}")
        return (uri, side, bucket, key, size, AS_OF - dt.timedelta(days=days), etag)
    rows = [row("store", "lake-pool", "raw/a.csv", 6), row("store", "lake-pool", "raw/b.csv", 7),
            row("store", "lake-pool", "raw/c.csv", 8), row("store", "lake-pool", "raw/c.csv", 8),
            row("store", "lake-pool", "Raw/d.csv", 30), row("store", "lake-pool", "raw/f", -2),
            row("store", "lake-pool", "output/x", 1), row("store", "lake-pool", "output2/y", 1),
            row("store", "spark-events", "eventlog/z", 9, 0),
            row("staging", "lake-pool", "output/x", 0, 10, "other"),
            row("staging", "lake-pool", "output/new", 0),
            row("staging", "lake-pool", "output2/y", 0)]
    return spark.createDataFrame(rows, LISTING)


def test_retention_only_strictly_older(spark):
    plan = storage.retention_plan(_listing(spark), storage.RETENTION_TARGETS, 7, AS_OF)
    assert sorted(r.object_key for r in plan.collect()) == ["eventlog/z", "raw/c.csv"]


def test_prefix_purge_is_byte_exact(spark, tmp_path):
    listing = _listing(spark)
    plan = storage.purge_plan(listing, storage.PURGE_TARGETS)
    deleted = jobs.apply_deletes(listing, plan, str(tmp_path / "after"))
    assert [r.object_key for r in deleted.collect()] == ["output/x"]
    after = spark.read.parquet(str(tmp_path / "after"))
    assert after.where(F.col("side") == "staging").count() == 3


def test_mirror_creates_and_replaces_only(spark, tmp_path):
    actions = {r.object_key: r.action
               for r in jobs.apply_mirror(_listing(spark), str(tmp_path / "m")).collect()}
    assert actions == {"output/x": "replace", "output/new": "create"}
    after = spark.read.parquet(str(tmp_path / "m")).where(F.col("side") == "store")
    assert after.where(F.col("object_key") == "raw/a.csv").count() == 1
    assert after.where(F.col("object_key") == "output/x").first().etag == "other"


def test_workload_counts(spark):
    assert count_cross_product(spark, 50, 60, 70).first()["count"] == 210_000
    assert count_cross_product(spark, 0, 60, 70).first()["count"] == 0
    assert cross_product(spark, 2, 3, 4).distinct().count() == 24
    assert range_source(spark, 0).count() == 0


def test_retention_over_a_real_folder(spark, tmp_path):
    import os
    root = tmp_path / "bucket"
    now = AS_OF.timestamp()
    for key, days in [("raw/a.csv", 6), ("raw/b.csv", 8), ("output/c.csv", 30)]:
        path = root / key
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_text("x")
        os.utime(path, (now - days * 86400, now - days * 86400))
    listing = storage.listing_from_folder(spark, f"file://{root}", "lake-pool",
                                          content_hash=True)
    assert {r.object_key for r in listing.collect()} == {"raw/a.csv", "raw/b.csv", "output/c.csv"}
    plan = storage.retention_plan(listing, [("lake-pool", "raw/")], 7, AS_OF)
    assert [r.object_key for r in plan.collect()] == ["raw/b.csv"]
    assert len({r.etag for r in listing.collect()}) == 1
