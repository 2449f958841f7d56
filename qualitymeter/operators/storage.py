"""Object-store housekeeping as table operations over a listing.

A listing has one row per object: ``object_uri, side ('store' or 'staging'),
bucket, object_key, size_bytes, modified_at, etag``. Planning (which objects to
delete or copy) is a DataFrame query; applying a plan is a separate step that
runs per partition on the executors, confined to objects the plan names.
Prefixes match byte for byte and case-sensitively.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable, Iterable
from urllib.parse import urlparse

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from qualitymeter.operators.stamps import _ts
from qualitymeter.tables import read_table

LISTING = "object_listing"
SNAPSHOT = dt.datetime(2026, 12, 1, tzinfo=dt.timezone.utc)


def listing_from_folder(spark: SparkSession, root: str, bucket: str, side: str = "store",
                        content_hash: bool = False) -> DataFrame:
    """A listing of the data files under ``root``, treated as one bucket.

    Uses Spark's ``binaryFile`` source; without ``content_hash`` the file
    contents are never read (only path, length and modification time). With
    it, ``etag`` is the SHA-256 of the content, computed on the executors.
    Like every Spark file source it skips names starting with ``_`` or ``.``.
    """
    files = (spark.read.format("binaryFile").option("recursiveFileLookup", "true")
             .load(root))
    # Spark spells paths its own way (file:/x for file:///x), so match on the
    # path part of the root only, at its first occurrence.
    base = (urlparse(root).path or root).rstrip("/") + "/"
    start = F.locate(base, F.col("path")) + F.lit(len(base))
    key = F.col("path").substr(start, F.length(F.col("path")))
    etag = F.sha2(F.col("content"), 256) if content_hash else F.lit("")
    return files.select(F.col("path").alias("object_uri"), F.lit(side).alias("side"),
                        F.lit(bucket).alias("bucket"), key.alias("object_key"),
                        F.col("length").alias("size_bytes"),
                        F.col("modificationTime").alias("modified_at"), etag.alias("etag"))


def store_objects(listing: DataFrame) -> DataFrame:
    """Store-side objects, one row per distinct object_uri.

    Listing rows with the same uri are copies of one another, so a hash
    ``distinct()`` removes them, combining copies map-side.
    """
    return listing.where(F.col("side") == "store").distinct()


def _under(targets: Iterable[tuple[str, str]]) -> Column:
    """Object lies in one of the (bucket, prefix) targets; '' is the whole bucket."""
    match = F.lit(False)
    for bucket, prefix in targets:
        cond = F.col("bucket") == bucket
        if prefix:
            cond = cond & F.col("object_key").startswith(F.lit(prefix))
        match = match | cond
    return match


def retention_plan(listing: DataFrame, targets: list[tuple[str, str]], days: int,
                   as_of: dt.datetime) -> DataFrame:
    """Objects under the targets older than ``days`` at ``as_of``; action 'delete'.

    Exactly ``days`` old is kept, and modification times in the future are kept.
    """
    # Exact elapsed time, independent of the session time zone and its DST.
    cutoff = _ts(as_of - dt.timedelta(days=days))
    return (store_objects(listing)
            .where(_under(targets) & (F.col("modified_at") < cutoff))
            .select("object_uri", "bucket", "object_key", F.lit("delete").alias("action")))


def purge_plan(listing: DataFrame, targets: list[tuple[str, str]]) -> DataFrame:
    """Every store object under the targets; action 'delete'."""
    return (store_objects(listing).where(_under(targets))
            .select("object_uri", "bucket", "object_key", F.lit("delete").alias("action")))


def mirror_plan(listing: DataFrame) -> DataFrame:
    """Staged files missing from the store ('create') or different there ('replace').

    Store objects without a staged file are left alone and not listed.
    """
    key = ["bucket", "object_key"]
    staged = (listing.where(F.col("side") == "staging")
              .select("object_uri", *key, "size_bytes", "etag").distinct())
    store = (listing.where(F.col("side") == "store")
             .select(*key, F.col("size_bytes").alias("_size"), F.col("etag").alias("_etag"),
                     F.lit(True).alias("_present"))
             .distinct())
    joined = staged.join(store, key, "left")
    action = (F.when(F.col("_present").isNull(), F.lit("create"))
              .when(~F.col("size_bytes").eqNullSafe(F.col("_size"))
                    | ~F.col("etag").eqNullSafe(F.col("_etag")), F.lit("replace")))
    return (joined.withColumn("action", action).where(F.col("action").isNotNull())
            .select("object_uri", *key, "action"))


def storage_usage_by_prefix(listing: DataFrame) -> DataFrame:
    """Objects, bytes and age range per bucket and top-level prefix."""
    slash = F.instr(F.col("object_key"), "/")
    prefix = F.when(slash > 0, F.substring(F.col("object_key"), F.lit(1), slash)).otherwise("")
    return (store_objects(listing)
            .groupBy("bucket", prefix.alias("prefix"))
            .agg(F.count(F.lit(1)).alias("objects"), F.sum("size_bytes").alias("bytes"),
                 F.min("modified_at").alias("oldest"), F.max("modified_at").alias("newest")))


def duplicate_objects(listing: DataFrame) -> DataFrame:
    """Groups of non-empty objects with the same content hash and length."""
    return (store_objects(listing).where(F.col("size_bytes") > 0)
            .groupBy("etag", "size_bytes").agg(F.count(F.lit(1)).alias("copies"))
            .where(F.col("copies") >= 2)
            .withColumn("wastedBytes", (F.col("copies") - 1) * F.col("size_bytes")))


def apply_plan(plan: DataFrame, action: Callable[[str, str, str], None]) -> int:
    """Apply a plan on the executors: ``action(object_uri, bucket, object_key)`` per row.

    The callable receives only objects the plan names. Returns the number of
    rows applied.
    """
    rows = plan.select("object_uri", "bucket", "object_key")
    applied = rows.sparkSession.sparkContext.accumulator(0)

    def run(partition):
        for row in partition:
            action(row.object_uri, row.bucket, row.object_key)
            applied.add(1)

    rows.foreachPartition(run)
    return applied.value


def listing_after_delete(listing: DataFrame, plan: DataFrame) -> DataFrame:
    """The listing once the plan's store objects are deleted; staging is untouched."""
    doomed = plan.select("object_uri").distinct().withColumn("_gone", F.lit(True))
    marked = listing.join(doomed, "object_uri", "left")
    keep = (F.col("side") != "store") | F.col("_gone").isNull()
    return marked.where(keep).drop("_gone")


def deleted_objects(before: DataFrame, after: DataFrame) -> DataFrame:
    """Store objects present before and gone after, one row per object_uri."""
    gone = store_objects(before).join(store_objects(after).select("object_uri"),
                                      "object_uri", "left_anti")
    return gone.select("object_uri", "bucket", "object_key")


def listing_after_mirror(listing: DataFrame, plan: DataFrame,
                         store_uri: Callable[[Column, Column], Column]) -> DataFrame:
    """The listing once the plan's staged files are copied to the store.

    ``store_uri(bucket, key)`` builds the store address of a copied object.
    Store objects without a staged file stay as they are.
    """
    key = ["bucket", "object_key"]
    staged = (listing.where(F.col("side") == "staging").distinct()
              .join(plan.select(*key), key))
    copies = staged.select(store_uri(F.col("bucket"), F.col("object_key")).alias("object_uri"),
                           F.lit("store").alias("side"), *key, "size_bytes", "modified_at",
                           "etag")
    replaced = plan.select(*key).withColumn("_copied", F.lit(True))
    kept = (listing.join(replaced, key, "left")
            .where((F.col("side") != "store") | F.col("_copied").isNull())
            .drop("_copied"))
    return kept.unionByName(copies)


def s3_uri(bucket: Column, key: Column) -> Column:
    return F.concat(F.lit("s3://"), bucket, F.lit("/"), key)


# Runs over a folder of input tables, with the housekeeping parameters of the
# platform: 7 days of retention under the event-log bucket and lake-pool raw/.

RETENTION_TARGETS = [("spark-events", ""), ("lake-pool", "raw/")]
PURGE_TARGETS = [("lake-pool", "output/")]
PURGED_BUCKETS = [("spark-events", ""), ("lake-pool", "")]


def retention_plan_from(spark: SparkSession, tables_dir: str) -> DataFrame:
    return retention_plan(read_table(spark, tables_dir, LISTING), RETENTION_TARGETS, 7,
                          SNAPSHOT)


def prefix_purge_plan_from(spark: SparkSession, tables_dir: str) -> DataFrame:
    return purge_plan(read_table(spark, tables_dir, LISTING), PURGE_TARGETS)


def mirror_plan_from(spark: SparkSession, tables_dir: str) -> DataFrame:
    return mirror_plan(read_table(spark, tables_dir, LISTING))


def storage_usage_by_prefix_from(spark: SparkSession, tables_dir: str) -> DataFrame:
    return storage_usage_by_prefix(read_table(spark, tables_dir, LISTING))


def duplicate_objects_from(spark: SparkSession, tables_dir: str) -> DataFrame:
    return duplicate_objects(read_table(spark, tables_dir, LISTING))


# Reference SQL (DuckDB) over table object_listing for the plans above.
_STORE_SQL = """
WITH store AS (SELECT DISTINCT ON (object_uri) * FROM object_listing WHERE side = 'store')
"""

RETENTION_PLAN_SQL = _STORE_SQL + """
SELECT object_uri, bucket, object_key, 'delete' AS action FROM store
WHERE (bucket = 'spark-events' OR (bucket = 'lake-pool' AND starts_with(object_key, 'raw/')))
  AND modified_at < TIMESTAMPTZ '2026-12-01 00:00:00+00' - INTERVAL 7 DAY
"""

PREFIX_PURGE_PLAN_SQL = _STORE_SQL + """
SELECT object_uri, bucket, object_key, 'delete' AS action FROM store
WHERE bucket = 'lake-pool' AND starts_with(object_key, 'output/')
"""

MIRROR_PLAN_SQL = """
WITH staged AS (SELECT DISTINCT ON (bucket, object_key) * FROM object_listing
                WHERE side = 'staging'),
store AS (SELECT DISTINCT ON (bucket, object_key) * FROM object_listing WHERE side = 'store')
SELECT staged.object_uri, staged.bucket, staged.object_key,
       CASE WHEN store.object_key IS NULL THEN 'create' ELSE 'replace' END AS action
FROM staged LEFT JOIN store USING (bucket, object_key)
WHERE store.object_key IS NULL OR staged.size_bytes IS DISTINCT FROM store.size_bytes
   OR staged.etag IS DISTINCT FROM store.etag
"""

STORAGE_USAGE_BY_PREFIX_SQL = _STORE_SQL + """
SELECT bucket,
       CASE WHEN strpos(object_key, '/') > 0
            THEN substr(object_key, 1, strpos(object_key, '/')) ELSE '' END AS prefix,
       CAST(count(*) AS BIGINT) AS objects, CAST(sum(size_bytes) AS BIGINT) AS bytes,
       min(modified_at) AS oldest, max(modified_at) AS newest
FROM store GROUP BY ALL
"""

DUPLICATE_OBJECTS_SQL = _STORE_SQL + """
SELECT etag, size_bytes, CAST(count(*) AS BIGINT) AS copies,
       (count(*) - 1) * size_bytes AS wastedBytes
FROM store WHERE size_bytes > 0 GROUP BY etag, size_bytes HAVING count(*) >= 2
"""

BUCKET_PURGE_SQL = _STORE_SQL + """
SELECT object_uri, bucket, object_key FROM store
WHERE bucket IN ('spark-events', 'lake-pool')
"""
