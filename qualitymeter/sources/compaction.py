"""Merging the small files of a Parquet history without a moment in which rows are missing.

Appended runs leave their files in the history folder. A merge writes new files beside them,
checks that they hold the same rows, and then records in one small file which files were
added and which they replace. Readers go by these records: a history consists of all files
that are not replaced. So a stop at any moment leaves either the old files or the new ones.

Replaced files stay until the caller removes them; ``replaced_files`` lists them.
"""

from __future__ import annotations

import math
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

TARGET_BYTES = 128 << 20
# Folders whose names begin with an underscore are skipped when Spark reads the history.
MERGED = "_merged"


def _listed(spark: SparkSession, folder: str) -> dict[str, int]:
    """Data files directly below a folder and their sizes; contents are not read."""
    files = spark.read.format("binaryFile").option("pathGlobFilter", "*.parquet").load(folder)
    return {row["path"]: row["length"] for row in files.select("path", "length").collect()}


def _records(spark: SparkSession, path: str) -> tuple[set[str], set[str]]:
    """All files that merges added, and all that they replaced."""
    try:
        rows = spark.read.parquet(f"{path}/{MERGED}/records").collect()
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return set(), set()
    return ({row["file"] for row in rows if row["added"]}, {row["file"] for row in rows if not row["added"]})


def current_files(spark: SparkSession, path: str) -> dict[str, int]:
    """The files that make up a history now, with their sizes."""
    added, replaced = _records(spark, path)
    files = _listed(spark, path)
    for folder in {file.rsplit("/", 1)[0] for file in added - replaced}:
        files |= _listed(spark, folder)
    return {file: size for file, size in files.items() if file not in replaced}


def replaced_files(spark: SparkSession, path: str) -> list[str]:
    """Files that are still there but no longer part of the history."""
    return sorted(_records(spark, path)[1] & (_listed(spark, path).keys() | _merged_files(spark, path)))


def _merged_files(spark: SparkSession, path: str) -> set[str]:
    folders = {file.rsplit("/", 1)[0] for file in _records(spark, path)[0]}
    return set().union(*[_listed(spark, folder) for folder in folders])


def read_compacted(spark: SparkSession, path: str) -> DataFrame:
    """Every row of a history once, also while files are merged or after a stopped merge."""
    return spark.read.parquet(*sorted(current_files(spark, path)))


def _digest(df: DataFrame) -> tuple:
    """Number of rows and two sums of row hashes: equal for equal rows in any order."""
    sums = [F.sum(F.xxhash64(F.lit(seed), *[F.col(f"`{c}`") for c in df.columns]).cast("decimal(20,0)")) for seed in (1, 2)]
    return tuple(df.agg(F.count("*"), *sums).first())


def compact(spark: SparkSession, path: str, target_bytes: int = TARGET_BYTES) -> int:
    """Merge the history's files below half of ``target_bytes`` into files of about that size.

    Returns how many files were replaced. Runs may be appended meanwhile; only one merge at a
    time may run over a history. Files of a merge that stopped early are never read.
    """
    small = {file: size for file, size in current_files(spark, path).items() if 2 * size < target_bytes}
    count = math.ceil(sum(small.values()) / target_bytes)
    if len(small) <= count or len(small) < 2:
        return 0
    folder = f"{path}/{MERGED}/{uuid.uuid4().hex}"
    old = spark.read.parquet(*sorted(small))
    old.repartition(count).write.parquet(folder)
    merged = spark.read.schema(old.schema).parquet(folder)
    if _digest(old) != _digest(merged):
        raise RuntimeError(f"the merged files in {folder} do not hold the rows of the history; nothing was changed")
    rows = [(file, True) for file in _listed(spark, folder)] + [(file, False) for file in small]
    # One file, which appears under its name when it is complete.
    spark.createDataFrame(rows, "file string, added boolean").coalesce(1).write.mode("append").parquet(
        f"{path}/{MERGED}/records")
    return len(small)
