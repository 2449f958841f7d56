"""Intermediate tables shared by all executors."""

from __future__ import annotations

from pyspark.sql import DataFrame

from qualitymeter.session import work_path


def unused(df: DataFrame, name: str) -> str:
    """``name``, lengthened until no column of ``df`` has it."""
    taken = {column.lower() for column in df.columns}
    while name.lower() in taken:
        name += "_"
    return name


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once under the checkpoint folder and read it back.

    For results read several times: they are computed once, and a lost executor
    re-reads files instead of repeating the work. The files stay until the
    checkpoint folder is cleaned up.
    """
    spark = df.sparkSession
    path = work_path(spark, name)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)
