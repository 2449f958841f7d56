"""Headered CSV in and out.

The options keep text exact: quotes are doubled (RFC 4180), surrounding white
space is kept, and NULL is written and read as an explicit marker so that a
NULL and an empty string stay different. A one-column CSV would otherwise write
a NULL row as a blank line, which readers skip.

Schema inference is a full pass over the data, so a job that needs the inferred
schema infers it once and reads with it afterwards.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Marker for NULL fields in files this package writes.
NULL_MARKER = "\\N"


def csv_options(null_value: str = NULL_MARKER, line_breaks: bool = True) -> dict[str, str]:
    return {
        "header": "true",
        "escape": '"',
        "ignoreLeadingWhiteSpace": "false",
        "ignoreTrailingWhiteSpace": "false",
        "nullValue": null_value,
        "multiLine": str(line_breaks).lower(),
    }


def read_csv(spark: SparkSession, path: str, schema: T.StructType | None = None,
             null_value: str = NULL_MARKER, line_breaks: bool = True) -> DataFrame:
    """Read headered CSV with a declared schema, or infer types when none is given.

    Values may hold line breaks, so each file is read by one task. Where none do, pass
    ``line_breaks=False``: large files are then split over many tasks.
    """
    reader = spark.read.options(**csv_options(null_value, line_breaks))
    if schema is None:
        reader = reader.option("inferSchema", "true")
    else:
        reader = reader.schema(schema)
    return _text_columns(reader.csv(path), r"^\\(\\+N)$", "$1") if null_value == NULL_MARKER else reader.csv(path)


def _text_columns(df: DataFrame, pattern: str, replacement: str) -> DataFrame:
    """Rewrite matching values of all text columns."""
    texts = [f.name for f in df.schema.fields if isinstance(f.dataType, T.StringType)]
    return df.withColumns({n: F.regexp_replace(F.col(f"`{n}`"), pattern, replacement) for n in texts})


def infer_schema(spark: SparkSession, path: str, null_value: str = NULL_MARKER,
                 line_breaks: bool = True) -> T.StructType:
    """The schema that inference finds (one distributed pass over the files)."""
    return read_csv(spark, path, None, null_value, line_breaks).schema


def schema_report(spark: SparkSession, schema: T.StructType) -> DataFrame:
    """One row per column: ``position, name, type, nullable``."""
    rows = [(i + 1, f.name, f.dataType.simpleString(), True) for i, f in enumerate(schema.fields)]
    return spark.createDataFrame(rows, "position int, name string, type string, nullable boolean")


def write_csv(df: DataFrame, path: str, mode: str = "overwrite",
              null_value: str = NULL_MARKER, files: int | None = None) -> None:
    """Write headered CSV; ``overwrite`` replaces the folder's content.

    Text that looks like the NULL marker gets one more backslash, which reading removes.
    """
    if null_value == NULL_MARKER:
        df = _text_columns(df, r"^(\\+N)$", r"\\$1")
    out = df.coalesce(files) if files else df
    out.write.mode(mode).options(**csv_options(null_value)).csv(path)


def project(df: DataFrame, columns: list[str]) -> DataFrame:
    """Keep only the named columns, in the given order."""
    return df.select(*[F.col(c) for c in columns])
