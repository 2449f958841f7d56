"""Small column helpers. All are built-in expressions, so they stay in codegen."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def ratio(numerator: Column, denominator: Column) -> Column:
    """numerator / denominator as double; NULL when the denominator is 0 or NULL."""
    return F.try_divide(numerator.cast("double"), denominator.cast("double"))


def sum0(column: Column) -> Column:
    """Sum that yields 0 over an empty or all-NULL group."""
    return F.coalesce(F.sum(column), F.lit(0)).cast("long")


def is_non_negative(column: Column) -> Column:
    """True when the value is NULL or >= 0. NaN counts as non-negative, as in Spark."""
    return column.isNull() | (column >= 0)


def trimmed_lower(column: Column) -> Column:
    """Text with surrounding white space of any kind removed and lower-cased."""
    return F.lower(F.regexp_replace(column, r"^[\s\p{Z}]+|[\s\p{Z}]+$", ""))


def millis_to_timestamp(column: Column) -> Column:
    """Epoch milliseconds to a timestamp."""
    return F.timestamp_millis(column)


def utc_day_from_millis(column: Column) -> Column:
    """UTC calendar date of an epoch-milliseconds instant.

    Computed arithmetically so it does not depend on the session time zone.
    """
    return F.date_from_unix_date(F.floor(column / F.lit(86_400_000)).cast("int"))
