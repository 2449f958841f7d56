"""Joins on keys that may be NULL."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def join_null_safe(left: DataFrame, right: DataFrame, keys: list[str]) -> DataFrame:
    """``left`` with the other columns of ``right``; NULL keys match each other."""
    others = [c for c in right.columns if c not in keys]
    renamed = right.select(*[F.col(k).alias(f"_at_{k}") for k in keys], *others)
    same = [F.col(k).eqNullSafe(F.col(f"_at_{k}")) for k in keys]
    return left.join(renamed, same).drop(*[f"_at_{k}" for k in keys])
