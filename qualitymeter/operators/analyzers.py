"""Data-quality analyzers: named statistics over a table, a column or a column list.

An analyzer is a small immutable spec. ``run_analysis`` evaluates a list of them
as one run over a single scan: the scalar analyzers and every distinct key set
of the grouping analyzers form one ``GROUPING SETS`` aggregation (the empty set
carries the scalar metrics), whose partial aggregation combines hot keys
map-side before its one shuffle. A final global aggregation over the key-group
sizes, told apart by ``grouping_id()``, yields one row per analyzer:
``entity, instance, name, value``.

Rules: ``N`` is the row count; a ratio with a zero denominator is NULL; values
compare exactly (empty strings and NaN are values, no trimming); NaN is the
largest double, as in Spark's ordering.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from qualitymeter.functions.columns import ratio


@dataclass(frozen=True)
class Size:
    """N, the number of rows."""
    entity = "Dataset"
    name = "Size"
    empty_value = 0.0

    @property
    def instance(self) -> str:
        return "*"

    def aggregate(self) -> Column:
        return F.count(F.lit(1)).cast("double")


@dataclass(frozen=True)
class Completeness:
    """Share of rows where the column is not NULL."""
    column: str
    entity = "Column"
    name = "Completeness"

    @property
    def instance(self) -> str:
        return self.column

    def aggregate(self) -> Column:
        return ratio(F.count(F.col(self.column)), F.count(F.lit(1)))


@dataclass(frozen=True)
class Compliance:
    """Share of rows where a SQL predicate is true; NULL does not comply."""
    label: str
    predicate: str
    entity = "Column"
    name = "Compliance"

    @property
    def instance(self) -> str:
        return self.label

    def aggregate(self) -> Column:
        return ratio(F.count_if(F.coalesce(F.expr(self.predicate), F.lit(False))),
                     F.count(F.lit(1)))


@dataclass(frozen=True)
class Maximum:
    """Largest non-NULL value of a numeric column; any NaN gives NaN."""
    column: str
    entity = "Column"
    name = "Maximum"

    @property
    def instance(self) -> str:
        return self.column

    def aggregate(self) -> Column:
        return F.max(F.col(self.column)).cast("double")


@dataclass(frozen=True)
class _Grouping:
    """Base for analyzers over the table of key-group sizes.

    Groups are formed over ``columns`` with NULL matching NULL; rows whose key
    columns are all NULL are left out.
    """
    columns: tuple[str, ...]

    @property
    def entity(self) -> str:
        return "Column" if len(self.columns) == 1 else "Mutlicolumn"

    @property
    def instance(self) -> str:
        return ",".join(self.columns)

    def over_groups(self, size: Column, member: Column) -> Column:
        """Aggregate over the groups where ``member`` holds, of sizes ``size``."""
        raise NotImplementedError


@dataclass(frozen=True)
class Distinctness(_Grouping):
    """Distinct key values / rows with a key value."""
    name = "Distinctness"

    def over_groups(self, size: Column, member: Column) -> Column:
        return ratio(F.count_if(member), F.sum(F.when(member, size)))


@dataclass(frozen=True)
class Uniqueness(_Grouping):
    """Rows whose key value occurs exactly once / rows with a key value."""
    name = "Uniqueness"

    def over_groups(self, size: Column, member: Column) -> Column:
        return ratio(F.count_if(member & (size == 1)), F.sum(F.when(member, size)))


def distinctness(*columns: str) -> Distinctness:
    return Distinctness(tuple(columns))


def uniqueness(*columns: str) -> Uniqueness:
    return Uniqueness(tuple(columns))


def _rows(pairs: list[tuple[object, Column]]) -> Column:
    """An array of (entity, instance, name, value) structs for ``inline``."""
    return F.array(*[
        F.struct(F.lit(a.entity).alias("entity"), F.lit(a.instance).alias("instance"),
                 F.lit(a.name).alias("name"), value.cast("double").alias("value"))
        for a, value in pairs])


def run_analysis(df: DataFrame, analyzers: list) -> DataFrame:
    """Evaluate analyzers as one run over one scan; one row per distinct analyzer.

    Repeated analyzers are evaluated once. Without grouping analyzers this is
    a single global aggregation; otherwise one grouping-sets aggregation whose
    empty set carries the scalar metrics, followed by a global aggregation of
    the key groups.
    """
    unique = list(dict.fromkeys(analyzers))
    scalar = [a for a in unique if not isinstance(a, _Grouping)]
    grouping = [a for a in unique if isinstance(a, _Grouping)]
    scalar_aggs = [a.aggregate().alias(f"m{i}") for i, a in enumerate(scalar)]
    if not grouping:
        one = df.agg(*scalar_aggs)
        return one.select(F.inline(_rows([(a, F.col(f"m{i}")) for i, a in enumerate(scalar)])))

    key_sets = list(dict.fromkeys(a.columns for a in grouping))
    columns = list(dict.fromkeys(c for ks in key_sets for c in ks))

    def gid(key_set: tuple[str, ...]) -> int:
        # grouping_id(): one bit per column, most significant first, set when
        # the column is not part of the grouping set.
        return sum(1 << (len(columns) - 1 - i) for i, c in enumerate(columns)
                   if c not in key_set)

    groups = (df.groupingSets([[], *[list(ks) for ks in key_sets]], *columns)
              .agg(F.grouping_id().alias("_gid"), F.count(F.lit(1)).alias("_size"),
                   *scalar_aggs))
    scalar_row = F.col("_gid") == gid(())
    finals = []
    for i, a in enumerate(scalar):
        value = F.max(F.when(scalar_row, F.col(f"m{i}")))
        empty = getattr(a, "empty_value", None)
        finals.append((a, value if empty is None else F.coalesce(value, F.lit(empty))))
    for a in grouping:
        any_key = F.lit(False)
        for c in a.columns:
            any_key = any_key | F.col(c).isNotNull()
        member = (F.col("_gid") == gid(a.columns)) & any_key
        finals.append((a, a.over_groups(F.col("_size"), member)))
    one = groups.agg(*[value.alias(f"v{i}") for i, (_, value) in enumerate(finals)])
    return one.select(F.inline(_rows([(a, F.col(f"v{i}")) for i, (a, _) in enumerate(finals)])))


def metric_value(metrics: DataFrame, analyzer) -> Column:
    """Aggregate expression picking one analyzer's value out of a metrics table."""
    hit = ((F.col("entity") == analyzer.entity) & (F.col("instance") == analyzer.instance)
           & (F.col("name") == analyzer.name))
    return F.max(F.when(hit, F.col("value")))
