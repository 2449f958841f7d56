"""Values of earlier rows in a series, without a window over the whole series.

A window per series puts it in one task; when one series holds a large share of the
rows, that task does all the work. Here a series is cut into pieces at fixed steps of
its order, such as days:

1. A window over each piece finds the earlier row inside it.
2. The last row of every piece is kept, and a window over those few rows tells each
   piece what came before it.
3. Rows that found nothing inside their piece take that value.

``piece`` must never fall while the first order column rises. The order columns must
order the rows of a series strictly, since ties would make "previous" ambiguous.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from qualitymeter.functions.columns import ratio
from qualitymeter.functions.joins import join_null_safe


def _with_earlier_pieces(rows: DataFrame, keys: list[str], order: list[str],
                         state: Column) -> DataFrame:
    """``rows`` plus ``_before``: the last known ``state`` at the end of an earlier piece."""
    ends = (rows.groupBy(*keys, "_piece")
            .agg(F.max_by(state, F.struct(*order)).alias("_end")))
    earlier = (Window.partitionBy(*keys).orderBy("_piece")
               .rowsBetween(Window.unboundedPreceding, -1))
    before = ends.select(*keys, "_piece",
                         F.last("_end", ignorenulls=True).over(earlier).alias("_before"))
    return join_null_safe(rows, before, [*keys, "_piece"])


def _named(df: DataFrame, found: DataFrame, values: list[str], prefix: str) -> DataFrame:
    value = F.coalesce("_here", "_before")
    return found.select(*df.columns, *[value[v].alias(prefix + v) for v in values])


def with_previous(df: DataFrame, keys: list[str], order: list[str], piece: Column,
                  values: list[str], prefix: str = "previous_") -> DataFrame:
    """``df`` plus ``<prefix><v>`` for each value column ``v``: the value of the
    preceding row of the same ``keys`` in ``order``, NULL for a series' first row.
    """
    inside = Window.partitionBy(*keys, "_piece").orderBy(*order)
    rows = (df.withColumn("_piece", piece)
            .withColumn("_here", F.lag(F.struct(*values)).over(inside)))
    return _named(df, _with_earlier_pieces(rows, keys, order, F.struct(*values)), values, prefix)


def with_last_marked(df: DataFrame, keys: list[str], order: list[str], piece: Column, mark: str,
                     values: list[str], prefix: str = "last_") -> DataFrame:
    """``df`` plus ``<prefix><v>``: ``v`` of the latest row at or before each row,
    in the same series, whose boolean column ``mark`` is true (NULL if none).
    """
    upto = (Window.partitionBy(*keys, "_piece").orderBy(*order)
            .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    marked = F.when(F.col(mark), F.struct(*values))
    rows = (df.withColumn("_piece", piece)
            .withColumn("_here", F.last(marked, ignorenulls=True).over(upto)))
    return _named(df, _with_earlier_pieces(rows, keys, order, F.col("_here")), values, prefix)


def with_earlier_spread(df: DataFrame, keys: list[str], order: list[str], piece: Column,
                        value: str) -> DataFrame:
    """``df`` plus ``basis``, ``expected`` and ``spread``: count, mean and sample standard
    deviation of ``value`` over all earlier rows of the series. NULL values do not count.

    What is summed is the distance from the series' first value. So equal values have a
    spread of exactly 0, and large ones that lie close together keep their digits.
    """
    at = [*keys, "_piece"]
    rows = df.withColumn("_piece", piece)
    known = F.when(F.col(value).isNotNull(), F.struct(*order))
    upto = Window.partitionBy(*keys).orderBy("_piece")
    starts = (rows.groupBy(*at).agg(F.min_by(value, known).alias("_start"))
              .select(*at, F.first("_start", ignorenulls=True).over(upto).alias("_start")))
    away = F.col(value) - F.col("_start")
    parts = {"_count": F.when(away.isNotNull(), F.lit(1)), "_away": away, "_square": away * away}
    rows = join_null_safe(rows, starts, at).withColumns(parts)

    inside = Window.partitionBy(*at).orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    pieces = upto.rowsBetween(Window.unboundedPreceding, -1)
    before = (rows.groupBy(*at).agg(*[F.sum(p).alias(p) for p in parts])
              .select(*at, *[F.sum(p).over(pieces).alias(f"_before{p}") for p in parts]))
    here = rows.withColumns({f"_here{p}": F.sum(p).over(inside) for p in parts})
    count, total, squares = (F.coalesce(f"_here{p}", F.lit(0)) + F.coalesce(f"_before{p}", F.lit(0))
                             for p in parts)
    variance = ratio(squares - total * ratio(total, count), count - 1)
    return join_null_safe(here, before, at).select(
        *df.columns, count.alias("basis"), (F.col("_start") + ratio(total, count)).alias("expected"),
        F.sqrt(F.greatest(variance, F.lit(0.0))).alias("spread"))
