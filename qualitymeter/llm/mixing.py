"""Mixing sources to target weights by repeating or thinning their documents.

Every source gets a target number of words from its weight. Its repetition rate
is target / size, and each document appears floor(rate) times plus one more time
with the fraction as probability. The draw is a hash of a seed and the document's
key, so reruns and retried tasks take the same copies.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from qualitymeter.llm.worktables import stored, unused
from qualitymeter.tables import read_table

WORD = r"[^\x20\x09-\x0D]+"
# Seeds that each source can choose from.
DRAWS = 32


def word_count(text: Column) -> Column:
    """Runs of characters other than ASCII white space; 0 for NULL."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def cyclic_weights(sources: DataFrame, source: str, weights: Sequence[float]) -> DataFrame:
    """Give the sources, in code-point order with NULL last, the weights in turn.

    ``sources`` has one row per source, so the single ordered window is small.
    """
    turn = F.row_number().over(Window.orderBy(F.col(source).asc_nulls_last())) - 1
    table = F.array(*(F.lit(float(w)) for w in weights))
    return sources.withColumn("weight", F.get(table, (turn % len(weights)).cast("int")))


def source_targets(sources: DataFrame, source: str, max_repeats: float) -> DataFrame:
    """Share the total size by weight, no source above ``max_repeats`` times its size.

    ``sources`` has one row per source: its key, ``source_size`` and ``weight``.
    What a capped source cannot take goes to the others by weight. The result
    adds ``target``. Filling sources in order of cap / weight finds the common
    level (words per unit of weight) in one pass: a source is capped when the
    level reached without it would exceed its cap. Sources without words or
    without weight get target 0.
    """
    cap = F.col("source_size") * F.lit(float(max_repeats))
    everything = Window.partitionBy()
    filling = Window.orderBy(F.try_divide(cap, F.col("weight")).asc_nulls_last(),
                             F.col(source).asc_nulls_last())
    before = filling.rowsBetween(Window.unboundedPreceding, -1)
    onward = filling.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    levels = sources.select(
        "*", cap.alias("cap"),
        F.try_divide(F.sum("source_size").over(everything)
                     - F.coalesce(F.sum(cap).over(before), F.lit(0.0)),
                     F.sum("weight").over(onward)).alias("level"))
    open_level = F.max(F.when(F.col("cap") > F.col("level") * F.col("weight"), F.col("level")))
    level = F.coalesce(open_level.over(everything), F.lit(float("inf")))
    return levels.withColumn("level", level).select(
        *sources.columns,
        F.when(F.col("weight") > 0, F.least("cap", F.col("level") * F.col("weight")))
         .otherwise(0.0).alias("target"))


def source_rates(docs: DataFrame, weights: Sequence[float], *, key: str, source: str,
                 max_repeats: float, seed: int) -> DataFrame:
    """``_source``, ``source_size``, ``target``, ``rate`` and ``draw`` of every source.

    ``docs`` has the key, the source and the ``size`` of every document. Chance alone can
    take a small source, or one with a few very long documents, far from its target. So
    each source weighs ``DRAWS`` seeds in one pass and uses the one that comes nearest.
    The table is written, so Spark knows how small it is when documents are joined to it.
    """
    totals = docs.groupBy(source).agg(F.sum("size").alias("source_size"))
    targets = source_targets(cyclic_weights(totals, source, weights), source, max_repeats)
    rates = stored(targets.select(
        F.col(source).alias("_source"), "source_size", "target",
        F.coalesce(F.try_divide("target", "source_size"), F.lit(0.0)).alias("rate")), "source-rates")
    taken = (F.sum(F.col("size") * copies_at(F.col("rate"), F.col(key), F.lit(seed + i))) for i in range(DRAWS))
    drawn = (docs.join(rates, F.col(source).eqNullSafe(F.col("_source")))
             .groupBy(*rates.columns).agg(F.array(*taken).alias("taken")))
    missed = F.transform("taken", lambda words: F.abs(words - F.col("target")))
    nearest = F.array_position(missed, F.array_min(missed)) - 1 + seed
    return stored(drawn.select(*rates.columns, nearest.cast("int").alias("draw")), "source-draws")


def copies_at(rate: Column, key: Column, seed: Column) -> Column:
    """floor(rate) copies and one more with the fraction as chance, drawn by the key's hash."""
    draw = F.shiftrightunsigned(F.xxhash64(seed, key), 11) / F.lit(float(1 << 53))
    return (F.floor(rate) + (draw < rate - F.floor(rate)).cast("int")).cast("int")


def planned_copies(docs: DataFrame, weights: Sequence[float], *, key: str = "doc_id",
                   text: str = "text", source: str = "source", max_repeats: float = 3.0,
                   seed: int = 17) -> DataFrame:
    """How often the mix takes each document.

    Returns the key, the source, ``size`` (words), ``source_size``, ``target``
    (its source's) and ``copies``, one row per input row. A NULL or empty text has
    size 0; NULL is a source of its own. Equal keys get equal draws, and so do rows
    without a key. An empty table gives an empty result.
    """
    sizes = stored(docs.select(F.col(key), F.col(source), word_count(F.col(text)).alias("size")),
                   "document-sizes")
    rates = source_rates(sizes, weights, key=key, source=source, max_repeats=max_repeats, seed=seed)
    return (sizes.join(rates, F.col(source).eqNullSafe(F.col("_source")))
            .select(key, source, "size", "source_size", "target",
                    copies_at(F.col("rate"), F.col(key), F.col("draw")).alias("copies")))


def mix_sources(docs: DataFrame, weights: Sequence[float], *, key: str = "doc_id",
                text: str = "text", source: str = "source", max_repeats: float = 3.0,
                seed: int = 17) -> DataFrame:
    """The mixed corpus: every row repeated as ``planned_copies`` says, with its own columns.

    Rows drawn zero times are absent; extra columns stay as they are.
    """
    sizes = stored(docs.select(F.col(key), F.col(source), word_count(F.col(text)).alias("size")),
                   "document-sizes")
    rates = source_rates(sizes, weights, key=key, source=source, max_repeats=max_repeats, seed=seed)
    name, rate, draw = (unused(docs, n) for n in ("_source", "_rate", "_draw"))
    copies = copies_at(F.col(rate), F.col(key), F.col(draw))
    return (docs.join(rates.select(F.col("_source").alias(name), F.col("rate").alias(rate), F.col("draw").alias(draw)),
                      F.col(source).eqNullSafe(F.col(name)))
            .withColumn(unused(docs, "_copy"), F.explode(F.array_repeat(F.lit(1), copies)))
            .select(*docs.columns))


def source_mix_from(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The words each document gives to a mix of all sources weighted 5, 2, 1 in turn."""
    plan = planned_copies(read_table(spark, tables_dir, "documents"), (5, 2, 1))
    return plan.select("doc_id", "size", "source_size", "target",
                       (F.col("copies") * F.col("size")).alias("taken"), "copies")
