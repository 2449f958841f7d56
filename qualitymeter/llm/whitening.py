"""Whitening of embeddings: uncorrelated components of unit variance.

Entries are first rounded to a grid of whole numbers, so counts and sums are exact and do
not depend on how rows are spread. Each task then reduces its centred rows, block by block,
to one small triangular matrix with the same inner products. These matrices are reduced
again until one is left, whose singular values and directions give the components.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from qualitymeter.llm.bidiagonal import bidiagonalise, directions
from qualitymeter.llm.worktables import stored
from qualitymeter.tables import read_table

COMPONENTS = 16
# The grid: entries are counted in steps of 1 / 64, from an origin that keeps them positive.
STEPS, ORIGIN = 64, 1_000_000
# Triangular matrices are reduced in two rounds, the first in this many tasks.
REDUCERS = 32
# Components with less than this share of the largest variance are rounding noise.
FLAT = 1e-24


@dataclass(frozen=True)
class Whitening:
    """What ``fit_whitening`` learns; components are numbered by falling variance.

    ``sums`` are the exact sums of the fitted vectors, ``scaled`` the directions over the
    standard deviations, as columns. ``explained`` are shares of the whole variance.
    ``identity_error`` is the greatest difference between the covariance of the whitened
    vectors and the identity matrix.
    """
    count: int
    sums: tuple[int, ...]
    scaled: np.ndarray
    explained: tuple[float, ...]
    identity_error: float


def on_grid(vector: str, steps: int = STEPS, origin: int = ORIGIN) -> Column:
    """Each entry as a whole number of steps; NULL for vectors with an entry that is not finite."""
    finite = F.forall(vector, lambda x: F.coalesce(~F.isnan(x) & (F.abs(x) < float("inf")), F.lit(False)))
    return F.when(finite, F.transform(vector, lambda x: F.floor(x.cast("double") * steps) + origin))


def _centred(vectors: pa.Array, count: int, sums: np.ndarray) -> np.ndarray:
    rows = vectors.flatten().to_numpy(zero_copy_only=False).reshape(-1, len(sums))
    return (rows * count - sums) / count


def _one_triangle(blocks: Iterator[np.ndarray], size: int) -> Iterator[pa.RecordBatch]:
    """Reduce blocks of rows to one triangular matrix with the same inner products."""
    triangle = np.zeros((0, size))
    for block in blocks:
        triangle = np.linalg.qr(np.vstack([triangle, block]), mode="r")
    yield pa.record_batch([pa.array([triangle.ravel()], pa.list_(pa.float64()))], ["triangle"])


def _triangle(fitted: DataFrame, count: int, sums: np.ndarray) -> np.ndarray:
    size = len(sums)

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return _one_triangle((_centred(b.column(0), count, sums) for b in batches), size)

    def triangles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return _one_triangle((t.values.to_numpy().reshape(-1, size) for b in batches for t in b.column(0)), size)

    kind = "triangle array<double>"
    parts = fitted.mapInArrow(rows, kind).repartition(REDUCERS).mapInArrow(triangles, kind)
    last = np.array(parts.coalesce(1).mapInArrow(triangles, kind).first()[0]).reshape(-1, size)
    return np.vstack([last, np.zeros((size - len(last), size))])


def _covariance(fitted: DataFrame, count: int, sums: np.ndarray, scaled: np.ndarray) -> np.ndarray:
    """The covariance of the whitened vectors, summed up in the tasks."""
    def products(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((scaled.shape[1] + 1,) * 2)
        for batch in batches:
            rows = _centred(batch.column(0), count, sums) @ scaled
            rows = np.hstack([rows, np.ones((len(rows), 1))])
            total += rows.T @ rows
        yield pa.record_batch([pa.array(np.arange(total.size)), pa.array(total.ravel())], ["place", "total"])

    totals = fitted.mapInArrow(products, "place long, total double").groupBy("place").agg(F.sum("total"))
    size = scaled.shape[1] + 1
    summed = np.array([value for _, value in sorted(totals.collect())]).reshape(size, size) / count
    return summed[:-1, :-1] - np.outer(summed[:-1, -1], summed[:-1, -1])


def fit_whitening(vectors: DataFrame, components: int = COMPONENTS, *, vector: str = "vector") -> Whitening | None:
    """Learn the components of whole-number vectors of one length.

    Every distinct vector counts once, so hot copies do not pull the components. There are
    fewer components if the vectors span fewer directions, and none if all are equal.
    Returns None without vectors.
    """
    fitted = stored(vectors.select(F.col(vector).alias("vector")).distinct(), "fitted-vectors")
    summed = (fitted.select(F.posexplode("vector")).groupBy("pos")
              .agg(F.count("*"), F.sum("col")).orderBy("pos").collect())
    if not summed:
        return None
    count, sums = summed[0][1], np.array([row[2] for row in summed], np.int64)
    diagonal, above, right = bidiagonalise(_triangle(fitted, count, sums))
    values, found = directions(diagonal, above, components)
    kept = values > FLAT * values[0]
    scaled = right @ found[:, kept] / np.sqrt(values[kept] / count)
    whole = float((diagonal ** 2).sum() + (above ** 2).sum())
    error = np.abs(_covariance(fitted, count, sums, scaled) - np.eye(scaled.shape[1])).max(initial=0)
    return Whitening(count, tuple(sums.tolist()), scaled, tuple((values[kept] / whole).tolist()), float(error))


def whitened(vector: str, model: Whitening) -> Column:
    """The components of a whole-number vector as an array of doubles."""
    sums = np.array(model.sums, np.int64)

    def project(vectors: pa.Array) -> pa.Array:
        rows = _centred(vectors, model.count, sums) @ model.scaled
        edges = np.arange(len(rows) + 1, dtype=np.int32) * rows.shape[1]
        return pa.ListArray.from_arrays(pa.array(edges), pa.array(rows.ravel()))
    return F.arrow_udf(project, "array<double>")(vector)


def _deviation(vector: str, model: Whitening) -> Column:
    """Squared distance from the mean, times the squared count; NULL beyond 64 bits."""
    sums = F.array(*[F.lit(s).cast("long") for s in model.sums])
    apart = F.zip_with(vector, sums, lambda x, s: F.try_subtract(F.try_multiply(x, F.lit(model.count).cast("long")), s))
    return F.aggregate(apart, F.lit(0).cast("long"), lambda total, d: F.try_add(total, F.try_multiply(d, d)))


def whiten(rows: DataFrame, *, components: int = COMPONENTS, key: str = "vec_id",
           vector: str = "embedding") -> DataFrame:
    """One row per vector and component: the key, ``component`` (from 1) and ``whitened``.

    Also returns ``n`` (distinct vectors), ``deviation`` (the vector's exact squared distance
    from the mean, times n squared, on the grid), ``explained`` and ``identity_error``.
    Vectors that are NULL or hold a NULL or an entry that is not finite have no rows.
    Nor do those of another length than most vectors have (ties: the longer ones). Every
    row counts, also one with a NULL or repeated key.
    """
    placed = stored(rows.select(F.col(key).alias("key"), on_grid(vector).alias("vector"))
                    .where(F.size("vector") > 0), "grid-vectors")
    lengths = placed.groupBy(F.size("vector").alias("length")).count().orderBy(F.desc("count"), F.desc("length"))
    length = lengths.first()
    placed = placed.where(F.size("vector") == (length["length"] if length else 0))
    model = fit_whitening(placed, components) or Whitening(0, (), np.zeros((0, 0)), (), 0.0)
    explained = F.array(*[F.lit(share) for share in model.explained]).cast("array<double>")
    return (placed.select("key", _deviation("vector", model).alias("deviation"), whitened("vector", model).alias("all"))
            .select("key", "deviation", F.posexplode("all").alias("place", "whitened"))
            .select(F.col("key").alias(key), (F.col("place") + 1).alias("component"),
                    F.lit(model.count).cast("long").alias("n"), "deviation", "whitened",
                    explained[F.col("place")].alias("explained"),
                    F.lit(model.identity_error).alias("identity_error")))


def whitened_embeddings_from(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The first 16 whitened components of all embeddings."""
    return whiten(read_table(spark, tables_dir, "embeddings"))
