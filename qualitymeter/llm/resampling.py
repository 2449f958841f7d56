"""Drawing documents so that their word use resembles a target corpus.

Words and runs of words are hashed into buckets. How much more often a bucket occurs in
the target than in the corpus is its gain, and a document's weight is the sum of the gains
of its features. Adding Gumbel noise to the weights and taking the highest draws documents
without replacement, each with a chance in proportion to the exponential of its weight.

The words of many texts are counted together: the texts are joined with marks between
them, one pass finds all words, and runs that reach over a mark are left out.
"""

from __future__ import annotations

import math
import zlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from qualitymeter.llm.numbering import numbered
from qualitymeter.llm.plainwords import in_slices, words_and_ends
from qualitymeter.llm.worktables import stored
from qualitymeter.tables import read_table

BUCKETS = 10_000
RUN_WORDS = 3
LEAST_WORDS = 20
DRAWN_PERCENT = 5
# Gains and noise are whole thousandths, so sums do not depend on their order.
UNIT = 1000
WEIGHED = "struct<n_words:long,n_features:long,weight:long>"


@lru_cache(maxsize=4096)
def _shift_tables(length: int) -> np.ndarray:
    """What ``length`` more bytes do to the CRC-32 of the bytes before them.

    The change is linear, so it is the exclusive or of one table entry for each byte.
    """
    zeros = bytes(length)
    images = np.array([zlib.crc32(zeros, 1 << i) for i in range(32)], np.uint32) ^ np.uint32(zlib.crc32(zeros))
    bits = (np.arange(256, dtype=np.uint32)[:, None] >> np.arange(8, dtype=np.uint32)) & np.uint32(1)
    return np.stack([np.bitwise_xor.reduce(bits * images[i:i + 8], axis=1) for i in range(0, 32, 8)])


def run_buckets(texts: pa.Array, buckets: int = BUCKETS, longest: int = RUN_WORDS) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The bucket of every run of 1 to ``longest`` words, the text it is in, and words per text.

    A run's bucket is the CRC-32 of its words, joined by one space, modulo ``buckets``.
    """
    words, ends = words_and_ends(texts)
    text = np.searchsorted(ends, np.arange(len(words)))
    is_word = np.ones(len(words), bool)
    is_word[ends] = False
    sums = np.fromiter(map(zlib.crc32, words), np.uint32, len(words))
    lengths, kind = np.unique(np.fromiter(map(len, words), np.int64, len(words)), return_inverse=True)
    # Tables for a word with the space before it, and the checksum of both.
    tables = np.stack([_shift_tables(int(n) + 1) for n in lengths]) if len(words) else None
    spaced = np.array([_joined(zlib.crc32(b" "), int(n)) for n in lengths], np.uint32)[kind] ^ sums

    found = [(sums[is_word], text[is_word])]
    runs, whole = sums, is_word
    for more in range(1, longest):
        before, last = runs[:-1], kind[more:]
        runs = spaced[more:].copy()
        for place in range(4):
            runs ^= tables[last, place, (before >> np.uint32(8 * place)) & np.uint32(255)]
        whole = whole[:-1] & is_word[more:]
        found.append((runs[whole], text[more:][whole]))
    hashes, owners = (np.concatenate(x) for x in zip(*found))
    return (hashes % np.uint32(buckets)).astype(np.int64), owners, np.diff(ends, prepend=-1) - 1


def _joined(checksum: int, length: int) -> int:
    tables = _shift_tables(length)
    return int(np.bitwise_xor.reduce([tables[i][(checksum >> 8 * i) & 255] for i in range(4)]))


def bucket_counts(texts: DataFrame, text: str = "text", buckets: int = BUCKETS) -> np.ndarray:
    """How often each bucket occurs in all texts. Every task sends its own totals only."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(buckets, np.int64)
        for batch in batches:
            for part in in_slices(batch.column(0)):
                total += np.bincount(run_buckets(part, buckets)[0], minlength=buckets)
        used = np.flatnonzero(total)
        yield pa.record_batch([pa.array(used), pa.array(total[used])], ["bucket", "times"])

    result = np.zeros(buckets, np.int64)
    parts = texts.select(text).mapInArrow(count, "bucket long, times long")
    for row in parts.groupBy("bucket").agg(F.sum("times").alias("times")).collect():
        result[row["bucket"]] = row["times"]
    return result


def bucket_gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """The log ratio of each bucket's smoothed share in the target to that in the corpus."""
    size, all_corpus, all_target = len(corpus), int(corpus.sum()), int(target.sum())
    return np.array([math.floor(UNIT * math.log(float((t + 1) * (all_corpus + size))
                                                / float((s + 1) * (all_target + size))))
                     for s, t in zip(corpus.tolist(), target.tolist())], np.int64)


def weigh_documents(docs: DataFrame, gains: np.ndarray, *, text: str = "text", output: str = "weighed") -> DataFrame:
    """``docs`` plus a struct of ``n_words``, ``n_features`` and ``weight``; NULL texts have no words."""
    def weigh(texts: pa.Array) -> pa.Array:
        parts = [np.zeros((0, 3), np.int64)]
        for part in in_slices(texts):
            buckets, owners, words = run_buckets(part, len(gains))
            # Sums of whole numbers below 2**53 are exact in doubles.
            weight = np.bincount(owners, gains[buckets], len(part)).astype(np.int64)
            parts.append(np.stack([words, np.bincount(owners, minlength=len(part)), weight], axis=1))
        columns = np.concatenate(parts).T
        return pa.StructArray.from_arrays([pa.array(c) for c in columns], ["n_words", "n_features", "weight"])

    return docs.withColumn(output, F.arrow_udf(weigh, WEIGHED)(text))


def gumbel_noise(key: str, seed: int = 42) -> Column:
    """Noise in whole thousandths that depends on the key and seed alone; NULL counts as ''."""
    name = F.concat(F.lit(f"{seed}:"), F.coalesce(F.col(key).cast("string"), F.lit("")))
    drawn = F.conv(F.substring(F.sha2(name, 256), 1, 8), 16, 10).cast("double")
    return F.floor(-UNIT * F.log(-F.log((drawn + 0.5) / 2.0 ** 32)))


def rank_by_target(docs: DataFrame, target: DataFrame, *, percent: int = DRAWN_PERCENT,
                   least_words: int = LEAST_WORDS, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Every document's key, ``n_features``, ``weight``, ``score`` and, if drawn, its ``rank``.

    Of the documents with at least ``least_words`` words, ``percent`` in a hundred are
    drawn (rounded down), ties to the smaller key. All others have a NULL rank. NULL and
    empty texts have no features and weight 0. Each row counts, also one that occurs again.
    With an empty target, rare words weigh most. ``key`` is a number or text.
    """
    gains = bucket_gains(bucket_counts(docs, text), bucket_counts(target, text))
    weighed = (weigh_documents(docs.select(key, text), gains, text=text)
               .select(key, "weighed.*", (F.col("weighed.weight") + gumbel_noise(key)).alias("score"),
                       (F.col("weighed.n_words") < least_words).alias("too_short")))
    scored = stored(weighed, "scored-documents")
    drawn = scored.where("NOT too_short").count() * percent // 100
    # Long enough documents come first, so their number is their rank.
    ranked = numbered(scored, [F.asc("too_short"), F.desc("score"), F.asc(key)], "rank")
    return ranked.select(key, "n_features", "weight", "score",
                         F.when(~F.col("too_short") & (F.col("rank") <= drawn), F.col("rank")).alias("rank"))


def draw_like_target(docs: DataFrame, target: DataFrame, *, percent: int = DRAWN_PERCENT,
                     least_words: int = LEAST_WORDS, key: str = "doc_id", text: str = "text") -> DataFrame:
    """The drawn rows of ``docs``, unchanged. Keys must be unique and not NULL."""
    drawn = rank_by_target(docs, target, percent=percent, least_words=least_words, key=key, text=text)
    return docs.join(drawn.where("rank IS NOT NULL").select(key), key, "left_semi")


def documents_like_benchmark_from(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ranks of the documents drawn to resemble the benchmark texts."""
    return rank_by_target(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"))
