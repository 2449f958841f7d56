"""Document fingerprints by consistent weighted sampling.

Each sample draws gamma-distributed values for every word from the word's hash and
keeps one (word, level) pair in such a way that two texts keep the same pair with
probability equal to the generalised Jaccard similarity of their word counts. The
share of equal samples therefore estimates that similarity.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from qualitymeter.llm.wordhash import mixed, slices, text_bytes, word_hashes
from qualitymeter.llm.worktables import stored
from qualitymeter.tables import read_table

SAMPLES = 128
SLICE_BYTES = 4 << 20
COMPARED = ("doc_id long, n_chars long, edited_sha256 binary, fingerprint binary, "
            "edited_fingerprint binary, near_edited double, near_next double")


def fingerprint_texts(texts: pa.Array, samples: int = SAMPLES) -> np.ndarray:
    """One row of ``samples`` 16-bit samples per text; zeros for a text without words."""
    parts = [np.zeros((0, samples), np.uint16)]
    parts += [_sampled(part, samples) for part in slices(texts, SLICE_BYTES)]
    return np.concatenate(parts)


def _sampled(texts: pa.Array, samples: int) -> np.ndarray:
    hashes, edges = word_hashes(*text_bytes(texts))
    result = np.zeros((len(texts), samples), np.uint16)
    if not len(hashes):
        return result
    text, word, count = _word_counts(np.diff(edges), hashes)
    # Equal words with equal counts are sampled once for all texts of the slice.
    most = np.uint64(count.max() + 1)
    pairs, pair_at = np.unique(word * most + count.astype(np.uint64), return_inverse=True)
    word, weight = np.divmod(pairs, most)
    log_weight = np.log(weight.astype(np.float32))
    starts = np.flatnonzero(np.diff(text, prepend=-1))
    for k in range(samples):
        best = _ranked(word, log_weight, k)
        result[text[starts], k] = np.minimum.reduceat(best[pair_at], starts) & np.uint64(0xFFFF)
    return result


def _word_counts(lengths: np.ndarray, hashes: np.ndarray) -> tuple[np.ndarray, ...]:
    """(text, word, count) for the distinct words of each text; words as 40-bit hashes."""
    text = np.repeat(np.arange(len(lengths), dtype=np.uint64), lengths)
    keys = np.sort((text << np.uint64(40)) | (hashes >> np.uint64(24)))
    at = np.flatnonzero(np.append(True, keys[1:] != keys[:-1]))
    keys_at = keys[at]
    return ((keys_at >> np.uint64(40)).astype(np.int64), keys_at & np.uint64((1 << 40) - 1),
            np.diff(np.append(at, len(keys))))


def _gamma_values(steps: int = 1 << 16) -> np.ndarray:
    """Values of a Gamma(2, 1) variable at evenly spaced probabilities."""
    values = np.concatenate([[0], np.geomspace(1e-5, 40, 200_000)])
    chances = 1 - (1 + values) * np.exp(-values)
    return np.interp((np.arange(steps) + 0.5) / steps, chances, values).astype(np.float32)


GAMMA = _gamma_values()
INVERSE_GAMMA = 1 / GAMMA
LOG_GAMMA = np.log(GAMMA)


def _ranked(word: np.ndarray, log_weight: np.ndarray, k: int) -> np.ndarray:
    """For each (word, weight) pair, its rank in sample ``k`` above 16 bits that name the draw.

    With r and c from Gamma(2, 1) and b uniform: t = floor(ln w / r + b),
    ln y = r (t - b), and the pair with the smallest ln c - ln y - r is kept.
    """
    draws = mixed(word + np.uint64((2 * k + 1) * 0x9E3779B97F4A7C15 & (1 << 64) - 1)).view(np.uint16)
    one, two, three, name = draws.reshape(-1, 4).T
    r, shift = GAMMA[one], three.astype(np.float32) * np.float32(2 ** -16)
    level = np.floor(log_weight * INVERSE_GAMMA[one] + shift)
    rank = LOG_GAMMA[two] - r * (level - shift + np.float32(1))
    # As whole numbers of 2**-32, from -512 up; the name differs for every level.
    rank = ((rank.astype(np.float64) + 512) * (1 << 32)).astype(np.uint64)
    name = name + level.astype(np.int32).astype(np.uint16) * np.uint16(40503)
    return (rank << np.uint64(16)) | np.maximum(name, np.uint16(1))


def as_bytes(samples: np.ndarray) -> list[bytes]:
    return [row.astype(">u2").tobytes() for row in samples]


def add_fingerprints(docs: DataFrame, *, text: str = "text", output: str = "fingerprint") -> DataFrame:
    """Add a fingerprint of the whole text: 4 hexadecimal digits per sample.

    NULL counts as empty; texts without words share the fingerprint of zeros.
    """
    @F.arrow_udf("string")
    def fingerprint(texts: pa.Array) -> pa.Array:
        return pa.array([row.hex() for row in as_bytes(fingerprint_texts(texts))], pa.string())

    return docs.withColumn(output, fingerprint(F.coalesce(F.col(text), F.lit(""))))


def edited(text: str, following: str) -> str:
    """The text with its last quarter replaced by the beginning of the following one."""
    quarter = len(text) // 4
    return text[:len(text) - quarter] + following[:quarter]


def _compared(ids: list, texts: list[str], prints: np.ndarray) -> pa.RecordBatch:
    """Results for all texts but the last, each with the one after it."""
    changed = [edited(a, b) for a, b in zip(texts, texts[1:])]
    others = fingerprint_texts(pa.array(changed, pa.large_string()))
    own, following = prints[:-1], prints[1:]
    return pa.RecordBatch.from_arrays([
        pa.array(ids[:-1], pa.int64()), pa.array([len(t) for t in texts[:-1]], pa.int64()),
        pa.array([hashlib.sha256(t.encode()).digest() for t in changed], pa.binary()),
        pa.array(as_bytes(own), pa.binary()), pa.array(as_bytes(others), pa.binary()),
        pa.array((own == others).mean(axis=1), pa.float64()),
        pa.array((own == following).mean(axis=1), pa.float64())],
        [field.split()[0] for field in COMPARED.split(", ")])


def _with_edge(batch: pa.RecordBatch, edge: str | None, texts: list[str | None]) -> pa.RecordBatch:
    part = TaskContext.get().partitionId()
    edges = pa.array([edge] * batch.num_rows, pa.string()), pa.array([part] * batch.num_rows, pa.int32())
    return pa.RecordBatch.from_arrays([*batch.columns, *edges, pa.array(texts, pa.string())],
                                      [*batch.schema.names, "edge", "part", "text"])


def _compare_in_order(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Compare neighbours within a sorted partition; report its first and last text as edges."""
    ids, texts, prints = [], [], np.zeros((0, SAMPLES), np.uint16)

    def edge(name: str, at: int) -> pa.RecordBatch:
        row = _compared([ids[at]] * 2, [texts[at]] * 2, prints[[at, at]])
        return _with_edge(row, name, [texts[at]])

    for batch in batches:
        if not batch.num_rows:
            continue
        first = not ids
        for part_ids, part in _parts(batch):
            ids, texts = ids[-1:] + part_ids, texts[-1:] + part.to_pylist()
            prints = np.concatenate([prints[-1:], fingerprint_texts(part)])
            if first:
                yield edge("first", 0)
                first = False
            done = _compared(ids, texts, prints)
            yield _with_edge(done, None, [None] * done.num_rows)
    if ids:
        yield edge("last", -1)


def _parts(batch: pa.RecordBatch) -> Iterator[tuple[list, pa.Array]]:
    at = 0
    for part in slices(batch.column(1), SLICE_BYTES):
        yield batch.column(0).slice(at, len(part)).to_pylist(), part
        at += len(part)


def compare_with_next(docs: DataFrame) -> DataFrame:
    """Compare each document with its edited text and with the next document by ``doc_id``.

    The edited text ends in the beginning of the next document's; after the last comes
    the first. One range shuffle puts the documents in order, and neighbours meet
    inside a partition. Only the first and last text of each partition are left over;
    each last one is joined with the first of the next partition. NULL texts count as empty. A single document
    is its own next one.
    """
    ordered = (docs.select("doc_id", F.coalesce(F.col("text"), F.lit("")).alias("text"))
               .repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text"))
    rows = stored(ordered.mapInArrow(_compare_in_order, f"{COMPARED}, edge string, part int, text string"),
                  "compared-documents")
    first = rows.where("edge = 'first'")
    in_order = Window.orderBy("part")
    around = in_order.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    # Only the numbers of the partitions meet in one task, not their texts.
    after = first.select("part", F.coalesce(F.lead("part").over(in_order), F.first("part").over(around)).alias("next"))
    edges = (rows.where("edge = 'last'").select("doc_id", "text", "part").join(after, "part")
             .join(first.select(F.col("part").alias("next"), F.col("text").alias("following")), "next"))

    def compare_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                pair = [row["text"], row["following"]]
                yield _compared([row["doc_id"]] * 2, pair, fingerprint_texts(pa.array(pair)))

    inner = rows.where("edge IS NULL").drop("edge", "part", "text")
    digests = ("edited_sha256", "fingerprint", "edited_fingerprint")
    return inner.unionByName(edges.mapInArrow(compare_edges, COMPARED)).withColumns(
        {name: F.lower(F.hex(name)) for name in digests})


def document_likeness_from(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprints of all documents, compared with an edited text and with the next document."""
    return compare_with_next(read_table(spark, tables_dir, "documents"))
