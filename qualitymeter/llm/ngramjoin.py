"""N-gram Jaccard join: which documents share most of their word n-grams.

MinHash signatures are cut into bands, and documents that agree on a whole band are
candidates. Candidates are gathered into clusters with one edge per document and
band, never as pairs. Inside a cluster the full n-gram sets are compared exactly.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from qualitymeter.llm.graph import components
from qualitymeter.llm.wordhash import (BASE, distinct, mixed, ngram_hashes, powers, slices,
                                       text_bytes, word_hashes)
from qualitymeter.llm.worktables import stored
from qualitymeter.tables import read_table

SLICE_BYTES = 1 << 20
TASK_BYTES = 16 << 20
BLOCK_BYTES = 32 << 20
BLOCK_ROWS = 4096
LINK_ROWS = 256
COMMON_GRAMS = 1024
RARE = 32
SIGNATURE = "one long, two long, bands array<long>"


def band_shape(threshold: float, recall: float, rows: int = 6) -> tuple[int, int]:
    """(bands, rows per band) that find a pair at the threshold with chance ``recall``."""
    agree = min(threshold, 1 - 1e-9) ** rows
    return int(np.ceil(np.log(1 - recall) / np.log(1 - agree))), rows


def signatures(texts: pa.Array, n: int, bands: int, rows: int) -> Iterator[pa.StructArray]:
    """Two hashes of the word sequence and one hash per band, for every text."""
    factors = mixed(np.arange(1, bands * rows + 1, dtype=np.uint64)).astype(np.uint32) | np.uint32(1)
    for part in slices(texts, SLICE_BYTES):
        words, edges = word_hashes(*text_bytes(part))
        counts = np.diff(edges)
        filled = np.flatnonzero(counts)
        sequence = np.zeros((2, len(part)), np.uint64)
        hashes = np.zeros((len(filled), bands), np.uint64)
        if len(filled):
            place = np.arange(len(words)) - np.repeat(edges[:-1], counts)
            factor = powers(BASE, int(counts.max()))[place]
            for i, values in enumerate((words * factor, mixed(words + BASE) * factor)):
                sequence[i, filled] = mixed(np.add.reduceat(values, edges[:-1][filled]))
            grams, owner = ngram_hashes(words, edges, n)
            starts, short = np.flatnonzero(np.diff(owner, prepend=-1)), (grams >> np.uint64(32)).astype(np.uint32)
            for i, factor in enumerate(factors):
                lowest = np.minimum.reduceat(short * factor + factors[i - 1], starts)
                hashes[:, i // rows] = mixed(hashes[:, i // rows] + lowest + np.uint64(i))
        offsets = np.concatenate([[0], np.cumsum(np.where(counts > 0, bands, 0))]).astype(np.int32)
        yield pa.StructArray.from_arrays(
            [pa.array(sequence[0].view(np.int64)), pa.array(sequence[1].view(np.int64)),
             pa.ListArray.from_arrays(pa.array(offsets), pa.array(hashes.ravel().view(np.int64)))],
            ["one", "two", "bands"])


def _row_blocks(size: int) -> list[slice]:
    """Rows of a square table to work on at once, so that no step needs a second table of that size."""
    return [slice(at, min(at + LINK_ROWS, size)) for at in range(0, size, LINK_ROWS)]


def shared_counts(owner: np.ndarray, grams: np.ndarray, size: int) -> np.ndarray:
    """How many distinct n-grams each two of ``size`` texts share."""
    order = np.argsort(grams, kind="stable")
    owner, grams = owner[order], grams[order]
    at = np.flatnonzero(np.append(True, grams[1:] != grams[:-1]))
    often = np.diff(np.append(at, len(grams)))
    run = np.repeat(np.arange(len(at)), often)
    shared = np.zeros((size, size), np.float32)
    rare = np.repeat(often <= RARE, often)
    for lag in range(1, min(RARE, int(often.max(initial=1)))):
        same = np.flatnonzero((run[lag:] == run[:-lag]) & rare[lag:])
        if not len(same):
            break
        np.add.at(shared, (owner[same], owner[same + lag]), 1)
    for rows in _row_blocks(size):
        both = shared[rows, rows.start:] + shared[rows.start:, rows].T
        shared[rows, rows.start:], shared[rows.start:, rows] = both, both.T
    column = np.cumsum(often > RARE) - 1
    common, column = owner[~rare], column[run[~rare]]
    for first in range(0, int(column.max(initial=-1)) + 1, COMMON_GRAMS):
        inside = (column >= first) & (column < first + COMMON_GRAMS)
        table = np.zeros((size, COMMON_GRAMS), np.float32)
        table[common[inside], column[inside] - first] = 1
        for rows in _row_blocks(size):
            shared[rows] += table[rows] @ table.T
    return shared


def linked(shared: np.ndarray, sizes: np.ndarray, threshold: float) -> np.ndarray:
    """Which texts reach the threshold: shared / (a + b - shared), not counting themselves."""
    links = np.zeros(shared.shape, bool)
    for rows in _row_blocks(len(shared)):
        # Single precision would miss pairs exactly at the threshold in long texts.
        both = sizes[rows, None] + sizes[None, :]
        links[rows] = shared[rows].astype(np.float64) * (1 + threshold) >= threshold * both - 1e-3
    np.fill_diagonal(links, False)
    return links


def lowest_linked(links: np.ndarray) -> np.ndarray:
    """The smallest position in each text's connected group."""
    root = np.arange(len(links))
    while True:
        lower = root.copy()
        for rows in _row_blocks(len(links)):
            near = np.where(links[rows], root, len(links)).min(axis=1)
            lower[rows] = np.minimum(root[rows], near)
        lower = lower[lower]
        if (lower == root).all():
            return root
        root = lower


def _verify(n: int, threshold: float):
    def verify(table: pa.Table) -> pa.Table:
        """Links and group of every text that has links, cluster by cluster."""
        table = table.sort_by([(column, "ascending") for column in ("label", "key", "node")])
        labels, nodes = table["label"].to_numpy(), table["node"].to_numpy()
        copies, part = table["copies"].to_numpy(), table["part"].to_numpy()
        keys = table["key"].combine_chunks()
        across = len(table) and table["i"][0].as_py() != table["j"][0].as_py()
        owners, grams, at = [], [], 0
        for texts in slices(table["text"].combine_chunks(), SLICE_BYTES):
            values, owner = ngram_hashes(*word_hashes(*text_bytes(texts)), n)
            owner, values, _ = distinct(owner, values)
            owners.append(owner + at)
            grams.append(values)
            at += len(texts)
        owner, gram = np.concatenate(owners), np.concatenate(grams)
        edges = np.append(np.flatnonzero(np.append(True, labels[1:] != labels[:-1])), len(labels))
        cuts = np.searchsorted(owner, edges)
        found = []
        for a, b, x, y in zip(edges[:-1], edges[1:], cuts[:-1], cuts[1:]):
            own = owner[x:y] - a
            links = linked(shared_counts(own, gram[x:y], b - a), np.bincount(own, minlength=b - a), threshold)
            if across:
                links &= part[a:b, None] != part[None, a:b]
            some = np.flatnonzero(links.any(axis=1))
            count = np.concatenate([links[rows] @ copies[a:b] for rows in _row_blocks(b - a)])
            found.append((nodes[a:b][some], count[some], a + lowest_linked(links)[some]))
        node, count, root = (np.concatenate(x) for x in zip(*found))
        return pa.table([node, count, nodes[root], keys.take(pa.array(root))], ["node", "links", "root", "class_id"])
    return verify


def similar_documents(docs: DataFrame, *, key: str = "doc_id", text: str = "text", n: int = 5,
                      threshold: float = 0.8, recall: float = 0.9999) -> DataFrame:
    """For every document its class and its number of links.

    Returns the key, ``class_id`` (the smallest key in the class) and ``links``: how
    many other documents have a Jaccard similarity of at least ``threshold`` with it,
    over the sets of ``n`` successive lower-cased words. A class is a connected group
    of links. A text of fewer than ``n`` words has one n-gram of all its words. NULL,
    empty and blank texts count as copies of each other. ``key`` is a long. Every row
    counts as a document, also one whose key is NULL or occurs again; ``class_id`` is
    NULL only if all keys of the class are.

    Texts with the same words count once and rejoin at the end, so groups of copies of
    any size stay cheap. ``recall`` is the chance that a pair exactly at the threshold
    becomes a candidate through its own bands; more similar pairs are surer. Clusters
    too large for one task are cut into blocks, and each two blocks are compared in a
    task of their own.
    """
    classes = _classes(docs, key, text, n, threshold, recall)
    return classes.select(F.col("key").alias(key), "class_id", "links")


def _row_hash(key: str, text: str) -> Column:
    """Tells rows apart by key and text, so that missing and repeated keys do no harm."""
    return F.xxhash64(F.col(key), F.col(text))


def _classes(docs: DataFrame, key: str, text: str, n: int, threshold: float, recall: float) -> DataFrame:
    """``key``, ``node`` (the row's hash), ``root`` (that of its class), ``class_id`` and ``links``."""
    bands, rows = band_shape(threshold, recall)

    @F.arrow_udf(SIGNATURE)
    def signature(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(list(signatures(texts, n, bands, rows)))

    plain = docs.select(F.col(key).alias("key"), _row_hash(key, text).alias("node"),
                        F.lower(F.coalesce(F.col(text), F.lit(""))).alias("text"))
    signed = stored(plain.select("key", "node", signature("text").alias("s")).select("key", "node", "s.*"),
                    "signatures")
    first = F.min(F.struct(F.col("key").isNull().alias("unnamed"), "key", "node"))
    originals = stored(signed.groupBy("one", "two").agg(
        first.alias("first"), F.count("*").alias("copies"), F.first("bands").alias("bands"))
        .select("one", "two", "first.key", "first.node", "copies", "bands"), "originals")
    banded = originals.select("node", F.explode("bands").alias("band"))
    buckets = (banded.groupBy("band").agg(F.min("node").alias("root"), F.max("node").alias("last"))
               .where("root != last").select("band", "root"))
    clusters = components(banded.join(buckets, "band").select(F.col("node").alias("a"), F.col("root").alias("b")))
    verified = _compared(plain.select("node", "text"), clusters, originals.select("node", "key", "copies"),
                         n, threshold)
    groups = (originals.select("one", "two", "node", F.col("key").alias("least"), "copies")
              .join(verified, "node", "left")
              .select("one", "two", F.coalesce("root", "node").alias("root"),
                      F.when(F.col("root").isNull(), F.col("least")).otherwise(F.col("class_id")).alias("class_id"),
                      (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("links")))
    return signed.select("key", "node", "one", "two").join(groups, ["one", "two"]).drop("one", "two")


def _compared(plain: DataFrame, clusters: DataFrame, copies: DataFrame, n: int, threshold: float) -> DataFrame:
    """``node``, ``links``, ``root`` and its key of every text with links, from its whole cluster."""
    members = stored(clusters.join(copies, "node").join(plain.dropDuplicates(["node"]), "node"), "cluster-texts")
    size = F.sum(F.octet_length("text")).alias("bytes")
    total = members.agg(size).first()["bytes"] or 0
    sizes = members.groupBy("label").agg(size, F.count("*").alias("rows")).select("label", F.greatest(
        F.ceil(F.col("bytes") / BLOCK_BYTES), F.ceil(F.col("rows") / BLOCK_ROWS)).cast("int").alias("blocks"))
    large = sizes.where("blocks > 1")
    whole = members.join(large, "label", "left_anti").withColumns({
        "task": F.pmod(F.xxhash64("label"), F.lit(total // TASK_BYTES + 1)),
        "part": F.lit(0), "i": F.lit(0), "j": F.lit(0)})
    cut = (members.join(large, "label")
           .withColumn("part", F.pmod(F.xxhash64("node"), "blocks").cast("int"))
           .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
           .withColumns({"task": F.col("label"), "i": F.least("part", "other"), "j": F.greatest("part", "other")}))
    verify, found = _verify(n, threshold), "node long, links long, root long, class_id long"
    columns = ["label", "key", "node", "copies", "part", "task", "i", "j", "text"]
    inner = whole.select(*columns).groupBy("task").applyInArrow(verify, found)
    pieces = stored(cut.select(*columns).groupBy("task", "i", "j").applyInArrow(verify, found), "block-links")
    # A group can reach over several blocks: join its parts and name it by its smallest key.
    joined = components(pieces.select(F.col("node").alias("a"), F.col("root").alias("b")))
    smallest = (joined.join(copies, "node").groupBy("label")
                .agg(F.min(F.struct(F.col("key").isNull().alias("unnamed"), "key", "node")).alias("first"))
                .select("label", F.col("first.node").alias("root"), F.col("first.key").alias("class_id")))
    across = (pieces.groupBy("node").agg(F.sum("links").alias("links"))
              .join(joined.join(smallest, "label").select("node", "root", "class_id"), "node"))
    return inner.unionByName(across)


def keep_one_of_each(docs: DataFrame, *, key: str = "doc_id", text: str = "text") -> DataFrame:
    """The documents without near copies: of every class, the one with the smallest key stays.

    Of equal rows one stays. A document without a key stays if no other of its class has one.
    """
    classes = _classes(docs, key, text, 5, 0.8, 0.9999)
    kept = classes.where("node = root").select(F.coalesce("key", F.lit(0)).alias("key"), "node")
    rows = docs.select(F.coalesce(key, F.lit(0)).alias("key"), _row_hash(key, text).alias("node"), F.struct("*").alias("whole"))
    return rows.dropDuplicates(["key", "node"]).join(kept, ["key", "node"], "left_semi").select("whole.*")


def near_copies_from(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Class and number of links of every document, at 0.8 of five-word n-grams."""
    return similar_documents(read_table(spark, tables_dir, "documents"))
