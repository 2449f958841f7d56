"""Finding passages of evaluation texts inside training documents.

Every slice of documents gets its own suffix array: the places of its words, in order of
the words that follow. All windows of the evaluation texts are looked up in it by binary
search, which yields each place where a window occurs word for word. Neighbouring places
join into the longest matches.

Words are numbered by the evaluation texts' own vocabulary. A suffix that meets an unknown
word before the shortest window ends cannot match and is left out before sorting.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from qualitymeter.llm.ngramjoin import _row_hash
from qualitymeter.llm.plainwords import END, in_slices, words_and_ends
from qualitymeter.tables import read_table

WINDOW = 10
# Evaluation texts are sent to the tasks in blocks of at most this size, or one longer text.
BLOCK_BYTES = 1 << 23
FOUND = "struct<n_words:long,spans:array<struct<start:int,end:int>>,items:array<string>>"


class Windows:
    """The distinct windows of some texts, ready to be looked up in suffix arrays."""

    def __init__(self, names: list[str], texts: list[str], width: int):
        words, ends = words_and_ends(pa.array(texts, pa.string()))
        known = dict.fromkeys(words)
        known.pop(END, None)
        self.codes = {word: i for i, word in enumerate(known, 1)}
        self.names, self.width = names, width
        sizes = np.diff(ends, prepend=-1) - 1
        # One window for a text of fewer words, none for a text without words.
        counts = np.where(sizes > 0, np.maximum(sizes - width + 1, 1), 0)
        item = np.repeat(np.arange(len(texts)), counts)
        starts = np.arange(len(item)) - np.repeat(np.cumsum(counts) - counts - (ends - sizes), counts)
        lengths = np.minimum(sizes, width)[item]
        codes = self.coded(words)
        columns = self.packed(codes, starts, lengths)
        order = np.lexsort([item, *columns[::-1]])
        new = np.ones(len(order), bool)
        new[1:] = np.any([c[order[1:]] != c[order[:-1]] for c in columns], axis=0)
        first = order[new]
        self.lengths, self.low = lengths[first], [c[first] for c in columns]
        self.high = self.packed(codes, starts[first], self.lengths, fill=(1 << self.bits) - 1)
        # The texts that hold each window, one after another.
        self.holders, self.edges = item[order], np.append(np.flatnonzero(new), len(order))

    @property
    def bits(self) -> int:
        return (len(self.codes) + 1).bit_length()

    def coded(self, words: list[bytes]) -> np.ndarray:
        return np.fromiter(map(self.codes.get, words, repeat(0)), np.int64, len(words))

    def packed(self, codes: np.ndarray, starts: np.ndarray, lengths, fill: int = 0) -> list[np.ndarray]:
        """The next ``width`` words from each start, several to a number, in comparable order."""
        per_number = max(1, 62 // self.bits)
        columns = []
        for begin in range(0, self.width, per_number):
            number = np.zeros(len(starts), np.int64)
            for place in range(begin, begin + per_number):
                at = np.minimum(starts + place, len(codes) - 1)
                number = number << self.bits | np.where(place < lengths, codes[at] if len(codes) else 0, fill)
            columns.append(number)
        return columns


def suffix_array(windows: Windows, codes: np.ndarray) -> tuple[np.ndarray, list[np.ndarray]]:
    """The places of ``codes`` where a window may begin, by the words that follow, and those words."""
    unknown = np.append(np.flatnonzero(codes == 0), len(codes))
    places = np.arange(len(codes))
    reach = unknown[np.searchsorted(unknown, places)] - places
    starts = np.flatnonzero(reach >= windows.lengths.min(initial=windows.width))
    following = windows.packed(codes, starts, np.minimum(reach[starts], windows.width))
    order = np.lexsort(following[::-1])
    return starts[order], [column[order] for column in following]


def _bound(suffixes: list[np.ndarray], wanted: list[np.ndarray], after_equal: bool) -> np.ndarray:
    """Binary search: how many suffixes come before each of ``wanted``."""
    low = np.zeros(len(wanted[0]), np.int64)
    high = np.full(len(low), len(suffixes[0]))
    while (live := np.flatnonzero(low < high)).size:
        middle = (low[live] + high[live]) // 2
        before, equal = np.zeros(len(live), bool), np.ones(len(live), bool)
        for column, value in zip(suffixes, wanted):
            here, there = column[middle], value[live]
            before |= equal & (here < there)
            equal &= here == there
        before |= equal & after_equal
        low[live] = np.where(before, middle + 1, low[live])
        high[live] = np.where(before, high[live], middle)
    return low


def _lists(owner: np.ndarray, rows: int, values: pa.Array) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(np.searchsorted(owner, np.arange(rows + 1)).astype(np.int32)), values)


def _expanded(first: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """first, first + 1, ... for each pair of a first number and a count."""
    return np.arange(counts.sum()) + np.repeat(first - np.cumsum(counts) + counts, counts)


def search_texts(texts: pa.Array, windows: Windows) -> pa.StructArray:
    """For each text its number of words, the longest matching spans, and the items found in it."""
    words, ends = words_and_ends(texts)
    codes = windows.coded(words)
    places, suffixes = suffix_array(windows, codes)
    begin, end = _bound(suffixes, windows.low, False), _bound(suffixes, windows.high, True)
    window = np.repeat(np.arange(len(begin)), end - begin)
    at = places[_expanded(begin, end - begin)]

    depth = np.bincount(at, minlength=len(codes) + 1) - np.bincount(
        at + windows.lengths[window], minlength=len(codes) + 1)
    covered = np.cumsum(depth) > 0
    edges = np.flatnonzero(np.diff(covered, prepend=False, append=False))
    starts, stops = edges[::2], edges[1::2]
    owner = np.searchsorted(ends, starts)
    shift = np.append(-1, ends)[owner] + 1
    spans = pa.StructArray.from_arrays([pa.array((x - shift).astype(np.int32)) for x in (starts, stops)], ["start", "end"])

    # A window found many times in one text counts once before its holders are listed.
    pairs = np.unique(np.searchsorted(ends, at) * len(windows.lengths) + window)
    text, window = np.divmod(pairs, max(1, len(windows.lengths)))
    held = np.diff(windows.edges)[window]
    items = np.unique(np.repeat(text, held) * len(windows.names)
                      + windows.holders[_expanded(windows.edges[window], held)])
    text, item = np.divmod(items, max(1, len(windows.names)))
    names = pa.array(windows.names, pa.string()).take(pa.array(item))
    return pa.StructArray.from_arrays(
        [pa.array(np.diff(ends, prepend=-1) - 1), _lists(owner, len(texts), spans), _lists(text, len(texts), names)],
        ["n_words", "spans", "items"])


def _blocks(items: DataFrame, item: str, text: str) -> Iterator[tuple[list[str], list[str]]]:
    """The evaluation texts in blocks of bounded size; one block without texts if there are none."""
    names, texts, size = [], [], 0
    for row in items.select(F.col(item).cast("string"), F.coalesce(F.col(text), F.lit(""))).toLocalIterator():
        if names and size + len(row[1]) > BLOCK_BYTES:
            yield names, texts
            names, texts, size = [], [], 0
        names.append(row[0])
        texts.append(row[1])
        size += len(row[1].encode())
    yield names, texts


def _search(text: str, windows: Windows) -> Column:
    def search(texts: pa.Array) -> pa.Array:
        parts = [search_texts(part, windows) for part in in_slices(texts)]
        return pa.concat_arrays(parts) if parts else search_texts(texts.slice(0, 0), windows)
    return F.arrow_udf(search, FOUND)(text)


def _covered_words(spans: str) -> Column:
    """How many words lie in at least one span."""
    zero = F.struct(F.lit(0).alias("words"), F.lit(0).alias("upto"))

    def add(total: Column, span: Column) -> Column:
        upto = F.greatest(total["upto"], span["end"])
        return F.struct((total["words"] + upto - F.greatest(total["upto"], span["start"])).alias("words"),
                        upto.alias("upto"))
    return F.aggregate(F.sort_array(spans), zero, add, lambda total: total["words"].cast("long"))


def find_overlaps(docs: DataFrame, items: DataFrame, *, window: int = WINDOW, key: str = "doc_id",
                  text: str = "text", item: str = "item_id", item_text: str = "text") -> DataFrame:
    """What each document shares with the evaluation texts: one row per row of ``docs``.

    A passage counts from ``window`` words on, a shorter evaluation text as a whole.
    Returns the key, a hash ``row`` of key and text, ``n_words``, ``n_hit`` (words inside
    shared passages), ``spans`` (first word and the one after the last, from 0) and ``items``
    (the texts they come from, as sorted strings). NULL and empty texts share nothing.
    Rows are told apart by key and text; equal rows have equal results. An evaluation text
    with a NULL key marks words but is not listed.
    """
    def searched(names: list[str], texts: list[str]) -> DataFrame:
        return (docs.select(F.col(key).alias("key"), _row_hash(key, text).alias("row"),
                            _search(text, Windows(names, texts, window)).alias("found"))
                .select("key", "row", "found.*"))

    blocks = [searched(*block) for block in _blocks(items, item, item_text)]
    copies = F.sequence(F.lit(1), (F.count("*") / len(blocks)).cast("int"))
    merged = reduce(DataFrame.unionByName, blocks).groupBy("key", "row").agg(
        F.max("n_words").alias("n_words"), F.flatten(F.collect_set("spans")).alias("spans"),
        F.array_sort(F.array_compact(F.array_distinct(F.flatten(F.collect_set("items"))))).alias("items"),
        copies.alias("copies"))
    return merged.withColumn("copy", F.explode("copies")).select(
        F.col("key").alias(key), "row", "n_words", _covered_words("spans").alias("n_hit"), "spans", "items")


def drop_overlapping(docs: DataFrame, items: DataFrame, **options: str | int) -> DataFrame:
    """The rows of ``docs`` that share no passage with the evaluation texts; see ``find_overlaps``."""
    names = [options.get("key", "doc_id"), options.get("text", "text")]
    found = find_overlaps(docs, items, **options).where("n_hit > 0").select("row")
    return docs.join(found, _row_hash(*names) == found["row"], "left_anti")


def benchmark_overlaps_from(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which documents hold passages of the benchmark texts, and how much of them."""
    found = find_overlaps(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"))
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
                        (F.col("n_hit") > 0).alias("contaminated"))
