"""Removing long byte strings that occur more than once in a corpus.

Comparing every position with every other is out of reach, so positions are first
grouped by content. Every string of the given length names its *anchor*: the short
substring with the lowest hash inside it. Equal strings have equal anchors, and
neighbouring strings mostly share one, which cuts a text into stretches. A stretch
whose anchor is unique holds no repeat, and one that occurs again as a whole is
repeated throughout. A phrase said over and over gives many equal stretches in one text:
these are settled there, and one of them stands for all when texts are compared. What remains are the edges of repeated passages. Their strings are
sorted as suffixes inside each task, where equal ones become neighbours. To match them
between tasks, up to 16 neighbouring strings travel as one block: a hash of the bytes
they share and the few bytes on either side. Equal hashes of 64 bits count as equal bytes.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from qualitymeter.llm.ngramjoin import _row_hash
from qualitymeter.llm.suffixes import SubstringHashes, equal_bytes, sort_suffixes
from qualitymeter.llm.wordhash import mixed, slices, text_bytes
from qualitymeter.llm.worktables import stored
from qualitymeter.tables import read_table

SLICE = 1 << 20
SPANS = "spans:array<struct<start:int,end:int>>"
STRETCHES = f"struct<{SPANS},parts:array<struct<first:int,last:int,place:int,times:int,anchor:long,body:long>>>"
BLOCK = 16
EDGES = (f"struct<{SPANS},blocks:array<struct<"
         "first:int,last:int,core:long,left:binary,right:binary>>>")


def _lists(offsets: np.ndarray, names: str, *columns: np.ndarray) -> pa.ListArray:
    rows = pa.StructArray.from_arrays([pa.array(c) for c in columns], names.split())
    return pa.ListArray.from_arrays(pa.array(offsets.astype(np.int32)), rows)


def _covered(text: np.ndarray, first: np.ndarray, last: np.ndarray, length: int, texts: int) -> pa.ListArray:
    """Per text, the spans under the strings that start from ``first`` to ``last``, successive ones joined."""
    begins = np.ones(len(text), bool)
    begins[1:] = (first[1:] != last[:-1] + 1) | (text[1:] != text[:-1])
    ends = np.append(begins[1:], True)[:len(text)]
    return _lists(np.searchsorted(text[begins], np.arange(texts + 1)), "start end",
                  first[begins].astype(np.int32), (last[ends] + length).astype(np.int32))


def lowest_in_window(values: np.ndarray, width: int) -> np.ndarray:
    """The smallest of each ``width`` successive values, by doubling."""
    covered, low = 1, values
    while covered < width:
        step = min(covered, width - covered)
        low = np.minimum(low[:-step], low[step:])
        covered += step
    return low


def stretches(texts: pa.Array, length: int) -> pa.StructArray:
    """Cut each text's strings of ``length`` bytes into stretches that share an anchor.

    ``first`` and ``last`` say where the first and last string start, ``place`` where the
    anchor does. ``body`` is a hash of all bytes that the strings cover. Equal stretches of
    a text are one part, placed at the first of them, with their number as ``times``;
    ``spans`` has what they cover.
    """
    data, offsets = text_bytes(texts)
    anchor = max(1, length // 4)
    found = [tuple(np.zeros(0, t) for t in (np.int64, np.int64, np.int64, np.uint64, np.uint64))]
    for begin in range(0, max(len(data) - length + 1, 0), SLICE):
        part = data[begin:begin + SLICE + length - 1]
        inside = np.ones(len(part) - length + 1, bool)
        for end in offsets[np.searchsorted(offsets, begin, "right"):]:
            if end - length + 1 > begin + len(inside):
                break
            inside[max(end - length + 1 - begin, 0):max(end - begin, 0)] = False
        hashes = SubstringHashes(part)
        names = mixed(hashes.of(np.arange(len(part) - anchor + 1), anchor))
        ranked = (names >> np.uint64(32) << np.uint64(32)) | np.arange(len(names), dtype=np.uint64)
        chosen = (lowest_in_window(ranked, length - anchor + 1) & np.uint64(0xFFFFFFFF)).astype(np.int64)
        at = np.flatnonzero(inside)
        new = np.ones(len(at), bool)
        new[1:] = (chosen[at[1:]] != chosen[at[:-1]]) | (at[1:] != at[:-1] + 1)
        first = at[new]
        last = at[np.append(np.flatnonzero(new)[1:] - 1, len(at) - 1)] if len(at) else first
        body = mixed(hashes.of(first, last + length - first)
                     + mixed(((chosen[first] - first) << 32 | (last - first)).view(np.uint64)))
        found.append((first + begin, last + begin, chosen[first] + begin, names[chosen[first]], body))
    first, last, place, names, body = (np.concatenate(x) for x in zip(*found))
    text = np.repeat(np.arange(len(texts)), np.diff(np.searchsorted(first, offsets)))
    first, last, place = (x - offsets[text] for x in (first, last, place))
    order = np.lexsort((body, text))
    new = np.ones(len(order), bool)
    new[1:] = (body[order[1:]] != body[order[:-1]]) | (text[order[1:]] != text[order[:-1]])
    counts = np.diff(np.append(np.flatnonzero(new), len(order)))
    times = np.zeros(len(order), np.int32)
    times[order[new]] = counts
    again = np.sort(order[np.repeat(counts, counts) > 1])
    one = np.flatnonzero(times)
    places = (x[one].astype(np.int32) for x in (first, last, place, times))
    parts = _lists(np.searchsorted(text[one], np.arange(len(texts) + 1)), "first last place times anchor body",
                   *places, names[one].view(np.int64), body[one].view(np.int64))
    return pa.StructArray.from_arrays([_covered(text[again], first[again], last[again], length, len(texts)), parts],
                                      ["spans", "parts"])


def repeated_here(data: np.ndarray, starts: np.ndarray, groups: np.ndarray, length: int) -> np.ndarray:
    """Which strings of ``length`` bytes equal another one of the same group."""
    repeated = np.zeros(len(starts), bool)
    in_slice = starts // SLICE
    for piece in np.unique(in_slice):
        at = np.flatnonzero(in_slice == piece)
        part = data[piece * SLICE:(piece + 1) * SLICE + length - 1]
        places, hashes = starts[at] - piece * SLICE, SubstringHashes(part)
        order = sort_suffixes(part, hashes, places, groups[at], length)
        a, b = order[:-1], order[1:]
        alike = np.flatnonzero(hashes.of(places[a], length) == hashes.of(places[b], length))
        alike = alike[equal_bytes(part, places[a[alike]], places[b[alike]], length)]
        repeated[at[a[alike]]] = repeated[at[b[alike]]] = True
    return repeated


def edge_blocks(texts: pa.Array, edges: pa.ListArray, length: int) -> pa.StructArray:
    """The strings of the given stretches: spans repeated inside this batch, and blocks.

    A block holds the strings that start in the same ``BLOCK`` places before their
    anchor. Its core are the bytes that all such strings share, wherever the stretch
    ends, so equal strings always lie in blocks of equal cores.
    """
    data, offsets = text_bytes(texts)
    flat, counts = edges.flatten(), edges.value_lengths().to_numpy(zero_copy_only=False)
    first, last, place, anchor = (flat.field(i).to_numpy(zero_copy_only=False).astype(np.int64)
                                  for i in range(4))
    sizes = last - first + 1
    text = np.repeat(np.repeat(np.arange(len(texts)), counts), sizes)
    own = np.arange(int(sizes.sum())) - np.repeat(np.cumsum(sizes) - sizes - first, sizes)
    distance = np.repeat(place, sizes) - own
    # Only strings with the same anchor at the same distance can be equal.
    groups = mixed(np.repeat(anchor, sizes).view(np.uint64) + distance.view(np.uint64))
    at = np.flatnonzero(repeated_here(data, own + offsets[text], groups, length))
    spans = _covered(text[at], own[at], own[at], length, len(texts))

    stretch = np.repeat(np.arange(len(sizes)), sizes)
    block = distance // BLOCK
    new = np.flatnonzero(np.append(True, (stretch[1:] != stretch[:-1]) | (block[1:] != block[:-1]))[:len(own)])
    final = np.append(new[1:], len(own)) - 1 if len(new) else new
    shift = offsets[text[new]]
    core = own[new] + distance[new] - block[new] * BLOCK + shift
    core_end = core - BLOCK + 1 + length
    columns = (own[new].astype(np.int32), own[final].astype(np.int32),
               _hashes(data, core, length - BLOCK + 1).view(np.int64))
    sides = (_strings(data, own[new] + shift, core), _strings(data, core_end, own[final] + shift + length))
    rows = pa.StructArray.from_arrays([*map(pa.array, columns), *sides],
                                      ["first", "last", "core", "left", "right"])
    blocks = pa.ListArray.from_arrays(
        pa.array(np.searchsorted(text[new], np.arange(len(texts) + 1)).astype(np.int32)), rows)
    return pa.StructArray.from_arrays([spans, blocks], ["spans", "blocks"])


def sliced(work: Callable[..., pa.Array], texts: pa.Array, *columns: pa.Array) -> pa.Array:
    """``work`` on some texts and their columns at a time: it needs many times the memory of its texts."""
    results, at = [], 0
    for part in slices(texts, SLICE):
        results.append(work(part, *(column.slice(at, len(part)) for column in columns)))
        at += len(part)
    return pa.concat_arrays(results)


def _hashes(data: np.ndarray, starts: np.ndarray, length: int) -> np.ndarray:
    """Hashes of the strings of ``length`` bytes at ``starts``."""
    result = np.zeros(len(starts), np.uint64)
    for begin in np.unique(starts // SLICE) * SLICE:
        at = np.flatnonzero(starts // SLICE * SLICE == begin)
        result[at] = mixed(SubstringHashes(data[begin:begin + SLICE + length - 1]).of(starts[at] - begin, length))
    return result


def _strings(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> pa.Array:
    """The bytes from each start to its end as a binary column."""
    lengths = ends - starts
    offsets = np.concatenate([[0], np.cumsum(lengths)])
    take = np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)
    return pa.BinaryArray.from_buffers(pa.binary(), len(starts), [
        None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data[take].tobytes())])


def _cut_out(text: bytes, spans: list[dict]) -> tuple[bytes, int]:
    """The text without the union of its spans, and the number of runs removed."""
    kept, at, runs = [], 0, 0
    for start, end in sorted((s["start"], s["end"]) for s in spans):
        if start > at or not runs:
            kept.append(text[at:start])
            runs += 1
        at = max(at, end)
    return b"".join([*kept, text[at:]]), runs


def _kept_bytes(texts: pa.Array, spans: pa.Array) -> pa.Array:
    rows = [_cut_out(t.as_py().encode(), s.as_py() or []) for t, s in zip(texts, spans)]
    kept, runs = zip(*rows) if rows else ((), ())
    return pa.StructArray.from_arrays([pa.array(kept, pa.binary()), pa.array(runs, pa.int64())], ["kept", "runs"])


def _kept_text(texts: pa.Array, spans: pa.Array) -> pa.Array:
    return pa.array([_cut_out(t.as_py().encode(), s.as_py())[0].decode("utf-8", "ignore")
                     for t, s in zip(texts, spans)], pa.string())


def repeated_spans(docs: DataFrame, length: int, *, key: str = "doc_id", text: str = "text") -> DataFrame:
    """The parts of each text covered by strings of ``length`` bytes that occur elsewhere too.

    Returns ``node`` (the key) and ``spans``, an array of (start, end) byte places that
    may touch or overlap; documents without repeats are absent. A string that starts at
    two places of one text is repeated as well, also when the two overlap. ``length`` is
    at least 32. Strings never
    reach over the end of a text, so NULL and short texts have none.
    """
    plain = docs.select(F.col(key).alias("node"), F.coalesce(F.col(text), F.lit("")).alias("text"))
    stretched = F.arrow_udf(lambda t: sliced(lambda part: stretches(part, length), t), STRETCHES)
    blocked = F.arrow_udf(lambda t, e: sliced(lambda *part: edge_blocks(*part, length), t, e), EDGES)
    cut = stored(plain.select("node", stretched("text").alias("s")).select("node", "s.*"), "stretches")
    whole, edges = _settled(cut.select("node", F.inline("parts")), "anchor", ["body"],
                            ["node", "first", "last", "place"])
    per_text = edges.groupBy("node").agg(
        F.sort_array(F.collect_list(F.struct("first", "last", "place", "anchor"))).alias("edges"))
    found = stored(plain.join(per_text, "node").select("node", blocked("text", "edges").alias("e"))
                   .select("node", "e.*"), "edge-blocks")
    blocks = found.select("node", F.lit(1).alias("times"), F.inline("blocks"))
    whole_blocks, open_blocks = _settled(blocks, "core", ["left", "right"], ["node", "first", "last"])
    matched = _matched_strings(open_blocks)
    spans = [part.select("node", F.col("first").alias("start"), (F.col("last") + length).alias("end"))
             for part in (whole, whole_blocks, matched)]
    own = (part.select("node", F.inline("spans")) for part in (cut, found))
    return (reduce(DataFrame.unionByName, [*own, *spans])
            .groupBy("node").agg(F.collect_list(F.struct("start", "end")).alias("spans")))


def _settled(parts: DataFrame, inner: str, outer: list[str], place: list[str]) -> tuple[DataFrame, DataFrame]:
    """Tell stretches that repeat as a whole from those that may repeat in part.

    ``inner`` identifies bytes that all strings of a stretch contain, ``outer`` the rest.
    If ``inner`` is unique, nothing repeats. Stretches that occur several ``times`` in their
    own text count, but are not returned as whole ones. The second table has the stretches that
    occur once but share ``inner`` with others, and one of each kind of whole ones to match them.
    """
    counted = parts.groupBy(inner, *outer).agg(F.sum("times").alias("times"), F.min(F.struct(*place)).alias("one"))
    shared = (counted.groupBy(inner).agg(F.sum("times").alias("all"), F.min("times").alias("least"))
              .where("all > 1"))
    verdicts = stored(counted.join(shared, inner).select(inner, *outer, "one", "times", "least"), "verdicts")
    whole = parts.where("times = 1").join(
        verdicts.where("times > 1").select(inner, *outer), [inner, *outer], "left_semi")
    return whole.select(*place), verdicts.where("least = 1").select("one.*", inner, *outer)


def _matched_strings(blocks: DataFrame) -> DataFrame:
    """The single strings of the blocks that occur more than once, as ``node``, ``first``, ``last``."""
    right = F.octet_length("right") - (F.col("last") - F.col("at"))
    strings = blocks.withColumn("at", F.explode(F.sequence("first", "last"))).select(
        "node", "at", "core", F.expr("substring(left, at - first + 1)").alias("left"),
        F.substring("right", F.lit(1), right).alias("right"))
    same = ["core", "left", "right"]
    again = strings.groupBy(*same).agg(F.count("*").alias("times")).where("times > 1").select(*same)
    return strings.join(again, same, "left_semi").select("node", F.col("at").alias("first"), F.col("at").alias("last"))


def remove_repeats(docs: DataFrame, length: int, *, key: str = "doc_id", text: str = "text") -> DataFrame:
    """The same rows, each text without the parts that ``repeated_spans`` finds.

    A character cut in half goes as well. Texts without repeats, also NULL, stay as
    they are. Every row counts as a text, also one whose key is NULL or occurs again.
    """
    named = docs.select(_row_hash(key, text).alias("row"), F.col(text).alias("text"), F.struct("*").alias("whole"))
    spans = repeated_spans(named, length, key="row")
    cut = F.when(F.col("spans").isNull(), F.col("text")).otherwise(
        F.arrow_udf(_kept_text, "string")(F.coalesce("text", F.lit("")), F.coalesce("spans", F.array())))
    return (named.join(spans, F.col("row") == F.col("node"), "left")
            .select(F.col("whole").withField(f"`{text}`", cut).alias("whole")).select("whole.*"))


def document_repeats_from(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What stays of every document without the 400-byte strings that occur twice."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    docs = docs.withColumn("_row", _row_hash("doc_id", "text"))
    spans = repeated_spans(docs, 400, key="_row")
    size = F.octet_length("text").cast("long")
    return docs.join(spans, F.col("_row") == F.col("node"), "left").withColumn(
        "cut", F.arrow_udf(_kept_bytes, "struct<kept:binary,runs:long>")("text", "spans")).select(
        "doc_id", size.alias("n_bytes"), (size - F.octet_length("cut.kept")).alias("n_removed"),
        F.col("cut.runs").alias("n_spans"), F.sha2("cut.kept", 256).alias("kept_sha256"),
        F.make_valid_utf8(F.col("cut.kept").cast("string")).alias("text"))
