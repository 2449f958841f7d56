"""URL filter lists as Bloom filter cascades.

The first filter encodes the listed keys. Some unlisted keys of the corpus pass it
by chance; the second filter encodes exactly those, the third the listed keys that
pass the second, and so on until nothing passes wrongly. For every key that occurs
in the corpus the cascade then answers exactly, without joining pages to the list.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from qualitymeter.llm.worktables import stored
from qualitymeter.tables import read_table

VERDICTS = ("allow", "block")
RULES = [("net", "/", "block"), ("example.net", "/en/", "allow"),
         ("example.com", "/de/", "block"), ("org", "/fr/", "allow")]
RESULTS = ("host", "path", "rule", "verdict")
MAX_FILTER_BYTES = 16 << 20


class FilterCascade:
    """Bloom filters in turn for listed keys and for the false positives before them.

    A key is a pair of 64-bit hashes. Each level holds its 64-bit words and the
    number of probes.
    """

    def __init__(self) -> None:
        self.levels: list[tuple[np.ndarray, int]] = []

    def passes(self, level: int, one: np.ndarray, two: np.ndarray) -> np.ndarray:
        words, probes = self.levels[level]
        result = np.ones(len(one), bool)
        for probe in range(probes):
            at = _positions(one, two, level, probe, len(words) * 64)
            result &= (words[at >> 6] >> (at & 63).astype(np.uint64)) & np.uint64(1) == 1
        return result

    def contains(self, one: np.ndarray, two: np.ndarray) -> np.ndarray:
        """Whether each key is listed; exact for the keys that the cascade was built over."""
        listed = np.zeros(len(one), bool)
        open_keys = np.arange(len(one))
        for level in range(len(self.levels)):
            open_keys = open_keys[self.passes(level, one[open_keys], two[open_keys])]
            listed[open_keys] = level % 2 == 0
        return listed


def _positions(one: np.ndarray, two: np.ndarray, level: int, probe: int, bits: int) -> np.ndarray:
    """Bit positions of one probe. Every level and probe mixes the hashes anew."""
    mixed = one.view(np.uint64) + two.view(np.uint64) * np.uint64(2 * (64 * level + probe) + 1)
    mixed = (mixed ^ (mixed >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    mixed = (mixed ^ (mixed >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return ((mixed ^ (mixed >> np.uint64(31))) % np.uint64(bits)).astype(np.int64)


def key_hashes(key: Column) -> Column:
    return F.struct(F.xxhash64(key).alias("one"), F.xxhash64(F.lit(1), key).alias("two"))


def build_cascade(keys: DataFrame) -> FilterCascade:
    """Build a cascade over ``keys``: distinct rows of ``one``, ``two`` and ``listed``.

    The keys are every key that will ever be asked for. Filters are filled by Spark;
    only their finished words reach the driver. No listed keys give an empty cascade.
    """
    cascade = FilterCascade()
    counts = dict(keys.groupBy("listed").count().collect())
    inside, outside = keys.where("listed"), keys.where("NOT listed")
    n_inside, n_outside = counts.get(True, 0), counts.get(False, 0)
    while n_inside:
        # The first filter is tight, the later ones pass half, which keeps the total small.
        chance = min(0.5, math.sqrt(0.5) * n_inside / max(n_outside, 1)) if not cascade.levels else 0.5
        cascade.levels.append(_filled(inside, n_inside, len(cascade.levels), chance))
        level = len(cascade.levels) - 1
        wrong = stored(outside.where(_passes(cascade, level)(F.col("one"), F.col("two"))),
                       "false-positives")
        inside, outside = wrong, inside
        n_inside, n_outside = wrong.count(), n_inside
    return cascade


def _passes(cascade: FilterCascade, level: int):
    @F.arrow_udf("boolean")
    def passes(one: pa.Array, two: pa.Array) -> pa.Array:
        return pa.array(cascade.passes(level, one.to_numpy(zero_copy_only=False),
                                       two.to_numpy(zero_copy_only=False)))
    return passes


def _filled(keys: DataFrame, count: int, level: int, chance: float) -> tuple[np.ndarray, int]:
    words = filter_bytes(count, chance) // 8
    probes = max(1, round(-math.log2(chance)))

    @F.arrow_udf("array<long>")
    def places(one: pa.Array, two: pa.Array) -> pa.Array:
        hashes = [x.to_numpy(zero_copy_only=False) for x in (one, two)]
        found = np.stack([_positions(*hashes, level, p, words * 64) for p in range(probes)], axis=1)
        offsets = np.arange(0, found.size + 1, probes, dtype=np.int32)
        return pa.ListArray.from_arrays(pa.array(offsets), pa.array(found.ravel()))

    filled = np.zeros(words, np.uint64)
    rows = (keys.select(F.explode(places("one", "two")).alias("at"))
            .groupBy(F.shiftright("at", 6).alias("word"))
            .agg(F.bit_or(F.expr("shiftleft(1L, cast(at & 63 as int))")).alias("bits")).toArrow())
    filled[rows["word"].to_numpy()] = rows["bits"].to_numpy().view(np.uint64)
    return filled, probes


def filter_bytes(count: int, chance: float) -> int:
    """Size of a filter for ``count`` keys that wrongly passes others with ``chance``."""
    return 8 * math.ceil(max(1, -count * math.log(chance) / math.log(2) ** 2) / 64)


def url_parts(url: Column) -> tuple[Column, Column]:
    """Host (A-Z lower-cased) and path; both empty for NULL or an address without ``://``."""
    after = F.regexp_extract(url, r"(?s)^.*?://(.*)$", 1)
    host = F.regexp_extract(after, r"^[^/?#]*", 0)
    path = F.regexp_extract(after, r"^[^/?#]*([^?#]*)", 1)
    lower = F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    return F.coalesce(lower, F.lit("")), F.coalesce(path, F.lit(""))


def judge_urls(pages: DataFrame, rules: DataFrame, *, url: str = "url", default: str = "allow",
               max_filter_bytes: int = MAX_FILTER_BYTES) -> DataFrame:
    """Add ``host``, ``path``, the longest fitting ``rule`` and its ``verdict``.

    ``rules`` has ``host``, ``path`` and ``verdict`` (allow or block). A rule fits its
    host and all subdomains if the page's path starts with the rule's path. Of two
    rules of equal length the one with the longer host wins; a rule listed with both
    verdicts blocks. Without a fitting rule, ``rule`` is NULL and the verdict is
    ``default``; so are pages without a usable address. Columns of ``pages`` with these
    four names are replaced.

    Each page offers one key per shape of rule (labels in the host, length of the
    path), and two cascades tell which keys are listed. A list whose filters would
    exceed ``max_filter_bytes`` is split by key hash and applied part by part.
    """
    listed = rules.select(F.concat("host", "path").alias("key"), "verdict",
                          F.size(F.split("host", r"\.")).alias("labels"),
                          F.length("path").alias("letters"))
    shapes = [tuple(r) for r in listed.select("labels", "letters").distinct().collect()]
    host, path = url_parts(F.col(url))
    judged = pages.select(F.struct("*").alias("page"), host.alias("host"), path.alias("path"))
    judged = judged.withColumn("_keys", _rule_keys(shapes))
    hashed = F.transform("_keys", lambda k: key_hashes(k["key"]))
    asked = judged.select(F.explode("_keys.key").alias("key")).select(
        "key", *(F.lit(False).alias(v) for v in VERDICTS))
    known = listed.select("key", *((F.col("verdict") == v).alias(v) for v in VERDICTS))
    universe = stored(asked.unionByName(known).groupBy("key")
                      .agg(*(F.max(v).alias(v) for v in VERDICTS))
                      .select(key_hashes(F.col("key")).alias("h"), *VERDICTS)
                      .select("h.*", *VERDICTS), "url-keys")
    n_keys, n_listed = universe.agg(F.count("*"), F.count_if(F.greatest(*VERDICTS))).first()
    size = filter_bytes(n_listed, min(0.5, max(n_listed, 1) / max(n_keys, 1) / 2))
    parts = -(-size // max_filter_bytes)
    codes = []
    for part in range(parts):
        own = universe.where(F.pmod("one", F.lit(parts)) == part)
        cascades = [build_cascade(own.select("one", "two", F.col(v).alias("listed")))
                    for v in VERDICTS]
        judged = judged.withColumn(f"_codes{part}", _codes(cascades, parts, part)(hashed))
        codes.append(F.col(f"_codes{part}"))
        if parts > 1:
            judged = stored(judged, "judged-urls")
    code = reduce(lambda a, b: F.zip_with(a, b, F.greatest), codes)
    found = F.get(F.filter(F.arrays_zip(F.col("_keys.key").alias("key"), code.alias("code")),
                           lambda x: x["code"] > 0), 0)
    names = F.array(*map(F.lit, VERDICTS))
    return judged.withColumn("_found", found).select(
        *(F.col("page").getField(c).alias(c) for c in pages.columns if c not in RESULTS), "host", "path", F.col("_found.key").alias("rule"),
        F.coalesce(F.get(names, F.col("_found.code") - 1), F.lit(default)).alias("verdict"))


def _rule_keys(shapes: Sequence[tuple[int, int]]) -> Column:
    """The keys by which rules of the given shapes could fit a page, longest first."""
    labels = F.size(F.split("host", r"\."))
    keys = []
    for wanted, letters in shapes:
        suffix = F.substring_index("host", ".", -wanted)
        key = F.concat(suffix, F.substring("path", 1, letters))
        keys.append(F.when((F.col("host") != "") & (labels >= wanted) & (F.length("path") >= letters),
                           F.struct((-F.length(key)).alias("order"),
                                    (-F.length(suffix)).alias("host_order"), key.alias("key"))))
    return F.sort_array(F.array_compact(F.array(*keys).cast("array<struct<order:int,host_order:int,key:string>>")))


def _codes(cascades: list[FilterCascade], parts: int, part: int):
    @F.arrow_udf("array<int>")
    def codes(keys: pa.Array) -> pa.Array:
        """For each key: 0 if unlisted, else 1 plus the place of its verdict."""
        flat = keys.flatten()
        one, two = (flat.field(i).to_numpy(zero_copy_only=False) for i in (0, 1))
        result = np.zeros(len(one), np.int32)
        for code, cascade in enumerate(cascades, 1):
            result[cascade.contains(one, two)] = code
        result[one % parts != part] = 0
        offsets = np.concatenate([[0], np.cumsum(keys.value_lengths().to_numpy(zero_copy_only=False))])
        return pa.ListArray.from_arrays(pa.array(offsets.astype(np.int32)), pa.array(result))
    return codes


def page_verdicts_from(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Judge all pages by four rules on top-level domains, hosts and language folders."""
    rules = spark.createDataFrame(RULES, "host string, path string, verdict string")
    judged = judge_urls(read_table(spark, tables_dir, "pages").select("page_id", "url"), rules)
    return judged.select("page_id", "host", "path", "rule", "verdict")
