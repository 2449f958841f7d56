"""Whitening, resampling and overlap search against plain versions of the same sums."""

import hashlib
import math
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from qualitymeter.llm.numbering import numbered
from qualitymeter.llm.overlaps import drop_overlapping, find_overlaps
from qualitymeter.llm import overlaps
from qualitymeter.llm.resampling import draw_like_target, rank_by_target
from qualitymeter.llm.whitening import on_grid, whiten
from qualitymeter.tables import read_table

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
TEXTS = "doc_id long, text string, item_id string"


def words(text):
    return WORD.findall((text or "").translate(LOWER))


# Texts made up for these tests.
ODD_DOCS = [
    (1, None, "x"), (2, "", "x"), (3, "ÉTÉ Zebra-zoo 42", "x"), (4, "a b c d e f g h i j k l m", "x"),
    (5, "Q a b c d e f g h i j a b c d e f g h i j", "x"), (6, "!!! ...", None), (7, "zebra  ZOO", "x"),
    (8, "w" * 70_000 + " zebra zoo", "x"), (9, "a b c d e f g h i", None), (None, "no key but zebra zoo", "x"),
    (10, "zebra " * 3000 + "zoo", "x"), (10, "zebra " * 3000 + "zoo", "x"), (11, "\x00\x7f`zebra{zoo", "x")]
ODD_ITEMS = [("b", "A b c d e f g h i j k"), ("a", "zebra zoo"), ("10", "b c d e f g h i j K"), ("c", None), ("d", "?"),
             ("e", "Zebra, ZOO")]


def plain_overlaps(docs, items, width=10):
    windows = defaultdict(set)
    for name, text in items:
        found = words(text)
        for i in range(max(len(found) - width, 0) + 1 if found else 0):
            windows[tuple(found[i:i + width])].add(str(name))
    sizes = {len(w) for w in windows}
    for key, text in docs:
        found, hit, names = words(text), set(), set()
        for i in range(len(found)):
            for size in sizes:
                if (run := tuple(found[i:i + size])) in windows and len(run) == size:
                    hit.update(range(i, i + size))
                    names |= windows[run]
        yield key, len(found), len(hit), sorted(names)


def found_overlaps(docs, items):
    return Counter((r.doc_id, r.n_words, r.n_hit, tuple(r["items"])) for r in find_overlaps(docs, items).collect())


def expected_overlaps(docs, items):
    return Counter((k, n, h, tuple(i)) for k, n, h, i in plain_overlaps(docs, items))


@pytest.mark.parametrize("block", [1 << 23, 12])
def test_overlaps_of_odd_texts(spark, monkeypatch, block):
    monkeypatch.setattr(overlaps, "BLOCK_BYTES", block)
    docs = spark.createDataFrame(ODD_DOCS, TEXTS)
    items = spark.createDataFrame(ODD_ITEMS, "item_id string, text string")
    assert found_overlaps(docs, items) == expected_overlaps([r[:2] for r in ODD_DOCS], ODD_ITEMS)
    clean = {r.doc_id for r in drop_overlapping(docs, items).collect()}
    assert clean == {1, 2, 6, 9}


def test_overlaps_of_tables(spark, sf0001):
    docs, items = read_table(spark, sf0001, "documents"), read_table(spark, sf0001, "benchmark")
    expected = expected_overlaps(docs.select("doc_id", "text").collect(), items.select("item_id", "text").collect())
    assert found_overlaps(docs, items) == expected
    assert any(hit for _, _, hit, _ in expected)


def test_overlaps_of_empty_tables(spark):
    docs, items = spark.createDataFrame(ODD_DOCS, TEXTS), spark.createDataFrame(ODD_ITEMS, "item_id string, text string")
    assert find_overlaps(docs.limit(0), items).count() == 0
    assert drop_overlapping(docs, items.limit(0)).count() == len(ODD_DOCS)


def test_spans_are_the_longest_matches(spark):
    docs = spark.createDataFrame([(5, "Q a b c d e f g h i j k, then zebra zoo")], "doc_id long, text string")
    items = spark.createDataFrame(ODD_ITEMS, "item_id string, text string")
    row = find_overlaps(docs, items).first()
    assert [tuple(s) for s in row.spans] == [(1, 12), (13, 15)]


def plain_ranks(docs, target, percent, least):
    def features(text):
        found = words(text)
        return [zlib.crc32(" ".join(found[i:i + n]).encode()) % 10_000
                for n in (1, 2, 3) for i in range(len(found) - n + 1)]
    corpus = Counter(b for _, text in docs for b in features(text))
    wanted = Counter(b for text in target for b in features(text))
    s_all, t_all = sum(corpus.values()), sum(wanted.values())

    def gain(b):
        return math.floor(1000 * math.log((wanted[b] + 1) * (s_all + 10_000) / ((corpus[b] + 1) * (t_all + 10_000))))
    rows, drawable = [], []
    for key, text in docs:
        found = features(text)
        weight = sum(map(gain, found))
        h = int(hashlib.sha256(f"42:{'' if key is None else key}".encode()).hexdigest()[:8], 16)
        score = weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296)))
        rows.append((key, len(found), weight, score))
        if len(words(text)) >= least:
            drawable.append((-score, key))
    drawn = sorted(drawable)[:len(drawable) * percent // 100]
    ranks = {key: i for i, (_, key) in enumerate(drawn, 1)}
    return Counter((*row, ranks.get(row[0])) for row in rows)


def test_ranks_of_tables(spark, sf0001):
    docs, items = read_table(spark, sf0001, "documents"), read_table(spark, sf0001, "benchmark")
    ranked = rank_by_target(docs, items)
    expected = plain_ranks(docs.select("doc_id", "text").collect(), [r.text for r in items.collect()], 5, 20)
    assert Counter(map(tuple, ranked.collect())) == expected
    assert {r.doc_id for r in draw_like_target(docs, items).collect()} == {row[0] for row in expected if row[4]}


def test_ranks_of_odd_texts(spark):
    rows = [r for r in ODD_DOCS if r[0] != 10]
    docs = spark.createDataFrame(rows, TEXTS)
    items = spark.createDataFrame(ODD_ITEMS, "item_id string, text string")
    expected = plain_ranks([r[:2] for r in rows], [t for _, t in ODD_ITEMS], 40, 2)
    assert Counter(map(tuple, rank_by_target(docs, items, percent=40, least_words=2).collect())) == expected
    assert rank_by_target(docs.limit(0), items).count() == 0
    assert rank_by_target(docs, items.limit(0)).count() == len(rows)


def test_numbers_have_no_gaps(spark):
    rows = spark.range(1000).selectExpr("id", "id % 7 AS part").repartition(5)
    found = numbered(rows, [F.desc("part"), F.asc("id")], "place").collect()
    assert [r.id for r in sorted(found, key=lambda r: r.place)] == sorted(range(1000), key=lambda i: (-(i % 7), i))
    assert sorted(r.place for r in found) == list(range(1, 1001))


def check_whitened(rows, found, components):
    """``found`` against eigenvectors of the plain covariance matrix."""
    grid = {key: [math.floor(64 * float(c)) + 1_000_000 for c in vector] for key, vector in rows}
    fitted = np.array(sorted(set(map(tuple, grid.values()))))
    mean, count = fitted.mean(axis=0), len(fitted)
    covariance = np.cov((fitted - mean).T, bias=True)
    values, vectors = np.linalg.eigh(covariance)
    values, vectors = values[::-1], vectors[:, ::-1]
    by_key = defaultdict(dict)
    for r in found:
        by_key[r.vec_id][r.component] = r
    assert set(by_key) == set(grid)
    sums = [sum(int(x) for x in column) for column in fitted.T]
    for component in range(1, components + 1):
        ours = np.array([by_key[key][component].whitened for key in grid])
        plain = (np.array(list(grid.values())) - mean) @ vectors[:, component - 1] / math.sqrt(values[component - 1])
        assert min(np.abs(ours - plain).max(), np.abs(ours + plain).max()) < 1e-7
        share = by_key[next(iter(grid))][component].explained
        assert math.isclose(share, values[component - 1] / values.sum(), rel_tol=1e-9)
    for key, vector in grid.items():
        row = by_key[key][1]
        assert row.deviation == sum((count * x - s) ** 2 for x, s in zip(vector, sums))
        assert row.n == count and row.identity_error < 1e-9 and max(by_key[key]) == components


def test_whitened_embeddings(spark, sf0001):
    table = read_table(spark, sf0001, "embeddings")
    whole = table.where(on_grid("embedding").isNotNull())
    check_whitened([(r.vec_id, r.embedding) for r in whole.collect()], whiten(table).collect(), 16)


def test_whitening_of_odd_vectors(spark):
    nan, inf = float("nan"), float("inf")
    good = [(1, [1.0, 2.0, 0.5]), (2, [0.0, -1.0, 0.5]), (3, [4.0, 0.25, 0.5]), (4, [1.0, 2.0, 0.5]), (5, [2.0, 2.5, 0.5])]
    odd = [(6, None), (7, [1.0, None, 2.0]), (8, [nan, 1.0, 1.0]), (9, [1.0, -inf, 1.0]), (10, []), (11, [1.0])]
    kind = "vec_id long, embedding array<float>, component int"
    table = spark.createDataFrame([(*r, 0) for r in good + odd], kind)
    # The third entry never varies, so two components are left.
    check_whitened(good, whiten(table).collect(), 2)
    assert whiten(table.limit(0)).count() == 0
    assert whiten(table.where("vec_id IN (1, 4)")).count() == 0
