"""Search, sharding, mixing, URL rules and archives on small rows made up for the tests."""

import base64
import hashlib

import numpy as np

from qualitymeter.llm import topk, urlfilter, warc
from qualitymeter.llm.mixing import mix_sources, planned_copies
from qualitymeter.llm.sharding import shard_documents
from qualitymeter.session import work_path


def test_top_products_equal_brute_force(spark, monkeypatch):
    monkeypatch.setattr(topk, "SHARD_ROWS", 40)
    monkeypatch.setattr(topk, "LEAF_ROWS", 8)
    vectors = np.random.default_rng(3).integers(-9, 9, (150, 6))
    vectors[50:80] = vectors[50]
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)] + [(500, None), (501, [1, None, 2, 3, 4, 5]), (502, [7]), (None, [9] * 6)]
    table = spark.createDataFrame(rows, "vec_id long, vector array<long>")
    asked = table.where("vec_id % 7 = 0")
    found = {}
    for r in topk.top_products(table, asked.union(asked), 5).orderBy("query_id", "rank").collect():
        found.setdefault(r["query_id"], []).append((r["vec_id"], r["score"]))
    scores = vectors @ vectors.T
    assert found == {q: [(int(i), int(scores[q, i])) for i in np.lexsort((np.arange(150), -scores[q])) if i != q][:5]
                     for q in range(0, 150, 7)}


def test_equal_texts_share_a_shard_of_nearly_equal_bytes(spark):
    texts = [None, "", *["copy" * 20] * 30, *(f"text {i} " * (i % 17) for i in range(400))]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    rows = shard_documents(docs, 4).collect()
    assert len(rows) == len(texts)
    homes, loads, slots = {}, [0] * 4, [[] for _ in range(4)]
    for r in rows:
        homes.setdefault(texts[r["doc_id"]] or "", set()).add(r["shard"])
        loads[r["shard"]] += r["size"]
        slots[r["shard"]].append(r["slot"])
    assert all(len(h) == 1 for h in homes.values())
    assert max(loads) - min(loads) < 0.01 * sum(loads)
    assert all(sorted(s) == list(range(len(s))) for s in slots)


def test_mix_meets_targets_with_a_cap(spark):
    rows = [(i, "word " * (1 + i % 3), source) for i, source in
            enumerate(["a"] * 300 + ["b"] * 3000 + ["c"] * 2000 + [None] * 500)] + [(9000, None, "b"), (9001, "", "d")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    plan = planned_copies(docs, (5, 2, 1)).collect()
    total = sum(r["size"] for r in plan)
    targets = {r["source"]: (r["target"], r["source_size"]) for r in plan}
    # Source a stops at three times its size; b, c and NULL (weights 2, 1, 2) share the rest, d is empty.
    assert targets["a"][0] == 3 * targets["a"][1] and targets["d"][0] == 0
    assert abs(sum(t for t, _ in targets.values()) - total) < 1e-6 * total
    for source, (target, _) in targets.items():
        taken = sum(r["copies"] * r["size"] for r in plan if r["source"] == source)
        assert abs(taken - target) <= 0.01 * target
    assert max(r["copies"] for r in plan) <= 3
    mixed = mix_sources(docs, (5, 2, 1))
    assert mixed.columns == docs.columns and mixed.count() == sum(r["copies"] for r in plan)


def test_repeated_rows_and_rows_without_a_key_are_mixed_like_others(spark):
    docs = spark.createDataFrame([(1, "a b", "x"), (1, "a b", "x"), (None, "c", "x")],
                                 "doc_id long, text string, source string")
    assert sorted(map(str, mix_sources(docs, (1,)).collect())) == sorted(map(str, docs.collect()))


def test_longest_rule_wins_and_filters_are_exact(spark):
    urls = {"http://a.NET/x": ("net/", "block"), "http://a.net": (None, "allow"),
            "https://example.net/en/1?q": ("example.net/en/", "allow"), "http://notexample.net/en/": ("net/", "block"),
            "http://x.org/fr/": ("org/fr/", "allow"), "http://net/": ("net/", "block"), "no address": (None, "allow"),
            None: (None, "allow"), "://": (None, "allow"), "http://example.com/de/#a": ("example.com/de/", "block")}
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    rules = spark.createDataFrame(urlfilter.RULES, "host string, path string, verdict string")
    for limit in (urlfilter.MAX_FILTER_BYTES, 8):
        found = urlfilter.judge_urls(pages, rules, max_filter_bytes=limit).collect()
        assert {r["url"]: (r["rule"], r["verdict"]) for r in found} == urls


def test_cascade_answers_exactly_for_many_keys(spark):
    keys = spark.range(20_000).select(urlfilter.key_hashes("id").alias("h"), (urlfilter.F.col("id") % 9 == 0).alias("listed"))
    rows = keys.select("h.*", "listed")
    cascade = urlfilter.build_cascade(rows)
    table = rows.toPandas()
    assert len(cascade.levels) > 2
    assert (cascade.contains(table["one"].to_numpy(), table["two"].to_numpy()) == table["listed"]).all()


def test_archives_return_what_was_written(spark):
    warc.register(spark)
    html = ["<p>é</p>", None, "", "<p>é</p>", "\r\n\r\nWARC/1.1\r\n\r\n", "y" * 300_000, "<p>é</p>"]
    pages = spark.createDataFrame([(i, f"http://h/{i}\n", h) for i, h in enumerate(html)],
                                  "page_id long, url string, html string")
    path = work_path(spark, "archive-test")
    warc.archive_rows(pages).write.format("warc").mode("append").save(path)
    rows = {r["record_id"]: r for r in spark.read.format("warc").load(path).collect()}
    assert len(rows) == len(html)
    last = {(h or ""): i for i, h in enumerate(html)}
    for i, text in enumerate(html):
        row, data = rows[f"urn:page:{i}"], (text or "").encode()
        assert row["payload_digest"] == base64.b32encode(hashlib.sha1(data).digest()).decode()
        assert row["payload_length"] == len(data)
        if last[text or ""] == i:
            assert (row["record_type"], bytes(row["payload"]), row["refers_to"]) == ("response", data, None)
        else:
            assert (row["record_type"], row["payload"]) == ("revisit", None)
            assert row["refers_to"] == f"urn:page:{last[text or '']}"
    revisits = spark.read.format("warc").option("payload", "false").load(path).where("record_type = 'revisit'")
    assert revisits.count() == 3


def test_pages_without_a_key_are_archived_whole(spark):
    pages = spark.createDataFrame([(None, "u", "<p>x</p>"), (None, "v", "<p>y</p>"), (3, "w", "<p>y</p>")],
                                  "page_id long, url string, html string")
    warc.register(spark)
    path = work_path(spark, "keyless-archive")
    warc.archive_rows(pages).write.format("warc").mode("append").save(path)
    rows = spark.read.format("warc").load(path).collect()
    assert sorted((r["target_uri"], r["record_type"], bytes(r["payload"])) for r in rows) == [
        ("u", "response", b"<p>x</p>"), ("v", "response", b"<p>y</p>"), ("w", "response", b"<p>y</p>")]
