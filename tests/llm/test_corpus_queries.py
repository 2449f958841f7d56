"""The corpus queries over whole tables against plain versions, and odd inputs of operators."""

import gzip
import hashlib
import math
import re
from collections import Counter, defaultdict

import pytest

import corpus_pipeline
from qualitymeter.llm import mixing, ngramjoin, quality, repeats, sharding, urlfilter, warc
from qualitymeter.session import work_path
from qualitymeter.tables import read_table


def texts_of(spark, tables):
    return {r.doc_id: r.text or "" for r in read_table(spark, tables, "documents").collect()}


def test_documents_lose_the_bytes_of_long_repeats(spark, sf0001):
    texts, length = {k: t.encode() for k, t in texts_of(spark, sf0001).items()}, 400
    seen = Counter(t[i:i + length] for t in texts.values() for i in range(len(t) - length + 1))
    for row in repeats.document_repeats_from(spark, sf0001).collect():
        text = texts[row.doc_id]
        gone = bytearray(len(text))
        for i in range(len(text) - length + 1):
            if seen[text[i:i + length]] > 1:
                gone[i:i + length] = b"\x01" * length
        kept = bytes(b for b, g in zip(text, gone) if not g)
        assert (row.n_bytes, row.n_removed, row.n_spans) == (len(text), sum(gone), len(re.findall(b"\x01+", gone)))
        assert row.kept_sha256 == hashlib.sha256(kept).hexdigest()
        assert row.text == kept.decode("utf-8", "replace") or b"\xef\xbf\xbd" in row.text.encode()


def test_mix_comes_near_the_targets_of_all_sources(spark, sf0001):
    rows = mixing.source_mix_from(spark, sf0001).collect()
    source_of = {r.doc_id: r.source for r in read_table(spark, sf0001, "documents").collect()}
    sizes, found, taken = Counter(), {}, Counter()
    for r in rows:
        sizes[source_of[r.doc_id]] += r.size
        taken[source_of[r.doc_id]] += r.taken
        found[source_of[r.doc_id]] = r.target
        assert r.taken <= 3 * r.size and (not r.size or r.taken % r.size == 0)
    order = sorted(sizes, key=lambda s: (s is None, s))
    weights = {s: (5, 2, 1)[i % 3] for i, s in enumerate(order)}
    target, left, open_ones = {}, sum(sizes.values()), set(order)
    while open_ones:
        share = left / sum(weights[s] for s in open_ones)
        full = {s for s in open_ones if share * weights[s] > 3 * sizes[s]} or open_ones
        for s in full:
            target[s] = min(share * weights[s], 3 * sizes[s])
        if full == open_ones:
            break
        left -= sum(target[s] for s in full)
        open_ones -= full
    for s in order:
        assert math.isclose(found[s], target[s], rel_tol=1e-9)
        assert abs(taken[s] - target[s]) <= 0.1 * target[s] + 50


def test_shards_are_a_longest_first_schedule(spark, sf0001):
    rows, texts = sharding.document_shards_from(spark, sf0001).collect(), texts_of(spark, sf0001)
    places, loads, groups, slots = defaultdict(set), Counter(), Counter(), defaultdict(list)
    for r in rows:
        assert r.size == len(texts[r.doc_id].encode()) + 8
        places[texts[r.doc_id]].add(r.shard)
        groups[texts[r.doc_id]] += r.size
        loads[r.shard] += r.size
        slots[r.shard].append(r.slot)
    assert all(len(shards) == 1 for shards in places.values())
    assert all(sorted(found) == list(range(len(found))) for found in slots.values())
    least = [0] * 24
    for size in sorted(groups.values(), reverse=True):
        least[least.index(min(least))] += size
    assert max(loads.values()) <= max(least) * 1.01


def test_compiled_rules_give_the_plain_sum_of_their_weights(spark, sf0001):
    docs, labels = read_table(spark, sf0001, "documents"), read_table(spark, sf0001, "labels")
    model = quality.fit_rules(docs, labels)
    names = quality.text_statistics(docs["text"])
    scored = quality.score_documents(docs, model).select("score", *[c.alias(f"s_{n}") for n, c in names.items()])
    for row in scored.collect():
        odds = model.intercept + sum(weight for weight, rule in model.rules if all(
            (row[f"s_{n}"] <= bound) == (sign == "<=") for n, sign, bound in rule))
        assert math.isclose(row.score, 1 / (1 + math.exp(-odds)), rel_tol=1e-9)
    held = [r for r in quality.document_quality_from(spark, sf0001).collect() if r.held_out]
    truth = {r.doc_id: r.quality for r in labels.collect()}
    known = [r for r in held if r.doc_id in truth]
    assert sum(r.predicted == truth[r.doc_id] for r in known) >= 0.9 * len(known)


CLASHING = ["_key", "_row", "_keys", "_spans", "_found", "_statistics", "_source", "_rate", "row", "whole", "node", "key", "page"]


def test_columns_with_names_used_inside_stay_as_they_are(spark):
    passage = " ".join(f"word{i}" for i in range(60))
    rows = [(1, passage, "x", "u://a/b"), (2, passage + " more", "x", None), (3, "other " + passage[:40], "y", "u://b")]
    docs = spark.createDataFrame([(*r, *map(str, range(len(CLASHING)))) for r in rows],
                                 ["doc_id", "text", "source", "url", *CLASHING])
    rules = spark.createDataFrame([], "host string, path string, verdict string")
    for result in (ngramjoin.keep_one_of_each(docs), repeats.remove_repeats(docs, 100), mixing.mix_sources(docs, (1,)),
                   urlfilter.judge_urls(docs, rules), quality.score_documents(docs, quality.RuleModel(0.0, []))):
        assert result.columns[:len(docs.columns)] == docs.columns
        kept = result.select(*CLASHING).collect()
        assert kept and {tuple(r) for r in kept} == {tuple(map(str, range(len(CLASHING))))}


def test_pages_without_rules_get_the_default(spark):
    pages = spark.createDataFrame([(1, "http://a.b/c"), (2, None)], "page_id long, url string")
    rules = spark.createDataFrame([], "host string, path string, verdict string")
    assert {(r.rule, r.verdict) for r in urlfilter.judge_urls(pages, rules).collect()} == {(None, "allow")}


@pytest.mark.parametrize("pack", [gzip.compress, bytes], ids=["one member", "plain"])
def test_records_of_other_writers_are_all_read(spark, tmp_path, pack):
    # Records made up for the test; the second is larger than one read.
    bodies = [b"first", b"\r\n\r\n" + b"x" * 200_000, b""]
    records = b"".join(b"WARC/1.0\r\nWARC-Type: resource\r\nWARC-Record-ID: <urn:%d>\r\nContent-Length: %d\r\n\r\n%b\r\n\r\n"
                       % (i, len(body), body) for i, body in enumerate(bodies))
    (tmp_path / ("a.warc.gz" if pack is gzip.compress else "a.warc")).write_bytes(pack(records))
    warc.register(spark)
    archive = spark.read.format("warc").load(str(tmp_path))
    assert {r.record_id: bytes(r.payload) for r in archive.collect()} == {f"urn:{i}": body for i, body in enumerate(bodies)}
    assert [bytes(r.payload) for r in archive.where("record_id = 'urn:2'").collect()] == [b""]
    assert spark.read.format("warc").option("payload", "false").load(str(tmp_path)).count() == 3


def test_operators_take_empty_tables(spark):
    docs = spark.createDataFrame([], "doc_id long, text string, source string, url string, page_id long, html string")
    rules = spark.createDataFrame(urlfilter.RULES, "host string, path string, verdict string")
    labels = spark.createDataFrame([], "doc_id long, quality int")
    path = work_path(spark, "empty-archive")
    warc.register(spark)
    warc.archive_rows(docs).write.format("warc").mode("append").save(path)
    for result in (urlfilter.judge_urls(docs, rules), spark.read.format("warc").load(path), mixing.mix_sources(docs, (5, 2)),
                   quality.score_documents(docs, quality.fit_rules(docs, labels)), sharding.shard_documents(docs, 3)):
        assert result.isEmpty()


def test_pipeline_turns_documents_into_tokens(spark, sf0001):
    tokens = corpus_pipeline.run(spark, sf0001).collect()
    texts = texts_of(spark, sf0001)
    assert tokens and {r.doc_id for r in tokens} <= set(texts)
    assert len(corpus_pipeline.STAGES) == 5
    # Nothing but whole passages was cut, so what is left is found in the document in order.
    for row in tokens[:50]:
        original = iter(texts[row.doc_id])
        assert all(c in original for c in row.text)
        assert len(row.ids) == len(row.starts) == len(row.ends)
