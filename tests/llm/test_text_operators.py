"""Operators on texts against direct computations. All texts are made up for the tests."""

import hashlib
import os
import random
import tracemalloc
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
import sentencepiece
from sentencepiece.sentencepiece_model_pb2 import ModelProto

from qualitymeter.llm.fingerprints import add_fingerprints, compare_with_next, edited
from qualitymeter.llm.ngramjoin import (keep_one_of_each, linked, lowest_linked, shared_counts, signatures,
                                        similar_documents)
from qualitymeter.llm.pieces import PieceEncoder, encode_pieces
from qualitymeter.llm.quality import fit_rules, score_documents
from qualitymeter.llm.repeats import edge_blocks, remove_repeats, repeated_spans, sliced, stretches
from qualitymeter.llm.suffixes import SubstringHashes, sort_suffixes

COLUMNS = "doc_id long, text string, node string, label string"


def _words(seed, count):
    draw = random.Random(seed)
    return ["".join(draw.choices("abcdefghijklmnoé", k=draw.randint(2, 9))) for _ in range(count)]


def _texts():
    """Copies, near copies, a chain of edits, shared passages, repetitive and odd texts."""
    base, passage = _words(1, 120), " ".join(_words(2, 70))
    texts = [None, "", "  \n", "one", "One", "one two three", " ".join(base), " ".join(base), "x" * 700, "ab " * 300]
    for step in range(1, 9):
        base = [*base]
        base[step * 13] = f"changed{step}"
        texts.append(" ".join(base))
    texts += [" ".join([*_words(s, 20 + s), passage, *_words(s + 50, 30)]) for s in range(3, 9)]
    return texts + [" ".join(_words(99, 30_000))]


def _docs(spark, texts):
    return spark.createDataFrame([(i, t, "n", "l") for i, t in enumerate(texts)], COLUMNS)


def test_links_and_classes_equal_brute_force(spark):
    texts = _texts()
    grams = []
    for text in texts:
        words = (text or "").lower().split()
        grams.append({tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))})
    links = [{j for j, b in enumerate(grams) if j != i and len(a & b) >= 0.8 * len(a | b)}
             for i, a in enumerate(grams)]
    group = list(range(len(texts)))
    for _ in texts:
        group = [min([group[i], *(group[j] for j in near)]) for i, near in enumerate(links)]
    found = {r["doc_id"]: (r["class_id"], r["links"]) for r in similar_documents(_docs(spark, texts)).collect()}
    assert found == {i: (group[i], len(near)) for i, near in enumerate(links)}
    kept = keep_one_of_each(_docs(spark, texts))
    assert kept.columns == ["doc_id", "text", "node", "label"]
    assert {r["doc_id"] for r in kept.collect()} == set(group)


def test_large_clusters_are_compared_in_blocks(spark, monkeypatch):
    texts = _texts()
    whole = sorted(map(tuple, similar_documents(_docs(spark, texts)).collect()))
    monkeypatch.setattr("qualitymeter.llm.ngramjoin.BLOCK_ROWS", 3)
    assert sorted(map(tuple, similar_documents(_docs(spark, texts)).collect())) == whole


def test_rows_without_or_with_repeated_keys_are_kept_apart(spark):
    one, two, three = (" ".join(_words(s, 60)) for s in (201, 202, 203))
    near = f"{two} more"
    rows = [(None, one), (None, two), (4, near), (4, near), (4, three), (9, three), (None, None)]
    docs = spark.createDataFrame([(k, t, "n", "l") for k, t in rows], COLUMNS)
    found = sorted(map(tuple, similar_documents(docs).collect()), key=str)
    assert found == sorted([(None, None, 0), (None, 4, 2), (4, 4, 2), (4, 4, 2), (4, 4, 1), (9, 4, 1),
                            (None, None, 0)], key=str)
    kept = [(r["doc_id"], r["text"]) for r in keep_one_of_each(docs).collect()]
    assert sorted(kept, key=str) == sorted([(None, one), (4, near), (4, three), (None, None)], key=str)


def test_long_texts_exactly_at_the_threshold_are_linked():
    for size in range(20_000, 40_000, 5):
        shared = np.array([[0, size * 4 // 5]] * 2, np.float32)
        shared[1] = shared[1, ::-1]
        assert linked(shared, np.array([size, size * 4 // 5]), 0.8)[0, 1], size


def _removed(texts, length):
    data = [(t or "").encode() for t in texts]
    seen = Counter(d[i:i + length] for d in data for i in range(len(d) - length + 1))
    marks = []
    for d in data:
        mark = np.zeros(len(d), bool)
        for i in range(len(d) - length + 1):
            if seen[d[i:i + length]] > 1:
                mark[i:i + length] = True
        marks.append(mark)
    return data, marks


@pytest.mark.parametrize("length", [64, 200])
def test_repeated_bytes_equal_brute_force(spark, length):
    texts = _texts()[:-1] + ["Thue" + "ab" * 50 + "é" * 200, "é" * 150]
    data, marks = _removed(texts, length)
    spans = {r["node"]: r["spans"] for r in repeated_spans(_docs(spark, texts), length).collect()}
    for i, mark in enumerate(marks):
        own = np.zeros(len(mark), bool)
        for start, end in spans.get(i, []):
            own[start:end] = True
        assert (own == mark).all(), i
    cut = {r["doc_id"]: r["text"] for r in remove_repeats(_docs(spark, texts), length).collect()}
    for i, (d, mark) in enumerate(zip(data, marks)):
        kept = bytes(np.frombuffer(d, np.uint8)[~mark]).decode("utf-8", "ignore")
        assert (cut[i] or "") == kept


def test_a_phrase_said_over_and_over_is_few_spans_of_its_text(spark):
    # Phrases and texts are made up for the test.
    phrase, saying = "Is it so? ", " ".join(_words(401, 60)) + " "
    own = [" ".join(_words(s, 40)) for s in range(402, 408)]
    texts = [own[0] + phrase * 50 + own[1], phrase * 400 + own[2], own[3] + saying * 30, saying + own[4],
             own[5] + "x" * 900 + phrase * 21]
    _, marks = _removed(texts, 200)
    spans = {r["node"]: r["spans"] for r in repeated_spans(_docs(spark, texts), 200).collect()}
    for i, mark in enumerate(marks):
        found = np.zeros(len(mark), bool)
        for start, end in spans[i]:
            found[start:end] = True
        assert (found == mark).all() and mark.any(), i
        assert len(spans[i]) < 60, i


def test_repeats_go_from_rows_without_or_with_repeated_keys(spark):
    passage, *own = (" ".join(_words(s, 40)) for s in range(301, 306))
    rows = [(None, f"{own[0]} {passage}"), (None, own[1]), (4, f"{passage} {own[2]}"), (4, own[3]),
            (5, "same " * 30), (5, "same " * 30), (None, None)]
    _, marks = _removed([t for _, t in rows], 64)
    want = [(k, t and bytes(np.frombuffer(t.encode(), np.uint8)[~m]).decode()) for (k, t), m in zip(rows, marks)]
    docs = spark.createDataFrame([(k, t, "n", "l") for k, t in rows], COLUMNS)
    found = [(r["doc_id"], r["text"]) for r in remove_repeats(docs, 64).collect()]
    assert sorted(found, key=str) == sorted(want, key=str)


def _peak_mb(work):
    tracemalloc.start()
    try:
        work()
        return tracemalloc.get_traced_memory()[1] / 1e6
    finally:
        tracemalloc.stop()


def test_steps_over_texts_need_little_memory_besides_them():
    # Texts are made up for the test: 8 MB that share no words.
    words = np.random.default_rng(5).integers(97, 123, (4000, 2000), np.uint8)
    words[:, ::8] = 32
    texts = pa.array([row.tobytes().decode() for row in words])
    assert _peak_mb(lambda: list(signatures(texts, 5, 31, 6))) < 80
    cut = sliced(lambda part: stretches(part, 200), texts)
    parts = cut.field("parts").flatten()
    edges = pa.StructArray.from_arrays([parts.field(i) for i in (0, 1, 2, 4)], ["first", "last", "place", "anchor"])
    edges = pa.ListArray.from_arrays(cut.field("parts").offsets, edges)
    assert _peak_mb(lambda: sliced(lambda *part: edge_blocks(*part, 200), texts, edges)) < 250


def test_a_large_group_of_near_copies_needs_little_memory_besides_its_links():
    size = 3000
    owner, grams = np.repeat(np.arange(size), 50), np.tile(np.arange(50, dtype=np.uint64), size)
    shared = shared_counts(owner, grams, size)
    assert (shared == 50).all()
    links = linked(shared, np.full(size, 50), 0.8)
    assert _peak_mb(lambda: shared_counts(owner, grams, size)) < 80
    assert _peak_mb(lambda: lowest_linked(links)) < 20
    assert not lowest_linked(links).any()


def test_suffixes_sort_like_strings():
    text = ("abracadabra" * 30 + "banana" * 20).encode()
    data, limit = np.frombuffer(text, np.uint8), 40
    starts = np.arange(len(text) - limit)
    groups = starts % 3
    order = sort_suffixes(data, SubstringHashes(data), starts, groups, limit)
    assert order.tolist() == sorted(range(len(starts)), key=lambda i: (groups[i], text[i:i + limit], i))


def test_likeness_estimates_weighted_jaccard(spark):
    texts = _texts()
    rows = {r["doc_id"]: r for r in compare_with_next(_docs(spark, texts)).collect()}
    assert len(rows) == len(texts)
    for i, text in enumerate(texts):
        text, following = text or "", texts[(i + 1) % len(texts)] or ""
        other = edited(text, following)
        assert rows[i]["edited_sha256"] == hashlib.sha256(other.encode()).hexdigest()
        for name, b in (("near_edited", other), ("near_next", following)):
            one, two = Counter(text.split()), Counter(b.split())
            true = sum((one & two).values()) / sum((one | two).values()) if one or two else 1
            assert abs(rows[i][name] - true) < 0.2
    added = {r["doc_id"]: r["fingerprint"] for r in add_fingerprints(_docs(spark, texts)).collect()}
    assert added == {i: r["fingerprint"] for i, r in rows.items()}


def _model():
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def test_pieces_equal_the_library_and_cover_the_text(spark):
    texts = _texts() + [" a", "a ", "  a  b  ", "tab\tnew\n line", "𝔘 ﬁ ①", "▁a ▁", "<s> </s>", "\x00"]
    library = sentencepiece.SentencePieceProcessor(model_file=_model())
    for row in encode_pieces(_docs(spark, texts), _model()).collect():
        text, found = row["text"] or "", row["encoded"]
        assert found["ids"] == library.encode(text)
        assert found["decoded"] == library.decode(found["ids"])
        edges = [0, *found["ends"]]
        assert found["starts"] == edges[:-1] and edges[-1] == len(text.encode())


def test_whole_texts_encode_like_units():
    with open(_model(), "rb") as file:
        encoder = PieceEncoder(file.read())
    texts = ["plain words", " two  spaces ", "𝔘 ﬁ\n①"]
    by_unit, edges = encoder.encode_many(texts)
    encoder.by_unit = False
    whole, whole_edges = encoder.encode_many(texts)
    assert (by_unit == whole).all() and (edges == whole_edges).all()


def test_every_piece_has_the_place_that_the_normaliser_records():
    with open(_model(), "rb") as file:
        model = file.read()
    encoder, normaliser = PieceEncoder(model), sentencepiece.SentencePieceNormalizer(model_proto=model)
    draw = random.Random(5)
    parts = ["a", "the", " ", "  ", "\n", "é", "ﬁ", "😀", "\0", "　"]
    texts = ["".join(draw.choices(parts, k=draw.randrange(12))) for _ in range(300)]
    # The second time, every unit comes from what is remembered.
    for _ in range(2):
        (ids, starts, ends), edges = encoder.encode_many(texts)
        for text, a, b in zip(texts, edges[:-1], edges[1:]):
            normalised, sources = normaliser.normalize(text, with_offsets=True)
            at = 0
            for piece, start, end in zip(ids[a:b].tolist(), starts[a:b], ends[a:b]):
                if encoder.processor.is_byte(piece):
                    continue
                at = normalised.index(encoder.processor.id_to_piece(piece), at)
                length = len(encoder.processor.id_to_piece(piece))
                assert start == len(text[:sources[at]].encode())
                assert end == len(text[:sources[at + length]].encode())
                at += length


def _character_map(text, replacement):
    """A compiled character map with one entry: a double-array trie and the replacements."""
    units, at = np.zeros(1280, np.uint32), 0
    units[0] = 256 << 10
    base = 256
    for byte in text.encode():
        at, base = base ^ byte, base + 256
        units[at] = byte | (at ^ base) << 10
    units[at] |= 1 << 8
    units[base] = 1 << 31
    return np.uint32(units.nbytes).tobytes() + units.tobytes() + replacement.encode() + b"\0"


def test_places_hold_for_a_model_that_changes_only_quotes():
    with open(_model(), "rb") as file:
        model = ModelProto.FromString(file.read())
    model.normalizer_spec.precompiled_charsmap = _character_map("’", "'")
    model = model.SerializeToString()
    library, text = sentencepiece.SentencePieceProcessor(model_proto=model), "it’s here"
    assert library.decode(library.encode(text)) == "it's here"
    (_, _, ends), _ = PieceEncoder(model).encode_many([text])
    assert ends[-1] == len(text.encode())


def test_rules_separate_shouting_from_prose(spark):
    good = [" ".join(_words(s, 40)).capitalize() + "." for s in range(60)]
    bad = [" ".join(_words(s, 8) * 5).upper() + "!!" for s in range(100, 160)]
    docs = _docs(spark, good + bad + [None, ""])
    labels = spark.createDataFrame([(i, int(i < 60)) for i in range(0, 120, 2)], "doc_id long, quality int")
    scores = {r["doc_id"]: r["score"] for r in score_documents(docs, fit_rules(docs, labels)).collect()}
    assert all((scores[i] > 0.5) == (i < 60) for i in range(1, 120, 2))
    assert 0 <= scores[120] <= 1 and scores[120] == scores[121]
    only_good = fit_rules(docs, labels.where("quality = 1"))
    assert not only_good.rules and only_good.intercept > 0


def test_empty_tables_give_empty_results(spark):
    docs = _docs(spark, ["x"]).where("doc_id < 0")
    assert similar_documents(docs).isEmpty()
    assert remove_repeats(docs, 100).isEmpty()
    assert compare_with_next(docs).isEmpty()
    assert encode_pieces(docs, _model()).isEmpty()
