"""SentencePiece encoding that keeps every piece's place in the original text.

The model's compiled character map normalises a text by longest prefix and records
which source character each normalised character came from. A piece is a stretch of
the normalised text, so that record projects it to a byte span of the original.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator, Sequence
from itertools import chain

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from sentencepiece.sentencepiece_model_pb2 import ModelProto

from qualitymeter.tables import read_table

SPACE = "▁"
ENCODED = "ids array<int>, starts array<int>, ends array<int>, decoded string"
CACHED_UNITS = 200_000
SLICE_BYTES = 500_000


class PieceEncoder:
    """Encode texts with one model; ids equal the sentencepiece library's.

    If the model keeps text verbatim and no piece continues past a space, a text can
    be cut before every run of spaces, and each distinct unit is encoded and aligned only
    once. Other models, and texts that hold the space mark itself, are encoded whole.
    """

    def __init__(self, model: bytes):
        self.processor = sentencepiece.SentencePieceProcessor(model_proto=model)
        self.normaliser = sentencepiece.SentencePieceNormalizer(model_proto=model)
        size = self.processor.get_piece_size()
        pieces = [self.processor.id_to_piece(i) for i in range(size)]
        in_bytes = [self.processor.is_byte(i) for i in range(size)]
        # Bytes of the normalised text that each piece stands for.
        self.widths = np.array([1 if byte else len(p.encode()) for p, byte in zip(pieces, in_bytes)], np.int64)
        self.unknown = self.processor.unk_id()
        self.by_unit = (_verbatim(model, self.normaliser) and sum(in_bytes) == 256
                        and not any(SPACE in p.lstrip(SPACE) for p in pieces))
        self._forget()

    def _forget(self) -> None:
        # The empty unit is a single space at the end of a text.
        self.known = {"": 0}
        self.flat = np.array([[self.processor.piece_to_id(SPACE)], [-1], [0]], np.int32)
        self.first, self.sizes = np.array([0, 1], np.int64), np.zeros(1, np.int64)

    def align(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """(ids, starts, ends) of all texts in a row, and where each text's pieces begin."""
        ids, edges = self._ids(texts)
        return np.stack([ids, *self._places(texts, ids, edges)]).astype(np.int32), edges

    def _ids(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        ids = self.processor.encode(texts)
        edges = _edges([len(own) for own in ids])
        return np.fromiter(chain.from_iterable(ids), np.int64, int(edges[-1])), edges

    def _places(self, texts: list[str], ids: np.ndarray, edges: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The start and end byte of every piece in its text, by the normaliser's record."""
        widths = self.widths[ids]
        if (ids == self.unknown).any():
            surfaces = chain.from_iterable(self.processor.encode(texts, out_type=str))
            widths = np.where(ids == self.unknown, [len(s.encode()) for s in surfaces], widths)
        normalised, records = zip(*self.normaliser.normalize(texts, with_offsets=True)) if texts else ((), ())
        chars, char_texts, _ = _characters(normalised)
        source_chars, source_texts, shifts = _characters(texts)
        # A record has one source character for each normalised one, and one for the end.
        origin = source_chars[np.fromiter(chain.from_iterable(records), np.int64, len(chars))
                              + np.repeat(shifts, np.fromiter(map(len, records), np.int64, len(texts)))]
        totals, counts = _edges(widths), np.diff(edges)
        starts = totals[:-1] + np.repeat(char_texts[:-1] - totals[edges[:-1]], counts)
        base = np.repeat(source_texts[:-1], counts)

        def placed(edge: np.ndarray) -> np.ndarray:
            at = np.searchsorted(chars, edge, side="right") - 1
            # Byte pieces end inside a character and stay inside that character's source.
            limit = np.maximum(origin[np.minimum(at + 1, len(origin) - 1)], origin[at])
            return np.minimum(origin[at] + edge - chars[at], limit) - base

        return placed(starts), placed(starts + widths)

    def encode_many(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """What ``align`` returns, by way of distinct units where the model allows it."""
        if not self.by_unit or any(SPACE in text for text in texts):
            return self.align(texts)
        cut = [_units(text) for text in texts]
        units = [unit for own in cut for unit in own]
        self._learn(units)
        which = np.fromiter(map(self.known.__getitem__, units), np.int64, len(units))
        counts = self.first[which + 1] - self.first[which]
        unit_edges, text_units = _edges(counts), _edges([len(own) for own in cut])
        shift = np.repeat(self.first[which] - unit_edges[:-1], counts)
        found = self.flat[:, np.arange(unit_edges[-1]) + shift]
        # A unit begins after the one before it and the space between them.
        begins = _edges(self.sizes[which] + 1)
        begins = begins[:-1] - np.repeat(begins[text_units[:-1]], np.diff(text_units))
        found[1:] += np.repeat(begins, counts).astype(np.int32)
        # That space belongs to the unit's first piece, but a text's own mark stands for no byte.
        found[1, unit_edges[text_units[:-1][np.diff(text_units) > 0]]] = 0
        return found, unit_edges[text_units]

    def _learn(self, units: list[str]) -> None:
        if len(self.known) > CACHED_UNITS:
            self._forget()
        new = [unit for unit in dict.fromkeys(units) if unit not in self.known]
        if not new:
            return
        # With spaces between them, units normalise to one text that is all their own texts
        # in a row: each space becomes the mark of the unit after it.
        ids, edges = self._ids(new)
        starts, ends = self._places([" ".join(new)], ids, edges[[0, -1]])
        sizes = np.array([len(unit.encode()) for unit in new], np.int64)
        begins = np.repeat(_edges(sizes + 1)[:-1], np.diff(edges))
        starts[0] = -1
        self.known.update(zip(new, range(len(self.known), len(self.known) + len(new))))
        self.first = np.concatenate([self.first, self.first[-1] + edges[1:]])
        self.sizes = np.concatenate([self.sizes, sizes])
        fresh = np.stack([ids, starts - begins, ends - begins]).astype(np.int32)
        self.flat = np.concatenate([self.flat, fresh], axis=1)


def _edges(counts) -> np.ndarray:
    """Running totals from 0."""
    return np.concatenate([[0], np.cumsum(counts)]).astype(np.int64)


def _characters(texts: Sequence[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Where each character of the texts begins in their joined bytes, where each text
    does, and the number of characters before each text.

    Every text is followed by one more character, which keeps its end apart from the next text.
    """
    joined = np.frombuffer("".join(chain.from_iterable((text, " ") for text in texts)).encode(), np.uint8)
    chars = np.flatnonzero(joined & 0xC0 != 0x80)
    before = _edges(np.fromiter(map(len, texts), np.int64, len(texts)) + 1)
    return chars, np.append(chars, len(joined))[before], before[:-1]


def _verbatim(model: bytes, normaliser: sentencepiece.SentencePieceNormalizer) -> bool:
    """Whether only spaces change: no character map, no spaces dropped, a mark put first."""
    if ModelProto.FromString(model).normalizer_spec.precompiled_charsmap:
        return False
    sample = " a  b \t\n  "
    return normaliser.normalize(sample) == SPACE + sample.replace(" ", SPACE)


def _units(text: str) -> list[str]:
    """Cut a text before every run of spaces, without the first space of each run.

    The library puts a mark before every text, which stands for that space.
    """
    if not text:
        return []
    if "  " not in text and text[0] != " " and text[-1] != " ":
        return text.split(" ")
    first, *rest = re.findall(r" *[^ ]+| +$", text)
    return [first, *(unit[1:] for unit in rest)]


def _slices(texts: pa.Array) -> Iterator[list[str]]:
    part, size = [], 0
    for text in texts:
        part.append(text.as_py() or "")
        size += len(part[-1])
        if size > SLICE_BYTES:
            yield part
            part, size = [], 0
    yield part


def encode_pieces(docs: DataFrame, model_path: str, *, text: str = "text",
                  output: str = "encoded") -> DataFrame:
    """Add a struct of token ids, the byte span of each piece, and the decoded text.

    ``ids`` has no begin or end ids. ``starts`` and ``ends`` are byte offsets into
    the UTF-8 text; the mark before the first word has no width. A NULL text counts
    as empty and gives empty lists. The model file is read where this is called and
    sent along, so executors need no copy.
    """
    with open(model_path, "rb") as file:
        model = file.read()

    @F.arrow_udf(ENCODED)
    def encoded(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encoder = PieceEncoder(model)
        for batch in batches:
            for part in _slices(batch):
                yield _as_structs(encoder, part)

    return docs.withColumn(output, encoded(F.coalesce(F.col(text), F.lit(""))))


def _as_structs(encoder: PieceEncoder, texts: list[str]) -> pa.Array:
    (ids, starts, ends), edges = encoder.encode_many(texts)
    decoded = [encoder.processor.decode(ids[a:b].tolist()) if b > a else ""
               for a, b in zip(edges[:-1], edges[1:])]
    offsets = pa.array(edges.astype(np.int32))
    lists = [pa.ListArray.from_arrays(offsets, pa.array(x)) for x in (ids, starts, ends)]
    return pa.StructArray.from_arrays([*lists, pa.array(decoded, pa.string())],
                                      ["ids", "starts", "ends", "decoded"])


def piece_digests(encoded: DataFrame) -> DataFrame:
    """Per document, the number of tokens and digests of its ids and of its decoded text."""
    return encoded.select(
        "doc_id", F.size("encoded.ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join("encoded.ids", ","), 256).alias("ids_sha256"),
        F.sha2(F.col("encoded.decoded"), 256).alias("decoded_sha256"))


def document_pieces_from(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Encode and decode all documents with the 32k-piece model in TOKENIZER_DIR."""
    model = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    return piece_digests(encode_pieces(read_table(spark, tables_dir, "documents"), model))
