"""Hashes of words and word n-grams for whole columns of text at once."""

from __future__ import annotations

import numpy as np
import pyarrow as pa

BASE = np.uint64(0x9E3779B97F4A7C15)
_SPACE = np.zeros(256, bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all texts in a row, and where each text begins and ends."""
    texts = texts.cast(pa.large_string())
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)[offsets[0]:offsets[-1]]
    return data, offsets - offsets[0]


def slices(texts: pa.Array, limit: int) -> list[pa.Array]:
    """Cut a column into parts of about ``limit`` bytes; a longer text is a part alone."""
    _, offsets = text_bytes(texts)
    cuts = np.flatnonzero(np.diff(offsets[:-1] // limit)) + 1
    edges = [0, *cuts.tolist(), len(texts)]
    return [texts.slice(a, b - a) for a, b in zip(edges[:-1], edges[1:]) if b > a]


def mixed(values: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that all bits depend on all bits."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def powers(base: np.uint64, count: int) -> np.ndarray:
    """base ** 0, 1, 2, ... modulo 2**64."""
    result = np.full(max(count, 1), base, np.uint64)
    result[0] = 1
    return np.cumprod(result, dtype=np.uint64)


def word_hashes(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """A hash for every word, and where each text's words begin and end.

    Words are runs of bytes other than ASCII white space; they never cross texts.
    """
    solid = ~_SPACE[data]
    starts = solid.copy()
    starts[1:] &= ~solid[:-1]
    inner = offsets[(offsets > 0) & (offsets < len(data))]
    starts[inner] = solid[inner]
    at = np.flatnonzero(solid)
    first = np.flatnonzero(starts[at])
    if not len(first):
        return np.zeros(0, np.uint64), np.zeros(len(offsets), np.int64)
    lengths = np.diff(np.append(first, len(at)))
    place = np.arange(len(at)) - np.repeat(first, lengths)
    parts = (data[at].astype(np.uint64) + np.uint64(1)) * powers(BASE, int(lengths.max()))[place]
    hashes = mixed(np.add.reduceat(parts, first))
    return hashes, np.searchsorted(at[first], offsets)


def ngram_hashes(hashes: np.ndarray, edges: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
    """A hash for every run of ``n`` words, with the text it belongs to.

    A text of fewer than ``n`` words has one n-gram of all its words.
    """
    counts = np.diff(edges)
    text = np.repeat(np.arange(len(counts)), counts)
    place = np.arange(len(hashes)) - np.repeat(edges[:-1], counts)
    left = np.repeat(counts, counts) - place
    total = np.zeros(len(hashes), np.uint64)
    for k, factor in enumerate(powers(BASE, n)):
        total[:len(hashes) - k] += np.where(left > k, 1, 0)[:len(hashes) - k].astype(np.uint64) \
            * hashes[k:] * factor
    keep = (left >= n) | (place == 0)
    return mixed(total[keep]), text[keep]


def distinct(text: np.ndarray, values: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct (text, value) pairs in order, with their counts."""
    order = np.lexsort((values, text))
    text, values = text[order], values[order]
    new = np.ones(len(text), bool)
    new[1:] = (text[1:] != text[:-1]) | (values[1:] != values[:-1])
    at = np.flatnonzero(new)
    return text[at], values[at], np.diff(np.append(at, len(text)))
