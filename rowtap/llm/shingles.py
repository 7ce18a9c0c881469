"""Sets of word n-grams as 64-bit hashes, worked out for many texts at once."""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

# Bytes hashed at a time; a longer text is taken by itself.
CHUNK_BYTES = 2_000_000
_SPACES = np.zeros(256, bool)
_SPACES[[32, *range(9, 14)]] = True
_LETTERS = np.random.default_rng(11).integers(1, 2**63, 256, np.uint64)
_LETTERS[ord("A") : ord("Z") + 1] = _LETTERS[ord("a") : ord("z") + 1]  # A to Z count as a to z
_BASE = np.uint64(0x9E3779B97F4A7C15)


def scramble(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit integers (the finalizer of splitmix64)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


class Words(NamedTuple):
    """The words of neighbouring texts: their bytes, where each starts, its length and hash, and each text's range."""

    data: np.ndarray
    at: np.ndarray
    length: np.ndarray
    hashes: np.ndarray
    bounds: np.ndarray


def scan_words(texts: pa.Array) -> Iterator[Words]:
    """Find and hash the words of all texts, some texts at a time; NULL counts as empty."""
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)
    first = 0
    while first < len(texts):
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + CHUNK_BYTES, "right")) - 1)
        yield _scan(data[offsets[first] : offsets[last]], offsets[first : last + 1] - offsets[first])
        first = last


def _scan(data: np.ndarray, begins: np.ndarray) -> Words:
    solid = ~_SPACES[data]
    starts = solid.copy()
    starts[1:] &= ~solid[:-1]
    heads = begins[:-1][begins[:-1] < len(data)]
    starts[heads] = solid[heads]  # a text's first letter starts a word, whatever the text before it ends in
    at = np.flatnonzero(starts)
    if not len(at):
        none = np.array([], np.uint64)
        return Words(data, at, at, none, np.zeros(len(begins), np.int64))
    # From here on each byte belongs to the word that it is in or follows.
    first = at[0]
    place = np.arange(first, len(data)) - np.repeat(at, np.diff(at, append=len(data)))
    powers = np.multiply.accumulate(np.full(int(place.max()) + 1, _BASE))
    values = _LETTERS[data[first:]] * powers[place]
    values[~solid[first:]] = 0
    length = np.add.reduceat(solid[first:].astype(np.int64), at - first)
    return Words(data, at, length, scramble(np.add.reduceat(values, at - first)), np.searchsorted(at, begins))


def word_hashes(texts: pa.Array) -> Iterator[np.ndarray]:
    """The hashes of each text's words, in order; none for NULL and empty texts."""
    for words in scan_words(texts):
        for a, b in zip(words.bounds, words.bounds[1:]):
            yield words.hashes[a:b]


def shingle_set(words: np.ndarray, width: int) -> np.ndarray:
    """The distinct ``width``-word shingles of a text, sorted; with fewer words, all of them as one."""
    if not len(words):
        return words
    width = min(width, len(words))
    n = len(words) - width + 1
    total = np.full(n, width, np.uint64)
    for i in range(width):
        total = total * _BASE + words[i : i + n]
    return np.unique(scramble(total))
