"""Byte-level BPE: texts to token ids and back, with exactly the merges of the reference procedure.

Merging pairs by rank costs time with the square of a piece's length. This
encoder takes the longest token at each place, which a trie of all tokens finds
(bytes stand for themselves as Latin-1 characters), and steps back to a shorter
one where it can't follow the token before it. Two tokens can stand side by side
if merging their joined bytes gives back just these two; answers are remembered.
A sequence whose neighbours all fit is the one that merging produces, and no
place is tried twice, so the time grows with the length.
"""

from __future__ import annotations

import base64
import hashlib
import os
import re
from array import array
from collections.abc import Iterable, Iterator

import ahocorasick
import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rowtap.llm.common import quoted, read
from rowtap.shipping import ship_package

# Contractions, words, numbers and other signs with a space before them, and white space.
SPLIT = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\p{White_Space}\p{L}\p{N}]+"""
    r"""|\p{White_Space}+(?!\P{White_Space})|\p{White_Space}+"""
)
CUT = re.compile(r" (?=\S)")
# Chunks of text whose ids a worker remembers before it starts again.
REMEMBERED = 500_000
# What columns to work on are called on their way to Python.
SOURCE = "_source"
# Rows worked on at a time.
ROWS = 500
EMPTY = np.array([], np.uint32)
# Above every rank: the two never join.
NEVER = 1 << 40


class _OpenChunk(Exception):
    """White space follows the space that a text was cut at, so no match need start there."""


class _Chunks(dict):
    """Packed ids of what follows a single space, worked out when first asked for."""

    def __init__(self, vocabulary: Vocabulary):
        super().__init__()
        self.vocabulary = vocabulary

    def __missing__(self, chunk: str) -> bytes:
        if not chunk or chunk[0].isspace():
            raise _OpenChunk
        if chunk.isalpha():
            ids = array("I", self.vocabulary.encode_piece((" " + chunk).encode().decode("latin-1"))).tobytes()
        elif chunk[-1] in ",." and chunk[:-1].isalpha():
            ids = self[chunk[:-1]] + self.vocabulary.stops[chunk[-1]]
        else:
            ids = self.vocabulary._encode_chunk(" " + chunk)
        if len(chunk) <= 64:
            self[chunk] = ids
        return ids


class Vocabulary:
    """Tokens by rank, as a ``.tiktoken`` file lists them, with the trie that finds them."""

    def __init__(self, ranks: bytes, pattern: str = SPLIT):
        listed = [line.split() for line in ranks.splitlines() if line]
        self.bytes = {int(rank): base64.b64decode(token) for token, rank in listed}
        self.ids = {token.decode("latin-1"): rank for rank, token in self.bytes.items()}
        self.split = regex.compile(pattern)
        self.trie = ahocorasick.Automaton()
        for token, rank in self.ids.items():
            self.trie.add_word(token, rank)
        self.longest = max(map(len, self.ids), default=1)
        self.fits: dict[tuple[str, str], bool] = {}
        self.halves: dict[str, tuple[str, str]] = {}
        self.within: dict[str, str] = {}
        self.known = _Chunks(self)
        self.stops = {c: self._encode_chunk(c) for c in ",." if c in self.ids}

    def _halves(self, token: str) -> tuple[str, str]:
        """The two tokens that merging joins last on the way to ``token``."""
        if token not in self.halves:
            parts = list(token)
            while len(parts) > 2:
                joined = [self.ids.get(a + b, NEVER) for a, b in zip(parts, parts[1:])]
                i = joined.index(min(joined))
                parts[i : i + 2] = [parts[i] + parts[i + 1]]
            self.halves[token] = parts[0], parts[1]
        return self.halves[token]

    def _fit(self, left: str, right: str) -> bool:
        """True if merging the joined bytes of two tokens ends in these two.

        Goes back in time: undoes the later merge of the two next to the border, and
        looks whether the tokens that met there would have joined before that merge.
        Equal merges run from left to right, so the right one is the later.
        """
        pair = left, right
        known = self.fits.get(pair)
        if known is not None:
            return known
        ids, until, fits = self.ids, NEVER, None
        while fits is None:
            if ids.get(left + right, NEVER) < until:
                fits = False
            elif len(left) == len(right) == 1:
                fits = True
            elif len(right) == 1 or (len(left) > 1 and ids[left] > ids[right]):
                until, left = ids[left], self._halves(left)[1]
            else:
                until, right = ids[right] + 1, self._halves(right)[0]
        if len(self.fits) >= REMEMBERED:
            self.fits.clear()
        self.fits[pair] = fits
        return fits

    def _token_in(self, prefix: str) -> str:
        """The longest token that ``prefix`` starts with ('' if none)."""
        found = prefix
        while found and found not in self.ids:
            found = found[:-1]
        self.within[prefix] = found
        return found

    def encode_piece(self, piece: str) -> list[int]:
        """Ids of one piece of a text, given as its bytes in Latin-1."""
        if piece in self.ids:
            return [self.ids[piece]]
        reach, within, fits, size = self.trie.longest_prefix, self.within, self.fits, self.longest
        dead: set[int] | tuple = ()
        chosen: list[str] = []
        at, before, end = 0, "", len(piece)
        ahead = piece[: reach(piece[:size])]
        while True:
            # ``ahead`` starts with every token that may still come at this place.
            token = within.get(ahead)
            if token is None:
                token = self._token_in(ahead)
            if not token:
                dead = dead or set()
                dead.add(at)
                at -= len(before)
                ahead = chosen.pop()[:-1]
                before = chosen[-1] if chosen else ""
                continue
            if at + len(token) not in dead:
                fit = not before or fits.get((before, token))
                if fit is None:
                    fit = self._fit(before, token)
                if fit:
                    chosen.append(token)
                    at += len(token)
                    if at == end:
                        return [self.ids[t] for t in chosen]
                    before, ahead = token, piece[at : at + size]
                    ahead = ahead[: reach(ahead)]
                    continue
            ahead = token[:-1]

    def _encode_chunk(self, chunk: str) -> bytes:
        """Packed ids of a stretch of text that no match of the split pattern leaves or enters."""
        pieces = self.split.findall(chunk)
        return array("I", [i for p in pieces for i in self.encode_piece(p.encode().decode("latin-1"))]).tobytes()

    def encode(self, text: str) -> np.ndarray:
        """Ids of a text, each match of the split pattern encoded by itself.

        A single space before anything but white space always starts a match, so the
        text is cut there first, and chunks seen before are looked up.
        """
        if len(self.known) > REMEMBERED:
            self.known.clear()
        first, *rest = text.split(" ")
        try:
            packed_ids = b"".join(map(self.known.__getitem__, rest))
        except _OpenChunk:
            first, *rest = CUT.split(text)
            packed_ids = b"".join(map(self.known.__getitem__, rest))
        return np.frombuffer(self._encode_chunk(first) + packed_ids, np.uint32)

    def decode(self, ids: Iterable[int]) -> bytes:
        """The bytes that ``ids`` stand for."""
        return b"".join(map(self.bytes.__getitem__, ids))


_LOADED: dict[str, Vocabulary] = {}


def _vocabulary(name: str, ranks) -> Vocabulary:
    """The vocabulary of a broadcast rank file, built once in each worker."""
    if name not in _LOADED:
        _LOADED[name] = Vocabulary(ranks.value)
    return _LOADED[name]


def read_ranks(path: str) -> bytes:
    """The rank file at ``path`` on the driver's disk; its size doesn't depend on the corpus."""
    with open(path, "rb") as f:
        return f.read()


def _encode_all(vocabulary: Vocabulary, texts: pa.Array) -> pa.Array:
    ids = [vocabulary.encode(text.as_py() or "") for text in texts]
    ends = np.cumsum([0, *map(len, ids)], dtype=np.int32)
    return pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate([*ids, EMPTY]).view(np.int32)))


def _decode_all(vocabulary: Vocabulary, lists: pa.Array) -> pa.Array:
    return pa.array([vocabulary.decode(x.values.to_numpy().tolist()) if x.is_valid else None for x in lists], pa.binary())


def _pack_all(vocabulary: Vocabulary, lists: pa.Array) -> pa.Array:
    return pa.array([x.values.to_numpy().astype("<u4").tobytes() if x.is_valid else None for x in lists], pa.binary())


# What a step makes of a column: the new column's type, and how.
ENCODE = T.ArrayType(T.IntegerType()), _encode_all
DECODE = T.BinaryType(), _decode_all
PACK = T.BinaryType(), _pack_all


def add_columns(df: DataFrame, ranks: bytes, *steps: tuple[str, str, tuple]) -> DataFrame:
    """``df`` with one more column for each of ``steps``: source column, new column, and what to do.

    ``ENCODE`` turns texts into token ids, NULL and empty ones into none. ``DECODE`` turns
    ids into the bytes that they stand for: bytes, because an id can stand for a part of
    a letter. ``PACK`` writes ids as little-endian unsigned 32-bit integers, the layout
    that training loaders map into memory. NULL ids stay NULL. ``ranks`` is the content of
    a rank file (:func:`read_ranks`). A column with a new column's name is replaced; rows
    stay as they are. All steps run in one pass, a few hundred rows at a time.
    """
    spark = df.sparkSession
    ship_package(spark)
    shared, name = spark.sparkContext.broadcast(ranks), hashlib.sha256(ranks).hexdigest()
    made = {out.lower() for _, out, _ in steps}
    kept = [c for c in df.columns if c.lower() not in made]
    columns = {c.lower() for c in df.columns}
    sources = [s for i, (s, _, _) in enumerate(steps) if s.lower() in columns and s not in [out for _, out, _ in steps[:i]]]
    inputs = df.select(*[quoted(c) for c in kept], *[quoted(c).alias(f"{SOURCE}{i}") for i, c in enumerate(sources)])
    schema = T.StructType([*inputs.schema.fields[: len(kept)], *[T.StructField(out, kind) for _, out, (kind, _) in steps]])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary = _vocabulary(name, shared)
        for whole in batches:
            for first in range(0, whole.num_rows, ROWS):
                batch = whole.slice(first, ROWS)
                held = dict(zip(sources, batch.columns[len(kept) :]))
                for source, out, (_, make) in steps:
                    held[out] = make(vocabulary, held[source])
                yield pa.RecordBatch.from_arrays(
                    [*batch.columns[: len(kept)], *[held[out] for _, out, _ in steps]], names=schema.names
                )

    return inputs.mapInArrow(run, schema)


def encode_texts(docs: DataFrame, ranks: bytes, text: str = "text", out: str = "token_ids") -> DataFrame:
    """``docs`` with the token ids of column ``text`` as column ``out`` (see :func:`add_columns`)."""
    return add_columns(docs, ranks, (text, out, ENCODE))


def decode_ids(df: DataFrame, ranks: bytes, ids: str = "token_ids", out: str = "decoded") -> DataFrame:
    """``df`` with the bytes that column ``ids`` stands for as column ``out`` (see :func:`add_columns`)."""
    return add_columns(df, ranks, (ids, out, DECODE))


def token_digests(spark: SparkSession, base_dir: str, ranks_path: str | None = None) -> DataFrame:
    """Number of tokens and digests of the ids and of the decoded text, for every document.

    They show whether two tokenized copies of a corpus agree without comparing texts.
    ``ranks_path`` defaults to the 50k byte-level vocabulary in ``TOKENIZER_DIR``.
    """
    ranks = read_ranks(ranks_path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))
    docs = read(spark, base_dir, "documents").select("doc_id", "text")
    steps = ("text", "token_ids", ENCODE), ("token_ids", "decoded", DECODE), ("token_ids", "packed", PACK)
    return add_columns(docs, ranks, *steps).select(
        "doc_id",
        F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2("packed", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )
