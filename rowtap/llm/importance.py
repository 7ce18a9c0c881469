"""Draw the documents whose words look most like those of a target collection.

Runs of one to three words are features, counted in hashed buckets over all documents
and over the target. A bucket's gain says how much more common it is in the target; a
document weighs the sum of its features' gains. Documents are then drawn at random,
heavier ones more often, by adding noise that depends on seed and id alone.

A feature's bucket is the CRC-32 of its text. Every distinct word goes into an
Aho-Corasick dictionary, with a delimiter on both sides, and carries its CRC-32 and its
length. The automaton reads the texts once and gives these for every word, and since
CRCs of neighbours combine by arithmetic, no text of two or three words is ever built.
"""

from __future__ import annotations

import math
import zlib
from collections.abc import Iterator, Sequence
from operator import itemgetter
from typing import NamedTuple

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rowtap.llm.common import quoted, read, slices, stored
from rowtap.shipping import ship_package

BUCKETS = 10_000
LONGEST = 3
# Bytes of text worked on at a time; a longer text is taken by itself.
SLICE_BYTES = 8_000_000
# Digits, letters and all bytes beyond ASCII make words; A to Z count as a to z.
PLAIN = bytes(b if b >= 128 or chr(b).isalnum() else 32 for b in range(256)).lower()
# Stands between texts, as a word that no text holds.
BETWEEN = "\n"


def _after(n: int, crcs: np.ndarray) -> np.ndarray:
    """What ``crcs`` add to the CRC of a text that has ``n`` more bytes."""
    zeros = bytes(n)
    none = zlib.crc32(zeros)
    return np.array([zlib.crc32(zeros, c) ^ none for c in crcs.tolist()], np.uint32)


def _tables(lengths: int) -> np.ndarray:
    """:func:`_after` for each length below ``lengths``, each of a CRC's four bytes and each value of it.

    It is linear, so a CRC's result is that of its bytes, combined by exclusive or.
    """
    out = np.zeros((lengths, 4, 256), np.uint32)
    for n in range(lengths):
        bits = _after(n, np.uint32(1) << np.arange(32, dtype=np.uint32)).reshape(4, 8)
        for bit in range(8):
            out[n] ^= np.where(np.arange(256) >> bit & 1, bits[:, bit, None], 0).astype(np.uint32)
    return out


TABLES = _tables(64)
SPACE = np.uint32(zlib.crc32(b" "))


def combine(before: np.ndarray, after: np.ndarray, length: np.ndarray) -> np.ndarray:
    """CRC-32 of pairs of texts put together; ``length`` is the number of bytes of the second."""
    short = np.minimum(length, len(TABLES) - 1)
    moved = TABLES[short, 0, before & 255]
    for byte in range(1, 4):
        moved ^= TABLES[short, byte, before >> (8 * byte) & 255]
    for i in np.flatnonzero(length >= len(TABLES)):
        moved[i] = _after(int(length[i]), before[i : i + 1])[0]
    return moved ^ after


class Features(NamedTuple):
    """Buckets of the features of some texts, the text of each, and each text's number of words."""

    buckets: np.ndarray
    text: np.ndarray
    n_words: np.ndarray


def scan(texts: pa.Array) -> Features:
    """Find the features of all texts; NULL counts as empty."""
    plain = ((text or b"").translate(PLAIN) for text in texts.cast(pa.large_binary()).to_pylist())
    joined = b" " + f" {BETWEEN} ".encode().join(plain) + b" "
    known = ahocorasick.Automaton()
    known.add_word(f" {BETWEEN} ", -1)
    # Bytes stand for themselves as Latin-1 letters.
    for word in set(joined.split()):
        known.add_word(f" {word.decode('latin-1')} ", len(word) << 32 | zlib.crc32(word))
    known.make_automaton()
    found = np.fromiter(map(itemgetter(1), known.iter(joined.decode("latin-1"))), np.int64)

    ends = found < 0
    text, words = np.cumsum(ends)[~ends], found[~ends]
    crc, length = (words & 0xFFFFFFFF).astype(np.uint32), (words >> 32) + 1
    spaced = combine(np.full(len(words), SPACE), crc, length - 1)
    buckets, owners, run = [crc], [text], crc
    for more in range(1, LONGEST):
        run = combine(run[:-1], spaced[more:], length[more:])
        inside = text[more:] == text[: len(run)]
        buckets.append(run[inside])
        owners.append(text[more:][inside])
    return Features(np.concatenate(buckets) % BUCKETS, np.concatenate(owners), np.bincount(text, minlength=len(texts)))


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    total = np.zeros(BUCKETS, np.int64)
    for batch in slices(batches, SLICE_BYTES):
        total += np.bincount(scan(batch.columns[-1]).buckets, minlength=BUCKETS)
    yield pa.RecordBatch.from_arrays([pa.array(np.arange(BUCKETS)), pa.array(total)], names=["bucket", "n"])


def bucket_counts(texts: DataFrame, text: str = "text") -> np.ndarray:
    """How many features of all ``texts`` fall into each bucket."""
    ship_package(texts.sparkSession)
    counts = texts.select(quoted(text)).mapInArrow(_count, "bucket bigint, n bigint").groupBy("bucket").agg(F.sum("n").alias("n"))
    out = np.zeros(BUCKETS, np.int64)
    for row in counts.collect():
        out[row.bucket] = row.n
    return out


def gains(source: np.ndarray, target: np.ndarray) -> np.ndarray:
    """A thousand times the logarithm of how much more common each bucket is in the target, rounded down."""
    s, t = float(source.sum()) + BUCKETS, float(target.sum()) + BUCKETS
    return np.array([math.floor(1000 * math.log((b + 1.0) * s / ((a + 1.0) * t))) for a, b in zip(source.tolist(), target.tolist())])


def weigh(docs: DataFrame, target: DataFrame, text: str = "text", keep: Sequence[str] = ("doc_id",)) -> DataFrame:
    """Columns ``keep`` of ``docs``, and ``n_words``, ``n_features`` and ``weight`` of each text.

    ``target`` holds the texts to resemble, also in column ``text``. All texts count, repeated ones each
    time; NULL and empty texts have no features and weigh 0. Kept columns must not have the new names.
    """
    by_bucket = docs.sparkSession.sparkContext.broadcast(gains(bucket_counts(docs, text), bucket_counts(target, text)))
    inputs = docs.select(*[quoted(c) for c in keep], quoted(text))
    names = [*keep, "n_words", "n_features", "weight"]
    schema = T.StructType([*inputs.schema.fields[:-1], *[T.StructField(c, T.LongType()) for c in names[len(keep) :]]])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, SLICE_BYTES):
            found, n = scan(batch.columns[-1]), batch.num_rows
            weight = np.bincount(found.text, by_bucket.value[found.buckets], n).astype(np.int64)
            added = [pa.array(x.astype(np.int64)) for x in (found.n_words, np.bincount(found.text, minlength=n), weight)]
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], *added], names=names)

    return inputs.mapInArrow(run, schema)


def draw(weighed: DataFrame, percent: int = 5, least_words: int = 20, seed: int = 42) -> DataFrame:
    """Rank the drawn documents of ``weighed`` (``doc_id``, ``n_words``, ``weight``), from 1, in new column ``rank``.

    ``score`` is the weight plus noise from ``seed`` and ``doc_id`` (a Gumbel variable, so taking the
    highest scores draws without replacement in proportion to e to the weight's thousandth).
    Of the documents with ``least_words`` words, ``percent`` are drawn, rounded down; ties go to
    the smaller id. All rows come back, with NULL as the rank of the others.
    """
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit(""))), 256)
    chance = (F.conv(F.substring(digest, 1, 8), 16, 10).cast("double") + 0.5) / 4294967296.0
    # Stored, because sorting reads its input twice.
    scored = stored(weighed, "weights").withColumn("score", F.col("weight") + F.floor(-1000 * F.log(-F.log(chance))))
    # Ids made within each part of the sorted rows begin with the part and go on with the row.
    fit = F.col("n_words") >= least_words
    ordered = scored.orderBy(fit.desc(), F.col("score").desc(), "doc_id").withColumn("place", F.monotonically_increasing_id())
    ordered = stored(ordered, "drawing-order")
    part = F.shiftright("place", 33)
    parts = ordered.groupBy(part.alias("part")).agg(F.count(F.lit(1)).alias("n"), F.count_if(fit).alias("fit"))
    before = F.sum("n").over(Window.orderBy("part")) - F.col("n")
    parts = parts.select("part", before.alias("before"), F.sum("fit").over(Window.partitionBy()).alias("fit"))
    rank = F.col("before") + F.col("place").bitwiseAND((1 << 33) - 1) + 1
    drawn = F.floor(F.col("fit") * percent / 100)
    return ordered.join(F.broadcast(parts), part == F.col("part")).select(
        *[quoted(c) for c in scored.columns], F.when(rank <= drawn, rank).alias("rank")
    )


def documents_like_benchmark(spark: SparkSession, base_dir: str) -> DataFrame:
    """Draw a twentieth of the documents, those most like the benchmark's texts first."""
    weighed = weigh(read(spark, base_dir, "documents"), read(spark, base_dir, "benchmark"))
    return draw(weighed).select("doc_id", "n_features", "weight", "score", "rank")
