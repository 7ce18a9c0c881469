"""Find all documents whose sets of word n-grams are nearly the same, exactly.

Two texts link if the Jaccard similarity of their sets reaches a limit. Equal
sets are one *node* from the start, so copies cost nothing further. The join has
two steps:

1. **Who could link.** Similar sets differ in few n-grams. The range of hashes is
   cut into more parts than that, so one part at least is the same in both sets;
   the contents of each part, hashed, are a set's marks. There are some parts to
   spare, so each set leaves out as many of its most frequent marks, which come from
   what many texts share. Sets that still share a mark are candidates, and chains of
   candidates are searched together.
2. **T-occurrence search** (DivideSkip). Inverted lists say which sets hold an
   n-gram. Partners of a set occur on at least T of its lists. Its shortest lists
   are merged, and what occurs there often enough is probed in the long ones.

A group of candidates larger than a task should hold is cut into blocks, and
every pair of blocks is searched.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rowtap.llm.common import free_name, quoted, read, stored
from rowtap.llm.components import components
from rowtap.llm.shingles import scramble, shingle_set, word_hashes
from rowtap.shipping import ship_package

# N-grams that one search task should hold.
TASK_SIZE = 2_000_000
# Size of the map that tells which texts the search needs: 8 MB.
MAP_BITS = 26


def _node(grams: np.ndarray) -> int:
    """A 64-bit name for a set."""
    return int(np.bitwise_xor.reduce(scramble(grams + np.uint64(len(grams)))).view(np.int64))


def _marks(grams: np.ndarray, percent: int) -> tuple[np.ndarray, list[int]]:
    """Marks of a set, of which any two different sets with ``percent`` similarity share one.

    Sizes fall into bands, each ``100 / percent`` times as wide as the one before, so
    sizes of similar sets lie in the same band or in neighbouring ones. A set has marks
    for its own band and for the next, whose sets it is compared with. A mark is odd if
    its band is. Also returns how many of the even and of the odd marks can be left out,
    if all sets leave out those that come first in the same order.
    """
    step = math.log(100 / percent)
    band = int(math.log(len(grams)) / step + 1e-9)
    marks, spare = [grams[:0]], [0, 0]
    for level in (band, band + 1):
        largest = math.ceil(math.exp((level + 1) * step)) + 1
        differ = 2 * largest * (100 - percent) // (100 + percent)
        if not differ:
            continue  # such small sets are similar only if they are equal
        equal = 3 + differ // 8
        parts = differ + equal
        part = ((grams >> np.uint64(32)) * np.uint64(parts)) >> np.uint64(32)
        starts = np.flatnonzero(np.diff(part, prepend=np.uint64(parts)))
        held = np.add.reduceat(scramble(grams), starts)
        salt = np.uint64(level * 2)
        own = [scramble(held + part[starts] * np.uint64(0x9E3779B97F4A7C15) + salt)]
        # Equal parts may be empty in both sets, and empty parts have no mark.
        empty = parts - len(starts)
        spare[level % 2] = max(0, equal - 1 - empty)
        if empty >= equal:
            # All equal parts may be empty. Then the first n-grams by hash serve as marks.
            enough = len(grams) - -(-len(grams) * percent // 100) + 1
            own.append(scramble(grams[:enough] + salt + np.uint64(1)))
        marks.append(np.concatenate(own) & ~np.uint64(1) | np.uint64(level % 2))
    return np.concatenate(marks), spare


def _describe(width: int, percent: int):
    """Per text: node, size of its set, and marks. Within a batch only the first of equal sets has marks."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            nodes, sizes, marks, spare = [], [], [], []
            seen: set[int] = set()
            for words in word_hashes(batch.column("text")):
                grams = shingle_set(words, width)
                sizes.append(len(grams))
                nodes.append(_node(grams) if len(grams) else None)
                new = len(grams) and nodes[-1] not in seen
                found = _marks(grams, percent) if new else (grams[:0], None)
                marks.append(found[0])
                spare.append(found[1])
                seen.add(nodes[-1])
            cut = np.cumsum([0, *map(len, marks)]).astype(np.int32)
            flat = np.concatenate([*marks, np.array([], np.uint64)]).view(np.int64)
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("doc_id"),
                    batch.column("text_key"),
                    pa.array(nodes, pa.int64()),
                    pa.array(sizes, pa.int64()),
                    pa.ListArray.from_arrays(pa.array(cut), pa.array(flat)),
                    pa.array(spare, pa.list_(pa.int32())),
                ],
                names=["doc_id", "text_key", "node", "size", "marks", "spare"],
            )

    return run


def _candidates(described: DataFrame) -> DataFrame:
    """Pairs ``node, near`` that connect all sets with a mark in common, the most frequent marks aside."""
    by_mark = Window.partitionBy("mark")
    shared = (
        described.select(F.explode("marks").alias("mark"), "node")
        .select("mark", "node", F.count(F.lit(1)).over(by_mark).alias("n"), F.min("node").over(by_mark).alias("a"), F.max("node").over(by_mark).alias("b"))
        .where("a != b")
        .select("mark", "node", "n")
        .distinct()
    )
    spare = described.where("spare IS NOT NULL").groupBy("node").agg(F.first("spare").alias("spare"))
    odd = F.col("mark").bitwiseAND(F.lit(1))
    frequent_first = Window.partitionBy("node", odd).orderBy(F.desc("n"), "mark")
    kept = (
        shared.join(spare, "node")
        .withColumn("place", F.row_number().over(frequent_first))
        .where(F.col("place") > F.get("spare", odd.cast("int")))
    )
    return kept.select("node", F.min("node").over(by_mark).alias("near")).where("node != near").distinct()


def divide_skip(sets: list[np.ndarray], percent: int) -> list[int]:
    """For each of ``sets`` (sorted, distinct hashes), the first set of its component.

    Sets link at ``percent`` similarity. A pair whose sets are connected already isn't
    looked at again.
    """
    root = list(range(len(sets)))

    def find(i: int) -> int:
        while root[i] != i:
            root[i] = root[root[i]]
            i = root[i]
        return i

    sizes = np.array([len(s) for s in sets])
    ends = np.cumsum(sizes)
    _, lists, lengths = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    members = np.repeat(np.arange(len(sets)), sizes)[np.argsort(lists, kind="stable")]
    begins = np.cumsum(lengths) - lengths
    for q, grams in enumerate(sets):
        n = len(grams)
        needed = -(-n * percent // 100)  # T for the smallest partner that n allows
        own = lists[ends[q] - n : ends[q]]
        merged = min(n, 2 * (n - needed) + 1)
        short = own[np.argpartition(lengths[own], merged - 1)[:merged]] if merged < n else own
        if lengths[short].max() == 1:
            continue
        found, times = np.unique(
            np.concatenate([members[begins[i] : begins[i] + lengths[i]] for i in short[lengths[short] > 1]]),
            return_counts=True,
        )
        fits = (found > q) & (times >= needed - (n - merged)) & (100 * np.minimum(sizes[found], n) >= percent * np.maximum(sizes[found], n))
        for y in found[fits].tolist():
            if find(y) == find(q):
                continue
            other = sets[y]
            at = np.searchsorted(other, grams)
            shared = int(np.count_nonzero(other[np.minimum(at, len(other) - 1)] == grams))
            if 100 * shared >= percent * (n + len(other) - shared):
                a, b = sorted((find(q), find(y)))
                root[b] = a
    return [find(i) for i in range(len(sets))]


def _search(width: int, percent: int):
    def run(group: pd.DataFrame) -> pd.DataFrame:
        group = group.drop_duplicates("node").sort_values("node")
        sets = [shingle_set(w, width) for w in word_hashes(pa.array(group["text"], pa.string()))]
        nodes = group["node"].to_numpy()
        first = nodes[divide_skip(sets, percent)]
        linked = first != nodes
        return pd.DataFrame({"a": nodes[linked], "b": first[linked]})

    return run


def _may_hold(keys: DataFrame, key: str) -> Column:
    """A test for column ``key``: true for every value in ``keys``, and for few others.

    The values set bits of a map of fixed size, which all executors get. The more there
    are, the more others pass; none is ever missed.
    """
    place = f"shiftrightunsigned({key}, {64 - MAP_BITS})"
    set_bits = keys.groupBy(F.expr(f"cast({place} div 64 as int) AS word")).agg(
        F.expr(f"bit_or(shiftleft(1L, cast({place} % 64 as int))) AS bits")
    )
    found = set_bits.toPandas()
    bitmap = np.zeros(1 << (MAP_BITS - 6), np.int64)
    bitmap[found["word"].to_numpy()] = found["bits"].to_numpy()
    shared = keys.sparkSession.sparkContext.broadcast(bitmap)

    @F.pandas_udf("boolean")
    def held(values: pd.Series) -> pd.Series:
        place = values.to_numpy().view(np.uint64) >> np.uint64(64 - MAP_BITS)
        words = shared.value[(place >> np.uint64(6)).astype(np.int64)].view(np.uint64)
        return pd.Series((words >> (place & np.uint64(63))) & np.uint64(1) == 1)

    return held(F.col(key))


def similar_groups(
    docs: DataFrame, width: int = 5, percent: int = 80, task_size: int = TASK_SIZE
) -> DataFrame:
    """Groups of linked documents: ``doc_id, text_key, n_shingles, component_id, first_key``.

    Words are compared without regard to the case of A to Z. Two rows of ``docs``
    (``doc_id``, ``text``) link if their sets of ``width``-word shingles are at least
    ``percent`` percent similar; ``component_id`` is the smallest ``doc_id`` that links
    lead to, ``first_key`` the smallest hash of a text (``text_key``) under that id. A text
    of fewer words is one shingle. Texts that are NULL or without words have no shingle,
    link with nothing and keep their own id. NULL ids take part, but name a group only
    if it has no other. Rows come back as often as they were given.
    """
    spark = docs.sparkSession
    ship_package(spark)
    keyed = docs.select("doc_id", "text", F.xxhash64("text").alias("text_key"))
    id_type = docs.schema["doc_id"].dataType.simpleString()
    described = stored(
        keyed.mapInArrow(
            _describe(width, percent),
            f"doc_id {id_type}, text_key bigint, node bigint, size bigint, marks array<bigint>, spare array<int>",
        ),
        "shingle-marks",
    )

    chains = components(_candidates(described))
    chained = stored(chains.union(chains.select("root", "root").distinct()), "candidates")

    # One text stands for each candidate node.
    texts = described.join(chained, "node").groupBy("node", "root", "size").agg(F.min(F.struct("doc_id", "text_key")).alias("row"))
    texts = stored(texts, "candidate-texts")
    volume = texts.groupBy("root").agg(F.sum("size").alias("volume"))
    bins = max(1, (texts.agg(F.sum("size")).first()[0] or 0) // task_size + 1, spark.sparkContext.defaultParallelism)
    placed = texts.join(volume, "root").withColumn("blocks", F.ceil(F.col("volume") / task_size))
    block = F.pmod(F.xxhash64("node"), F.col("blocks"))
    pairs = F.transform(
        F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1),
        lambda other: F.struct(F.col("root").alias("of"), F.least(block, other).alias("i"), F.greatest(block, other).alias("j")),
    )
    small = F.array(F.struct(F.pmod(F.xxhash64("root"), F.lit(bins)).alias("of"), F.lit(-1).cast("long").alias("i"), F.lit(-1).cast("long").alias("j")))
    tasks = placed.select("node", "row", F.explode(F.when(F.col("blocks") > 1, pairs).otherwise(small)).alias("task"))
    needed = keyed.where(_may_hold(texts.select("row.text_key"), "text_key"))
    with_text = needed.join(
        tasks, needed["doc_id"].eqNullSafe(F.col("row.doc_id")) & (needed["text_key"] == F.col("row.text_key"))
    ).select("task", "node", "text")
    links = with_text.groupBy("task").applyInPandas(_search(width, percent), "a bigint, b bigint")
    groups = components(links)

    rooted = described.join(groups, "node", "left").select(
        "doc_id", "text_key", "size", F.coalesce("root", "node").alias("root")
    )
    # NULL ids come last, so that they name a group only if there is no other.
    named = rooted.where("root IS NOT NULL").groupBy("root").agg(
        F.min(F.struct(F.col("doc_id").isNull().alias("none"), "doc_id", "text_key")).alias("first")
    )
    return rooted.join(named, "root", "left").select(
        "doc_id",
        "text_key",
        F.col("size").alias("n_shingles"),
        F.when(F.col("root").isNull(), F.col("doc_id")).otherwise(F.col("first.doc_id")).alias("component_id"),
        F.when(F.col("root").isNull(), F.col("text_key")).otherwise(F.col("first.text_key")).alias("first_key"),
    )


def drop_similar(docs: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """``docs`` with one document of each group that :func:`similar_groups` finds, and all columns.

    The document with the smallest ``doc_id`` stays. Texts without words all stay. Rows
    repeated with the same ``doc_id`` and text are one document and stay or go together.
    """
    groups = similar_groups(docs.select("doc_id", "text"), width, percent)
    later = groups.where(~F.col("doc_id").eqNullSafe(F.col("component_id")) | (F.col("text_key") != F.col("first_key")))
    gone = stored(later.select("doc_id", "text_key").distinct(), "similar-documents")
    key, of, at = (free_name(docs.columns, n) for n in ("_key", "_of", "_at"))
    keyed = docs.withColumn(key, F.xxhash64("text"))
    gone = gone.select(F.col("doc_id").alias(of), F.col("text_key").alias(at))
    # Merged at every size, as it grows with the corpus.
    kept = keyed.join(gone.hint("merge"), F.col("doc_id").eqNullSafe(F.col(of)) & (F.col(key) == F.col(at)), "left_anti")
    return kept.select(*[quoted(c) for c in docs.columns])


def near_copies(spark: SparkSession, base_dir: str) -> DataFrame:
    """Groups of documents whose sets of three-word shingles are at least 90 percent similar."""
    docs = read(spark, base_dir, "documents").select("doc_id", "text")
    return similar_groups(docs, width=3, percent=90).select("doc_id", "n_shingles", "component_id")
