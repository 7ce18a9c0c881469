"""Approximate nearest neighbours by inner product, with query-aware collision counting.

Vectors get one more component that makes them equally long, so that the largest
inner product is the smallest distance. Each of ``projections`` random directions
keeps the vectors sorted by their projection. A query opens a window around its
own projection in every sorted array, and widens all windows by the same factor
(virtual rehashing) until enough vectors lie in enough of them. Those, and only
those, are compared exactly.

Vectors are dealt to blocks by a hash of their id; every block of queries meets
every block of vectors, and the best of all blocks are merged.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rowtap.llm.common import read
from rowtap.shipping import ship_package

BLOCK = 8192
PROJECTIONS = 64
# Half the width of the first windows, for vectors of length 1, and how much they widen each time.
WIDTH = 1.7
WIDEN = 1.1
# A vector is compared if it lies in this share of the windows; windows widen until this share of vectors does.
COLLIDES = 0.8
COMPARED = 0.25


def usable(vector: Column) -> Column:
    """True for vectors with finite components that aren't all 0."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def _candidates(vectors: np.ndarray, queries: np.ndarray, k: int):
    """For each query, its place and the places of the vectors that collide with it often enough."""
    n, d = vectors.shape
    # Scaled, so that no square is too large or too small.
    scaled = vectors / np.abs(vectors).max()
    lengths = np.linalg.norm(scaled, axis=1)
    longest = lengths.max()
    level = np.sqrt(np.maximum(longest**2 - lengths**2, 0))
    directions = np.random.default_rng(7).standard_normal((d + 1, PROJECTIONS))
    places = (np.column_stack([scaled, level]) / longest @ directions).T.copy()
    order = np.argsort(places, axis=1, kind="stable")
    places = np.take_along_axis(places, order, axis=1)
    ranks = np.empty(order.shape, np.min_scalar_type(n))
    np.put_along_axis(ranks, order, np.arange(n, dtype=ranks.dtype)[None], axis=1)
    asked = queries / np.abs(queries).max(axis=1, keepdims=True)
    asked = (asked / np.linalg.norm(asked, axis=1, keepdims=True) @ directions[:-1]).T
    enough = min(n, k + 1 + int(COMPARED * n))
    open_, width = np.arange(len(queries)), WIDTH
    while len(open_):
        low = np.array([np.searchsorted(p, x - width) for p, x in zip(places, asked[:, open_])])
        high = np.array([np.searchsorted(p, x + width, "right") for p, x in zip(places, asked[:, open_])])
        wider = []
        for query, first, size in zip(open_, low.T.astype(ranks.dtype), (high - low).T.astype(ranks.dtype)):
            # A rank below the window's first wraps around to a large number.
            inside = ranks - first[:, None] < size[:, None]
            found = np.flatnonzero(np.add.reduce(inside, axis=0, dtype=np.uint8) >= COLLIDES * PROJECTIONS)
            if len(found) >= enough:
                yield query, found
            else:
                wider.append(query)
        open_, width = np.array(wider, int), width * WIDEN


def _search(k: int):
    def run(group: pa.Table) -> pa.Table:
        group = group.combine_chunks()
        asks = group["asks"].to_numpy()
        ids = group["vec_id"].to_numpy()
        flat = group["vector"].combine_chunks().flatten().to_numpy()
        data = flat.reshape(len(ids), -1).astype(np.float64)
        # Rows repeated exactly count once.
        _, once = np.unique(np.column_stack([ids.view(np.float64), asks, data]).view(np.int64), axis=0, return_index=True)
        ids, asks, data = ids[once], asks[once], data[once]
        vectors, names, queries, askers = data[~asks], ids[~asks], data[asks], ids[asks]
        out: list[tuple[np.ndarray, ...]] = []
        if len(vectors) and len(queries):
            for place, found in _candidates(vectors, queries, k):
                asker = askers[place]
                found = found[names[found] != asker]
                scores = (vectors[found] * queries[place]).sum(axis=1)
                if len(found) > k:
                    near = ~(scores < np.partition(scores, -k)[-k])
                    found, scores = found[near], scores[near]
                best = np.lexsort((names[found], -scores))[:k]
                out.append((np.full(len(best), asker), names[found][best], scores[best]))
        columns = [np.concatenate(x) for x in zip(*out)] if out else [np.array([], np.int64)] * 2 + [np.array([])]
        return pa.table(dict(zip(("query_id", "vec_id", "score"), columns)))

    return run


def nearest(vectors: DataFrame, queries: DataFrame, k: int = 20, block: int = BLOCK) -> DataFrame:
    """The ``k`` nearest of ``vectors`` for each of ``queries``: ``query_id, rank, vec_id, score``.

    Both need ``vec_id`` and ``embedding``; ``score`` is the inner product in double
    precision. A vector isn't its own neighbour: rows with the query's id are passed
    over. Vectors that are NULL, all 0, or hold a NULL or non-finite component take no
    part, nor do rows without an id; rows repeated exactly count once; equally near ones
    are in order of id. Only vectors of the query's dimension are compared.
    """
    ship_package(vectors.sparkSession)

    def clean(df: DataFrame) -> DataFrame:
        return df.select(F.col("vec_id").cast("bigint"), F.col("embedding").cast("array<double>").alias("vector")).where(
            usable(F.col("vector")) & F.col("vec_id").isNotNull()
        )

    vectors, queries = clean(vectors), clean(queries)
    v_blocks = -(-max(1, vectors.count()) // block)
    q_blocks = -(-max(1, queries.count()) // block)
    mine = lambda blocks: F.pmod(F.xxhash64("vec_id"), F.lit(blocks)).cast("int")
    every = lambda blocks: F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)))
    held = vectors.select("*", F.lit(False).alias("asks"), mine(v_blocks).alias("v"), every(q_blocks).alias("q"))
    asked = queries.select("*", F.lit(True).alias("asks"), every(v_blocks).alias("v"), mine(q_blocks).alias("q"))
    near = (
        held.unionByName(asked)
        .groupBy("v", "q", F.size("vector"))
        .applyInArrow(_search(k), "query_id bigint, vec_id bigint, score double")
    )
    best = Window.partitionBy("query_id").orderBy(F.col("score").desc(), "vec_id")
    return near.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def embedding_neighbours(spark: SparkSession, base_dir: str) -> DataFrame:
    """The 20 nearest of all embeddings for every twentieth one."""
    vectors = read(spark, base_dir, "embeddings").select("vec_id", "embedding")
    return nearest(vectors, vectors.where("vec_id % 20 = 0"))
