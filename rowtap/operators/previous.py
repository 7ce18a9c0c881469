"""The previous row of each row within its key, without a hot-key straggler.

Many changelog jobs need, for every row, the row just before it in the same key
(``lag`` over ``partitionBy(key).orderBy(seq)``). A plain window sends all rows of
a key to one task, so one key holding a third of the table becomes one task
holding a third of the table.

:func:`with_previous` splits such keys. Keys with more than ``rows_per_task``
rows are *hot*; each hot key is cut into range buckets of its first ordering
column, about ``rows_per_task`` rows each, and one window runs per ``(key, bucket)``.
Each bucket also gets the last row of the key's nearest earlier bucket, as its first,
so the bucket's own first row finds its predecessor there.

Hot keys are found without a shuffle per distinct key. Spark's frequent-items
sketch (``approx_top_k``) over a 64-bit hash of the key tracks ``counters``
items per task and merges the task sketches, so it reports every key holding
more than a small share of the rows (the share shrinks as ``counters`` grows)
and never one it cannot vouch for. The at most ``max_hot_keys`` reported hashes
are then counted exactly (with their order range) in a second scan that
broadcasts only them; the sketch's pass also counts the rows, and an input of
at most ``rows_per_task`` rows skips the second scan. The hot-key table is therefore bounded, and it is the only table
broadcast. The choice of hot keys only affects speed: any key not split goes
through the plain window and gets the same answer.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

ROWS_PER_TASK_CONF = "rowtap.skew.rowsPerTask"
# Rows may carry long values, such as whole images of an order, and a window task sorts all of its rows.
DEFAULT_ROWS_PER_TASK = 200_000
MAX_HOT_KEYS = 10_000
SKETCH_COUNTERS_CONF = "rowtap.skew.sketchCounters"
DEFAULT_SKETCH_COUNTERS = 10_000

_BUCKET = "_rt_bucket"
_NB, _LO, _HI = "_rt_nb", "_rt_lo", "_rt_hi"
_PREV = "_rt_prev"
_HASH = "_rt_key_hash"
_ROW = "_rt_is_row"


def task_rows(df: DataFrame, rows_per_task: int | None) -> int:
    if rows_per_task is not None:
        return rows_per_task
    return int(df.sparkSession.conf.get(ROWS_PER_TASK_CONF, str(DEFAULT_ROWS_PER_TASK)))


def hot_keys(
    df: DataFrame,
    keys: Sequence[str],
    order_col: str,
    rows_per_task: int,
    max_hot_keys: int = MAX_HOT_KEYS,
    counters: int | None = None,
) -> DataFrame | None:
    """Keys with more than ``rows_per_task`` rows, with their bucket count and range.

    Returns a small DataFrame (at most ``max_hot_keys`` rows) or None if no key is hot.
    Candidates come from a sketch tracking ``counters`` items (default from
    ``rowtap.skew.sketchCounters``, at most 1,000,000); only they are counted exactly.
    """
    if counters is None:
        counters = int(df.sparkSession.conf.get(SKETCH_COUNTERS_CONF, str(DEFAULT_SKETCH_COUNTERS)))
    key_hash = F.xxhash64(*[F.col(k) for k in keys])
    top = min(max_hot_keys, counters)
    sketch = F.expr(f"approx_top_k({_HASH}, {top}, {counters})")
    # One pass: the sketch (at most ``top`` items) and the row count, which
    # settles the common case of an input too small to hold a hot key.
    found = df.select(key_hash.alias(_HASH)).agg(sketch.alias("_t"), F.count(F.lit(1)).alias("_rows")).first()
    if found is None or found["_rows"] <= rows_per_task or not found["_t"]:
        return None
    spark = df.sparkSession
    candidates = spark.createDataFrame([(int(r["item"]),) for r in found["_t"]], f"{_HASH} bigint")
    stats = (
        df.withColumn(_HASH, key_hash)
        .join(F.broadcast(candidates), _HASH, "left_semi")
        .groupBy(*keys)
        .agg(F.count(F.lit(1)).alias("_n"), F.min(order_col).alias(_LO), F.max(order_col).alias(_HI))
        .where(F.col("_n") > rows_per_task)
        .orderBy(F.col("_n").desc())
        .limit(max_hot_keys)
    )
    rows = stats.collect()
    if not rows:
        return None
    key_schema = [df.schema[k] for k in keys]
    data = [
        tuple(r[k] for k in keys) + (int(math.ceil(r["_n"] / rows_per_task)), float(r[_LO]), float(r[_HI]))
        for r in rows
    ]
    from pyspark.sql import types as T

    schema = T.StructType(
        [T.StructField(f.name, f.dataType, True) for f in key_schema]
        + [
            T.StructField(_NB, T.LongType(), False),
            T.StructField(_LO, T.DoubleType(), False),
            T.StructField(_HI, T.DoubleType(), False),
        ]
    )
    return spark.createDataFrame(data, schema)


def _null_safe_join(left: DataFrame, right: DataFrame, keys: Sequence[str]) -> DataFrame:
    renamed = right
    for k in keys:
        renamed = renamed.withColumnRenamed(k, f"_rt_r_{k}")
    cond = None
    for k in keys:
        c = left[k].eqNullSafe(renamed[f"_rt_r_{k}"])
        cond = c if cond is None else cond & c
    joined = left.join(F.broadcast(renamed), cond, "left")
    return joined.drop(*[f"_rt_r_{k}" for k in keys])


def with_previous(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column],
    order_col: str,
    carry: Sequence[str],
    prev_col: str = "_prev",
    rows_per_task: int | None = None,
    stats_from: DataFrame | None = None,
) -> DataFrame:
    """Add ``prev_col``: a struct of ``carry`` columns of the previous row in the key.

    ``order`` is the full ordering (columns, ascending with NULLs first);
    ``order_col`` is its first, numeric column, used to cut hot keys into ranges.
    NULL keys form their own key. The first row of a key gets a NULL ``prev_col``.

    ``stats_from`` (default ``df``) is where hot keys are sized: a cheaper
    superset of ``df``'s rows with the same key and order columns, such as the
    input before a deduplication, so the shuffle behind ``df`` is not run for it.
    """
    limit = task_rows(df, rows_per_task)
    carried = F.struct(*[F.col(f"`{c}`") for c in carry])
    hot = hot_keys(stats_from if stats_from is not None else df, keys, order_col, limit)
    if hot is None:
        w = Window.partitionBy(*keys).orderBy(*order)
        return df.withColumn(prev_col, F.lag(carried).over(w))

    d = _null_safe_join(df, hot, keys)
    o = F.col(order_col).cast("double")
    bucket = F.least(
        F.col(_NB) - 1, F.floor((o - F.col(_LO)) * F.col(_NB) / (F.col(_HI) - F.col(_LO) + 1.0)).cast("long")
    )
    d = d.withColumn(_BUCKET, bucket).drop(_NB, _LO, _HI)
    # The last row of each bucket of a hot key is added to the next one as its first:
    # one row per bucket, so these grow with the number of buckets only.
    last = d.where(F.col(_BUCKET).isNotNull()).groupBy(*keys, _BUCKET).agg(F.max_by(carried, F.struct(*order)).alias(_PREV))
    ends = last.withColumn(_PREV, F.lag(_PREV).over(Window.partitionBy(*keys).orderBy(_BUCKET))).where(F.col(_PREV).isNotNull())
    seeds = ends.select(*keys, _BUCKET, F.lit(0).alias(_ROW), *[F.col(_PREV)[c].alias(c) for c in carry if c not in keys])
    w = Window.partitionBy(*keys, _BUCKET).orderBy(_ROW, *order)
    rows = d.withColumn(_ROW, F.lit(1)).unionByName(seeds, allowMissingColumns=True).withColumn(prev_col, F.lag(carried).over(w))
    return rows.where(F.col(_ROW) == 1).drop(_BUCKET, _ROW)
