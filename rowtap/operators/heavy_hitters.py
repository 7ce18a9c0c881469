"""Heavy hitters in one pass, by Spark's frequent-items sketch."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# The sketch's error, as a share of all rows, is this over the number of items that it tracks, at most.
ERROR = 3.5


def heavy_hitters(df: DataFrame, key: str, share: float = 0.01, counters: int = 10_000) -> DataFrame:
    """Keys holding at least ``share`` of the rows of ``df``, with estimated counts: ``key, est``.

    Guarantees, for ``N`` rows and error bound ``e = 3.5 * N / counters``: every key with at
    least ``share * N`` rows is reported, none with less than ``share * N - 2 * e``, and each
    ``est`` is within ``e`` of the true count. NULL keys are not reported. Each task keeps
    ``counters`` items at most, and only these are merged.
    """
    error = ERROR / counters
    if share <= 2 * error:
        raise ValueError("share is too small for this number of counters")
    most = min(counters, math.ceil(1 / (share - 2 * error)) + 1)
    found = df.agg(F.expr(f"approx_top_k(`{key}`, {most}, {counters})").alias("top"), F.count(F.lit(1)).alias("n"))
    return (
        found.select("n", F.inline("top"))
        .where(F.col("item").isNotNull() & (F.col("count") >= (share - error) * F.col("n")))
        .select(F.col("item").alias(key), F.col("count").alias("est"))
    )
