"""Running totals per group, when a few groups hold all rows.

A window per group sends a whole group to one task. Here the order is cut into ranges
of about ``rows_per_task`` rows, whatever groups they belong to. Each range is summed
per group, and the sums of all earlier ranges enter the next one as one more row, which
comes first. So a task holds one group's rows of one range, and three groups scale like
three million. Besides the sums there is a single shuffle of the rows.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rowtap.operators.previous import task_rows

# Steps that the order's span is divided into to find ranges of similar size.
STEPS = 1 << 16
_RANGE, _LAST = "_rt_range", "_rt_last"


def order_range(df: DataFrame, order_by: str, rows_per_task: int | None = None) -> Column:
    """Number of the range that a row's ``order_by`` (an integer) falls into, growing with it.

    Ranges are made of whole steps, of which there are at most :data:`STEPS`; so values
    that lie very close together in a very wide span share a range.
    """
    limit = task_rows(df, rows_per_task)
    low, high, n = df.agg(F.min(order_by), F.max(order_by), F.count(F.lit(1))).first()
    if n <= limit:
        return F.lit(0)
    width = (high - low) // STEPS + 1
    step = F.floor((F.col(order_by) - low) / F.lit(width)).cast("int")
    rows = np.zeros(STEPS, np.int64)
    for found in df.groupBy(step.alias("step")).count().collect():
        rows[found["step"]] = found["count"]
    return F.get(F.lit(((np.cumsum(rows) - rows) // limit).astype(np.int32)), step)


def running_totals(
    df: DataFrame, groups: Sequence[str], order_by: str, sums: Sequence[str], rows_per_task: int | None = None
) -> DataFrame:
    """How the totals of columns ``sums`` change: ``groups``, ``order_by``, and structs ``before`` and ``after``.

    Totals run within equal values of ``groups`` (NULL is one) in the order of ``order_by``,
    an integer that isn't NULL. Rows of a group with the same ``order_by`` count at once and
    give one row. NULLs add nothing, and a total of none but NULLs is NULL, as are all
    totals before a group's first row. ``df`` is read several times, so pass a stored table
    if it is costly to make.
    """
    ranged = df.select(*groups, order_by, *sums, order_range(df, order_by, rows_per_task).alias(_RANGE))
    by_range = Window.partitionBy(*groups).orderBy(_RANGE)
    earlier = [F.sum(c).over(by_range.rowsBetween(Window.unboundedPreceding, -1)).alias(c) for c in sums]
    totals = ranged.groupBy(*groups, _RANGE).agg(*[F.sum(c).alias(c) for c in sums])
    carried = totals.select(*groups, F.lit(None).cast(df.schema[order_by].dataType).alias(order_by), *earlier, _RANGE)

    # What is carried has no place in the order, so it comes before all rows of its range.
    place = Window.partitionBy(*groups, _RANGE).orderBy(F.col(order_by).asc_nulls_first())
    total = lambda end: F.struct(*[F.sum(c).over(place.rangeBetween(Window.unboundedPreceding, end)).alias(c) for c in sums])
    return (
        ranged.unionByName(carried)
        .select(*groups, order_by, total(-1).alias("before"), total(0).alias("after"), F.lag(order_by).over(place).alias(_LAST))
        .where(F.col(order_by).isNotNull() & ~F.col(order_by).eqNullSafe(F.col(_LAST)))
        .drop(_LAST)
    )
