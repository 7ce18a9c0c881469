"""How the best ``k`` rows of a table change while the table does.

The order of changes is cut into ranges that are walked side by side, each by one task. A
walk has to know what the table held when its range began, but only of two sorts of rows:
those that change in the range, and the best ``k`` of all others, as no more of these can
ever be among the best. The latter are found without listing every row for every range: the
time in which a row stays the same is put together from few spans of 1, 2, 4, 8 ... ranges,
and each span keeps its own best ``k``.
"""

from __future__ import annotations

import heapq

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rowtap.functions.kinds import DELETE, INSERT, KIND_COL, SEQ_COL, SUB_SEQ_COL, UPDATE_AFTER, UPDATE_BEFORE
from rowtap.operators.previous import task_rows, with_previous
from rowtap.operators.running_totals import order_range

# Changes that one walk takes at most, as it holds them, and as many rows of before, as Python objects.
WALKED = 200_000


def _spans(first: Column, end: Column, ranges: int) -> Column:
    """The spans that make up ranges ``first`` to ``end``, without ``end``: at most two of each size."""
    found = []
    for level in range(ranges.bit_length()):
        size = 1 << level
        low, high = F.ceil(first / size).cast("long"), F.floor(end / size).cast("long")
        span = lambda place, fits: F.when((low < high) & fits, F.struct(F.lit(level).alias("level"), place.alias("place")))
        found += [span(low, low % 2 == 1), span(high - 1, high % 2 == 1)]
    return F.array_compact(F.array(*found))


def _walker(k: int):
    def walk(rows: pd.DataFrame) -> pd.DataFrame:
        opening = rows["seq"].isna()
        held = dict(zip(rows["key"][opening], rows["value"][opening]))
        others = [(-value, key) for key, value in held.items()]  # may hold outdated entries
        heapq.heapify(others)
        board: dict = {}

        def fill() -> None:
            while others:
                value, key = others[0]
                if key in board or held.get(key) != -value:
                    heapq.heappop(others)
                    continue
                if len(board) == k:
                    last = max((-v, at) for at, v in board.items())
                    if last < (value, key):
                        return
                    del board[last[1]]
                    heapq.heapreplace(others, last)
                else:
                    heapq.heappop(others)
                board[key] = -value

        fill()
        out = []
        changes = rows[~opening].sort_values("seq")
        for seq, key, value in zip(changes["seq"].astype("int64"), changes["key"], changes["value"]):
            before = dict(board)
            board.pop(key, None)
            held.pop(key, None)
            if value is not None:
                held[key] = value
                heapq.heappush(others, (-value, key))
            fill()
            if board == before:
                continue
            for at in sorted(before.keys() | board.keys()):
                old, new = before.get(at), board.get(at)
                if old is None:
                    out.append((INSERT, seq, 1, at, new))
                elif new is None:
                    out.append((DELETE, seq, 1, at, old))
                elif old != new:
                    out += [(UPDATE_BEFORE, seq, 0, at, old), (UPDATE_AFTER, seq, 1, at, new)]
        return pd.DataFrame(out, columns=[KIND_COL, SEQ_COL, SUB_SEQ_COL, "key", "value"])

    return walk


def top_changes(changes: DataFrame, k: int, rows_per_task: int | None = None) -> DataFrame:
    """The changelog of the ``k`` rows with the highest value: ``_row_kind, _seq, _sub_seq, key, value``.

    ``changes`` says which ``value`` (a decimal) the row ``key`` (an integer) has from ``seq`` on
    (an integer, different in every row). NULL means none: such a row is never among the best,
    nor is one that has been deleted. Of equal values the lower key is better. A row that
    only moves up or down among the best changes nothing. ``changes`` is read several times,
    so pass a stored table if it is costly to make.
    """
    ranged = changes.select("key", "seq", "value", order_range(changes, "seq", min(WALKED, task_rows(changes, rows_per_task))).alias("range"))
    ranges = (ranged.agg(F.max("range")).first()[0] or 0) + 1
    told = ranged
    if ranges > 1:
        carry = ["value", "range"]
        walked = with_previous(ranged, ["key"], [F.col("seq")], "seq", carry, rows_per_task=rows_per_task)
        p, none = F.col("_prev"), F.lit(None).cast("long")
        changing = walked.where((p["range"] < F.col("range")) & p["value"].isNotNull())
        opening = changing.select("key", none.alias("seq"), p["value"].alias("value"), "range")
        last = ranged.groupBy("key").agg(F.max_by(F.struct(*carry), "seq").alias("_prev")).where(p["value"].isNotNull())
        same = changing.select("key", p["value"].alias("value"), (p["range"] + 1).alias("first"), F.col("range").alias("end")).unionByName(
            last.select("key", p["value"].alias("value"), (p["range"] + 1).alias("first"), F.lit(ranges).alias("end"))
        )
        spans = same.where("first < end").select("key", "value", F.inline(_spans(F.col("first"), F.col("end"), ranges)))
        # Spark keeps only the first k of each task before it shuffles for such a filter.
        best = Window.partitionBy("level", "place").orderBy(F.desc("value"), "key")
        kept = spans.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
        within = F.expr("cast(sequence(shiftleft(place, level), shiftleft(place + 1, level) - 1) AS array<int>)")
        steady = kept.select("key", none.alias("seq"), "value", F.explode(within).alias("range"))
        told = ranged.unionByName(opening).unionByName(steady)
    value_type = changes.schema["value"].dataType.simpleString()
    return told.groupBy("range").applyInPandas(
        _walker(k), f"{KIND_COL} string, {SEQ_COL} bigint, {SUB_SEQ_COL} int, key bigint, value {value_type}"
    )
