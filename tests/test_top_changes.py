"""The best rows over time against a plain loop, with the order cut into ranges and without."""

from __future__ import annotations

import random
from decimal import Decimal

import pandas as pd
import pytest

from rowtap.operators.top_changes import top_changes

SCHEMA = "key bigint, seq bigint, value decimal(18,2)"


def _loop(rows, k):
    held, board, out = {}, {}, []
    for key, seq, value in sorted(rows, key=lambda r: r[1]):
        held[key] = value
        best = sorted((-v, at) for at, v in held.items() if v is not None)[:k]
        new = {at: -v for v, at in best}
        for at in board.keys() | new.keys():
            if at not in board:
                out.append(("+I", seq, 1, at, new[at]))
            elif at not in new:
                out.append(("-D", seq, 1, at, board[at]))
            elif board[at] != new[at]:
                out += [("-U", seq, 0, at, board[at]), ("+U", seq, 1, at, new[at])]
        board = new
    return sorted(out)


@pytest.mark.parametrize("size", [None, 7, 60])
def test_top_changes_equal_a_loop(spark, size):
    draw = random.Random(5)
    # Few changes touch the first, rich accounts, so they must be known in ranges without them.
    rows = [(i, i, Decimal(100 - i)) for i in range(12)]
    rows += [(draw.randrange(8, 60), i * 3, draw.choice([None, Decimal(draw.randrange(-5, 99))])) for i in range(10, 500)]
    rows += [(2, 1501, None), (0, 1502, Decimal(1)), (1, 1503, Decimal(98)), (1, 1504, Decimal(98))]
    got = top_changes(spark.createDataFrame(rows, SCHEMA), 5, size).collect()
    assert sorted(tuple(r) for r in got) == _loop(rows, 5)


def test_no_changes_have_no_best(spark):
    assert top_changes(spark.createDataFrame([], SCHEMA), 3).count() == 0


def test_no_walk_takes_more_rows_than_python_can_hold(spark, monkeypatch):
    def sizes(k):
        return lambda rows: pd.DataFrame([("+I", len(rows), 1, 0, None)], columns=["_row_kind", "_seq", "_sub_seq", "key", "value"])

    monkeypatch.setattr("rowtap.operators.top_changes._walker", sizes)
    changes = spark.range(500_000).selectExpr("id % 1000 AS key", "id AS seq", "CAST(id % 777 AS decimal(18,2)) AS value")
    walks = [r["_seq"] for r in top_changes(changes, 3).collect()]
    assert len(walks) >= 3 and max(walks) < 210_000
