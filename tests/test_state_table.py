"""Tables that change by pieces: merges, replaced days, repeated and failed runs."""

from __future__ import annotations

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from rowtap.operators.state_table import merge_rows, read_pieces, replace_pieces, table_pieces

STATE = "id bigint, v bigint, gone boolean, name string"


def live(spark, table: str) -> dict:
    return {r.id: r.name for r in read_pieces(spark, table, STATE).where("NOT gone").collect()}


def test_merges_apply_the_latest_change_once(spark, tmp_path):
    table = str(tmp_path / "state")
    merge = lambda *rows: merge_rows(table, spark.createDataFrame(rows, STATE), "id", "v", buckets=4)
    assert live(spark, table) == {}
    first = [(i, i, False, f"n{i}") for i in range(40)]
    assert len(merge(*first, *first)) == 4
    assert merge(*first) == [] and len(table_pieces(spark, table)) == 4
    assert len(merge((7, 100, True, None), (7, 99, False, "late"))) == 1
    assert live(spark, table) == {i: f"n{i}" for i in range(40) if i != 7}
    assert merge((7, 98, False, "older than the delete")) == []
    assert len(merge((7, 101, False, None))) == 1 and live(spark, table)[7] is None
    assert merge() == []


def test_days_are_replaced_one_by_one(spark, tmp_path):
    table = str(tmp_path / "archive")
    put = lambda *rows: replace_pieces(table, spark.createDataFrame(rows, "day string, n int"), F.col("day"))
    rows = lambda: {tuple(r) for r in read_pieces(spark, table, "day string, n int").collect()}
    assert put(("a", 1), ("a", 1), ("b", 2)) == ["a", "b"]
    assert put(("a", 1), ("a", 1)) == []
    assert put(("a", 3), ("b", 2), ("c", None)) == ["a", "c"]
    assert rows() == {("a", 3), ("b", 2), ("c", None)}


def test_of_two_changes_at_once_one_fails(spark, tmp_path, monkeypatch):
    from rowtap.operators import state_table

    table = str(tmp_path / "state")
    rows = spark.createDataFrame([("a", 1)], "day string, n int")
    before = table_pieces(spark, table)
    replace_pieces(table, rows, F.col("day"))
    monkeypatch.setattr(state_table, "table_pieces", lambda *_: before)  # what the other job saw
    with pytest.raises(AnalysisException):
        replace_pieces(table, rows.withColumn("n", F.lit(2)), F.col("day"))
