"""Keyed changelogs, changelog modes and counters on small rows built here."""

from __future__ import annotations

from decimal import Decimal

import pytest
from pyspark.sql import functions as F

import rowtap
from rowtap.functions.kinds import KIND_COL, SEQ_COL, SUB_SEQ_COL
from rowtap.operators.previous import with_previous

GOLDEN = [
    (1, 1, "view", Decimal("1.00")),
    (2, 2, "click", Decimal("2.00")),
    (3, 1, "click", Decimal("3.00")),
    (4, 2, "error", Decimal("4.00")),
    (5, 2, "error", Decimal("5.00")),
    (6, 2, "view", Decimal("6.00")),
    (7, 1, "click", Decimal("3.00")),
]
SCHEMA = "event_id bigint, user_id bigint, event_type string, value decimal(18,2)"


def golden_changelog(spark, rows=GOLDEN, rows_per_task=None):
    df = spark.createDataFrame(rows, SCHEMA)
    return rowtap.keyed_changelog(
        df,
        ["user_id"],
        "event_id",
        is_delete=F.col("event_type") == "error",
        payload=["user_id", "event_type", "value"],
        rows_per_task=rows_per_task,
    )


def as_tuples(df):
    return sorted(
        (r[KIND_COL], r[SEQ_COL], r[SUB_SEQ_COL], r["user_id"], r["event_type"], str(r["value"]))
        for r in df.collect()
    )


def test_golden_changes(spark):
    got = as_tuples(golden_changelog(spark))
    assert got == sorted(
        [
            ("+I", 1, 1, 1, "view", "1.00"),
            ("+I", 2, 1, 2, "click", "2.00"),
            ("-U", 3, 0, 1, "view", "1.00"),
            ("+U", 3, 1, 1, "click", "3.00"),
            ("-D", 4, 1, 2, "click", "2.00"),
            ("+I", 6, 1, 2, "view", "6.00"),
            ("-U", 7, 0, 1, "click", "3.00"),
            ("+U", 7, 1, 1, "click", "3.00"),
        ]
    )


def test_counters_all_and_upsert_mode(spark):
    ch = golden_changelog(spark)
    all_mode = rowtap.count_by_kind(rowtap.apply_changelog_mode(ch, True)).first()
    upsert = rowtap.count_by_kind(rowtap.apply_changelog_mode(ch, False)).first()
    assert tuple(all_mode) == (3, 2, 2, 1)
    assert tuple(upsert) == (3, 0, 2, 1)


def test_empty_input_counts_zeros(spark):
    empty = spark.createDataFrame([], SCHEMA)
    assert tuple(rowtap.count_by_kind(rowtap.as_changelog(empty)).first()) == (0, 0, 0, 0)


def test_unknown_kind_is_kept_but_not_counted(spark):
    df = spark.createDataFrame([("x", "+I"), ("y", "??"), ("z", None)], "v string, op string")
    ch = rowtap.as_changelog(df, "op", {"+I": "+I"})
    assert ch.count() == 3
    row = rowtap.count_by_kind(ch, uncounted="uncounted").first()
    assert tuple(row) == (1, 0, 0, 0, 2)
    lines = sorted(r.line for r in rowtap.render_lines(ch, "t").collect())
    assert lines == ["t-toString: +I[x, +I]", "t-toString: null[y, ??]", "t-toString: null[z, null]"]


def test_upsert_mode_keeps_null_kinds_and_deletes(spark):
    df = spark.createDataFrame([("-U",), ("+U",), ("-D",), (None,)], f"{KIND_COL} string")
    kept = sorted((r[0] or "") for r in rowtap.apply_changelog_mode(df, False).collect())
    assert kept == ["", "+U", "-D"]


def _hot_rows():
    rows = []
    seq = 0
    # Key 7 is hot: most rows; other keys are sparse; a NULL key is its own key.
    for i in range(400):
        seq += 1
        key = 7 if i % 5 else (i % 13 if i % 3 else None)
        kind = "error" if i % 11 == 0 else ("view" if i % 2 else "click")
        rows.append((seq, key, kind, Decimal(i)))
    return rows


def test_hot_key_split_equals_plain_window(spark):
    plain = as_tuples(golden_changelog(spark, _hot_rows(), rows_per_task=10_000_000))
    split = as_tuples(golden_changelog(spark, _hot_rows(), rows_per_task=17))
    assert plain == split
    assert len(plain) > 300


def test_with_previous_against_brute_force(spark):
    rows = _hot_rows()
    df = spark.createDataFrame(rows, SCHEMA)
    got = {
        r.event_id: (r._prev.event_id if r._prev else None)
        for r in with_previous(df, ["user_id"], [F.col("event_id")], "event_id", ["event_id"], rows_per_task=13).collect()
    }
    last: dict = {}
    want = {}
    for seq, key, _, _ in sorted(rows):
        want[seq] = last.get(key)
        last[key] = seq
    assert got == want


@pytest.mark.parametrize("all_mode", [False, True])
def test_update_before_directly_precedes_its_update_after(spark, tmp_path, all_mode):
    ch = golden_changelog(spark).repartition(1)
    log_dir = str(tmp_path / "log")
    rowtap.write_log(ch, log_dir=log_dir, all_changelog_mode=all_mode, print_identifier="ev")
    lines = []
    import glob
    import json

    for path in glob.glob(f"{log_dir}/lines-*/part-*"):
        with open(path, encoding="utf-8") as f:
            lines += [json.loads(x) for x in f]
    kinds = [r["kind"] for r in lines]
    for i, k in enumerate(kinds):
        if k == "-U":
            assert kinds[i + 1] == "+U" and lines[i + 1]["seq"] == lines[i]["seq"]
    assert ("-U" in kinds) == all_mode


def test_hot_keys_found_through_overflowing_sketch(spark):
    from rowtap.operators.previous import hot_keys

    # Key 7 holds a third of the rows, the NULL key 150 rows; 1,500 other keys hold one each.
    rows = [(7, i) for i in range(900)] + [(None, 10_000 + i) for i in range(150)]
    rows += [(100 + i, 20_000 + i) for i in range(1_500)]
    df = spark.createDataFrame(rows, "k bigint, seq bigint").repartition(6)
    hot = hot_keys(df, ["k"], "seq", rows_per_task=100, counters=64)
    got = sorted(((r.k, r._rt_nb, r._rt_lo, r._rt_hi) for r in hot.collect()), key=repr)
    assert got == sorted([(7, 9, 0.0, 899.0), (None, 2, 10_000.0, 10_149.0)], key=repr)
    assert hot_keys(df, ["k"], "seq", rows_per_task=1_000, counters=64) is None


def test_a_key_of_half_a_million_rows_is_split_by_default(spark):
    from rowtap.operators.previous import hot_keys, task_rows

    df = spark.range(500_000).select(F.lit(1).alias("k"), "id")
    found = hot_keys(df, ["k"], "id", task_rows(df, None))
    assert found is not None and [r["_rt_nb"] for r in found.collect()] == [3]
