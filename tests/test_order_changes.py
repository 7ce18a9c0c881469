"""Audit, undo and pseudonyms on changes made up for the tests, and the laws that hold on any feed."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from rowtap.plans.order_changes import changed_fields, number_customers, taken_back, undo_changelog
from rowtap.sources.change_feed import valid_changelog, with_known_images
from rowtap.sources.tables import SCHEMAS, read_table
from tests.conftest import data_dir, normalized_rows

NOON = dt.datetime(2026, 11, 12, 12, tzinfo=dt.timezone.utc)


def _image(status, skus=None):
    return status and (status, None, None, None, None, skus, None)


def _feed(spark, changes):
    """Changes ``key, op, before, after, hours after noon (None: unknown)`` in order of their ids."""
    rows = [
        (i, "orders", key, op, _image(before), _image(after), None if at is None else NOON + dt.timedelta(hours=at), NOON, None)
        for i, (key, op, before, after, at) in enumerate(changes)
    ]
    return spark.createDataFrame(rows, SCHEMAS["change_feed"])


@pytest.mark.parametrize(
    "changes,expected",
    [
        ([("c", None, "new", -1), ("u", "new", "paid", 1)], ["-U paid", "+U new"]),
        ([("c", None, "new", -1), ("u", "new", "new", 1)], []),
        ([("c", None, "new", -1)], []),
        ([("c", None, "new", 0)], ["-D new"]),
        ([("r", None, "old", 1), ("u", "old", "paid", 2)], ["-U paid", "+U old"]),
        ([("u", "old", "paid", 1), ("d", "paid", None, 2)], ["+I old"]),
        ([("c", None, "a", -2), ("d", "a", None, -1), ("c", None, "b", 1)], ["-D b"]),
        ([("c", None, "a", -2), ("u", "a", "b", 1), ("u", "b", "c", -1)], ["-U c", "+U a"]),  # late in order, early by the clock
        ([("c", None, "a", None), ("D ", "a", None, 1)], ["+I a"]),
        ([("u", None, "paid", 1)], None),
    ],
)
def test_undo(spark, changes, expected):
    images = taken_back(_feed(spark, [(1, *c) for c in changes]), NOON)
    if expected is None:
        assert [r.unknown for r in images.collect()] == [True]
        return
    steps = undo_changelog(images).orderBy("_sub_seq").collect()
    assert [f"{r._row_kind} {r.status}" for r in steps] == expected


def test_hot_orders_are_taken_back_alike(spark):
    feed = read_table(spark, data_dir(), "change_feed")
    whole, split = (taken_back(feed, NOON, size).collect() for size in (None, 100))
    assert whole and normalized_rows(whole) == normalized_rows(split)


def test_new_values_turn_the_old_image_into_the_new(spark):
    known = with_known_images(read_table(spark, data_dir(), "change_feed"))
    updates = known.where("trim(lower(op)) = 'u' AND before IS NOT NULL AND after IS NOT NULL")
    status = changed_fields(updates).where("field = 'status'").select("change_id", F.lit(True).alias("changed"), "new_value")
    joined = updates.join(status, "change_id", "left")
    result = F.when(F.col("changed"), F.col("new_value")).otherwise(F.col("before.status"))
    assert joined.where(~result.eqNullSafe(F.col("after.status"))).count() == 0 and status.count() > 0


def test_unused_images_count_as_null(spark):
    changes = _feed(spark, [(1, "c", "stray", "new", 0), (1, "d", "new", "stray", 1)])
    got = changed_fields(changes).collect()
    assert [(r.change_id, r.field, r.old_value, r.new_value) for r in got] == [(0, "status", None, "new"), (1, "status", "new", None)]


def test_later_changes_leave_pseudonyms_as_they_are(spark):
    feed = read_table(spark, data_dir(), "change_feed")
    middle = feed.agg(F.percentile_approx("change_id", 0.5)).first()[0]
    early, late = (
        {r.customer_ref: r.pseudonym for r in number_customers(valid_changelog(part).where("_row_kind <> '-U'"), 100).collect()}
        for part in (feed.where(F.col("change_id") <= middle), feed)
    )
    assert early.items() <= late.items() and len(early) < len(late)
    assert sorted(int(p.split("-")[1]) for p in late.values()) == list(range(1, len(late) + 1))
