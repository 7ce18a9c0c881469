"""Jobs that explain, hide or take back what the change feed did to the order table."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rowtap.functions.kinds import DELETE, INSERT, KIND_COL, SEQ_COL, SUB_SEQ_COL, UPDATE_AFTER, UPDATE_BEFORE
from rowtap.functions.render import render_value
from rowtap.functions.text import trim_ws
from rowtap.operators.previous import with_previous
from rowtap.operators.running_totals import running_totals
from rowtap.operators.sink import read_log, write_log
from rowtap.plans.common import log, log_and_read, write_table
from rowtap.sources.change_feed import (
    FEED_FIELDS,
    FEED_KIND,
    distinct_changes,
    images_differ,
    invalid_rows,
    is_valid,
    quarantine_reason,
    valid_changelog,
    with_kind,
    with_known_images,
)
from rowtap.sources.tables import IMAGE_FIELDS, read_table
from rowtap.storage import new_dir


def changed_fields(feed: DataFrame) -> DataFrame:
    """One row per change and field that it gave another value: ``change_id, row_key, committed_at, field, old_value, new_value``.

    ``feed`` holds each change once, with its images. An insert changes every field from
    NULL and a delete every field to NULL, whatever else the feed holds for them. Values are
    compared exactly and given as the sink prints them, but NULL stays NULL.
    """
    tagged = feed if FEED_KIND in feed.columns else with_kind(feed)
    kind, image = F.col(FEED_KIND), feed.schema["after"].dataType
    old, new = F.when(kind != INSERT, F.col("before")), F.when(kind != DELETE, F.col("after"))
    fields = [
        F.when(
            ~old[f].eqNullSafe(new[f]),
            F.struct(
                F.lit(f).alias("field"),
                render_value(old[f], image[f].dataType).alias("old_value"),
                render_value(new[f], image[f].dataType).alias("new_value"),
            ),
        )
        for f in IMAGE_FIELDS
    ]
    return tagged.select("change_id", "row_key", "committed_at", F.inline(F.array_compact(F.array(*fields))))


def order_audit_trail(spark: SparkSession, base_dir: str) -> DataFrame:
    """Which fields of an order each change altered, from what to what.

    Missing before images are restored from the order's earlier changes. Changes that stay
    without an image they need go to a quarantine table, with the reason.
    """
    known = with_kind(with_known_images(read_table(spark, base_dir, "change_feed")))
    lost = (F.col(FEED_KIND) == UPDATE_AFTER) & F.col("before").isNull()
    reason = F.coalesce(quarantine_reason(), F.when(lost, F.lit("missing_before")))
    changes = spark.read.parquet(write_table(known.withColumn("reason", reason), spark, "changes-with-images"))
    bad = write_table(changes.where("reason IS NOT NULL").drop(FEED_KIND, "restored"), spark, "quarantine")
    trail = write_table(changed_fields(changes.where("reason IS NULL")), spark, "order-audit-trail")
    log.info("audit trail %s, quarantine table %s", trail, bad)
    return spark.read.parquet(trail)


def taken_back(feed: DataFrame, since: dt.datetime, rows_per_task: int | None = None) -> DataFrame:
    """Per order changed at or after ``since``: its image ``now`` and the one it ``was`` before, and ``unknown``.

    An order's changes count from its first valid one committed at ``since`` or later, in
    ``change_id`` order, whatever the later ones' times. What the order was comes from the
    change before that. If there is none, a first change tells by itself: a creation that
    nothing was there, a snapshot read that its image was, any other by its before image;
    ``unknown`` is true if that is missing. Images are structs of the printed fields, NULL
    where the order doesn't exist.
    """
    valid = with_kind(feed).where(is_valid())
    image = lambda side: F.struct("source_table", "row_key", *[F.col(side)[f].alias(f) for f in IMAGE_FIELDS])
    changes = distinct_changes(valid).select(
        "row_key",
        "change_id",
        "committed_at",
        F.when(F.col(FEED_KIND) != DELETE, image("after")).alias("left"),
        F.when(F.lower(trim_ws(F.col("op"))) == "r", image("after"))
        .when(F.col(FEED_KIND).isin(UPDATE_AFTER, DELETE) & F.col("before").isNotNull(), image("before"))
        .alias("found"),
        ((F.col(FEED_KIND) == UPDATE_AFTER) & F.col("before").isNull()).alias("blind"),
    )
    walked = with_previous(
        changes, ["row_key"], [F.col("change_id")], "change_id", ["change_id", "left"], rows_per_task=rows_per_task, stats_from=valid
    )
    first = F.col("_prev").isNull()
    before = F.struct(
        F.when(first, F.col("found")).otherwise(F.col("_prev")["left"]).alias("was"), (first & F.col("blind")).alias("unknown")
    )
    undone = F.when(F.col("committed_at") >= F.lit(since), F.col("change_id"))
    return (
        walked.groupBy("row_key")
        .agg(F.max_by(F.struct("left"), "change_id").alias("last"), F.min_by(before, undone).alias("first"), F.min(undone).alias("from"))
        .where(F.col("from").isNotNull())
        .select("row_key", F.col("last.left").alias("now"), "first.was", "first.unknown")
    )


def undo_changelog(images: DataFrame) -> DataFrame:
    """The changelog that turns each order's image ``now`` into the one it ``was``; equal images give no row."""
    now, was = F.col("now"), F.col("was")

    def change(kind: str, image: Column, when: Column) -> Column:
        sub = 0 if kind == UPDATE_BEFORE else 1
        return F.when(when, F.struct(F.lit(kind).alias(KIND_COL), F.lit(sub).alias(SUB_SEQ_COL), image.alias("image")))

    both = now.isNotNull() & was.isNotNull() & images_differ(now, was)
    steps = F.array(
        change(DELETE, now, was.isNull() & now.isNotNull()),
        change(INSERT, was, now.isNull() & was.isNotNull()),
        change(UPDATE_BEFORE, now, both),
        change(UPDATE_AFTER, was, both),
    )
    return images.select(F.col("row_key").alias(SEQ_COL), F.inline(F.array_compact(steps))).select(SEQ_COL, SUB_SEQ_COL, KIND_COL, "image.*")


def undo_order_changes(
    spark: SparkSession, base_dir: str, since: dt.datetime = dt.datetime(2026, 11, 12, tzinfo=dt.timezone.utc)
) -> DataFrame:
    """Log the changes that take the order table back to how it stood before ``since``, identifier ``undo``.

    Orders of which nobody knows how they looked go to a quarantine table and stay as they are.
    """
    images = spark.read.parquet(write_table(taken_back(read_table(spark, base_dir, "change_feed"), since), spark, "orders-to-undo"))
    lost = images.where("unknown").select("row_key", "now", F.lit("unknown_old_image").alias("reason"))
    log.info("orders that can't be undone: %s", write_table(lost, spark, "quarantine"))
    return log_and_read(
        spark, undo_changelog(images.where("NOT unknown")), "undo-order-changes", "row_key", print_identifier="undo", all_changelog_mode=True
    )


def number_customers(changes: DataFrame, rows_per_task: int | None = None) -> DataFrame:
    """A lasting pseudonym for each ``customer_ref``: ``customer-1`` for the first in ``_seq`` order, and so on.

    Later changes add customers and leave the numbers given so far. Each ``_seq`` shows one customer.
    """
    first = changes.where("customer_ref IS NOT NULL").groupBy("customer_ref").agg(F.min(SEQ_COL).alias("first_seen"))
    first = first.withColumn("n", F.lit(1).cast("bigint"))
    first = first.sparkSession.read.parquet(write_table(first, first.sparkSession, "customers-first-seen"))
    # The place of one in a long line is a running total of ones, which no single task has to work out.
    places = running_totals(first.select("first_seen", "n"), [], "first_seen", ["n"], rows_per_task)
    return first.join(places.select("first_seen", F.col("after.n").alias("place")), "first_seen").select(
        "customer_ref", F.concat(F.lit("customer-"), F.col("place").cast("string")).alias("pseudonym")
    )


def log_feed_pseudonymized(spark: SparkSession, base_dir: str) -> DataFrame:
    """Log the feed without personal data, identifier ``anon``: pseudonyms for customers, and no notes.

    Who is behind a pseudonym is written to a table apart from the log, for those who may know.
    """
    feed = read_table(spark, base_dir, "change_feed")
    changes = valid_changelog(feed).where(F.col(KIND_COL) != UPDATE_BEFORE).drop("note")
    names = write_table(number_customers(changes), spark, "customer-pseudonyms")
    hidden = changes.join(spark.read.parquet(names), "customer_ref", "left").drop("customer_ref")
    fields = ["pseudonym" if f == "customer_ref" else f for f in FEED_FIELDS if f != "note"]
    log_dir = new_dir(spark, "log-feed-pseudonymized")
    counters = write_log(hidden, log_dir, {"print-identifier": "anon"}, fields, record_fields=["pseudonym"])
    bad = write_table(invalid_rows(feed), spark, "quarantine")
    log.info("counters %s, log folder %s, pseudonyms %s, quarantine table %s", counters, log_dir, names, bad)
    return read_log(spark, log_dir, "pseudonym string").select(F.col("seq").alias("change_id"), "kind", "pseudonym", "line")
