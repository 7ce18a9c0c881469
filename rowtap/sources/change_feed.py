"""The captured change feed as a changelog: kinds, validity and image expansion.

Each feed row carries a raw operation code and a before and an after image of
the changed order row. Op codes are trimmed and lower-cased: ``c`` (create) and
``r`` (snapshot read) are inserts, ``u`` updates, ``d`` deletes; anything else,
empty or NULL has no kind. A row is *valid* when it has a kind and the image
that kind needs: the after image for inserts and updates, the before image for
deletes. Invalid rows cannot become changes and are quarantined with a reason.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rowtap.functions.kinds import (
    DELETE,
    INSERT,
    KIND_COL,
    SEQ_COL,
    SUB_SEQ_COL,
    UPDATE_AFTER,
    UPDATE_BEFORE,
    cdc_kind,
)
from rowtap.operators.previous import with_previous
from rowtap.sources.tables import IMAGE_FIELDS

FEED_KIND = "_feed_kind"

# Printed payload of a feed change: the table, the key and the seven image fields.
FEED_FIELDS = ("source_table", "row_key") + IMAGE_FIELDS


def with_kind(feed: DataFrame) -> DataFrame:
    """Add the row kind of each feed row's op code as ``_feed_kind``."""
    return feed.withColumn(FEED_KIND, cdc_kind(F.col("op")))


def is_valid(kind: Column | None = None) -> Column:
    """True for rows the logging job can turn into a change (kind column ``_feed_kind``)."""
    if kind is None:
        kind = F.col(FEED_KIND)
    return (
        (kind.isin(INSERT, UPDATE_AFTER) & F.col("after").isNotNull())
        | ((kind == F.lit(DELETE)) & F.col("before").isNotNull())
    ) & kind.isNotNull()


def quarantine_reason(kind: Column | None = None) -> Column:
    """The first reason a row is invalid, or NULL for a valid row."""
    if kind is None:
        kind = F.col(FEED_KIND)
    return (
        F.when(kind.isNull(), F.lit("unknown_op"))
        .when(kind.isin(INSERT, UPDATE_AFTER) & F.col("after").isNull(), F.lit("missing_after"))
        .when((kind == F.lit(DELETE)) & F.col("before").isNull(), F.lit("missing_before"))
    )


def _change(kind: Column, sub: int, image: Column) -> Column:
    return F.struct(
        kind.alias(KIND_COL),
        F.lit(sub).alias(SUB_SEQ_COL),
        *[image[f].alias(f) for f in IMAGE_FIELDS],
    )


def expand_images(feed: DataFrame) -> DataFrame:
    """Turn every feed row, repeats included, into its changelog rows.

    ``+I``: one row from after. ``+U``: a ``-U`` row from before (sub_seq 0, only
    when before is present), then a ``+U`` row from after. ``-D``: one row from
    before. No kind: one row of NULL kind from after, or from before when after
    is NULL. A missing image gives NULL image fields. The ``-U`` row comes directly
    before its ``+U`` and no exchange follows, so they stay adjacent in the task.

    Output: ``_seq`` (the change_id), ``_sub_seq``, ``_row_kind``, source_table,
    row_key and the seven image fields.
    """
    k = F.col(FEED_KIND)
    before, after = F.col("before"), F.col("after")
    null_kind = F.lit(None).cast("string")
    upd = F.array(_change(F.lit(UPDATE_BEFORE), 0, before), _change(F.lit(UPDATE_AFTER), 1, after))
    changes = (
        F.when(k == F.lit(INSERT), F.array(_change(F.lit(INSERT), 1, after)))
        .when(
            k == F.lit(UPDATE_AFTER),
            F.when(before.isNotNull(), upd).otherwise(F.array(_change(F.lit(UPDATE_AFTER), 1, after))),
        )
        .when(k == F.lit(DELETE), F.array(_change(F.lit(DELETE), 1, before)))
        .otherwise(F.array(_change(null_kind, 1, F.coalesce(after, before))))
    )
    src = feed if FEED_KIND in feed.columns else with_kind(feed)
    return src.select(
        F.col("change_id").alias(SEQ_COL),
        F.col("source_table"),
        F.col("row_key"),
        F.inline(changes),
    ).select(SEQ_COL, SUB_SEQ_COL, KIND_COL, *FEED_FIELDS)


def valid_changelog(feed: DataFrame) -> DataFrame:
    """The changelog of the valid feed rows (all four kinds, repeats included)."""
    tagged = with_kind(feed)
    return expand_images(tagged.where(is_valid()))


def invalid_rows(feed: DataFrame) -> DataFrame:
    """Every invalid feed row, full row plus ``reason``."""
    tagged = with_kind(feed)
    return tagged.where(~is_valid()).withColumn("reason", quarantine_reason()).drop(FEED_KIND)


def distinct_changes(feed: DataFrame) -> DataFrame:
    """One row per change_id: redelivered copies are identical, so keep any one.

    ``dropDuplicates`` aggregates partially before its shuffle, so even a change
    delivered many times costs one row per map task.
    """
    return feed.dropDuplicates(["change_id"])


def with_known_images(feed: DataFrame, rows_per_task: int | None = None) -> DataFrame:
    """Each change once, with missing before images taken from what its row looked like before.

    That is the after image of the row's latest earlier insert or update that has one; after
    a delete nothing is known. New column ``restored`` is true where ``before`` was filled in.
    """
    tagged = with_kind(distinct_changes(feed))
    k, p = F.col(FEED_KIND), F.col("_prev")
    tells = F.coalesce((k.isin(INSERT, UPDATE_AFTER) & F.col("after").isNotNull()) | (k == F.lit(DELETE)), F.lit(False))
    # Every row that may need an image also decides what is known after it, so the others can stay out.
    walked = with_previous(
        tagged.where(tells), ["row_key"], [F.col("change_id")], "change_id", [FEED_KIND, "after"], rows_per_task=rows_per_task, stats_from=feed
    )
    known = F.when(k.isin(UPDATE_AFTER, DELETE) & F.col("before").isNull() & (p[FEED_KIND] != F.lit(DELETE)), p["after"])
    filled = walked.withColumn("restored", known.isNotNull()).withColumn("before", F.coalesce("before", known))
    return filled.select(*feed.columns, "restored").unionByName(
        tagged.where(~tells).select(*feed.columns, F.lit(False).alias("restored"))
    )


def lag_seconds(later: str, earlier: str) -> Column:
    """``later - earlier`` in seconds, fractional, exact to the microsecond."""
    return (F.unix_micros(F.col(later)) - F.unix_micros(F.col(earlier))) / F.lit(1_000_000.0)


def utc_hour(c: Column) -> Column:
    """Start of the UTC hour of a timestamp, whatever the session time zone."""
    hour = F.lit(3_600_000_000)
    return F.timestamp_micros(F.floor(F.unix_micros(c) / hour) * hour)


def images_differ(a: Column, b: Column) -> Column:
    """True when two images differ in any of the seven fields, NULL-safe and exact."""
    same = None
    for f in IMAGE_FIELDS:
        eq = a[f].eqNullSafe(b[f])
        same = eq if same is None else same & eq
    return ~same


def kind_rows(feed: DataFrame, all_mode: bool = True) -> DataFrame:
    """One row per changelog row of the valid feed rows, with the feed row's columns.

    Like :func:`valid_changelog` but without building images: each valid feed
    row repeats once per change it yields (two for an update with a before image
    in all mode) with ``_row_kind`` set. Cheap input for counting jobs.
    """
    tagged = with_kind(feed).where(is_valid())
    k = F.col(FEED_KIND)
    kinds = F.when(
        (k == F.lit(UPDATE_AFTER)) & F.col("before").isNotNull() & F.lit(all_mode),
        F.array(F.lit(UPDATE_BEFORE), F.lit(UPDATE_AFTER)),
    ).otherwise(F.array(k))
    return tagged.withColumn(KIND_COL, F.explode(kinds)).drop(FEED_KIND)


def raw_kind_counters(feed: DataFrame, all_mode: bool) -> list[Column]:
    """The sink's four counters over the valid feed changelog, computed on raw feed rows."""
    k = cdc_kind(F.col("op"))
    valid = (
        (k.isin(INSERT, UPDATE_AFTER) & F.col("after").isNotNull())
        | ((k == F.lit(DELETE)) & F.col("before").isNotNull())
    )
    ub = (k == F.lit(UPDATE_AFTER)) & F.col("before").isNotNull() & F.lit(all_mode)
    return [
        F.count_if(valid & (k == F.lit(INSERT))).alias("numberOfInsertRecords"),
        F.count_if(valid & ub).alias("numberOfUpdateBeforeRecords"),
        F.count_if(valid & (k == F.lit(UPDATE_AFTER))).alias("numberOfUpdateAfterRecords"),
        F.count_if(valid & (k == F.lit(DELETE))).alias("numberOfDeleteRecords"),
    ]


# JSON options that keep timestamps exact (microseconds, UTC offset) in quarantine records.
QUARANTINE_JSON = {"timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"}


def log_and_quarantine_records(
    tagged: DataFrame, identifier: str, all_mode: bool, log_key: str, quarantine_key: str, carry: Sequence[str] = ()
) -> DataFrame:
    """One pass over the tagged feed: rendered changelog records and quarantine records.

    Each valid row yields its changes in the sink's mode (``-U`` first, then
    ``+U``), each as the JSON record of its rendered line, routed to ``log_key``;
    each invalid row yields one record of the full row plus its reason, routed to
    ``quarantine_key`` with no kind (so no counter counts it). Columns ``carry`` of
    the feed are stored with each line's record but not printed. Columns:
    ``_sink, _row_kind, _record``.
    """
    from rowtap.functions.render import prefix, text_of

    schema = {f.name: f.dataType for f in tagged.schema.fields}
    image_type = schema["after"]
    k = F.col(FEED_KIND)
    feed_cols = [c for c in tagged.columns if c != FEED_KIND and c not in carry]
    valid = is_valid()
    # The quarantine record is built only for invalid rows (CASE short-circuits).
    quarantine_record = F.when(
        ~valid,
        F.to_json(F.struct(*[F.col(c) for c in feed_cols], quarantine_reason().alias("reason")), QUARANTINE_JSON),
    )
    no_image = F.lit(None).cast(image_type)

    def element(sink: str, kind, sub: int, image: Column, record: Column) -> Column:
        return F.struct(
            F.lit(sink).alias("_sink"),
            (kind if isinstance(kind, Column) else F.lit(kind)).alias(KIND_COL),
            F.lit(sub).alias(SUB_SEQ_COL),
            image.alias("_img"),
            record.alias("_qrec"),
        )

    no_record = F.lit(None).cast("string")
    before, after = F.col("before"), F.col("after")
    plus_u = element(log_key, UPDATE_AFTER, 1, after, no_record)
    if all_mode:
        minus_u = element(log_key, UPDATE_BEFORE, 0, before, no_record)
        updates = F.when(before.isNotNull(), F.array(minus_u, plus_u)).otherwise(F.array(plus_u))
    else:
        updates = F.array(plus_u)
    elements = (
        F.when(~valid, F.array(element(quarantine_key, F.lit(None).cast("string"), 1, no_image, F.col("_qrec_all"))))
        .when(k == F.lit(INSERT), F.array(element(log_key, INSERT, 1, after, no_record)))
        .when(k == F.lit(UPDATE_AFTER), updates)
        .otherwise(F.array(element(log_key, DELETE, 1, before, no_record)))
    )
    picked = tagged.withColumn("_qrec_all", quarantine_record).select(
        "change_id", "source_table", "row_key", *carry, F.inline(elements)
    )
    values = [(F.col("source_table"), schema["source_table"]), (F.col("row_key"), schema["row_key"])]
    values += [(F.col("_img")[f], image_type[f].dataType) for f in IMAGE_FIELDS]
    line = prefix(identifier, text_of(values, F.col(KIND_COL)))
    line_record = F.to_json(
        F.struct(
            line.alias("line"),
            F.col(KIND_COL).alias("kind"),
            F.col("change_id").alias("seq"),
            F.col(SUB_SEQ_COL).alias("sub_seq"),
            *carry,
        )
    )
    record = F.when(F.col("_sink") == F.lit(log_key), line_record).otherwise(F.col("_qrec"))
    return picked.select("_sink", KIND_COL, record.alias("_record"))


def read_quarantine_records(spark, files: list[str], feed_schema: str) -> DataFrame:
    """Quarantine records written by the feed logger, as rows of the feed plus ``reason``."""
    schema = f"{feed_schema}, reason string"
    if not files:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).options(**QUARANTINE_JSON).json(files)
