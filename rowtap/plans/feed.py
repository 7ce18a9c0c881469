"""Jobs over the captured change feed (table ``change_feed``).

The logging jobs turn valid feed rows into changelog rows and write them through
the sink; the analysis jobs measure the feed the sink consumes: redelivery,
capture lag, hot keys, transactions and the state the changes lead to.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rowtap.functions.kinds import DELETE, INSERT, KIND_COL, SEQ_COL, SUB_SEQ_COL, UPDATE_AFTER, UPDATE_BEFORE
from rowtap.functions.render import prefix, row_text
from rowtap.operators.changelog import apply_changelog_mode, count_by_kind
from rowtap.operators.heavy_hitters import heavy_hitters
from rowtap.operators.previous import with_previous
from rowtap.functions.options import LoggerOptions
from rowtap.operators.logger_source import SinkSettings
from rowtap.operators.state_table import merge_rows, read_pieces
from rowtap.operators.sink import log_files, read_counters, read_log, write_log, write_routed
from rowtap.plans.common import counters_frame, log, spread, write_table
from rowtap.sources.change_feed import (
    FEED_FIELDS,
    FEED_KIND,
    distinct_changes,
    expand_images,
    images_differ,
    invalid_rows,
    is_valid,
    lag_seconds,
    log_and_quarantine_records,
    read_quarantine_records,
    utc_hour,
    valid_changelog,
    with_kind,
    with_known_images,
)
from rowtap.sources.tables import IMAGE_FIELDS, SCHEMAS, read_table
from rowtap.storage import new_dir

FEED_IDENTIFIER = "cdc"

_EXPANDED_COLS = ["change_id", "sub_seq", "kind", *FEED_FIELDS]


def read_feed(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "change_feed")


def _public(changelog: DataFrame) -> DataFrame:
    return changelog.select(
        F.col(SEQ_COL).alias("change_id"),
        F.col(SUB_SEQ_COL).alias("sub_seq"),
        F.col(KIND_COL).alias("kind"),
        *FEED_FIELDS,
    )


# -- changelog views ----------------------------------------------------------


def tag_row_kinds(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each feed row's raw op code and the row kind it maps to (NULL if none)."""
    return with_kind(read_feed(spark, base_dir)).select(
        "change_id", "op", F.col(FEED_KIND).alias("kind")
    )


def expand_change_images(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every feed row's images as changelog rows with kinds and sub-sequence numbers."""
    return _public(expand_images(read_feed(spark, base_dir)))


def changelog_upsert_mode(spark: SparkSession, base_dir: str) -> DataFrame:
    """The expanded feed changelog in the sink's default mode: ``-U`` rows dropped."""
    return _public(apply_changelog_mode(expand_images(read_feed(spark, base_dir)), False))


def changelog_all_mode(spark: SparkSession, base_dir: str) -> DataFrame:
    """The expanded feed changelog in all-changelog mode: every row kept."""
    return _public(apply_changelog_mode(expand_images(read_feed(spark, base_dir)), True))


def count_feed_by_kind(spark: SparkSession, base_dir: str) -> DataFrame:
    """The sink's four counters over the expanded feed changelog, plus uncounted rows."""
    return count_by_kind(expand_images(read_feed(spark, base_dir)), uncounted="uncounted")


def render_feed_changelog(spark: SparkSession, base_dir: str, identifier: str = "raw") -> DataFrame:
    """The expanded feed changelog rendered as sink lines in all mode, NULL kinds too."""
    ch = expand_images(read_feed(spark, base_dir))
    return ch.select(
        F.col(SEQ_COL).alias("change_id"),
        F.col(SUB_SEQ_COL).alias("sub_seq"),
        F.col(KIND_COL).alias("kind"),
        prefix(identifier, row_text(ch, FEED_FIELDS)).alias("line"),
    )


def kind_counts_per_table(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rows of the expanded feed changelog per source table and kind."""
    ch = expand_images(read_feed(spark, base_dir))
    return ch.groupBy("source_table", F.col(KIND_COL).alias("kind")).agg(F.count(F.lit(1)).alias("n"))


def kind_counts_per_hour(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rows of the expanded feed changelog per UTC commit hour and kind."""
    feed = read_feed(spark, base_dir).where(F.col("committed_at").isNotNull())
    hourly = with_kind(feed).select(
        utc_hour(F.col("committed_at")).alias("hour_start"),
        F.col(FEED_KIND).alias("k"),
        F.col("before").isNotNull().alias("has_before"),
    )
    # Each feed row yields two rows (-U, +U) for an update with a before image, else one.
    rows = hourly.select(
        "hour_start",
        F.explode(
            F.when(
                (F.col("k") == F.lit(UPDATE_AFTER)) & F.col("has_before"),
                F.array(F.lit("-U"), F.lit(UPDATE_AFTER)),
            ).otherwise(F.array(F.col("k")))
        ).alias("kind"),
    )
    return rows.groupBy("hour_start", "kind").agg(F.count(F.lit(1)).alias("n"))


# -- logging jobs ---------------------------------------------------------------


def _quarantine(feed: DataFrame, spark: SparkSession) -> str:
    path = write_table(invalid_rows(feed), spark, "quarantine")
    log.info("quarantined feed rows written to %s", path)
    return path


@dataclass(frozen=True)
class FeedLogRun:
    """Where one run of the feed logger put its output."""

    log_dir: str
    quarantine_table: str


def log_feed(
    spark: SparkSession,
    feed: DataFrame,
    purpose: str = "log-change-feed",
    identifier: str = FEED_IDENTIFIER,
    all_mode: bool = False,
    rate: int = -1,
    metric_group: str | None = None,
    carry: Sequence[str] = (),
) -> FeedLogRun:
    """Log the valid feed rows and quarantine the invalid ones, in one pass over the feed.

    A single write job routes rendered lines to the log folder (paced and counted
    with the sink's settings) and quarantine records to their own folder; the few
    quarantined rows are then rewritten as a Parquet table. ``metric_group`` names where
    the log's counters come from (see :mod:`rowtap.operators.logger_source`); ``carry``
    names columns of ``feed`` to store with each line.
    """
    log_dir = new_dir(spark, purpose)
    quarantine_dir = new_dir(spark, f"{purpose}-quarantine-records")
    tagged = with_kind(feed)
    if rate > 0:
        tagged = spread(tagged)
    records = log_and_quarantine_records(tagged, identifier, all_mode, "log", "quarantine", carry)
    write_routed(
        records,
        {
            "log": SinkSettings(
                LoggerOptions(print_identifier=identifier, all_changelog_mode=all_mode, records_per_second=rate),
                log_dir,
                metric_group,
            ),
            "quarantine": SinkSettings(LoggerOptions(), quarantine_dir),
        },
    )
    quarantined = read_quarantine_records(spark, log_files(quarantine_dir), SCHEMAS["change_feed"])
    path = write_table(quarantined, spark, "quarantine")
    log.info("%s: counters %s, log folder %s, quarantine table %s", purpose, read_counters(log_dir), log_dir, path)
    return FeedLogRun(log_dir, path)


def _log_feed(spark: SparkSession, feed: DataFrame, purpose: str, **kwargs) -> DataFrame:
    run = log_feed(spark, feed, purpose, **kwargs)
    return read_log(spark, run.log_dir).select(
        F.col("seq").alias("change_id"), F.col("sub_seq"), F.col("kind"), F.col("line")
    )


def log_change_feed(spark: SparkSession, base_dir: str) -> DataFrame:
    """The feed logging job in the default upsert mode, identifier ``cdc``.

    Invalid rows go to a quarantine table; each valid row, repeats included, is
    logged as ``+I`` (after), ``+U`` (after) or ``-D`` (before). Returns the
    logged lines read back: ``change_id, sub_seq, kind, line``.
    """
    return _log_feed(spark, read_feed(spark, base_dir), "log-change-feed")


def log_change_feed_all_mode(spark: SparkSession, base_dir: str) -> DataFrame:
    """The feed logging job with all-changelog-mode: updates also log their ``-U``."""
    return _log_feed(spark, read_feed(spark, base_dir), "log-change-feed-all", all_mode=True)


def log_change_feed_throttled(spark: SparkSession, base_dir: str, rate: int = 200) -> DataFrame:
    """The feed logging job paced to ``rate`` rows per second per sink instance."""
    return _log_feed(spark, read_feed(spark, base_dir), "log-change-feed-paced", rate=rate)


def log_feed_without_counters(spark: SparkSession, base_dir: str, metric_group: str = "no_such_metrics:group") -> DataFrame:
    """The feed logging job in all-changelog mode while its counters can't be had.

    No executor can load the default ``metric_group``, as when a metrics library is missing
    there. Every sink instance logs an error and writes its lines all the same.
    """
    return _log_feed(spark, read_feed(spark, base_dir), "log-feed-uncounted", all_mode=True, metric_group=metric_group)


def log_restored_images(spark: SparkSession, base_dir: str) -> DataFrame:
    """The feed logging job in all-changelog mode, identifier ``full``, with missing before images filled in.

    So updates and deletes show what they replaced. Changes for which nothing is known
    stay as they are: updates without ``-U``, deletes in quarantine.
    """
    feed = with_known_images(read_feed(spark, base_dir))
    run = log_feed(spark, feed, "log-restored-images", "full", all_mode=True, carry=["restored"])
    old = F.col("kind").isin(UPDATE_BEFORE, DELETE)
    return read_log(spark, run.log_dir, "restored boolean").select(
        F.col("seq").alias("change_id"), "sub_seq", "kind", (F.col("restored") & old).alias("restored"), "line"
    )


def replay_feed_window(
    spark: SparkSession,
    base_dir: str,
    start: dt.datetime = dt.datetime(2026, 11, 5, tzinfo=dt.timezone.utc),
    end: dt.datetime = dt.datetime(2026, 11, 6, tzinfo=dt.timezone.utc),
    identifier: str = "cdc-replay",
) -> DataFrame:
    """Backfill: re-log, in upsert mode, the feed rows captured in ``[start, end)``.

    The window filter reaches the Parquet scan. Every run prints its lines again,
    into a fresh log folder; the sink remembers nothing.
    """
    feed = read_feed(spark, base_dir).where(
        (F.col("captured_at") >= F.lit(start)) & (F.col("captured_at") < F.lit(end))
    )
    return _log_feed(spark, feed, "replay-feed", identifier=identifier)


_SHORT = [
    ("inserts", "numberOfInsertRecords"),
    ("update_befores", "numberOfUpdateBeforeRecords"),
    ("update_afters", "numberOfUpdateAfterRecords"),
    ("deletes", "numberOfDeleteRecords"),
    ("printed", "printed"),
]


def log_change_feed_muted(spark: SparkSession, base_dir: str) -> DataFrame:
    """Load test: consume and count the whole valid feed changelog, print nothing."""
    feed = read_feed(spark, base_dir)
    counters = write_log(valid_changelog(feed), mute_output=True)
    return counters_frame(spark, counters, _SHORT)


def muted_throttled_load_test(spark: SparkSession, base_dir: str, rate: int = 500) -> DataFrame:
    """A muted sink that is still paced and still counts, in all-changelog mode."""
    feed = spread(read_feed(spark, base_dir))
    counters = write_log(
        valid_changelog(feed), mute_output=True, records_per_second=rate, all_changelog_mode=True
    )
    return counters_frame(spark, counters, _SHORT)


def quarantine_change_feed(spark: SparkSession, base_dir: str) -> DataFrame:
    """Feed rows the logging job cannot turn into a change, with the first reason.

    The full rows are written to a quarantine table; the result is read back from it.
    """
    path = _quarantine(read_feed(spark, base_dir), spark)
    return spark.read.parquet(path).select("change_id", "op", "reason")


def dedupe_change_feed(spark: SparkSession, base_dir: str) -> DataFrame:
    """One row per change_id, with how many copies the feed delivered.

    The deduplicated feed, images included, is written as a table and read back.
    """
    feed = read_feed(spark, base_dir)
    cols = feed.columns
    deduped = feed.groupBy("change_id").agg(
        F.first(F.struct(*[c for c in cols if c != "change_id"])).alias("_row"),
        F.count(F.lit(1)).alias("copies"),
    )
    table = deduped.select("change_id", "_row.*", "copies")
    path = write_table(table, spark, "deduped-feed")
    return spark.read.parquet(path).select(
        "change_id", "source_table", "row_key", "op", "committed_at", "captured_at", "tx_id", "copies"
    )


# -- feed analysis ----------------------------------------------------------------


def hot_keys_top10(spark: SparkSession, base_dir: str, k: int = 10) -> DataFrame:
    """The ``k`` order rows with the most distinct changes, and their share of all changes."""
    feed = read_feed(spark, base_dir)
    per_key = feed.groupBy("row_key").agg(
        F.count_distinct("change_id").alias("changes"), F.min("source_table").alias("source_table")
    )
    total = feed.select(F.count_distinct("change_id")).scalar()
    top = per_key.orderBy(F.col("changes").desc(), F.col("row_key").asc()).limit(k)
    w = Window.orderBy(F.col("changes").desc(), F.col("row_key").asc())
    return top.select(
        F.row_number().over(w).alias("rank"),
        "row_key",
        "source_table",
        "changes",
        (F.col("changes") / total).alias("share"),
    )


def _lags(feed: DataFrame) -> DataFrame:
    return distinct_changes(feed.where(F.col("committed_at").isNotNull())).select(
        "source_table", lag_seconds("captured_at", "committed_at").alias("lag")
    )


def capture_lag_by_table(spark: SparkSession, base_dir: str) -> DataFrame:
    """Capture lag per source table (distinct changes) and the table's freshest times."""
    feed = read_feed(spark, base_dir)
    lags = _lags(feed).groupBy("source_table").agg(
        F.count(F.lit(1)).alias("n"),
        F.min("lag").alias("min_lag"),
        F.max("lag").alias("max_lag"),
        F.avg("lag").alias("avg_lag"),
    )
    fresh = feed.groupBy("source_table").agg(
        F.max("committed_at").alias("last_committed"), F.max("captured_at").alias("last_captured")
    )
    out = fresh.join(lags, "source_table", "left")
    return out.select(
        "source_table",
        F.coalesce(F.col("n"), F.lit(0)).alias("n"),
        "min_lag",
        "max_lag",
        "avg_lag",
        "last_committed",
        "last_captured",
    )


def approx_capture_lag_quantiles(spark: SparkSession, base_dir: str, accuracy: int = 10_000) -> DataFrame:
    """Approximate p50, p90 and p99 capture lag per source table, in one aggregation."""
    q = F.percentile_approx("lag", [0.5, 0.9, 0.99], accuracy)
    return (
        _lags(read_feed(spark, base_dir))
        .groupBy("source_table")
        .agg(q.alias("_q"))
        .select("source_table", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"), F.col("_q")[2].alias("p99"))
    )


def approx_distinct_keys_per_table(spark: SparkSession, base_dir: str, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog estimate of distinct order rows per source table, and exact row counts."""
    return read_feed(spark, base_dir).groupBy("source_table").agg(
        F.approx_count_distinct("row_key", rsd).alias("approx_keys"),
        F.count(F.lit(1)).alias("exact_rows"),
    )


def transaction_sizes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per source transaction: distinct changes, rows and tables, and its commit span."""
    return (
        read_feed(spark, base_dir)
        .where(F.col("tx_id").isNotNull())
        .groupBy("tx_id")
        .agg(
            F.count_distinct("change_id").alias("changes"),
            F.count_distinct("row_key").alias("n_keys"),
            F.count_distinct("source_table").alias("n_tables"),
            F.min("committed_at").alias("first_commit"),
            F.max("committed_at").alias("last_commit"),
        )
    )


def _norm_status(c):
    return F.lower(F.regexp_replace(c, r"^\s+|\s+$", ""))


def _updates_with_images(feed: DataFrame) -> DataFrame:
    return with_kind(feed).where(
        (F.col(FEED_KIND) == F.lit(UPDATE_AFTER)) & F.col("before").isNotNull() & F.col("after").isNotNull()
    )


def status_transitions(spark: SparkSession, base_dir: str) -> DataFrame:
    """Status transitions carried by updates, per source table (copies once)."""
    upd = distinct_changes(_updates_with_images(read_feed(spark, base_dir)))
    return upd.groupBy(
        "source_table",
        _norm_status(F.col("before.status")).alias("from_status"),
        _norm_status(F.col("after.status")).alias("to_status"),
    ).agg(F.count(F.lit(1)).alias("n"))


def unchanged_updates(spark: SparkSession, base_dir: str) -> DataFrame:
    """Updates whose new image equals the old one, per source table (copies once)."""
    upd = distinct_changes(_updates_with_images(read_feed(spark, base_dir)))
    same = ~images_differ(F.col("before"), F.col("after"))
    return (
        upd.groupBy("source_table")
        .agg(F.count(F.lit(1)).alias("updates"), F.count_if(same).alias("unchanged"))
        .withColumn("share", F.col("unchanged") / F.col("updates"))
    )


def redelivery_rate(spark: SparkSession, base_dir: str) -> DataFrame:
    """Feed rows, distinct changes and redelivered copies per source table and capture hour."""
    return (
        read_feed(spark, base_dir)
        .groupBy("source_table", utc_hour(F.col("captured_at")).alias("hour_start"))
        .agg(F.count(F.lit(1)).alias("feed_rows"), F.count_distinct("change_id").alias("distinct_changes"))
        .withColumn("copies", F.col("feed_rows") - F.col("distinct_changes"))
    )


# -- state from the feed -----------------------------------------------------------


def _valid_tagged(feed: DataFrame) -> DataFrame:
    return with_kind(feed).where(is_valid())


def latest_state_table(feed: DataFrame) -> DataFrame:
    """Current state of each order row: its valid change with the highest change_id decides.

    ``max_by`` aggregates partially, so a hot row costs one row per map task.
    """
    winner = F.max_by(
        F.struct("change_id", F.col(FEED_KIND).alias("kind"), "source_table", "after"), "change_id"
    )
    state = _valid_tagged(feed).groupBy("row_key").agg(winner.alias("w"))
    return state.where(F.col("w.kind") != F.lit(DELETE)).select(
        "row_key",
        F.col("w.source_table").alias("source_table"),
        *[F.col(f"w.after.{f}").alias(f) for f in IMAGE_FIELDS],
        F.col("w.change_id").alias("change_id"),
    )


# Columns of the order state table; rows that are gone stay in it, out of sight.
ORDER_STATE = (
    "row_key bigint, source_table string, status string, amount decimal(18,2), currency string, customer_ref string, "
    "note string, item_skus array<string>, updated_at timestamp, change_id bigint, gone boolean"
)


def merge_order_state(feed: DataFrame, table: str) -> list[str]:
    """Apply the valid changes of ``feed`` to the state table at ``table``; return the pieces that changed."""
    changes = _valid_tagged(feed).select(
        "row_key", "source_table", *[F.col("after")[f].alias(f) for f in IMAGE_FIELDS], "change_id", (F.col(FEED_KIND) == F.lit(DELETE)).alias("gone")
    )
    return merge_rows(table, changes, "row_key", "change_id")


def order_state(spark: SparkSession, table: str) -> DataFrame:
    """The order rows that exist, from a state table kept by :func:`merge_order_state`."""
    return read_pieces(spark, table, ORDER_STATE).where(~F.col("gone")).drop("gone")


def latest_state_from_feed(spark: SparkSession, base_dir: str, table: str | None = None) -> DataFrame:
    """Merge the whole feed into the current-state table of order rows at ``table`` (default: a new one)."""
    table = table or new_dir(spark, "order-state")
    log.info("%s: changed pieces %s", table, merge_order_state(read_feed(spark, base_dir), table))
    return order_state(spark, table)


def net_change_per_key(spark: SparkSession, base_dir: str) -> DataFrame:
    """At most one net change per order row over the whole feed."""
    v = _valid_tagged(read_feed(spark, base_dir))
    agg = v.groupBy("row_key").agg(
        F.min_by(F.col(FEED_KIND), "change_id").alias("first_kind"),
        F.max_by(F.struct(F.col(FEED_KIND).alias("kind"), "before", "after", "change_id"), "change_id").alias("last"),
    )
    existed = F.col("first_kind") != F.lit(INSERT)
    exists = F.col("last.kind") != F.lit(DELETE)
    kind = (
        F.when(~existed & exists, F.lit(INSERT))
        .when(existed & ~exists, F.lit(DELETE))
        .when(existed & exists, F.lit(UPDATE_AFTER))
    )
    image = F.when(exists, F.col("last.after")).otherwise(F.col("last.before"))
    return (
        agg.withColumn("kind", kind)
        .where(F.col("kind").isNotNull())
        .withColumn("_img", image)
        .select(
            "row_key",
            "kind",
            F.col("last.change_id").alias("change_id"),
            *[F.col(f"_img.{f}").alias(f) for f in IMAGE_FIELDS],
        )
    )


def before_image_mismatch(spark: SparkSession, base_dir: str) -> DataFrame:
    """Updates and deletes whose before image differs from the row's previous after image."""
    valid = _valid_tagged(read_feed(spark, base_dir))
    v = distinct_changes(valid)
    # Hot rows are sized on the feed before deduplication: copies only add to a
    # count, and the deduplicating shuffle is not run twice.
    with_prev = with_previous(
        v,
        ["row_key"],
        [F.col("change_id")],
        "change_id",
        carry=["change_id", FEED_KIND, "after"],
        stats_from=valid,
    )
    p = F.col("_prev")
    return with_prev.where(
        F.col(FEED_KIND).isin(UPDATE_AFTER, DELETE)
        & F.col("before").isNotNull()
        & p.isNotNull()
        & (p[FEED_KIND] != F.lit(DELETE))
        & images_differ(F.col("before"), p["after"])
    ).select("change_id", "row_key", p["change_id"].alias("prev_change_id"))


def live_key_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per source table: logged inserts minus deletes against rows live after the feed."""
    feed = read_feed(spark, base_dir)
    tagged = with_kind(feed)
    valid = is_valid()
    counts = tagged.groupBy("source_table").agg(
        F.count_if(valid & (F.col(FEED_KIND) == F.lit(INSERT))).alias("inserts"),
        F.count_if(valid & (F.col(FEED_KIND) == F.lit(DELETE))).alias("deletes"),
    )
    live = latest_state_table(feed).groupBy("source_table").agg(F.count(F.lit(1)).alias("live_keys"))
    out = counts.join(live, "source_table", "left").withColumn(
        "live_keys", F.coalesce(F.col("live_keys"), F.lit(0))
    )
    return out.withColumn("gap", F.col("inserts") - F.col("deletes") - F.col("live_keys"))


def approx_heavy_keys(spark: SparkSession, base_dir: str, share: float = 0.01) -> DataFrame:
    """Order rows taking at least ``share`` of all feed rows, found in one pass."""
    return heavy_hitters(read_feed(spark, base_dir), "row_key", share)


def op_code_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    """Raw op codes as written, the row kind each maps to, and the rows and changes carrying them.

    Shows writers that emit stray case, padding or unknown codes, which the
    logging job either normalizes or quarantines.
    """
    return (
        with_kind(read_feed(spark, base_dir))
        .groupBy("op", F.col(FEED_KIND).alias("kind"))
        .agg(F.count(F.lit(1)).alias("rows"), F.count_distinct("change_id").alias("changes"))
    )
