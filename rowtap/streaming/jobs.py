"""Streaming jobs: the feed logger, counters, aggregates, windows and state tables.

All jobs read folders of Parquet files as streams with the declared schema, a
bounded number of files per micro-batch, and keep a checkpoint. Output that a
micro-batch writes itself (``foreachBatch``) is named by the batch id, so a
micro-batch replayed after a failure replaces its own output instead of adding
to it; the sink still prints replayed lines again in the executor logs, as any
at-least-once logger does.
"""

from __future__ import annotations

import json
import time
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery, StreamingQueryListener

from rowtap.functions.kinds import COUNTER_NAMES, KIND_COL, SEQ_COL, kind_counters
from rowtap.operators.logger_source import MANIFEST_DIR, open_output
from rowtap.functions.options import LoggerOptions
from rowtap.operators.logger_source import SinkSettings
from rowtap.operators.sink import _merged_options, log_files, read_counters, read_log, write_log, write_routed
from rowtap.plans.feed import merge_order_state
from rowtap.sources.change_feed import (
    is_valid,
    kind_rows,
    lag_seconds,
    log_and_quarantine_records,
    raw_kind_counters,
    read_quarantine_records,
    with_kind,
)
from rowtap.sources.tables import SCHEMAS
from rowtap.streaming.before_images import before_image_gaps_stream
from rowtap.streaming.keyed_state import keyed_changelog_stream

STREAM_METRICS = "logger"


def read_stream(spark: SparkSession, name: str, source_dir: str, max_files_per_trigger: int = 1) -> DataFrame:
    """Stream the Parquet files of table ``name`` in ``source_dir`` with its declared schema."""
    return (
        spark.readStream.schema(SCHEMAS[name])
        .option("maxFilesPerTrigger", max_files_per_trigger)
        .parquet(source_dir)
    )


def drain(writer, checkpoint: str) -> StreamingQuery:
    """Run a stream writer until its input is drained (``availableNow``); raise on failure."""
    query = writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()
    err = query.exception()
    if err is not None:
        raise RuntimeError(f"stream failed: {err}")
    return query


def batch_name(batch_id: int) -> str:
    return f"batch-{batch_id:012d}"


def save_counters(counters: dict, folder: str, batch_id: int) -> None:
    """Store one micro-batch's counters under ``folder`` (replaces a replayed batch's)."""
    summary = {name: int(counters.get(name, 0)) for name in COUNTER_NAMES}
    summary.update(rows=int(counters.get("rows", 0)), printed=int(counters.get("printed", 0)), name=batch_name(batch_id), committed_at=time.time_ns() // 1000)
    with open_output(f"{folder.rstrip('/')}/{MANIFEST_DIR}/{batch_name(batch_id)}.json") as out:
        out.write(json.dumps(summary).encode("utf-8"))


def append_batch(df: DataFrame, table_dir: str, batch_id: int) -> None:
    """Write one micro-batch's rows as partition ``batch_id=<id>`` of a table (idempotent)."""
    df.write.mode("overwrite").parquet(f"{table_dir.rstrip('/')}/batch_id={batch_id}")


class StreamCounters(StreamingQueryListener):
    """Collects the sink's per-batch counters from query progress, keyed by batch id.

    Progress history in the engine is bounded; this keeps every batch, and a
    batch reported twice counts once.
    """

    def __init__(self, name: str = STREAM_METRICS):
        self.name = name
        self.batches: dict[int, dict[str, int]] = {}

    def onQueryStarted(self, event) -> None:
        pass

    def onQueryProgress(self, event) -> None:
        p = event.progress
        row = p.observedMetrics.get(self.name)
        if row is not None:
            self.batches[p.batchId] = {k: int(row[k] or 0) for k in row.asDict()}

    def onQueryIdle(self, event) -> None:
        pass

    def onQueryTerminated(self, event) -> None:
        pass

    def totals(self) -> dict[str, int]:
        out = dict.fromkeys(COUNTER_NAMES, 0)
        for b in self.batches.values():
            for k in COUNTER_NAMES:
                out[k] += b.get(k, 0)
        return out


# -- the feed logger ------------------------------------------------------------


def feed_logger(
    stream: DataFrame,
    log_dir: str,
    quarantine_dir: str,
    identifier: str = "cdc",
    all_mode: bool = False,
    **options,
) -> tuple[DataFrame, Callable[[DataFrame, int], None]]:
    """The streaming feed logger: a stream observed with per-batch counters, and its batch writer.

    Every micro-batch logs its valid changes and sets its invalid rows aside in
    one pass (one write routed to both folders), then rewrites its few
    quarantined rows as partition ``batch_id=<id>`` of the quarantine table. The
    four counters are published with each batch's progress under the name
    ``logger`` and stored per batch id next to the log files.
    """
    observed = stream.observe(STREAM_METRICS, *raw_kind_counters(stream, all_mode))
    opts = LoggerOptions.parse(_merged_options(options, {}))
    records_dir = f"{quarantine_dir.rstrip('/')}/_records"

    def write_batch(df: DataFrame, batch_id: int) -> None:
        name = batch_name(batch_id)
        records = log_and_quarantine_records(with_kind(df), identifier, all_mode, "log", "quarantine")
        write_routed(
            records,
            {
                "log": SinkSettings(
                    LoggerOptions(identifier, all_mode, opts.records_per_second, opts.mute_output), log_dir
                ),
                "quarantine": SinkSettings(LoggerOptions(), records_dir),
            },
            manifest=name,
        )
        quarantined = read_quarantine_records(
            df.sparkSession, log_files(records_dir, name), SCHEMAS["change_feed"]
        )
        append_batch(quarantined, quarantine_dir, batch_id)

    return observed, write_batch


def run_feed_logger(
    spark: SparkSession,
    source_dir: str,
    log_dir: str,
    quarantine_dir: str,
    checkpoint: str,
    identifier: str = "cdc",
    all_mode: bool = False,
    max_files_per_trigger: int = 1,
    **options,
) -> StreamingQuery:
    """Run the feed logger over the files in ``source_dir`` until drained."""
    stream = read_stream(spark, "change_feed", source_dir, max_files_per_trigger)
    observed, write_batch = feed_logger(stream, log_dir, quarantine_dir, identifier, all_mode, **options)
    return drain(observed.writeStream.foreachBatch(write_batch), checkpoint)


def logged_feed_lines(spark: SparkSession, log_dir: str) -> DataFrame:
    """Lines the feed logger committed: ``change_id, sub_seq, kind, line``."""
    return read_log(spark, log_dir).select(F.col("seq").alias("change_id"), "sub_seq", "kind", "line")


def logged_counter_totals(spark: SparkSession, log_dir: str) -> DataFrame:
    """The logger's counters summed over committed micro-batches, and how many ran."""
    t = read_counters(log_dir)
    return spark.createDataFrame(
        [(t["numberOfInsertRecords"], t["numberOfUpdateBeforeRecords"], t["numberOfUpdateAfterRecords"],
          t["numberOfDeleteRecords"], t["commits"])],
        "inserts bigint, update_befores bigint, update_afters bigint, deletes bigint, batches bigint",
    )


# -- aggregates of the stream -----------------------------------------------------


def run_aggregate_logger(
    spark: SparkSession,
    source_dir: str,
    log_dir: str,
    checkpoint: str,
    output_mode: str,
    identifier: str = "agg",
    max_files_per_trigger: int = 1,
) -> StreamingQuery:
    """Log a streaming count of valid changes per source table after each micro-batch.

    Spark's update and complete output modes carry no row kinds: update-mode rows
    are logged as ``+U`` (the new value of a group), complete-mode rows as ``+I``.
    """
    stream = read_stream(spark, "change_feed", source_dir, max_files_per_trigger)
    counts = with_kind(stream).where(is_valid()).groupBy("source_table").agg(F.count(F.lit(1)).alias("n"))
    kind = "+U" if output_mode == "update" else "+I"

    def write_batch(df: DataFrame, batch_id: int) -> None:
        ch = df.withColumn(KIND_COL, F.lit(kind)).withColumn(SEQ_COL, F.lit(batch_id).cast("bigint"))
        write_log(
            ch,
            log_dir=log_dir,
            manifest=batch_name(batch_id),
            fields=["source_table", "n"],
            record_fields=["source_table", "n"],
            print_identifier=identifier,
        )

    return drain(counts.writeStream.outputMode(output_mode).foreachBatch(write_batch), checkpoint)


def latest_aggregate_lines(spark: SparkSession, log_dir: str) -> DataFrame:
    """Per source table, the last line an update-mode aggregate logger printed."""
    lines = read_log(spark, log_dir, "source_table string, n bigint")
    last = lines.groupBy("source_table").agg(F.max_by(F.struct("n", "line"), "seq").alias("l"))
    return last.select("source_table", F.col("l.n").alias("n"), F.col("l.line").alias("line"))


def last_batch_lines(spark: SparkSession, log_dir: str) -> DataFrame:
    """The lines of the last micro-batch a complete-mode aggregate logger printed."""
    lines = read_log(spark, log_dir, "source_table string, n bigint")
    last = lines.select(F.max("seq")).scalar()
    return lines.where(F.col("seq") == last).select("source_table", "n", "line")


def run_windowed_kind_counts(
    spark: SparkSession,
    source_dir: str,
    table_dir: str,
    checkpoint: str,
    width: str = "10 minutes",
    max_files_per_trigger: int = 1,
) -> StreamingQuery:
    """Changelog rows per tumbling commit-time window and kind, on the stream.

    There is no watermark, so no row is dropped as late, however late it comes; the
    state holds one count per window and kind. Each micro-batch upserts the windows it changed into ``table_dir`` (update mode).
    """
    stream = read_stream(spark, "change_feed", source_dir, max_files_per_trigger)
    rows = kind_rows(stream.where(F.col("committed_at").isNotNull()), all_mode=True)
    counts = (
        rows.groupBy(F.window("committed_at", width).alias("w"), F.col(KIND_COL).alias("kind"))
        .agg(F.count(F.lit(1)).alias("n"))
        .select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "kind", "n")
    )

    def write_batch(df: DataFrame, batch_id: int) -> None:
        append_batch(df, table_dir, batch_id)

    return drain(counts.writeStream.outputMode("update").foreachBatch(write_batch), checkpoint)


def current_windows(spark: SparkSession, table_dir: str) -> DataFrame:
    """Latest count of every window and kind in a windowed-count table."""
    t = spark.read.parquet(table_dir)
    last = t.groupBy("window_start", "window_end", "kind").agg(F.max_by("n", "batch_id").alias("n"))
    return last.select("window_start", "window_end", "kind", "n")


def run_late_changes(
    spark: SparkSession, source_dir: str, table_dir: str, checkpoint: str, max_lag_seconds: float = 3600.0,
    max_files_per_trigger: int = 1,
) -> StreamingQuery:
    """Append feed rows captured more than ``max_lag_seconds`` after commit to a table."""
    stream = read_stream(spark, "change_feed", source_dir, max_files_per_trigger)
    late = stream.where(F.col("committed_at").isNotNull()).withColumn(
        "lag_seconds", lag_seconds("captured_at", "committed_at")
    ).where(F.col("lag_seconds") > max_lag_seconds)
    out = late.select("change_id", "source_table", "row_key", "committed_at", "captured_at", "lag_seconds")
    return drain(out.writeStream.format("parquet").option("path", table_dir).outputMode("append"), checkpoint)


def run_dedupe(
    spark: SparkSession, source_dir: str, table_dir: str, checkpoint: str, max_files_per_trigger: int = 1
) -> StreamingQuery:
    """Drop redelivered copies of the streaming feed, remembering every change_id seen.

    The seen ids are keyed state spread over the shuffle partitions by change_id;
    a copy that arrives any time later is still recognised.
    """
    stream = read_stream(spark, "change_feed", source_dir, max_files_per_trigger)
    return drain(
        stream.dropDuplicates(["change_id"]).writeStream.format("parquet").option("path", table_dir).outputMode("append"),
        checkpoint,
    )


def run_latest_state(
    spark: SparkSession, source_dir: str, state_dir: str, checkpoint: str, max_files_per_trigger: int = 1
) -> StreamingQuery:
    """Merge each micro-batch into the state table of order rows at ``state_dir``.

    Read the table with :func:`rowtap.plans.feed.order_state`. The highest change_id of a
    row decides, so arrival order and batch boundaries do not matter, and a replayed
    batch changes nothing.
    """
    stream = read_stream(spark, "change_feed", source_dir, max_files_per_trigger)
    return drain(stream.writeStream.foreachBatch(lambda df, _: merge_order_state(df, state_dir) and None), checkpoint)


def run_before_image_gaps(
    spark: SparkSession, source_dir: str, table_dir: str, checkpoint: str, max_files_per_trigger: int = 1
) -> StreamingQuery:
    """Append each update or delete whose before image mismatches its row's previous after image.

    Alerts land in ``table_dir`` as ``change_id, row_key, prev_change_id`` as soon
    as the micro-batch holding the change completes; see
    :mod:`rowtap.streaming.before_images` for the state kept per row.
    """
    stream = read_stream(spark, "change_feed", source_dir, max_files_per_trigger)
    gaps = before_image_gaps_stream(stream)
    return drain(gaps.writeStream.format("parquet").option("path", table_dir).outputMode("append"), checkpoint)


# -- keyed changelogs on streams --------------------------------------------------------

ACCOUNT_PAYLOAD = ["entity_key", "status", "score", "balance", "display_name", "labels", "geo"]
EVENT_PAYLOAD = ["user_id", "event_type", "value"]


def account_changelog_stream(stream: DataFrame) -> DataFrame:
    """Changelog of a stream of account versions, applied per key in load order."""
    return keyed_changelog_stream(
        stream.where(F.col("entity_key").isNotNull()),
        ["entity_key"],
        "version_id",
        ["loaded_at", "version_id"],
        is_delete=F.col("is_deleted"),
        payload=ACCOUNT_PAYLOAD,
    )


def events_changelog_stream(stream: DataFrame) -> DataFrame:
    """Changelog of a stream of events keyed by user; an error event deletes the key."""
    return keyed_changelog_stream(
        stream,
        ["user_id"],
        "event_id",
        ["event_id", "event_type", "value"],
        is_delete=F.col("event_type") == F.lit("error"),
        payload=EVENT_PAYLOAD,
        emits=F.col("event_type").isNotNull(),
    )


def run_changelog_table(
    changelog: DataFrame, table_dir: str, counters_dir: str, checkpoint: str
) -> StreamingQuery:
    """Write a changelog stream to a table, one partition per micro-batch, with its counters.

    The four counters of every micro-batch are stored by batch id, so the totals
    over any number of runs count every batch once.
    """

    def write_batch(df: DataFrame, batch_id: int) -> None:
        df.persist()
        try:
            append_batch(df, table_dir, batch_id)
            row = df.agg(*kind_counters(F.col(KIND_COL)), F.count(F.lit(1)).alias("rows")).first()
            save_counters(row.asDict(), counters_dir, batch_id)
        finally:
            df.unpersist()

    observed = changelog.observe(STREAM_METRICS, *kind_counters(F.col(KIND_COL)))
    return drain(observed.writeStream.foreachBatch(write_batch), checkpoint)


def run_changelog_logger(
    changelog: DataFrame, log_dir: str, checkpoint: str, identifier: str, all_mode: bool = True
) -> StreamingQuery:
    """Log a changelog stream through the sink, one commit manifest per micro-batch."""

    def write_batch(df: DataFrame, batch_id: int) -> None:
        write_log(
            df, log_dir=log_dir, manifest=batch_name(batch_id), print_identifier=identifier, all_changelog_mode=all_mode
        )

    delivered = changelog if all_mode else changelog.where(~F.col(KIND_COL).eqNullSafe(F.lit("-U")))
    observed = delivered.observe(STREAM_METRICS, *kind_counters(F.col(KIND_COL)))
    return drain(observed.writeStream.foreachBatch(write_batch), checkpoint)


def changelog_table(spark: SparkSession, table_dir: str, columns: list[str]) -> DataFrame:
    """The rows of a changelog table written by :func:`run_changelog_table`."""
    return spark.read.parquet(table_dir).select(*columns)
