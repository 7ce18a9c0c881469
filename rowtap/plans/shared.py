"""Jobs over the shared tables: events, orders, lineitem, documents, embeddings.

``events`` becomes a keyed changelog (key ``user_id``, order ``event_id``, an
``error`` event deletes the key); ``orders`` is tagged by treating the order
status as an operation code; the other tables are logged as plain inserts to
check rendering of long text and arrays, and to measure sink throughput.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rowtap.functions.kinds import DELETE, INSERT, KIND_COL, SEQ_COL, SUB_SEQ_COL, UPDATE_AFTER, kind_counters
from rowtap.operators.changelog import apply_changelog_mode, as_changelog, count_by_kind, keyed_changelog
from rowtap.operators.previous import with_previous
from rowtap.operators.sink import create_logger_table, read_counters, read_log, write_log
from rowtap.plans.common import counters_frame, log, log_and_read
from rowtap.sources.tables import SCHEMAS, read_table
from rowtap.storage import new_dir

EVENT_PAYLOAD = ["user_id", "event_type", "value"]
def _event_ties():
    """Ties in event_id go by event type, then value, NULLs first."""
    return [F.col("event_type"), F.col("value")]

# Order status treated as an operation code: open, pending and finished orders.
ORDER_STATUS_KINDS = {"O": INSERT, "P": UPDATE_AFTER, "F": DELETE}


def read_events(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "events")


def events_changelog(events: DataFrame) -> DataFrame:
    """The keyed changelog of events: per user, in event_id order (ties by type, value).

    An ``error`` event deletes the user's row; an event with a NULL type changes
    nothing and leaves the next event's key not live.
    """
    return keyed_changelog(
        events,
        ["user_id"],
        "event_id",
        is_delete=F.col("event_type") == F.lit("error"),
        payload=EVENT_PAYLOAD,
        tie_breakers=_event_ties(),
        emits=F.col("event_type").isNotNull(),
    )


def events_keyed_changelog(spark: SparkSession, base_dir: str) -> DataFrame:
    """Changelog of the events table keyed by user (all four kinds)."""
    return events_changelog(read_events(spark, base_dir)).select(KIND_COL, SEQ_COL, SUB_SEQ_COL, *EVENT_PAYLOAD)


def events_changelog_counters(spark: SparkSession, base_dir: str) -> DataFrame:
    """The sink's four counters over the events changelog in all-changelog mode."""
    return count_by_kind(events_changelog(read_events(spark, base_dir)))


def _money(c):
    """A double as decimal(18,2), rounded half up; NaN, infinite or too large give NULL."""
    return c.try_cast("decimal(18,2)")


def events_changelog_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    """Log the events changelog in upsert mode with identifier ``ev``; lines read back."""
    ch = events_changelog(read_events(spark, base_dir)).withColumn("value", _money(F.col("value")))
    return log_and_read(spark, ch, "events-changelog", seq_name=None, with_sub_seq=False, print_identifier="ev").select(
        "line"
    )


def events_live_state(spark: SparkSession, base_dir: str) -> DataFrame:
    """The table left by replaying the events changelog: one row per live user.

    The last change of a user in walk order decides: ``+I`` or ``+U`` leave its
    row, ``-D`` none. ``-U`` rows never decide, so both modes give this table.
    """
    ev = read_events(spark, base_dir).withColumn("_del", F.col("event_type") == F.lit("error"))
    ev = ev.withColumn("_emits", F.col("event_type").isNotNull())
    p = F.col("_prev")
    walked = with_previous(
        ev, ["user_id"], [F.col("event_id")] + _event_ties(), "event_id", carry=["_del", "_emits"]
    )
    live = p.isNotNull() & ~p["_del"] & p["_emits"]
    # Kind of the last change a row emits (NULL when it emits none).
    last_kind = (
        F.when(~F.col("_emits"), F.lit(None))
        .when(~F.col("_del"), F.lit(UPDATE_AFTER))
        .when(live, F.lit(DELETE))
    )
    order = F.struct("event_id", "event_type", "value")
    final = (
        walked.withColumn("_k", last_kind)
        .where(F.col("_k").isNotNull())
        .groupBy("user_id")
        .agg(F.max_by(F.struct("_k", "event_type", "value"), order).alias("s"))
    )
    return final.where(F.col("s._k") != F.lit(DELETE)).select(
        "user_id", F.col("s.event_type").alias("event_type"), F.col("s.value").alias("value")
    )


def log_purchases_entry(spark: SparkSession, base_dir: str) -> DataFrame:
    """Entry job: log purchase events as inserts with identifier ``ev``; lines read back."""
    ev = read_events(spark, base_dir).where(F.col("event_type") == F.lit("purchase"))
    rows = as_changelog(ev.select("event_id", "user_id", "event_type", _money(F.col("value")).alias("value")))
    rows = rows.withColumn(SEQ_COL, F.col("event_id"))
    return log_and_read(spark, rows, "purchases", seq_name="event_id", with_sub_seq=False, print_identifier="ev").select(
        "event_id", "line"
    )


def tag_order_status_kinds(spark: SparkSession, base_dir: str) -> DataFrame:
    """Orders tagged with a row kind by their status: O insert, P update, F delete."""
    orders = read_table(spark, base_dir, "orders")
    return as_changelog(orders, "o_orderstatus", ORDER_STATUS_KINDS).select("o_orderkey", "o_orderstatus", KIND_COL)


def orders_tagged_counters(spark: SparkSession, base_dir: str) -> DataFrame:
    """The sink's counters over the tagged orders in all mode, and the lines it prints."""
    orders = read_table(spark, base_dir, "orders")
    tagged = apply_changelog_mode(as_changelog(orders, "o_orderstatus", ORDER_STATUS_KINDS), True)
    return tagged.agg(*kind_counters(F.col(KIND_COL)), F.count(F.lit(1)).alias("printed"))


def log_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Log every document as an insert, identifier ``doc``; texts come back unchanged."""
    docs = as_changelog(read_table(spark, base_dir, "documents")).withColumn(SEQ_COL, F.col("doc_id"))
    return log_and_read(spark, docs, "documents", seq_name="doc_id", with_sub_seq=False, print_identifier="doc").select(
        "doc_id", "line"
    )


def log_embeddings(spark: SparkSession, base_dir: str) -> DataFrame:
    """Log every embedding row as an insert, identifier ``vec`` (float array rendering)."""
    vecs = as_changelog(read_table(spark, base_dir, "embeddings")).withColumn(SEQ_COL, F.col("vec_id"))
    return log_and_read(spark, vecs, "embeddings", seq_name="vec_id", with_sub_seq=False, print_identifier="vec").select(
        "vec_id", "line"
    )


def log_lineitem_throughput(spark: SparkSession, base_dir: str) -> DataFrame:
    """Throughput job: log every lineitem row as an insert, identifier ``li``."""
    items = as_changelog(read_table(spark, base_dir, "lineitem"))
    return log_and_read(spark, items, "lineitem", seq_name=None, with_sub_seq=False, print_identifier="li").select("line")


def lineitem_muted_load_test(spark: SparkSession, base_dir: str) -> DataFrame:
    """Muted load test over lineitem: every row consumed and counted, none printed."""
    counters = write_log(as_changelog(read_table(spark, base_dir, "lineitem")), mute_output=True)
    return counters_frame(
        spark,
        counters,
        [
            ("inserts", "numberOfInsertRecords"),
            ("update_befores", "numberOfUpdateBeforeRecords"),
            ("update_afters", "numberOfUpdateAfterRecords"),
            ("deletes", "numberOfDeleteRecords"),
            ("printed", "printed"),
        ],
    )


# Options of three logger tables that receive all orders.
ORDER_LOGS = {
    "orders_log": {"print-identifier": "orders"},
    "orders_plain": {},
    "orders_quiet": {"print-identifier": "quiet", "mute-output": "true"},
}


def log_to_declared_tables(spark: SparkSession, base_dir: str) -> DataFrame:
    """Declare the tables of :data:`ORDER_LOGS` once, then log all orders by plain ``INSERT`` statements."""
    read_table(spark, base_dir, "orders").createOrReplaceTempView("rowtap_orders")
    logged = []
    for table, options in ORDER_LOGS.items():
        log_dir = new_dir(spark, table.replace("_", "-"))
        create_logger_table(spark, table, SCHEMAS["orders"], {**options, "log-dir": log_dir})
        spark.sql(f"INSERT INTO {table} SELECT * FROM rowtap_orders")
        log.info("%s: counters %s, log folder %s", table, read_counters(log_dir), log_dir)
        key = F.regexp_extract("line", r"-toString: \+I\[([0-9-]+)", 1).try_cast("bigint")
        logged.append(read_log(spark, log_dir).select(F.lit(table).alias("table_name"), key.alias("o_orderkey"), "line"))
    return reduce(DataFrame.unionByName, logged)


# -- the sink's surfaces, each over the whole events changelog ------------------------


def log_events_batch(spark: SparkSession, base_dir: str) -> DataFrame:
    """Batch sink: the events changelog written with ``write_log`` (upsert mode, ``ev``)."""
    return events_changelog_lines(spark, base_dir)


def log_events_muted(spark: SparkSession, base_dir: str) -> DataFrame:
    """Muted sink over the events changelog: the four counters in upsert mode and lines printed."""
    ch = events_changelog(read_events(spark, base_dir))
    counters = write_log(ch, mute_output=True)
    return counters_frame(
        spark,
        counters,
        [
            ("numberOfInsertRecords", "numberOfInsertRecords"),
            ("numberOfUpdateBeforeRecords", "numberOfUpdateBeforeRecords"),
            ("numberOfUpdateAfterRecords", "numberOfUpdateAfterRecords"),
            ("numberOfDeleteRecords", "numberOfDeleteRecords"),
            ("printed", "printed"),
        ],
    )


def log_events_throttled(spark: SparkSession, base_dir: str, rate: int = 2000) -> DataFrame:
    """Paced sink over the whole events changelog: the same lines, delivered at ``rate`` rows/s per task."""
    from rowtap.plans.common import spread

    ch = events_changelog(read_events(spark, base_dir)).withColumn("value", _money(F.col("value")))
    # Dealt last, as finding each user's previous event shuffles the rows.
    return log_and_read(
        spark, spread(ch), "events-paced", seq_name=None, with_sub_seq=False, print_identifier="ev", records_per_second=rate
    ).select("line")


# Columns of the SQL table that receives the events changelog through the sink.
EVENTS_LOGGER_DDL = "_row_kind STRING, user_id BIGINT, event_type STRING, value DECIMAL(18,2)"


def log_events_sql(spark: SparkSession, base_dir: str) -> DataFrame:
    """SQL sink: ``INSERT INTO`` a ``logger`` table carrying the options; the writer renders raw rows.

    The inserted rows carry ``_row_kind``, so the sink applies upsert mode itself.
    """
    from rowtap.operators.sink import create_logger_table, read_log
    from rowtap.storage import new_dir

    ch = events_changelog(read_events(spark, base_dir)).select(
        KIND_COL, "user_id", "event_type", _money(F.col("value")).alias("value")
    )
    view = "rowtap_events_changelog"
    ch.createOrReplaceTempView(view)
    create_logger_table(spark, "events_logger", EVENTS_LOGGER_DDL)
    log_dir = new_dir(spark, "events-sql")
    spark.sql(f"INSERT INTO events_logger WITH ('print-identifier' = 'ev', 'log-dir' = '{log_dir}') SELECT * FROM {view}")
    return read_log(spark, log_dir).select("line")
