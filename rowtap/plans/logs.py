"""Jobs over lines captured from executor logs (table ``log_records``).

The sink prints ``<identifier>-toString: <kind>[<payload>]`` through the logger
``changelog.sink.LogWriter``. Payload fields may themselves contain ``, ``,
brackets and newlines, so payloads are kept whole and never split into fields.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rowtap.functions.render import SEPARATOR, utc_wall_clock
from rowtap.operators.logger_source import LOGGER_NAME
from rowtap.operators.state_table import read_pieces, replace_pieces
from rowtap.plans.common import log
from rowtap.sources.tables import read_table
from rowtap.storage import new_dir

# The two start-up notices of a sink instance, as regular expressions.
RATE_NOTICE_PATTERN = r"^Sink output rate is limited to ([+-]?[0-9]+) records per second\.\z"
MUTE_NOTICE_TEXT = "All records would be discarded because `mute-output` is set."
METRIC_FAILURE_PREFIX = "Failed to get metric group"

_KIND_PATTERN = r"^(\+I|-U|\+U|-D|null)\["


def read_logs(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "log_records")


def sink_lines(records: DataFrame) -> DataFrame:
    """Records that are sink lines, with ``identifier``, ``kind`` and ``payload`` added.

    A sink line comes from the sink's logger, contains ``-toString: ``, and the
    text after the first separator is ``<kind>[...]`` ending in ``]``.
    """
    msg = F.col("message")
    pos = F.instr(msg, SEPARATOR)
    rest = F.substr(msg, pos + F.lit(len(SEPARATOR)))
    code = F.regexp_extract(rest, _KIND_PATTERN, 1)
    accepted = (
        (F.col("logger_name") == F.lit(LOGGER_NAME))
        & msg.isNotNull()
        & (pos > 0)
        & (code != F.lit(""))
        & rest.endswith(F.lit("]"))
    )
    body_start = F.length(code) + F.lit(2)
    return (
        records.where(accepted)
        .withColumn("_rest", rest)
        .withColumn("_code", code)
        .select(
            "*",
            F.substring(msg, F.lit(1), pos - F.lit(1)).alias("identifier"),
            F.when(F.col("_code") == F.lit("null"), F.lit(None)).otherwise(F.col("_code")).alias("kind"),
            F.expr("substring(_rest, length(_code) + 2, length(_rest) - length(_code) - 2)").alias("payload"),
        )
        .drop("_rest", "_code")
    )


def parse_sink_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    """Sink lines of the captured logs split into identifier, row kind and payload text."""
    return sink_lines(read_logs(spark, base_dir)).select("record_id", "app_id", "identifier", "kind", "payload")


def due_lines(records: DataFrame) -> DataFrame:
    """Sink lines without those that a retried task printed again.

    Of the lines that a task printed with the same message, those of one attempt stay: the
    one that printed most of them, or the first of these. Repeats within it are genuine.
    """
    lines = sink_lines(records).withColumn("_message", F.sha2("message", 256))
    task = ["app_id", "stage_id", "task_id", "_message"]
    printed = lines.groupBy(*task, "attempt").agg(F.count(F.lit(1)).alias("n"))
    best = Window.partitionBy(*task).orderBy(F.col("n").desc(), "attempt")
    again = printed.withColumn("place", F.row_number().over(best)).where("place > 1")
    return lines.join(again, [*task, "attempt"], "left_anti").drop("_message")


def archive_sink_log(spark: SparkSession, base_dir: str, table: str | None = None) -> DataFrame:
    """Archive the due sink lines at ``table`` (default: a new one) by UTC day of logging.

    The records must hold all of each day that they touch; such a day is replaced if its
    lines differ from the archived ones, and other days stay as they are.
    """
    table = table or new_dir(spark, "log-archive")
    day = F.to_date(utc_wall_clock(F.col("logged_at"))).alias("log_day")
    rows = due_lines(read_logs(spark, base_dir)).select(day, "record_id", "app_id", "logged_at", "identifier", "kind", "payload")
    log.info("%s: changed days %s", table, replace_pieces(table, rows, F.col("log_day").cast("string")))
    return read_pieces(spark, table, rows.schema)


def log_counts_by_identifier(spark: SparkSession, base_dir: str) -> DataFrame:
    """Sink lines per application, identifier and kind, all attempts and first attempts."""
    return (
        sink_lines(read_logs(spark, base_dir))
        .groupBy("app_id", "identifier", "kind")
        .agg(F.count(F.lit(1)).alias("lines"), F.count_if(F.col("attempt") == 0).alias("first_attempt_lines"))
    )


def retried_log_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    """Sink lines printed again by more than one attempt of the same task."""
    return (
        sink_lines(read_logs(spark, base_dir))
        .groupBy("app_id", "stage_id", "task_id", "message")
        .agg(
            F.count_distinct("attempt").alias("attempts"),
            F.count(F.lit(1)).alias("copies"),
            F.min("logged_at").alias("first_logged"),
        )
        .where(F.col("attempts") > 1)
    )


def sink_notices(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rate and mute notices of sink instances per application, host and rate."""
    msg = F.col("message")
    rate_text = F.regexp_extract(msg, RATE_NOTICE_PATTERN, 1)
    is_rate = msg.rlike(RATE_NOTICE_PATTERN)
    is_mute = msg == F.lit(MUTE_NOTICE_TEXT)
    notices = read_logs(spark, base_dir).where(is_rate | is_mute).select(
        "app_id",
        "host",
        "logged_at",
        F.when(is_rate, F.lit("rate")).otherwise(F.lit("mute")).alias("notice"),
        F.when(is_rate, rate_text.try_cast("bigint")).alias("rate"),
    )
    return notices.groupBy("app_id", "host", "notice", "rate").agg(
        F.count(F.lit(1)).alias("n"), F.min("logged_at").alias("first_at")
    )


def metric_failures(spark: SparkSession, base_dir: str) -> DataFrame:
    """Sink instances that failed to register their counters, per application and host."""
    failed = read_logs(spark, base_dir).where(
        (F.upper(F.col("level")) == F.lit("ERROR")) & F.col("message").startswith(F.lit(METRIC_FAILURE_PREFIX))
    )
    return failed.groupBy("app_id", "host").agg(
        F.count(F.lit(1)).alias("n"),
        F.count_distinct("stage_id", "task_id", "attempt").alias("tasks"),
        F.min("logged_at").alias("first_at"),
        F.max("logged_at").alias("last_at"),
    ).select("app_id", "host", "n", "tasks", "first_at", "last_at")


def sink_lines_per_host(spark: SparkSession, base_dir: str) -> DataFrame:
    """How sink lines spread over hosts: lines, share of the app's lines, message bytes."""
    per_host = sink_lines(read_logs(spark, base_dir)).groupBy("app_id", "host").agg(
        F.count(F.lit(1)).alias("lines"), F.sum(F.octet_length("message")).alias("bytes")
    )
    app_total = F.sum("lines").over(Window.partitionBy("app_id"))
    return per_host.select("app_id", "host", "lines", (F.col("lines") / app_total).alias("share"), "bytes")


def oversized_log_records(spark: SparkSession, base_dir: str, max_chars: int = 4096) -> DataFrame:
    """Sink records spanning several physical lines or longer than ``max_chars``."""
    msg = F.col("message")
    chars = F.char_length(msg)
    feeds = chars - F.char_length(F.regexp_replace(msg, "\n", ""))
    return (
        sink_lines(read_logs(spark, base_dir))
        .where(msg.contains("\n") | (chars > max_chars))
        .select("record_id", "identifier", chars.cast("bigint").alias("chars"), (feeds + 1).cast("bigint").alias("line_count"))
    )
