"""Jobs over the sinks' counter reports (table ``sink_reports``).

Each sink instance reports its counters once per micro-batch; a retried batch
reports again with a higher attempt. For every ``(run_id, instance, batch_id)``
only the report of the highest attempt is kept. A report whose counting failed
carries NULL counters: it adds nothing to any sum and is counted as failed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rowtap.functions.kinds import SHORT_COUNTER_NAMES
from rowtap.plans.logs import read_logs, sink_lines
from rowtap.plans.sinks import parse_sink_options
from rowtap.sources.tables import read_table

COUNTERS = list(SHORT_COUNTER_NAMES)


def read_reports(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "sink_reports")


def kept_reports(reports: DataFrame) -> DataFrame:
    """The last attempt's report of every batch of every instance of every run.

    ``max_by`` aggregates partially, so retries are resolved before the shuffle.
    Adds ``failed``: true when any of the four counters is NULL.
    """
    cols = [c for c in reports.columns if c not in ("run_id", "instance", "batch_id")]
    last = reports.groupBy("run_id", "instance", "batch_id").agg(
        F.max_by(F.struct(*cols), "attempt").alias("r")
    )
    kept = last.select("run_id", "instance", "batch_id", "r.*")
    failed = F.lit(False)
    for c in COUNTERS:
        failed = failed | F.col(c).isNull()
    return kept.withColumn("failed", failed)


def _ok(c: str):
    return F.when(~F.col("failed"), F.col(c)).otherwise(F.lit(0))


def report_totals_by_sink(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each sink's counters summed over all runs, each retried batch once."""
    kept = kept_reports(read_reports(spark, base_dir))
    return kept.groupBy("sink_id").agg(
        F.count_distinct("run_id").alias("runs"),
        F.count(F.lit(1)).alias("batches"),
        *[F.sum(_ok(c)).cast("bigint").alias(c) for c in COUNTERS],
        F.sum(_ok("printed")).cast("bigint").alias("printed"),
        F.count_if(F.col("failed")).alias("failed_reports"),
    )


def report_running_totals(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per run and micro-batch: the batch's rows and running totals of each counter.

    Reports are first summed per ``(run_id, batch_id)``; the running sums then run
    over that small table, one run per window partition.
    """
    kept = kept_reports(read_reports(spark, base_dir))
    per_batch = kept.groupBy("run_id", "batch_id").agg(*[F.sum(_ok(c)).alias(c) for c in COUNTERS])
    w = Window.partitionBy("run_id").orderBy("batch_id").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return per_batch.select(
        "run_id",
        "batch_id",
        sum((F.col(c) for c in COUNTERS[1:]), F.col(COUNTERS[0])).cast("bigint").alias("batch_rows"),
        *[F.sum(c).over(w).cast("bigint").alias(f"cum_{c}") for c in COUNTERS],
    )


def rate_limit_compliance(spark: SparkSession, base_dir: str) -> DataFrame:
    """Throttled instances' achieved rate per kept report, and whether it exceeded the limit."""
    kept = kept_reports(read_reports(spark, base_dir)).where(
        (F.col("rate_limit") > 0) & ~F.col("failed") & (F.col("busy_ms") > 0)
    )
    delivered = sum((F.col(c) for c in COUNTERS[1:]), F.col(COUNTERS[0]))
    return (
        kept.withColumn("delivered", delivered)
        .withColumn("achieved", F.col("delivered") * F.lit(1000.0) / F.col("busy_ms"))
        .select("report_id", "sink_id", "rate_limit", "delivered", "achieved",
                (F.col("achieved") > F.col("rate_limit")).alias("exceeded"))
    )


def sink_rate_headroom(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per throttled sink: how often its instances ran close to the configured rate.

    Over the kept, non-failed reports with a positive ``rate_limit`` and busy
    time, a batch is *near the limit* when it delivered more than 90 percent of
    ``rate_limit`` rows per second of busy time. ``near_limit_share`` is the
    share of such batches: a sink near 1.0 is limited by its throttle and needs
    a higher rate or more instances; one near 0.0 has headroom. The comparison
    is exact integer arithmetic, so batches exactly at a threshold are not
    misclassified by rounding. One partial aggregation per sink.
    """
    kept = kept_reports(read_reports(spark, base_dir)).where(
        (F.col("rate_limit") > 0) & ~F.col("failed") & (F.col("busy_ms") > 0)
    )
    delivered = sum((F.col(c) for c in COUNTERS[1:]), F.col(COUNTERS[0]))
    allowed = F.col("rate_limit").cast("bigint") * F.col("busy_ms")
    return (
        kept.select(
            "sink_id",
            (delivered * F.lit(10_000) > allowed * F.lit(9)).alias("near"),
            (delivered * F.lit(1_000) > allowed).alias("over"),
            (delivered * F.lit(1000.0) / F.col("busy_ms") / F.col("rate_limit")).alias("ratio"),
        )
        .groupBy("sink_id")
        .agg(
            F.count(F.lit(1)).alias("batches"),
            F.count_if("near").alias("near_limit"),
            F.count_if("over").alias("exceeded"),
            F.max("ratio").alias("peak_ratio"),
        )
        .withColumn("near_limit_share", F.col("near_limit") / F.col("batches"))
    )


def printed_vs_counted(spark: SparkSession, base_dir: str) -> DataFrame:
    """Lines printed against rows counted per run: muted, extra, equal or short."""
    kept = kept_reports(read_reports(spark, base_dir)).where(~F.col("failed"))
    delivered = sum((F.col(c) for c in COUNTERS[1:]), F.col(COUNTERS[0]))
    runs = kept.groupBy("run_id").agg(F.sum(delivered).alias("counted"), F.sum("printed").alias("printed"))
    status = (
        F.when((F.col("printed") == 0) & (F.col("counted") > 0), F.lit("muted"))
        .when(F.col("printed") > F.col("counted"), F.lit("extra"))
        .when(F.col("printed") == F.col("counted"), F.lit("equal"))
        .otherwise(F.lit("short"))
    )
    return runs.select("run_id", F.col("counted").cast("bigint"), F.col("printed").cast("bigint"), status.alias("status"))


def orphan_reports(spark: SparkSession, base_dir: str) -> DataFrame:
    """Reports from sinks that are not declared, per sink id."""
    reports = read_reports(spark, base_dir)
    specs = read_table(spark, base_dir, "sink_specs").select("sink_id")
    return (
        reports.join(specs, "sink_id", "left_anti")
        .groupBy("sink_id")
        .agg(
            F.count(F.lit(1)).alias("reports"),
            F.count_distinct("run_id").alias("runs"),
            F.min("reported_at").alias("first_at"),
            F.max("reported_at").alias("last_at"),
        )
    )


def reconcile_logs_with_reports(spark: SparkSession, base_dir: str) -> DataFrame:
    """Lines found in the logs against lines the reports say were printed, per identifier.

    Logs know a sink only by its print identifier; reports know it by sink id.
    Declared sinks link the two (identifiers may be shared, so the comparison is
    per identifier). ``logged_lines`` counts sink lines in the logs;
    ``first_attempt_lines`` leaves out lines repeated by retried tasks;
    ``reported_printed`` sums ``printed`` over the kept reports of the sinks with
    that identifier. ``status`` is ``lost`` when the logs hold fewer first-attempt
    lines than reported, ``extra`` when more, ``match`` otherwise; identifiers found
    on only one side are ``unreported`` or ``silent``.
    """
    lines = sink_lines(read_logs(spark, base_dir)).groupBy("identifier").agg(
        F.count(F.lit(1)).alias("logged_lines"),
        F.count_if(F.col("attempt") == 0).alias("first_attempt_lines"),
    )
    sinks = parse_sink_options(spark, base_dir).where("valid").select("sink_id", F.col("print_identifier").alias("identifier"))
    kept = kept_reports(read_reports(spark, base_dir))
    printed = kept.groupBy("sink_id").agg(F.sum("printed").alias("printed"))
    reported = (
        sinks.join(printed, "sink_id", "left")
        .groupBy("identifier")
        .agg(F.count(F.lit(1)).alias("sinks"), F.coalesce(F.sum("printed"), F.lit(0)).cast("bigint").alias("reported_printed"))
    )
    out = lines.join(reported, "identifier", "full_outer")
    status = (
        F.when(F.col("sinks").isNull(), F.lit("unreported"))
        .when(F.col("logged_lines").isNull(), F.lit("silent"))
        .when(F.col("first_attempt_lines") < F.col("reported_printed"), F.lit("lost"))
        .when(F.col("first_attempt_lines") > F.col("reported_printed"), F.lit("extra"))
        .otherwise(F.lit("match"))
    )
    return out.select(
        "identifier",
        F.coalesce("sinks", F.lit(0)).alias("sinks"),
        F.coalesce("logged_lines", F.lit(0)).alias("logged_lines"),
        F.coalesce("first_attempt_lines", F.lit(0)).alias("first_attempt_lines"),
        F.coalesce("reported_printed", F.lit(0)).alias("reported_printed"),
        status.alias("status"),
    )


def sink_throughput(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rows delivered per second of busy time, per sink and run, over the kept reports.

    Failed reports and reports without busy time are left out. ``instances``
    counts the sink instances that reported; ``rows_per_second`` is the run's
    delivered rows over its summed busy time, a per-instance average rate to set
    against the configured limit.
    """
    kept = kept_reports(read_reports(spark, base_dir)).where(~F.col("failed") & (F.col("busy_ms") > 0))
    delivered = sum((F.col(c) for c in COUNTERS[1:]), F.col(COUNTERS[0]))
    return (
        kept.groupBy("sink_id", "run_id")
        .agg(
            F.count_distinct("instance").alias("instances"),
            F.count(F.lit(1)).alias("batches"),
            F.sum(delivered).cast("bigint").alias("delivered"),
            F.sum("busy_ms").cast("bigint").alias("busy_ms"),
            F.max("rate_limit").alias("rate_limit"),
        )
        .withColumn("rows_per_second", F.col("delivered") * F.lit(1000.0) / F.col("busy_ms"))
    )
