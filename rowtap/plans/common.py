"""Helpers shared by the job modules."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rowtap.operators.sink import read_log, write_log
from rowtap.storage import new_dir

log = logging.getLogger("rowtap.jobs")


def spread(df: DataFrame, instances: int | None = None) -> DataFrame:
    """Deal the rows evenly to the tasks of a paced sink, ``instances`` in all (default: the cluster's cores).

    The rate limit holds per sink instance, so the task with the most rows sets how long
    a job takes. Parts of a file can hold very different numbers of rows, even none.
    """
    return df.repartition(instances or df.sparkSession.sparkContext.defaultParallelism)


def log_and_read(
    spark: SparkSession,
    changelog: DataFrame,
    purpose: str,
    seq_name: str | None = "change_id",
    with_sub_seq: bool = True,
    **options,
) -> DataFrame:
    """Write ``changelog`` through the sink into a fresh folder and read the lines back.

    Returns ``<seq_name>, sub_seq, kind, line`` (columns left out when not asked for).
    """
    log_dir = new_dir(spark, purpose)
    counters = write_log(changelog, log_dir=log_dir, **options)
    log.info("%s: counters %s, log folder %s", purpose, counters, log_dir)
    lines = read_log(spark, log_dir)
    cols = []
    if seq_name:
        cols.append(F.col("seq").alias(seq_name))
    if with_sub_seq:
        cols.append(F.col("sub_seq"))
    cols += [F.col("kind"), F.col("line")]
    return lines.select(*cols)


def write_table(df: DataFrame, spark: SparkSession, purpose: str) -> str:
    """Write ``df`` as a Parquet table in a fresh shared folder; return its path."""
    path = new_dir(spark, purpose)
    df.write.mode("errorifexists").parquet(path)
    return path


def counters_frame(spark: SparkSession, counters: dict, names: list[tuple[str, str]]) -> DataFrame:
    """One row of counters returned by :func:`rowtap.operators.sink.write_log`."""
    schema = ", ".join(f"{out} bigint" for out, _ in names)
    return spark.createDataFrame([tuple(int(counters.get(src, 0)) for _, src in names)], schema)
