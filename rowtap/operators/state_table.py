"""Tables that change piece by piece, such as a day or a bucket of keys at a time.

Files are never changed or deleted. New rows of a piece go to a new folder, and once they
are complete, a small version file says where the table's changed pieces lie from now on.
Readers follow the latest version of each piece, so they never see half a change, and a
change that fails leaves the table as it was. A piece that is written again with the rows
it has already is left alone, so repeating a job changes nothing. Of two jobs that change
a table at the same time, the later one fails.
"""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

PIECE = "_piece"
_VERSIONS = "piece string, folder string, n_rows bigint, content string, version bigint"


def table_pieces(spark: SparkSession, table: str) -> dict[str, dict]:
    """The latest entry of each piece of ``table``, with the number of the version it came in."""
    try:
        entries = spark.read.schema(_VERSIONS).json(f"{table}/versions")
    except AnalysisException as problem:
        if problem.getCondition() == "PATH_NOT_FOUND":
            return {}
        raise
    latest = entries.groupBy("piece").agg(F.max_by(F.struct("folder", "n_rows", "content", "version"), "version").alias("now"))
    return {r.piece: r.now.asDict() for r in latest.collect()}


def read_pieces(spark: SparkSession, table: str, schema, only: set[str] | None = None) -> DataFrame:
    """The current rows of ``table``, or of some of its pieces; none if it doesn't exist yet."""
    folders = [p["folder"] for name, p in table_pieces(spark, table).items() if p["n_rows"] and (only is None or name in only)]
    return spark.read.schema(schema).parquet(*folders) if folders else spark.createDataFrame([], schema)


def replace_pieces(table: str, rows: DataFrame, piece: Column) -> list[str]:
    """Replace every piece of ``table`` that ``rows`` has rows for; return the pieces that changed.

    ``piece`` names the piece of a row, in letters, digits and hyphens. Rows are spread
    evenly over the files, however many belong to one piece.
    """
    spark = rows.sparkSession
    before = table_pieces(spark, table)
    folder = f"{table}/rows/{uuid.uuid4().hex}"
    rows.withColumn(PIECE, piece).hint("rebalance", PIECE).write.partitionBy(PIECE).parquet(folder)

    written = spark.read.schema(T.StructType([*rows.schema.fields, T.StructField(PIECE, T.StringType())])).parquet(folder)
    content = F.sum(F.xxhash64(*rows.columns).cast("decimal(38,0)")).cast("string")
    found = written.groupBy(PIECE).agg(F.count(F.lit(1)).alias("n_rows"), content.alias("content")).collect()
    changed = [r for r in found if (r.n_rows, r.content) != (before.get(r[PIECE], {}).get("n_rows"), before.get(r[PIECE], {}).get("content"))]
    if changed:
        version = max((p["version"] for p in before.values()), default=0) + 1
        entries = [(r[PIECE], f"{folder}/{PIECE}={r[PIECE]}", r.n_rows, r.content) for r in changed]
        columns = "piece string, folder string, n_rows bigint, content string"
        spark.createDataFrame(entries, columns).coalesce(1).write.json(f"{table}/versions/version={version}")
    return sorted(r[PIECE] for r in changed)


def merge_rows(table: str, changes: DataFrame, key: str, version: str, buckets: int = 64) -> list[str]:
    """Bring the rows of ``table`` up to date with ``changes``: per ``key`` the highest ``version`` stays.

    Only the buckets of keys that ``changes`` touches are read and written; a new table has
    ``buckets`` of them. Mark deletions by a column of your own and leave those rows out when
    reading: the table keeps them, so that an older change that comes later can't bring a
    deleted row back. Order and repetition of changes don't matter.
    """
    spark = changes.sparkSession
    there = table_pieces(spark, table)
    count = int(next(iter(there)).split("-of-")[1]) if there else buckets
    bucket = F.concat(F.pmod(F.xxhash64(key), F.lit(count)).cast("string"), F.lit(f"-of-{count}"))
    touched = {r[0] for r in changes.select(bucket).distinct().collect()}
    rows = changes.unionByName(read_pieces(spark, table, changes.schema, touched))
    newest = rows.groupBy(key).agg(F.max_by(F.struct(*[c for c in changes.columns if c != key]), version).alias("row"))
    return replace_pieces(table, newest.select(key, "row.*").select(changes.columns), bucket)
