"""Helpers shared by the corpus operators: words, bound values, free column names, stored tables."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rowtap.storage import new_dir

# What separates words: space, tab, line feed, vertical tab, form feed, carriage return.
WORD_GAP = r"[ \t-\r]+"
UPPER_ASCII = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def read(spark: SparkSession, base_dir: str, table: str) -> DataFrame:
    """The Parquet table ``table`` of ``base_dir``."""
    return spark.read.parquet(f"{base_dir}/{table}.parquet")


def words(text: Column) -> Column:
    """The words of a text, in order; none for NULL or white space alone."""
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), WORD_GAP), "")


def lower_ascii(text: Column) -> Column:
    """Lower-case A to Z and leave every other letter as it is."""
    return F.translate(text, UPPER_ASCII, UPPER_ASCII.lower())


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of ``value``, with ``value`` computed once however often ``body`` uses it."""
    return F.get(F.transform(F.array(value), body), F.lit(0))


def free_name(taken: Iterable[str], name: str) -> str:
    """``name``, with underscores put before it until no column in ``taken`` has it."""
    used = {c.lower() for c in taken}
    while name.lower() in used:
        name = f"_{name}"
    return name


def quoted(name: str) -> Column:
    """The column called ``name``, whatever characters the name holds."""
    return F.col("`" + name.replace("`", "``") + "`")


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """``df`` written to shared storage and read again.

    Later steps neither recompute it nor depend on the executors that made it,
    and the optimizer knows its true size, so it broadcasts the table in a join
    only while it is small.
    """
    path = new_dir(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def slices(batches: Iterable[pa.RecordBatch], size: int) -> Iterator[pa.RecordBatch]:
    """The batches in pieces of about ``size`` bytes of text, which is their last column.

    A text that is longer is in a piece of its own or with the few texts around it.
    """
    for batch in batches:
        sizes = pc.fill_null(pc.binary_length(batch.columns[-1]), 0).to_numpy(zero_copy_only=False)
        turn = np.cumsum(sizes, dtype=np.int64) // size
        cuts = [0, *(np.flatnonzero(np.diff(turn)) + 1).tolist(), len(turn)]
        for first, last in zip(cuts, cuts[1:]):
            if last > first:
                yield batch.slice(first, last - first)
