"""Connected components of a graph whose links are a table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rowtap.llm.common import stored


def _pull(links: DataFrame, upward: bool) -> DataFrame:
    """Link the neighbours of each node (the larger ones if ``upward``, else the smaller) to its least neighbour."""
    both = links.select("a", "b").union(links.select(F.col("b"), F.col("a"))) if upward else links
    least = both.groupBy("a").agg(F.min("b").alias("least")).select(F.col("a").alias("of"), F.least("a", "least").alias("least"))
    found = both.join(least, F.col("a") == F.col("of"))
    if upward:
        return found.where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b")).distinct()
    own = least.where("of > least").select(F.col("of").alias("a"), F.col("least").alias("b"))
    return found.where("b > least").select(F.col("b").alias("a"), F.col("least").alias("b")).union(own).distinct()


def components(links: DataFrame) -> DataFrame:
    """The least node of each linked node's component: ``node, root``, without the roots themselves.

    ``links`` holds pairs of integers in its first two columns, in any order and as
    often as they like. Nodes alternately pull their larger and their smaller
    neighbours towards their least one, until every component is a star; the number of
    rounds grows with the logarithm of the number of nodes. Each round is written to
    shared storage, and only its number of links and a checksum reach the driver.
    """
    a, b = links.columns[:2]
    now = links.select(F.greatest(a, b).alias("a"), F.least(a, b).alias("b")).where("a > b").distinct()
    now, before = stored(now, "links"), None
    while True:
        state = now.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            return now.select(F.col("a").alias("node"), F.col("b").alias("root"))
        before = state
        now = stored(_pull(_pull(now, upward=True), upward=False), "links")
