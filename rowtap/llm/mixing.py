"""Mix the sources of a corpus to target weights by repeating and thinning documents.

Word counts are summed per source, each source gets a target number of words,
and ``target / words`` is the rate at which its documents are taken: each
document ``floor(rate)`` times, and once more with a probability equal to the
fraction. The draw is a hash of the document, so a rerun takes the same ones.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rowtap.llm.common import free_name, quoted, read, stored, words

SEED = 20_260


def source_targets(
    sizes: DataFrame, weights: Sequence[float] = (3, 1, 2), share: float = 1.5, most: float = 2.0
) -> DataFrame:
    """Targets of the sources in ``sizes`` (``source``, ``source_size``; one row each).

    Sources in code-point order, NULL last, weigh ``weights`` in turn and share
    ``share`` times the words of all. No target exceeds ``most`` times its source's
    size; what that leaves over goes to the other sources by weight. The common
    level (words per unit of weight) that this ends at comes from one walk over
    the sources in the order in which they reach their limits.

    Adds ``target`` and ``rate``. A source without words has target 0 and rate 1:
    its documents pass once.
    """
    turn = (F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1) % len(weights)
    weighed = sizes.withColumn("weight", F.get(F.array(*[F.lit(float(w)) for w in weights]), turn)).withColumn(
        "limit", most * F.col("source_size")
    )
    order = Window.orderBy(F.col("limit") / F.col("weight"), F.col("source").asc_nulls_last())
    everything = order.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    before = order.rowsBetween(Window.unboundedPreceding, -1)
    onward = order.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    left = share * F.sum("source_size").over(everything) - F.coalesce(F.sum("limit").over(before), F.lit(0.0))
    level = left / F.sum("weight").over(onward)
    levels = weighed.withColumn("level", level)
    reached = F.min(F.when(F.col("level") * F.col("weight") <= F.col("limit"), F.struct(F.col("limit") / F.col("weight"), F.col("level").alias("level")))).over(everything)
    target = F.coalesce(F.least(F.col("limit"), reached["level"] * F.col("weight")), F.col("limit"))
    return levels.withColumn("target", target).select(
        "source",
        "source_size",
        "target",
        F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(1.0).alias("rate"),
    )


def _draw(seed: int, *what: Column) -> Column:
    """A number in [0, 1) that depends on ``what`` alone."""
    return F.shiftrightunsigned(F.xxhash64(F.lit(seed), *what), 11) / float(1 << 53)


def plan_mix(
    docs: DataFrame,
    weights: Sequence[float] = (3, 1, 2),
    share: float = 1.5,
    most: float = 2.0,
    seed: int = SEED,
    plan: str = "mix",
) -> DataFrame:
    """``docs`` with a struct column ``plan``: ``size, source_size, target, copies``.

    ``docs`` needs ``doc_id``, ``text`` and ``source``. A column already called
    ``plan`` is replaced. NULL and empty texts have size 0 and are drawn like any
    other; a NULL source is a source of its own. Rows repeated exactly get the same
    number of copies. An empty table stays empty.
    """
    sized = docs.select(F.col("source"), F.size(words(F.col("text"))).cast("long").alias("size"))
    sizes = sized.groupBy("source").agg(F.sum("size").alias("source_size"))
    # One row per source; stored so that the join below knows how small it is.
    targets = stored(source_targets(sizes, weights, share, most), "mix-targets").select(
        F.col("source").alias("_of"), F.struct("source_size", "target", "rate").alias("_to")
    )
    kept = [c for c in docs.columns if c.lower() != plan.lower()]
    of, to = free_name(docs.columns, "_of"), free_name(docs.columns, "_to")
    joined = docs.join(targets.toDF(of, to), F.col("source").eqNullSafe(F.col(of)), "left")
    rate = F.col(to)["rate"]
    extra = _draw(seed, F.col("doc_id"), F.col("text")) < rate - F.floor(rate)
    return joined.select(
        *[quoted(c) for c in kept],
        F.struct(
            F.size(words(F.col("text"))).cast("long").alias("size"),
            F.col(to)["source_size"].alias("source_size"),
            F.col(to)["target"].alias("target"),
            (F.floor(rate) + extra.cast("long")).alias("copies"),
        ).alias(plan),
    )


def mix_sources(docs: DataFrame, **settings) -> DataFrame:
    """The mixed corpus: the rows of ``docs``, each as often as :func:`plan_mix` takes it."""
    plan = free_name(docs.columns, "mix")
    planned = plan_mix(docs, plan=plan, **settings)
    return planned.withColumn(plan, F.explode(F.array_repeat(F.lit(0), F.col(plan)["copies"].cast("int")))).drop(plan)


def source_mix(spark: SparkSession, base_dir: str) -> DataFrame:
    """How often the mix takes each document: words taken beside its source's size and target."""
    docs = read(spark, base_dir, "documents").select("doc_id", "text", "source")
    mix = F.col("mix")
    return plan_mix(docs).select(
        "doc_id",
        mix["size"].alias("size"),
        mix["source_size"].alias("source_size"),
        mix["target"].alias("target"),
        (mix["copies"] * mix["size"]).alias("taken"),
        mix["copies"].alias("copies"),
    )
