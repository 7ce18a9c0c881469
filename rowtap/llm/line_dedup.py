"""Delete passages that an earlier document, or an earlier place in the same one, already holds.

Texts are compared line by line. From every line starts a *run*: the fewest
lines that hold ``noise`` words. Winnowing keeps, of the runs within each
stretch of ``sure`` words, the one with the smallest hash. Each kept run is joined
with its first occurrence, grown line by line in both directions while the texts
agree, and deleted if it isn't the first. Fewer than ``noise`` equal words never match.

Repeats of ``sure`` words in whole lines are deleted completely, whatever surrounds
them and wherever else parts of them occur: the fewest lines that hold ``sure`` words
are matched as well, counted from every line onwards and from every line back. Each
line of such a repeat is in one of these stretches that lies within the repeat, and
each stretch has a first occurrence of its own.

Only hashes and word counts of lines are shuffled to find the repeats.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rowtap.llm.common import free_name, let, quoted, read, stored, words

# Shorter repeats stay; repeats of at least SURE words in whole lines are always found.
NOISE = 25
SURE = 50


def _key(docs_text: Column) -> Column:
    """Names a row by its content: exact repeats of a row are one document and none is the later one."""
    return F.struct(F.col("doc_id").alias("id"), F.xxhash64(docs_text).alias("text"))


def fingerprints(docs: DataFrame, noise: int = NOISE, sure: int = SURE) -> DataFrame:
    """Runs and stretches of lines of ``docs`` (``doc_id``, ``text``) to match: ``run, doc, start, behind, ahead``.

    ``run`` is the hash of some lines of ``doc`` that start ``start`` words into its text:
    a winnowed run of less than ``sure`` words, or the fewest lines that hold as many.
    ``ahead`` lists these lines, each with its hash and its place in the text. For a
    winnowed run it goes on, and ``behind`` lists the lines before, nearest first, as far
    as a repeat of less than ``sure`` words can reach. Lines without a word are passed over.
    """
    line = F.transform(
        F.split(F.col("text"), "\n"),
        lambda x, i: F.struct(i.alias("at"), F.xxhash64(x).alias("hash"), F.size(words(x)).cast("long").alias("n")),
    )
    lines = docs.select(_key(F.col("text")).alias("doc"), F.inline(line)).where("n > 0").distinct()
    order = Window.partitionBy("doc").orderBy("at")
    lines = lines.withColumn("end", F.sum("n").over(order)).withColumn("start", F.col("end") - F.col("n"))

    # A line belongs to the stretch of w words from `start` if it begins less than w words later,
    # and to the one up to `end` if it ends less than w words earlier.
    along = Window.partitionBy("doc").orderBy("start")
    onwards, back = along.rangeBetween(0, sure - 1), Window.partitionBy("doc").orderBy("end").rangeBetween(1 - sure, 0)
    slack = sure - noise
    near = F.struct("hash", "at")
    runs = lines.select(
        "doc",
        "start",
        F.collect_list("hash").over(along.rangeBetween(0, noise - 1)).alias("lines"),
        F.sum("n").over(along.rangeBetween(0, noise - 1)).alias("held"),
        F.reverse(F.collect_list(near).over(along.rangeBetween(-slack, -1))).alias("behind"),
        F.collect_list(near).over(onwards).alias("ahead"),
        F.sum("n").over(onwards).alias("held_ahead"),
        F.collect_list(near).over(back).alias("before"),
        F.sum("n").over(back).alias("held_before"),
        F.min("start").over(back).alias("start_before"),
    ).withColumn("run", F.when(F.col("held") >= noise, F.xxhash64("lines")))
    smallest = runs.withColumn("least", F.min("run").over(along.rangeBetween(0, slack)))
    # No minimum of a stretch around a run exceeds it; one equals it if the run was chosen there.
    chosen = smallest.withColumn("best", F.max("least").over(along.rangeBetween(-slack, 0)))

    def mark(found: Column, run: Column, start: str, behind: Column, ahead: str) -> Column:
        return F.when(found, F.struct(run.alias("run"), F.col(start).alias("start"), behind.alias("behind"), F.col(ahead).alias("ahead")))

    hashed = lambda stretch: F.xxhash64(F.transform(stretch, lambda x: x["hash"]))
    none = F.slice("behind", F.lit(1), F.lit(0))
    marks = F.array(
        mark((F.col("run") == F.col("best")) & (F.col("held") < sure), F.col("run"), "start", F.col("behind"), "ahead"),
        mark(F.col("held_ahead") >= sure, hashed("ahead"), "start", none, "ahead"),
        # A single line is the same stretch in both directions.
        mark((F.col("held_before") >= sure) & (F.size("before") > 1), hashed("before"), "start_before", none, "before"),
    )
    return chosen.select("doc", F.inline(F.array_compact(marks))).select("run", "doc", "start", "behind", "ahead")


def _agreeing(mine: Column, other: Column) -> Column:
    """How many lines two lists have in common before the first difference."""
    same = F.zip_with(mine, other, lambda x, y: F.coalesce(x["hash"] == y["hash"], F.lit(False)))
    return let(
        F.concat(same, F.array(F.lit(False))), lambda s: (F.array_position(s, F.lit(False)) - 1).cast("int")
    )


def repeated_lines(docs: DataFrame, noise: int = NOISE, sure: int = SURE) -> DataFrame:
    """Places of the lines to delete: ``doc`` (``id`` and hash of the text) and ``places``, from 0."""
    marks = fingerprints(docs, noise, sure)
    first = (
        marks.groupBy("run")
        .agg(F.min(F.struct("doc", "start", "behind", "ahead")).alias("first"), F.count(F.lit(1)).alias("n"))
        .where("n > 1")
        .drop("n")
    )
    later = marks.join(first, "run").where(
        F.struct("doc", "start") > F.struct(F.col("first.doc").alias("doc"), F.col("first.start").alias("start"))
    )
    places = F.concat(
        F.slice("behind", F.lit(1), _agreeing(F.col("behind"), F.col("first.behind"))),
        F.slice("ahead", F.lit(1), _agreeing(F.col("ahead"), F.col("first.ahead"))),
    )
    return (
        later.select("doc", F.transform(places, lambda x: x["at"]).alias("places"))
        .groupBy("doc")
        .agg(F.array_distinct(F.flatten(F.collect_list("places"))).alias("places"))
    )


def remove_repeats(docs: DataFrame, noise: int = NOISE, sure: int = SURE, removed: str | None = None) -> DataFrame:
    """``docs`` without the passages that an earlier document holds.

    ``docs`` needs ``doc_id`` and ``text``; documents are in order of ``doc_id`` (NULL
    first), then of a hash of the text. All rows and columns stay; a text can end up
    empty. With ``removed``, a column of that name lists the places of the deleted
    lines (empty if none), replacing one already there. NULL and empty texts stay as
    they are. Rows repeated exactly are one document and lose the same lines.
    """
    # It grows with the corpus, so it is merged with the texts at every size and never broadcast.
    gone = stored(repeated_lines(docs.select("doc_id", "text"), noise, sure), "repeated-lines").hint("merge")
    of, places = free_name(docs.columns, "_of"), free_name(docs.columns, "_places")
    gone = gone.select(F.col("doc").alias(of), F.col("places").alias(places))
    matched = F.col("doc_id").eqNullSafe(F.col(of)["id"]) & (F.xxhash64("text") == F.col(of)["text"])
    found = docs.join(gone, matched, "left")
    kept_text = let(
        F.split(F.col("text"), "\n"),
        lambda lines: F.array_join(
            F.transform(
                F.array_except(F.sequence(F.lit(0), F.size(lines) - 1), F.col(places)), lambda i: F.get(lines, i)
            ),
            "\n",
        ),
    )
    text = F.when(F.col(places).isNull(), F.col("text")).otherwise(kept_text)
    out = [text.alias(c) if c.lower() == "text" else quoted(c) for c in docs.columns if c.lower() != (removed or "").lower()]
    if removed:
        out.append(F.coalesce(F.col(places), F.array().cast("array<int>")).alias(removed))
    return found.select(*out)


def deduplicated_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document with its remaining text, and how many lines were repeats of earlier passages."""
    docs = read(spark, base_dir, "documents").select("doc_id", "text")
    return remove_repeats(docs, removed="removed_lines").select(
        "doc_id", F.size("removed_lines").alias("n_removed"), "removed_lines", "text"
    )
