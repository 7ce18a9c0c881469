"""Quality rules whose cutoffs labelled documents prove safe.

Fixed limits reject what is plainly unusable (too few words, mostly repeated
passages). Further signs of junk are shares between 0 and 1, and the worst of them
rejects a document above a cutoff. A cutoff is used only when labelled good documents
show, by the exact binomial test, that it rejects at most a stated share of good ones.
Every stratum (language) has a cutoff of its own.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rowtap.llm.common import let, quoted, read, stored, words

MIN_WORDS = 20
MAX_REPEAT_PERCENT = 30
WINDOW = 8
SYMBOLS = r"[#*$%&|<>]"
# Cutoffs tried for the worst sign of junk, from the mildest to the strictest.
CUTOFFS = (0.9, 0.7, 0.5, 0.4, 0.3, 0.2, 0.15, 0.1, 0.05)
# Most good documents of a stratum that may be rejected, and the chance that any cutoff breaks this.
MAX_FALSE_REJECTION = 0.01
RISK = 0.05


def repeated_words(tokens: Column, window: int = WINDOW) -> Column:
    """How many words lie in a run of ``window`` words that the text holds twice or more."""

    def marked(grams: Column) -> Column:
        placed = F.sort_array(F.transform(grams, lambda g, i: F.struct(g.alias("g"), i.alias("i"))))

        def starts(p: Column) -> Column:
            same = lambda x, i, step: F.coalesce(F.get(p, i + step)["g"] == x["g"], F.lit(False))
            return F.sort_array(
                F.transform(F.filter(p, lambda x, i: same(x, i, -1) | same(x, i, 1)), lambda x: x["i"])
            )

        # Each start marks the words up to the next start, but no more than a window.
        def covered(at: Column) -> Column:
            reach = F.transform(at, lambda s, k: F.least(F.lit(window), F.coalesce(F.get(at, k + 1) - s, F.lit(window))))
            return F.aggregate(reach, F.lit(0).cast("long"), lambda total, x: total + x)

        found = let(let(placed, starts), covered)
        return F.when(F.size(F.array_distinct(grams)) == F.size(grams), F.lit(0).cast("long")).otherwise(found)

    def grams_of(w: Column) -> Column:
        starts = F.sequence(F.lit(1), F.size(w) - (window - 1))
        return F.transform(starts, lambda i: F.xxhash64(F.slice(w, i, F.lit(window))))

    return let(
        tokens,
        lambda w: F.when(F.size(w) > window, let(grams_of(w), marked)).otherwise(F.lit(0).cast("long")),
    )


def measure(docs: DataFrame, out: str = "measures") -> DataFrame:
    """``docs`` with a struct column ``out`` of what its ``text`` looks like.

    ``n_words, word_chars, n_symbols, n_upper, n_lines, n_dup_lines`` (lines with a
    word, and those of them equal to an earlier line) and ``n_repeat_words``; all 0 for
    a NULL or empty text. A column already called ``out`` is replaced.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda line: F.rlike(line, F.lit(r"[^ \t-\r]")))
    long = lambda c: c.cast("long")
    tokens = let(
        words(text),
        lambda w: F.struct(
            long(F.size(w)).alias("n_words"),
            F.aggregate(w, F.lit(0).cast("long"), lambda n, x: n + F.length(x)).alias("word_chars"),
            repeated_words(w).alias("n_repeat_words"),
        ),
    )
    per_line = let(lines, lambda x: F.struct(long(F.size(x)).alias("n"), long(F.size(x) - F.size(F.array_distinct(x))).alias("dup")))
    count = lambda pattern: long(F.length(text) - F.length(F.regexp_replace(text, pattern, "")))
    kept = [quoted(c) for c in docs.columns if c.lower() != out.lower()]
    return docs.select(
        *kept,
        F.struct(
            tokens.alias("t"), per_line.alias("l"), count(SYMBOLS + "+").alias("n_symbols"), count(r"\p{Lu}+").alias("n_upper")
        ).alias(out),
    ).withColumn(
        out,
        F.struct(
            F.col(out)["t"]["n_words"].alias("n_words"),
            F.col(out)["t"]["word_chars"].alias("word_chars"),
            F.col(out)["n_symbols"].alias("n_symbols"),
            F.col(out)["n_upper"].alias("n_upper"),
            F.col(out)["l"]["n"].alias("n_lines"),
            F.col(out)["l"]["dup"].alias("n_dup_lines"),
            F.col(out)["t"]["n_repeat_words"].alias("n_repeat_words"),
        ),
    )


def base_failed(m: Column) -> Column:
    """True if the fixed limits reject a document with measures ``m``."""
    return (m["n_words"] < MIN_WORDS) | (100 * m["n_repeat_words"] > MAX_REPEAT_PERCENT * m["n_words"])


def junk_share(m: Column) -> Column:
    """The worst sign of junk of a document with measures ``m``: symbols, capitals or repeated lines, from 0 to 1."""
    share = lambda a, b: F.coalesce(F.try_divide(a, b), F.lit(0.0))
    return F.greatest(
        share(m["n_symbols"], m["word_chars"]), share(m["n_upper"], m["word_chars"]), share(m["n_dup_lines"], m["n_lines"])
    )


def binomial_log_tail(n: Column, k: Column, p: float) -> Column:
    """Natural logarithm of P(X <= k) for X binomial with ``n`` draws of chance ``p``, summed exactly."""

    def add(acc: Column, i: Column) -> Column:
        term = acc["term"] + F.log((n - i + 1) / i) + math.log(p / (1 - p))
        total = F.greatest(acc["total"], term) + F.log1p(F.exp(-F.abs(acc["total"] - term)))
        return F.struct(term.alias("term"), total.alias("total"))

    first = n * math.log1p(-p)
    steps = F.when(k > 0, F.sequence(F.lit(1).cast("long"), k)).otherwise(F.array().cast("array<bigint>"))
    return F.aggregate(steps, F.struct(first.alias("term"), first.alias("total")), add, lambda acc: acc["total"])


def safe_cutoffs(
    measured: DataFrame,
    labels: DataFrame,
    stratum: str = "lang",
    max_false_rejection: float = MAX_FALSE_REJECTION,
    risk: float = RISK,
) -> DataFrame:
    """The strictest safe cutoff of :func:`junk_share` per stratum: ``stratum, cutoff``.

    ``measured`` comes from :func:`measure`; ``labels`` (``doc_id``, ``quality``) name
    good documents with quality 1. Good documents that pass the fixed limits test the
    cutoffs, the mildest first; testing a stratum ends at the first cutoff that fails, so
    trying many cutoffs needs no correction, and ``risk`` is divided by the number of
    strata (Bonferroni). Where good documents are too few to prove anything, a stratum
    has no cutoff. A document labelled twice counts as good if any label says so; labels
    without a document are left out.
    """
    good = labels.where("quality = 1 AND doc_id IS NOT NULL").select("doc_id").distinct()
    m = F.col("measures")
    tried = measured.where(~base_failed(m)).join(good, "doc_id", "left_semi").select(quoted(stratum).alias("stratum"), junk_share(m).alias("share"))
    over = tried.groupBy("stratum").agg(
        F.count(F.lit(1)).alias("n"), *[F.count_if(F.col("share") > c).alias(f"over{i}") for i, c in enumerate(CUTOFFS)]
    )
    steps = F.array(*[F.struct(F.lit(c).alias("cutoff"), F.col(f"over{i}").alias("k")) for i, c in enumerate(CUTOFFS)])
    tests = over.withColumn("tests", F.count(F.lit(1)).over(Window.partitionBy(F.lit(0)))).select("stratum", "n", "tests", F.inline(steps))
    # At or above the allowed share the test can't succeed; its long sum isn't needed.
    log_p = F.when(
        F.col("k") < F.col("n") * max_false_rejection, binomial_log_tail(F.col("n"), F.col("k"), max_false_rejection)
    ).otherwise(0.0)
    failed = log_p > F.log(F.lit(risk) / F.col("tests"))
    in_turn = Window.partitionBy("stratum").orderBy(F.col("cutoff").desc())
    return tests.withColumn("stopped", F.max(failed).over(in_turn)).where(~F.col("stopped")).groupBy("stratum").agg(F.min("cutoff").alias("cutoff"))


def judge(measured: DataFrame, cutoffs: DataFrame, stratum: str = "lang", out: str = "kept") -> DataFrame:
    """``measured`` with a boolean column ``out``: false for documents that a rule rejects."""
    limits = cutoffs.select("stratum", F.col("cutoff").alias("_cutoff"))
    found = measured.join(limits, quoted(stratum).eqNullSafe(F.col("stratum")), "left")
    m = F.col("measures")
    junk = F.coalesce(junk_share(m) > F.col("_cutoff"), F.lit(False))
    return found.withColumn(out, ~base_failed(m) & ~junk).drop("stratum", "_cutoff")


def filter_quality(docs: DataFrame, labels: DataFrame, stratum: str = "lang") -> DataFrame:
    """The documents that every quality rule keeps, with the columns they came with.

    ``docs`` needs ``doc_id``, ``text`` and the stratum's column. NULL, empty and very
    short texts are rejected by the fixed limits; repeated rows are judged alike; a
    NULL stratum is one of its own. An empty table stays empty.
    """
    names = [f"c{i}" for i in range(len(docs.columns))]
    row = F.struct(*[quoted(c).alias(n) for c, n in zip(docs.columns, names)]).alias("row")
    # Measuring costs far more than writing the texts once more, so it is done once for both steps.
    measured = stored(
        measure(docs.select(row, F.col("doc_id"), quoted(stratum).alias("lang"), F.col("text"))).drop("text"), "quality-measures"
    )
    judged = judge(measured, stored(safe_cutoffs(measured, labels), "quality-cutoffs"))
    return judged.where("kept").select(*[F.col("row")[n].alias(c) for c, n in zip(docs.columns, names)])


def document_quality(spark: SparkSession, base_dir: str) -> DataFrame:
    """Measures of every document, and whether the rules keep it."""
    docs = read(spark, base_dir, "documents").select("doc_id", "lang", "text")
    measured = stored(measure(docs).drop("text"), "quality-measures")
    cutoffs = stored(safe_cutoffs(measured, read(spark, base_dir, "labels")), "quality-cutoffs")
    return judge(measured, cutoffs).select(
        "doc_id",
        "measures.n_words",
        "measures.word_chars",
        "measures.n_symbols",
        "measures.n_dup_lines",
        "measures.n_repeat_words",
        base_failed(F.col("measures")).alias("base_failed"),
        "kept",
    )
