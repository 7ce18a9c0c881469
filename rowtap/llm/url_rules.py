"""Allow or block web pages by rules on hosts and paths, as a sort-merge range join.

A host's labels in reverse order, each followed by a dot, form its key
(``blog.example.org`` is ``org.example.blog.``). The keys of a host and of all
its subdomains then start with the host's key and lie side by side when sorted,
so every rule covers one interval. Pages and rules are sorted together and
swept once. During the sweep a stack holds the rule hosts whose intervals are
open, one slot for each depth: of two hosts as deep as each other only the
later one can still be open, and it is open exactly if the page's key starts
with its own.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rowtap.llm.common import free_name, lower_ascii, quoted, read

# Host and path of each rule, and what it says.
RULES = [
    ("org", "/", "allow"),
    ("example.org", "/es/", "block"),
    ("example.org", "/en/1", "block"),
    ("com", "/fr/", "allow"),
    ("com", "/de/", "block"),
]
RULE_SCHEMA = "host string, path string, verdict string"
# Pages that one sweep sorts and walks.
PAGES_PER_SWEEP = 1_000_000


def url_host(url: Column) -> Column:
    """What stands between the first ``://`` and the next ``/``, ``?`` or ``#``, lower-cased; else ''."""
    return lower_ascii(F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1), F.lit("")))


def url_path(url: Column) -> Column:
    """What follows the host, up to ``?`` or ``#``; else ''."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def host_key(host: Column) -> Column:
    """The host's labels from last to first, each followed by a dot."""
    return F.concat(F.array_join(F.reverse(F.split(host, r"\.")), "."), F.lit("."))


def apply_url_rules(
    pages: DataFrame, rules: DataFrame, default: str = "allow", url: str = "url", out: str = "judged",
    pages_per_sweep: int = PAGES_PER_SWEEP,
) -> DataFrame:
    """``pages`` with a struct column ``out``: ``host, path, rule, verdict``.

    ``rules`` has ``host``, ``path`` and ``verdict``. A rule fits its host and every
    subdomain if the page's path starts with the rule's. The deepest host wins, then
    the longest path; of rules that say different things about the same host and
    path, ``block``. Pages that no rule fits, also those with a NULL or malformed URL
    (host and path ''), get ``default`` and a NULL ``rule``. Rules without a host are
    left out. A column already called ``out`` is replaced; repeated rows stay.

    Pages are dealt to sweeps by hash, not by host, so one busy host spreads over all
    sweeps. Each sweep gets a copy of the rules.
    """
    by_host = (
        rules.where(F.length("host") > 0)
        .select(
            host_key(lower_ascii(F.col("host"))).alias("key"),
            F.struct(
                (-F.length(F.coalesce("path", F.lit("")))).alias("order"),
                F.coalesce("path", F.lit("")).alias("path"),
                (F.col("verdict") != "block").alias("allows"),
                F.concat(lower_ascii(F.col("host")), F.coalesce("path", F.lit(""))).alias("rule"),
                F.col("verdict").alias("verdict"),
            ).alias("says"),
        )
        .groupBy("key")
        .agg(F.sort_array(F.collect_set("says")).alias("says"))
        .withColumn("depth", F.size(F.split("key", r"\.")))
    )
    # A host name has 127 labels at most, so these are few.
    depths = sorted((r["depth"] for r in by_host.select("depth").distinct().collect()), reverse=True)
    sweeps = max(pages.sparkSession.sparkContext.defaultParallelism, -(-pages.count() // pages_per_sweep))

    kept = [c for c in pages.columns if c.lower() != out.lower()]
    row = F.struct(*[quoted(c).alias(f"c{i}") for i, c in enumerate(kept)])
    swept = pages.select(
        row.alias("row"),
        url_host(quoted(url)).alias("host"),
        url_path(quoted(url)).alias("path"),
        F.pmod(F.xxhash64(quoted(url), F.monotonically_increasing_id()), F.lit(sweeps)).alias("sweep"),
    ).withColumn("key", F.when(F.col("host") != "", host_key(F.col("host"))).otherwise(""))
    opened = by_host.withColumn("sweep", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(sweeps - 1).cast("long"))))
    merged = swept.unionByName(opened, allowMissingColumns=True)

    walk = Window.partitionBy("sweep").orderBy("key", F.col("depth").isNull())
    so_far = walk.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    slots = [
        F.last(F.when(F.col("depth") == d, F.struct("key", "says")), ignorenulls=True).over(so_far).alias(f"open{d}")
        for d in depths
    ]
    stack = merged.select("*", *slots).where(F.col("depth").isNull())
    fitting = [
        F.when(
            F.startswith("key", F.col(f"open{d}")["key"]),
            F.get(F.filter(F.col(f"open{d}")["says"], lambda r: F.startswith(F.col("path"), r["path"])), F.lit(0)),
        )
        for d in depths
    ]
    none = F.lit(None).cast("struct<order:int,path:string,allows:boolean,rule:string,verdict:string>")
    fits = free_name(kept, "fits")
    return stack.withColumn(fits, F.coalesce(*fitting, none)).select(
        *[F.col("row")[f"c{i}"].alias(c) for i, c in enumerate(kept)],
        F.struct(
            "host",
            "path",
            F.col(fits)["rule"].alias("rule"),
            F.coalesce(F.col(fits)["verdict"], F.lit(default)).alias("verdict"),
        ).alias(out),
    )


def page_verdicts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Judge the URL of every page by :data:`RULES`."""
    rules = spark.createDataFrame(RULES, RULE_SCHEMA)
    pages = read(spark, base_dir, "pages").select("page_id", "url")
    return apply_url_rules(pages, rules).select("page_id", "judged.host", "judged.path", "judged.rule", "judged.verdict")
