"""Give "not modified" captures of a web crawl the content they refer to.

A crawler that asks for a page again may learn that it hasn't changed (status
304) and stores a *revisit* without a body. Its content is that of the latest
earlier full response of the same URL, if their validators agree.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rowtap.llm.common import lower_ascii

# Header fields of a 304 response that don't replace those stored with the content: they describe
# one connection, or the body, which a 304 response doesn't have.
NOT_MERGED = [
    "connection", "content-encoding", "content-length", "content-range", "content-type", "keep-alive",
    "proxy-authenticate", "proxy-authentication-info", "proxy-authorization", "proxy-connection",
    "te", "trailer", "transfer-encoding", "upgrade",
]
# Captures of one URL are walked in stretches of this many seconds, so that a busy URL spreads over tasks.
STRETCH = 86_400


def canonical_url(url: Column) -> Column:
    """A URL as archives compare them: without scheme, ``www.``, default port and fragment, host in lower case."""
    rest = F.regexp_replace(F.regexp_replace(url, r"(?s)^\s*\w+://", ""), r"(?s)#.*$", "")
    host = F.regexp_replace(lower_ascii(F.regexp_extract(rest, r"^[^/?]*", 0)), r"^www\d*\.|:(80|443)?$", "")
    path = F.regexp_replace(rest, r"^[^/?]*", "")
    return F.concat(host, F.when(F.startswith(path, F.lit("/")), path).otherwise(F.concat(F.lit("/"), path)))


def _named_lower(headers: Column) -> Column:
    """Headers with names in lower case; of names that then are equal, the last counts."""
    entries = F.transform(F.map_entries(headers), lambda e: F.struct(F.lower(e["key"]).alias("key"), e["value"].alias("value")))
    last = F.filter(entries, lambda e, i: ~F.exists(F.slice(entries, i + 2, F.size(entries)), lambda x: x["key"] == e["key"]))
    return F.coalesce(F.map_from_entries(last), F.create_map().cast("map<string,string>"))


def merge_headers(stored_headers: Column, fresh: Column) -> Column:
    """Stored headers, updated with those of a 304 response that may replace them."""
    news = F.map_filter(fresh, lambda k, v: ~k.isin(NOT_MERGED))
    return F.map_concat(F.map_filter(stored_headers, lambda k, v: ~F.map_contains_key(news, k)), news)


def resolve_revisits(captures: DataFrame, stretch: int = STRETCH) -> DataFrame:
    """The revisits among ``captures`` with what they resolve to.

    ``captures`` needs ``record_id`` (unique), ``url``, ``captured_at``, ``status``,
    ``headers`` (map) and ``body``; status 200 is a full response, 304 a revisit. Returns
    ``record_id, url, captured_at, outcome, source_id, headers, body``, where ``outcome`` is

    * ``resolved``: entity tags agree (weakly), or there are none and the dates of the
      last modification do; ``headers`` are merged, ``body`` is the response's;
    * ``unverified``: the two have no validator in common; resolved all the same;
    * ``changed``: validators differ; ``body`` is NULL, headers are the revisit's own;
    * ``missing``: there is no earlier full response; likewise.

    A response captured at the same time as a revisit counts as earlier; of several, the
    one with the largest id. Captures without a URL or a time can't be matched: their
    revisits are ``missing``. Other columns and other statuses are left out.
    """
    base = captures.where("status IN (200, 304)").select(
        "record_id", "url", "captured_at", (F.col("status") == 200).alias("full"), _named_lower(F.col("headers")).alias("headers")
    )
    tag = F.regexp_replace(F.trim(F.col("headers")["etag"]), "^W/", "")
    walked = base.select(
        "record_id",
        "full",
        canonical_url(F.col("url")).alias("page"),
        F.col("captured_at").alias("at"),
        tag.alias("tag"),
        F.col("headers")["last-modified"].alias("modified"),
        F.floor(F.unix_seconds(F.col("captured_at").cast("timestamp")) / stretch).alias("stretch"),
    ).where("page IS NOT NULL AND at IS NOT NULL")
    source = F.struct("at", F.col("record_id").alias("id"), "tag", "modified")

    # The last full response of each stretch is carried over into the later ones.
    ends = walked.groupBy("page", "stretch").agg(F.max(F.when(F.col("full"), source)).alias("last"))
    earlier = Window.partitionBy("page").orderBy("stretch").rowsBetween(Window.unboundedPreceding, -1)
    carried = ends.withColumn("carried", F.last("last", ignorenulls=True).over(earlier)).where("carried IS NOT NULL")
    line = walked.withColumn("source", F.when(F.col("full"), source)).unionByName(
        carried.select("page", "stretch", F.col("carried").alias("source"), F.lit(True).alias("full")), allowMissingColumns=True
    )
    # Carried ones have no time of their own and come first.
    walk = Window.partitionBy("page", "stretch").orderBy(F.col("at").asc_nulls_first(), F.col("full").desc(), "record_id")
    seen = line.withColumn("source", F.last("source", ignorenulls=True).over(walk.rowsBetween(Window.unboundedPreceding, 0)))
    both = lambda a: F.col(a).isNotNull() & F.col(f"source.{a}").isNotNull()
    outcome = (
        F.when(both("tag"), F.when(F.col("tag") == F.col("source.tag"), "resolved").otherwise("changed"))
        .when(both("modified"), F.when(F.col("modified") == F.col("source.modified"), "resolved").otherwise("changed"))
        .otherwise("unverified")
    )
    matched = seen.where("NOT full AND source IS NOT NULL").select(
        F.col("record_id").alias("of"), outcome.alias("outcome"), F.col("source.id").alias("source_id")
    )

    revisits = base.where("NOT full").join(matched, F.col("record_id") == F.col("of"), "left")
    full = captures.where("status = 200").select(
        F.col("record_id").alias("full_id"), _named_lower(F.col("headers")).alias("full_headers"), "body"
    )
    usable = F.col("outcome").isin("resolved", "unverified")
    return revisits.join(full, usable & (F.col("source_id") == F.col("full_id")), "left").select(
        "record_id",
        "url",
        "captured_at",
        F.coalesce("outcome", F.lit("missing")).alias("outcome"),
        "source_id",
        F.when(usable, merge_headers(F.col("full_headers"), F.col("headers"))).otherwise(F.col("headers")).alias("headers"),
        "body",
    )
