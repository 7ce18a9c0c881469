"""Jobs over loaded versions of keyed account rows (table ``row_versions``).

Versions of one ``entity_key`` are ordered by ``version_id``; a version with
``is_deleted`` true deletes the key (NULL counts as false) and rows with a NULL
key are ignored. Walking a key's versions gives its changelog (see
:func:`rowtap.operators.changelog.keyed_changelog`).
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rowtap.functions.kinds import DELETE, INSERT, KIND_COL, SEQ_COL, SUB_SEQ_COL, UPDATE_AFTER, UPDATE_BEFORE
from rowtap.functions.render import utc_wall_clock, prefix, row_text
from rowtap.operators.changelog import keyed_changelog
from rowtap.operators.previous import with_previous
from rowtap.operators.running_totals import running_totals
from rowtap.operators.sink import read_log, write_log
from rowtap.operators.state_table import merge_rows, read_pieces
from rowtap.operators.top_changes import top_changes
from rowtap.plans.common import log, log_and_read, write_table
from rowtap.sources.tables import read_table
from rowtap.storage import new_dir

PAYLOAD = ["entity_key", "status", "score", "balance", "display_name", "labels", "geo"]
ACCOUNT_IDENTIFIER = "acct"


def read_versions(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "row_versions")


def keyed_versions(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_versions(spark, base_dir).where(F.col("entity_key").isNotNull())


def account_changelog(versions: DataFrame) -> DataFrame:
    """The changelog of account versions: ``_row_kind, _seq, _sub_seq`` + payload."""
    return keyed_changelog(
        versions.where(F.col("entity_key").isNotNull()),
        ["entity_key"],
        "version_id",
        is_delete=F.col("is_deleted"),
        payload=PAYLOAD,
    )


def keyed_changelog_of_versions(spark: SparkSession, base_dir: str) -> DataFrame:
    """Insert, update and delete changes derived from the account versions, all kinds."""
    ch = account_changelog(read_versions(spark, base_dir))
    return ch.select(
        F.col(SEQ_COL).alias("seq"), F.col(SUB_SEQ_COL).alias("sub_seq"), F.col(KIND_COL).alias("kind"), *PAYLOAD
    )


def log_row_versions(spark: SparkSession, base_dir: str) -> DataFrame:
    """Log the account changelog through the sink in upsert mode, identifier ``acct``."""
    ch = account_changelog(read_versions(spark, base_dir))
    return log_and_read(
        spark, ch, "log-row-versions", seq_name="seq", with_sub_seq=False, print_identifier=ACCOUNT_IDENTIFIER
    )


def render_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every account version as the sink's row text (a plain table: all inserts)."""
    v = read_versions(spark, base_dir)
    return v.select("version_id", row_text(v).alias("row_text"))


def prefix_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rendered account versions with the default (empty) and the ``acct`` identifier."""
    v = read_versions(spark, base_dir)
    text = row_text(v)
    return v.select(
        "version_id", prefix("", text).alias("line_default"), prefix(ACCOUNT_IDENTIFIER, text).alias("line_acct")
    )


def _with_prev(v: DataFrame, carry: list[str]) -> DataFrame:
    return with_previous(v, ["entity_key"], [F.col("version_id")], "version_id", carry=carry)


def orphan_deletes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Delete versions that reach a key that is not live, which the changelog drops."""
    v = keyed_versions(spark, base_dir).withColumn("_del", F.coalesce(F.col("is_deleted"), F.lit(False)))
    p = F.col("_prev")
    return (
        _with_prev(v, ["version_id", "_del"])
        .where(F.col("_del") & (p.isNull() | p["_del"]))
        .select("version_id", "entity_key", "valid_from")
    )


def versions_out_of_order(spark: SparkSession, base_dir: str) -> DataFrame:
    """Versions whose effective time is earlier than their key's previous version's."""
    v = keyed_versions(spark, base_dir)
    p = F.col("_prev")
    skew = (F.unix_micros(p["valid_from"]) - F.unix_micros(F.col("valid_from"))) / F.lit(1_000_000.0)
    return (
        _with_prev(v, ["version_id", "valid_from"])
        .where(p.isNotNull() & (F.col("valid_from") < p["valid_from"]))
        .select("version_id", "entity_key", p["version_id"].alias("prev_version_id"), skew.alias("skew_seconds"))
    )


_STATE_COLS = ["version_id", "valid_from", "status", "score", "balance", "display_name", "labels", "geo"]


def merge_accounts(versions: DataFrame, table: str) -> list[str]:
    """Insert, update or delete the accounts of ``versions`` in the table at ``table``; return the pieces that changed."""
    changes = versions.where(F.col("entity_key").isNotNull()).select(
        "entity_key", *_STATE_COLS, F.coalesce("is_deleted", F.lit(False)).alias("gone")
    )
    return merge_rows(table, changes, "entity_key", "version_id")


def upsert_versions_table(spark: SparkSession, base_dir: str, table: str | None = None) -> DataFrame:
    """The current account table at ``table`` (default: a new one) after merging all versions."""
    table, versions = table or new_dir(spark, "accounts"), read_versions(spark, base_dir)
    log.info("%s: changed pieces %s", table, merge_accounts(versions, table))
    columns = versions.select("entity_key", *_STATE_COLS, F.lit(False).alias("gone")).schema
    return read_pieces(spark, table, columns).where(~F.col("gone")).drop("gone")


def state_as_of(
    spark: SparkSession,
    base_dir: str,
    at: dt.datetime = dt.datetime(2026, 11, 9, tzinfo=dt.timezone.utc),
) -> DataFrame:
    """Each account as it stood at instant ``at``, by the versions' effective times."""
    v = keyed_versions(spark, base_dir).where(F.col("valid_from") <= F.lit(at))
    cols = ["version_id", "valid_from", "status", "score", "balance", "display_name"]
    best = v.groupBy("entity_key").agg(
        F.max_by(F.struct("is_deleted", *cols), F.struct("valid_from", "version_id")).alias("v")
    )
    return best.where(~F.coalesce(F.col("v.is_deleted"), F.lit(False))).select(
        "entity_key", *[F.col(f"v.{c}").alias(c) for c in cols]
    )


_COMPARED = ["status", "score", "balance", "display_name", "labels", "geo"]


def daily_snapshot_diff(spark: SparkSession, base_dir: str) -> DataFrame:
    """Changelog between end-of-day (UTC) account snapshots of consecutive days.

    A key's snapshot of day D is its highest version with an effective time
    before the next midnight. It changes only on days with a version of that key,
    so the job first reduces versions to one winner per key and day (partial
    aggregation), then carries the running winner forward over each key's few
    active days; no task holds more than one key's days.
    """
    v = keyed_versions(spark, base_dir).withColumn("day", F.to_date(utc_wall_clock(F.col("valid_from"))))
    first_day = v.select(F.min("day")).scalar()
    snap = F.struct("version_id", F.coalesce(F.col("is_deleted"), F.lit(False)).alias("del"), *_COMPARED)
    daily = v.groupBy("entity_key", "day").agg(F.max_by(snap, "version_id").alias("w"))
    w = Window.partitionBy("entity_key").orderBy("day")
    running = daily.withColumn(
        "snap", F.max(F.col("w")).over(w.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    ).withColumn("prev", F.lag("snap").over(w))
    cur, prev = F.col("snap"), F.col("prev")
    present_now = ~cur["del"]
    present_before = prev.isNotNull() & ~prev["del"]
    changed = None
    for c in _COMPARED:
        diff = ~cur[c].eqNullSafe(prev[c])
        changed = diff if changed is None else changed | diff
    kind = (
        F.when(~present_before & present_now, F.lit(INSERT))
        .when(present_before & ~present_now, F.lit(DELETE))
        .when(present_before & present_now & changed, F.lit(UPDATE_AFTER))
    )
    return (
        running.where(F.col("day") > first_day)
        .select(F.col("day").alias("snapshot_day"), "entity_key", kind.alias("kind"))
        .where(F.col("kind").isNotNull())
    )


def account_periods(versions: DataFrame, rows_per_task: int | None = None) -> DataFrame:
    """The periods in which each account stayed the same, from its versions' effective times.

    Of versions with the same ``valid_from`` only the highest counts. A version that differs
    from the one before starts a period, which ends where the next one starts; deleted
    accounts have none.
    """
    at, ends = F.unix_micros("valid_from").alias("_at"), (-F.unix_micros("valid_from")).alias("_until")
    keyed = versions.where(F.col("entity_key").isNotNull()).select("*", at, ends)
    row = F.struct("version_id", F.coalesce("is_deleted", F.lit(False)).alias("_del"), *_COMPARED)
    effective = keyed.groupBy("entity_key", "valid_from", "_at", "_until").agg(F.max_by(row, "version_id").alias("v"))
    walk = lambda df, place, carry: with_previous(
        df, ["entity_key"], [F.col(place)], place, carry=carry, rows_per_task=rows_per_task, stats_from=keyed
    )
    p, v = F.col("_prev.v"), F.col("v")
    same = p["_del"] & v["_del"]
    unchanged = ~p["_del"] & ~v["_del"]
    for c in _COMPARED:
        unchanged &= v[c].eqNullSafe(p[c])
    starts = walk(effective, "_at", ["v"]).where(~F.coalesce(same | unchanged, F.lit(False))).drop("_prev")
    periods = walk(starts, "_until", ["valid_from"]).where(~v["_del"])
    return periods.select("entity_key", "valid_from", F.col("_prev.valid_from").alias("valid_to"), "v.version_id", *[v[c].alias(c) for c in _COMPARED])


def account_history(spark: SparkSession, base_dir: str) -> DataFrame:
    """The history table of accounts, written and read back: a row per period without changes."""
    return spark.read.parquet(write_table(account_periods(read_versions(spark, base_dir)), spark, "account-history"))


def status_totals(changes: DataFrame, rows_per_task: int | None = None) -> DataFrame:
    """The changelog of the table that counts accounts and sums balances per status.

    ``changes`` is a changelog of accounts with ``status`` and ``balance``. A status has a row
    ``n, total`` while accounts have it; ``total`` leaves out NULL balances and is NULL if there
    are no others. Both halves of an update count at once, and a row that stays as it is changes nothing.
    """
    sign = F.when(F.col(KIND_COL).isin(UPDATE_BEFORE, DELETE), -1).otherwise(1)
    known = F.when(F.col("balance").isNotNull(), sign).otherwise(0)
    parts = changes.select(SEQ_COL, "status", sign.alias("n"), known.alias("known"), (F.col("balance") * sign).cast("decimal(18,2)").alias("total"))
    changed = running_totals(parts, ["status"], SEQ_COL, ["n", "known", "total"], rows_per_task)

    def row(kind: str, sub: int, side: str):
        total = F.when(F.col(f"{side}.known") > 0, F.col(f"{side}.total")).cast("decimal(28,2)")
        return F.struct(F.lit(kind).alias(KIND_COL), F.lit(sub).alias(SUB_SEQ_COL), F.col(f"{side}.n").alias("n"), total.alias("total"))

    was, there = F.coalesce(F.col("before.n"), F.lit(0)) > 0, F.col("after.n") > 0
    old, new = row(UPDATE_BEFORE, 0, "before"), row(UPDATE_AFTER, 1, "after")
    differs = (old["n"] != new["n"]) | ~old["total"].eqNullSafe(new["total"])
    rows = (
        F.when(~was & there, F.array(row(INSERT, 1, "after")))
        .when(was & ~there, F.array(row(DELETE, 1, "before")))
        .when(was & there & differs, F.array(old, new))
    )
    return changed.select(SEQ_COL, "status", F.inline(rows))


def log_balances_by_status(spark: SparkSession, base_dir: str) -> DataFrame:
    """Log every change of the number of accounts and their total balance per status, identifier ``bal``."""
    changes = account_changelog(read_versions(spark, base_dir)).select(SEQ_COL, KIND_COL, "status", "balance")
    totals = status_totals(spark.read.parquet(write_table(changes, spark, "account-changes")))
    log_dir, shown = new_dir(spark, "balances-by-status"), ["status", "n", "total"]
    counters = write_log(
        totals, log_dir=log_dir, fields=shown, record_fields=shown, print_identifier="bal", all_changelog_mode=True
    )
    log.info("balances-by-status: counters %s, log folder %s", counters, log_dir)
    lines = read_log(spark, log_dir, "status string, n bigint, total decimal(28,2)")
    return lines.select("seq", "sub_seq", "kind", *shown, "line")


def log_top_accounts(spark: SparkSession, base_dir: str, k: int = 10) -> DataFrame:
    """Log every account that joins, changes or leaves the ``k`` with the highest balance, identifier ``top``."""
    balance = F.when(F.col(KIND_COL) != DELETE, F.col("balance")).alias("value")
    changes = account_changelog(read_versions(spark, base_dir)).where(F.col(KIND_COL) != UPDATE_BEFORE)
    stored = write_table(changes.select(F.col("entity_key").alias("key"), F.col(SEQ_COL).alias("seq"), balance), spark, "account-balances")
    top = top_changes(spark.read.parquet(stored), k).withColumnsRenamed({"key": "entity_key", "value": "balance"})
    log_dir, shown = new_dir(spark, "top-accounts"), ["entity_key", "balance"]
    counters = write_log(top, log_dir=log_dir, fields=shown, record_fields=shown, print_identifier="top", all_changelog_mode=True)
    log.info("top-accounts: counters %s, log folder %s", counters, log_dir)
    return read_log(spark, log_dir, "entity_key bigint, balance decimal(18,2)").select("seq", "sub_seq", "kind", *shown, "line")
