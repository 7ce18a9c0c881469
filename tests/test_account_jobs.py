"""Running totals, account periods and restored images on rows made for the tests, hot keys included."""

from __future__ import annotations

import datetime as dt
import random

from pyspark.sql import functions as F

from rowtap.operators.running_totals import running_totals
from rowtap.operators.state_table import table_pieces
from rowtap.plans import logs, versions
from rowtap.sources.change_feed import with_known_images
from rowtap.sources.tables import SCHEMAS, read_table
from tests.conftest import data_dir, normalized_rows


def test_running_totals_equal_a_loop(spark):
    draw = random.Random(3)
    rows = [(draw.choice(["a", "a", "a", "b", None]), draw.choice([i, i, i * 1000]), draw.choice([None, 1, -2, 5])) for i in range(900)]
    df = spark.createDataFrame([*rows, ("only nulls", 5, None)], "g string, at bigint, x bigint")
    totals, want = {}, set()
    for g, at in sorted({(g, at) for g, at, _ in rows}, key=lambda k: k[1]):
        new = [x for h, t, x in rows if (h, t) == (g, at) and x is not None]
        before = totals.get(g)
        if new:
            totals[g] = (before or 0) + sum(new)
        want.add((g, at, before, totals.get(g)))
    want.add(("only nulls", 5, None, None))
    for size in (None, 50):  # the second cuts the order into ranges
        got = running_totals(df, ["g"], "at", ["x"], size).collect()
        assert {(r.g, r["at"], r.before.x, r.after.x) for r in got} == want and len(got) == len(want)
    assert running_totals(df.limit(0), ["g"], "at", ["x"]).count() == 0


def test_balances_replay_to_the_account_table(spark):
    base = data_dir()
    accounts = versions.upsert_versions_table(spark, base).groupBy("status").agg(F.count(F.lit(1)).alias("n"), F.sum("balance").alias("total"))
    last = versions.log_balances_by_status(spark, base).groupBy("status").agg(F.max_by(F.struct("kind", "n", "total"), F.struct("seq", "sub_seq")).alias("r"))
    assert normalized_rows(last.where("r.kind <> '-D'").select("status", "r.n", "r.total").collect()) == normalized_rows(accounts.collect())


def test_history_holds_the_state_at_any_time(spark):
    base = data_dir()
    history = versions.account_history(spark, base)
    for day in (3, 9, 15):
        at = dt.datetime(2026, 11, day, 5, tzinfo=dt.timezone.utc)
        then = history.where((F.col("valid_from") <= F.lit(at)) & (F.col("valid_to").isNull() | (F.col("valid_to") > F.lit(at))))
        columns = ["entity_key", "status", "score", "balance", "display_name"]
        assert normalized_rows(then.select(columns).collect()) == normalized_rows(versions.state_as_of(spark, base, at).select(columns).collect())


def test_hot_accounts_have_the_same_periods(spark):
    table = versions.read_versions(spark, data_dir())
    whole, split = (versions.account_periods(table, size).collect() for size in (None, 40))
    assert normalized_rows(whole) == normalized_rows(split)


def test_images_are_known_until_a_delete(spark):
    image = lambda text: (text, None, None, None, None, None, None)
    ops = [("c", None, "1"), ("u", None, "2"), ("x", None, "?"), ("u", "own", "3"), ("u", None, None), ("d", None, None), ("d", None, None), ("u", None, "4"), ("D ", None, None)]
    rows = [(i, "t", 1, op, b and image(b), a and image(a), None, None, None) for i, (op, b, a) in enumerate(ops)]
    got = with_known_images(spark.createDataFrame(rows + rows[:3], SCHEMAS["change_feed"])).collect()
    assert {r.change_id: (r.before and r.before.status, r.restored) for r in got} == {
        0: (None, False), 1: ("1", True), 2: (None, False), 3: ("own", False), 4: (None, False),
        5: ("3", True), 6: (None, False), 7: (None, False), 8: ("4", True),
    }
    assert len(got) == len(rows)


def test_hot_rows_get_the_same_images(spark):
    feed = read_table(spark, data_dir(), "change_feed")
    whole, split = (with_known_images(feed, size).select("change_id", "before", "restored").collect() for size in (None, 100))
    assert normalized_rows(whole) == normalized_rows(split)


def test_archiving_again_changes_nothing(spark, tmp_path):
    table = str(tmp_path / "archive")
    first = normalized_rows(logs.archive_sink_log(spark, data_dir(), table).collect())
    assert normalized_rows(logs.archive_sink_log(spark, data_dir(), table).collect()) == first
    assert {p["version"] for p in table_pieces(spark, table).values()} == {1}
