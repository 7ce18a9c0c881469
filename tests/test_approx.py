"""Approximate jobs against exact answers on the sf0.01 tables."""

from __future__ import annotations

import bisect
from collections import Counter

from pyspark.sql import functions as F

from rowtap.plans import feed
from rowtap.sources.change_feed import lag_seconds
from tests.conftest import data_dir


def _exact_lags(spark):
    rows = (
        feed.read_feed(spark, data_dir())
        .where(F.col("committed_at").isNotNull())
        .dropDuplicates(["change_id"])
        .select("source_table", lag_seconds("captured_at", "committed_at").alias("lag"))
        .collect()
    )
    by_table: dict = {}
    for r in rows:
        by_table.setdefault(r.source_table, []).append(r.lag)
    return {t: sorted(v) for t, v in by_table.items()}


def test_quantiles_within_one_percent_of_rank(spark):
    exact = _exact_lags(spark)
    got = {r.source_table: r for r in feed.approx_capture_lag_quantiles(spark, data_dir()).collect()}
    assert set(got) == set(exact)
    for table, lags in exact.items():
        n = len(lags)
        for q, value in ((0.5, got[table].p50), (0.9, got[table].p90), (0.99, got[table].p99)):
            assert value in lags
            lo, hi = bisect.bisect_left(lags, value), bisect.bisect_right(lags, value)
            target = q * n
            assert lo - 0.01 * n - 1 <= target <= hi + 0.01 * n + 1, (table, q)


def test_distinct_keys_within_five_percent(spark):
    rows = feed.read_feed(spark, data_dir()).select("source_table", "row_key").collect()
    keys: dict = {}
    counts: Counter = Counter()
    for r in rows:
        keys.setdefault(r.source_table, set()).add(r.row_key)
        counts[r.source_table] += 1
    for r in feed.approx_distinct_keys_per_table(spark, data_dir()).collect():
        exact = len(keys[r.source_table])
        assert abs(r.approx_keys - exact) <= 0.05 * exact
        assert r.exact_rows == counts[r.source_table]


def test_heavy_keys_guarantees_on_the_feed(spark):
    keys = [r.row_key for r in feed.read_feed(spark, data_dir()).select("row_key").collect()]
    n = len(keys)
    exact = Counter(keys)
    got = {r.row_key: r.est for r in feed.approx_heavy_keys(spark, data_dir()).collect()}
    for k, c in exact.items():
        if c >= 0.01 * n:
            assert k in got
    for k, est in got.items():
        assert exact[k] >= 0.005 * n and abs(exact[k] - est) <= 0.005 * n
