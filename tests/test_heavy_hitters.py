"""Heavy hitters against exact counts on generated skewed keys."""

from __future__ import annotations

import random

from rowtap.operators.heavy_hitters import heavy_hitters


def test_guarantees_hold(spark):
    rng = random.Random(7)
    keys = [1] * 3000 + [2] * 400 + [3] * 150 + [4] * 60 + [rng.randrange(100, 5000) for _ in range(6000)]
    keys += [None] * 50
    rng.shuffle(keys)
    df = spark.createDataFrame([(k,) for k in keys], "k bigint").repartition(6)
    n = len(keys)
    exact: dict = {}
    for k in keys:
        if k is not None:
            exact[k] = exact.get(k, 0) + 1
    got = {r.k: r.est for r in heavy_hitters(df, "k", share=0.01).collect()}
    for k, c in exact.items():
        if c >= 0.01 * n:
            assert k in got
    for k, est in got.items():
        assert exact[k] >= 0.005 * n
        assert abs(exact[k] - est) <= 0.005 * n
    assert heavy_hitters(df.limit(0), "k").count() == 0
