"""The pacer with an injected clock."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from rowtap.operators.pacing import Pacer
from rowtap.operators.sink import read_log
from rowtap.plans import common, shared
from rowtap.plans.common import spread
from rowtap.sources.tables import SCHEMAS


class FakeClock:
    def __init__(self):
        self.now = 100.0

    def __call__(self):
        return self.now

    def sleep(self, seconds):
        assert seconds >= 0
        self.now += seconds


@pytest.mark.parametrize("rate,rows,slice_rows", [(4, 6, 1), (200, 400, 20), (10, 25, 3)])
def test_k_rows_take_k_over_n_seconds(rate, rows, slice_rows):
    clock = FakeClock()
    p = Pacer(rate, clock=clock, sleep=clock.sleep)
    start = clock.now
    done = 0
    while done < rows:
        n = min(slice_rows, rows - done)
        p.acquire(n)
        assert clock.now - start <= done / rate + 1e-9
        done += n
    p.finish()
    assert clock.now - start == pytest.approx(rows / rate)


def test_no_rows_no_wait():
    clock = FakeClock()
    p = Pacer(5, clock=clock, sleep=clock.sleep)
    p.finish()
    assert clock.now == 100.0


def test_rate_must_be_positive():
    with pytest.raises(ValueError):
        Pacer(0)


def test_a_pause_is_not_saved_up():
    clock = FakeClock()
    p = Pacer(10, clock=clock, sleep=clock.sleep)
    p.acquire(1)
    clock.now += 60
    start, delivered = clock.now, 0
    while True:
        p.acquire(1)
        if clock.now >= start + 1 - 1e-6:
            break
        delivered += 1
    assert delivered == 10


def test_paced_tasks_get_equal_shares(spark):
    # Ten parts, one of which holds nearly all rows.
    uneven = spark.range(0, 10, 1, 10).selectExpr("explode(sequence(1, if(id = 3, 4000, 1))) AS n")
    shares = [r["count"] for r in spread(uneven, 4).groupBy(F.spark_partition_id()).count().collect()]
    assert len(shares) == 4 and max(shares) - min(shares) <= 20


def shares_of_tasks(spark, log_dir: str) -> list[int]:
    return [r["count"] for r in read_log(spark, log_dir).groupBy(F.input_file_name()).count().collect()]


def test_every_task_takes_its_share_of_the_paced_events(spark, tmp_path, monkeypatch):
    bought = [(i, None, i, "purchase", 1.0, None) for i in range(2000)]
    spark.createDataFrame(bought, SCHEMAS["events"]).write.parquet(str(tmp_path / "events.parquet"))
    monkeypatch.setattr(common, "new_dir", lambda spark, purpose: str(tmp_path / purpose))
    assert shared.log_events_throttled(spark, str(tmp_path)).count() == 2000
    shares, tasks = shares_of_tasks(spark, str(tmp_path / "events-paced")), spark.sparkContext.defaultParallelism
    assert len(shares) == tasks and max(shares) < 1.5 * 2000 / tasks
