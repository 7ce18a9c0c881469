"""Each job against SQL that states its result, on the sf0.01 tables."""

from __future__ import annotations

import pytest

from rowtap.plans import (
    feed,
    feed_sql,
    shared,
    shared_sql,
    versions,
    versions_sql,
)
from tests.conftest import assert_same_rows, data_dir


TIME_ZONE_CASES = [
    (feed.kind_counts_per_hour, feed_sql.KIND_COUNTS_PER_HOUR_SQL),
    (feed.redelivery_rate, feed_sql.REDELIVERY_RATE_SQL),
    (feed.log_change_feed, feed_sql.LOG_CHANGE_FEED_SQL),
    (versions.render_rows, versions_sql.RENDER_ROWS_SQL),
    (versions.state_as_of, versions_sql.STATE_AS_OF_SQL),
    (versions.daily_snapshot_diff, versions_sql.DAILY_SNAPSHOT_DIFF_SQL),
    (shared.log_lineitem_throughput, shared_sql.LOG_LINEITEM_THROUGHPUT_SQL),
]


@pytest.mark.parametrize("job,sql", TIME_ZONE_CASES, ids=[c[0].__name__ for c in TIME_ZONE_CASES])
def test_results_do_not_depend_on_the_session_time_zone(spark, duck, job, sql):
    old = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "Asia/Kolkata")
    try:
        df = job(spark, data_dir())
        rows = df.collect()
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)
    frozen = spark.createDataFrame(rows, df.schema) if rows else df
    assert_same_rows(frozen, duck, sql)
