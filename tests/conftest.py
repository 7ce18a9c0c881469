"""Shared fixtures: one local Spark session, DuckDB views of the test tables, row comparison."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os
import tempfile

import pytest
from pyspark.sql import SparkSession

TABLES = [
    "change_feed",
    "row_versions",
    "log_records",
    "sink_reports",
    "sink_specs",
    "events",
    "orders",
    "lineitem",
    "documents",
    "embeddings",
]


def data_dir(sf: str = "sf0.01") -> str:
    """Folder of the test tables at scale ``sf``; the root comes from TEST_DATA_DIR."""
    return os.path.join(os.environ["TEST_DATA_DIR"], sf)


@pytest.fixture(scope="session")
def spark():
    session = (
        SparkSession.builder.master("local[*]")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    if not session.conf.get("spark.checkpoint.dir", None) and not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="run-rowtap-tests-"))
    yield session


def _duck(sf: str):
    import duckdb

    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(data_dir(sf), f"{t}.parquet")
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


@pytest.fixture(scope="session")
def duck():
    con = _duck("sf0.01")
    yield con
    con.close()


@pytest.fixture(scope="session")
def duck_odd():
    con = _duck("odd")
    yield con
    con.close()


def _norm(v):
    if v is None:
        return None
    if isinstance(v, bool):
        return v
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return ("ts", v.isoformat())
    if isinstance(v, dt.date):
        return ("date", v.isoformat())
    if isinstance(v, (int, decimal.Decimal, float)):
        f = float(v)
        if math.isnan(f):
            return ("nan",)
        if math.isinf(f):
            return ("inf", f > 0)
        return ("num", float(f"{f:.10g}"))
    if isinstance(v, dict):
        return tuple(_norm(x) for x in v.values())
    if hasattr(v, "asDict"):
        return tuple(_norm(x) for x in v)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def normalized_rows(rows) -> list:
    out = [tuple(_norm(x) for x in r) for r in rows]
    return sorted(out, key=repr)


def assert_same_rows(df, duck_con, sql: str) -> None:
    """The Spark DataFrame and the DuckDB query return the same multiset of rows."""
    got = df.collect()
    cur = duck_con.execute(sql)
    want = cur.fetchall()
    names = [d[0].lower() for d in cur.description]
    assert [c.lower() for c in df.columns] == names
    g, w = normalized_rows(got), normalized_rows(want)
    assert len(g) == len(w), f"{len(g)} rows from Spark, {len(w)} from the SQL"
    for a, b in zip(g, w):
        assert a == b
