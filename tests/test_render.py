"""Row rendering: every type, NULLs, odd text; the JVM and Python renderers agree."""

from __future__ import annotations

import datetime as dt
import random
import struct
from decimal import Decimal

from pyspark.sql import Row
from pyspark.sql import functions as F

from rowtap.functions import pyrender
from rowtap.functions.render import prefix, row_text

SCHEMA = (
    "b boolean, i int, l bigint, f float, d double, dec decimal(10,2), s string, bin binary, "
    "dt date, ts timestamp, ntz timestamp_ntz, arr array<int>, m map<string,int>, st struct<x:int,y:int>"
)

FULL = (
    True, 1, 2, 0.1, 1.5, Decimal("1.50"), "text", bytes([0, 255, 65]),
    dt.date(2024, 1, 2), dt.datetime(2024, 1, 2, 3, 4, 5, 120000, tzinfo=dt.timezone.utc),
    dt.datetime(2024, 1, 2, 3, 4, 5), [1, None], {"a": 1, "b": None}, Row(x=1, y=None),
)
FULL_TEXT = (
    "+I[true, 1, 2, 0.1, 1.5, 1.50, text, 00FF41, 2024-01-02, 2024-01-02 03:04:05.12, "
    "2024-01-02 03:04:05, [1, null], {a -> 1, b -> null}, {1, null}]"
)


def _texts(spark, rows, schema=SCHEMA):
    df = spark.createDataFrame(rows, schema)
    return [r[0] for r in df.select(row_text(df)).collect()], df


def test_every_type(spark):
    texts, _ = _texts(spark, [FULL])
    assert texts == [FULL_TEXT]


def test_all_null_keeps_positions(spark):
    texts, _ = _texts(spark, [tuple([None] * 14)])
    assert texts == ["+I[" + ", ".join(["null"] * 14) + "]"]


def test_empty_values_differ_from_null(spark):
    texts, _ = _texts(spark, [("", [], {})], "s string, a array<int>, m map<string,int>")
    assert texts == ["+I[, [], {}]"]


def test_special_numbers(spark):
    rows = [(float("nan"), float("inf"), 1e7, 1e-4, 9223372036854775807, -0.0)]
    texts, _ = _texts(spark, rows, "a double, b double, c double, d double, e bigint, g double")
    assert texts == ["+I[NaN, Infinity, 1.0E7, 1.0E-4, 9223372036854775807, -0.0]"]


def test_text_is_copied_unchanged(spark):
    # Made-up text with a newline, separators, format markers and non-ASCII letters.
    odd = "line one\nline two, [x] %s {} ünïcødé 🙂"
    texts, _ = _texts(spark, [(odd,)], "s string")
    assert texts == [f"+I[{odd}]"]


def test_column_names_with_dot_and_space(spark):
    df = spark.createDataFrame([(1, "a")], "`a.b` int, `c d` string")
    assert df.select(prefix("x", row_text(df))).first()[0] == "x-toString: +I[1, a]"


def test_timestamps_render_in_utc_whatever_the_session_zone(spark):
    ts = dt.datetime(2024, 1, 2, 3, 4, 5, 120000, tzinfo=dt.timezone.utc)
    old = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/New_York")
        texts, _ = _texts(spark, [(ts,)], "t timestamp")
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)
    assert texts == ["+I[2024-01-02 03:04:05.12]"]


def test_python_renderer_matches_jvm(spark):
    rows = [
        FULL,
        tuple([None] * 14),
        (False, -7, -9223372036854775808, 1.0e7, 1e-4, Decimal("-0.05"), "", b"", dt.date(1970, 1, 1),
         dt.datetime(1999, 12, 31, 23, 59, 59, 999999, tzinfo=dt.timezone.utc), dt.datetime(2000, 1, 1),
         [], {}, Row(x=None, y=None)),
        (True, 0, 0, float("nan"), float("-inf"), Decimal("0.00"), "a, b\n[c]", b"\x01",
         dt.date(2024, 2, 29), dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc), dt.datetime(2024, 1, 1, 0, 0, 0, 5),
         [None], {"k": 0}, Row(x=3, y=4)),
        (None, None, None, 123456.7, 1234567.0, None, None, None, None, None, None, None, None, None),
        (None, None, None, 3.4e38, 12345678.9, None, None, None, None, None, None, None, None, None),
        (None, None, None, 1e-5, 0.001, None, None, None, None, None, None, None, None, None),
    ]
    texts, df = _texts(spark, rows)
    types = [f.dataType for f in df.schema.fields]
    python = [pyrender.row_text("+I", list(r), types) for r in df.collect()]
    assert python == texts


def test_day_time_intervals_in_both_renderers(spark):
    vals = [
        dt.timedelta(days=1, hours=2, minutes=3, seconds=4),
        dt.timedelta(days=1, hours=2, minutes=3, seconds=4, microseconds=500000),
        dt.timedelta(seconds=-5),
        dt.timedelta(days=-1, hours=3),
        dt.timedelta(0),
        dt.timedelta(microseconds=1),
        None,
    ]
    texts, df = _texts(spark, [(v,) for v in vals], "iv interval day to second")
    assert texts[0] == "+I[INTERVAL '1 02:03:04' DAY TO SECOND]"
    types = [f.dataType for f in df.schema.fields]
    assert [pyrender.row_text("+I", list(r), types) for r in df.collect()] == texts


def test_java_float_text():
    assert pyrender.java_float_text(1e7) == "1.0E7"
    assert pyrender.java_float_text(123.0) == "123.0"
    assert pyrender.java_float_text(1e-4) == "1.0E-4"
    assert pyrender.java_float_text(0.001) == "0.001"
    assert pyrender.java_float_text(-2.5e-7) == "-2.5E-7"
    assert pyrender.java_float_text(0.1, single=True) == "0.1"


def test_python_prints_doubles_as_the_jvm_does(spark):
    draw = random.Random(4)
    values = [struct.unpack("<d", struct.pack("<Q", draw.getrandbits(63)))[0] for _ in range(3000)]
    values += [1e23, 2e-3, 5e-324, 1.7976931348623157e308, 2.0**60, 1e7, 9999999.999999998, 1e-3, 0.00099999]
    values += [draw.choice([round(draw.uniform(-1e6, 1e6), 2), 10 ** draw.uniform(-9, 24), float(draw.getrandbits(62))]) for _ in range(3000)]
    rows = spark.createDataFrame([(v,) for v in values if v == v], "v double").select("v", F.col("v").cast("string").alias("text")).collect()
    assert [pyrender.java_float_text(r.v) for r in rows] == [r.text for r in rows]
