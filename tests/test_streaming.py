"""Streaming jobs on small inputs written here as several files."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

import rowtap
from rowtap.functions.kinds import KIND_COL, SEQ_COL, SUB_SEQ_COL
from rowtap.plans.versions import account_changelog
from rowtap.sources.change_feed import valid_changelog
from rowtap.sources.tables import SCHEMAS
from rowtap.plans.feed import order_state
from rowtap.streaming import jobs as sj
from rowtap.streaming.keyed_state import BUCKETS, keyed_changelog_stream

UTC = dt.timezone.utc


def _image(status, amount):
    return (status, Decimal(amount), "USD", "cus_1", None, ["a"], dt.datetime(2026, 11, 2, tzinfo=UTC))


def _feed_schema(spark):
    return spark.createDataFrame([], SCHEMAS["change_feed"]).schema


def _feed_rows():
    t = dt.datetime(2026, 11, 2, 0, 0, tzinfo=UTC)
    rows = []
    cid = 0

    def add(op, key, before, after, late=False):
        nonlocal cid
        cid += 1
        commit = t + dt.timedelta(minutes=cid)
        capture = commit + dt.timedelta(hours=2 if late else 0, seconds=1)
        rows.append((cid, "sales.orders_00" if key % 2 else "sales.orders_01", key, op, before, after, commit, capture, cid))

    add("c", 1, None, _image("new", "1.00"))
    add("u", 1, _image("new", "1.00"), _image("paid", "1.00"))
    add(" U", 1, None, _image("paid", "2.00"), late=True)
    add("c", 2, None, _image("new", "5.00"))
    add("x", 2, None, _image("odd", "5.00"))
    add("d", 2, _image("new", "5.00"), None)
    add("d", 3, None, None)
    add("r", 4, None, _image("old", "9.00"))
    add("u", 4, _image("old", "9.00"), _image("new", "9.50"))
    rows.append(rows[1])
    return rows


def _write_files(spark, rows, schema, folder, parts, order_index):
    rows = sorted(rows, key=lambda r: r[order_index])
    size = -(-len(rows) // parts)
    for i in range(parts):
        spark.createDataFrame(rows[i * size:(i + 1) * size], schema).coalesce(1).write.mode("append").parquet(folder)


def test_feed_logger_stream_equals_batch_and_resumes(spark, tmp_path):
    rows = _feed_rows()
    src, log_dir, q, ckpt = (str(tmp_path / n) for n in ("src", "log", "q", "ckpt"))
    _write_files(spark, rows[:6], SCHEMAS["change_feed"], src, 2, 0)
    sj.run_feed_logger(spark, src, log_dir, q, ckpt, all_mode=True)
    _write_files(spark, rows[6:], SCHEMAS["change_feed"], src, 1, 0)
    sj.run_feed_logger(spark, src, log_dir, q, ckpt, all_mode=True)
    got = sorted(tuple(r) for r in sj.logged_feed_lines(spark, log_dir).collect())

    batch_dir = str(tmp_path / "batch")
    feed = spark.createDataFrame(rows, SCHEMAS["change_feed"])
    rowtap.write_log(valid_changelog(feed), log_dir=batch_dir, print_identifier="cdc", all_changelog_mode=True)
    want = sorted(
        tuple(r) for r in rowtap.read_log(spark, batch_dir).select(F.col("seq").alias("change_id"), "sub_seq", "kind", "line").collect()
    )
    assert got == want
    totals = rowtap.read_counters(log_dir)
    assert (totals["numberOfInsertRecords"], totals["numberOfUpdateBeforeRecords"],
            totals["numberOfUpdateAfterRecords"], totals["numberOfDeleteRecords"]) == (3, 3, 4, 1)
    assert totals["commits"] == 3
    quarantined = spark.read.parquet(q).select("change_id", "reason").collect()
    assert sorted(tuple(r) for r in quarantined) == [(5, "unknown_op"), (7, "missing_before")]


def test_aggregate_modes(spark, tmp_path):
    rows = _feed_rows()
    src = str(tmp_path / "src")
    _write_files(spark, rows, SCHEMAS["change_feed"], src, 3, 0)
    up, comp = str(tmp_path / "up"), str(tmp_path / "comp")
    sj.run_aggregate_logger(spark, src, up, str(tmp_path / "c1"), "update")
    sj.run_aggregate_logger(spark, src, comp, str(tmp_path / "c2"), "complete")
    want = {("sales.orders_00", 4), ("sales.orders_01", 4)}
    assert {(r.source_table, r.n) for r in sj.latest_aggregate_lines(spark, up).collect()} == want
    last = sj.last_batch_lines(spark, comp).collect()
    assert {(r.source_table, r.n) for r in last} == want
    assert all(r.line.startswith("agg-toString: +I[") for r in last)


def test_latest_state_and_dedupe_streams(spark, tmp_path):
    rows = _feed_rows()
    src = str(tmp_path / "src")
    _write_files(spark, rows, SCHEMAS["change_feed"], src, 3, 0)
    state = str(tmp_path / "state")
    sj.run_latest_state(spark, src, state, str(tmp_path / "c1"))
    live = {r.row_key: r.status for r in order_state(spark, state).collect()}
    assert live == {1: "paid", 4: "new"}
    dedup = str(tmp_path / "dedup")
    sj.run_dedupe(spark, src, dedup, str(tmp_path / "c2"))
    ids = sorted(r.change_id for r in spark.read.parquet(dedup).collect())
    assert ids == list(range(1, 10))


def _version_rows():
    t = dt.datetime(2026, 11, 2, tzinfo=UTC)
    rows = []
    spec = [
        (1, 10, False, 0), (2, 10, False, 1), (3, 11, None, 2), (4, 10, True, 3), (5, 11, False, 4),
        (6, 10, False, 5), (7, 12, True, 6), (8, 11, False, 8), (9, None, False, 7), (10, 12, False, 9),
    ]
    for vid, key, deleted, load in spec:
        score = float("nan") if vid == 5 else float(vid)
        rows.append((vid, key, t, deleted, "active", score, Decimal("1.00"), f"name {vid}", ["l"], (1.0, 2.0),
                     t + dt.timedelta(hours=load)))
    return rows


def test_keyed_changelog_stream_equals_batch(spark, tmp_path):
    rows = _version_rows()
    src = str(tmp_path / "src")
    _write_files(spark, rows, SCHEMAS["row_versions"], src, 4, 10)
    table, counters = str(tmp_path / "t"), str(tmp_path / "counters")
    stream = sj.read_stream(spark, "row_versions", src)
    sj.run_changelog_table(sj.account_changelog_stream(stream), table, counters, str(tmp_path / "ckpt"))
    cols = [KIND_COL, SEQ_COL, SUB_SEQ_COL, "entity_key", "status", "score", "display_name"]

    def key(r):
        return tuple("nan" if isinstance(v, float) and v != v else v for v in r)

    got = sorted(key(r) for r in spark.read.parquet(table).select(*cols).collect())
    want = sorted(key(r) for r in account_changelog(spark.createDataFrame(rows, SCHEMAS["row_versions"])).select(*cols).collect())
    assert got == want
    assert any(r[0] == "-D" for r in got) and any(r[5] == "nan" for r in got)
    totals = rowtap.read_counters(counters)
    assert totals["numberOfUpdateBeforeRecords"] == totals["numberOfUpdateAfterRecords"]


def test_direct_stream_sink_and_progress_counters(spark, tmp_path):
    rows = _feed_rows()
    src = str(tmp_path / "src")
    _write_files(spark, rows, SCHEMAS["change_feed"], src, 3, 0)
    rowtap.register(spark)
    log_dir = str(tmp_path / "log")
    listener = sj.StreamCounters()
    spark.streams.addListener(listener)
    try:
        stream = sj.read_stream(spark, "change_feed", src)
        changes = valid_changelog(stream).observe(
            sj.STREAM_METRICS, *rowtap.functions.kinds.kind_counters(F.col(KIND_COL))
        )
        writer = (
            changes.writeStream.format("logger")
            .option("log-dir", log_dir)
            .option("print-identifier", "cdc")
            .option("all-changelog-mode", "true")
            .outputMode("append")
        )
        sj.drain(writer, str(tmp_path / "ckpt"))
        import time

        deadline = time.time() + 30
        while len(listener.batches) < 3 and time.time() < deadline:
            time.sleep(0.2)
    finally:
        spark.streams.removeListener(listener)
    lines = rowtap.read_log(spark, log_dir).collect()
    assert len(lines) == 11
    totals = rowtap.read_counters(log_dir)
    assert totals["commits"] == 3
    assert (totals["numberOfInsertRecords"], totals["numberOfUpdateBeforeRecords"],
            totals["numberOfUpdateAfterRecords"], totals["numberOfDeleteRecords"]) == (3, 3, 4, 1)
    assert listener.totals() == {
        "numberOfInsertRecords": 3,
        "numberOfUpdateBeforeRecords": 3,
        "numberOfUpdateAfterRecords": 4,
        "numberOfDeleteRecords": 1,
    }


def test_write_log_stream_update_mode(spark, tmp_path):
    rows = _feed_rows()
    src = str(tmp_path / "src")
    _write_files(spark, rows, SCHEMAS["change_feed"], src, 3, 0)
    counts = sj.read_stream(spark, "change_feed", src).groupBy("source_table").count()
    log_dir = str(tmp_path / "log")
    q = rowtap.write_log_stream(
        counts, str(tmp_path / "ckpt"), log_dir=log_dir, output_mode="update", print_identifier="n",
        trigger={"availableNow": True},
    )
    q.awaitTermination()
    lines = rowtap.read_log(spark, log_dir).collect()
    assert {r.kind for r in lines} == {"+U"}
    final = {max((r for r in lines if t in r.line), key=lambda r: r.line).line for t in ("orders_00", "orders_01")}
    assert final == {"n-toString: +U[sales.orders_00, 5]", "n-toString: +U[sales.orders_01, 5]"}


def test_before_image_gaps_stream_equals_batch(spark, tmp_path):
    from rowtap.plans.feed import before_image_mismatch

    t = dt.datetime(2026, 11, 2, 0, 0, tzinfo=UTC)
    a, b, c = _image("new", "1.00"), _image("paid", "1.00"), _image("sent", "1.00")
    rows = []

    def add(cid, op, key, before, after):
        rows.append((cid, "sales.orders_00", key, op, before, after, t, t, cid))

    add(1, "c", 1, None, a)
    add(2, "u", 1, a, b)  # before equals the previous after: no alert
    add(3, "u", 1, a, c)  # before is the image two changes back: alert (3, 1, 2)
    add(4, "c", 2, None, a)
    add(5, "d", 2, b, None)  # deletes an image the row never had: alert (5, 2, 4)
    add(6, "c", 2, None, c)  # re-insert after a delete
    add(7, "u", 2, c, a)
    add(8, "u", 3, a, b)  # no earlier change of the row: nothing to compare
    add(9, "c", 4, None, (None, None, None, None, None, None, None))
    add(10, "u", 4, (None, None, None, None, None, None, None), a)  # NULL fields compare equal
    add(11, "c", 5, None, a)
    add(12, "d", 5, a, None)
    add(13, "d", 5, b, None)  # previous change deleted the row: no alert
    src, table, ckpt, base = (str(tmp_path / n) for n in ("src", "gaps", "ckpt", "base"))
    _write_files(spark, rows, SCHEMAS["change_feed"], src, 3, 0)
    # A redelivered copy of change 2 arrives in a later micro-batch, after change 3.
    _write_files(spark, [rows[1]], SCHEMAS["change_feed"], src, 1, 0)
    sj.run_before_image_gaps(spark, src, table, ckpt)
    got = sorted(tuple(r) for r in spark.read.parquet(table).collect())
    assert got == [(3, 1, 2), (5, 2, 4)]
    spark.createDataFrame(rows + [rows[1]], SCHEMAS["change_feed"]).write.parquet(f"{base}/change_feed.parquet")
    assert sorted(tuple(r) for r in before_image_mismatch(spark, base).collect()) == got


def test_many_keys_share_a_bounded_number_of_state_groups(spark, tmp_path):
    src = str(tmp_path / "src")
    first = spark.range(3000).select(F.col("id").alias("seq"), F.col("id").cast("double").alias("k"))
    # 0.0 and -0.0 are one key, whose row is in the state by then.
    again = spark.sql("SELECT 3000L AS seq, -0.0D AS k")
    for rows in (first, again):
        rows.write.mode("append").parquet(src)
        changes = keyed_changelog_stream(spark.readStream.schema(first.schema).parquet(src), ["k"], "seq", ["seq"])
        query = sj.run_changelog_table(changes, str(tmp_path / "t"), str(tmp_path / "counters"), str(tmp_path / "ckpt"))
        assert 0 < query.lastProgress["stateOperators"][0]["numRowsTotal"] <= BUCKETS < 3000
    kinds = spark.read.parquet(str(tmp_path / "t")).groupBy(KIND_COL).count().collect()
    assert {r[0]: r[1] for r in kinds} == {"+I": 3000, "-U": 1, "+U": 1}


def test_many_checked_rows_share_a_bounded_number_of_state_groups(spark, tmp_path):
    # Changes made up for the test: each row is created, then changed from an image it never had.
    src, table = str(tmp_path / "src"), str(tmp_path / "gaps")
    image = lambda status: F.from_json(F.format_string('{"status": "%s"}', F.lit(status)), _feed_schema(spark)["before"].dataType)
    made = spark.range(6000).select(
        F.col("id").alias("change_id"), F.lit("orders").alias("source_table"), (F.col("id") % 3000).alias("row_key"),
        F.when(F.col("id") < 3000, "c").otherwise("u").alias("op"), image("lost").alias("before"), image("new").alias("after"),
        F.current_timestamp().alias("committed_at"), F.current_timestamp().alias("captured_at"), F.col("id").alias("tx_id"),
    )
    made.write.parquet(src)
    query = sj.run_before_image_gaps(spark, src, table, str(tmp_path / "ckpt"), max_files_per_trigger=1000)
    assert 0 < query.lastProgress["stateOperators"][0]["numRowsTotal"] <= BUCKETS
    assert sorted(tuple(r) for r in spark.read.parquet(table).collect()) == [(i + 3000, i, i) for i in range(3000)]


def test_stream_state_keeps_microseconds(spark):
    from rowtap.functions.text import STATE_JSON

    df = spark.sql("SELECT timestamp'2026-11-02 00:00:00.000801' AS t, timestamp_ntz'2026-11-02 00:00:00.000801' AS n")
    there = df.select(F.to_json(F.struct("t", "n"), STATE_JSON).alias("j"))
    back = there.select(F.from_json("j", df.schema, STATE_JSON).alias("r")).select("r.*")
    assert back.collect() == df.collect()
