"""The logging sink: options, muting, pacing, the SQL surface and read-back."""

from __future__ import annotations

import glob
import os
import time
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

import rowtap
from rowtap.functions.options import OptionError
from rowtap.operators import sink
from rowtap.operators.sink import create_logger_table, log_files
from tests.test_changelog import golden_changelog


def _one_partition_changelog(spark):
    return golden_changelog(spark).repartition(1)


def _files(log_dir):
    return glob.glob(os.path.join(log_dir, "*.jsonl"))


def test_default_mode_lines(spark, tmp_path):
    d = str(tmp_path / "log")
    counters = rowtap.write_log(_one_partition_changelog(spark), log_dir=d)
    lines = sorted(r.line for r in rowtap.read_log(spark, d).collect())
    assert "-toString: +I[1, view, 1.00]" in lines
    assert len(lines) == 6
    assert counters["numberOfInsertRecords"] == 3 and counters["numberOfUpdateBeforeRecords"] == 0
    assert counters["printed"] == 6
    totals = rowtap.read_counters(d)
    assert (totals["numberOfInsertRecords"], totals["numberOfUpdateAfterRecords"], totals["numberOfDeleteRecords"]) == (3, 2, 1)


@pytest.mark.parametrize(
    "options,lines,counted",
    [
        ({}, 6, 6),
        ({"all-changelog-mode": "true"}, 8, 8),
        ({"print-identifier": "ev"}, 6, 6),
        ({"mute-output": "true"}, 0, 6),
        ({"records-per-second": "0"}, 6, 6),
        ({"records-per-second": "-1"}, 6, 6),
        ({"records-per-second": "-5"}, 6, 6),
    ],
)
def test_option_table(spark, tmp_path, options, lines, counted):
    d = str(tmp_path / "log")
    t0 = time.monotonic()
    c = rowtap.write_log(_one_partition_changelog(spark), log_dir=d, options=options)
    assert time.monotonic() - t0 < 60
    got = rowtap.read_log(spark, d).collect()
    assert len(got) == lines
    assert sum(c[k] for k in rowtap.functions.kinds.COUNTER_NAMES) == counted
    if "print-identifier" in options:
        assert all(r.line.startswith("ev-toString: ") for r in got)


@pytest.mark.parametrize(
    "options,lines,min_seconds",
    [
        ({"records-per-second": "4"}, 6, 1.5),
        ({"records-per-second": "4", "all-changelog-mode": "true"}, 8, 2.0),
        ({"records-per-second": "4", "mute-output": "true"}, 0, 1.5),
    ],
)
def test_pacing_is_a_lower_bound_and_drops_nothing(spark, tmp_path, options, lines, min_seconds):
    d = str(tmp_path / "log")
    ch = _one_partition_changelog(spark)
    ch.count()
    t0 = time.monotonic()
    c = rowtap.write_log(ch, log_dir=d, options=options)
    elapsed = time.monotonic() - t0
    assert elapsed >= min_seconds
    assert len(rowtap.read_log(spark, d).collect()) == lines
    assert c["rows"] == (8 if options.get("all-changelog-mode") else 6)


@pytest.mark.parametrize(
    "options",
    [{"colour": "red"}, {"records-per-second": "x"}, {"mute-output": "maybe"}],
)
def test_bad_options_fail_before_any_row(spark, tmp_path, options):
    d = str(tmp_path / "log")
    with pytest.raises(OptionError):
        rowtap.write_log(_one_partition_changelog(spark), log_dir=d, options=options)
    assert not os.path.exists(d)


def test_direct_format_write_renders_raw_rows(spark, tmp_path):
    rowtap.register(spark)
    d = str(tmp_path / "log")
    df = spark.createDataFrame([(1, "a", Decimal("1.50")), (2, None, None)], "i int, s string, v decimal(10,2)")
    df.write.format("logger").mode("append").option("print-identifier", "raw").option("log-dir", d).save()
    lines = sorted(r.line for r in rowtap.read_log(spark, d).collect())
    assert lines == ["raw-toString: +I[1, a, 1.50]", "raw-toString: +I[2, null, null]"]


def test_direct_write_applies_mode_and_counts(spark, tmp_path):
    rowtap.register(spark)
    d = str(tmp_path / "log")
    ch = golden_changelog(spark).repartition(2)
    ch.write.format("logger").mode("append").option("log-dir", d).save()
    assert rowtap.read_log(spark, d).count() == 6
    totals = rowtap.read_counters(d)
    assert totals["numberOfUpdateBeforeRecords"] == 0 and totals["numberOfInsertRecords"] == 3


def test_direct_write_rejects_bad_options(spark, tmp_path):
    rowtap.register(spark)
    d = str(tmp_path / "log")
    df = spark.createDataFrame([(1,)], "i int")
    with pytest.raises(Exception):
        df.write.format("logger").mode("append").option("log-dir", d).option("mute-output", "maybe").save()
    assert not _files(d)


def test_sql_insert_with_options(spark, tmp_path):
    create_logger_table(spark, "logger_test", "id BIGINT, name STRING")
    d = str(tmp_path / "log")
    spark.createDataFrame([(1, "x"), (2, "y")], "id bigint, name string").createOrReplaceTempView("src_rows")
    spark.sql(f"INSERT INTO logger_test WITH ('print-identifier' = 'sql', 'log-dir' = '{d}') SELECT * FROM src_rows")
    assert sorted(r.line for r in rowtap.read_log(spark, d).collect()) == ["sql-toString: +I[1, x]", "sql-toString: +I[2, y]"]
    with pytest.raises(Exception):
        spark.sql(f"INSERT INTO logger_test WITH ('colour' = 'red', 'log-dir' = '{d}/bad') SELECT * FROM src_rows")
    assert not _files(f"{d}/bad")


def test_texts_come_back_unchanged(spark, tmp_path):
    # Made-up documents with newlines, separators and non-ASCII text.
    texts = ["a\nb\n", "x, y ] [", "ünï 🙂 %s {}", ""]
    df = rowtap.as_changelog(spark.createDataFrame(list(enumerate(texts)), "id int, t string"))
    d = str(tmp_path / "log")
    rowtap.write_log(df.withColumn("_seq", F.col("id").cast("bigint")), log_dir=d, print_identifier="doc")
    got = {r.seq: r.line for r in rowtap.read_log(spark, d).collect()}
    assert got == {i: f"doc-toString: +I[{i}, {t}]" for i, t in enumerate(texts)}


def test_empty_input(spark, tmp_path):
    d = str(tmp_path / "log")
    empty = rowtap.as_changelog(spark.createDataFrame([], "a int"))
    c = rowtap.write_log(empty, log_dir=d, print_identifier="e")
    assert c["rows"] == 0 and c["numberOfInsertRecords"] == 0
    assert rowtap.read_log(spark, d).count() == 0
    assert rowtap.read_counters(d)["commits"] == 1


def test_only_committed_task_output_is_read_back(spark, tmp_path):
    # One task attempt writes and commits; a second attempt writes a file but never
    # commits (as when an executor is lost): its lines stay out of the read-back.
    import pyarrow as pa

    from rowtap.operators.logger_source import LoggerDataSource

    d = str(tmp_path / "log")
    schema = spark.createDataFrame([], "_row_kind string, _record string").schema
    source = LoggerDataSource({"log-dir": d, "rowtap.input": "rendered"})
    batch = pa.record_batch(
        [pa.array(["+I", "+I"]), pa.array(['{"line":"a-toString: +I[1]","kind":"+I"}', '{"line":"a-toString: +I[2]","kind":"+I"}'])],
        names=["_row_kind", "_record"],
    )
    committed = source.writer(schema, False)
    message = committed.write(iter([batch]))
    lost = source.writer(schema, False)
    lost.write(iter([batch]))
    committed.commit([message])
    assert len(_files(d)) == 2
    assert sorted(r.line for r in rowtap.read_log(spark, d).collect()) == ["a-toString: +I[1]", "a-toString: +I[2]"]
    assert rowtap.read_counters(d)["numberOfInsertRecords"] == 2


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
def test_feed_logger_quarantines_full_rows_in_the_same_pass(spark, sf):
    from rowtap.plans import feed
    from rowtap.sources.change_feed import invalid_rows
    from tests.conftest import data_dir

    src = feed.read_feed(spark, data_dir(sf))
    run = feed.log_feed(spark, src, "test-feed-log")
    got = spark.read.parquet(run.quarantine_table)
    want = invalid_rows(src)
    assert got.columns == want.columns
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0
    counters = rowtap.read_counters(run.log_dir)
    assert counters["rows"] == rowtap.read_log(spark, run.log_dir).count()


def test_muted_sink_takes_map_columns(spark):
    df = spark.range(3).select("id", F.create_map(F.lit("a"), F.col("id")).alias("m"))
    got = rowtap.write_log(df, mute_output=True)
    assert (got["numberOfInsertRecords"], got["printed"]) == (3, 0)


def test_create_logger_table_keeps_other_tables(spark, tmp_path):
    spark.range(1).write.option("path", str(tmp_path / "t")).saveAsTable("not_a_log")
    with pytest.raises(ValueError):
        create_logger_table(spark, "not_a_log", "a INT")
    assert spark.table("not_a_log").count() == 1


def test_create_logger_table_replaces_an_older_one(spark):
    create_logger_table(spark, "a_log", "a INT")
    create_logger_table(spark, "a_log", "b STRING")
    assert spark.sql("DESCRIBE a_log").first()[0] == "b"


def test_a_declared_table_keeps_its_options(spark, tmp_path):
    loud, quiet = str(tmp_path / "loud"), str(tmp_path / "quiet")
    for bad in ({"mute-outputs": "true"}, {"records-per-second": "1.5"}):
        with pytest.raises(OptionError):
            create_logger_table(spark, "declared_loud", "a INT, b DOUBLE", bad)
    create_logger_table(spark, "declared_loud", "a INT, b DOUBLE", {"Print-Identifier": "own", "log-dir": loud})
    create_logger_table(spark, "declared_quiet", "a INT, b DOUBLE", {"mute-output": True, "log-dir": quiet})
    for table in ("declared_loud", "declared_quiet"):
        spark.sql(f"INSERT INTO {table} VALUES (1, 1e23), (2, NULL)")
    spark.sql("INSERT INTO declared_loud WITH ('print-identifier' = 'once') VALUES (3, 0.5D)")
    assert {r.line for r in rowtap.read_log(spark, loud).collect()} == {
        "own-toString: +I[1, 9.999999999999999E22]", "own-toString: +I[2, null]", "once-toString: +I[3, 0.5]",
    }
    assert rowtap.read_log(spark, quiet).count() == 0
    assert rowtap.read_counters(quiet)["numberOfInsertRecords"] == 2
    create_logger_table(spark, "declared_loud", "a INT, b DOUBLE")  # declared anew without options
    for table in ("declared_loud", "declared_quiet"):
        spark.sql(f"DROP TABLE {table}")


def test_lines_are_written_without_counters(spark, tmp_path):
    d = str(tmp_path / "log")
    frame = spark.range(5).repartition(2)
    write = lambda group: frame.write.format("logger").mode("append").option("log-dir", d).option("metric-group", group).save()
    rowtap.register(spark)
    write("collections:Counter")
    assert rowtap.read_counters(d)["numberOfInsertRecords"] == 5
    write("no_such_metrics:group")
    assert rowtap.read_log(spark, d).count() == 10
    counters = rowtap.read_counters(d)
    assert counters["numberOfInsertRecords"] is None and counters["printed"] == 10


def test_spark_writes_lines_that_nothing_holds_up(spark, tmp_path):
    d = str(tmp_path / "log")
    rowtap.write_log(_one_partition_changelog(spark), log_dir=d, all_changelog_mode=True)
    assert not _files(d)
    (lines,) = log_files(d)
    # A file holds the lines of a task in order, so that -U stands before its +U.
    kinds = [r.kind for r in spark.read.json(lines).collect()]
    assert all(after == "+U" for before, after in zip(kinds, kinds[1:]) if before == "-U")


@pytest.mark.parametrize("first", [{}, {"records-per-second": "1000"}])
def test_repeated_batch_replaces_its_lines(spark, tmp_path, first):
    d = str(tmp_path / "log")
    changes = _one_partition_changelog(spark)
    rowtap.write_log(changes, log_dir=d, manifest="batch-1", options=first)
    rowtap.write_log(changes, log_dir=d, manifest="batch-2")
    rowtap.write_log(changes, log_dir=d, manifest="batch-1")
    assert rowtap.read_log(spark, d).count() == 12
    assert rowtap.read_counters(d)["rows"] == 12 and rowtap.read_counters(d)["commits"] == 2
    assert len(log_files(d, "batch-1")) == 1


def test_manifests_are_read_through_spark_where_python_has_no_access(spark, tmp_path, monkeypatch):
    d = str(tmp_path / "log")
    monkeypatch.setattr(sink, "is_local", lambda path: False)
    assert rowtap.read_log(spark, d).count() == 0
    rowtap.write_log(_one_partition_changelog(spark), log_dir=d)
    assert rowtap.read_log(spark, d).count() == 6
