"""Option parsing: defaults, the first error, and agreement of the two parsers."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from rowtap.functions.options import LoggerOptions, OptionError, parse_options_column
from rowtap.sources.tables import read_table
from tests.conftest import data_dir


def test_defaults():
    o = LoggerOptions.parse({})
    assert o == LoggerOptions("", False, -1, False)
    assert not o.rate_limited


@pytest.mark.parametrize(
    "pairs,expected",
    [
        ([(" Print-Identifier ", "ev ")], LoggerOptions("ev ", False, -1, False)),
        ([("records-per-second", " +40 ")], LoggerOptions("", False, 40, False)),
        ([("mute-output", "TRUE"), ("all-changelog-mode", " false")], LoggerOptions("", False, -1, True)),
        ([("records-per-second", "-5")], LoggerOptions("", False, -5, False)),
        ([("records-per-second", "2147483647")], LoggerOptions("", False, 2147483647, False)),
    ],
)
def test_valid_sets(pairs, expected):
    assert LoggerOptions.parse(pairs) == expected


@pytest.mark.parametrize(
    "pairs,code",
    [
        ([("log-level", "debug")], "unknown_key"),
        ([("records_per_second", "1")], "unknown_key"),
        ([("mute-output", "true"), ("MUTE-OUTPUT", "false")], "duplicate_key"),
        ([("print-identifier", None)], "null_value"),
        ([("mute-output", "maybe")], "bad_boolean"),
        ([("all-changelog-mode", "yes")], "bad_boolean"),
        ([("records-per-second", "x")], "bad_int"),
        ([("records-per-second", "1.5")], "bad_int"),
        ([("records-per-second", "2147483648")], "bad_int"),
        ([("records-per-second", "")], "bad_int"),
        ([("mute-output", "maybe"), ("nope", "1")], "bad_boolean"),
    ],
)
def test_first_error(pairs, code):
    with pytest.raises(OptionError) as err:
        LoggerOptions.parse(pairs)
    assert err.value.code == code


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
def test_spark_parser_agrees_with_python_parser(spark, sf):
    specs = read_table(spark, data_dir(sf), "sink_specs")
    parsed = specs.select("sink_id", "options", parse_options_column(F.col("options")).alias("p")).collect()
    assert parsed
    for row in parsed:
        pairs = [(o["key"], o["value"]) for o in (row["options"] or [])]
        try:
            o = LoggerOptions.parse(pairs)
            expected = (True, None, o.print_identifier, o.all_changelog_mode, o.records_per_second, o.mute_output)
        except OptionError as e:
            expected = (False, e.code, None, None, None, None)
        assert tuple(row["p"]) == expected, row["sink_id"]
