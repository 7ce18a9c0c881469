"""Small text helpers shared by the Spark expressions and the Python code."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# White space removed by trimming: space, tab, line feed, vertical tab, form feed,
# carriage return (the characters of the regular-expression class \s).
WHITE_SPACE = " \t\n\x0b\x0c\r"


def trim_ws(c: Column) -> Column:
    """Remove leading and trailing white space (not only spaces) from a string column."""
    return F.regexp_replace(c, r"^\s+|\s+$", "")


def py_trim_ws(s: str) -> str:
    """Python twin of :func:`trim_ws`."""
    return s.strip(WHITE_SPACE)


# How rows are written as JSON on their way through stream state: nothing is lost, microseconds included.
STATE_JSON = {
    "allowNonNumericNumbers": "true",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
}
