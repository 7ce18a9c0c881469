"""Render rows of any schema as the sink's text, with JVM column expressions.

A line is ``<identifier>-toString: <kind>[<field>, <field>, ...]``. The
separator ``-toString: `` is always added, so with the default empty identifier
a line starts ``-toString: ``. Each field is its SQL string cast:

* strings are copied exactly (no quoting or escaping, newlines kept);
* booleans ``true``/``false``; floats and doubles in Java notation
  (``0.1``, ``1.0E7``, ``NaN``, ``Infinity``); decimals keep their scale;
* timestamps in UTC as ``yyyy-MM-dd HH:mm:ss`` plus the fraction without
  trailing zeros, independent of the session time zone;
* arrays ``[a, b]``, maps ``{k -> v}``, structs ``{x, y}``; binary as hex;
* NULL, at any depth, prints ``null``.

Everything stays inside whole-stage code generation: no Python runs per row.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rowtap.functions.kinds import INSERT, KIND_COL, META_COLS

SEPARATOR = "-toString: "
NULL_TEXT = "null"

_NTZ_EPOCH = "TIMESTAMP_NTZ'1970-01-01 00:00:00'"


def utc_wall_clock(c: Column) -> Column:
    """A TIMESTAMP (instant) as the UTC wall-clock TIMESTAMP_NTZ, exactly."""
    return F.timestamp_add("MICROSECOND", F.unix_micros(c), F.expr(_NTZ_EPOCH))


def render_value(c: Column, dtype: T.DataType) -> Column:
    """Text of one value; NULL stays NULL at the top level (nested NULLs print null)."""
    if isinstance(dtype, T.StringType):
        return c
    if isinstance(dtype, T.BinaryType):
        return F.hex(c)
    if isinstance(dtype, T.TimestampType):
        return utc_wall_clock(c).cast("string")
    if isinstance(dtype, T.ArrayType):
        elem = dtype.elementType
        inner = F.transform(c, lambda x: F.coalesce(render_value(x, elem), F.lit(NULL_TEXT)))
        return F.concat(F.lit("["), F.array_join(inner, ", "), F.lit("]"))
    if isinstance(dtype, T.MapType):
        kt, vt = dtype.keyType, dtype.valueType
        inner = F.transform(
            F.map_entries(c),
            lambda e: F.concat(
                F.coalesce(render_value(e["key"], kt), F.lit(NULL_TEXT)),
                F.lit(" -> "),
                F.coalesce(render_value(e["value"], vt), F.lit(NULL_TEXT)),
            ),
        )
        return F.concat(F.lit("{"), F.array_join(inner, ", "), F.lit("}"))
    if isinstance(dtype, T.StructType):
        parts = [
            F.coalesce(render_value(c[f.name], f.dataType), F.lit(NULL_TEXT))
            for f in dtype.fields
        ]
        body = F.concat_ws(", ", *parts) if parts else F.lit("")
        return F.when(c.isNull(), F.lit(None).cast("string")).otherwise(
            F.concat(F.lit("{"), body, F.lit("}"))
        )
    return c.cast("string")


def field_text(df: DataFrame, name: str) -> Column:
    """Text of column ``name`` of ``df``, with NULL printed as ``null``."""
    dtype = df.schema[name].dataType
    return F.coalesce(render_value(F.col(f"`{name}`"), dtype), F.lit(NULL_TEXT))


def payload_columns(df: DataFrame) -> list[str]:
    """Columns printed as payload: all but the changelog meta columns."""
    return [c for c in df.columns if c not in META_COLS]


def text_of(values: Sequence[tuple[Column, T.DataType]], kind: Column | None = None) -> Column:
    """``<kind>[<value>, ...]`` for column expressions with known types; no kind means ``+I``."""
    k = F.coalesce(kind, F.lit(NULL_TEXT)) if kind is not None else F.lit(INSERT)
    parts = [F.coalesce(render_value(c, t), F.lit(NULL_TEXT)) for c, t in values]
    body = F.concat_ws(", ", *parts) if parts else F.lit("")
    return F.concat(k, F.lit("["), body, F.lit("]"))


def row_text(df: DataFrame, fields: Sequence[str] | None = None) -> Column:
    """``<kind>[<field>, ...]`` for each row; a missing kind column means inserts.

    A NULL kind prints as ``null``.
    """
    names = list(fields) if fields is not None else payload_columns(df)
    kind = (
        F.coalesce(F.col(KIND_COL), F.lit(NULL_TEXT)) if KIND_COL in df.columns else F.lit(INSERT)
    )
    body = F.concat_ws(", ", *[field_text(df, n) for n in names]) if names else F.lit("")
    return F.concat(kind, F.lit("["), body, F.lit("]"))


def prefix(identifier: str | Column, text: Column) -> Column:
    """``<identifier>-toString: <text>``; the identifier is copied exactly."""
    ident = identifier if isinstance(identifier, Column) else F.lit(identifier)
    return F.concat(ident, F.lit(SEPARATOR), text)


def render_lines(
    df: DataFrame,
    print_identifier: str | Column = "",
    fields: Sequence[str] | None = None,
    keep: Sequence[str] = (),
    line_col: str = "line",
) -> DataFrame:
    """Project ``df`` to its changelog meta columns, ``keep`` and a rendered ``line``."""
    meta = [c for c in META_COLS if c in df.columns]
    extra = [c for c in keep if c not in meta]
    line = prefix(print_identifier, row_text(df, fields)).alias(line_col)
    return df.select(*[F.col(f"`{c}`") for c in meta + extra], line)
