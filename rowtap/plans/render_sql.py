"""DuckDB expressions that print values as the sink's renderer does.

Used by the SQL statements of rendering jobs. Doubles and floats follow the
JVM's notation: positional between 1e-3 and 1e7, otherwise ``d.dddE<exp>``;
``NaN``, ``Infinity``, ``-Infinity``.
"""


def _scientific(x: str) -> str:
    s = f"CAST(abs({x}) AS VARCHAR)"
    sign = f"CASE WHEN {x} < 0 THEN '-' ELSE '' END"
    ip, fp = f"split_part({s}, '.', 1)", f"split_part({s}, '.', 2)"
    big_digits = f"rtrim({ip} || {fp}, '0')"
    small_digits = f"rtrim(ltrim({fp}, '0'), '0')"
    small_exp = f"-(length({fp}) - length(ltrim({fp}, '0')) + 1)"

    def mant(d: str) -> str:
        return f"left({d}, 1) || '.' || CASE WHEN length({d}) > 1 THEN substr({d}, 2) ELSE '0' END"

    e_mant = f"split_part({s}, 'e', 1)"
    return (
        f"{sign} || CASE "
        f"WHEN contains({s}, 'e') THEN "
        f"(CASE WHEN contains({e_mant}, '.') THEN {e_mant} ELSE {e_mant} || '.0' END) "
        f"|| 'E' || CAST(CAST(split_part({s}, 'e', 2) AS INTEGER) AS VARCHAR) "
        f"WHEN abs({x}) >= 1e7 THEN {mant(big_digits)} || 'E' || CAST(length({ip}) - 1 AS VARCHAR) "
        f"ELSE {mant(small_digits)} || 'E' || CAST({small_exp} AS VARCHAR) END"
    )


def float_text(x: str) -> str:
    """A DOUBLE or FLOAT as the JVM prints it; NULL stays NULL."""
    return (
        f"CASE WHEN {x} IS NULL THEN NULL WHEN isnan({x}) THEN 'NaN' "
        f"WHEN isinf({x}) THEN CASE WHEN {x} > 0 THEN 'Infinity' ELSE '-Infinity' END "
        f"WHEN {x} = 0 OR (abs({x}) >= 1e-3 AND abs({x}) < 1e7) THEN CAST({x} AS VARCHAR) "
        f"ELSE {_scientific(x)} END"
    )


def plain_text(x: str) -> str:
    """Integers, decimals, booleans and strings: their cast."""
    return f"CAST({x} AS VARCHAR)"


def _fraction(x: str) -> str:
    return (
        f"CASE WHEN epoch_us({x}) % 1000000 = 0 THEN '' "
        f"ELSE '.' || rtrim(lpad(CAST(((epoch_us({x}) % 1000000) + 1000000) % 1000000 AS VARCHAR), 6, '0'), '0') END"
    )


def instant_text(x: str) -> str:
    """A TIMESTAMPTZ as its UTC wall clock, fraction without trailing zeros."""
    return f"strftime({x} AT TIME ZONE 'UTC', '%Y-%m-%d %H:%M:%S') || {_fraction(x)}"


def wall_clock_text(x: str) -> str:
    """A TIMESTAMP without time zone, fraction without trailing zeros."""
    return f"strftime({x}, '%Y-%m-%d %H:%M:%S') || {_fraction(x)}"


def null_or(text: str) -> str:
    return f"coalesce({text}, 'null')"


def list_text(x: str, element) -> str:
    """A list as ``[a, b]``; elements rendered by ``element`` (a function of the element name)."""
    return (
        f"CASE WHEN {x} IS NULL THEN NULL ELSE '[' || "
        f"array_to_string(list_transform({x}, lambda e: {null_or(element('e'))}), ', ') || ']' END"
    )


def struct_text(x: str, fields) -> str:
    """A struct as ``{a, b}``; ``fields`` maps each field name to its renderer."""
    parts = " || ', ' || ".join(null_or(render(f"({x}).{name}")) for name, render in fields)
    return f"CASE WHEN {x} IS NULL THEN NULL ELSE '{{' || {parts} || '}}' END"


def fields_text(renders) -> str:
    """Rendered fields joined by ``, ``, NULLs printed as ``null``."""
    return " || ', ' || ".join(null_or(r) for r in renders)
