"""Python twin of :mod:`rowtap.functions.render`, for rows handed to the sink raw.

SQL ``INSERT INTO`` statements and direct ``format("logger")`` writes give the
sink its input columns unrendered, so its writer renders them itself. The text
must equal what the JVM expressions produce; tests compare the two renderers.
"""

from __future__ import annotations

import datetime as dt
import decimal
import math

from pyspark.sql import types as T

NULL_TEXT = "null"


def _digits(x: float, bits: int) -> tuple[str, int]:
    """The significant digits that the JVM (before version 19) prints for ``x`` > 0, and the exponent of the first.

    Digits are added until what is left is less than half the distance to the next number
    of ``bits`` bits, which at times takes one more digit than would do.
    """
    n, d = x.as_integer_ratio()
    top = math.frexp(x)[1] - 1
    if d == 1 and top < 63:
        # Whole numbers lose the digits that their missing low bits can't tell.
        lost = len(str(1 << top - bits - 1)) - 1 if top > bits else 0
        text = str((n + 10**lost // 2) // 10**lost)
        return text.rstrip("0"), len(text) - 1 + lost
    smallest = -1022 if bits == 53 else -126
    half = max(top, smallest) - bits - (n & (n - 1) == 0)
    shift = max(d.bit_length() - 1, -half, 0)
    rest, unit, half = n * (1 << shift) // d, 1 << shift, 1 << shift + half
    exponent = math.floor(math.log10(x)) + 1
    scale = 10 ** abs(exponent)
    rest, unit, half = (rest, unit * scale, half) if exponent > 0 else (rest * scale, unit, half * scale)
    digits: list[int] = []
    near = over = False
    # With an exponent, at least two digits are printed.
    while not (near or over) or len(digits) < (1 if 1e-3 <= x < 1e7 else 2):
        digit, rest = divmod(rest, unit)
        near, over = rest < half, rest + half > unit
        if digits or digit or over:
            digits.append(digit)
        else:
            exponent -= 1
        rest, half = 10 * rest, 10 * half
    up = over and (not near or 2 * rest > 10 * unit or (2 * rest == 10 * unit and digits[-1] % 2 == 1))
    text = str(int("".join(map(str, digits))) + up).rjust(len(digits), "0")
    return text.rstrip("0") or "0", exponent + len(text) - len(digits)


def java_float_text(x: float, single: bool = False) -> str:
    """Text of a float or double as the JVM's string cast prints it."""
    if math.isnan(x):
        return "NaN"
    if math.isinf(x):
        return "Infinity" if x > 0 else "-Infinity"
    sign = "-" if math.copysign(1.0, x) < 0 else ""
    if x == 0.0:
        return f"{sign}0.0"
    digits, exponent = _digits(abs(float(x)), 24 if single else 53)
    if not 1e-3 <= abs(x) < 1e7:
        return f"{sign}{digits[0]}.{digits[1:] or '0'}E{exponent}"
    if exponent < 0:
        return f"{sign}0.{'0' * (-exponent - 1)}{digits}"
    whole = digits[: exponent + 1].ljust(exponent + 1, "0")
    return f"{sign}{whole}.{digits[exponent + 1 :] or '0'}"


def _timestamp_text(v: dt.datetime) -> str:
    if v.tzinfo is not None:
        v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
    base = v.strftime("%Y-%m-%d %H:%M:%S")
    if v.microsecond:
        base += "." + f"{v.microsecond:06d}".rstrip("0")
    return base


def _day_time_text(v: dt.timedelta) -> str:
    """A DAY TO SECOND interval as the JVM prints it: INTERVAL '[-]d hh:mm:ss[.f]' DAY TO SECOND."""
    micros = (v.days * 86_400 + v.seconds) * 1_000_000 + v.microseconds
    sign = "-" if micros < 0 else ""
    micros = abs(micros)
    secs, frac = divmod(micros, 1_000_000)
    days, rest = divmod(secs, 86_400)
    hours, rest = divmod(rest, 3_600)
    minutes, seconds = divmod(rest, 60)
    text = f"{sign}{days} {hours:02d}:{minutes:02d}:{seconds:02d}"
    if frac:
        text += "." + f"{frac:06d}".rstrip("0")
    return f"INTERVAL '{text}' DAY TO SECOND"


def value_text(v, dtype: T.DataType) -> str:
    """Text of one Python value of Spark type ``dtype``; None prints ``null``."""
    if v is None:
        return NULL_TEXT
    if isinstance(dtype, T.StringType):
        return v
    if isinstance(dtype, T.BooleanType):
        return "true" if v else "false"
    if isinstance(dtype, (T.ByteType, T.ShortType, T.IntegerType, T.LongType)):
        return str(int(v))
    if isinstance(dtype, T.FloatType):
        return java_float_text(float(v), single=True)
    if isinstance(dtype, T.DoubleType):
        return java_float_text(float(v))
    if isinstance(dtype, T.DecimalType):
        return format(decimal.Decimal(v), "f")
    if isinstance(dtype, (T.TimestampType, T.TimestampNTZType)):
        return _timestamp_text(v)
    if isinstance(dtype, T.DateType):
        return v.isoformat()
    if isinstance(dtype, T.BinaryType):
        return bytes(v).hex().upper()
    if isinstance(dtype, T.DayTimeIntervalType) and (dtype.startField, dtype.endField) == (0, 3):
        return _day_time_text(v)
    if isinstance(dtype, T.ArrayType):
        return "[" + ", ".join(value_text(e, dtype.elementType) for e in v) + "]"
    if isinstance(dtype, T.MapType):
        items = v.items() if isinstance(v, dict) else v
        return "{" + ", ".join(
            f"{value_text(k, dtype.keyType)} -> {value_text(x, dtype.valueType)}" for k, x in items
        ) + "}"
    if isinstance(dtype, T.StructType):
        if isinstance(v, dict):
            vals = [v.get(f.name) for f in dtype.fields]
        else:
            vals = list(v)
        return "{" + ", ".join(value_text(x, f.dataType) for x, f in zip(vals, dtype.fields)) + "}"
    return str(v)


def row_text(kind: str | None, values, types) -> str:
    """``<kind>[<field>, ...]``; a None kind prints ``null``."""
    body = ", ".join(value_text(v, t) for v, t in zip(values, types))
    return f"{kind if kind is not None else NULL_TEXT}[{body}]"
