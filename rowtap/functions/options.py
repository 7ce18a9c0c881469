"""The sink's four options: parsing, validation and defaults.

==================== ======= ======= ==============================================
key                  type    default meaning
==================== ======= ======= ==============================================
print-identifier     string  ""      text put before ``-toString: `` on every line
all-changelog-mode   boolean false   also deliver update before-images (``-U``)
records-per-second   int     -1      rows per second per sink instance; <= 0 is
                                     unlimited
mute-output          boolean false   count (and pace) every row but print none
==================== ======= ======= ==============================================

Keys are trimmed and lower-cased. Options are checked in order and the first
problem is reported: ``unknown_key``, ``duplicate_key`` (a normalized key seen
before), ``null_value``, ``bad_boolean`` or ``bad_int``. Validation happens
before any row is written.

The same rules exist twice: :meth:`LoggerOptions.parse` for one option set on the
driver, and :func:`parse_options_column` as Spark expressions for a column of
option lists, such as a table of declared sinks.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Mapping
from dataclasses import asdict, dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

from rowtap.functions.text import py_trim_ws, trim_ws

PRINT_IDENTIFIER = "print-identifier"
ALL_CHANGELOG_MODE = "all-changelog-mode"
RECORDS_PER_SECOND = "records-per-second"
MUTE_OUTPUT = "mute-output"
KNOWN_KEYS = (PRINT_IDENTIFIER, ALL_CHANGELOG_MODE, RECORDS_PER_SECOND, MUTE_OUTPUT)
BOOLEAN_KEYS = (ALL_CHANGELOG_MODE, MUTE_OUTPUT)

# Extension key: folder for per-task log files in place of the executor log.
LOG_DIR = "log-dir"
# Extension key: what makes the counters of each sink instance, as ``module:function``.
METRIC_GROUP = "metric-group"

INT_MIN, INT_MAX = -(2**31), 2**31 - 1
_INT_TEXT = re.compile(r"[+-]?[0-9]+")


class OptionError(ValueError):
    """Raised for an option set the sink rejects; ``code`` names the first problem."""

    def __init__(self, code: str, key: str | None, value: str | None):
        super().__init__(f"{code}: option {key!r} = {value!r}")
        self.code = code
        self.key = key
        self.value = value


def _check(key: str, value: str | None, seen: set[str], known: Iterable[str]) -> str | None:
    if key not in known:
        return "unknown_key"
    if key in seen:
        return "duplicate_key"
    if value is None:
        return "null_value"
    if key in BOOLEAN_KEYS and py_trim_ws(value).lower() not in ("true", "false"):
        return "bad_boolean"
    if key == RECORDS_PER_SECOND:
        text = py_trim_ws(value)
        if not _INT_TEXT.fullmatch(text) or not (INT_MIN <= int(text) <= INT_MAX):
            return "bad_int"
    return None


@dataclass(frozen=True)
class LoggerOptions:
    """Typed settings of one sink."""

    print_identifier: str = ""
    all_changelog_mode: bool = False
    records_per_second: int = -1
    mute_output: bool = False

    @property
    def rate_limited(self) -> bool:
        """Any rate of 0 or less means unlimited."""
        return self.records_per_second > 0

    @classmethod
    def parse(
        cls,
        options: Mapping[str, str | None] | Iterable[tuple[str, str | None]] | None = None,
        extra_keys: Iterable[str] = (),
    ) -> "LoggerOptions":
        """Validate raw string options, in order, and return typed settings.

        ``extra_keys`` are accepted and ignored (for example ``log-dir``).
        Raises :class:`OptionError` on the first problem.
        """
        pairs = list(options.items()) if isinstance(options, Mapping) else list(options or [])
        extra = {k.lower() for k in extra_keys}
        known = set(KNOWN_KEYS) | extra
        seen: set[str] = set()
        values: dict[str, str] = {}
        for raw_key, value in pairs:
            key = py_trim_ws(raw_key or "").lower() if raw_key is not None else ""
            if key in extra and key not in seen:
                seen.add(key)
                continue
            problem = _check(key, value, seen, known)
            if problem:
                raise OptionError(problem, raw_key, value)
            seen.add(key)
            values[key] = value
        return cls(
            print_identifier=values.get(PRINT_IDENTIFIER, ""),
            all_changelog_mode=py_trim_ws(values.get(ALL_CHANGELOG_MODE, "false")).lower() == "true",
            records_per_second=int(py_trim_ws(values.get(RECORDS_PER_SECOND, "-1"))),
            mute_output=py_trim_ws(values.get(MUTE_OUTPUT, "false")).lower() == "true",
        )

    @classmethod
    def of(cls, **kwargs) -> "LoggerOptions":
        """Settings from keyword arguments named like the fields, or from option keys.

        Values may be typed (``mute_output=True``) or strings (``"true"``).
        """
        raw = {}
        for k, v in kwargs.items():
            key = k.replace("_", "-")
            raw[key] = None if v is None else (str(v).lower() if isinstance(v, bool) else str(v))
        return cls.parse(raw)

    def to_options(self) -> dict[str, str]:
        """The settings as the sink's string options."""
        d = asdict(self)
        return {
            PRINT_IDENTIFIER: d["print_identifier"],
            ALL_CHANGELOG_MODE: str(d["all_changelog_mode"]).lower(),
            RECORDS_PER_SECOND: str(d["records_per_second"]),
            MUTE_OUTPUT: str(d["mute_output"]).lower(),
        }


def parse_options_column(options: Column) -> Column:
    """Parse a column of ``array<struct<key, value>>`` option lists.

    Returns a struct ``valid, error, print_identifier, all_changelog_mode,
    records_per_second, mute_output``; settings are NULL when the list is invalid.
    A NULL list is treated as empty.
    """
    opts = F.coalesce(options, F.array().cast("array<struct<key:string,value:string>>"))
    norm = F.transform(
        opts,
        lambda o: F.struct(F.lower(trim_ws(o["key"])).alias("k"), o["value"].alias("v")),
    )
    keys = F.transform(norm, lambda o: o["k"])
    known = F.array(*[F.lit(k) for k in KNOWN_KEYS])

    def problem(o: Column, i: Column) -> Column:
        k, v = o["k"], o["v"]
        tv = trim_ws(v)
        as_int = tv.try_cast("decimal(38,0)")
        return (
            F.when(~F.array_contains(known, k) | k.isNull(), F.lit("unknown_key"))
            .when(F.array_contains(F.slice(keys, F.lit(1), i), k), F.lit("duplicate_key"))
            .when(v.isNull(), F.lit("null_value"))
            .when(
                k.isin(*BOOLEAN_KEYS) & ~F.lower(tv).isin("true", "false"),
                F.lit("bad_boolean"),
            )
            .when(
                (k == F.lit(RECORDS_PER_SECOND))
                & ~(
                    tv.rlike(r"^[+-]?[0-9]+$")
                    & as_int.isNotNull()
                    & as_int.between(INT_MIN, INT_MAX)
                ),
                F.lit("bad_int"),
            )
        )

    problems = F.filter(F.transform(norm, problem), lambda p: p.isNotNull())
    error = F.get(problems, 0)

    def value_of(key: str) -> Column:
        return F.get(F.transform(F.filter(norm, lambda o: o["k"] == F.lit(key)), lambda o: o["v"]), 0)

    valid = error.isNull()

    def setting(c: Column) -> Column:
        return F.when(valid, c)

    return F.struct(
        valid.alias("valid"),
        error.alias("error"),
        setting(F.coalesce(value_of(PRINT_IDENTIFIER), F.lit(""))).alias("print_identifier"),
        setting(F.coalesce(F.lower(trim_ws(value_of(ALL_CHANGELOG_MODE))) == "true", F.lit(False))).alias(
            "all_changelog_mode"
        ),
        setting(F.coalesce(trim_ws(value_of(RECORDS_PER_SECOND)).try_cast("int"), F.lit(-1))).alias(
            "records_per_second"
        ),
        setting(F.coalesce(F.lower(trim_ws(value_of(MUTE_OUTPUT))) == "true", F.lit(False))).alias(
            "mute_output"
        ),
    )
