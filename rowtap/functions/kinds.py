"""Row kinds of a changelog DataFrame and expressions that map codes to them.

A changelog DataFrame carries its payload columns plus ``_row_kind``. It may also
carry ``_seq`` (position in the source) and ``_sub_seq`` (0 for a before-image,
1 otherwise), because DataFrames have no row order. These columns are never
printed as payload. A frame without ``_row_kind`` is all inserts.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from rowtap.functions.text import trim_ws

# The four row kinds, as printed in a log line.
INSERT = "+I"
UPDATE_BEFORE = "-U"
UPDATE_AFTER = "+U"
DELETE = "-D"
KINDS = (INSERT, UPDATE_BEFORE, UPDATE_AFTER, DELETE)

KIND_COL = "_row_kind"
SEQ_COL = "_seq"
SUB_SEQ_COL = "_sub_seq"
META_COLS = (KIND_COL, SEQ_COL, SUB_SEQ_COL)

# Counter names the sink reports, one per kind, in the order of KINDS.
COUNTER_NAMES = (
    "numberOfInsertRecords",
    "numberOfUpdateBeforeRecords",
    "numberOfUpdateAfterRecords",
    "numberOfDeleteRecords",
)

# Short counter names used in reports: inserts, update_befores, update_afters, deletes.
SHORT_COUNTER_NAMES = ("inserts", "update_befores", "update_afters", "deletes")

# Change-data-capture operation codes: create, snapshot read, update, delete.
CDC_OP_KINDS = {"c": INSERT, "r": INSERT, "u": UPDATE_AFTER, "d": DELETE}


def map_codes(code: Column, mapping: dict[str, str], normalize: bool = True) -> Column:
    """Map an operation code column to a row kind; unmapped codes give NULL.

    With ``normalize`` the code is trimmed of white space and lower-cased first,
    so ``' U'`` and ``'u'`` are the same code.
    """
    key = F.lower(trim_ws(code)) if normalize else code
    expr = None
    for value, kind in mapping.items():
        cond = key == F.lit(value)
        expr = F.when(cond, F.lit(kind)) if expr is None else expr.when(cond, F.lit(kind))
    return expr.otherwise(F.lit(None).cast("string"))


def cdc_kind(op: Column) -> Column:
    """Row kind of a raw change-data-capture op code (c, r, u, d), else NULL."""
    return map_codes(op, CDC_OP_KINDS, normalize=True)


def kind_counters(kind: Column, names=COUNTER_NAMES) -> list[Column]:
    """Four aggregate columns counting rows of each kind. NULL kinds count nowhere.

    ``count_if`` returns 0, not NULL, on empty input.
    """
    return [F.count_if(kind == F.lit(k)).alias(n) for k, n in zip(KINDS, names)]
