"""Changelog operators: tag kinds, derive changes from keyed versions, apply modes.

Spark rows carry no row kind, so a changelog DataFrame holds it in the column
``_row_kind`` (see :mod:`rowtap.functions.kinds`).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rowtap.functions.kinds import (
    DELETE,
    INSERT,
    KIND_COL,
    SEQ_COL,
    SUB_SEQ_COL,
    UPDATE_AFTER,
    UPDATE_BEFORE,
    kind_counters,
    map_codes,
)
from rowtap.operators.previous import with_previous


def as_changelog(
    df: DataFrame,
    kind_col: str | None = None,
    mapping: dict[str, str] | None = None,
    normalize: bool = False,
) -> DataFrame:
    """Tag ``df`` as a changelog.

    Without ``kind_col`` every row is an insert. With it, ``mapping`` maps the
    column's codes to kinds (codes it does not know give a NULL kind, which the
    sink prints as ``null`` but counts nowhere). ``normalize`` trims and
    lower-cases codes before mapping.
    """
    if kind_col is None:
        return df.withColumn(KIND_COL, F.lit(INSERT))
    if mapping is None:
        raise ValueError("mapping is required with kind_col")
    return df.withColumn(KIND_COL, map_codes(F.col(kind_col), mapping, normalize))


def apply_changelog_mode(df: DataFrame, all_changelog_mode: bool = False) -> DataFrame:
    """The sink's changelog mode.

    The default (upsert) mode drops update before-images (``-U``) and keeps every
    other row, NULL kinds included; it neither deduplicates nor needs a key. The
    all-changelog mode keeps every row.
    """
    if all_changelog_mode or KIND_COL not in df.columns:
        return df
    return df.where(~F.col(KIND_COL).eqNullSafe(F.lit(UPDATE_BEFORE)))


def count_by_kind(df: DataFrame, names: Sequence[str] | None = None, uncounted: str | None = None) -> DataFrame:
    """One row with the four per-kind counters of ``df`` (zeros on empty input).

    With ``uncounted``, also the number of rows of unknown (NULL) kind.
    """
    kind = F.col(KIND_COL) if KIND_COL in df.columns else F.lit(INSERT)
    aggs = kind_counters(kind, names) if names else kind_counters(kind)
    if uncounted:
        aggs.append(F.count_if(kind.isNull()).alias(uncounted))
    return df.agg(*aggs)


def keyed_changelog(
    df: DataFrame,
    keys: Sequence[str],
    order_by: str,
    is_delete: Column | None = None,
    payload: Sequence[str] | None = None,
    tie_breakers: Sequence[Column] = (),
    emits: Column | None = None,
    rows_per_task: int | None = None,
) -> DataFrame:
    """Turn versions of keyed rows into a changelog.

    Walking each key's rows in ``order_by`` order (then ``tie_breakers``):

    ============ ================ ===========================================
    key is live  incoming row     changes
    ============ ================ ===========================================
    no           not a delete     ``+I`` of the row; the key becomes live
    yes          not a delete     ``-U`` of the previous row, ``+U`` of the row
    yes          delete           ``-D`` of the previous row; no longer live
    no           delete           nothing
    ============ ================ ===========================================

    A key is live exactly when its previous row exists and was neither a delete
    nor a row that ``emits`` marks as silent (silent rows produce nothing), so only
    the previous row is needed: one ``lag`` per key, which
    :func:`rowtap.operators.previous.with_previous` computes without letting a
    hot key stall one task. NULL keys form their own key.

    Output: ``_row_kind, _seq, _sub_seq`` (``_seq`` is the ``order_by`` value of
    the row walked; ``_sub_seq`` is 0 for ``-U``, else 1), then ``payload`` (default:
    all columns). ``-U`` comes directly before its ``+U``.
    """
    cols = list(payload) if payload is not None else list(df.columns)
    flag = F.coalesce(is_delete, F.lit(False)) if is_delete is not None else F.lit(False)
    loud = F.coalesce(emits, F.lit(False)) if emits is not None else F.lit(True)
    base = df.withColumn("_rt_del", flag).withColumn("_rt_emits", loud)
    order = [F.col(order_by)] + list(tie_breakers)
    with_prev = with_previous(
        base, keys, order, order_by, carry=cols + ["_rt_del", "_rt_emits"], rows_per_task=rows_per_task
    )
    prev = F.col("_prev")
    live = prev.isNotNull() & ~prev["_rt_del"] & prev["_rt_emits"]
    delete = F.col("_rt_del")
    seq = F.col(order_by).cast("long")

    def change(kind: str, sub: int, source: str) -> Column:
        values = [
            (prev[c] if source == "prev" else F.col(f"`{c}`")).alias(c) for c in cols
        ]
        return F.struct(
            F.lit(kind).alias(KIND_COL), seq.alias(SEQ_COL), F.lit(sub).alias(SUB_SEQ_COL), *values
        )

    empty = F.filter(F.array(change(INSERT, 1, "cur")), lambda _: F.lit(False))
    changes = (
        F.when(~F.col("_rt_emits"), empty)
        .when(~live & ~delete, F.array(change(INSERT, 1, "cur")))
        .when(live & ~delete, F.array(change(UPDATE_BEFORE, 0, "prev"), change(UPDATE_AFTER, 1, "cur")))
        .when(live & delete, F.array(change(DELETE, 1, "prev")))
        .otherwise(empty)
    )
    return with_prev.select(F.inline(changes))
