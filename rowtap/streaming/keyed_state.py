"""The keyed changelog on a stream, keeping each key's last row as state.

The rows of a micro-batch are walked in arrival order and give ``+I`` / ``-U`` ``+U`` /
``-D`` exactly as the batch :func:`rowtap.operators.changelog.keyed_changelog` does,
carrying the last row of a live key to the next micro-batch. A delete removes the key
from the state, so state grows with live keys only.

Handing a group over to Python takes far longer than walking its few rows. Keys are
therefore dealt to ``BUCKETS`` groups by their hash, and the state of a group holds the
last row of each of its live keys. However many keys there are, a micro-batch has no more
groups than that.

The payload crosses into Python as one JSON text built in the JVM and is parsed
back in the JVM, so Python never sees (or alters) the payload's types: a NaN
stays NaN, NULL stays NULL, decimals keep their scale. A group's rows of one
micro-batch are gathered and sorted first (they arrive as several unsorted
chunks); the source's ``maxFilesPerTrigger`` bounds a micro-batch and so that
gathering.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming.state import GroupStateTimeout

from rowtap.functions.text import STATE_JSON
from rowtap.functions.kinds import DELETE, INSERT, KIND_COL, SEQ_COL, SUB_SEQ_COL, UPDATE_AFTER, UPDATE_BEFORE

# Groups that the keys of a stream are dealt to. A checkpoint only fits the number it was made with.
BUCKETS = 1024

_STATE_SCHEMA = T.StructType(
    [T.StructField("keys", T.ArrayType(T.StringType()), True), T.StructField("rows", T.ArrayType(T.StringType()), True)]
)
_OUT_SCHEMA = T.StructType(
    [
        T.StructField(KIND_COL, T.StringType(), False),
        T.StructField(SEQ_COL, T.LongType(), False),
        T.StructField(SUB_SEQ_COL, T.IntegerType(), False),
        T.StructField("_rt_payload", T.StringType(), True),
    ]
)


def key_bucket(keys: Sequence[str]) -> Column:
    """The group that a key belongs to."""
    return F.pmod(F.xxhash64(*[F.col(k) for k in keys]), F.lit(BUCKETS))


def _key_text(df: DataFrame, keys: Sequence[str]) -> Column:
    """A key as text, equal for equal keys; -0.0 equals 0.0."""
    number = lambda k: isinstance(df.schema[k].dataType, (T.FloatType, T.DoubleType))
    return F.to_json(F.struct(*[(F.col(k) + F.lit(0) if number(k) else F.col(k)).alias(k) for k in keys]), STATE_JSON)


def _walker(order: Sequence[str], seq_col: str):
    order = list(order)

    def walk(bucket, chunks, state):
        import pandas as pd

        rows = pd.concat(list(chunks), ignore_index=True)
        if len(rows) > 1:
            rows = rows.sort_values(order, ascending=True, na_position="first", kind="stable")
        live = dict(zip(*state.get)) if state.exists else {}
        kinds, seqs, subs, payloads = [], [], [], []

        def emit(kind, seq, sub, payload):
            kinds.append(kind)
            seqs.append(seq)
            subs.append(sub)
            payloads.append(payload)

        for key, seq, cur, delete, emits in zip(
            *[rows[c].tolist() for c in ("_rt_key", seq_col, "_rt_payload", "_rt_del", "_rt_emits")]
        ):
            seq = int(seq)
            prev = live.pop(key, None)
            if emits and not delete:
                if prev is None:
                    emit(INSERT, seq, 1, cur)
                else:
                    emit(UPDATE_BEFORE, seq, 0, prev)
                    emit(UPDATE_AFTER, seq, 1, cur)
                live[key] = cur
            elif emits and prev is not None:
                emit(DELETE, seq, 1, prev)
        if live:
            state.update((list(live), list(live.values())))
        elif state.exists:
            state.remove()
        if kinds:
            yield pd.DataFrame({KIND_COL: kinds, SEQ_COL: seqs, SUB_SEQ_COL: subs, "_rt_payload": payloads})

    return walk


def keyed_changelog_stream(
    stream: DataFrame,
    keys: Sequence[str],
    seq_col: str,
    arrival_order: Sequence[str],
    is_delete=None,
    payload: Sequence[str] | None = None,
    emits=None,
) -> DataFrame:
    """Changelog of a stream of keyed row versions, with per-key state.

    ``arrival_order`` sorts the rows of a key within a micro-batch (NULLs first);
    micro-batches are applied as they arrive. ``is_delete`` and ``emits`` are
    column expressions as in the batch version. Output, in append mode:
    ``_row_kind, _seq, _sub_seq`` and the payload columns.
    """
    cols = list(payload) if payload is not None else list(stream.columns)
    flag = F.coalesce(is_delete, F.lit(False)) if is_delete is not None else F.lit(False)
    loud = F.coalesce(emits, F.lit(False)) if emits is not None else F.lit(True)
    payload_type = T.StructType([T.StructField(c, stream.schema[c].dataType, True) for c in cols])
    needed = list(dict.fromkeys([*arrival_order, seq_col]))
    prepared = stream.select(
        *needed,
        key_bucket(keys).alias("_rt_bucket"),
        _key_text(stream, keys).alias("_rt_key"),
        flag.alias("_rt_del"),
        loud.alias("_rt_emits"),
        F.to_json(F.struct(*[F.col(f"`{c}`") for c in cols]), STATE_JSON).alias("_rt_payload"),
    )
    walked = prepared.groupBy("_rt_bucket").applyInPandasWithState(
        _walker(arrival_order, seq_col), _OUT_SCHEMA, _STATE_SCHEMA, "append", GroupStateTimeout.NoTimeout
    )
    parsed = F.from_json(F.col("_rt_payload"), payload_type, STATE_JSON)
    return walked.select(KIND_COL, SEQ_COL, SUB_SEQ_COL, parsed.alias("_p")).select(
        KIND_COL, SEQ_COL, SUB_SEQ_COL, *[F.col("_p")[c].alias(c) for c in cols]
    )
