"""The feed's before-image check on a stream, with each order row's last change as state.

An update or delete carries the row's image before the change; it should equal
the image the row's previous change left behind. A mismatch means a change
was lost, reordered or altered between the source and the feed.

Each row's valid changes of a micro-batch are walked in change_id order, and the state
keeps the row's last change: its id and the image it left, none after a delete. Every update
or delete with a before image whose previous change left the row live is compared with it.
Rows are dealt to groups by their hash, as :mod:`rowtap.streaming.keyed_state` explains.

Only whether two images are equal matters, so Python and the state get the SHA-256 digest of an
image's exact text instead of the image. The text tells apart what the batch check's typed,
NULL-safe equality does, so both agree exactly when changes arrive in change_id order.

A change at or below the row's last applied change_id is a redelivered copy
(or arrived after a later change of its row) and is skipped, so copies are
counted once without keeping every change_id seen. State holds one small
record per row ever changed. A group's changes of one micro-batch are gathered
first; the source's ``maxFilesPerTrigger`` bounds that.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming.state import GroupStateTimeout

from rowtap.functions.text import STATE_JSON
from rowtap.functions.kinds import DELETE, UPDATE_AFTER
from rowtap.sources.change_feed import FEED_KIND, is_valid, with_kind
from rowtap.streaming.keyed_state import key_bucket

_STATE_SCHEMA = T.StructType(
    [
        T.StructField("keys", T.ArrayType(T.StringType()), True),
        T.StructField("change_ids", T.ArrayType(T.LongType()), True),
        T.StructField("images", T.ArrayType(T.BinaryType()), True),
    ]
)
_OUT_SCHEMA = T.StructType(
    [
        T.StructField("change_id", T.LongType(), False),
        T.StructField("row_key", T.StringType(), True),
        T.StructField("prev_change_id", T.LongType(), False),
    ]
)


def _walk(bucket, chunks, state):
    import pandas as pd

    rows = pd.concat(list(chunks), ignore_index=True)
    if len(rows) > 1:
        rows = rows.sort_values("change_id", kind="stable")
    last = {key: (cid, image and bytes(image)) for key, cid, image in zip(*state.get)} if state.exists else {}
    gaps = []
    for key, cid, before, after in zip(*[rows[c].tolist() for c in ("_key", "change_id", "_before", "_after")]):
        last_id, image = last.get(key, (None, None))
        if last_id is not None and cid <= last_id:
            continue
        if before is not None and image is not None and before != image:
            gaps.append((cid, key, last_id))
        last[key] = cid, after
    state.update((list(last), [cid for cid, _ in last.values()], [image for _, image in last.values()]))
    if gaps:
        yield pd.DataFrame(gaps, columns=["change_id", "row_key", "prev_change_id"])


def before_image_gaps_stream(stream: DataFrame) -> DataFrame:
    """Updates and deletes of a feed stream whose before image differs from the row's previous after image.

    Output, in append mode: ``change_id, row_key, prev_change_id``.
    """
    kind = F.col(FEED_KIND)
    digest = lambda image, when: F.when(when, F.unhex(F.sha2(F.to_json(F.col(image), STATE_JSON), 256)))
    prepared = with_kind(stream).where(is_valid()).select(
        "change_id",
        key_bucket(["row_key"]).alias("_bucket"),
        F.col("row_key").cast("string").alias("_key"),
        digest("before", kind.isin(UPDATE_AFTER, DELETE)).alias("_before"),
        digest("after", kind != DELETE).alias("_after"),
    )
    gaps = prepared.groupBy("_bucket").applyInPandasWithState(
        _walk, _OUT_SCHEMA, _STATE_SCHEMA, "append", GroupStateTimeout.NoTimeout
    )
    return gaps.select("change_id", F.col("row_key").cast("bigint").alias("row_key"), "prev_change_id")
