"""Write a streaming DataFrame through the logging sink, in any output mode.

Spark's update and complete output modes emit rows without kinds or
before-images, so :func:`write_log_stream` tags them: in update mode each row is
the new value of its group (``+U``), in complete mode each row is part of a
fresh snapshot (``+I``). A stream that already carries ``_row_kind`` (for
example from :func:`rowtap.streaming.keyed_state.keyed_changelog_stream`) keeps
its kinds in append mode. Each micro-batch commits its own manifest, named by
batch id, and publishes the four counters in the query's progress under
``logger``.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from rowtap.functions.kinds import INSERT, KIND_COL, UPDATE_AFTER, kind_counters
from rowtap.functions.options import LoggerOptions
from rowtap.operators.changelog import apply_changelog_mode
from rowtap.operators.sink import _merged_options, write_log

STREAM_METRICS = "logger"


def write_log_stream(
    df: DataFrame,
    checkpoint: str,
    log_dir: str | None = None,
    output_mode: str = "append",
    options: Mapping[str, object] | None = None,
    fields: Sequence[str] | None = None,
    trigger: dict | None = None,
    **kwargs,
) -> StreamingQuery:
    """Start a streaming query that logs ``df`` through the sink; returns the query.

    Options are validated before the query starts. ``trigger`` is passed to
    ``DataStreamWriter.trigger`` (for example ``{"availableNow": True}``).
    """
    raw = _merged_options(options, kwargs)
    raw.pop("log-dir", None)
    opts = LoggerOptions.parse(raw)
    if output_mode not in ("append", "update", "complete"):
        raise ValueError(f"unknown output mode {output_mode!r}")
    if KIND_COL not in df.columns:
        df = df.withColumn(KIND_COL, F.lit(UPDATE_AFTER if output_mode == "update" else INSERT))
    delivered = apply_changelog_mode(df, opts.all_changelog_mode)
    observed = delivered.observe(STREAM_METRICS, *kind_counters(F.col(KIND_COL)))

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        write_log(
            batch,
            log_dir=log_dir,
            options=opts.to_options(),
            fields=fields,
            manifest=f"batch-{batch_id:012d}",
        )

    writer = observed.writeStream.outputMode(output_mode).foreachBatch(write_batch)
    writer = writer.option("checkpointLocation", checkpoint)
    if trigger:
        writer = writer.trigger(**trigger)
    return writer.start()
