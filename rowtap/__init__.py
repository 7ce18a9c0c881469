"""rowtap: see what a batch or streaming Spark query emits, as a changelog.

A DataFrame is treated as a changelog of inserts (``+I``), update
before-images (``-U``), update after-images (``+U``) and deletes (``-D``).
The library derives such changelogs from keyed or change-data-capture data,
renders each change as one labelled text line, and writes the lines through
the ``logger`` sink into executor logs or per-task log files, with per-kind
counters, optional before-images, per-instance rate limiting and a muted mode
for load tests.
"""

from rowtap.functions.kinds import DELETE, INSERT, KINDS, UPDATE_AFTER, UPDATE_BEFORE
from rowtap.functions.options import LoggerOptions, OptionError
from rowtap.functions.render import render_lines, row_text
from rowtap.operators.changelog import (
    apply_changelog_mode,
    as_changelog,
    count_by_kind,
    keyed_changelog,
)
from rowtap.operators.sink import read_counters, read_log, register, write_log
from rowtap.streaming.sink_stream import write_log_stream

__all__ = [
    "DELETE",
    "INSERT",
    "KINDS",
    "UPDATE_AFTER",
    "UPDATE_BEFORE",
    "LoggerOptions",
    "OptionError",
    "apply_changelog_mode",
    "as_changelog",
    "count_by_kind",
    "keyed_changelog",
    "read_counters",
    "read_log",
    "register",
    "render_lines",
    "row_text",
    "write_log",
    "write_log_stream",
]
