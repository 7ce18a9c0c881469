"""The ``logger`` data source: a sink that writes one labelled line per row.

Register it with :func:`rowtap.operators.sink.register`, then write with
``df.write.format("logger").mode("append").options(...).save()``, stream with
``df.writeStream.format("logger")``, or use SQL::

    CREATE TABLE logger (a INT, b STRING) USING logger;
    INSERT INTO logger WITH ('print-identifier' = 'ev') SELECT ...;

Each task is one sink instance. Per row it paces (``records-per-second``),
counts the row's kind, and prints the line unless ``mute-output`` is set. Lines
go to the Python logger ``changelog.sink.LogWriter`` on the executor's stderr, or,
with the ``log-dir`` option, to one JSON-lines file per task attempt in that
shared folder. The rate notice and the mute notice always go to the logger,
once per instance.

When the job commits, the driver writes a manifest listing the committed files
and the summed counters, so readers see exactly the output of successful
tasks, while lines of failed attempts stay in their files like any log output
(delivery is at least once).

Input comes in two shapes. *Raw* input (SQL inserts, direct writes) holds the
payload columns and an optional ``_row_kind``; the writer applies the changelog
mode, counts and renders in Python. *Rendered* input, prepared in the JVM by
:func:`rowtap.operators.sink.write_log`, holds ``_row_kind`` plus ``line`` or the
ready JSON record ``_record``, and optionally ``_sink`` to route rows to several
sinks with their own settings.

With the ``metric-group`` option, ``module:function``, each instance takes its counters
from that function: a mapping of row kinds to numbers, which a metrics library may watch.
An instance that can't get them logs an error, writes its rows all the same, and leaves
the job's counters unknown (NULL).
"""

from __future__ import annotations

import json
import logging
import os
import sys
import time
import uuid
from collections.abc import MutableMapping
from dataclasses import dataclass, field
from importlib import import_module

from pyspark.sql.datasource import (
    DataSource,
    DataSourceArrowWriter,
    DataSourceStreamArrowWriter,
    WriterCommitMessage,
)
from pyspark.sql.types import StructType

from rowtap.functions import pyrender
from rowtap.functions.kinds import COUNTER_NAMES, KIND_COL, KINDS, META_COLS, SEQ_COL, SUB_SEQ_COL, UPDATE_BEFORE
from rowtap.functions.options import LOG_DIR, METRIC_GROUP, LoggerOptions, MUTE_OUTPUT
from rowtap.functions.render import SEPARATOR
from rowtap.operators.pacing import Pacer

LOGGER_NAME = "changelog.sink.LogWriter"

# Notices an instance logs when it starts (rate in records per second).
RATE_NOTICE = "Sink output rate is limited to {} records per second."
METRIC_FAILURE = "Failed to get metric group"
MUTE_NOTICE = "All records would be discarded because `{}` is set.".format(MUTE_OUTPUT)

# Private options set by write_log for input it prepared in the JVM.
INPUT_OPTION = "rowtap.input"
SINKS_OPTION = "rowtap.sinks"
MANIFEST_OPTION = "rowtap.manifest"
RENDERED = "rendered"
SINK_COL = "_sink"
LINE_COL = "line"
RECORD_COL = "_record"
DEFAULT_SINK = ""

MANIFEST_DIR = "_manifest"

# Options Spark itself passes to a writer; they are not sink options.
ENGINE_OPTIONS = ("path", "checkpointlocation")


def sink_logger() -> logging.Logger:
    """The executor-side logger of the sink, writing INFO records to stderr."""
    log = logging.getLogger(LOGGER_NAME)
    if not getattr(log, "_rowtap_ready", False):
        handler = logging.StreamHandler(sys.stderr)
        handler.setFormatter(logging.Formatter("%(asctime)s %(levelname)s %(name)s: %(message)s"))
        log.addHandler(handler)
        log.setLevel(logging.INFO)
        log.propagate = False
        log._rowtap_ready = True
    return log


def _local(path: str) -> str | None:
    """Plain local path of ``path``, or None for a remote URI."""
    if path.startswith("file:"):
        rest = path[len("file:"):]
        while rest.startswith("//"):
            rest = rest[1:]
        return rest
    if "://" in path:
        return None
    return path


def is_local(path: str) -> bool:
    """True unless ``path`` names another file system than the machine's own."""
    return _local(path) is not None


def open_output(path: str):
    """Open ``path`` (local or any URI pyarrow supports) for binary writing."""
    local = _local(path)
    if local is not None:
        os.makedirs(os.path.dirname(local), exist_ok=True)
        return open(local, "wb")
    from pyarrow import fs as pafs

    filesystem, inner = pafs.FileSystem.from_uri(path)
    filesystem.create_dir(inner.rsplit("/", 1)[0], recursive=True)
    return filesystem.open_output_stream(inner)


def list_files(folder: str, suffix: str) -> list[str]:
    """Files below ``folder`` (one level) ending in ``suffix``; empty if it is missing."""
    local = _local(folder)
    if local is not None:
        if not os.path.isdir(local):
            return []
        return sorted(os.path.join(folder, n) for n in os.listdir(local) if n.endswith(suffix))
    from pyarrow import fs as pafs

    filesystem, inner = pafs.FileSystem.from_uri(folder)
    infos = filesystem.get_file_info(pafs.FileSelector(inner, allow_not_found=True))
    scheme = folder.split("://", 1)[0]
    return sorted(f"{scheme}://{i.path}" for i in infos if i.path.endswith(suffix))


def read_text(path: str) -> str:
    local = _local(path)
    if local is not None:
        with open(local, encoding="utf-8") as f:
            return f.read()
    from pyarrow import fs as pafs

    filesystem, inner = pafs.FileSystem.from_uri(path)
    with filesystem.open_input_stream(inner) as f:
        return f.read().decode("utf-8")


@dataclass
class SinkSettings:
    """Settings of one sink a writer serves."""

    options: LoggerOptions
    log_dir: str | None
    metric_group: str | None = None

    def to_json(self) -> dict:
        d = self.options.to_options()
        if self.log_dir:
            d[LOG_DIR] = self.log_dir
        if self.metric_group:
            d[METRIC_GROUP] = self.metric_group
        return d

    @classmethod
    def from_json(cls, d: dict) -> "SinkSettings":
        """Settings from string options; raises on the first problem."""
        own = {str(k).strip().lower(): v for k, v in d.items()}
        return cls(LoggerOptions.parse(d, extra_keys=[LOG_DIR, METRIC_GROUP]), own.get(LOG_DIR), own.get(METRIC_GROUP))


@dataclass
class InstanceReport(WriterCommitMessage):
    """What one task did, per sink: counts by kind, lines printed and its file."""

    sinks: dict = field(default_factory=dict)


def _parse_settings(options: dict) -> tuple[dict[str, SinkSettings], bool]:
    """Validate the options a write received; raise before any row is written."""
    opts = {str(k).lower(): v for k, v in dict(options).items()}
    rendered = opts.pop(INPUT_OPTION, None) == RENDERED
    sinks_json = opts.pop(SINKS_OPTION, None)
    for key in ENGINE_OPTIONS + (MANIFEST_OPTION,):
        opts.pop(key, None)
    if sinks_json:
        raw = json.loads(sinks_json)
        return {k: SinkSettings.from_json(v) for k, v in raw.items()}, rendered
    return {DEFAULT_SINK: SinkSettings.from_json(opts)}, rendered


def new_counters(metric_group: str | None) -> MutableMapping[str, int]:
    """Counters per row kind, all 0: the sink's own, or those of a metric group."""
    if not metric_group:
        return dict.fromkeys(KINDS, 0)
    module, _, function = metric_group.partition(":")
    return getattr(import_module(module), function)()


class _Instance:
    """State of one sink inside one task: pacer, counters, output file."""

    def __init__(self, key: str, settings: SinkSettings, file_name: str):
        self.key = key
        self.settings = settings
        log = sink_logger()
        try:
            self.counts = new_counters(settings.metric_group)
        except Exception:
            log.exception("%s %s", METRIC_FAILURE, settings.metric_group)
            self.counts = None
        self.rows = 0
        self.printed = 0
        self.pacer = Pacer(settings.options.records_per_second) if settings.options.rate_limited else None
        self.file_name = file_name
        self.path = None
        self.out = None
        if self.pacer is not None:
            log.info(RATE_NOTICE.format(settings.options.records_per_second))
        if settings.options.mute_output:
            log.info(MUTE_NOTICE)

    def emit(self, kinds, lines, records) -> None:
        """Pace, count and print one slice of rows, in that order.

        ``kinds`` is an Arrow array or a list; ``records`` newline-terminated
        bytes of JSON records, or a list of records; ``lines`` a list of lines.
        """
        n = len(kinds)
        if self.pacer is not None:
            self.pacer.acquire(n)
        self._count(kinds)
        self.rows += n
        if self.settings.options.mute_output:
            return
        if self.settings.log_dir:
            if self.out is None:
                self.path = f"{self.settings.log_dir.rstrip('/')}/{self.file_name}"
                self.out = open_output(self.path)
            if isinstance(records, (bytes, bytearray, memoryview)):
                self.out.write(records)
            else:
                self.out.write(("\n".join(records) + "\n").encode("utf-8"))
        else:
            log = sink_logger()
            for line in lines:
                log.info(line)
        self.printed += n

    def _count(self, kinds) -> None:
        if self.counts is None:
            return
        if isinstance(kinds, list):
            for k in kinds:
                if k in KINDS:
                    self.counts[k] += 1
            return
        import pyarrow.compute as pc

        vc = pc.value_counts(kinds)
        for k, c in zip(vc.field("values").to_pylist(), vc.field("counts").to_pylist()):
            if k in KINDS:
                self.counts[k] += c

    def close(self) -> dict:
        if self.pacer is not None:
            self.pacer.finish()
        if self.out is not None:
            self.out.close()
        return {
            "counts": None if self.counts is None else {k: self.counts[k] for k in KINDS},
            "rows": self.rows,
            "printed": self.printed,
            "files": [self.path] if self.path else [],
        }


def _joined_lines(texts) -> bytes:
    """The non-null texts of an Arrow string array, each followed by a newline, as bytes.

    Appends the newline with one vectorized kernel and takes the result's data
    buffer, so no Python object is made per row.
    """
    import pyarrow as pa
    import pyarrow.compute as pc

    if texts.null_count:
        texts = texts.filter(pc.is_valid(texts))
    if len(texts) == 0:
        return b""
    texts = texts.cast(pa.large_string())
    ended = pc.binary_join_element_wise(
        texts, pa.scalar("", pa.large_string()), pa.scalar("\n", pa.large_string())
    )
    if isinstance(ended, pa.ChunkedArray):
        ended = ended.combine_chunks()
    offsets = ended.buffers()[1]
    data = ended.buffers()[2]
    import numpy as np

    offs = np.frombuffer(offsets, dtype=np.int64, count=len(ended) + 1, offset=ended.offset * 8)
    return data.to_pybytes()[offs[0]:offs[-1]]


def _task_file_name(job_id: str) -> str:
    from pyspark import TaskContext

    ctx = TaskContext.get()
    if ctx is None:
        return f"part-{uuid.uuid4().hex}-{job_id}.jsonl"
    return (
        f"part-{ctx.partitionId():05d}-stage{ctx.stageId()}-task{ctx.taskAttemptId()}"
        f"-attempt{ctx.attemptNumber()}-{job_id}.jsonl"
    )


class _LogWriterBase:
    def __init__(self, schema: StructType, options: dict):
        self.schema = schema
        self.sinks, self.rendered = _parse_settings(options)
        self.manifest = {str(k).lower(): v for k, v in dict(options).items()}.get(MANIFEST_OPTION)
        self.job_id = uuid.uuid4().hex
        names = schema.fieldNames()
        if self.rendered:
            self.payload = []
        else:
            self.payload = [f for f in schema.fields if f.name not in META_COLS and f.name != SINK_COL]
        self.has_kind = KIND_COL in names
        self.has_sink = SINK_COL in names

    # -- executor side -------------------------------------------------
    def _raw_slice(self, batch, settings: SinkSettings, rows: list[int]):
        """Filter, render and encode raw rows of one batch for one sink."""
        cols = {name: batch.column(name).to_pylist() for name in batch.schema.names}
        kinds_all = cols[KIND_COL] if self.has_kind else ["+I"] * batch.num_rows
        keep = [
            i for i in rows
            if settings.options.all_changelog_mode or kinds_all[i] != UPDATE_BEFORE
        ]
        kinds = [kinds_all[i] for i in keep]
        if settings.options.mute_output:
            return kinds, None, None
        types = [f.dataType for f in self.payload]
        ident = settings.options.print_identifier
        lines = [
            ident + SEPARATOR + pyrender.row_text(
                kinds_all[i], [cols[f.name][i] for f in self.payload], types
            )
            for i in keep
        ]
        records = None
        if settings.log_dir:
            seqs = cols.get(SEQ_COL)
            subs = cols.get(SUB_SEQ_COL)
            records = [
                json.dumps(
                    {
                        "line": line,
                        "kind": kinds_all[i],
                        "seq": seqs[i] if seqs else None,
                        "sub_seq": subs[i] if subs else None,
                    },
                    ensure_ascii=False,
                )
                for line, i in zip(lines, keep)
            ]
        return kinds, lines, records

    def _write(self, iterator) -> InstanceReport:
        import pyarrow.compute as pc

        file_name = _task_file_name(self.job_id)
        instances = {k: _Instance(k, s, file_name) for k, s in self.sinks.items()}
        for batch in iterator:
            if batch.num_rows == 0:
                continue
            if self.has_sink:
                sink_col = batch.column(SINK_COL)
                groups = [(k, pc.equal(sink_col, k)) for k in instances]
            else:
                groups = [(next(iter(instances)), None)]
            pending = []
            for key, mask in groups:
                part = batch if mask is None else batch.filter(mask)
                if part.num_rows == 0:
                    continue
                inst = instances[key]
                step = inst.pacer.slice_size() if inst.pacer is not None else part.num_rows
                pending.append([inst, part, 0, step])
            # Emit slices across sinks in the order they fall due, so sinks paced
            # in the same task wait in parallel, not one after another.
            while pending:
                entry = min(pending, key=lambda e: e[0].pacer.next_due() if e[0].pacer is not None else float("-inf"))
                inst, part, start, step = entry
                piece = part.slice(start, step)
                self._emit_piece(inst, piece)
                entry[2] = start + step
                if entry[2] >= part.num_rows:
                    pending.remove(entry)
        return InstanceReport({k: inst.close() for k, inst in instances.items()})

    def _emit_piece(self, inst: "_Instance", piece) -> None:
        if self.rendered:
            kinds = piece.column(KIND_COL) if self.has_kind else ["+I"] * piece.num_rows
            lines = records = None
            if not inst.settings.options.mute_output:
                if inst.settings.log_dir:
                    records = _joined_lines(piece.column(RECORD_COL))
                else:
                    lines = piece.column(LINE_COL).to_pylist()
            inst.emit(kinds, lines, records)
        else:
            kinds, lines, records = self._raw_slice(piece, inst.settings, list(range(piece.num_rows)))
            if kinds:
                inst.emit(kinds, lines, records)

    # -- driver side ---------------------------------------------------
    def _commit(self, messages, manifest_name: str) -> None:
        totals: dict[str, dict] = {}
        for m in messages:
            if not isinstance(m, InstanceReport):
                continue
            for key, rep in m.sinks.items():
                t = totals.setdefault(
                    key, {"counts": dict.fromkeys(KINDS, 0), "rows": 0, "printed": 0, "files": [], "instances": 0}
                )
                if rep["counts"] is None or t["counts"] is None:
                    t["counts"] = None
                else:
                    for k, v in rep["counts"].items():
                        t["counts"][k] += v
                t["rows"] += rep["rows"]
                t["printed"] += rep["printed"]
                t["files"].extend(rep["files"])
                t["instances"] += 1
        for key, settings in self.sinks.items():
            t = totals.get(
                key, {"counts": dict.fromkeys(KINDS, 0), "rows": 0, "printed": 0, "files": [], "instances": 0}
            )
            summary = {
                "name": manifest_name,
                "committed_at": time.time_ns() // 1000,
                "job": self.job_id,
                "sink": key,
                "print_identifier": settings.options.print_identifier,
                **{name: t["counts"] and t["counts"][k] for k, name in zip(KINDS, COUNTER_NAMES)},
                "rows": t["rows"],
                "printed": t["printed"],
                "instances": t["instances"],
                "files": t["files"],
            }
            if settings.log_dir:
                path = f"{settings.log_dir.rstrip('/')}/{MANIFEST_DIR}/{manifest_name}.json"
                with open_output(path) as out:
                    out.write(json.dumps(summary, ensure_ascii=False).encode("utf-8"))
            else:
                logging.getLogger(LOGGER_NAME).info("sink %r committed: %s", key, summary)


class LogWriter(_LogWriterBase, DataSourceArrowWriter):
    """Batch writer of the ``logger`` sink."""

    def write(self, iterator) -> InstanceReport:
        return self._write(iterator)

    def commit(self, messages) -> None:
        self._commit(messages, self.manifest or f"job-{self.job_id}")

    def abort(self, messages) -> None:
        logging.getLogger(LOGGER_NAME).warning("logger job %s aborted", self.job_id)


class LogStreamWriter(_LogWriterBase, DataSourceStreamArrowWriter):
    """Streaming writer of the ``logger`` sink (append and complete output modes).

    A micro-batch commits a manifest named by its batch id, so a batch that is
    replayed after a restart replaces its own manifest instead of counting twice.
    """

    def write(self, iterator) -> InstanceReport:
        return self._write(iterator)

    def commit(self, messages, batchId: int) -> None:
        self._commit(messages, f"batch-{batchId:012d}")

    def abort(self, messages, batchId: int) -> None:
        logging.getLogger(LOGGER_NAME).warning("logger batch %s aborted", batchId)


class LoggerDataSource(DataSource):
    """Write-only data source named ``logger``; a declared table has a subclass that holds its options."""

    table_options: dict[str, str] = {}

    @classmethod
    def name(cls) -> str:
        return "logger"

    def writer(self, schema: StructType, overwrite: bool) -> LogWriter:
        return LogWriter(schema, self._all_options())

    def streamWriter(self, schema: StructType, overwrite: bool) -> LogStreamWriter:
        return LogStreamWriter(schema, self._all_options())

    def _all_options(self) -> dict:
        """The table's options, and those of the write, which come first."""
        return {**self.table_options, **{str(k).lower(): v for k, v in dict(self.options).items()}}
