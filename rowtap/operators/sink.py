"""User-facing API of the logging sink.

:func:`write_log` is the main entry: it validates the options, applies the
changelog mode (dropping ``-U`` unless ``all-changelog-mode``), observes the
four per-kind counters in the JVM and renders each row in the JVM. Lines that go to
files without a rate limit are written by Spark itself, on any file system it can
reach; all others are handed to the ``logger`` data source, whose tasks pace and print
them. A muted sink hands over only each row's kind and a hash of its payload, so that
every row is evaluated and every task logs its mute notice.
"""

from __future__ import annotations

import json
import re
import time
import uuid
from collections.abc import Mapping, Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from rowtap.functions.kinds import COUNTER_NAMES, KIND_COL, SEQ_COL, SUB_SEQ_COL, kind_counters
from rowtap.functions.options import LOG_DIR, LoggerOptions
from rowtap.functions.render import payload_columns, prefix, row_text
from rowtap.operators.changelog import apply_changelog_mode
from rowtap.operators.logger_source import (
    INPUT_OPTION,
    LINE_COL,
    MANIFEST_DIR,
    MANIFEST_OPTION,
    RECORD_COL,
    RENDERED,
    SINK_COL,
    SINKS_OPTION,
    LoggerDataSource,
    SinkSettings,
    is_local,
    list_files,
    read_text,
)
from rowtap.shipping import ship_package

# Schema of one record in a per-task log file.
RECORD_SCHEMA = "line string, kind string, seq bigint, sub_seq int"
# Schema of the manifest of lines that Spark wrote.
MANIFEST_SCHEMA = "name string, committed_at bigint, " + ", ".join(
    f"{c} bigint" for c in (*COUNTER_NAMES, "rows", "printed")
) + ", files array<string>"


def register(spark: SparkSession) -> None:
    """Register the ``logger`` data source with ``spark`` (idempotent)."""
    ship_package(spark)
    spark.dataSource.register(LoggerDataSource)


def create_logger_table(
    spark: SparkSession, name: str, columns_ddl: str, options: Mapping[str, object] | None = None
) -> None:
    """Declare ``name`` as a table that logs what is inserted, replacing an older one.

    ``options`` belong to the table and hold for every ``INSERT INTO <name>``; a statement
    may override them by ``WITH (...)``. They are validated here, before any row is written.
    As the engine doesn't hand a table's options to its writer, such a table has a data
    source of its own, which lasts as long as the session: declare the table in each.
    """
    register(spark)
    source, own = "logger", _merged_options(options, {})
    if own:
        SinkSettings.from_json(own)
        source = "logger_" + re.sub(r"\W", "_", name).lower()
        members = {"name": classmethod(lambda cls: source), "table_options": {k.strip().lower(): v for k, v in own.items()}}
        spark.dataSource.register(type("DeclaredTable", (LoggerDataSource,), members))
    if spark.catalog.tableExists(name):
        about = {r[0]: r[1] for r in spark.sql(f"DESCRIBE TABLE EXTENDED {name}").collect()}
        # A table of a Python data source has the source's name and no provider.
        if not str(about.get("Provider", about.get("Name"))).startswith("logger"):
            raise ValueError(f"{name} exists and isn't a logger table")
        spark.sql(f"DROP TABLE {name}")
    spark.sql(f"CREATE TABLE {name} ({columns_ddl}) USING {source}")


def _record(df_cols: Sequence[str], line: Column, extra: Sequence[str] = ()) -> Column:
    """The JSON record of one line, built in the JVM; ``extra`` columns ride along."""
    fields = [line.alias("line")]
    fields.append((F.col(KIND_COL) if KIND_COL in df_cols else F.lit("+I")).alias("kind"))
    fields.append((F.col(SEQ_COL) if SEQ_COL in df_cols else F.lit(None).cast("bigint")).alias("seq"))
    fields.append(
        (F.col(SUB_SEQ_COL) if SUB_SEQ_COL in df_cols else F.lit(None).cast("int")).alias("sub_seq")
    )
    fields += [F.col(f"`{c}`").alias(c) for c in extra]
    return F.to_json(F.struct(*fields))


def _merged_options(options: Mapping[str, object] | None, kwargs: dict) -> dict[str, str]:
    raw: dict[str, str] = {}
    for k, v in list((options or {}).items()) + [(k.replace("_", "-"), v) for k, v in kwargs.items()]:
        raw[k] = str(v).lower() if isinstance(v, bool) else (None if v is None else str(v))
    return raw


def write_log(
    df: DataFrame,
    log_dir: str | None = None,
    options: Mapping[str, object] | None = None,
    fields: Sequence[str] | None = None,
    record_fields: Sequence[str] = (),
    manifest: str | None = None,
    **kwargs,
) -> dict[str, int]:
    """Write changelog ``df`` through the sink; return its counters.

    ``options`` are the sink's string options (``print-identifier``,
    ``all-changelog-mode``, ``records-per-second``, ``mute-output``); keyword
    arguments with underscores work too. They are validated before any row is
    written. With ``log_dir`` each task writes its lines as JSON records to a
    file there (read them with :func:`read_log`); without it lines go to the
    executors' stderr. ``fields`` selects and orders the printed payload
    columns (default: all but ``_row_kind``, ``_seq`` and ``_sub_seq``).
    ``record_fields`` are columns stored with each record in the log files but
    not printed. ``manifest`` names the commit manifest; a streaming job names it
    by batch id, so a replayed micro-batch replaces its own output.

    The result holds the four counters (``numberOfInsertRecords`` ...), ``rows``
    delivered (rows of unknown kind included) and ``printed``.
    """
    raw = _merged_options(options, kwargs)
    if log_dir is None:
        log_dir = raw.get(LOG_DIR)
    raw.pop(LOG_DIR, None)
    opts = LoggerOptions.parse(raw)
    spark = df.sparkSession

    delivered = apply_changelog_mode(df, opts.all_changelog_mode)
    kind = F.col(KIND_COL) if KIND_COL in delivered.columns else F.lit("+I")
    obs = Observation(f"logger-{uuid.uuid4().hex}")
    delivered = delivered.observe(obs, *kind_counters(kind), F.count(F.lit(1)).alias("rows"))

    register(spark)
    frame = _sink_frame(delivered, opts, log_dir, fields, record_fields=record_fields)
    # Without pacing and notices nothing is left to do per task but to write.
    plain = log_dir and not opts.mute_output and not opts.rate_limited
    if plain:
        lines = f"{log_dir.rstrip('/')}/lines-{uuid.uuid4().hex}"
        frame.select(RECORD_COL).write.text(lines)
    else:
        writer = frame.write.format("logger").mode("append").options(**opts.to_options()).option(INPUT_OPTION, RENDERED)
        if log_dir:
            writer = writer.option(LOG_DIR, log_dir)
        if manifest:
            writer = writer.option(MANIFEST_OPTION, manifest)
        writer.save()
    got = obs.get
    result = {name: int(got.get(name) or 0) for name in COUNTER_NAMES}
    result["rows"] = int(got.get("rows") or 0)
    result["printed"] = 0 if opts.mute_output else result["rows"]
    if plain:
        commit = (manifest or f"job-{uuid.uuid4().hex}", time.time_ns() // 1000, *result.values(), [lines])
        spark.createDataFrame([commit], MANIFEST_SCHEMA).coalesce(1).write.mode("append").json(f"{log_dir.rstrip('/')}/{MANIFEST_DIR}")
    return result


def _sink_frame(
    delivered: DataFrame,
    opts: LoggerOptions,
    log_dir: str | None,
    fields: Sequence[str] | None,
    identifier: Column | None = None,
    extra: Sequence[str] = (),
    record_fields: Sequence[str] = (),
) -> DataFrame:
    """The columns the writer needs: kind, and the line or its JSON record."""
    cols = delivered.columns
    keep: list[Column] = [F.col(c) for c in extra]
    if KIND_COL in cols:
        keep.append(F.col(KIND_COL))
    if opts.mute_output:
        # Muted: send only the kind, but keep the payload evaluated. Maps have no hash, their text has.
        plain = lambda c: F.col(f"`{c}`").cast("string") if "map<" in delivered.schema[c].dataType.simpleString() else F.col(f"`{c}`")
        digest = F.xxhash64(*[plain(c) for c in payload_columns(delivered)] or [F.lit(0)])
        return delivered.select(*keep, digest.alias("_digest"))
    printed = fields if fields is not None else [c for c in payload_columns(delivered) if c not in record_fields]
    line = prefix(identifier if identifier is not None else opts.print_identifier, row_text(delivered, printed))
    if log_dir:
        return delivered.select(*keep, _record(cols, line, record_fields).alias(RECORD_COL))
    return delivered.select(*keep, line.alias(LINE_COL))


def write_log_multi(
    df: DataFrame,
    sinks: Mapping[str, SinkSettings],
    sink_col: str = SINK_COL,
    identifier_col: str = "_identifier",
    all_mode_col: str = "_all_mode",
    muted_col: str = "_muted",
    fields: Sequence[str] | None = None,
) -> None:
    """Run several sinks over one changelog in one distributed write.

    Each row of ``df`` names its sink in ``sink_col`` and carries that sink's
    identifier, mode and mute flag, typically from a join with a small table of
    sink settings. Rows a sink's mode leaves out are dropped in the JVM; every
    task then paces, counts and prints each sink's rows with that sink's
    settings, into the sink's own log folder. Read each sink's counters and lines
    with :func:`read_counters` and :func:`read_log` on its folder.
    """
    spark = df.sparkSession
    register(spark)
    kind = F.col(KIND_COL)
    delivered = df.where(F.col(all_mode_col) | ~kind.eqNullSafe(F.lit("-U")))
    cols = delivered.columns
    payload = [c for c in payload_columns(delivered) if c not in (sink_col, identifier_col, all_mode_col, muted_col)]
    use = list(fields) if fields is not None else payload
    line = prefix(F.col(identifier_col), row_text(delivered, use))
    record = F.when(~F.col(muted_col), _record(cols, line))
    frame = delivered.select(F.col(sink_col).cast("string").alias(SINK_COL), kind, record.alias(RECORD_COL))
    (
        frame.write.format("logger")
        .mode("append")
        .option(INPUT_OPTION, RENDERED)
        .option(SINKS_OPTION, json.dumps({k: s.to_json() for k, s in sinks.items()}))
        .save()
    )


def write_routed(frame: DataFrame, sinks: Mapping[str, SinkSettings], manifest: str | None = None) -> None:
    """Write pre-rendered records to several sinks in one job.

    ``frame`` holds ``_sink`` (a key of ``sinks``), ``_row_kind`` and ``_record``
    (the JSON record to store). Each task paces, counts and writes every sink's
    rows with that sink's settings into its folder; read them back with
    :func:`read_log` and :func:`read_counters` per folder.
    """
    register(frame.sparkSession)
    writer = (
        frame.select(SINK_COL, KIND_COL, RECORD_COL)
        .write.format("logger")
        .mode("append")
        .option(INPUT_OPTION, RENDERED)
        .option(SINKS_OPTION, json.dumps({k: s.to_json() for k, s in sinks.items()}))
    )
    if manifest:
        writer = writer.option(MANIFEST_OPTION, manifest)
    writer.save()


def _manifest_texts(folder: str) -> list[str]:
    """The manifests in ``folder``, read by Spark unless it is local; none if it is missing."""
    if is_local(folder):
        return [text for p in list_files(folder, ".json") for text in read_text(p).splitlines()]
    try:
        return [r.value for r in SparkSession.active().read.text(folder, pathGlobFilter="*.json").collect()]
    except AnalysisException as e:
        if e.getCondition() != "PATH_NOT_FOUND":
            raise
        return []


def _manifests(log_dir: str) -> list[dict]:
    """What was committed to ``log_dir``; of commits with the same name, the last one."""
    found = [json.loads(text) for text in _manifest_texts(f"{log_dir.rstrip('/')}/{MANIFEST_DIR}")]
    return list({m["name"]: m for m in sorted(found, key=lambda m: m["committed_at"])}.values())


def log_files(log_dir: str, manifest: str | None = None) -> list[str]:
    """Files and folders committed to ``log_dir``, from its manifests (or from the one named ``manifest``)."""
    return sorted({f for m in _manifests(log_dir) if manifest in (None, m["name"]) for f in m.get("files", [])})


def read_log(spark: SparkSession, log_dir: str, extra_schema: str | None = None) -> DataFrame:
    """The records committed to ``log_dir``: ``line, kind, seq, sub_seq`` (+ ``extra_schema``).

    Only files listed by a commit manifest are read, so output of failed or
    speculative task attempts, and of micro-batches replayed later, is left out.
    """
    schema = RECORD_SCHEMA + (f", {extra_schema}" if extra_schema else "")
    files = log_files(log_dir)
    if not files:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).option("mode", "FAILFAST").json(files)


def read_counters(log_dir: str) -> dict[str, int | None]:
    """Counters summed over every job or micro-batch committed to ``log_dir``; None if some are unknown."""
    totals = dict.fromkeys(COUNTER_NAMES, 0)
    totals.update(rows=0, printed=0, commits=0)
    for m in _manifests(log_dir):
        for k in COUNTER_NAMES + ("rows", "printed"):
            count = m.get(k, 0)
            totals[k] = None if count is None or totals[k] is None else totals[k] + int(count)
        totals["commits"] += 1
    return totals
