"""Declared schemas of the input tables and a reader that enforces them.

Jobs read their inputs with the declared schema instead of inferring it, so a
file with a drifted schema fails at the scan instead of producing silently
different log lines, and streaming reads (which need a schema up front) use
the same definitions as batch reads.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

IMAGE_FIELDS = (
    "status",
    "amount",
    "currency",
    "customer_ref",
    "note",
    "item_skus",
    "updated_at",
)

_IMAGE = (
    "struct<status:string, amount:decimal(18,2), currency:string, customer_ref:string, "
    "note:string, item_skus:array<string>, updated_at:timestamp>"
)

SCHEMAS: dict[str, str] = {
    "change_feed": (
        f"change_id bigint, source_table string, row_key bigint, op string, before {_IMAGE}, "
        f"after {_IMAGE}, committed_at timestamp, captured_at timestamp, tx_id bigint"
    ),
    "row_versions": (
        "version_id bigint, entity_key bigint, valid_from timestamp, is_deleted boolean, "
        "status string, score double, balance decimal(18,2), display_name string, "
        "labels array<string>, geo struct<lat:double, lon:double>, loaded_at timestamp"
    ),
    "log_records": (
        "record_id bigint, logged_at timestamp, app_id string, host string, stage_id int, "
        "task_id int, attempt int, level string, logger_name string, message string"
    ),
    "sink_reports": (
        "report_id bigint, sink_id bigint, run_id bigint, instance int, batch_id bigint, "
        "attempt int, reported_at timestamp, inserts bigint, update_befores bigint, "
        "update_afters bigint, deletes bigint, printed bigint, rate_limit int, busy_ms bigint"
    ),
    "sink_specs": (
        "sink_id bigint, sink_name string, source_table string, "
        "options array<struct<key:string, value:string>>, owner_team string, created_at timestamp"
    ),
    "events": (
        "event_id bigint, ts timestamp_ntz, user_id bigint, event_type string, value double, "
        "props string"
    ),
    "orders": (
        "o_orderkey bigint, o_custkey bigint, o_orderstatus string, o_totalprice double, "
        "o_orderdate timestamp_ntz, o_orderpriority string"
    ),
    "lineitem": (
        "l_orderkey bigint, l_partkey bigint, l_suppkey bigint, l_linenumber int, "
        "l_quantity double, l_extendedprice double, l_discount double, l_tax double, "
        "l_returnflag string, l_linestatus string, l_shipdate timestamp_ntz"
    ),
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "embeddings": "vec_id bigint, embedding array<float>, label int",
}


def table_path(base_dir: str, name: str) -> str:
    """Location of table ``name`` under ``base_dir`` (one Parquet file or folder)."""
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read table ``name`` from ``base_dir`` with its declared schema.

    Tables without a declared schema are read with the schema stored in the files.
    """
    reader = spark.read
    if name in SCHEMAS:
        reader = reader.schema(SCHEMAS[name])
    return reader.parquet(table_path(base_dir, name))
