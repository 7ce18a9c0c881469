"""DuckDB SQL stating what the shared-table jobs of :mod:`rowtap.plans.shared` return."""

EVENTS_KEYED_CHANGELOG_SQL = """WITH versions AS (
  SELECT event_id, user_id, event_type, value,
         lag(event_type) OVER w AS old_type,
         lag(value) OVER w AS old_value,
         coalesce(lag(event_type) OVER w <> 'error', false) AS live
  FROM events
  WINDOW w AS (PARTITION BY user_id ORDER BY event_id, event_type NULLS FIRST, value NULLS FIRST)
)
SELECT '+I' AS _row_kind, event_id AS _seq, 1 AS _sub_seq, user_id, event_type, value
FROM versions WHERE NOT live AND event_type <> 'error'
UNION ALL
SELECT '-U', event_id, 0, user_id, old_type, old_value
FROM versions WHERE live AND event_type <> 'error'
UNION ALL
SELECT '+U', event_id, 1, user_id, event_type, value
FROM versions WHERE live AND event_type <> 'error'
UNION ALL
SELECT '-D', event_id, 1, user_id, old_type, old_value
FROM versions WHERE live AND event_type = 'error'"""

EVENTS_CHANGELOG_COUNTERS_SQL = f"""WITH changelog AS ({EVENTS_KEYED_CHANGELOG_SQL})
SELECT count(*) FILTER (WHERE _row_kind = '+I') AS numberOfInsertRecords,
       count(*) FILTER (WHERE _row_kind = '-U') AS numberOfUpdateBeforeRecords,
       count(*) FILTER (WHERE _row_kind = '+U') AS numberOfUpdateAfterRecords,
       count(*) FILTER (WHERE _row_kind = '-D') AS numberOfDeleteRecords
FROM changelog"""

EVENTS_CHANGELOG_LINES_SQL = f"""WITH changelog AS ({EVENTS_KEYED_CHANGELOG_SQL})
SELECT 'ev-toString: ' || _row_kind || '[' || concat_ws(', ',
         coalesce(CAST(user_id AS VARCHAR), 'null'),
         coalesce(event_type, 'null'),
         coalesce(CAST(TRY_CAST(value AS DECIMAL(18, 2)) AS VARCHAR), 'null')) || ']' AS line
FROM changelog WHERE _row_kind <> '-U'"""

EVENTS_LIVE_STATE_SQL = f"""WITH changelog AS ({EVENTS_KEYED_CHANGELOG_SQL}),
last AS (SELECT DISTINCT ON (user_id) * FROM changelog WHERE _row_kind <> '-U'
         ORDER BY user_id, _seq DESC, _sub_seq DESC)
SELECT user_id, event_type, value FROM last WHERE _row_kind <> '-D'"""

LOG_PURCHASES_ENTRY_SQL = """SELECT event_id, 'ev-toString: +I[' || concat_ws(', ',
         CAST(event_id AS VARCHAR), coalesce(CAST(user_id AS VARCHAR), 'null'), event_type,
         coalesce(CAST(TRY_CAST(value AS DECIMAL(18, 2)) AS VARCHAR), 'null')) || ']' AS line
FROM events WHERE event_type = 'purchase'"""

TAG_ORDER_STATUS_KINDS_SQL = """SELECT o_orderkey, o_orderstatus,
       CASE o_orderstatus WHEN 'O' THEN '+I' WHEN 'P' THEN '+U' WHEN 'F' THEN '-D' END AS _row_kind
FROM orders"""

ORDERS_TAGGED_COUNTERS_SQL = """SELECT count(*) FILTER (WHERE o_orderstatus = 'O') AS numberOfInsertRecords,
       0::BIGINT AS numberOfUpdateBeforeRecords,
       count(*) FILTER (WHERE o_orderstatus = 'P') AS numberOfUpdateAfterRecords,
       count(*) FILTER (WHERE o_orderstatus = 'F') AS numberOfDeleteRecords,
       count(*) AS printed
FROM orders"""

LOG_DOCUMENTS_SQL = """SELECT doc_id, 'doc-toString: +I[' || concat_ws(', ',
         CAST(doc_id AS VARCHAR), coalesce(text, 'null'), coalesce(lang, 'null'), coalesce(source, 'null'),
         coalesce(CAST(n_chars AS VARCHAR), 'null')) || ']' AS line
FROM documents"""

LINEITEM_MUTED_LOAD_TEST_SQL = """SELECT count(*) AS inserts, 0::BIGINT AS update_befores, 0::BIGINT AS update_afters,
       0::BIGINT AS deletes, 0::BIGINT AS printed FROM lineitem"""

from rowtap.plans.render_sql import fields_text, float_text, list_text, plain_text, wall_clock_text

LOG_LINEITEM_THROUGHPUT_SQL = "SELECT 'li-toString: +I[' || " + fields_text(
    [
        plain_text("l_orderkey"),
        plain_text("l_partkey"),
        plain_text("l_suppkey"),
        plain_text("l_linenumber"),
        float_text("l_quantity"),
        float_text("l_extendedprice"),
        float_text("l_discount"),
        float_text("l_tax"),
        "l_returnflag",
        "l_linestatus",
        wall_clock_text("l_shipdate"),
    ]
) + " || ']' AS line FROM lineitem"

LOG_EMBEDDINGS_SQL = "SELECT vec_id, 'vec-toString: +I[' || " + fields_text(
    [plain_text("vec_id"), list_text("embedding", float_text), plain_text("label")]
) + " || ']' AS line FROM embeddings"

EVENTS_MUTED_COUNTERS_SQL = f"""WITH changelog AS ({EVENTS_KEYED_CHANGELOG_SQL})
SELECT count(*) FILTER (WHERE _row_kind = '+I') AS numberOfInsertRecords,
       0::BIGINT AS numberOfUpdateBeforeRecords,
       count(*) FILTER (WHERE _row_kind = '+U') AS numberOfUpdateAfterRecords,
       count(*) FILTER (WHERE _row_kind = '-D') AS numberOfDeleteRecords,
       0::BIGINT AS printed
FROM changelog"""

_ORDER_TEXT = fields_text(
    [plain_text("o_orderkey"), plain_text("o_custkey"), "o_orderstatus", float_text("o_totalprice"), wall_clock_text("o_orderdate"), "o_orderpriority"]
)
LOG_TO_DECLARED_TABLES_SQL = f"""SELECT t.table_name, o_orderkey, t.identifier || '-toString: +I[' || {_ORDER_TEXT} || ']' AS line
FROM orders, (VALUES ('orders_log', 'orders'), ('orders_plain', '')) t(table_name, identifier)"""
