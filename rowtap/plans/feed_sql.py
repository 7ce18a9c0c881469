"""DuckDB SQL stating what the feed jobs of :mod:`rowtap.plans.feed` return.

Each constant is a query over the input tables registered as views under their
names; tests run it next to the Spark job and compare the results.
"""

# Row kind of a raw op code: trimmed of white space and lower-cased; c and r are
# inserts, u updates, d deletes, anything else has no kind.
FEED_KIND = (
    "CASE lower(regexp_replace(op, '^\\s+|\\s+$', '', 'g')) "
    "WHEN 'c' THEN '+I' WHEN 'r' THEN '+I' WHEN 'u' THEN '+U' WHEN 'd' THEN '-D' END"
)
FEED_VALID = "((kind IN ('+I', '+U') AND after IS NOT NULL) OR (kind = '-D' AND before IS NOT NULL))"

_IMAGE = ["status", "amount", "currency", "customer_ref", "note", "item_skus", "updated_at"]


def _img(struct: str) -> str:
    return ", ".join(f"({struct}).{f} AS {f}" for f in _IMAGE)


TAGGED_CTE = f"tagged AS (SELECT *, {FEED_KIND} AS kind FROM change_feed)"

EXPANDED_CTE = f"""expanded AS (
  SELECT change_id, 1 AS sub_seq, kind, source_table, row_key, {_img('after')} FROM tagged WHERE kind = '+I'
  UNION ALL
  SELECT change_id, 0, '-U', source_table, row_key, {_img('before')} FROM tagged WHERE kind = '+U' AND before IS NOT NULL
  UNION ALL
  SELECT change_id, 1, '+U', source_table, row_key, {_img('after')} FROM tagged WHERE kind = '+U'
  UNION ALL
  SELECT change_id, 1, '-D', source_table, row_key, {_img('before')} FROM tagged WHERE kind = '-D'
  UNION ALL
  SELECT change_id, 1, NULL, source_table, row_key, {_img('coalesce(after, before)')} FROM tagged WHERE kind IS NULL
)"""

TAG_ROW_KINDS_SQL = f"SELECT change_id, op, {FEED_KIND} AS kind FROM change_feed"

EXPAND_CHANGE_IMAGES_SQL = f"WITH {TAGGED_CTE}, {EXPANDED_CTE} SELECT * FROM expanded"

CHANGELOG_UPSERT_MODE_SQL = (
    f"WITH {TAGGED_CTE}, {EXPANDED_CTE} SELECT * FROM expanded WHERE kind IS DISTINCT FROM '-U'"
)

CHANGELOG_ALL_MODE_SQL = EXPAND_CHANGE_IMAGES_SQL

COUNT_BY_KIND_SQL = f"""WITH {TAGGED_CTE}, {EXPANDED_CTE}
SELECT count(*) FILTER (WHERE kind = '+I') AS numberOfInsertRecords,
       count(*) FILTER (WHERE kind = '-U') AS numberOfUpdateBeforeRecords,
       count(*) FILTER (WHERE kind = '+U') AS numberOfUpdateAfterRecords,
       count(*) FILTER (WHERE kind = '-D') AS numberOfDeleteRecords,
       count(*) FILTER (WHERE kind IS NULL) AS uncounted
FROM expanded"""

KIND_COUNTS_PER_TABLE_SQL = f"""WITH {TAGGED_CTE}, {EXPANDED_CTE}
SELECT source_table, kind, count(*) AS n FROM expanded GROUP BY source_table, kind"""

KIND_COUNTS_PER_HOUR_SQL = f"""WITH {TAGGED_CTE}, {EXPANDED_CTE}
SELECT date_trunc('hour', f.committed_at) AS hour_start, e.kind, count(*) AS n
FROM expanded e JOIN (SELECT DISTINCT change_id, committed_at FROM change_feed) f USING (change_id)
WHERE f.committed_at IS NOT NULL
GROUP BY hour_start, e.kind"""

QUARANTINE_CHANGE_FEED_SQL = f"""WITH {TAGGED_CTE}
SELECT change_id, op,
       CASE WHEN kind IS NULL THEN 'unknown_op'
            WHEN kind IN ('+I', '+U') AND after IS NULL THEN 'missing_after'
            ELSE 'missing_before' END AS reason
FROM tagged WHERE NOT coalesce({FEED_VALID}, false)"""

DEDUPE_CHANGE_FEED_SQL = """SELECT change_id, any_value(source_table) AS source_table, any_value(row_key) AS row_key,
       any_value(op) AS op, any_value(committed_at) AS committed_at, any_value(captured_at) AS captured_at,
       any_value(tx_id) AS tx_id, count(*) AS copies
FROM change_feed GROUP BY change_id"""

HOT_KEYS_TOP10_SQL = """WITH per_key AS (
  SELECT row_key, count(DISTINCT change_id) AS changes, min(source_table) AS source_table
  FROM change_feed GROUP BY row_key
), total AS (SELECT count(DISTINCT change_id) AS n FROM change_feed)
SELECT CAST(row_number() OVER (ORDER BY changes DESC, row_key) AS INTEGER) AS rank,
       row_key, source_table, changes, changes / (SELECT n FROM total) AS share
FROM per_key ORDER BY changes DESC, row_key LIMIT 10"""

_LAGS_CTE = """lags AS (
  SELECT source_table, (epoch_us(captured_at) - epoch_us(committed_at)) / 1000000.0 AS lag
  FROM (SELECT DISTINCT ON (change_id) * FROM change_feed WHERE committed_at IS NOT NULL)
)"""

CAPTURE_LAG_BY_TABLE_SQL = f"""WITH {_LAGS_CTE},
agg AS (SELECT source_table, count(*) AS n, min(lag) AS min_lag, max(lag) AS max_lag, avg(lag) AS avg_lag
        FROM lags GROUP BY source_table),
fresh AS (SELECT source_table, max(committed_at) AS last_committed, max(captured_at) AS last_captured
          FROM change_feed GROUP BY source_table)
SELECT f.source_table, coalesce(a.n, 0) AS n, a.min_lag, a.max_lag, a.avg_lag, f.last_committed, f.last_captured
FROM fresh f LEFT JOIN agg a USING (source_table)"""

TRANSACTION_SIZES_SQL = """SELECT tx_id, count(DISTINCT change_id) AS changes, count(DISTINCT row_key) AS n_keys,
       count(DISTINCT source_table) AS n_tables, min(committed_at) AS first_commit, max(committed_at) AS last_commit
FROM change_feed WHERE tx_id IS NOT NULL GROUP BY tx_id"""

_UPDATES_CTE = f"""{TAGGED_CTE},
updates AS (SELECT DISTINCT ON (change_id) * FROM tagged
            WHERE kind = '+U' AND before IS NOT NULL AND after IS NOT NULL)"""


def _norm(x: str) -> str:
    return f"lower(regexp_replace({x}, '^\\s+|\\s+$', '', 'g'))"


STATUS_TRANSITIONS_SQL = f"""WITH {_UPDATES_CTE}
SELECT source_table, {_norm('before.status')} AS from_status, {_norm('after.status')} AS to_status, count(*) AS n
FROM updates GROUP BY ALL"""

_SAME_IMAGES = " AND ".join(f"before.{f} IS NOT DISTINCT FROM after.{f}" for f in _IMAGE)

UNCHANGED_UPDATES_SQL = f"""WITH {_UPDATES_CTE}
SELECT source_table, count(*) AS updates, count(*) FILTER (WHERE {_SAME_IMAGES}) AS unchanged,
       count(*) FILTER (WHERE {_SAME_IMAGES}) / count(*) AS share
FROM updates GROUP BY source_table"""

REDELIVERY_RATE_SQL = """SELECT source_table, date_trunc('hour', captured_at) AS hour_start, count(*) AS feed_rows,
       count(DISTINCT change_id) AS distinct_changes, count(*) - count(DISTINCT change_id) AS copies
FROM change_feed GROUP BY ALL"""

_VALID_CTE = f"""{TAGGED_CTE},
valid AS (SELECT * FROM tagged WHERE coalesce({FEED_VALID}, false))"""

LATEST_STATE_FROM_FEED_SQL = f"""WITH {_VALID_CTE},
last AS (SELECT DISTINCT ON (row_key) * FROM valid ORDER BY row_key, change_id DESC)
SELECT row_key, source_table, {_img('after')}, change_id FROM last WHERE kind <> '-D'"""

NET_CHANGE_PER_KEY_SQL = f"""WITH {_VALID_CTE},
firsts AS (SELECT DISTINCT ON (row_key) row_key, kind AS first_kind FROM valid ORDER BY row_key, change_id),
lasts AS (SELECT DISTINCT ON (row_key) * FROM valid ORDER BY row_key, change_id DESC),
j AS (SELECT l.*, f.first_kind <> '+I' AS existed, l.kind <> '-D' AS exists_now
      FROM lasts l JOIN firsts f USING (row_key))
SELECT row_key,
       CASE WHEN NOT existed AND exists_now THEN '+I' WHEN existed AND NOT exists_now THEN '-D' ELSE '+U' END AS kind,
       change_id,
       {", ".join(f"CASE WHEN exists_now THEN after.{f} ELSE before.{f} END AS {f}" for f in _IMAGE)}
FROM j WHERE existed OR exists_now"""

_DIFFER = " OR ".join(f"before.{f} IS DISTINCT FROM prev_after.{f}" for f in _IMAGE)

BEFORE_IMAGE_MISMATCH_SQL = f"""WITH {_VALID_CTE},
d AS (SELECT DISTINCT ON (change_id) * FROM valid),
w AS (SELECT *, lag(change_id) OVER k AS prev_change_id, lag(kind) OVER k AS prev_kind,
             lag(after) OVER k AS prev_after
      FROM d WINDOW k AS (PARTITION BY row_key ORDER BY change_id))
SELECT change_id, row_key, prev_change_id FROM w
WHERE kind IN ('+U', '-D') AND before IS NOT NULL AND prev_change_id IS NOT NULL AND prev_kind <> '-D'
  AND ({_DIFFER})"""

LIVE_KEY_COUNTS_SQL = f"""WITH {_VALID_CTE},
counts AS (SELECT t.source_table,
                  count(*) FILTER (WHERE coalesce({FEED_VALID}, false) AND kind = '+I') AS inserts,
                  count(*) FILTER (WHERE coalesce({FEED_VALID}, false) AND kind = '-D') AS deletes
           FROM tagged t GROUP BY t.source_table),
last AS (SELECT DISTINCT ON (row_key) * FROM valid ORDER BY row_key, change_id DESC),
live AS (SELECT source_table, count(*) AS live_keys FROM last WHERE kind <> '-D' GROUP BY source_table)
SELECT c.source_table, c.inserts, c.deletes, coalesce(l.live_keys, 0) AS live_keys,
       c.inserts - c.deletes - coalesce(l.live_keys, 0) AS gap
FROM counts c LEFT JOIN live l USING (source_table)"""

MUTED_COUNTERS_SQL = f"""WITH {_VALID_CTE}
SELECT count(*) FILTER (WHERE kind = '+I') AS inserts, 0::BIGINT AS update_befores,
       count(*) FILTER (WHERE kind = '+U') AS update_afters, count(*) FILTER (WHERE kind = '-D') AS deletes,
       0::BIGINT AS printed
FROM valid"""

MUTED_ALL_MODE_COUNTERS_SQL = f"""WITH {_VALID_CTE}
SELECT count(*) FILTER (WHERE kind = '+I') AS inserts,
       count(*) FILTER (WHERE kind = '+U' AND before IS NOT NULL) AS update_befores,
       count(*) FILTER (WHERE kind = '+U') AS update_afters, count(*) FILTER (WHERE kind = '-D') AS deletes,
       0::BIGINT AS printed
FROM valid"""


def _text(x: str) -> str:
    return f"coalesce(CAST({x} AS VARCHAR), 'null')"


# A UTC timestamp as 'yyyy-MM-dd HH:mm:ss' plus the fraction without trailing zeros.
def _ts_text(x: str) -> str:
    return (
        f"coalesce(strftime({x} AT TIME ZONE 'UTC', '%Y-%m-%d %H:%M:%S') || "
        f"CASE WHEN epoch_us({x}) % 1000000 = 0 THEN '' "
        f"ELSE '.' || rtrim(lpad(CAST(epoch_us({x}) % 1000000 AS VARCHAR), 6, '0'), '0') END, 'null')"
    )


def _list_text(x: str) -> str:
    return (
        f"coalesce('[' || array_to_string(list_transform({x}, lambda e: coalesce(e, 'null')), ', ') || ']', 'null')"
    )


FEED_LINE_FIELDS = " || ', ' || ".join(
    [
        _text("source_table"),
        _text("row_key"),
        _text("status"),
        _text("amount"),
        _text("currency"),
        _text("customer_ref"),
        _text("note"),
        _list_text("item_skus"),
        _ts_text("updated_at"),
    ]
)


def feed_lines_sql(identifier: str, all_mode: bool, where: str = "TRUE") -> str:
    """Lines the feed logger writes for the valid rows of the feed (``where`` filters the feed)."""
    mode = "" if all_mode else "WHERE kind <> '-U'"
    return f"""WITH tagged AS (SELECT *, {FEED_KIND} AS kind FROM change_feed WHERE {where}),
valid_rows AS (SELECT * FROM tagged WHERE coalesce({FEED_VALID}, false)),
{EXPANDED_CTE.replace('FROM tagged', 'FROM valid_rows')},
delivered AS (SELECT * FROM expanded {mode})
SELECT change_id, sub_seq, kind, '{identifier}-toString: ' || kind || '[' || {FEED_LINE_FIELDS} || ']' AS line
FROM delivered"""


LOG_CHANGE_FEED_SQL = feed_lines_sql("cdc", False)
LOG_CHANGE_FEED_ALL_MODE_SQL = feed_lines_sql("cdc", True)
LOG_CHANGE_FEED_THROTTLED_SQL = LOG_CHANGE_FEED_SQL
REPLAY_FEED_WINDOW_SQL = feed_lines_sql(
    "cdc-replay",
    False,
    "captured_at >= TIMESTAMPTZ '2026-11-05 00:00:00+00' AND captured_at < TIMESTAMPTZ '2026-11-06 00:00:00+00'",
)

RENDER_FEED_CHANGELOG_SQL = f"""WITH {TAGGED_CTE}, {EXPANDED_CTE}
SELECT change_id, sub_seq, kind,
       'raw-toString: ' || coalesce(kind, 'null') || '[' || {FEED_LINE_FIELDS} || ']' AS line
FROM expanded"""

LOG_SINK_SQL_INSERT_SQL = f"""WITH {TAGGED_CTE}, {EXPANDED_CTE}
SELECT 'sql-toString: +I[' || {FEED_LINE_FIELDS} || ']' AS line FROM expanded
WHERE kind = '+I' AND change_id IN (SELECT change_id FROM tagged WHERE kind = '+I' AND after IS NOT NULL)"""

OP_CODE_PROFILE_SQL = f"""SELECT op, {FEED_KIND} AS kind, count(*) AS rows, count(DISTINCT change_id) AS changes
FROM change_feed GROUP BY ALL"""

LATE_CHANGES_SQL = """SELECT change_id, source_table, row_key, committed_at, captured_at,
       (epoch_us(captured_at) - epoch_us(committed_at)) / 1000000.0 AS lag_seconds
FROM change_feed
WHERE committed_at IS NOT NULL AND (epoch_us(captured_at) - epoch_us(committed_at)) / 1000000.0 > 3600"""

DEDUPE_STREAM_SQL = """SELECT DISTINCT ON (change_id) change_id, source_table, row_key, op, committed_at, captured_at, tx_id
FROM change_feed"""

VALID_COUNTS_PER_TABLE_CTE = f"""{TAGGED_CTE},
valid_counts AS (SELECT source_table, count(*) AS n FROM tagged WHERE coalesce({FEED_VALID}, false) GROUP BY source_table)"""

AGGREGATE_UPDATES_SQL = f"""WITH {VALID_COUNTS_PER_TABLE_CTE}
SELECT source_table, n, 'agg-toString: +U[' || source_table || ', ' || CAST(n AS VARCHAR) || ']' AS line
FROM valid_counts"""

AGGREGATE_COMPLETE_SQL = f"""WITH {VALID_COUNTS_PER_TABLE_CTE}
SELECT source_table, n, 'agg-toString: +I[' || source_table || ', ' || CAST(n AS VARCHAR) || ']' AS line
FROM valid_counts"""

WINDOWED_KIND_COUNTS_SQL = f"""WITH {TAGGED_CTE},
rows AS (
  SELECT committed_at, kind FROM tagged WHERE coalesce({FEED_VALID}, false) AND committed_at IS NOT NULL
  UNION ALL
  SELECT committed_at, '-U' FROM tagged
  WHERE coalesce({FEED_VALID}, false) AND committed_at IS NOT NULL AND kind = '+U' AND before IS NOT NULL
),
w AS (SELECT to_timestamp(floor(epoch_us(committed_at) / 600000000) * 600) AS window_start, kind FROM rows)
SELECT window_start, window_start + INTERVAL 10 MINUTE AS window_end, kind, count(*) AS n FROM w GROUP BY ALL"""

LOG_FEED_WITHOUT_COUNTERS_SQL = LOG_CHANGE_FEED_ALL_MODE_SQL

# Each change once, with missing before images taken from what is known of its row.
KNOWN_IMAGES_CTE = f"""once AS (SELECT DISTINCT ON (change_id) *, {FEED_KIND} AS kind FROM change_feed),
walk AS (
  SELECT *, last_value(CASE WHEN kind = '-D' THEN {{'gone': true, 'image': NULL}}
                            WHEN kind IN ('+I', '+U') AND after IS NOT NULL THEN {{'gone': false, 'image': after}} END IGNORE NULLS)
            OVER (PARTITION BY row_key ORDER BY change_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS known
  FROM once
),
tagged AS (
  SELECT * REPLACE (coalesce(before, CASE WHEN kind IN ('+U', '-D') THEN known.image END) AS before),
         before IS NULL AND kind IN ('+U', '-D') AND known.image IS NOT NULL AS filled
  FROM walk
)"""

LOG_RESTORED_IMAGES_SQL = f"""WITH {KNOWN_IMAGES_CTE},
valid_rows AS (SELECT * FROM tagged WHERE coalesce({FEED_VALID}, false)),
{EXPANDED_CTE.replace('FROM tagged', 'FROM valid_rows')}
SELECT change_id, sub_seq, kind, coalesce(filled, false) AND kind IN ('-U', '-D') AS restored,
       'full-toString: ' || kind || '[' || {FEED_LINE_FIELDS} || ']' AS line
FROM expanded JOIN (SELECT change_id, filled FROM valid_rows) USING (change_id)"""
