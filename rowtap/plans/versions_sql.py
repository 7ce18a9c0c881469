"""DuckDB SQL stating what the account-version jobs of :mod:`rowtap.plans.versions` return."""

_WALK_CTE = """keyed AS (SELECT *, coalesce(is_deleted, false) AS del FROM row_versions WHERE entity_key IS NOT NULL),
walk AS (SELECT *, lag(version_id) OVER k AS prev_version_id, lag(del) OVER k AS prev_del,
                lag(valid_from) OVER k AS prev_valid_from,
                lag(status) OVER k AS p_status, lag(score) OVER k AS p_score, lag(balance) OVER k AS p_balance,
                lag(display_name) OVER k AS p_display_name, lag(labels) OVER k AS p_labels, lag(geo) OVER k AS p_geo
         FROM keyed WINDOW k AS (PARTITION BY entity_key ORDER BY version_id)),
live AS (SELECT *, prev_version_id IS NOT NULL AND NOT prev_del AS was_live FROM walk)"""

KEYED_CHANGELOG_SQL = f"""WITH {_WALK_CTE}
SELECT version_id AS seq, 1 AS sub_seq, '+I' AS kind, entity_key, status, score, balance, display_name, labels, geo
FROM live WHERE NOT was_live AND NOT del
UNION ALL
SELECT version_id, 0, '-U', entity_key, p_status, p_score, p_balance, p_display_name, p_labels, p_geo
FROM live WHERE was_live AND NOT del
UNION ALL
SELECT version_id, 1, '+U', entity_key, status, score, balance, display_name, labels, geo
FROM live WHERE was_live AND NOT del
UNION ALL
SELECT version_id, 1, '-D', entity_key, p_status, p_score, p_balance, p_display_name, p_labels, p_geo
FROM live WHERE was_live AND del"""

ORPHAN_DELETES_SQL = f"""WITH {_WALK_CTE}
SELECT version_id, entity_key, valid_from FROM live WHERE del AND NOT was_live"""

VERSIONS_OUT_OF_ORDER_SQL = f"""WITH {_WALK_CTE}
SELECT version_id, entity_key, prev_version_id,
       (epoch_us(prev_valid_from) - epoch_us(valid_from)) / 1000000.0 AS skew_seconds
FROM live WHERE prev_version_id IS NOT NULL AND valid_from < prev_valid_from"""

UPSERT_VERSIONS_TABLE_SQL = """WITH last AS (
  SELECT DISTINCT ON (entity_key) * FROM row_versions WHERE entity_key IS NOT NULL ORDER BY entity_key, version_id DESC
)
SELECT entity_key, version_id, valid_from, status, score, balance, display_name, labels, geo
FROM last WHERE NOT coalesce(is_deleted, false)"""

STATE_AS_OF_SQL = """WITH best AS (
  SELECT DISTINCT ON (entity_key) * FROM row_versions
  WHERE entity_key IS NOT NULL AND valid_from <= TIMESTAMPTZ '2026-11-09 00:00:00+00'
  ORDER BY entity_key, valid_from DESC, version_id DESC
)
SELECT entity_key, version_id, valid_from, status, score, balance, display_name
FROM best WHERE NOT coalesce(is_deleted, false)"""

_SAME = " AND ".join(
    f"s.{c} IS NOT DISTINCT FROM p.{c}" for c in ["status", "balance", "display_name", "labels", "geo"]
) + " AND (s.score IS NOT DISTINCT FROM p.score OR (isnan(s.score) AND isnan(p.score)))"

DAILY_SNAPSHOT_DIFF_SQL = f"""WITH v AS (
  SELECT *, CAST(valid_from AT TIME ZONE 'UTC' AS DATE) AS day, coalesce(is_deleted, false) AS del
  FROM row_versions WHERE entity_key IS NOT NULL
),
days AS (SELECT CAST(d AS DATE) AS day FROM range((SELECT min(day) FROM v), (SELECT max(day) FROM v) + 1, INTERVAL 1 DAY) t(d)),
snap AS (
  SELECT DISTINCT ON (d.day, v.entity_key) d.day, v.entity_key, v.version_id, v.del, v.status, v.score, v.balance,
         v.display_name, v.labels, v.geo
  FROM days d JOIN v ON v.day <= d.day
  ORDER BY d.day, v.entity_key, v.version_id DESC
),
live AS (SELECT * FROM snap WHERE NOT del)
SELECT s.day AS snapshot_day, s.entity_key,
       CASE WHEN p.entity_key IS NULL THEN '+I' ELSE '+U' END AS kind
FROM live s LEFT JOIN live p ON p.entity_key = s.entity_key AND p.day = s.day - 1
WHERE s.day > (SELECT min(day) FROM v) AND (p.entity_key IS NULL OR NOT ({_SAME}))
UNION ALL
SELECT p.day + 1, p.entity_key, '-D'
FROM live p LEFT JOIN live s ON s.entity_key = p.entity_key AND s.day = p.day + 1
WHERE s.entity_key IS NULL AND p.day + 1 <= (SELECT max(day) FROM v)"""

KEYED_CHANGELOG_STREAM_SQL = KEYED_CHANGELOG_SQL.replace(
    "PARTITION BY entity_key ORDER BY version_id", "PARTITION BY entity_key ORDER BY loaded_at, version_id"
)

from rowtap.plans.render_sql import (
    fields_text,
    float_text,
    instant_text,
    list_text,
    plain_text,
    struct_text,
)


def _geo(x: str) -> str:
    return struct_text(x, [("lat", float_text), ("lon", float_text)])


def _labels(x: str) -> str:
    return list_text(x, lambda e: e)


VERSION_ROW_TEXT = "'+I[' || " + fields_text(
    [
        plain_text("version_id"),
        plain_text("entity_key"),
        instant_text("valid_from"),
        plain_text("is_deleted"),
        "status",
        float_text("score"),
        plain_text("balance"),
        "display_name",
        _labels("labels"),
        _geo("geo"),
        instant_text("loaded_at"),
    ]
) + " || ']'"

RENDER_ROWS_SQL = f"SELECT version_id, {VERSION_ROW_TEXT} AS row_text FROM row_versions"

PREFIX_LINES_SQL = (
    f"SELECT version_id, '-toString: ' || {VERSION_ROW_TEXT} AS line_default, "
    f"'acct-toString: ' || {VERSION_ROW_TEXT} AS line_acct FROM row_versions"
)

_ACCOUNT_FIELDS = fields_text(
    [plain_text("entity_key"), "status", float_text("score"), plain_text("balance"), "display_name",
     _labels("labels"), _geo("geo")]
)

LOG_ROW_VERSIONS_SQL = f"""WITH changes AS ({KEYED_CHANGELOG_SQL})
SELECT seq, kind, 'acct-toString: ' || kind || '[' || {_ACCOUNT_FIELDS} || ']' AS line
FROM changes WHERE kind <> '-U'"""

LOG_ROW_VERSIONS_STREAM_SQL = f"""WITH changes AS ({KEYED_CHANGELOG_STREAM_SQL})
SELECT seq, sub_seq, kind, 'acct-toString: ' || kind || '[' || {_ACCOUNT_FIELDS} || ']' AS line
FROM changes"""

ACCOUNT_HISTORY_SQL = """WITH effective AS (
  SELECT DISTINCT ON (entity_key, valid_from) *, coalesce(is_deleted, false) AS del
  FROM row_versions WHERE entity_key IS NOT NULL ORDER BY entity_key, valid_from, version_id DESC
),
state AS (
  SELECT *, CASE WHEN del THEN NULL ELSE {'a': status, 'b': score + 0.0, 'c': balance, 'd': display_name, 'e': labels, 'f': geo} END AS s
  FROM effective
),
starts AS (
  SELECT * FROM state
  WINDOW k AS (PARTITION BY entity_key ORDER BY valid_from)
  QUALIFY row_number() OVER k = 1 OR s IS DISTINCT FROM lag(s) OVER k
),
periods AS (SELECT *, lead(valid_from) OVER (PARTITION BY entity_key ORDER BY valid_from) AS valid_to FROM starts)
SELECT entity_key, valid_from, valid_to, version_id, status, score, balance, display_name, labels, geo
FROM periods WHERE NOT del"""

LOG_BALANCES_BY_STATUS_SQL = f"""WITH changes AS ({KEYED_CHANGELOG_SQL}),
parts AS (
  SELECT seq, status, sum(CASE WHEN kind IN ('-U', '-D') THEN -1 ELSE 1 END) AS n,
         sum(CASE WHEN balance IS NULL THEN 0 WHEN kind IN ('-U', '-D') THEN -1 ELSE 1 END) AS known,
         sum(CASE WHEN kind IN ('-U', '-D') THEN -balance ELSE balance END) AS total
  FROM changes GROUP BY seq, status
),
sums AS (
  SELECT seq, status, sum(n) OVER k AS n, sum(known) OVER k AS known, sum(total) OVER k AS total
  FROM parts WINDOW k AS (PARTITION BY status ORDER BY seq)
),
rows AS (SELECT seq, status, n, CASE WHEN known > 0 THEN total END AS total FROM sums),
steps AS (
  SELECT *, coalesce(lag(n) OVER k, 0) AS old_n, lag(total) OVER k AS old_total
  FROM rows WINDOW k AS (PARTITION BY status ORDER BY seq)
),
events AS (
  SELECT seq, 1 AS sub_seq, '+I' AS kind, status, n, total FROM steps WHERE old_n = 0 AND n > 0
  UNION ALL SELECT seq, 1, '-D', status, old_n, old_total FROM steps WHERE old_n > 0 AND n = 0
  UNION ALL SELECT seq, 0, '-U', status, old_n, old_total FROM steps
            WHERE old_n > 0 AND n > 0 AND (old_n <> n OR old_total IS DISTINCT FROM total)
  UNION ALL SELECT seq, 1, '+U', status, n, total FROM steps
            WHERE old_n > 0 AND n > 0 AND (old_n <> n OR old_total IS DISTINCT FROM total)
)
SELECT seq, sub_seq, kind, status, n, total,
       'bal-toString: ' || kind || '[' || {fields_text(["status", plain_text("n"), plain_text("CAST(total AS DECIMAL(28,2))")])} || ']' AS line
FROM events"""

LOG_TOP_ACCOUNTS_SQL = f"""WITH changes AS ({KEYED_CHANGELOG_SQL}),
periods AS (
  SELECT seq, entity_key, CASE WHEN kind <> '-D' THEN balance END AS balance, lead(seq) OVER (PARTITION BY entity_key ORDER BY seq) AS until
  FROM changes WHERE sub_seq = 1
),
steps AS (SELECT seq, row_number() OVER (ORDER BY seq) AS step FROM periods),
boards AS (
  SELECT step, entity_key, balance FROM steps s JOIN periods p ON p.seq <= s.seq AND (until IS NULL OR until > s.seq)
  WHERE balance IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY step ORDER BY balance DESC, entity_key) <= 10
),
pairs AS (
  SELECT coalesce(new.step, old.step + 1) AS step, coalesce(new.entity_key, old.entity_key) AS entity_key, old.balance AS was, new.balance AS now
  FROM boards new FULL JOIN boards old ON new.step = old.step + 1 AND new.entity_key = old.entity_key
  WHERE new.balance IS DISTINCT FROM old.balance
),
events AS (
  SELECT step, 1 AS sub_seq, CASE WHEN was IS NULL THEN '+I' ELSE '+U' END AS kind, entity_key, now AS balance FROM pairs WHERE now IS NOT NULL
  UNION ALL
  SELECT step, CASE WHEN now IS NULL THEN 1 ELSE 0 END, CASE WHEN now IS NULL THEN '-D' ELSE '-U' END, entity_key, was FROM pairs WHERE was IS NOT NULL
)
SELECT seq, sub_seq, kind, entity_key, balance, 'top-toString: ' || kind || '[' || entity_key || ', ' || balance || ']' AS line
FROM events JOIN steps USING (step)"""
