"""DuckDB SQL stating what the log-record jobs of :mod:`rowtap.plans.logs` return."""

SINK_LINES_CTE = """parsed AS (
  SELECT *, instr(message, '-toString: ') AS pos,
         substring(message, instr(message, '-toString: ') + 11) AS rest
  FROM log_records
  WHERE logger_name = 'changelog.sink.LogWriter' AND message IS NOT NULL
),
sink_lines AS (
  SELECT *, substring(message, 1, pos - 1) AS identifier,
         regexp_extract(rest, '^(\\+I|-U|\\+U|-D|null)\\[', 1) AS code
  FROM parsed
  WHERE pos > 0 AND regexp_matches(rest, '^(\\+I|-U|\\+U|-D|null)\\[') AND suffix(rest, ']')
)"""

PARSE_SINK_LINES_SQL = f"""WITH {SINK_LINES_CTE}
SELECT record_id, app_id, identifier, CASE WHEN code = 'null' THEN NULL ELSE code END AS kind,
       substring(rest, length(code) + 2, length(rest) - length(code) - 2) AS payload
FROM sink_lines"""

ARCHIVE_SINK_LOG_SQL = f"""WITH {SINK_LINES_CTE},
printed AS (SELECT app_id, stage_id, task_id, message, attempt, count(*) AS n FROM sink_lines GROUP BY ALL),
due AS (SELECT DISTINCT ON (app_id, stage_id, task_id, message) * FROM printed
        ORDER BY app_id, stage_id, task_id, message, n DESC, attempt)
SELECT CAST(logged_at AT TIME ZONE 'UTC' AS DATE) AS log_day, record_id, app_id, logged_at, identifier,
       CASE WHEN code = 'null' THEN NULL ELSE code END AS kind,
       substring(rest, length(code) + 2, length(rest) - length(code) - 2) AS payload
FROM sink_lines SEMI JOIN due USING (app_id, stage_id, task_id, message, attempt)"""

LOG_COUNTS_BY_IDENTIFIER_SQL = f"""WITH {SINK_LINES_CTE}
SELECT app_id, identifier, CASE WHEN code = 'null' THEN NULL ELSE code END AS kind,
       count(*) AS lines, count(*) FILTER (WHERE attempt = 0) AS first_attempt_lines
FROM sink_lines GROUP BY ALL"""

RETRIED_LOG_LINES_SQL = f"""WITH {SINK_LINES_CTE}
SELECT app_id, stage_id, task_id, message, count(DISTINCT attempt) AS attempts, count(*) AS copies,
       min(logged_at) AS first_logged
FROM sink_lines GROUP BY app_id, stage_id, task_id, message HAVING count(DISTINCT attempt) > 1"""

SINK_NOTICES_SQL = """WITH n AS (
  SELECT app_id, host, logged_at,
         CASE WHEN regexp_matches(message, '^Sink output rate is limited to [+-]?[0-9]+ records per second\\.$')
              THEN 'rate' ELSE 'mute' END AS notice,
         TRY_CAST(regexp_extract(message, '^Sink output rate is limited to ([+-]?[0-9]+) records per second\\.$', 1)
                  AS BIGINT) AS rate
  FROM log_records
  WHERE regexp_matches(message, '^Sink output rate is limited to [+-]?[0-9]+ records per second\\.$')
     OR message = 'All records would be discarded because `mute-output` is set.'
)
SELECT app_id, host, notice, CASE WHEN notice = 'rate' THEN rate END AS rate, count(*) AS n, min(logged_at) AS first_at
FROM n GROUP BY ALL"""

METRIC_FAILURES_SQL = """SELECT app_id, host, count(*) AS n, count(DISTINCT (stage_id, task_id, attempt)) AS tasks,
       min(logged_at) AS first_at, max(logged_at) AS last_at
FROM log_records WHERE upper(level) = 'ERROR' AND starts_with(message, 'Failed to get metric group')
GROUP BY app_id, host"""

SINK_LINES_PER_HOST_SQL = f"""WITH {SINK_LINES_CTE},
h AS (SELECT app_id, host, count(*) AS lines, sum(octet_length(encode(message))) AS bytes FROM sink_lines GROUP BY ALL)
SELECT app_id, host, lines, lines / sum(lines) OVER (PARTITION BY app_id) AS share, bytes FROM h"""

OVERSIZED_LOG_RECORDS_SQL = f"""WITH {SINK_LINES_CTE}
SELECT record_id, identifier, length(message) AS chars,
       1 + length(message) - length(replace(message, chr(10), '')) AS line_count
FROM sink_lines WHERE contains(message, chr(10)) OR length(message) > 4096"""
