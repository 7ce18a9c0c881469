"""DuckDB SQL stating what the sink-spec jobs of :mod:`rowtap.plans.sinks` return."""

PARSED_OPTIONS_CTE = """opts AS (
  SELECT sink_id, i, lower(regexp_replace(o.key, '^\\s+|\\s+$', '', 'g')) AS k, o.value AS v
  FROM (SELECT sink_id, unnest(options) AS o, generate_subscripts(options, 1) AS i FROM sink_specs)
),
checked AS (
  SELECT *, CASE
      WHEN k IS NULL OR k NOT IN ('print-identifier', 'all-changelog-mode', 'records-per-second', 'mute-output')
        THEN 'unknown_key'
      WHEN count(*) OVER (PARTITION BY sink_id, k ORDER BY i ROWS UNBOUNDED PRECEDING) > 1 THEN 'duplicate_key'
      WHEN v IS NULL THEN 'null_value'
      WHEN k IN ('all-changelog-mode', 'mute-output')
           AND lower(regexp_replace(v, '^\\s+|\\s+$', '', 'g')) NOT IN ('true', 'false') THEN 'bad_boolean'
      WHEN k = 'records-per-second' AND NOT coalesce(
             regexp_matches(regexp_replace(v, '^\\s+|\\s+$', '', 'g'), '^[+-]?[0-9]+$')
             AND TRY_CAST(regexp_replace(v, '^\\s+|\\s+$', '', 'g') AS HUGEINT) BETWEEN -2147483648 AND 2147483647,
             false) THEN 'bad_int'
    END AS problem
  FROM opts
),
per_sink AS (
  SELECT s.sink_id, s.source_table,
         arg_min(c.problem, c.i) FILTER (WHERE c.problem IS NOT NULL) AS error,
         max(c.v) FILTER (WHERE c.k = 'print-identifier') AS pi,
         max(c.v) FILTER (WHERE c.k = 'all-changelog-mode') AS am,
         max(c.v) FILTER (WHERE c.k = 'records-per-second') AS rps,
         max(c.v) FILTER (WHERE c.k = 'mute-output') AS mo
  FROM sink_specs s LEFT JOIN checked c USING (sink_id)
  GROUP BY s.sink_id, s.source_table
),
parsed AS (
  SELECT sink_id, source_table, error IS NULL AS valid, error,
         CASE WHEN error IS NULL THEN coalesce(pi, '') END AS print_identifier,
         CASE WHEN error IS NULL THEN coalesce(lower(regexp_replace(am, '^\\s+|\\s+$', '', 'g')) = 'true', false) END
           AS all_changelog_mode,
         CASE WHEN error IS NULL THEN coalesce(CAST(regexp_replace(rps, '^\\s+|\\s+$', '', 'g') AS INTEGER), -1) END
           AS records_per_second,
         CASE WHEN error IS NULL THEN coalesce(lower(regexp_replace(mo, '^\\s+|\\s+$', '', 'g')) = 'true', false) END
           AS mute_output
  FROM per_sink
)"""

PARSE_SINK_OPTIONS_SQL = f"""WITH {PARSED_OPTIONS_CTE}
SELECT sink_id, valid, error, print_identifier, all_changelog_mode, records_per_second, mute_output FROM parsed"""

IDENTIFIER_COLLISIONS_SQL = f"""WITH {PARSED_OPTIONS_CTE}
SELECT print_identifier AS identifier, count(*) AS sinks, list_sort(list(sink_id)) AS sink_ids
FROM parsed WHERE valid GROUP BY print_identifier HAVING count(*) >= 2"""

SINK_COVERAGE_SQL = f"""WITH {PARSED_OPTIONS_CTE},
f AS (SELECT source_table, count(*) AS feed_rows FROM change_feed GROUP BY source_table),
s AS (SELECT source_table, count(*) AS sinks, count(*) FILTER (WHERE mute_output) AS muted
      FROM parsed WHERE valid AND source_table IS NOT NULL GROUP BY source_table)
SELECT coalesce(f.source_table, s.source_table) AS source_table, coalesce(f.feed_rows, 0) AS feed_rows,
       coalesce(s.sinks, 0) AS sinks, coalesce(s.muted, 0) AS muted
FROM f FULL OUTER JOIN s ON f.source_table = s.source_table"""

from rowtap.plans.feed_sql import EXPANDED_CTE, FEED_KIND, FEED_VALID

RUN_DECLARED_SINKS_SQL = f"""WITH {PARSED_OPTIONS_CTE},
tagged AS (SELECT *, {FEED_KIND} AS kind FROM change_feed),
valid_rows AS (SELECT * FROM tagged WHERE coalesce({FEED_VALID}, false)),
{EXPANDED_CTE.replace('FROM tagged', 'FROM valid_rows')},
runs AS (SELECT * FROM parsed WHERE valid AND source_table IS NOT NULL),
delivered AS (
  SELECT r.sink_id, r.print_identifier, r.mute_output, e.kind
  FROM runs r LEFT JOIN expanded e ON e.source_table = r.source_table
  WHERE e.kind IS NULL OR r.all_changelog_mode OR e.kind <> '-U'
)
SELECT sink_id, print_identifier AS identifier,
       count(*) FILTER (WHERE kind = '+I') AS inserts,
       count(*) FILTER (WHERE kind = '-U') AS update_befores,
       count(*) FILTER (WHERE kind = '+U') AS update_afters,
       count(*) FILTER (WHERE kind = '-D') AS deletes,
       CASE WHEN mute_output THEN 0 ELSE count(kind) END AS printed
FROM delivered GROUP BY sink_id, print_identifier, mute_output"""
