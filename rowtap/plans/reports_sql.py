"""DuckDB SQL stating what the report jobs of :mod:`rowtap.plans.reports` return."""

KEPT_CTE = """kept AS (
  SELECT DISTINCT ON (run_id, instance, batch_id) *,
         inserts IS NULL OR update_befores IS NULL OR update_afters IS NULL OR deletes IS NULL AS failed
  FROM sink_reports ORDER BY run_id, instance, batch_id, attempt DESC
)"""

REPORT_TOTALS_BY_SINK_SQL = f"""WITH {KEPT_CTE}
SELECT sink_id, count(DISTINCT run_id) AS runs, count(*) AS batches,
       coalesce(sum(inserts) FILTER (WHERE NOT failed), 0) AS inserts,
       coalesce(sum(update_befores) FILTER (WHERE NOT failed), 0) AS update_befores,
       coalesce(sum(update_afters) FILTER (WHERE NOT failed), 0) AS update_afters,
       coalesce(sum(deletes) FILTER (WHERE NOT failed), 0) AS deletes,
       coalesce(sum(printed) FILTER (WHERE NOT failed), 0) AS printed,
       count(*) FILTER (WHERE failed) AS failed_reports
FROM kept GROUP BY sink_id"""

REPORT_RUNNING_TOTALS_SQL = f"""WITH {KEPT_CTE},
b AS (SELECT run_id, batch_id,
             sum(CASE WHEN failed THEN 0 ELSE inserts END) AS i, sum(CASE WHEN failed THEN 0 ELSE update_befores END) AS ub,
             sum(CASE WHEN failed THEN 0 ELSE update_afters END) AS ua, sum(CASE WHEN failed THEN 0 ELSE deletes END) AS d
      FROM kept GROUP BY run_id, batch_id)
SELECT run_id, batch_id, i + ub + ua + d AS batch_rows,
       sum(i) OVER w AS cum_inserts, sum(ub) OVER w AS cum_update_befores,
       sum(ua) OVER w AS cum_update_afters, sum(d) OVER w AS cum_deletes
FROM b WINDOW w AS (PARTITION BY run_id ORDER BY batch_id)"""

RATE_LIMIT_COMPLIANCE_SQL = f"""WITH {KEPT_CTE}
SELECT report_id, sink_id, rate_limit, inserts + update_befores + update_afters + deletes AS delivered,
       (inserts + update_befores + update_afters + deletes) * 1000.0 / busy_ms AS achieved,
       (inserts + update_befores + update_afters + deletes) * 1000.0 / busy_ms > rate_limit AS exceeded
FROM kept WHERE rate_limit > 0 AND NOT failed AND busy_ms > 0"""

PRINTED_VS_COUNTED_SQL = f"""WITH {KEPT_CTE},
r AS (SELECT run_id, sum(inserts + update_befores + update_afters + deletes) AS counted, sum(printed) AS printed
      FROM kept WHERE NOT failed GROUP BY run_id)
SELECT run_id, counted, printed,
       CASE WHEN printed = 0 AND counted > 0 THEN 'muted' WHEN printed > counted THEN 'extra'
            WHEN printed = counted THEN 'equal' ELSE 'short' END AS status
FROM r"""

ORPHAN_REPORTS_SQL = """SELECT sink_id, count(*) AS reports, count(DISTINCT run_id) AS runs,
       min(reported_at) AS first_at, max(reported_at) AS last_at
FROM sink_reports WHERE sink_id NOT IN (SELECT sink_id FROM sink_specs) GROUP BY sink_id"""

SINK_THROUGHPUT_SQL = f"""WITH {KEPT_CTE}
SELECT sink_id, run_id, count(DISTINCT instance) AS instances, count(*) AS batches,
       sum(inserts + update_befores + update_afters + deletes) AS delivered, sum(busy_ms) AS busy_ms,
       max(rate_limit) AS rate_limit,
       sum(inserts + update_befores + update_afters + deletes) * 1000.0 / sum(busy_ms) AS rows_per_second
FROM kept WHERE NOT failed AND busy_ms > 0 GROUP BY sink_id, run_id"""

SINK_RATE_HEADROOM_SQL = f"""WITH {KEPT_CTE},
t AS (SELECT sink_id, inserts + update_befores + update_afters + deletes AS delivered,
             CAST(rate_limit AS BIGINT) * busy_ms AS allowed, rate_limit, busy_ms
      FROM kept WHERE rate_limit > 0 AND NOT failed AND busy_ms > 0)
SELECT sink_id, count(*) AS batches,
       count(*) FILTER (WHERE delivered * 10000 > allowed * 9) AS near_limit,
       count(*) FILTER (WHERE delivered * 1000 > allowed) AS exceeded,
       max(delivered * 1000.0 / busy_ms / rate_limit) AS peak_ratio,
       count(*) FILTER (WHERE delivered * 10000 > allowed * 9) / count(*) AS near_limit_share
FROM t GROUP BY sink_id"""
