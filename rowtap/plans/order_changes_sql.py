"""DuckDB SQL stating what the jobs of :mod:`rowtap.plans.order_changes` return."""

from rowtap.plans.feed_sql import _IMAGE, _VALID_CTE, FEED_LINE_FIELDS, KNOWN_IMAGES_CTE
from rowtap.plans.render_sql import instant_text, list_text, plain_text


def _field_sql(field: str) -> str:
    text = {"item_skus": lambda x: list_text(x, plain_text), "updated_at": instant_text}.get(field, plain_text)
    value = lambda x: f"CASE WHEN {x} IS NOT NULL THEN {text(x)} END"
    return (
        f"SELECT change_id, row_key, committed_at, '{field}' AS field, {value(f'old.{field}')} AS old_value, "
        f"{value(f'new.{field}')} AS new_value FROM images WHERE old.{field} IS DISTINCT FROM new.{field}"
    )


ORDER_AUDIT_TRAIL_SQL = f"""WITH {KNOWN_IMAGES_CTE},
images AS (
  SELECT *, CASE WHEN kind <> '+I' THEN before END AS old, CASE WHEN kind <> '-D' THEN after END AS new FROM tagged
  WHERE (kind = '+I' AND after IS NOT NULL) OR (kind = '-D' AND before IS NOT NULL)
     OR (kind = '+U' AND before IS NOT NULL AND after IS NOT NULL)
)
{" UNION ALL ".join(_field_sql(f) for f in _IMAGE)}"""

_DIFFER = " OR ".join(f"now.{f} IS DISTINCT FROM was.{f}" for f in _IMAGE)


def _undo_step(kind: str, sub_seq: int, side: str, when: str) -> str:
    image = ", ".join(f"{side}.{f} AS {f}" for f in _IMAGE)
    return f"SELECT row_key, {sub_seq} AS sub_seq, '{kind}' AS kind, {side}_table AS source_table, {image} FROM sides WHERE {when}"


UNDO_ORDER_CHANGES_SQL = f"""WITH {_VALID_CTE},
cuts AS (SELECT row_key, min(change_id) AS cut FROM valid WHERE committed_at >= TIMESTAMPTZ '2026-11-12 00:00:00+00' GROUP BY row_key),
current AS (SELECT DISTINCT ON (row_key) * FROM valid ORDER BY row_key, change_id DESC),
kept AS (SELECT DISTINCT ON (row_key) v.* FROM valid v JOIN cuts USING (row_key) WHERE change_id < cut ORDER BY row_key, change_id DESC),
firsts AS (SELECT v.*, lower(regexp_replace(op, '^\\s+|\\s+$', '', 'g')) AS code FROM valid v JOIN cuts USING (row_key)
           WHERE change_id = cut QUALIFY row_number() OVER (PARTITION BY row_key) = 1),
sides AS (
  SELECT row_key, c.source_table AS now_table, CASE WHEN c.kind <> '-D' THEN c.after END AS now,
         coalesce(k.source_table, f.source_table) AS was_table,
         CASE WHEN k.kind = '-D' THEN NULL WHEN k.kind IS NOT NULL THEN k.after
              WHEN f.code = 'r' THEN f.after WHEN f.code IN ('u', 'd') THEN f.before END AS was
  FROM cuts JOIN current c USING (row_key) JOIN firsts f USING (row_key) LEFT JOIN kept k USING (row_key)
  WHERE k.kind IS NOT NULL OR f.code <> 'u' OR f.before IS NOT NULL
),
steps AS (
  {_undo_step("-D", 1, "now", "now IS NOT NULL AND was IS NULL")}
  UNION ALL {_undo_step("+I", 1, "was", "now IS NULL AND was IS NOT NULL")}
  UNION ALL {_undo_step("-U", 0, "now", f"now IS NOT NULL AND was IS NOT NULL AND ({_DIFFER})")}
  UNION ALL {_undo_step("+U", 1, "was", f"now IS NOT NULL AND was IS NOT NULL AND ({_DIFFER})")}
)
SELECT row_key, sub_seq, kind, 'undo-toString: ' || kind || '[' || {FEED_LINE_FIELDS} || ']' AS line FROM steps"""

_ANONYMOUS_FIELDS = FEED_LINE_FIELDS.replace("CAST(customer_ref AS", "CAST(pseudonym AS").replace(
    "coalesce(CAST(note AS VARCHAR), 'null') || ', ' || ", ""
)

LOG_FEED_PSEUDONYMIZED_SQL = f"""WITH {_VALID_CTE},
images AS (SELECT change_id, kind, source_table, row_key, unnest(CASE WHEN kind = '-D' THEN before ELSE after END) FROM valid),
customers AS (
  SELECT customer_ref, 'customer-' || row_number() OVER (ORDER BY min(change_id)) AS pseudonym
  FROM images WHERE customer_ref IS NOT NULL GROUP BY customer_ref
)
SELECT change_id, kind, pseudonym, 'anon-toString: ' || kind || '[' || {_ANONYMOUS_FIELDS} || ']' AS line
FROM images LEFT JOIN customers USING (customer_ref)"""
