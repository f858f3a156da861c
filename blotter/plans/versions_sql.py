"""DuckDB statement that states which version of each incident is current."""

from __future__ import annotations

from blotter.plans.batch_reports_sql import PARSED_LINES_CTE, _unquote, _wall_clock

CURRENT_INCIDENTS_SQL = f"""WITH {PARSED_LINES_CTE.strip()},
records AS (
  SELECT t.*, {_wall_clock(_unquote('s.f[13]'))} AS updated_at
  FROM typed t JOIN split s USING (line_no)
  WHERE t.id IS DISTINCT FROM 'ID' AND NOT coalesce(starts_with(t.id, 'BR'), false)
),
ranked AS (
  SELECT *,
         row_number() OVER (PARTITION BY id, CASE WHEN id IS NULL THEN line_no END
                            ORDER BY updated_at DESC NULLS LAST, line_no DESC) AS rn,
         CASE WHEN id IS NULL THEN line_no END AS own_line
  FROM records
),
texts AS (
  SELECT r.id, r.own_line, count(DISTINCT i.line) AS versions
  FROM ranked r JOIN incident_lines i USING (line_no) GROUP BY r.id, r.own_line
)
SELECT ranked.id, line_no, occurred_at, updated_at, block, primary_type, arrest, domestic, versions
FROM ranked JOIN texts
  ON ranked.id IS NOT DISTINCT FROM texts.id AND ranked.own_line IS NOT DISTINCT FROM texts.own_line
WHERE rn = 1
"""
