"""DuckDB statements that state what ingestion and validation return."""

from __future__ import annotations

from blotter.plans.batch_reports_sql import PARSED_LINES_CTE

# Every record of the export, typed; header lines are not records.
TYPED_INCIDENTS_SQL = f"""WITH {PARSED_LINES_CTE.strip()}
SELECT line_no, id, occurred_at, block, primary_type, arrest, domestic
FROM typed WHERE id IS DISTINCT FROM 'ID'
"""

LINE_DEFECT_COUNTS_SQL = f"""WITH {PARSED_LINES_CTE.strip()},
records AS (SELECT * FROM typed WHERE id IS DISTINCT FROM 'ID')
SELECT 'blank_line' AS kind, (SELECT count(*) FROM incident_lines WHERE line = '') AS n
UNION ALL SELECT 'header', (SELECT count(*) FROM typed WHERE id = 'ID')
UNION ALL SELECT 'br_prefix', (SELECT count(*) FROM records WHERE starts_with(id, 'BR'))
UNION ALL SELECT 'short_row', (SELECT count(*) FROM records WHERE n_fields < 10)
UNION ALL SELECT 'wide_row', (SELECT count(*) FROM records WHERE n_fields > 15)
UNION ALL SELECT 'missing_date', (SELECT count(*) FROM records WHERE date_text IS NULL)
UNION ALL SELECT 'bad_date',
  (SELECT count(*) FROM records WHERE date_text IS NOT NULL AND occurred_at IS NULL)
UNION ALL SELECT 'bad_arrest',
  (SELECT count(*) FROM records WHERE arrest_text IS NOT NULL AND arrest IS NULL)
UNION ALL SELECT 'bad_domestic',
  (SELECT count(*) FROM records WHERE domestic_text IS NOT NULL AND domestic IS NULL)
UNION ALL SELECT 'missing_type', (SELECT count(*) FROM records WHERE primary_type IS NULL)
UNION ALL SELECT 'repeated_line', (SELECT count(*) - count(DISTINCT line) FROM records)
UNION ALL SELECT 'repeated_id', (SELECT coalesce(sum(c), 0) FROM
  (SELECT count(*) AS c FROM records WHERE id IS NOT NULL GROUP BY id HAVING count(*) >= 2))
"""
