"""DuckDB statement that states what the positional results are."""

from __future__ import annotations

POSITIONAL_RESULTS_SQL = """
WITH kept AS (
  SELECT string_split(line, ',') AS p FROM incident_lines WHERE NOT starts_with(line, 'BR')
),
total AS (SELECT count(*) AS total FROM kept),
counts AS (
  SELECT 'domestic' AS result, p[10] AS label, count(*) AS n FROM kept
  WHERE contains(p[10], 'true') OR contains(p[10], 'false') GROUP BY p[10]
  UNION ALL
  SELECT 'type', p[6], count(*) FROM kept GROUP BY p[6]
  UNION ALL
  SELECT 'block', p[4], count(*) FROM kept
  WHERE NOT coalesce(contains(p[9], 'false'), false) GROUP BY p[4]
  UNION ALL
  SELECT 'year', substr(split_part(p[3], ' ', 1), 7, 4), count(*) FROM kept
  WHERE p[3] IS NOT NULL AND NOT contains('2018', p[3])
  GROUP BY substr(split_part(p[3], ' ', 1), 7, 4)
)
SELECT result, label, n,
       CASE WHEN result = 'block' THEN
         CASE WHEN total = 0 THEN 0.0::DOUBLE
              ELSE ((n * 20000 + total) // (2 * total)) / 100::DOUBLE END END AS pct
FROM counts, total
"""
