"""DuckDB statements that state what publishing and decoding messages return."""

from __future__ import annotations

from blotter.plans.batch_reports_sql import _wall_clock, parsed_lines_cte

FEED_PUBLISH_SQL = f"""WITH {parsed_lines_cte("feed_lines").strip()},
recs AS (SELECT * FROM parsed WHERE id IS DISTINCT FROM 'ID')
SELECT line_no, 'crime2k18' AS topic, coalesce(id, '') AS key, coalesce(domestic_text, '') AS value
FROM recs
UNION ALL SELECT line_no, 'type2k18', coalesce(id, ''), coalesce(primary_type, '') FROM recs
UNION ALL SELECT line_no, 'year2k18', coalesce(id, ''), coalesce(date_text, '') FROM recs
UNION ALL SELECT line_no, 'block2k18P', coalesce(id, ''),
  CAST(json_object('id', id, 'occurred_at', date_text, 'block', block,
                   'primary_type', primary_type, 'arrest', arrest_text,
                   'domestic', domestic_text) AS VARCHAR)
FROM recs
"""


def _strip_quotes(x: str) -> str:
    return (
        f"CASE WHEN length({x}) >= 2 AND left({x}, 1) IN (chr(39), '\"') "
        f"AND left({x}, 1) = right({x}, 1) THEN substr({x}, 2, length({x}) - 2) ELSE {x} END"
    )


DECODE_SCALAR_SQL = f"""
WITH m AS (
  SELECT DISTINCT topic, "partition", "offset", key, value FROM topic_messages
  WHERE topic IN ('crime2k18', 'type2k18', 'year2k18')),
d AS (
  SELECT topic, "partition", "offset",
         trim(regexp_replace(decode(key), '^\\[', '')) AS k, trim(decode(value)) AS v FROM m)
SELECT topic, "partition", "offset", {_strip_quotes('k')} AS id,
       nullif({_strip_quotes('v')}, '') AS value
FROM d
"""

_ELEMENT = r"""'(?:[^'\\]|\\.)*'|"(?:[^"\\]|\\.)*\""""

DECODE_ROWS_SQL = f"""
WITH m AS (
  SELECT DISTINCT "partition", "offset", decode(value) AS v FROM topic_messages
  WHERE topic = 'block2k18P'),
e AS (
  SELECT "partition", "offset",
         list_transform(regexp_extract_all(v, '{_ELEMENT.replace("'", "''")}'),
                        lambda x: regexp_replace(substr(x, 2, length(x) - 2), '\\\\(.)', '\\1', 'g')) AS f
  FROM m)
SELECT "partition", "offset", CAST(len(f) AS INTEGER) AS n_fields,
       nullif(f[1], '') AS id,
       {_wall_clock("nullif(f[3], '')")} AS occurred_at,
       nullif(f[4], '') AS block, nullif(f[6], '') AS primary_type,
       CASE nullif(f[9], '') WHEN 'true' THEN true WHEN 'false' THEN false END AS arrest,
       CASE nullif(f[10], '') WHEN 'true' THEN true WHEN 'false' THEN false END AS domestic
FROM e
"""
