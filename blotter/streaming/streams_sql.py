"""DuckDB statements that state the final totals and snapshots of the streaming jobs.

A stream's final state equals a batch count over the same messages, so each
statement counts the whole message log (or export) at once.
"""

from __future__ import annotations

from blotter.plans.batch_reports_sql import ALL_COUNTS_SQL, _half_up, _wall_clock, parsed_lines_cte
from blotter.plans.topics_sql import _ELEMENT, _strip_quotes

# Counted (topic, label) rows of the message log, each message once.
_LABELS_CTE = f"""
WITH m AS (
  SELECT DISTINCT topic, "partition", "offset", key, value FROM topic_messages),
d AS (
  SELECT topic, trim(regexp_replace(decode(key), '^\\[', '')) AS k, trim(decode(value)) AS v,
         decode(value) AS raw
  FROM m),
c AS (
  SELECT topic, {_strip_quotes('k')} AS id, nullif({_strip_quotes('v')}, '') AS payload,
         list_transform(regexp_extract_all(raw, '{_ELEMENT.replace("'", "''")}'),
                        lambda x: regexp_replace(substr(x, 2, length(x) - 2), '\\\\(.)', '\\1', 'g'))
           AS f
  FROM d),
labels AS (
  SELECT topic, payload AS label FROM c
  WHERE topic = 'crime2k18' AND id IS DISTINCT FROM 'ID' AND payload IN ('true', 'false')
  UNION ALL
  SELECT topic, payload FROM c WHERE topic = 'type2k18' AND id IS DISTINCT FROM 'ID'
  UNION ALL
  SELECT topic, lpad(CAST(year({_wall_clock('payload')}) AS VARCHAR), 4, '0') FROM c
  WHERE topic = 'year2k18' AND id IS DISTINCT FROM 'ID' AND {_wall_clock('payload')} IS NOT NULL
  UNION ALL
  SELECT topic, nullif(f[4], '') FROM c
  WHERE topic = 'block2k18P' AND id IS DISTINCT FROM 'ID'
    AND nullif(f[1], '') IS DISTINCT FROM 'ID' AND nullif(f[9], '') IS DISTINCT FROM 'false'),
state AS (SELECT topic, label, count(*) AS n FROM labels GROUP BY topic, label)
"""


def _top(topic: str, by_count: bool = True, k: int | None = 15) -> str:
    order = "n DESC, label ASC NULLS LAST" if by_count else "label ASC NULLS LAST"
    limit = f"LIMIT {k}" if k else ""
    return f"(SELECT label, n FROM state WHERE topic = '{topic}' ORDER BY {order} {limit})"


STREAM_STATE_COUNTS_SQL = _LABELS_CTE + "SELECT topic, label, n FROM state"

STREAM_DOMESTIC_COUNTS_SQL = (
    _LABELS_CTE + "SELECT CAST(label AS BOOLEAN) AS domestic, n FROM state WHERE topic = 'crime2k18'"
)

STREAM_DOMESTIC_SHARE_SQL = _LABELS_CTE + f"""
SELECT n_true, n_false, {_half_up('n_true', 'n_true + n_false')} AS pct FROM (
  SELECT coalesce(sum(n) FILTER (WHERE label = 'true'), 0)::BIGINT AS n_true,
         coalesce(sum(n) FILTER (WHERE label = 'false'), 0)::BIGINT AS n_false
  FROM state WHERE topic = 'crime2k18')
"""

STREAM_TOP_TYPES_SQL = _LABELS_CTE + f"SELECT label AS primary_type, n FROM {_top('type2k18')}"

STREAM_YEAR_COUNTS_SQL = (
    _LABELS_CTE + f"SELECT CAST(label AS INTEGER) AS year, n FROM {_top('year2k18', False)}"
)

STREAM_TOP_BLOCKS_SQL = _LABELS_CTE + f"SELECT label AS block, n FROM {_top('block2k18P')}"

STREAM_DOMESTIC_TYPE_JOB_SQL = _LABELS_CTE + f"""
SELECT 'domesticRT' AS snapshot, label, n FROM {_top('crime2k18', False, None)}
UNION ALL SELECT 'typeRT', label, n FROM {_top('type2k18')}
"""

STREAM_YEAR_BLOCK_JOB_SQL = _LABELS_CTE + f"""
SELECT 'yearRT' AS snapshot, label, n FROM {_top('year2k18', False)}
UNION ALL SELECT 'blockRT', label, n FROM {_top('block2k18P')}
"""

_FEED_STATE_CTE = f"""WITH {parsed_lines_cte("feed_lines").strip()},
records AS (
  SELECT *, CAST(year(occurred_at) AS INTEGER) AS year FROM typed
  WHERE id IS DISTINCT FROM 'ID'),
labels AS (
  SELECT 'crime2k18' AS topic, domestic_text AS label FROM records WHERE domestic IS NOT NULL
  UNION ALL SELECT 'type2k18', primary_type FROM records
  UNION ALL SELECT 'year2k18', lpad(CAST(year AS VARCHAR), 4, '0') FROM records
  WHERE year IS NOT NULL
  UNION ALL SELECT 'block2k18P', block FROM records WHERE flagged),
state AS (SELECT topic, label, count(*) AS n FROM labels GROUP BY topic, label)
"""

FEED_STATE_SQL = _FEED_STATE_CTE + "SELECT topic, label, n FROM state"

STREAM_FEED_SNAPSHOTS_SQL = _FEED_STATE_CTE + f"""
SELECT 'domesticRT' AS snapshot, label, n FROM {_top('crime2k18', False, None)}
UNION ALL SELECT 'typeRT', label, n FROM {_top('type2k18')}
UNION ALL SELECT 'yearRT', label, n FROM {_top('year2k18', False)}
UNION ALL SELECT 'blockRT', label, n FROM {_top('block2k18P')}
"""

TOTALS_TO_DATE_SQL = f"""
WITH past AS ({ALL_COUNTS_SQL}),
now AS (
  SELECT CASE topic WHEN 'crime2k18' THEN 'domestic' WHEN 'type2k18' THEN 'type'
                    WHEN 'block2k18P' THEN 'block' ELSE 'year' END AS dimension, label, n
  FROM ({STREAM_STATE_COUNTS_SQL}))
SELECT coalesce(p.dimension, q.dimension) AS dimension, coalesce(p.label, q.label) AS label,
       coalesce(p.n, 0) AS n_history, coalesce(q.n, 0) AS n_live, coalesce(p.n, 0) + coalesce(q.n, 0) AS n
FROM (SELECT * FROM past WHERE dimension <> 'total') p
FULL JOIN now q ON p.dimension = q.dimension AND p.label IS NOT DISTINCT FROM q.label
"""
