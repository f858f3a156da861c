"""DuckDB statements that state what each historical report returns.

They run over a view `incident_lines(line_no, line)` and follow the report
definitions literally (field 0 decides header and prefix lines), so they test
the Spark plans, which take shortcuts such as deciding those on the raw line.
"""

from __future__ import annotations


def _unquote(raw: str) -> str:
    stripped = (
        f"CASE WHEN length({raw}) >= 2 AND starts_with({raw}, '\"') AND ends_with({raw}, '\"') "
        f"THEN replace(substr({raw}, 2, length({raw}) - 2), '\"\"', '\"') ELSE {raw} END"
    )
    return f"nullif({stripped}, '')"


def _wall_clock(text: str) -> str:
    return (
        f"CASE WHEN regexp_matches({text}, "
        r"'^(\d{2})/(\d{2})/(\d{4}) (\d{2}):(\d{2}):(\d{2}) ([AaPp][Mm])$') "
        f"THEN try_strptime({text}, '%m/%d/%Y %I:%M:%S %p') END"
    )


def _half_up(n: str, total: str, scale: int = 100, places: int = 2) -> str:
    unit = 10**places
    return (
        f"CASE WHEN ({total}) = 0 THEN 0.0::DOUBLE ELSE "
        f"((({n}) * {2 * scale * unit} + ({total})) // (2 * ({total}))) / {unit}::DOUBLE END"
    )


def parsed_lines_cte(table: str) -> str:
    """CTEs `split`, `parsed` and `typed` over the non-empty lines of export `table`."""
    return f"""
split AS (
  SELECT line_no, line,
         regexp_extract_all(',' || line, ',("(?:[^"]|"")*"|[^,]*)', 1) AS f
  FROM {table}
  WHERE line <> ''
),
parsed AS (
  SELECT line_no, line, len(f) AS n_fields,
         {_unquote('f[1]')} AS id,
         {_unquote('f[3]')} AS date_text,
         {_unquote('f[4]')} AS block,
         {_unquote('f[6]')} AS primary_type,
         {_unquote('f[9]')} AS arrest_text,
         {_unquote('f[10]')} AS domestic_text
  FROM split
),
typed AS (
  SELECT *,
         {_wall_clock('date_text')} AS occurred_at,
         CASE arrest_text WHEN 'true' THEN true WHEN 'false' THEN false END AS arrest,
         CASE domestic_text WHEN 'true' THEN true WHEN 'false' THEN false END AS domestic,
         arrest_text IS DISTINCT FROM 'false' AS flagged
  FROM parsed
)"""


# Every line of the export split into fields; empty lines are not records.
PARSED_LINES_CTE = parsed_lines_cte("incident_lines")

# Records of the historical reports: no header lines, no BR lines.
RECORDS_CTE = f"""WITH {PARSED_LINES_CTE.strip()},
records AS (
  SELECT *, CAST(year(occurred_at) AS INTEGER) AS year
  FROM typed
  WHERE id IS DISTINCT FROM 'ID' AND NOT coalesce(starts_with(id, 'BR'), false)
)
"""

DOMESTIC_COUNTS_SQL = RECORDS_CTE + """
SELECT domestic, count(*) AS n FROM records WHERE domestic IS NOT NULL GROUP BY domestic
"""

DOMESTIC_SHARE_SQL = RECORDS_CTE + f"""
SELECT n_true, n_false,
       {_half_up('n_true', 'n_true + n_false', 1, 3)} AS ratio,
       {_half_up('n_true', 'n_true + n_false')} AS pct
FROM (SELECT count(*) FILTER (WHERE domestic) AS n_true,
             count(*) FILTER (WHERE NOT domestic) AS n_false FROM records)
"""

TYPE_COUNTS_SQL = RECORDS_CTE + """
SELECT primary_type, count(*) AS n FROM records GROUP BY primary_type
ORDER BY n DESC, primary_type ASC NULLS LAST
"""

BLOCK_SHARE_SQL = RECORDS_CTE + f"""
SELECT block, n, {_half_up('n', 'total')} AS pct
FROM (SELECT block, count(*) AS n FROM records WHERE flagged GROUP BY block),
     (SELECT count(*) AS total FROM records)
ORDER BY n DESC, block ASC NULLS LAST
"""

YEAR_COUNTS_SQL = RECORDS_CTE + """
SELECT year, count(*) AS n FROM records WHERE year IS NOT NULL GROUP BY year ORDER BY year
"""

INCIDENT_TOTAL_SQL = RECORDS_CTE + """
SELECT count(*) AS n FROM records
"""

BLOCK_FLAGGED_COUNTS_SQL = RECORDS_CTE + """
SELECT block, count(*) AS n FROM records WHERE flagged GROUP BY block
"""

TOP_TYPES_PER_YEAR_SQL = RECORDS_CTE + """
SELECT year, rank, primary_type, n FROM (
  SELECT year, primary_type, n,
         CAST(row_number() OVER (PARTITION BY year ORDER BY n DESC, primary_type ASC NULLS LAST)
              AS INTEGER) AS rank
  FROM (SELECT year, primary_type, count(*) AS n FROM records
        WHERE year IS NOT NULL GROUP BY year, primary_type))
WHERE rank <= 10
"""

BLOCK_SHARE_PER_YEAR_SQL = RECORDS_CTE + f"""
SELECT b.year, b.block, b.n, {_half_up('b.n', 't.total')} AS pct
FROM (SELECT year, block, count(*) AS n FROM records
      WHERE year IS NOT NULL AND flagged GROUP BY year, block) b
JOIN (SELECT year, count(*) AS total FROM records WHERE year IS NOT NULL GROUP BY year) t
  ON b.year = t.year
"""

DOMESTIC_SHARE_PER_YEAR_SQL = RECORDS_CTE + f"""
SELECT year, n_true, n_false, {_half_up('n_true', 'n_true + n_false')} AS pct
FROM (SELECT year, count(*) FILTER (WHERE domestic) AS n_true,
             count(*) FILTER (WHERE NOT domestic) AS n_false
      FROM records WHERE year IS NOT NULL GROUP BY year)
"""

DOMESTIC_SHARE_PER_TYPE_SQL = RECORDS_CTE + f"""
SELECT primary_type, n_true, n_false, {_half_up('n_true', 'n_true + n_false')} AS pct
FROM (SELECT primary_type, count(*) FILTER (WHERE domestic) AS n_true,
             count(*) FILTER (WHERE NOT domestic) AS n_false
      FROM records GROUP BY primary_type)
"""

FLAGGED_SHARE_PER_TYPE_SQL = RECORDS_CTE + f"""
SELECT primary_type, n, n_flagged, {_half_up('n_flagged', 'n')} AS pct
FROM (SELECT primary_type, count(*) AS n, count(*) FILTER (WHERE flagged) AS n_flagged
      FROM records GROUP BY primary_type)
"""

_ALL_COUNTS_BODY = """
SELECT 'total' AS dimension, NULL::VARCHAR AS label, count(*) AS n FROM records
UNION ALL
SELECT 'domestic', domestic_text, count(*) FROM records WHERE domestic IS NOT NULL
GROUP BY domestic_text
UNION ALL
SELECT 'type', primary_type, count(*) FROM records GROUP BY primary_type
UNION ALL
SELECT 'block', block, count(*) FROM records WHERE flagged GROUP BY block
UNION ALL
SELECT 'year', lpad(CAST(year AS VARCHAR), 4, '0'), count(*) FROM records
WHERE year IS NOT NULL GROUP BY year
"""

ALL_COUNTS_SQL = RECORDS_CTE + _ALL_COUNTS_BODY

# Rows of the four saved results, with the block share.
BATCH_RESULTS_SQL = (
    RECORDS_CTE
    + f""", counts AS ({_ALL_COUNTS_BODY}),
total AS (SELECT n AS total FROM counts WHERE dimension = 'total')
SELECT dimension AS result, label, n,
       CASE WHEN dimension = 'block' THEN {_half_up('n', 'total')} END AS pct
FROM counts, total WHERE dimension <> 'total'
"""
)

SUMMARY_REPORT_SQL = (
    RECORDS_CTE
    + f""", counts AS ({_ALL_COUNTS_BODY}),
total AS (SELECT n AS total FROM counts WHERE dimension = 'total'),
years AS (
  SELECT 'year' AS section, label, n, NULL::DOUBLE AS pct,
         row_number() OVER (ORDER BY label ASC NULLS LAST) AS rank
  FROM counts WHERE dimension = 'year'),
types AS (
  SELECT 'type' AS section, label, n, NULL::DOUBLE AS pct,
         row_number() OVER (ORDER BY n DESC, label ASC NULLS LAST) AS rank
  FROM counts WHERE dimension = 'type'),
blocks AS (
  SELECT 'block' AS section, label, n, {_half_up('n', 'total')} AS pct,
         row_number() OVER (ORDER BY n DESC, label ASC NULLS LAST) AS rank
  FROM counts, total WHERE dimension = 'block'),
flags AS (
  SELECT coalesce(sum(n) FILTER (WHERE label = 'true'), 0) AS n_true,
         coalesce(sum(n) FILTER (WHERE label = 'false'), 0) AS n_false
  FROM counts WHERE dimension = 'domestic')
SELECT section, CAST(rank AS INTEGER) AS rank, label, n, pct
FROM (SELECT * FROM years UNION ALL SELECT * FROM types UNION ALL SELECT * FROM blocks)
WHERE rank <= 10
UNION ALL
SELECT 'domestic', 1, 'domestic', CAST(n_true AS BIGINT),
       {_half_up('n_true', 'n_true + n_false')}
FROM flags
"""
)

# Lines of the four saved result files, numbered in file order.
SAVED_RESULT_LINES_SQL = (
    RECORDS_CTE
    + f""", counts AS ({_ALL_COUNTS_BODY}),
total AS (SELECT n AS total FROM counts WHERE dimension = 'total'),
results AS (
  SELECT dimension AS result, label, n,
         CASE WHEN dimension = 'block' THEN {_half_up('n', 'total')} END AS pct
  FROM counts, total WHERE dimension <> 'total')
SELECT result,
       row_number() OVER (PARTITION BY result ORDER BY
         CASE WHEN result IN ('type', 'block') THEN -n ELSE 0 END, label ASC NULLS LAST) AS line_no,
       '(' || CASE WHEN label IS NULL THEN 'None'
                   WHEN contains(label, chr(39)) THEN '"' || label || '"'
                   ELSE chr(39) || label || chr(39) END
           || ', ' || CASE WHEN result = 'block' THEN CAST(pct AS VARCHAR) ELSE CAST(n AS VARCHAR) END
           || ')' AS line
FROM results
"""
)
