"""DuckDB statement that states how saved result lines read back."""

from __future__ import annotations

_PAIR = (
    r"""'^\(u?(?:''(.*)''|"(.*)"), *([-+]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][-+]?[0-9]+)?)\)$'"""
)

READ_SAVED_RESULTS_SQL = f"""
SELECT line_id, run_id, result,
       CASE WHEN NOT regexp_matches(line, {_PAIR}) THEN NULL
            WHEN regexp_matches(line, '^\\(u?''') THEN regexp_extract(line, {_PAIR}, 1)
            ELSE regexp_extract(line, {_PAIR}, 2) END AS label,
       CASE WHEN regexp_matches(line, {_PAIR})
            THEN CAST(regexp_extract(line, {_PAIR}, 3) AS DOUBLE) END AS value
FROM saved_tuples
"""
