"""Incident counts with every subtotal, for a dashboard.

`counts_cube` counts records by year, type, district and domestic flag, and again
with each choice of these summed over. `level` tells the rows apart: 8 stands for
all years, 4 for all types, 2 for all districts and 1 for all flags, so a missing
value is never mistaken for a total.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blotter.operators.records import incident_records
from blotter.plans.batch_reports_sql import PARSED_LINES_CTE, _unquote
from blotter.session import table_path
from blotter.sources.exports import read_export_table

DISTRICT_FIELD = 11
DIMENSIONS = ["year", "primary_type", "district", "domestic"]


def counts_cube(records: DataFrame) -> DataFrame:
    """(level, year, primary_type, district, domestic, n, n_flagged).

    Records are counted by all four values first; only those counts are then copied for
    the 16 levels."""
    counts = records.groupBy(*DIMENSIONS).agg(F.count("*").alias("n"), F.count_if("flagged").alias("n_flagged"))
    level = F.grouping_id().cast("int").alias("level")
    cube = counts.cube(*DIMENSIONS).agg(level, F.sum("n").alias("n"), F.sum("n_flagged").alias("n_flagged"))
    return cube.select("level", *DIMENSIONS, "n", "n_flagged")


def counts_cube_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    lines = read_export_table(spark, table_path(tables_dir, "incident_lines"))
    return counts_cube(incident_records(lines, more={"district": DISTRICT_FIELD}))


COUNTS_CUBE_SQL = f"""WITH {PARSED_LINES_CTE.strip()},
records AS (
  SELECT year(t.occurred_at)::INTEGER AS year, t.primary_type, {_unquote('s.f[12]')} AS district, t.domestic, t.flagged
  FROM typed t JOIN split s USING (line_no)
  WHERE t.id IS DISTINCT FROM 'ID' AND NOT coalesce(starts_with(t.id, 'BR'), false)
)
SELECT grouping(year, primary_type, district, domestic)::INTEGER AS level, year, primary_type, district, domestic,
       count(*) AS n, count(*) FILTER (flagged) AS n_flagged
FROM records GROUP BY CUBE (year, primary_type, district, domestic)
"""
