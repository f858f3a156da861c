"""Running a DuckDB statement over the same Parquet tables a query reads."""

from __future__ import annotations

import math
import os

import duckdb


def duckdb_rows(sql: str, tables_dir: str) -> list[tuple]:
    """Rows of `sql` with every table in `tables_dir` registered as a view."""
    con = duckdb.connect()
    for name in os.listdir(tables_dir):
        if name.endswith(".parquet"):
            view = name[: -len(".parquet")]
            path = os.path.join(tables_dir, name).replace("'", "''")
            con.execute(f"CREATE VIEW {view} AS SELECT * FROM read_parquet('{path}')")
    return [tuple(r) for r in con.execute(sql).fetchall()]


def _norm(value):
    if isinstance(value, float) and math.isnan(value):
        return "NaN"
    if isinstance(value, bytes | bytearray):
        return bytes(value)
    return value


def _key(row: tuple) -> tuple:
    return tuple((v is None, str(type(v)), v if v is not None else 0) for v in row)


def as_bag(rows) -> list[tuple]:
    """Rows normalised and sorted, for comparing results as multisets."""
    normal = [tuple(_norm(v) for v in row) for row in rows]
    return sorted(normal, key=lambda r: tuple((v is None, str(v)) for v in r))
