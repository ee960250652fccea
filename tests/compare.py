"""Helpers that compare a Spark result with DuckDB over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os

import duckdb

TABLES = ["customers", "loan_applications", "loan_repayments", "marketing_costs",
          "legacy_export_lines", "application_export_files"]


def duckdb_rows(sql: str, tables_dir: str, views: dict | None = None) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        path = os.path.join(tables_dir, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    for name, rows_sql in (views or {}).items():
        con.execute(f"CREATE VIEW {name} AS {rows_sql}")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if isinstance(v, decimal.Decimal):
        return float(v)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None) if v.tzinfo is None else v.astimezone(dt.timezone.utc).replace(tzinfo=None)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, bool):
        return v
    if isinstance(v, int):
        return float(v)
    return v


def _key(row):
    return tuple((0, "") if v is None else (1, round(v, 6)) if isinstance(v, float) else (2, str(v)) for v in row)


def _close(a, b, tol):
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=tol, abs_tol=tol)
    return a == b


def assert_same_rows(spark_rows, spark_cols, duck_rows, duck_cols, tol: float = 1e-6):
    """Multiset equality with a float tolerance; columns must match by name and order."""
    assert list(spark_cols) == list(duck_cols), (spark_cols, duck_cols)
    left = sorted((tuple(_norm(v) for v in r) for r in spark_rows), key=_key)
    right = sorted((tuple(_norm(v) for v in r) for r in duck_rows), key=_key)
    assert len(left) == len(right), f"row counts differ: spark {len(left)} duckdb {len(right)}"
    for a, b in zip(left, right):
        assert all(_close(x, y, tol) for x, y in zip(a, b)), f"rows differ:\n spark  {a}\n duckdb {b}"
