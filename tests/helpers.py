"""Shared helpers for the tests: table views for DuckDB and order-insensitive result comparison."""

from __future__ import annotations

import datetime as dt
import decimal
import json
import os

import duckdb

TABLES = [
    "kv_export_lines", "kv_change_lines", "intake_csv_lines", "export_manifest", "rename_rules",
    "target_columns", "orders", "lineitem", "documents",
]


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


def duckdb_rows(sql: str, data_dir: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = f"{data_dir}/{t}.parquet"
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    rel = con.execute(sql)
    cols = [d[0] for d in rel.description]
    return cols, rel.fetchall()


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        return round(v, 6)
    if isinstance(v, decimal.Decimal):
        return round(float(v), 6)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, dict):
        return json.dumps(v, sort_keys=True)
    if hasattr(v, "asDict"):
        return json.dumps(v.asDict(recursive=True), sort_keys=True, default=str)
    return v


def normalise(rows) -> list[tuple]:
    out = [tuple(_norm(x) for x in r) for r in rows]
    return sorted(out, key=lambda r: json.dumps(r, default=str))


def compare_with_sql(spark, fn, sql: str, data_dir: str) -> tuple[bool, str]:
    """Run a job and its reference SQL and compare them as multisets of rows."""
    df = fn(spark, data_dir)
    cols, expected = duckdb_rows(sql, data_dir)
    if list(df.columns) != cols:
        return False, f"columns differ: {df.columns} vs {cols}"
    got = normalise(df.collect())
    want = normalise(expected)
    if got == want:
        return True, f"{len(got)} rows match"
    gs, ws = set(got), set(want)
    return False, (
        f"{len(got)} vs {len(want)} rows; only in job: {sorted(gs - ws, key=str)[:3]}; "
        f"only in SQL: {sorted(ws - gs, key=str)[:3]}"
    )
