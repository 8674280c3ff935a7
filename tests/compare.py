"""Comparing a Spark result with DuckDB SQL over the same tables."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os

import duckdb

TABLES = ("price_messages", "dead_letters", "bar_csv", "api_responses")


def duckdb_rows(tables_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        path = os.path.join(tables_dir, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    columns = [d[0] for d in cur.description]
    return columns, cur.fetchall()


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        return "NaN" if math.isnan(v) else v
    if isinstance(v, decimal.Decimal):
        return float(v)
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, (bytes, bytearray, memoryview)):
        return bytes(v)
    return v


def _sorted(rows: list[tuple]) -> list[tuple]:
    return sorted(rows, key=lambda r: tuple((x is None, type(x).__name__, str(x)) for x in r))


def differences(spark_df, tables_dir: str, sql: str, limit: int = 5) -> list[str]:
    """Readable differences between a Spark result and the DuckDB statement (empty when equal)."""
    columns, expected = duckdb_rows(tables_dir, sql)
    missing = [c for c in columns if c not in spark_df.columns]
    if missing:
        return [f"columns missing from the Spark result: {missing}"]
    got = _sorted([tuple(_norm(v) for v in row) for row in spark_df.select(*columns).collect()])
    want = _sorted([tuple(_norm(v) for v in row) for row in expected])
    if got == want:
        return []
    got_set, want_set = set(got), set(want)
    extra = [r for r in got if r not in want_set][:limit]
    lost = [r for r in want if r not in got_set][:limit]
    return [f"rows: spark={len(got)} duckdb={len(want)}", f"only in spark: {extra}", f"only in duckdb: {lost}"]
