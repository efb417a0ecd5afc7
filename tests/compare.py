"""Comparing a Spark result with a DuckDB result as multisets of rows."""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter

import duckdb

TABLES = ("web_events", "ad_daily", "bookings", "deployments", "run_reports")


def duckdb_connection(root: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{root}/{t}.parquet')")
    return con


def _norm(v, digits: int):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return float(f"{v:.{digits}g}") + 0.0
    if isinstance(v, dt.datetime):
        if v.tzinfo is None:
            v = v.replace(tzinfo=dt.timezone.utc)
        return v.astimezone(dt.timezone.utc).isoformat()
    if isinstance(v, dict):
        return tuple((k, _norm(x, digits)) for k, x in v.items())
    if hasattr(v, "asDict"):
        return tuple((k, _norm(x, digits)) for k, x in v.asDict().items())
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, digits) for x in v)
    return v


def spark_rows(df, digits: int = 12) -> Counter:
    return Counter(tuple(_norm(x, digits) for x in r) for r in df.collect())


def duck_rows(con, sql: str, digits: int = 12) -> tuple[list[str], Counter]:
    rel = con.sql(sql)
    cols = rel.columns
    return cols, Counter(tuple(_norm(x, digits) for x in r) for r in rel.fetchall())


def diff(df, con, sql: str, digits: int = 12) -> str | None:
    """None when equal; else a short description of the difference."""
    cols, d = duck_rows(con, sql, digits)
    if list(df.columns) != list(cols):
        return f"columns differ: spark={df.columns} sql={cols}"
    s = spark_rows(df, digits)
    if s == d:
        return None
    only_s = list((s - d).elements())[:3]
    only_d = list((d - s).elements())[:3]
    return f"rows differ: spark={sum(s.values())} sql={sum(d.values())}\n only spark: {only_s}\n only sql: {only_d}"
