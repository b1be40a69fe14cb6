"""Comparing Spark results with DuckDB results row by row."""

from __future__ import annotations

import datetime as dt
import decimal
import math

import duckdb

TABLES = ["clickstream_events", "event_messages", "minute_rollup", "query_log"]


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    return con


def norm(v):
    if v is None or (isinstance(v, float) and math.isnan(v)):
        return None
    if isinstance(v, decimal.Decimal):
        return round(float(v), 6)
    if isinstance(v, float):
        return round(v, 6)
    if isinstance(v, dt.datetime):
        return v.astimezone(dt.timezone.utc).replace(tzinfo=None) if v.tzinfo else v
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    return v


def as_rows(records) -> list[tuple]:
    return sorted((tuple(norm(x) for x in r) for r in records), key=repr)
