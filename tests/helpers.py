"""Comparison helpers shared by the tests."""

from __future__ import annotations

import math

import duckdb

TABLES = ("trips", "trip_files", "route_cache", "route_fetches")


def normalize(v, digits: int = 6):
    """A hashable, order-insensitive-ready form of a Spark or DuckDB value."""
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        if math.isinf(v):
            return v
        return round(v, digits)
    if hasattr(v, "asDict"):
        return normalize(v.asDict(recursive=True), digits)
    if isinstance(v, dict):
        return tuple(sorted((k, normalize(x, digits)) for k, x in v.items()))
    if isinstance(v, (list, tuple)):
        return tuple(normalize(x, digits) for x in v)
    if hasattr(v, "isoformat"):
        return str(v)
    return v


def spark_rows(df, digits: int = 6) -> list:
    cols = df.columns
    return sorted((tuple(normalize(r[c], digits) for c in cols) for r in df.collect()), key=repr)


def duckdb_rows(sql: str, data_dir: str, digits: int = 6) -> tuple[list[str], list]:
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    rows = con.execute(sql).fetchall()
    cols = [c[0] for c in con.description]
    con.close()
    return cols, sorted((tuple(normalize(x, digits) for x in r) for r in rows), key=repr)
