"""Comparison helpers: a Spark result against a DuckDB reference query over the same tables."""

from __future__ import annotations

import datetime
import decimal
import math
import os

import duckdb

TABLES = [
    "raw_orders",
    "raw_customers",
    "raw_products",
    "wh_dim_customers",
    "wh_dim_products",
    "wh_dim_date",
    "wh_fact_orders",
]


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(folder, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if isinstance(v, decimal.Decimal):
        return float(v)
    if isinstance(v, datetime.datetime):
        return v.replace(tzinfo=None)
    return v


def _key(row):
    return tuple((v is None, str(type(v).__name__) if v is not None else "", v if v is not None else 0) for v in row)


def _close(a, b, rel=1e-9) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        if isinstance(a, float) and math.isnan(a):
            return isinstance(b, float) and math.isnan(b)
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=1e-9)
    return a == b


def rows_of(df) -> list[tuple]:
    return [tuple(_norm(v) for v in r) for r in df.collect()]


def assert_same_rows(spark_rows, duck_rows, ordered: bool = False, rel: float = 1e-9) -> None:
    a = [tuple(_norm(v) for v in r) for r in spark_rows]
    b = [tuple(_norm(v) for v in r) for r in duck_rows]
    assert len(a) == len(b), f"{len(a)} rows vs {len(b)} reference rows"
    if not ordered:
        a, b = sorted(a, key=_key), sorted(b, key=_key)
    for i, (x, y) in enumerate(zip(a, b)):
        assert len(x) == len(y), f"row {i}: {x} vs {y}"
        assert all(_close(p, q, rel) for p, q in zip(x, y)), f"row {i}: {x} != {y}"


def assert_matches_sql(df, folder: str, sql: str, ordered: bool = False, rel: float = 1e-9) -> None:
    ref = duck(folder).execute(sql).fetchall()
    assert_same_rows(df.collect(), ref, ordered, rel)
