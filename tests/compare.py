"""Comparing result bags from Spark and from DuckDB reference SQL."""

from __future__ import annotations

import datetime as dt
import decimal
import os

import duckdb


def duck(base: str) -> duckdb.DuckDBPyConnection:
    """A DuckDB connection with every input table of ``base`` as a view."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in os.listdir(base):
        if name.endswith(".parquet"):
            table = name[: -len(".parquet")]
            con.execute(f"CREATE VIEW {table} AS SELECT * FROM read_parquet('{base}/{name}')")
    return con


def norm_value(v):
    if isinstance(v, float):
        return round(v, 9)
    if isinstance(v, decimal.Decimal):
        return round(float(v), 9)
    if isinstance(v, (list, tuple)):
        return tuple(norm_value(x) for x in v)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    return v


def as_bag(rows) -> list[tuple]:
    out = [tuple(norm_value(v) for v in r) for r in rows]
    return sorted(out, key=lambda t: tuple((x is None, str(type(x)), x if x is not None else 0) for x in t))


def sql_rows(base: str, sql: str) -> list[tuple]:
    con = duck(base)
    try:
        return as_bag(con.execute(sql).fetchall())
    finally:
        con.close()


def assert_same_bag(spark_df, expected: list[tuple]):
    got = as_bag(spark_df.collect())
    assert len(got) == len(expected), f"{len(got)} rows, expected {len(expected)}"
    for a, b in zip(got, expected):
        assert a == b, f"{a} != {b}"
