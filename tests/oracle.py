"""Run reference SQL in DuckDB over the same Parquet tables and compare results."""

from __future__ import annotations

import datetime
import decimal
import glob
import os
from collections import Counter

import duckdb


def duck_connect(root: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for path in sorted(glob.glob(os.path.join(root, "*.parquet"))):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def norm(value):
    """Make Spark and DuckDB values comparable: decimals by value, structs as tuples."""
    if value is None:
        return None
    if isinstance(value, bool):
        return value
    if isinstance(value, (int, decimal.Decimal)):
        return decimal.Decimal(value).normalize() if isinstance(value, decimal.Decimal) \
            else value
    if isinstance(value, float):
        return round(value, 6)
    if isinstance(value, dict):
        return tuple(norm(v) for v in value.values())
    if isinstance(value, (list, tuple)):
        return tuple(norm(v) for v in value)
    if hasattr(value, "asDict"):
        return tuple(norm(v) for v in value)
    if isinstance(value, (datetime.datetime, datetime.date, str)):
        return value
    return value


def rows_of_spark(df) -> list[tuple]:
    return [tuple(norm(v) for v in row) for row in df.collect()]


def rows_of_sql(root: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duck_connect(root)
    rel = con.execute(sql)
    cols = [d[0] for d in rel.description]
    rows = [tuple(norm(v) for v in row) for row in rel.fetchall()]
    return cols, rows


def assert_matches_sql(df, root: str, sql: str) -> None:
    cols, expected = rows_of_sql(root, sql)
    assert list(df.columns) == cols, (df.columns, cols)
    actual = rows_of_spark(df)
    a, e = Counter(actual), Counter(expected)
    if a != e:
        missing = list((e - a).elements())[:5]
        extra = list((a - e).elements())[:5]
        raise AssertionError(
            f"{len(actual)} rows vs {len(expected)} expected;\n"
            f"missing {missing}\nextra {extra}")
