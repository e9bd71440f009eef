"""Compare Spark results with DuckDB results as multisets of rows."""

from __future__ import annotations

import datetime
import decimal
import math

import duckdb

TABLES = ("web_lines", "web_lines_later", "wiki_lines", "device_export")


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{folder}/{name}.parquet')")
    return con


def _norm(value):
    if isinstance(value, float):
        return value
    if isinstance(value, decimal.Decimal):
        return int(value) if value == value.to_integral_value() else float(value)
    if isinstance(value, datetime.datetime):
        if value.tzinfo is not None:
            value = value.astimezone(datetime.timezone.utc).replace(tzinfo=None)
        return value
    if isinstance(value, (list, tuple)):
        return tuple(_norm(v) for v in value)
    return value


def _sort_key(row):
    return tuple(
        (0, round(v, 5)) if isinstance(v, float) else (1, "") if v is None else (2, repr(v)) for v in row
    )


def _close(a, b) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9)
    if isinstance(a, (int, float)) and isinstance(b, (int, float)) and not isinstance(a, bool):
        return math.isclose(float(a), float(b), rel_tol=1e-9, abs_tol=1e-9)
    return a == b


def assert_same_rows(spark_rows, duck_rows, columns=None) -> None:
    left = sorted((tuple(_norm(v) for v in r) for r in spark_rows), key=_sort_key)
    right = sorted((tuple(_norm(v) for v in r) for r in duck_rows), key=_sort_key)
    assert len(left) == len(right), f"row counts differ: spark {len(left)} vs duckdb {len(right)}"
    for a, b in zip(left, right):
        assert len(a) == len(b), f"column counts differ: {a} vs {b}"
        if not all(_close(x, y) for x, y in zip(a, b)):
            raise AssertionError(f"rows differ: spark {a} vs duckdb {b} (columns {columns})")
