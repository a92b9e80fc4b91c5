"""Comparison helpers for tests."""

from __future__ import annotations

import datetime
import math
from collections import Counter


def normal(value, digits: int = 9):
    if isinstance(value, float):
        if math.isnan(value):
            return "nan"
        return round(value, digits)
    if isinstance(value, (list, tuple)):
        return tuple(normal(v, digits) for v in value)
    if isinstance(value, datetime.datetime):
        return value.replace(tzinfo=None)
    return value


def bag(rows, digits: int = 9) -> Counter:
    """Rows as a multiset of normalised tuples (order is ignored)."""
    return Counter(tuple(normal(v, digits) for v in row) for row in rows)


def duckdb_rows(sql: str, tables: dict[str, str]):
    import duckdb

    con = duckdb.connect()
    for name, path in tables.items():
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    result = con.execute(sql)
    cols = [d[0] for d in result.description]
    return cols, result.fetchall()
