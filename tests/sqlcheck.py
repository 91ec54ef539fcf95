"""Comparing a DataFrame with a DuckDB statement over the same Parquet tables, as multisets of rows."""

from __future__ import annotations

import datetime as dt
import decimal
import glob
import math
import os
from collections import Counter

import duckdb


def duckdb_rows(folder: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    for path in glob.glob(os.path.join(folder, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    cursor = con.execute(sql)
    columns = [d[0] for d in cursor.description]
    return columns, cursor.fetchall()


def normal(value):
    """A hashable, comparable form of one value from either engine."""
    if value is None:
        return None
    if isinstance(value, float):
        if math.isnan(value):
            return "NaN"
        return float(f"{value:.10g}")
    if isinstance(value, decimal.Decimal):
        return float(f"{float(value):.10g}")
    if isinstance(value, dt.datetime):
        return value.replace(tzinfo=None)
    if hasattr(value, "asDict"):
        return tuple((k, normal(v)) for k, v in value.asDict().items())
    if isinstance(value, dict):
        return tuple((k, normal(v)) for k, v in value.items())
    if isinstance(value, (list, tuple)):
        return tuple(normal(v) for v in value)
    return value


def compare(frame, folder: str, sql: str) -> list[str]:
    """Differences between the frame's rows and the statement's rows; empty when they agree."""
    problems = []
    columns, expected_rows = duckdb_rows(folder, sql)
    if [c.lower() for c in frame.columns] != [c.lower() for c in columns]:
        problems.append(f"columns differ: {frame.columns} vs {columns}")
        return problems
    got = Counter(tuple(normal(v) for v in row) for row in frame.collect())
    want = Counter(tuple(normal(v) for v in row) for row in expected_rows)
    if got != want:
        extra = list((got - want).items())[:5]
        missing = list((want - got).items())[:5]
        problems.append(f"{sum((got - want).values())} rows only in Spark, e.g. {extra}")
        problems.append(f"{sum((want - got).values())} rows only in SQL, e.g. {missing}")
    return problems
