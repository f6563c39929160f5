"""Compare a Spark result with a SQL statement run by DuckDB on the same tables."""

from __future__ import annotations

import math
import os
import re
from datetime import datetime, timezone
from decimal import Decimal

import duckdb


def duckdb_rows(sql: str, base_dir: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    for name in re.findall(r"\b(?:FROM|JOIN)\s+([a-z_]+)", sql, flags=re.IGNORECASE):
        path = os.path.join(base_dir, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE OR REPLACE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v, digits: int):
    if isinstance(v, datetime) and v.tzinfo is not None:
        return v.astimezone(timezone.utc).replace(tzinfo=None)
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, digits)
    if isinstance(v, Decimal):
        return round(float(v), digits)
    return v


def assert_same_rows(df, sql: str, base_dir: str, digits: int = 9) -> None:
    cols, expected = duckdb_rows(sql, base_dir)
    assert list(df.columns) == cols, (df.columns, cols)
    actual = [tuple(r) for r in df.collect()]
    def key(r):
        return tuple((x is None, str(x)) for x in r)

    a = sorted((tuple(_norm(x, digits) for x in r) for r in actual), key=key)
    e = sorted((tuple(_norm(x, digits) for x in r) for r in expected), key=key)
    assert len(a) == len(e), (len(a), len(e))
    mismatches = [(x, y) for x, y in zip(a, e) if x != y]
    assert not mismatches, mismatches[:5]
