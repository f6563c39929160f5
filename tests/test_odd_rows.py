"""Queries against plain SQL on the small tables with nulls, repeated rows and
repeated keys, where cleaning and de-duplication rules are put to work."""

from __future__ import annotations

import pytest

from tessera.plans import forecasting


def test_running_total_is_exact(spark, sf001):
    from sqlcheck import duckdb_rows
    got = sorted(tuple(r) for r in forecasting.sales_running_total(spark, sf001).collect())
    _, expected = duckdb_rows(forecasting.RUNNING_TOTAL_SQL, sf001)
    assert got == sorted(tuple(r) for r in expected)
