"""Distributed numbering, running sums and the exact median, against Python."""

from __future__ import annotations

import statistics
from decimal import Decimal

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tessera.operators.keys import prefix_sum, surrogate_key
from tessera.operators.quality import exact_median

values = st.lists(st.one_of(st.none(), st.integers(-50, 50)), min_size=0, max_size=60)


@settings(max_examples=6, deadline=None)
@given(values, st.integers(1, 9))
def test_keys_are_one_to_n_in_order_under_any_partitioning(spark, xs, parts):
    rows = [(i, x) for i, x in enumerate(xs)]
    df = spark.createDataFrame(rows, "i INT, x INT").repartition(parts)
    keyed = surrogate_key(df, [F.col("x").asc_nulls_last(), F.col("i").asc()], "k", partitions=parts)
    got = sorted((r.k, r.x, r.i) for r in keyed.collect())
    expected = sorted(rows, key=lambda r: (r[1] is None, r[1] if r[1] is not None else 0, r[0]))
    assert [k for k, _, _ in got] == list(range(1, len(rows) + 1))
    assert [(i, x) for _, x, i in got] == expected


@settings(max_examples=6, deadline=None)
@given(st.lists(st.integers(0, 9), min_size=1, max_size=60, unique=True), st.integers(1, 7))
def test_prefix_sum_equals_running_total(spark, keys, parts):
    rows = [(k, k * 3 + 1) for k in keys]
    df = spark.createDataFrame(rows, "k INT, v LONG").repartition(parts)
    got = {r.k: r.before for r in prefix_sum(df, [F.col("k").asc()], "v", "before", partitions=parts).collect()}
    running, expected = 0, {}
    for k, v in sorted(rows):
        expected[k] = running
        running += v
    assert got == expected


@settings(max_examples=8, deadline=None)
@given(values)
def test_exact_median_matches_python(spark, xs):
    df = spark.createDataFrame([(Decimal(x) if x is not None else None,) for x in xs], "v DECIMAL(12,2)")
    median, present, missing = exact_median(df, "v")
    present_values = [x for x in xs if x is not None]
    assert present == len(present_values) and missing == len(xs) - len(present_values)
    if present_values:
        assert Decimal(median) == Decimal(str(statistics.median(present_values)))
    else:
        assert median is None
