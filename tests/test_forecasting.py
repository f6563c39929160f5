"""Monthly series: the hand-worked projection and comparisons with plain SQL."""

from __future__ import annotations

from datetime import date

import pytest
from pyspark.sql import functions as F
from sqlcheck import assert_same_rows

from tessera.plans import forecasting as fc


def test_hand_worked_projection(spark):
    series = spark.createDataFrame(
        [(1, date(2026, 7, 1), 100.0), (1, date(2026, 8, 1), 130.0), (1, date(2026, 9, 1), 120.0)],
        "serie_id BIGINT, Data DATE, Vendas DOUBLE")
    drift = fc.mean_step(series, "serie_id", "Data", "Vendas")
    assert drift.first().drift == pytest.approx(10.0)
    rows = {r.h: r for r in fc.scenario_forecast(drift).collect()}
    assert str(rows[1].mes) == "2026-10-01"
    assert (rows[1].base, rows[1].otimista, rows[1].pessimista) == pytest.approx((130, 131.5, 127.5))
    assert (rows[2].base, rows[2].otimista, rows[2].pessimista) == pytest.approx((189, 193.05, 182.25))
    assert (rows[3].base, rows[3].otimista, rows[3].pessimista) == pytest.approx((202.5, 208.575, 192.375))
    assert (rows[4].base, rows[4].otimista, rows[4].pessimista) == pytest.approx((160, 166, 150))
    assert rows[2].margem == pytest.approx(1131.37, abs=0.01)
    assert rows[4].inferior == pytest.approx(160 - 1600)


def test_single_month_has_no_drift(spark):
    series = spark.createDataFrame([(7, date(2026, 6, 1), 5.0)], "serie_id BIGINT, Data DATE, Vendas DOUBLE")
    drift = fc.mean_step(series, "serie_id", "Data", "Vendas")
    assert drift.first().drift is None
    assert fc.scenario_forecast(drift).count() == 0
    assert fc.month_spine(drift).count() == 12


def test_report_text(spark):
    df = spark.createDataFrame([(13456.9,), (1131.37,), (999.99,), (-1234.5,)], "base DOUBLE")
    from tessera.functions.values import thousands_dots
    from pyspark.sql import functions as F
    out = [r[0] for r in df.select(thousands_dots(F.col("base").cast("long"))).collect()]
    assert out == ["13.456", "1.131", "999", "-1.234"]


@pytest.mark.parametrize("query, sql", [
    (fc.series_drift, fc.SERIES_DRIFT_SQL),
    (fc.forecast_month_spine, fc.MONTH_SPINE_SQL),
    (fc.sales_running_total, fc.RUNNING_TOTAL_SQL),
    (fc.sales_scenario_forecast, fc.SCENARIO_FORECAST_SQL),
    (fc.forecast_backtest, fc.BACKTEST_SQL),
    (fc.forecast_learned_band, fc.LEARNED_BAND_SQL),
])
def test_matches_sql(spark, sf001, query, sql):
    assert_same_rows(query(spark, sf001), sql, sf001, digits=6)


def test_shocks_are_shared_and_accumulate(spark):
    series = spark.createDataFrame(
        [(1, date(2026, 7, 1), 100.0), (1, date(2026, 8, 1), 130.0), (1, date(2026, 9, 1), 120.0)],
        "serie_id BIGINT, Data DATE, Vendas DOUBLE")
    shocks = spark.createDataFrame([(1, date(2026, 10, 1), 5.0), (1, date(2027, 1, 1), -2.0)],
                                   "serie_id BIGINT, mes DATE, choque DOUBLE")
    drift = fc.mean_step(series, "serie_id", "Data", "Vendas")
    rows = {r.h: r for r in fc.scenario_forecast(drift, shocks=shocks).collect()}
    assert rows[1].base == pytest.approx(135.0) and rows[1].otimista == pytest.approx(136.5)
    assert rows[2].base == pytest.approx((120 + 20 + 5) * 1.35)
    assert rows[4].pessimista == pytest.approx(120 + 30 + 5 - 2)


def test_backtest_of_three_made_up_months(spark):
    # Made-up sales: one forecast (160 for the third month) can be compared.
    rows = [(1, "2026-07-01", 100.0), (1, "2026-08-01", 130.0), (1, "2026-09-01", 120.0)]
    series = spark.createDataFrame(rows, "serie_id BIGINT, Data STRING, Vendas DOUBLE").selectExpr(
        "serie_id", "CAST(Data AS DATE) AS Data", "Vendas"
    )
    assert [tuple(r) for r in fc.backtest(series).collect()] == [(1, 1, 1, 40.0, 40.0, 10.0, 1.0)]


def test_learned_band_needs_nine_errors_and_holds_as_often_as_it_says(spark):
    # Made-up sales: 30 series of 120 months that wander at random around a level.
    import random

    rng = random.Random(1)
    rows = [(s, f"{2016 + m // 12}-{m % 12 + 1:02d}-01", 1000 + rng.gauss(0, 50)) for s in range(30) for m in range(120)]
    rows += [(99, f"2026-{m:02d}-01", 10.0 * m) for m in range(1, 7)]
    series = spark.createDataFrame(rows, "serie_id LONG, Data STRING, Vendas DOUBLE").withColumn("Data", F.col("Data").cast("date"))
    got = fc.learned_band(series).collect()
    short = [r for r in got if r.serie_id == 99]
    assert [r.erros for r in sorted(short, key=lambda r: r.h)] == [4, 3, 2, 1] + [0] * 8
    assert all(r.margem is None and r.inferior is None and r.testados == 0 and r.cobertura is None for r in short)
    first = [r for r in got if r.h == 1 and r.serie_id != 99]
    tried = sum(r.testados for r in first)
    assert 0.85 < sum(r.cobertura * r.testados for r in first) / tried < 0.95
