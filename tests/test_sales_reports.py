"""Reports on the sales star: hand-worked baskets, comparisons with plain SQL, and totals that must agree."""

from __future__ import annotations

from datetime import date
from decimal import Decimal

import pytest
from pyspark.sql import functions as F
from sqlcheck import assert_same_rows

from tessera.plans import sales_reports


def test_pairs_of_hand_worked_orders(spark):
    # Made-up orders: {1, 2}, {1, 2, 2}, {1} and {3}.
    lines = spark.createDataFrame([(1, 1), (1, 2), (2, 1), (2, 2), (2, 2), (3, 1), (4, 3)], "pedido_id LONG, produto_id LONG")
    names = spark.createDataFrame([(1, "Mouse"), (2, "Cabo"), (3, "Monitor")], "produto_id LONG, nome_produto STRING")
    pairs = sales_reports.product_pairs(lines, names)
    assert [tuple(r) for r in pairs.collect()] == [(1, 2, "Mouse", "Cabo", 2, 3, 2, 4 / 3)]
    assert sales_reports.product_pairs(lines.limit(0), names).count() == 0


def test_months_and_states_of_either_side(spark):
    # Made-up lines and shipments: one state written in three ways, one without a name, one side missing.
    lines = spark.createDataFrame(
        [(1, date(2026, 5, 1), "SP", Decimal("80.00")), (1, date(2026, 5, 1), "SP", Decimal("20.00")),
         (2, date(2026, 5, 9), "sp ", Decimal("100.00")), (3, date(2026, 5, 9), "", Decimal("0.00"))],
        "pedido_id LONG, data_pedido DATE, estado STRING, valor_pago DECIMAL(10,2)")
    shipments = spark.createDataFrame(
        [("2026-05", " sp", Decimal("50.00000")), ("2026-05", None, Decimal("1.00000")), ("2026-06", "rj", Decimal("7.50000"))],
        "mes STRING, estado STRING, valor_frete_brl DECIMAL(18,5)")
    report = sales_reports.freight_to_revenue(lines, shipments)
    assert {tuple(r) for r in report.collect()} == {
        ("2026-05", "sp", Decimal("200.00"), 2, Decimal("50.00000"), 1, 25.0),
        ("2026-05", None, Decimal("0.00"), 1, Decimal("1.00000"), 1, None),
        ("2026-06", "rj", Decimal("0.00"), 0, Decimal("7.50000"), 1, None),
    }
    types = dict(report.dtypes)
    assert (types["receita"], types["frete_brl"]) == ("decimal(20,2)", "decimal(28,5)")


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("query, sql", [
    (sales_reports.sales_product_pairs, sales_reports.PRODUCT_PAIRS_SQL),
    (sales_reports.freight_to_revenue_by_state, sales_reports.FREIGHT_TO_REVENUE_SQL),
], ids=["pairs", "freight"])
def test_matches_sql(spark, data_root, folder, query, sql):
    base = f"{data_root}/{folder}"
    assert_same_rows(query(spark, base), sql, base)


def test_pairs_stay_within_their_products(spark, sf001):
    pairs = sales_reports.sales_product_pairs(spark, sf001)
    assert pairs.where(F.col("pedidos_juntos") > F.least("pedidos_a", "pedidos_b")).count() == 0
