"""Sales warehouse: the hand-worked star and comparisons with plain SQL."""

from __future__ import annotations

from datetime import date
from decimal import Decimal
from types import SimpleNamespace

import pytest
from sqlcheck import assert_same_rows

from tessera.operators.quality import KeyViolationError
from tessera.plans import sales
from tessera.plans.shipments import StageError
from tessera.sources.store import TableStore


@pytest.fixture
def order_entry(spark):
    # Made-up order-entry rows: two customers, three products, three orders, four lines.
    clientes = spark.createDataFrame(
        [(1, "Ana", "Curitiba", "PR"), (2, "Bia", "Recife", "PE")],
        "cliente_id BIGINT, nome STRING, cidade STRING, estado STRING")
    produtos = spark.createDataFrame(
        [(10, "Teclado", "Perifericos", Decimal("250.00")), (11, "Mouse", "Perifericos", Decimal("150.00")),
         (12, "Monitor", "Monitores", Decimal("1200.00"))],
        "produto_id BIGINT, nome_produto STRING, categoria STRING, preco_unitario DECIMAL(10,2)")
    pedidos = spark.createDataFrame(
        [(5001, 1, date(2026, 8, 1)), (5002, 2, date(2026, 8, 2)), (5003, 1, date(2026, 8, 5))],
        "pedido_id BIGINT, cliente_id BIGINT, data_pedido DATE")
    itens = spark.createDataFrame(
        [(1, 5001, 10, 1, Decimal("250.00")), (2, 5001, 11, 1, Decimal("150.00")),
         (3, 5002, 12, 1, Decimal("1200.00")), (4, 5003, 11, 2, Decimal("300.00"))],
        "item_id BIGINT, pedido_id BIGINT, produto_id BIGINT, quantidade INT, valor_pago DECIMAL(10,2)")
    return sales.OrderEntry(clientes, produtos, pedidos, itens)


def test_hand_worked_star(order_entry):
    star = sales.build_star(order_entry)
    fact = [tuple(r) for r in star.fato_vendas.orderBy("sk_venda").collect()]
    assert fact == [
        (1, 1, 1, 20260801, 5001, 1, Decimal("250.00")),
        (2, 1, 2, 20260801, 5001, 1, Decimal("150.00")),
        (3, 2, 3, 20260802, 5002, 1, Decimal("1200.00")),
        (4, 1, 2, 20260805, 5003, 2, Decimal("300.00")),
    ]
    months = {(r["ano"], r["mes"], r["nome_mes"]) for r in star.dim_tempo.collect()}
    assert months == {(2026, 8, "August")}


def test_repeated_key_stops_the_build(spark, order_entry):
    doubled = sales.OrderEntry(order_entry.clientes, order_entry.produtos, order_entry.pedidos,
                               order_entry.itens.unionByName(order_entry.itens.limit(1)))
    with pytest.raises(StageError) as err:
        sales.build_star(doubled)
    assert isinstance(err.value.__cause__, KeyViolationError)


@pytest.mark.parametrize("query, sql", [
    (sales.oltp_key_check, sales.KEY_CHECK_SQL),
    (sales.sales_customer_dimension, sales.CUSTOMER_DIMENSION_SQL),
    (sales.sales_product_dimension, sales.PRODUCT_DIMENSION_SQL),
    (sales.sales_date_dimension, sales.DATE_DIMENSION_SQL),
    (sales.sales_fact_enriched, sales.FACT_ENRICHED_SQL),
    (sales.sales_fact_loss_audit, sales.FACT_LOSS_SQL),
    (sales.sales_revenue_by_category, sales.REVENUE_BY_CATEGORY_SQL),
])
def test_matches_sql(spark, sf001, query, sql):
    assert_same_rows(query(spark, sf001), sql, sf001)


def test_build_publishes_and_exports(spark, sf0001):
    fact = sales.sales_warehouse_build(spark, sf0001)
    assert_same_rows(fact, sales.FACT_SQL, sf0001)
    exported = {r["tabela"]: r["linhas"] for r in sales.sales_star_export(spark, sf0001).collect()}
    assert exported["fato_vendas"] == fact.count()
    assert set(exported) == {"fato_vendas", "dim_cliente", "dim_produto", "dim_tempo"}


def test_export_reads_back_as_the_same_rows(spark, scratch):
    # Made-up names with the characters that delimited text must protect.
    names = spark.createDataFrame([(1, 'a "quoted", name'), (2, "two\nlines")], "k LONG, nome STRING")
    counts = sales.export_star(spark, SimpleNamespace(**dict.fromkeys(sales.STAR_TABLES, names)), f"{scratch}/export")
    assert {r["linhas"] for r in counts.collect()} == {2}
    back = spark.read.csv(f"{scratch}/export/dim_cliente", header=True, escape='"', multiLine=True, schema=names.schema)
    assert sorted(back.collect()) == sorted(names.collect())


def test_refresh_keeps_known_keys_and_numbers_new_members_after_them(spark, order_entry, scratch):
    store = TableStore(spark, scratch)
    key = lambda r: r.item_id
    first = sorted(sales.refresh_star(order_entry, store).collect(), key=key)
    assert [(r.item_id, r.sk_cliente, r.nk_cliente, r.sk_produto, r.nk_produto) for r in first] == [
        (1, 1, 1, 1, 10), (2, 1, 1, 2, 11), (3, 2, 2, 3, 12), (4, 1, 1, 2, 11)]
    assert sorted(sales.refresh_star(order_entry, store).collect(), key=key) == first

    # Made-up changes: customer 1 is gone, 2 moved and has no city, 0 and 7 are new; a product is new and cheaper.
    clientes = spark.createDataFrame([(7, "Caio", "Natal", "RN"), (2, "Bia", None, "SP"), (0, "Davi", "Belem", "PA")], order_entry.clientes.schema)
    produtos = order_entry.produtos.where("produto_id <> 12").unionByName(
        spark.createDataFrame([(9, "Cabo", "Perifericos", Decimal("9.00")), (12, "Monitor", "Monitores", Decimal("999.00"))], order_entry.produtos.schema))
    pedidos = order_entry.pedidos.unionByName(spark.createDataFrame([(5004, 0, date(2026, 9, 1)), (5005, 7, date(2026, 9, 1))], order_entry.pedidos.schema))
    itens = order_entry.itens.unionByName(spark.createDataFrame(
        [(5, 5004, 9, 1, Decimal("9.00")), (6, 5005, 12, 1, Decimal("999.00"))], order_entry.itens.schema))
    changed = sales.OrderEntry(clientes, produtos, pedidos, itens)
    second = sorted(sales.refresh_star(changed, store).collect(), key=key)
    assert [(r.item_id, r.sk_cliente, r.nk_cliente, r.sk_produto, r.nk_produto) for r in second] == [
        (3, 2, 2, 3, 12), (5, 3, 0, 4, 9), (6, 4, 7, 3, 12)]
    stored = store.current(sales.STAR)[0]
    customers = {tuple(r) for r in spark.read.parquet(f"{stored}/dim_cliente").collect()}
    assert customers == {(1, 1, "Ana", "Curitiba", "PR"), (2, 2, "Bia", None, "SP"), (3, 0, "Davi", "Belem", "PA"), (4, 7, "Caio", "Natal", "RN")}
    assert {r.preco_unitario for r in spark.read.parquet(f"{stored}/dim_produto").where("nk_produto = 12").collect()} == {Decimal("999.00")}

    # A run that fails changes nothing.
    with pytest.raises(StageError):
        sales.refresh_star(sales.OrderEntry(clientes.unionByName(clientes), produtos, pedidos, itens), store)
    assert store.current(sales.STAR)[0] == stored
    assert spark.read.parquet(f"{stored}/fato_vendas").count() == 3
