"""Sales warehouse: normalised order-entry tables -> sales star -> export.

The job loads the four order-entry tables in their declared types and
checks that each first column is a key, builds the customer, product and
date dimensions, builds one fact row per order line that reaches a known
order, customer, product and date (others drop out and are counted),
publishes the star and exports each table as delimited text with a header.
"""

from __future__ import annotations

import hashlib
from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.functions.dates import date_key, year_month
from tessera.operators.keys import surrogate_key
from tessera.operators.quality import KeyViolationError, key_violations
from tessera.operators.star import date_dimension, entity_dimension, merge_dimension
from tessera.plans.shipments import stage
from tessera.session import checkpointed, output_root, run_folder
from tessera.sources.store import TableStore
from tessera.sources.tables import read_table

# Each order-entry table and its primary key (its first column).
ORDER_ENTRY_KEYS = {
    "oltp_clientes": "cliente_id",
    "oltp_produtos": "produto_id",
    "oltp_pedidos": "pedido_id",
    "oltp_itens_pedido": "item_id",
}


@dataclass
class OrderEntry:
    clientes: DataFrame
    produtos: DataFrame
    pedidos: DataFrame
    itens: DataFrame


def read_order_entry(spark: SparkSession, base_dir: str) -> OrderEntry:
    return OrderEntry(*(read_table(spark, base_dir, name) for name in ORDER_ENTRY_KEYS))


def key_report(tables: OrderEntry) -> DataFrame:
    """tabela, chave, ocorrencias for every null or repeated primary key."""
    parts = []
    for (name, key), df in zip(ORDER_ENTRY_KEYS.items(), vars(tables).values()):
        bad = key_violations(df, [key])
        parts.append(bad.select(F.lit(name).alias("tabela"), F.col(key).alias("chave"), "ocorrencias"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def require_keys(tables: OrderEntry) -> OrderEntry:
    bad = key_report(tables).limit(1).collect()
    if bad:
        raise KeyViolationError(f"order-entry key violated: {bad[0].asDict()}")
    return tables


# Natural key, attributes, and names of the surrogate and natural key of both entity dimensions.
CUSTOMER = ("cliente_id", ["nome", "cidade", "estado"], "sk_cliente", "nk_cliente")
PRODUCT = ("produto_id", ["nome_produto", "categoria", "preco_unitario"], "sk_produto", "nk_produto")


def customer_dimension(clientes: DataFrame) -> DataFrame:
    return entity_dimension(clientes, *CUSTOMER)


def product_dimension(produtos: DataFrame) -> DataFrame:
    return entity_dimension(produtos, *PRODUCT)


def order_dates(pedidos: DataFrame) -> DataFrame:
    return date_dimension(pedidos, "data_pedido", with_month_name=True)


def fact_lines(
    tables: OrderEntry, dim_customer: DataFrame, dim_product: DataFrame, keep: Sequence[Column] = ()
) -> DataFrame:
    """Order lines with their dimension keys; lines missing an order, customer,
    product or date drop out.  Revenue is the amount paid for the line.
    Columns ``keep`` of the joined order-entry tables come last."""
    orders = tables.pedidos.where(F.col("data_pedido").isNotNull())
    lines = (
        tables.itens.join(orders, "pedido_id", "inner")
        .join(dim_customer.select("sk_cliente", F.col("nk_cliente").alias("cliente_id")), "cliente_id")
        .join(dim_product.select("sk_produto", F.col("nk_produto").alias("produto_id")), "produto_id")
        .select(
            "item_id", "sk_cliente", "sk_produto",
            date_key("data_pedido").alias("sk_tempo"),
            F.col("pedido_id").alias("nk_pedido_id"),
            "quantidade",
            F.col("valor_pago").alias("receita"),
            *keep,
        )
    )
    return lines


def key_fact(lines: DataFrame) -> DataFrame:
    """Number the fact lines 1..n without gaps, in order-line id order."""
    keyed = surrogate_key(lines, [F.col("item_id").asc()], "sk_venda")
    return keyed.select("sk_venda", "sk_cliente", "sk_produto", "sk_tempo", "nk_pedido_id", "quantidade", "receita")


def loss_reasons(tables: OrderEntry) -> DataFrame:
    """Each order line with the first reason it misses the fact, or 'kept'."""
    orders = tables.pedidos.select("pedido_id", "cliente_id", "data_pedido", F.lit(True).alias("__order"))
    customers = tables.clientes.select("cliente_id", F.lit(True).alias("__customer"))
    products = tables.produtos.select("produto_id", F.lit(True).alias("__product"))
    joined = (
        tables.itens.select("item_id", "pedido_id", "produto_id")
        .join(orders, "pedido_id", "left")
        .join(customers, "cliente_id", "left")
        .join(products, "produto_id", "left")
    )
    motivo = (
        F.when(F.col("__order").isNull(), "unknown_order")
        .when(F.col("__customer").isNull(), "unknown_customer")
        .when(F.col("__product").isNull(), "unknown_product")
        .when(F.col("data_pedido").isNull(), "null_date")
        .otherwise("kept")
    )
    return joined.select("item_id", motivo.alias("motivo"))


@dataclass
class SalesStar:
    """The sales star.  Fact lines are numbered on first use of the fact."""

    dim_cliente: DataFrame
    dim_produto: DataFrame
    dim_tempo: DataFrame
    lines: DataFrame

    @cached_property
    def fato_vendas(self) -> DataFrame:
        with stage("fact keys"):
            return key_fact(self.lines)


def build_star(tables: OrderEntry) -> SalesStar:
    with stage("key check"):
        require_keys(tables)
    with stage("dimensions"):
        dim_customer = customer_dimension(tables.clientes)
        dim_product = product_dimension(tables.produtos)
        dim_date = order_dates(tables.pedidos)
    with stage("fact"):
        fact = fact_lines(tables, dim_customer, dim_product)
    return SalesStar(dim_customer, dim_product, dim_date, fact)


def enriched(star: SalesStar) -> DataFrame:
    return (
        star.lines.join(star.dim_cliente, "sk_cliente")
        .join(star.dim_produto, "sk_produto")
        .join(star.dim_tempo, "sk_tempo")
        .select(
            "nk_pedido_id", "nk_cliente", "nome", "estado", "nk_produto", "nome_produto",
            "categoria", "data_completa", "ano", "nome_mes", "quantidade", "receita",
        )
    )


def revenue_by_category(star: SalesStar) -> DataFrame:
    """Monthly revenue, units, orders and customers of each product category.

    The share of the month and the revenue a year earlier come from windows
    over the aggregated rows only.
    """
    date = F.to_date(F.col("sk_tempo").cast("string"), "yyyyMMdd")
    monthly = (
        star.lines.join(star.dim_produto.select("sk_produto", "categoria"), "sk_produto")
        .groupBy(F.trunc(date, "month").alias("inicio"), "categoria")
        .agg(
            F.sum("receita").alias("receita"),
            F.coalesce(F.sum("quantidade"), F.lit(0)).alias("quantidade"),
            F.countDistinct("nk_pedido_id").alias("pedidos"),
            F.countDistinct("sk_cliente").alias("clientes"),
        )
    )
    total = F.sum("receita").over(Window.partitionBy("inicio")).cast("double")
    month_number = 12 * F.year("inicio") + F.month("inicio")
    year_earlier = Window.partitionBy("categoria").orderBy(month_number).rangeBetween(-12, -12)
    return monthly.select(
        year_month("inicio").alias("mes"), "categoria", "receita", "quantidade", "pedidos", "clientes",
        F.when(total != 0, 100 * F.col("receita").cast("double") / total).alias("percentual"),
        F.max("receita").over(year_earlier).alias("receita_ano_anterior"),
    )


STAR = "estrela"
STAR_TABLES = ("fato_vendas", "dim_cliente", "dim_produto", "dim_tempo")


def export_star(spark: SparkSession, star: SalesStar, root: str) -> DataFrame:
    """Each star table as delimited text with a header row in ``root/<table>``.

    ``root`` should be a new folder: an export never removes an earlier one.
    Quotes are doubled, as spreadsheets expect.  Returns tabela and linhas.
    """
    counts = []
    for name in STAR_TABLES:
        with stage(f"export {name}"):
            table = getattr(star, name)
            table.write.csv(f"{root}/{name}", header=True, escape='"')
            counts.append((name, table.count()))
    return spark.createDataFrame(counts, "tabela STRING, linhas BIGINT")


def refresh_star(tables: OrderEntry, store: TableStore) -> DataFrame:
    """Bring a stored star up to date with the order-entry tables; returns the fact lines with all their keys.

    Customers and products keep the surrogate keys of the stored star, also
    those that the source no longer has, which no line points to.  The four
    tables are switched together, so a run that fails changes nothing.
    """
    with stage("key check"):
        require_keys(tables)
    with stage("dimensions"):
        merged = {}
        stored = f"{store.current(STAR)[0]}/" if store.has(STAR) else None
        for name, source, about in (("dim_cliente", tables.clientes, CUSTOMER), ("dim_produto", tables.produtos, PRODUCT)):
            merged[name] = checkpointed(
                merge_dimension(store.spark.read.parquet(stored + name), source, *about) if stored
                else entity_dimension(source, *about)
            )
    with stage("fact"):
        # Only members that the source still has.
        customers = merged["dim_cliente"].join(tables.clientes.select(F.col("cliente_id").alias("nk_cliente")), "nk_cliente", "left_semi")
        products = merged["dim_produto"].join(tables.produtos.select(F.col("produto_id").alias("nk_produto")), "nk_produto", "left_semi")
        natural = [F.col("cliente_id").alias("nk_cliente"), F.col("produto_id").alias("nk_produto")]
        lines = checkpointed(fact_lines(tables, customers, products, keep=natural))
    with stage("write"):
        store.publish_together(merged | {"dim_tempo": order_dates(tables.pedidos), "fato_vendas": key_fact(lines)}, STAR)
    return lines.select(
        "item_id", "nk_pedido_id", "sk_cliente", "nk_cliente", "sk_produto", "nk_produto", "sk_tempo", "quantidade", "receita"
    )


def publish_star(spark: SparkSession, star: SalesStar, root: str) -> dict[str, str]:
    store = TableStore(spark, root)
    written = {}
    for name in STAR_TABLES:
        with stage(f"write {name}"):
            written[name] = store.publish(getattr(star, name), name)
    return written


# ---------------------------------------------------------------- queries

def oltp_key_check(spark: SparkSession, base_dir: str) -> DataFrame:
    """Null or repeated primary keys of the four order-entry tables."""
    return key_report(read_order_entry(spark, base_dir))


def sales_customer_dimension(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every order-entry customer with a surrogate key."""
    return customer_dimension(read_order_entry(spark, base_dir).clientes)


def sales_product_dimension(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every catalogue product with a surrogate key."""
    return product_dimension(read_order_entry(spark, base_dir).produtos)


def sales_date_dimension(spark: SparkSession, base_dir: str) -> DataFrame:
    """One row per observed order date, with its English month name."""
    return order_dates(read_order_entry(spark, base_dir).pedidos)


def sales_warehouse_build(spark: SparkSession, base_dir: str) -> DataFrame:
    """Load with key checks, build, publish and export the sales star; return the fact."""
    with stage("load"):
        tables = read_order_entry(spark, base_dir)
    star = build_star(tables)
    root = f"{output_root(spark)}/warehouse/vendas"
    written = publish_star(spark, star, root)
    export_star(spark, star, run_folder(spark, "warehouse", "vendas", "export"))
    return spark.read.parquet(written["fato_vendas"])


def sales_warehouse_refresh(spark: SparkSession, base_dir: str) -> DataFrame:
    """Bring this source's stored sales star up to date, known customers and products keeping their keys."""
    source = hashlib.sha1(base_dir.rstrip("/").encode()).hexdigest()[:12]
    with stage("load"):
        tables = read_order_entry(spark, base_dir)
    return refresh_star(tables, TableStore(spark, f"{output_root(spark)}/warehouse/vendas_atualizadas/{source}"))


def sales_fact_enriched(spark: SparkSession, base_dir: str) -> DataFrame:
    """Fact lines with customer, product and date attributes."""
    return enriched(build_star(read_order_entry(spark, base_dir)))


def sales_revenue_by_category(spark: SparkSession, base_dir: str) -> DataFrame:
    """Monthly revenue per product category, with its share and the year-earlier revenue."""
    return revenue_by_category(build_star(read_order_entry(spark, base_dir)))


def sales_fact_loss_audit(spark: SparkSession, base_dir: str) -> DataFrame:
    """Order lines per reason they miss the fact ('kept' when they do not)."""
    reasons = loss_reasons(read_order_entry(spark, base_dir))
    return reasons.groupBy("motivo").agg(F.count(F.lit(1)).alias("linhas"))


def sales_star_export(spark: SparkSession, base_dir: str) -> DataFrame:
    """Export the sales star as text with headers; rows written per table."""
    star = build_star(read_order_entry(spark, base_dir))
    return export_star(spark, star, run_folder(spark, "warehouse", "vendas", "export"))


# ---------------------------------------------------------------- plain SQL of the results

KEY_CHECK_SQL = """
SELECT 'oltp_clientes' AS tabela, cliente_id AS chave, COUNT(*) AS ocorrencias FROM oltp_clientes
  GROUP BY cliente_id HAVING cliente_id IS NULL OR COUNT(*) > 1
UNION ALL
SELECT 'oltp_produtos', produto_id, COUNT(*) FROM oltp_produtos
  GROUP BY produto_id HAVING produto_id IS NULL OR COUNT(*) > 1
UNION ALL
SELECT 'oltp_pedidos', pedido_id, COUNT(*) FROM oltp_pedidos
  GROUP BY pedido_id HAVING pedido_id IS NULL OR COUNT(*) > 1
UNION ALL
SELECT 'oltp_itens_pedido', item_id, COUNT(*) FROM oltp_itens_pedido
  GROUP BY item_id HAVING item_id IS NULL OR COUNT(*) > 1
"""

CUSTOMER_DIMENSION_SQL = """
SELECT ROW_NUMBER() OVER (ORDER BY cliente_id) AS sk_cliente, cliente_id AS nk_cliente,
  nome, cidade, estado
FROM oltp_clientes
"""

PRODUCT_DIMENSION_SQL = """
SELECT ROW_NUMBER() OVER (ORDER BY produto_id) AS sk_produto, produto_id AS nk_produto,
  nome_produto, categoria, preco_unitario
FROM oltp_produtos
"""

DATE_DIMENSION_SQL = """
SELECT CAST(strftime(d, '%Y%m%d') AS INTEGER) AS sk_tempo, d AS data_completa,
  CAST(year(d) AS BIGINT) AS ano, CAST(month(d) AS BIGINT) AS mes, strftime(d, '%B') AS nome_mes
FROM (SELECT DISTINCT data_pedido AS d FROM oltp_pedidos)
"""

FACT_SQL = """
WITH c AS (SELECT ROW_NUMBER() OVER (ORDER BY cliente_id) AS sk_cliente, cliente_id FROM oltp_clientes),
p AS (SELECT ROW_NUMBER() OVER (ORDER BY produto_id) AS sk_produto, produto_id FROM oltp_produtos)
SELECT ROW_NUMBER() OVER (ORDER BY i.item_id) AS sk_venda, c.sk_cliente, p.sk_produto,
  CAST(strftime(o.data_pedido, '%Y%m%d') AS INTEGER) AS sk_tempo, o.pedido_id AS nk_pedido_id,
  i.quantidade, i.valor_pago AS receita
FROM oltp_itens_pedido i
JOIN oltp_pedidos o ON i.pedido_id = o.pedido_id
JOIN c ON o.cliente_id = c.cliente_id
JOIN p ON i.produto_id = p.produto_id
WHERE o.data_pedido IS NOT NULL
"""

FACT_ENRICHED_SQL = """
SELECT o.pedido_id AS nk_pedido_id, c.cliente_id AS nk_cliente, c.nome, c.estado,
  p.produto_id AS nk_produto, p.nome_produto, p.categoria, o.data_pedido AS data_completa,
  CAST(year(o.data_pedido) AS BIGINT) AS ano, strftime(o.data_pedido, '%B') AS nome_mes,
  i.quantidade, i.valor_pago AS receita
FROM oltp_itens_pedido i
JOIN oltp_pedidos o ON i.pedido_id = o.pedido_id
JOIN oltp_clientes c ON o.cliente_id = c.cliente_id
JOIN oltp_produtos p ON i.produto_id = p.produto_id
WHERE o.data_pedido IS NOT NULL
"""

REVENUE_BY_CATEGORY_SQL = """
WITH g AS (
  SELECT date_trunc('month', o.data_pedido) AS m, p.categoria, SUM(i.valor_pago) AS receita,
    COALESCE(SUM(i.quantidade), 0) AS quantidade, COUNT(DISTINCT o.pedido_id) AS pedidos,
    COUNT(DISTINCT c.cliente_id) AS clientes
  FROM oltp_itens_pedido i
  JOIN oltp_pedidos o ON i.pedido_id = o.pedido_id
  JOIN oltp_clientes c ON o.cliente_id = c.cliente_id
  JOIN oltp_produtos p ON i.produto_id = p.produto_id
  WHERE o.data_pedido IS NOT NULL GROUP BY 1, 2)
SELECT strftime(g.m, '%Y-%m') AS mes, g.categoria, g.receita, g.quantidade, g.pedidos, g.clientes,
  100.0 * CAST(g.receita AS DOUBLE) / NULLIF(CAST(SUM(g.receita) OVER (PARTITION BY g.m) AS DOUBLE), 0) AS percentual,
  a.receita AS receita_ano_anterior
FROM g LEFT JOIN g a ON a.categoria = g.categoria AND a.m = g.m - INTERVAL 1 YEAR
"""

FACT_LOSS_SQL = """
SELECT motivo, COUNT(*) AS linhas FROM (
  SELECT CASE WHEN o.pedido_id IS NULL THEN 'unknown_order'
              WHEN c.cliente_id IS NULL THEN 'unknown_customer'
              WHEN p.produto_id IS NULL THEN 'unknown_product'
              WHEN o.data_pedido IS NULL THEN 'null_date'
              ELSE 'kept' END AS motivo
  FROM oltp_itens_pedido i
  LEFT JOIN oltp_pedidos o ON i.pedido_id = o.pedido_id
  LEFT JOIN oltp_clientes c ON o.cliente_id = c.cliente_id
  LEFT JOIN oltp_produtos p ON i.produto_id = p.produto_id
) GROUP BY motivo
"""
