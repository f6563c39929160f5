"""Reports on the sales star: products bought together, and revenue beside the freight of the shipment star.

They cover the order lines that reach the sales fact, joined on their natural
keys: no report needs the surrogate ones.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.functions.dates import year_month
from tessera.functions.text import fold_text
from tessera.plans.sales import OrderEntry, read_order_entry, require_keys
from tessera.plans.shipments import KEPT_CTE, STAR_CTE, read_crm, read_landing, reported_shipments, sql_fold
from tessera.session import checkpointed

REVENUE = "decimal(20,2)"
FREIGHT = "decimal(28,5)"


def reported_lines(tables: OrderEntry) -> DataFrame:
    """Order lines of a known order, customer and product and with a date; fails when a primary key repeats."""
    require_keys(tables)
    return (
        tables.itens.join(tables.pedidos.where(F.col("data_pedido").isNotNull()), "pedido_id")
        .join(tables.clientes, "cliente_id")
        .join(tables.produtos, "produto_id")
    )


def product_pairs(lines: DataFrame, produtos: DataFrame) -> DataFrame:
    """Products that share an order, and how much more often than if they were bought independently.

    Orders with the same products are counted first, and only then taken
    apart into pairs.  A basket is at most as long as the catalogue.
    """
    baskets = checkpointed(
        lines.groupBy("pedido_id").agg(F.sort_array(F.collect_set("produto_id")).alias("produtos"))
        .groupBy("produtos").agg(F.count(F.lit(1)).alias("pedidos"))
    )
    orders = baskets.agg(F.sum("pedidos")).first()[0]
    single = baskets.select(F.explode("produtos").alias("produto"), "pedidos").groupBy("produto").agg(
        F.sum("pedidos").alias("pedidos"))
    names = produtos.select(F.col("produto_id").alias("produto"), F.col("nome_produto").alias("nome"))
    products = single.join(names, "produto")

    def side(letter: str) -> DataFrame:
        return products.select(*[F.col(c).alias(f"{c}_{letter}") for c in ("produto", "nome", "pedidos")])

    together = (
        baskets.select("produtos", "pedidos", F.posexplode("produtos").alias("lugar", "produto_a"))
        .select("pedidos", "produto_a", F.explode(F.expr("slice(produtos, lugar + 2, size(produtos))")).alias("produto_b"))
        .groupBy("produto_a", "produto_b").agg(F.sum("pedidos").alias("pedidos_juntos"))
    )
    times = [F.col(c).cast("double") for c in ("pedidos_juntos", "pedidos_a", "pedidos_b")]
    return together.join(side("a"), "produto_a").join(side("b"), "produto_b").select(
        "produto_a", "produto_b", "nome_a", "nome_b", "pedidos_juntos", "pedidos_a", "pedidos_b",
        (times[0] * F.lit(orders).cast("double") / (times[1] * times[2])).alias("lift"),
    )


def state_name(state: Column) -> Column:
    """A folded state without spaces at either end; empty text is null."""
    return F.nullif(F.trim(state), F.lit(""))


def freight_to_revenue(lines: DataFrame, shipments: DataFrame) -> DataFrame:
    """Revenue and freight of each month and state side by side, 0 where a side has none.

    ``lines`` are those of ``reported_lines``, ``shipments`` those of
    ``shipments.reported_shipments``.  Each side is totalled before they meet.
    """
    sales = (
        lines.groupBy(year_month("data_pedido").alias("mes"), state_name(fold_text("estado")).alias("estado"))
        .agg(F.sum("valor_pago").alias("receita"), F.countDistinct("pedido_id").alias("pedidos"))
    )
    freight = (
        shipments.groupBy("mes", state_name(F.col("estado")).alias("estado"))
        .agg(F.sum("valor_frete_brl").alias("frete_brl"), F.count(F.lit(1)).alias("envios"))
    )
    both = sales.unionByName(freight, allowMissingColumns=True).groupBy("mes", "estado").agg(*[
        F.coalesce(F.max(name), F.lit(0)).cast(kind).alias(name)
        for name, kind in (("receita", REVENUE), ("pedidos", "long"), ("frete_brl", FREIGHT), ("envios", "long"))
    ])
    revenue = F.col("receita").cast("double")
    return both.withColumn(
        "frete_percentual", F.when(revenue != 0, 100 * F.col("frete_brl").cast("double") / revenue)
    )


def sales_product_pairs(spark: SparkSession, base_dir: str) -> DataFrame:
    """Which products are bought in the same order, and how much more often than chance."""
    tables = read_order_entry(spark, base_dir)
    return product_pairs(reported_lines(tables), tables.produtos)


def freight_to_revenue_by_state(spark: SparkSession, base_dir: str) -> DataFrame:
    """Monthly sales revenue and shipment freight of each state, with freight as a percentage of revenue."""
    shipments = reported_shipments(read_landing(spark, base_dir), read_crm(spark, base_dir))
    return freight_to_revenue(reported_lines(read_order_entry(spark, base_dir)), shipments)


# ---------------------------------------------------------------- plain SQL of the results

PRODUCT_PAIRS_SQL = """
WITH l AS (
  SELECT DISTINCT o.pedido_id, p.produto_id, p.nome_produto
  FROM oltp_itens_pedido i
  JOIN oltp_pedidos o ON i.pedido_id = o.pedido_id
  JOIN oltp_clientes c ON o.cliente_id = c.cliente_id
  JOIN oltp_produtos p ON i.produto_id = p.produto_id
  WHERE o.data_pedido IS NOT NULL),
s AS (SELECT produto_id, COUNT(*) AS pedidos FROM l GROUP BY 1),
j AS (
  SELECT a.produto_id AS produto_a, b.produto_id AS produto_b, a.nome_produto AS nome_a, b.nome_produto AS nome_b,
    COUNT(*) AS pedidos_juntos
  FROM l a JOIN l b ON a.pedido_id = b.pedido_id AND a.produto_id < b.produto_id GROUP BY 1, 2, 3, 4)
SELECT j.*, a.pedidos AS pedidos_a, b.pedidos AS pedidos_b,
  CAST(pedidos_juntos AS DOUBLE) * (SELECT COUNT(DISTINCT pedido_id) FROM l)
    / (CAST(a.pedidos AS DOUBLE) * CAST(b.pedidos AS DOUBLE)) AS lift
FROM j JOIN s a ON a.produto_id = produto_a JOIN s b ON b.produto_id = produto_b
"""

FREIGHT_TO_REVENUE_SQL = f"""WITH {KEPT_CTE}, {STAR_CTE},
v AS (
  SELECT strftime(o.data_pedido, '%Y-%m') AS mes, NULLIF(trim({sql_fold('c.estado')}), '') AS estado,
    SUM(i.valor_pago) AS receita, COUNT(DISTINCT o.pedido_id) AS pedidos
  FROM oltp_itens_pedido i
  JOIN oltp_pedidos o ON i.pedido_id = o.pedido_id
  JOIN oltp_clientes c ON o.cliente_id = c.cliente_id
  JOIN oltp_produtos p ON i.produto_id = p.produto_id
  WHERE o.data_pedido IS NOT NULL GROUP BY 1, 2),
e AS (
  SELECT substr(CAST(f.sk_tempo AS VARCHAR), 1, 4) || '-' || substr(CAST(f.sk_tempo AS VARCHAR), 5, 2) AS mes,
    NULLIF(trim(d.regiao_estado), '') AS estado, SUM(f.valor_frete_brl) AS frete_brl, COUNT(*) AS envios
  FROM fato f JOIN dim_cliente d ON f.sk_cliente = d.sk_cliente GROUP BY 1, 2)
SELECT COALESCE(v.mes, e.mes) AS mes, COALESCE(v.estado, e.estado) AS estado, COALESCE(receita, 0) AS receita,
  COALESCE(pedidos, 0) AS pedidos, COALESCE(frete_brl, 0) AS frete_brl, COALESCE(envios, 0) AS envios,
  100 * CAST(COALESCE(frete_brl, 0) AS DOUBLE) / NULLIF(CAST(receita AS DOUBLE), 0) AS frete_percentual
FROM v FULL JOIN e ON v.mes = e.mes AND v.estado IS NOT DISTINCT FROM e.estado
"""
