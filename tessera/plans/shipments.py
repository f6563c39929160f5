"""Shipment warehouse: dirty landing + CRM customers -> cleaned star -> reports.

The job, in order: type the landing as a CSV reader would, fold text,
keep the first row per folded transaction code, parse mixed-format dates,
fill missing freight with the exact median, clean the CRM, join and convert
freight to BRL, build the customer, date and status dimensions, build the
fact (rows with an unknown customer, a null date or a null status drop out
and are counted), then report freight per state and status shares per month.

Each public function taking ``(spark, base_dir)`` reads the source tables
``envios_brutos`` and ``clientes_crm`` under ``base_dir`` and returns one
result table.
"""

from __future__ import annotations

from contextlib import contextmanager
from dataclasses import dataclass, replace
from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.functions.dates import date_key, parse_mixed_date, year_month
from tessera.functions.text import digits_only, fold_text, repair_mojibake
from tessera.functions.values import convert_currency, null_missing, strict_decimal, strict_long
from tessera.operators.aggregates import count_with_share, total_by
from tessera.operators.keys import prefix_sum, surrogate_key
from tessera.operators.quality import (
    dedupe_keep_first,
    exact_median,
    impute_constant,
    key_violations,
    require_key,
)
from tessera.operators.star import date_dimension, enrich, entity_dimension, value_dimension
from tessera.session import checkpointed, output_root
from tessera.sources.store import TableStore
from tessera.sources.files import read_csv_text, read_json_records
from tessera.sources.tables import SCHEMAS, read_table

FREIGHT_USD = "decimal(12,3)"
FREIGHT_BRL = "decimal(18,5)"
MISSING_CATEGORY = "nao informado"


class StageError(RuntimeError):
    """A stage of a warehouse job failed; the message names the stage."""


@contextmanager
def stage(name: str):
    try:
        yield
    except StageError:
        raise
    except Exception as exc:
        raise StageError(f"stage '{name}' failed: {exc}") from exc


def read_landing(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "envios_brutos")


def read_crm(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "clientes_crm")


LANDING_COLUMNS = ["ID_Transacao", "ID_Cliente", "Data_Envio", "Valor_Frete_USD", "Status_Entrega"]


def read_landing_csv(spark: SparkSession, path: str) -> DataFrame:
    """The landing as delivered, a CSV extract: text columns plus line order."""
    return read_csv_text(spark, path, LANDING_COLUMNS, line_column="linha_origem")


def read_crm_json(spark: SparkSession, path: str) -> DataFrame:
    """The CRM as delivered, one JSON array of customer records."""
    return read_json_records(spark, path, SCHEMAS["clientes_crm"])


def warehouse_from_files(spark: SparkSession, landing_csv: str, crm_json: str, root: str) -> dict[str, str]:
    """Whole job from the delivered files: read, clean, build and publish the star."""
    with stage("read sources"):
        raw, crm = read_landing_csv(spark, landing_csv), read_crm_json(spark, crm_json)
    return publish_star(spark, build_star(raw, crm), root)


# ---------------------------------------------------------------- landing

def typed_freight() -> Column:
    return strict_decimal(null_missing("Valor_Frete_USD"), 12, 2)


def type_landing_rows(raw: DataFrame) -> DataFrame:
    """Missing markers to null and strict typing, one output row per input row."""
    return raw.select(
        "linha_origem",
        null_missing("ID_Transacao").alias("id_transacao"),
        strict_long(null_missing("ID_Cliente")).alias("id_cliente"),
        null_missing("Data_Envio").alias("data_texto"),
        typed_freight().alias("valor_frete_usd"),
        null_missing("Status_Entrega").alias("status_texto"),
    )


def landing_typed(raw: DataFrame) -> DataFrame:
    """The landing as typed columns, identical double-loaded rows once."""
    return type_landing_rows(raw.dropDuplicates(["linha_origem"]))


def dates_parsed(raw: DataFrame) -> DataFrame:
    typed = landing_typed(raw)
    return typed.select("linha_origem", "data_texto", parse_mixed_date("data_texto").alias("data_envio"))


def fold_landing_rows(raw: DataFrame) -> DataFrame:
    """Typed landing rows with transaction code and status folded, one output row per input row."""
    return type_landing_rows(raw).withColumns(
        {"id_transacao": fold_text("id_transacao"), "status_texto": fold_text("status_texto")}
    )


def shipment_rows(folded: DataFrame) -> DataFrame:
    """Folded landing rows as shipments, their dates parsed."""
    return folded.select(
        "id_transacao",
        "linha_origem",
        "id_cliente",
        parse_mixed_date(fold_text("data_texto")).alias("data_envio"),
        "valor_frete_usd",
        F.col("status_texto").alias("status_entrega"),
    )


def code_groups(raw: DataFrame) -> DataFrame:
    """Per folded transaction code: first line, landing rows and distinct lines."""
    codes = raw.select(fold_text("ID_Transacao").alias("id_transacao"), "linha_origem")
    return codes.groupBy("id_transacao").agg(
        F.min("linha_origem").alias("linha_origem"),
        F.count(F.lit(1)).alias("copias"),
        F.countDistinct("linha_origem").alias("linhas_distintas"),
    )


@dataclass
class CleanShipments:
    """Cleaned shipments plus what the cleaning observed."""

    rows: DataFrame  # one row per folded code, freight filled
    median_usd: object
    filled: int
    present: int
    raw: DataFrame
    before_fill: DataFrame


def clean_shipments(raw: DataFrame) -> CleanShipments:
    """Fold, keep first per code, parse dates, fill freight with the exact median.

    The deduplicated table is checkpointed once: the median, the output and
    the later star all read it, and a lost executor cannot change it.
    """
    kept = checkpointed(shipment_rows(dedupe_keep_first(fold_landing_rows(raw), ["id_transacao"], "linha_origem")))
    median, present, filled = exact_median(kept, "valor_frete_usd")
    rows = impute_constant(kept, "valor_frete_usd", median, FREIGHT_USD)
    return CleanShipments(rows, median, filled, present, raw, kept)


def clean_customers(crm: DataFrame) -> DataFrame:
    """Fold every text field, keep only tax-id digits, name a missing category."""
    return crm.select(
        "cliente_id",
        fold_text("nome_completo").alias("nome_completo"),
        digits_only(fold_text("documento_cpf_cnpj")).alias("documento_cpf_cnpj"),
        fold_text("regiao_estado").alias("regiao_estado"),
        F.coalesce(fold_text("categoria_conta"), F.lit(MISSING_CATEGORY)).alias("categoria_conta"),
    )


# ---------------------------------------------------------------- star

def customer_dimension(customers: DataFrame) -> DataFrame:
    return entity_dimension(
        customers,
        "cliente_id",
        ["nome_completo", "documento_cpf_cnpj", "regiao_estado", "categoria_conta"],
        sk="sk_cliente",
        nk="nk_cliente",
    )


def shipment_dates(shipments: DataFrame) -> DataFrame:
    return date_dimension(shipments, "data_envio")


def status_dimension(shipments: DataFrame) -> DataFrame:
    return value_dimension(shipments, "status_entrega", "sk_status", "descricao_status")


def loss_reasons(shipments: DataFrame, customers: DataFrame) -> DataFrame:
    """Each cleaned shipment with the first reason it misses the fact, or 'kept'."""
    ids = customers.select(F.col("cliente_id").alias("__known")).distinct()
    joined = shipments.join(ids, shipments["id_cliente"] == ids["__known"], "left")
    motivo = (
        F.when(F.col("__known").isNull(), "unknown_customer")
        .when(F.col("data_envio").isNull(), "null_date")
        .when(F.col("status_entrega").isNull(), "null_status")
        .otherwise("kept")
    )
    return joined.withColumn("motivo", motivo).drop("__known")


def fact_rows(shipments: DataFrame, dim_customer: DataFrame, dim_status: DataFrame) -> DataFrame:
    """Shipments that reach the fact, with their dimension keys and BRL freight.

    Rows with an unknown customer, a null date or a null status drop out
    silently (the loss counts report them).  The date key is the date itself
    as yyyymmdd, so the date dimension needs no join.
    """
    return (
        shipments.join(dim_customer.select("sk_cliente", "nk_cliente"),
                       shipments["id_cliente"] == F.col("nk_cliente"), "inner")
        .join(dim_status, shipments["status_entrega"] == F.col("descricao_status"), "inner")
        .where(F.col("data_envio").isNotNull())
        .select(
            F.col("id_transacao").alias("nk_transacao"),
            "sk_cliente",
            date_key("data_envio").alias("sk_tempo"),
            "sk_status",
            F.col("valor_frete_usd").cast(FREIGHT_USD).alias("valor_frete_usd"),
            convert_currency(F.col("valor_frete_usd").cast(FREIGHT_USD)).cast(FREIGHT_BRL).alias("valor_frete_brl"),
        )
    )


def key_fact(rows: DataFrame) -> DataFrame:
    """Number fact rows 1..n without gaps in code-point order of the transaction code."""
    keyed = surrogate_key(rows, [F.col("nk_transacao").asc()], "sk_envio")
    return keyed.select(
        "sk_envio", "nk_transacao", "sk_cliente", "sk_tempo", "sk_status", "valor_frete_usd", "valor_frete_brl"
    )


def build_fact(shipments: DataFrame, dim_customer: DataFrame, dim_status: DataFrame) -> DataFrame:
    """Swap natural keys for surrogate keys and number the fact rows."""
    return key_fact(fact_rows(shipments, dim_customer, dim_status))


@dataclass
class ShipmentStar:
    """The star's tables.  The fact is joined and numbered on first use."""

    dim_cliente: DataFrame
    dim_tempo: DataFrame
    dim_status: DataFrame
    shipments: DataFrame  # cleaned, with their natural keys
    losses: DataFrame

    @cached_property
    def fato_envios(self) -> DataFrame:
        with stage("fact"):
            return build_fact(self.shipments, self.dim_cliente, self.dim_status)


def build_star(raw: DataFrame, crm: DataFrame) -> ShipmentStar:
    """The shipment star, in memory; fails when a CRM customer id repeats."""
    with stage("clean shipments"):
        clean = clean_shipments(raw).rows
    with stage("clean customers"):
        customers = clean_customers(crm)
        require_key(crm, ["cliente_id"], "clientes_crm")
    with stage("dimensions"):
        dim_customer = customer_dimension(customers)
        dim_date = shipment_dates(clean)
        dim_status = status_dimension(clean)
    with stage("losses"):
        losses = loss_reasons(clean, customers).groupBy("motivo").agg(
            F.count(F.lit(1)).alias("linhas")
        )
    return ShipmentStar(dim_customer, dim_date, dim_status, clean, losses)


def publish_star(spark: SparkSession, star: ShipmentStar, root: str) -> dict[str, str]:
    """Write the four star tables and the loss counts as new current versions.

    The fact is built on the dimensions as written, whose size Spark knows.
    """
    store = TableStore(spark, root)
    written = {}
    for name in ("dim_cliente", "dim_tempo", "dim_status"):
        with stage(f"write {name}"):
            written[name] = store.publish(getattr(star, name), name)
    star = replace(star, **{name: spark.read.parquet(path) for name, path in written.items()})
    with stage("write fato_envios"):
        written["fato_envios"] = store.publish(star.fato_envios, "fato_envios")
    with stage("write perdas_fato"):
        written["perdas_fato"] = store.publish(star.losses, "perdas_fato")
    return written


# ---------------------------------------------------------------- reports

def reported_shipments(raw: DataFrame, crm: DataFrame) -> DataFrame:
    """The shipments that reach the fact, with what the reports need of them.

    They join the customers once, on the customer id, and need no surrogate keys.
    """
    clean = clean_shipments(raw).rows.where(F.col("data_envio").isNotNull() & F.col("status_entrega").isNotNull())
    require_key(crm, ["cliente_id"], "clientes_crm")
    states = crm.select(F.col("cliente_id").alias("nk_cliente"), fold_text("regiao_estado").alias("estado"))
    return clean.join(states, clean["id_cliente"] == states["nk_cliente"]).select(
        F.col("id_transacao").alias("nk_transacao"), "nk_cliente", "estado", "status_entrega",
        year_month("data_envio").alias("mes"),
        convert_currency(F.col("valor_frete_usd").cast(FREIGHT_USD)).cast(FREIGHT_BRL).alias("valor_frete_brl"),
    )


def freight_per_state(shipments: DataFrame) -> DataFrame:
    return total_by(shipments, "estado", "valor_frete_brl", "estado", "total_frete_brl").orderBy(
        F.col("total_frete_brl").desc(), F.col("estado").asc_nulls_last()
    )


def status_share(shipments: DataFrame) -> DataFrame:
    return count_with_share(shipments, "mes", "status_entrega", "quantidade_envios", "percentual").orderBy(
        "mes", "status_entrega"
    )


def freight_outliers(shipments: DataFrame) -> DataFrame:
    """Shipments far in the long tail of the freight of their state and month.

    The limit lies three quartile distances above the upper quartile on a
    logarithmic scale.  Quartiles are exact: freights are counted by value and
    the counts summed in order over all groups at once, so a state with much
    of the freight is spread over many tasks.
    """
    # A struct is never null itself, so customers without a state form a group too.
    group = F.struct("estado", "mes").alias("grupo")
    paid = checkpointed(shipments.where("valor_frete_brl > 0").select(
        group, "nk_transacao", "nk_cliente", "estado", "mes", "valor_frete_brl"
    ))
    values = paid.groupBy("grupo", "valor_frete_brl").agg(F.count(F.lit(1)).alias("vezes"))
    ordered = prefix_sum(values, [F.col("grupo").asc(), F.col("valor_frete_brl").asc()], "vezes", "antes")
    sizes = ordered.groupBy("grupo").agg(F.min("antes").alias("inicio"), F.sum("vezes").alias("n"))
    upto = F.col("antes") + F.col("vezes") - F.col("inicio")

    def quartile(k: int) -> Column:
        return F.min(F.when(4 * upto >= k * F.col("n"), F.col("valor_frete_brl")))

    q1, q3 = F.col("q1_brl").cast("double"), F.col("q3_brl").cast("double")
    limits = (
        ordered.join(sizes, "grupo")
        .groupBy("grupo").agg(quartile(1).alias("q1_brl"), quartile(3).alias("q3_brl"))
        .withColumn("limite_brl", q3 * F.pow(q3 / q1, F.lit(3.0)))
    )
    return paid.join(limits, "grupo").where(F.col("valor_frete_brl").cast("double") > F.col("limite_brl")).drop("grupo")


# ---------------------------------------------------------------- queries

def shipment_landing_typed(spark: SparkSession, base_dir: str) -> DataFrame:
    """The landing typed as a default CSV reader would, double loads once."""
    return landing_typed(read_landing(spark, base_dir))


def shipment_date_parse(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each landing line's date text and the date it parses to (or null)."""
    return dates_parsed(read_landing(spark, base_dir))


def shipment_dedupe_first(spark: SparkSession, base_dir: str) -> DataFrame:
    """First line and copy counts of every folded transaction code."""
    return code_groups(read_landing(spark, base_dir))


def transaction_key_violations(spark: SparkSession, base_dir: str) -> DataFrame:
    """Folded transaction codes held by two or more distinct landing rows."""
    rows = read_landing(spark, base_dir).dropDuplicates(["linha_origem"])
    codes = rows.select(fold_text("ID_Transacao").alias("id_transacao"), "linha_origem", "Status_Entrega")
    status_values = F.countDistinct("Status_Entrega") + F.max(F.col("Status_Entrega").isNull().cast("long"))
    groups = codes.groupBy("id_transacao").agg(
        F.count(F.lit(1)).alias("linhas"),
        F.min("linha_origem").alias("primeira_linha"),
        F.max("linha_origem").alias("ultima_linha"),
        status_values.cast("long").alias("status_distintos"),
    )
    return groups.where(F.col("linhas") >= 2)


def freight_median_impute(spark: SparkSession, base_dir: str) -> DataFrame:
    """The exact freight median and how many kept rows it fills."""
    narrow = read_landing(spark, base_dir).select(
        fold_text(null_missing("ID_Transacao")).alias("id_transacao"), "linha_origem",
        typed_freight().alias("valor_frete_usd"),
    )
    kept = checkpointed(dedupe_keep_first(narrow, ["id_transacao"], "linha_origem").select("valor_frete_usd"))
    median, present, filled = exact_median(kept, "valor_frete_usd")
    return spark.createDataFrame(
        [(median, filled, present)], f"mediana_usd {FREIGHT_USD}, preenchidos BIGINT, presentes BIGINT"
    )


def shipment_clean(spark: SparkSession, base_dir: str) -> DataFrame:
    """Cleaned shipments: one row per folded transaction code."""
    return clean_shipments(read_landing(spark, base_dir)).rows


def shipment_landing_audit(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rows received, double loads, rows kept and removed, fills and bad dates."""
    raw = read_landing(spark, base_dir)
    clean = clean_shipments(raw)
    received = raw.agg(
        F.count(F.lit(1)).alias("recebidos"), F.countDistinct("linha_origem").alias("distintos")
    ).first()
    kept = clean.before_fill.agg(
        F.count(F.lit(1)).alias("mantidos"),
        F.count_if(F.col("valor_frete_usd").isNull()).alias("sem_frete"),
        F.count_if(F.col("data_envio").isNull()).alias("data_invalida"),
    ).first()
    row = (
        received["recebidos"],
        received["recebidos"] - received["distintos"],
        kept["mantidos"],
        received["recebidos"] - kept["mantidos"],
        kept["sem_frete"],
        kept["data_invalida"],
    )
    return spark.createDataFrame(
        [row],
        "recebidos BIGINT, cargas_duplas BIGINT, mantidos BIGINT, removidos BIGINT, "
        "sem_frete BIGINT, data_invalida BIGINT",
    )


def crm_customer_clean(spark: SparkSession, base_dir: str) -> DataFrame:
    """CRM customers with folded text, tax-id digits and a named missing category."""
    return clean_customers(read_crm(spark, base_dir))


def crm_key_violations(spark: SparkSession, base_dir: str) -> DataFrame:
    """CRM customer ids that are null or repeated (empty when the key holds)."""
    return key_violations(read_crm(spark, base_dir), ["cliente_id"])


def text_fold(spark: SparkSession, base_dir: str) -> DataFrame:
    """Customer names folded to lower-case ASCII after mojibake repair."""
    crm = read_crm(spark, base_dir)
    return crm.select(
        "cliente_id",
        F.col("nome_completo").alias("nome_original"),
        fold_text("nome_completo").alias("nome_dobrado"),
    )


def mojibake_repair(spark: SparkSession, base_dir: str) -> DataFrame:
    """Customer names with double-encoded UTF-8 repaired, others unchanged."""
    crm = read_crm(spark, base_dir)
    return crm.select(
        "cliente_id",
        F.col("nome_completo").alias("nome_original"),
        repair_mojibake("nome_completo").alias("nome_reparado"),
    )


def tax_id_digits(spark: SparkSession, base_dir: str) -> DataFrame:
    """CRM tax ids reduced to their decimal digits."""
    crm = read_crm(spark, base_dir)
    return crm.select(
        "cliente_id",
        F.col("documento_cpf_cnpj").alias("documento_original"),
        digits_only("documento_cpf_cnpj").alias("documento_digitos"),
    )


def shipment_enrich_brl(spark: SparkSession, base_dir: str) -> DataFrame:
    """Cleaned shipments with CRM attributes and freight in BRL."""
    clean = clean_shipments(read_landing(spark, base_dir)).rows
    customers = clean_customers(read_crm(spark, base_dir))
    joined = enrich(clean, customers, "id_cliente", "cliente_id", "clientes_crm")
    return joined.select(
        "id_transacao", "id_cliente", "data_envio", "status_entrega",
        "nome_completo", "regiao_estado", "categoria_conta",
        convert_currency("valor_frete_usd").cast(FREIGHT_BRL).alias("valor_frete_brl"),
    )


def shipment_customer_dimension(spark: SparkSession, base_dir: str) -> DataFrame:
    """Customer dimension of the shipment star."""
    return customer_dimension(clean_customers(read_crm(spark, base_dir)))


def shipment_date_dimension(spark: SparkSession, base_dir: str) -> DataFrame:
    """Date dimension: one row per observed shipment date."""
    return shipment_dates(clean_shipments(read_landing(spark, base_dir)).rows)


def shipment_status_dimension(spark: SparkSession, base_dir: str) -> DataFrame:
    """Status dimension: folded statuses numbered in code-point order, null last."""
    return status_dimension(clean_shipments(read_landing(spark, base_dir)).rows)


def shipment_warehouse_build(spark: SparkSession, base_dir: str) -> DataFrame:
    """Build and publish the shipment star; return the fact as published."""
    with stage("read sources"):
        raw, crm = read_landing(spark, base_dir), read_crm(spark, base_dir)
    star = build_star(raw, crm)
    written = publish_star(spark, star, f"{output_root(spark)}/warehouse/envios")
    return spark.read.parquet(written["fato_envios"])


def freight_by_state(spark: SparkSession, base_dir: str) -> DataFrame:
    """Total freight in BRL per customer state, largest first."""
    return freight_per_state(reported_shipments(read_landing(spark, base_dir), read_crm(spark, base_dir)))


def status_share_by_month(spark: SparkSession, base_dir: str) -> DataFrame:
    """Shipments per month and status with each status's share of its month."""
    return status_share(reported_shipments(read_landing(spark, base_dir), read_crm(spark, base_dir)))


def shipment_freight_outliers(spark: SparkSession, base_dir: str) -> DataFrame:
    """Shipments whose freight is far above what is usual in their state and month."""
    return freight_outliers(reported_shipments(read_landing(spark, base_dir), read_crm(spark, base_dir)))


def shipment_fact_loss_audit(spark: SparkSession, base_dir: str) -> DataFrame:
    """Cleaned shipments per reason they miss the fact ('kept' when they do not)."""
    clean = clean_shipments(read_landing(spark, base_dir)).rows
    customers = clean_customers(read_crm(spark, base_dir))
    return loss_reasons(clean, customers).groupBy("motivo").agg(F.count(F.lit(1)).alias("linhas"))


# ---------------------------------------------------------------- plain SQL of the results
# Plain SQL statements of what some of the queries above return, over the
# source tables registered under their own names.  Tests run them on an
# independent engine and compare the results.

_MISSING_LIST = "('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', " \
    "'1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null')"

LANDING_TYPED_SQL = f"""
WITH d AS (SELECT DISTINCT * FROM envios_brutos),
m AS (
  SELECT linha_origem,
    CASE WHEN ID_Transacao NOT IN {_MISSING_LIST} THEN ID_Transacao END AS t,
    CASE WHEN ID_Cliente NOT IN {_MISSING_LIST} THEN ID_Cliente END AS c,
    CASE WHEN Data_Envio NOT IN {_MISSING_LIST} THEN Data_Envio END AS dt,
    CASE WHEN Valor_Frete_USD NOT IN {_MISSING_LIST} THEN Valor_Frete_USD END AS v,
    CASE WHEN Status_Entrega NOT IN {_MISSING_LIST} THEN Status_Entrega END AS s
  FROM d)
SELECT linha_origem, t AS id_transacao,
  CASE WHEN regexp_full_match(c, '[+-]?[0-9]+') THEN TRY_CAST(c AS BIGINT) END AS id_cliente,
  dt AS data_texto,
  CASE WHEN regexp_full_match(v, '[+-]?[0-9]+([.][0-9]+)?') THEN TRY_CAST(v AS DECIMAL(12,2)) END
    AS valor_frete_usd,
  s AS status_texto
FROM m
"""

DATE_PARSE_SQL = f"""
WITH d AS (SELECT DISTINCT linha_origem, Data_Envio FROM envios_brutos),
m AS (SELECT linha_origem, CASE WHEN Data_Envio NOT IN {_MISSING_LIST} THEN Data_Envio END AS s FROM d)
SELECT linha_origem, s AS data_texto,
  CASE WHEN s LIKE '%/%' THEN
         CASE WHEN regexp_full_match(s, '[0-9]{{1,2}}/[0-9]{{1,2}}/[0-9]{{4}}')
              THEN CAST(try_strptime(s, '%d/%m/%Y') AS DATE) END
       ELSE
         CASE WHEN regexp_full_match(s, '[0-9]{{4}}-[0-9]{{1,2}}-[0-9]{{1,2}}')
              THEN CAST(try_strptime(s, '%Y-%m-%d') AS DATE) END
  END AS data_envio
FROM m
"""

TAX_ID_DIGITS_SQL = r"""
SELECT cliente_id, documento_cpf_cnpj AS documento_original,
  regexp_replace(documento_cpf_cnpj, '[^\p{Nd}]', '', 'g') AS documento_digitos
FROM clientes_crm
"""

CRM_KEY_VIOLATIONS_SQL = """
SELECT cliente_id, COUNT(*) AS ocorrencias FROM clientes_crm
GROUP BY cliente_id HAVING cliente_id IS NULL OR COUNT(*) > 1
"""


def _sql_missing(col: str) -> str:
    return f"CASE WHEN {col} NOT IN {_MISSING_LIST} THEN {col} END"


def _sql_repair(col: str) -> str:
    """Mojibake repair in SQL: code points as bytes, decoded as UTF-8 when valid."""
    return (
        f"CASE WHEN (strpos({col}, 'Ã') > 0 OR strpos({col}, 'Â') > 0 OR strpos({col}, 'â') > 0) "
        f"AND NOT regexp_matches({col}, '[^\\x{{00}}-\\x{{FF}}]') "
        f"THEN coalesce(try(decode(from_hex(array_to_string(list_transform(string_split({col}, ''), "
        f"lambda ch: printf('%02x', unicode(ch))), '')))), {col}) ELSE {col} END"
    )


def sql_fold(col: str) -> str:
    """Folding in SQL.  ``strip_accents`` stands in for NFKD, which agrees on
    accented Latin letters but not on ligatures or ordinal signs."""
    return f"regexp_replace(strip_accents(lower({_sql_repair(col)})), '[^\\x{{00}}-\\x{{7F}}]', '', 'g')"


def _sql_parse_date(col: str) -> str:
    return (
        f"CASE WHEN {col} LIKE '%/%' THEN CASE WHEN regexp_full_match({col}, '[0-9]{{1,2}}/[0-9]{{1,2}}/[0-9]{{4}}') "
        f"THEN CAST(try_strptime({col}, '%d/%m/%Y') AS DATE) END "
        f"ELSE CASE WHEN regexp_full_match({col}, '[0-9]{{4}}-[0-9]{{1,2}}-[0-9]{{1,2}}') "
        f"THEN CAST(try_strptime({col}, '%Y-%m-%d') AS DATE) END END"
    )


MOJIBAKE_REPAIR_SQL = f"""
SELECT cliente_id, nome_completo AS nome_original, {_sql_repair('nome_completo')} AS nome_reparado
FROM clientes_crm
"""

TEXT_FOLD_SQL = f"""
SELECT cliente_id, nome_completo AS nome_original, {sql_fold('nome_completo')} AS nome_dobrado
FROM clientes_crm
"""

_CRM_CLEAN = f"""
crm_clean AS (
  SELECT cliente_id, {sql_fold('nome_completo')} AS nome_completo,
    regexp_replace({sql_fold('documento_cpf_cnpj')}, '[^\\p{{Nd}}]', '', 'g') AS documento_cpf_cnpj,
    {sql_fold('regiao_estado')} AS regiao_estado,
    coalesce({sql_fold('categoria_conta')}, 'nao informado') AS categoria_conta
  FROM clientes_crm)"""

KEPT_CTE = f"""
raw_typed AS (
  SELECT linha_origem, {_sql_missing('ID_Transacao')} AS t, {_sql_missing('ID_Cliente')} AS c,
    {_sql_missing('Data_Envio')} AS dt, {_sql_missing('Valor_Frete_USD')} AS v, {_sql_missing('Status_Entrega')} AS st
  FROM envios_brutos),
folded AS (
  SELECT linha_origem, {sql_fold('t')} AS id_transacao,
    CASE WHEN regexp_full_match(c, '[+-]?[0-9]+') THEN TRY_CAST(c AS BIGINT) END AS id_cliente,
    dt AS data_texto,
    CASE WHEN regexp_full_match(v, '[+-]?[0-9]+([.][0-9]+)?') THEN TRY_CAST(v AS DECIMAL(12,2)) END AS v,
    {sql_fold('st')} AS status_entrega
  FROM raw_typed),
kept AS (
  SELECT id_transacao, linha_origem, id_cliente, {_sql_parse_date(sql_fold('data_texto'))} AS data_envio, v,
    status_entrega
  FROM folded QUALIFY ROW_NUMBER() OVER (PARTITION BY id_transacao ORDER BY linha_origem) = 1),
ranked AS (
  SELECT v, ROW_NUMBER() OVER (ORDER BY v) AS rn, COUNT(*) OVER () AS n FROM kept WHERE v IS NOT NULL),
med AS (
  SELECT CAST((MIN(v) + MAX(v)) / 2 AS DECIMAL(12,3)) AS m FROM ranked WHERE rn IN ((n + 1) // 2, n // 2 + 1)),
clean AS (
  SELECT id_transacao, linha_origem, id_cliente, data_envio,
    CAST(coalesce(CAST(v AS DECIMAL(12,3)), (SELECT m FROM med)) AS DECIMAL(12,3)) AS valor_frete_usd,
    status_entrega
  FROM kept)"""

STAR_CTE = f"""
{_CRM_CLEAN},
dim_cliente AS (
  SELECT ROW_NUMBER() OVER (ORDER BY cliente_id) AS sk_cliente, cliente_id AS nk_cliente, nome_completo,
    documento_cpf_cnpj, regiao_estado, categoria_conta FROM crm_clean),
dim_status AS (
  SELECT ROW_NUMBER() OVER (ORDER BY s NULLS LAST) AS sk_status, s AS descricao_status
  FROM (SELECT DISTINCT status_entrega AS s FROM clean)),
fato AS (
  SELECT ROW_NUMBER() OVER (ORDER BY c.id_transacao) AS sk_envio, c.id_transacao AS nk_transacao,
    d.sk_cliente, CAST(strftime(c.data_envio, '%Y%m%d') AS INTEGER) AS sk_tempo, s.sk_status,
    c.valor_frete_usd, CAST(c.valor_frete_usd * 5.20 AS DECIMAL(18,5)) AS valor_frete_brl
  FROM clean c
  JOIN dim_cliente d ON c.id_cliente = d.nk_cliente
  JOIN dim_status s ON c.status_entrega = s.descricao_status
  WHERE c.data_envio IS NOT NULL)"""

SHIPMENT_CLEAN_SQL = f"WITH {KEPT_CTE}\nSELECT * FROM clean"

FREIGHT_MEDIAN_SQL = f"""WITH {KEPT_CTE}
SELECT (SELECT m FROM med) AS mediana_usd, COUNT(*) FILTER (WHERE v IS NULL) AS preenchidos,
  COUNT(*) FILTER (WHERE v IS NOT NULL) AS presentes
FROM kept
"""

DEDUPE_FIRST_SQL = f"""
SELECT {sql_fold('ID_Transacao')} AS id_transacao, MIN(linha_origem) AS linha_origem, COUNT(*) AS copias,
  COUNT(DISTINCT linha_origem) AS linhas_distintas
FROM envios_brutos GROUP BY 1
"""

TRANSACTION_KEY_VIOLATIONS_SQL = f"""
SELECT {sql_fold('ID_Transacao')} AS id_transacao, COUNT(*) AS linhas, MIN(linha_origem) AS primeira_linha,
  MAX(linha_origem) AS ultima_linha,
  COUNT(DISTINCT Status_Entrega) + MAX(CASE WHEN Status_Entrega IS NULL THEN 1 ELSE 0 END) AS status_distintos
FROM (SELECT DISTINCT * FROM envios_brutos) GROUP BY 1 HAVING COUNT(*) >= 2
"""

LANDING_AUDIT_SQL = f"""WITH {KEPT_CTE}
SELECT (SELECT COUNT(*) FROM envios_brutos) AS recebidos,
  (SELECT COUNT(*) FROM envios_brutos) - (SELECT COUNT(DISTINCT linha_origem) FROM envios_brutos) AS cargas_duplas,
  COUNT(*) AS mantidos, (SELECT COUNT(*) FROM envios_brutos) - COUNT(*) AS removidos,
  COUNT(*) FILTER (WHERE v IS NULL) AS sem_frete, COUNT(*) FILTER (WHERE data_envio IS NULL) AS data_invalida
FROM kept
"""

CRM_CUSTOMER_CLEAN_SQL = f"WITH {_CRM_CLEAN}\nSELECT * FROM crm_clean"

CUSTOMER_DIMENSION_SQL = f"""WITH {_CRM_CLEAN}
SELECT ROW_NUMBER() OVER (ORDER BY cliente_id) AS sk_cliente, cliente_id AS nk_cliente, nome_completo,
  documento_cpf_cnpj, regiao_estado, categoria_conta FROM crm_clean
"""

DATE_DIMENSION_SQL = f"""WITH {KEPT_CTE}
SELECT CAST(strftime(d, '%Y%m%d') AS INTEGER) AS sk_tempo, d AS data_completa, CAST(year(d) AS BIGINT) AS ano,
  CAST(month(d) AS BIGINT) AS mes
FROM (SELECT DISTINCT data_envio AS d FROM clean)
"""

STATUS_DIMENSION_SQL = f"""WITH {KEPT_CTE}
SELECT ROW_NUMBER() OVER (ORDER BY s NULLS LAST) AS sk_status, s AS descricao_status
FROM (SELECT DISTINCT status_entrega AS s FROM clean)
"""

ENRICH_BRL_SQL = f"""WITH {KEPT_CTE}, {_CRM_CLEAN}
SELECT c.id_transacao, c.id_cliente, c.data_envio, c.status_entrega, m.nome_completo, m.regiao_estado,
  m.categoria_conta, CAST(c.valor_frete_usd * 5.20 AS DECIMAL(18,5)) AS valor_frete_brl
FROM clean c LEFT JOIN crm_clean m ON c.id_cliente = m.cliente_id
"""

WAREHOUSE_FACT_SQL = f"WITH {KEPT_CTE}, {STAR_CTE}\nSELECT * FROM fato"

FREIGHT_BY_STATE_SQL = f"""WITH {KEPT_CTE}, {STAR_CTE}
SELECT d.regiao_estado AS estado, CAST(ROUND(SUM(f.valor_frete_brl), 2) AS DOUBLE) AS total_frete_brl
FROM fato f JOIN dim_cliente d ON f.sk_cliente = d.sk_cliente GROUP BY d.regiao_estado
"""

STATUS_SHARE_SQL = f"""WITH {KEPT_CTE}, {STAR_CTE},
g AS (SELECT substr(CAST(f.sk_tempo AS VARCHAR), 1, 4) || '-' || substr(CAST(f.sk_tempo AS VARCHAR), 5, 2) AS mes,
        s.descricao_status AS status_entrega, COUNT(*) AS quantidade_envios
      FROM fato f JOIN dim_status s ON f.sk_status = s.sk_status GROUP BY 1, 2)
SELECT mes, status_entrega, quantidade_envios,
  ROUND(100.0 * quantidade_envios / SUM(quantidade_envios) OVER (PARTITION BY mes), 2) AS percentual
FROM g
"""

FREIGHT_OUTLIERS_SQL = f"""WITH {KEPT_CTE}, {STAR_CTE},
f AS (SELECT f.nk_transacao, d.nk_cliente, d.regiao_estado AS estado, f.valor_frete_brl,
        substr(CAST(f.sk_tempo AS VARCHAR), 1, 4) || '-' || substr(CAST(f.sk_tempo AS VARCHAR), 5, 2) AS mes
      FROM fato f JOIN dim_cliente d ON f.sk_cliente = d.sk_cliente WHERE f.valor_frete_brl > 0),
r AS (SELECT *, ROW_NUMBER() OVER (PARTITION BY estado, mes ORDER BY valor_frete_brl) AS i,
        COUNT(*) OVER (PARTITION BY estado, mes) AS n FROM f),
q AS (SELECT *, MIN(CASE WHEN 4 * i >= n THEN valor_frete_brl END) OVER (PARTITION BY estado, mes) AS q1_brl,
        MIN(CASE WHEN 4 * i >= 3 * n THEN valor_frete_brl END) OVER (PARTITION BY estado, mes) AS q3_brl FROM r),
l AS (SELECT *, CAST(q3_brl AS DOUBLE) * pow(CAST(q3_brl AS DOUBLE) / CAST(q1_brl AS DOUBLE), 3) AS limite_brl FROM q)
SELECT nk_transacao, nk_cliente, estado, mes, valor_frete_brl, q1_brl, q3_brl, limite_brl
FROM l WHERE CAST(valor_frete_brl AS DOUBLE) > limite_brl
"""

FACT_LOSS_SQL = f"""WITH {KEPT_CTE}
SELECT motivo, COUNT(*) AS linhas FROM (
  SELECT CASE WHEN m.cliente_id IS NULL THEN 'unknown_customer'
              WHEN c.data_envio IS NULL THEN 'null_date'
              WHEN c.status_entrega IS NULL THEN 'null_status' ELSE 'kept' END AS motivo
  FROM clean c LEFT JOIN (SELECT DISTINCT cliente_id FROM clientes_crm) m ON c.id_cliente = m.cliente_id)
GROUP BY motivo
"""

