"""Shipment warehouse: hand-worked cases and comparisons with plain SQL."""

from __future__ import annotations

from decimal import Decimal

import pytest
from sqlcheck import assert_same_rows

from tessera.operators.quality import KeyViolationError
from tessera.plans import shipments as sh

LANDING = "ID_Transacao STRING, ID_Cliente STRING, Data_Envio STRING, Valor_Frete_USD STRING, " \
    "Status_Entrega STRING, linha_origem BIGINT"
CRM = "cliente_id BIGINT, nome_completo STRING, documento_cpf_cnpj STRING, regiao_estado STRING, " \
    "categoria_conta STRING"


@pytest.fixture
def small(spark):
    # Made-up landing rows: a case-only repeat, mojibake, an unknown customer,
    # an impossible date and a missing status.
    raw = spark.createDataFrame(
        [
            ("T1", "1", "2026-01-05", "10.00", "Entregue", 1),
            ("t1", "2", "2026-01-06", "999.00", "Atrasado", 2),
            ("T2", "2", "07/01/2026", "", "Em TrÃ¢nsito", 3),
            ("T3", "1", "5/2/2026", "30.00", "ENTREGUE", 4),
            ("T4", "999", "2026-02-06", "40.00", "Entregue", 5),
            ("T5", "3", "31/02/2026", "50.00", "Extraviado", 6),
            ("T6", "3", "2026-01-20", "20.00", None, 7),
            ("T7", "3", "2026-01-21", "5.00", "Entregue", 8),
        ],
        LANDING,
    )
    crm = spark.createDataFrame(
        [
            (1, "Ana", "012.345.678-90", "PR", "Ouro"),
            (2, "Bia", None, "DF", None),
            (3, "Caio", "abc", "RJ", "prata"),
        ],
        CRM,
    )
    return raw, crm


def test_clean_keeps_first_folded_code_and_median(small):
    raw, _ = small
    clean = sh.clean_shipments(raw)
    assert clean.median_usd == Decimal("25.00")
    rows = {r["id_transacao"]: r for r in clean.rows.collect()}
    assert sorted(rows) == ["t1", "t2", "t3", "t4", "t5", "t6", "t7"]
    assert rows["t1"]["linha_origem"] == 1
    assert rows["t2"]["valor_frete_usd"] == Decimal("25.000")
    assert rows["t2"]["status_entrega"] == "em transito"
    assert rows["t5"]["data_envio"] is None
    assert str(rows["t3"]["data_envio"]) == "2026-02-05"


def test_star_and_reports(small):
    raw, crm = small
    star = sh.build_star(raw, crm)
    statuses = [(r[0], r[1]) for r in star.dim_status.orderBy("sk_status").collect()]
    assert statuses == [(1, "em transito"), (2, "entregue"), (3, "extraviado"), (4, None)]
    dates = star.dim_tempo.collect()
    assert len(dates) == 7 and sum(1 for r in dates if r["data_completa"] is None) == 1
    fact = star.fato_envios.orderBy("sk_envio").collect()
    assert [r["nk_transacao"] for r in fact] == ["t1", "t2", "t3", "t7"]
    assert [r["sk_envio"] for r in fact] == [1, 2, 3, 4]
    reported = sh.reported_shipments(raw, crm)
    freight = {r["estado"]: r["total_frete_brl"] for r in sh.freight_per_state(reported).collect()}
    assert freight == {"pr": 208.0, "df": 130.0, "rj": 26.0}
    share = {(r[0], r[1]): (r[2], r[3]) for r in sh.status_share(reported).collect()}
    assert share == {
        ("2026-01", "em transito"): (1, 33.33),
        ("2026-01", "entregue"): (2, 66.67),
        ("2026-02", "entregue"): (1, 100.0),
    }
    losses = {r["motivo"]: r["linhas"] for r in star.losses.collect()}
    assert losses == {"kept": 4, "unknown_customer": 1, "null_date": 1, "null_status": 1}


def test_freight_outliers_of_a_made_up_month(spark):
    # Made-up freights of two groups: one with an outlier, and one too small to have any.
    rows = [(f"t{i}", 1, None, "2026-01", Decimal(v)) for i, v in enumerate([10, 20, 20, 30, 1000, 0])]
    rows += [(f"u{i}", 2, "pr", "2026-01", Decimal(v)) for i, v in enumerate([1, 1, 900])]
    made = "nk_transacao STRING, nk_cliente BIGINT, estado STRING, mes STRING, valor_frete_brl DECIMAL(18,5)"
    found = sh.freight_outliers(spark.createDataFrame(rows, made)).collect()
    assert [(r.nk_transacao, r.q1_brl, r.q3_brl, r.limite_brl) for r in found] == [("t4", 20, 30, 101.25)]


def test_clean_customers(small):
    _, crm = small
    rows = {r["cliente_id"]: r for r in sh.clean_customers(crm).collect()}
    assert rows[1]["documento_cpf_cnpj"] == "01234567890"
    assert rows[2]["documento_cpf_cnpj"] is None
    assert rows[3]["documento_cpf_cnpj"] == ""
    assert rows[2]["categoria_conta"] == "nao informado"
    assert rows[1]["regiao_estado"] == "pr"


def test_repeated_customer_fails_the_build(spark, small):
    raw, crm = small
    doubled = crm.unionByName(crm.limit(1))
    with pytest.raises(sh.StageError) as err:
        sh.build_star(raw, doubled)
    assert isinstance(err.value.__cause__, KeyViolationError)


def test_landing_typed_matches_sql(spark, sf001):
    assert_same_rows(sh.shipment_landing_typed(spark, sf001), sh.LANDING_TYPED_SQL, sf001)


def test_date_parse_matches_sql(spark, sf001):
    assert_same_rows(sh.shipment_date_parse(spark, sf001), sh.DATE_PARSE_SQL, sf001)


def test_tax_ids_and_keys_match_sql(spark, sf001):
    assert_same_rows(sh.tax_id_digits(spark, sf001), sh.TAX_ID_DIGITS_SQL, sf001)
    assert_same_rows(sh.crm_key_violations(spark, sf001), sh.CRM_KEY_VIOLATIONS_SQL, sf001)


def test_fact_keys_are_gap_free_and_rerun_stable(spark, sf0001):
    first = sh.shipment_warehouse_build(spark, sf0001)
    keys = sorted(r["sk_envio"] for r in first.select("sk_envio").collect())
    assert keys == list(range(1, len(keys) + 1))
    second = sh.shipment_warehouse_build(spark, sf0001)
    assert sorted(map(tuple, first.collect())) == sorted(map(tuple, second.collect()))


SHIPMENT_SQL = [
    ("mojibake_repair", sh.MOJIBAKE_REPAIR_SQL),
    ("text_fold", sh.TEXT_FOLD_SQL),
    ("crm_customer_clean", sh.CRM_CUSTOMER_CLEAN_SQL),
    ("shipment_customer_dimension", sh.CUSTOMER_DIMENSION_SQL),
    ("shipment_dedupe_first", sh.DEDUPE_FIRST_SQL),
    ("transaction_key_violations", sh.TRANSACTION_KEY_VIOLATIONS_SQL),
    ("shipment_clean", sh.SHIPMENT_CLEAN_SQL),
    ("freight_median_impute", sh.FREIGHT_MEDIAN_SQL),
    ("shipment_landing_audit", sh.LANDING_AUDIT_SQL),
    ("shipment_date_dimension", sh.DATE_DIMENSION_SQL),
    ("shipment_status_dimension", sh.STATUS_DIMENSION_SQL),
    ("shipment_enrich_brl", sh.ENRICH_BRL_SQL),
    ("shipment_warehouse_build", sh.WAREHOUSE_FACT_SQL),
    ("freight_by_state", sh.FREIGHT_BY_STATE_SQL),
    ("status_share_by_month", sh.STATUS_SHARE_SQL),
    ("shipment_freight_outliers", sh.FREIGHT_OUTLIERS_SQL),
    ("shipment_fact_loss_audit", sh.FACT_LOSS_SQL),
]


@pytest.mark.parametrize("name, sql", SHIPMENT_SQL)
def test_pipeline_matches_sql(spark, sf001, name, sql):
    assert_same_rows(getattr(sh, name)(spark, sf001), sql, sf001)


@pytest.mark.parametrize("name, sql", SHIPMENT_SQL)
def test_pipeline_matches_sql_on_odd_rows(spark, data_root, name, sql):
    odd = f"{data_root}/odd"
    assert_same_rows(getattr(sh, name)(spark, odd), sql, odd)


def test_fold_is_idempotent_ascii_and_nfkd(spark):
    from tessera.functions.text import fold_text
    # Made-up names covering mojibake, invisible characters and compatibility forms.
    names = ["FogaÃ§a", "Câmara", "Ã\u008dsis", "LuÃ­sa", "Ã€", "ßøﬁºé", "  Dois  Espaços ", None]
    df = spark.createDataFrame([(n,) for n in names], "s STRING")
    once = df.select(fold_text("s").alias("f"))
    twice = once.select(fold_text("f").alias("f"))
    got = [r.f for r in once.collect()]
    assert got == ["fogaca", "camara", "isis", "luisa", "a", "fioe", "  dois  espacos ", None]
    assert [r.f for r in twice.collect()] == got
    assert all(g is None or (g.isascii() and g == g.lower()) for g in got)


def test_normalize_strings_folds_every_text_column(spark):
    from tessera.functions.text import normalize_strings
    # Made-up record with text in several columns and one number.
    df = spark.createDataFrame([("ÁGUA", "São Paulo ", 3)], "a STRING, b STRING, n INT")
    row = normalize_strings(df).first()
    assert (row.a, row.b, row.n) == ("agua", "sao paulo ", 3)
