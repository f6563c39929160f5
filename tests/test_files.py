"""Delivered files: CSV landing and JSON CRM read back equal the tables they came from."""

from __future__ import annotations

import os

import pandas as pd
import pytest
from pyspark.sql import functions as F

from tessera.plans import shipments as sh
from tessera.sources.files import load_table, query, read_csv_text
from tessera.sources.store import TableStore
from tessera.sources.tables import SCHEMAS


@pytest.fixture(scope="module")
def delivered(sf001, tmp_path_factory):
    folder = tmp_path_factory.mktemp("delivered")
    landing = pd.read_parquet(os.path.join(sf001, "envios_brutos.parquet")).sort_values("linha_origem", kind="stable")
    landing.drop(columns=["linha_origem"]).to_csv(folder / "envios_brutos.csv", index=False)
    crm = pd.read_parquet(os.path.join(sf001, "clientes_crm.parquet"))
    (folder / "clientes_crm.json").write_text(crm.to_json(orient="records", force_ascii=False), encoding="utf-8")
    return str(folder / "envios_brutos.csv"), str(folder / "clientes_crm.json")


def test_csv_lines_keep_file_order_and_markers(spark, delivered, sf001):
    csv, _ = delivered
    got = sh.read_landing_csv(spark, csv)
    assert sorted(r.linha_origem for r in got.select("linha_origem").collect()) == list(range(1, got.count() + 1))
    first = got.orderBy("linha_origem").first()
    src = sh.read_landing(spark, sf001).orderBy("linha_origem").first()
    assert first.ID_Transacao == src.ID_Transacao
    markers = got.where(F.col("Valor_Frete_USD").isin("NA", "null", "N/A", "")).count()
    assert markers == 0


def test_json_records_round_trip(spark, delivered, sf001):
    _, js = delivered
    got = sorted(map(tuple, sh.read_crm_json(spark, js).collect()))
    assert got == sorted(map(tuple, sh.read_crm(spark, sf001).collect()))


def test_star_from_files_equals_star_from_tables(spark, delivered, sf001, scratch):
    csv, js = delivered
    written = sh.warehouse_from_files(spark, csv, js, scratch)
    from_files = spark.read.parquet(written["fato_envios"])
    star = sh.build_star(sh.read_landing(spark, sf001), sh.read_crm(spark, sf001))
    assert sorted(map(tuple, from_files.collect())) == sorted(map(tuple, star.fato_envios.collect()))
    store = TableStore(spark, scratch)
    for name in ("dim_cliente", "dim_tempo", "dim_status"):
        published = sorted(map(tuple, store.read(name).collect()), key=str)
        assert published == sorted(map(tuple, getattr(star, name).collect()), key=str)


def test_malformed_csv_fails(spark, scratch):
    # Made-up file whose second data row has three fields under a two-column header.
    path = os.path.join(scratch, "bad.csv")
    with open(path, "w", encoding="utf-8") as out:
        out.write("a,b\n1,2\n3,4,5\n")
    with pytest.raises(Exception):
        read_csv_text(spark, path, ["a", "b"]).collect()


def test_load_table_and_query(spark):
    rows = spark.createDataFrame([("1", "Ana", "X", "PR"), ("2", "Bia", None, "PE")],
                                 "cliente_id STRING, nome STRING, cidade STRING, estado STRING")
    typed = load_table(rows, SCHEMAS["oltp_clientes"], ["cliente_id"], "oltp_clientes")
    assert typed.schema == SCHEMAS["oltp_clientes"]
    doubled = rows.unionByName(rows.limit(1))
    with pytest.raises(Exception):
        load_table(doubled, SCHEMAS["oltp_clientes"], ["cliente_id"], "oltp_clientes")
    out = query(spark, "WITH c AS (SELECT * FROM clientes) SELECT count(*) AS n FROM c WHERE cidade IS NULL",
                {"clientes": typed})
    assert out.first().n == 1
