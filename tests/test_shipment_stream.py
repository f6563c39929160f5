"""The shipment intake as a stream: restarts, any order of files, and the same result as plain SQL over the whole table."""

from __future__ import annotations

from sqlcheck import assert_same_rows

from tessera.plans.shipments import read_crm, read_landing, shipment_fact_loss_audit
from tessera.sources.store import TableStore
from tessera.streaming import shipments as stream

LANDING = (
    "ID_Transacao STRING, ID_Cliente STRING, Data_Envio STRING, Valor_Frete_USD STRING, Status_Entrega STRING, linha_origem LONG"
)


def drain(spark, folder, customers):
    query = stream.start_intake(spark, f"{folder}/landing", customers, f"{folder}/arrivals", f"{folder}/checkpoint",
                                every=None, files_per_batch=1)
    query.awaitTermination()
    tables = stream.publish_intake(spark, f"{folder}/arrivals", TableStore(spark, f"{folder}/store"))
    return [sorted(tuple(r) for r in spark.read.parquet(f"{tables}/{name}").select("id_transacao", "linha_origem", "situacao").collect())
            for name in (stream.ACCEPTED, stream.QUARANTINED)]


def test_earlier_line_arriving_later_moves_its_transaction(spark, scratch):
    # Made-up landing: the second delivery has the first lines of both transactions.
    customers = spark.createDataFrame([(7,)], "cliente_id LONG")
    later = [("ENV1", "7", "2026-05-01", "10.00", "Entregue", 10), ("ENV2", "8", "2026-05-01", "NA", "Entregue", 11)]
    spark.createDataFrame(later, LANDING).write.parquet(f"{scratch}/landing", mode="append")
    assert drain(spark, scratch, customers) == [[("env1", 10, "kept")], [("env2", 11, "unknown_customer")]]

    earlier = [("env1", "7", "31/02/2026", "10.00", "Entregue", 1), ("env2", "7", "1/5/2026", None, "entregue", 2),
               ("ENV3", "7", "1/5/2026", "1.00", None, 3)]
    spark.createDataFrame(earlier, LANDING).write.parquet(f"{scratch}/landing", mode="append")
    settled = [[("env2", 2, "kept")], [("env1", 1, "null_date"), ("env3", 3, "null_status")]]
    assert drain(spark, scratch, customers) == settled
    assert drain(spark, scratch, customers) == settled  # nothing new arrived


def test_any_cut_of_the_landing_gives_the_whole_result(spark, sf0001, scratch):
    read_landing(spark, sf0001).repartition(3, "Status_Entrega").write.parquet(f"{scratch}/landing")
    accepted, quarantined = drain(spark, scratch, read_crm(spark, sf0001))
    whole = stream.shipment_stream_intake(spark, sf0001)
    assert sorted(accepted + quarantined) == sorted(
        tuple(r) for r in whole.select("id_transacao", "linha_origem", "situacao").collect())


def test_matches_sql_and_the_loss_audit(spark, sf001):
    found = stream.shipment_stream_intake(spark, sf001)
    assert_same_rows(found, stream.STREAM_INTAKE_SQL, sf001)
    counts = {r["situacao"]: r["count"] for r in found.groupBy("situacao").count().collect()}
    assert counts == {r["motivo"]: r["linhas"] for r in shipment_fact_loss_audit(spark, sf001).collect()}
