"""Shipments as a stream: clean the landing as it arrives, accept each transaction once, quarantine the rest.

``start_intake`` cleans every arriving row and notes why it cannot enter the
warehouse, if so.  It keeps no state: each row is appended once to the
arrivals, also across stops and restarts.  ``publish_intake`` settles which row
of a transaction counts, the one that came first in the extract, and publishes
the accepted and the quarantined shipments together.  It can run as often as
wanted, also while the stream runs; the order in which rows arrived and how
they were cut into batches make no difference.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tessera.operators.quality import dedupe_keep_first
from tessera.plans.shipments import KEPT_CTE, fold_landing_rows, loss_reasons, read_crm, shipment_rows
from tessera.session import checkpointed, run_folder
from tessera.sources.store import TableStore
from tessera.sources.tables import SCHEMAS
from tessera.streaming.compressor import TRIGGER, table_stream_path, with_trigger

SOURCE = "envios_brutos"
INTAKE = "recebimento"
ACCEPTED, QUARANTINED = "aceitos", "quarentena"
ARRIVALS = (
    "id_transacao STRING, linha_origem BIGINT, id_cliente BIGINT, data_envio DATE, valor_frete_usd DECIMAL(12,2), "
    "status_entrega STRING, situacao STRING"
)


def start_intake(
    spark: SparkSession,
    source: str,
    customers: DataFrame,
    arrivals: str,
    checkpoint: str,
    every: str | None = TRIGGER,
    files_per_batch: int | None = None,
) -> StreamingQuery:
    """Start cleaning the landing files in ``source`` (every ``every``; None drains what is there and stops).

    ``customers`` count as they are now.  A missing freight stays null, as the
    median that would fill it is only known at the end.
    """
    reader = spark.readStream.schema(SCHEMAS[SOURCE])
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    known = checkpointed(customers.select("cliente_id").distinct())
    rows = loss_reasons(shipment_rows(fold_landing_rows(reader.parquet(source))), known)
    writer = rows.withColumnRenamed("motivo", "situacao").writeStream.format("parquet").option("path", arrivals)
    return with_trigger(writer.option("checkpointLocation", checkpoint).outputMode("append"), every).start()


def publish_intake(spark: SparkSession, arrivals: str, store: TableStore) -> str:
    """Publish the accepted and the quarantined shipments among the arrivals; returns the folder of both tables."""
    rows = spark.read.schema(ARRIVALS).parquet(arrivals)
    settled = checkpointed(dedupe_keep_first(rows, ["id_transacao"], "linha_origem"))
    accepted = F.col("situacao") == "kept"
    return store.publish_together({ACCEPTED: settled.where(accepted), QUARANTINED: settled.where(~accepted)}, INTAKE)


def shipment_stream_intake(spark: SparkSession, base_dir: str) -> DataFrame:
    """Stream the landing through the intake until drained; accepted and quarantined shipments with the reason."""
    run = run_folder(spark, "streams", "shipment_intake")
    query = start_intake(spark, table_stream_path(base_dir, SOURCE), read_crm(spark, base_dir), f"{run}/chegadas",
                         f"{run}/checkpoint", every=None)
    query.awaitTermination()
    tables = publish_intake(spark, f"{run}/chegadas", TableStore(spark, run))
    return spark.read.parquet(f"{tables}/{ACCEPTED}", f"{tables}/{QUARANTINED}")


STREAM_INTAKE_SQL = f"""WITH {KEPT_CTE}
SELECT k.id_transacao, k.linha_origem, k.id_cliente, k.data_envio, k.v AS valor_frete_usd, k.status_entrega,
  CASE WHEN m.cliente_id IS NULL THEN 'unknown_customer' WHEN k.data_envio IS NULL THEN 'null_date'
       WHEN k.status_entrega IS NULL THEN 'null_status' ELSE 'kept' END AS situacao
FROM kept k LEFT JOIN (SELECT DISTINCT cliente_id FROM clientes_crm) m ON k.id_cliente = m.cliente_id
"""
