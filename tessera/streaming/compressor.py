"""Compressor readings as a stream: continuous scoring and per-device history.

``start_scoring`` loads both regime models once, before the query starts
(a missing model refuses to start), scores each micro-batch with the same
projection as batch scoring and appends to a Parquet sink whose commit log
makes the output exactly-once across stops and restarts.  A re-sent
reading is scored again with the same result, and ``read_scores`` returns
each reading once.

``start_latest`` keeps, per device, the five newest scored readings by
(ts, reading_id) in bounded state (``applyInPandasWithState``).
``read_latest`` reads that state itself, so it takes as long as there are
devices, however many updates there were.  Late readings take their place by
ts, so the final state does not depend on arrival order or on how batches were
cut.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from tessera.plans.compressor import (
    LATEST,
    RegimeModels,
    ensure_models,
    first_received,
    load_models,
    model_store,
    score_readings,
)
from tessera.session import run_folder
from tessera.sources.tables import SCHEMAS, table_path

TRIGGER = "10 seconds"
SOURCE = "leituras_compressor"

SCORED_COLUMNS = ["reading_id", "device_id", "ts", "status_operacao", "pressao_saida", "alerta"]

LATEST_SCHEMA = T.StructType([
    T.StructField("device_id", T.LongType()),
    T.StructField("versao", T.LongType()),
    T.StructField("posicao", T.IntegerType()),
    T.StructField("reading_id", T.LongType()),
    T.StructField("ts", T.TimestampType()),
    T.StructField("status_operacao", T.IntegerType()),
    T.StructField("pressao_saida", T.DoubleType()),
    T.StructField("alerta", T.StringType()),
])

STATE_SCHEMA = T.StructType([
    T.StructField("versao", T.LongType()),
    T.StructField("reading_id", T.ArrayType(T.LongType())),
    T.StructField("ts_us", T.ArrayType(T.LongType())),
    T.StructField("status_operacao", T.ArrayType(T.IntegerType())),
    T.StructField("pressao_saida", T.ArrayType(T.DoubleType())),
    T.StructField("alerta", T.ArrayType(T.StringType())),
])


def reading_stream(
    spark: SparkSession, source: str, files_per_batch: int | None = None, pattern: str | None = None
) -> DataFrame:
    """Readings arriving as Parquet files in the folder ``source``, declared schema.

    ``pattern`` limits the stream to file names matching a glob, so a folder
    shared with other tables can be watched for one table's files.
    """
    reader = spark.readStream.schema(SCHEMAS[SOURCE])
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    if pattern:
        reader = reader.option("pathGlobFilter", pattern)
    return reader.parquet(source)


def table_stream_path(base_dir: str, table: str = SOURCE) -> str:
    """Path of a source table for a stream, whether it is one file or a folder of part files.

    A stream takes a single file only from a pattern, so the last letter is
    written as one; it matches nothing else.
    """
    path = table_path(base_dir, table)
    return f"{path[:-1]}[{path[-1]}]"


def scored_view(readings: DataFrame, models: RegimeModels) -> DataFrame:
    """The per-reading output: time, status, outlet pressure (2 places), alert,
    plus the arrival time that decides between readings sharing an id."""
    scored = score_readings(readings, models)
    return scored.select(
        "reading_id", "device_id", "ts", "status_operacao",
        F.round("pressao_saida", 2).alias("pressao_saida"), "alerta", "recebido_em",
    )


def with_trigger(writer: DataStreamWriter, every: str | None) -> DataStreamWriter:
    """``writer`` run every ``every``; None drains what is there and stops."""
    return writer.trigger(availableNow=True) if every is None else writer.trigger(processingTime=every)


def start_scoring(
    spark: SparkSession,
    source: str,
    model_store: str,
    sink: str,
    checkpoint: str,
    every: str | None = TRIGGER,
    files_per_batch: int | None = None,
    pattern: str | None = None,
) -> StreamingQuery:
    """Start continuous scoring (every ``every``; None drains what is there and stops)."""
    models = load_models(spark, model_store)
    scored = scored_view(reading_stream(spark, source, files_per_batch, pattern), models)
    writer = (
        scored.writeStream.format("parquet")
        .option("path", sink)
        .option("checkpointLocation", checkpoint)
        .outputMode("append")
    )
    return with_trigger(writer, every).start()


def read_scores(spark: SparkSession, sink: str) -> DataFrame:
    """Committed scores, one row per reading_id: the first received, as in batch."""
    return first_received(spark.read.parquet(sink)).select(*SCORED_COLUMNS)


def _keep_latest(key, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    if state.exists:
        version, ids, ts, status, pressure, alert = state.get
        held = pd.DataFrame({
            "reading_id": list(ids), "ts_us": list(ts), "status_operacao": list(status),
            "pressao_saida": list(pressure), "alerta": list(alert),
        })
    else:
        version, held = 0, None
    frames = [] if held is None else [held]
    for pdf in batches:
        frames.append(pd.DataFrame({
            "reading_id": pdf["reading_id"].astype("int64"),
            "ts_us": pdf["ts"].to_numpy().astype("datetime64[us]").astype("int64"),
            "status_operacao": pdf["status_operacao"],
            "pressao_saida": pdf["pressao_saida"],
            "alerta": pdf["alerta"],
        }))
    merged = pd.concat(frames, ignore_index=True).drop_duplicates(subset=["reading_id", "ts_us"])
    top = merged.sort_values(["ts_us", "reading_id"], ascending=False).head(LATEST)
    version += 1
    state.update((
        version,
        [int(x) for x in top["reading_id"]],
        [int(x) for x in top["ts_us"]],
        [None if pd.isna(x) else int(x) for x in top["status_operacao"]],
        [None if pd.isna(x) else float(x) for x in top["pressao_saida"]],
        [None if x is None or x != x else str(x) for x in top["alerta"]],
    ))
    yield pd.DataFrame({
        "device_id": [int(key[0])] * len(top),
        "versao": [version] * len(top),
        "posicao": list(range(1, len(top) + 1)),
        "reading_id": top["reading_id"].astype("int64").to_numpy(),
        "ts": pd.to_datetime(top["ts_us"].to_numpy(), unit="us"),
        "status_operacao": top["status_operacao"].astype("Int32").to_numpy(),
        "pressao_saida": top["pressao_saida"].astype("float64").to_numpy(),
        "alerta": top["alerta"].to_numpy(),
    })


def _partial_latest(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Within one input partition, only each device's five newest readings."""
    kept = None
    for pdf in batches:
        frame = pdf if kept is None else pd.concat([kept, pdf], ignore_index=True)
        frame = frame.drop_duplicates(subset=["device_id", "reading_id", "ts"])
        kept = frame.sort_values(["device_id", "ts", "reading_id"], ascending=[True, False, False]).groupby(
            "device_id", sort=False).head(LATEST)
    if kept is not None:
        yield kept


def latest_view(scored: DataFrame) -> DataFrame:
    """Per-device bounded state of the five newest scored readings.

    Each input partition first keeps its own five newest readings per device
    (a stateless map-side step), so a device sending a third of a batch still
    hands the state update at most five rows per partition.
    """
    reduced = scored.mapInPandas(_partial_latest, scored.schema)
    return reduced.groupBy("device_id").applyInPandasWithState(
        _keep_latest, LATEST_SCHEMA, STATE_SCHEMA, "append", GroupStateTimeout.NoTimeout
    )


def start_latest(
    spark: SparkSession,
    source: str,
    model_store: str,
    sink: str | None,
    checkpoint: str,
    every: str | None = TRIGGER,
    files_per_batch: int | None = None,
    pattern: str | None = None,
) -> StreamingQuery:
    """Start keeping the latest five scored readings per device.

    They are kept in ``checkpoint``.  ``sink`` is a folder that also gets
    every update, for those who want to follow them.
    """
    models = load_models(spark, model_store)
    writer = latest_view(scored_view(reading_stream(spark, source, files_per_batch, pattern), models)).writeStream
    writer = writer.format("parquet").option("path", sink) if sink else writer.format("noop")
    return with_trigger(writer.option("checkpointLocation", checkpoint).outputMode("append"), every).start()


def read_latest(spark: SparkSession, checkpoint: str) -> DataFrame:
    """device_id, posicao and the reading: what the stream with this checkpoint holds for every device."""
    held = spark.read.format("statestore").load(checkpoint).select("key.device_id", "value.groupState.*")
    lists = [f.name for f in STATE_SCHEMA if f.name != "versao"]
    rows = held.select("device_id", F.posexplode(F.arrays_zip(*lists)).alias("lugar", "leitura"))
    return rows.select(
        "device_id", (F.col("lugar") + 1).alias("posicao"), "leitura.reading_id",
        F.timestamp_micros("leitura.ts_us").alias("ts"), "leitura.status_operacao", "leitura.pressao_saida", "leitura.alerta",
    )


# ---------------------------------------------------------------- queries

def compressor_stream_scoring(spark: SparkSession, base_dir: str) -> DataFrame:
    """Stream the readings through the scorer until drained; the committed scores."""
    ensure_models(spark, base_dir)
    run = run_folder(spark, "streams", "compressor_scoring")
    query = start_scoring(spark, table_stream_path(base_dir), model_store(spark, base_dir), f"{run}/saida", f"{run}/checkpoint",
                          every=None)
    query.awaitTermination()
    return read_scores(spark, f"{run}/saida")


def compressor_latest_five_stream(spark: SparkSession, base_dir: str) -> DataFrame:
    """Stream the readings into per-device state; the final five per device."""
    ensure_models(spark, base_dir)
    run = run_folder(spark, "streams", "compressor_latest")
    query = start_latest(spark, table_stream_path(base_dir), model_store(spark, base_dir), None, f"{run}/checkpoint",
                         every=None)
    query.awaitTermination()
    return read_latest(spark, f"{run}/checkpoint")
