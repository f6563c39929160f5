"""Running and stopped periods of each compressor.

A period is a run of readings of one regime.  Readings are grouped into runs
for each compressor and day, then the days are put together, so a compressor
that sends much of the data is spread over as many tasks as it has days.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.plans.compressor import first_received, read_readings, regime
from tessera.session import checkpointed

DAY_SECONDS = 86400


def daily_runs(readings: DataFrame) -> DataFrame:
    """Unbroken runs of one regime within each compressor's day, numbered from 1 in ``trecho``."""
    received = first_received(readings.select(
        "reading_id", "recebido_em", "device_id", "ts", "status_operacao", "contagem_falhas_criticas"
    ))
    order = Window.partitionBy("device_id", "dia").orderBy("ts", "reading_id")
    starts = F.coalesce(F.lag("regime").over(order) != F.col("regime"), F.lit(True))
    return (
        received.withColumns({
            # Days of UTC: a local date can go back when clocks are changed.
            "dia": F.floor(F.unix_seconds("ts") / DAY_SECONDS),
            "regime": regime(F.col("status_operacao")),
        })
        .withColumn("inicia", starts.cast("long"))
        .withColumn("trecho", F.sum("inicia").over(order.rowsBetween(Window.unboundedPreceding, 0)))
        .groupBy("device_id", "dia", "trecho")
        .agg(
            F.min("regime").alias("regime"),
            F.min("ts").alias("inicio"),
            F.max("ts").alias("ultima"),
            F.count(F.lit(1)).alias("leituras"),
            F.coalesce(F.sum("contagem_falhas_criticas"), F.lit(0)).alias("falhas_criticas"),
        )
    )


def running_periods(readings: DataFrame) -> DataFrame:
    """One row per period of each compressor, numbered from its earliest.

    A period lasts until the next one starts, the last one until its own last
    reading.  ``device_id`` and ``ts`` must not be null.
    """
    runs = checkpointed(daily_runs(readings))
    # A day's first run goes on with the last period of the day before if both are of one regime.
    days = Window.partitionBy("device_id").orderBy("dia")
    continues = F.coalesce(F.lag("ultimo").over(days) == F.col("primeiro"), F.lit(False))
    before = (
        runs.groupBy("device_id", "dia")
        .agg(
            F.max("trecho").alias("trechos"),
            F.min_by("regime", "trecho").alias("primeiro"),
            F.max_by("regime", "trecho").alias("ultimo"),
        )
        .withColumn("novos", F.col("trechos") - continues.cast("long"))
        .select(
            "device_id", "dia",
            (F.sum("novos").over(days.rowsBetween(Window.unboundedPreceding, 0)) - F.col("trechos")).alias("antes"),
        )
    )
    # Each run also tells the period before its own when that ended.
    number = F.col("antes") + F.col("trecho")
    own = F.struct(
        number.alias("periodo"), "regime", "inicio", "ultima", "leituras", "falhas_criticas",
        F.lit(None).cast("timestamp").alias("seguinte"),
    )
    previous = F.struct(
        (number - 1).alias("periodo"), F.lit(None).cast("string").alias("regime"),
        F.lit(None).cast("timestamp").alias("inicio"), F.lit(None).cast("timestamp").alias("ultima"),
        F.lit(0).cast("long").alias("leituras"), F.lit(0).cast("long").alias("falhas_criticas"),
        F.col("inicio").alias("seguinte"),
    )
    periods = (
        runs.join(before, ["device_id", "dia"])
        .select("device_id", F.inline(F.array(own, previous)))
        .where("periodo > 0")
        .groupBy("device_id", "periodo")
        .agg(
            F.min("regime").alias("regime"),
            F.min("inicio").alias("inicio"),
            F.coalesce(F.min("seguinte"), F.max("ultima")).alias("fim"),
            F.sum("leituras").alias("leituras"),
            F.sum("falhas_criticas").alias("falhas_criticas"),
        )
    )
    hours = (F.unix_micros("fim") - F.unix_micros("inicio")) / F.lit(3.6e9)
    return periods.select(
        "device_id", "periodo", "regime", "inicio", "fim", hours.alias("horas"), "leituras", "falhas_criticas"
    )


def compressor_running_periods(spark: SparkSession, base_dir: str) -> DataFrame:
    """When each compressor ran and stood still, for how long, and the critical failures meanwhile."""
    return running_periods(read_readings(spark, base_dir))


RUNNING_PERIODS_SQL = """
WITH f AS (
  SELECT *, ROW_NUMBER() OVER (PARTITION BY reading_id ORDER BY recebido_em, device_id, ts,
    status_operacao NULLS FIRST, contagem_falhas_criticas) AS rn,
    CASE WHEN status_operacao IN (2, 7, 8, 9, 10, 11, 12, 13, 14) THEN 'rodando' ELSE 'parado' END AS regime
  FROM leituras_compressor),
s AS (
  SELECT *, CASE WHEN regime = LAG(regime) OVER (PARTITION BY device_id ORDER BY ts, reading_id) THEN 0 ELSE 1 END AS novo
  FROM f WHERE rn = 1),
n AS (SELECT *, SUM(novo) OVER (PARTITION BY device_id ORDER BY ts, reading_id) AS periodo FROM s),
p AS (
  SELECT device_id, CAST(periodo AS BIGINT) AS periodo, MIN(regime) AS regime, MIN(ts) AS inicio, MAX(ts) AS ultima,
    COUNT(*) AS leituras, CAST(SUM(contagem_falhas_criticas) AS BIGINT) AS falhas_criticas
  FROM n GROUP BY 1, 2),
e AS (SELECT *, COALESCE(LEAD(inicio) OVER (PARTITION BY device_id ORDER BY periodo), ultima) AS fim FROM p)
SELECT device_id, periodo, regime, inicio, fim, (epoch_us(fim) - epoch_us(inicio)) / 3.6e9 AS horas, leituras,
  falhas_criticas
FROM e
"""
