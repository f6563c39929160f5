"""Record intake: completeness filter, cleaning audit, typed positive integers,
and run logs of an intake run and of a model promotion gate.

Run logs are appended to a runs table in the output store, one row per run,
so a history of data status and decisions accumulates across runs.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.operators.evaluate import apply_threshold
from tessera.operators.quality import cleaning_audit, drop_incomplete, filter_positive_ints, incomplete
from tessera.session import output_root
from tessera.sources.store import TableStore
from tessera.sources.tables import read_table
from tessera.plans.scorecard import CREDIT_FEATURES, CREDIT_LABEL, scorecard

REQUIRED = ("idade", "renda")


def read_records(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "registros_brutos")


def append_run(spark: SparkSession, run: DataFrame, table: str) -> None:
    """Append one run row, stamped with the time, to ``<output>/runs/<table>``."""
    stamped = run.withColumn("registrado_em", F.lit(datetime.now(timezone.utc).isoformat()))
    stamped.coalesce(1).write.mode("append").json(f"{output_root(spark)}/runs/{table}")


def drop_incomplete_records(
    spark: SparkSession, base_dir: str, campos: tuple[str, ...] = REQUIRED, ativo: bool = True
) -> DataFrame:
    """Records whose required fields are all present; all records when off."""
    return drop_incomplete(read_records(spark, base_dir), campos, ativo)


def record_cleaning_audit(spark: SparkSession, base_dir: str) -> DataFrame:
    """Records received, removed as incomplete and kept."""
    return cleaning_audit(read_records(spark, base_dir), REQUIRED).select(
        "recebidos", "removidos", "mantidos"
    )


def positive_integer_records(spark: SparkSession, base_dir: str) -> DataFrame:
    """Records whose age and income are present positive whole numbers, typed."""
    return filter_positive_ints(read_records(spark, base_dir), REQUIRED)


def intake_cleaning_run(spark: SparkSession, base_dir: str, limpar: bool = True) -> DataFrame:
    """Receive records, drop incomplete ones when cleaning is on, log the run."""
    records = read_records(spark, base_dir)
    store = TableStore(spark, f"{output_root(spark)}/intake")
    store.publish(drop_incomplete(records, REQUIRED, limpar), "registros_mantidos")
    # Both counts come from the files' footers, so the records are read once.
    before, after = records.count(), store.read("registros_mantidos").count()
    run = spark.createDataFrame(
        [(limpar, before, before - after, after, "limpos" if limpar else "sujos")],
        "limpar BOOLEAN, recebidos BIGINT, removidos BIGINT, mantidos BIGINT, status_dados STRING",
    )
    append_run(spark, run, "intake")
    return run


def model_promotion_gate(
    spark: SparkSession, base_dir: str, limpar: bool = True, minimo: float = 0.75
) -> DataFrame:
    """Clean (optionally), measure scorecard accuracy, approve or reject; log it."""
    credit = read_table(spark, base_dir, "credito_clientes")
    cols = ["id", *CREDIT_FEATURES, CREDIT_LABEL]
    kept = drop_incomplete(credit, cols, limpar)
    scored = scorecard(kept).withColumn("previsao", apply_threshold(F.col("score"), 0.5))
    counts = credit.agg(
        F.count(F.lit(1)).alias("recebidos"),
        (F.count_if(incomplete(cols)) if limpar else F.lit(0)).cast("long").alias("removidos"),
    ).first()
    hits = scored.agg(
        F.count_if(F.col("previsao") == F.col(CREDIT_LABEL)).alias("certos"),
        F.count(F.lit(1)).alias("n"),
    ).first()
    valor = float(hits["certos"]) / hits["n"] if hits["n"] else 0.0
    run = spark.createDataFrame(
        [("limpos" if limpar else "sujos", counts["recebidos"], counts["removidos"], "acuracia",
          valor, float(minimo), "aprovado" if valor >= minimo else "reprovado")],
        "status_dados STRING, recebidos BIGINT, removidos BIGINT, metrica STRING, valor DOUBLE, "
        "minimo DOUBLE, decisao STRING",
    )
    append_run(spark, run, "promocao_modelo")
    return run


# ---------------------------------------------------------------- plain SQL of the results

DROP_INCOMPLETE_SQL = """
SELECT id, idade, renda FROM registros_brutos WHERE idade IS NOT NULL AND renda IS NOT NULL
"""

CLEANING_AUDIT_SQL = """
SELECT COUNT(*) AS recebidos,
  COUNT(*) FILTER (WHERE idade IS NULL OR renda IS NULL) AS removidos,
  COUNT(*) FILTER (WHERE idade IS NOT NULL AND renda IS NOT NULL) AS mantidos
FROM registros_brutos
"""

POSITIVE_INTEGERS_SQL = """
SELECT id, TRY_CAST(idade AS BIGINT) AS idade, TRY_CAST(renda AS BIGINT) AS renda
FROM registros_brutos
WHERE regexp_full_match(idade, '[0-9]+') AND regexp_full_match(renda, '[0-9]+')
  AND TRY_CAST(idade AS BIGINT) > 0 AND TRY_CAST(renda AS BIGINT) > 0
"""

INTAKE_RUN_SQL = """
SELECT TRUE AS limpar, COUNT(*) AS recebidos,
  COUNT(*) FILTER (WHERE idade IS NULL OR renda IS NULL) AS removidos,
  COUNT(*) FILTER (WHERE idade IS NOT NULL AND renda IS NOT NULL) AS mantidos,
  'limpos' AS status_dados
FROM registros_brutos
"""
