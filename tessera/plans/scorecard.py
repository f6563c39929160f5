"""Credit scorecard: a fixed logistic score of default, evaluated as a model.

The scorecard scores every applicant from income, credit score and active
loans with fixed weights.  The queries here measure it like any classifier:
confusion counts at two thresholds, ratios, exact ROC area, a per-class
report, the business cost at 101 thresholds and the cheapest of them, plus
the class balance of the credit base and balanced class weights.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.functions.values import money_text, percent_text
from tessera.operators.aggregates import balanced_weights, class_distribution
from tessera.operators.evaluate import (
    apply_threshold,
    as_metric_table,
    best_threshold,
    binary_metrics,
    classification_report,
    confusion,
    cost_curve,
    roc_auc,
)
from tessera.operators.quality import drop_incomplete
from tessera.sources.tables import read_table

CREDIT_FEATURES = ["RendaMensal", "ScoreCredito", "EmprestimosAtivos"]
CREDIT_LABEL = "Inadimplente"

# Fixed scorecard weights (income, credit score, active loans); no intercept.
SCORECARD_WEIGHTS = {"RendaMensal": -0.0003, "ScoreCredito": -0.005, "EmprestimosAtivos": 0.8}

THRESHOLDS = (0.5, 0.2)


def read_credit(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "credito_clientes")


def logistic_score(weights: dict[str, float], intercept: float = 0.0):
    """1 / (1 + exp(-z)) with z = intercept + sum of weight x column."""
    z = F.lit(float(intercept))
    for name, w in weights.items():
        z = z + F.lit(float(w)) * F.col(name).cast("double")
    return F.lit(1.0) / (F.lit(1.0) + F.exp(-z))


def scorecard(df: DataFrame) -> DataFrame:
    """Adds ``score``; a null input gives a null score."""
    return df.withColumn("score", logistic_score(SCORECARD_WEIGHTS))


def scored(spark: SparkSession, base_dir: str) -> DataFrame:
    """Credit rows with a non-null scorecard score."""
    rows = scorecard(read_credit(spark, base_dir)).select("id", CREDIT_LABEL, "score")
    return rows.where(F.col("score").isNotNull())


def complete_credit(spark: SparkSession, base_dir: str) -> DataFrame:
    """Credit rows with every feature and the label present."""
    return drop_incomplete(read_credit(spark, base_dir), [*CREDIT_FEATURES, CREDIT_LABEL])


def confusion_at(rows: DataFrame, t: float) -> DataFrame:
    pred = rows.withColumn("__pred", apply_threshold(F.col("score"), t))
    return confusion(pred, CREDIT_LABEL, "__pred")


# ---------------------------------------------------------------- queries

def credit_scorecard(spark: SparkSession, base_dir: str) -> DataFrame:
    """Default probability of every applicant from the fixed scorecard."""
    return scorecard(read_credit(spark, base_dir)).select("id", CREDIT_LABEL, "score")


def scorecard_confusion(spark: SparkSession, base_dir: str) -> DataFrame:
    """Confusion counts at thresholds 0.5 and 0.2 (score >= t is positive)."""
    rows = scored(spark, base_dir)
    levels = F.array(*[F.lit(t) for t in THRESHOLDS])
    per = rows.select(F.explode(levels).alias("limiar"), CREDIT_LABEL, "score").withColumn(
        "__pred", (F.col("score") >= F.col("limiar")).cast("int")
    )
    return confusion(per, CREDIT_LABEL, "__pred", by=["limiar"])


def scorecard_binary_metrics(spark: SparkSession, base_dir: str) -> DataFrame:
    """Accuracy, precision, recall, F1, F2, F0.5 at 0.5 and ROC area, as rows."""
    rows = scored(spark, base_dir)
    wide = binary_metrics(confusion_at(rows, 0.5))
    auc = roc_auc(rows, CREDIT_LABEL, "score").first()["auc"]
    wide = wide.withColumn("auc", F.lit(auc).cast("double"))
    return as_metric_table(wide, ["acuracia", "precisao", "recall", "f1", "f2", "f0_5", "auc"])


def scorecard_classification_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per-class precision, recall, F1 and support at 0.5, with averages."""
    rows = scored(spark, base_dir).withColumn("__pred", apply_threshold(F.col("score"), 0.5))
    return classification_report(rows, CREDIT_LABEL, "__pred")


def scorecard_roc_auc(spark: SparkSession, base_dir: str) -> DataFrame:
    """Exact ROC area of the scorecard against actual defaults."""
    return roc_auc(scored(spark, base_dir), CREDIT_LABEL, "score")


def scorecard_cost_curve(spark: SparkSession, base_dir: str) -> DataFrame:
    """Cost of false alarms and missed defaulters at 101 thresholds."""
    return cost_curve(scored(spark, base_dir), CREDIT_LABEL, "score")


def scorecard_best_threshold(spark: SparkSession, base_dir: str) -> DataFrame:
    """Cheapest threshold, its cost, the cost at 0.5 and the saving."""
    return best_threshold(cost_curve(scored(spark, base_dir), CREDIT_LABEL, "score"))


def threshold_saving_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """The threshold choice as printable money text."""
    best = scorecard_best_threshold(spark, base_dir)
    return best.select(
        F.format_number(F.col("melhor_limiar"), 2).alias("limiar_texto"),
        money_text("custo_padrao").alias("custo_padrao_texto"),
        money_text("menor_custo").alias("menor_custo_texto"),
        money_text("economia").alias("economia_texto"),
    )


def credit_class_distribution(spark: SparkSession, base_dir: str) -> DataFrame:
    """Count and share of each default class, and which is the majority."""
    return class_distribution(read_credit(spark, base_dir), CREDIT_LABEL)


def class_share_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Share of each default class as text with two decimals ('93.25%')."""
    dist = class_distribution(read_credit(spark, base_dir), CREDIT_LABEL)
    total = F.sum("linhas").over(Window.partitionBy(F.lit(0)))
    return dist.select("classe", percent_text(F.col("linhas"), total).alias("percentual_texto"))


def credit_balanced_weights(spark: SparkSession, base_dir: str) -> DataFrame:
    """Balanced class weights N / (k x n_c) for the default label."""
    return balanced_weights(complete_credit(spark, base_dir), CREDIT_LABEL)


# ---------------------------------------------------------------- plain SQL of the results

_SCORE = (
    "1.0 / (1.0 + exp(-((0.0::DOUBLE + (-0.0003)::DOUBLE * RendaMensal) "
    "+ (-0.005)::DOUBLE * CAST(ScoreCredito AS DOUBLE) + 0.8::DOUBLE * CAST(EmprestimosAtivos AS DOUBLE))))"
)

SCORECARD_SQL = f"SELECT id, Inadimplente, {_SCORE} AS score FROM credito_clientes"

CONFUSION_SQL = f"""
WITH s AS (SELECT Inadimplente AS y, {_SCORE} AS score FROM credito_clientes),
t AS (SELECT * FROM (VALUES (0.5::DOUBLE), (0.2::DOUBLE)) v(limiar))
SELECT limiar,
  COUNT(*) FILTER (WHERE y = 0 AND score < limiar) AS tn,
  COUNT(*) FILTER (WHERE y = 0 AND score >= limiar) AS fp,
  COUNT(*) FILTER (WHERE y = 1 AND score < limiar) AS fn,
  COUNT(*) FILTER (WHERE y = 1 AND score >= limiar) AS tp
FROM s, t WHERE score IS NOT NULL GROUP BY limiar
"""

ROC_AUC_SQL = f"""
WITH s AS (SELECT Inadimplente AS y, {_SCORE} AS score FROM credito_clientes WHERE {_SCORE} IS NOT NULL),
g AS (SELECT score, COUNT(*) FILTER (WHERE y = 1) AS pos, COUNT(*) FILTER (WHERE y = 0) AS neg
      FROM s GROUP BY score),
c AS (SELECT pos, neg, COALESCE(SUM(neg) OVER (ORDER BY score ROWS BETWEEN UNBOUNDED PRECEDING
      AND 1 PRECEDING), 0) AS below FROM g)
SELECT SUM(pos) AS positivos, SUM(neg) AS negativos,
  CASE WHEN SUM(pos) > 0 AND SUM(neg) > 0
       THEN SUM(pos * (below + neg / 2.0)) / (SUM(pos)::DOUBLE * SUM(neg)::DOUBLE) END AS auc
FROM c
"""

COST_CURVE_SQL = f"""
WITH s AS (SELECT Inadimplente AS y, {_SCORE} AS score FROM credito_clientes WHERE {_SCORE} IS NOT NULL),
g AS (SELECT CAST(i AS INTEGER) AS passo, i * 0.01::DOUBLE AS limiar FROM range(0, 101) r(i))
SELECT passo, limiar,
  COUNT(*) FILTER (WHERE y = 0 AND score >= limiar) AS fp,
  COUNT(*) FILTER (WHERE y = 1 AND score < limiar) AS fn,
  1000 * COUNT(*) FILTER (WHERE y = 0 AND score >= limiar)
    + 50000 * COUNT(*) FILTER (WHERE y = 1 AND score < limiar) AS custo
FROM g, s GROUP BY passo, limiar
"""

CLASS_DISTRIBUTION_SQL = """
SELECT Inadimplente AS classe, COUNT(*) AS linhas,
  COUNT(*) / SUM(COUNT(*)) OVER () AS proporcao,
  COUNT(*) = MAX(COUNT(*)) OVER () AS maioria
FROM credito_clientes WHERE Inadimplente IS NOT NULL GROUP BY Inadimplente
"""

BALANCED_WEIGHTS_SQL = """
SELECT Inadimplente AS classe, COUNT(*) AS linhas,
  SUM(COUNT(*)) OVER () / (COUNT(*) OVER () * COUNT(*)) AS peso
FROM credito_clientes
WHERE RendaMensal IS NOT NULL AND ScoreCredito IS NOT NULL AND EmprestimosAtivos IS NOT NULL
  AND Inadimplente IS NOT NULL
GROUP BY Inadimplente
"""
