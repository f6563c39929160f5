"""Equipment-failure job: split, standardise on the training part, fit a
balanced forest, measure it on the holdout and pick the alarm threshold that
minimises the business cost of false alarms and missed failures.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.operators.aggregates import balanced_weights
from tessera.operators.deep_forest import DeepForest
from tessera.operators.evaluate import (
    apply_threshold,
    argmax_class,
    best_threshold,
    binary_metrics,
    confusion,
    cost_curve,
    roc_auc,
)
from tessera.operators.features import fit_scaler, scale, stratified_split
from tessera.operators.models import unseen_accuracy
from tessera.session import checkpointed
from tessera.sources.tables import FAILURE_SENSORS, read_table

LABEL = "falha"
TREES = 100
SEED = 42
OOB = "linhas_treino BIGINT, avaliados BIGINT, oob_acuracia DOUBLE"


def read_failures(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "falhas_equipamento")


class FailureJob:
    def __init__(self, spark: SparkSession, base_dir: str):
        self.spark = spark
        self.rows = read_failures(spark, base_dir)

    @cached_property
    def split(self) -> DataFrame:
        return stratified_split(self.rows, LABEL, "id", 0.2, SEED)

    @cached_property
    def stats(self) -> DataFrame:
        return fit_scaler(self.split.where(~F.col("teste")), FAILURE_SENSORS)

    @cached_property
    def train(self) -> DataFrame:
        return checkpointed(scale(self.split.where(~F.col("teste")), self.stats))

    @cached_property
    def model(self) -> DeepForest:
        """100 trees as deep as allowed, with balanced class weights."""
        return DeepForest.fit(self.train, "id", FAILURE_SENSORS, LABEL, TREES, balanced=True, seed=SEED)

    def scores(self) -> DataFrame:
        test = scale(self.split.where(F.col("teste")), self.stats)
        scored = self.model.score(test.select("id", LABEL, *FAILURE_SENSORS))
        return scored.select("id", LABEL, "score", argmax_class(F.col("score")).alias("previsao"))

    @cached_property
    def test_scores(self) -> DataFrame:
        """The scores of the test rows, computed once for all metrics."""
        return checkpointed(self.scores())

    @cached_property
    def unseen_scores(self) -> DataFrame:
        """id, falha and score of each training row by the trees that never saw it; null where every tree did."""
        return checkpointed(self.model.score_unseen(self.train).select("id", LABEL, "score"))

    def oob(self) -> DataFrame:
        rows = self.train.count()
        if not rows:
            return self.spark.createDataFrame([(0, 0, None)], OOB)
        return unseen_accuracy(self.unseen_scores, LABEL).select(
            F.lit(rows).cast("long").alias("linhas_treino"), "avaliados", "oob_acuracia"
        )

    def metrics(self) -> DataFrame:
        scores = self.test_scores
        pred = scores.withColumn("__pred", apply_threshold(F.col("score"), 0.5))
        ratios = binary_metrics(confusion(pred, LABEL, "__pred")).first().asDict()
        auc = roc_auc(scores, LABEL, "score").first()["auc"]
        best = best_threshold(cost_curve(scores, LABEL, "score")).first().asDict()
        rows = [(k, float(v)) for k, v in ratios.items()]
        rows.append(("auc", auc))
        rows += [(k, float(best[k])) for k in ("melhor_limiar", "menor_custo", "custo_padrao", "economia")]
        return self.spark.createDataFrame(rows, "metrica STRING, valor DOUBLE")

    def validated_threshold(self) -> DataFrame:
        """The cheapest threshold by the training rows' unseen scores, and what it costs on the test rows."""
        chosen = best_threshold(cost_curve(self.unseen_scores, LABEL, "score")).first()
        cost = F.col("custo")
        measured = cost_curve(self.test_scores, LABEL, "score").agg(
            F.max(F.when(F.col("limiar") == chosen["melhor_limiar"], cost)).alias("custo"),
            F.max(F.when(F.col("passo") == 50, cost)).alias("custo_padrao"), F.min(cost).alias("menor_custo"),
        )
        return measured.select(
            F.lit(chosen["melhor_limiar"]).alias("limiar"), F.lit(chosen["menor_custo"]).cast("long").alias("custo_treino"),
            "custo", "custo_padrao", (F.col("custo_padrao") - F.col("custo")).alias("economia"), "menor_custo",
        )


# ---------------------------------------------------------------- queries

def failure_stratified_split(spark: SparkSession, base_dir: str) -> DataFrame:
    """Repeatable 80/20 split of equipment snapshots, failure rate kept."""
    return FailureJob(spark, base_dir).split.select("id", LABEL, "teste")


def failure_scaler_stats(spark: SparkSession, base_dir: str) -> DataFrame:
    """Mean, population deviation and scale of each of the twenty features."""
    return fit_scaler(read_failures(spark, base_dir), FAILURE_SENSORS)


def failure_balanced_weights(spark: SparkSession, base_dir: str) -> DataFrame:
    """Balanced class weights for the failure label."""
    return balanced_weights(read_failures(spark, base_dir), LABEL)


def failure_forest_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    """Failure probability and class of each held-out snapshot."""
    return FailureJob(spark, base_dir).scores()


def failure_cost_threshold_study(spark: SparkSession, base_dir: str) -> DataFrame:
    """Holdout metrics of the balanced forest and its cost-optimal threshold."""
    return FailureJob(spark, base_dir).metrics()


def failure_oob_accuracy(spark: SparkSession, base_dir: str) -> DataFrame:
    """Accuracy on training snapshots, each scored only by the trees that never drew it."""
    return FailureJob(spark, base_dir).oob()


def failure_threshold_validation(spark: SparkSession, base_dir: str) -> DataFrame:
    """What an alarm threshold chosen on training equipment alone saves on equipment it never saw."""
    return FailureJob(spark, base_dir).validated_threshold()


# ---------------------------------------------------------------- plain SQL of the results

SCALER_STATS_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS feature, AVG({c}) AS media, STDDEV_POP({c}) AS desvio, "
    f"CASE WHEN STDDEV_POP({c}) = 0 THEN 1.0 ELSE STDDEV_POP({c}) END AS escala FROM falhas_equipamento"
    for c in FAILURE_SENSORS
)

BALANCED_WEIGHTS_SQL = """
SELECT falha AS classe, COUNT(*) AS linhas, SUM(COUNT(*)) OVER () / (COUNT(*) OVER () * COUNT(*)) AS peso
FROM falhas_equipamento GROUP BY falha
"""
