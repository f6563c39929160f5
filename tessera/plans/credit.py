"""Credit-default study: stratified split, plain and balanced forests, a
lowered threshold, holdout and out-of-bag metrics, and feature importances.

The credit base is imbalanced (few defaulters), so the study compares three
ways of flagging defaulters on the same held-out rows: the plain forest at
its arg-max class, a forest trained with balanced class weights, and the
plain forest with the decision threshold lowered to 0.20.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.operators.aggregates import class_distribution
from tessera.operators.evaluate import (
    apply_threshold, argmax_class, as_metric_table, classification_report, confusion, roc_auc, with_ratios,
)
from tessera.operators.features import stratified_split
from tessera.operators.models import BaggedForest, train_together, unseen_accuracy, with_class_weights
from tessera.plans.scorecard import CREDIT_FEATURES, CREDIT_LABEL, complete_credit, read_credit
from tessera.session import checkpointed, output_root
from tessera.sources.store import TableStore

TREES = 200
DEPTH = 8
SEED = 42
TEST_SHARE = 0.2
LOWERED_THRESHOLD = 0.20
VARIANTS = ("simples", "balanceada", "limiar_0_20")


class CreditStudy:
    """The study's shared pieces, each computed once on first use."""

    def __init__(self, spark: SparkSession, base_dir: str):
        self.spark = spark
        self.rows = complete_credit(spark, base_dir)

    @cached_property
    def split(self) -> DataFrame:
        return stratified_split(self.rows, CREDIT_LABEL, "id", TEST_SHARE, SEED)

    @property
    def train(self) -> DataFrame:
        return self.split.where(~F.col("teste"))

    @property
    def test(self) -> DataFrame:
        return self.split.where(F.col("teste"))

    @cached_property
    def forests(self) -> dict[str, BaggedForest]:
        """200 trees, depth 8, Gini, bootstrap, sqrt features, seed 42: plain, and with balanced class weights."""
        weighted = with_class_weights(self.train, CREDIT_LABEL)

        def fitted(weight: str | None) -> BaggedForest:
            return BaggedForest.fit(weighted, "id", CREDIT_FEATURES, CREDIT_LABEL, TREES, DEPTH, weight, SEED)

        return dict(zip(VARIANTS, train_together(lambda: fitted(None), lambda: fitted("__weight"))))

    def _scored(self, score) -> DataFrame:
        """variante, id, Inadimplente and score of both forests."""
        parts = [score(forest).select(F.lit(name).alias("variante"), "id", CREDIT_LABEL, "score")
                 for name, forest in self.forests.items()]
        return parts[0].unionByName(parts[1])

    @cached_property
    def test_scores(self) -> DataFrame:
        """Both forests' scores of the test rows, computed once for all metrics."""
        test = self.test.select("id", CREDIT_LABEL, *CREDIT_FEATURES)
        return checkpointed(self._scored(lambda forest: forest.score(test)))

    def scores(self) -> DataFrame:
        """variante, id, Inadimplente, score and previsao for both forests."""
        return self.test_scores.withColumn("previsao", argmax_class(F.col("score")))

    def decisions(self) -> DataFrame:
        """The three variants' predictions on the same test rows."""
        def decided(variant, prediction):
            return F.struct(variant.alias("variante"), prediction.alias("previsao"))

        own = decided(F.col("variante"), F.col("previsao"))
        lowered = decided(F.lit("limiar_0_20"), apply_threshold(F.col("score"), LOWERED_THRESHOLD))
        rules = F.when(F.col("variante") == "simples", F.array(own, lowered)).otherwise(F.array(own))
        return self.scores().select("id", CREDIT_LABEL, "score", F.inline(rules))

    def comparison(self) -> DataFrame:
        conf = confusion(self.decisions(), CREDIT_LABEL, "previsao", by=["variante"])
        return with_ratios(conf, "_1").select(
            "variante", "tn", "fp", "fn", "tp", "acuracia", "precisao_1", "recall_1", "f1_1"
        )

    def importances(self) -> DataFrame:
        pairs = self.forests["simples"].importances()
        df = self.spark.createDataFrame(pairs, "feature STRING, importancia DOUBLE")
        rank = F.row_number().over(Window.partitionBy(F.lit(0)).orderBy(F.col("importancia").desc(), "feature"))
        return df.withColumn("posicao", rank.cast("int"))

    @cached_property
    def oob(self) -> DataFrame:
        """Rows scored and accuracy, each training row scored by the same forests' trees that never saw it."""
        train = self.train.select("id", CREDIT_LABEL, *CREDIT_FEATURES)
        unseen = self._scored(lambda forest: forest.score_unseen(train))
        return unseen_accuracy(unseen, CREDIT_LABEL, by=["variante"])

    def metrics(self) -> DataFrame:
        """variante, metrica, valor over the test rows, plus out-of-bag accuracy."""
        measured = self.comparison().select("variante", "acuracia", "precisao_1", "recall_1", "f1_1")
        areas = roc_auc(self.test_scores, CREDIT_LABEL, "score", by=["variante"]).select("variante", "auc")
        oob = self.oob.select("variante", "oob_acuracia")
        parts = [as_metric_table(part, part.columns[1:], by=["variante"]) for part in (measured, areas, oob)]
        return parts[0].unionByName(parts[1]).unionByName(parts[2])


# ---------------------------------------------------------------- queries

def credit_stratified_split(spark: SparkSession, base_dir: str) -> DataFrame:
    """Repeatable 80/20 split of the complete credit rows, default rate kept."""
    return CreditStudy(spark, base_dir).split.select("id", CREDIT_LABEL, "teste")


def credit_test_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    """Default probability and class of each held-out applicant, both forests."""
    return CreditStudy(spark, base_dir).scores()


def credit_variant_comparison(spark: SparkSession, base_dir: str) -> DataFrame:
    """Confusion counts and defaulter metrics of the three variants."""
    return CreditStudy(spark, base_dir).comparison()


def credit_variant_class_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Precision, recall, F1 and support per class of the three variants."""
    return classification_report(CreditStudy(spark, base_dir).decisions(), CREDIT_LABEL, "previsao", by=["variante"])


def credit_forest_importances(spark: SparkSession, base_dir: str) -> DataFrame:
    """Impurity importance of each credit feature in the plain forest."""
    return CreditStudy(spark, base_dir).importances()


def credit_oob_accuracy(spark: SparkSession, base_dir: str) -> DataFrame:
    """Out-of-bag accuracy of the plain and balanced forests."""
    return CreditStudy(spark, base_dir).oob


def credit_imbalance_study(spark: SparkSession, base_dir: str) -> DataFrame:
    """The whole study: metrics per variant; side tables are published."""
    study = CreditStudy(spark, base_dir)
    store = TableStore(spark, f"{output_root(spark)}/estudos/credito")
    store.publish(class_distribution(read_credit(spark, base_dir), CREDIT_LABEL), "distribuicao_classes")
    store.publish(study.importances(), "importancias")
    store.publish(study.comparison(), "comparacao_variantes")
    return study.metrics()
