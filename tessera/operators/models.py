"""Random-forest training, scoring, importances and out-of-bag scores on MLlib.

Training is MLlib's distributed forest: executors aggregate split
statistics per tree level and only the trees reach the driver.  Models are
``PipelineModel``s whose ``VectorAssembler`` remembers the feature names
and their order, so a saved model carries everything scoring needs.

A ``BaggedForest`` also knows which rows each of its trees never saw, which
MLlib does not tell.  Its trees come in bags that share a bootstrap sample:
each (row, bag) gets a Poisson(1) count drawn from a hash of (seed, bag, id),
so the sample can be worked out again at any time and is never stored.  A row's
out-of-bag score is the mean over the trees of the bags that drew it zero
times, one running sum and count within the row.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import RandomForestClassificationModel, RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.session import checkpoint_dir

MAX_DEPTH = 30  # MLlib's deepest tree; stands for "grow as deep as allowed"
ROWS_PER_PARTITION = 1_000_000  # of a table that many small fits read
BAGS = 20
FITS_AT_ONCE = 8
DEEP_TREE = 12  # above this depth node ids are cached during training


def forest_pipeline(
    features: Sequence[str],
    label: str,
    trees: int,
    depth: int | None,
    weight_col: str | None = None,
    seed: int = 42,
    bootstrap: bool = True,
) -> Pipeline:
    assembler = VectorAssembler(inputCols=list(features), outputCol="__features", handleInvalid="keep")
    forest = RandomForestClassifier(
        featuresCol="__features",
        labelCol="__label",
        numTrees=trees,
        maxDepth=depth or MAX_DEPTH,
        impurity="gini",
        featureSubsetStrategy="sqrt",
        bootstrap=bootstrap,
        seed=seed,
        probabilityCol="__probability",
        rawPredictionCol="__raw",
        predictionCol="__prediction",
    )
    if weight_col:
        forest.setWeightCol(weight_col)
    if (depth or MAX_DEPTH) > DEEP_TREE:
        # Deep trees re-route every row through many levels; keeping each
        # row's node id cached (and periodically checkpointed) avoids that.
        forest.setCacheNodeIds(True).setCheckpointInterval(10)
    return Pipeline(stages=[assembler, forest])


def train_forest(
    train: DataFrame,
    features: Sequence[str],
    label: str,
    trees: int,
    depth: int | None,
    weight_col: str | None = None,
    seed: int = 42,
) -> PipelineModel:
    """Fit a Gini forest with bootstrap and sqrt feature sampling."""
    checkpoint_dir(train.sparkSession)
    data = train.withColumn("__label", F.col(label).cast("double"))
    return forest_pipeline(features, label, trees, depth, weight_col, seed).fit(data)


def train_together(*jobs: Callable) -> list:
    """Run independent fits as concurrent Spark jobs, a few at a time.

    Each job is a zero-argument callable.  The fits share the cluster instead
    of waiting for each other's small final stages.
    """
    with ThreadPoolExecutor(max_workers=max(1, min(len(jobs), FITS_AT_ONCE))) as pool:
        return list(pool.map(lambda job: job(), jobs))


def _class_one(probability: str) -> Column:
    """Probability of class 1, which is 0 for a model that saw class 0 alone."""
    return F.coalesce(F.get(vector_to_array(F.col(probability)), F.lit(1)), F.lit(0.0))


def positive_probability(model: PipelineModel | BaggedForest, df: DataFrame) -> DataFrame:
    """``df`` plus ``score``: the class-1 probability, the mean over trees."""
    if isinstance(model, BaggedForest):
        return model.score(df)
    out = model.transform(df)
    return out.withColumn("score", _class_one("__probability")).drop(
        "__features", "__probability", "__raw", "__prediction"
    )


def feature_names(model: PipelineModel | BaggedForest) -> list[str]:
    if isinstance(model, BaggedForest):
        return list(model.features)
    return list(model.stages[0].getInputCols())


def feature_importances(model: PipelineModel) -> list[tuple[str, float]]:
    """(feature, impurity importance) pairs; the importances sum to 1."""
    values = model.stages[-1].featureImportances.toArray()
    return list(zip(feature_names(model), (float(v) for v in values)))


def with_class_weights(df: DataFrame, label: str, out: str = "__weight") -> DataFrame:
    """Row weight N / (k x n_class) from class counts (one row per class)."""
    counts = df.groupBy(label).agg(F.count(F.lit(1)).alias("__n"))
    total = counts.agg(F.sum("__n").alias("N"), F.count(F.lit(1)).alias("k")).first()
    weights = counts.select(
        label, (F.lit(float(total["N"])) / (F.lit(float(total["k"])) * F.col("__n"))).alias(out)
    )
    return df.join(F.broadcast(weights), label)


def _poisson_one(u: Column, max_k: int = 20) -> Column:
    """Inverse CDF of Poisson(1) at a uniform ``u`` in [0, 1)."""
    cdf, term = 0.0, math.exp(-1.0)
    expr = F.lit(max_k)
    bounds = []
    for k in range(max_k):
        cdf += term
        bounds.append((k, cdf))
        term /= k + 1
    for k, bound in reversed(bounds):
        expr = F.when(u < F.lit(bound), F.lit(k)).otherwise(expr)
    return expr


def _draw(id_col: str, bag: Column | int, seed: int) -> Column:
    """A number in [0, 1) from a hash of row and bag."""
    b = bag if isinstance(bag, Column) else F.lit(bag)
    h = F.xxhash64(F.lit(seed), b, F.col(id_col))
    return F.shiftrightunsigned(h, 11).cast("double") / F.lit(float(1 << 53))


def bootstrap_count(id_col: str, bag: Column | int, seed: int) -> Column:
    """How many times row ``id`` is drawn for ``bag``: Poisson(1) from a hash."""
    return _poisson_one(_draw(id_col, bag, seed))


def never_drawn(id_col: str, bag: Column | int, seed: int) -> Column:
    """Whether ``bootstrap_count`` is 0, at the cost of one comparison."""
    return _draw(id_col, bag, seed) < F.lit(math.exp(-1.0))


@dataclass
class BaggedForest:
    """Trees in bags: ``models`` has a forest for each bootstrap sample, ``trees`` how many trees it has."""

    features: list[str]
    key: str
    seed: int
    trees: list[int]
    models: list[RandomForestClassificationModel]

    @classmethod
    def fit(
        cls,
        train: DataFrame,
        key: str,
        features: Sequence[str],
        label: str,
        trees: int,
        depth: int | None,
        weight_col: str | None = None,
        seed: int = 42,
        bags: int = BAGS,
    ) -> BaggedForest:
        """Fit ``trees`` Gini trees with sqrt feature sampling, dealt over ``bags`` bootstrap samples.

        Rows are drawn by ``key``, so rows that share one are drawn together.
        With as many bags as trees, each tree has a sample of its own.
        """
        checkpoint_dir(train.sparkSession)
        bags = min(bags, trees)
        weight = F.col(weight_col).cast("double") if weight_col else F.lit(1.0)
        data = cls._assembled(train, features).select(
            key, F.col(label).cast("double").alias("__label"), weight.alias("__weight"), "__features"
        )
        rows = data.count()
        data = data.repartition(max(1, math.ceil(rows / ROWS_PER_PARTITION))).persist(StorageLevel.MEMORY_AND_DISK)
        share = [trees // bags + (b < trees % bags) for b in range(bags)]

        def one_bag(b: int) -> RandomForestClassificationModel:
            drawn = data.withColumn("__drawn", bootstrap_count(key, b, seed)).where("__drawn > 0")
            forest = RandomForestClassifier(
                featuresCol="__features", labelCol="__label", weightCol="__drawn_weight", numTrees=share[b],
                maxDepth=depth or MAX_DEPTH, impurity="gini", featureSubsetStrategy="sqrt", bootstrap=False,
                seed=seed + b, probabilityCol=f"__bag{b}", rawPredictionCol="", predictionCol="",
            )
            return forest.fit(drawn.withColumn("__drawn_weight", F.col("__drawn") * F.col("__weight")))

        try:
            models = train_together(*[lambda b=b: one_bag(b) for b in range(bags)])
        finally:
            data.unpersist()
        return cls(list(features), key, seed, share, models)

    @staticmethod
    def _assembled(df: DataFrame, features: Sequence[str]) -> DataFrame:
        return VectorAssembler(inputCols=list(features), outputCol="__features", handleInvalid="keep").transform(df)

    def _mean(self, df: DataFrame, unseen: bool) -> DataFrame:
        """``df`` plus ``score``: the mean over all trees, or over those that never saw the row."""
        def counts(b: int) -> Column:
            return never_drawn(self.key, b, self.seed) if unseen else F.lit(True)

        out = self._assembled(df, self.features)
        for model in self.models:
            out = model.transform(out)
        total, trees = F.lit(0.0), F.lit(0)
        for b, size in enumerate(self.trees):
            total = total + F.when(counts(b), _class_one(f"__bag{b}") * size).otherwise(0.0)
            trees = trees + F.when(counts(b), size).otherwise(0)
        return out.select(*[F.col(c) for c in df.columns if c != "score"], F.when(trees > 0, total / trees).alias("score"))

    def score(self, df: DataFrame) -> DataFrame:
        """``df`` plus ``score``: the class-1 probability, the mean over all trees."""
        return self._mean(df, unseen=False)

    def score_unseen(self, train: DataFrame) -> DataFrame:
        """The training rows plus ``score`` by the trees that never saw them, null where every tree did."""
        return self._mean(train, unseen=True)

    def importances(self) -> list[tuple[str, float]]:
        """(feature, impurity importance) pairs; the importances sum to 1."""
        total = sum(model.featureImportances.toArray() * n for model, n in zip(self.models, self.trees))
        return list(zip(self.features, (float(v) for v in total / (total.sum() or 1))))

    def save(self, spark: SparkSession, folder: str) -> None:
        for b, model in enumerate(self.models):
            model.write().save(f"{folder}/bag-{b}")
        about = [(self.features, self.key, self.seed, self.trees)]
        spark.createDataFrame(about, "features ARRAY<STRING>, key STRING, seed LONG, trees ARRAY<INT>").write.parquet(f"{folder}/about")

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> BaggedForest:
        about = spark.read.parquet(f"{folder}/about").first()
        models = [RandomForestClassificationModel.load(f"{folder}/bag-{b}") for b in range(len(about["trees"]))]
        return cls(list(about["features"]), about["key"], about["seed"], list(about["trees"]), models)


def unseen_accuracy(scored: DataFrame, label: str, by: Sequence[str] = ()) -> DataFrame:
    """``avaliados`` rows with a score and the share whose class (1 when it exceeds 0.5) is right, per ``by`` group.

    Rows without a score are passed over by the aggregates: a filter would
    make Spark score every row twice.
    """
    right = ((F.col("score") > 0.5).cast("int") == F.col(label)).cast("double")
    found = scored.groupBy(*by).agg(F.count("score").alias("avaliados"), F.avg(right).alias("oob_acuracia"))
    return found.where("avaliados > 0") if by else found
