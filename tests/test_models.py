"""Splits, scaling, weights and forests: laws that hold whatever the trees."""

from __future__ import annotations

import math
import random

import pytest
from pyspark.sql import functions as F

from tessera.operators import evaluate as ev
from tessera.operators import features as ft
from tessera.operators import models as md
from tessera.plans import credit, failures


def test_quotas_follow_largest_remainder():
    q = ft.class_quotas({0: 1867, 1: 126}, 0.2)
    assert sum(q.values()) == math.ceil(0.2 * 1993)
    for k, n in {0: 1867, 1: 126}.items():
        assert abs(q[k] - n * 399 / 1993) < 1


def test_split_is_exact_disjoint_and_partitioning_free(spark, sf001):
    rows = credit.CreditStudy(spark, sf001).rows
    a = ft.stratified_split(rows, "Inadimplente", "id")
    b = ft.stratified_split(rows.repartition(5, "ScoreCredito"), "Inadimplente", "id")
    pa = {r.id: r.teste for r in a.collect()}
    pb = {r.id: r.teste for r in b.collect()}
    assert pa == pb
    n = rows.count()
    assert len(pa) == n and sum(pa.values()) == math.ceil(0.2 * n)
    counts = {r.Inadimplente: r.n for r in rows.groupBy("Inadimplente").agg(F.count("*").alias("n")).collect()}
    tests = {r.Inadimplente: r.n for r in a.where("teste").groupBy("Inadimplente").agg(F.count("*").alias("n")).collect()}
    for k, nk in counts.items():
        assert abs(tests[k] - nk * math.ceil(0.2 * n) / n) < 1


def test_scaler_uses_population_deviation(spark):
    df = spark.createDataFrame([(1.0, 5.0), (2.0, 5.0), (3.0, 5.0), (6.0, 5.0)], "a DOUBLE, b DOUBLE")
    stats = {r.feature: r for r in ft.fit_scaler(df, ["a", "b"]).collect()}
    assert stats["a"].desvio == pytest.approx(math.sqrt(3.5))
    assert stats["b"].desvio == 0 and stats["b"].escala == 1.0
    scaled = ft.scale(df, ft.fit_scaler(df, ["a", "b"]))
    agg = scaled.agg(F.avg("a"), F.stddev_pop("a"), F.avg("b")).first()
    assert agg[0] == pytest.approx(0) and agg[1] == pytest.approx(1) and agg[2] == 0


def test_balanced_weights_sum_to_rows(spark, sf001):
    w = failures.failure_balanced_weights(spark, sf001).collect()
    assert sum(r.peso * r.linhas for r in w) == pytest.approx(sum(r.linhas for r in w))
    assert max(w, key=lambda r: r.peso).classe == 1


@pytest.fixture(scope="module")
def planted(spark):
    # Made-up rows with a planted rule: the label is 1 exactly when a > 0.7.
    rng = random.Random(11)
    rows = [(i, rng.random(), rng.random(), 0) for i in range(600)]
    rows = [(i, a, b, int(a > 0.7)) for i, a, b, _ in rows]
    return spark.createDataFrame(rows, "id BIGINT, a DOUBLE, b DOUBLE, y INT")


def test_forest_finds_a_planted_signal_and_reloads(spark, planted, tmp_path):
    model = md.train_forest(planted, ["a", "b"], "y", trees=20, depth=5)
    scored = md.positive_probability(model, planted)
    acc = scored.agg(F.avg(((F.col("score") > 0.5).cast("int") == F.col("y")).cast("double"))).first()[0]
    assert acc > 0.95
    assert scored.agg(F.min("score"), F.max("score")).first() >= (0.0, 0.0)
    names = dict(md.feature_importances(model))
    assert names["a"] > names["b"] and sum(names.values()) == pytest.approx(1.0)
    model.write().save(str(tmp_path / "m"))
    from pyspark.ml import PipelineModel
    again = md.positive_probability(PipelineModel.load(str(tmp_path / "m")), planted)
    assert sorted(r.score for r in scored.collect()) == sorted(r.score for r in again.collect())


def test_forest_of_a_single_class_gives_no_chance_to_the_other(spark, planted):
    rows = planted.where("y = 0")
    model = md.train_forest(rows, ["a", "b"], "y", trees=2, depth=2)
    assert md.positive_probability(model, rows).agg(F.max("score")).first()[0] == 0.0


def test_bagged_forest_scores_reloads_and_knows_its_samples(spark, planted, tmp_path):
    forest = md.BaggedForest.fit(planted, "id", ["a", "b"], "y", trees=12, depth=5, bags=5)
    assert forest.trees == [3, 3, 2, 2, 2] and [m.getNumTrees for m in forest.models] == forest.trees
    forest.save(spark, str(tmp_path / "m"))
    again = md.BaggedForest.load(spark, str(tmp_path / "m"))
    scores = {r.id: r.score for r in forest.score(planted).collect()}
    assert scores == {r.id: r.score for r in again.score(planted).collect()}
    unseen = {r.id: r.score for r in again.score_unseen(planted).collect()}
    # Each row's two scores, worked out from the single bags.
    drawn = planted.select("id", F.array(*[md.bootstrap_count("id", b, 42) for b in range(5)]).alias("n"))
    times = {r.id: r.n for r in drawn.collect()}
    alone = []
    for b in range(5):
        one = md.BaggedForest(forest.features, "id", 42, [forest.trees[b]], [forest.models[b].copy()])
        one.models[0].setProbabilityCol("__bag0")
        alone.append({r.id: r.score for r in one.score(planted).collect()})
    for i in scores:
        every, free = range(5), [b for b in range(5) if times[i][b] == 0]
        mean = lambda bags: sum(alone[b][i] * forest.trees[b] for b in bags) / sum(forest.trees[b] for b in bags)
        assert scores[i] == pytest.approx(mean(every))
        assert unseen[i] == (pytest.approx(mean(free)) if free else None)
    found = md.unseen_accuracy(again.score_unseen(planted), "y").first()
    assert found.avaliados == sum(v is not None for v in unseen.values()) < 600 and found.oob_acuracia > 0.9
    assert dict(forest.importances())["a"] > 0.5


def test_balanced_weights_raise_minority_recall(spark):
    # Made-up imbalanced rows: rare positives with an overlapping signal.
    rng = random.Random(5)
    rows = []
    for i in range(1500):
        y = 1 if rng.random() < 0.06 else 0
        rows.append((i, rng.gauss(1.0 if y else 0.0, 1.0), rng.random(), y))
    df = spark.createDataFrame(rows, "id BIGINT, a DOUBLE, b DOUBLE, y INT")

    def recall(model):
        s = md.positive_probability(model, df).where("y = 1")
        return s.agg(F.avg((F.col("score") > 0.5).cast("double"))).first()[0]

    plain = md.train_forest(df, ["a", "b"], "y", trees=30, depth=6)
    weighted = md.train_forest(md.with_class_weights(df, "y"), ["a", "b"], "y", trees=30, depth=6,
                               weight_col="__weight")
    assert recall(weighted) > recall(plain)


def test_credit_variants_obey_their_laws(spark, sf001):
    study = credit.CreditStudy(spark, sf001)
    comp = {r.variante: r for r in study.comparison().collect()}
    test_rows = study.test.count()
    defaulters = study.test.where("Inadimplente = 1").count()
    for r in comp.values():
        assert r.tn + r.fp + r.fn + r.tp == test_rows and r.tp + r.fn == defaulters
        assert all(0 <= v <= 1 for v in (r.acuracia, r.precisao_1, r.recall_1, r.f1_1))
    assert comp["limiar_0_20"].recall_1 >= comp["simples"].recall_1
    scores = study.scores()
    assert scores.where("variante = 'simples'").select("id").subtract(study.test.select("id")).count() == 0
    imp = study.importances().collect()
    assert sum(r.importancia for r in imp) == pytest.approx(1.0, abs=1e-9)
    assert sorted(r.posicao for r in imp) == [1, 2, 3]


def test_failure_study_obeys_its_laws(spark, sf001):
    job = failures.FailureJob(spark, sf001)
    metrics = {r.metrica: r.valor for r in job.metrics().collect()}
    for name in ("acuracia", "precisao", "recall", "f1", "f2", "f0_5"):
        assert 0.0 <= metrics[name] <= 1.0
    assert metrics["menor_custo"] <= metrics["custo_padrao"]
    assert metrics["economia"] == metrics["custo_padrao"] - metrics["menor_custo"]
    assert 0.0 <= metrics["melhor_limiar"] <= 1.0
    checked = job.validated_threshold().first()
    assert (checked.custo_padrao, checked.menor_custo) == (metrics["custo_padrao"], metrics["menor_custo"])
    assert checked.menor_custo <= checked.custo and checked.economia == checked.custo_padrao - checked.custo
    curve = {r.limiar: r.custo for r in ev.cost_curve(job.unseen_scores, "falha", "score").collect()}
    assert checked.custo_treino == min(curve.values()) == curve[checked.limiar]
    scores = job.scores()
    assert scores.select("id").subtract(job.split.where("teste").select("id")).count() == 0
    assert scores.count() == job.split.where("teste").count()
    lo, hi = scores.agg(F.min("score"), F.max("score")).first()
    assert 0.0 <= lo <= hi <= 1.0


def test_failure_out_of_bag_accuracy_covers_the_training_part(spark, sf0001):
    row = failures.failure_oob_accuracy(spark, sf0001).first()
    train = failures.failure_stratified_split(spark, sf0001).where("not teste").count()
    assert row.linhas_treino == train
    assert 0.95 * train <= row.avaliados <= train
    assert 0.5 < row.oob_acuracia <= 1


def test_failure_out_of_bag_accuracy_of_an_empty_table(spark, sf0001, scratch):
    failures.read_failures(spark, sf0001).limit(0).write.parquet(f"{scratch}/falhas_equipamento.parquet")
    assert tuple(failures.failure_oob_accuracy(spark, scratch).first()) == (0, 0, None)


def test_failure_test_rows_are_scored_once_for_all_results(spark, sf0001, monkeypatch):
    monkeypatch.setattr(failures, "TREES", 4)
    runs, score = [], md.BaggedForest.score
    monkeypatch.setattr(md.BaggedForest, "score", lambda forest, df: runs.append(df) or score(forest, df))
    job = failures.FailureJob(spark, sf0001)
    job.metrics()
    assert job.validated_threshold().count() == 1
    assert len(runs) == 1


def test_unseen_rows_are_found_and_counted_without_a_filter(spark):
    draws = spark.range(3000).select((md.bootstrap_count("id", 3, 42) == 0).alias("a"), md.never_drawn("id", 3, 42).alias("b"))
    assert draws.where("a").count() > 900 and draws.where("a != b").count() == 0
    scored = spark.createDataFrame([("x", 1, 0.9), ("x", 0, 0.9), ("x", 1, None), ("y", 1, None)], "g STRING, label INT, score DOUBLE")
    assert [tuple(r) for r in md.unseen_accuracy(scored, "label", by=["g"]).collect()] == [("x", 2, 0.5)]
    whole = md.unseen_accuracy(scored, "label")
    assert tuple(whole.first()) == (2, 0.5)
    assert "Filter" not in whole._jdf.queryExecution().analyzed().toString()
