"""Scorecard evaluation: the hand-worked five rows, brute force and plain SQL."""

from __future__ import annotations

import random

import pytest
from sqlcheck import assert_same_rows
from pyspark.sql import functions as F

from tessera.operators import evaluate as ev
from tessera.plans import scorecard as sc

FIVE = [(1, 0.905), (0, 0.605), (1, 0.405), (0, 0.405), (0, 0.105)]


@pytest.fixture
def five(spark):
    return spark.createDataFrame(FIVE, "y INT, score DOUBLE")


def test_hand_worked_metrics(five):
    pred = five.withColumn("p", ev.apply_threshold(F.col("score"), 0.5))
    conf = ev.confusion(pred, "y", "p").first()
    assert (conf.tn, conf.fp, conf.fn, conf.tp) == (2, 1, 1, 1)
    m = ev.binary_metrics(ev.confusion(pred, "y", "p")).first()
    assert m.acuracia == pytest.approx(0.6)
    assert (m.precisao, m.recall, m.f1, m.f2, m.f0_5) == pytest.approx((0.5,) * 5)
    assert ev.roc_auc(five, "y", "score").first().auc == pytest.approx(0.75)
    best = ev.best_threshold(ev.cost_curve(five, "y", "score")).first()
    assert (best.melhor_limiar, best.menor_custo, best.custo_padrao, best.economia) == (0.11, 2000, 51000, 49000)


def test_cost_curve_equals_brute_force(spark):
    rng = random.Random(7)
    rows = [(rng.randint(0, 1), rng.choice([0.0, 1.0, 0.5, 0.07, 0.29, rng.random()])) for _ in range(400)]
    df = spark.createDataFrame(rows, "y INT, score DOUBLE")
    curve = {r.passo: (r.fp, r.fn) for r in ev.cost_curve(df, "y", "score").collect()}
    for i in range(101):
        t = i * 0.01
        fp = sum(1 for y, s in rows if y == 0 and s >= t)
        fn = sum(1 for y, s in rows if y == 1 and s < t)
        assert curve[i] == (fp, fn), i


def test_auc_equals_pair_count(spark):
    rng = random.Random(3)
    rows = [(rng.randint(0, 1), round(rng.random(), 2)) for _ in range(300)]
    df = spark.createDataFrame(rows, "y INT, score DOUBLE")
    pos = [s for y, s in rows if y == 1]
    neg = [s for y, s in rows if y == 0]
    wins = sum(1.0 if p > n else 0.5 if p == n else 0.0 for p in pos for n in neg)
    assert ev.roc_auc(df, "y", "score").first().auc == pytest.approx(wins / (len(pos) * len(neg)))
    one_class = df.where("y = 1")
    assert ev.roc_auc(one_class, "y", "score").first().auc is None


def test_report_texts(spark):
    from tessera.functions.values import money_text, percent_text
    df = spark.createDataFrame([(1865, 2000, 51000)], "n LONG, d LONG, m LONG")
    r = df.select(percent_text("n", "d").alias("p"), money_text("m").alias("m")).first()
    assert (r.p, r.m) == ("93.25%", "R$ 51,000.00")


@pytest.mark.parametrize("query, sql", [
    (sc.credit_scorecard, sc.SCORECARD_SQL),
    (sc.scorecard_confusion, sc.CONFUSION_SQL),
    (sc.scorecard_roc_auc, sc.ROC_AUC_SQL),
    (sc.scorecard_cost_curve, sc.COST_CURVE_SQL),
    (sc.credit_class_distribution, sc.CLASS_DISTRIBUTION_SQL),
    (sc.credit_balanced_weights, sc.BALANCED_WEIGHTS_SQL),
])
def test_matches_sql(spark, sf001, query, sql):
    assert_same_rows(query(spark, sf001), sql, sf001)


def test_classification_report_by_group(spark):
    # Made-up decisions: group a has tn 2, fp 1, fn 1, tp 1; group b never sees class 1.
    rows = [("a", 0, 0), ("a", 0, 0), ("a", 0, 1), ("a", 1, 0), ("a", 1, 1), ("b", 0, 0)]
    decisions = spark.createDataFrame(rows, "grupo STRING, y INT, p INT")
    report = {(r.grupo, r.classe): r[2:] for r in ev.classification_report(decisions, "y", "p", by=["grupo"]).collect()}
    assert report["a", "0"] == pytest.approx((2 / 3, 2 / 3, 2 / 3, 3))
    assert report["a", "1"] == (0.5, 0.5, 0.5, 2)
    assert report["a", "acuracia"] == (None, None, 0.6, 5)
    assert report["a", "media_macro"] == pytest.approx((7 / 12, 7 / 12, 7 / 12, 5))
    assert report["a", "media_ponderada"] == pytest.approx((0.6, 0.6, 0.6, 5))
    assert report["b", "1"] == (0.0, 0.0, 0.0, 0) and len(report) == 10


def test_metrics_by_group_equal_those_of_each_group(spark):
    # Made-up scores: groups of many and few rows, one with a single class, one without a name.
    rng = random.Random(9)
    rows = [(g, h, rng.randint(0, 1) if g != "one class" else 1, round(rng.random(), 2))
            for g, n in {"a": 300, "b": 7, None: 90, "one class": 20}.items() for h in (1, 2) for _ in range(n)]
    df = spark.createDataFrame(rows, "g STRING, h INT, y INT, score DOUBLE").repartition(5)
    by = ["g", "h"]
    areas = {(r.g, r.h): r[2:] for r in ev.roc_auc(df, "y", "score", by).collect()}
    curve = ev.cost_curve(df, "y", "score", by=by)
    best = {(r.g, r.h): r[2:] for r in ev.best_threshold(curve, by=by).collect()}
    decided = df.withColumn("p", ev.apply_threshold(F.col("score"), 0.4))
    metrics = {(r.g, r.h): r[2:] for r in ev.binary_metrics(ev.confusion(decided, "y", "p", by), by=by).collect()}
    assert len(areas) == len(best) == len(metrics) == 8 and curve.count() == 8 * 101
    for g, h in areas:
        pos, neg = ([s for a, b, y, s in rows if (a, b, y) == (g, h, k)] for k in (1, 0))
        wins = sum(2 * (p > n) + (p == n) for p in pos for n in neg)
        assert areas[g, h] == (len(pos), len(neg), wins / (2 * len(pos) * len(neg)) if neg else None)
        own = decided.where(F.col("g").eqNullSafe(F.lit(g)) & (F.col("h") == h))
        assert best[g, h] == tuple(ev.best_threshold(ev.cost_curve(own, "y", "score")).first())
        assert metrics[g, h] == tuple(ev.binary_metrics(ev.confusion(own, "y", "p")).first())


def test_metrics_of_no_rows(spark):
    none = spark.createDataFrame([], "g STRING, y INT, score DOUBLE")
    assert tuple(ev.roc_auc(none, "y", "score").first()) == (0, 0, None)
    assert {tuple(r)[2:] for r in ev.cost_curve(none, "y", "score").collect()} == {(0, 0, 0)}
    assert ev.roc_auc(none, "y", "score", ["g"]).count() == ev.cost_curve(none, "y", "score", by=["g"]).count() == 0
