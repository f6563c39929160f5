"""Model evaluation over any (label, score) table: confusion counts, ratios,
exact ROC area, the business-cost curve over thresholds and its minimum.

Every metric is one grouped aggregate over the scored rows, for all of them or
for each group of the columns ``by``.  The ROC area groups by distinct score
and uses a distributed running count over all groups, so it is exact without
sorting all rows, or all rows of a group, in one task; the cost curve buckets
each score once on the threshold grid, so 101 thresholds cost one pass.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tessera.operators.keys import prefix_sum

# Business costs of a false alarm and of a missed positive.
FALSE_POSITIVE_COST = 1000
FALSE_NEGATIVE_COST = 50000


def apply_threshold(score: Column, t: float = 0.5) -> Column:
    """1 when score >= t (inclusive), else 0; null scores give null."""
    return (score >= F.lit(float(t))).cast("int")


def argmax_class(score: Column) -> Column:
    """1 when the positive-class probability exceeds 0.5 (0.5 itself is class 0)."""
    return (score > F.lit(0.5)).cast("int")


def _ratio(num: Column, den: Column) -> Column:
    return F.when(den != 0, num.cast("double") / den.cast("double")).otherwise(F.lit(0.0))


def confusion(df: DataFrame, label: str, pred: str, by: Sequence[str] = ()) -> DataFrame:
    """tn, fp, fn, tp per ``by`` group (rows are actual, columns predicted)."""
    y, p = F.col(label), F.col(pred)
    cells = [
        F.count_if((y == 0) & (p == 0)).cast("long").alias("tn"),
        F.count_if((y == 0) & (p == 1)).cast("long").alias("fp"),
        F.count_if((y == 1) & (p == 0)).cast("long").alias("fn"),
        F.count_if((y == 1) & (p == 1)).cast("long").alias("tp"),
    ]
    return df.groupBy(*by).agg(*cells) if by else df.agg(*cells)


def f_beta(tp: Column, fp: Column, fn: Column, beta: float) -> Column:
    b2 = beta * beta
    return _ratio((1 + b2) * tp, (1 + b2) * tp + b2 * fn + fp)


def with_ratios(conf: DataFrame, suffix: str = "") -> DataFrame:
    """Add acuracia, precisao, recall and F1 columns to confusion counts."""
    tn, fp, fn, tp = (F.col(c) for c in ("tn", "fp", "fn", "tp"))
    return conf.withColumns({
        "acuracia": _ratio(tp + tn, tp + tn + fp + fn),
        f"precisao{suffix}": _ratio(tp, tp + fp),
        f"recall{suffix}": _ratio(tp, tp + fn),
        f"f1{suffix}": f_beta(tp, fp, fn, 1.0),
    })


def binary_metrics(conf: DataFrame, betas: Sequence[float] = (1.0, 2.0, 0.5), by: Sequence[str] = ()) -> DataFrame:
    """acuracia, precisao, recall and F-beta columns from each row of counts, beside its ``by`` columns."""
    tn, fp, fn, tp = (F.col(c) for c in ("tn", "fp", "fn", "tp"))
    cols = {
        "acuracia": _ratio(tp + tn, tp + tn + fp + fn),
        "precisao": _ratio(tp, tp + fp),
        "recall": _ratio(tp, tp + fn),
    }
    for b in betas:
        cols["f" + (str(int(b)) if float(b).is_integer() else str(b).replace(".", "_"))] = f_beta(tp, fp, fn, b)
    return conf.select(*by, *[v.alias(k) for k, v in cols.items()])


def as_metric_table(wide: DataFrame, metrics: Sequence[str], by: Sequence[str] = ()) -> DataFrame:
    """One row per metric and row of ``wide``: the ``by`` columns, metrica, valor (double)."""
    return wide.select(*by, *[F.col(m).cast("double").alias(m) for m in metrics]).unpivot(
        list(by), list(metrics), "metrica", "valor"
    )


def classification_report(df: DataFrame, label: str, pred: str, by: Sequence[str] = ()) -> DataFrame:
    """Per-class precision, recall, F1, support; accuracy; macro and weighted means, per ``by`` group."""
    conf = confusion(df, label, pred, by)
    tn, fp, fn, tp = (F.col(c) for c in ("tn", "fp", "fn", "tp"))
    p1, r1 = _ratio(tp, tp + fp), _ratio(tp, tp + fn)
    p0, r0 = _ratio(tn, tn + fn), _ratio(tn, tn + fp)

    def f1(p: Column, r: Column) -> Column:
        return _ratio(2 * p * r, p + r)

    s0, s1 = tn + fp, tp + fn
    n = s0 + s1
    acc = _ratio(tp + tn, n)
    def entry(name: str, p: Column, r: Column, f: Column, support: Column) -> Column:
        return F.struct(
            F.lit(name).alias("classe"), p.cast("double").alias("precisao"),
            r.cast("double").alias("recall"), f.cast("double").alias("f1"),
            support.cast("long").alias("suporte"),
        )

    none = F.lit(None).cast("double")
    stacked = conf.select(
        *by,
        F.inline(F.array(
            entry("0", p0, r0, f1(p0, r0), s0),
            entry("1", p1, r1, f1(p1, r1), s1),
            entry("acuracia", none, none, acc, n),
            entry("media_macro", (p0 + p1) / 2, (r0 + r1) / 2, (f1(p0, r0) + f1(p1, r1)) / 2, n),
            entry("media_ponderada", _ratio(p0 * s0 + p1 * s1, n), _ratio(r0 * s0 + r1 * s1, n),
                  _ratio(f1(p0, r0) * s0 + f1(p1, r1) * s1, n), n),
        ))
    )
    return stacked.select(
        *by, "classe", F.col("precisao").cast("double").alias("precisao"),
        F.col("recall").cast("double").alias("recall"), F.col("f1").cast("double").alias("f1"),
        F.col("suporte").cast("long").alias("suporte"),
    )


def roc_auc(df: DataFrame, label: str, score: str, by: Sequence[str] = ()) -> DataFrame:
    """positivos, negativos and the exact ROC area (ties count one half) per ``by`` group.

    Null when a class is absent.  Rows are first counted per group and
    distinct score.  One distributed running count of negatives covers all
    groups in turn; what it had reached where a group begins is taken off,
    in whole numbers, so no group needs a pass or a task of its own.
    """
    y = F.col(label)
    per_score = df.where(F.col(score).isNotNull() & y.isNotNull()).groupBy(*by, F.col(score).alias("__s")).agg(
        F.count_if(y == 1).cast("long").alias("__pos"),
        F.count_if(y == 0).cast("long").alias("__neg"),
    )
    ranked = prefix_sum(per_score, [F.col(c).asc() for c in (*by, "__s")], "__neg", "__neg_below")

    def exact(count: Column) -> Column:
        return count.cast("decimal(19,0)")

    # Twice the pairs in the right order, so that ties are whole numbers.
    pairs = exact(F.col("__pos")) * exact(2 * F.col("__neg_below") + F.col("__neg"))
    out = ranked.groupBy(*by).agg(
        F.coalesce(F.sum("__pos"), F.lit(0)).cast("long").alias("positivos"),
        F.coalesce(F.sum("__neg"), F.lit(0)).cast("long").alias("negativos"),
        F.sum(pairs).alias("__pairs"),
        F.min("__neg_below").alias("__start"),
    )
    own = F.col("__pairs") - exact(F.col("positivos")) * exact(2 * F.col("__start"))
    den = 2 * F.col("positivos").cast("double") * F.col("negativos").cast("double")
    return out.select(*by, "positivos", "negativos", F.when(den > 0, own.cast("double") / den).alias("auc"))


def cost_curve(
    df: DataFrame,
    label: str,
    score: str,
    fp_cost: int = FALSE_POSITIVE_COST,
    fn_cost: int = FALSE_NEGATIVE_COST,
    steps: int = 101,
    by: Sequence[str] = (),
) -> DataFrame:
    """passo, limiar, fp, fn and custo at thresholds i x step for i = 0..steps-1, per ``by`` group.

    A row is predicted positive at threshold t when score >= t.  Each score
    is placed once in the grid bucket of the largest threshold it reaches,
    so the curve is one aggregate plus running sums over a grid-sized table.
    """
    step = 1.0 / (steps - 1)
    s, y = F.col(score), F.col(label)
    c = F.floor(s / step).cast("long")
    bucket = (
        F.when((c + 1) * step <= s, c + 1).when(c * step > s, c - 1).otherwise(c)
    )
    bucket = F.least(F.greatest(bucket, F.lit(-1)), F.lit(steps - 1))
    counts = df.where(s.isNotNull() & y.isNotNull()).groupBy(*by, bucket.alias("passo")).agg(
        F.count_if(y == 0).cast("long").alias("neg"),
        F.count_if(y == 1).cast("long").alias("pos"),
    )
    # Per group, a map with an entry for each bucket that holds rows.
    held = F.map_from_entries(F.collect_list(F.struct("passo", F.struct("neg", "pos"))))
    buckets = F.sequence(F.lit(-1), F.lit(steps - 1))
    filled = counts.groupBy(*by).agg(held.alias("__held")).select(*by, "__held", F.explode(buckets).alias("passo")).select(
        *by, "passo", *[F.coalesce(F.col("__held")[F.col("passo").cast("long")][c], F.lit(0)).alias(f"__{c}") for c in ("neg", "pos")]
    )
    above = Window.partitionBy(*by).orderBy(F.col("passo").desc()).rowsBetween(Window.unboundedPreceding, 0)
    below = Window.partitionBy(*by).orderBy("passo").rowsBetween(Window.unboundedPreceding, -1)
    curve = filled.select(
        *by,
        "passo",
        F.sum("__neg").over(above).cast("long").alias("fp"),
        F.coalesce(F.sum("__pos").over(below), F.lit(0)).cast("long").alias("fn"),
    ).where(F.col("passo") >= 0)
    return curve.select(
        *by,
        F.col("passo").cast("int").alias("passo"),
        (F.col("passo").cast("double") * F.lit(step)).alias("limiar"),
        "fp",
        "fn",
        (F.col("fp") * fp_cost + F.col("fn") * fn_cost).cast("long").alias("custo"),
    )


def best_threshold(curve: DataFrame, default_step: int = 50, by: Sequence[str] = ()) -> DataFrame:
    """melhor_limiar (cheapest, lowest on a tie), menor_custo, custo_padrao, economia per ``by`` group."""
    best = F.min_by(F.struct("limiar", "custo"), F.struct("custo", "passo"))
    out = curve.groupBy(*by).agg(
        best.alias("__best"),
        F.max(F.when(F.col("passo") == default_step, F.col("custo"))).alias("custo_padrao"),
    )
    return out.select(
        *by,
        F.col("__best.limiar").alias("melhor_limiar"),
        F.col("__best.custo").alias("menor_custo"),
        "custo_padrao",
        (F.col("custo_padrao") - F.col("__best.custo")).alias("economia"),
    )
