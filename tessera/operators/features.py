"""Feature preparation: stratified splits, standardisation, proxy features,
and alignment of inputs to a model's training order.

The split is exact and repeatable: rows are ordered inside their class by a
hash of (seed, id), numbered without gaps by a distributed numbering (no
class ever lands in one task), and the first ``quota`` rows of each class
form the test part.  Class quotas come from a table with one row per class.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.operators.keys import surrogate_key


def class_quotas(counts: dict, test: float) -> dict:
    """Test rows per class: largest-remainder shares of ceil(test x N)."""
    n = sum(counts.values())
    total = math.ceil(test * n)
    exact = {k: v * total / n for k, v in counts.items()}
    quotas = {k: math.floor(x) for k, x in exact.items()}
    left = total - sum(quotas.values())
    by_remainder = sorted(counts, key=lambda k: (-(exact[k] - quotas[k]), str(k)))
    for k in by_remainder[:left]:
        quotas[k] += 1
    return quotas


def stratified_split(df: DataFrame, label: str, id_col: str, test: float = 0.2, seed: int = 42) -> DataFrame:
    """Add ``teste``: exactly ceil(test x N) rows, class shares kept, repeatable."""
    counts = {r[label]: r["n"] for r in df.groupBy(label).agg(F.count(F.lit(1)).alias("n")).collect()}
    quotas = class_quotas(counts, test)
    offsets, running = {}, 0
    for k in sorted(counts):
        offsets[k] = running
        running += counts[k]
    spark = df.sparkSession
    plan = spark.createDataFrame(
        [(k, offsets[k], quotas[k]) for k in counts],
        f"{label} {df.schema[label].dataType.simpleString()}, __offset BIGINT, __quota BIGINT",
    )
    draw = F.md5(F.concat(F.lit(f"{seed}:"), F.col(id_col).cast("string")))
    order = [F.col(label).asc(), F.col("__draw").asc(), F.col(id_col).asc()]
    ranked = surrogate_key(df.withColumn("__draw", draw), order, "__rank")
    joined = ranked.join(F.broadcast(plan), label)
    teste = (F.col("__rank") - F.col("__offset")) <= F.col("__quota")
    return joined.withColumn("teste", teste).drop("__draw", "__rank", "__offset", "__quota")


def fit_scaler(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """feature, media, desvio (population) and escala (desvio, or 1 when 0)."""
    stats = df.agg(*[F.struct(F.avg(c).alias("m"), F.stddev_pop(c).alias("s")).alias(c) for c in cols])
    long = stats.select(F.inline(F.array(*[
        F.struct(F.lit(c).alias("feature"), F.col(f"{c}.m").alias("media"), F.col(f"{c}.s").alias("desvio"))
        for c in cols
    ])))
    return long.withColumn("escala", F.when(F.col("desvio") == 0, F.lit(1.0)).otherwise(F.col("desvio")))


def scale(df: DataFrame, stats: DataFrame) -> DataFrame:
    """(x - media) / escala for every fitted feature, with train-only statistics."""
    fitted = {r["feature"]: (r["media"], r["escala"]) for r in stats.collect()}
    return df.withColumns({
        c: (F.col(c) - F.lit(m)) / F.lit(s) for c, (m, s) in fitted.items()
    })


def proxy_features(signals: Sequence[str]) -> list[tuple[str, Column]]:
    """Stand-ins for seven-day features when no history is at hand.

    For each signal x (0 when null): x, 0.95x, 0.1x and x - 0.95x, in that
    order, named s, s_media_7dias, s_std_7dias and s_desvio_7dias.
    """
    out = []
    for s in signals:
        x = F.coalesce(F.col(s).cast("double"), F.lit(0.0))
        out += [
            (s, x),
            (f"{s}_media_7dias", x * F.lit(0.95)),
            (f"{s}_std_7dias", x * F.lit(0.1)),
            (f"{s}_desvio_7dias", x - x * F.lit(0.95)),
        ]
    return out


def trailing_names(signals: Sequence[str]) -> list[str]:
    names = []
    for s in signals:
        names += [s, f"{s}_media_7dias", f"{s}_std_7dias", f"{s}_desvio_7dias"]
    return names


def align_features(df: DataFrame, names: Sequence[str]) -> DataFrame:
    """Columns in training order; absent or null inputs become 0, extras ignored."""
    present = set(df.columns)
    cols = [
        F.coalesce(F.col(n).cast("double"), F.lit(0.0)).alias(n) if n in present else F.lit(0.0).alias(n)
        for n in names
    ]
    return df.select(*[c for c in df.columns if c not in set(names)], *cols)
