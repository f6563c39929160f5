"""Monthly sales series: drift, running totals and scenario projections.

Every operator takes many series at once, keyed by ``serie_id``.  Drift is
a per-series aggregate (first and last value and the count), so a long or
hot series costs one partial row per map task; the projection spine is
generated per series with ``sequence``/``explode`` and needs no join to a
calendar table.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.functions.values import thousands_dots
from tessera.sources.tables import read_table

HORIZON = 12
# Drift multipliers of the three scenarios.
SCENARIOS = {"base": 1.0, "otimista": 1.15, "pessimista": 0.75}
# Year-end uplift: November and December are scaled in every scenario.
SEASONAL_FACTORS = {11: 1.35, 12: 1.35}
# Half-width of the uncertainty band at h = 1; it grows with sqrt(h).
BAND_SCALE = 800.0
ROUNDING = 1e-6  # by which an error may exceed a margin that equals it
RUNNING_DECIMAL = "decimal(28,10)"


def read_series(spark: SparkSession, base_dir: str) -> DataFrame:
    """Monthly sales, identical repeated rows once."""
    return read_table(spark, base_dir, "vendas_mensais").dropDuplicates(["serie_id", "Data"])


def mean_step(df: DataFrame, keys: str, time: str, value: str) -> DataFrame:
    """meses, primeiro_mes, ultimo_mes, ultimo_valor and drift per series.

    The mean of consecutive differences telescopes to (last - first)/(n - 1),
    so it is one aggregate; null for a single observation.
    """
    present = df.where(F.col(value).isNotNull())
    agg = present.groupBy(keys).agg(
        F.count(F.lit(1)).alias("meses"),
        F.min(time).alias("primeiro_mes"),
        F.max(time).alias("ultimo_mes"),
        F.max_by(value, time).alias("ultimo_valor"),
        F.min_by(value, time).alias("__first"),
    )
    drift = F.when(
        F.col("meses") > 1,
        (F.col("ultimo_valor") - F.col("__first")) / (F.col("meses") - 1).cast("double"),
    )
    return agg.withColumn("drift", drift).drop("__first")


def month_spine(drift: DataFrame, horizon: int = HORIZON, keep: Sequence[str] = ()) -> DataFrame:
    """serie_id, h, mes: the ``horizon`` month starts after each last month, with columns ``keep`` of its row."""
    h = F.explode(F.sequence(F.lit(1), F.lit(horizon))).alias("h")
    spine = drift.select("serie_id", "ultimo_mes", *keep, h)
    return spine.select(
        "serie_id", F.col("h").cast("int").alias("h"),
        F.add_months(F.trunc("ultimo_mes", "month"), F.col("h")).alias("mes"), *keep,
    )


def running_total(df: DataFrame, keys: str, order: str, value: str, out: str) -> DataFrame:
    """Cumulative sum of non-null ``value`` per series through each row.

    Summed exactly in decimal (values kept to 10 places) and converted to a
    double once, so long series do not accumulate rounding error.  The
    window is per series: its rows are bounded by the months observed.
    """
    w = Window.partitionBy(keys).orderBy(order).rowsBetween(Window.unboundedPreceding, 0)
    exact = F.sum(F.col(value).cast(RUNNING_DECIMAL)).over(w)
    return df.withColumn(out, F.coalesce(exact.cast("double"), F.lit(0.0)))


def scenario_forecast(
    drift: DataFrame, horizon: int = HORIZON, shocks: DataFrame | None = None, keep: Sequence[str] = (),
) -> DataFrame:
    """Per series with a drift: base, optimistic and pessimistic paths,
    year-end uplift for that month only, and a band of 800 sqrt(h).

    ``shocks`` (serie_id, mes, choque) is optional: the scenarios share the
    shocks, accumulated month by month over the horizon; absent months add 0.
    Columns ``keep`` of the spine come last.
    """
    spine = month_spine(drift.where(F.col("drift").isNotNull()), horizon, ["ultimo_valor", "drift"])
    if shocks is None:
        spine = spine.withColumn("__choques", F.lit(0.0))
    else:
        joined = spine.join(shocks.select("serie_id", "mes", "choque"), ["serie_id", "mes"], "left")
        upto = Window.partitionBy("serie_id").orderBy("h").rowsBetween(Window.unboundedPreceding, 0)
        spine = joined.withColumn("__choques", F.sum(F.coalesce("choque", F.lit(0.0))).over(upto)).drop("choque")
    uplift = F.lit(1.0)
    for month, factor in SEASONAL_FACTORS.items():
        uplift = F.when(F.month("mes") == month, F.lit(factor)).otherwise(uplift)
    paths = {
        name: (F.col("ultimo_valor") + F.col("h") * F.col("drift") * F.lit(m) + F.col("__choques")) * uplift
        for name, m in SCENARIOS.items()
    }
    margin = F.lit(BAND_SCALE) * F.sqrt(F.col("h").cast("double"))
    out = spine.select("serie_id", "h", "mes", *[v.alias(k) for k, v in paths.items()], margin.alias("margem"), *keep)
    low, high = F.col("base") - F.col("margem"), F.col("base") + F.col("margem")
    return out.select(
        "serie_id", "h", "mes", *paths, "margem", low.alias("inferior"), high.alias("superior"), *keep
    )


def past_forecasts(series: DataFrame, horizon: int = HORIZON) -> DataFrame:
    """The forecasts each series would have had in each of its past months, where the month's sales (``vendido``) are known.

    Every month but the first is the origin of a forecast made from the months up to it.
    """
    observed = series.where(F.col("Vendas").isNotNull())
    upto = Window.partitionBy("serie_id").orderBy("Data").rowsBetween(Window.unboundedPreceding, 0)
    steps = F.count(F.lit(1)).over(upto) - 1
    drift = F.when(steps > 0, (F.col("Vendas") - F.first("Vendas").over(upto)) / steps.cast("double"))
    origins = observed.select(
        "serie_id", F.col("Data").alias("ultimo_mes"), F.col("Vendas").alias("ultimo_valor"), drift.alias("drift")
    )
    sold = observed.select("serie_id", F.col("Data").alias("mes"), F.col("Vendas").alias("vendido"))
    return scenario_forecast(origins, horizon, keep=["ultimo_valor"]).join(sold, ["serie_id", "mes"])


def backtest(series: DataFrame, horizon: int = HORIZON) -> DataFrame:
    """Errors, by horizon, of each series' past forecasts.

    ``erro_repetir`` is the error of repeating the origin's value.
    """
    error = F.col("base") - F.col("vendido")
    return past_forecasts(series, horizon).groupBy("serie_id", "h").agg(
        F.count(F.lit(1)).alias("comparacoes"),
        F.avg(error).alias("vies"),
        F.avg(F.abs(error)).alias("erro_medio"),
        F.avg(F.abs(F.col("ultimo_valor") - F.col("vendido"))).alias("erro_repetir"),
        F.avg(F.col("vendido").between(F.col("inferior"), F.col("superior")).cast("double")).alias("cobertura"),
    )


def _margin(errors: Column) -> Column:
    """The margin that holds the next error nine times in ten: the ceil(9 (n + 1) / 10)-th smallest of n, else null."""
    place = F.floor((9 * F.size(errors) + 18) / 10).cast("int")
    return F.get(F.array_sort(errors), place - 1)


def learned_band(series: DataFrame, horizon: int = HORIZON) -> DataFrame:
    """The base forecast with a band as wide as nine in ten past errors of the same series and horizon.

    ``cobertura`` is how often such a band held: each past forecast is tried
    with the errors that were known in its origin month, where those are
    enough for a margin (``testados``).  A series has as many errors for a
    horizon as it has months at most, so they are compared within one row.
    """
    made = F.struct("mes", F.add_months("mes", -F.col("h")).alias("origem"), F.abs(F.col("base") - F.col("vendido")).alias("erro"))
    past = past_forecasts(series, horizon).groupBy("serie_id", "h").agg(F.collect_list(made).alias("feitas"))

    def tried(one: Column) -> Column:
        known = F.filter("feitas", lambda other: other["mes"] <= one["origem"])
        return F.struct(one["erro"].alias("erro"), _margin(F.transform(known, lambda other: other["erro"])).alias("margem"))

    trials = F.filter(F.transform("feitas", tried), lambda t: t["margem"].isNotNull())
    held = F.size(F.filter("tentativas", lambda t: t["erro"] <= t["margem"] + ROUNDING))
    learned = past.withColumn("tentativas", trials).select(
        "serie_id", "h", F.size("feitas").cast("long").alias("erros"), _margin(F.col("feitas.erro")).alias("margem"),
        F.size("tentativas").cast("long").alias("testados"), held.alias("__held"),
    )
    forecast = scenario_forecast(mean_step(series, "serie_id", "Data", "Vendas"), horizon).select("serie_id", "h", "mes", "base")
    margin, tested = F.col("margem"), F.coalesce("testados", F.lit(0))
    return forecast.join(learned, ["serie_id", "h"], "left").select(
        "serie_id", "h", "mes", "base", F.coalesce("erros", F.lit(0)).alias("erros"), "margem",
        (F.col("base") - margin).alias("inferior"), (F.col("base") + margin).alias("superior"),
        tested.alias("testados"), F.when(tested > 0, F.col("__held") / tested).alias("cobertura"),
    )


# ---------------------------------------------------------------- queries

def series_drift(spark: SparkSession, base_dir: str) -> DataFrame:
    """Mean month-to-month change and last value of each series."""
    return mean_step(read_series(spark, base_dir), "serie_id", "Data", "Vendas")


def forecast_month_spine(spark: SparkSession, base_dir: str) -> DataFrame:
    """The twelve month starts after each series' last observed month."""
    return month_spine(series_drift(spark, base_dir))


def sales_running_total(spark: SparkSession, base_dir: str) -> DataFrame:
    """Cumulative sales of each series through each observed month."""
    series = read_series(spark, base_dir).select("serie_id", "Data", "Vendas")
    return running_total(series, "serie_id", "Data", "Vendas", "acumulado")


def sales_scenario_forecast(spark: SparkSession, base_dir: str) -> DataFrame:
    """Twelve-month projection per series under three drift scenarios."""
    return scenario_forecast(series_drift(spark, base_dir))


def forecast_backtest(spark: SparkSession, base_dir: str) -> DataFrame:
    """How far the base forecast from each past month was from what was sold, by series and horizon."""
    return backtest(read_series(spark, base_dir))


def forecast_learned_band(spark: SparkSession, base_dir: str) -> DataFrame:
    """The base forecast with a 90% band learned from past errors, and how often such a band held."""
    return learned_band(read_series(spark, base_dir))


def forecast_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """The base projection as MM/yyyy and whole units with dot separators."""
    forecast = sales_scenario_forecast(spark, base_dir)
    units = F.col("base").cast("long")
    return forecast.select(
        "serie_id", "h",
        F.date_format("mes", "MM/yyyy").alias("mes_texto"),
        units.alias("unidades"),
        thousands_dots(units).alias("unidades_texto"),
    )


# ---------------------------------------------------------------- plain SQL of the results

SERIES_DRIFT_SQL = """
WITH d AS (SELECT DISTINCT serie_id, "Data", Vendas FROM vendas_mensais WHERE Vendas IS NOT NULL)
SELECT serie_id, COUNT(*) AS meses, MIN("Data") AS primeiro_mes, MAX("Data") AS ultimo_mes,
  arg_max(Vendas, "Data") AS ultimo_valor,
  CASE WHEN COUNT(*) > 1 THEN (arg_max(Vendas, "Data") - arg_min(Vendas, "Data")) / (COUNT(*) - 1) END
    AS drift
FROM d GROUP BY serie_id
"""

MONTH_SPINE_SQL = """
WITH d AS (SELECT serie_id, MAX("Data") AS ultimo FROM vendas_mensais WHERE Vendas IS NOT NULL
           GROUP BY serie_id)
SELECT serie_id, CAST(h AS INTEGER) AS h,
  CAST(date_trunc('month', ultimo) + to_months(CAST(h AS INTEGER)) AS DATE) AS mes
FROM d, range(1, 13) r(h)
"""

RUNNING_TOTAL_SQL = """
WITH d AS (SELECT DISTINCT serie_id, "Data", Vendas FROM vendas_mensais)
SELECT serie_id, "Data", Vendas,
  COALESCE(CAST(SUM(CAST(Vendas AS DECIMAL(28,10))) OVER (PARTITION BY serie_id ORDER BY "Data"
    ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS DOUBLE), 0.0) AS acumulado
FROM d
"""

SCENARIO_FORECAST_SQL = """
WITH d AS (SELECT DISTINCT serie_id, "Data", Vendas FROM vendas_mensais WHERE Vendas IS NOT NULL),
s AS (SELECT serie_id, MAX("Data") AS ultimo, arg_max(Vendas, "Data") AS l,
        (arg_max(Vendas, "Data") - arg_min(Vendas, "Data")) / (COUNT(*) - 1) AS dr
      FROM d GROUP BY serie_id HAVING COUNT(*) > 1),
p AS (SELECT serie_id, CAST(h AS INTEGER) AS h, l, dr,
        CAST(date_trunc('month', ultimo) + to_months(CAST(h AS INTEGER)) AS DATE) AS mes
      FROM s, range(1, 13) r(h)),
u AS (SELECT *, CASE WHEN month(mes) IN (11, 12) THEN 1.35 ELSE 1.0 END AS f FROM p)
SELECT serie_id, h, mes,
  (l + h * dr * 1.0) * f AS base, (l + h * dr * 1.15) * f AS otimista,
  (l + h * dr * 0.75) * f AS pessimista, 800.0 * sqrt(h) AS margem,
  (l + h * dr * 1.0) * f - 800.0 * sqrt(h) AS inferior,
  (l + h * dr * 1.0) * f + 800.0 * sqrt(h) AS superior
FROM u
"""

BACKTEST_SQL = """
WITH d AS (SELECT DISTINCT serie_id, "Data", Vendas FROM vendas_mensais WHERE Vendas IS NOT NULL),
o AS (SELECT serie_id, "Data", Vendas AS l, ROW_NUMBER() OVER w - 1 AS n, first_value(Vendas) OVER w AS f
      FROM d WINDOW w AS (PARTITION BY serie_id ORDER BY "Data")),
p AS (SELECT serie_id, CAST(h AS INTEGER) AS h, l, (l - f) / n AS dr,
        CAST(date_trunc('month', "Data") + to_months(CAST(h AS INTEGER)) AS DATE) AS mes
      FROM o, range(1, 13) r(h) WHERE n > 0),
b AS (SELECT *, (l + h * dr) * CASE WHEN month(mes) IN (11, 12) THEN 1.35 ELSE 1.0 END AS base FROM p)
SELECT b.serie_id, h, COUNT(*) AS comparacoes, AVG(base - Vendas) AS vies, AVG(abs(base - Vendas)) AS erro_medio,
  AVG(abs(l - Vendas)) AS erro_repetir,
  AVG(CASE WHEN Vendas BETWEEN base - 800.0 * sqrt(h) AND base + 800.0 * sqrt(h) THEN 1.0 ELSE 0.0 END) AS cobertura
FROM b JOIN d ON b.serie_id = d.serie_id AND b.mes = d."Data" GROUP BY b.serie_id, h
"""

LEARNED_BAND_SQL = """
WITH d AS (SELECT DISTINCT serie_id, "Data", Vendas FROM vendas_mensais WHERE Vendas IS NOT NULL),
o AS (SELECT serie_id, "Data" AS origem, Vendas AS l, ROW_NUMBER() OVER w - 1 AS n, first_value(Vendas) OVER w AS f,
        ROW_NUMBER() OVER (PARTITION BY serie_id ORDER BY "Data" DESC) AS de_tras
      FROM d WINDOW w AS (PARTITION BY serie_id ORDER BY "Data")),
p AS (SELECT serie_id, origem, de_tras, CAST(h AS INTEGER) AS h, l, (l - f) / n AS dr,
        CAST(date_trunc('month', origem) + to_months(CAST(h AS INTEGER)) AS DATE) AS mes
      FROM o, range(1, 13) r(h) WHERE n > 0),
b AS (SELECT *, (l + h * dr) * CASE WHEN month(mes) IN (11, 12) THEN 1.35 ELSE 1.0 END AS base FROM p),
e AS (SELECT b.serie_id, h, origem, mes, abs(base - Vendas) AS erro
      FROM b JOIN d ON b.serie_id = d.serie_id AND b.mes = d."Data"),
m AS (SELECT serie_id, h, COUNT(*) AS erros, list_sort(list(erro))[CAST(ceil(9 * (COUNT(*) + 1) / 10) AS INTEGER)] AS margem
      FROM e GROUP BY serie_id, h),
t AS (SELECT a.serie_id, a.h, a.erro, list_sort(list(k.erro))[CAST(ceil(9 * (COUNT(*) + 1) / 10) AS INTEGER)] AS margem
      FROM e a JOIN e k ON a.serie_id = k.serie_id AND a.h = k.h AND k.mes <= a.origem
      GROUP BY a.serie_id, a.h, a.origem, a.erro),
c AS (SELECT serie_id, h, COUNT(*) AS testados, AVG(CASE WHEN erro <= margem + 0.000001 THEN 1.0 ELSE 0.0 END) AS cobertura
      FROM t WHERE margem IS NOT NULL GROUP BY serie_id, h)
SELECT b.serie_id, b.h, b.mes, base, COALESCE(erros, 0) AS erros, margem, base - margem AS inferior,
  base + margem AS superior, COALESCE(testados, 0) AS testados, cobertura
FROM b LEFT JOIN m ON b.serie_id = m.serie_id AND b.h = m.h LEFT JOIN c ON b.serie_id = c.serie_id AND b.h = c.h
WHERE de_tras = 1
"""
