"""Data-quality operators: completeness, typing filters, dedupe, imputation, keys."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.functions.values import positive_whole
from tessera.operators.keys import prefix_sum


class KeyViolationError(ValueError):
    """A column set that must be a key has a null or repeated value."""


def drop_incomplete(df: DataFrame, cols: Sequence[str], enabled: bool = True) -> DataFrame:
    """Rows whose ``cols`` are all non-null; every row when ``enabled`` is off."""
    return df.na.drop(how="any", subset=list(cols)) if enabled else df


def incomplete(cols: Sequence[str]) -> Column:
    """True when any of ``cols`` is null."""
    cond = F.lit(False)
    for c in cols:
        cond = cond | F.col(c).isNull()
    return cond


def cleaning_audit(df: DataFrame, cols: Sequence[str], enabled: bool = True) -> DataFrame:
    """One row: recebidos, removidos and mantidos for ``drop_incomplete``."""
    removed = F.count_if(incomplete(cols)) if enabled else F.lit(0)
    return df.agg(
        F.count(F.lit(1)).alias("recebidos"), removed.cast("long").alias("removidos")
    ).withColumn("mantidos", F.col("recebidos") - F.col("removidos"))


def filter_positive_ints(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Rows whose ``cols`` are all ASCII-digit texts above 0, typed as BIGINT."""
    typed = df.withColumns({c: positive_whole(c) for c in cols})
    return typed.na.drop(how="any", subset=list(cols))


def dedupe_keep_first(df: DataFrame, keys: Sequence[str], order: str) -> DataFrame:
    """One row per ``keys``: the one with the smallest ``order``.

    An aggregate rather than a window: ``min_by`` combines map-side, so a
    repeated key costs one row per map task in the shuffle, not all copies.
    Null keys form one group.  Rows tying on ``order`` must be identical.
    """
    others = [c for c in df.columns if c not in keys]
    first = df.groupBy(*keys).agg(F.min_by(F.struct(*others), F.col(order)).alias("__first"))
    return first.select(*keys, *[F.col(f"__first.{c}").alias(c) for c in others])


def exact_median(df: DataFrame, col: str) -> tuple[object, int, int]:
    """(median, values, missing) of ``col``: exact, the mean of the two middle values.

    Values are first counted per distinct value (an aggregate combined
    map-side), then located by rank through a distributed running count, so
    no task holds more than its share of the distinct values and only the
    one or two middle values reach the driver.  The median is None when
    there are no values.
    """
    counts = df.groupBy(F.col(col).alias("__v")).agg(F.count(F.lit(1)).alias("__c"))
    summary = counts.agg(
        F.sum(F.when(F.col("__v").isNotNull(), F.col("__c"))).alias("n"),
        F.sum(F.when(F.col("__v").isNull(), F.col("__c"))).alias("missing"),
    ).first()
    n, missing = int(summary["n"] or 0), int(summary["missing"] or 0)
    if n == 0:
        return None, 0, missing
    lo, hi = (n + 1) // 2, n // 2 + 1
    present = counts.where(F.col("__v").isNotNull())
    ranked = prefix_sum(present, [F.col("__v").asc()], "__c", "__before")

    def covers(k: int) -> Column:
        return (F.col("__before") < k) & (F.col("__before") + F.col("__c") >= k)

    middle = ranked.where(covers(lo) | covers(hi)).select("__v", "__before", "__c").collect()
    pick = {}
    for row in middle:
        for k in (lo, hi):
            if row["__before"] < k <= row["__before"] + row["__c"]:
                pick[k] = row["__v"]
    return (pick[lo] + pick[hi]) / 2, n, missing


def impute_constant(df: DataFrame, col: str, value: object, cast: str) -> DataFrame:
    """Fill nulls of ``col`` with ``value``, typed as ``cast``."""
    return df.withColumn(col, F.coalesce(F.col(col).cast(cast), F.lit(value).cast(cast)))


def key_violations(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Key values that are null or occur more than once, with ``ocorrencias``."""
    counts = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("ocorrencias"))
    return counts.where(incomplete(keys) | (F.col("ocorrencias") > 1))


def require_key(df: DataFrame, keys: Sequence[str], table: str = "table") -> DataFrame:
    """Return ``df`` unchanged, or raise ``KeyViolationError`` naming a bad key."""
    bad = key_violations(df, keys).limit(1).collect()
    if bad:
        row = bad[0].asDict()
        raise KeyViolationError(f"{table}: key {list(keys)} violated by {row}")
    return df
