"""Gap-free numbering and running totals over a total order, without one task.

A window with ``orderBy`` and no ``partitionBy`` moves every row into a
single task.  These operators instead range-partition on the order, number
or sum inside each partition, and add per-partition offsets that come from
a table with one row per partition (small by construction, so it is
broadcast).  The range-partitioned data is checkpointed to the session's
reliable checkpoint folder so that partition boundaries, which Spark
samples, cannot move between the two passes or after a lost executor.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tessera.session import checkpoint_dir

_ROW_BITS = 33  # monotonically_increasing_id keeps the row index in the low 33 bits


def _partitions(df: DataFrame, partitions: int | None) -> int:
    if partitions:
        return partitions
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def _ranged(df: DataFrame, order: Sequence[Column], partitions: int | None) -> DataFrame:
    checkpoint_dir(df.sparkSession)
    return df.repartitionByRange(_partitions(df, partitions), *order)


def _exclusive_offsets(per_partition: DataFrame, pid: str, amount: str, out: str) -> DataFrame:
    # One row per partition: the single-task window here is over a few rows.
    w = Window.orderBy(pid).rowsBetween(Window.unboundedPreceding, -1)
    return per_partition.select(pid, F.coalesce(F.sum(amount).over(w), F.lit(0)).alias(out))


def surrogate_key(
    df: DataFrame, order: Sequence[Column], name: str, partitions: int | None = None
) -> DataFrame:
    """Add ``name``: 1..n without gaps, following ``order`` (a total order).

    Rows that tie on ``order`` get distinct numbers in an unspecified order.
    """
    mid = "__tk_mid"
    numbered = (
        _ranged(df, order, partitions)
        .sortWithinPartitions(*order)
        .withColumn(mid, F.monotonically_increasing_id())
        .checkpoint(eager=True)
    )
    pid = F.shiftright(F.col(mid), _ROW_BITS)
    local = F.col(mid).bitwiseAND(F.lit((1 << _ROW_BITS) - 1))
    counts = numbered.groupBy(pid.alias("__tk_pid")).agg(F.count(F.lit(1)).alias("__tk_n"))
    offsets = _exclusive_offsets(counts, "__tk_pid", "__tk_n", "__tk_off")
    return (
        numbered.withColumn("__tk_pid", pid)
        .join(F.broadcast(offsets), "__tk_pid")
        .withColumn(name, (F.col("__tk_off") + local + 1).cast("long"))
        .drop(mid, "__tk_pid", "__tk_off")
    )


def prefix_sum(
    df: DataFrame,
    order: Sequence[Column],
    value: str,
    name: str,
    partitions: int | None = None,
) -> DataFrame:
    """Add ``name``: the sum of ``value`` over all rows strictly before each row.

    ``order`` must be a total order (no ties), for example the distinct
    values of an already aggregated table.
    """
    pid = "__ps_pid"
    ranged = (
        _ranged(df, order, partitions)
        .withColumn(pid, F.spark_partition_id())
        .checkpoint(eager=True)
    )
    totals = ranged.groupBy(pid).agg(F.sum(value).alias("__ps_total"))
    offsets = _exclusive_offsets(totals, pid, "__ps_total", "__ps_off")
    inside = Window.partitionBy(pid).orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    return (
        ranged.withColumn("__ps_in", F.coalesce(F.sum(value).over(inside), F.lit(0)))
        .join(F.broadcast(offsets), pid)
        .withColumn(name, F.col("__ps_off") + F.col("__ps_in"))
        .drop(pid, "__ps_in", "__ps_off")
    )
