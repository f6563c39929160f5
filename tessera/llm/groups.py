"""Compare all members of a key without one task or one row holding a hot key.

Members of a key are dealt into blocks of bounded size and every two blocks
of the key meet once, as one row with two bounded arrays.  A function then
looks at that row and returns what it finds, never all pairs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def meeting_blocks(members: DataFrame, key: str, member: str, size: int) -> DataFrame:
    """One row per key and two of its blocks: ``left`` and ``right`` member arrays.

    ``right`` is empty where a block meets itself.  Keys of one member are
    left out.  ``member`` must not repeat within a key; a block holds about
    ``size`` members, chosen by their hash.
    """
    counts = members.groupBy(key).agg(F.count(F.lit(1)).alias("__n")).where("__n > 1")
    blocks = F.ceil(F.col("__n") / size)
    dealt = (
        members.select(key, member)
        .join(counts, key)
        .withColumn("__own", F.pmod(F.xxhash64(member, F.lit(7)), blocks))
        .withColumn("__other", F.explode(F.sequence(F.lit(0), blocks - 1)))
    )
    low, high = F.least("__own", "__other"), F.greatest("__own", "__other")
    of_low = F.col("__own") == low
    return (
        dealt.groupBy(key, low.alias("__low"), high.alias("__high"))
        .agg(
            F.collect_list(F.when(of_low, F.col(member))).alias("left"),
            F.collect_list(F.when(~of_low, F.col(member))).alias("right"),
        )
        .where(F.size("left") + F.size("right") > 1)
        .select(key, "left", "right")
    )
