"""Mix sources to target weights by scheduling their blocks, each between a release time and a deadline.

Documents of a source form blocks, and each slot of the mixture takes one
block.  Block i of a source with weight w may not come before slot
``floor(i / w)`` and must have come by slot ``ceil((i + 1) / w)``.  Among the
blocks that are released, the one with the earliest deadline goes first.  All
deadlines are met then, so after any number of slots every source is less than
one block ahead of its target or behind it.

When a source has run out, time passes faster for the others, which keep their
proportions; no document is dropped or repeated.

The timetable lists blocks, not documents.  Blocks grow with the corpus, so
that it never has more than ``SLOTS`` of them and is safe to hand to every task.

Documents are numbered within their source in hash order: each source is cut
into ranges of the hash, ranges are numbered apart and shifted by the sizes of
those before them.
"""

from __future__ import annotations

from heapq import heapify, heappop, heappush

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

BLOCK_ROWS = 32  # at least
SLOTS = 1 << 18  # of the timetable, and one for each source
WEIGHT_UNITS = 10**14  # weights are whole numbers of these, so that times are exact and 1 - 0.8 counts as 0.2
SMOOTHING = 0.5
RANGE_ROWS = 2_000


def source_weights(sizes: dict[str | None, int], targets: dict[str, float] | None = None) -> dict[str | None, float]:
    """Weight of each source, adding up to 1.

    Sources without a target share what the targets leave of 1, by the square
    roots of their sizes.
    """
    targets = targets or {}
    roots = {name: n**SMOOTHING for name, n in sizes.items() if name not in targets}
    rest = max(0.0, 1 - sum(targets.values())) / (sum(roots.values()) or 1)
    weights = {name: targets[name] if name in targets else rest * roots[name] for name in sizes}
    total = sum(weights.values()) or 1
    return {name: weight / total for name, weight in weights.items()}


def timetable(blocks: list[int], weights: list[float]) -> list[int]:
    """The source of each slot, by earliest deadline among released blocks; a weight of zero comes last."""
    units = [max(1, round(WEIGHT_UNITS * weight)) for weight in weights]
    whole = left = sum(units)
    had = [0] * len(blocks)
    waiting = [(0, i) for i, n in enumerate(blocks) if n]  # (release, source) of each source's next block
    heapify(waiting)
    released: list[tuple[int, int]] = []  # (deadline, source)
    slots, now = [], 0.0
    for _ in range(sum(blocks)):
        if not released:
            now = max(now, waiting[0][0])
        while waiting and waiting[0][0] <= now:
            _, i = heappop(waiting)
            heappush(released, (-(-(had[i] + 1) * whole // units[i]), i))
        _, i = heappop(released)
        slots.append(i)
        had[i] += 1
        if had[i] < blocks[i]:
            heappush(waiting, (had[i] * whole // units[i], i))
        else:
            left -= units[i]
        now += whole / max(left, 1)
    return slots


def mix_sources(
    docs: DataFrame, source: str = "source", targets: dict[str, float] | None = None, block: int = BLOCK_ROWS,
) -> DataFrame:
    """Every row of ``docs`` as a struct ``row`` with its ``slot`` and ``position`` in the mixture.

    ``targets`` gives weights by source name, and what is left of 1 goes to
    the other sources together.  Without it, a source's weight is the square
    root of its size.  Rows without a source count as one source.  A source
    with a zero weight comes last.  Blocks have ``block`` rows, or more where
    the timetable would get too long; a source's last block may have fewer, so
    ``position`` is unique but may have gaps.
    """
    spark = docs.sparkSession
    counted = docs.groupBy(F.col(source).cast("string").alias("name")).agg(F.count(F.lit(1)).alias("n")).collect()
    sizes = {r["name"]: r["n"] for r in sorted(counted, key=lambda r: (r["name"] is None, r["name"]))}
    block = max(block, -(-sum(sizes.values()) // SLOTS))
    slots = np.array(timetable([-(-n // block) for n in sizes.values()], list(source_weights(sizes, targets).values())), dtype=np.int64)
    by_source = np.argsort(slots, kind="stable")
    first = np.searchsorted(slots[by_source], slots[by_source])
    streams = F.broadcast(spark.createDataFrame(pa.table({
        "name": pa.array(list(sizes), pa.string()), "stream": pa.array(range(len(sizes)), pa.int64()),
        "n": pa.array(list(sizes.values()), pa.int64()),
    })))
    times = F.broadcast(spark.createDataFrame(pa.table(
        {"stream": slots[by_source], "block": np.arange(len(slots)) - first, "slot": by_source}
    )))
    row = F.struct(*[docs[c] for c in docs.columns])
    known = docs.select(row.alias("row"), docs[source].cast("string").alias("of"))
    ranges = F.greatest(F.lit(1), F.ceil(F.col("n") / RANGE_ROWS))
    numbered = (
        known.join(streams, F.col("of").eqNullSafe(F.col("name")))
        .select("row", F.xxhash64("row").alias("hash"), "stream", "n")
        .withColumn("range", F.floor((F.shiftrightunsigned("hash", 33) / float(1 << 31)) * ranges))
    )
    before = Window.partitionBy("stream").orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    of_range = numbered.groupBy("stream", "range").agg(F.count(F.lit(1)).alias("size"))
    offsets = of_range.select("stream", "range", F.coalesce(F.sum("size").over(before), F.lit(0)).alias("offset"))
    within = Window.partitionBy("stream", "range").orderBy("hash")
    placed = (
        numbered.withColumn("own", F.row_number().over(within) - 1)
        .join(offsets, ["stream", "range"])
        .withColumn("number", F.col("offset") + F.col("own"))
        .withColumn("block", F.floor(F.col("number") / block))
    )
    return placed.join(times, ["stream", "block"]).select(
        "row", "slot", (F.col("slot") * block + F.col("number") % block).alias("position")
    )


def in_mixed_order(docs: DataFrame, source: str = "source", targets: dict[str, float] | None = None) -> DataFrame:
    """``docs``, columns unchanged, sorted so that any stretch holds the sources in their target weights."""
    return mix_sources(docs, source, targets).orderBy("position").select("row.*")
