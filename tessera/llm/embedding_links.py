"""Near-duplicate embeddings by collision-counting projections.

For two unit vectors at distance d, the difference of their projections on a
Gaussian direction has standard deviation d, so close pairs fall into each
other's window on most directions and random pairs on few.  Every direction
sorts the vectors; a pair's count is the number of directions on which one
lies in the window centred on the other.  The least count is set so that a
pair exactly at the threshold is missed with a stated probability, and pairs
that reach it are verified by their cosine in double precision.

Vectors are first dealt into cells by the signs of a few projections, in as
many independent tables as the stated recall needs, and counted within cells.
The number of signs follows the number of vectors, so cells keep their size.
A pair that meets in several tables counts in the first.  Equal vectors are
one entry with a multiplicity.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.llm.graph import connected_components
from tessera.llm.groups import meeting_blocks
from tessera.session import checkpointed

THRESHOLD = 0.9
MISSED = 0.001  # of the pairs exactly at the threshold, by the cells and by the counts each
DIRECTIONS = 32
CELL_ROWS = 1024
BLOCK = 2048
CHUNK = 256
SEED = 11


def least_count(directions: int, window: float, missed: float) -> int:
    """Largest count that a pair at the threshold stays below with probability ``missed`` at most.

    ``window`` is in standard deviations of that pair's projected difference.
    """
    p, below = math.erf(window / math.sqrt(2)), 0.0
    for count in range(directions + 1):
        below += math.comb(directions, count) * p**count * (1 - p) ** (directions - count)
        if below > missed:
            return count
    return directions


def sign_tables(rows: int, threshold: float) -> tuple[int, int]:
    """Signs of a cell's key, and tables so that a pair at the threshold shares a cell in one."""
    signs = max(0, math.ceil(math.log2(max(rows, 1) / CELL_ROWS)))
    share = (1 - math.acos(threshold) / math.pi) ** signs
    return signs, 1 if signs == 0 else math.ceil(math.log(MISSED) / math.log(1 - share))


def _directions(width: int, count: int, seed: int) -> np.ndarray:
    return np.random.default_rng([seed, width]).normal(size=(width, count))


def _unit(vectors: pa.Array) -> np.ndarray:
    x = np.asarray(vectors.flatten(), dtype=float).reshape(len(vectors), -1)
    x = x / np.abs(x).max(axis=1, keepdims=True)  # no overflow or underflow in the norm
    return x / np.linalg.norm(x, axis=1, keepdims=True)


def _keys(x: np.ndarray, signs: int, tables: int) -> np.ndarray:
    """Cell of each vector in each table."""
    if not signs:
        return np.zeros((len(x), tables), dtype=np.int64)
    side = (x @ _directions(x.shape[1], signs * tables, SEED) > 0).reshape(len(x), tables, signs)
    return side @ (1 << np.arange(signs, dtype=np.int64))


def _collisions(projected: np.ndarray, others: np.ndarray, window: float) -> np.ndarray:
    """On how many directions each of ``others`` lies in the window centred on each of ``projected``."""
    counts = np.zeros((len(projected), len(others)), dtype=np.uint8)
    rank = np.empty(len(others), dtype=np.uint16)
    for centre, values in zip(projected.T, others.T):
        order = np.argsort(values)
        rank[order] = np.arange(len(values), dtype=np.uint16)
        low, high = (np.searchsorted(values, centre + side, sorter=order) for side in (-window, window))
        # Unsigned: ranks below the window wrap around to large numbers.
        counts += (rank - low.astype(np.uint16)[:, None]) < (high - low).astype(np.uint16)[:, None]
    return counts


def _linked(left: dict, right: dict | None, table: int, threshold: float, least: int) -> tuple[np.ndarray, np.ndarray]:
    """Places of the linked pairs between two blocks, or within one; those of earlier tables left out."""
    within, found = right is None, []
    right = left if within else right
    window = math.sqrt(2 - 2 * threshold)
    for at in range(0, len(left["x"]), CHUNK):
        part = slice(at, at + CHUNK)
        close = _collisions(left["projected"][part], right["projected"], window) >= least
        a, b = np.nonzero(close)
        a += at
        if within:
            a, b = a[a < b], b[a < b]
        new = ~(left["keys"][a, :table] == right["keys"][b, :table]).any(axis=1)
        a, b = a[new], b[new]
        near = np.einsum("ij,ij->i", left["x"][a], right["x"][b]) >= threshold
        found.append((a[near], b[near]))
    return tuple(np.concatenate(ends) for ends in zip(*found)) if found else (np.zeros(0, int), np.zeros(0, int))


def _forest(a: np.ndarray, b: np.ndarray, size: int) -> np.ndarray:
    """Smallest place that links reach from each place."""
    label = np.arange(size)
    while True:
        lowest = np.minimum(label[a], label[b])
        new = label.copy()
        np.minimum.at(new, a, lowest)
        np.minimum.at(new, b, lowest)
        new = new[new]
        if (new == label).all():
            return label
        label = new


def link_embeddings(
    vectors: DataFrame, key: str = "vec_id", vector: str = "embedding", threshold: float = THRESHOLD,
) -> DataFrame:
    """Every row's key, ``n_links`` and ``component_id``.

    Two rows link if the cosine of their vectors is at least ``threshold``
    (above 0); no pair below it does.  ``n_links`` counts the other rows linked to a
    row, ``component_id`` is the smallest key that links reach.  Vectors that
    are null, empty, zero or hold a null or non-finite component link with
    nothing, not even an equal one; vectors of different lengths do not link.
    Rows with equal keys are separate rows.
    """
    x = F.col(vector).cast("array<double>")
    finite = F.forall(x, lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < float("inf")))
    rows = vectors.select(
        F.col(key).alias("key"),
        F.when(finite & F.exists(x, lambda v: v != 0), F.transform(x, lambda v: v + F.lit(0.0))).alias("vector"),
    )
    entries = checkpointed(
        rows.where("vector is not null").groupBy("vector")
        .agg(F.count(F.lit(1)).alias("copies"), F.min("key").alias("lowest"))
        .withColumn("entry", F.monotonically_increasing_id())
    )
    signs, tables = sign_tables(entries.count(), threshold)
    least = least_count(DIRECTIONS, 1.0, MISSED)

    @F.arrow_udf("array<long>")
    def cells(arrays: pa.Array) -> pa.Array:
        out: list[list[int]] = [[]] * len(arrays)
        widths = np.asarray(arrays.value_lengths())
        for width in np.unique(widths):
            own = np.flatnonzero(widths == width)
            for i, keys in zip(own, _keys(_unit(arrays.take(pa.array(own))), signs, tables).tolist()):
                out[i] = keys
        return pa.array(out, pa.list_(pa.int64()))

    @F.arrow_udf("struct<linked: array<struct<entry: long, n: long>>, links: array<struct<a: long, b: long>>>")
    def compare(table: pa.Array, left: pa.Array, right: pa.Array) -> pa.Array:
        def block(members: pa.Array) -> dict:
            x = _unit(members.field("vector"))
            return {
                "x": x, "projected": x @ _directions(x.shape[1], DIRECTIONS, SEED + 1), "keys": _keys(x, signs, tables),
                "entry": np.asarray(members.field("entry")), "copies": np.asarray(members.field("copies")),
            }

        out = []
        for at, one, two in zip(table.to_pylist(), left, right):
            one, two = (block(side.values) if len(side.values) else None for side in (one, two))
            if one is None:
                one, two = two, None
            a, b = _linked(one, two, at, threshold, least)
            entry, copies = one["entry"], one["copies"]
            if two is not None:
                b = b + len(entry)
                entry, copies = np.concatenate([entry, two["entry"]]), np.concatenate([copies, two["copies"]])
            n = np.bincount(a, copies[b], len(entry)) + np.bincount(b, copies[a], len(entry))
            root = _forest(a, b, len(entry))
            hung = np.flatnonzero(root != np.arange(len(entry)))
            out.append({
                "linked": [{"entry": int(entry[i]), "n": int(n[i])} for i in np.flatnonzero(n)],
                "links": [{"a": int(entry[i]), "b": int(entry[root[i]])} for i in hung],
            })
        pair = pa.struct([("a", pa.int64()), ("b", pa.int64())])
        count = pa.struct([("entry", pa.int64()), ("n", pa.int64())])
        return pa.array(out, pa.struct([("linked", pa.list_(count)), ("links", pa.list_(pair))]))

    members = entries.select(
        F.struct("entry", "copies", "vector").alias("member"), F.size("vector").alias("width"),
        F.posexplode(cells("vector")).alias("table", "cell"),
    ).select("member", F.struct("table", "width", "cell").alias("at"))
    met = meeting_blocks(members, "at", "member", BLOCK)
    compared = checkpointed(met.select(compare(F.col("at.table"), "left", "right").alias("out")).select("out.*"))
    counts = compared.select(F.explode("linked").alias("x")).groupBy("x.entry").agg(F.sum("x.n").alias("n"))
    parts = connected_components(compared.select(F.explode("links").alias("x")).select("x.a", "x.b"))
    labelled = checkpointed(
        entries.join(counts, "entry", "left").join(parts.withColumnRenamed("node", "entry"), "entry", "left")
        .withColumn("component", F.coalesce("component", "entry"))
    )
    lowest = labelled.groupBy("component").agg(F.min("lowest").alias("component_id"))
    known = labelled.join(lowest, "component").select(
        "vector", (F.coalesce("n", F.lit(0)) + F.col("copies") - 1).alias("n_links"), "component_id"
    )
    return rows.join(known, "vector", "left").select(
        F.col("key").alias(key), F.coalesce("n_links", F.lit(0)).alias("n_links"),
        F.when(F.col("n_links").isNull(), F.col("key")).otherwise(F.col("component_id")).alias("component_id"),
    )
