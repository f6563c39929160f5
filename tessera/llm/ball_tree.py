"""Exact top-k by inner product: branch and bound over a ball tree per shard.

No vector in a ball of centre c and radius r has a larger inner product with
a query q than ``q.c + |q| r``.  A search enters the child with the larger
bound first and leaves out every ball whose bound is below the query's
current k-th score.  One shard is searched first for all queries; its k-th
scores are handed to the search of all others, which so start with a bound.

Queries and candidates are both cut into blocks of bounded size, and a task
holds one of each.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tessera.session import checkpointed

SHARD_ROWS = 16_384
LEAF_ROWS = 256
EXACT = 1 << 53  # whole numbers up to here are exact as doubles
NONE = np.iinfo(np.int64).min
HITS = "query_id long, code long, vec_id long, score long"


class Ball(NamedTuple):
    centre: np.ndarray
    radius: float
    rows: np.ndarray
    children: tuple[Ball, Ball] | None


def build_tree(points: np.ndarray, rows: np.ndarray | None = None) -> Ball:
    """Balls that halve their points along the axis between two far ones."""
    rows = np.arange(len(points)) if rows is None else rows
    own = points[rows]
    centre = own.mean(axis=0)
    apart = np.linalg.norm(own - centre, axis=1)
    radius = float(apart.max())
    if len(rows) <= LEAF_ROWS or radius == 0:
        return Ball(centre, radius, rows, None)
    one = own[apart.argmax()]
    other = own[np.linalg.norm(own - one, axis=1).argmax()]
    order = np.argsort(own @ (other - one), kind="stable")
    half = len(rows) // 2
    return Ball(centre, radius, rows, (build_tree(points, rows[order[:half]]), build_tree(points, rows[order[half:]])))


class Search:
    """The ``k`` best candidates of many queries in one shard; ties go to the smaller id.

    ``kth`` holds a score for each query that its k-th best is known to reach.
    """

    def __init__(self, points: np.ndarray, ids: np.ndarray, queries: np.ndarray, own: np.ndarray, kth: np.ndarray, k: int):
        largest = max(int(np.abs(x).max(initial=0)) for x in (points, queries))
        kind = np.float64 if largest**2 * points.shape[1] < EXACT else np.int64
        self.points, self.ids, self.queries, self.own = points.astype(kind), ids, queries.astype(kind), own
        self.norms = np.linalg.norm(self.queries.astype(float), axis=1)
        self.kth = kth.copy()
        self.scores = np.full((len(queries), k), NONE)
        self.found = np.full((len(queries), k), np.iinfo(np.int64).max)
        everyone = np.arange(len(queries))
        root = build_tree(self.points.astype(float))
        self.visit(root, everyone, self.bound(root, everyone))

    def bound(self, ball: Ball, who: np.ndarray) -> np.ndarray:
        at_centre = self.queries[who].astype(float) @ ball.centre
        reach = self.norms[who] * ball.radius
        rounding = 1e-9 * (1 + self.norms[who] * (np.linalg.norm(ball.centre) + ball.radius))
        return at_centre + reach + rounding

    def visit(self, ball: Ball, who: np.ndarray, bound: np.ndarray) -> None:
        who = who[bound >= self.kth[who]]
        if not len(who):
            return
        if ball.children is None:
            self.scan(ball.rows, who)
            return
        left, right = ((child, self.bound(child, who)) for child in ball.children)
        left_first = left[1] >= right[1]
        for some, order in ((left_first, (left, right)), (~left_first, (right, left))):
            if some.any():
                for child, high in order:
                    self.visit(child, who[some], high[some])

    def scan(self, rows: np.ndarray, who: np.ndarray) -> None:
        score = (self.queries[who] @ self.points[rows].T).astype(np.int64)
        score[self.own[who][:, None] == self.ids[rows]] = NONE
        better = (score >= self.kth[who][:, None]).any(axis=1)
        who, score = who[better], score[better]
        scores = np.concatenate([self.scores[who], score], axis=1)
        found = np.concatenate([self.found[who], np.broadcast_to(self.ids[rows], score.shape)], axis=1)
        best = np.lexsort((found, ~scores), axis=1)[:, : self.scores.shape[1]]
        self.scores[who] = np.take_along_axis(scores, best, axis=1)
        self.found[who] = np.take_along_axis(found, best, axis=1)
        self.kth[who] = np.maximum(self.kth[who], self.scores[who, -1])


def _matrix(table: pa.Table) -> np.ndarray:
    return np.asarray(pc.list_flatten(table["vector"]), dtype=np.int64).reshape(len(table), -1)


def _search_block(candidates: pa.Table, queries: pa.Table, k: int) -> pa.Table:
    names = [field.split()[0] for field in HITS.split(", ")]
    if not len(candidates) or not len(queries):
        return pa.table([pa.array([], pa.int64())] * 4, names)
    own, code = (np.asarray(queries[c], dtype=np.int64) for c in ("id", "code"))
    ids = np.asarray(candidates["id"], dtype=np.int64)
    search = Search(_matrix(candidates), ids, _matrix(queries), own, np.asarray(queries["kth"], dtype=np.int64), k)
    row, place = np.nonzero(search.scores != NONE)
    return pa.table([own[row], code[row], search.found[row, place], search.scores[row, place]], names)


def _best(hits: DataFrame, k: int) -> DataFrame:
    order = Window.partitionBy("query_id", "code").orderBy(F.desc("score"), "vec_id")
    return hits.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def top_inner_products(vectors: DataFrame, is_query: Column, k: int, key: str = "vec_id", vector: str = "vector") -> DataFrame:
    """The ``k`` rows with the largest inner product for each query row, exactly.

    ``vector`` is an array of whole numbers whose inner products fit a long.
    Returns ``query_id``, ``rank`` from 1, ``vec_id`` and ``score``; ties go to
    the smaller id, and a query with fewer candidates gets all of them.  Rows
    with the query's own key are no candidates; other repeated rows are one each
    time, while a repeated query has one result.  Rows whose key, vector or a
    component is null take no part, nor do empty vectors; vectors are
    compared with those of their own length.
    """
    rows = checkpointed(
        vectors.where(F.col(key).isNotNull() & (F.size(vector) > 0) & F.forall(vector, lambda x: x.isNotNull()))
        .select(F.col(key).cast("long").alias("id"), F.col(vector).cast("array<long>").alias("vector"),
                F.size(vector).alias("width"), is_query.alias("asks"))
    )
    sizes = rows.groupBy("width").agg(
        F.ceil(F.count(F.lit(1)) / SHARD_ROWS).alias("shards"), F.ceil(F.count_if("asks") / SHARD_ROWS).alias("blocks")
    ).where("blocks > 0")
    placed = rows.join(sizes, "width")
    shard = F.pmod(F.xxhash64("id", "vector"), F.col("shards"))
    candidates = placed.select("id", "vector", "width", shard.alias("shard"),
                               F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("block"))
    code = F.xxhash64("vector")
    # A repeated query row is asked once.  New names for the same columns, so that Spark can tell both sides apart.
    queries = placed.where("asks").dropDuplicates(["id", "vector"]).select(
        *[F.col(c).alias(c) for c in ("id", "vector", "width", "shards")], code.alias("code"),
        F.pmod(F.xxhash64("id", code), F.col("blocks")).alias("block"),
    )

    def search(some: DataFrame, asked: DataFrame) -> DataFrame:
        keys = ["width", "shard", "block"]
        return some.groupBy(*keys).cogroup(asked.groupBy(*keys)).applyInArrow(lambda c, q: _search_block(c, q, k), HITS)

    first = checkpointed(search(
        candidates.where("shard = 0"),
        queries.withColumns({"shard": F.lit(0).cast("long"), "kth": F.lit(int(NONE) + 1)}),
    ))
    reached = first.groupBy(F.col("query_id").alias("id"), "code").agg(
        F.when(F.count(F.lit(1)) >= k, F.min("score")).alias("kth")
    )
    informed = queries.join(reached, ["id", "code"], "left").withColumns({
        "kth": F.coalesce("kth", F.lit(int(NONE) + 1)), "shard": F.explode(F.sequence(F.lit(0), F.col("shards") - 1)),
    })
    rest = search(candidates.where("shard > 0"), informed.where("shard > 0"))
    return _best(first.union(rest), k).select("query_id", "rank", "vec_id", "score")
