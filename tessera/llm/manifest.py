"""Merkle manifest of a dataset: one root digest that vouches for every row, and the proof of each row.

Rows are leaves, in order within their group.  Every eight neighbours have one
parent, until each group has a single digest; the groups' digests have parents
in the same way, up to the root.  A row with its siblings on the way up is
enough to recompute the root, so a changed row shows without the others.

Nodes are kept in aligned blocks of 512.  A block holds each of its levels as
one string of hexadecimal digests: parents are hashes of its fixed-width
substrings, and a node's siblings are the substrings before and after it.  The
roots of all blocks are the nodes of the next round, which has a 512th of the
rows.  No task holds more than a block of a group, however large that is.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tessera.session import checkpointed

FAN = 8
LEVELS = 3  # that a block spans
BLOCK = FAN**LEVELS
DIGEST = 64  # hexadecimal digits
PARTITION_BITS = 33  # monotonically_increasing_id counts rows in the bits below


def row_digest(*fields: Column) -> Column:
    """SHA-256 of a row's fields, each with its size in bytes, so that no two different rows read alike."""
    texts = [field.cast("string") for field in fields]
    sized = [F.concat(F.octet_length(text).cast("string"), F.lit(":"), text) for text in texts]
    return F.sha2(F.concat(*[F.coalesce(text, F.lit("-")) for text in sized]), 256)


def _placed(nodes: DataFrame) -> DataFrame:
    """``nodes`` with their ``place`` in their group, from 0, and the group's ``size``.

    Ranges of the order are numbered apart and shifted by the sizes of those
    before them.  Equal rows are told apart by where they were read, so any
    number of them is spread over tasks.
    """
    order = ["group", "key", "digest", "read"]
    ranged = checkpointed(
        nodes.withColumn("read", F.monotonically_increasing_id()).repartitionByRange(*order)
        .sortWithinPartitions(*order).drop("read").withColumn("at", F.monotonically_increasing_id())
    )
    part = F.shiftright("at", PARTITION_BITS)
    of_group = Window.partitionBy("of")
    ranges = ranged.groupBy(F.col("group").alias("of"), part.alias("part")).agg(
        F.min("at").alias("first"), F.count(F.lit(1)).alias("n")
    ).select(
        "of", "part", F.sum("n").over(of_group).alias("size"),
        (F.sum("n").over(of_group.orderBy("part")) - F.col("n") - F.col("first")).alias("shift"),
    )
    return ranged.join(ranges, F.col("group").eqNullSafe(F.col("of")) & (part == F.col("part"))).select(
        "group", "size", (F.col("at") + F.col("shift")).alias("place"), "digest", "row"
    )


def _parents(level: Column) -> Column:
    """The next level: hashes of the substrings that hold eight digests.  As bytes, which are cut in constant time."""
    runs = F.sequence(F.lit(0), F.floor((F.octet_length(level) - 1) / (FAN * DIGEST)).cast("int"))
    hashed = F.transform(runs, lambda i: F.sha2(F.substring(level, i * FAN * DIGEST + 1, F.lit(FAN * DIGEST)), 256))
    return F.array_join(hashed, "").cast("binary")


def _blocks(nodes: DataFrame) -> DataFrame:
    """Blocks of a group's nodes with their levels (``l0`` to ``l3``, null above a group's own digest) and ``top``."""
    item = F.struct(F.col("place"), F.col("digest"), F.col("row"))
    blocks = nodes.groupBy("group", F.floor(F.col("place") / BLOCK).alias("block")).agg(
        F.max("size").alias("size"), F.array_sort(F.collect_list(item)).alias("items")
    ).withColumn("l0", F.array_join("items.digest", "").cast("binary"))
    for i in range(LEVELS):
        blocks = blocks.withColumn(f"l{i + 1}", F.when(F.col("size") > FAN**i, _parents(F.col(f"l{i}"))))
    top = F.coalesce(*[F.col(f"l{i}") for i in range(LEVELS, -1, -1)]).cast("string")
    return blocks.withColumn("top", top).withColumn("items", F.transform("items", lambda x: x.dropFields("digest")))


def _rounds(nodes: DataFrame) -> list[DataFrame]:
    """Blocks of the nodes, of those blocks' roots and so on; the last has one block for each group."""
    rounds = [checkpointed(_blocks(nodes))]
    while (rounds[-1].agg(F.max("size")).first()[0] or 0) > BLOCK:
        below = rounds[-1].select(
            "group", F.ceil(F.col("size") / BLOCK).alias("size"), F.col("block").alias("place"),
            F.col("top").alias("digest"), F.struct(F.col("block")).alias("row"),
        )
        rounds.append(checkpointed(_blocks(below)))
    return rounds


def _siblings(place: Column) -> Column:
    """The other nodes of a node's run, before and after it, at each level of its block."""
    segments = []
    for i in range(LEVELS):
        node = F.shiftright((place % BLOCK).cast("int"), i * (FAN.bit_length() - 1))
        own = node % FAN
        before = F.substring(F.col(f"l{i}"), (node - own) * DIGEST + 1, own * DIGEST)
        after = F.substring(F.col(f"l{i}"), (node + 1) * DIGEST + 1, (FAN - 1 - own) * DIGEST)
        both = F.struct(before.cast("string").alias("before"), after.cast("string").alias("after"))
        segments.append(F.when(F.col(f"l{i + 1}").isNotNull(), both))
    return F.array_compact(F.array(*segments))


def _descend(rounds: list[DataFrame], tops: DataFrame) -> DataFrame:
    """Each row of the first round with the path up; ``tops`` has the columns to hand down for each group (``of``)."""
    handed = [c for c in tops.columns if c not in ("of", "path")]
    above = tops.withColumn("at", F.lit(0).cast("long"))
    for blocks in reversed(rounds):
        met = blocks.join(above, F.col("group").eqNullSafe(F.col("of")) & (F.col("block") == F.col("at")))
        items = F.transform("items", lambda x: F.struct(x["row"].alias("row"), _siblings(x["place"]).alias("own")))
        rows = met.select("of", *handed, "path", F.inline(items)).withColumn("path", F.concat("own", "path")).drop("own")
        above = rows if blocks is rounds[0] else rows.withColumn("at", F.col("row.block")).drop("row")
    return above


def merkle_manifest(rows: DataFrame, digest: str, key: str, group: str) -> DataFrame:
    """Every row as a struct ``row``, with ``subroot``, ``root`` and ``path``.

    ``digest`` names a column of hexadecimal SHA-256 digests.  Leaves are
    ordered by ``key``, nulls first and equal keys by their digests; groups
    by name, null first.  ``path`` lists the siblings ``before`` and
    ``after`` the row's node at each level, from the leaf to the root.  A
    repeated row is a leaf each time; an empty table has no root.
    """
    leaves = rows.select(
        F.col(group).alias("group"), F.col(key).alias("key"), F.col(digest).alias("digest"),
        F.struct(*[F.col(c) for c in rows.columns]).alias("row"),
    )
    below = _rounds(_placed(leaves))
    subroots = below[-1].select(
        F.lit(0).alias("group"), F.col("group").alias("key"), F.col("top").alias("digest"),
        F.struct(F.col("group"), F.col("top")).alias("row"),
    )
    above = _rounds(_placed(subroots))
    root = above[-1].select(F.col("group").alias("of"), F.col("top").alias("root"),
                            F.array().cast("array<struct<before: string, after: string>>").alias("path"))
    groups = _descend(above, root).select(
        F.col("row.group").alias("of"), F.col("row.top").alias("subroot"), "root", "path"
    )
    return _descend(below, groups).select("row", "subroot", "root", "path")


def folded(digest: Column, path: Column) -> Column:
    """The root that a leaf's digest leads to with the siblings on its path."""
    return F.aggregate(path, digest, lambda node, s: F.sha2(F.concat(s.before, node, s.after), 256))


def proof_digest(path: Column) -> Column:
    """SHA-256 of all siblings on a path, from the leaf upwards."""
    return F.sha2(F.array_join(F.transform(path, lambda s: F.concat(s.before, s.after)), ""), 256)
