"""Pack documents into fixed-length sequences by conflict-constrained best fit.

Open bins are kept in the order of the room they have left, and each carries
a bitmap of the sources and one of the duplicate clusters in it.  A document
goes to the tightest bin that it fits and that has neither its source nor its
cluster; the search starts at the tightest bin and goes on to the next until
one is compatible, or opens a new one.  Documents come longest first.

The corpus is dealt by hash into shards of a few thousand documents that are
packed apart: bins of different shards never share anything, so a source or
cluster that holds much of the corpus is spread over all of them.  A corpus
stored in an order worth keeping, such as a source mixture, is cut into
consecutive stretches instead, and bins are numbered along them.
"""

from __future__ import annotations

from bisect import bisect_left, insort

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

CAPACITY = 2048
SHARD_ROWS = 4096
WORD = r"[^\x20\x09-\x0D]+"
BIN_BITS = 40
PLACES = "key {key}, source string, piece long, start long, length long, bin_id long, offset long"


def word_length(text: Column) -> Column:
    """Words of a text and one end mark; 1 for null and blank texts."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)) + 1


def copy_cluster(text: Column) -> Column:
    """Equal for texts that only differ in white space and case; null for null."""
    return F.when(text.isNotNull(), F.xxhash64(F.lower(F.trim(F.regexp_replace(text, r"[\x20\x09-\x0D]+", " ")))))


def _bits(values: pd.Series) -> list[int]:
    """A bit for each value that occurs twice or more; nothing for nulls and single values."""
    codes, _ = pd.factorize(values.where(values.duplicated(keep=False)))
    return [0 if code < 0 else 1 << int(code) for code in codes]


def best_fit(lengths: list[int], sources: list[int], clusters: list[int], capacity: int) -> tuple[list[int], list[int]]:
    """Bin and offset of each item, none longer than ``capacity``; conflicts are given as bits."""
    room: list[tuple[int, int]] = []  # (room left, bin), ascending
    held: list[tuple[int, int]] = []  # sources and clusters of each bin
    bins, offsets = [0] * len(lengths), [0] * len(lengths)
    for i in sorted(range(len(lengths)), key=lambda i: -lengths[i]):
        need, source, cluster = lengths[i], sources[i], clusters[i]
        at = bisect_left(room, (need, -1))
        while at < len(room) and (held[room[at][1]][0] & source or held[room[at][1]][1] & cluster):
            at += 1
        if at < len(room):
            left, chosen = room.pop(at)
        else:
            left, chosen = capacity, len(held)
            held.append((0, 0))
        bins[i], offsets[i] = chosen, capacity - left
        held[chosen] = (held[chosen][0] | source, held[chosen][1] | cluster)
        if left > need:
            insort(room, (left - need, chosen))
    return bins, offsets


def _pack_shard(shard: pd.DataFrame, capacity: int, shuffled: bool) -> pd.DataFrame:
    shard = shard.reset_index(drop=True)
    pieces = (-(-shard["length"] // capacity)).to_numpy()
    item = np.repeat(np.arange(len(shard)), pieces)
    piece = np.arange(len(item)) - np.repeat(np.cumsum(pieces) - pieces, pieces)
    start = piece * capacity
    length = np.minimum(shard["length"].to_numpy()[item] - start, capacity)
    sources, clusters = _bits(shard["source"]), _bits(shard["cluster"])
    bins, offsets = best_fit(length.tolist(), [sources[i] for i in item], [clusters[i] for i in item], capacity)
    if shuffled:  # bins are opened for long documents first, and some sources have longer ones than others
        bins = np.random.default_rng(int(shard["shard"][0])).permutation(max(bins) + 1)[bins]
    return pd.DataFrame({
        "key": shard["key"].iloc[item].array, "source": shard["source"].iloc[item].array, "piece": piece,
        "start": start, "length": length, "bin_id": (int(shard["shard"][0]) << BIN_BITS) + np.array(bins, dtype=np.int64),
        "offset": offsets,
    })


def _stretches(docs: DataFrame) -> tuple[DataFrame, Column]:
    """``docs`` with the number of rows in the files before each row's, and the row's stretch in stored order."""
    name = F.col("_metadata.file_name")
    sizes = {r["file"]: r["n"] for r in docs.groupBy(name.alias("file")).agg(F.count(F.lit(1)).alias("n")).collect()}
    names = sorted(sizes, key=lambda file: (len(file), file))  # part numbers have five digits or more
    ends = np.cumsum([0, *(sizes[file] for file in names)])
    before = pa.table({"__file": pa.array(names, pa.string()), "__before": pa.array(ends[:-1], pa.int64())})
    placed = docs.select("*", name.alias("__file"), F.col("_metadata.row_index").alias("__row")).join(
        F.broadcast(docs.sparkSession.createDataFrame(before)), "__file"
    )
    total = max(1, int(ends[-1]))
    return placed, F.call_function("div", (F.col("__before") + F.col("__row")) * -(-total // SHARD_ROWS), F.lit(total))


def pack_documents(
    docs: DataFrame, key: str = "doc_id", text: str = "text", source: str = "source",
    length: Column | None = None, cluster: Column | None = None, capacity: int = CAPACITY,
    stored_order: bool = False,
) -> DataFrame:
    """One row for each document, or piece of one longer than ``capacity``, with its place.

    Returns the key, ``source``, ``piece`` (from 0), ``start`` and ``length``
    of the piece in the document, ``bin_id`` and ``offset`` in the bin.  No bin
    holds more than ``capacity``, two documents of a source or two of a
    duplicate cluster.  ``length`` counts words and an end mark unless given,
    so blank texts take one place; ``cluster`` is by default equal for exact
    copies.  Documents without a source or cluster conflict with none in it.
    Repeated rows are packed like others.

    With ``stored_order``, ``docs`` must come straight from Parquet files; bins
    then follow the order of the rows in them, from one stretch of about
    ``SHARD_ROWS`` documents to the next.
    """
    stretch = []
    if stored_order:
        docs, shard = _stretches(docs)
        stretch = [shard.alias("shard")]
    dealt = docs.select(
        F.col(key).alias("key"), F.col(source).cast("string").alias("source"),
        (word_length(F.col(text)) if length is None else length).cast("long").alias("length"),
        (copy_cluster(F.col(text)) if cluster is None else cluster).alias("cluster"), *stretch,
    )
    if not stored_order:
        # Equal rows are counted and numbered, so that any number of them is spread over all shards.
        counted = dealt.groupBy(*dealt.columns).agg(F.count(F.lit(1)).alias("n"))
        numbered = counted.withColumn("copy", F.explode(F.sequence(F.lit(1), F.col("n")))).drop("n")
        shards = F.lit(-(-docs.count() // SHARD_ROWS) or 1)
        dealt = numbered.withColumn("shard", F.pmod(F.xxhash64("key", "length", "cluster", "copy"), shards)).drop("copy")
    places = PLACES.format(key=dealt.schema["key"].dataType.simpleString())
    return (
        dealt.groupBy("shard")
        .applyInPandas(lambda shard: _pack_shard(shard, capacity, stored_order), places)
        .withColumnRenamed("key", key)
    )
