"""Near-copies by SimHash: a byte-position inverted index with count filtering.

A 64-bit fingerprint has eight positional bytes.  Two fingerprints at most
``max_bits`` apart share at least ``8 - max_bits`` of them.  Postings of a
single byte would hold 1/256 of the corpus each, so a posting is keyed by
several positions at once: of the bytes that differ, one half of the eight
positions holds at most ``max_bits // 2``, and every set of the remaining
positions of each half is a key.  No pair within the distance is lost, and
random fingerprints rarely meet.  For pairs that meet, the shared positional
bytes are tallied, pairs below the guaranteed minimum are dropped, and the
rest are verified bit by bit.

Equal fingerprints are one entry of the index, so exact copies cost nothing.
Postings return links that connect what they hold, not all of its pairs.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.llm.graph import connected_components
from tessera.llm.groups import meeting_blocks
from tessera.llm.text import by_slice, split_words
from tessera.session import checkpointed

SHINGLE_WORDS = 3
MAX_BITS = 3
HASH_SEED = 42
BLOCK = 8192
SLICE_ROWS = 1 << 17  # shingles whose bits are unpacked at a time


def _fingerprints(texts: pa.Array, width: int) -> pa.Array:
    rows, words = split_words(texts)
    out = np.zeros(len(texts), dtype=np.int64)
    if not len(words):
        return pa.array(out)
    joined = pc.binary_join(pa.ListArray.from_arrays([0, len(words)], words), " ")[0].as_py().encode()
    ends = np.cumsum(np.asarray(pc.binary_length(words), dtype=np.int64) + 1) - 1
    starts = np.concatenate([[0], ends[:-1] + 1])
    docs, first, count = np.unique(rows, return_index=True, return_counts=True)
    shingles = np.maximum(count - width + 1, 1)
    last = np.cumsum(shingles)
    begin = np.arange(last[-1]) - np.repeat(last - shingles - first, shingles)
    stop = begin + np.repeat(np.minimum(count, width), shingles) - 1
    digest = xxhash.xxh64_intdigest
    spans = zip(starts[begin].tolist(), ends[stop].tolist())
    values = np.fromiter((digest(joined[a:b], HASH_SEED) for a, b in spans), np.uint64, len(begin))
    ones = np.zeros((len(docs), 64), dtype=np.int64)
    owner = np.repeat(np.arange(len(docs)), shingles)
    for at in range(0, len(values), SLICE_ROWS):
        part = slice(at, at + SLICE_ROWS)
        bits = np.unpackbits(values[part].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        own, heads = np.unique(owner[part], return_index=True)
        ones[own] += np.add.reduceat(bits, heads, axis=0, dtype=np.int32)
    packed = np.packbits(ones * 2 > shingles[:, None], axis=1, bitorder="little")
    out[docs] = packed.view(np.int64).ravel()
    return pa.array(out)


def fingerprint(text: Column, width: int = SHINGLE_WORDS) -> Column:
    """64-bit SimHash of the word shingles of each text, as a long.

    A bit is 1 if it is set in over half of the shingles' hashes, repeats
    included.  A text of fewer than ``width`` words is one shingle; a null or
    blank text has fingerprint 0.
    """

    @F.arrow_udf("long")
    def simhash(texts: pa.Array) -> pa.Array:
        return by_slice(texts, lambda part: _fingerprints(part, width), pa.int64())

    return simhash(text)


def _masks(max_bits: int) -> list[int]:
    """Bit masks of the byte positions that key a posting, as signed longs."""
    kept = 4 - max_bits // 2
    sets = [s for half in (range(4), range(4, 8)) for s in combinations(half, kept)]
    masks = [sum(0xFF << 8 * p for p in s) for s in sets]
    return [m - (1 << 64) if m >> 63 else m for m in masks]


def _spanning_links(prints: np.ndarray, max_bits: int) -> list[tuple[int, int]]:
    """One link from the smallest member of each group that links within ``max_bits`` connect to every other.

    Such stars leave the component search few steps to do.
    """
    found, rest = [], np.sort(prints)
    while len(rest) > 1:
        smallest, rest = int(rest[0]), rest[1:]
        queue = [rest.dtype.type(smallest)]
        while queue and len(rest):
            one = queue.pop()
            differ = rest ^ one
            shared = (differ.view(np.uint8).reshape(-1, 8) == 0).sum(axis=1)
            near = (shared >= 8 - max_bits) & (np.bitwise_count(differ.view(np.uint64)) <= max_bits)
            hits, rest = rest[near], rest[~near]
            found += [(smallest, int(h)) for h in hits]
            queue += list(hits)
    return found


def linked_fingerprints(prints: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """Pairs (a, b) of distinct longs in ``fingerprint`` that join every group of near fingerprints, and only those.

    The two ends of a pair may be joined through others of their posting.
    """
    if not 0 <= max_bits < 8:
        raise ValueError("max_bits must be from 0 to 7")
    keys = F.array(*[
        F.struct(F.lit(i).alias("at"), F.col("fingerprint").bitwiseAND(F.lit(m)).alias("bytes"))
        for i, m in enumerate(_masks(max_bits))
    ])

    @F.arrow_udf("array<struct<a: long, b: long>>")
    def within(left: pa.Array, right: pa.Array) -> pa.Array:
        out = []
        for one, two in zip(left, right):
            both = np.concatenate([np.asarray(one.values), np.asarray(two.values)]).astype(np.int64)
            out.append([{"a": a, "b": b} for a, b in _spanning_links(both, max_bits)])
        return pa.array(out, pa.list_(pa.struct([("a", pa.int64()), ("b", pa.int64())])))

    postings = prints.select("fingerprint", F.explode(keys).alias("posting"))
    met = meeting_blocks(postings, "posting", "fingerprint", BLOCK)
    return met.select(F.explode(within("left", "right")).alias("link")).select("link.a", "link.b")


def _grouped(prints: DataFrame, max_bits: int) -> DataFrame:
    """``fingerprint`` and ``root``, equal for fingerprints that links connect."""
    distinct = checkpointed(prints.select("fingerprint").distinct())
    parts = connected_components(linked_fingerprints(distinct, max_bits))
    return distinct.join(parts, distinct.fingerprint == parts.node, "left").select(
        "fingerprint", F.coalesce("component", "fingerprint").alias("root")
    )


def simhash_components(
    docs: DataFrame, key: str = "doc_id", text: str = "text",
    width: int = SHINGLE_WORDS, max_bits: int = MAX_BITS,
) -> DataFrame:
    """Every row's key, ``fingerprint`` (long) and ``component_id``.

    ``component_id`` is the smallest non-null key among all rows that links
    of at most ``max_bits`` differing bits reach, null if all are null.
    Blank and null texts have fingerprint 0 and link like any other.  Rows
    that repeat are all returned; other columns are ignored.
    """
    rows = checkpointed(docs.select(F.col(key).alias("key"), fingerprint(F.col(text), width).alias("fingerprint")))
    roots = _grouped(rows, max_bits)
    smallest = rows.groupBy("fingerprint").agg(F.min("key").alias("key"))
    named = checkpointed(smallest.join(roots, "fingerprint"))
    lowest = named.groupBy("root").agg(F.min("key").alias("component_id"))
    labels = named.join(lowest, "root").select("fingerprint", "component_id")
    return rows.join(labels, "fingerprint").select(F.col("key").alias(key), "fingerprint", "component_id")


def keep_one_per_group(
    docs: DataFrame, key: str = "doc_id", text: str = "text",
    width: int = SHINGLE_WORDS, max_bits: int = MAX_BITS,
) -> DataFrame:
    """``docs`` with one row left of each group of near-copies, columns unchanged.

    The row with the smallest key stays (rows without a key only where no
    other has one), ties going to the smallest hash of the whole row.
    """
    row = F.struct(*[docs[c] for c in docs.columns])
    packed = docs.select(row.alias("row"), F.struct(
        F.col(key).isNull().alias("missing"), F.col(key).alias("key"), F.xxhash64(row).alias("hash"),
    ).alias("id"))
    rows = checkpointed(packed.select("id", fingerprint(F.col(f"row.{text}"), width).alias("fingerprint")))
    first = rows.groupBy("fingerprint").agg(F.min("id").alias("id"))
    stay = (
        first.join(_grouped(rows, max_bits), "fingerprint")
        .groupBy("root").agg(F.min("id").alias("id"))
        .select("id.missing", "id.hash", F.xxhash64("id.key").alias("code"))
    )
    return (
        packed.withColumns({"missing": F.col("id.missing"), "hash": F.col("id.hash"), "code": F.xxhash64("id.key")})
        .join(stay, ["missing", "hash", "code"], "left_semi")
        .dropDuplicates(["missing", "hash", "code"])
        .select("row.*")
    )
