"""Hashed features of texts and bounded training samples for text classifiers.

A text's features are the distinct buckets of its words, of each word's first
four and last three bytes, and of binned statistics of its structure.
"""

from __future__ import annotations

import re
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.llm.text import coded_words, hashes, slices, word_edges

BUCKET_BITS = 18
BUCKETS = 1 << BUCKET_BITS
SAMPLE_ROWS = 12_000
BATCH_ROWS = 500
LEAST_DOCUMENTS = 5  # features of fewer sample documents are noise and get no weight


class Sparse(NamedTuple):
    """Distinct feature buckets of ``rows`` texts: bucket ``column[i]`` is in text ``row[i]``."""

    rows: int
    row: np.ndarray
    column: np.ndarray


def _buckets(codes: np.ndarray) -> np.ndarray:
    return (codes & np.uint64(BUCKETS - 1)).astype(np.int64)


_BYTES = np.arange(256)
_LETTERS = (_BYTES | 32 >= ord("a")) & (_BYTES | 32 <= ord("z"))
_DIGITS = (_BYTES >= ord("0")) & (_BYTES <= ord("9"))
_KINDS = {
    "marks": (_BYTES > 32) & (_BYTES < 127) & ~_LETTERS & ~_DIGITS,
    "digits": _DIGITS,
    "capitals": _LETTERS & (_BYTES < ord("a")),
}


def structure(texts: pa.Array) -> dict[str, np.ndarray]:
    """Statistics of each text's shape: size, marks, digits, capitals and repeated lines."""
    texts = pa.concat_arrays([pc.fill_null(texts, "")])
    size = np.asarray(pc.binary_length(texts), dtype=np.int64)
    lines = pc.split_pattern(texts, "\n")
    of_line = np.repeat(np.arange(len(texts)), np.asarray(lines.value_lengths()))
    codes = np.asarray(lines.flatten().dictionary_encode().indices, dtype=np.int64)
    many = codes.max(initial=0) + 1
    different = np.bincount(np.unique(of_line * many + codes) // many, minlength=len(texts))
    stats = {"size": np.log2(size + 1.0), "lines": 8 * different / np.maximum(np.asarray(lines.value_lengths()), 1)}
    memory = np.frombuffer(texts.buffers()[2] or b"", np.uint8)
    ends = np.frombuffer(texts.buffers()[1], np.int32)[texts.offset : texts.offset + len(texts) + 1]
    memory, full = memory[ends[0] : ends[-1]], size > 0
    for name, kind in _KINDS.items():
        count = np.zeros(len(texts))
        if full.any():
            count[full] = np.add.reduceat(kind[memory], (ends[:-1] - ends[0])[full], dtype=np.int64)
        stats[name] = 30 * np.sqrt(count / np.maximum(size, 1))
    return stats


_MARKS_AROUND = re.compile(r"(\W*)(.*?)(\W*)", re.DOTALL)


def swapped_word(word: str, swaps: dict[str, str]) -> str:
    """The word that stands for this one, with the punctuation around it kept."""
    before, core, after = _MARKS_AROUND.fullmatch(word).groups()
    return before + swaps.get(core, core) + after


def text_features(texts: pa.Array, swaps: dict[str, str] | None = None,
                  declared: pa.Array | None = None) -> Sparse:
    """Features of each text; ``swaps`` replaces words first, ``declared`` is a stated size.

    Null and blank texts only have structure features.
    """
    words = coded_words(texts)
    vocabulary = words.vocabulary
    if swaps:
        vocabulary = pa.array([swapped_word(w, swaps) for w in vocabulary.to_pylist()], pa.string())
    kinds = [hashes(vocabulary), *word_edges(vocabulary, 4, 3)]
    pairs = [(words.doc << BUCKET_BITS) + _buckets(kind)[words.code] for kind in kinds]
    shape = structure(texts)
    words_per_text = np.bincount(words.doc, minlength=len(texts))
    shape["length"] = 3 * np.log2(1 + np.exp2(shape["size"]) / (words_per_text + 1))
    if declared is not None:
        stated = np.asarray(pc.fill_null(declared.cast(pa.float64()), -1))
        shape["stated"] = np.where(stated < 0, -1, 2 * np.log2(np.maximum(stated, 0) + 1))
    for name, values in shape.items():
        bins = values.astype(np.int64)
        levels, place = np.unique(bins, return_inverse=True)
        names = pa.array([f"{name} {level}" for level in levels], pa.string())
        pairs.append((np.arange(len(texts)) << BUCKET_BITS) + _buckets(hashes(names))[place])
    ordered = np.sort(np.concatenate(pairs))
    distinct = ordered[np.diff(ordered, prepend=-1) > 0]
    return Sparse(len(texts), distinct >> BUCKET_BITS, distinct & (BUCKETS - 1))


def as_lists(found: Sparse) -> pa.Array:
    ends = np.concatenate([[0], np.cumsum(np.bincount(found.row, minlength=found.rows))])
    return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(found.column, pa.int32()))


def from_lists(lists: pa.ChunkedArray) -> Sparse:
    return Sparse(len(lists), np.repeat(np.arange(len(lists), dtype=np.int32), np.asarray(pc.list_value_length(lists))),
                  np.asarray(pc.list_flatten(lists), dtype=np.int32))


def training_sample(docs: DataFrame, labels: DataFrame, label: str, key: str, rows: int) -> DataFrame:
    """The labelled documents, or ``rows`` of them chosen by the hash of their key.

    Rows whose key or label is null, or whose label is neither 0 nor 1, teach
    nothing.  The labels are cut to ``rows`` before they meet the texts, and
    of documents that share a key only one is taken, before any is moved.
    """
    chosen = (
        labels.where(F.col(label).isin(0, 1) & F.col(key).isNotNull())
        .groupBy(F.col(key).alias("__key")).agg(F.max(label).alias("__label"))
        .orderBy(F.xxhash64("__key"), "__key").limit(rows)
    )
    labelled = docs.join(F.broadcast(chosen), docs[key] == F.col("__key"))
    one = F.min_by(F.struct(*[docs[c] for c in docs.columns]), F.xxhash64(*[docs[c] for c in docs.columns]))
    return labelled.groupBy("__key", "__label").agg(one.alias("__row")).select("__row.*", "__key", "__label")


def frequent(count: np.ndarray, least: int = LEAST_DOCUMENTS) -> tuple[np.ndarray, np.ndarray]:
    """Buckets counted at least ``least`` times, and each bucket's place among them or -1."""
    bucket = np.flatnonzero(count >= least)
    place = np.full(BUCKETS, -1, dtype=np.int32)
    place[bucket] = np.arange(len(bucket))
    return bucket, place


def renumbered(x: Sparse, place: np.ndarray) -> Sparse:
    column = place[x.column]
    return Sparse(x.rows, x.row[column >= 0], column[column >= 0])


def batches(x: Sparse, count: int) -> list[Sparse]:
    """``count`` parts of the rows: row i is row ``i // count`` of part ``i % count``."""
    part = (x.row % count).astype(np.int16)
    order = np.argsort(part, kind="stable")
    ends = np.cumsum(np.bincount(part, minlength=count))
    return [
        Sparse(len(range(i, x.rows, count)), x.row[own] // count, x.column[own])
        for i, own in enumerate(np.split(order, ends[:-1]))
    ]


class Adam:
    """Adam steps for a list of arrays, in place."""

    def __init__(self, weights: list[np.ndarray], rate: float):
        self.weights, self.rate, self.step = weights, rate, 0
        self.mean = [np.zeros_like(w) for w in weights]
        self.square = [np.zeros_like(w) for w in weights]

    def descend(self, gradients: list[np.ndarray]) -> None:
        self.step += 1
        for w, g, m, s in zip(self.weights, gradients, self.mean, self.square):
            m += 0.1 * (g - m)
            s += 0.001 * (g * g - s)
            w -= self.rate * (m / (1 - 0.9**self.step)) / (np.sqrt(s / (1 - 0.999**self.step)) + 1e-8)


def sigmoid(z: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(z, -35, 35)))


def scored(texts: pa.Array, work) -> pa.Array:
    """``work(slice, start)`` of each slice of the texts, as one array of doubles."""
    out, start = [np.zeros(0)], 0
    for part in slices(texts):
        out.append(work(part, start))
        start += len(part)
    return pa.array(np.concatenate(out), pa.float64())
