"""Words of whole texts as arrays, for operators that run on Arrow batches.

A word is a run of characters other than ASCII white space, with A-Z
lower-cased.  Texts are handled in slices of a few megabytes, so memory does
not follow the size of a batch; a single text is never cut.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

SLICE_BYTES = 2 << 20
LONG_WORD = 64  # bytes
MIX = np.uint64(0x9E3779B97F4A7C15)  # odd multiplier that spreads bits


class Words(NamedTuple):
    """Words in text order: ``doc`` is the row of each, ``code`` its place in ``vocabulary``."""

    doc: np.ndarray
    code: np.ndarray
    vocabulary: pa.Array


def slices(texts: pa.Array, most: int = SLICE_BYTES) -> Iterator[pa.Array]:
    """Consecutive slices of about ``most`` bytes, each of at least one row."""
    ends = np.cumsum(np.asarray(pc.fill_null(pc.binary_length(texts), 0), dtype=np.int64) + 1)
    start = 0
    while start < len(texts):
        base = ends[start - 1] if start else 0
        stop = max(start + 1, int(np.searchsorted(ends, base + most, side="right")))
        yield texts.slice(start, stop - start)
        start = stop


def by_slice(texts: pa.Array, work: Callable[[pa.Array], pa.Array], kind: pa.DataType) -> pa.Array:
    """``work`` applied to each slice of ``texts``, put together again."""
    return pa.concat_arrays([pa.array([], kind), *(work(part) for part in slices(texts))])


def split_words(texts: pa.Array) -> tuple[np.ndarray, pa.Array]:
    """Row and lower-cased word of every word; null texts have none."""
    parts = pc.ascii_split_whitespace(pc.ascii_lower(pc.fill_null(texts, "")))
    rows = np.repeat(np.arange(len(texts)), np.asarray(parts.value_lengths()))
    words = parts.flatten()
    full = pc.greater(pc.binary_length(words), 0)
    return rows[np.asarray(full)], words.filter(full)


def coded_words(texts: pa.Array) -> Words:
    rows, words = split_words(texts)
    coded = words.dictionary_encode()
    return Words(rows, np.asarray(coded.indices, dtype=np.int64), coded.dictionary)


def string_bytes(strings: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Eight bytes from every place of the strings' memory as one number, and each string's start and length."""
    if not len(strings):
        return np.zeros(1, np.uint64), np.zeros(0, np.int64), np.zeros(0, np.int64)
    _, ends, memory = strings.buffers()
    ends = np.frombuffer(ends, np.int32)[strings.offset : strings.offset + len(strings) + 1].astype(np.int64)
    low = ends[0]
    padded = np.zeros(ends[-1] - low + 8, dtype=np.uint8)
    if ends[-1] > low:
        padded[:-8] = np.frombuffer(memory, np.uint8)[low : ends[-1]]
    eights = np.ndarray((len(padded) - 7,), np.uint64, padded, strides=(1,))
    return eights, ends[:-1] - low, np.diff(ends)


_FIRST_BYTES = np.array([(1 << 8 * n) - 1 for n in range(9)], dtype=np.uint64)


def mixed(values: np.ndarray) -> np.ndarray:
    values = (values ^ (values >> np.uint64(32))) * MIX
    return values ^ (values >> np.uint64(29))


def hashes(strings: pa.Array) -> np.ndarray:
    """64-bit hash of each string, for all strings at once in steps of eight bytes."""
    eights, start, length = string_bytes(strings)
    out = mixed(length.astype(np.uint64) + MIX)
    long = length > LONG_WORD
    if long.any():
        out[long] = [xxhash.xxh64_intdigest(w) for w in strings.filter(pa.array(long)).to_pylist()]
    left = np.flatnonzero(~long & (length > 0))
    at = 0
    while len(left):
        part = eights[start[left] + at] & _FIRST_BYTES[np.minimum(length[left] - at, 8)]
        out[left] = mixed(out[left] * MIX + part)
        at += 8
        left = left[length[left] > at]
    return out


def word_edges(strings: pa.Array, first: int, last: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the ``first`` and of the ``last`` bytes (8 at most) of each string."""
    eights, start, length = string_bytes(strings)
    heads = eights[start] & _FIRST_BYTES[np.minimum(length, first)]
    tails = eights[start + np.maximum(length - last, 0)] & _FIRST_BYTES[np.minimum(length, last)]
    return mixed(heads + np.uint64(first)), mixed(tails * MIX + np.uint64(last))
