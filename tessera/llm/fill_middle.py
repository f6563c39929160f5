"""Rearrange documents so that a model learns to fill in the middle.

A text is cut at the ends of two of its lines and put together again as prefix,
suffix, middle or as suffix, prefix, middle, each part behind its mark.

Lines are never split off.  The UTF-8 bytes of many texts are viewed as 64-bit
words; arithmetic on whole words marks the bytes that end a line, and a count
of marks for each word is summed up.  The end of any line is then found by a
search for its word and by clearing the lower marks within that word.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.llm.text import slices

PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
PLAIN, PREFIX_FIRST, SUFFIX_FIRST = "plain", "psm", "spm"
LINE_END = 0x0A
EACH_BYTE = 0x0101010101010101
LOW = np.uint64(0x7F * EACH_BYTE)
ONE = np.uint64(1)
RESULT = "n long, form string, prefix_chars long, middle_chars long, output string"


class LineEnds:
    """Places of the line ends in a stretch of memory."""

    def __init__(self, memory: np.ndarray):
        padded = np.zeros(-(-len(memory) // 8) * 8 + 8, np.uint8)
        padded[: len(memory)] = memory
        other = padded.view(np.uint64) ^ np.uint64(LINE_END * EACH_BYTE)
        # The high bit of each byte that equals a line end; no carry leaves a byte.
        self.marks = ~(((other & LOW) + LOW) | other | LOW)
        self.before = np.concatenate([[0], np.cumsum(np.bitwise_count(self.marks), dtype=np.int64)])

    def count(self, place: np.ndarray) -> np.ndarray:
        """How many line ends lie before each place."""
        word, inside = place >> 3, (place & 7).astype(np.uint64)
        lower = (ONE << (np.uint64(8) * inside)) - ONE
        return self.before[word] + np.bitwise_count(self.marks[word] & lower)

    def after(self, number: np.ndarray) -> np.ndarray:
        """The place behind each line end, which are numbered from 1."""
        word = np.searchsorted(self.before, number, side="left") - 1
        marks, lower = self.marks[word], number - self.before[word] - 1
        for i in range(int(lower.max(initial=0))):
            marks = np.where(lower > i, marks & (marks - ONE), marks)
        return 8 * word + (np.bitwise_count((marks & (~marks + ONE)) - ONE) >> 3) + 1


def _cut(texts: pa.Array, first: np.ndarray, second: np.ndarray) -> tuple[np.ndarray, pa.Array]:
    """Number of lines of each text, and its three parts, cut behind ``first`` and ``second`` modulo their number + 1."""
    _, ends, memory = texts.buffers()
    bounds = np.frombuffer(ends, np.int32)[texts.offset : texts.offset + len(texts) + 1].astype(np.int64)
    data = np.frombuffer(memory or b"", np.uint8)[bounds[0] : bounds[-1]]
    start, stop = bounds[:-1] - bounds[0], bounds[1:] - bounds[0]
    found = LineEnds(data)
    base = found.count(start)
    ended = found.count(stop) - base
    open_end = stop > start
    open_end[open_end] = data[stop[open_end] - 1] != LINE_END
    lines = ended + open_end
    places = [start]
    for units in np.sort([first % (lines + 1), second % (lines + 1)], axis=0):
        place = np.where(units == 0, start, stop)
        inner = (units > 0) & (units <= ended)
        place[inner] = found.after((base + units)[inner])
        places.append(place)
    offsets = np.append(np.stack(places, axis=1).ravel(), stop[-1:]).astype(np.int32)
    return lines, pa.StringArray.from_buffers(3 * len(texts), pa.py_buffer(offsets), pa.py_buffer(data))


def _rearranged(texts: pa.Array, first: np.ndarray, second: np.ndarray, chosen: np.ndarray, swapped: np.ndarray) -> pa.Array:
    texts = pa.concat_arrays([pc.fill_null(texts, "")])
    lines, parts = _cut(texts, first, second)
    plain = ~chosen | (np.asarray(pc.binary_length(texts)) == 0)
    for mark in (PREFIX, SUFFIX, MIDDLE):
        plain |= np.asarray(pc.match_substring(texts, mark))
    at = 3 * np.arange(len(texts))
    marks = pa.array([PREFIX, SUFFIX])
    prefix, middle = parts.take(pa.array(at)), parts.take(pa.array(at + 1))
    joined = pc.binary_join_element_wise(
        marks.take(pa.array(swapped.astype(int))), parts.take(pa.array(at + 2 * swapped)),
        marks.take(pa.array(1 - swapped)), parts.take(pa.array(at + 2 - 2 * swapped)), MIDDLE, middle, "",
    )
    kinds = pa.array([PREFIX_FIRST, SUFFIX_FIRST, PLAIN]).take(pa.array(np.where(plain, 2, swapped)))
    told = lambda part: pc.if_else(pa.array(plain), pa.scalar(None, pa.int64()), pc.utf8_length(part).cast(pa.int64()))
    return pa.StructArray.from_arrays(
        [pa.array(lines, pa.int64()), kinds, told(prefix), told(middle), pc.if_else(pa.array(plain), texts, joined)],
        [field.split()[0] for field in RESULT.split(", ")],
    )


def _fill(texts: pa.Array, first: pa.Array, second: pa.Array, chosen: pa.Array, swapped: pa.Array) -> pa.Array:
    draws = [np.asarray(x.cast(pa.int64())) for x in (first, second, chosen, swapped)]
    out, start = [], 0
    for part in slices(texts):
        a, b, c, s = (x[start : start + len(part)] for x in draws)
        out.append(_rearranged(part, a, b, c == 1, s))
        start += len(part)
    return pa.concat_arrays(out)


def fill_in_middle(docs: DataFrame, key: str = "doc_id", text: str = "text", to: str = "rearranged", seed: int = 7,
                   rate: int = 100, swap_rate: int = 50) -> DataFrame:
    """``docs`` with a struct column ``to``: ``n`` lines, ``form``, ``prefix_chars``, ``middle_chars``, ``output``.

    ``rate`` of 100 texts are rearranged, ``swap_rate`` of 100 of them with
    the suffix first.  All draws follow from the seed and the row's key, so
    equal keys are cut alike; a null key counts as an empty one.  Empty and
    null texts and those that hold a mark stay plain, with null sizes.  A
    column named like ``to`` is replaced.
    """
    drawn = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col(key).cast("string"), F.lit(""))), 256)
    numbers = [F.conv(F.substring(drawn, 8 * i + 1, 8), 16, 10).cast("long") for i in range(4)]
    chosen, swapped = (numbers[2] % 100 < rate).cast("int"), (numbers[3] % 100 < swap_rate).cast("int")
    fill = F.arrow_udf(_fill, RESULT)
    return docs.withColumn(to, fill(F.col(text), numbers[0], numbers[1], chosen, swapped))


def restored(output: Column, form: Column) -> Column:
    """The text that was rearranged."""
    before, middle = F.substring_index(output, MIDDLE, 1), F.substring_index(output, MIDDLE, -1)

    def parts(first: str, second: str) -> tuple[Column, Column]:
        return F.substring_index(F.substring_index(before, second, 1), first, -1), F.substring_index(before, second, -1)

    prefix, suffix = parts(PREFIX, SUFFIX)
    swapped_suffix, swapped_prefix = parts(SUFFIX, PREFIX)
    return (
        F.when(form == PLAIN, output).when(form == PREFIX_FIRST, F.concat(prefix, middle, suffix))
        .otherwise(F.concat(swapped_prefix, middle, swapped_suffix))
    )
