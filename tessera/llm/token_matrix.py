"""Token ids of whole texts, packed into fixed-width matrices.

Documents become token ids, those longer than a row are cut into pieces that
lose nothing, and pieces are packed by best-fit decreasing: longest first,
each into the open row with the least room that still holds it.  A segment
tree over the possible amounts of room finds that row in a few steps.

A batch of texts is packed where it is read, so nothing is shuffled, and each
matrix is complete in itself.
"""

from __future__ import annotations

import base64
import os
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.llm.text import slices

WIDTH = 2048
MATRIX_ROWS = 64
PACK_BYTES = 6 << 20
VOCABULARY = "byte_bpe_50k.tiktoken"
# The split pattern that belongs to the vocabulary.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
# A space amid other white space is not where a token starts.
BLANK = r"[\s\v\x{1C}-\x{1F}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]"
INSIDE = f"{BLANK} (?:{BLANK}|$)"
MATRIX = (
    "n_rows int, width int, ids binary, positions binary, segment_ends array<int>, "
    "keys array<{key}>, starts array<long>"
)


@cache
def tokenizer(ranks: bytes) -> tiktoken.Encoding:
    """Encoder for the contents of a rank file."""
    pairs = (line.split() for line in ranks.splitlines() if line)
    return tiktoken.Encoding("ranks", pat_str=PATTERN, mergeable_ranks={base64.b64decode(a): int(b) for a, b in pairs},
                             special_tokens={})


def token_ids(texts: pa.Array, encoding: tiktoken.Encoding) -> tuple[np.ndarray, np.ndarray]:
    """Ids of all texts one after another, and how many each has; null is empty.

    The same as encoding each text, but a stretch from one space to the next
    is encoded once, however often it occurs.
    """
    texts = pc.fill_null(texts, "")
    odd = np.asarray(pc.match_substring_regex(texts, INSIDE))
    parts = pc.split_pattern(pc.if_else(pa.array(odd), "", texts), " ")
    sizes = np.asarray(parts.value_lengths(), dtype=np.int64)
    stretches = parts.flatten()
    first = np.zeros(len(stretches), dtype=bool)
    first[np.cumsum(sizes) - sizes] = True
    stretches = pc.binary_join_element_wise(pc.if_else(pa.array(first), "", " "), stretches, "").dictionary_encode()
    encode = encoding.encode_ordinary
    known = [encode(s) for s in stretches.dictionary.to_pylist()]
    code = np.asarray(stretches.indices, dtype=np.int64)
    row = np.repeat(np.arange(len(texts)), sizes)
    if odd.any():
        whole = np.flatnonzero(odd)
        code[np.isin(row, whole) & first] = len(known) + np.arange(len(whole))
        known += [encode(t) for t in texts.filter(pa.array(odd)).to_pylist()]
    length = np.fromiter(map(len, known), np.int64, len(known))
    flat = np.fromiter((i for ids in known for i in ids), np.int32, int(length.sum()))
    size = length[code]
    ends = np.cumsum(size)
    source = np.repeat((np.cumsum(length) - length)[code] - (ends - size), size) + np.arange(ends[-1] if len(ends) else 0)
    return flat[source], np.bincount(row, size, len(texts)).astype(np.int64)


class RoomTree:
    """Open rows by the room they have left; finds the least room of at least a given size."""

    def __init__(self, width: int):
        self.leaves = 1 << width.bit_length()
        self.count = [0] * (2 * self.leaves)
        self.rows: list[list[int]] = [[] for _ in range(width + 1)]

    def _change(self, room: int, by: int) -> None:
        node = room + self.leaves
        while node:
            self.count[node] += by
            node >>= 1

    def add(self, room: int, row: int) -> None:
        self.rows[room].append(row)
        self._change(room, 1)

    def take(self, need: int) -> tuple[int, int] | None:
        """Remove and return (room, row) with the least room that holds ``need``."""
        node = need + self.leaves
        while not self.count[node]:
            while node & 1:  # a right child: what lies beyond hangs further up
                node >>= 1
            if not node:
                return None
            node += 1
        while node < self.leaves:
            node = 2 * node if self.count[2 * node] else 2 * node + 1
        room = node - self.leaves
        self._change(room, -1)
        return room, self.rows[room].pop()


def best_fit_decreasing(lengths: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray, int]:
    """Row and offset of each piece, and how many rows there are."""
    tree, rows = RoomTree(width), 0
    row, offset = np.zeros(len(lengths), dtype=np.int64), np.zeros(len(lengths), dtype=np.int64)
    for i in np.argsort(-lengths, kind="stable").tolist():
        need = int(lengths[i])
        found = tree.take(need)
        if found is None:
            found, rows = (width, rows), rows + 1
        room, row[i] = found
        offset[i] = width - room
        if room > need:
            tree.add(room - need, int(row[i]))
    return row, offset, rows


def _matrices(keys: pa.Array, texts: pa.Array, encoding: tiktoken.Encoding, width: int, end: int) -> Iterator[tuple]:
    ids, sizes = token_ids(texts, encoding)
    # Each document is followed by the end token.
    ends = np.cumsum(sizes + 1)
    whole = np.full(ends[-1], end, dtype=np.int32)
    whole[np.arange(len(ids)) + np.repeat(np.arange(len(sizes)), sizes)] = ids
    pieces = -(-(sizes + 1) // width)
    doc = np.repeat(np.arange(len(sizes)), pieces)
    start = (np.arange(len(doc)) - np.repeat(np.cumsum(pieces) - pieces, pieces)) * width
    length = np.minimum(sizes[doc] + 1 - start, width)
    row, offset, rows = best_fit_decreasing(length, width)
    order = np.lexsort((offset, row))
    doc, start, length, place = doc[order], start[order], length[order], (row * width + offset)[order]
    source = (ends - sizes - 1)[doc] + start
    within = np.arange(length.sum()) - np.repeat(np.cumsum(length) - length, length)
    target = np.repeat(place, length) + within
    matrix = np.full(rows * width, end, dtype=np.uint16 if end < 1 << 16 else np.uint32)
    matrix[target] = whole[np.repeat(source, length) + within]
    positions = np.zeros(rows * width, dtype=np.uint16 if width <= 1 << 16 else np.uint32)
    positions[target] = within
    for top in range(0, rows, MATRIX_ROWS):
        count = min(MATRIX_ROWS, rows - top)
        low, high = top * width, (top + count) * width
        own = slice(*np.searchsorted(place, [low, high]))
        # Room left at the end of a row is a segment without a document.
        used = place[own] + length[own]
        gap = used[np.concatenate([place[own][1:], [high]]) != used] if count else used
        stops = np.concatenate([used, -(-gap // width) * width])
        by = np.argsort(stops, kind="stable")
        filler = pa.nulls(len(gap))
        yield (
            count, width, matrix[low:high].tobytes(), positions[low:high].tobytes(),
            np.concatenate([[0], stops[by] - low]).astype(np.int32),
            pa.concat_arrays([keys.take(pa.array(doc[own])), filler.cast(keys.type)]).take(pa.array(by)),
            pa.concat_arrays([pa.array(start[own], pa.int64()), filler.cast(pa.int64())]).take(pa.array(by)),
        )


def pack_token_ids(
    docs: DataFrame, ranks: str | None = None, key: str = "doc_id", text: str = "text", width: int = WIDTH,
) -> DataFrame:
    """Matrices of token ids that together hold every text whole.

    ``ranks`` is the path of a rank file, by default in the folder that the
    environment variable TOKENIZER_DIR names; it is read once, here.  Each row
    has a matrix of ``n_rows`` by ``width``: ``ids`` and ``positions`` in row
    order as little-endian whole numbers of 2 bytes (4 where 2 are too few).
    ``segment_ends`` are the cumulative lengths of its segments from 0, and
    positions restart in each.  ``keys`` and ``starts`` name the document of a
    segment and the token that it starts with, null for the filling at the end
    of a row.  Every document ends with one end token, whose id follows the
    vocabulary's last; a null or blank-free empty text is that token alone.
    """
    with open(ranks or os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY), "rb") as file:
        contents = file.read()
    end = tokenizer(contents).n_vocab

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoding = tokenizer(contents)
        for batch in batches:
            start = 0
            for part in slices(batch["text"], PACK_BYTES):
                for *numbers, ends, keys, starts in _matrices(batch["key"].slice(start, len(part)), part, encoding, width, end):
                    one = lambda x, kind=None: pa.array([x], kind)
                    row = lambda x: pa.ListArray.from_arrays(pa.array([0, len(x)], pa.int32()), x)
                    yield pa.RecordBatch.from_arrays([
                        one(numbers[0], pa.int32()), one(numbers[1], pa.int32()), one(numbers[2]), one(numbers[3]),
                        row(pa.array(ends)), row(keys), row(starts),
                    ], ["n_rows", "width", "ids", "positions", "segment_ends", "keys", "starts"])
                start += len(part)

    kind = docs.schema[key].dataType.simpleString()
    return docs.select(F.col(key).alias("key"), F.col(text).alias("text")).mapInArrow(pack, MATRIX.format(key=kind))
