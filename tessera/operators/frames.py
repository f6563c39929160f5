"""Coloured-object detection over a table of image frames.

Frames are rows ``(frame_id, height, width, data)`` with row-major B, G, R
bytes.  The per-frame work (colour threshold, morphology, border following)
runs on the executors that scanned the frames, so pixels are never shuffled;
only the small per-region rows move on.

Kernels, in NumPy:
- BGR to 8-bit HSV (hue 0-179), inclusive range test;
- one 3x3 erosion that does not eat in from the image edge, two dilations;
- 8-connected regions, put together from runs of pixels, keeping those not inside a hole of another region;
- each kept region's outer border traced in Suzuki-Abe order, with the
  shoelace area of the closed path through the border-pixel centres.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Blue range in 8-bit HSV (hue 0-179), inclusive at both ends.
BLUE_LOW = (85, 40, 30)
BLUE_HIGH = (140, 255, 255)
MIN_AREA = 100.0

MASK_SCHEMA = T.StructType([
    T.StructField("frame_id", T.LongType()),
    T.StructField("valido", T.BooleanType()),
    T.StructField("pixels_mascara", T.LongType()),
])

REGIONS = T.ArrayType(T.StructType([
    T.StructField("area", T.DoubleType()),
    *(T.StructField(name, T.IntegerType()) for name in "xywh"),
]))

# Neighbour offsets (row, col), counter-clockwise on screen starting east.
_DIRS = [(0, 1), (-1, 1), (-1, 0), (-1, -1), (0, -1), (1, -1), (1, 0), (1, 1)]


def _round_half_up(x: np.ndarray) -> np.ndarray:
    return np.floor(x + 0.5)


def bgr_to_hsv(pixels: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """8-bit HSV of an (h, w, 3) BGR array: hue 0-179, saturation and value 0-255."""
    b, g, r = (pixels[..., k].astype(np.float64) for k in range(3))
    mx = np.maximum(np.maximum(r, g), b)
    mn = np.minimum(np.minimum(r, g), b)
    delta = mx - mn
    v = mx
    with np.errstate(divide="ignore", invalid="ignore"):
        s = np.where(mx == 0, 0.0, _round_half_up(255.0 * delta / np.where(mx == 0, 1, mx)))
        safe = np.where(delta == 0, 1.0, delta)
        h = np.where(mx == r, 60.0 * (g - b) / safe,
                     np.where(mx == g, 120.0 + 60.0 * (b - r) / safe, 240.0 + 60.0 * (r - g) / safe))
    h = np.where(delta == 0, 0.0, h)
    h = np.where(h < 0, h + 360.0, h)
    h = _round_half_up(h / 2.0)
    h = np.where(h == 180, 0.0, h)
    return h, s, v


def color_mask(pixels: np.ndarray, low=BLUE_LOW, high=BLUE_HIGH) -> np.ndarray:
    h, s, v = bgr_to_hsv(pixels)
    return ((h >= low[0]) & (h <= high[0]) & (s >= low[1]) & (s <= high[1])
            & (v >= low[2]) & (v <= high[2]))


def _shifts(padded: np.ndarray, rows: int, cols: int):
    for dr in (0, 1, 2):
        for dc in (0, 1, 2):
            yield padded[dr:dr + rows, dc:dc + cols]


def erode(mask: np.ndarray) -> np.ndarray:
    """On only where every in-image pixel of the 3x3 square is on."""
    rows, cols = mask.shape
    padded = np.pad(mask, 1, constant_values=True)
    out = np.ones_like(mask)
    for view in _shifts(padded, rows, cols):
        out &= view
    return out


def dilate(mask: np.ndarray) -> np.ndarray:
    """On where any in-image pixel of the 3x3 square is on."""
    rows, cols = mask.shape
    padded = np.pad(mask, 1, constant_values=False)
    out = np.zeros_like(mask)
    for view in _shifts(padded, rows, cols):
        out |= view
    return out


def clean_mask(pixels: np.ndarray) -> np.ndarray:
    """Threshold, one erosion, two dilations."""
    return dilate(dilate(erode(color_mask(pixels))))


def _runs(grid: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start and end (exclusive) of each run of on pixels within a row, as places in row-major order."""
    edges = np.diff(np.pad(grid, ((0, 0), (1, 1))).astype(np.int8), axis=1)
    columns = grid.shape[1]
    (row, start), (_, end) = np.nonzero(edges == 1), np.nonzero(edges == -1)
    return row * columns + start, row * columns + end


def _joined_runs(starts: np.ndarray, ends: np.ndarray, columns: int, reach: int) -> np.ndarray:
    """For each run the first run of its region.

    Runs of neighbouring rows touch if they share a column (``reach`` 0), or
    also if they only meet at a corner (``reach`` 1).
    """
    low = np.searchsorted(ends, starts + columns - reach, side="right")
    high = np.searchsorted(starts, ends + columns + reach, side="left")
    count = np.maximum(high - low, 0)
    above = np.repeat(np.arange(len(starts)), count)
    below = np.arange(len(above)) - np.repeat(np.cumsum(count) - count - low, count)
    first = np.arange(len(starts))
    while (first[above] != first[below]).any():
        lowest = np.minimum(first[above], first[below])
        for run in (above, below):
            np.minimum.at(first, first[run], lowest)
        while (first[first] != first).any():
            first = first[first]
    return first


def _follow_outer_border(img: np.ndarray, i: int, j: int) -> list[tuple[int, int]]:
    """Suzuki-Abe border following of the outer border starting at (i, j).

    ``img`` is zero-padded and (i, j - 1) is background.  Returns the border
    points in following order.
    """
    def direction(src, dst):
        return _DIRS.index((dst[0] - src[0], dst[1] - src[1]))

    start = (i, j)
    first = None
    d0 = direction(start, (i, j - 1))
    for k in range(8):  # clockwise from the west neighbour
        d = (d0 - k) % 8
        p = (i + _DIRS[d][0], j + _DIRS[d][1])
        if img[p]:
            first = p
            break
    if first is None:
        return [start]
    points = []
    prev, cur = first, start
    while True:
        dp = direction(cur, prev)
        nxt = None
        for k in range(1, 9):  # counter-clockwise after the previous point
            d = (dp + k) % 8
            p = (cur[0] + _DIRS[d][0], cur[1] + _DIRS[d][1])
            if img[p]:
                nxt = p
                break
        points.append(cur)
        if nxt == start and cur == first:
            break
        prev, cur = cur, nxt
    return points


def shoelace(points: list[tuple[int, int]]) -> float:
    if len(points) < 3:
        return 0.0
    ys = np.array([p[0] for p in points], dtype=np.float64)
    xs = np.array([p[1] for p in points], dtype=np.float64)
    return float(abs(np.dot(xs, np.roll(ys, -1)) - np.dot(ys, np.roll(xs, -1))) / 2.0)


def outer_regions(mask: np.ndarray) -> list[tuple[float, int, int, int, int]]:
    """(area, x, y, w, h) of every region that is not inside another's hole."""
    img = np.pad(mask, 1, constant_values=False)
    columns = img.shape[1]
    starts, ends = _runs(img)
    off_starts, off_ends = _runs(~img)
    background = _joined_runs(off_starts, off_ends, columns, reach=0)
    regions = []
    for run in np.unique(_joined_runs(starts, ends, columns, reach=1)):
        # What lies left of a region's first pixel surrounds the region.
        around = np.searchsorted(off_starts, starts[run] - 1, side="right") - 1
        if background[around] != 0:
            continue
        row, column = divmod(int(starts[run]), columns)
        border = _follow_outer_border(img, row, column)
        ys = [p[0] - 1 for p in border]
        xs = [p[1] - 1 for p in border]
        regions.append((shoelace(border), min(xs), min(ys), max(xs) - min(xs) + 1, max(ys) - min(ys) + 1))
    return regions


def valid_frame(data: str = "data", height: str = "height", width: str = "width"):
    """True when the byte length equals height x width x 3."""
    return F.length(F.col(data)) == F.col(height).cast("long") * F.col(width).cast("long") * 3


def _pixels(row) -> np.ndarray:
    return np.frombuffer(row.data, dtype=np.uint8).reshape(int(row.height), int(row.width), 3)


def _is_valid(row) -> bool:
    return row.data is not None and len(row.data) == int(row.height) * int(row.width) * 3


def _mask_batches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for pdf in batches:
        valid, counts = [], []
        for row in pdf.itertuples(index=False):
            ok = _is_valid(row)
            valid.append(ok)
            counts.append(int(clean_mask(_pixels(row)).sum()) if ok else None)
        yield pd.DataFrame({
            "frame_id": pdf["frame_id"].astype("int64"),
            "valido": valid,
            "pixels_mascara": pd.array(counts, dtype="Int64"),
        })


def blue_mask(frames: DataFrame) -> DataFrame:
    """frame_id, valido and pixels_mascara (null for an invalid frame)."""
    return frames.select("frame_id", "height", "width", "data").mapInPandas(_mask_batches, MASK_SCHEMA)


@F.arrow_udf(REGIONS)
def _regions_of(data: pa.Array, height: pa.Array, width: pa.Array) -> pa.Array:
    found = []
    for pixels, rows, columns in zip(data, height.to_pylist(), width.to_pylist()):
        frame = np.frombuffer(pixels.as_buffer(), np.uint8).reshape(rows, columns, 3)
        found.append([dict(zip(("area", *"xywh"), region)) for region in outer_regions(clean_mask(frame))])
    kinds = [("area", pa.float64()), *((name, pa.int32()) for name in "xywh")]
    return pa.array(found, pa.list_(pa.struct(kinds)))


def _with_regions(frames: DataFrame, keep: Sequence[str]) -> DataFrame:
    return frames.where(valid_frame()).select(*keep, _regions_of("data", "height", "width").alias("regions"))


def regions(frames: DataFrame) -> DataFrame:
    """One row per outer blue region of each valid frame: area and bounding box."""
    return _with_regions(frames, ["frame_id"]).select("frame_id", F.inline("regions"))


def largest_region(frames: DataFrame, keep: Sequence[str] = ("frame_id",), min_area: float = MIN_AREA) -> DataFrame:
    """Columns ``keep`` of each frame and its largest region (ties: smaller y, then x) if above ``min_area``.

    The region is chosen within the row, so nothing is shuffled.
    """
    ranked = F.transform("regions", lambda r: F.struct(r.area, -r.y, -r.x, r.alias("region")))
    best = F.slice(F.sort_array(ranked, asc=False), 1, 1)
    found = _with_regions(frames, keep).select(*keep, F.explode(best).alias("best"))
    return found.select(*keep, "best.region.*").where(F.col("area") > min_area)
