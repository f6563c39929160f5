"""Frame detection: hand-worked shapes on black frames and mask invariants."""

from __future__ import annotations

import numpy as np
import pytest

from tessera.operators import frames as fr


def frame(shape: str, side: int = 20, color=(255, 0, 0), size=(64, 64)) -> np.ndarray:
    img = np.zeros((*size, 3), dtype=np.uint8)
    if shape == "square":
        img[10:10 + side, 10:10 + side] = color
    elif shape == "line":
        img[30:32, 5:60] = color
    return img


@pytest.mark.parametrize("side, box, area", [(20, (9, 9, 22, 22), 441.0), (10, (9, 9, 12, 12), 121.0),
                                             (9, (9, 9, 11, 11), 100.0)])
def test_blue_squares(side, box, area):
    found = fr.outer_regions(fr.clean_mask(frame("square", side)))
    assert len(found) == 1
    a, x, y, w, h = found[0]
    assert (x, y, w, h) == box and a == area


def test_line_and_red_vanish():
    assert fr.outer_regions(fr.clean_mask(frame("line"))) == []
    assert not fr.clean_mask(frame("square", color=(0, 0, 255))).any()


def test_region_inside_a_hole_is_ignored_and_holes_count_as_area():
    mask = np.zeros((40, 40), dtype=bool)
    mask[5:35, 5:35] = True
    mask[10:30, 10:30] = False
    mask[18:22, 18:22] = True
    found = fr.outer_regions(mask)
    assert len(found) == 1
    assert found[0] == (29.0 * 29.0, 5, 5, 30, 30)


def test_edge_does_not_erode():
    mask = np.zeros((10, 10), dtype=bool)
    mask[0:4, 0:4] = True
    assert fr.erode(mask)[0, 0] and fr.erode(mask)[2, 2] and not fr.erode(mask)[3, 3]


def test_hsv_matches_definition():
    px = np.array([[[255, 0, 0], [0, 255, 0], [0, 0, 255], [10, 20, 30], [0, 0, 0]]], dtype=np.uint8)
    h, s, v = fr.bgr_to_hsv(px)
    assert list(h[0]) == [120, 60, 0, 15, 0]
    assert list(s[0]) == [255, 255, 255, 170, 0]
    assert list(v[0]) == [255, 255, 255, 30, 0]


def test_spark_job_on_made_up_frames(spark):
    # Made-up frames: a blue square, a too-small square, a truncated buffer.
    rows = [
        (1, 7, 64, 64, bytearray(frame("square", 20).tobytes())),
        (2, 7, 64, 64, bytearray(frame("square", 9).tobytes())),
        (3, 7, 64, 64, bytearray(frame("square", 20).tobytes()[:-3])),
    ]
    df = spark.createDataFrame(rows, "frame_id BIGINT, camera_id BIGINT, height INT, width INT, data BINARY")
    masks = {r.frame_id: (r.valido, r.pixels_mascara) for r in fr.blue_mask(df).collect()}
    assert masks[1] == (True, 22 * 22) and masks[3] == (False, None)
    best = {r.frame_id: (r.area, r.x, r.y, r.w, r.h) for r in fr.largest_region(df).collect()}
    assert best == {1: (441.0, 9, 9, 22, 22)}
    assert {r.frame_id for r in fr.regions(df).collect()} == {1, 2}
    assert "Exchange" not in fr.largest_region(df)._jdf.queryExecution().toString()


def _plain_regions(mask: np.ndarray) -> set[tuple[int, int, int, int]]:
    """Boxes of regions outside all holes, by flooding pixel by pixel."""
    def flood(todo, on, steps):
        seen = set(todo)
        while todo:
            r, c = todo.pop()
            near = {(r + dr, c + dc) for dr, dc in steps} & on - seen
            seen |= near
            todo += near
        return seen

    cross = [(0, 1), (1, 0), (0, -1), (-1, 0)]
    rows, cols = mask.shape
    on = {(int(r), int(c)) for r, c in zip(*np.nonzero(mask))}
    everything = {(r, c) for r in range(-1, rows + 1) for c in range(-1, cols + 1)}
    outside, boxes = flood([(-1, -1)], everything - on, cross), set()
    while on:
        region = flood([min(on)], on, [*cross, (1, 1), (1, -1), (-1, 1), (-1, -1)])
        on -= region
        if any((r + dr, c + dc) in outside for r, c in region for dr, dc in cross):
            ys, xs = zip(*region)
            boxes.add((min(xs), min(ys), max(xs) - min(xs) + 1, max(ys) - min(ys) + 1))
    return boxes


@pytest.mark.parametrize("share", [0.1, 0.4, 0.6, 0.9])
def test_regions_equal_flooding_on_random_masks(share):
    rng = np.random.default_rng(3)
    for size in [(1, 1), (1, 9), (9, 1), (12, 17), (30, 20)]:
        mask = rng.random(size) < share
        assert {r[1:] for r in fr.outer_regions(mask)} == _plain_regions(mask)
