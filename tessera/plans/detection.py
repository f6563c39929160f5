"""Blue-object detection job over the camera frame table.

For each frame: threshold blue in HSV, clean the mask with one erosion and
two dilations, find the outer regions and keep the largest one if its
contour area is above 100.  Frames whose byte length does not match their
size are reported invalid and yield no regions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tessera.operators.frames import blue_mask, largest_region, regions
from tessera.sources.tables import read_table


def read_frames(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "quadros_camera")


def frame_blue_mask(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per frame: valid or not, and the number of pixels in the cleaned blue mask."""
    return blue_mask(read_frames(spark, base_dir))


def frame_regions(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every outer blue region of every valid frame, with area and box."""
    return regions(read_frames(spark, base_dir))


def blue_object_detection(spark: SparkSession, base_dir: str) -> DataFrame:
    """The largest blue object of each frame, when its area exceeds 100."""
    return largest_region(read_frames(spark, base_dir), ["frame_id", "camera_id", "capturado_em"])
