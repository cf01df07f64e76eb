"""Image transformation and augmentation jobs."""

from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame, SparkSession

from assayer.catalog import job
from assayer.functions.pixels import zoom_image
from assayer.operators.images import augment, generate_variants, resize
from assayer.plans.images.corpus import read_photos
from assayer.sources.tables import repartition_small_scan, write_table
from assayer.workspace import output_folder


def _apply_patch(image: np.ndarray) -> np.ndarray:
    patched = image.copy()
    patched[2:4, 2:4] = 200
    return patched


def _crop(image: np.ndarray, box: Sequence[int] | None) -> np.ndarray:
    height, width, _ = image.shape
    x1, y1, x2, y2 = np.maximum(
        box or (width // 3, height // 3, 2 * width // 3, 2 * height // 3), 0
    )
    return image[y1:y2, x1:x2]


@job
def image_crop_zoom_flip(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    box: Sequence[int] | None = None,
    zoom: float = 2,
) -> DataFrame:
    """Write three flips, a patched copy, a crop and a zoomed crop of each image.

    `box` is the crop region (x1, y1, x2, y2) in pixels, by default the middle third. `zoom` is the scale factor.
    """
    transforms = {
        "flip_h": lambda image: image[:, ::-1],
        "flip_v": lambda image: image[::-1],
        "flip_both": lambda image: image[::-1, ::-1],
        "patched": _apply_patch,
        "crop": lambda image: _crop(image, box),
        "zoom": lambda image: zoom_image(_crop(image, box), zoom),
    }
    variants = generate_variants(
        repartition_small_scan(read_photos(spark, source)), ["image_id"], transforms
    )
    return write_table(
        variants,
        f"{output_folder(spark, output, 'image_crop_zoom_flip')}/derived_images",
    )


@job
def image_area_resize(
    spark: SparkSession, source: str, width: int = 100, height: int | None = None
) -> DataFrame:
    """Resize each image to `width`, preserving its aspect ratio unless `height` is also given."""
    return resize(
        repartition_small_scan(read_photos(spark, source)), ["image_id"], width, height
    )


@job
def image_augmentation(
    spark: SparkSession, source: str, variants: int = 4, seed: int = 0
) -> DataFrame:
    """Generate variants of each image with random rotation, zoom, shift, flip and brightness."""
    return augment(
        repartition_small_scan(read_photos(spark, source)),
        "image_id",
        ["classname"],
        variants,
        seed=seed,
    )
