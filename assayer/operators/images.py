"""Feature extraction and transformations for DataFrames of decoded images.

An image is stored in the columns `height`, `width`, `channels` and `pixels`. Pixels are row-major bytes,
top row first, either interleaved BGR or single-channel greyscale. Every operator processes valid images
and passes the `keep` columns through. Pixel data is never shuffled, so it stays in the task that read it.
"""

from collections.abc import Callable, Collection, Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    explode,
    expr,
    lit,
    octet_length,
    sequence,
    when,
)

from assayer.functions.batches import flat_map_rows
from assayer.functions.columns import columns_by_name, clip_to_range, named, uniform
from assayer.functions.filters import box_blur, canny, repeated, sobel, detect_corners
from assayer.functions.keypoints import find_keypoints
from assayer.functions.pixels import (
    GREY_WEIGHTS,
    to_bgr,
    grey,
    to_hsv,
    is_grey,
    resize_area,
    to_uint8,
    warp_affine,
    zoom_image,
)

IMAGE_COLUMNS = ("height", "width", "channels", "pixels")
IMAGE_FIELDS = "height int, width int, channels int, pixels binary"
CROP_BOX_COLUMNS = ("x", "y", "x_end", "y_end")
CANNY_THRESHOLDS = (80, 150)
CAMERA_FILTERS = ("blur", "edges", "corners")
# Sampling range of each augmentation parameter, in degrees, factors, fractions of the image size or byte values.
AUGMENTATION_RANGES = {
    "rotation": (-20.0, 20.0),
    "shear": (-0.15, 0.15),
    "zoom_x": (0.9, 1.1),
    "zoom_y": (0.9, 1.1),
    "shift_x": (-0.15, 0.15),
    "shift_y": (-0.15, 0.15),
    "channel_shift": (-0.7, 0.7),
    "brightness": (0.6, 1.4),
}


def is_valid_image() -> Column:
    """Check that a row has positive dimensions, one or three channels and a pixel buffer of matching length."""
    expected_bytes = col("height").cast("double") * col("width") * col("channels")
    has_valid_shape = (
        (col("height") > 0) & (col("width") > 0) & col("channels").isin(1, 3)
    )
    return coalesce(
        has_valid_shape & (octet_length("pixels") == expected_bytes), lit(False)
    )


def columns_to_image(
    height: int, width: int, channels: int, pixels: bytes
) -> np.ndarray:
    """Convert `IMAGE_COLUMNS` values to a NumPy array."""
    return np.frombuffer(pixels, dtype=np.uint8).reshape(height, width, channels)


def image_to_columns(image: np.ndarray) -> tuple[int, int, int, bytes]:
    """Convert a NumPy array to `IMAGE_COLUMNS` values."""
    return *image.shape, image.tobytes()


def map_images(
    images: DataFrame,
    keep: Sequence[str],
    func: Callable[..., Iterable[tuple]],
    output_schema: str,
    arg_columns: Sequence[str] = (),
    if_unreadable: tuple | None = None,
) -> DataFrame:
    """Call `func` with each image array and its `arg_columns` values, emitting rows that match `output_schema`.

    Invalid images are skipped, or produce the single fallback row `if_unreadable` if it is given.
    """

    def process_row(
        height: int, width: int, channels: int, pixels: bytes | None, *args
    ) -> Iterable[tuple]:
        return (
            [if_unreadable]
            if pixels is None
            else func(columns_to_image(height, width, channels, pixels), *args)
        )

    if if_unreadable is None:
        images = images.filter(is_valid_image())
    else:
        images = images.withColumn("pixels", when(is_valid_image(), col("pixels")))
    return flat_map_rows(
        images, keep, [*IMAGE_COLUMNS, *arg_columns], process_row, output_schema
    )


def color_statistics(images: DataFrame, keep: Sequence[str]) -> DataFrame:
    """Compute `is_grey`, per-channel sums and means, and the `dominant` colour. All are null for invalid images."""

    def compute_stats(image: np.ndarray) -> Iterator[tuple]:
        sums = [int(to_bgr(image)[:, :, channel].sum()) for channel in (2, 1, 0)]
        max_channels = [
            name
            for name, total in zip(("red", "green", "blue"), sums, strict=True)
            if total == max(sums)
        ]
        means = [total / (image.shape[0] * image.shape[1]) for total in sums]
        yield is_grey(image), *sums, *means, (
            max_channels[0] if len(max_channels) == 1 else "none"
        )

    output_schema = (
        "is_grey boolean, sum_r bigint, sum_g bigint, sum_b bigint,"
        " mean_r double, mean_g double, mean_b double, dominant string"
    )
    return map_images(
        images, keep, compute_stats, output_schema, if_unreadable=(None,) * 8
    )


def channel_histograms(
    images: DataFrame, keep: Sequence[str], bins: int = 255
) -> DataFrame:
    """Compute a histogram per image and `channel`, with equal-width bins from its minimum `lo` to its maximum `hi`."""

    def compute_histograms(image: np.ndarray) -> Iterator[tuple]:
        for channel_index, channel in enumerate("bgr"):
            values = to_bgr(image)[:, :, channel_index].ravel().astype(int)
            low, high = int(values.min()), int(values.max())
            bin_indices = (
                bins * (values - low) // (high - low)
                if low < high
                else np.full_like(values, bins // 2)
            )
            yield channel, low, high, np.bincount(
                np.minimum(bin_indices, bins - 1), minlength=bins
            )

    return map_images(
        images,
        keep,
        compute_histograms,
        "channel string, lo int, hi int, counts array<bigint>",
    )


def color_profile(images: DataFrame, by: Sequence[str]) -> DataFrame:
    """Compute the mean grey level, hue, saturation and value, each in 0..1, over all pixels in each group."""
    metrics = ("grey", "hue", "saturation", "value")

    def compute_sums(image: np.ndarray) -> Iterator[tuple]:
        grey_sum = (to_bgr(image) @ np.array(GREY_WEIGHTS, dtype=float)).sum() / (
            255 * sum(GREY_WEIGHTS)
        )
        yield image.shape[0] * image.shape[1], grey_sum, *[
            plane.sum() for plane in to_hsv(image)
        ]

    sums = map_images(
        images,
        by,
        compute_sums,
        ", ".join(["area bigint", *[f"{name} double" for name in metrics]]),
    )
    means = [(F.sum(name) / F.sum("area")).alias(f"mean_{name}") for name in metrics]
    return sums.groupBy(*columns_by_name(by)).agg(
        count("*").alias("images"), F.sum("area").alias("pixel_count"), *means
    )


def sobel_magnitude(images: DataFrame, keep: Sequence[str]) -> DataFrame:
    """Compute the mean and maximum Sobel gradient magnitude, in 0..1, for each `plane`: greyscale, B, G and R."""

    def compute_magnitudes(image: np.ndarray) -> Iterator[tuple]:
        gx, gy = sobel(np.dstack([grey(image), to_bgr(image)]), repeated)
        squared_magnitudes = (
            (gx * gx + gy * gy).reshape(-1, 4).T.astype(float, order="C")
        )
        magnitudes = np.sqrt(squared_magnitudes / 2) / (4 * 255)
        return zip(
            ("grey", "b", "g", "r"),
            magnitudes.mean(axis=1),
            magnitudes.max(axis=1),
            strict=True,
        )

    return map_images(
        images,
        keep,
        compute_magnitudes,
        "plane string, mean_edge double, max_edge double",
    )


def canny_density(
    images: DataFrame,
    keep: Sequence[str],
    thresholds: tuple[int, int] = CANNY_THRESHOLDS,
) -> DataFrame:
    """Count each image's Canny `edge_pixels` and compute their `density` as a fraction of all pixels."""

    def compute_density(image: np.ndarray) -> Iterator[tuple]:
        edges = canny(image, *thresholds)
        yield int(edges.sum()), edges.mean()

    return map_images(images, keep, compute_density, "edge_pixels int, density double")


def corners(
    images: DataFrame,
    keep: Sequence[str],
    block_size: int = 3,
    quality: float = 0.02,
    min_distance: float = 20,
    limit: int = 50,
) -> DataFrame:
    """Detect strong, well-separated corners and return one row per corner with a 1-based `rank`."""

    def extract_corners(image: np.ndarray) -> Iterator[tuple]:
        for rank, corner in enumerate(
            detect_corners(image, block_size, quality, min_distance, limit), start=1
        ):
            yield rank, *corner

    return map_images(
        images, keep, extract_corners, "rank int, x int, y int, strength double"
    )


def extract_sift_keypoints(images: DataFrame, keep: Sequence[str]) -> DataFrame:
    """Return one row per SIFT keypoint, strongest first: position, diameter, angle in degrees and 128-byte descriptor."""

    def extract_keypoints(image: np.ndarray) -> Iterator[tuple]:
        for rank, keypoint in enumerate(find_keypoints(grey(image) / 255), start=1):
            yield rank, *keypoint

    output_schema = "rank int, x double, y double, size double, angle double, response double, descriptor array<smallint>"
    return map_images(images, keep, extract_keypoints, output_schema)


def generate_variants(
    images: DataFrame,
    keep: Sequence[str],
    transforms: Mapping[str, Callable[[np.ndarray], np.ndarray]],
) -> DataFrame:
    """Apply each named transform to every image, returning one row per `variant`. Empty results are dropped."""

    def apply_transforms(image: np.ndarray) -> Iterator[tuple]:
        for name, transform in transforms.items():
            if (transformed := transform(image)).size:
                yield name, *image_to_columns(transformed)

    return map_images(images, keep, apply_transforms, f"variant string, {IMAGE_FIELDS}")


def with_crop_box(images: DataFrame, box: Sequence[Column | int]) -> DataFrame:
    """Clip `box` (constants or columns) to the image bounds, adding `x`, `y`, `x_end`, `y_end` and a `has_crop` flag."""
    bounds = zip(CROP_BOX_COLUMNS, box, ("width", "height") * 2, strict=True)
    clipped = images.withColumns(
        {
            name: clip_to_range(lit(coord), 0, col(dim)).cast("int")
            for name, coord, dim in bounds
        }
    )
    return clipped.withColumn(
        "has_crop", expr("coalesce(x < x_end AND y < y_end, false)")
    )


def crop_and_zoom(
    images: DataFrame, keep: Sequence[str], box: Sequence[Column | int], factor: float
) -> DataFrame:
    """Crop each image to `box` (x1, y1, x2, y2 in pixels, end-exclusive) and zoom the crop by `factor`.

    Adds the clipped `x` and `y` of the crop's top-left pixel. Empty crops are dropped.
    """
    if factor <= 0:
        raise ValueError("The zoom factor must be positive.")

    def crop_image(
        image: np.ndarray, x: int, y: int, x_end: int, y_end: int
    ) -> Iterator[tuple]:
        yield image_to_columns(zoom_image(image[y:y_end, x:x_end], factor))

    return map_images(
        with_crop_box(images, box).filter("has_crop"),
        [*keep, "x", "y"],
        crop_image,
        IMAGE_FIELDS,
        CROP_BOX_COLUMNS,
    )


def resize(
    images: DataFrame, keep: Sequence[str], width: int, height: int | None = None
) -> DataFrame:
    """Resize images by area averaging, preserving the aspect ratio if `height` is omitted."""
    if width < 1 or (height is not None and height < 1):
        raise ValueError("The target size must be positive.")

    def resize_image(image: np.ndarray) -> Iterator[tuple]:
        yield image_to_columns(
            resize_area(
                image, height or max(1, width * image.shape[0] // image.shape[1]), width
            )
        )

    return map_images(images, keep, resize_image, IMAGE_FIELDS)


def augment(
    images: DataFrame,
    key: str,
    keep: Sequence[str] = (),
    num_variants: int = 4,
    ranges: Mapping[str, tuple[float, float]] = AUGMENTATION_RANGES,
    seed: int = 0,
) -> DataFrame:
    """Generate variants of each image with random affine warps, brightness changes and horizontal flips.

    Parameters are sampled deterministically from `seed`, `key` and the variant number, and returned as columns.
    """

    def augment_image(
        image,
        rotation,
        shear,
        zoom_x,
        zoom_y,
        shift_x,
        shift_y,
        channel_shift,
        brightness,
        mirrored,
    ):
        warped = warp_affine(
            image, rotation, shear, (zoom_x, zoom_y), (shift_x, shift_y)
        )
        adjusted = to_uint8((warped + channel_shift) * brightness)
        yield ((adjusted[:, ::-1] if mirrored else adjusted).tobytes(),)

    def sample_uniform(name: str) -> Column:
        return uniform(f"{seed}:{name}", named(key), col("variant"))

    bounds = {**AUGMENTATION_RANGES, **ranges}
    params = {
        name: low + (high - low) * sample_uniform(name)
        for name, (low, high) in bounds.items()
    }
    params["mirrored"] = sample_uniform("mirrored") < 0.5
    variants = images.withColumn(
        "variant", explode(sequence(lit(1), lit(num_variants)))
    ).withColumns(params)
    return map_images(
        variants,
        [key, "variant", *keep, *IMAGE_COLUMNS[:3], *params],
        augment_image,
        "pixels binary",
        list(params),
    )


@dataclass(frozen=True)
class CameraFilters:
    """Selection and settings of the `CAMERA_FILTERS` to apply to mirrored frames."""

    names: Collection[str] = CAMERA_FILTERS
    blur_side: int = 13
    edge_thresholds: tuple[int, int] = CANNY_THRESHOLDS
    corner_block: int = 9
    corner_quality: float = 0.2
    corner_distance: float = 15
    corner_limit: int = 100

    def __post_init__(self) -> None:
        if not set(self.names) <= set(CAMERA_FILTERS):
            raise ValueError(f"The filters are {', '.join(CAMERA_FILTERS)}.")

    def apply(self, frames: DataFrame, keep: Sequence[str]) -> DataFrame:
        """Compute `mirrored`, `blurred`, `edge_pixels` and `corners`, with nulls for disabled filters or invalid frames."""
        output_schema = "mirrored binary, blurred binary, edge_pixels int, corners int"
        return map_images(
            frames, keep, self._filter, output_schema, if_unreadable=(None,) * 4
        )

    def _filter(self, frame: np.ndarray) -> Iterator[tuple]:
        mirrored = np.ascontiguousarray(frame[:, ::-1])
        corner_settings = (
            self.corner_block,
            self.corner_quality,
            self.corner_distance,
            self.corner_limit,
        )
        yield (
            mirrored.tobytes(),
            (
                box_blur(mirrored, self.blur_side).tobytes()
                if "blur" in self.names
                else None
            ),
            (
                int(canny(mirrored, *self.edge_thresholds).sum())
                if "edges" in self.names
                else None
            ),
            (
                len(list(detect_corners(mirrored, *corner_settings)))
                if "corners" in self.names
                else None
            ),
        )
