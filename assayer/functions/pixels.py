"""Colour and geometric transforms for a BGR or greyscale uint8 image of shape (height, width, channels)."""

import math

import numpy as np

# B, G and R weights for greyscale conversion, in thousandths.
GREY_WEIGHTS = (114, 587, 299)


def to_bgr(image: np.ndarray) -> np.ndarray:
    """Return a three-channel view of the image, broadcasting the single channel of a greyscale image."""
    return np.broadcast_to(image, (*image.shape[:2], 3))


def grey(image: np.ndarray) -> np.ndarray:
    """Convert the image to greyscale, rounding to integer intensities."""
    return (to_bgr(image) @ np.array(GREY_WEIGHTS, dtype=np.int32) + 500) // 1000


def is_grey(image: np.ndarray) -> bool:
    """Check whether all channels are equal at every pixel."""
    return bool((image == image[:, :, :1]).all())


def to_hsv(image: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Convert the image to hue, saturation and value planes, each in [0, 1]."""
    blue, green, red = np.moveaxis(to_bgr(image), 2, 0).astype(float, order="C")
    value = np.maximum(np.maximum(blue, green), red)
    chroma = value - np.minimum(np.minimum(blue, green), red)
    non_red_hue = np.where(
        green == value, 2 * chroma + blue - red, 4 * chroma + red - green
    )
    hue = np.where(red == value, green - blue, non_red_hue) / np.maximum(6 * chroma, 1)
    return hue + (hue < 0), chroma / np.maximum(value, 1), value / 255


def to_uint8(values: np.ndarray) -> np.ndarray:
    """Clip values to [0, 255] and convert to uint8, rounding half up."""
    return (values.clip(0, 255) + 0.5).astype(np.uint8)


def _interpolation_coords(
    positions: np.ndarray, size: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Clamp positions to an axis and return their lower indexes, upper indexes and upper interpolation weights."""
    positions = positions.clip(0, size - 1)
    lower = positions.astype(int)
    return lower, np.minimum(lower + 1, size - 1), positions - lower


def sample_bilinear(planes: np.ndarray, y: np.ndarray, x: np.ndarray) -> np.ndarray:
    """Sample a stack of planes with bilinear interpolation, clamping out-of-bounds coordinates."""
    num_planes, height, width = planes.shape
    (left, right, x_weight), (top, bottom, y_weight) = _interpolation_coords(
        x, width
    ), _interpolation_coords(y, height)
    flat = planes.reshape(num_planes, -1)
    top_values, bottom_values = (
        flat.take(row * width + left, axis=1) * (1 - x_weight)
        + flat.take(row * width + right, axis=1) * x_weight
        for row in (top, bottom)
    )
    return top_values + (bottom_values - top_values) * y_weight


def resize_bilinear(
    values: np.ndarray, height: int, width: int, axes: tuple[int, int] = (0, 1)
) -> np.ndarray:
    """Resize a floating-point array bilinearly along its vertical and horizontal `axes`, aligning pixel centres."""
    for axis, size in ((axes[1], width), (axes[0], height)):
        lower, upper, weight = _interpolation_coords(
            (np.arange(size) + 0.5) * values.shape[axis] / size - 0.5,
            values.shape[axis],
        )
        lower_values = values.take(lower, axis)
        values = values.take(upper, axis)
        values -= lower_values
        values *= weight.astype(values.dtype).reshape(
            -1, *[1] * (values.ndim - axis - 1)
        )
        values += lower_values
    return values


def _area_sums(values: np.ndarray, size: int) -> np.ndarray:
    """Resample to `size` rows, each a sum of input rows weighted by their overlap in units of 1/`size` rows."""
    edges = np.arange(size + 1) * len(values)
    rows = np.minimum(edges // size, len(values) - 1)
    excess_weight = ((rows + 1) * size - edges)[:, None, None]
    return np.diff(
        (values.cumsum(axis=0) * size)[rows] - values[rows] * excess_weight, axis=0
    )


def resize_area(image: np.ndarray, height: int, width: int) -> np.ndarray:
    """Resize so each output pixel is the exact area-weighted mean of the input pixels it covers, rounded half up."""
    area = image.shape[0] * image.shape[1]
    column_sums = _area_sums(image.swapaxes(0, 1).astype(np.int64, order="C"), width)
    sums = _area_sums(np.ascontiguousarray(column_sums.swapaxes(0, 1)), height)
    return ((sums + area // 2) // area).astype(np.uint8)


def warp_affine(
    image: np.ndarray,
    rotation: float,
    shear: float,
    zoom: tuple[float, float],
    shift: tuple[float, float],
) -> np.ndarray:
    """Apply an affine warp with bilinear interpolation, clamping out-of-bounds coordinates.

    Each output pixel's offset from the centre is zoomed, sheared, shifted and rotated, in that order, to get
    its source coordinates. Angles are in degrees and shifts are fractions of the image size.
    """
    height, width, _ = image.shape
    rotation = math.radians(rotation)
    shear = math.radians(shear)
    x = (np.arange(width) - (width - 1) / 2) * zoom[0]
    y = (np.arange(height)[:, None] - (height - 1) / 2) * zoom[1]
    x = x - y * math.sin(shear) + shift[0] * width
    y = y * math.cos(shear) + shift[1] * height
    x, y = x * math.cos(rotation) - y * math.sin(rotation), x * math.sin(
        rotation
    ) + y * math.cos(rotation)
    planes = np.moveaxis(image, 2, 0).astype(float, order="C")
    return np.moveaxis(
        sample_bilinear(planes, y + (height - 1) / 2, x + (width - 1) / 2), 0, 2
    )


def zoom_image(image: np.ndarray, factor: float) -> np.ndarray:
    """Scale the image bilinearly by `factor`, to a minimum size of 1x1. Empty images are returned unchanged."""
    height, width = (max(1, round(size * factor)) for size in image.shape[:2])
    return (
        to_uint8(resize_bilinear(image.astype(float), height, width))
        if image.size
        else image
    )
