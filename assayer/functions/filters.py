"""Spatial filters for a single image: blurring, gradients, edge detection and corner detection."""

from collections.abc import Callable, Iterator

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from assayer.functions.pixels import grey

Border = Callable[[np.ndarray, int], np.ndarray]
"""A border mode, which maps possibly out-of-bounds indexes to valid indexes on an axis of the given size."""


def repeated(indexes: np.ndarray, size: int) -> np.ndarray:
    """Clamp indexes to the axis, replicating the edge pixel."""
    return np.minimum(np.maximum(indexes, 0), size - 1)


def reflected(indexes: np.ndarray, size: int) -> np.ndarray:
    """Reflect indexes until they are in bounds, without repeating the edge pixel."""
    return np.abs((indexes + size - 1) % max(2 * size - 2, 1) - (size - 1))


def pad_planes(planes: np.ndarray, pad_width: int, border_mode: Border) -> np.ndarray:
    """Pad the planes with `pad_width` pixels on every side."""
    rows, columns = (
        border_mode(np.arange(-pad_width, size + pad_width), size)
        for size in planes.shape[:2]
    )
    return planes.take(rows, axis=0).take(columns, axis=1)


def window_sums(planes: np.ndarray, height: int, width: int) -> np.ndarray:
    """Sum every `height` x `width` window that fits entirely inside the planes, using an integral image."""
    integral = np.zeros(
        (planes.shape[0] + 1, planes.shape[1] + 1, *planes.shape[2:]), dtype=np.int64
    )
    integral[1:, 1:] = planes.cumsum(axis=0, dtype=np.int64).cumsum(axis=1)
    strip_sums = integral[height:] - integral[:-height]
    return strip_sums[:, width:] - strip_sums[:, :-width]


def box_sums(planes: np.ndarray, kernel_size: int) -> np.ndarray:
    """Sum the square window centred on each pixel, with reflected borders. `kernel_size` must be odd."""
    return window_sums(
        pad_planes(planes, kernel_size // 2, reflected), kernel_size, kernel_size
    )


def box_blur(image: np.ndarray, kernel_size: int) -> np.ndarray:
    """Replace each pixel with the rounded mean of the square window centred on it. `kernel_size` must be odd."""
    return (
        (box_sums(image, kernel_size) + kernel_size**2 // 2) // kernel_size**2
    ).astype(np.uint8)


def gaussian_blur(plane: np.ndarray, sigma: float) -> np.ndarray:
    """Blur a floating-point plane with a Gaussian kernel of standard deviation `sigma`, with reflected borders."""
    radius = round(4 * sigma)
    kernel = np.exp(-((np.arange(-radius, radius + 1) / sigma) ** 2) / 2).astype(
        plane.dtype
    )
    plane = pad_planes(plane, radius, reflected)
    for _ in range(2):
        plane = np.einsum(
            "yxw,w->xy",
            sliding_window_view(plane, len(kernel), axis=0),
            kernel / kernel.sum(),
        ).copy()
    return plane


def sobel(planes: np.ndarray, border_mode: Border) -> tuple[np.ndarray, np.ndarray]:
    """Compute the unscaled 3x3 Sobel derivatives in x (rightward) and y (downward)."""
    padded = pad_planes(planes, 1, border_mode).astype(np.int32)
    dx = padded[:, 2:] - padded[:, :-2]
    dy = padded[2:] - padded[:-2]
    return dx[:-2] + 2 * dx[1:-1] + dx[2:], dy[:, :-2] + 2 * dy[:, 1:-1] + dy[:, 2:]


def canny(image: np.ndarray, low_threshold: int, high_threshold: int) -> np.ndarray:
    """Return the Canny edge mask: gradient maxima above `low_threshold` connected to one above `high_threshold`."""
    height, width, _ = image.shape
    dx, dy = sobel(image, repeated)
    magnitudes = np.abs(dx) + np.abs(dy)
    max_channel = magnitudes.argmax(axis=2)
    padded = np.zeros((height + 2, width + 2), dtype=np.int32)
    padded[1:-1, 1:-1] = np.take_along_axis(
        magnitudes, max_channel[:, :, None], axis=2
    )[:, :, 0]

    rows, columns = np.nonzero(padded[1:-1, 1:-1] > low_threshold)
    gx, gy = (
        derivative[rows, columns, max_channel[rows, columns]] for derivative in (dx, dy)
    )
    flat, row_stride = padded.ravel(), width + 2
    indexes = (rows + 1) * row_stride + columns + 1
    strength = flat[indexes]
    # A gradient is within 22.5 degrees of an axis if |gx| + |gy| is below sqrt(2) times its component on that axis.
    is_horizontal = strength**2 < 2 * gx**2
    is_vertical = strength**2 < 2 * gy**2
    offset = np.where(
        is_horizontal,
        1,
        np.where(is_vertical, row_stride, row_stride + np.sign(gx * gy)),
    )
    before = flat[indexes - offset]
    after = flat[indexes + offset]
    is_local_max = (strength > before) & np.where(
        is_horizontal | is_vertical, strength >= after, strength > after
    )

    edges = _flood_fill(
        indexes[is_local_max & (strength > high_threshold)],
        indexes[is_local_max],
        padded.shape,
    )
    return edges[1:-1, 1:-1]


def _neighbour_offsets(row_stride: int) -> list[int]:
    """Return the index offsets of a pixel's eight neighbours in a flattened plane of width `row_stride`."""
    return [row_stride * dy + dx for dy in (-1, 0, 1) for dx in (-1, 0, 1) if dy or dx]


def _flood_fill(
    seeds: np.ndarray, candidates: np.ndarray, shape: tuple[int, int]
) -> np.ndarray:
    """Return a mask of the pixels reachable from `seeds` via `candidates`, both flat indexes of interior pixels."""
    unvisited, visited = np.zeros((2, shape[0] * shape[1]), dtype=bool)
    unvisited[candidates] = True
    frontier = seeds
    offsets = _neighbour_offsets(shape[1])
    while len(frontier):
        visited[frontier], unvisited[frontier] = True, False
        neighbours = (frontier[:, None] + offsets).ravel()
        frontier = np.unique(neighbours[unvisited[neighbours]])
    return visited.reshape(shape)


def find_local_maxima(
    values: np.ndarray, threshold: float
) -> tuple[np.ndarray, np.ndarray]:
    """Return the rows and columns of local maxima above `threshold`, strongest first, excluding the border."""
    rows, columns = np.nonzero(values[1:-1, 1:-1] > threshold)
    flat, row_stride = values.ravel(), values.shape[1]
    indexes = (rows + 1) * row_stride + columns + 1
    indexes = indexes[
        flat[indexes]
        >= flat[np.add.outer(_neighbour_offsets(row_stride), indexes)].max(axis=0)
    ]
    return np.divmod(indexes[np.argsort(-flat[indexes], kind="stable")], row_stride)


def detect_corners(
    image: np.ndarray,
    block_size: int,
    quality_level: float,
    min_distance: float,
    max_corners: int,
) -> Iterator[tuple[int, int, float]]:
    """Yield (x, y, response) for the strongest corners at least `min_distance` apart (Shi and Tomasi, 1994)."""
    gx, gy = sobel(grey(image), reflected)
    a, b, c = (
        box_sums(product, block_size).astype(float)
        for product in (gx * gx, gx * gy, gy * gy)
    )
    response = (a + c - np.sqrt((a - c) ** 2 + 4 * b**2)) / 2
    rows, columns = find_local_maxima(response, quality_level * response.max())
    for _ in range(max_corners):
        if not len(rows):
            return
        yield int(columns[0]), int(rows[0]), float(response[rows[0], columns[0]])
        is_far_enough = (rows[1:] - rows[0]) ** 2 + (
            columns[1:] - columns[0]
        ) ** 2 >= min_distance**2
        rows = rows[1:][is_far_enough]
        columns = columns[1:][is_far_enough]
