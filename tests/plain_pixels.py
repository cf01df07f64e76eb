"""Slow, per-pixel reference implementations used to validate the vectorized image operations."""

import math
from fractions import Fraction

import numpy as np

from tests.support import read_rows


def load_decodable_images(source, table_name, *key_cols):
    images = {}
    for row in read_rows(source, table_name):
        shape = row["height"] or 0, row["width"] or 0, row["channels"]
        if (
            min(shape[:2]) > 0
            and shape[2] in (1, 3)
            and len(row["pixels"] or b"") == math.prod(shape)
        ):
            images[tuple(row[key] for key in key_cols)] = np.array(
                list(row["pixels"])
            ).reshape(shape)
    return images


def image_to_bytes(image):
    return bytes(int(value) for value in np.ravel(image))


def clamp(index, size):
    return min(max(index, 0), size - 1)


def bounce(index, size):
    while size > 1 and not 0 <= index < size:
        index = -index if index < 0 else 2 * (size - 1) - index
    return clamp(index, size)


def correlate(plane, kernel, border_fn):
    radius = len(kernel) // 2
    result = np.zeros(plane.shape, dtype=np.int64)
    offsets = range(-radius, radius + 1)
    rows, columns = (
        [[border_fn(i + offset, size) for offset in offsets] for i in range(size)]
        for size in plane.shape
    )
    for y, x in np.ndindex(plane.shape):
        result[y, x] = (plane[rows[y]][:, columns[x]] * kernel).sum()
    return result


def gradients(plane, border_fn):
    sobel_kernel = np.array([[-1, 0, 1], [-2, 0, 2], [-1, 0, 1]])
    return correlate(plane, sobel_kernel, border_fn), correlate(
        plane, sobel_kernel.T, border_fn
    )


def split_channels(image):
    return [image[:, :, min(channel, image.shape[2] - 1)] for channel in range(3)]


def grey(image):
    blue, green, red = split_channels(image)
    return (299 * red + 587 * green + 114 * blue + 500) // 1000


def count_edge_pixels(image):
    channel_gradients = [gradients(plane, clamp) for plane in split_channels(image)]
    max_gradients = {
        pixel: max(
            ((gx[pixel], gy[pixel]) for gx, gy in channel_gradients),
            key=lambda g: abs(g[0]) + abs(g[1]),
        )
        for pixel in np.ndindex(image.shape[:2])
    }
    magnitudes = {pixel: abs(gx) + abs(gy) for pixel, (gx, gy) in max_gradients.items()}
    candidates = set()
    for (y, x), (gx, gy) in max_gradients.items():
        angle = math.degrees(math.atan2(abs(gy), abs(gx)))
        magnitude = magnitudes[y, x]
        dy, dx = (
            (0, 1)
            if angle < 22.5
            else (1, 0) if angle > 67.5 else (1, 1) if gx * gy > 0 else (1, -1)
        )
        before = magnitudes.get((y - dy, x - dx), 0)
        after = magnitudes.get((y + dy, x + dx), 0)
        if (
            magnitude > 80
            and magnitude > before
            and (magnitude > after if dx and dy else magnitude >= after)
        ):
            candidates.add((y, x))
    edges = [pixel for pixel in candidates if magnitudes[pixel] > 150]
    candidates -= set(edges)
    for y, x in edges:
        neighbours = {
            (y + dy, x + dx) for dy in (-1, 0, 1) for dx in (-1, 0, 1)
        } & candidates
        candidates -= neighbours
        edges += neighbours
    return len(edges)


def detect_corners(image, block_size, quality_level, min_distance, max_corners):
    gx, gy = gradients(grey(image), bounce)
    a, b, c = (
        correlate(product, np.ones((block_size, block_size), int), bounce)
        for product in (gx * gx, gx * gy, gy * gy)
    )
    response = (a + c - np.sqrt((a - c) ** 2 + 4 * b**2)) / 2
    candidates = [
        (-response[y, x], y, x)
        for y in range(1, image.shape[0] - 1)
        for x in range(1, image.shape[1] - 1)
        if quality_level * response.max()
        < response[y, x]
        == response[y - 1 : y + 2, x - 1 : x + 2].max()
    ]
    corners = []
    for _, y, x in sorted(candidates):
        if len(corners) < max_corners and all(
            math.dist((x, y), corner[:2]) >= min_distance for corner in corners
        ):
            corners.append((x, y, response[y, x]))
    return corners


def _linear_interpolation_weights(position, size):
    return np.maximum(0, 1 - np.abs(np.arange(size) - clamp(position, size)))


def sample_bilinear(image, y, x):
    return np.einsum(
        "y,yxc,x->c",
        _linear_interpolation_weights(y, image.shape[0]),
        image,
        _linear_interpolation_weights(x, image.shape[1]),
    )


def stretch(image, height, width):
    row_weights, col_weights = (
        np.array(
            [
                _linear_interpolation_weights(
                    (index + 0.5) * src_size / dst_size - 0.5, src_size
                )
                for index in range(dst_size)
            ]
        )
        for src_size, dst_size in zip(image.shape, (height, width), strict=False)
    )
    return np.dstack(
        [
            row_weights @ image[:, :, channel] @ col_weights.T
            for channel in range(image.shape[2])
        ]
    )


def area_resize(image, height, width):
    def compute_overlaps(src_size, dst_size):
        i, j = np.indices((dst_size, src_size))
        return (
            np.minimum((i + 1) * src_size, (j + 1) * dst_size)
            - np.maximum(i * src_size, j * dst_size)
        ).clip(0)

    row_weights = compute_overlaps(image.shape[0], height)
    col_weights = compute_overlaps(image.shape[1], width)
    sums = np.dstack(
        [
            row_weights @ image[:, :, channel] @ col_weights.T
            for channel in range(image.shape[2])
        ]
    )
    unique_sums, inverse = np.unique(sums, return_inverse=True)
    area = image.shape[0] * image.shape[1]
    return np.array(
        [
            math.floor(Fraction(int(total), area) + Fraction(1, 2))
            for total in unique_sums
        ]
    )[inverse]
