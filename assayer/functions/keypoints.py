"""SIFT keypoints for a single greyscale image (Lowe, 2004). Points are represented as complex numbers x + iy."""

import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from assayer.functions.filters import gaussian_blur
from assayer.functions.pixels import sample_bilinear, resize_bilinear

# Standard SIFT parameters.
_LEVELS_PER_OCTAVE = 3
_SIGMA = 1.6
_MIN_CONTRAST = 0.04 / _LEVELS_PER_OCTAVE
_EDGE_RATIO = 10
_BORDER = 5
_ORIENTATION_BINS = 36
_BLOB_BATCH_SIZE = 128


class Keypoint(NamedTuple):
    """A SIFT keypoint: centre and diameter in pixels, orientation in degrees, contrast response and descriptor."""

    x: float
    y: float
    size: float
    angle: float
    response: float
    descriptor: np.ndarray


def find_keypoints(image: np.ndarray) -> list[Keypoint]:
    """Return the keypoints of a greyscale image with values in [0, 1], sorted by descending response."""
    sigmas = _SIGMA * 2 ** (np.arange(_LEVELS_PER_OCTAVE + 3) / _LEVELS_PER_OCTAVE)
    upsampled = resize_bilinear(
        image.astype(np.float32), 2 * image.shape[0], 2 * image.shape[1]
    )
    base = gaussian_blur(upsampled, math.sqrt(_SIGMA**2 - 1))
    pixel_size = 0.5
    keypoints = []
    while min(base.shape) > 2 * _BORDER:
        octave = [base]
        for incremental_sigma in np.sqrt(np.diff(sigmas**2)):
            octave.append(gaussian_blur(octave[-1], incremental_sigma))
        keypoints += _find_octave_keypoints(np.array(octave), pixel_size)
        base = octave[_LEVELS_PER_OCTAVE][::2, ::2]
        pixel_size = 2 * pixel_size
    return sorted(keypoints, key=lambda keypoint: -keypoint.response)


def _find_octave_keypoints(octave: np.ndarray, pixel_size: float) -> Iterator[Keypoint]:
    """Yield the keypoints of one octave, computing descriptors in batches of blobs at the same scale level."""
    levels, ys, xs, responses = _detect_blobs(np.diff(octave, axis=0))
    centres = xs + 1j * ys
    sigmas = _SIGMA * 2 ** (levels / _LEVELS_PER_OCTAVE)
    for level, plane in enumerate(octave):
        level_indexes = np.flatnonzero(levels.round() == level)
        for start in range(0, len(level_indexes), _BLOB_BATCH_SIZE):
            batch = level_indexes[start : start + _BLOB_BATCH_SIZE]
            blob_indexes, angles = _dominant_orientations(
                plane, centres[batch], sigmas[batch]
            )
            batch = batch[blob_indexes]
            # The upsampled image's first pixel is offset by -0.25 pixels from the original's.
            geometry = (
                xs[batch] * pixel_size - 0.25,
                ys[batch] * pixel_size - 0.25,
                2 * sigmas[batch] * pixel_size,
            )
            descriptors = _compute_descriptors(
                plane, centres[batch], sigmas[batch], angles
            )
            yield from map(
                Keypoint, *geometry, np.degrees(angles), responses[batch], descriptors
            )


def _detect_blobs(dog_planes: np.ndarray) -> np.ndarray:
    """Return the levels, ys, xs and contrasts of difference-of-Gaussians (DoG) extrema, rejecting edge responses."""
    margin = _BORDER - 1
    cubes = sliding_window_view(
        dog_planes[:, margin:-margin, margin:-margin], (3, 3, 3)
    )
    centre_values = cubes[..., 1, 1, 1]
    is_candidate = np.abs(centre_values) > _MIN_CONTRAST / 2
    for before, after in (
        (cubes[..., 1, 1, 0], cubes[..., 1, 1, 2]),
        (cubes[..., 1, 0, 1], cubes[..., 1, 2, 1]),
    ):
        is_candidate &= (centre_values - before) * (centre_values - after) >= 0
    coords = np.argwhere(is_candidate)
    cubes = cubes[is_candidate]
    is_extremum = (cubes * np.sign(cubes[:, 1:2, 1:2, 1:2])).reshape(-1, 3**3).argmax(
        axis=1
    ) == 3**3 // 2
    coords = coords[is_extremum] + (1, _BORDER, _BORDER)
    cubes = cubes[is_extremum].astype(float)
    # Fit a quadratic to each neighbourhood to refine the blob's position and scale to sub-pixel accuracy.
    gradients = np.stack(np.gradient(cubes, axis=(1, 2, 3), edge_order=2), axis=1)
    gradient = gradients[..., 1, 1, 1]
    hessian = np.stack(np.gradient(gradients, axis=(2, 3, 4)), axis=1)[..., 1, 1, 1]
    offsets = -(np.linalg.pinv(hessian) @ gradient[:, :, None])[:, :, 0]
    contrast = np.abs(cubes[:, 1, 1, 1] + (gradient * offsets).sum(axis=1) / 2)
    hessian_2d = hessian[:, 1:, 1:]
    is_not_edge = _EDGE_RATIO * np.linalg.trace(hessian_2d) ** 2 < (
        _EDGE_RATIO + 1
    ) ** 2 * np.linalg.det(hessian_2d)
    is_valid = (
        is_not_edge & (contrast >= _MIN_CONTRAST) & (np.abs(offsets) < 1).all(axis=1)
    )
    return np.column_stack([coords + offsets, contrast])[is_valid].T


def _orientation_histograms(
    plane: np.ndarray,
    centres: np.ndarray,
    steps: np.ndarray,
    window_sigma: float,
    num_bins: int,
    pooled: int,
) -> np.ndarray:
    """Build gradient orientation histograms on a 16x16 grid around each centre, scaled and rotated by its step.

    Magnitudes are Gaussian-weighted by distance and linearly interpolated between adjacent bins.
    Each group of `pooled` consecutive grid points produces one histogram.
    """
    offsets = np.arange(18) - 8.5
    grid = offsets + 1j * offsets[:, None]
    points = centres[:, None, None] + steps[:, None, None] * grid
    (patches,) = sample_bilinear(plane[None], points.imag, points.real).astype(
        np.float32
    )
    dx = patches[:, 1:-1, 2:] - patches[:, 1:-1, :-2]
    dy = patches[:, 2:, 1:-1] - patches[:, :-2, 1:-1]
    weights = (
        np.hypot(dx, dy) * np.exp(-np.abs(grid[1:-1, 1:-1] / window_sigma) ** 2 / 2)
    ).ravel()
    bin_positions = np.arctan2(dy, dx).ravel() * (num_bins / math.tau) + num_bins
    lower_bin = bin_positions.astype(int)
    hist_starts = np.arange(len(bin_positions)) // pooled * num_bins
    upper_weight = bin_positions - lower_bin
    size = len(bin_positions) // pooled * num_bins
    hist = np.bincount(
        hist_starts + lower_bin % num_bins, weights * (1 - upper_weight), size
    )
    return (
        hist
        + np.bincount(
            hist_starts + (lower_bin + 1) % num_bins, weights * upper_weight, size
        )
    ).reshape(-1, num_bins)


def _dominant_orientations(
    plane: np.ndarray, centres: np.ndarray, sigmas: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the blob index and angle of each orientation histogram peak reaching 80% of that blob's maximum."""
    hist = _orientation_histograms(
        plane, centres, sigmas / 2, 3, _ORIENTATION_BINS, pooled=16 * 16
    )
    smoothed = sum(
        weight * np.roll(hist, shift, axis=1)
        for shift, weight in enumerate([1, 4, 6, 4, 1], start=-2)
    )
    left = np.roll(smoothed, 1, axis=1)
    right = np.roll(smoothed, -1, axis=1)
    blob_indexes, bins = peaks = np.nonzero(
        (smoothed > left)
        & (smoothed >= right)
        & (smoothed >= 0.8 * smoothed.max(axis=1, keepdims=True))
    )
    refined_bins = (
        bins + (left - right)[peaks] / (left - 2 * smoothed + right)[peaks] / 2
    )
    return (
        blob_indexes,
        (refined_bins + _ORIENTATION_BINS)
        % _ORIENTATION_BINS
        * math.tau
        / _ORIENTATION_BINS,
    )


def _compute_descriptors(
    plane: np.ndarray, centres: np.ndarray, sigmas: np.ndarray, angles: np.ndarray
) -> np.ndarray:
    """Compute descriptors of 4x4 cells by 8 orientations, clipped for lighting robustness and scaled to [0, 255]."""
    hist = _orientation_histograms(
        plane, centres, 0.75 * sigmas * np.exp(1j * angles), 8, 8, pooled=1
    )
    cell_weights = np.maximum(
        0, 1 - np.abs((np.arange(16) - 1.5) / 4 - np.arange(4)[:, None])
    )
    descriptors = (
        cell_weights @ (cell_weights @ hist.reshape(-1, 16, 8)).reshape(-1, 16, 32)
    ).reshape(len(centres), -1)
    clipped = np.minimum(
        descriptors, 0.2 * np.linalg.norm(descriptors, axis=1, keepdims=True)
    )
    return (
        np.minimum(512 * clipped / np.linalg.norm(clipped, axis=1, keepdims=True), 255)
        .round()
        .astype(np.int16)
    )
