"""Colour-based appearance matching for tracking an annotated object without a detector.

A ratio histogram (Swain and Ballard, 1991) is built from the annotated frame: for each colour, the fraction
of its pixels inside the bounding box. Each later frame is searched independently for the windows with the
highest backprojection scores, so pixel processing runs in parallel regardless of video length.
"""

from collections.abc import Iterator, Sequence

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, isnotnull

from assayer.functions.filters import window_sums
from assayer.functions.pixels import to_bgr
from assayer.operators.images import IMAGE_COLUMNS, map_images
from assayer.operators.joins import broadcast_if_small
from assayer.operators.ordering import last_non_null, with_window_columns
from assayer.operators.tracking import FRAME_KEYS, start_box_corners
from assayer.workspace import materialize

_COLOR_LEVELS = 16
_MAX_WEIGHT = 255
_APPEARANCE_SCHEMA = "appearance struct<height: int, width: int, colors: array<int>, weights: array<int>, score: bigint>"


def _quantize_colors(image: np.ndarray) -> np.ndarray:
    return (to_bgr(image) // (256 // _COLOR_LEVELS)) @ np.array(
        [_COLOR_LEVELS**2, _COLOR_LEVELS, 1]
    )


def _extract_appearance(image: np.ndarray, box: Sequence[float]) -> Iterator[tuple]:
    left, top, right, bottom = (max(0, int(edge)) for edge in box)
    quantized = _quantize_colors(image)
    roi = quantized[top:bottom, left:right]
    colors, counts = np.unique(roi, return_counts=True)
    weights = _MAX_WEIGHT * counts // np.bincount(quantized.ravel())[colors]
    yield ((*roi.shape, colors.tolist(), weights.tolist(), int(counts @ weights)),)


def _find_matching_windows(
    image: np.ndarray, appearance: dict, min_similarity: float
) -> Iterator[list[float]]:
    """Yield non-overlapping windows scoring at least `min_similarity` times the annotated box's score, best first."""
    height = appearance["height"]
    width = appearance["width"]
    if not appearance["score"] or height > image.shape[0] or width > image.shape[1]:
        return
    weights = np.zeros(_COLOR_LEVELS**3, dtype=int)
    weights[appearance["colors"]] = appearance["weights"]
    scores = window_sums(weights[_quantize_colors(image)], height, width)
    while scores.max() >= min_similarity * appearance["score"]:
        top, left = divmod(int(scores.argmax()), scores.shape[1])
        yield [left, top, left + width, top + height]
        scores[
            max(0, top - height + 1) : top + height,
            max(0, left - width + 1) : left + width,
        ] = -1


def appearance_observations(
    frames_df: DataFrame, min_similarity: float = 0.3
) -> DataFrame:
    """Return the `start` box and matching `candidates` per distinct frame, from each video's first annotation onward."""

    def find_candidates(image: np.ndarray, appearance: dict) -> Iterator[tuple]:
        yield (list(_find_matching_windows(image, appearance, min_similarity)),)

    frames_df = frames_df.select(
        *FRAME_KEYS, *IMAGE_COLUMNS, start_box_corners().alias("start")
    )
    empty_appearance = ((0, 0, [], [], 0),)
    appearances_df = map_images(
        frames_df.filter(isnotnull("start")),
        FRAME_KEYS,
        _extract_appearance,
        _APPEARANCE_SCHEMA,
        ["start"],
        empty_appearance,
    )
    timeline_df = (
        frames_df.select(FRAME_KEYS)
        .distinct()
        .join(appearances_df.dropDuplicates(FRAME_KEYS), FRAME_KEYS, "left")
    )
    filled_df = with_window_columns(
        timeline_df,
        ["video_id"],
        [col("frame_no")],
        sought=last_non_null(col("appearance")),
    )
    search_df = frames_df.join(
        broadcast_if_small(
            materialize(filled_df.select(*FRAME_KEYS, "sought").dropna())
        ),
        FRAME_KEYS,
    )
    # Deduplicate after the search to shuffle candidate boxes instead of pixel data.
    candidates_df = map_images(
        search_df,
        [*FRAME_KEYS, "start"],
        find_candidates,
        "candidates array<array<double>>",
        ["sought"],
        (None,),
    )
    return candidates_df.dropDuplicates(FRAME_KEYS)
