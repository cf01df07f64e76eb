"""Per-frame jobs: image filters, face detection and model inference."""

from collections.abc import Collection, Sequence

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, struct, when

from assayer.catalog import job
from assayer.operators.detections import CORNERS, extract_face_boxes
from assayer.operators.images import (
    CAMERA_FILTERS,
    IMAGE_COLUMNS,
    CameraFilters,
    crop_and_zoom,
    is_valid_image,
    with_crop_box,
)
from assayer.operators.inference import Network, run_inference
from assayer.operators.tracking import FRAME_KEYS
from assayer.sources.tables import (
    read_table,
    repartition_small_scan,
    write_table,
    write_tables,
)
from assayer.streaming.feeds import (
    append_to_table,
    deduplicate_stream,
    read_table_stream,
)
from assayer.workspace import output_folder


def quarter_means(batch: np.ndarray) -> dict[str, np.ndarray]:
    """Average-pool each channel into quadrants, as a parameter-free model that summarises a frame's layout."""
    batch_size, channels, height, width = batch.shape
    row_pooled = batch.reshape(batch_size, channels, 2, height // 2, width).mean(
        axis=3, dtype=float
    )
    return {
        "quarter_means": row_pooled.reshape(
            batch_size, channels, 2, 2, width // 2
        ).mean(axis=4)
    }


# Uses the same input size and channel means as the face detection network.
QUARTER_MEANS_NETWORK = Network(
    lambda: quarter_means, height=300, width=300, means=(104, 117, 123), mirror=True
)


def _find_unreadable_frames(frames: DataFrame) -> DataFrame:
    return (
        frames.filter(~is_valid_image())
        .select(*FRAME_KEYS, *IMAGE_COLUMNS[:3])
        .distinct()
    )


@job
def frame_batch_inference(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    network: Network = QUARTER_MEANS_NETWORK,
) -> DataFrame:
    """Preprocess each frame and run a single-output `network` on it. Also writes a table of unreadable frames."""
    frames = read_table(spark, source, "video_frames")
    write_table(
        _find_unreadable_frames(frames),
        f"{output_folder(spark, output, 'frame_batch_inference')}/unreadable_frames",
    )
    # Deduplicate after inference to shuffle the outputs instead of the pixels.
    outputs = run_inference(repartition_small_scan(frames), FRAME_KEYS, network).select(
        *FRAME_KEYS, col("values").alias("outputs")
    )
    return outputs.dropDuplicates(FRAME_KEYS)


@job
def face_detection_stream(
    spark: SparkSession, source: str, output: str | None = None, threshold: float = 0.7
) -> DataFrame:
    """Stream deduplicated face boxes above the confidence `threshold` to a table, in pixel coordinates."""
    output_dir = output_folder(spark, output, "face_detection_stream")
    frames = read_table_stream(
        spark,
        source,
        "video_frames",
        [*FRAME_KEYS, "height", "width", "detections"],
        output_dir,
    )
    return append_to_table(
        deduplicate_stream(
            extract_face_boxes(frames, FRAME_KEYS, threshold), [*FRAME_KEYS, "position"]
        ),
        output_dir,
        "faces",
    )


@job
def face_crop_export(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    threshold: float = 0.7,
    zoom: float = 2,
    box: Sequence[int | str] = CORNERS,
) -> DataFrame:
    """Crop each face above the confidence `threshold`, scale it by `zoom`, and write the crops to a table.

    `box` gives the crop corners as fixed pixel coordinates or SQL expressions over each face's `x1`, `y1`, `x2` and
    `y2`, such as "x1 - 4" for a margin. Also writes tables of unreadable frames and faces whose crop is empty.
    """
    frames = read_table(spark, source, "video_frames")
    face_keys = [*FRAME_KEYS, "position"]
    faces = extract_face_boxes(
        frames.filter(is_valid_image()), [*FRAME_KEYS, *IMAGE_COLUMNS], threshold
    )
    corners = [expr(str(coord)) for coord in box]
    tables = {
        # Deduplicate after cropping to shuffle the crops instead of the full frames.
        "face_crops": crop_and_zoom(
            faces, [*face_keys, "confidence"], corners, zoom
        ).dropDuplicates(face_keys),
        "empty_crops": with_crop_box(faces, corners)
        .filter("NOT has_crop")
        .select(*face_keys, *CORNERS)
        .distinct(),
        "unreadable_frames": _find_unreadable_frames(frames),
    }
    return write_tables(
        spark, output_folder(spark, output, "face_crop_export"), tables
    )["face_crops"]


@job
def camera_filter_stream(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    filters: Collection[str] = CAMERA_FILTERS,
) -> DataFrame:
    """Mirror incoming frames, apply the blur, edge and corner `filters`, and append the results to a table.

    Unreadable frames are quarantined unchanged in the table's `readable=false` partition.
    """
    camera_filters = CameraFilters(filters)
    output_dir = output_folder(spark, output, "camera_filter_stream")
    frames = deduplicate_stream(
        read_table_stream(
            spark, source, "video_frames", [*FRAME_KEYS, *IMAGE_COLUMNS], output_dir
        ),
        FRAME_KEYS,
    )
    validation_cols = {
        "readable": is_valid_image(),
        "quarantined": when(~is_valid_image(), struct(*IMAGE_COLUMNS)),
    }
    filtered = camera_filters.apply(
        frames.withColumns(validation_cols), [*FRAME_KEYS, *validation_cols]
    )
    return (
        append_to_table(filtered, output_dir, "frames", partition_by=["readable"])
        .filter("readable")
        .drop(*validation_cols)
    )
