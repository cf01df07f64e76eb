"""Single-object video tracking, initialised from a manually annotated bounding box."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count

from assayer.catalog import job
from assayer.operators.appearance import appearance_observations
from assayer.operators.tracking import (
    FRAME_KEYS,
    boxes_to_xywh,
    build_observations,
    track_objects,
    start_box_corners,
)
from assayer.sources.tables import read_table, write_tables
from assayer.streaming.feeds import read_table_stream
from assayer.streaming.tracks import upsert_tracks
from assayer.workspace import materialize, output_folder


@job
def object_tracking(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Link overlapping detections and return the object's bounding box or 'lost' status for each frame.

    Writes the tracks and a table of videos with no annotated start box.
    """
    frames = read_table(spark, source, "video_frames")
    annotation_counts = frames.groupBy("video_id").agg(
        count(start_box_corners()).alias("marks")
    )
    tables = {
        "tracks": lambda: boxes_to_xywh(track_objects(build_observations(frames))),
        "unmarked_videos": annotation_counts.filter("marks = 0").select("video_id"),
    }
    return write_tables(spark, output_folder(spark, output, "object_tracking"), tables)[
        "tracks"
    ]


@job
def object_tracking_stream(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Upsert the `object_tracking` tracks from a stream of frames, revising them when frames arrive late."""
    output_dir = output_folder(spark, output, "object_tracking_stream")
    frames = read_table_stream(
        spark,
        source,
        "video_frames",
        [*FRAME_KEYS, "height", "width", "detections", "start_box"],
        output_dir,
    )
    return boxes_to_xywh(upsert_tracks(frames, f"{output_dir}/tracks"))


@job
def appearance_tracking(
    spark: SparkSession, source: str, min_similarity: float = 0.3
) -> DataFrame:
    """Return the object's bounding box or 'lost' status for each frame, using only pixel data.

    A search window near the previous box matches if its colour similarity to the object is at least `min_similarity`.
    """
    observations = appearance_observations(
        read_table(spark, source, "video_frames"), min_similarity
    )
    return boxes_to_xywh(track_objects(materialize(observations)))
