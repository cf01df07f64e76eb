"""Incrementally update object tracks from a stream with late and duplicate frames."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnotnull, lit, max_by

from assayer.operators.joins import broadcast_if_small
from assayer.operators.tracking import FRAME_KEYS, build_observations, track_objects
from assayer.sources.keyed_table import KeyedTable
from assayer.streaming.upserts import upsert_stream
from assayer.workspace import materialize

_TRACK_TABLE_SCHEMA = (
    "video_id bigint, frame_no bigint, start array<double>, candidates array<array<double>>,"
    " status string, box array<double>, box_frame bigint"
)
# Sentinel frame number for each video's head row, which stores its latest box and that box's frame number.
_HEAD_FRAME_NO = 2**63 - 1


def _extract_observations(batch: DataFrame) -> DataFrame:
    return build_observations(batch).dropDuplicates(FRAME_KEYS)


def _get_latest_boxes(boxes_df: DataFrame) -> DataFrame:
    agg_exprs = F.max("frame_no").alias("frame_no"), max_by("box", "frame_no").alias(
        "box"
    )
    return boxes_df.filter(isnotnull("box")).groupBy("video_id").agg(*agg_exprs)


def _recompute_tracks(new: DataFrame, stored: KeyedTable) -> DataFrame:
    """Recompute each video's track from its earliest new frame, initialized with the last box before it."""
    videos_df = materialize(
        new.groupBy("video_id").agg(F.min("frame_no").alias("since"))
    )
    subsequent_df = materialize(stored.look_up(videos_df, after="since"))
    affected_df = materialize(
        new.union(
            subsequent_df.filter(col("frame_no") < _HEAD_FRAME_NO).select(new.columns)
        ).dropDuplicates(FRAME_KEYS)
    )
    heads_df = subsequent_df.filter(col("frame_no") == _HEAD_FRAME_NO).join(
        videos_df, "video_id"
    )
    initial_boxes_df = heads_df.filter("box_frame < since").select(
        "video_id", col("box_frame").alias("frame_no"), "box"
    )
    # Earlier history is only needed when a new frame is at or before the frame of the video's latest box.
    late_videos_df = materialize(
        heads_df.filter("box_frame >= since").select("video_id", "since")
    )
    history_df = (
        stored.look_up(late_videos_df)
        .join(broadcast_if_small(late_videos_df), "video_id")
        .filter("frame_no < since")
    )
    initial_boxes_df = materialize(
        initial_boxes_df.union(_get_latest_boxes(history_df))
    )
    start_frames_df = initial_boxes_df.withColumnRenamed("box", "start")
    tracks_df = materialize(
        track_objects(
            affected_df.unionByName(start_frames_df, allowMissingColumns=True)
        )
    )
    new_heads_df = _get_latest_boxes(tracks_df).withColumns(
        {"box_frame": col("frame_no"), "frame_no": lit(_HEAD_FRAME_NO)}
    )
    return affected_df.join(tracks_df, FRAME_KEYS, "left").unionByName(
        new_heads_df, allowMissingColumns=True
    )


def upsert_tracks(frames_df: DataFrame, path: str) -> DataFrame:
    """Upsert tracks from a stream of frames, producing the same result as in-order processing.

    The table stores each frame's candidate boxes and tracking result, without pixels, so that subsequent
    frames can be recomputed when a late frame arrives. In-order frames trigger no reprocessing.
    """
    table = KeyedTable(frames_df.sparkSession, path, _TRACK_TABLE_SCHEMA, FRAME_KEYS)
    tracks_df = upsert_stream(
        frames_df, table, condense=_extract_observations, revise=_recompute_tracks
    )
    return tracks_df.filter(isnotnull("status")).select(*FRAME_KEYS, "status", "box")
