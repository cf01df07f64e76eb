"""Tests that tracking in parallel blocks matches a sequential pass over each video."""

import random

import numpy as np
import pytest

from assayer.operators.tracking import boxes_to_xywh, build_observations, track_objects
from assayer.plans.frames.sql import OBJECT_TRACKING
from assayer.plans.frames.tracking import (
    appearance_tracking,
    object_tracking,
    object_tracking_stream,
)
from assayer.sources.keyed_table import KeyedTable
from assayer.sources.tables import read_table
from tests.awkward_rows import NOON, make_image_row
from tests.support import (
    assert_same_rows,
    append_table_file,
    get_physical_plan,
    run_sql,
    session_settings,
    stored,
    table_to_tuples,
    write_source,
)


def generate_random_walk_frames(seed):
    """Generate video frames covering dense and empty segments, a stationary detection, late starts and restarts."""
    rng, frames = random.Random(seed), []
    for video_id, (num_frames, max_detections, start_indices) in enumerate(
        [(90, 3, {0}), (70, 1, {17, 50}), (30, 2, set()), (3, 2, {1})]
    ):
        for index in range(num_frames):
            positions = [
                (rng.randrange(14), rng.randrange(14))
                for _ in range(rng.randint(0, max_detections))
            ]
            positions = (
                [] if 25 <= index < 45 else positions + [(0, 0)] * (video_id == 0)
            )
            frames.append(
                {
                    "video_id": video_id,
                    "frame_no": index**2,
                    "captured_at": NOON,
                    "height": 16,
                    "width": 16,
                    "detections": [
                        [0, 1, 0.5, x / 16, y / 16, (x + 3) / 16, (y + 3) / 16]
                        for x, y in positions
                    ],
                    "start_box": [6, 6, 4, 4] if index in start_indices else None,
                }
            )
    return frames


@pytest.mark.parametrize("block_frames", [1, 4, 45, 150])
def test_tracks_are_independent_of_block_size(spark, tmp_path, block_frames):
    frames = generate_random_walk_frames(block_frames)
    source = write_source(
        tmp_path, video_frames=frames + frames[::7] + frames[-1:] * 200
    )
    tracks = track_objects(
        build_observations(read_table(spark, source, "video_frames")), block_frames
    )
    expected = table_to_tuples(run_sql(source, OBJECT_TRACKING))
    assert {row[2] for row in expected} == {"start", "tracked", "lost"}
    assert_same_rows(boxes_to_xywh(tracks), expected)


def test_reports_videos_without_start_box(spark, tmp_path):
    object_tracking(
        spark,
        write_source(tmp_path / "in", video_frames=generate_random_walk_frames(0)),
        str(tmp_path),
    )
    assert stored(tmp_path, "unmarked_videos") == [{"video_id": 2}]


def test_appearance_tracking_ignores_same_color_distractor(
    spark, tmp_path, many_slices
):
    background = np.random.default_rng(0).integers(0, 100, (30, 60, 3))
    background[22:28, 50:55] = (40, 130, 250)
    frames, expected = [], []
    for frame_no in range(20):
        image = background.copy()
        box = (3 + frame_no, 4 + frame_no // 4, 5, 6)
        if frame_no != 9:
            image[box[1] : box[1] + 6, box[0] : box[0] + 5] = (40, 130, 250)
        image_fields = {} if frame_no == 14 else make_image_row(image)
        frames += [
            {
                "video_id": 1,
                "frame_no": frame_no,
                "start_box": box if frame_no == 2 else None,
                **image_fields,
            }
        ] * 2
        if frame_no >= 2:
            track_state = (
                ("lost", *[None] * 4)
                if frame_no in (9, 14)
                else ("start" if frame_no == 2 else "tracked", *box)
            )
            expected.append((1, frame_no, *track_state))
    assert_same_rows(
        appearance_tracking(spark, write_source(tmp_path, video_frames=frames[::-1])),
        expected,
    )


def test_appearance_tracking_matches_ground_truth_boxes(spark, tmp_path):
    rng = np.random.default_rng(1)
    frames = []
    true_boxes = {}
    for video_id in range(12):
        color = rng.integers(150, 250, 3)
        size = rng.integers(6, 11, 2)
        top_left = np.array([20, 14])
        for frame_no in range(25):
            image = rng.integers(0, 170, (40, 56, 3))
            top_left = (top_left + rng.integers(-2, 3, 2)).clip(0, 28)
            x, y, w, h = true_boxes[video_id, frame_no] = [
                *top_left.tolist(),
                *size.tolist(),
            ]
            image[y : y + h, x : x + w] = color + rng.integers(-5, 6, (h, w, 3))
            start_box = None if frame_no else true_boxes[video_id, frame_no]
            frames.append(
                {
                    "video_id": video_id,
                    "frame_no": frame_no,
                    "start_box": start_box,
                    **make_image_row(image),
                }
            )
    tracks = appearance_tracking(
        spark, write_source(tmp_path, video_frames=frames)
    ).collect()
    errors = [
        np.abs(np.subtract(row[3:], true_boxes[row.video_id, row.frame_no])).max()
        for row in tracks
    ]
    assert len(errors) == len(true_boxes) and max(errors) <= 1


def test_in_order_frame_avoids_reading_full_video_history(spark, tmp_path, monkeypatch):
    base_frame = {
        "video_id": 1,
        "height": 16,
        "width": 16,
        "detections": [[0, 1, 0.5, 0, 0, 0.25, 0.25]],
    }
    frames = [
        {**base_frame, "frame_no": i, "start_box": None if i else [0, 0, 4, 4]}
        for i in range(3001)
    ]
    source = append_table_file(tmp_path / "in", "video_frames", frames[:-1])
    output = str(tmp_path / "out")
    object_tracking_stream(spark, source, output)
    history_dfs = []
    original_latest = KeyedTable._latest

    def spy_on_latest(table, history):
        history_dfs.append(history)
        return original_latest(table, history)

    monkeypatch.setattr(KeyedTable, "_latest", spy_on_latest)
    tracks = object_tracking_stream(
        spark, append_table_file(source, "video_frames", frames[-1:]), output
    )
    assert tracks.where("status = 'tracked'").count() == 3000
    assert sum(history.count() for history in history_dfs) <= 3
    with session_settings(spark, {"spark.sql.maxMetadataStringLength": "1000"}):
        assert "GreaterThan(frame_no,3000)" in get_physical_plan(history_dfs[0])


def test_appearance_tracking_agrees_with_detection_tracking(spark, source):
    detection_tracks = run_sql(source, OBJECT_TRACKING).to_pandas()
    joined = (
        appearance_tracking(spark, source)
        .toPandas()
        .merge(detection_tracks, on=["video_id", "frame_no"], how="outer")
    )
    assert len(joined) == len(detection_tracks) and joined.status_x.notna().all()
    tracked = joined[(joined.status_y == "tracked") & (joined.video_id > 0)]
    assert (
        np.hypot(tracked.x_x - tracked.x_y, tracked.y_x - tracked.y_y) < 3
    ).mean() > 0.7
