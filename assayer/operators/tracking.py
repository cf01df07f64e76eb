"""Single-object tracking for videos of any length.

Each frame's box depends on the previous one, but the data can be skewed: one fixed camera may account for a large
share of all frames. Long videos are therefore split into bounded blocks whose entry boxes are computed in parallel:

1. Find each block's candidate exit boxes: the few boxes that nothing later in the block overlaps.
2. Propagate each candidate through the following blocks until one changes it. This gives a small
   transition table from (block, entry box) to exit box.
3. Compose that table with itself (pointer jumping) to resolve every block's actual entry box in O(log n) joins.

The result matches a sequential pass over the whole video. Boxes are arrays of x1, y1, x2, y2 in
pixels, and an empty array represents a track that has not started.
"""

from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_max,
    array_position,
    array_repeat,
    arrays_zip,
    coalesce,
    col,
    collect_list,
    concat,
    exists,
    explode,
    expr,
    greatest,
    inline,
    isnotnull,
    isnull,
    least,
    lit,
    sequence,
    size,
    sort_array,
    struct,
    transform,
    try_divide,
    when,
)

from assayer.functions.columns import all_of, is_complete_array
from assayer.operators.detections import ENTRY_LENGTH, FIRST_CORNER_PLACE
from assayer.operators.ordering import split_by_group_size
from assayer.workspace import as_table, materialize

FRAME_KEYS = ["video_id", "frame_no"]
FRAMES_PER_BLOCK = 4096
_BLOCK_KEYS = ["video_id", "block"]
_STATE_KEYS = [*_BLOCK_KEYS, "entry"]


def start_box_corners() -> Column:
    """Convert `start_box` (x, y, w, h) to corner coordinates, or null unless it has exactly those four values."""
    box = col("start_box").cast("array<double>")
    return when(
        is_complete_array(box, 4),
        array(box[0], box[1], box[0] + box[2], box[1] + box[3]),
    )


def build_observations(frames: DataFrame) -> DataFrame:
    """Return each frame's annotated `start` box, if any, and its complete detections as `candidates`."""

    def to_pixel_box(detection: Column) -> Column:
        dimensions = enumerate(
            ("width", "height", "width", "height"), start=FIRST_CORNER_PLACE
        )
        return array(
            *[
                detection[index].cast("double") * col(dimension)
                for index, dimension in dimensions
            ]
        )

    complete_detections = F.filter(
        "detections", lambda detection: is_complete_array(detection, ENTRY_LENGTH)
    )
    candidates = when(
        isnotnull("width") & isnotnull("height"),
        transform(complete_detections, to_pixel_box),
    )
    return frames.select(
        *FRAME_KEYS, start_box_corners().alias("start"), candidates.alias("candidates")
    )


def _let(value: Column, func: Callable[[Column], Column]) -> Column:
    """Apply `func` to `value`, evaluating `value` only once however often `func` references it."""
    return transform(array(value), lambda computed: func(computed))[0]


def _null_box() -> Column:
    return lit(None).cast("array<double>")


def _intersection_sides(box: Column, other: Column) -> list[Column]:
    return [
        least(box[axis + 2], other[axis + 2]) - greatest(box[axis], other[axis])
        for axis in (0, 1)
    ]


def _intersects(box: Column, other: Column) -> Column:
    return all_of(side > 0 for side in _intersection_sides(box, other))


def _iou(box: Column, other: Column) -> Column:
    """Compute the intersection over union (IoU) of two boxes, which must intersect."""
    width, height = _intersection_sides(box, other)
    total_area = sum(
        (corners[2] - corners[0]) * (corners[3] - corners[1])
        for corners in (box, other)
    )
    return try_divide(width * height, total_area - width * height)


def _next_box(box: Column, frame: Column) -> Column:
    """Return the frame's `start` box if set, else the overlapping candidate with the highest IoU with `box`."""

    def with_sort_key(candidate: Column, index: Column) -> Column:
        return struct(_iou(box, candidate), -index, candidate.alias("box"))

    overlapping = F.filter(
        frame["candidates"], lambda candidate: _intersects(box, candidate)
    )
    return coalesce(
        frame["start"],
        when(size(box) > 0, array_max(transform(overlapping, with_sort_key))["box"]),
    )


def _tracked_boxes() -> Column:
    """Return the tracked box, or null, for each frame in `frames`, starting from the `entry` box."""

    def make_state(box: Column, history: Column) -> Column:
        return struct(box.alias("box"), history.alias("found"))

    def step(acc: Column, frame: Column) -> Column:
        def update_state(box: Column) -> Column:
            return make_state(
                coalesce(box, acc["box"]), concat(acc["found"], array(box))
            )

        return _let(_next_box(acc["box"], frame), update_state)

    return aggregate(
        "frames", make_state(col("entry"), array_repeat(_null_box(), 0)), step
    )["found"]


def _exit_box() -> Column:
    """Return the final box after tracking `entry` through `frames`, or null if no frame updates it."""

    def step(last_box: Column, frame: Column) -> Column:
        return coalesce(_next_box(coalesce(last_box, "entry"), frame), last_box)

    return aggregate("frames", _null_box(), step)


def _candidate_exit_boxes() -> Column:
    """Return the boxes in a block's `frames` that could be its exit box."""

    def step(exit_boxes: Column, frame: Column) -> Column:
        new_boxes = F.filter(
            coalesce(frame["candidates"], array()), lambda box: _intersects(box, box)
        )
        non_overlapping = F.filter(
            exit_boxes,
            lambda box: ~exists(
                new_boxes, lambda candidate: _intersects(box, candidate)
            ),
        )
        return when(
            frame["start"].isNull(), concat(non_overlapping, new_boxes)
        ).otherwise(array(frame["start"]))

    return aggregate("frames", array_repeat(_null_box(), 0), step)


def _not_started_state() -> Column:
    return array().cast("array<double>")


def _initial_states(blocks: DataFrame) -> DataFrame:
    return blocks.filter("block = 0").select(
        *_BLOCK_KEYS, _not_started_state().alias("entry")
    )


def _build_transitions(blocks: DataFrame) -> DataFrame:
    """Map each possible entry box of a block to the `exit` box passed on to `next_block`."""
    exit_boxes = blocks.select(
        *_BLOCK_KEYS, explode(_candidate_exit_boxes()).alias("entry")
    )
    pending = materialize(
        exit_boxes.withColumn("block", col("block") + 1)
        .union(_initial_states(blocks))
        .distinct()
    )
    results, lookahead = [], 1
    while not pending.isEmpty():
        target_block = explode(sequence("origin", col("origin") + lookahead - 1))
        states = pending.withColumnRenamed("block", "origin").withColumn(
            "block", target_block
        )
        states_with_frames = (
            states.select(_STATE_KEYS).distinct().join(blocks, _BLOCK_KEYS)
        )
        results.append(
            materialize(
                states_with_frames.select(*_STATE_KEYS, _exit_box().alias("changed"))
            )
        )
        unchanged = states.join(results[-1].filter(isnull("changed")), _STATE_KEYS)
        unresolved = (
            unchanged.groupBy("video_id", "origin", "entry")
            .count()
            .filter(col("count") == lookahead)
        )
        pending = as_table(
            unresolved.selectExpr("video_id", f"origin + {lookahead} AS block", "entry")
        )
        lookahead *= 2
    transitions = reduce(DataFrame.union, results).dropDuplicates(_STATE_KEYS)
    return transitions.selectExpr(
        *_STATE_KEYS, "block + 1 AS next_block", "coalesce(changed, entry) AS exit"
    )


def _resolve_entry_boxes(blocks: DataFrame) -> DataFrame:
    """Resolve each block's actual `entry` box by pointer jumping, doubling the transition length each iteration."""
    (last_block,) = blocks.agg(F.max("last_block")).first()
    source_blocks = blocks.filter("block = 0 OR block < last_block")
    resolved = _initial_states(source_blocks)
    transitions = _build_transitions(source_blocks)
    for _ in range(last_block.bit_length()):
        transitions = as_table(transitions)
        resolved = as_table(
            resolved.union(
                resolved.join(transitions, _STATE_KEYS).select(
                    "video_id", "next_block", "exit"
                )
            )
        )
        next_transitions = transitions.toDF(
            "video_id", "next_block", "exit", "far_block", "far_exit"
        )
        composed = transitions.join(
            next_transitions, ["video_id", "next_block", "exit"]
        )
        transitions = composed.select(*_STATE_KEYS, "far_block", "far_exit").toDF(
            *transitions.columns
        )
    return resolved


def track_objects(
    observations: DataFrame, block_frames: int = FRAMES_PER_BLOCK
) -> DataFrame:
    """Return each frame's `status` and `box`, tracking in `frame_no` order from the video's first `start` box.

    A frame with a `start` box (re)starts the track. Otherwise, the candidate with the highest IoU with the last
    box is 'tracked', with ties going to the earliest. If none overlaps, the frame is 'lost' and the last box
    is retained for matching later frames. Frames are deduplicated.
    """
    frames = sort_array(collect_list(struct("frame_no", "start", "candidates"))).alias(
        "frames"
    )
    short_videos, long_videos = split_by_group_size(
        observations, ["video_id"], "frame_no", block_frames
    )
    segments = short_videos.groupBy("video_id").agg(
        _not_started_state().alias("entry"), frames
    )
    if long_videos is not None:
        block_exprs = (
            f"place div {block_frames} AS block",
            f"(length - 1) div {block_frames} AS last_block",
        )
        blocks = materialize(
            long_videos.groupBy("video_id", *map(expr, block_exprs)).agg(frames)
        )
        segments = segments.union(
            blocks.join(_resolve_entry_boxes(blocks), _BLOCK_KEYS).select(
                segments.columns
            )
        )
    steps = arrays_zip(col("frames").alias("frame"), _tracked_boxes().alias("box"))
    segments = segments.select("video_id", "entry", steps.alias("steps"))
    start_position = when(size("entry") > 0, 1).otherwise(
        array_position(transform("steps.box", isnotnull), True)
    )
    active_steps = when(
        start_position > 0, F.slice("steps", start_position.cast("int"), size("steps"))
    )
    status = (
        when(isnotnull("frame.start"), "start")
        .when(isnotnull("box"), "tracked")
        .otherwise("lost")
    )
    tracks = segments.select("video_id", inline(active_steps))
    return tracks.select("video_id", "frame.frame_no", status.alias("status"), "box")


def boxes_to_xywh(tracks: DataFrame) -> DataFrame:
    """Convert each tracked box from corner coordinates to `x`, `y`, `w` and `h` columns."""
    x1, y1, x2, y2 = (col("box")[index] for index in range(4))
    return tracks.select(
        *FRAME_KEYS,
        "status",
        x1.alias("x"),
        y1.alias("y"),
        (x2 - x1).alias("w"),
        (y2 - y1).alias("h"),
    )
