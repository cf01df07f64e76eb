"""Extract joints and limbs from the heat maps of a pose estimation model."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_max,
    array_position,
    col,
    floor,
    get,
    lit,
    posexplode,
    sequence,
    size,
    struct,
    transform,
    when,
)

from assayer.functions.batches import matrix_literal
from assayer.functions.columns import is_complete_array

NUM_JOINTS = 15
# Joint index pairs for each limb: head, neck, both arms, chest and both legs.
LIMBS = (
    (0, 1),
    (1, 2),
    (2, 3),
    (3, 4),
    (1, 5),
    (5, 6),
    (6, 7),
    (1, 14),
    (14, 8),
    (8, 9),
    (9, 10),
    (14, 11),
    (11, 12),
    (12, 13),
)


def locate_joints(outputs: DataFrame, threshold: float = 0.1) -> DataFrame:
    """Return one row per photo with a `joints` array of each heat map's peak `confidence` and pixel `x` and `y`.

    Coordinates are null unless the peak exceeds `threshold`. All three fields are null if the heat map is
    missing or invalid. Heat maps are reduced to their peaks before deduplication, so they are never shuffled.
    """

    def get_first_heat_map(joint: Column) -> Column:
        return get(
            "heat_maps", array_position("heat_maps.joint", joint).cast("int") - 1
        )

    def find_peak(heat_map: Column) -> Column:
        probs = heat_map["probs"]
        height = heat_map["height"]
        width = heat_map["width"]
        is_valid = (
            (height > 0)
            & (width > 0)
            & (size(probs) == height.cast("bigint") * width)
            & is_complete_array(probs)
        )
        peak_index = (array_position(probs, array_max(probs)) - 1).alias("place")
        fields = (
            array_max(probs).cast("double").alias("confidence"),
            height.alias("height"),
            width.alias("width"),
        )
        return when(is_valid, struct(peak_index, *fields))

    def to_photo_coordinates(peak: Column) -> Column:
        column = peak["place"] % peak["width"]
        row = floor(peak["place"] / peak["width"])
        x, y = (
            column * col("photo_width") / peak["width"],
            row * col("photo_height") / peak["height"],
        )
        x, y = (
            when(peak["confidence"] > threshold, floor(value).cast("int"))
            for value in (x, y)
        )
        return struct(
            peak["confidence"].alias("confidence"), x.alias("x"), y.alias("y")
        )

    heat_maps = transform(sequence(lit(0), lit(NUM_JOINTS - 1)), get_first_heat_map)
    joints = transform(transform(heat_maps, find_peak), to_photo_coordinates)
    return outputs.select("photo_id", joints.alias("joints")).dropDuplicates(
        ["photo_id"]
    )


def keypoints(poses: DataFrame) -> DataFrame:
    """Explode the output of `locate_joints` into one row per photo and `joint`."""
    peaks = poses.select("photo_id", posexplode("joints").alias("joint", "peak"))
    return peaks.select("photo_id", "joint", "peak.*")


def limbs(poses: DataFrame) -> DataFrame:
    """Return one row per photo and `limb` for which both joints were detected."""
    pairs = poses.select(
        "*", posexplode(matrix_literal(LIMBS, "int")).alias("limb", "ends")
    )
    endpoints = {"a": col("ends")[0], "b": col("ends")[1]}
    coordinates = [
        col("joints")[joint][axis].alias(f"{axis}_{end}")
        for end, joint in endpoints.items()
        for axis in "xy"
    ]
    joint_indices = [joint.alias(f"joint_{end}") for end, joint in endpoints.items()]
    return pairs.select("photo_id", "limb", *joint_indices, *coordinates).dropna(
        subset=["x_a", "x_b"]
    )
