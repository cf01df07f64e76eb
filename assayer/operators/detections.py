"""Object detection post-processing: tensor unpacking, labelling, anchor decoding and non-maximum suppression."""

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_size,
    array_union,
    bround,
    coalesce,
    col,
    collect_list,
    concat,
    desc,
    exists,
    exp,
    explode,
    first,
    format_string,
    get,
    greatest,
    inline,
    least,
    lit,
    pmod,
    posexplode,
    sort_array,
    struct,
    transform,
    try_divide,
    when,
)

from assayer.functions.columns import (
    columns_by_name,
    all_of,
    is_complete_array,
    lookup,
    named,
    nan_to_null,
    sigmoid,
)
from assayer.operators.ordering import top_k

PALETTE_SIZE = 125
CORNERS = ("x1", "y1", "x2", "y2")
# Face detector entry layout: batch, class, confidence and four normalized corner coordinates.
ENTRY_LENGTH = 7
CONFIDENCE_PLACE = 2
FIRST_CORNER_PLACE = 3


def _to_pixels(coordinate: Column, size_column: str) -> Column:
    """Convert a normalized coordinate to integer pixels, truncating toward zero without clipping."""
    return (coordinate.cast("double") * col(size_column)).try_cast("int")


def filter_by_confidence(threshold: float, with_boxes: bool) -> Column:
    """Zip a row's detection arrays into structs, keeping those with a class and a score of at least `threshold`."""

    def build_entry(score: Column, position: Column) -> Column:
        fields = {
            "position": position,
            "class_id": get("detection_classes", position),
            "score": nan_to_null(score),
        }
        if with_boxes:
            fields["box"] = get("detection_boxes", position)
        return struct(*[value.alias(name) for name, value in fields.items()])

    entries = transform(coalesce("detection_scores", array()), build_entry)
    return F.filter(
        entries,
        lambda entry: entry["class_id"].isNotNull() & (entry["score"] >= threshold),
    )


def label_detections(
    outputs_df: DataFrame,
    keys: Sequence[str],
    threshold: float,
    class_names: Mapping[int, str],
) -> DataFrame:
    """Return the pixel bounds, class name, palette index and caption of each confident detection with a complete box.

    Input rows are deduplicated by `keys`. Confidence filtering runs first, so only confident entries are shuffled.
    """
    detections = filter_by_confidence(threshold, with_boxes=True).alias("detections")
    deduped_df = outputs_df.select(
        *columns_by_name(keys), "photo_height", "photo_width", detections
    ).dropDuplicates(list(keys))
    valid_df = deduped_df.select("*", inline("detections")).filter(
        is_complete_array(col("box"), 4)
    )
    edges = {
        "top_px": "photo_height",
        "left_px": "photo_width",
        "bottom_px": "photo_height",
        "right_px": "photo_width",
    }
    class_name = lookup(col("class_id"), class_names)
    return valid_df.select(
        *columns_by_name(keys),
        "position",
        "class_id",
        class_name.alias("class_name"),
        "score",
        *[
            _to_pixels(col("box")[i], size_column).alias(edge)
            for i, (edge, size_column) in enumerate(edges.items())
        ],
        pmod("class_id", lit(PALETTE_SIZE)).alias("palette"),
        concat(class_name, format_string(": %.2f", bround("score", 2))).alias(
            "caption"
        ),
    )


def compare_detectors(
    outputs_df: DataFrame, model_a: str, model_b: str, threshold: float
) -> DataFrame:
    """Return both models' detection counts, count difference and mean scores per photo and class detected by either.

    A count is 0 if the model processed the photo without detecting the class, and null if it did not process it.
    """
    models = (model_a, model_b)
    detections = filter_by_confidence(threshold, with_boxes=False)
    model_aggs = [
        first(when(col("model_name") == model, detections), True).alias(model)
        for model in models
    ]
    photos_df = (
        outputs_df.filter(col("model_name").isin(*models))
        .groupBy("photo_id")
        .agg(*model_aggs)
    )
    class_ids = array_union(
        *[coalesce(named(model)["class_id"], array()) for model in models]
    )

    counts, means = {}, {}
    for model in models:
        scores = F.filter(
            named(model), lambda entry: entry["class_id"] == col("class_id")
        )["score"]
        counts[model] = array_size(scores).cast("bigint")
        means[model] = try_divide(
            aggregate(scores, lit(0.0), lambda total, score: total + score),
            counts[model],
        )
    return photos_df.withColumn("class_id", explode(class_ids)).select(
        "photo_id",
        "class_id",
        *[count.alias(f"{model}_count") for model, count in counts.items()],
        (counts[model_a] - counts[model_b]).alias("difference"),
        *[mean.alias(f"{model}_score") for model, mean in means.items()],
    )


def extract_face_boxes(
    frames_df: DataFrame, keep_columns: Sequence[str], threshold: float
) -> DataFrame:
    """Return one row with pixel coordinates per complete entry in `detections` with confidence above `threshold`."""
    entries_df = frames_df.select(
        "*", posexplode("detections").alias("position", "entry")
    )
    entry = col("entry")
    confidence = get(entry, CONFIDENCE_PLACE).cast("double")
    corners = [
        _to_pixels(entry[index], "width" if name.startswith("x") else "height").alias(
            name
        )
        for index, name in enumerate(CORNERS, start=FIRST_CORNER_PLACE)
    ]
    valid_df = entries_df.filter(
        is_complete_array(entry, ENTRY_LENGTH) & (confidence > threshold)
    )
    return valid_df.select(
        *columns_by_name(keep_columns),
        "position",
        confidence.alias("confidence"),
        *corners,
    )


@dataclass(frozen=True)
class AnchorLayout:
    """Anchor box configuration and offset variances for a single-shot detector (SSD; Liu et al., 2016)."""

    layers: int = 6
    min_scale: float = 0.2
    max_scale: float = 0.95
    ratios: Sequence[float] = (1.0, 2.0, 0.5, 3.0, 0.333)
    first_layer: Sequence[tuple[float, float]] = ((0.1, 1.0), (0.2, 2.0), (0.2, 0.5))
    centre_variance: float = 0.1
    size_variance: float = 0.2

    def sizes(self) -> list[list[list[float]]]:
        """Return the width and height of each anchor, indexed by layer and shape."""
        scale_step = (self.max_scale - self.min_scale) / (self.layers - 1)
        scales = [
            self.min_scale + scale_step * layer for layer in range(self.layers)
        ] + [1.0]
        shapes = [list(self.first_layer)] + [
            [(scale, ratio) for ratio in self.ratios]
            + [(math.sqrt(scale * next_scale), 1.0)]
            for scale, next_scale in zip(scales[1:-1], scales[2:], strict=True)
        ]
        return [
            [
                [size * math.sqrt(ratio), size / math.sqrt(ratio)]
                for size, ratio in layer
            ]
            for layer in shapes
        ]


def decode_anchors(
    outputs_df: DataFrame,
    keep_columns: Sequence[str],
    layout: AnchorLayout = AnchorLayout(),
) -> DataFrame:
    """Decode each complete entry in `anchors` into a row with its index, normalized box and per-class scores."""
    entries_df = outputs_df.select(
        *columns_by_name(keep_columns), posexplode("anchors").alias("anchor", "entry")
    )
    entry, size = col("entry"), col("size")
    entries_df = entries_df.withColumn(
        "size", get(get(lit(layout.sizes()), entry["layer"]), entry["shape"])
    )
    not_null_checks = [
        nan_to_null(entry[name]).isNotNull()
        for name in ("cell_x", "cell_y", "tx", "ty", "tw", "th")
    ]
    valid_df = entries_df.filter(
        all_of(
            [
                *not_null_checks,
                size.isNotNull(),
                entry["grid"] >= 1,
                is_complete_array(entry["logits"]),
            ]
        )
    )

    corners = {}
    for index, (axis, size_field) in enumerate((("x", "tw"), ("y", "th"))):
        cell_centre = (entry[f"cell_{axis}"] + 0.5) / entry["grid"]
        centre = cell_centre + layout.centre_variance * entry[f"t{axis}"] * size[index]
        half_size = size[index] * exp(layout.size_variance * entry[size_field]) / 2
        corners |= {f"{axis}1": centre - half_size, f"{axis}2": centre + half_size}
    scores = transform(entry["logits"].cast("array<double>"), sigmoid).alias("scores")
    return valid_df.select(
        *columns_by_name(keep_columns),
        "anchor",
        *[corners[name].alias(name) for name in CORNERS],
        scores,
    )


def _exceeds_iou(box: Column, other: Column, threshold: float) -> Column:
    """Check whether the intersection over union (IoU) of two boxes exceeds `threshold`. Both need an `area` field."""
    width, height = (
        least(box[f"{axis}2"], other[f"{axis}2"])
        - greatest(box[f"{axis}1"], other[f"{axis}1"])
        for axis in "xy"
    )
    intersection = width * height
    return (
        (width > 0)
        & (height > 0)
        & (
            nan_to_null(
                try_divide(intersection, box["area"] + other["area"] - intersection)
            )
            > threshold
        )
    )


def non_max_suppression(
    boxes_df: DataFrame,
    key: str,
    min_score: float = 0.01,
    iou_threshold: float = 0.6,
    max_detections: int = 100,
) -> DataFrame:
    """Apply per-class non-maximum suppression to `decode_anchors` output, returning up to `max_detections` per image.

    For each non-background class, the top `max_detections` boxes are processed in descending score order.
    A box is suppressed if its IoU with an already selected box of that class exceeds `iou_threshold`.
    """
    scored_df = boxes_df.select(
        "*", posexplode("scores").alias("class_id", "score")
    ).drop("scores")
    order_by = [desc("score"), col("class_id"), col("anchor")]
    filtered_df = scored_df.filter((col("class_id") > 0) & (col("score") > min_score))
    candidates_df = top_k(filtered_df, max_detections, order_by, [key, "class_id"])

    area = ((col("x2") - col("x1")) * (col("y2") - col("y1"))).alias("area")
    sorted_boxes = sort_array(
        collect_list(struct("rank", "anchor", "score", *CORNERS, area))
    ).alias("boxes")

    def append_unless_suppressed(selected: Column, box: Column) -> Column:
        is_suppressed = exists(
            selected, lambda other: _exceeds_iou(box, other, iou_threshold)
        )
        return when(is_suppressed, selected).otherwise(concat(selected, array(box)))

    selected_boxes = inline(
        aggregate("boxes", F.slice("boxes", 1, 0), append_unless_suppressed)
    )
    selected_df = (
        candidates_df.groupBy(key, "class_id")
        .agg(sorted_boxes)
        .select(key, "class_id", selected_boxes)
    )
    return top_k(selected_df, max_detections, order_by, [key]).select(
        key, "rank", "class_id", "anchor", "score", *CORNERS
    )
