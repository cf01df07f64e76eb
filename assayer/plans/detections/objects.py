"""Object detection jobs that post-process the raw outputs of three detectors."""

from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_size, col

from assayer.catalog import job
from assayer.operators.detections import (
    compare_detectors,
    decode_anchors,
    label_detections,
    non_max_suppression,
)
from assayer.sources.tables import read_table, write_table
from assayer.workspace import run_concurrently, output_folder

DETECTORS = ("hourglass", "resnet")
# Maps the detectors' class IDs to names.
CLASS_NAMES = {
    1: "person",
    2: "bicycle",
    3: "car",
    4: "motorcycle",
    5: "airplane",
    6: "bus",
    7: "train",
    8: "truck",
    9: "boat",
}
_RUN_KEYS = ["photo_id", "model_name"]


@job
def photo_detection_labels(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    threshold: float = 0.3,
    class_names: Mapping[int, str] = CLASS_NAMES,
) -> DataFrame:
    """Write both models' detections that meet `threshold` as labelled, captioned pixel boxes, partitioned by model.

    Also reports the rows whose box, score and class arrays differ in length.
    """
    folder = output_folder(spark, output, "photo_detection_labels")
    model_outputs = read_table(spark, source, "net_outputs").filter(
        col("model_name").isin(*DETECTORS)
    )
    lengths = [
        array_size(f"detection_{name}").alias(name)
        for name in ("boxes", "scores", "classes")
    ]
    length_mismatches = (
        model_outputs.select(*_RUN_KEYS, *lengths)
        .filter("NOT (boxes <=> scores AND scores <=> classes)")
        .distinct()
    )
    boxes = label_detections(model_outputs, _RUN_KEYS, threshold, class_names)
    writes = [
        partial(write_table, boxes, f"{folder}/boxes", ["model_name"]),
        partial(write_table, length_mismatches, f"{folder}/uneven_lists"),
    ]
    return run_concurrently(spark, writes)[0]


@job
def detector_comparison(
    spark: SparkSession, source: str, threshold: float = 0.3
) -> DataFrame:
    """Compare the two models' detections per photo and class."""
    return compare_detectors(
        read_table(spark, source, "net_outputs"), *DETECTORS, threshold
    )


@job
def anchor_decoding(spark: SparkSession, source: str) -> DataFrame:
    """Decode the single-shot detector's anchor offsets and logits into boxes with class scores."""
    model_outputs = read_table(spark, source, "net_outputs").filter(
        col("model_name") == "ssd"
    )
    return decode_anchors(
        model_outputs.select("photo_id", "anchors").dropDuplicates(["photo_id"]),
        ["photo_id"],
    )


@job
def overlap_suppression(spark: SparkSession, source: str) -> DataFrame:
    """Return the single-shot detector's final detections per photo after non-maximum suppression."""
    return non_max_suppression(anchor_decoding(spark, source), "photo_id")
