"""Test non-maximum suppression (NMS) against a greedy reference, and the detection jobs' data quality reports."""

from collections import defaultdict

from assayer.plans.detections.objects import overlap_suppression, photo_detection_labels
from assayer.plans.detections.poses import pose_skeletons
from assayer.plans.detections.sql import ANCHOR_DECODING
from tests.support import assert_same_rows, run_sql, stored, table_to_tuples


def _iou(a, b):
    intersection = max(0, min(a[2], b[2]) - max(a[0], b[0])) * max(
        0, min(a[3], b[3]) - max(a[1], b[1])
    )
    return intersection / (
        (a[2] - a[0]) * (a[3] - a[1]) + (b[2] - b[0]) * (b[3] - b[1]) - intersection
    )


def test_nms_matches_greedy_reference(spark, source):
    candidates = defaultdict(list)
    detections_by_photo = defaultdict(list)
    for photo_id, anchor, *box, scores in table_to_tuples(
        run_sql(source, ANCHOR_DECODING)
    ):
        for class_id, score in enumerate(scores):
            if class_id and score > 0.01:
                candidates[photo_id, class_id].append((-score, class_id, anchor, box))
    for (photo_id, _), detections in candidates.items():
        selected = []
        for candidate in sorted(detections)[:100]:
            if all(_iou(candidate[3], other[3]) <= 0.6 for other in selected):
                selected.append(candidate)
        detections_by_photo[photo_id] += selected
    expected = [
        (photo_id, rank, class_id, anchor, -neg_score, *box)
        for photo_id, detections in detections_by_photo.items()
        for rank, (neg_score, class_id, anchor, box) in enumerate(
            sorted(detections)[:100], start=1
        )
    ]
    assert_same_rows(overlap_suppression(spark, source), expected)


def test_labels_apply_threshold_and_class_names_and_report_length_mismatches(
    spark, awkward, tmp_path
):
    boxes_df = photo_detection_labels(
        spark, awkward, str(tmp_path), threshold=0.6, class_names={9: "raft"}
    )
    assert table_to_tuples(boxes_df.filter("photo_id < 0").select("caption")) == [
        ("raft: 0.62",)
    ]
    length_mismatches = [
        tuple(row.values())
        for row in stored(tmp_path, "uneven_lists")
        if row["photo_id"] < 0
    ]
    assert length_mismatches == [(-1, "hourglass", 9, 11, 10)]
    assert (tmp_path / "boxes" / "model_name=resnet").is_dir()


def test_reports_invalid_heatmaps(spark, awkward, tmp_path):
    pose_skeletons(spark, awkward, str(tmp_path))
    assert {
        row["joint"]
        for row in stored(tmp_path, "unusable_maps")
        if row["photo_id"] == -2
    } == set(range(3, 14))
