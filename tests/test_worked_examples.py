"""Tests of rule-heavy jobs against hand-computed results, with one case per rule."""

import math
from datetime import UTC, datetime

import numpy as np
import pytest
from pyspark.sql.functions import col

from assayer.catalog import get_all_jobs
from assayer.functions.batches import create_small_dataframe
from assayer.operators.distributions import histogram
from assayer.operators.search import Search
from assayer.sources.json_lines import parse_json_object
from tests.awkward_rows import make_image_row
from tests.support import assert_same_rows, stored, table_to_tuples, write_source

JOBS = get_all_jobs()
# The words, posts and authors in this module are synthetic test data.
LEXICON = [
    {"is_negation": False, "is_stop": False, **entry}
    for entry in (
        {"word": "good", "polarity": 0.5, "subjectivity": 0.25, "valence": 2.0},
        {"word": "bad", "polarity": -0.75, "valence": -1.0},
        {"word": "very", "intensity": 1.5, "boost": 0.5},
        {"word": "not", "is_negation": True},
        {"word": "isn't", "is_negation": True},
        {"word": "the", "is_stop": True},
    )
]


def _make_timestamp(day, hour=0):
    return datetime(2022, 12, day, hour, tzinfo=UTC)


def _write_posts_source(directory, texts):
    posts = [
        {"post_id": post_id, "posted_at": _make_timestamp(1), "content": text}
        for post_id, text in enumerate(texts)
    ]
    return write_source(directory, posts=posts + posts[:1], lexicon=LEXICON)


def test_polarity(spark, tmp_path):
    cases = {
        "GOOD!": (1, 0.5, 0.25, "Positive"),
        "very good": (1, 0.75, 0.375, "Positive"),
        "very bad": (1, -1.0, 0.0, "Negative"),
        "isn’t good": (1, -0.25, 0.25, "Negative"),
        "not very bad": (1, 0.5, 0.0, "Positive"),
        "not not good": (1, -0.25, 0.25, "Negative"),
        "not so good": (1, 0.5, 0.25, "Positive"),
        "very good, bad": (2, 0.0, 0.1875, "Neutral"),
        "@good goodness": (0, 0.0, 0.0, "Neutral"),
        None: (0, None, None, None),
    }
    expected = [(post_id, *scores) for post_id, scores in enumerate(cases.values())]
    assert_same_rows(
        JOBS["post_polarity"](spark, _write_posts_source(tmp_path, cases)), expected
    )


def test_valence(spark, tmp_path):
    # Maps text to (total score, positive weight, neutral weight, negative weight).
    cases = {
        "good.": (2, 3, 0, 0),
        "GOOD": (2, 3, 0, 0),
        "GOOD day": (2.733, 3.733, 1, 0),
        "very very very bad": (-2.425, 0, 3, 3.425),
        "not a bit good": (-1.48, 0, 3, 2.48),
        "not not good": (1.0952, 2.0952, 2, 0),
        "not in the least good": (2, 3, 4, 0),
        "good But bad": (-0.5, 2, 1, 2.5),
        "good bad!!!!!!": (2.168, 4.168, 0, 2),
        "hello!": (0, 0, 1, 0),
        "!?": (0, 0, 0, 0),
    }
    expected = [
        (
            post_id,
            total / math.sqrt(total**2 + 15),
            *[100 * weight / (sum(weights) or 1) for weight in weights],
        )
        for post_id, (total, *weights) in enumerate(cases.values())
    ]
    assert_same_rows(
        JOBS["post_valence"](spark, _write_posts_source(tmp_path, [*cases, None])),
        expected,
    )


def test_collocations(spark, tmp_path):
    texts = (
        ["Good crew's", "warm meal the good"] * 12
        + ["bad seat", "cold tea the bad"] * 10
        + ["warm tea"] * 9
    )
    likelihood_ratio = 2 * 24 * math.log(2)
    expected = [
        ("Positive", "good", "crew", 12, likelihood_ratio),
        ("Positive", "warm", "meal", 12, likelihood_ratio),
    ]
    assert_same_rows(
        JOBS["sentiment_collocations"](spark, _write_posts_source(tmp_path, texts)),
        expected,
    )


def test_sentiment_report_handles_null_empty_and_duplicate_posts(spark, tmp_path):
    rows = [
        (1, "good tea"),
        (1, "good tea"),
        (2, "good tea"),
        (3, "the tea"),
        (4, None),
        (5, ""),
        (6, "@tea"),
    ]
    rows += [(None, "bad tea's"), (None, "bad tea's")]
    posts = [
        {
            "post_id": post_id,
            "posted_at": _make_timestamp(1),
            "content": text,
            "username": "bot",
        }
        for post_id, text in rows
    ]
    source = write_source(tmp_path / "in", posts=posts, lexicon=LEXICON)
    output = tmp_path / "out"
    report = JOBS["post_sentiment_report"](
        spark, source, str(output), [Search("from:bot", name="all")]
    )

    def read_output(name):
        return spark.read.parquet(str(output / name)).drop("topic")

    positive = (0.5, 0.25)
    neutral = (0.0, 0.0)
    negative = (-0.75, 0.0)
    shares = [
        ("Positive", 2, 2 / 7, *positive),
        ("Neutral", 3, 3 / 7, *neutral),
        ("Negative", 1, 1 / 7, *negative),
    ]
    assert_same_rows(report.drop("topic"), [*shares, (None, 1, 1 / 7, None, None)])
    scores = [(post_id, 1, *positive, "Positive") for post_id in (1, 2)] + [
        (post_id, 0, *neutral, "Neutral") for post_id in (3, 5, 6)
    ]
    assert_same_rows(
        read_output("polarity"),
        [*scores, (4, 0, None, None, None), (None, 1, *negative, "Negative")],
    )
    assert_same_rows(
        read_output("top_stems"), [(1, "tea", 4), (2, "good", 2), (3, "bad", 1)]
    )
    assert_same_rows(
        read_output("polarity_grid"),
        [(15, 5, 2), (10, 0, 3), (2, 0, 1), (None, None, 1)],
    )
    terms = [("Positive", 1, "good", 2), ("Positive", 2, "tea", 2)]
    terms += [("Negative", 1, "bad", 1), ("Negative", 2, "tea", 1)]
    assert_same_rows(read_output("term_weights"), [(*term, 1.0) for term in terms])


def test_searches_that_share_a_term(spark, tmp_path):
    rows = [
        (1, _make_timestamp(5, 23), "tea"),
        (2, _make_timestamp(6), "Tea!"),
        (3, _make_timestamp(6), "#tea"),
    ]
    rows += [(4, _make_timestamp(7), "tea"), (5, _make_timestamp(6), "tea_")]
    posts = [
        {
            "post_id": post_id,
            "posted_at": ts,
            "content": text,
            "username": f"Bot{post_id}",
        }
        for post_id, ts, text in rows * 2
    ]
    searches = [
        Search("tea", "2022-12-06", "2022-12-07", name="day"),
        Search("tea", newest=2),
        Search("from:bot5"),
    ]
    results = JOBS["post_search"](
        spark, write_source(tmp_path, posts=posts), [*searches, Search("from:bot")]
    )
    expected = [
        ("day", 1, 3),
        ("day", 2, 2),
        ("tea", 1, 4),
        ("tea", 2, 3),
        ("from:bot5", 1, 5),
    ]
    assert_same_rows(results.select("search", "rank", "post_id"), expected)


def test_period_comparison(spark, tmp_path):
    rows = [
        (1, _make_timestamp(14), "delayed the delays"),
        (2, _make_timestamp(21), "crews delay"),
        (2, _make_timestamp(21), "crews delay"),
    ]
    posts = [
        {"post_id": post_id, "posted_at": ts, "content": f"@QuorvaneAir {text}"}
        for post_id, ts, text in rows
    ]
    source = write_source(tmp_path / "in", posts=posts, lexicon=LEXICON)
    expected = [("delay", 2, 3, 1.0, 0.75, 4 / 3), ("crew", 0, 1, 0.0, 0.25, 0.0)]
    assert_same_rows(
        JOBS["post_period_comparison"](spark, source, str(tmp_path)), expected
    )
    assert [
        len(stored(tmp_path, f"hits/search={name}")) for name in ("week", "year")
    ] == [1, 2]
    empty_week_result = JOBS["post_period_comparison"](
        spark, write_source(source, posts=posts[1:])
    )
    assert_same_rows(
        empty_week_result, [(stem, 0, 1, None, 0.5, None) for stem in ("crew", "delay")]
    )


def test_roc_curve_and_sensitivity(spark, tmp_path):
    score_counts = [
        (0.9, 0, 17),
        (0.8, 1, 1),
        (0.7, 1, 1),
        (0.6, 1, 0),
        (0.5, 0, 1),
        (0.4, 1, 0),
        (math.nan, 1, 1),
    ]
    labelled_scores = [
        (score, label)
        for score, negatives, positives in score_counts
        for label in [0] * negatives + [1] * positives
    ]
    cases = [
        {"model_name": "m", "label": label, "score": score}
        for score, label in [*labelled_scores, (0.95, 2)]
    ]
    source = write_source(
        tmp_path,
        eval_cases=[*cases, {"model_name": "one class", "label": 1, "score": 0.5}],
    )
    points = [
        (None, 0, 0),
        (0.9, 0, 17),
        (0.7, 2, 19),
        (0.6, 3, 19),
        (0.5, 3, 20),
        (0.4, 4, 20),
    ]
    expected = [
        ("m", index, score, fp, tp, fp / 4, tp / 20)
        for index, (score, fp, tp) in enumerate(points)
    ]
    assert_same_rows(JOBS["roc_curve"](spark, source), expected)
    assert_same_rows(
        JOBS["sensitivity_threshold"](spark, source), [("m", 0.5, 1.0, 0.25, 0.75)]
    )


def test_anchor_decoding(spark, tmp_path):
    defaults = {
        "grid": 1,
        "cell_x": 0,
        "cell_y": 0,
        "tx": 0,
        "ty": 0,
        "tw": 0,
        "th": 0,
        "logits": [0, 2],
    }
    # Each case pairs anchor overrides with the expected (center x, center y, width, height).
    cases = [
        (
            {"layer": 0, "shape": 0, "grid": 2, "cell_x": 1, "tx": 5, "th": 5},
            (0.8, 0.25, 0.1, 0.1 * math.e),
        ),
        (
            {"layer": 1, "shape": 1},
            (0.5, 0.5, 0.35 * math.sqrt(2), 0.35 / math.sqrt(2)),
        ),
        ({"layer": 5, "shape": 5}, (0.5, 0.5, math.sqrt(0.95), math.sqrt(0.95))),
    ]
    invalid_overrides = [
        {"layer": 0, "shape": 3},
        {"layer": 6, "shape": 0},
        {"layer": 1, "shape": 0, "grid": 0},
    ]
    anchors = [
        defaults | overrides
        for overrides in [
            *[overrides for overrides, _ in cases],
            *invalid_overrides,
            {"layer": 1, "shape": 0, "tw": None},
        ]
    ]
    source = write_source(
        tmp_path,
        net_outputs=[{"photo_id": 1, "model_name": "ssd", "anchors": anchors}] * 2,
    )
    expected = [
        (
            1,
            index,
            x - w / 2,
            y - h / 2,
            x + w / 2,
            y + h / 2,
            [0.5, 1 / (1 + math.exp(-2))],
        )
        for index, (_, (x, y, w, h)) in enumerate(cases)
    ]
    assert_same_rows(JOBS["anchor_decoding"](spark, source), expected)


def test_object_tracking(spark, tmp_path):
    # One case per frame: (start box, left edges of the 4x4-pixel detections, expected track status and x).
    cases = [
        (None, [4], None),
        ([4, 0, 4, 4], [5], ("start", 4)),
        (None, [7, 5, 3], ("tracked", 5)),
        (None, [9, 1], ("lost", None)),
        ([0, 0, 4], [8], ("tracked", 8)),
        ([0, 0, 4, 4], [8], ("start", 0)),
    ]
    frames, expected = [], []
    for index, (start_box, left_edges, track_state) in enumerate(cases):
        detections = [
            [0, 1, 0.1, left / 16, 0, (left + 4) / 16, 0.5] for left in left_edges
        ]
        frames.append(
            {
                "frame_no": index**2,
                "start_box": start_box,
                "detections": detections,
                "width": 16,
                "height": 8,
            }
        )
        if track_state:
            expected.append(
                (
                    1,
                    index**2,
                    *track_state,
                    *([None] * 3 if track_state[0] == "lost" else [0, 4, 4]),
                )
            )
    source = write_source(
        tmp_path, video_frames=[{"video_id": 1, **frame} for frame in frames[::-1] * 2]
    )
    assert_same_rows(JOBS["object_tracking"](spark, source), expected)


def test_face_crops(spark, tmp_path):
    image = np.array([[0, 10, 99, 99], [99, 99, 99, 99]])[:, :, None]
    boxes = [
        (0.9, -1, 0, 0.5, 0.5),
        (0.5, 0, 0, 1, 1),
        (0.9, 0.75, 0, 0.25, 1),
        (1, 0.75, 0.5, 2, 2),
    ]
    frame = {
        "video_id": 1,
        "frame_no": 0,
        "detections": [[0, 1, *box] for box in boxes],
        **make_image_row(image),
    }
    source = write_source(
        tmp_path / "in",
        video_frames=[frame, frame, frame | {"frame_no": 1, "pixels": b""}],
    )
    crops = JOBS["face_crop_export"](spark, source, str(tmp_path))
    expected = [
        (1, 0, 0, 0.9, 0, 0, 2, 4, 1, bytes([0, 3, 8, 10] * 2)),
        (1, 0, 3, 1.0, 3, 1, 2, 2, 1, bytes([99] * 4)),
    ]
    assert_same_rows(crops, expected, tolerance=1e-6)
    assert [row["position"] for row in stored(tmp_path, "empty_crops")] == [2]
    assert [row["frame_no"] for row in stored(tmp_path, "unreadable_frames")] == [1]
    fixed_box_crops = JOBS["face_crop_export"](spark, source, zoom=3, box=[1, 0, 2, 1])
    assert set(table_to_tuples(fixed_box_crops.select("x", "y", "pixels"))) == {
        (1, 0, bytes([10] * 9))
    }


def test_custom_crop_and_zoom(spark, tmp_path):
    source = write_source(
        tmp_path,
        driver_images=[
            {"image_id": 1, **make_image_row(np.arange(6).reshape(2, 3, 1))}
        ],
    )
    variants = JOBS["image_crop_zoom_flip"](
        spark, source, box=[2, 1, 9, 9], zoom=3
    ).filter("variant IN ('crop', 'zoom')")
    assert_same_rows(
        variants.select("variant", "width", "pixels"),
        [("crop", 1, b"\5"), ("zoom", 3, b"\5" * 9)],
    )


def test_parse_json_object_requires_exactly_one_valid_object(spark):
    valid_lines = ['{"id":1}', ' {"id":1,"x":"]"} ']
    invalid_lines = [
        '{"id":1}] junk {}',
        '{"id":1,"x":NaN}',
        '{"id":1},{"id":2}',
        '{"id":1},"x"]',
    ]
    invalid_lines += ['[{"id":1}]', '{"id":1', "{'id':1}"]
    df = create_small_dataframe(
        spark, [(line,) for line in valid_lines + invalid_lines], "line string"
    )
    assert_same_rows(
        df.filter(parse_json_object(col("line"), "id bigint")["id"] == 1),
        [(line,) for line in valid_lines],
    )


@pytest.mark.parametrize(
    ("middle", "its_bin"), [(1_000_000_001, 0), (1_000_000_002, 1)]
)
def test_histogram_bins_integers_exactly(spark, middle, its_bin):
    lifetimes = create_small_dataframe(
        spark, [(1,), (middle,), (10_000_000_002,)], "cycles bigint"
    )
    counts = [
        row.n for row in histogram(lifetimes, {"cycles": 10}).orderBy("bin").collect()
    ]
    assert counts == np.bincount([0, its_bin, 9]).tolist()
