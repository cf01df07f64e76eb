"""Compare image jobs with per-pixel reference implementations on normal and degenerate image sizes."""

import math

import numpy as np
import pytest

from assayer.operators.images import AUGMENTATION_RANGES
from assayer.operators.inference import Network, onnx_loader
from assayer.plans.frames.camera import camera_filter_stream, frame_batch_inference
from assayer.plans.images.corpus import (
    driver_image_survey,
    image_class_sample,
    image_grey_sample,
)
from assayer.plans.images.features import (
    driver_softmax_head,
    image_canny_edges,
    image_corners,
    image_sift_keypoints,
    image_sobel_profile,
    store_network_outputs,
)
from assayer.plans.images.variants import (
    image_area_resize,
    image_augmentation,
    image_crop_zoom_flip,
)
from tests import plain_pixels as plain
from tests.awkward_rows import make_image_row
from tests.support import (
    assert_same_rows,
    read_rows,
    stored,
    table_to_tuples,
    write_source,
)


@pytest.fixture(scope="module")
def photos(awkward):
    return plain.load_decodable_images(
        awkward, "driver_images", "image_id", "classname"
    )


@pytest.fixture(scope="module")
def frames(awkward):
    return plain.load_decodable_images(awkward, "video_frames", "video_id", "frame_no")


def test_sobel_magnitude_matches_reference(spark, awkward, photos, tmp_path):
    expected = []
    for (image_id, label), image in photos.items():
        for name, channel in zip(
            ("grey", "b", "g", "r"),
            [plain.grey(image), *plain.split_channels(image)],
            strict=True,
        ):
            magnitude = (
                np.hypot(*plain.gradients(channel, plain.clamp))
                / 4
                / 255
                / math.sqrt(2)
            )
            expected.append((image_id, name, label, magnitude.mean(), magnitude.max()))
    assert_same_rows(image_sobel_profile(spark, awkward, str(tmp_path)), expected)
    assert len(stored(tmp_path, "class_edge_strength")) == 4 * len(
        {label for _, label in photos}
    )


def test_canny_edge_density_matches_reference(spark, awkward, photos):
    edge_counts = {key: plain.count_edge_pixels(image) for key, image in photos.items()}
    expected = [
        (*key, count, count / photos[key][:, :, 0].size)
        for key, count in edge_counts.items()
    ]
    assert_same_rows(image_canny_edges(spark, awkward), expected)


def test_corner_detection_matches_reference(spark, awkward, photos):
    expected = [
        (image_id, rank, *corner)
        for (image_id, _), image in photos.items()
        for rank, corner in enumerate(
            plain.detect_corners(image, 3, 0.02, 20, 50), start=1
        )
    ]
    assert_same_rows(image_corners(spark, awkward), expected)


def test_flip_patch_crop_and_zoom_match_reference(spark, awkward, photos):
    expected = []
    for (image_id, _), image in photos.items():
        height, width, _ = image.shape
        rows, columns, _ = np.indices(image.shape)
        variants = {
            "flip_h": np.fliplr(image),
            "flip_v": np.flipud(image),
            "flip_both": np.rot90(image, 2),
        }
        variants["patched"] = np.where(
            np.isin(rows, (2, 3)) & np.isin(columns, (2, 3)), 200, image
        )
        if (
            crop := image[height // 3 : height * 2 // 3, width // 3 : width * 2 // 3]
        ).size:
            variants |= {
                "crop": crop,
                "zoom": plain.stretch(crop, 2 * len(crop), 2 * crop.shape[1]) + 0.5,
            }
        expected += [
            (image_id, name, *result.shape, plain.image_to_bytes(result))
            for name, result in variants.items()
        ]
    assert_same_rows(image_crop_zoom_flip(spark, awkward), expected)


@pytest.mark.parametrize(("width", "height"), [(100, None), (5, 7)])
def test_area_resize_matches_reference(spark, awkward, photos, width, height):
    expected = []
    for (image_id, _), image in photos.items():
        resized = plain.area_resize(
            image, height or max(1, width * len(image) // image.shape[1]), width
        )
        expected.append((image_id, *resized.shape, plain.image_to_bytes(resized)))
    assert_same_rows(image_area_resize(spark, awkward, width, height), expected)


def test_augmentation_applies_sampled_parameters(spark, awkward, photos, tmp_path):
    rows = image_augmentation(spark, awkward).collect()
    assert (
        len(rows) == 4 * len(photos)
        and 0.3 < np.mean([row.mirrored for row in rows]) < 0.7
    )
    for name, (low, high) in AUGMENTATION_RANGES.items():
        fractions = np.sort([(row[name] - low) / (high - low) for row in rows])
        assert np.abs(fractions - np.linspace(0, 1, len(rows))).max() < 0.17

    for row in rows:
        image = photos[row.image_id, row.classname]
        result = np.array(list(row.pixels)).reshape(image.shape)[
            :, :: -1 if row.mirrored else 1
        ]
        centre = complex(row.width - 1, row.height - 1) / 2
        shear = math.radians(row.shear)
        for y, x in list(np.ndindex(image.shape[:2]))[::7]:
            dx = (x - centre.real) * row.zoom_x
            dy = (y - centre.imag) * row.zoom_y
            offset = complex(dx - dy * math.sin(shear), dy * math.cos(shear))
            offset += complex(row.shift_x * row.width, row.shift_y * row.height)
            source_point = centre + offset * np.exp(1j * math.radians(row.rotation))
            expected = (
                plain.sample_bilinear(image, source_point.imag, source_point.real)
                + row.channel_shift
            ) * row.brightness
            assert np.abs(result[y, x] - expected.clip(0, 255)).max() <= 0.501

    reversed_source = write_source(
        tmp_path, driver_images=read_rows(awkward, "driver_images")[::-1]
    )
    assert sorted(image_augmentation(spark, reversed_source).collect()) == sorted(rows)


def test_grey_sample_selects_exactly_half_of_images(spark, source):
    images = plain.load_decodable_images(source, "driver_images", "image_id")
    rows = image_grey_sample(spark, source).collect()
    grey_flags = [row.is_grey for row in rows if row.sampled]
    assert len(rows) == len(images) and len(grey_flags) == round(len(images) / 2)
    for row in rows:
        assert row.is_grey == (
            np.ptp(images[(row.image_id,)], axis=2).max() == 0 if row.sampled else None
        )
        assert row.grey_share == pytest.approx(np.mean(grey_flags))


def test_class_samples_have_matching_labels(spark, source):
    labelled = {
        row["image_id"]: row
        for row in read_rows(source, "driver_images")
        if row["classname"]
    }
    rows = table_to_tuples(image_class_sample(spark, source))
    classes = {row["classname"] for row in labelled.values()}
    assert sorted(row[:2] for row in rows) == sorted(
        (label, draw) for label in classes for draw in range(1, 33)
    )
    for label, _, image_id, path in rows:
        assert (label, path) == (
            labelled[image_id]["classname"],
            f"imgs/train/{label}/{labelled[image_id]['img']}",
        )


def test_image_survey_writes_tables_without_pixels(spark, awkward, photos, tmp_path):
    image_count = driver_image_survey(spark, awkward, str(tmp_path)).count()
    assert "pixels" not in stored(tmp_path, "images")[0]
    assert sum(row["images"] for row in stored(tmp_path, "resolutions")) == image_count
    assert sum(row["images"] for row in stored(tmp_path, "dominant_colors")) == len(
        photos
    )
    assert stored(tmp_path, "class_balance") and stored(tmp_path, "grey_share")
    rows = read_rows(awkward, "driver_images")
    null_counts = {
        row["column_name"]: row["missing"] for row in stored(tmp_path, "missing_values")
    }
    assert null_counts == {
        name: sum(row[name] is None for row in rows) for name in rows[0]
    }


def test_softmax_head_accuracy_is_comparable_to_nearest_centroid(spark, source):
    feature_maps = {
        row["image_id"]: np.array(row["feature_map"] or [], float)
        for row in read_rows(source, "driver_images")
    }
    valid_maps = {
        key: values
        for key, values in feature_maps.items()
        if values.size and not (values.size % 16 or np.isnan(values).any())
    }
    result = driver_softmax_head(spark, source).toPandas()
    classes = sorted(result.classname.dropna().unique())
    assert set(result.image_id) == set(valid_maps)
    for row in result.itertuples():
        assert np.allclose(
            row.pooled,
            valid_maps[row.image_id].reshape(-1, 16).mean(axis=0),
            rtol=1e-12,
        )
        assert len(row.probabilities) == len(classes) and sum(
            row.probabilities
        ) == pytest.approx(1)
        assert row.prediction == classes[np.argmax(row.probabilities)]
    labelled = result.dropna(subset="classname")
    pooled = np.stack(labelled.pooled)
    centroids = np.array(
        [pooled[labelled.classname == label].mean(axis=0) for label in classes]
    )
    baseline = np.array(classes)[
        np.linalg.norm(pooled[:, None] - centroids, axis=2).argmin(axis=1)
    ]
    assert (labelled.prediction == labelled.classname).mean() >= (
        baseline == labelled.classname
    ).mean() - 0.05


def test_camera_filters_match_reference(spark, awkward, frames, tmp_path):
    expected = []
    for key, frame in frames.items():
        mirrored = np.fliplr(frame)
        box_sums = [
            plain.correlate(channel, np.ones((13, 13), int), plain.bounce)
            for channel in np.moveaxis(mirrored, 2, 0)
        ]
        feature_counts = plain.count_edge_pixels(mirrored), len(
            plain.detect_corners(mirrored, 9, 0.2, 15, 100)
        )
        expected.append(
            (
                *key,
                plain.image_to_bytes(mirrored),
                plain.image_to_bytes(np.round(np.dstack(box_sums) / 169)),
                *feature_counts,
            )
        )
    assert_same_rows(camera_filter_stream(spark, awkward, str(tmp_path)), expected)

    all_frame_keys = {
        (row["video_id"], row["frame_no"]) for row in read_rows(awkward, "video_frames")
    }
    quarantined = [
        (row["video_id"], row["frame_no"])
        for row in stored(tmp_path, "frames/readable=false")
    ]
    assert sorted(quarantined) == sorted(all_frame_keys - frames.keys())
    expected_edges_only = [(*row[:3], None, row[4], None) for row in expected]
    assert_same_rows(
        camera_filter_stream(spark, awkward, filters=["edges"]), expected_edges_only
    )


def test_frames_are_preprocessed_before_inference(spark, awkward, frames):
    expected = []
    for key, frame in frames.items():
        preprocessed = plain.stretch(np.fliplr(frame), 300, 300) - np.array(
            [104, 117, 123]
        )
        quadrants = [
            preprocessed[top:, left:][:150, :150]
            for top in (0, 150)
            for left in (0, 150)
        ]
        expected.append(
            (
                *key,
                [
                    quadrant[:, :, channel].mean()
                    for channel in range(3)
                    for quadrant in quadrants
                ],
            )
        )
    assert_same_rows(frame_batch_inference(spark, awkward), expected, tolerance=1e-4)


def test_custom_model_uses_configured_size_channel_order_and_scale(
    spark, awkward, frames
):
    network = Network(
        lambda: lambda batch: {"input": batch},
        2,
        3,
        means=(1, 2, 3),
        scale=0.5,
        channel_order="RGB",
    )
    expected = [
        (
            *key,
            list(
                np.moveaxis(
                    (plain.stretch(frame, 2, 3)[:, :, ::-1] - np.array([1, 2, 3])) / 2,
                    2,
                    0,
                ).ravel()
            ),
        )
        for key, frame in frames.items()
    ]
    assert_same_rows(
        frame_batch_inference(spark, awkward, network=network), expected, tolerance=1e-4
    )


def _make_blob_image(scale, blobs):
    y, x = (np.indices((64 * scale, 64 * scale)) + 0.5) / scale - 0.5
    intensity = sum(
        gain * np.exp(-((x - cx) ** 2 + (y - cy) ** 2) / (2 * sigma**2))
        for cx, cy, sigma, gain in blobs
    )
    return (128 + intensity).clip(0, 255)[:, :, None]


def test_sift_keypoints_are_rotation_and_scale_invariant(spark, tmp_path):
    blobs = np.random.default_rng(0).uniform(
        (12, 12, 1.5, -110), (52, 52, 3.5, 110), (30, 4)
    )
    images = [
        _make_blob_image(1, [(20.3, 40.6, 4, 120)]),
        _make_blob_image(1, blobs),
        np.rot90(_make_blob_image(3, blobs)),
        np.zeros((40, 40, 3)),
    ]
    rows = [
        {"image_id": image_id, **make_image_row(image)}
        for image_id, image in enumerate(images)
    ]
    result = image_sift_keypoints(
        spark, write_source(tmp_path, driver_images=rows)
    ).toPandas()
    single_blob, original, transformed = (
        keypoints for _, keypoints in result.groupby("image_id")
    )
    assert np.allclose(single_blob[["x", "y"]], (20.3, 40.6), atol=0.2) and np.allclose(
        single_blob["size"], 8, rtol=0.15
    )

    distances = np.linalg.norm(
        np.stack(original.descriptor)[:, None]
        - np.stack(transformed.descriptor).astype(float),
        axis=2,
    )
    nearest = transformed.iloc[distances.argmin(axis=1)].set_index(original.index)
    position_matches = (
        np.hypot(nearest.x - (3 * original.y + 1), nearest.y - (190 - 3 * original.x))
        < 3
    )
    scale_and_angle_match = (abs(nearest["size"] / original["size"] - 3) < 0.6) & (
        abs((original.angle - nearest.angle) % 360 - 90) < 10
    )
    assert (
        len(original) > 10 and (position_matches & scale_and_angle_match).mean() > 0.75
    )


def test_sift_keypoints_are_within_image_bounds(spark, awkward, photos):
    rows = image_sift_keypoints(spark, awkward).collect()
    assert rows
    for row in rows:
        height, width, _ = photos[row.image_id, row.classname].shape
        assert (
            0 <= row.x < width
            and 0 <= row.y < height
            and 0 <= row.angle < 360
            and len(row.descriptor) == 128
        )


def test_onnx_loader_loads_model_from_file(spark):
    datasets = pytest.importorskip("onnxruntime.datasets")
    predict = onnx_loader(spark, datasets.get_example("sigmoid.onnx"))()
    assert np.allclose(predict(np.zeros((3, 4, 5), dtype=np.float32))["y"], 0.5)


def test_output_tensors_are_stored_for_each_network(spark, awkward, photos, tmp_path):
    networks = {
        "one": Network(
            lambda: lambda batch: {"top": batch.max(axis=(2, 3)), "first": batch[:, 0]},
            2,
            4,
        ),
        "other": Network(lambda: lambda batch: {"all": batch}, 1, 1),
    }
    outputs_df = store_network_outputs(spark, awkward, networks, str(tmp_path))
    shapes = [
        ("one", "top", [3]),
        ("one", "first", [2, 4]),
        ("other", "all", [3, 1, 1]),
    ]
    assert_same_rows(
        outputs_df.groupBy("model_name", "tensor", "shape").count(),
        [(*row, len(photos)) for row in shapes],
    )
