"""Test file ingestion, read/write round trips and KeyedTable. The corrupt files used here are synthetic."""

import csv
import os
import re
import struct
import zlib
from pathlib import Path

import numpy as np
import pyarrow.parquet as pq
import pytest

from assayer.functions.batches import create_small_dataframe
from assayer.plans.images.corpus import image_folder_ingest
from assayer.plans.leads.funnel import lead_funnel_export
from assayer.plans.posts.archive import post_jsonl_ingest, post_table_merge
from assayer.plans.sensors.engines import sensor_log_study
from assayer.plans.swings.catalog import swing_fold_export
from assayer.plans.wines.explore import wine_csv_info
from assayer.sources import image_files, storage
from assayer.sources.keyed_table import KeyedTable
from assayer.sources.schemas import TABLE_SCHEMAS
from assayer.sources.tables import MULTI_LINE_SETTING, read_table
from tests.awkward_rows import NOON
from tests.support import (
    assert_same_rows,
    read_rows,
    session_settings,
    stored,
    table_to_tuples,
    write_source,
)


def _pack_files(folder, files):
    rows = [
        {"file_path": path, "modified_at": NOON, "size_bytes": 0, "content": data}
        for path, data in files.items()
    ]
    return write_source(folder, data_files=rows)


def _unpack_files(source, folder):
    for file in read_rows(source, "data_files"):
        path = Path(folder) / file["file_path"]
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_bytes(file["content"] or b"")
        os.utime(path, (file["modified_at"].timestamp(),) * 2)
    return str(folder)


@pytest.fixture
def split_files(spark):
    with session_settings(
        spark,
        {
            "spark.sql.files.maxPartitionBytes": "8000",
            "spark.sql.files.openCostInBytes": "0",
        },
    ):
        yield


def _read_nonblank_lines(source, folder):
    files = [
        file
        for file in read_rows(source, "data_files")
        if file["file_path"].startswith(folder)
    ]
    text_by_path = {
        file["file_path"]: (file["content"] or b"").decode("utf-8-sig")
        for file in files
    }
    return {
        path: [line for line in re.split(r"\r?\n", text) if line.strip()]
        for path, text in text_by_path.items()
    }


@pytest.mark.parametrize(
    ("job", "folder", "table"),
    [
        (post_jsonl_ingest, "posts/", "delivered_posts"),
        (sensor_log_study, "sensors/", "readings"),
    ],
)
def test_every_line_is_ingested_or_quarantined(
    spark, medium, tmp_path, job, folder, table
):
    job(spark, medium, str(tmp_path))
    valid_count = job(spark, medium, str(tmp_path)).count()
    rejected_rows = stored(tmp_path, f"{table}/status=rejected")
    assert rejected_rows and valid_count + len(rejected_rows) == sum(
        map(len, _read_nonblank_lines(medium, folder).values())
    )


def test_single_value_widens_inferred_column_type(spark, tmp_path):
    header = b'"","whole","a,b","text","none"\n'
    bodies = [b'"1",1,2,3,NA\n', b'"1",-2,2.5,<1,\n\n', b""]
    files = {f"wines/{i}.csv": header + body for i, body in enumerate(bodies)}
    columns = [
        ("whole", "bigint", 2),
        ("a,b", "double", 2),
        ("text", "string", 2),
        ("none", "double", 0),
    ]
    expected = [(i, *column, 2) for i, column in enumerate(columns)]
    assert_same_rows(wine_csv_info(spark, _pack_files(tmp_path, files)), expected)


def _encode_png(image):
    """Encode an image as PNG, cycling through the five scanline filter types."""
    height, width, channels = image.shape
    padded = np.pad(image[:, :, ::-1].astype(int), ((1, 0), (1, 0), (0, 0)))
    data = bytearray()
    for y, x, channel in np.ndindex(image.shape):
        left, above, upper_left = (
            padded[y + 1, x, channel],
            padded[y, x + 1, channel],
            padded[y, x, channel],
        )
        paeth = min(
            (left, above, upper_left),
            key=lambda value: abs(left + above - upper_left - value),
        )
        predicted = [0, left, above, (left + above) // 2, paeth][y % 5]
        data += bytes(
            [y % 5] * (x == channel == 0)
            + [(padded[y + 1, x + 1, channel] - predicted) % 256]
        )
    compressed = zlib.compress(data)
    header = struct.pack(">IIBBBBB", width, height, 8, channels - 1, 0, 0, 0)
    chunks = [
        b"IHDR" + header,
        b"IDAT" + compressed[:5],
        b"IDAT" + compressed[5:],
        b"IEND",
    ]
    framed = [
        struct.pack(">I", len(chunk) - 4) + chunk + struct.pack(">I", zlib.crc32(chunk))
        for chunk in chunks
    ]
    return b"\x89PNG\r\n\x1a\n" + b"".join(framed)


def _encode_bmp(image, top_down):
    height, width, _ = image.shape
    body = b"".join(
        row.tobytes() + bytes(width % 4) for row in (image if top_down else image[::-1])
    )
    header = struct.pack(
        "<I4xIIiiHH24x",
        54 + len(body),
        54,
        40,
        width,
        -height if top_down else height,
        1,
        24,
    )
    return b"BM" + header + body


def test_image_ingest_decodes_valid_files_and_rejects_truncated_files(spark, tmp_path):
    bgr_image = np.random.default_rng(0).integers(0, 256, (11, 7, 3), dtype=np.uint8)
    encoded = [
        (bgr_image, _encode_png(bgr_image)),
        (bgr_image[:, :, :1], _encode_png(bgr_image[:, :, :1])),
        (bgr_image[:1, :1], _encode_png(bgr_image[:1, :1])),
        (bgr_image, _encode_bmp(bgr_image, top_down=False)),
        (bgr_image, _encode_bmp(bgr_image, top_down=True)),
    ]
    files, expected = {}, []
    for i, (image, content) in enumerate(encoded):
        for length in range(len(content) + 1):
            name = f"{i}-{length}.jpg"
            files[f"imgs/c1/{name}"] = content[:length]
            decoded = (
                (True, *image.shape, image.tobytes())
                if length == len(content)
                else (False, *[None] * 4)
            )
            expected.append((f"imgs/c1/{name}", "c1", name, *decoded))
    assert_same_rows(
        image_folder_ingest(spark, _pack_files(tmp_path / "in", files), str(tmp_path)),
        expected,
    )
    assert len(stored(tmp_path, "unreadable_files")) == len(files) - len(encoded)


def test_image_ingest_unfilters_png_scanlines_and_rejects_oversized_images(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(image_files, "MAX_IMAGE_BYTES", 100)
    image = np.random.default_rng(0).integers(0, 256, (3, 40, 3), dtype=np.uint8)
    source = _pack_files(
        tmp_path,
        {
            "imgs/c0/fits.png": _encode_png(image[:, :9]),
            "imgs/c0/large.png": _encode_png(image),
        },
    )
    expected = [
        ("imgs/c0/fits.png", image[:, :9].tobytes()),
        ("imgs/c0/large.png", None),
    ]
    assert_same_rows(
        image_folder_ingest(spark, source).select("file_path", "pixels"), expected
    )


def test_csv_is_splittable_when_multiline_is_disabled(spark, tmp_path):
    (tmp_path / "eval_cases.csv").write_text(
        ",".join(TABLE_SCHEMAS["eval_cases"]) + "\n" + "1,m,1,1,0.5\n" * 1000
    )
    with session_settings(
        spark,
        {MULTI_LINE_SETTING: "false", "spark.sql.files.maxPartitionBytes": "4000"},
    ):
        cases_df = read_table(spark, str(tmp_path), "eval_cases")
        assert cases_df.rdd.getNumPartitions() > 1 and cases_df.count() == 1000


def test_image_ingest_reads_jpeg_from_filesystem(spark, tmp_path):
    (tmp_path / "imgs" / "c0").mkdir(parents=True)
    jvm = spark._jvm
    buffered_image_cls = spark._jvm.java.awt.image.BufferedImage
    black_image = buffered_image_cls(8, 6, buffered_image_cls.TYPE_3BYTE_BGR)
    jvm.javax.imageio.ImageIO.write(
        black_image, "jpg", jvm.java.io.File(f"{tmp_path}/imgs/c0/a.jpg")
    )
    expected = [("imgs/c0/a.jpg", "c0", "a.jpg", True, 6, 8, 3, bytes(6 * 8 * 3))]
    assert_same_rows(image_folder_ingest(spark, str(tmp_path)), expected)


def test_lead_export_numbers_rows_drops_ip_address_and_overwrites_output(
    spark, small, tmp_path
):
    lead_funnel_export(spark, small, str(tmp_path))
    lead_funnel_export(spark, small, str(tmp_path))
    rows = []
    for part_file in (tmp_path / "funnel").glob("*.csv"):
        with part_file.open(newline="", encoding="utf-8") as file:
            rows += csv.DictReader(file)
    assert (
        len({row["row_number"] for row in rows})
        == len(rows)
        == len(read_rows(small, "leads"))
    )
    assert (
        list(rows[0])[:2] == ["row_number", "crm_reference_id"]
        and "ip_address" not in rows[0]
    )


def test_export_does_not_overwrite_folder_with_unrelated_files(spark, small, tmp_path):
    (tmp_path / "funnel").mkdir()
    (tmp_path / "funnel" / "notes.txt").write_text("keep")
    with pytest.raises(FileExistsError, match="notes.txt"):
        lead_funnel_export(spark, small, str(tmp_path))
    assert (tmp_path / "funnel" / "notes.txt").read_text() == "keep"


def test_read_table_normalises_csv_headers(spark, tmp_path):
    (tmp_path / "eval_cases.csv").write_bytes(
        b'"",CASE_ID,Model.Name,label,prediction,score\r\n0,7,007,1,NA,0.5\r\n'
    )
    assert table_to_tuples(read_table(spark, str(tmp_path), "eval_cases")) == [
        (7, "007", 1, None, 0.5)
    ]


def test_missing_column_error_includes_column_name(spark, small, tmp_path):
    pq.write_table(
        pq.read_table(f"{small}/leads.parquet").drop_columns("date_inq"),
        tmp_path / "leads.parquet",
    )
    with pytest.raises(ValueError, match="lacks the expected columns: date_inq"):
        lead_funnel_export(spark, str(tmp_path))


def test_fold_export_writes_eight_partitions_and_summary(spark, awkward, tmp_path):
    swing_fold_export(spark, awkward, str(tmp_path))
    assignment_count = swing_fold_export(spark, awkward, str(tmp_path)).count()
    catalog = stored(tmp_path, "catalog")
    assert (
        assignment_count == 4 * len(catalog)
        and len(list(tmp_path.glob("folds/fold=*/role=*"))) == 8
    )
    video_count = len({row["source_video"] for row in catalog})
    assert stored(tmp_path, "summary") == [
        {"pairs": len(catalog), "source_videos": video_count}
    ]
    assert {"file_path": "videos_160/900001x.mp4"} in stored(
        tmp_path, "unnumbered_files"
    )


def test_keyed_table_matches_dict_across_snapshots_and_replays(spark, tmp_path):
    table = KeyedTable(
        spark, str(tmp_path), "key int, value int", ["key"], merge_every=2
    )
    expected = {}
    assert table.read().isEmpty()
    for version in range(7):
        previous_rows = list(expected.items())
        changes = {version % 4: version, 10 + version: None}
        for _ in range(2):
            table.upsert(
                create_small_dataframe(spark, changes.items(), table.schema), version
            )
        expected |= changes
        assert_same_rows(table.read(), expected.items())
        assert_same_rows(table.before(version).read(), previous_rows)
        assert_same_rows(
            table.look_up(create_small_dataframe(spark, [(0,), (99,)], "key int")),
            [(0, expected[0])],
        )
    assert [
        len(stored(tmp_path, f"000000000{name}"))
        for name in ("3-snapshot-0", "5-changes-4")
    ] == [8, 4]
    assert len(table.superseded()) == 4


def test_failed_upsert_leaves_table_unchanged(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), "id bigint", ["id"])
    table.upsert(spark.range(2))
    with pytest.raises(Exception, match="lost"):
        table.upsert(
            spark.range(9).selectExpr("if(id < 8, id, raise_error('lost')) AS id")
        )
    assert_same_rows(table.read(), [(0,), (1,)])


def test_merge_is_idempotent_and_resumable(spark, awkward, tmp_path, monkeypatch):
    expected = table_to_tuples(post_table_merge(spark, awkward))
    original_write_bytes = storage.write_bytes

    def fail_second_commit(session, path, content):
        if "changes" in path:
            raise OSError("stopped")
        original_write_bytes(session, path, content)

    with monkeypatch.context() as patch, pytest.raises(OSError, match="stopped"):
        patch.setattr(storage, "write_bytes", fail_second_commit)
        post_table_merge(spark, awkward, str(tmp_path))
    for _ in range(2):
        assert_same_rows(post_table_merge(spark, awkward, str(tmp_path)), expected)
    assert len(storage.list_folder(spark, f"{tmp_path}/merged_posts/commits")) == 2


def test_compacted_files_have_disjoint_key_ranges(spark, many_slices, tmp_path):
    table = KeyedTable(spark, str(tmp_path), "id bigint", ["id"], merge_every=2)
    for start in (0, 1):
        table.upsert(spark.range(start, 1000, 2))
    rows_per_file = sorted(
        table_to_tuples(spark.read.parquet(file)) for file in table.read().inputFiles()
    )
    assert len(rows_per_file) > 1 and [
        key for rows in rows_per_file for (key,) in rows
    ] == list(range(1000))
