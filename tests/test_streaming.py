"""Check that streams match batch results despite out-of-order data, duplicates, restarts and replayed batches."""

import os
import random
import time
from pathlib import Path

import pytest

from assayer.plans.frames import sql as frames_sql
from assayer.plans.frames.camera import camera_filter_stream, face_detection_stream
from assayer.plans.frames.tracking import object_tracking_stream
from assayer.plans.leads import sql as leads_sql
from assayer.plans.leads.funnel import lead_flags_upsert_stream
from assayer.plans.posts import sql as posts_sql
from assayer.plans.posts.sentiment import post_sentiment_stream
from assayer.plans.sensors import sql as sensors_sql
from assayer.plans.sensors.engines import unit_lifetime_stream
from tests.support import (
    assert_same_rows,
    append_table_file,
    read_rows,
    run_sql,
    table_to_tuples,
    write_source,
)

STREAMS = [
    (face_detection_stream, "video_frames", frames_sql.FACE_DETECTION_STREAM),
    (camera_filter_stream, "video_frames", None),
    (object_tracking_stream, "video_frames", frames_sql.OBJECT_TRACKING_STREAM),
    (lead_flags_upsert_stream, "leads", leads_sql.LEAD_FLAGS_UPSERT_STREAM),
    (post_sentiment_stream, "posts", posts_sql.POST_SENTIMENT_STREAM),
    (unit_lifetime_stream, "sensor_readings", sensors_sql.UNIT_LIFETIME_STREAM),
]


def _commits(output):
    return sorted(
        Path(output).glob("**/checkpoint/commits/[0-9]*"),
        key=lambda path: int(path.name),
    )


def _delete_last_commit(output):
    """Simulate a crash after a micro-batch writes its output but before it commits to the checkpoint."""
    last_commit = _commits(output)[-1]
    last_commit.unlink()
    last_commit.with_name(f".{last_commit.name}.crc").unlink(missing_ok=True)


@pytest.mark.parametrize(
    ("job", "table", "sql"), STREAMS, ids=[job.__name__ for job, _, _ in STREAMS]
)
def test_stream_handles_out_of_order_data_restarts_and_replays(
    spark, awkward, tmp_path, job, table, sql
):
    rows = read_rows(awkward, table)
    random.Random(0).shuffle(rows)
    source = write_source(tmp_path / "in", lexicon=read_rows(awkward, "lexicon"))
    output = str(tmp_path / "out")
    append_table_file(source, table, rows[0::3])
    append_table_file(source, table, rows[1::3] + rows[:9])
    partial_df = job(spark, source, output)
    if sql:
        assert_same_rows(partial_df, table_to_tuples(run_sql(source, sql)))

    _delete_last_commit(output)
    append_table_file(source, table, [])
    append_table_file(source, table, rows[2::3] + rows[::2])
    one_year_ago = time.time() - 365 * 86_400
    os.utime(max(Path(source).glob(f"{table}.parquet/*")), (one_year_ago, one_year_ago))
    expected = table_to_tuples(run_sql(awkward, sql) if sql else job(spark, awkward))
    assert_same_rows(job(spark, source, output), expected)
    assert_same_rows(job(spark, source, output), expected)


@pytest.mark.parametrize(
    ("job", "table", "sql"), STREAMS, ids=[job.__name__ for job, _, _ in STREAMS]
)
def test_stream_processes_rows_added_to_single_file(
    spark, small, tmp_path, job, table, sql
):
    rows = read_rows(small, table)
    source = tmp_path / "in"
    output = str(tmp_path / "out")
    job(
        spark,
        write_source(source, lexicon=read_rows(small, "lexicon"), **{table: rows[:1]}),
        output,
    )
    updated_df = job(spark, write_source(source, **{table: rows}), output)
    assert_same_rows(
        updated_df, table_to_tuples(run_sql(small, sql) if sql else job(spark, small))
    )


def test_single_file_is_processed_once_in_multiple_micro_batches(
    spark, small, tmp_path
):
    first_run_rows = table_to_tuples(face_detection_stream(spark, small, str(tmp_path)))
    assert_same_rows(face_detection_stream(spark, small, str(tmp_path)), first_run_rows)
    assert len(_commits(tmp_path)) == 3
    assert list(
        tmp_path.glob("checkpoint/state/**/*.changelog")
    ), "the keys should be kept in RocksDB"
