"""Test physical plan properties that affect performance at scale."""

import re
from collections import Counter

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql.functions import spark_partition_id
from pyspark.sql.classic.dataframe import DataFrame

from assayer.catalog import get_all_jobs
from assayer.operators import joins, vocabulary
from assayer.operators.tracking import build_observations, track_objects
from assayer.sources.tables import read_table
from tests.support import get_physical_plan, write_source

JOBS = get_all_jobs()
MAX_SHUFFLES = {
    "image_area_resize": 0,
    "image_augmentation": 0,
    "passenger_holdout_split": 0,
    "wine_pca_projection": 0,
    "anchor_decoding": 1,
    "detector_comparison": 1,
    "overlap_suppression": 1,
    "passenger_crosstabs": 1,
    "passenger_group_means": 1,
    "pose_keypoints": 1,
    "post_polarity": 1,
    "post_valence": 1,
    "sensor_smoothed_traces": 1,
    "post_search": 2,
}


@pytest.mark.parametrize(("name", "most"), MAX_SHUFFLES.items())
def test_plan_limits_shuffles_and_avoids_cartesian_joins(
    spark, small, many_slices, name, most
):
    plan = get_physical_plan(JOBS[name](spark, small))
    assert (
        len(
            re.findall(
                "Exchange (hashpartitioning|rangepartitioning|SinglePartition)", plan
            )
        )
        <= most
    )
    assert not re.search("CartesianProduct|NestedLoopJoin|BatchEvalPython", plan)


@pytest.mark.parametrize(
    ("name", "unread"),
    [
        ("swing_catalog", "content"),
        ("narrowest_images", "pixels"),
        ("detector_comparison", "detection_boxes"),
        ("pose_keypoints", "anchors"),
        ("post_distinct_approx", "content"),
    ],
)
def test_unused_large_columns_are_pruned(spark, small, name, unread):
    assert unread not in get_physical_plan(JOBS[name](spark, small))


def test_filters_are_pushed_down_to_scan(spark, small):
    assert "EqualTo(model_name,ssd)" in get_physical_plan(
        JOBS["anchor_decoding"](spark, small)
    )
    assert "StringStartsWith(file_path,videos_160/)" in get_physical_plan(
        JOBS["swing_catalog"](spark, small)
    )


def test_tokens_are_counted_before_stemming(spark, small):
    _, stemming_input_plan = get_physical_plan(
        JOBS["post_top_words"](spark, small)
    ).split("ArrowEvalPython")
    assert "hashpartitioning(token" in stemming_input_plan


def test_skewed_clip_id_is_spread_across_partitions(
    spark, many_slices, tmp_path, monkeypatch
):
    monkeypatch.setattr(joins, "LEAST_ROWS_PER_SALT", 100)
    clips = [{"record_no": i, "clip_id": [[7 if i % 5 else i]]} for i in range(6000)]
    files = [{"file_path": f"videos_160/{i}.mp4"} for i in range(6000)]
    catalog_df = JOBS["swing_catalog"](
        spark, write_source(tmp_path, swing_clips=clips, data_files=files)
    )
    partition_counts = Counter(catalog_df.select(spark_partition_id()).collect())
    assert partition_counts.total() == 6000 and max(partition_counts.values()) < 1500


@pytest.fixture
def all_plans(monkeypatch):
    """Capture the physical plan of each checkpointed DataFrame. Tests must add the final result's plan themselves."""
    plans = []
    original_checkpoint = DataFrame.checkpoint

    def checkpoint_spy(df):
        plans.append(get_physical_plan(df))
        return original_checkpoint(df)

    monkeypatch.setattr(DataFrame, "checkpoint", checkpoint_spy)
    return plans


@pytest.mark.parametrize("name", ["sentiment_term_weights", "sentiment_collocations"])
def test_sentiment_jobs_scan_and_shuffle_posts_once(
    spark, small, many_slices, all_plans, name
):
    plans = "".join([get_physical_plan(JOBS[name](spark, small)), *all_plans])
    assert (
        len(re.findall(r"FileScan parquet \[post_id", plans))
        == plans.count("hashpartitioning(post_id")
        == 1
    )
    assert "Python" not in plans


def test_word_pairs_are_filtered_before_count_shuffle(
    spark, small, many_slices, all_plans
):
    result_plan = get_physical_plan(JOBS["sentiment_collocations"](spark, small))
    shuffle_pattern = r"hashpartitioning\(sentiment#\d+, first_term#\d+, second_term#"
    (count_plan,) = [
        plan for plan in [*all_plans, result_plan] if re.search(shuffle_pattern, plan)
    ]
    _, shuffle_input_plan = re.split(shuffle_pattern, count_plan)
    assert "INSET" in shuffle_input_plan and "LeftAnti" not in count_plan
    assert "Aggregate" not in result_plan


def test_ineligible_pairs_are_filtered_before_joining_totals(spark, small, monkeypatch):
    join_input_counts = []

    def salted_join_spy(pairs_df, *args, **kwargs):
        join_input_counts.append(pairs_df.count())
        return joins.salted_join(pairs_df, *args, **kwargs)

    monkeypatch.setattr(vocabulary, "salted_join", salted_join_spy)
    result_count = JOBS["sentiment_collocations"](spark, small).count()
    assert result_count and join_input_counts == [result_count, result_count]


def test_sentiment_report_scores_and_aggregates_posts_once(
    spark, small, all_plans, monkeypatch
):
    original_parquet = DataFrameWriter.parquet

    def parquet_spy(writer, *args, **kwargs):
        all_plans.append(get_physical_plan(writer._df))
        original_parquet(writer, *args, **kwargs)

    monkeypatch.setattr(DataFrameWriter, "parquet", parquet_spy)
    JOBS["post_sentiment_report"](spark, small)
    plans = "".join(all_plans)
    assert sum("intensity" in plan for plan in all_plans) == 1
    assert (
        plans.count("FileScan csv") == 2
    ), "one reload for polarity and one for valence"
    assert plans.count("FileScan parquet [topic") == 1


def test_tracking_uses_no_python_udfs(spark, small, all_plans):
    tracks_df = track_objects(
        build_observations(read_table(spark, small, "video_frames")), block_frames=8
    )
    assert not re.search(
        "Python|MapInArrow", "".join([get_physical_plan(tracks_df), *all_plans])
    )


def test_pixels_are_not_shuffled_before_appearance_search(
    spark, small, many_slices, all_plans
):
    JOBS["appearance_tracking"](spark, small)
    (search_plan,) = [
        plan for plan in all_plans if re.search("MapInArrow.*sought", plan)
    ]
    assert "hashpartitioning" not in search_plan.partition("MapInArrow")[2]
