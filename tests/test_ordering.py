"""Test ranking, running aggregates, top-k, joins and sampling on skewed data."""

import math
import random
from collections import Counter

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, last, lead, row_number, spark_partition_id

from assayer.operators import joins
from assayer.operators.joins import (
    broadcast_if_small,
    latest_per_key,
    salted_join,
    with_group_aggregates,
)
from assayer.operators.ordering import (
    lead_value,
    group_total,
    last_non_null,
    with_window_columns,
    position,
    running_sum,
    top_k_distinct,
    top_k,
)
from tests.support import assert_same_rows, session_settings, table_to_tuples

pytestmark = pytest.mark.usefixtures("many_slices")


@pytest.fixture(scope="module")
def skewed(spark):
    rng = random.Random(1)
    groups = ["hot"] * 600 + [None] * 150 + [f"g{i % 40}" for i in range(250)]
    rng.shuffle(groups)
    rows = [
        (key, group, rng.randrange(9), key if key % 211 == 0 else None)
        for key, group in enumerate(groups)
    ]
    return spark.createDataFrame(
        rows, "id bigint, `the.group` string, amount int, rare bigint"
    )


@pytest.mark.parametrize("by", [[], ["the.group"]])
def test_window_columns_match_native_window_functions(skewed, by):
    amount, rare = col("amount"), col("rare")
    partition_window = Window.partitionBy(*[f"`{name}`" for name in by])
    ordered_window = partition_window.orderBy(desc("id"))
    expected_df = skewed.select(
        "*",
        row_number().over(ordered_window) - 1,
        F.sum(amount).over(ordered_window),
        F.sum(amount).over(partition_window),
        lead(amount).over(ordered_window),
        last(rare, True).over(ordered_window),
    )
    window_columns = {
        "place": position(),
        "so_far": running_sum(amount),
        "total": group_total(amount),
        "next": lead_value(amount),
        "latest": last_non_null(rare),
    }
    assert_same_rows(
        with_window_columns(skewed, by, [desc("id")], **window_columns),
        table_to_tuples(expected_df),
    )


def test_hot_key_is_spread_across_partitions(skewed):
    result_df = with_window_columns(
        skewed, ["the.group"], [col("id")], so_far=running_sum(col("amount"))
    )
    partition_counts = Counter(
        table_to_tuples(
            result_df.select("`the.group`", spark_partition_id() + col("so_far") * 0)
        )
    )
    assert sum(group == "hot" for group, _ in partition_counts) >= 3


@pytest.mark.parametrize(
    ("k", "by"), [(3, []), (50_000, []), (3, ["group"]), (1200, ["group"])]
)
def test_top_k_matches_row_number_filter(spark, k, by):
    df = spark.range(40_000).withColumn("group", (col("id") % 100 == 0))
    ranked_df = df.withColumn(
        "rank", row_number().over(Window.partitionBy(*by).orderBy(desc("id")))
    )
    assert_same_rows(
        top_k(df, k, [desc("id")], by),
        table_to_tuples(ranked_df.filter(col("rank") <= k)),
    )


def test_group_aggregates_preserve_null_keys(skewed):
    expected_df = skewed.withColumn(
        "total", F.sum("amount").over(Window.partitionBy("`the.group`"))
    )
    assert_same_rows(
        with_group_aggregates(skewed, ["the.group"], total=F.sum("amount")),
        table_to_tuples(expected_df),
    )


@pytest.mark.parametrize("most_salts", [2, 1000])
def test_salted_join_matches_unsalted_join(skewed, monkeypatch, most_salts):
    monkeypatch.setattr(joins, "LEAST_ROWS_PER_SALT", 10)
    monkeypatch.setattr(joins, "MOST_SALTS", most_salts)
    facts_df = skewed.withColumnRenamed("the.group", "group")
    counts_df = facts_df.groupBy("group").count()
    subset_df = facts_df.filter("id < 40").selectExpr("group", "id AS other")
    assert_same_rows(
        salted_join(facts_df, counts_df, ["group"], weight="count"),
        table_to_tuples(facts_df.join(counts_df, "group")),
    )
    assert_same_rows(
        salted_join(subset_df, facts_df, ["group"]),
        table_to_tuples(subset_df.join(facts_df, "group")),
    )


def test_broadcast_hint_is_applied_only_within_row_limit(skewed):
    assert broadcast_if_small(skewed, max_rows=999) is skewed
    assert broadcast_if_small(skewed, max_rows=1000) is not skewed


def test_latest_per_key_returns_entire_row_including_nulls(spark):
    versions = [(1, 1, "old"), (1, 2, None), (1, None, "undated"), (2, None, "only")]
    df = spark.createDataFrame(versions, "k int, v int, t string")
    assert_same_rows(
        latest_per_key(df, ["k"], ["v"]), [(1, 2, None), (2, None, "only")]
    )


@pytest.mark.parametrize("partitions", [1, 8, 200])
def test_top_k_distinct_applies_per_group_limit(spark, partitions):
    df = spark.range(900).select(
        (col("id") % 300).alias("id"), (col("id") % 3).alias("kind")
    )
    with session_settings(spark, {"spark.sql.shuffle.partitions": str(partitions)}):
        top_df = top_k_distinct(df, col("kind") * 60, [col("id")], ["kind"], "id")
        expected = [
            (kind + 3 * i, kind, i + 1)
            for kind, row_count in [(1, 60), (2, 100)]
            for i in range(row_count)
        ]
        assert_same_rows(top_df, expected)
