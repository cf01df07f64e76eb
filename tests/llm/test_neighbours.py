"""Test approximate nearest neighbour search against brute-force cosine similarity."""

import math

import numpy as np
import pytest
from pyspark.sql.functions import lit

from assayer.functions.batches import create_small_dataframe
from assayer.llm.jobs import embedding_neighbours
from assayer.llm.neighbours import (
    ForestSettings,
    LSHForest,
    measure_recall,
    nearest_neighbours,
)
from tests.support import assert_same_rows, read_rows


def _make_table(spark, rows):
    df = create_small_dataframe(spark, rows, "vec_id long, embedding array<double>")
    return df.withColumns(
        dict.fromkeys(["shard", "score", "is_query", "dimensions"], lit("extra"))
    )


def _cosine_similarities(vectors):
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    similarities = unit_vectors[::50] @ unit_vectors.T
    similarities[np.arange(len(similarities)), np.arange(len(similarities)) * 50] = -2
    return similarities


def _recall(neighbours, similarities):
    assert len(neighbours) == 5 * len(similarities)
    assert all(
        row.score
        == pytest.approx(similarities[row.query_id // 50, row.vec_id], abs=1e-12)
        for row in neighbours
    )
    fifth_best_scores = np.sort(similarities)[:, -5]
    return np.mean(
        [
            row.score >= fifth_best_scores[row.query_id // 50] - 1e-12
            for row in neighbours
        ]
    )


def test_recall_on_full_shard_of_random_vectors(spark):
    vectors = np.random.default_rng(0).normal(size=(ForestSettings().shard_rows, 64))
    df = _make_table(spark, enumerate(vectors))
    queries_df = df.filter("vec_id % 50 = 0")
    recall = _recall(
        nearest_neighbours(df, queries_df).collect(), _cosine_similarities(vectors)
    )
    assert 0.9 <= recall < 1 and measure_recall(df, queries_df) == pytest.approx(recall)


def test_clustered_vectors_need_few_candidates():
    rng = np.random.default_rng(0)
    vectors = np.repeat(rng.normal(size=(200, 32)), 40, axis=0) + rng.normal(
        0, 0.1, (8000, 32)
    )
    forest = LSHForest(vectors, ForestSettings(trees=16))
    for cluster, candidates in enumerate(forest.candidates(vectors[::40], least=6)):
        assert (
            len(candidates) < 400 and np.count_nonzero(candidates // 40 == cluster) > 30
        )


def test_job_finds_neighbours_for_every_fiftieth_row(spark, medium):
    rows = sorted(read_rows(medium, "embeddings"), key=lambda row: row["vec_id"])
    vectors = np.array([row["embedding"] for row in rows])
    assert (
        _recall(
            embedding_neighbours(spark, medium).collect(), _cosine_similarities(vectors)
        )
        >= 0.9
    )


def test_handles_ties_duplicates_and_invalid_vectors_across_shards(spark, many_slices):
    rows = [(vec_id, [3.0, 4.0]) for vec_id in range(10, 300)] + [
        (10, [3.0, 4.0]),
        (11, [4.0, 3.0]),
    ]
    rows += [
        (1, None),
        (2, []),
        (3, [0.0, 0.0]),
        (4, [1.0, None]),
        (5, [1.0, math.nan]),
        (6, [math.inf, 1.0]),
    ]
    rows += [
        (None, [3.0, 4.0]),
        (7, [1e300, 0.0, 0.0]),
        (8, [-1e-300, 0.0, 0.0]),
        (9, [1.0]),
    ]
    df = _make_table(spark, rows)
    neighbours_df = nearest_neighbours(
        df, df.filter("vec_id <= 10"), 3, ForestSettings(trees=8, shard_rows=64)
    )
    expected = [
        (7, 1, 8, -1.0),
        (8, 1, 7, -1.0),
        (10, 1, 11, 1.0),
        (10, 2, 12, 1.0),
        (10, 3, 13, 1.0),
    ]
    assert_same_rows(neighbours_df, expected)


def test_empty_input_returns_no_rows(spark):
    assert nearest_neighbours(
        _make_table(spark, []), _make_table(spark, [(1, [1.0])])
    ).isEmpty()
