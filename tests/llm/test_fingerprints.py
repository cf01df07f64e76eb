"""Test that the fingerprint collision rate approximates the generalised Jaccard similarity."""

import math
from collections import Counter

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, floor, when

from assayer.llm.fingerprints import compute_fingerprints, fingerprint_similarity
from tests.llm.corpus import EDGE_CASE_ROWS, documents, generate_text, words
from tests.support import get_physical_plan

PAIRS = [
    ("a", "a " * 4),
    ("a " * 90 + "b " * 10, "a " * 10 + "b " * 90),
    ("a " * 1000, "a " * 900 + "b"),
    (generate_text(0, 300), generate_text(0, 200) + " " + generate_text(1, 100)),
    (generate_text(2, 2000), generate_text(2, 1000)),
    ("a b c", "d e f"),
    ("a b c b", " b\tb\nc\r\n a "),
]


def test_collision_rate_approximates_generalised_jaccard_similarity(spark):
    samples = 4096
    fingerprints_df = compute_fingerprints(
        documents(spark, enumerate(sum(PAIRS, ()))), samples=samples
    )
    side_cols = [
        F.max(when(col("doc_id") % 2 == side, col("fingerprint"))).alias(f"side_{side}")
        for side in (0, 1)
    ]
    pairs_df = fingerprints_df.groupBy(floor(col("doc_id") / 2).alias("pair")).agg(
        *side_cols
    )
    for pair, estimate in pairs_df.select(
        "pair", fingerprint_similarity(col("side_0"), col("side_1"))
    ).collect():
        left, right = (Counter(words(text)) for text in PAIRS[pair])
        exact = (left & right).total() / (left | right).total()
        assert estimate == pytest.approx(
            exact, abs=4 * math.sqrt(exact * (1 - exact) / samples)
        )


def test_handles_edge_cases_regardless_of_partitioning(spark, many_slices):
    fingerprints_df = compute_fingerprints(documents(spark, EDGE_CASE_ROWS))
    rows = fingerprints_df.collect()
    by_id = dict(rows)
    assert len(rows) == len(set(EDGE_CASE_ROWS)) and {
        len(row.fingerprint) for row in rows
    } == {512}
    assert (
        by_id[9001] == by_id[9002] == by_id[9003] != by_id[9004]
        and by_id[2**63 - 1] == by_id[-(2**63)]
    )
    assert set(
        compute_fingerprints(
            documents(spark, EDGE_CASE_ROWS[::-1], partitions=1)
        ).collect()
    ) == set(rows)
    assert "Python" not in get_physical_plan(fingerprints_df)


def test_empty_input_returns_no_rows(spark):
    assert compute_fingerprints(documents(spark, [])).isEmpty()
