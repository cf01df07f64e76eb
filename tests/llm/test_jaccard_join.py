"""Test near-duplicate clustering against a brute-force all-pairs comparison."""

import random
from fractions import Fraction
from itertools import combinations

import pytest

from assayer.functions.batches import create_small_dataframe
from assayer.llm import jaccard_join
from assayer.llm.components import connected_components
from assayer.llm.jaccard_join import drop_near_duplicates, similarity_classes
from assayer.workspace import scratch_tables
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    assert_extra_columns_preserved,
    documents,
    generate_text,
    words,
)
from tests.support import assert_same_rows


def _brute_force_clusters(rows, width, threshold):
    shingle_sets = []
    for doc_id, text in rows:
        tokens = words(text, lower=True)
        starts = range(max(len(tokens) - width, 0) + bool(tokens))
        shingle_sets.append(
            (doc_id, {tuple(tokens[start : start + width]) for start in starts})
        )
    clusters = {doc_id: {doc_id} for doc_id, _ in rows}
    for (left_id, left), (right_id, right) in combinations(
        [doc for doc in shingle_sets if doc[0] is not None and doc[1]], 2
    ):
        if Fraction(
            overlap := len(left & right), len(left) + len(right) - overlap
        ) >= Fraction(threshold):
            clusters |= dict.fromkeys(
                merged := clusters[left_id] | clusters[right_id], merged
            )
    return [
        (doc_id, len(shingles), min(clusters[doc_id]))
        for doc_id, shingles in shingle_sets
    ]


def _apply_random_edits(text, rng, num_edits):
    tokens = text.split()
    for _ in range(num_edits):
        position = rng.randrange(len(tokens))
        tokens[position : position + rng.randint(0, 2)] = [f"edit{rng.randrange(5)}"]
    return " ".join(tokens)


@pytest.mark.parametrize(("width", "threshold", "orders"), [(5, 0.75, 3), (1, 0.5, 2)])
def test_clusters_match_brute_force(spark, many_slices, width, threshold, orders):
    rng = random.Random(width)
    texts = [
        _apply_random_edits(generate_text(i % 12, 20 + i % 12 * 9), rng, i % 5)
        for i in range(240)
    ]
    texts += [
        " ".join(generate_text("chain", 400).split()[start : start + 60])
        for start in range(0, 300, 6)
    ]
    texts += [
        f"{generate_text('footer', 40)} {generate_text(1000 + i, i)}" for i in range(40)
    ]
    texts += [
        " ".join(rng.sample("abcdefghijklmnopqrstuvwxyz", rng.randint(1, 7)))
        for _ in range(120)
    ]
    rng.shuffle(texts)
    rows = [
        *enumerate(texts),
        *EDGE_CASE_ROWS,
        (9100, generate_text("no id", 70)),
        (9101, generate_text("another version", 70)),
    ]
    clusters_df = similarity_classes(documents(spark, rows), width, threshold, orders)
    assert_same_rows(clusters_df, _brute_force_clusters(rows, width, threshold))


def test_threshold_is_inclusive_and_one_row_per_cluster_is_kept(spark):
    rows = [
        (1, "a b c d e f g"),
        (2, "A B\tC d e f g h"),
        (3, "É one"),
        (4, "é one"),
        (5, "é ONE"),
        (5, "é ONE"),
    ]
    rows += [
        (6, "q r s t u v"),
        (7, "q r s t u v w"),
        (8, None),
        (9, None),
        (None, "é one"),
        (10, "x"),
        (10, "y"),
    ]
    deduped_df = drop_near_duplicates(documents(spark, rows))
    expected = [row for row in rows if row[0] not in (2, 5) and row != (10, "x")]
    assert_same_rows(deduped_df.select("doc_id", "text"), expected)
    assert_extra_columns_preserved(deduped_df)


def test_large_near_duplicate_cluster_avoids_all_pairs_comparison(spark, monkeypatch):
    pair_counts = []
    original_links = jaccard_join._links

    def links_spy(pairs_df, *args):
        pair_counts.append(pairs_df.count())
        return original_links(pairs_df, *args)

    monkeypatch.setattr(jaccard_join, "_links", links_spy)
    rng = random.Random(0)
    rows = [
        (i, f"{_apply_random_edits(generate_text(0, 150), rng, 1)} own{i}")
        for i in range(1500)
    ]
    assert similarity_classes(documents(spark, rows)).select(
        "component_id"
    ).distinct().collect() == [(0,)]
    assert sum(pair_counts) < 5 * len(rows)


def test_empty_input_returns_no_rows(spark):
    assert drop_near_duplicates(documents(spark, [])).isEmpty()


def test_connected_components_on_shuffled_path_and_star_graphs(spark):
    path = random.Random(0).sample(range(100), 100)
    edges = [
        *zip(path, path[1:], strict=False),
        *[(500, leaf) for leaf in range(200, 300)],
        (7, 7),
        (900, 900),
    ]
    with scratch_tables(spark) as store:
        components_df = connected_components(
            create_small_dataframe(spark, edges, "one long, other long"), store
        )
        expected_star = [(node, 200) for node in [*range(201, 300), 500]]
        assert_same_rows(
            components_df, [(node, 0) for node in range(1, 100)] + expected_star
        )
