"""Test that chunk boundaries are shift-resistant and that deduplication matches a sequential reference."""

import random

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from assayer.llm.line_chunks import split_line_chunks, remove_duplicate_chunks
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    assert_extra_columns_preserved,
    documents,
    generate_text,
)
from tests.support import assert_same_rows, get_physical_plan

BLOCK_LINES = [generate_text(i, 6) for i in range(60)]


def _chunks_by_text(spark, texts):
    chunks = {}
    for row in (
        split_line_chunks(documents(spark, enumerate(texts)))
        .orderBy("first_line")
        .collect()
    ):
        chunks.setdefault(texts[row.doc.id], []).append(tuple(row.lines))
    return chunks


def test_chunks_cover_text_and_are_stable_under_insertions(spark):
    texts = [
        "\n".join([*[f"new {line}" for line in range(shift)], *BLOCK_LINES])
        for shift in range(8)
    ]
    chunks = _chunks_by_text(spark, texts)
    for text in texts:
        assert (
            "\n".join(sum(chunks[text], ())) == text
            and min(map(len, chunks[text])) >= 2
        )
        assert len(chunks[texts[0]]) > 8 and set(chunks[texts[0]][2:]) <= set(
            chunks[text]
        )


def test_removes_duplicate_chunks_and_keeps_first_occurrence(spark, many_slices):
    rng, rows = random.Random(0), [
        *EDGE_CASE_ROWS,
        (None, "\n".join(BLOCK_LINES)),
        (9500, "\n".join(BLOCK_LINES * 300)),
    ]
    for i in range(60):
        start = rng.randrange(50)
        unique_lines = [
            generate_text(f"{i} {line}", 5) for line in range(rng.randrange(5))
        ]
        rows += [
            (
                i,
                "\n".join(
                    [
                        *unique_lines,
                        *BLOCK_LINES[start : start + 25],
                        "",
                        " ",
                        "",
                        "",
                        "end",
                    ]
                ),
            )
        ] * (1 + i % 2)
    chunks = _chunks_by_text(spark, list({text for _, text in rows} - {None}))
    seen = set()
    results = {}
    for doc_id, text in sorted({row for row in rows if None not in row}):
        retained_lines = []
        for chunk in chunks[text]:
            if chunk not in seen or sum(bool(line.strip()) for line in chunk) < 2:
                retained_lines += chunk
            seen.add(chunk)
        results[doc_id, text] = (
            "\n".join(retained_lines),
            text.count("\n") + 1 - len(retained_lines),
        )
    deduped_df = remove_duplicate_chunks(documents(spark, rows))
    expected = [
        (doc_id, *results.get((doc_id, text), (text, 0))) for doc_id, text in rows
    ]
    assert sum(n_removed > 0 for *_, n_removed in expected) > 50
    assert_same_rows(deduped_df.select("doc_id", "text", "n_removed_lines"), expected)
    assert_extra_columns_preserved(deduped_df)
    assert "Python" not in get_physical_plan(deduped_df) + get_physical_plan(
        split_line_chunks(deduped_df)
    )


def test_repeated_lines_are_split_into_bounded_chunks(spark):
    texts = [
        "\n".join([line] * count) for line in BLOCK_LINES[:4] for count in range(2, 40)
    ]
    chunks = _chunks_by_text(spark, texts)
    for text in texts:
        assert "\n".join(sum(chunks[text], ())) == text and all(
            2 <= len(chunk) <= 9 for chunk in chunks[text]
        )


@pytest.mark.parametrize("min_lines", [2, 10])
def test_long_run_of_identical_lines_keeps_only_boundaries_and_one_chunk(
    spark, min_lines
):
    rows = [
        (i, "\n".join([f"top {i}", *[BLOCK_LINES[i]] * 500, f"end {i}"]))
        for i in range(8)
    ]
    deduped_rows = remove_duplicate_chunks(
        documents(spark, rows), min_lines=min_lines
    ).collect()
    assert len(deduped_rows) == len(rows)
    for row in deduped_rows:
        header, *body, footer = row.text.split("\n")
        assert (header, set(body), footer) == (
            f"top {row.doc_id}",
            {BLOCK_LINES[row.doc_id]},
            f"end {row.doc_id}",
        )
        assert len(body) == 500 - row.n_removed_lines <= 3 * 4 * min_lines


def test_hash_collisions_do_not_remove_distinct_chunks(spark, monkeypatch):
    monkeypatch.setattr(F, "xxhash64", lambda *_: lit(1).cast("long"))
    rows = [(1, "a\nb"), (2, "a\nB"), (3, "a\nb"), (4, "a"), (5, "a"), (6, None)]
    deduped_df = remove_duplicate_chunks(
        documents(spark, rows).withColumn("N_LINES", lit("replaced"))
    )
    expected = [
        (1, "a\nb", 2),
        (2, "a\nB", 2),
        (3, "", 2),
        (4, "a", 1),
        (5, "a", 1),
        (6, None, 0),
    ]
    assert_same_rows(deduped_df.select("doc_id", "text", "n_lines"), expected)


def test_empty_input_returns_no_rows(spark):
    assert remove_duplicate_chunks(documents(spark, [])).isEmpty()
