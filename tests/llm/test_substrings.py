"""Test suffix automata and passage deduplication against brute-force search."""

import random

import pytest
from hypothesis import given
from hypothesis import strategies as st

from assayer.llm import occurrences, substrings
from assayer.llm.automaton import MAX_BYTES_PER_WORD, SuffixAutomaton, build_automaton
from assayer.llm.substrings import remove_duplicate_passages
from assayer.operators import joins
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    assert_extra_columns_preserved,
    documents,
    generate_text,
    words,
)
from tests.support import assert_same_rows

LETTERS = st.text("abc", max_size=25)


def _join_with_spaces(letters):
    return " ".join(letters).encode()


@given(
    st.lists(st.tuples(st.integers(-2, 3), LETTERS), max_size=5),
    st.integers(-2, 4),
    st.text("abcd", max_size=25),
)
def test_matching_statistics_match_brute_force(passages, doc_id, query):
    serialized = build_automaton(
        (source_id, _join_with_spaces(letters)) for source_id, letters in passages
    )
    earlier_text = "|".join(
        letters for source_id, letters in passages if source_id < doc_id
    )
    ends = range(1, len(query) + 1)
    expected = [
        max(end - start for start in range(end + 1) if query[start:end] in earlier_text)
        for end in ends
    ]
    assert (
        SuffixAutomaton(serialized).matching_statistics(
            _join_with_spaces(query), doc_id
        )
        == expected
    )
    assert len(serialized) < 1000 + sum(
        (len(letters) + 1) * (MAX_BYTES_PER_WORD + 2) for _, letters in passages
    )


def test_overlapping_matches_merge_into_one_span():
    automaton = SuffixAutomaton(build_automaton([(1, _join_with_spaces("abab"))]))
    assert list(
        automaton.maximal_spans(_join_with_spaces("ababababcabcbaba"), 2, min_words=3)
    ) == [(0, 8), (12, 16)]
    assert list(automaton.maximal_spans(b"", 2, min_words=3)) == []


def _expected_remaining_words(rows, ngram_size):
    def get_ngrams(tokens):
        return [
            tuple(tokens[start : start + ngram_size])
            for start in range(len(tokens) - ngram_size + 1)
        ]

    min_doc_ids = {}
    for doc_id, text in sorted(
        (row for row in rows if row[0] is not None), key=lambda row: -row[0]
    ):
        min_doc_ids |= dict.fromkeys(get_ngrams(words(text)), doc_id)
    for doc_id, text in rows:
        tokens = words(text)
        starts = [
            start
            for start, ngram in enumerate(get_ngrams(tokens))
            if doc_id is not None and min_doc_ids[ngram] < doc_id
        ]
        duplicate_indices = {
            start + offset for start in starts for offset in range(ngram_size)
        }
        yield doc_id, len(duplicate_indices), [
            word for index, word in enumerate(tokens) if index not in duplicate_indices
        ]


def _make_overlapping_docs():
    rng = random.Random(0)
    sources = [
        generate_text("long", 60_000).split(),
        generate_text("other", 300).split(),
        ["la"] * 40,
    ]
    rows = [(doc_id, " ".join(rng.choices("ab", k=60))) for doc_id in range(200, 230)]
    for doc_id in rng.sample(range(8900, 9000), 50) + rng.sample(range(9100, 9200), 50):
        parts = []
        for source in rng.choices(sources, k=4):
            start = rng.randrange(len(source))
            end = start + rng.choice([7, 8, 9, 30, 5000])
            parts += [" ".join(source[start:end]), generate_text(rng.random(), 2)]
        rows.append((doc_id, rng.choice(["\n", "  "]).join(parts)))
    return [
        *rows,
        *EDGE_CASE_ROWS,
        (9300, generate_text("no id", 70)),
        (1, generate_text("another version", 30)),
    ]


@pytest.mark.parametrize(
    "at_scale", [False, True], ids=["broadcast", "joined, salted and in several steps"]
)
def test_deduplication_matches_ngram_reference(
    spark, many_slices, monkeypatch, at_scale
):
    if at_scale:
        monkeypatch.setattr(joins, "BROADCAST_BYTES", 0)
        monkeypatch.setattr(substrings, "STREAMED_BYTES", 20_000)
        monkeypatch.setattr(occurrences, "FAN_OUT", 4)
        monkeypatch.setattr(occurrences, "GROUP_TEXT_BYTES", 50_000)
    rows = _make_overlapping_docs()
    deduplicated_df = remove_duplicate_passages(
        documents(spark, rows), min_words=8, shard_words=4000
    )
    actual = [
        (row.doc_id, row.n_removed, words(row.text))
        for row in deduplicated_df.collect()
    ]
    assert sorted(actual, key=str) == sorted(
        _expected_remaining_words(rows, 8), key=str
    )


def test_preserves_whitespace_in_remaining_text(spark):
    rows = [
        (1, "a b c d a b c d"),
        (2, " x\n\na  b\tc d y\nA b c z"),
        (3, "b c d"),
        (4, None),
        (5, "b c"),
    ]
    deduplicated_df = remove_duplicate_passages(documents(spark, rows), min_words=3)
    changes = {2: (" x\n\ny\nA b c z", [1], [5]), 3: ("", [0], [3])}
    expected = [(doc_id, *changes.get(doc_id, (text, [], []))) for doc_id, text in rows]
    assert_same_rows(
        deduplicated_df.select("doc_id", "text", "spans.start", "spans.end"), expected
    )
    assert_extra_columns_preserved(deduplicated_df)


def test_few_matches_avoid_shuffle_and_downstream_filter_does_not_retokenize(
    spark, many_slices, capsys
):
    docs_df = documents(
        spark, [(1, "a b c d"), (2, "x a b c y b c d"), (3, "b c d")]
    ).localCheckpoint()
    non_empty_df = (
        remove_duplicate_passages(docs_df, min_words=3)
        .filter("text != ''")
        .select("doc_id", "text")
    )
    non_empty_df.explain()
    plan = capsys.readouterr().out
    assert (
        plan.count("regexp_extract_all") == 1
        and "Exchange hashpartitioning" not in plan
    )
    assert_same_rows(non_empty_df, [(1, "a b c d"), (2, "x y ")])


def test_empty_input(spark):
    assert remove_duplicate_passages(documents(spark, [])).isEmpty()
